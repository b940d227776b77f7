"""Token counts, token alignment and periodic runs against the tokenizers themselves and brute force.
All texts are made up here."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from civiq.llm import alignment, repetition, tokens

DOCS = "doc_id bigint, text string, n_tokens int, n_best string"  # the last two only clash with result names
RND = random.Random(11)
SIGNS = ["'s", "'re", "'ll", "'", "''", " ", "  ", "\n", "\t", "a", "the", "é", "5", "!", "ก", "　", "\xa0", "<|endoftext|>",
         "<s>", "x'd", "中", "՘", "🎉", "\x00", "\U0010ffff", "▁", "hello", " world"]
TEXTS = [None, "", " ", "word " * 60_000, "a▁b", *["".join(RND.choices(SIGNS, k=RND.randint(0, 25))) for _ in range(600)]]
ROWS = [*enumerate(TEXTS), (3, "repeated id"), (None, "no id"), (None, "no id")]


def table(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], DOCS)


def test_token_counts_equal_the_tokenizer(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(tokens.byte_vocabulary())
    expected = Counter((i, len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in ROWS)
    got = tokens.count_tokens(table(spark, ROWS), tokens.byte_vocabulary())
    assert sorted(got.columns) == ["doc_id", "n_best", "n_tokens", "text"]
    assert Counter((r["doc_id"], r["n_tokens"]) for r in got.collect()) == expected


def spans(ids, spelling):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + int(spelling.size[i])))
        at = out[-1][2]
    return out


def brute_alignment(aligner, text):
    """Groups and links by comparing all ends and all pairs of tokens."""
    data = (" " + (text or "")).encode()
    a = aligner.a.tokenizer.encode(" " + (text or ""), add_special_tokens=False).ids
    b = aligner.b.model.encode(text or "")
    if not text or any(s.spelling.spell(np.array(i)).tobytes() != data for s, i in ((aligner.a, a), (aligner.b, b))):
        return 0, 0, "", []
    a, b = spans(a, aligner.a.spelling), spans(b, aligner.b.spelling)
    groups, last = [], 0
    for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if last <= s and e <= cut) for side in (a, b)))
        last = cut
    links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e] if len(a) < 5_000 else None
    return len(a), len(b), ";".join(groups), links


@pytest.mark.parametrize("frequent", [1, 50, 100_000])
def test_alignment_equals_brute_force(spark, frequent):
    aligner = alignment.Aligner(tokens.byte_vocabulary(), alignment.piece_model())
    rows = [(i, t) for i, t in ROWS if len(t or "") < 5_000]
    expected = [brute_alignment(aligner, t) for _, t in rows]
    counts = Counter(link for *_, links in expected for link in links)
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    wanted = Counter((i, n_a, n_b, groups, len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
                     for (i, _), (n_a, n_b, groups, links) in zip(rows, expected))
    path = alignment.scratch_path(spark, "test-alignment")
    alignment.align_tokens(table(spark, rows), tokens.byte_vocabulary(), alignment.piece_model()).write.parquet(path)
    got = alignment.weigh_links(spark.read.parquet(path), aligner.n_b, frequent).collect()
    assert Counter((r["doc_id"], r["n_a"], r["n_b"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got) == wanted


def test_a_very_long_text_is_aligned_whole():
    aligner = alignment.Aligner(tokens.byte_vocabulary(), alignment.piece_model())
    n_a, n_b, groups, _ = brute_alignment(aligner, "word " * 3_000)
    got = pd.concat(aligner.align(["word " * 3_000, "word " * 300_000]), ignore_index=True)
    assert got["groups"][0] == groups and (got["n_a"][0], got["n_b"][0]) == (n_a, n_b)
    assert got["n_groups"][1] == 300_001 and got["groups"][1].startswith(groups[:1_000])


def brute_runs(words, least_words, least_times):
    runs = {}
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j - i >= q:
                runs.setdefault((i, j - i + q), q)
            i = j + 1
    kept = sorted(((s, n, q) for (s, n), q in runs.items() if n >= max(least_words, least_times * q)), key=lambda r: (r[0], r[2]))
    gone = {k for s, n, q in kept for k in range(s + q, s + n)}
    return kept, " ".join(w for k, w in enumerate(words) if k not in gone)


@pytest.mark.parametrize("least", [(1, 2), (6, 4)])
def test_periodic_runs_equal_brute_force(spark, least):
    rows = list(ROWS[:3]) + [(None, "x y " * 9), (None, "x y " * 9)]
    for i in range(3, 500):
        words = []
        for _ in range(RND.randint(0, 8)):
            words += RND.choices("abcd"[: RND.randint(1, 4)], k=RND.randint(1, 6)) * RND.randint(1, 7)
        rows.append((i, RND.choice([" ", "\n", " \t"]).join(words)))
    got = repetition.periodic_runs(table(spark, rows), least_words=least[0], least_times=least[1]).collect()
    assert len(got) == len(rows)
    for r in got:
        assert ([tuple(x) for x in r["runs"]], r["collapsed"]) == brute_runs((r["text"] or "").split(), *least)


def test_run_report_names_the_longest_run(spark):
    text = "a b " * 4 + "- " + "c " * 8 + "- " + "d e f g"
    rows = [(1, text), (2, None), (3, "word " * 300_000)]
    got = {r["doc_id"]: r for r in repetition.run_report(table(spark, rows)).collect()}
    assert tuple(got[1])[1:6] == (2, 0, 8, 2, 4000)
    assert got[1]["runs_sha256"] == hashlib.sha256(b"0,8,2\n9,8,1\n").hexdigest()
    assert got[1]["collapsed_sha256"] == hashlib.sha256(b"a b - c - d e f g").hexdigest()
    empty = hashlib.sha256(b"").hexdigest()
    assert tuple(got[2])[1:] == (0, None, None, None, None, empty, empty)
    assert tuple(got[3])[1:6] == (1, 0, 300_000, 1, 300_000_000)


@pytest.mark.parametrize("find", [
    lambda d: tokens.count_tokens(d, tokens.byte_vocabulary()), repetition.run_report,
    lambda d: alignment.weigh_links(alignment.align_tokens(d, tokens.byte_vocabulary(), alignment.piece_model()), 32_000)])
def test_empty_tables_give_no_rows(spark, find):
    assert find(table(spark, [])).count() == 0
