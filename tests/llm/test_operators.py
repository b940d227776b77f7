"""Training-data operators against brute force, exact round trips and planted cases, with nulls,
empty tables, repeated rows and extra columns.  All texts and credentials are made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import string
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from civiq.llm import archives, benchmarks, language, packing, quality, secrets, setjoin, toxicity, vectors

DOCS = "doc_id bigint, text string, id string, n int"  # the last two only clash with inner names
RND = random.Random(7)
WORDS = ["".join(RND.choices("abcdefghijklmnoprstu", k=RND.randint(3, 9))) for _ in range(400)]


def prose(n: int) -> list[str]:
    return RND.choices(WORDS, k=n)


def table(spark, rows):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)


def edited(words: list[str], edits: int) -> str:
    words = list(words)
    for at in RND.sample(range(len(words)), edits):
        words[at] = "changed"
    return " ".join(words)


def roots(ids, links):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "one two"), (904, "One  two"), (None, "no id at all here now"),
       (905, "word " * 30_000)]


def test_similar_documents_equal_brute_force(spark):
    rows, base = list(ODD), [prose(n) for n in (8, 60, 200, 700)]
    for i in range(120):
        words = RND.choice(base)
        rows.append((i, edited(words, RND.randint(0, len(words) // 30))))
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in setjoin.similar_documents(table(spark, rows)).collect()}
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k: k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    known = [i for i in sets if i is not None]
    links = [(a, b) for a in known for b in known if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = {i: (len(sets[i]), c) for i, c in roots(known, links).items()}
    assert got.pop(None)[1] is None and got == expected


def test_near_duplicate_vectors_find_groups_and_copies(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    rows = [(i, [float(x) for x in centres[i % 20] + rng.normal(size=16) * 0.05], i % 2) for i in range(200)]
    rows += [(300, rows[0][1], 0), (301, None, 0), (302, [0.0] * 16, 0), (303, [float("nan")] * 16, 0), (304, rows[0][1], None)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in vectors.near_duplicate_vectors(df).collect()}
    assert len(got) == len(rows)
    found = total = 0
    for i, v, label in rows[:201]:
        same = [j for j, w, other in rows[:201] if j != i and other == label and
                np.dot(v, w) >= 0.93 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i]["n_links"] <= len(same)
        found, total = found + got[i]["n_links"], total + len(same)
    assert found >= 0.9 * total > 0
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in (301, 302, 303, 304))


def test_language_scores_and_counts(spark):
    rows = [(i, " ".join(prose(30)).upper()) for i in range(200)] + ODD[:4]
    got = language.score_documents(table(spark, rows)).collect()
    assert len(got) == len(rows)
    kept = [(t or "").lower().split() for i, t in rows if zlib.crc32(str(i).encode()) % 10]
    texts = dict(rows)
    for r in got:
        assert r["n_tokens"] == len((texts[r["doc_id"]] or "").split()) + 1
        assert r["train_tokens"] == sum(map(len, kept)) + len(kept)
        assert np.isfinite(r["score"]) and r["score"] < 0
    assert sum(r["score"] for r in got) > sum(r["base_score"] for r in got) * 1.05
    counts = Counter(w for words in kept for w in [*words, ""])
    size = sum(counts.values()) + 0.1 * (len(counts) + 1)
    for r in got:
        words = [*(texts[r["doc_id"]] or "").lower().split(), ""]
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 10 == 0)
        assert r["n_known"] == sum(w in counts for w in words)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[w] + 0.1) / size) for w in words))


def test_frequent_words_stop_at_a_count(spark, monkeypatch):
    counts = spark.createDataFrame([(b"a", 900), (b"b", 50), (b"c", 50), (b"d", 3), (b"e", 1), (b"f", 1)], "word binary, n bigint")
    for most, words in ((6, 6), (5, 4), (2, 1), (0, 0)):
        monkeypatch.setattr(language, "HEAD", most)
        assert [w for w, _ in language._frequent(counts)] == [b"a", b"b", b"c", b"d", b"e", b"f"][:words]


def test_archives_give_back_every_payload(spark):
    big = "é<p>" * 40_000
    pages = [(1, "http://a/\r\nx", big), (2, None, big), (-3, "u", None), (4, "u", "0\r\n\r\nWARC/1.1\r\n"), (5, "u", "s"), (6, "u", "s")]
    path = str(archives.scratch_path(spark, "test-archives"))
    archives.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string"), path)
    got = {r["page_id"]: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == 6 and got[1]["refers_to"] == 2 and got[1]["record_type"] == "revisit"
    for page, _, html in pages[1:]:
        assert bytes(got[page]["payload"]) == (html or "").encode()


def test_incomplete_segments_give_no_payload():
    import pandas as pd
    whole = pd.DataFrame({"page_id": [1, 1], "segment": [2, 1], "total": [9, 0], "block": [b"\n0\r\n\r\n", b"\r\n\r"]})
    assert archives._joined(whole)["payload"].iloc[0] == b""
    assert archives._joined(whole[:1])["payload"].iloc[0] is None


def test_quality_learns_held_out_labels(spark):
    rows = [(i, " ".join(prose(60)) if i % 3 else "SPAM!! " * RND.randint(20, 60)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), None) for i, _ in rows], "doc_id bigint, quality int, toxic int")
    got = quality.score_quality(table(spark, rows + ODD), labels).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in got)
    held = [r for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 300]
    assert held and all(r["predicted"] == int(r["doc_id"] % 3 > 0) for r in held)
    assert {r["score"] for r in quality.score_quality(table(spark, rows), labels.limit(0)).collect()} == {0.5}


def test_toxicity_reads_disguised_words(spark):
    bad = ["nastyword", "vilething"]
    rows = [(i, " ".join(prose(40) + ([RND.choice(bad)] if i % 4 == 0 else []))) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows], "doc_id bigint, toxic int")
    disguised = [(1000, "you n4stywo|2d n@styw0rd"), (1001, "so v i l e t h i n g"), (1002, "nastyyyyword"), (1003, "fine words only")]
    got = {r["doc_id"]: r["predicted"] for r in toxicity.score_toxicity(table(spark, rows + disguised + ODD), labels).collect()}
    assert all(got[i] == int(i % 4 == 0) for i, _ in rows)
    assert [got[i] for i in range(1000, 1004)] == [1, 1, 1, 0]


def test_toxicity_sends_only_labelled_texts_to_the_tasks_that_learn(spark, monkeypatch):
    read, used = spark.sparkContext.accumulator(0), toxicity._used

    def counting(*given):
        learn = used(*given)

        def each(batches):
            for batch in batches:
                read.add(len(batch))
                yield batch
        return lambda batches: learn(each(batches))

    monkeypatch.setattr(toxicity, "_used", counting)
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id bigint, toxic int")
    texts = table(spark, [(i, " ".join(prose(20))) for i in range(400)])
    assert toxicity.score_toxicity(texts, labels).count() == 400
    assert 0 < read.value <= 40


def test_benchmark_passages_with_edits(spark):
    items = [(i, " ".join(prose(40))) for i in range(20)] + [(50, None), (51, "too short")]
    rows = [(i, " ".join(prose(50) + edited(items[i][1].split(), i % 5).split() + prose(50))) for i in range(20)]
    rows += [(100 + i, " ".join(prose(150))) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]) for r in benchmarks.benchmark_passages(table(spark, rows + ODD), benchmark).collect()}
    assert got == {(i, i) for i in range(20)}
    assert benchmarks.benchmark_passages(table(spark, rows), benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("percent", [5, 10, 15, 20])
def test_benchmark_passages_with_typos(spark, percent):
    items = [(i, " ".join(prose(RND.randint(12, 50)))) for i in range(100)]
    rows = []
    for i, text in items:
        signs = list(text)  # letters replaced at random, made up for the test
        for at in RND.sample(range(len(signs)), len(signs) * percent // 100):
            signs[at] = RND.choice("abcdefghijklmnoprstu")
        rows.append((i, " ".join([*prose(50), "".join(signs), *prose(50)])))
    found = benchmarks.benchmark_passages(table(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == {(i, i) for i, _ in items}


def test_secrets_by_pattern(spark):
    key = "AKIA" + "A1B2C3D4E5F6G7H8"
    text = f'é Token: "{"ab12" * 5}" {key} {"0f" * 12} password=short'
    got = {r["doc_id"]: r for r in secrets.find_secrets(table(spark, [(1, text), *ODD])).collect()}
    assert (got[1]["n_assign"], got[1]["n_access"], got[1]["n_hex"]) == (1, 1, 1)
    spans = secrets.known_secrets(text)
    assert [text[s:e] for k, s, e, _ in spans if k == "access"] == [key]
    listed = ",".join(f"{k}:{s}:{e}" for k, s, e, _ in spans)
    assert got[1]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert got[900]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_secret_formats_from_long_strings_stay_small():
    """Long encoded data, made up for this test, must not fill the memory of whoever learns from it."""
    signs = "".join(RND.choices(string.ascii_letters + string.digits + "+/", k=200_000))
    examples = [signs[i * 97: i * 97 + 100_000] for i in range(300)]
    tracemalloc.start()
    learned = secrets.Automaton(examples)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150e6
    assert len(learned.next) == len(learned.taken) == len(learned.ends)
    assert np.isfinite(learned.score(examples[0]))


def test_packing_is_gapless_and_exact(spark):
    from tokenizers import Tokenizer
    rows = [(i, " ".join(prose(RND.randint(0, 900))) + " It's 3.5€ Ünï <|endoftext|>") for i in range(60)] + ODD
    got = packing.pack_documents(table(spark, rows), packing.word_vocabulary(), capacity=512).toPandas()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = set()
    for i, text in rows:
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        expected |= {(i, k // 512, k, len(ids[k: k + 512]), zlib.crc32(ids[k: k + 512].tobytes())) for k in range(0, len(ids), 512)}
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    assert {tuple(None if v != v else int(v) for v in r) for r in got[columns].itertuples(index=False)} == expected
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 512
    assert got["sequence_id"].nunique() <= 1.02 * -(-got["length"].sum() // 512) + 1


@pytest.mark.parametrize("find", [
    setjoin.similar_documents, language.score_documents, secrets.find_secrets,
    lambda d: packing.pack_documents(d, packing.word_vocabulary()),
    lambda d: vectors.near_duplicate_vectors(d.selectExpr("doc_id vec_id", "array(1D) embedding", "1 label"))])
def test_empty_tables_give_no_rows(spark, find):
    assert find(table(spark, [])).count() == 0


def test_documents_that_share_only_passages_are_not_compared(spark, monkeypatch):
    """Texts made up for the test: most of each is its own, but a common passage chains their samples together."""
    monkeypatch.setattr(setjoin, "LARGE", 20)
    monkeypatch.setattr(setjoin, "BLOCK", 4)
    passage, own = " ".join(prose(80)), [prose(190) for _ in range(300)]
    copies = [(1000 + i, f"{passage} {edited(own[0], 1)}") for i in range(30)]
    rows = [(i, f"{passage} {' '.join(words)}") for i, words in enumerate(own)] + copies
    docs = table(spark, rows).selectExpr("doc_id id", "text")
    described = docs.mapInPandas(setjoin._filed(80), setjoin.DESCRIBED)
    sampled = setjoin.connected_components(setjoin._neighbours(described, 80)).groupBy("component").count()
    assert sampled.agg({"count": "max"}).first()[0] > 100
    assert {r["id"] for r in setjoin._groups(docs, described, 80).collect()} == {0, *dict(copies)}
    got = {r["doc_id"]: r["component_id"] for r in setjoin.similar_documents(table(spark, rows)).collect()}
    assert got == {i: 0 if i >= 1000 else i for i, _ in rows}
