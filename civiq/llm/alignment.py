"""Aligns the tokens that two vocabularies cut the same texts into.

Both token sequences spell the same bytes, so a byte offset where tokens of both end is a shared
cut.  A stretch is divided at a shared cut near its middle, found by bisection, and both halves
are treated alike; a stretch without one is a group of tokens that only together spell the same.
Within groups, tokens are linked where they overlap, and links are weighed by how often the corpus
links their ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.pretokens import Pieces, Remembered, chunks, look_up
from civiq.llm.tokens import byte_vocabulary
from civiq.session import scratch_path, shared_dir
from civiq.sources.tables import read_table

#: Pieces, and their token ids, that a worker remembers.
OWN, OWN_IDS = 1 << 19, 1 << 23
#: Most frequent id pairs whose counts every executor gets; the counts of others are joined.
FREQUENT = 200_000
#: Distinct id pairs that a task counts before it hands them on.
HELD = 1 << 20

#: The sign that stands for each byte in a byte-level vocabulary: visible Latin-1 signs stand for
#: themselves, the other bytes for the signs from 256 on.
_VISIBLE = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 256 and b != 173]
_BYTES = {chr(b): b for b in _VISIBLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}


class Spelling:
    """The bytes of every token of a vocabulary."""

    def __init__(self, tokens: list[bytes]):
        self.size = np.array([len(t) for t in tokens], np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        size = self.size[ids]
        shift = self.start[ids] - (np.cumsum(size) - size)
        return self.flat[np.arange(size.sum()) + np.repeat(shift, size)]


class ByteTokens:
    """Token ids under a byte-level vocabulary; special strings in texts are plain text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        tokens = [self.tokenizer.id_to_token(i) for i in range(self.tokenizer.get_vocab_size())]
        self.spelling = Spelling([bytes(_BYTES[c] for c in t) if set(t) <= _BYTES.keys() else t.encode() for t in tokens])
        self._forget()

    def _forget(self) -> None:
        self.table, self.ids, self.used = Remembered(OWN), np.empty(OWN_IDS, np.int32), 0
        self.start, self.size = np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> np.ndarray:
        """Numbers under which the ids of new pieces are kept."""
        lists = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        size = np.array([len(ids) for ids in lists], np.int64)
        total = int(size.sum())
        if self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids[: self.used], np.empty(total + OWN_IDS, np.int32)])
        self.ids[self.used: self.used + total] = np.fromiter((i for ids in lists for i in ids), np.int32, total)
        numbers = len(self.start) + np.arange(len(lists))
        self.start = np.concatenate([self.start, self.used + np.cumsum(size) - size])
        self.size = np.concatenate([self.size, size])
        self.used += total
        return numbers

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if self.used > OWN_IDS:
            self._forget()
        pieces = Pieces(texts)
        numbers = look_up(pieces.hashes, [self.table], lambda at: self._encode([pieces.text(i) for i in at]))
        size = self.size[numbers]
        end = np.cumsum(size)
        ids = self.ids[np.arange(size.sum()) + np.repeat(self.start[numbers] - (end - size), size)]
        bounds = np.concatenate([[0], end])[pieces.first]
        out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        for i in np.flatnonzero(pieces.unknown):
            out[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, np.int32)
        return out


class PieceTokens:
    """Token ids under a word-piece model that puts a space before each text itself."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        tokens = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            byte = re.fullmatch(r"<0x([0-9A-F]{2})>", piece) if self.model.is_byte(i) else None
            tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
        self.spelling = Spelling(tokens)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, np.int32) for ids in self.model.encode(texts, num_threads=1)]


def shared_cuts(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Positions in ``a`` of the ends that ``b`` shares, within stretches ``low`` to ``high`` (exclusive).

    Every stretch is probed from its middle outwards, each probe a bisection in ``b``; where a
    shared end is found, the parts before and after it follow.  All stretches advance together.
    """
    cuts = []
    while True:
        keep = low < high
        low, high = low[keep], high[keep]
        if not len(low):
            return np.sort(np.concatenate(cuts)) if cuts else np.empty(0, np.int64)
        found, open_, step = np.full(len(low), -1), np.arange(len(low)), 0
        middle = (low + high) // 2
        while len(open_):
            at = middle[open_] + (step // 2 if step % 2 == 0 else -(step + 1) // 2)
            inside = (at >= low[open_]) & (at < high[open_])
            ends = a[at[inside]]
            shared = b[np.searchsorted(b, ends)] == ends
            found[open_[inside][shared]] = at[inside][shared]
            step += 1
            reach = (step + 1) // 2
            open_ = open_[(found[open_] < 0) & ((middle[open_] + reach < high[open_]) | (middle[open_] - reach >= low[open_]))]
        split = found >= 0  # the others hold no shared end: they are inside one group
        low, high, found = low[split], high[split], found[split]
        cuts.append(found)
        low, high = np.concatenate([low, found + 1]), np.concatenate([found, high])


class Aligner:
    """Aligns texts under two vocabularies and writes groups and links."""

    columns = "n_a long, n_b long, n_groups long, n_links long, groups string, links binary"

    def __init__(self, byte_path: str, piece_path: str):
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.n_a, self.n_b = len(self.a.spelling.size), len(self.b.spelling.size)
        self.signs = [f"{i}{s}" for n, signs in ((self.n_a, ",|"), (self.n_b, ",;")) for s in signs for i in range(n)]

    def align(self, texts: list[str]) -> Iterator[pd.DataFrame]:
        """The rows of ``texts`` in turn, a few at a time, as the groups take more room than the texts."""
        for _, part in chunks(texts):
            rows = [(0, 0, 0, 0, "", b"")] * len(part)
            spaced = [" " + t for t in part]
            kept, ids = [], ([], [])
            for i, (text, a, b) in enumerate(zip(spaced, self.a.encode(spaced), self.b.encode(part))):
                data = np.frombuffer(text.encode(), np.uint8)
                if len(data) > 1 and np.array_equal(self.a.spelling.spell(a), data) and np.array_equal(self.b.spelling.spell(b), data):
                    kept.append(i)
                    ids[0].append(a)
                    ids[1].append(b)
            if kept:
                for i, row in zip(kept, self._rows(*ids)):
                    rows[i] = row
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in self.columns.split(", ")])

    def _rows(self, a_ids: list[np.ndarray], b_ids: list[np.ndarray]) -> Iterator[tuple]:
        a_last, b_last = (np.cumsum([len(i) for i in ids]) - 1 for ids in (a_ids, b_ids))
        a, b = np.concatenate(a_ids).astype(np.int64), np.concatenate(b_ids).astype(np.int64)
        a_end, b_end = np.cumsum(self.a.spelling.size[a]), np.cumsum(self.b.spelling.size[b])
        inner = shared_cuts(a_end, b_end, np.concatenate([[0], a_last[:-1] + 1]), a_last)
        a_cut = np.sort(np.concatenate([inner, a_last]))
        b_cut = np.searchsorted(b_end, a_end[a_cut])

        # tokens in the order of the written groups: those of the first vocabulary, then the other's
        a_size, b_size = np.diff(a_cut, prepend=-1), np.diff(b_cut, prepend=-1)
        sign = np.empty(len(a) + len(b), np.int64)
        a_code, b_code = a.copy(), b + 2 * self.n_a
        a_code[a_cut] += self.n_a
        b_code[b_cut] += self.n_b
        sign[np.arange(len(a)) + np.repeat(np.cumsum(b_size) - b_size, a_size)] = a_code
        sign[np.arange(len(b)) + np.repeat(np.cumsum(a_size), b_size)] = b_code
        sign = sign.tolist()

        # every end of a token closes one stretch that a pair of tokens has in common
        alone = np.ones(len(b), bool)
        alone[b_cut] = False
        alone = np.flatnonzero(alone)
        link_a = np.concatenate([np.arange(len(a)), np.searchsorted(a_end, b_end[alone])])
        link_b = np.concatenate([np.searchsorted(b_end, a_end), alone])
        document = np.searchsorted(a_last, link_a)
        pair = a[link_a] * self.n_b + b[link_b]
        order = np.lexsort((pair, document))
        pair, n_links = pair[order], np.bincount(document, minlength=len(a_last))
        n_groups = np.diff(np.searchsorted(a_cut, a_last), prepend=-1)
        link = word = 0
        for i, n in enumerate(n_links.tolist()):
            size_a, size_b = len(a_ids[i]), len(b_ids[i])
            text = "".join([self.signs[s] for s in sign[word: word + size_a + size_b]])
            yield size_a, size_b, int(n_groups[i]), n, text[:-1], pack_links(pair[link: link + n])
            link, word = link + n, word + size_a + size_b


def pack_links(pairs: np.ndarray) -> bytes:
    """Sorted pairs as differences, which take little room once compressed."""
    steps = np.diff(pairs, prepend=0)
    wide = len(steps) and steps.max() >= 1 << 32
    return (b"\1" if wide else b"\0") + steps.astype("<u8" if wide else "<u4").tobytes()


def unpack_links(data: bytes | None) -> np.ndarray:
    if not data:
        return np.empty(0, np.int64)
    return np.cumsum(np.frombuffer(data, "<u8" if data[0] else "<u4", offset=1), dtype=np.int64)


_ALIGNERS: dict[tuple[str, str], Aligner] = {}


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups`` and ``links`` of each text.

    The paths name the files of a byte-level vocabulary (A) and a word-piece model (B) that every
    executor can read; A gets a space before each text, as B puts one there itself.  ``groups``
    lists the ids, such as ``a1,a2|b1;a3|b2,b3``; ``links`` is for :func:`weigh_links`.  Null and
    empty texts, and those that the tokens of A or B do not spell byte for byte, have no tokens.
    Rows are treated each for itself, so repeated rows, null ids and other columns stay as they are;
    columns named like the new ones are replaced.
    """
    def aligned(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        key = byte_path, piece_path
        if key not in _ALIGNERS:
            _ALIGNERS[key] = Aligner(*key)
        for batch in batches:
            yield from _ALIGNERS[key].align([t or "" for t in batch])

    new = [c.split()[0] for c in Aligner.columns.split(", ")]
    found = F.pandas_udf(aligned, Aligner.columns)(F.col(text_col).cast("string"))
    return (docs.withColumn("_aligned", found).drop(*new)
            .select("*", *[F.col("_aligned")[c].alias(c) for c in new]).drop("_aligned"))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        links = [unpack_links(d) for d in batch["links"]]
        new, times = np.unique(np.concatenate(links), return_counts=True) if links else (pairs[:0], n[:0])
        both, at = np.unique(np.concatenate([pairs, new]), return_inverse=True)
        pairs, n = both, np.bincount(at, np.concatenate([n, times]), len(both)).astype(np.int64)
        if len(pairs) > HELD:
            yield pd.DataFrame({"pair": pairs, "n": n})
            pairs, n = pairs[:0], n[:0]
    yield pd.DataFrame({"pair": pairs, "n": n})


def weigh_links(aligned: DataFrame, n_b: int, frequent: int = FREQUENT) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of ``links``.

    A pair of ids counts how many links of the whole table hold it; ``count_sum`` adds this up
    over a text's links, and ``n_best`` are those links whose count no other pair with the same id
    of B exceeds.  ``n_b`` is the number of ids of B.  The table is read twice, so it should be a
    written one.  The ``frequent`` most frequent pairs go to every executor; any other pair holds at
    most one in ``frequent`` of all links, so that the join of the rest has no hot key.
    """
    spark = aligned.sparkSession
    shared_dir(spark)
    counts = aligned.select("links").mapInPandas(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).checkpoint()
    most = counts.groupBy((F.col("pair") % n_b).alias("b")).agg(F.max("n").alias("most"))
    pairs = (counts.withColumn("b", F.col("pair") % n_b).join(most, "b")
             .select("pair", "n", (F.col("n") == F.col("most")).alias("best")).checkpoint())
    known = pairs.orderBy(F.desc("n")).limit(frequent).toPandas().sort_values("pair")
    known = spark.sparkContext.broadcast([known[c].to_numpy() for c in ("pair", "n", "best")])

    def weighed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pair, n, best = known.value
        for batch in batches:
            rows = []
            for links in map(unpack_links, batch):
                at = np.minimum(np.searchsorted(pair, links), max(len(pair) - 1, 0))
                right = pair[at] == links if len(pair) else np.zeros(len(links), bool)
                at = at[right]
                rows.append((int(best[at].sum()), int(n[at].sum()), links[~right]))
            yield pd.DataFrame(rows, columns=["n_best", "count_sum", "rest"])

    found = F.pandas_udf(weighed, "n_best long, count_sum long, rest array<long>")("links")
    path = scratch_path(spark, "weighed-links")
    (aligned.withColumn("_key", F.monotonically_increasing_id()).withColumn("_found", found).drop("links")
     .write.option("compression", "zstd").parquet(path))
    rows = spark.read.parquet(path)
    rest = (rows.select("_key", F.explode("_found.rest").alias("pair")).join(pairs, "pair")
            .groupBy("_key").agg(F.sum("n").alias("_n"), F.count_if("best").alias("_best")))
    return (rows.join(rest, "_key", "left")
            .withColumn("n_best", F.col("_found.n_best") + F.coalesce("_best", F.lit(0)))
            .withColumn("count_sum", F.col("_found.count_sum") + F.coalesce("_n", F.lit(0)))
            .drop("_key", "_found", "_n", "_best"))


def piece_model() -> str:
    """The word-piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row of ``documents``: counts of tokens, groups and links, and a digest of the groups."""
    from sentencepiece import SentencePieceProcessor

    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    path = scratch_path(spark, "aligned-tokens")
    (align_tokens(docs, byte_vocabulary(), piece_model())
     .withColumn("groups_sha256", F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise(""))
     .drop("text", "groups").write.option("compression", "zstd").parquet(path))
    n_b = SentencePieceProcessor(model_file=piece_model()).get_piece_size()
    return weigh_links(spark.read.parquet(path), n_b).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
