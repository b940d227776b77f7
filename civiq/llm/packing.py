"""Packs tokenised documents into as few fixed-length training sequences as it can.

Only the number of pieces of each length reaches the driver, at most one count per length, so
the plan's cost does not depend on the corpus.  The plan follows the linear grouping scheme:
large lengths are rounded up to the longest of their group, with equally many pieces in every
group; a cutting-stock linear program picks how often each combination of groups is used; the
actual pieces take the groups' places, and what is left goes in by best fit, longest first.
Spark numbers the pieces of each length, and a piece's number alone gives its place.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from array import array
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Lengths over this share of a sequence are large.
LARGE = 2 / 5
#: Groups that the large lengths are rounded up to.
GROUPS = 60
#: Words whose ids a task remembers.
REMEMBERED = 600_000

#: The printable sign for each byte in a byte-level vocabulary: visible Latin-1 signs stand for
#: themselves, the others for the signs from 256 on.
_VISIBLE = [b for b in range(256) if 33 <= b < 127 or 161 <= b < 256 and b != 173]
_SIGNS = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(_VISIBLE)))}

_RUNS = regex.compile(r"\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


class WordIds(dict):
    """Token ids (little-endian 32-bit) of blank-separated words.

    The vocabulary drops white space and never joins letters with other signs, so a text's ids
    are those of its words in turn, and most words' ids those of their runs of letters or signs.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.runs = Tokenizer.from_file(path), {}

    def encode(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def run(self, run: str) -> bytes:
        ids = self.runs.get(run)
        if ids is None:
            signs = run.encode().decode("latin-1").translate(_SIGNS)
            ids = self.runs[run] = array("I", [t.id for t in self.tokenizer.model.tokenize(signs)]).tobytes()
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if len(self.runs) >= REMEMBERED:
            self.runs.clear()
        low = word.lower()
        if "'" in word or "<|" in word or not (low.isascii() or (
                max(word) < "\u0250" and "İ" not in word and unicodedata.is_normalized("NFC", word))):
            # contractions, special tokens and letters beyond Latin are left to the tokenizer as a whole
            ids = self.encode(word)
        elif low.isalpha():
            ids = self.run(low)
        elif low[:-1].isalpha():
            ids = self.run(low[:-1]) + self.run(low[-1])
        else:
            ids = b"".join(map(self.run, _RUNS.findall(low)))
        self[word] = ids
        return ids


_VOCABULARIES: dict[str, WordIds] = {}


def _pieces(path: str, capacity: int, end_id: int):
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if path not in _VOCABULARIES:
            _VOCABULARIES[path] = WordIds(path)
        words = _VOCABULARIES[path]
        for batch in batches:
            rows = []
            for doc, text in zip(batch["id"], batch["text"]):
                ids = b"".join([words[w] for w in (text or "").replace("\n", " ").split(" ")]) + end
                for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[start: start + 4 * capacity]
                    rows.append((doc, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32"])
    return pieces


def combinations(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Combinations of sizes and how often to use each, from the linear program rounded down.

    Column generation: start from one size per combination, price sizes by the current basis and
    bring in the best-priced combination until none improves.
    """
    k = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(50 * k):
        prices = np.linalg.solve(basis.T, np.ones(k))
        best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
        for room in range(int(sizes.min()), capacity + 1):
            fits = sizes <= room
            value = np.where(fits, best[np.maximum(room - sizes, 0)] + prices, -1.0)
            pick = int(value.argmax())
            if value[pick] > best[room - 1]:
                best[room], choice[room] = value[pick], pick
            else:
                best[room] = best[room - 1]
        if best[capacity] <= 1 + 1e-7:
            break
        column, room = np.zeros(k), capacity
        while room > 0:
            if choice[room] < 0:
                room -= 1
            else:
                column[choice[room]] += 1
                room -= int(sizes[choice[room]])
        use, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(use, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = column
    use = np.linalg.solve(basis, demand)
    return [(basis[:, i].round().astype(int), int(np.floor(use[i] + 1e-7))) for i in range(k) if use[i] >= 1 - 1e-7]


class _Plan:
    """Sequences in runs of equal content: (first sequence, how many) by free room."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences = capacity, 0
        self.free: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.places: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)  # by length

    def put(self, length: int, first: int, count: int, times: int, room: int) -> int:
        """``times`` pieces of a length into each of ``count`` sequences; the room left in each."""
        self.places[length].append((count * times, first, times, self.capacity - room))
        return room - times * length

    def open(self, count: int) -> int:
        self.sequences += count
        return self.sequences - count

    def best_fit(self, length: int, count: int) -> None:
        while count:
            room = min((r for r in self.free if r >= length), default=self.capacity)
            each = min(room // length, count)
            runs = self.free.get(room)
            if runs:
                first, many = runs.pop()
                if not runs:
                    del self.free[room]
            else:
                many = -(-count // each)
                first = self.open(many)
            take = min(many, count // each)
            if take < many:
                self.free[room].append((first + take, many - take))
            left = self.put(length, first, take, each, room)
            if left:
                self.free[left].append((first, take))
            count -= take * each


def plan_sequences(counts: dict[int, int], capacity: int) -> tuple[dict[int, np.ndarray], int]:
    """Places for ``counts[length]`` pieces of each length, and the number of sequences.

    A length's places are rows (pieces before, first sequence, pieces in each, offset).
    """
    plan, rest = _Plan(capacity), dict(counts)
    large = sorted((n for n in rest if LARGE * capacity < n < capacity), reverse=True)
    if large:
        ends = np.cumsum([rest[n] for n in large])
        group = np.minimum((ends - 1) * GROUPS // ends[-1], GROUPS - 1)
        members = [[n for n, g in zip(large, group) if g == each] for each in np.unique(group)]
        sizes = np.array([m[0] for m in members])
        demand = np.array([sum(rest[n] for n in m) for m in members], float)
        left_lengths = sorted(n for n in rest if rest[n])
        for combination, count in combinations(sizes, demand, capacity):
            runs = [(plan.open(count), count, capacity)]
            slots = np.repeat(np.arange(len(sizes)), combination)
            for i, g in enumerate(slots):
                filled = []
                for first, many, room in runs:
                    while many:
                        if i == len(slots) - 1:  # the last one closes what rounding up left open
                            left = left_lengths[: bisect_right(left_lengths, room)]
                        else:
                            left = [n for n in members[g] if rest[n]][:1]
                        take = min(many, rest[left[-1]]) if left else many
                        if left:
                            room_left = plan.put(left[-1], first, take, 1, room)
                            rest[left[-1]] -= take
                            if not rest[left[-1]]:
                                left_lengths.remove(left[-1])
                        filled.append((first, take, room_left if left else room))
                        first, many = first + take, many - take
                runs = filled
            for first, many, room in runs:
                if room:
                    plan.free[room].append((first, many))
    for length in sorted(rest, reverse=True):
        plan.best_fit(length, rest[length])
    table = {}
    for length, places in plan.places.items():
        rows = np.array(places, np.int64)
        rows[:, 0] = np.cumsum(rows[:, 0]) - rows[:, 0]
        table[length] = rows
    return table, plan.sequences


def _place(table: dict[int, np.ndarray]):
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for length, rows in batch.groupby("length"):
                places, rank = table[length], rows["rank"].to_numpy()
                before, first, times, offset = places[np.searchsorted(places[:, 0], rank, side="right") - 1].T
                out.append(rows.drop(columns="rank").assign(
                    sequence_id=first + (rank - before) // times, offset=offset + (rank - before) % times * length))
            if out:
                yield pd.concat(out)
    return place


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Per piece: ``(id_col, piece, start, length, ids_crc32, sequence_id, offset)``.

    A document is its text's token ids (``vocabulary`` is the path of a word tokenizer's file that
    every executor can read) and ``end_id``; only documents over ``capacity`` ids are cut.  A null
    or empty text is ``end_id`` alone.  Repeated rows are packed each, rows with a null id too.
    Other columns are ignored; an empty table gives no rows.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    pieces = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
              .mapInPandas(_pieces(vocabulary, capacity, end_id),
                           "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint").checkpoint())
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table, _ = plan_sequences(counts, capacity)

    # a length's pieces are numbered in shares, as one length can hold much of the corpus
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(shares)))
    earlier = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy("length", "share").count()
              .select("length", "share", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy("length", "share").orderBy("id", "piece", "ids_crc32")
    ranked = (dealt.withColumn("number", F.row_number().over(within)).join(before, ["length", "share"])
              .select("id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number") - 1).alias("rank")))
    return ranked.mapInPandas(_place(table), "id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
                              "sequence_id bigint, offset bigint").withColumnRenamed("id", id_col)


def word_vocabulary() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), word_vocabulary())
