"""Documents that hold passages of benchmark items, also with edits.

An item is filed under its short character pieces, many of which survive typos, changed words and
shifts.  Pieces that a text shares with an item at about the same distances place a window; rare
pieces weigh more.  What a window must share is set below what edits of a fifth of all characters
leave.  An exact edit distance of the passage then decides.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.session import shared_dir
from civiq.sources.tables import read_table

#: Items sent to the executors at once; more items take more passes over the documents.
ITEMS = 5000
#: Fewest words of an item.
LEAST_WORDS = 5
#: Characters of a piece, for items of at least so many characters.
PIECES = {5: 80, 4: 0}
#: Share of an item's pieces that are filed, the rarest first, and the fewest of an item.
FILED, LEAST_FILED = 0.5, 60
#: Share of an item's filed weight that a window must hold, and how far apart (in characters) its
#: pieces may have moved.
HELD, MOVED = 0.15, 16
#: Characters handled at once; longer single texts are handled alone.
_CHUNK = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SLOTS = 20


def _signs(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _pieces(signs: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all pieces of ``size`` characters."""
    out = np.zeros(max(0, len(signs) - size + 1), np.uint64)
    for i in range(size):
        out *= _BASE
        out += signs[i: i + len(out)]
    return out * _BASE


def passage_distance(pattern: str, text: str) -> int:
    """Smallest edit distance between ``pattern`` and any passage of ``text`` (bit-parallel)."""
    masks: dict[str, int] = defaultdict(int)
    for i, sign in enumerate(pattern):
        masks[sign] |= 1 << i
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = score
    for sign in text:
        eq = masks.get(sign, 0)
        diagonal = (((eq & up) + up) ^ up) | eq | down
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
        score += bool(plus & top) - bool(minus & top)
        best = min(best, score)
        plus, minus = plus << 1, minus << 1
        up, down = (minus | ~(diagonal | plus)) & full, plus & diagonal & full
    return best


class _Index:
    """Where pieces of one size stand in the items."""

    def __init__(self, items: list[np.ndarray], numbers: list[int], size: int):
        self.size = size
        pieces = [_pieces(items[n], size) for n in numbers]
        every, n = np.concatenate(pieces), np.array([len(p) for p in pieces])
        item, place = np.repeat(numbers, n), np.concatenate([np.arange(m) for m in n])
        _, which, times = np.unique(every, return_inverse=True, return_counts=True)
        rarest = np.lexsort((place, times[which], item))
        rank = np.arange(len(every)) - np.repeat(np.cumsum(n) - n, n)
        filed = rarest[rank < np.repeat(np.maximum(np.minimum(n, LEAST_FILED), n * FILED), n)]
        filed = filed[np.argsort(every[filed], kind="stable")]
        self.item, self.place = item[filed], place[filed]
        self.known, self.first, self.times = np.unique(every[filed], return_index=True, return_counts=True)
        self.weight = np.clip(20 * (np.log(len(every) / self.times) - 6), 1, 255).astype(np.int64)
        self.least = HELD * np.bincount(self.item, np.repeat(self.weight, self.times), minlength=len(items))
        slots = (self.known >> np.uint64(64 - _SLOTS)).astype(np.int64)
        self.slot = np.searchsorted(slots, np.arange((1 << _SLOTS) + 1)).astype(np.int32)
        self.used = np.diff(self.slot) > 0
        self.deepest = int(np.diff(self.slot).max())

    def windows(self, signs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items, and the places of ``signs`` from which ``2 * MOVED`` characters on they may start."""
        pieces = _pieces(signs, self.size)
        slot = (pieces >> np.uint64(64 - _SLOTS)).astype(np.int64)
        some = np.flatnonzero(self.used[slot])
        at, known = [some[:0]], [some[:0]]
        for deep in range(self.deepest):
            found = self.slot[slot[some]] + deep
            inside = found < self.slot[slot[some] + 1]
            some, found = some[inside], found[inside]
            same = self.known[found] == pieces[some]
            at.append(some[same])
            known.append(found[same])
        at, known = np.concatenate(at), np.concatenate(known)
        times = self.times[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        before = int(self.place.max()) // MOVED + 1
        strips = before + len(signs) // MOVED + 2
        strip = (np.repeat(at, times) - self.place[entry]) // MOVED + before
        shared = np.sort((self.item[entry] * strips + strip) << 8 | np.repeat(self.weight[known], times))
        if not len(shared):
            return shared, shared
        keys = shared >> 8
        starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys, held = keys[starts], np.add.reduceat(shared & 255, starts)
        both = held.copy()  # an item's pieces may lie on both sides of a border between strips
        both[:-1] += np.where(np.diff(keys) == 1, held[1:], 0)
        keys = keys[both >= self.least[keys // strips]]
        return keys // strips, (keys % strips - before) * MOVED


class _Items:
    def __init__(self, items: list[tuple[int, str]], percent: int):
        self.percent = percent
        plain = [(i, t.lower().split()) for i, t in items]
        self.items = [(i, " ".join(w)) for i, w in plain if len(w) >= LEAST_WORDS]
        signs, self.indexes, below = [_signs(t) for _, t in self.items], [], np.inf
        for size, least in PIECES.items():
            numbers = [n for n, s in enumerate(signs) if least <= len(s) < below]
            below = least
            if numbers:
                self.indexes.append(_Index(signs, numbers, size))

    def found(self, texts: list[str]) -> dict[tuple[int, int], int]:
        """Distance by text number and item id, of all passages within reach."""
        out: dict[tuple[int, int], int] = {}
        ends = np.cumsum([len(t) + 1 for t in texts])
        signs = _signs("\n".join(texts))
        for index in self.indexes:
            for number, start in zip(*(a.tolist() for a in index.windows(signs))):
                item, passage = self.items[number]
                slack = len(passage) * self.percent // 100
                low, high = start - slack, start + 2 * MOVED + len(passage) + slack
                for row in range(int(np.searchsorted(ends, max(0, low), side="right")), len(texts)):
                    begin = int(ends[row]) - len(texts[row]) - 1
                    if begin >= high:
                        break
                    window = texts[row][max(0, low - begin): high - begin]
                    if len(window) < len(passage) - slack or out.get((row, item)) == 0:
                        continue
                    distance = 0 if passage in window else passage_distance(passage, window)
                    if distance * 100 <= len(passage) * self.percent:
                        out[row, item] = min(distance, out.get((row, item), distance))
        return out


def _search(items: _Items):
    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["id"].to_numpy(), [" ".join(t.lower().split()) if t else "" for t in batch["text"]]
            ends, rows = np.cumsum([len(t) for t in texts]), []
            for some in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(ends // _CHUNK)) + 1):
                if len(some):
                    found = items.found([texts[row] for row in some])
                    rows += [(ids[some[row]], item, distance) for (row, item), distance in found.items()]
            yield pd.DataFrame(rows, columns=["id", "item_id", "distance"])
    return search


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", percent: int = 20) -> DataFrame:
    """``(id_col, item_id, distance)`` of every document and item whose passage it holds.

    Texts are compared in lower case with white space as one blank; a passage counts up to an
    edit distance of ``percent`` % of the item's length.  Items without an id or with under
    ``LEAST_WORDS`` words identify nothing and match nothing; null or empty texts neither.
    Repeated documents are reported each.  Other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    items = (benchmark.select(F.col(item_col).cast("bigint").alias("item"), F.col(item_text_col).cast("string").alias("text"))
             .filter("item is not null and text is not null"))
    blocks = max(1, -(-items.count() // ITEMS))
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    parts = []
    for block in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        parts.append(texts.mapInPandas(_search(_Items([tuple(r) for r in some], percent)),
                                       "id bigint, item_id bigint, distance int"))
    return reduce(DataFrame.unionByName, parts).withColumnRenamed("id", id_col)


def leaked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` that hold passages of ``benchmark`` items."""
    return benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
