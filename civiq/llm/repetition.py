"""Stretches of words that repeat with a fixed period, such as a phrase said over and over.

The words of a text form a suffix array with ranks and common-prefix lengths.  Where two suffixes
``d`` words apart share exactly ``d`` words, a square (a phrase of ``d`` words, twice) ends that
cannot be moved to the right.  Every stretch of suffixes with a common prefix of ``d`` words is
split in two; those in the smaller part look up whether the suffix ``d`` words before or after is
in the other part.  A square found so is moved to the left as far as its period holds, which gives
the whole run.  No tree is built, and all texts of a batch are handled together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.llm.words import chunks, mix

#: Suffixes looked up at once.
_LOOKUPS = 1 << 21


def _rank_levels(first: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """Ranks (from 1) of the 1, 2, 4, ... words from each place on, until all differ; the last entry is 0.

    ``first`` ranks the words, no two texts sharing one, and ``end`` is where each place's text ends.
    """
    n, levels, step = len(first), [np.append(first, 0)], 1
    places = np.arange(n)
    while levels[-1].max(initial=0) < n:
        ranks, after = levels[-1], places + step
        key = ranks[:-1] * (n + 1) + np.where(after < end, ranks[np.minimum(after, n)], 0)
        levels.append(np.append(np.unique(key, return_inverse=True)[1] + 1, 0))
        step *= 2
    return levels


def _common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words from places ``a`` and ``b`` on are the same, or how many before them."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        shift = -length - (1 << k) if back else length
        x, y = a + shift, b + shift
        same = (x >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])
        length += same.astype(np.int64) << k
    return length


def _reach(common: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest places before ``at`` with a value not above its own, and after with one below."""
    least, n = [common], len(common)
    while 2 << (len(least) - 1) <= n:
        half = 1 << (len(least) - 1)
        least.append(np.minimum(least[-1][:-half], least[-1][half:]))
    before, after, depth = at.copy(), at + 1, common[at]
    for k in range(len(least) - 1, -1, -1):
        size, last = 1 << k, len(least[k]) - 1
        start = before - size
        before -= size * ((start >= 0) & (least[k][np.maximum(start, 0)] > depth))
        after += size * ((after <= last) & (least[k][np.minimum(after, last)] >= depth))
    return before - 1, after


def find_runs(words: np.ndarray, bounds: np.ndarray, least_words: int, least_times: int) -> np.ndarray:
    """Rows ``(start, length, period)`` of all runs, by start and period.

    ``words`` numbers the words of all texts and ``bounds`` says where texts begin (one more at the end).
    """
    n, sizes = len(words), np.diff(bounds)
    text = np.repeat(np.arange(len(sizes)), sizes)
    ranks = np.unique(text * (words.max(initial=0) + 1) + words, return_inverse=True)[1] + 1
    levels = _rank_levels(ranks, np.repeat(bounds[1:], sizes))
    rank = np.append(levels[-1][:-1] - 1, -1)
    suffix = np.empty(n, np.int64)
    suffix[rank[:-1]] = np.arange(n)
    common = np.append(0, _common(levels, suffix[:-1], suffix[1:]))

    split = np.flatnonzero(common)
    low, high = _reach(common, split)
    low = np.maximum(low, 0)
    smaller_left = split - low <= high - split
    begin, stop = np.where(smaller_left, low, split), np.where(smaller_left, split, high)
    other, other_stop = np.where(smaller_left, split, low), np.where(smaller_left, high, split)
    squares, total = [np.empty((0, 2), np.int64)], np.cumsum(stop - begin)
    at = 0
    while at < len(split):
        upto = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + _LOOKUPS, side="right")))
        size = (stop - begin)[at:upto]
        node = np.repeat(np.arange(at, upto), size)
        here = suffix[np.arange(size.sum()) + np.repeat(begin[at:upto] - (np.cumsum(size) - size), size)]
        depth = common[split[node]]
        for start, partner in ((here, np.minimum(here + depth, n)), (here - depth, here - depth)):
            there = np.where(partner >= 0, rank[partner], -1)
            found = (there >= other[node]) & (there < other_stop[node])
            squares.append(np.stack([start[found], depth[found]], axis=1))
        at = upto

    start, period = np.concatenate(squares).T
    earlier = _common(levels, start, start + period, back=True)
    length = 2 * period + earlier
    start = start - earlier
    order = np.lexsort((period, length, start))
    start, length, period = start[order], length[order], period[order]
    # a run also repeats with multiples of its period
    single = np.append(True, (np.diff(start) != 0) | (np.diff(length) != 0))[: len(start)]
    kept = single & (length >= np.maximum(least_words, least_times * period))
    runs = np.stack([start, length, period], axis=1)[kept]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _may_repeat(words: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Which texts hold some ``size`` words twice; no other text can have a run."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(len(bounds) - 1, bool)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = text[:n] == text[size - 1:]
    sums = text[:n].astype(np.uint64)
    for i in range(size):
        sums = mix(sums + words[i: i + n].astype(np.uint64))
    sums, text = sums[inside], text[:n][inside]
    order = np.argsort(sums)
    again = order[1:][sums[order][1:] == sums[order][:-1]]
    return np.bincount(text[again], minlength=len(bounds) - 1) > 0


def _runs_of_texts(texts: list[bytes], least_words: int, least_times: int) -> Iterator[tuple]:
    split, numbers = [t.split() for t in texts], {}
    words = np.array([numbers.setdefault(w, len(numbers)) for t in split for w in t], np.int64)
    bounds = np.cumsum([0] + [len(t) for t in split])
    again = min(max(least_words, least_times * q) - q for q in range(1, least_words + 1))
    chosen = _may_repeat(words, bounds, max(again, 1))
    some = np.flatnonzero(chosen)
    runs = np.empty((0, 3), np.int64)
    if len(some):
        sizes = np.diff(bounds)
        runs = find_runs(words[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[some])), least_words, least_times)
    first = np.append(0, np.cumsum(np.where(chosen, np.diff(bounds), 0)))
    places = np.searchsorted(runs[:, 0], first)
    for i, t in enumerate(split):
        own = runs[places[i]: places[i + 1]] - [first[i], 0, 0] if chosen[i] else runs[:0]
        if len(own):
            change = np.zeros(len(t) + 1, np.int64)
            np.add.at(change, own[:, 0] + own[:, 2], 1)
            np.add.at(change, own[:, 0] + own[:, 1], -1)
            t = [t[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        yield own[:, 0], own[:, 1], own[:, 2], b" ".join(t).decode("utf-8", "surrogatepass")


def periodic_runs(docs: DataFrame, text_col: str = "text", least_words: int = 6, least_times: int = 4) -> DataFrame:
    """``docs`` with ``runs`` (an array of ``start, length, period``) and ``collapsed`` for each text.

    A run is a stretch of at least ``least_words`` words in which words ``period`` apart are equal,
    that holds its period ``least_times`` times (two or more) and cannot be extended; its smallest
    period counts.  Words are what stands between spaces, tabs and line ends, numbered from 0.
    ``collapsed`` joins the words by one space, each run cut to its first period.  Null and empty
    texts have no runs and an empty ``collapsed``.  Rows are treated each for itself, so repeated
    rows, null ids and other columns stay as they are; columns named like the new ones are replaced.
    """
    schema = "start array<long>, length array<long>, period array<long>, collapsed string"

    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [row for _, texts in chunks(batch) for row in _runs_of_texts(texts, least_words, least_times)]
            yield pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])

    result = docs.withColumn("_found", F.pandas_udf(found, schema)(F.col(text_col).cast("string")))
    return (result.withColumn("runs", F.arrays_zip("_found.start", "_found.length", "_found.period"))
            .withColumn("collapsed", F.col("_found.collapsed")).drop("_found"))


def run_report(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per row: the number of runs, the longest one, and digests of all runs and the collapsed text.

    Of runs of equal length the first one counts as longest, then the one of the smaller period.
    """
    found = periodic_runs(docs)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("less"), r["start"].alias("start"), r["period"].alias("period"))))
    return (found.withColumn("_longest", longest).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), F.col("_longest.start"), (-F.col("_longest.less")).alias("length"),
        F.col("_longest.period"), F.floor(-1000 * F.col("_longest.less") / F.col("_longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(listed, lambda r: F.concat(r, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256")))
