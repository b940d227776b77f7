"""Text quality by a generalised additive model with pairwise interactions.

A text is described by a few measures.  Boosting goes round the measures again and again and fits
one shallow tree on one measure at a time; its leaves add to that measure's lookup table.  The
pairs of measures that explain most of what is left get a table of two dimensions each.  A score
is the sum of a few table entries, looked up for many texts at once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.llm.labels import held_out, training_sample
from civiq.llm.words import encode
from civiq.session import shared_dir
from civiq.sources.tables import read_table

MEASURES = ("words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "upper", "digits", "signs",
            "beyond_ascii", "lines", "line_length", "distinct_lines", "closed_lines", "signs_per_word")
BINS, ROUNDS, RATE, PAIRS = 32, 200, 0.1, 6


def measure(text: str | None) -> list[float]:
    """The ``MEASURES`` of a whole text; all zero for a null, empty or blank one."""
    data = encode(text)
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, size = len(words), np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, digits = size[65:91].sum(), size[48:58].sum()
    signs = size[33:128].sum() - upper - digits - size[97:123].sum()
    seen = Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    total = len(data)
    return [np.log1p(n), total / n, len(seen) / n ** 0.8, max(seen.values()) / n, sum(map(eq, words, words[1:])) / n,
            upper / total, digits / total, signs / total, size[128:].sum() / total, np.log1p(len(lines)),
            np.log1p(total / len(lines)), len(set(lines)) / len(lines),
            sum(line.rstrip()[-1:] in b".!?" for line in lines) / len(lines), signs / n]


def _measured(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "measures": [list(map(float, measure(t))) for t in batch["text"]]})


class AdditiveModel:
    """Lookup tables by measure and by pair of measures, whose entries add up to the log-odds."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        share = (labels.sum() + 1) / (len(labels) + 2)
        self.start = float(np.log(share / (1 - share)))
        self.edges = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) if len(c) else np.empty(0) for c in rows.T]
        self.single = [np.zeros(BINS) for _ in self.edges]
        self.double: dict[tuple[int, int], np.ndarray] = {}
        if 0 < labels.sum() < len(labels):
            self._fit(self._bins(rows), labels.astype(float))

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, c, side="right") for e, c in zip(self.edges, rows.T)], axis=1)

    @staticmethod
    def _leaves(gradient: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
        """The best cut along each axis of a histogram: value of every cell, and the gain."""
        values = np.zeros_like(gradient)
        if gradient.ndim == 1:
            g, w = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1]
            rest, more = gradient.sum() - g, weight.sum() - w
            gain = g ** 2 / (w + 1) + rest ** 2 / (more + 1)
            cut = int(gain.argmax())
            values[: cut + 1], values[cut + 1:] = g[cut] / (w[cut] + 1), rest[cut] / (more[cut] + 1)
            return values, float(gain[cut])
        g, w = gradient.cumsum(0).cumsum(1), weight.cumsum(0).cumsum(1)
        parts = []
        for t in (g, w):
            a = t[:-1, :-1]
            parts.append((a, t[:-1, -1:] - a, t[-1:, :-1] - a, t[-1, -1] - t[:-1, -1:] - t[-1:, :-1] + a))
        gain = sum(a ** 2 / (b + 1) for a, b in zip(*parts))
        i, j = np.unravel_index(int(gain.argmax()), gain.shape)
        one, two, three, four = (float(a[i, j] / (b[i, j] + 1)) for a, b in zip(*parts))
        values[: i + 1, : j + 1], values[: i + 1, j + 1:] = one, two
        values[i + 1:, : j + 1], values[i + 1:, j + 1:] = three, four
        return values, float(gain[i, j])

    def _fit(self, bins: np.ndarray, labels: np.ndarray) -> None:
        total = np.full(len(labels), self.start)

        def left() -> tuple[np.ndarray, np.ndarray]:
            p = 1 / (1 + np.exp(-total))
            return labels - p, p * (1 - p)

        for _ in range(ROUNDS):
            for k, table in enumerate(self.single):
                gradient, weight = left()
                values, _ = self._leaves(np.bincount(bins[:, k], gradient, BINS), np.bincount(bins[:, k], weight, BINS))
                table += RATE * values
                total += RATE * values[bins[:, k]]

        def square(a: int, b: int) -> tuple[np.ndarray, float]:
            cell, (gradient, weight) = bins[:, a] * BINS + bins[:, b], left()
            return self._leaves(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (gradient, weight)))

        pairs = sorted(combinations(range(len(self.single)), 2), key=lambda p: -square(*p)[1])[:PAIRS]
        self.double = {p: np.zeros((BINS, BINS)) for p in pairs}
        for _ in range(ROUNDS // 4):
            for (a, b), table in self.double.items():
                values, _ = square(a, b)
                table += RATE * values
                total += RATE * values[bins[:, a], bins[:, b]]

    def score(self, rows: np.ndarray) -> np.ndarray:
        bins = self._bins(rows)
        total = self.start + sum(t[bins[:, k]] for k, t in enumerate(self.single))
        total = total + sum(t[bins[:, a], bins[:, b]] for (a, b), t in self.double.items())
        return 1 / (1 + np.exp(-total))


def _scored(model: AdditiveModel):
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"id": batch["id"], "score": model.score(np.stack(batch["measures"]))})
    return scored


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", folds: int = 3, fold: int = 1) -> DataFrame:
    """Per row of ``docs``: ``(id_col, held_out, score, predicted)``, the score from 0 to 1.

    The model learns from up to ``labels.SAMPLE`` labelled rows outside the held-out fold, and
    from their texts alone.  Null and empty texts are scored too; without usable labels every
    score is one half.  Repeated rows are scored each; other columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measured = (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
                .mapInPandas(_measured, "id bigint, measures array<double>").checkpoint())
    sample = training_sample(labels, id_col, label_col, folds, fold)
    rows = measured.dropDuplicates(["id"]).join(sample, "id").select("measures", "label").collect()
    model = AdditiveModel(np.array([r[0] for r in rows], float).reshape(len(rows), len(MEASURES)),
                          np.array([r[1] for r in rows], int))
    return (measured.mapInPandas(_scored(model), "id bigint, score double")
            .select(F.col("id").alias(id_col), held_out("id", folds, fold).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the ``documents`` table, learned from ``labels``."""
    return score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
