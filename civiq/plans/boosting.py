"""Squared-loss boosting over categories, on sums instead of rows.

Every feature is an indicator of a category, so split gains and leaf values depend on a row only
through its combination of categories.  Spark reduces the table to one row per combination and fold;
their number is bounded by the vocabulary that the model holds anyway, not by the table.  All fits of a search
share these rows: they are sent to the executors once, and each fit is a task of its own.

Ensembles start from the mean label, and every tree counts by the learning rate, the first one
included.  A fitted ensemble is handed to Spark ML in the form in which Spark saves boosted trees, so
scoring, saving and importances are Spark's own.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.plans.features import encoder_feature_names, feature_indices
from civiq.session import scratch_path

LEARNING_RATE = 0.1
#: A split must lower the squared error per row by more than rounding does.
_LEAST_GAIN = 1e-10

#: A tree's nodes, numbered by level; ``child`` is the first of two, or -1.
NODES = "tree int, id int, weight double, total double, squares double, gain double, feature int, child int"


class Combinations:
    """Combinations of categories with their weight, mean label and squared deviations."""

    def __init__(self, encoder: PipelineModel, stats: DataFrame):
        """``stats`` comes from :func:`civiq.plans.models.combination_stats`, with a ``fold`` or without."""
        fold = F.col("fold") if "fold" in stats.columns else F.lit(-1)
        rows = encoder.transform(stats).select(feature_indices(encoder).alias("ones"), "_w", "_mean", "_sse", fold.alias("fold")).toPandas()
        self.features = len(encoder_feature_names(encoder))
        self.ones = np.full((len(rows), max(map(len, rows["ones"]), default=0)), -1)
        for i, ones in enumerate(rows["ones"]):
            self.ones[i, : len(ones)] = ones
        self.weight, self.mean, self.spread, self.fold = (rows[c].to_numpy(float) for c in ("_w", "_mean", "_sse", "fold"))

    def start(self, weight: np.ndarray) -> float:
        return float(np.average(self.mean, weights=weight)) if weight.sum() else 0.0


def grow_tree(ones: np.ndarray, features: int, weight: np.ndarray, error: np.ndarray, depth: int,
              least: float) -> tuple[list[list], np.ndarray]:
    """One regression tree on ``error``: its nodes by level, and the leaf value of every row.

    A node is ``[weight, sum, sum of squares, gain, feature, first child]``; rows with the feature go
    to the second child.  Rows of no weight are only sorted into leaves.
    """
    nodes, value = [], np.zeros(len(error))
    place, open_ = np.zeros(len(error), np.int64), 1  # each row's node among those of the level
    rows, has = np.nonzero(ones >= 0)[0], ones[ones >= 0]
    for level in range(depth + 1):
        inside = place >= 0
        total, sums, squares = (np.bincount(place[inside], (weight * x)[inside], open_) for x in (np.ones(len(error)), error, error ** 2))
        best, gain = np.zeros(open_, np.int64), np.full(open_, -np.inf)
        if level < depth and len(rows):
            here = place[rows] >= 0
            cell = place[rows[here]] * features + has[here]
            w, s = (np.bincount(cell, x[rows[here]], open_ * features).reshape(open_, features) for x in (weight, weight * error))
            rest, left = total[:, None] - w, sums[:, None] - s
            with np.errstate(divide="ignore", invalid="ignore"):
                gains = (s * s / w + left * left / rest - (sums ** 2 / total)[:, None]) / total[:, None]
            gains[~((w >= least) & (rest >= least))] = -np.inf
            best = gains.argmax(axis=1)
            gain = gains[np.arange(open_), best]
        split = gain > _LEAST_GAIN
        child = len(nodes) + open_ + 2 * (np.cumsum(split) - 1)
        for i in range(open_):
            nodes.append([total[i], sums[i], squares[i], gain[i], int(best[i]), int(child[i])] if split[i]
                         else [total[i], sums[i], squares[i], -1.0, -1, -1])
        mean = np.divide(sums, total, out=np.zeros(open_), where=total > 0)
        ends = inside & ~split[place]
        value[ends] = mean[place[ends]]
        right = (ones == best[place][:, None]).any(axis=1)
        place = np.where(inside & ~ends, 2 * (np.cumsum(split) - 1)[place] + right, -1)
        open_ = 2 * int(split.sum())
        if not open_:
            break
    return nodes, value


def boost(rows: Combinations, weight: np.ndarray, depth: int, min_leaf: int, rounds: int) -> Iterator[tuple[list[list], np.ndarray]]:
    """After each round, its tree and all predictions so far."""
    predicted = np.full(len(weight), rows.start(weight))
    for _ in range(rounds):
        nodes, value = grow_tree(rows.ones, rows.features, weight, rows.mean - predicted, depth, max(min_leaf, 1) - 0.5)
        predicted = predicted + LEARNING_RATE * value
        yield nodes, predicted


def fold_errors(spark: SparkSession, rows: Combinations, candidates: list[tuple[int, int, int]]) -> dict[tuple, list[float]]:
    """The squared error per held-out row of each candidate (depth, minimum leaf, rounds) by fold.

    One fit per depth, minimum leaf and fold serves all numbers of rounds.
    """
    sizes: dict[tuple[int, int], set[int]] = {}
    for depth, leaf, rounds in candidates:
        sizes.setdefault((depth, leaf), set()).add(rounds)
    fits = [(*shape, float(fold)) for shape in sizes for fold in np.unique(rows.fold)]
    shared = spark.sparkContext.broadcast(rows)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = shared.value
        for batch in batches:
            for depth, leaf, fold in batch.itertuples(index=False):
                held = rows.fold == fold
                wanted, out = sizes[(depth, leaf)], []
                for n, (_, predicted) in enumerate(boost(rows, np.where(held, 0.0, rows.weight), depth, leaf, max(wanted)), 1):
                    if n in wanted:
                        errors = rows.weight * (rows.mean - predicted) ** 2 + rows.spread
                        out.append((depth, leaf, n, fold, float(errors[held].sum() / rows.weight[held].sum())))
                yield pd.DataFrame(out, columns=["depth", "leaf", "rounds", "fold", "mse"])

    found = (spark.createDataFrame(fits, "depth int, leaf int, fold double").repartition(len(fits))
             .mapInPandas(fit, "depth int, leaf int, rounds int, fold double, mse double").collect())
    errors: dict[tuple, list[float]] = {c: [] for c in candidates}
    for r in sorted(found, key=lambda r: r["fold"]):
        errors[(r["depth"], r["leaf"], r["rounds"])].append(r["mse"])
    return errors


def node_rows(tree: int, nodes: list[list]) -> list[tuple]:
    """The nodes of :func:`grow_tree` as rows of ``NODES``."""
    return [(int(tree), i, *map(float, node[:4]), *node[4:]) for i, node in enumerate(nodes)]


def load_ensemble(kind: type, nodes: DataFrame, features: int, weights: list[float], own: dict | None = None, **params):
    """Trees with rows of ``NODES`` as a Spark ML model of the given class.  It has the parameters
    ``own`` for itself and shares the others with its trees."""
    spark = nodes.sparkSession

    def described(name: str, params: dict, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.regression.{name}", "timestamp": int(time.time() * 1000),
                           "sparkVersion": spark.version, "uid": f"{name}_{uuid.uuid4().hex[:12]}", "defaultParamMap": {},
                           "paramMap": {"featuresCol": "features", "impurity": "variance", **params}, "numFeatures": features, **more})

    mean = F.when(F.col("weight") > 0, F.col("total") / F.col("weight")).otherwise(0.0)
    impurity = F.when(F.col("weight") > 0, F.greatest(F.col("squares") / F.col("weight") - mean * mean, F.lit(0.0))).otherwise(0.0)
    inner = F.col("feature") >= 0
    split = F.struct(F.col("feature").alias("featureIndex"),
                     F.when(inner, F.array(F.lit(0.5))).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
                     F.lit(-1).alias("numCategories"))
    node = F.struct("id", mean.alias("prediction"), impurity.alias("impurity"), F.array("weight", "total", "squares").alias("impurityStats"),
                    F.col("weight").cast("bigint").alias("rawCount"), "gain", F.col("child").alias("leftChild"),
                    F.when(inner, F.col("child") + 1).otherwise(-1).alias("rightChild"), split.alias("split"))

    path = scratch_path(spark, "trees")
    spark.createDataFrame([(described(kind.__name__, params | (own or {}), numTrees=len(weights)),)], "value string").coalesce(1).write.text(f"{path}/metadata")
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    spark.createDataFrame([(i, described("DecisionTreeRegressionModel", params), w) for i, w in enumerate(weights)],
                          "_1 int, _2 string, _3 double").coalesce(1).write.parquet(f"{path}/treesMetadata")
    return kind.load(path)


def fit_trees(spark: SparkSession, rows: Combinations, depth: int, min_leaf: int, rounds: int) -> GBTRegressionModel:
    """Boosted trees on all rows, as a Spark ML model that predicts the distance from the mean label."""
    nodes = [row for number, (tree, _) in enumerate(boost(rows, rows.weight, depth, min_leaf, rounds)) for row in node_rows(number, tree)]
    return load_ensemble(GBTRegressionModel, spark.createDataFrame(nodes, NODES).coalesce(1), rows.features, [LEARNING_RATE] * rounds,
                         predictionCol="_centred", maxDepth=depth)
