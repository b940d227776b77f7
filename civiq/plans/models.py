"""Regression models for ticket durations and wine quality, on Spark ML.

* Forest: bagged trees, all features split candidates, squared-error splitting,
  seeded bagging (see :mod:`civiq.plans.forest`).
* Boosting: squared loss at learning rate 0.1, starting from the mean label (see
  :mod:`civiq.plans.boosting`).
* Elastic net: ``LinearRegression`` without standardisation.  Spark scales the L2
  term by the label's deviation, so ``alpha, l1_ratio`` map to
  ``l1 = alpha·l1_ratio``, ``l2 = alpha·(1 - l1_ratio)·stddev_pop(y)``,
  ``regParam = l1 + l2``, ``elasticNetParam = l1 / (l1 + l2)``.

A fitted bundle is one ``PipelineModel``: the encoder stages followed by the
regressor (and, for boosting, the stage that adds the mean back), so scoring
applies the saved encoder and never refits it.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq.plans.boosting import Combinations, fit_trees
from civiq.plans.features import fit_encoder
from civiq.plans.forest import fit_bagged_trees
from civiq.schema import CATEGORICAL_COLUMNS

LABEL = "duration"

#: The forest the tuned search settled on: 100 trees, depth 6, 10 rows per leaf.
FOREST_PARAMS = {"num_trees": 100, "max_depth": 6, "min_leaf": 10}
BOOSTING_PARAMS = {"num_rounds": 100, "max_depth": 3, "min_leaf": 1}
FOREST_SEED = 2023


def regression_metrics(df: DataFrame, label: str = "true", prediction: str = "predicted",
                       with_count: str | None = None) -> DataFrame:
    """One row: mse, rmse, mae, r2 = 1 - SSE/SST (SST around the label mean; 1.0
    for a perfect fit of a constant label, 0.0 for any other fit of one), and
    optionally the row count.  One aggregate pass."""
    err = F.col(label) - F.col(prediction)
    agg = df.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("_sse"),
                 (F.var_pop(F.col(label)) * F.count(F.col(label))).alias("_sst"),
                 F.count(F.lit(1)).alias("_n"))
    r2 = (F.when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
           .otherwise(F.lit(1.0) - F.col("_sse") / F.col("_sst")))
    extra = [F.col("_n").alias(with_count)] if with_count else []
    return agg.select("mse", F.sqrt("mse").alias("rmse"), "mae", r2.alias("r2"), *extra)


def forest_estimator(num_trees: int = 100, max_depth: int = 6, min_leaf: int = 10,
                     seed: int = FOREST_SEED, label: str = LABEL) -> RandomForestRegressor:
    return RandomForestRegressor(
        featuresCol="features", labelCol=label, predictionCol="prediction",
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
        featureSubsetStrategy="all", impurity="variance", subsamplingRate=1.0,
        bootstrap=True, maxBins=32, seed=seed)


def fit_forest(train_rows: DataFrame, encoder: PipelineModel | None = None,
               **params) -> PipelineModel:
    """Encoder (fitted on ``train_rows`` unless given) plus forest, as one bundle."""
    encoder = encoder or fit_encoder(train_rows)
    p = {**FOREST_PARAMS, **params}
    model = fit_bagged_trees(train_rows, encoder, p["max_depth"], p["min_leaf"], p["num_trees"], LABEL, FOREST_SEED)
    return PipelineModel(stages=[*encoder.stages, model])


def combination_stats(rows: DataFrame, columns=CATEGORICAL_COLUMNS, extra_keys=(),
                      label: str = LABEL) -> DataFrame:
    """One row per distinct feature combination: ``_w`` (rows), ``_mean`` (label
    mean) and ``_sse`` (squared deviations around that mean)."""
    return rows.groupBy(*columns, *extra_keys).agg(
        F.count(F.lit(1)).cast("double").alias("_w"),
        F.avg(label).alias("_mean"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sse"))


def add_mean_stage(mean: float) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, _centred + CAST({mean!r} AS DOUBLE) AS prediction FROM __THIS__")


def fit_boosting(train_rows: DataFrame, encoder: PipelineModel | None = None,
                 **params) -> PipelineModel:
    """Encoder plus boosted trees started from the mean training duration."""
    encoder = encoder or fit_encoder(train_rows)
    rows = Combinations(encoder, combination_stats(train_rows))
    p = {**BOOSTING_PARAMS, **params}
    model = fit_trees(train_rows.sparkSession, rows, p["max_depth"], p["min_leaf"], p["num_rounds"])
    return PipelineModel(stages=[*encoder.stages, model, add_mean_stage(rows.start(rows.weight))])


def elastic_net_params(label_std: float, alpha: float = 0.5, l1_ratio: float = 0.5) -> dict:
    """Spark ``LinearRegression`` settings for the objective
    (1/2n)·Σ(y - b - x·w)² + alpha·l1_ratio·|w|₁ + ½·alpha·(1 - l1_ratio)·|w|²."""
    l1 = alpha * l1_ratio
    l2 = alpha * (1.0 - l1_ratio) * label_std
    reg = l1 + l2
    return {"regParam": reg, "elasticNetParam": (l1 / reg) if reg > 0 else 0.0}


def fit_elastic_net(df: DataFrame, features, label: str, alpha: float = 0.5,
                    l1_ratio: float = 0.5) -> PipelineModel:
    """Assembler plus elastic-net linear regression on unscaled features."""
    std = df.agg(F.stddev_pop(label)).first()[0] or 0.0
    assembler = VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="keep")
    lr = LinearRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                          standardization=False, fitIntercept=True, maxIter=2000, tol=1e-12,
                          **elastic_net_params(float(std), alpha, l1_ratio))
    model = lr.fit(assembler.transform(df))
    return PipelineModel(stages=[assembler, model])


def select_by_median(importances) -> list[bool]:
    """Keep a feature when its importance is at least the median importance; when
    over half the importances are 0 the median is 0 and every feature is kept."""
    import statistics
    values = [float(v) for v in importances]
    if not values:
        return []
    median = statistics.median(values)
    return [v >= median for v in values]


def regressor_of(bundle: PipelineModel):
    """The fitted regressor stage of a bundle."""
    from pyspark.ml.regression import (
        GBTRegressionModel,
        LinearRegressionModel,
        RandomForestRegressionModel,
    )
    kinds = (RandomForestRegressionModel, GBTRegressionModel, LinearRegressionModel)
    return next(s for s in bundle.stages if isinstance(s, kinds))


def predict(bundle: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` to every row; a shuffle-free, per-row transform."""
    return bundle.transform(rows)
