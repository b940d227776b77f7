"""Queries over training-run records (``run_id, model_name, run_name, status,
start_time, params, metrics, registered_versions``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S


def metric(name: str) -> F.Column:
    """Value of the first metric called ``name`` (null when absent)."""
    return F.try_element_at(F.filter("metrics", lambda m: m["key"] == F.lit(name)), F.lit(1))["value"]


def params_map(col: str = "params") -> F.Column:
    """Key/value array as a map; a repeated key keeps its last value."""
    arr = F.col(col)
    last_only = F.filter(arr, lambda x, i: ~F.exists(
        F.slice(arr, i + 2, F.greatest(F.size(arr), F.lit(1))),
        lambda y: y["key"] == x["key"]))
    return F.map_from_entries(last_only)


def run_metrics_table(runs: DataFrame) -> DataFrame:
    """One row per run and recorded metric, with the run's parameters as a map."""
    return runs.select(
        "run_id", "model_name", "run_name", "status", "start_time",
        params_map().alias("params"), F.explode("metrics").alias("m")
    ).select("run_id", "model_name", "run_name", "status", "start_time",
             F.col("m.key").alias("metric"), F.col("m.value").alias("value"), "params")


def best_run_per_model(runs: DataFrame) -> DataFrame:
    """Per model, the finished run with the lowest recorded RMSE (ties: earlier
    start, then smaller run id).  A grouped ``min`` of a struct: one partial row
    per model per task."""
    scored = (runs.filter(F.col("status") == "FINISHED")
                  .withColumn("_rmse", metric("rmse"))
                  .filter(F.col("_rmse").isNotNull()))
    best = scored.groupBy("model_name").agg(F.min(F.struct(
        F.col("_rmse").alias("rmse"), "start_time", "run_id", "run_name",
        metric("r2").alias("r2"))).alias("b"))
    return best.select("model_name", "b.run_id", "b.run_name", "b.rmse", "b.r2")


def latest_model_version(runs: DataFrame) -> DataFrame:
    """Per registered model, its greatest version and the run that registered it."""
    versions = runs.select("model_name", "run_id", "run_name",
                           F.explode("registered_versions").alias("version"))
    best = versions.groupBy("model_name").agg(
        F.max(F.struct("version", "run_id", "run_name")).alias("b"))
    return best.select("model_name", "b.version", "b.run_id", "b.run_name")


def double_registered(runs: DataFrame) -> DataFrame:
    """Runs that registered their model two or more times."""
    return runs.filter(F.size("registered_versions") >= 2).select(
        "run_id", "model_name", F.array_sort("registered_versions").alias("versions"))


# ---------------------------------------------------------------- reference SQL

_RMSE = "list_filter(metrics, lambda m: m.key = 'rmse')[1].value"
_R2 = "list_filter(metrics, lambda m: m.key = 'r2')[1].value"

BEST_RUN_PER_MODEL_SQL = f"""
SELECT model_name, run_id, run_name, rmse, r2 FROM (
  SELECT model_name, run_id, run_name, {_RMSE} AS rmse, {_R2} AS r2,
         row_number() OVER (PARTITION BY model_name ORDER BY {_RMSE}, start_time, run_id) AS rn
  FROM model_runs WHERE status = 'FINISHED' AND {_RMSE} IS NOT NULL) WHERE rn = 1
"""

LATEST_MODEL_VERSION_SQL = """
SELECT model_name, version, run_id, run_name FROM (
  SELECT model_name, v AS version, run_id, run_name,
         row_number() OVER (PARTITION BY model_name ORDER BY v DESC, run_id DESC, run_name DESC) AS rn
  FROM model_runs, unnest(registered_versions) AS t(v)) WHERE rn = 1
"""

DOUBLE_REGISTERED_RUNS_SQL = """
SELECT run_id, model_name, list_sort(registered_versions) AS versions
FROM model_runs WHERE len(registered_versions) >= 2
"""

RUN_METRICS_TABLE_SQL = f"""
SELECT run_id, model_name, run_name, status, {S.utc('start_time')} AS start_time,
       m.key AS metric, m.value AS value,
       map_from_entries(list_filter(params, lambda x, i:
         NOT list_contains(list_transform(params[i + 1:], lambda y: y.key), x.key))) AS params
FROM model_runs, unnest(metrics) AS t(m)
"""


# ------------------------------------------------------ jobs over a data folder

def _runs(spark, data_dir):
    from civiq.sources.tables import read_table
    return read_table(spark, data_dir, "model_runs")


def run_metrics_table_job(spark, data_dir: str) -> DataFrame:
    return run_metrics_table(_runs(spark, data_dir))


def best_run_per_model_job(spark, data_dir: str) -> DataFrame:
    return best_run_per_model(_runs(spark, data_dir))


def latest_model_version_job(spark, data_dir: str) -> DataFrame:
    return latest_model_version(_runs(spark, data_dir))


def double_registered_runs(spark, data_dir: str) -> DataFrame:
    return double_registered(_runs(spark, data_dir))
