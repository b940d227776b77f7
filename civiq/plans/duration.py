"""Ticket time-to-resolution models: fit, tune, evaluate, record, save and score.

Training rows come from :mod:`civiq.plans.training`; tickets are split 70/30 by
hash order before anything is fitted or tuned, and the encoder is fitted on
train rows only.  Bundles are saved in a :class:`ModelRegistry`, run records
are appended to a Parquet table, and scoring always loads a saved bundle.
"""

from __future__ import annotations

import hashlib
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.plans import models
from civiq.plans.features import encoder_feature_names, fit_encoder, vocabulary
from civiq.plans.registry import ModelRegistry, check_signature, signature_of
from civiq.plans.splits import assign_folds, split_by_ticket
from civiq.plans.training import training_table_hours
from civiq.schema import CATEGORICAL_COLUMNS
from civiq.session import shared_dir

FOREST_NAME = "ticket_duration_rf"
BOOSTING_NAME = "ticket_duration_gbt"
KEYS = ["ticket_id", "label_pos"]


def workspace(spark: SparkSession, data_dir: str) -> str:
    """Shared folder holding the model registry and run records for one data set."""
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/duration-{tag}"


def registry(spark: SparkSession, data_dir: str) -> ModelRegistry:
    return ModelRegistry(spark, f"{workspace(spark, data_dir)}/models")


def split_rows(spark: SparkSession, data_dir: str):
    """(train rows, test rows) of the hours training table, split by ticket.

    The split rows are written once, as fitting and scoring read them many times."""
    shared_dir(spark)
    keep = ["ticket_id", "label_pos", "type", "district", "province", "duration"]
    rows = split_by_ticket(training_table_hours(spark, data_dir)).select(*keep, "split").checkpoint()
    return (rows.filter(F.col("split") == "train").select(*keep),
            rows.filter(F.col("split") == "test").select(*keep))


def holdout(bundle: PipelineModel, test: DataFrame) -> DataFrame:
    """``ticket_id, label_pos, true, predicted`` for the held-out rows."""
    return models.predict(bundle, test).select(
        *KEYS, F.col("duration").alias("true"), F.col("prediction").alias("predicted"))


def append_run(spark: SparkSession, data_dir: str, model_name: str, params: dict,
               metrics_row, run_day=None) -> DataFrame:
    """Append one run record ``<model>-<YYYY-MM-DD>`` and return it.  Earlier
    records are never rewritten (Parquet append)."""
    day = run_day or date.today()
    record = spark.createDataFrame(
        [(f"{model_name}-{day:%Y-%m-%d}", model_name, {k: str(v) for k, v in params.items()},
          float(metrics_row["rmse"]), float(metrics_row["mae"]), float(metrics_row["r2"]))],
        "run_name string, model_name string, params map<string,string>, rmse double, mae double, r2 double")
    path = f"{workspace(spark, data_dir)}/runs"
    record.coalesce(1).write.mode("append").parquet(path)
    return record


def forest_run_params(max_depth=6, min_leaf=10, num_trees=100) -> dict:
    return {"criterion": "squared_error", "max_depth": max_depth,
            "min_samples_leaf": min_leaf, "n_estimators": num_trees}


# ------------------------------------------------------ jobs over a data folder

def fit_duration_forest(spark, data_dir: str) -> DataFrame:
    """The forest the search settled on (100 trees, depth 6, 10 rows per leaf),
    predicting the held-out rows."""
    train, test = split_rows(spark, data_dir)
    return holdout(models.fit_forest(train), test)


def fit_duration_boosting(spark, data_dir: str) -> DataFrame:
    """100 depth-3 boosted trees at learning rate 0.1, predicting held-out rows."""
    train, test = split_rows(spark, data_dir)
    return holdout(models.fit_boosting(train, num_rounds=100, max_depth=3, min_leaf=1), test)


def holdout_prediction_sample(spark, data_dir: str, n: int = 10) -> DataFrame:
    return fit_duration_forest(spark, data_dir).orderBy(*KEYS).limit(n)


def baseline_metrics(spark, data_dir: str) -> DataFrame:
    """Hold-out error of predicting the training mean: the bar to beat."""
    train, test = split_rows(spark, data_dir)
    mean, n_train = train.agg(F.avg("duration"), F.count(F.lit(1))).first()
    scored = test.select(F.col("duration").alias("true"),
                         F.lit(mean).cast("double").alias("predicted"))
    return models.regression_metrics(scored, with_count="n_test").select(
        "mse", "rmse", "mae", "r2", F.lit(n_train).cast("bigint").alias("n_train"), "n_test")


def importance_table(spark: SparkSession, bundle: PipelineModel) -> DataFrame:
    """``feature_name, importance, selected`` with selected = importance at least
    the median importance (so when most importances are 0, all are kept)."""
    names = encoder_feature_names(bundle)
    imp = [float(x) for x in models.regressor_of(bundle).featureImportances.toArray()]
    keep = models.select_by_median(imp)
    return spark.createDataFrame(list(zip(names, imp, keep)),
                                 "feature_name string, importance double, selected boolean")


def select_features_median(spark, data_dir: str) -> DataFrame:
    train, _ = split_rows(spark, data_dir)
    return importance_table(spark, models.fit_forest(train))


def retrain_on_selected_features(spark, data_dir: str) -> DataFrame:
    """Refit the forest on the median-selected features only and compare."""
    train, test = split_rows(spark, data_dir)
    encoder = fit_encoder(train)
    full = models.fit_forest(train, encoder=encoder)
    imp = models.regressor_of(full).featureImportances.toArray()
    selected = [i for i, keep in enumerate(models.select_by_median(imp)) if keep]
    slicer = VectorSlicer(inputCol="features", outputCol="_selected", indices=selected)
    est = models.forest_estimator(**models.FOREST_PARAMS)
    est.setFeaturesCol("_selected")
    sliced_train = slicer.transform(encoder.transform(train))
    reduced = PipelineModel(stages=[*encoder.stages, slicer, est.fit(sliced_train)])
    m_all = models.regression_metrics(holdout(full, test)).first()
    m_sel = models.regression_metrics(holdout(reduced, test)).first()
    return spark.createDataFrame(
        [(len(imp), len(selected), m_all["rmse"], m_sel["rmse"], m_all["r2"], m_sel["r2"])],
        "n_features_all int, n_features_selected int, rmse_all double, rmse_selected double, "
        "r2_all double, r2_selected double")


def record_run_evaluation(spark, data_dir: str, run_day=None) -> DataFrame:
    train, test = split_rows(spark, data_dir)
    m = models.regression_metrics(holdout(models.fit_forest(train), test)).first()
    return append_run(spark, data_dir, FOREST_NAME, forest_run_params(), m, run_day)


def save_and_reload_model(spark, data_dir: str) -> DataFrame:
    """Save the fitted forest bundle as a new version, then load the newest
    committed version in a new session and predict the held-out rows."""
    train, test = split_rows(spark, data_dir)
    bundle = models.fit_forest(train)
    reg = registry(spark, data_dir)
    name = f"{FOREST_NAME}_untuned"  # scoring takes the newest tuned model
    reg.save(name, bundle, signature_of(train, CATEGORICAL_COLUMNS))
    fresh = spark.newSession()
    loaded, sig, version = ModelRegistry(fresh, reg.root).load(name)
    scored = models.predict(loaded, check_signature(test, sig))
    return scored.select(*KEYS, F.lit(version).alias("version"), F.col("prediction").alias("predicted"))


def grid_search_forest(spark, data_dir: str) -> DataFrame:
    from civiq.plans.tuning import search_forest
    train, _ = split_rows(spark, data_dir)
    table, _, _ = search_forest(train, assign_folds(training_table_hours(spark, data_dir)))
    return table


def grid_search_boosting(spark, data_dir: str) -> DataFrame:
    from civiq.plans.tuning import search_boosting
    train, _ = split_rows(spark, data_dir)
    table, _, _ = search_boosting(train, assign_folds(training_table_hours(spark, data_dir)))
    return table


def _train(spark, data_dir: str, kind: str, run_day=None, candidates=None):
    from civiq.plans.tuning import search_boosting, search_forest
    train, test = split_rows(spark, data_dir)
    rows = training_table_hours(spark, data_dir)
    search = search_forest if kind == "forest" else search_boosting
    _, best, bundle = search(train, assign_folds(rows), candidates)
    metrics = models.regression_metrics(holdout(bundle, test)).first()
    name = FOREST_NAME if kind == "forest" else BOOSTING_NAME
    # a scoring request names every category of the training table
    names = [r["feature_name"] for r in vocabulary(rows).orderBy("feature_index").collect()]
    run_name = f"{name}-{(run_day or date.today()):%Y-%m-%d}"
    version = registry(spark, data_dir).save(
        name, bundle, signature_of(train, CATEGORICAL_COLUMNS) | {"request_inputs": names}, run_name=run_name)
    (importance_table(spark, bundle).filter("selected").select(
        F.lit(run_name).alias("run_name"), F.lit(version).alias("version"), "feature_name", "importance")
     .coalesce(1).write.mode("append").parquet(selected_features_path(spark, data_dir)))
    size_key = "num_trees" if kind == "forest" else "num_rounds"
    params = (forest_run_params(best["max_depth"], best["min_leaf"], best[size_key]) if kind == "forest"
              else {"max_depth": best["max_depth"], "min_samples_leaf": best["min_leaf"],
                    "n_estimators": best[size_key], "learning_rate": 0.1})
    append_run(spark, data_dir, name, params, metrics, run_day)
    n_train, n_test = train.count(), test.count()
    row = (best["max_depth"], best["min_leaf"], best[size_key], float(best["cv_mse"]),
           float(metrics["rmse"]), float(metrics["mae"]), float(metrics["r2"]), n_train, n_test)
    return row, bundle, size_key


def selected_features_path(spark: SparkSession, data_dir: str) -> str:
    """Folder of the features that each training run found at least of median importance."""
    return f"{workspace(spark, data_dir)}/selected-features"


def train_duration_forest(spark, data_dir: str, run_day=None, candidates=None) -> DataFrame:
    """Tune by 5-fold search (over ``candidates``, the whole grid unless given), refit,
    evaluate on held-out tickets, save the bundle as a new version, append a run record
    and report the features of at least median importance."""
    row, _, key = _train(spark, data_dir, "forest", run_day, candidates)
    return spark.createDataFrame([row], f"max_depth int, min_leaf int, {key} int, cv_mse double, "
                                        "rmse double, mae double, r2 double, n_train bigint, n_test bigint")


def train_duration_boosting(spark, data_dir: str, run_day=None, candidates=None) -> DataFrame:
    """As :func:`train_duration_forest`, with boosted trees."""
    row, _, key = _train(spark, data_dir, "boosting", run_day, candidates)
    return spark.createDataFrame([row], f"max_depth int, min_leaf int, {key} int, cv_mse double, "
                                        "rmse double, mae double, r2 double, n_train bigint, n_test bigint")


def latest_bundle(spark, data_dir: str, name: str = FOREST_NAME):
    """The newest committed bundle of ``name``, training one first if the
    registry holds none."""
    reg = registry(spark, data_dir)
    if reg.latest(name) is None:
        _train(spark, data_dir, "forest" if name == FOREST_NAME else "boosting")
    return reg.load(name)


def score_tickets_latest_model(spark, data_dir: str) -> DataFrame:
    """Score every training row with the newest saved forest and its saved encoder, and print the first
    ten pairs of actual and predicted durations."""
    bundle, sig, _ = latest_bundle(spark, data_dir, FOREST_NAME)
    rows = check_signature(training_table_hours(spark, data_dir), sig)
    scored = models.predict(bundle, rows).select(
        *KEYS, F.col("duration").alias("true"), F.col("prediction").alias("predicted"))
    scored.orderBy(*KEYS).show(10, truncate=False)
    return scored


def standardize_and_encode(spark, data_dir: str) -> DataFrame:
    """Days training rows with the encoder and the reopen-count scaler fitted on
    train tickets only, applied to both sides; the fitted preprocessing is saved
    as a registry version."""
    from pyspark.ml.feature import SQLTransformer

    from civiq.plans.features import feature_indices
    from civiq.plans.training import training_table
    from civiq.sources.tables import read_table
    rows = split_by_ticket(training_table(read_table(spark, data_dir, "ticket_store"), "days"))
    train = rows.filter(F.col("split") == "train")
    mean, std = train.agg(F.avg("count_reopen"), F.stddev_pop("count_reopen")).first()
    mean = float(mean or 0.0)
    std = float(std) if std else 1.0
    scaler = SQLTransformer(statement=(
        f"SELECT *, (CAST(count_reopen AS DOUBLE) - CAST({mean!r} AS DOUBLE)) / "
        f"CAST({std!r} AS DOUBLE) AS reopen_scaled FROM __THIS__"))
    encoder = fit_encoder(train)
    prep = PipelineModel(stages=[*encoder.stages, scaler])
    registry(spark, data_dir).save("ticket_duration_days_preprocessing", prep,
                                   signature_of(rows, [*CATEGORICAL_COLUMNS, "count_reopen"]))
    return prep.transform(rows).select(
        *KEYS, "split", feature_indices(encoder).alias("feature_indices"), "reopen_scaled", "duration")


# ---------------------------------------------------------------- reference SQL

def _baseline_sql() -> str:
    from civiq.plans.splits import _split_sql, _tt
    return f"""
WITH sp AS ({_split_sql(_tt(), 2023, (3, 10))}),
m AS (SELECT avg(duration) AS mu, count(*) AS n_train FROM sp WHERE split = 'train'),
t AS (SELECT duration AS y, (SELECT mu FROM m) AS p FROM sp WHERE split = 'test'),
agg AS (SELECT avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae, sum((y - p) * (y - p)) AS sse,
               var_pop(y) * count(y) AS sst, count(*) AS n_test FROM t)
SELECT mse, sqrt(mse) AS rmse, mae,
       CASE WHEN sst = 0 THEN CASE WHEN sse = 0 THEN 1.0 ELSE 0.0 END ELSE 1 - sse / sst END AS r2,
       (SELECT n_train FROM m) AS n_train, n_test
FROM agg
"""


def _standardize_sql() -> str:
    from civiq.plans.splits import _split_sql
    from civiq.plans.training import TRAINING_TABLE_DAYS_SQL
    return f"""
WITH sp AS ({_split_sql(TRAINING_TABLE_DAYS_SQL, 2023, (3, 10))}),
tr AS (SELECT * FROM sp WHERE split = 'train'),
pairs AS (
  SELECT DISTINCT 0 AS col_no, type AS value FROM tr
  UNION SELECT DISTINCT 1, district FROM tr
  UNION SELECT DISTINCT 2, province FROM tr),
numbered AS (SELECT *, row_number() OVER (PARTITION BY col_no ORDER BY value) - 1 AS position FROM pairs),
sizes AS (SELECT col_no, count(*) AS size FROM numbered GROUP BY col_no),
offsets AS (SELECT col_no, coalesce(sum(size) OVER (ORDER BY col_no ROWS BETWEEN UNBOUNDED PRECEDING
                                                     AND 1 PRECEDING), 0) AS off FROM sizes),
v AS (SELECT col_no, value, CAST(position + off AS INTEGER) AS fi FROM numbered JOIN offsets USING (col_no)),
sc AS (SELECT avg(count_reopen) AS mu, CASE WHEN stddev_pop(count_reopen) = 0 OR stddev_pop(count_reopen) IS NULL
                                          THEN 1.0 ELSE stddev_pop(count_reopen) END AS sd FROM tr)
SELECT sp.ticket_id, sp.label_pos, sp.split,
       list_sort(list_filter([vt.fi, vd.fi, vp.fi], lambda x: x IS NOT NULL)) AS feature_indices,
       (sp.count_reopen - (SELECT mu FROM sc)) / (SELECT sd FROM sc) AS reopen_scaled, sp.duration
FROM sp
LEFT JOIN v vt ON vt.col_no = 0 AND vt.value = sp.type
LEFT JOIN v vd ON vd.col_no = 1 AND vd.value = sp.district
LEFT JOIN v vp ON vp.col_no = 2 AND vp.value = sp.province
"""


BASELINE_METRICS_SQL = _baseline_sql()
STANDARDIZE_AND_ENCODE_SQL = _standardize_sql()
