"""Model building blocks against closed forms and brute force on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from civiq.plans import models
from civiq.plans.features import fit_encoder


def test_regression_metrics(spark):
    df = spark.createDataFrame([(3.0, 2.0), (5.0, 5.0), (7.0, 8.0), (9.0, 11.0)], "true double, predicted double")
    m = models.regression_metrics(df).first()
    assert m["mse"] == pytest.approx(1.5) and m["rmse"] == pytest.approx(1.224745, abs=1e-6)
    assert m["mae"] == pytest.approx(1.0) and m["r2"] == pytest.approx(0.7)
    const = spark.createDataFrame([(2.0, 2.0), (2.0, 2.0)], "true double, predicted double")
    assert models.regression_metrics(const).first()["r2"] == 1.0


def test_median_selection():
    assert models.select_by_median([0, 0, 0, 0.4, 0.6]) == [True] * 5
    assert models.select_by_median([0.1, 0.2, 0.3, 0.4]) == [False, False, True, True]


@pytest.mark.parametrize("alpha,ratio", [(0.5, 0.5), (0.2, 0.9)])
def test_elastic_net_one_feature_closed_form(spark, alpha, ratio):
    rnd = random.Random(1)
    xs = [rnd.uniform(0, 10) for _ in range(200)]
    ys = [3.0 + 0.8 * x + rnd.gauss(0, 1) for x in xs]
    df = spark.createDataFrame(list(zip(xs, ys)), "x double, y double")
    fitted = models.regressor_of(models.fit_elastic_net(df, ["x"], "y", alpha, ratio))
    x, y = np.array(xs), np.array(ys)
    c = np.mean((x - x.mean()) * (y - y.mean()))
    slope = np.sign(c) * max(abs(c) - alpha * ratio, 0) / (x.var() + alpha * (1 - ratio))
    assert fitted.coefficients[0] == pytest.approx(slope, rel=1e-4, abs=1e-6)
    assert fitted.intercept == pytest.approx(y.mean() - slope * x.mean(), rel=1e-4, abs=1e-6)


def test_elastic_net_matches_coordinate_descent(spark):
    rnd = np.random.default_rng(5)
    X = rnd.normal(size=(300, 4)) * np.array([1.0, 10.0, 0.1, 3.0]) + np.array([5, 50, 1, 0])
    y = X @ np.array([0.5, -0.05, 2.0, 0.0]) + rnd.normal(size=300)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(X, y)],
                               "a double, b double, c double, d double, y double")
    fitted = models.regressor_of(models.fit_elastic_net(df, ["a", "b", "c", "d"], "y", 0.5, 0.5))
    # brute-force coordinate descent on the stated objective
    l1 = l2 = 0.25
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.zeros(4)
    for _ in range(20000):
        old = w.copy()
        for j in range(4):
            r = yc - Xc @ w + Xc[:, j] * w[j]
            c = Xc[:, j] @ r / len(y)
            w[j] = np.sign(c) * max(abs(c) - l1, 0) / (Xc[:, j] @ Xc[:, j] / len(y) + l2)
        if np.max(np.abs(w - old)) < 1e-13:
            break
    assert np.allclose(fitted.coefficients.toArray(), w, rtol=1e-4, atol=1e-6)


def _category_rows(spark, n=400, seed=11):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        t, d = rnd.choice("abcd"), rnd.choice("xyz")
        base = {"a": 5, "b": 20, "c": 40, "d": 10}[t] + {"x": 0, "y": 15, "z": 30}[d]
        rows.append((f"k{i}", 0, t, d, "p", base + rnd.gauss(0, 5)))
    return spark.createDataFrame(rows, "ticket_id string, label_pos int, type string, district string, "
                                       "province string, duration double")


def test_boosting_equals_single_trees_on_rows(spark):
    """Each round as a tree of its own on the rows' errors; all trees count by 0.1, from the mean on."""
    rows = _category_rows(spark)
    encoder = fit_encoder(rows)
    bundle = models.fit_boosting(rows, encoder=encoder, num_rounds=6, max_depth=3, min_leaf=4)
    data = encoder.transform(rows).select("ticket_id", "duration", "features")
    data = data.withColumn("f", F.lit(rows.agg(F.avg("duration")).first()[0]))
    for _ in range(6):
        data = data.withColumn("error", F.col("duration") - F.col("f")).persist()
        tree = DecisionTreeRegressor(labelCol="error", maxDepth=3, minInstancesPerNode=4, predictionCol="step").fit(data)
        data = tree.transform(data).withColumn("f", F.col("f") + 0.1 * F.col("step")).drop("step")
    expected = {r["ticket_id"]: r["f"] for r in data.collect()}
    got = {r["ticket_id"]: r["prediction"] for r in models.predict(bundle, rows).collect()}
    assert got.keys() == expected.keys() and all(abs(got[k] - expected[k]) < 1e-6 for k in got)
    importances = models.regressor_of(bundle).featureImportances.toArray()
    assert importances.sum() == pytest.approx(1.0) and importances.min() >= 0


def test_boosting_scores_unseen_categories_and_one_row(spark):
    rows = _category_rows(spark, n=1)
    other = rows.withColumn("type", F.lit("never seen"))
    for given in (rows, other):
        assert models.predict(models.fit_boosting(rows, num_rounds=2), given).first()["prediction"] == rows.first()["duration"]


def test_forest_predicts_within_label_range_and_beats_mean(spark):
    rows = _category_rows(spark, seed=12)
    bundle = models.fit_forest(rows)
    pred = models.predict(bundle, rows)
    lo, hi = rows.agg(F.min("duration"), F.max("duration")).first()
    p_lo, p_hi = pred.agg(F.min("prediction"), F.max("prediction")).first()
    assert lo <= p_lo and p_hi <= hi
    scored = pred.select(F.col("duration").alias("true"), F.col("prediction").alias("predicted"))
    assert models.regression_metrics(scored).first()["r2"] > 0.5
