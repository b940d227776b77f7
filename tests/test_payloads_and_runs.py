"""Serving payloads and run records on small made-up rows."""

from __future__ import annotations

import math
from civiq.operators.runs import latest_model_version, run_metrics_table


def requests(spark):
    # made-up serving requests: a good one, a reordered one with an extra name,
    # one with NaN, a truncated one, a null one and one with a short data row
    rows = [
        (1, "m", '{"columns": ["a", "b"], "data": [[1.0, 2.0], [3.0, 4.0]]}'),
        (2, "m", '{"columns": ["b", "a", "zz"], "data": [[2.0, 1.0, 9.0]]}'),
        (3, "m", '{"columns": ["a", "b"], "data": [[NaN, 2.0]]}'),
        (4, "m", '{"columns": ["a", "b"], "data": [[1.0, 2'),
        (5, "m", None),
        (6, "m", '{"columns": ["a"], "data": [[1.0], [1.0, 2.0]]}'),
    ]
    return spark.createDataFrame(rows, "request_id long, model_name string, payload string")


def test_run_records(spark):
    runs = spark.createDataFrame([
        ("r1", "m", "m-2023-05-01", "FINISHED", None,
         [("depth", "2"), ("depth", "6")], [("rmse", 1.0), ("r2", 0.5)], [1, 2]),
        ("r2", "m", "m-2023-05-02", "FAILED", None, [], [], [3]),
    ], "run_id string, model_name string, run_name string, status string, start_time timestamp, "
       "params array<struct<key:string,value:string>>, metrics array<struct<key:string,value:double>>, "
       "registered_versions array<bigint>")
    flat = run_metrics_table(runs).collect()
    assert len(flat) == 2 and flat[0]["params"] == {"depth": "6"}
    latest = latest_model_version(runs).first()
    assert (latest["version"], latest["run_id"]) == (3, "r2")
