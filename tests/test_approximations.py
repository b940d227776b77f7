"""Approximate queries checked against exact answers within their stated error."""

from __future__ import annotations

import os

from civiq.operators import feed
from civiq.plans import training


def test_approx_tickets_per_day(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    exact = {r["fetch_day"]: r["n_tickets"] for r in feed.delta_size_per_day_job(spark, d).collect()}
    approx = {r["fetch_day"]: r["approx_tickets"] for r in feed.approx_tickets_per_day_job(spark, d).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_duration_quantiles(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    values = sorted(r["duration"] for r in training.training_table_hours(spark, d).collect())
    n = len(values)
    got = sorted((r["p"], r["value"]) for r in training.approx_duration_quantiles(spark, d).collect())
    assert [p for p, _ in got] == [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    for (p, v), (_, nxt) in zip(got, got[1:] + [(1.0, float("inf"))]):
        assert v in values and v <= nxt
        lo = sum(1 for x in values if x < v)
        hi = sum(1 for x in values if x <= v)
        assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
