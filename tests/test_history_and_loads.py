"""Continuing loads, ticket histories, stored summaries and forecasts."""

from __future__ import annotations

import os
import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from civiq.functions import local_day
from civiq.operators import history
from civiq.plans import daily, summaries
from civiq.plans.ingest import ingest, read_store
from civiq.session import scratch_path
from civiq.sources.snapshots import SnapshotTable
from civiq.sources.tables import read_table, table_path
from tests.oracle import assert_matches


def same(a, b) -> bool:
    return a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_loads_carry_on_wherever_they_stopped(spark, sf0001):
    feed, base = read_table(spark, sf0001, "ticket_feed"), table_path(sf0001, "ticket_store")
    open_store = lambda root, buckets: SnapshotTable(spark, root, base=base, buckets=buckets)
    root = scratch_path(spark, "stopped")
    assert daily.load_waiting_days(spark, feed, open_store(root, 5), last_day=date(2023, 8, 20)) > 0
    # a run that stopped after its merge and before its ledger entry
    ingest(spark, feed.filter(local_day("fetched_at") <= F.lit(date(2023, 9, 10))), open_store(root, 5))
    daily.load_waiting_days(spark, feed, open_store(root, 5), days_at_once=60)
    assert daily.load_waiting_days(spark, feed, open_store(root, 5)) == 0
    ledger = daily.read_ledger(spark, open_store(root, 5)).drop("version")
    assert_matches(ledger, sf0001, daily.CONTINUE_DAILY_LOADS_SQL)
    once = open_store(scratch_path(spark, "once"), 40)
    daily.load_waiting_days(spark, feed, once, days_at_once=1000)
    assert same(read_store(open_store(root, 5)), read_store(once))
    assert_matches(read_store(once), sf0001, daily.FEED_BUCKET_REWRITE_SQL)


def test_periods_of_a_ticket_that_changes_all_the_time(spark):
    rnd, start = random.Random(4), datetime(2023, 7, 1, tzinfo=timezone.utc)
    rows = [(rnd.choice(["a", "A ", "b"]), rnd.choice("xyz"), start + timedelta(hours=rnd.randint(0, 300)), i) for i in range(1500)]
    feed = spark.createDataFrame([(k, s, f"{t:%Y-%m-%d %H:%M:%S}+00", i) for k, s, t, i in rows + rows[:50]],
                                 "ticket_id string, state string, last_activity string, seq bigint")
    store = spark.createDataFrame([("a", "z", "2023-07-05 00:00:00+00")], "ticket_id string, state string, last_activity string")
    expected = []
    for key in "AB":
        own = sorted([(t, 1, i, s) for k, s, t, i in rows if k.strip().upper() == key] + [(start + timedelta(days=4), 0, 0, "z")] * (key == "A"))
        changes = [v for n, v in enumerate(own) if n == 0 or own[n - 1][3] != v[3]]
        expected += [(key, n, v[3], v[0].timestamp(), changes[n + 1][0].timestamp() if n + 1 < len(changes) else None)
                     for n, v in enumerate(changes)]
    found = history.state_periods(history.ticket_versions(feed, store)).select(
        "norm_key", "period_no", "state", F.unix_micros("from_at") / 1e6, F.unix_micros("to_at") / 1e6)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_summaries_answer_within_their_errors(spark, sf001):
    feed, root = read_table(spark, sf001, "ticket_feed"), scratch_path(spark, "test-summaries")
    summaries.summarise_new_days(spark, feed.filter(local_day("fetched_at") <= F.lit(date(2023, 10, 1))), root)
    old = summaries.read_summaries(spark, root).collect()
    summaries.summarise_new_days(spark, feed.union(feed.limit(200)), root)
    now = summaries.read_summaries(spark, root)
    assert all(r in now.collect() for r in old) and now.select("day").distinct().count() == now.count() > len(old)
    rows = {}
    for r in feed.select("seq", local_day("fetched_at").alias("day"), F.upper(F.rtrim("ticket_id")).alias("key"), F.when(
            F.col("state") == history.RESOLVED_STATE, summaries.duration_hours(*map(summaries.parse_instant, ("timestamp", "last_activity")))
            ).alias("hours")).collect():
        rows[r["seq"]] = r
    for r in summaries.activity_over_ranges(now).collect():
        mine = [x for x in rows.values() if r["last_day"] - timedelta(days=r["days"]) < x["day"] <= r["last_day"]]
        n = len({x["key"] for x in mine} - {None})
        assert abs(r["approx_tickets"] - n) <= (0.05 * n if n >= 20 else 1)
        hours = sorted(x["hours"] for x in mine if x["hours"] is not None)
        assert r["resolved_rows"] == len(hours)
        for p, value in ((0.5, r["median_hours"]), (0.9, r["p90_hours"])):
            if not hours:
                assert value is None
                continue
            ranks = [i for i, h in enumerate(hours, 1) if h == value]
            slack = 0.01 * len(hours) + 1
            assert ranks and ranks[0] - slack <= p * len(hours) <= ranks[-1] + slack
