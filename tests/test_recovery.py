"""Rows with missing keys, interrupted writes and late data."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from civiq.operators import feed
from civiq.operators.ordering import prior_running_max
from civiq.plans.ingest import advance_checkpoint, ingest, load_day, read_checkpoint, read_store
from civiq.plans.registry import ModelRegistry
from civiq.session import scratch_path
from civiq.sources.snapshots import SnapshotTable
from civiq.sources.tables import read_table, table_path


def test_paging_returns_rows_with_missing_keys(spark):
    at = "2023-08-01 00:00:00+00"
    rows = spark.createDataFrame([(1, None, at), (2, None, at), (3, "a", at), (4, "b", at)],
                                 "seq bigint, ticket_id string, last_activity string")
    seen, after = [], None
    for _ in range(4):
        row = feed.next_batch(rows, after, cap=1).first()
        seen.append(row["seq"])
        after = (datetime(2023, 8, 1), row["ticket_id"], row["seq"])
    assert seen == [1, 2, 3, 4]
    assert feed.next_batch(rows, after, cap=1).count() == 0


def test_running_maximum_of_no_rows(spark):
    rows = spark.createDataFrame([], "k string, o bigint, v bigint")
    assert prior_running_max(rows, "k", "o", "v", "m").count() == 0


def test_interrupted_version_can_be_written_again(spark):
    table = SnapshotTable(spark, scratch_path(spark, "retry"), key="id")
    broken = spark.range(4).selectExpr("if(id = 3, raise_error('stop'), id) AS id")
    with pytest.raises(Exception, match="stop"):
        table.write(broken, 1)
    assert table.versions() == []
    table.write(spark.range(4), 1)
    assert table.versions() == [1] and table.read().count() == 4
    with pytest.raises(FileExistsError):
        table.write(spark.range(4), 1)


def test_checkpoint_never_moves_back(spark):
    table = SnapshotTable(spark, scratch_path(spark, "late"), key="id")
    for version, day in ((1, 28), (2, 8)):
        table.write(spark.range(1), version)
        advance_checkpoint(spark, table, version, datetime(2023, 12, day))
    assert read_checkpoint(spark, table).first()[0] == datetime(2023, 12, 28)


def test_daily_runs_equal_one_run(spark, sf0001):
    feed, base = read_table(spark, sf0001, "ticket_feed"), table_path(sf0001, "ticket_store")
    # made up for the test: a row of the first days that lands on the last one
    late = feed.filter("seq = 5").withColumn("fetched_at", F.lit("2023-12-31 12:00:00").cast("timestamp"))
    feed = feed.filter("seq <> 5").unionByName(late)
    daily, once = (SnapshotTable(spark, scratch_path(spark, name), base=base) for name in ("daily", "once"))
    for day in (date(2023, 9, 1), date(2023, 11, 1), date(2023, 12, 31)):
        assert load_day(spark, feed, daily, day) is not None
        assert load_day(spark, feed, daily, day) is None
    ingest(spark, feed, once)
    found, expected = (read_store(t) for t in (daily, once))
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0
    assert daily.versions() == [1, 2, 3]


def test_small_load_writes_only_changed_tickets(spark, sf0001):
    table = SnapshotTable(spark, scratch_path(spark, "small"), base=table_path(sf0001, "ticket_store"))
    feed = read_table(spark, sf0001, "ticket_feed")
    ingest(spark, feed, table)
    before, row = table.read().count(), feed.join(table.read().select("ticket_id"), "ticket_id", "left_semi").limit(1)
    result = ingest(spark, row.select(*feed.columns).withColumn("seq", F.lit(10 ** 9)), table)
    assert table.read_changes(result.version).count() <= 1
    assert table.versions() == [1, 2] and table.read().count() == before
    old, new = (table.listing(v) for v in (1, 2))
    assert len(new["written"]) <= 1
    assert {b for b in old["folders"] if old["folders"][b] != new["folders"][b]} == set(new["written"])


def test_changes_can_take_a_key_away(spark):
    table = SnapshotTable(spark, scratch_path(spark, "gone"))
    rows = lambda *r: spark.createDataFrame(list(r), "ticket_id string, n int")
    table.write(rows(("a", 1), ("a", 2), ("b", 1), (None, 0)), 1)
    table.write_changes(rows(("A ", 3)), 2, keys=rows(("A", 0), ("b", 0)).select("ticket_id"))
    table.write_changes(rows(("b", 4), ("b", 5)), 3)
    read = lambda v: sorted(r["n"] for r in table.read(v).collect())
    assert (read(1), read(2), read(3)) == ([0, 1, 1, 2], [0, 3], [0, 3, 4, 5])


def test_an_interrupted_save_leaves_its_number_to_the_next(spark):
    registry = ModelRegistry(spark, scratch_path(spark, "models"))
    bundle = PipelineModel(stages=[SQLTransformer(statement="SELECT *, 1 AS prediction FROM __THIS__")])
    assert registry.save("m", bundle, {"inputs": []}) == 1

    class Broken:
        def save(self, path):
            bundle.save(path)
            raise RuntimeError("stop")

    with pytest.raises(RuntimeError, match="stop"):
        registry.save("m", Broken(), {"inputs": []})
    assert registry.latest("m") == 1 and registry.save("m", bundle, {"inputs": [1]}) == 2
    loaded, signature, version = registry.load("m")
    assert (signature, version) == ({"inputs": [1]}, 2) and loaded.transform(spark.range(1)).first()["prediction"] == 1
