"""The training and scoring jobs from end to end, with small grids."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from civiq.operators.ordering import exact_quantiles
from civiq.plans import duration, models
from civiq.plans.ingest import read_store
from civiq.plans.training import training_table
from civiq.session import scratch_path
from civiq.sources.snapshots import SnapshotTable
from civiq.sources.tables import read_table, table_path
from civiq.streaming.ingest import feed_stream, run_ingest_stream


def test_quantiles_of_a_constant_and_of_groups(spark):
    rows = spark.range(1001).select(F.lit(6).alias("same"), (F.col("id") % 2).alias("g"), F.col("id").alias("v"))
    assert {r["value"] for r in exact_quantiles(rows, "same", [0.25, 0.5, 0.75]).collect()} == {6.0}
    got = {(r["g"], r["p"]): r["value"] for r in exact_quantiles(rows, "v", [0.0, 0.5, 0.75, 1.0], "g").collect()}
    assert got == {(0, 0.0): 0, (0, 0.5): 500, (0, 0.75): 750, (0, 1.0): 1000,
                   (1, 0.0): 1, (1, 0.5): 500, (1, 0.75): 749.5, (1, 1.0): 999}
    assert exact_quantiles(rows.limit(0), "v", [0.5]).count() == 0


def test_streamed_predictions_equal_batch_predictions(spark, sf0001):
    train, _ = duration.split_rows(spark, sf0001)
    bundle = models.fit_forest(train, num_trees=2, max_depth=3)
    landing = scratch_path(spark, "test-landing")
    read_table(spark, sf0001, "ticket_feed").repartition(3, "seq").write.parquet(landing)
    store = SnapshotTable(spark, scratch_path(spark, "test-store"), base=table_path(sf0001, "ticket_store"))
    predictions = SnapshotTable(spark, scratch_path(spark, "test-predictions"))
    stream = feed_stream(spark, landing, max_files_per_trigger=1)
    run_ingest_stream(spark, stream, store, scratch_path(spark, "test-stream"), bundle, predictions)
    assert store.latest() == predictions.latest() == 3
    columns = ["ticket_id", "label_pos", "true", "predicted"]
    batch = duration.holdout(bundle, training_table(read_store(store), "hours")).select(*columns)
    streamed = predictions.read().select(*columns)
    assert batch.count() > 0 and streamed.exceptAll(batch).count() == batch.exceptAll(streamed).count() == 0
