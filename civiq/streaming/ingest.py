"""Incremental ingest (and scoring) over a landing folder with Structured Streaming.

Landed feed files are read as a file stream with a fixed schema; each
micro-batch runs the same clean-and-merge as the daily job through
``foreachBatch`` and commits store version ``batch_id + 1``.  The stream's
checkpoint records a batch only after ``foreachBatch`` returns, i.e. after the
version is written; a restarted query replays at most the last batch, finds
that version already committed and only adds a quarantine or report that is
missing, so nothing is lost or applied twice.  Because the merge keeps the winning feed
``seq`` per stored row, the final table is the same however the files are cut into batches.

The store root used by a stream is its own: version numbers follow batch ids.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiq.plans.ingest import ingest
from civiq.plans.training import training_table
from civiq.schema import FEED_SCHEMA, STORE_COLUMNS
from civiq.sources.snapshots import SnapshotTable


def feed_stream(spark: SparkSession, landing: str, schema: T.StructType = FEED_SCHEMA,
                fmt: str = "parquet", max_files_per_trigger: int = 20) -> DataFrame:
    """Landed feed files as a stream (explicit schema, bounded files per batch)."""
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.format(fmt).load(landing)


def _predictions(bundle: PipelineModel, store_rows: DataFrame) -> DataFrame:
    rows = training_table(store_rows, "hours")
    return bundle.transform(rows).select(
        "ticket_id", "label_pos",
        F.col("duration").alias("true"), F.col("prediction").alias("predicted"))


def run_ingest_stream(spark: SparkSession, stream: DataFrame, store: SnapshotTable, checkpoint: str,
                      bundle: PipelineModel | None = None, predictions: SnapshotTable | None = None):
    """Merge every available landed batch into ``store`` (and, with a ``bundle``,
    keep ``predictions`` of every resolved ticket's labels current), then stop.
    A batch reads and writes only the buckets whose tickets it changes.  Returns the finished ``StreamingQuery``."""
    if bundle is not None and predictions is not None and predictions.latest() is None:
        # predictions of the starting table, so untouched tickets are covered too
        predictions.write(_predictions(bundle, store.read().select(*STORE_COLUMNS)), 0)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        batch = batch.persist()  # read for the merge, the counts and the quarantine
        try:
            ingest(batch.sparkSession, batch, store, version=version, observe=False)
        finally:
            batch.unpersist()
        if bundle is not None and predictions is not None and version not in predictions.versions():
            changed = store.read_changes(version).filter(F.col("_wseq").isNotNull()).select(*STORE_COLUMNS)
            # a ticket that is open again loses its predictions
            predictions.write_changes(_predictions(bundle, changed), version, keys=changed.select("ticket_id"))

    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query
