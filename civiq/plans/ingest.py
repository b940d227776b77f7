"""Daily ingest: clean landed feed rows and merge them into the current-state
ticket table as a new snapshot version.

One run reads the newest completed store version and the landed rows, drops
incomplete rows, quarantines over-width or keyless rows with their reason,
merges the rest by ticket key and writes the buckets with changed tickets as the next version.  Only after that
version is committed does it write the quarantine, the run report and the
loading checkpoint (the greatest ``last_activity`` actually merged, derived from
the data, never the wall clock).  Counts for the report are gathered with
``Observation`` while the feed is reduced, so they cost no extra pass.

Layout under a store root::

    v0000000N-..             what each version consists of (see SnapshotTable)
    buckets/v0000000N-..     the buckets that version N wrote
    quarantine/v0000000N-..  rejected rows of the run that wrote version N
    reports/v0000000N-..     one-row run report, with the buckets rewritten
    checkpoint/v0000000N-..  one-row loading checkpoint
    _schema.ddl              the target's column widths and key, written on first load
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiq.functions import parse_instant
from civiq.operators.cleaning import complete_condition
from civiq.operators.merge import (
    SEQ_COL,
    changes_by_seq,
    merge_actions,
    merge_newest,
    split_accepted,
    upsert_raw,
    winners_by_seq,
)
from civiq.schema import RAW_COLUMNS, STORE_COLUMNS, STORE_SCHEMA, width_of
from civiq.sources.snapshots import SnapshotTable, attempt_path, committed_path, completed_children, path_exists
from civiq.sources.tables import read_table, table_path
from civiq.session import scratch_path

#: Columns written to every snapshot version: the 18 stored columns, the seq of
#: the feed row each came from and the winning seq of rows that a load changed.
SNAPSHOT_EXTRA = [SEQ_COL, "_wseq", "_matched"]


def store_ddl() -> str:
    """Definition of the target table: 18 text columns at their stored widths,
    ``ticket_id`` the non-null primary key."""
    cols = [f"{c} VARCHAR({width_of(c)})" + (" NOT NULL" if c == "ticket_id" else "")
            for c in STORE_COLUMNS]
    return ", ".join(cols) + ", PRIMARY KEY (ticket_id)"


@dataclass
class IngestResult:
    version: int
    rows_read: int
    dropped: int
    rejected: int
    inserted: int
    replaced: int
    last_update: object


def _empty_store(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], STORE_SCHEMA)


def _write_one_row(spark: SparkSession, path: str, row: dict, schema: str) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("errorifexists").parquet(path)


def ensure_target(spark: SparkSession, store: SnapshotTable) -> None:
    """Create the target on first load: record its definition next to the data."""
    ddl_path = f"{store.root}/_schema.ddl"
    if not path_exists(spark, ddl_path):
        spark.createDataFrame([(store_ddl(),)], "ddl string").coalesce(1).write.text(ddl_path)


def ingest(spark: SparkSession, feed: DataFrame, store: SnapshotTable, run_day=None,
           newest_wins: bool = False, version: int | None = None,
           observe: bool = True) -> IngestResult:
    """Merge ``feed`` rows into the newest version of ``store`` and commit the
    next version.  ``version`` fixes the version number (a stream names versions
    by batch id, so a replayed batch finds its version already written).

    With ``observe`` the report's counts are gathered by ``Observation`` during
    the version write.  Inside a streaming ``foreachBatch`` observations are not
    delivered, so there the counts come from small aggregates instead."""
    ensure_target(spark, store)
    previous = store.latest()
    target = version if version is not None else (previous or 0) + 1

    feed_aggs = [F.count(F.lit(1)).alias("rows_read"),
                 F.sum((~complete_condition(RAW_COLUMNS)).cast("long")).alias("dropped")]
    accepted_aggs = [F.max(parse_instant("last_activity")).alias("last_update")]
    read_obs, accepted_obs = Observation("feed"), Observation("accepted")
    accepted, rejected = split_accepted(feed.observe(read_obs, *feed_aggs) if observe else feed)
    if observe:
        accepted = accepted.observe(accepted_obs, *accepted_aggs)
    if newest_wins:
        readable = parse_instant("last_activity").isNotNull()
        rejected = rejected.unionByName(
            accepted.filter(~readable).withColumn("reason", F.lit("last_activity unreadable")))
        accepted = accepted.filter(readable)

    done = target in store.versions()  # a replay only completes what follows the version
    if newest_wins and not done:
        before = store.read(previous) if previous is not None else _empty_store(spark)
        store.write(merge_newest(before, accepted).select(*STORE_COLUMNS, *SNAPSHOT_EXTRA), target)
    elif observe or not done:
        delta = scratch_path(spark, "winners")  # the feed is reduced once, and counted on the way
        winners_by_seq(accepted).write.parquet(delta)
        if not done:
            winners = spark.read.parquet(delta)
            before = store.read_near(winners, previous) if previous is not None else _empty_store(spark)
            store.write_changes(changes_by_seq(before, winners).select(*STORE_COLUMNS, *SNAPSHOT_EXTRA), target)
    merge_counts = store.read_changes(target).filter(F.col("_wseq").isNotNull()).agg(
        F.sum((~F.col("_matched")).cast("long")).alias("inserted"),
        F.sum(F.col("_matched").cast("long")).alias("replaced")).first().asDict()

    if observe:
        counts = read_obs.get
        # the checkpoint covers every accepted row, winners or not
        last_update = accepted_obs.get.get("last_update")
    else:
        counts = feed.agg(*feed_aggs).first().asDict()
        last_update = accepted.agg(*accepted_aggs).first()["last_update"]

    quarantine = committed_path(spark, f"{store.root}/quarantine", target)
    if quarantine is None:
        quarantine = attempt_path(f"{store.root}/quarantine", target)
        if observe:
            rejected_obs = Observation("rejected")
            rejected.observe(rejected_obs, F.count(F.lit(1)).alias("n")).write.mode(
                "errorifexists").parquet(quarantine)
            n_rejected = int(rejected_obs.get.get("n") or 0)
        else:
            rejected.write.mode("errorifexists").parquet(quarantine)
            n_rejected = spark.read.parquet(quarantine).count()
    else:
        n_rejected = spark.read.parquet(quarantine).count()
    result = IngestResult(
        version=target, rows_read=int(counts.get("rows_read") or 0),
        dropped=int(counts.get("dropped") or 0),
        rejected=n_rejected,
        inserted=int(merge_counts.get("inserted") or 0),
        replaced=int(merge_counts.get("replaced") or 0),
        last_update=last_update)
    if committed_path(spark, f"{store.root}/reports", target) is None:
        _write_one_row(spark, attempt_path(f"{store.root}/reports", target), {
            "version": target, "run_day": str(run_day) if run_day else None,
            "rows_read": result.rows_read, "dropped": result.dropped, "rejected": result.rejected,
            "inserted": result.inserted, "replaced": result.replaced,
            "buckets": store.listing(target)["written"]},
            "version int, run_day string, rows_read long, dropped long, rejected long, "
            "inserted long, replaced long, buckets array<int>")
    if last_update is not None:
        advance_checkpoint(spark, store, target, last_update)
    return result


def advance_checkpoint(spark: SparkSession, store: SnapshotTable, version: int, last_update) -> None:
    """Record how far loading got, only for a committed store version; late rows
    never move it back."""
    if version not in store.versions():
        raise RuntimeError(f"store version {version} is not committed")
    if committed_path(spark, f"{store.root}/checkpoint", version) is None:
        path, held = attempt_path(f"{store.root}/checkpoint", version), read_checkpoint(spark, store)
        if held is not None:
            last_update = max(last_update, held.first()[0])
        spark.createDataFrame([(last_update,)], T.StructType(
            [T.StructField("last_update", T.TimestampType())])).coalesce(1).write.parquet(path)


def read_checkpoint(spark: SparkSession, store: SnapshotTable) -> DataFrame | None:
    """The newest loading checkpoint, or None before the first successful load."""
    done = completed_children(spark, f"{store.root}/checkpoint", "v")
    if not done:
        return None
    return spark.read.parquet(f"{store.root}/checkpoint/{done[-1]}")


def resume_day(spark: SparkSession, store: SnapshotTable):
    """The day a restarted run loads from: the checkpoint's UTC day (read again,
    so nothing on the boundary day is lost)."""
    cp = read_checkpoint(spark, store)
    if cp is None:
        return None
    return cp.select(_utc_day("last_update")).first()[0]


def _utc_day(column: str) -> F.Column:
    return F.to_date(F.to_utc_timestamp(column, F.current_timezone()))


def last_run_day(spark: SparkSession, store: SnapshotTable) -> date | None:
    """The latest day whose daily run has finished."""
    root = f"{store.root}/reports"
    done = [f"{root}/{name}" for name in completed_children(spark, root, "v")]
    return spark.read.parquet(*done).agg(F.max(F.to_date("run_day"))).first()[0] if done else None


def load_day(spark: SparkSession, feed: DataFrame, store: SnapshotTable, run_day: date) -> IngestResult | None:
    """The daily run for ``run_day``; None, and nothing written, if that day or a later one is done.

    Takes what had landed by the end of that day (UTC) and either landed after the last run's day,
    however old its activity, or was active since the checkpoint's day.  Rows taken twice change
    nothing.  Rows without a landing time are taken each time.
    """
    done = last_run_day(spark, store)
    if done is not None and run_day <= done:
        return None
    landed = _utc_day("fetched_at")
    rows = feed.filter(landed.isNull() | (landed <= F.lit(run_day)))
    if done is not None:
        active = parse_instant("last_activity") >= F.lit(resume_day(spark, store)).cast("timestamp")
        rows = rows.filter(landed.isNull() | (landed > F.lit(done)) | F.coalesce(active, F.lit(False)))
    return ingest(spark, rows, store, run_day=run_day)


def read_store(store: SnapshotTable, version: int | None = None) -> DataFrame:
    return store.read(version).select(*STORE_COLUMNS)


# ------------------------------------------------------ jobs over a data folder

def _store_over(spark, data_dir: str, name: str, with_base: bool = True) -> SnapshotTable:
    base = table_path(data_dir, "ticket_store") if with_base else None
    return SnapshotTable(spark, scratch_path(spark, name), base=base)


def ingest_daily_feed(spark, data_dir: str, run_day: date | None = None, root: str | None = None) -> DataFrame:
    """The daily run over the landed feed; returns the stored table after it.

    ``root`` is the folder of the table that daily runs continue; without it the run starts a new
    one from the stored table.  ``run_day`` is the last landed day unless given.
    """
    store = (SnapshotTable(spark, root, base=table_path(data_dir, "ticket_store")) if root
             else _store_over(spark, data_dir, "ticket-store"))
    feed = read_table(spark, data_dir, "ticket_feed")
    run_day = run_day or feed.agg(F.max(_utc_day("fetched_at"))).first()[0] or date.today()
    load_day(spark, feed, store, run_day)
    return read_store(store)


def first_full_load(spark, data_dir: str) -> DataFrame:
    """First run without a stored table: the full feed builds version 1."""
    store = _store_over(spark, data_dir, "ticket-store-first", with_base=False)
    result = ingest(spark, read_table(spark, data_dir, "ticket_feed"), store)
    return read_store(store, result.version)


def ingest_newest_wins(spark, data_dir: str) -> DataFrame:
    store = _store_over(spark, data_dir, "ticket-store-newest")
    result = ingest(spark, read_table(spark, data_dir, "ticket_feed"), store, newest_wins=True)
    return read_store(store, result.version)


def upsert_feed_raw(spark, data_dir: str) -> DataFrame:
    """Uncleaned merge of every keyed feed row, written as a new snapshot."""
    store = _store_over(spark, data_dir, "ticket-store-raw")
    merged = upsert_raw(store.read(0), read_table(spark, data_dir, "ticket_feed"))
    store.write(merged, 1)
    return store.read(1).select(*RAW_COLUMNS)


def advance_checkpoint_job(spark, data_dir: str) -> DataFrame:
    """Run the daily ingest, then return the checkpoint it committed."""
    store = _store_over(spark, data_dir, "ticket-store-cp")
    ingest(spark, read_table(spark, data_dir, "ticket_feed"), store)
    cp = read_checkpoint(spark, store)
    return cp if cp is not None else spark.createDataFrame([], "last_update timestamp")


def feed_to_store_changes(spark, data_dir: str) -> DataFrame:
    """Per ticket of the merged table: inserted, replaced or unchanged."""
    store = _store_over(spark, data_dir, "ticket-store-audit")
    result = ingest(spark, read_table(spark, data_dir, "ticket_feed"), store)
    return merge_actions(store.read(0), store.read(result.version))


def conform_feed_rows(spark, data_dir: str) -> DataFrame:
    from civiq.operators.merge import conform_violations
    return conform_violations(read_table(spark, data_dir, "ticket_feed"))
