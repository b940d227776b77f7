"""Daily loads that carry on from each other, with a ledger of what every day brought.

Days that wait are merged a few at a time, in the order in which they landed.  A day counts as loaded
once it is in the ledger, which is written after its merge has committed.  A run that stopped in
between repeats its days: the merge then changes nothing, as stored rows know the feed row they came
from, and the ledger compares with the table version that the last entry names.

The ledger lies beside the table's versions, in ``ledger/``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import local_day, norm_key, parse_instant
from civiq.operators.cleaning import complete_condition
from civiq.operators.merge import INGEST_DAILY_FEED_SQL, width_violations
from civiq.plans.ingest import ingest, read_store
from civiq.schema import RAW_COLUMNS, width_of
from civiq.session import scratch_path
from civiq.sources.snapshots import BUCKETS, SnapshotTable, attempt_path, completed_children
from civiq.sources.tables import read_table, table_path

#: Landed days that one merge takes when several wait.
DAYS = 31

_COUNTS = ["rows_read", "rows_dropped", "rows_rejected", "tickets_inserted", "tickets_updated"]
LEDGER = "run_day date, " + ", ".join(f"{c} bigint" for c in _COUNTS) + ", checkpoint timestamp, version int"


def read_ledger(spark: SparkSession, store: SnapshotTable) -> DataFrame:
    """One row per loaded day: counts, the checkpoint after it and the table version that holds it."""
    root = f"{store.root}/ledger"
    done = [f"{root}/{name}" for name in completed_children(spark, root, "v")]
    return spark.read.schema(LEDGER).parquet(*done) if done else spark.createDataFrame([], LEDGER)


def count_days(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Per ``run_day`` of ``rows``: what its load reads, drops, rejects, inserts and updates, and the
    latest accepted activity, if the days are merged in turn into a table with the tickets ``before``.

    Rows that are equal in ``seq`` count once.
    """
    complete = complete_condition(RAW_COLUMNS)
    judged = rows.select("run_day", "seq", norm_key("ticket_id").alias("key"), complete.alias("complete"),
                         (complete & (F.size(width_violations(rows)) == 0)).alias("accepted"),
                         parse_instant("last_activity").alias("active")).dropDuplicates(["run_day", "seq"])
    accepted = F.col("accepted")
    days = judged.groupBy("run_day").agg(
        F.count("*").alias("rows_read"), F.count_if(~F.col("complete")).alias("rows_dropped"),
        F.count_if(F.col("complete") & ~accepted).alias("rows_rejected"), F.max(F.when(accepted, F.col("active"))).alias("active"))
    # a ticket's days are few: no more than one merge takes
    tickets = judged.filter(accepted).groupBy("key").agg(F.sort_array(F.collect_set("run_day")).alias("days"))
    held = before.select(norm_key("ticket_id").alias("key"), F.lit(True).alias("held")).distinct()
    changes = (tickets.join(held, "key", "left").select("held", F.posexplode("days").alias("n", "run_day"))
               .withColumn("new", F.col("held").isNull() & (F.col("n") == 0)).groupBy("run_day")
               .agg(F.count_if("new").alias("tickets_inserted"), F.count_if(~F.col("new")).alias("tickets_updated")))
    return days.join(changes, "run_day", "left").fillna(0, ["tickets_inserted", "tickets_updated"])


def load_waiting_days(spark: SparkSession, feed: DataFrame, store: SnapshotTable, last_day: date | None = None,
                      days_at_once: int = DAYS) -> int:
    """Merge every landed day (UTC+07:00) after the ledger's last one, up to ``last_day``; how many."""
    feed = feed.withColumn("run_day", local_day("fetched_at"))
    done = read_ledger(spark, store).agg(F.max("run_day"), F.max("checkpoint"), F.max("version")).first()
    checkpoint, version = done[1], done[2] if done[2] is not None else (0 if store.base else None)
    waiting = feed.select("run_day").distinct()
    for bound, keep in ((done[0], F.col("run_day") > F.lit(done[0])), (last_day, F.col("run_day") <= F.lit(last_day))):
        waiting = waiting.filter(keep) if bound is not None else waiting
    days = [r[0] for r in waiting.orderBy("run_day").collect()]
    for at in range(0, len(days), days_at_once):
        some = days[at: at + days_at_once]
        rows = feed.filter(F.col("run_day").between(some[0], some[-1]))
        result = ingest(spark, rows.drop("run_day"), store, run_day=some[-1])
        before = store.read_near(rows, version) if version is not None else rows.limit(0)
        entries = []
        for day in sorted(count_days(rows, before).collect(), key=lambda r: r["run_day"]):
            checkpoint = max((t for t in (checkpoint, day["active"]) if t is not None), default=None)
            entries.append((day["run_day"], *[day[c] for c in _COUNTS], checkpoint, result.version))
        spark.createDataFrame(entries, LEDGER).coalesce(1).write.parquet(attempt_path(f"{store.root}/ledger", result.version))
        version = result.version
    return len(days)


def _loaded(spark: SparkSession, data_dir: str, root: str | None, buckets: int) -> SnapshotTable:
    store = SnapshotTable(spark, root or scratch_path(spark, "daily-tickets"), table_path(data_dir, "ticket_store"), buckets=buckets)
    load_waiting_days(spark, read_table(spark, data_dir, "ticket_feed"), store)
    return store


def continue_daily_loads(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Load every landed day that waits and report all days loaded so far.

    ``root`` is the folder of the table to carry on; without it a new one starts from the stored table.
    """
    return read_ledger(spark, _loaded(spark, data_dir, root, BUCKETS)).drop("version")


def feed_bucket_rewrite(spark: SparkSession, data_dir: str, buckets: int = BUCKETS, root: str | None = None) -> DataFrame:
    """The stored table after all landed days, each merge having written only the buckets it touched.

    The run reports (``reports/`` below the table's folder) list the buckets that every merge wrote.
    """
    return read_store(_loaded(spark, data_dir, root, buckets))


# ---------------------------------------------------------------- reference SQL

_COMPLETE = " AND ".join(f"NOT {S.is_missing(c)}" for c in RAW_COLUMNS)
_FITS = " AND ".join(f"length({c}) <= {width_of(c)}" for c in RAW_COLUMNS)

FEED_BUCKET_REWRITE_SQL = INGEST_DAILY_FEED_SQL

CONTINUE_DAILY_LOADS_SQL = f"""
WITH f AS (SELECT DISTINCT ON (seq) *, {S.local_day('fetched_at')} AS run_day, {S.norm_key('ticket_id')} AS nk,
             {_COMPLETE} AS complete, coalesce({_COMPLETE} AND {_FITS}, false) AS accepted FROM ticket_feed),
firsts AS (SELECT nk, min(run_day) AS first_day FROM f WHERE accepted GROUP BY nk),
days AS (SELECT run_day, count(*) AS rows_read, count(*) FILTER (NOT complete) AS rows_dropped,
           count(*) FILTER (complete AND NOT accepted) AS rows_rejected,
           max({S.instant('last_activity')}) FILTER (accepted) AS active FROM f GROUP BY run_day),
changes AS (SELECT run_day, count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS updated FROM (
    SELECT DISTINCT f.run_day, f.nk, f.run_day = first_day
        AND f.nk NOT IN (SELECT {S.norm_key('ticket_id')} FROM ticket_store) AS is_new
    FROM f JOIN firsts USING (nk) WHERE accepted) GROUP BY run_day)
SELECT run_day, rows_read, rows_dropped, rows_rejected, coalesce(inserted, 0) AS tickets_inserted,
  coalesce(updated, 0) AS tickets_updated, max(active) OVER (ORDER BY run_day) AS checkpoint
FROM days LEFT JOIN changes USING (run_day)
"""
