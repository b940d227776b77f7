"""Training rows for the time-to-resolution model.

One shuffle-free plan over the stored table: keep resolved tickets, drop rows with
a null in any column but ``coords``, read both instants, derive the duration and
expand the label list into one row per label.  The ticket key stays on every row,
so features are encoded in place on their own row (never joined back by position)
and splits can keep a ticket on one side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import (
    duration_days,
    duration_hours,
    parse_instant,
    parse_labels,
    parse_whole_number,
)
from civiq.operators.cleaning import filter_state
from civiq.operators.ordering import ordered_index
from civiq.schema import RESOLVED_STATE, STORE_COLUMNS

#: Stored columns a training row needs to be complete: all but ``coords``.
REQUIRED_COLUMNS = [c for c in STORE_COLUMNS if c != "coords"]


def resolved_complete(store: DataFrame) -> DataFrame:
    """Resolved stored tickets with no null in any column but ``coords``."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return filter_state(store).filter(cond)


def training_table(store: DataFrame, unit: str = "hours") -> DataFrame:
    """Training rows: ``ticket_id, label_pos, type, district, province[,
    count_reopen], duration``.

    ``unit='hours'`` gives fractional hours (negatives kept).  ``unit='days'``
    gives floored whole days and keeps ``count_reopen`` (read as a whole number;
    rows where it is not one are dropped).
    """
    if unit not in ("hours", "days"):
        raise ValueError("unit must be 'hours' or 'days'")
    rows = resolved_complete(store).select(
        "ticket_id", "type", "district", "province", "count_reopen",
        parse_instant("timestamp").alias("_start"),
        parse_instant("last_activity").alias("_end"),
    ).filter(F.col("_start").isNotNull() & F.col("_end").isNotNull())
    if unit == "hours":
        duration = duration_hours("_start", "_end")
        extra = []
    else:
        duration = duration_days("_start", "_end")
        rows = rows.withColumn("_reopen", parse_whole_number("count_reopen")).filter(
            F.col("_reopen").isNotNull())
        extra = [F.col("_reopen").alias("count_reopen")]
    exploded = rows.select(
        "ticket_id", "district", "province", *extra, duration.alias("duration"),
        F.posexplode(parse_labels("type")).alias("label_pos", "type"))
    return exploded.select(
        "ticket_id", F.col("label_pos").cast("int").alias("label_pos"), "type",
        "district", "province", *(["count_reopen"] if unit == "days" else []), "duration")


# ---------------------------------------------------------------- reference SQL

_REQUIRED_SQL = " AND ".join(f'"{c}" IS NOT NULL' for c in REQUIRED_COLUMNS)


def _training_sql(unit: str) -> str:
    if unit == "hours":
        dur, reopen, reopen_filter = S.hours("s", "e"), "", ""
    else:
        dur = S.days("s", "e")
        reopen = ", CAST(rv AS BIGINT) AS count_reopen"
        reopen_filter = " AND rv IS NOT NULL AND rv = floor(rv)"
    return f"""
SELECT ticket_id, CAST(pos - 1 AS INTEGER) AS label_pos, labels[pos] AS type, district, province{reopen},
       duration
FROM (
  SELECT ticket_id, district, province, {dur} AS duration, {S.labels('type')} AS labels, rv
  FROM (
    SELECT ticket_id, type, district, province,
      {S.instant('"timestamp"')} AS s, {S.instant('last_activity')} AS e,
      CASE WHEN regexp_matches(trim(count_reopen), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
           THEN CAST(trim(count_reopen) AS DOUBLE) END AS rv
    FROM ticket_store WHERE state = '{RESOLVED_STATE}' AND {_REQUIRED_SQL})
  WHERE s IS NOT NULL AND e IS NOT NULL{reopen_filter})
CROSS JOIN LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS pos)
"""


TRAINING_TABLE_HOURS_SQL = _training_sql("hours")
TRAINING_TABLE_DAYS_SQL = _training_sql("days")


def training_table_hours(spark, data_dir: str) -> DataFrame:
    from civiq.sources.tables import read_table
    return training_table(read_table(spark, data_dir, "ticket_store"), "hours")


def training_table_days(spark, data_dir: str) -> DataFrame:
    from civiq.sources.tables import read_table
    return training_table(read_table(spark, data_dir, "ticket_store"), "days")


# ------------------------------------------------------------------ summaries

def cleaning_stage_counts(store: DataFrame) -> DataFrame:
    """Rows and columns after each step of building the training rows.

    Stages 1-4 come from one conditional-count pass over the stored table and
    stages 5-6 from one pass over the exploded rows; the six rows are unpivoted
    from those two one-row aggregates."""
    from civiq.functions import parse_instant as pi
    complete = F.lit(True)
    for c in REQUIRED_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    resolved = F.col("state") == F.lit(RESOLVED_STATE)
    derived = resolved & complete & pi("timestamp").isNotNull() & pi("last_activity").isNotNull()
    first = store.agg(
        F.count(F.lit(1)).alias("read"),
        F.sum(resolved.cast("long")).alias("resolved"),
        F.sum((resolved & complete).cast("long")).alias("complete"),
        F.sum(F.coalesce(derived, F.lit(False)).cast("long")).alias("derived"))
    n_read = len([c for c in STORE_COLUMNS if c != "coords"])
    early = first.selectExpr(
        f"stack(4, 1, 'read', read, {n_read}, 2, 'resolved', coalesce(resolved, 0L), {n_read}, "
        f"3, 'complete', coalesce(complete, 0L), {n_read}, 4, 'derived', coalesce(derived, 0L), 4) "
        "AS (stage_no, stage, rows, columns)")
    rows = training_table(store, "hours")
    later = rows.agg(
        F.count(F.lit(1)).alias("n"),
        (F.countDistinct("type") + F.countDistinct("district") + F.countDistinct("province") + 1)
        .alias("width")).selectExpr(
        "stack(2, 5, 'exploded', n, 4, 6, 'encoded', n, CAST(width AS INT)) "
        "AS (stage_no, stage, rows, columns)")
    return early.unionByName(later).select(
        F.col("stage_no").cast("int"), "stage", F.col("rows").cast("bigint"),
        F.col("columns").cast("int"))


def label_frequency(store: DataFrame) -> DataFrame:
    """Per distinct label (exact text): tickets carrying it and label rows."""
    from civiq.operators.cleaning import ticket_labels
    return ticket_labels(store).groupBy("label").agg(
        F.countDistinct("ticket_id").alias("tickets"), F.count(F.lit(1)).alias("label_rows"))


def describe_durations(rows: DataFrame) -> DataFrame:
    from civiq.operators.profiling import describe_column
    return describe_column(rows, "duration")


CLEANING_STAGE_COUNTS_SQL = f"""
WITH base AS (
  SELECT *, state = '{RESOLVED_STATE}' AS r, ({_REQUIRED_SQL}) AS c,
         {S.instant('"timestamp"')} IS NOT NULL AND {S.instant('last_activity')} IS NOT NULL AS d
  FROM ticket_store),
tt AS ({TRAINING_TABLE_HOURS_SQL})
SELECT 1 AS stage_no, 'read' AS stage, count(*) AS rows, 17 AS columns FROM base
UNION ALL SELECT 2, 'resolved', count(*) FILTER (WHERE r), 17 FROM base
UNION ALL SELECT 3, 'complete', count(*) FILTER (WHERE r AND c), 17 FROM base
UNION ALL SELECT 4, 'derived', count(*) FILTER (WHERE r AND c AND d), 4 FROM base
UNION ALL SELECT 5, 'exploded', count(*), 4 FROM tt
UNION ALL SELECT 6, 'encoded', count(*),
  CAST(count(DISTINCT type) + count(DISTINCT district) + count(DISTINCT province) + 1 AS INTEGER) FROM tt
"""

LABEL_FREQUENCY_SQL = f"""
SELECT labels[pos] AS label, count(DISTINCT ticket_id) AS tickets, count(*) AS label_rows
FROM (SELECT ticket_id, {S.labels('type')} AS labels FROM ticket_store WHERE type IS NOT NULL)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS pos)
GROUP BY 1
"""

DESCRIBE_DURATIONS_SQL = f"""
WITH tt AS ({TRAINING_TABLE_HOURS_SQL})
SELECT 'count' AS statistic, CAST(count(duration) AS DOUBLE) AS value FROM tt
UNION ALL SELECT 'mean', avg(duration) FROM tt
UNION ALL SELECT 'std', stddev_samp(duration) FROM tt
UNION ALL SELECT 'min', min(duration) FROM tt
UNION ALL SELECT 'max', max(duration) FROM tt
UNION ALL SELECT '25%', quantile_cont(duration, 0.25) FROM tt
UNION ALL SELECT '50%', quantile_cont(duration, 0.5) FROM tt
UNION ALL SELECT '75%', quantile_cont(duration, 0.75) FROM tt
"""


def cleaning_stage_counts_job(spark, data_dir: str) -> DataFrame:
    from civiq.sources.tables import read_table
    return cleaning_stage_counts(read_table(spark, data_dir, "ticket_store"))


def label_frequency_job(spark, data_dir: str) -> DataFrame:
    from civiq.sources.tables import read_table
    return label_frequency(read_table(spark, data_dir, "ticket_store"))


def describe_durations_job(spark, data_dir: str) -> DataFrame:
    return describe_durations(training_table_hours(spark, data_dir))


def approx_duration_quantiles(spark, data_dir: str) -> DataFrame:
    """Approximate duration percentiles for inputs too large to sort."""
    from civiq.operators.profiling import approx_quantiles
    return approx_quantiles(training_table_hours(spark, data_dir), "duration")


# ------------------------------------------------------- per-district summary

def district_resolution_summary(rows: DataFrame) -> DataFrame:
    """Per district of the training rows: resolved tickets, label rows, mean and
    exact median hours to resolution.  The median comes from the grouped exact
    quantile, so a district holding a large share of the rows is still spread
    over many tasks."""
    from civiq.operators.ordering import exact_quantiles
    per_ticket = rows.select("district", "ticket_id", "duration").distinct()
    counts = rows.groupBy("district").agg(
        F.countDistinct("ticket_id").alias("tickets"), F.count(F.lit(1)).alias("label_rows"))
    stats = per_ticket.groupBy("district").agg(F.avg("duration").alias("mean_hours"))
    median = exact_quantiles(per_ticket.filter(F.col("district").isNotNull()), "duration", [0.5],
                             group="district").select("district", F.col("value").alias("median_hours"))
    return (counts.join(stats, "district").join(median, "district", "left")
                  .select("district", "tickets", "label_rows", "mean_hours", "median_hours"))


DISTRICT_RESOLUTION_SUMMARY_SQL = f"""
WITH tt AS ({TRAINING_TABLE_HOURS_SQL}),
pt AS (SELECT DISTINCT district, ticket_id, duration FROM tt)
SELECT c.district, c.tickets, c.label_rows, s.mean_hours, s.median_hours
FROM (SELECT district, count(DISTINCT ticket_id) AS tickets, count(*) AS label_rows FROM tt GROUP BY district) c
JOIN (SELECT district, avg(duration) AS mean_hours, quantile_cont(duration, 0.5) AS median_hours
      FROM pt GROUP BY district) s USING (district)
"""


def district_resolution_summary_job(spark, data_dir: str) -> DataFrame:
    return district_resolution_summary(training_table_hours(spark, data_dir))


DENSE_ROW_INDEX_SQL = f"""
SELECT ticket_id, label_pos, row_number() OVER (ORDER BY ticket_id, label_pos) - 1 AS row_index
FROM ({TRAINING_TABLE_HOURS_SQL})
"""


def dense_row_index(spark, data_dir: str) -> DataFrame:
    """Training rows numbered from 0 without gaps, in order of ticket and label position,
    so that rows keep their number however they are partitioned."""
    rows = training_table_hours(spark, data_dir).select("ticket_id", "label_pos")
    return ordered_index(rows, ["ticket_id", "label_pos"])
