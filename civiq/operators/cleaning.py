"""Row filters and projections over feed and stored tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import (
    duration_days,
    duration_hours,
    parse_decimal,
    parse_instant,
    parse_labels,
)
from civiq.schema import FEED_COLUMNS, RAW_COLUMNS, RESOLVED_STATE, STORE_COLUMNS


def complete_condition(columns=RAW_COLUMNS, also_not_null=()):
    """True when none of ``columns`` is null or an NA token and none of
    ``also_not_null`` is null."""
    # as text: thousands of single literals would take longer to build than most loads to run
    return F.expr(" AND ".join([f"NOT {S.is_missing(f'`{c}`')}" for c in columns] + [f"`{c}` IS NOT NULL" for c in also_not_null]))


def drop_incomplete(df: DataFrame, subset=None, also_not_null=("seq", "fetched_at")) -> DataFrame:
    """Keep rows in which no raw field is missing (null or an NA token), counting
    fields that later steps discard.  ``subset`` narrows the checked fields."""
    columns = list(subset) if subset is not None else [c for c in RAW_COLUMNS if c in df.columns]
    extra = [c for c in also_not_null if c in df.columns]
    return df.filter(complete_condition(columns, extra))


def filter_state(df: DataFrame, value: str = RESOLVED_STATE) -> DataFrame:
    """Rows whose state equals ``value`` byte for byte."""
    return df.filter(F.col("state") == F.lit(value))


def project(df: DataFrame, columns) -> DataFrame:
    """Select ``columns`` in order; a name the frame lacks becomes a null column."""
    present = set(df.columns)
    return df.select([F.col(c) if c in present else F.lit(None).cast("string").alias(c)
                      for c in columns])


def drop_columns(df: DataFrame, columns) -> DataFrame:
    """Drop ``columns``; an unknown name is an error rather than a silent no-op."""
    unknown = [c for c in columns if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    return df.drop(*columns)


def ticket_coordinates(store: DataFrame) -> DataFrame:
    """Numeric longitude and latitude split from ``coords`` at its first comma.
    Parts are space-trimmed; a missing or non-numeric part gives null.  No range
    check and no swapping."""
    c = F.col("coords")
    pos = F.instr(c, ",")
    lon = F.when(pos > 0, F.substr(c, F.lit(1), pos - 1)).otherwise(c)
    lat = F.when(pos > 0, F.substr(c, pos + 1, F.length(c)))
    return store.select("ticket_id", parse_decimal(lon).alias("longitude"),
                        parse_decimal(lat).alias("latitude"))


def resolution_durations(store: DataFrame) -> DataFrame:
    """Per resolved ticket with readable start and end: the instants, fractional
    hours and floored whole days between them (negatives kept)."""
    parsed = filter_state(store).select(
        "ticket_id",
        parse_instant("timestamp").alias("started_at"),
        parse_instant("last_activity").alias("ended_at"),
    ).filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    return parsed.select(
        "ticket_id", "started_at", "ended_at",
        duration_hours("started_at", "ended_at").alias("hours"),
        duration_days("started_at", "ended_at").alias("days"),
    )


def explode_labels(df: DataFrame, column: str = "type", label: str = "label",
                   position: str = "label_pos") -> DataFrame:
    """One row per label position of ``column``; other columns are copied.  A
    null label list gives no rows.  No shuffle: a per-row generator."""
    others = [c for c in df.columns if c != column]
    return df.select(*others, F.posexplode(parse_labels(column)).alias(position, label))


def ticket_labels(store: DataFrame) -> DataFrame:
    return explode_labels(store.select("ticket_id", "type")).select(
        "ticket_id", F.col("label_pos").cast("int").alias("label_pos"), "label")


def first_rows(df: DataFrame, n: int = 10, order=("ticket_id",)) -> DataFrame:
    """The first ``n`` rows in a total order; planned as a top-k
    (TakeOrderedAndProject), never a full sort."""
    return df.orderBy(*order).limit(n)


# ---------------------------------------------------------------- reference SQL

_FEED_SELECT = ", ".join(
    (S.utc("fetched_at") + " AS fetched_at") if c == "fetched_at" else c for c in FEED_COLUMNS)
_STORE_SELECT = ", ".join(STORE_COLUMNS)

DROP_INCOMPLETE_ROWS_SQL = (
    f"SELECT {_FEED_SELECT} FROM ticket_feed WHERE seq IS NOT NULL AND fetched_at IS NOT NULL AND "
    + " AND ".join(f"NOT {S.is_missing(c)}" for c in RAW_COLUMNS)
)

RESOLVED_TICKETS_SQL = f"SELECT {_STORE_SELECT} FROM ticket_store WHERE state = '{RESOLVED_STATE}'"

TICKET_COORDINATES_SQL = """
SELECT ticket_id,
  CASE WHEN regexp_matches(trim(lon), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN CAST(trim(lon) AS DOUBLE) END AS longitude,
  CASE WHEN regexp_matches(trim(lat), '^[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?$')
       THEN CAST(trim(lat) AS DOUBLE) END AS latitude
FROM (
  SELECT ticket_id,
    CASE WHEN strpos(coords, ',') > 0 THEN substr(coords, 1, strpos(coords, ',') - 1) ELSE coords END AS lon,
    CASE WHEN strpos(coords, ',') > 0 THEN substr(coords, strpos(coords, ',') + 1) END AS lat
  FROM ticket_store)
"""

RESOLUTION_DURATIONS_SQL = f"""
SELECT ticket_id, started_at, ended_at,
  {S.hours('started_at', 'ended_at')} AS hours,
  {S.days('started_at', 'ended_at')} AS days
FROM (SELECT ticket_id, {S.instant('"timestamp"')} AS started_at,
             {S.instant('last_activity')} AS ended_at
      FROM ticket_store WHERE state = '{RESOLVED_STATE}')
WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
"""

TICKET_LABELS_SQL = f"""
SELECT ticket_id, CAST(pos - 1 AS INTEGER) AS label_pos, labels[pos] AS label
FROM (SELECT ticket_id, {S.labels('type')} AS labels FROM ticket_store WHERE type IS NOT NULL)
CROSS JOIN LATERAL (SELECT unnest(range(1, len(labels) + 1)) AS pos)
"""

FIRST_ROWS_SQL = f"SELECT {_STORE_SELECT} FROM ticket_store ORDER BY ticket_id LIMIT 10"


# ------------------------------------------------------ jobs over a data folder

def _tables(spark, data_dir):
    from civiq.sources.tables import read_table
    return lambda name: read_table(spark, data_dir, name)


def drop_incomplete_rows(spark, data_dir: str) -> DataFrame:
    return drop_incomplete(_tables(spark, data_dir)("ticket_feed"))


def resolved_tickets(spark, data_dir: str) -> DataFrame:
    return filter_state(_tables(spark, data_dir)("ticket_store"))


def ticket_coordinates_job(spark, data_dir: str) -> DataFrame:
    return ticket_coordinates(_tables(spark, data_dir)("ticket_store"))


def resolution_durations_job(spark, data_dir: str) -> DataFrame:
    return resolution_durations(_tables(spark, data_dir)("ticket_store"))


def ticket_labels_job(spark, data_dir: str) -> DataFrame:
    return ticket_labels(_tables(spark, data_dir)("ticket_store"))


def first_stored_rows(spark, data_dir: str, n: int = 10) -> DataFrame:
    return first_rows(_tables(spark, data_dir)("ticket_store"), n)


# ------------------------------------------------------------- open backlog

def backlog_by_district(store: DataFrame) -> DataFrame:
    """Per district, stored tickets not yet resolved (any state other than the
    resolved status, a null state included) and the creation instant of the
    oldest of them (null when none is readable).  One aggregate, combined
    map-side, so the busiest district costs no more than any other."""
    open_rows = store.filter(~F.coalesce(F.col("state") == F.lit(RESOLVED_STATE), F.lit(False)))
    return open_rows.groupBy("district").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min(parse_instant("timestamp")).alias("oldest_open"))


BACKLOG_BY_DISTRICT_SQL = f"""
SELECT district, count(*) AS open_tickets, min({S.instant('"timestamp"')}) AS oldest_open
FROM ticket_store WHERE NOT coalesce(state = '{RESOLVED_STATE}', false)
GROUP BY district
"""


def backlog_by_district_job(spark, data_dir: str) -> DataFrame:
    return backlog_by_district(_tables(spark, data_dir)("ticket_store"))
