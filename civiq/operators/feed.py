"""Selections and audits over the landed ticket feed.

Arrival order is the ``seq`` column; rows that share a ``seq`` are copies of one
landed row (a file landed twice).  Ticket keys are compared with
:func:`civiq.functions.norm_key` (trailing spaces removed, letters upper-cased).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import day_start_utc, local_day, norm_key, parse_instant
from civiq.operators.ordering import ordered_index, prior_running_max
from civiq.schema import FEED_COLUMNS

#: Rows per delta request in the daily fetch.
DELTA_ROW_CAP = 25_000


def distinct_rows(feed: DataFrame, columns=None) -> DataFrame:
    """Exact repeats once.  Rows that share a ``seq`` are copies, so projecting
    first (``columns`` must include ``seq``) and taking distinct rows is the
    same as keeping one row per ``seq`` -- and plans as a hash aggregate with
    map-side combining instead of a sort-based ``first()`` per column."""
    return (feed.select(*columns) if columns else feed).distinct()


def latest_per_ticket(feed: DataFrame, columns=FEED_COLUMNS) -> DataFrame:
    """Per ticket (normalised key), the row with the greatest ``seq``.

    Planned as one aggregate, ``max_by(row, seq)`` grouped by the key, which
    combines map-side before the shuffle: a ticket that holds a third of all rows
    still sends only one partial row per task across the network.
    """
    keyed = feed.filter(F.col("ticket_id").isNotNull()).withColumn("_nk", norm_key("ticket_id"))
    best = keyed.groupBy("_nk").agg(F.max_by(F.struct(*columns), F.col("seq")).alias("_row"))
    return best.select("_row.*")


def _instant_at_least(c: str, day) -> F.Column:
    return parse_instant(c) >= day_start_utc(day)


def changed_since(feed: DataFrame, day="2023-10-01") -> DataFrame:
    """Rows whose ``last_activity`` is on or after 00:00 UTC of ``day``; rows
    whose ``last_activity`` is missing or unreadable never match."""
    return feed.filter(F.coalesce(_instant_at_least("last_activity", day), F.lit(False)))


def created_since(feed: DataFrame, day="2023-10-01") -> DataFrame:
    """Rows whose ``timestamp`` (creation) is on or after 00:00 UTC of ``day``."""
    return feed.filter(F.coalesce(_instant_at_least("timestamp", day), F.lit(False)))


def changed_between(feed: DataFrame, start="2023-09-01", end="2023-09-30") -> DataFrame:
    """Catch-up selection: activity from ``start`` 00:00 UTC up to, not including,
    the day after ``end`` -- both boundary days included, so the start day is
    read again on the next run."""
    la = parse_instant("last_activity")
    upper = F.date_add(F.lit(str(end)).cast("date"), 1)
    cond = (la >= day_start_utc(start)) & (la < day_start_utc_col(upper))
    return feed.filter(F.coalesce(cond, F.lit(False)))


def day_start_utc_col(day_col) -> F.Column:
    return F.timestamp_seconds(F.unix_date(day_col).cast("bigint") * F.lit(86400))


def capped_batches(feed: DataFrame, day="2023-07-01", cap: int = DELTA_ROW_CAP) -> DataFrame:
    """Cut the rows changed since ``day`` (exact repeats once) into batches of at
    most ``cap`` rows in (last_activity, ticket_id, seq) order; batch ``k+1``
    resumes exactly after the last row of batch ``k``."""
    kept = distinct_rows(changed_since(feed, day).select(
        "seq", "ticket_id", parse_instant("last_activity").alias("last_activity")))
    numbered = ordered_index(kept, ["last_activity", "ticket_id", "seq"], name="_i")
    return numbered.select("seq", "ticket_id", "last_activity",
                           F.floor(F.col("_i") / F.lit(cap)).cast("int").alias("batch_no"))


def next_batch(feed: DataFrame, after=None, cap: int = DELTA_ROW_CAP) -> DataFrame:
    """Keyset pagination for a capped delta: the next ``cap`` rows strictly after
    the ``(last_activity, ticket_id, seq)`` triple ``after`` (None for the first
    batch).  A top-k plan, never a full sort."""
    rows = feed.withColumn("_la", parse_instant("last_activity")).filter(F.col("_la").isNotNull())
    if after is not None:
        la, tid, seq = after
        la_c = F.lit(la).cast("timestamp")
        # missing keys come first in the order
        later_key = F.col("ticket_id").isNotNull() if tid is None else F.coalesce(F.col("ticket_id") > tid, F.lit(False))
        same_key = F.col("ticket_id").eqNullSafe(F.lit(tid))
        rows = rows.filter((F.col("_la") > la_c)
                           | ((F.col("_la") == la_c) & (later_key | (same_key & (F.col("seq") > seq)))))
    return rows.orderBy("_la", "ticket_id", "seq").limit(cap).drop("_la")


def delta_size_per_day(feed: DataFrame, cap: int = DELTA_ROW_CAP) -> DataFrame:
    """Per landed day (UTC+07:00 date of ``fetched_at``): distinct rows, distinct
    tickets and whether the day reached the request cap.

    Copies are removed first (shuffle on ``seq``); the distinct-ticket count then
    combines map-side on (day, key), so a hot ticket or a hot day does not pile
    up in one task.
    """
    rows = distinct_rows(feed.select(
        "seq", local_day("fetched_at").alias("fetch_day"), norm_key("ticket_id").alias("_nk")))
    per_day = rows.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("_nk").alias("n_tickets"))
    return per_day.withColumn("at_cap", F.col("n_rows") >= F.lit(cap))


def approx_tickets_per_day(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct tickets per landed day (HyperLogLog++): a fixed-size
    sketch per day instead of a shuffle of every distinct key."""
    return (feed.select(local_day("fetched_at").alias("fetch_day"),
                        norm_key("ticket_id").alias("_nk"))
                .groupBy("fetch_day")
                .agg(F.approx_count_distinct("_nk", rsd).alias("approx_tickets")))


def stale_rows(feed: DataFrame) -> DataFrame:
    """Rows that arrive after a newer version of their ticket: some earlier row
    (smaller ``seq``) of the same ticket has a strictly later ``last_activity``.
    ``newest_before`` is the latest ``last_activity`` among the earlier rows."""
    rows = (distinct_rows(feed.select("seq", "ticket_id", "last_activity")
                          .filter(F.col("ticket_id").isNotNull()))
            .select("seq", "ticket_id", norm_key("ticket_id").alias("_nk"),
                    parse_instant("last_activity").alias("last_activity"))
            .filter(F.col("last_activity").isNotNull()))
    with_prior = prior_running_max(rows, "_nk", "seq", "last_activity", "newest_before")
    return with_prior.filter(F.col("newest_before") > F.col("last_activity")).select(
        "seq", "ticket_id", "last_activity", "newest_before")


def landed_twice(feed: DataFrame) -> DataFrame:
    """Rows landed more than once, with the number of copies.  Rows equal in
    ``seq`` are copies, so counting per ``seq`` is a fixed-width hash aggregate
    rather than a shuffle of whole rows."""
    return (feed.groupBy("seq")
                .agg(F.first("fetched_at").alias("fetched_at"), F.count(F.lit(1)).alias("copies"))
                .filter(F.col("copies") > 1))


def key_spelling_conflicts(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Normalised keys spelt two or more ways across feed and store.  Distinct
    (key, spelling) pairs are found first, so only the few spellings of a key --
    never its rows -- are gathered."""
    spellings = (feed.select("ticket_id").unionByName(store.select("ticket_id"))
                 .filter(F.col("ticket_id").isNotNull())
                 .select(norm_key("ticket_id").alias("norm_key"), "ticket_id")
                 .distinct())
    return (spellings.groupBy("norm_key")
                     .agg(F.array_sort(F.collect_list("ticket_id")).alias("spellings"))
                     .filter(F.size("spellings") >= 2))


def missed_fetch_days(runs: DataFrame) -> DataFrame:
    """Scheduled days from the first to the last run day without a successful
    (HTTP 200) fetch: 'no_run' when no run is recorded, else 'failed'; and whether
    a failed run still advanced the checkpoint."""
    per_day = runs.groupBy("run_day").agg(
        F.max(F.coalesce(F.col("http_status") == 200, F.lit(False))).alias("_ok"),
        F.max(F.coalesce((F.col("http_status") != 200) | F.col("http_status").isNull(), F.lit(False))
              & F.col("checkpoint_at").isNotNull()).alias("_advanced"))
    bounds = runs.agg(F.min("run_day").alias("_lo"), F.max("run_day").alias("_hi"))
    calendar = bounds.select(F.explode(F.sequence("_lo", "_hi")).alias("run_day"))
    joined = calendar.join(per_day, "run_day", "left")
    return (joined.filter(~F.coalesce(F.col("_ok"), F.lit(False)))
                  .select("run_day",
                          F.when(F.col("_ok").isNull(), F.lit("no_run")).otherwise(F.lit("failed")).alias("reason"),
                          F.coalesce(F.col("_advanced"), F.lit(False)).alias("checkpoint_advanced")))


# ---------------------------------------------------------------- reference SQL

_FEED_SELECT = ", ".join(
    (S.utc("fetched_at") + " AS fetched_at") if c == "fetched_at" else c for c in FEED_COLUMNS)

_CREATED = S.instant('"timestamp"')

LATEST_ROW_PER_TICKET_SQL = f"""
SELECT {_FEED_SELECT} FROM (
  SELECT *, row_number() OVER (PARTITION BY {S.norm_key('ticket_id')} ORDER BY seq DESC) AS rn
  FROM ticket_feed WHERE ticket_id IS NOT NULL) WHERE rn = 1
"""

CHANGED_SINCE_DAY_SQL = (f"SELECT {_FEED_SELECT} FROM ticket_feed "
                         f"WHERE {S.instant('last_activity')} >= TIMESTAMP '2023-10-01 00:00:00'")

CREATED_SINCE_DAY_SQL = (f"SELECT {_FEED_SELECT} FROM ticket_feed "
                         f"WHERE {_CREATED} >= TIMESTAMP '2023-10-01 00:00:00'")

CHANGED_BETWEEN_DAYS_SQL = (f"SELECT {_FEED_SELECT} FROM ticket_feed "
                            f"WHERE {S.instant('last_activity')} >= TIMESTAMP '2023-09-01 00:00:00' "
                            f"AND {S.instant('last_activity')} < TIMESTAMP '2023-10-01 00:00:00'")

CAPPED_DELTA_BATCHES_SQL = f"""
SELECT seq, ticket_id, la AS last_activity,
  CAST((row_number() OVER (ORDER BY la, ticket_id, seq) - 1) // {DELTA_ROW_CAP} AS INTEGER) AS batch_no
FROM (SELECT DISTINCT ON (seq) seq, ticket_id, {S.instant('last_activity')} AS la FROM ticket_feed)
WHERE la >= TIMESTAMP '2023-07-01 00:00:00'
"""

DELTA_SIZE_PER_DAY_SQL = f"""
SELECT fetch_day, count(*) AS n_rows, count(DISTINCT nk) AS n_tickets, count(*) >= {DELTA_ROW_CAP} AS at_cap
FROM (SELECT DISTINCT ON (seq) {S.local_day('fetched_at')} AS fetch_day, {S.norm_key('ticket_id')} AS nk
      FROM ticket_feed)
GROUP BY fetch_day
"""

STALE_FEED_ROWS_SQL = f"""
SELECT seq, ticket_id, la AS last_activity, newest_before FROM (
  SELECT seq, ticket_id, la,
    max(la) OVER (PARTITION BY nk ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM (SELECT DISTINCT ON (seq) seq, ticket_id, {S.norm_key('ticket_id')} AS nk,
               {S.instant('last_activity')} AS la
        FROM ticket_feed WHERE ticket_id IS NOT NULL)
  WHERE la IS NOT NULL)
WHERE newest_before > la
"""

LANDED_TWICE_ROWS_SQL = f"""
SELECT seq, {S.utc('fetched_at')} AS fetched_at, count(*) AS copies
FROM ticket_feed GROUP BY ALL HAVING count(*) > 1
"""

KEY_SPELLING_CONFLICTS_SQL = f"""
SELECT nk AS norm_key, list_sort(list(DISTINCT ticket_id)) AS spellings
FROM (SELECT ticket_id, {S.norm_key('ticket_id')} AS nk FROM ticket_feed WHERE ticket_id IS NOT NULL
      UNION ALL
      SELECT ticket_id, {S.norm_key('ticket_id')} AS nk FROM ticket_store WHERE ticket_id IS NOT NULL)
GROUP BY nk HAVING count(DISTINCT ticket_id) >= 2
"""

MISSED_FETCH_DAYS_SQL = """
WITH per_day AS (
  SELECT run_day, bool_or(coalesce(http_status = 200, false)) AS ok,
         bool_or(coalesce(http_status <> 200, true) AND checkpoint_at IS NOT NULL) AS advanced
  FROM fetch_runs GROUP BY run_day),
cal AS (SELECT CAST(unnest(generate_series(min(run_day), max(run_day), INTERVAL 1 DAY)) AS DATE) AS run_day
        FROM fetch_runs)
SELECT cal.run_day, CASE WHEN per_day.ok IS NULL THEN 'no_run' ELSE 'failed' END AS reason,
       coalesce(per_day.advanced, false) AS checkpoint_advanced
FROM cal LEFT JOIN per_day USING (run_day)
WHERE NOT coalesce(per_day.ok, false)
"""


# ------------------------------------------------------ jobs over a data folder

def _read(spark, data_dir, name):
    from civiq.sources.tables import read_table
    return read_table(spark, data_dir, name)


def latest_row_per_ticket(spark, data_dir: str) -> DataFrame:
    return latest_per_ticket(_read(spark, data_dir, "ticket_feed"))


def changed_since_day(spark, data_dir: str, day="2023-10-01") -> DataFrame:
    return changed_since(_read(spark, data_dir, "ticket_feed"), day)


def created_since_day(spark, data_dir: str, day="2023-10-01") -> DataFrame:
    return created_since(_read(spark, data_dir, "ticket_feed"), day)


def changed_between_days(spark, data_dir: str, start="2023-09-01", end="2023-09-30") -> DataFrame:
    return changed_between(_read(spark, data_dir, "ticket_feed"), start, end)


def capped_delta_batches(spark, data_dir: str, day="2023-07-01", cap: int = DELTA_ROW_CAP) -> DataFrame:
    return capped_batches(_read(spark, data_dir, "ticket_feed"), day, cap)


def delta_size_per_day_job(spark, data_dir: str) -> DataFrame:
    return delta_size_per_day(_read(spark, data_dir, "ticket_feed"))


def approx_tickets_per_day_job(spark, data_dir: str) -> DataFrame:
    return approx_tickets_per_day(_read(spark, data_dir, "ticket_feed"))


def stale_feed_rows(spark, data_dir: str) -> DataFrame:
    return stale_rows(_read(spark, data_dir, "ticket_feed"))


def landed_twice_rows(spark, data_dir: str) -> DataFrame:
    return landed_twice(_read(spark, data_dir, "ticket_feed"))


def key_spelling_conflicts_job(spark, data_dir: str) -> DataFrame:
    return key_spelling_conflicts(_read(spark, data_dir, "ticket_feed"),
                                  _read(spark, data_dir, "ticket_store"))


def missed_fetch_days_job(spark, data_dir: str) -> DataFrame:
    return missed_fetch_days(_read(spark, data_dir, "fetch_runs"))
