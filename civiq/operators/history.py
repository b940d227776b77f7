"""Histories of tickets: periods of one state, states by day, and how long tickets stay open.

Versions of one ticket, or tickets of one district, can be a large part of the table.  Their order
matters here, so they are cut into ranges: each range is worked through by itself, and what it
passes on to the next ones is summed up in one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import is_missing, local_day, norm_key, parse_instant
from civiq.schema import RESOLVED_STATE
from civiq.session import shared_dir
from civiq.sources.tables import read_table

_DAY_MICROS = 86_400_000_000


def ticket_versions(feed: DataFrame, store: DataFrame) -> DataFrame:
    """Stored and landed rows with a key, a state and a readable ``last_activity``: ``norm_key, state,
    at`` and ``turn``, the order of versions of one instant (stored rows first, then by arrival)."""
    rows = store.select("ticket_id", "state", "last_activity", F.struct(F.lit(0).alias("source"), F.col("ticket_id").alias("spelling"),
                                                                       F.lit(0).cast("bigint").alias("seq")).alias("turn"))
    landed = feed.select("ticket_id", "state", "last_activity", F.struct(F.lit(1).alias("source"), F.lit("").alias("spelling"),
                                                                        F.col("seq")).alias("turn"))
    complete = ~(is_missing("ticket_id") | is_missing("state") | is_missing("last_activity"))
    return (rows.union(landed).filter(complete)
            .select(norm_key("ticket_id").alias("norm_key"), "state", parse_instant("last_activity").alias("at"), "turn")
            .filter("at is not null"))


def state_periods(versions: DataFrame) -> DataFrame:
    """``norm_key, period_no, state, from_at, to_at`` from :func:`ticket_versions`.

    Consecutive versions of one state are one period; copies of a version change nothing.  A day of a
    ticket is worked through by itself; only its first and last states meet those of other days.
    """
    day = F.floor(F.unix_micros("at") / F.lit(_DAY_MICROS))
    within = Window.partitionBy("norm_key", "day").orderBy("at", "turn")
    changes = (versions.withColumn("day", day).withColumn("before", F.lag("state").over(within))
               .filter("before is null or before <> state").withColumn("n", F.row_number().over(within)))
    days = changes.groupBy("norm_key", "day").agg(
        F.min_by("state", "n").alias("first"), F.max_by("state", "n").alias("last"), F.count("*").alias("size"),
        F.min("at").alias("first_at"), F.min(F.when(F.col("n") > 1, F.col("at"))).alias("second_at"))
    in_turn = Window.partitionBy("norm_key").orderBy("day")
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(in_turn), F.lit(False))  # no change since the day before
    days = (days.withColumn("goes_on", goes_on)
            .withColumn("earlier", F.coalesce(F.sum(F.col("size") - F.col("goes_on").cast("int")).over(
                in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("next_at", F.first(F.when(F.col("goes_on"), F.col("second_at")).otherwise(F.col("first_at")), ignorenulls=True).over(
                in_turn.rowsBetween(1, Window.unboundedFollowing)))
            .select("norm_key", "day", "goes_on", "earlier", "next_at"))
    return (changes.join(days, ["norm_key", "day"])
            .withColumn("to_at", F.coalesce(F.lead("at").over(within), F.col("next_at")))
            .filter("not (goes_on and n = 1)")
            .select("norm_key", (F.col("earlier") + F.col("n") - 1 - F.col("goes_on").cast("int")).cast("int").alias("period_no"),
                    "state", F.col("at").alias("from_at"), "to_at"))


def states_per_day(periods: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """``day, state, tickets, entered, left_state`` for each day (UTC+07:00) and each state of ``periods``.

    Periods are counted by day and state first, so what is summed up in order is as small as the calendar.
    """
    events = periods.select(F.explode(F.array(
        F.struct(local_day("from_at").alias("day"), "state", F.lit(1).alias("entered"), F.lit(0).alias("left_state")),
        F.struct(local_day("to_at").alias("day"), "state", F.lit(0).alias("entered"), F.lit(1).alias("left_state")))).alias("e")).select("e.*")
    first, last = (F.lit(d).cast("date") for d in (first_day, last_day))
    # what happened before the first day counts as its eve
    counted = (events.filter(F.col("day") <= last)
               .groupBy(F.greatest("day", F.date_sub(first, 1)).alias("day"), "state")
               .agg(F.sum("entered").alias("entered"), F.sum("left_state").alias("left_state")))
    calendar = periods.select("state").distinct().withColumn("day", F.explode(F.sequence(F.date_sub(first, 1), last)))
    so_far = Window.partitionBy("state").orderBy("day")
    return (calendar.join(counted, ["day", "state"], "left").fillna(0, ["entered", "left_state"])
            .withColumn("tickets", F.sum(F.col("entered") - F.col("left_state")).over(so_far))
            .filter(F.col("day") >= first).select("day", "state", "tickets", "entered", "left_state"))


def open_shares(store: DataFrame, as_of: Column) -> DataFrame:
    """``district, elapsed_us, at_risk, resolved, share_open``: the share of a district's tickets that is
    still open after each waiting time (the product-limit estimate).

    Tickets not resolved by ``as_of`` count as open for as long as they have been.  Times are counted
    per district first, then cut into ranges across all tasks.
    """
    spark = store.sparkSession
    shared_dir(spark)
    opened, closed = parse_instant("timestamp"), parse_instant("last_activity")
    finished = F.coalesce(F.col("state") == RESOLVED_STATE, F.lit(False))
    tickets = (store.select("district", opened.alias("opened"), closed.alias("closed"), finished.alias("finished"))
               .filter((F.col("opened") <= as_of) & ~(F.col("finished") & F.col("closed").isNull()))
               .withColumn("resolved", F.col("finished") & (F.col("closed") <= as_of)))
    until = F.when(F.col("resolved"), F.col("closed")).otherwise(as_of)
    # null is a district too, and a key must not be null to be joined
    keyed = tickets.select(F.to_json(F.struct("district")).alias("key"), "district", "resolved",
                           (F.unix_micros(until) - F.unix_micros("opened")).alias("elapsed_us"))
    counted = keyed.groupBy("key", "elapsed_us").agg(
        F.first("district").alias("district"), F.count("*").alias("n"), F.count_if("resolved").alias("resolved"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = counted.repartitionByRange(parts, "key", "elapsed_us").withColumn("part", F.spark_partition_id()).checkpoint()

    within = Window.partitionBy("key", "part").orderBy("elapsed_us")
    later, earlier = within.rowsBetween(0, Window.unboundedFollowing), within.rowsBetween(Window.unboundedPreceding, 0)
    parts_of = Window.partitionBy("key").orderBy("part")

    def others(rows: DataFrame, value: str, frame) -> DataFrame:
        """``value`` summed over the other ranges of ``frame``, one row per key and range."""
        sums = rows.groupBy("key", "part").agg(F.sum(value).alias("s"))
        return sums.select("key", "part", F.coalesce(F.sum("s").over(frame), F.lit(0)).alias("others"))

    risks = (ranged.join(others(ranged, "n", parts_of.rowsBetween(1, Window.unboundedFollowing)), ["key", "part"])
             .withColumn("at_risk", F.col("others") + F.sum("n").over(later)).drop("others")
             .withColumn("kept", F.when(F.col("resolved") < F.col("at_risk"), F.log1p(-F.col("resolved") / F.col("at_risk"))).otherwise(0.0)))
    shares = (risks.join(others(risks, "kept", parts_of.rowsBetween(Window.unboundedPreceding, -1)), ["key", "part"])
              .withColumn("share_open", F.exp(F.col("others") + F.sum("kept").over(earlier))))
    return shares.filter("resolved > 0").select(
        "district", "elapsed_us", "at_risk", "resolved",
        F.when(F.col("resolved") == F.col("at_risk"), 0.0).otherwise(F.col("share_open")).alias("share_open"))


# ------------------------------------------------------ jobs over a data folder

def ticket_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return state_periods(ticket_versions(read_table(spark, data_dir, "ticket_feed"), read_table(spark, data_dir, "ticket_store")))


def tickets_by_state_per_day(spark: SparkSession, data_dir: str, first_day: str = "2023-07-01",
                             last_day: str = "2023-12-31") -> DataFrame:
    return states_per_day(ticket_state_history(spark, data_dir), first_day, last_day)


def resolution_curves(spark: SparkSession, data_dir: str, as_of: str = "2023-07-01T00:00:00+07:00") -> DataFrame:
    return open_shares(read_table(spark, data_dir, "ticket_store"), F.lit(as_of).cast("timestamp"))


# ---------------------------------------------------------------- reference SQL

_SEEN = " AND ".join(f"NOT {S.is_missing(c)}" for c in ("ticket_id", "state", "last_activity"))

TICKET_STATE_HISTORY_SQL = f"""
WITH v AS (
  SELECT {S.norm_key('ticket_id')} AS norm_key, state, {S.instant('last_activity')} AS seen_at, 0 AS source, ticket_id AS spelling, 0 AS seq
  FROM ticket_store WHERE {_SEEN}
  UNION
  SELECT {S.norm_key('ticket_id')}, state, {S.instant('last_activity')}, 1, '', seq FROM ticket_feed WHERE {_SEEN}),
changes AS (SELECT * FROM (SELECT *, lag(state) OVER w AS before FROM v WHERE seen_at IS NOT NULL
                           WINDOW w AS (PARTITION BY norm_key ORDER BY seen_at, source, spelling, seq))
            WHERE before IS NULL OR before <> state)
SELECT norm_key, CAST(row_number() OVER w - 1 AS INTEGER) AS period_no, state, seen_at AS from_at, lead(seen_at) OVER w AS to_at
FROM changes WINDOW w AS (PARTITION BY norm_key ORDER BY seen_at, source, spelling, seq)
"""

TICKETS_BY_STATE_PER_DAY_SQL = f"""
WITH p AS (SELECT state, from_at + INTERVAL 7 HOUR AS f, to_at + INTERVAL 7 HOUR AS t FROM ({TICKET_STATE_HISTORY_SQL})),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-07-01', DATE '2023-12-31', INTERVAL 1 DAY)) AS DATE) AS day)
SELECT day, state, count(*) FILTER (f < day + 1 AND (t IS NULL OR t >= day + 1)) AS tickets,
  count(*) FILTER (f >= day AND f < day + 1) AS entered, count(*) FILTER (t >= day AND t < day + 1) AS left_state
FROM d, p GROUP BY day, state
"""

RESOLUTION_CURVES_SQL = f"""
WITH t AS (SELECT district, {S.instant('"timestamp"')} AS opened, {S.instant('last_activity')} AS closed,
             coalesce(state = '{RESOLVED_STATE}', false) AS finished, TIMESTAMP '2023-06-30 17:00:00' AS as_of FROM ticket_store),
u AS (SELECT district, finished AND closed <= as_of AS done,
        epoch_us(CASE WHEN finished AND closed <= as_of THEN closed ELSE as_of END) - epoch_us(opened) AS elapsed_us
      FROM t WHERE opened <= as_of AND NOT (finished AND closed IS NULL)),
c AS (SELECT district, elapsed_us, count(*) AS n, count(*) FILTER (done) AS resolved FROM u GROUP BY ALL),
r AS (SELECT *, CAST(sum(n) OVER (PARTITION BY district ORDER BY elapsed_us DESC) AS BIGINT) AS at_risk FROM c)
SELECT * FROM (
  SELECT district, elapsed_us, at_risk, resolved,
    CASE WHEN resolved = at_risk THEN 0.0 ELSE exp(sum(CASE WHEN resolved < at_risk THEN ln(1 - resolved / at_risk) ELSE 0 END)
      OVER (PARTITION BY district ORDER BY elapsed_us)) END AS share_open
  FROM r) WHERE resolved > 0
"""
