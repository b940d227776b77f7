"""Small stored summaries of landed days, which answer questions about any range of days.

A day's summary holds sketches that can be merged: one of its distinct tickets and one of its
resolution times.  Its rows are read once, when it is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civiq.functions import duration_hours, local_day, norm_key, parse_instant
from civiq.schema import RESOLVED_STATE
from civiq.session import scratch_path
from civiq.sources.snapshots import attempt_path, completed_children
from civiq.sources.tables import read_table

#: Sizes of the sketches: about 0.8 % error for distinct tickets (two to the 14th registers), and
#: about 0.3 % of all ranks for resolution times.
TICKETS_LOG2, HOURS_SIZE = 14, 1000

_SUMMARY = "day date, tickets binary, resolved_rows bigint, hours binary"


def read_summaries(spark: SparkSession, root: str) -> DataFrame:
    done = [f"{root}/{name}" for name in completed_children(spark, root, "v")]
    return spark.read.schema(_SUMMARY).parquet(*done) if done else spark.createDataFrame([], _SUMMARY)


def summarise_new_days(spark: SparkSession, feed: DataFrame, root: str) -> None:
    """Add a summary for each landed day (UTC+07:00) of ``feed`` that has none; others stay as they are.

    Rows that are equal in ``seq`` count once.
    """
    known = [r["day"] for r in read_summaries(spark, root).select("day").collect()]
    rows = feed.withColumn("day", local_day("fetched_at"))
    if known:
        rows = rows.filter(~F.col("day").isin(known))
    hours = F.when(F.col("state") == RESOLVED_STATE, duration_hours(parse_instant("timestamp"), parse_instant("last_activity")))
    narrow = rows.select("day", "seq", norm_key("ticket_id").alias("ticket"), hours.alias("hours")).dropDuplicates(["day", "seq"])
    days = narrow.groupBy("day").agg(
        F.hll_sketch_agg("ticket", TICKETS_LOG2).alias("tickets"), F.count("hours").alias("resolved_rows"),
        F.kll_sketch_agg_double("hours", HOURS_SIZE).alias("hours"))
    days.write.parquet(attempt_path(root, len(completed_children(spark, root, "v")) + 1))


def activity_over_ranges(summaries: DataFrame, lengths=(1, 7, 30)) -> DataFrame:
    """``last_day, days, approx_tickets, resolved_rows, median_hours, p90_hours`` for the ``lengths``
    calendar days up to each summarised day, from summaries alone."""
    covers = F.explode(F.flatten(F.array(*[F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.struct(
        F.date_add("day", i).alias("last_day"), F.lit(n).alias("days"))) for n in lengths])))
    merged = (summaries.select(covers.alias("range"), "tickets", "resolved_rows", "hours").select("range.*", "tickets", "resolved_rows", "hours")
              .join(summaries.select(F.col("day").alias("last_day")), "last_day", "left_semi")
              .groupBy("last_day", "days").agg(
                  F.hll_sketch_estimate(F.hll_union_agg("tickets")).alias("approx_tickets"),
                  F.sum("resolved_rows").alias("resolved_rows"), F.kll_merge_agg_double("hours").alias("hours")))
    quantile = lambda p: F.when(F.col("resolved_rows") > 0, F.kll_sketch_get_quantile_double("hours", F.lit(p)))
    return merged.select("last_day", "days", "approx_tickets", "resolved_rows",
                         quantile(0.5).alias("median_hours"), quantile(0.9).alias("p90_hours"))


def activity_over_day_ranges(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Tickets and resolution times over 1, 7 and 30 days up to each landed day.

    ``root`` is the folder of the stored summaries; without it new ones are made.
    """
    root = root or scratch_path(spark, "daily-summaries")
    summarise_new_days(spark, read_table(spark, data_dir, "ticket_feed"), root)
    return activity_over_ranges(read_summaries(spark, root))
