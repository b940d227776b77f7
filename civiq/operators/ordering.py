"""Dense numbering, order statistics and ordered running values without funnelling
data through one task.

Spark has no distributed ``zipWithIndex`` for DataFrames, and a window without
``partitionBy`` moves every row into a single partition.  :func:`ordered_index`
instead range-partitions the rows on the sort key, numbers each partition
locally (``monotonically_increasing_id`` carries the partition id in its upper
bits and the position in the lower 33), writes the numbered rows with a reliable
checkpoint so that a lost executor recomputes nothing differently, and adds
per-partition offsets from a table with one row per (partition, group).  That
table's size is bounded by the number of partitions plus the number of groups,
so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civiq.session import shared_dir

_LOCAL_BITS = 33


def _names(cols) -> list[str]:
    return [c if isinstance(c, str) else c._jc.toString() for c in cols]


def ordered_index(df: DataFrame, order_by, partition_by=(), name: str = "row_index",
                  total: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0..n-1 within each ``partition_by`` group in ``order_by``
    order.  ``order_by`` must be a total order within a group for the numbering
    to be reproducible.  ``total`` optionally adds the group's row count.

    The result does not depend on how the input is partitioned.  Group columns
    must not be null.
    """
    spark = df.sparkSession
    shared_dir(spark)
    order_by = list(order_by)
    partition_by = list(partition_by)
    keys = partition_by + order_by
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(parts, *keys)
                  .sortWithinPartitions(*keys)
                  .withColumn("_oi_id", F.monotonically_increasing_id())
                  .checkpoint(eager=True))
    numbered = (numbered
                .withColumn("_oi_part", F.shiftright("_oi_id", _LOCAL_BITS))
                .withColumn("_oi_local", F.col("_oi_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    group_names = _names(partition_by)
    stats = numbered.groupBy("_oi_part", *group_names).agg(
        F.count(F.lit(1)).alias("_oi_n"), F.min("_oi_local").alias("_oi_first"))
    before = Window.partitionBy(*group_names).orderBy("_oi_part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_oi_base", F.coalesce(F.sum("_oi_n").over(before), F.lit(0)))
    if total:
        offsets = offsets.withColumn(
            total, F.sum("_oi_n").over(Window.partitionBy(*group_names)))
    offsets = offsets.drop("_oi_n")
    if not partition_by:
        # one row per range partition: bounded by the partition count
        offsets = F.broadcast(offsets)
    out = numbered.join(offsets, ["_oi_part", *group_names])
    out = out.withColumn(name, F.col("_oi_base") + F.col("_oi_local") - F.col("_oi_first"))
    return out.drop("_oi_id", "_oi_part", "_oi_local", "_oi_first", "_oi_base")


def exact_quantiles(df: DataFrame, value: str, probs, group: str | None = None) -> DataFrame:
    """Linearly interpolated quantiles (position ``(n-1)·p`` from 0) per group.

    Exact at any size: rows are first counted per distinct value, so a value that most
    rows share is one row from there on.  The distinct values are then range-partitioned
    and their counts summed up in order, which gives the positions each value covers.
    No task holds a whole group (unlike the ``percentile`` aggregate, whose buffer keeps
    every distinct value of a group).  Returns ``[group,] p, value``.
    """
    spark = df.sparkSession
    shared_dir(spark)
    groups = [group] if group else []
    counted = (df.select(*groups, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
               .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c")))
    ranged = (counted.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *groups, "_v")
              .withColumn("_part", F.spark_partition_id()).checkpoint())
    whole = Window.partitionBy(*groups)
    earlier = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # one row per range partition and group
    sums = ranged.groupBy(*groups, "_part").agg(F.sum("_c").alias("_s")).select(
        *groups, "_part", F.coalesce(F.sum("_s").over(earlier), F.lit(0)).alias("_base"), F.sum("_s").over(whole).alias("_n"))
    within = Window.partitionBy(*groups, "_part").orderBy("_v").rowsBetween(Window.unboundedPreceding, -1)
    first = F.col("_base") + F.coalesce(F.sum("_c").over(within), F.lit(0))
    covers = lambda at: (F.col("_first") <= at) & (at < F.col("_first") + F.col("_c"))
    low = F.floor("_pos")
    picked = (ranged.join(sums, [*groups, "_part"]).withColumn("_first", first)
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in probs])))
              .withColumn("_pos", F.col("p") * (F.col("_n") - 1))
              .filter(covers(low) | covers(low + 1))
              .groupBy(*groups, "p").agg(
                  F.min(F.when(covers(low), F.col("_v"))).alias("_a"),
                  F.min(F.when(covers(low + 1), F.col("_v"))).alias("_b"),
                  F.first(F.col("_pos") - low).alias("_frac")))
    return picked.select(
        *groups, "p",
        F.when(F.col("_b").isNull() | (F.col("_frac") == 0), F.col("_a"))
         .otherwise(F.col("_a") + (F.col("_b") - F.col("_a")) * F.col("_frac")).alias("value"))


def prior_running_max(df: DataFrame, key: str, order: str, value: str, out: str,
                      buckets: int = 1024) -> DataFrame:
    """Per ``key``, the greatest ``value`` among rows with a smaller ``order``
    (null when there is none).  ``order`` must be unique within a key.

    Skew-safe: rows are cut into ``order`` ranges taken from global quantiles, so
    a key holding a third of all rows is spread over many tasks.  Per-range maxima
    are combined with a window over at most ``buckets`` rows per key, and the
    final running maximum runs within (key, range).
    """
    from pyspark.ml.feature import Bucketizer

    bounds = sorted(set(df.approxQuantile(order, [i / buckets for i in range(1, buckets)], 0.001)))
    splits = [float("-inf"), *[float(b) for b in bounds or [0]], float("inf")]  # an empty table has no bounds
    bucketed = Bucketizer(splits=splits, inputCol="_pm_order_d", outputCol="_pm_b").transform(
        df.withColumn("_pm_order_d", F.col(order).cast("double"))).drop("_pm_order_d")
    per_bucket = bucketed.groupBy(key, "_pm_b").agg(F.max(value).alias("_pm_bmax"))
    earlier = Window.partitionBy(key).orderBy("_pm_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(key, "_pm_b", F.max("_pm_bmax").over(earlier).alias("_pm_carry"))
    joined = bucketed.join(carry, [key, "_pm_b"])
    within = Window.partitionBy(key, "_pm_b").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    result = joined.withColumn(out, F.greatest(F.col("_pm_carry"), F.max(value).over(within)))
    return result.drop("_pm_b", "_pm_carry")


def exact_ceil_share(n: Column, numerator: int, denominator: int) -> Column:
    """ceil(n · numerator / denominator) in exact integer arithmetic."""
    return F.floor((n * F.lit(numerator) + F.lit(denominator - 1)) / F.lit(denominator)).cast("bigint")
