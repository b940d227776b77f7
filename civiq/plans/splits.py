"""Reproducible splits, folds and batches.

Tickets are ordered by the first 15 hex digits of ``md5('<seed>:' || ticket_id)``
(as fixed-width text they sort like the integer they spell), ties by ticket id.
Positions in that order come from :func:`ordered_index`, so the result depends on
neither partitioning nor run, and every ticket lands wholly on one side.
Shares are applied in exact integer arithmetic (``ceil(0.3·n)`` is
``(3n + 9) div 10``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.operators.ordering import exact_ceil_share, ordered_index


def hash_order_key(column: str, seed) -> F.Column:
    """First 15 hex digits of md5('<seed>:' || column)."""
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col(column))), 1, 15)


def ranked_tickets(rows: DataFrame, seed, key: str = "ticket_id") -> DataFrame:
    """Distinct tickets with ``_h`` (hash order key), ``_rank`` (0-based position
    in hash order) and ``_n`` (number of tickets)."""
    tickets = rows.select(key).distinct().withColumn("_h", hash_order_key(key, seed))
    return ordered_index(tickets, ["_h", key], name="_rank", total="_n")


def split_by_ticket(rows: DataFrame, test_share=(3, 10), seed=2023, key: str = "ticket_id") -> DataFrame:
    """Add ``split``: the first ceil(share·n) tickets in hash order are 'test'."""
    num, den = test_share
    ranked = ranked_tickets(rows, seed, key).withColumn(
        "split", F.when(F.col("_rank") < exact_ceil_share(F.col("_n"), num, den), F.lit("test"))
                  .otherwise(F.lit("train")))
    return rows.join(ranked.select(key, "split", "_h", "_rank", "_n"), key)


def fold_of(position: F.Column, m: F.Column, k: int) -> F.Column:
    """Fold number of the ``position``-th of ``m`` ordered items cut into ``k``
    contiguous folds, the first ``m mod k`` one item larger."""
    q = F.floor(m / F.lit(k))
    r = m - q * F.lit(k)
    big = r * (q + 1)
    return F.when(position < big, F.floor(position / (q + 1))).otherwise(
        r + F.floor((position - big) / F.greatest(q, F.lit(1)))).cast("int")


def assign_folds(rows: DataFrame, k: int = 5, test_share=(3, 10), seed=2023) -> DataFrame:
    """``ticket_id, fold`` for every train-side ticket of :func:`split_by_ticket`,
    in the split's order, cut into ``k`` contiguous folds."""
    num, den = test_share
    ranked = ranked_tickets(rows, seed)
    n_test = exact_ceil_share(F.col("_n"), num, den)
    train = ranked.filter(F.col("_rank") >= n_test)
    return train.select("ticket_id", fold_of(F.col("_rank") - n_test, F.col("_n") - n_test, k).alias("fold"))


def validation_batches(rows: DataFrame, valid_share=(1, 10), seed=31, batch_size: int = 32) -> DataFrame:
    """Hold out floor(share·n) tickets (first in hash order) as 'valid'; within
    each side order rows by ticket order then ``label_pos`` and cut them into
    consecutive batches."""
    num, den = valid_share
    ranked = ranked_tickets(rows, seed).withColumn(
        "split", F.when(F.col("_rank") < F.floor(F.col("_n") * F.lit(num) / F.lit(den)), F.lit("valid"))
                  .otherwise(F.lit("train")))
    joined = rows.select("ticket_id", "label_pos").join(ranked.select("ticket_id", "_h", "split"), "ticket_id")
    numbered = ordered_index(joined, ["_h", "ticket_id", "label_pos"], ["split"], name="_i")
    return numbered.select("ticket_id", "label_pos", "split",
                           F.floor(F.col("_i") / F.lit(batch_size)).cast("int").alias("batch_id"))


def split_rows_by_value(df: DataFrame, test_share=(1, 4), seed: int = 40) -> DataFrame:
    """Add ``split`` to rows without a key: exactly ceil(share·n) rows are 'test',
    chosen by a seeded hash of the row's values (ties -- identical rows -- broken
    by the values themselves, which makes them interchangeable).  Depends only on
    row values and the seed."""
    num, den = test_share
    cols = df.columns
    keyed = df.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
    ranked = ordered_index(keyed, ["_h", *cols], name="_rank", total="_n")
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < exact_ceil_share(F.col("_n"), num, den), F.lit("test"))
                  .otherwise(F.lit("train"))).select(*cols, "split")


# ---------------------------------------------------------------- reference SQL

def _split_sql(source: str, seed, share) -> str:
    num, den = share
    return f"""
WITH tt AS ({source}),
t AS (SELECT ticket_id, row_number() OVER (ORDER BY {S.hash_order(seed, 'ticket_id')}, ticket_id) - 1 AS rk,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT ticket_id FROM tt))
SELECT tt.*, CASE WHEN rk < (n * {num} + {den - 1}) // {den} THEN 'test' ELSE 'train' END AS split, rk, n
FROM tt JOIN t USING (ticket_id)
"""


def _tt():
    from civiq.plans.training import TRAINING_TABLE_HOURS_SQL
    return TRAINING_TABLE_HOURS_SQL


SPLIT_TICKETS_SQL = f"SELECT ticket_id, label_pos, split FROM ({_split_sql(_tt(), 2023, (3, 10))})"

ASSIGN_FOLDS_SQL = f"""
WITH t AS (SELECT ticket_id, row_number() OVER (ORDER BY {S.hash_order(2023, 'ticket_id')}, ticket_id) - 1 AS rk,
                  count(*) OVER () AS n
           FROM (SELECT DISTINCT ticket_id FROM ({_tt()}))),
tr AS (SELECT ticket_id, rk - (n * 3 + 9) // 10 AS j, n - (n * 3 + 9) // 10 AS m FROM t
       WHERE rk >= (n * 3 + 9) // 10)
SELECT ticket_id, CAST(CASE WHEN j < (m % 5) * (m // 5 + 1) THEN j // (m // 5 + 1)
                       ELSE (m % 5) + (j - (m % 5) * (m // 5 + 1)) // greatest(m // 5, 1) END AS INTEGER) AS fold
FROM tr
"""

VALIDATION_BATCHES_SQL = f"""
WITH tt AS ({_tt()}),
t AS (SELECT ticket_id, {S.hash_order(31, 'ticket_id')} AS h,
             row_number() OVER (ORDER BY {S.hash_order(31, 'ticket_id')}, ticket_id) - 1 AS rk,
             count(*) OVER () AS n
      FROM (SELECT DISTINCT ticket_id FROM tt)),
j AS (SELECT tt.ticket_id, tt.label_pos, t.h, CASE WHEN rk < n // 10 THEN 'valid' ELSE 'train' END AS split
      FROM tt JOIN t USING (ticket_id))
SELECT ticket_id, label_pos, split,
       CAST((row_number() OVER (PARTITION BY split ORDER BY h, ticket_id, label_pos) - 1) // 32 AS INTEGER)
         AS batch_id
FROM j
"""


# ------------------------------------------------------ jobs over a data folder

def split_tickets(spark, data_dir: str) -> DataFrame:
    from civiq.plans.training import training_table_hours
    return split_by_ticket(training_table_hours(spark, data_dir)).select("ticket_id", "label_pos", "split")


def assign_folds_job(spark, data_dir: str) -> DataFrame:
    from civiq.plans.training import training_table_hours
    return assign_folds(training_table_hours(spark, data_dir))


def validation_batches_job(spark, data_dir: str) -> DataFrame:
    from civiq.plans.training import training_table_hours
    return validation_batches(training_table_hours(spark, data_dir))


def split_wine(spark, data_dir: str) -> DataFrame:
    from civiq.sources.tables import read_table
    return split_rows_by_value(read_table(spark, data_dir, "wine_samples"), (1, 4), 40)
