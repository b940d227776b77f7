"""Relational tables over JDBC.

Reads split the key space into parallel ranges (``partitionColumn`` bounds, or
explicit predicates for text keys) so every row is read exactly once by one of
several tasks.  Writes commit in batches (``batchsize``).  Connection options
are passed in and never logged.  No database is started by this module; the
caller supplies the URL of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def key_range_predicates(column: str, bounds: list[str]) -> list[str]:
    """WHERE clauses covering a text key space without gaps or overlaps:
    ``< b0``, ``>= b0 AND < b1``, ..., ``>= bn`` (plus ``IS NULL``)."""
    preds = []
    lower = None
    for b in bounds:
        cond = f"{column} < '{b}'" if lower is None else f"{column} >= '{lower}' AND {column} < '{b}'"
        preds.append(cond)
        lower = b
    preds.append(f"{column} >= '{lower}'" if lower is not None else "1 = 1")
    preds.append(f"{column} IS NULL")
    return preds


def read_table(spark: SparkSession, url: str, table: str, key: str, bounds: list[str],
               properties: dict) -> DataFrame:
    """Read ``table`` in parallel, one task per key range."""
    return spark.read.jdbc(url, table, predicates=key_range_predicates(key, bounds),
                           properties=dict(properties))


def write_table(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 1000,
                mode: str = "append") -> None:
    """Insert ``df`` into ``table`` committing every ``batch_size`` rows; the
    final short batch is committed too."""
    (df.write.mode(mode).option("batchsize", str(batch_size))
       .jdbc(url, table, properties=dict(properties)))
