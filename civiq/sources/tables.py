"""Parquet tables of a data folder, addressed by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections applied later
    are pushed into the Parquet scan by Catalyst."""
    return spark.read.parquet(table_path(data_dir, name))
