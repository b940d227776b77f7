"""Profiles and summary statistics.

Column profiles are one aggregate pass with one conditional count per column,
unpivoted afterwards with ``stack`` -- never one job per column.  Quartiles are
exact and linearly interpolated, computed with :func:`exact_quantiles` so no task
holds all values of a column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiq import sql as S
from civiq.functions import is_na_token
from civiq.operators.ordering import exact_quantiles
from civiq.schema import FEED_COLUMNS, RAW_COLUMNS, STORE_COLUMNS, WINE_LABEL, WINE_MEASURES

QUARTILES = (0.25, 0.5, 0.75)


def _stack(agg_row: DataFrame, entries, fields: str) -> DataFrame:
    """Unpivot a one-row aggregate: ``entries`` is a list of SQL tuples."""
    n = len(entries)
    return agg_row.selectExpr(f"stack({n}, {', '.join(entries)}) AS ({fields})")


def feed_column_profile(feed: DataFrame) -> DataFrame:
    """Per feed column in table order: non-null values, NA-token values and rows
    the cleaning will drop because of that column (null or NA token)."""
    aggs = []
    for i, c in enumerate(FEED_COLUMNS):
        token = is_na_token(c) if c in RAW_COLUMNS else F.lit(False)
        aggs += [F.count(F.col(c)).alias(f"nn{i}"),
                 F.sum(token.cast("long")).alias(f"na{i}"),
                 F.sum((F.col(c).isNull() | token).cast("long")).alias(f"inc{i}")]
    row = feed.agg(*aggs)
    entries = [f"CAST({i + 1} AS INT), '{c}', nn{i}, coalesce(na{i}, 0L), coalesce(inc{i}, 0L)"
               for i, c in enumerate(FEED_COLUMNS)]
    return _stack(row, entries, "position, column_name, non_null, na_tokens, incomplete_rows")


def column_profile(df: DataFrame) -> DataFrame:
    """Name, type and non-null count of every column, in table order."""
    row = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"nn{i}") for i, c in enumerate(df.columns)])
    entries = [f"CAST({i + 1} AS INT), '{f.name}', '{f.dataType.simpleString()}', nn{i}"
               for i, f in enumerate(df.schema.fields)]
    return _stack(row, entries, "position, column_name, data_type, non_null")


def describe_column(df: DataFrame, column: str) -> DataFrame:
    """count, mean, std (sample), min, 25%, 50%, 75%, max of one numeric column,
    one row per statistic."""
    v = F.col(column).cast("double")
    basic = df.agg(F.count(v).alias("count"), F.avg(v).alias("mean"),
                   F.stddev_samp(v).alias("std"), F.min(v).alias("min"), F.max(v).alias("max"))
    stats = _stack(basic, ["'count', CAST(count AS DOUBLE)", "'mean', mean", "'std', std",
                           "'min', min", "'max', max"], "statistic, value")
    q = exact_quantiles(df, column, QUARTILES).select(
        F.concat((F.col("p") * 100).cast("int").cast("string"), F.lit("%")).alias("statistic"),
        "value")
    return stats.unionByName(q)


def describe_columns(df: DataFrame, columns) -> DataFrame:
    """Per column: count, mean, std (sample), min, q25, q50, q75, max.  One
    aggregate for the moments and one grouped quantile pass over the unpivoted
    values."""
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    entries = [f"'{c}', n{i}, m{i}, s{i}, lo{i}, hi{i}" for i, c in enumerate(columns)]
    moments = _stack(df.agg(*aggs), entries, "column_name, count, mean, std, min, max")
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
    q = exact_quantiles(long, "value", QUARTILES, group="column_name")
    wide = q.groupBy("column_name").agg(*[
        F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
        for p, name in zip(QUARTILES, ("q25", "q50", "q75"))])
    return moments.join(wide, "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quantiles(df: DataFrame, column: str,
                     probs=(0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                     relative_error: float = 0.001) -> DataFrame:
    """Approximate percentiles (Greenwald-Khanna sketch, mergeable across tasks):
    each value is an actual input value whose rank is within ``relative_error·n``
    of ``p·n``."""
    arr = df.agg(F.percentile_approx(F.col(column).cast("double"), list(probs),
                                     int(round(1 / relative_error))).alias("q"))
    return arr.select(F.posexplode("q").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), "value")


# ---------------------------------------------------------------- reference SQL

FEED_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, count({c}) AS non_null, "
    + (f"count(*) FILTER (WHERE {S.is_na_token(c)}) AS na_tokens, "
       f"count(*) FILTER (WHERE {S.is_missing(c)}) AS incomplete_rows"
       if c in RAW_COLUMNS else
       f"CAST(0 AS BIGINT) AS na_tokens, count(*) FILTER (WHERE {c} IS NULL) AS incomplete_rows")
    + " FROM ticket_feed"
    for i, c in enumerate(FEED_COLUMNS))

STORE_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, 'string' AS data_type, "
    f"count(\"{c}\") AS non_null FROM ticket_store" for i, c in enumerate(STORE_COLUMNS))

WINE_COLUMNS = [*WINE_MEASURES, WINE_LABEL]

DESCRIBE_WINE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM wine_samples"
    for c in WINE_COLUMNS)


# ------------------------------------------------------ jobs over a data folder

def _read(spark, data_dir, name):
    from civiq.sources.tables import read_table
    return read_table(spark, data_dir, name)


def feed_column_profile_job(spark, data_dir: str) -> DataFrame:
    return feed_column_profile(_read(spark, data_dir, "ticket_feed"))


def store_column_profile(spark, data_dir: str) -> DataFrame:
    return column_profile(_read(spark, data_dir, "ticket_store"))


def describe_wine(spark, data_dir: str) -> DataFrame:
    return describe_columns(_read(spark, data_dir, "wine_samples"), WINE_COLUMNS)
