"""Delimited-text and JSON sources and sinks with explicit schemas.

CSV is read with ``multiLine`` and ``"`` as both quote and escape, so quoted
commas, doubled quotes and newlines inside a field survive; a multi-line CSV
file cannot be split, so parallelism comes from landing many files, and a
written file ends after :data:`FILE_ROWS` rows.  Nothing infers types: schemas
are given, and text stays text until a typed column is derived from it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civiq.functions import null_if_na
from civiq.schema import FEED_FILE_SCHEMA, RAW_COLUMNS, WINE_LABEL, WINE_MEASURES, WINE_SOURCE_HEADER

CSV_READ_OPTIONS = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"',
                    "mode": "FAILFAST", "encoding": "UTF-8"}

#: Reading text back exactly: an unquoted empty field is null and a quoted empty
#: field ("") is the empty string.  Spark maps any field equal to ``nullValue``
#: to null, so it is set to a control character that landed text does not hold.
EXACT_READ_OPTIONS = {**CSV_READ_OPTIONS, "nullValue": "\u0001"}

#: Writing: quote with '"' and double embedded quotes, keep surrounding spaces,
#: write null as an empty field and the empty string as "".
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"',
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                     "nullValue": "", "emptyValue": '""', "encoding": "UTF-8"}

#: Most rows in a written file, so that the tasks that read it back stay small.
FILE_ROWS = 100_000


def read_feed_csv(spark: SparkSession, path: str, schema: T.StructType = FEED_FILE_SCHEMA) -> DataFrame:
    """Landed feed CSV with a header and an explicit schema; a value that is
    exactly an NA token, or an empty field, becomes null.  Everything else keeps
    its text exactly."""
    raw = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
    return raw.select(*[null_if_na(c).alias(c) if c in RAW_COLUMNS else F.col(c) for c in raw.columns])


def read_csv_as_text(spark: SparkSession, path: str) -> DataFrame:
    """Every field as text, columns named and ordered by the header, no NA-token
    mapping; empty fields and nulls become the empty string."""
    raw = spark.read.options(**CSV_READ_OPTIONS).csv(path)
    return raw.na.fill("")


def write_csv(df: DataFrame, path: str) -> str:
    """Header CSV without an index column, into a new folder ``path``.  Values
    round-trip through :func:`read_csv_as_text` / :func:`read_feed_csv`: nulls as
    empty fields, empty strings as ``""``, no white-space trimming."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS, maxRecordsPerFile=FILE_ROWS).csv(path)
    return path


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV with every column typed by ``schema``: an empty field is null,
    a quoted empty field the empty string."""
    return spark.read.schema(schema).options(**EXACT_READ_OPTIONS).csv(path)


WINE_SOURCE_SCHEMA = T.StructType(
    [T.StructField(name, T.DoubleType()) for name in WINE_SOURCE_HEADER[:-1]]
    + [T.StructField(WINE_SOURCE_HEADER[-1], T.IntegerType())])


def read_wine_csv(spark: SparkSession, path: str) -> DataFrame:
    """Semicolon-separated wine table whose header names hold spaces; measures as
    doubles, quality as an integer, renamed to the table's names."""
    raw = (spark.read.schema(WINE_SOURCE_SCHEMA)
           .options(header="true", sep=";", mode="FAILFAST", enforceSchema="false")
           .csv(path))
    target = [*WINE_MEASURES, WINE_LABEL]
    return raw.select(*[F.col(f"`{src}`").alias(dst) for src, dst in zip(WINE_SOURCE_HEADER, target)])


def read_feed_json(spark: SparkSession, path: str, schema: T.StructType = FEED_FILE_SCHEMA) -> DataFrame:
    """API responses stored as JSON documents (a top-level array of records, or
    one record per line); one row per record, a missing key gives null."""
    return spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)


# ------------------------------------------------------ jobs over a data folder

def write_feed_csv(spark, data_dir: str) -> DataFrame:
    """Write the feed's seq and raw fields as CSV into a new folder and read the
    folder back, every field as text and empty fields as null."""
    from civiq.session import scratch_path
    from civiq.sources.tables import read_table
    feed = read_table(spark, data_dir, "ticket_feed").select("seq", *RAW_COLUMNS)
    path = write_csv(feed, scratch_path(spark, "feed-csv"))
    text_schema = T.StructType([T.StructField("seq", T.LongType())]
                               + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS])
    return read_csv_typed(spark, path, text_schema)
