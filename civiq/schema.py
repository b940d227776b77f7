"""Table layouts of the ticket data and the stored-table contract."""

from __future__ import annotations

from pyspark.sql import types as T

#: The 16 raw text fields a feed row carries, in feed order.
RAW_COLUMNS = [
    "ticket_id", "type", "organization", "comment", "coords", "photo",
    "photo_after", "address", "subdistrict", "district", "province",
    "timestamp", "state", "star", "count_reopen", "last_activity",
]

#: Landed feed: arrival order, fetch time, then the raw fields.
FEED_COLUMNS = ["seq", "fetched_at", *RAW_COLUMNS]

#: Current-state table: the raw fields plus the two halves of ``coords``.
STORE_COLUMNS = [*RAW_COLUMNS, "latitude", "longitude"]

#: Stored column widths in characters (the target table's VARCHAR sizes).
#: Every column is 255 wide except these three.
WIDE_COLUMNS = {"organization": 1000, "address": 1000, "comment": 10000}
DEFAULT_WIDTH = 255


def width_of(column: str) -> int:
    return WIDE_COLUMNS.get(column, DEFAULT_WIDTH)


STORE_WIDTHS = {c: width_of(c) for c in STORE_COLUMNS}

#: Status text of a resolved ticket.
RESOLVED_STATE = "เสร็จสิ้น"

#: The categorical columns one-hot encoded for the duration models, in order.
CATEGORICAL_COLUMNS = ["type", "district", "province"]

#: The eleven wine measures, in table order, and the label.
WINE_MEASURES = [
    "fixed_acidity", "volatile_acidity", "citric_acid", "residual_sugar",
    "chlorides", "free_sulfur_dioxide", "total_sulfur_dioxide", "density",
    "ph", "sulphates", "alcohol",
]
WINE_LABEL = "quality"

#: Header names of the semicolon-separated wine source, in the same order as
#: WINE_MEASURES followed by the label.
WINE_SOURCE_HEADER = [
    "fixed acidity", "volatile acidity", "citric acid", "residual sugar",
    "chlorides", "free sulfur dioxide", "total sulfur dioxide", "density",
    "pH", "sulphates", "alcohol", "quality",
]

RAW_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

FEED_FILE_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

FEED_SCHEMA = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

STORE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in STORE_COLUMNS])

WINE_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in WINE_MEASURES]
    + [T.StructField(WINE_LABEL, T.IntegerType())]
)

#: Shape of a serving request payload.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("columns", T.ArrayType(T.StringType())),
    T.StructField("data", T.ArrayType(T.ArrayType(T.DoubleType()))),
])
