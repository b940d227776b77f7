"""Column helpers on small hand-made rows, odd values included."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from civiq.functions import (
    duration_days,
    duration_hours,
    is_missing,
    local_day,
    norm_key,
    parse_decimal,
    parse_instant,
    parse_labels,
    parse_whole_number,
)


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("2023-06-30 20:54:31.467882+00", datetime(2023, 6, 30, 20, 54, 31, 467882)),
    ("2023-07-01T03:54:31+07:00", datetime(2023, 6, 30, 20, 54, 31)),
    ("2023-07-01 03:54:31+07", datetime(2023, 6, 30, 20, 54, 31)),
    ("2023-01-03 08:00:00", datetime(2023, 1, 3, 8, 0)),
    ("0000-00-00 00:00:00", None),
    ("2023-02-30 01:00:00+00", None),
    ("NaN", None),
    ("", None),
    (None, None),
])
def test_parse_instant(spark, text, expected):
    assert one(spark, parse_instant("v"), text) == expected


def test_instant_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Bangkok")
    try:
        micros = one(spark, F.unix_micros(parse_instant("v")), "2023-07-01T03:54:31+07:00")
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(datetime(2023, 6, 30, 20, 54, 31).timestamp() - datetime(1970, 1, 1).timestamp()) * 1_000_000


@pytest.mark.parametrize("start,end,hours,days", [
    ("2023-01-01 00:00:00+00", "2023-01-02 12:00:00+00", 36.0, 1),
    ("2023-01-01 00:00:00+00", "2023-01-01 01:30:00+00", 1.5, 0),
    ("2023-01-02 10:00:00+00", "2023-01-02 09:00:00+00", -1.0, -1),
    ("2023-01-02 23:00:00+00", "2023-01-03T08:00:00+07:00", 2.0, 0),
])
def test_durations(spark, start, end, hours, days):
    df = spark.createDataFrame([(start, end)], "s string, e string").select(
        parse_instant("s").alias("s"), parse_instant("e").alias("e"))
    row = df.select(duration_hours("s", "e").alias("h"), duration_days("s", "e").alias("d")).first()
    assert row["h"] == pytest.approx(hours)
    assert row["d"] == days


@pytest.mark.parametrize("text,labels", [
    ("{road,flood}", ["road", "flood"]),
    ("{}", [""]),
    ("{a, b,}", ["a", "b", ""]),
    ("{{a}}", ["a"]),
    ("{ a , a }", ["a", "a"]),
    ("{　x ,\x1fy}", ["x", "y"]),
    (None, None),
])
def test_parse_labels(spark, text, labels):
    assert one(spark, parse_labels("v"), text) == labels


@pytest.mark.parametrize("text,missing", [
    ("NA", True), ("", True), ("null", True), ("-nan", True), (None, True),
    ("na", False), (" NA", False), ("x", False),
])
def test_missing(spark, text, missing):
    assert one(spark, is_missing("v"), text) is missing


def test_keys_numbers_and_days(spark):
    assert one(spark, norm_key("v"), "2023-abc12  ") == "2023-ABC12"
    assert one(spark, parse_decimal("v"), " 100.5 ") == 100.5
    assert one(spark, parse_decimal("v"), "NaN") is None
    assert one(spark, parse_whole_number("v"), "2.0") == 2
    assert one(spark, parse_whole_number("v"), "2.5") is None
    ts = datetime(2023, 7, 1, 17, 0)          # 00:00 the next day at UTC+07:00
    assert str(one(spark, local_day("v"), ts, "v timestamp")) == "2023-07-02"
