"""DuckDB text for the expressions of :mod:`civiq.functions`, used to state the
reference SQL that tests compare queries with.  Each helper returns an SQL
expression over a column name."""

from __future__ import annotations

from civiq.functions.columns import INSTANT_PATTERN, NA_TOKENS, UNICODE_SPACE_CLASS


def _quote(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


NA_LIST = "(" + ", ".join(_quote(t) for t in NA_TOKENS) + ")"


def is_missing(c: str) -> str:
    return f"({c} IS NULL OR {c} IN {NA_LIST})"


def is_na_token(c: str) -> str:
    return f"coalesce({c} IN {NA_LIST}, false)"


def instant(c: str) -> str:
    """UTC instant as a naive TIMESTAMP, null when unreadable."""
    p = _quote(INSTANT_PATTERN)
    text = (f"regexp_extract({c}, {p}, 1) || ' ' || regexp_extract({c}, {p}, 2) || "
            f"coalesce(nullif(regexp_extract({c}, {p}, 3), ''), '+00') || ':' || "
            f"coalesce(nullif(regexp_extract({c}, {p}, 4), ''), '00')")
    return (f"(CASE WHEN regexp_matches({c}, {p}) THEN "
            f"timezone('UTC', try_cast({text} AS TIMESTAMPTZ)) END)")


def micros(c: str) -> str:
    return f"epoch_us({c})"


def hours(start: str, end: str) -> str:
    return f"(({micros(end)} - {micros(start)}) / 3600000000.0)"


def days(start: str, end: str) -> str:
    return f"CAST(floor(({micros(end)} - {micros(start)}) / 86400000000.0) AS BIGINT)"


def strip_unicode(c: str) -> str:
    cls = UNICODE_SPACE_CLASS
    return f"regexp_replace({c}, '^{cls}+|{cls}+$', '', 'g')"


def labels(c: str) -> str:
    inner = f"regexp_replace({c}, '^[{{}}]+|[{{}}]+$', '', 'g')"
    return f"list_transform(string_split({inner}, ','), lambda x: {strip_unicode('x')})"


def norm_key(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


def utc(c: str) -> str:
    """A TIMESTAMPTZ column as a naive UTC TIMESTAMP."""
    return f"timezone('UTC', {c})"


def local_day(c: str, offset_hours: int = 7) -> str:
    return f"CAST(timezone('UTC', {c}) + INTERVAL {offset_hours} HOUR AS DATE)"


def hash_order(seed: str, c: str) -> str:
    """First 15 hex digits of md5('<seed>:' || c); as fixed-width text they sort
    like the integer they spell."""
    return f"substr(md5('{seed}:' || {c}), 1, 15)"
