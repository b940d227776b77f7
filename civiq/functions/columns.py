"""Column -> Column helpers.  All of them are built-in Spark expressions, so they
stay inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a pandas-style CSV reader treats as missing.  A raw field that is
# exactly one of these (case and spaces count) is missing.
NA_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters Python's str.strip() removes: the Unicode White_Space set plus the
# ASCII file, group, record and unit separators (0x1C-0x1F).  Written with
# \x{..} escapes, which both Java regular expressions and RE2 accept.
UNICODE_SPACE_CLASS = (
    r"[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)

# An instant as the feed writes it: date, space or 'T', time with an optional
# fraction of up to nine digits, and an optional offset such as +00 or +07:00.
INSTANT_PATTERN = (
    r"^(\d{4}-\d{2}-\d{2})[ T](\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)"
    r"(?:([+-]\d{2})(?::?(\d{2}))?)?$"
)

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000
_DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_na_token(c: Column | str) -> Column:
    """True when the value is exactly an NA token (never null)."""
    c = _col(c)
    return F.coalesce(c.isin(NA_TOKENS), F.lit(False))


def is_missing(c: Column | str) -> Column:
    """True when the value is null or an NA token."""
    c = _col(c)
    return c.isNull() | is_na_token(c)


def null_if_na(c: Column | str) -> Column:
    """The value, or null when it is an NA token."""
    c = _col(c)
    return F.when(~is_na_token(c), c)


def parse_instant(c: Column | str) -> Column:
    """Read feed text as a UTC instant; null when null, an NA token or unreadable.

    Accepts ``2023-06-30 20:54:31.467882+00`` and ``2023-07-01T03:54:31+07:00``;
    a missing offset means UTC.  After the shape check the text is rewritten to
    carry an explicit ``+HH:MM`` offset, so the result does not depend on the
    session time zone, and an impossible date (``2023-02-30``) gives null.
    """
    c = _col(c)
    # no offset -> +00:00; then +0700 -> +07:00; then +07 -> +07:00
    text = F.regexp_replace(c, r"(\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?)$", "$1+00:00")
    text = F.regexp_replace(text, r"([+-]\d{2})(\d{2})$", "$1:$2")
    text = F.regexp_replace(text, r"([+-]\d{2})$", "$1:00")
    return F.when(c.rlike(INSTANT_PATTERN), F.try_to_timestamp(text))


def instant_to_micros(c: Column | str) -> Column:
    return F.unix_micros(_col(c).cast("timestamp"))


def duration_hours(start: Column | str, end: Column | str) -> Column:
    """Fractional hours from start to end; negative when end precedes start."""
    return (instant_to_micros(end) - instant_to_micros(start)) / F.lit(float(_MICROS_PER_HOUR))


def duration_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end, floored (minus one hour gives -1)."""
    diff = instant_to_micros(end) - instant_to_micros(start)
    return ((diff - F.pmod(diff, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("bigint")


def strip_unicode(c: Column | str) -> Column:
    """Remove Unicode white space from both ends (as Python's ``str.strip``)."""
    return F.regexp_replace(
        _col(c), f"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$", "")


def parse_labels(c: Column | str) -> Column:
    """``{a, b}`` -> ``['a', 'b']``.

    Every leading and trailing brace is removed, the text is split at each comma
    and every piece is stripped of Unicode white space.  Empty pieces and repeats
    stay: ``{}`` gives ``['']`` and ``{a,}`` gives ``['a', '']``.  Null gives null.
    """
    inner = F.regexp_replace(_col(c), r"^[{}]+|[{}]+$", "")
    return F.transform(F.split(inner, ",", -1), strip_unicode)


def norm_key(c: Column | str) -> Column:
    """Ticket key as compared across feed and store: trailing spaces removed,
    letters upper-cased."""
    return F.upper(F.rtrim(_col(c)))


def coords_longitude_text(c: Column | str) -> Column:
    """Stored longitude text: ``coords`` before its first comma, untrimmed."""
    return F.substring_index(_col(c), ",", 1)


def coords_latitude_text(c: Column | str) -> Column:
    """Stored latitude text: ``coords`` after its first comma, untrimmed; empty
    when there is no comma."""
    c = _col(c)
    pos = F.instr(c, ",")
    return (F.when(c.isNull(), F.lit(None).cast("string"))
             .when(pos > 0, F.substr(c, pos + 1, F.length(c)))
             .otherwise(F.lit("")))


def parse_decimal(c: Column | str) -> Column:
    """Space-trimmed decimal text as a double; null for anything else
    (including ``NaN`` and ``Infinity``)."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def parse_whole_number(c: Column | str) -> Column:
    """``'2'`` and ``'2.0'`` give 2; null unless the text is a whole number."""
    v = parse_decimal(c)
    return F.when(v == F.floor(v), v.cast("bigint"))


def local_day(ts: Column | str, offset_hours: int = 7) -> Column:
    """Calendar date of an instant at a fixed UTC offset, independent of the
    session time zone."""
    secs = F.unix_seconds(_col(ts).cast("timestamp")) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def day_start_utc(day) -> Column:
    """00:00 UTC of a date given as ``date`` or ``'YYYY-MM-DD'``."""
    return F.timestamp_seconds(
        F.unix_date(F.lit(str(day)).cast("date")).cast("bigint") * F.lit(86400))


def format_day(c: Column | str) -> Column:
    """``YYYY-MM-DD`` text of a date or instant (run names, day bounds)."""
    return F.date_format(_col(c), "yyyy-MM-dd")
