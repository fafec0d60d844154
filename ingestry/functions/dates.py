"""Date and time expressions.

All rules are Column expressions.  None depends on the session time zone:
stored times are UTC wall-clock values (timestamp_ntz), zones are named
explicitly, and text is parsed to timestamp_ntz without passing through the
session zone (which would move wall-clock times inside DST gaps).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen accepted date-time layouts, as Spark datetime patterns.
DATETIME_PATTERNS = (
    "yyyy-M-d'T'H:m:s.SSSSSS'Z'",
    "yyyy-M-d'T'H:m:s'Z'",
    "yyyy-M-d'T'H:m:s",
    "yyyy-M-d",
    "yyyy-M-d H:m:s",
    "yyyy-M-d h:m:s a",
    "d/M/yyyy H:m",
    "M/d/yyyy h:m a",
    "d-MMM-yyyy H:m:s",
    "yyyy/M/d H:m",
    "d MMM yyyy h:m:s a",
    "MMM d, yyyy H:m:s",
    "d-M-yyyy h:m a",
    "M-d-yyyy H:m",
    "yyyy.M.d H:m:s",
    "d.M.yyyy h:m:s a",
)

_ISO_DATE_RE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_ISO_DATETIME_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})[ T]([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_EXACT_DATE_RE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$"


def as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def utc_to_zone(ts_ntz: Column, zone: str) -> Column:
    """UTC wall-clock time to wall-clock time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), ts_ntz)


def shift_and_format(c: Column, days: int = 0, fmt: str = "yyyy-MM-dd",
                     zone: str | None = None) -> Column:
    """Take the calendar date (in ``zone`` when given, the value being a UTC
    instant), add ``days`` and format it."""
    d = F.to_date(utc_to_zone(c, zone) if zone else c)
    return F.date_format(F.date_add(d, days), fmt)


def period_boundaries(d: Column) -> list[Column]:
    """Week start (Monday), month, quarter and year start, month end."""
    return [F.trunc(d, "week").alias("week_start"),
            F.trunc(d, "month").alias("month_start"),
            F.trunc(d, "quarter").alias("quarter_start"),
            F.trunc(d, "year").alias("year_start"),
            F.last_day(d).alias("month_end")]


def has_date_prefix(c: Column) -> Column:
    """True when the first 10 characters (the whole value if shorter) are
    a real calendar date written yyyy-M-d; false otherwise, NULL included."""
    p = F.substring(c, 1, 10)
    ok = F.regexp_like(p, F.lit(_ISO_DATE_RE)) & F.try_to_timestamp(p, F.lit("yyyy-M-d")).isNotNull()
    return F.coalesce(ok, F.lit(False))


def parse_timestamp_prefix(c: Column) -> Column:
    """The first 19 characters as 'yyyy-MM-dd HH:mm:ss' (or with 'T'), or a
    value that is exactly a date as midnight; fraction and offset are
    ignored, not applied; anything else is NULL.  Built from the digits so
    the value stays a wall-clock timestamp_ntz."""
    p = F.substring(c, 1, 19)

    def part(s, i):
        return F.regexp_extract(s, _ISO_DATETIME_RE, i).cast("int")

    # A second of 60 would count as the next minute; it is no wall-clock time.
    full = F.when(F.regexp_like(p, F.lit(_ISO_DATETIME_RE)) & (part(p, 6) < 60),
                  F.try_make_timestamp_ntz(part(p, 1), part(p, 2), part(p, 3),
                                           part(p, 4), part(p, 5), part(p, 6)))

    def dpart(i):
        return F.regexp_extract(c, _EXACT_DATE_RE, i).cast("int")

    only_date = F.when(F.regexp_like(c, F.lit(_EXACT_DATE_RE)),
                       F.try_make_timestamp_ntz(dpart(1), dpart(2), dpart(3),
                                                F.lit(0), F.lit(0), F.lit(0)))
    return F.coalesce(full, only_date)


def is_valid_datetime(c: Column, patterns=DATETIME_PATTERNS) -> Column:
    """True when the whole value is a real date-time in one of the layouts."""
    parsed = F.coalesce(*[F.try_to_timestamp(c, F.lit(p)) for p in patterns])
    return F.coalesce(parsed.isNotNull(), F.lit(False))


def split_date_range(start: Column, end: Column, n: int = 10) -> Column:
    """Array of (chunk_no, chunk_from, chunk_to) structs cutting [start, end]
    into ``n`` chunks of k + 1 days, k = (end - start) div n; the last chunk
    is clamped to ``end`` and chunks starting after ``end`` are left out."""
    k = F.floor(F.datediff(end, start) / F.lit(n)).cast("int")
    return F.filter(
        F.transform(
            F.sequence(F.lit(0), F.lit(n - 1)),
            lambda i: F.struct(
                i.alias("chunk_no"),
                F.date_add(start, i * (k + 1)).alias("chunk_from"),
                F.least(F.date_add(start, i * (k + 1) + k), end).alias("chunk_to"))),
        lambda s: s["chunk_from"] <= end)


# The nine named reporting periods.
PERIOD_NAMES = ("TDY", "YST", "WTD", "LWK", "MTD", "MTH", "YTD", "L30", "L90")


def named_periods(anchor: Column) -> Column:
    """Array of (name, start, end) structs of the nine named periods for an
    anchor date (inclusive bounds).  TDY is the day after the anchor."""
    a = anchor
    monday = F.trunc(a, "week")
    month = F.trunc(a, "month")
    prev_month = F.add_months(month, -1)

    def s(name, lo, hi):
        return F.struct(F.lit(name).alias("name"), lo.alias("start"), hi.alias("end"))

    return F.array(
        s("TDY", F.date_add(a, 1), F.date_add(a, 1)),
        s("YST", a, a),
        s("WTD", monday, a),
        s("LWK", F.date_sub(monday, 7), F.date_sub(monday, 1)),
        s("MTD", month, a),
        s("MTH", prev_month, F.last_day(prev_month)),
        s("YTD", F.trunc(a, "year"), a),
        s("L30", F.date_sub(a, 30), a),
        s("L90", F.date_sub(a, 90), a),
    )
