"""Date keys and calendar parts as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Smallest and largest integers written with exactly eight decimal digits.
_EIGHT_DIGITS_LOW = 10000101
_EIGHT_DIGITS_HIGH = 99991231

# Key parts of a landed daily file: year=YYYY/month=MM/day=DD/<name>
_FILE_DAY_PATTERN = r"^year=(\d{4})/month=(\d{2})/day=(\d{2})/"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_from_key(key: Column | str) -> Column:
    """Integer ``yyyyMMdd`` key to a date.

    The key must be exactly eight digits naming a real day; anything else,
    null included, gives null instead of raising (20250229, 2025011 and 0 all
    give null).
    """
    k = _col(key)
    return F.when(
        k.between(_EIGHT_DIGITS_LOW, _EIGHT_DIGITS_HIGH),
        F.try_to_date(k.cast("string"), "yyyyMMdd"),
    )


def key_from_date(d: Column | str) -> Column:
    """Date to its integer ``yyyyMMdd`` key."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def weekday_monday0(d: Column | str) -> Column:
    """Day of the week with Monday = 0 and Sunday = 6."""
    return F.weekday(_col(d)).cast("int")


def is_weekend(d: Column | str) -> Column:
    return weekday_monday0(d) >= 5


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def replay_key(d: Column | str, year: int = 2025) -> Column:
    """The date key a daily run on ``d`` requests: its month and day in ``year``.

    29 February gives a key such as 20250229 that names no real day.
    """
    d = _col(d)
    return (F.lit(year * 10000) + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def file_day(object_key: Column | str) -> Column:
    """Date named by the year=, month= and day= parts of a landing key, or null."""
    k = _col(object_key)
    y = F.regexp_extract(k, _FILE_DAY_PATTERN, 1)
    m = F.regexp_extract(k, _FILE_DAY_PATTERN, 2)
    d = F.regexp_extract(k, _FILE_DAY_PATTERN, 3)
    return F.when(y != "", F.try_to_date(F.concat(y, m, d), "yyyyMMdd"))
