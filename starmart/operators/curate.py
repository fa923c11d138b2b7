"""Curation of landed sale lines into the processed fact.

The curation chain is unwrap → dedup → stamp → parse date → partition
columns, each a DataFrame-to-DataFrame step that can be used on its own or
chained with ``DataFrame.transform``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.money import net_amount
from starmart.operators.dedup import dedup_scope
from starmart.schemas import FACT_COLUMNS, SALE_COLUMNS


def unwrap_sales(df: DataFrame, column: str = "array") -> DataFrame:
    """Lift records out of a wrapper array, leaving unwrapped rows as they are.

    A file can hold its records bare or wrapped as ``{"array": [...]}``. When
    the column exists, rows whose wrapper is present give one row per element
    and rows without it are kept as they are, so a batch that mixes both
    shapes loses nothing. Null and empty wrappers give no rows, and neither
    does a row without any sale field, which is what a reader makes of a file
    that was cut off.
    """
    if column not in df.columns:
        return df
    others = [c for c in df.columns if c != column and c not in SALE_COLUMNS]
    # One pass over the files: a bare record counts as a wrapper of itself.
    bare = F.array(F.struct(*SALE_COLUMNS))
    filled = F.coalesce(*(F.when(F.col(c).isNotNull(), True) for c in SALE_COLUMNS))
    records = F.coalesce(F.col(column), F.when(filled, bare))
    return (
        df.select(*others, F.explode(records).alias("_rec"))
        .select(*others, *[F.col(f"_rec.{c}").alias(c) for c in SALE_COLUMNS])
        .select(*[c for c in df.columns if c != column])
    )


def stamp_processed(df: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Add processed_timestamp, one value for the whole run.

    ``current_timestamp()`` is evaluated once per query, so every row of a run
    shares it; pass ``at`` for repeatable output.
    """
    if at is None:
        value = F.current_timestamp()
    elif isinstance(at, Column):
        value = at
    else:
        value = F.lit(at).cast("timestamp")
    return df.withColumn("processed_timestamp", value)


def parse_date_key(df: DataFrame, keep_key: bool = False) -> DataFrame:
    """Parse date_id into ``date``; impossible keys give a null date, never an error."""
    out = df.withColumn("date", date_from_key("date_id"))
    return out if keep_key else out.drop("date_id")


def add_partition_columns(df: DataFrame) -> DataFrame:
    """year and month of the row's own date, null with it."""
    return df.withColumns({"year": F.year("date").cast("int"), "month": F.month("date").cast("int")})


def with_total_amount(df: DataFrame, column: str = "expected_total") -> DataFrame:
    """Add the exact net amount of each line as ``column``."""
    return df.withColumn(column, net_amount())


def to_fact_rows(df: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Stamp, parse the date and add the partition columns; fact column order."""
    return (
        df.transform(stamp_processed, at)
        .transform(parse_date_key)
        .transform(add_partition_columns)
        .select(*FACT_COLUMNS)
    )


def curate_sales(raw: DataFrame, scope: str = "batch", at: dt.datetime | Column | None = None) -> DataFrame:
    """The core curation: unwrap, deduplicate orders within ``scope``, stamp, parse.

    Rows with a null or impossible date_id are kept, with null date, year and
    month, so they land in the null partition instead of being dropped.
    """
    return raw.transform(unwrap_sales).transform(dedup_scope, scope).transform(to_fact_rows, at)


def parse_sales_key(date_key: str | int | None, today: dt.date | None = None) -> int:
    """Validate a requested date key. Empty or absent means today's UTC date.

    A key that is not an integer raises ``ValueError``.
    """
    if date_key is None or (isinstance(date_key, str) and date_key.strip() == ""):
        today = today or dt.datetime.now(dt.timezone.utc).date()
        return int(today.strftime("%Y%m%d"))
    if isinstance(date_key, int):
        return date_key
    text = str(date_key).strip()
    if not (text.lstrip("+-").isdigit()):
        raise ValueError(f"date key must be an integer yyyyMMdd, got {date_key!r}")
    return int(text)


def sales_for_date(source: DataFrame, date_key: str | int | None = None) -> DataFrame:
    """Every sale line of one date key; no match gives no rows."""
    key = parse_sales_key(date_key)
    return source.where(F.col("date_id") == F.lit(key)).select(*SALE_COLUMNS)


def fact_for_day(fact: DataFrame, day: dt.date) -> DataFrame:
    """Fact rows of one sale date, filtered on year and month too so whole
    partitions are skipped: a filter on ``date`` alone does not prune the
    year=/month= folders."""
    return fact.where((F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("date") == F.lit(day)))
