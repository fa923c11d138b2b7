"""Calendar generation: date spines and the date dimension."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import key_from_date, weekday_monday0


def date_spine(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Built from ``spark.range`` so the days are spread over partitions.
    """
    s = dt.date.fromisoformat(str(start))
    e = dt.date.fromisoformat(str(end))
    n = (e - s).days + 1
    if n <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias("day"))
    return spark.range(n).select(F.date_add(F.lit(s), F.col("id").cast("int")).alias("day"))


def dim_date(days: DataFrame, day_col: str = "day") -> DataFrame:
    """The eight-column calendar dimension for a column of days (Monday = 0)."""
    d = F.col(day_col)
    return days.select(
        key_from_date(d).alias("date_id"),
        d.alias("full_date"),
        F.dayofmonth(d).cast("int").alias("day"),
        F.month(d).cast("int").alias("month"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter"),
        weekday_monday0(d).alias("day_of_week"),
        (weekday_monday0(d) >= 5).alias("is_weekend"),
    )


def build_dim_date(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    return dim_date(date_spine(spark, start, end))
