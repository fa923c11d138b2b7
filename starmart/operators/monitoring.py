"""Load monitoring: reconciliation of the fact with the raw zone, landing delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, file_day
from starmart.functions.money import money_sum
from starmart.schemas import SUM_MONEY


def _monthly(df: DataFrame, prefix: str) -> DataFrame:
    return df.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias(f"{prefix}_lines"), money_sum("total_amount").alias(f"{prefix}_revenue")
    )


def fact_raw_reconciliation(lines: DataFrame, fact: DataFrame) -> DataFrame:
    """Per month: lines and revenue of the current raw lines next to those of the fact.

    Both sides are aggregated to one row per month before they are joined
    (null month included, null matching null), so the comparison costs two
    aggregations, not a row-level join.
    """
    raw_m = _monthly(
        lines.withColumn("_d", date_from_key("date_id")).withColumns(
            {"year": F.year("_d").cast("int"), "month": F.month("_d").cast("int")}
        ),
        "raw",
    )
    fact_m = _monthly(fact, "fact")
    j = raw_m.join(
        fact_m,
        raw_m["year"].eqNullSafe(fact_m["year"]) & raw_m["month"].eqNullSafe(fact_m["month"]),
        "full",
    )
    zero_l = F.lit(0).cast("bigint")
    zero_m = F.lit(0).cast(SUM_MONEY)
    out = j.select(
        F.coalesce(raw_m["year"], fact_m["year"]).alias("year"),
        F.coalesce(raw_m["month"], fact_m["month"]).alias("month"),
        F.coalesce("raw_lines", zero_l).alias("raw_lines"),
        F.coalesce("fact_lines", zero_l).alias("fact_lines"),
        F.coalesce("raw_revenue", zero_m).alias("raw_revenue"),
        F.coalesce("fact_revenue", zero_m).alias("fact_revenue"),
    )
    return out.withColumns(
        {
            "lines_difference": F.col("fact_lines") - F.col("raw_lines"),
            "revenue_difference": (F.col("fact_revenue") - F.col("raw_revenue")).cast(SUM_MONEY),
        }
    )


def landing_delay(raw: DataFrame) -> DataFrame:
    """Per daily file key: its day, first and last landing and the hours from the day's end to the first.

    The end of a file day is midnight UTC after it; a negative delay means
    the file landed before its day was over.
    """
    per_key = raw.groupBy("object_key").agg(
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
        F.countDistinct("landed_at").alias("landings"),
    )
    day = file_day("object_key")
    end_of_day = F.unix_date(F.date_add(day, 1)).cast("long") * 86_400_000_000
    micros = (F.unix_micros("first_landed_at") - end_of_day).cast("decimal(20,0)")
    delay = F.round(micros / F.lit(3_600_000_000).cast("decimal(20,0)"), 3).cast("decimal(12,3)")
    return per_key.where(day.isNotNull()).select(
        "object_key",
        day.alias("file_day"),
        "first_landed_at",
        "last_landed_at",
        "landings",
        delay.alias("hours_after_day"),
    )


def late_arrival_profile(late: DataFrame) -> DataFrame:
    """Late lines per month of their sale date and days late, with their share of the month's late lines."""
    g = late.groupBy(
        F.year("sale_date").cast("int").alias("year"), F.month("sale_date").cast("int").alias("month"), "days_late"
    ).agg(F.count(F.lit(1)).alias("lines"))
    month_total = F.sum("lines").over(Window.partitionBy("year", "month"))
    return g.withColumn("share", F.col("lines").cast("double") / month_total.cast("double"))
