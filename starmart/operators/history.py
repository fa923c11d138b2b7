"""Two-time history: what was known about a sales month at each later month end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, utc_date
from starmart.functions.money import money_sum
from starmart.schemas import SUM_MONEY


def line_changes(raw: DataFrame) -> DataFrame:
    """When each version of a sale line begins and ends to count, by month end.

    A version holds from the end of the month it landed in to the end of the
    month in which the next one did. Returns as_of with the version's year and
    month and, for its begin, its line and amount, for its end the same negated;
    year is null without a real date.
    """
    day = date_from_key("date_id")
    versions = raw.select(
        "sale_id", "landed_at", F.last_day(utc_date("landed_at")).alias("begins"),
        F.year(day).cast("int").alias("year"), F.month(day).cast("int").alias("month"),
        F.coalesce("total_amount", F.lit(0)).cast("decimal(14,2)").alias("amount"),
    )
    ends = F.lead("begins").over(Window.partitionBy("sale_id").orderBy("landed_at"))
    # Copies, and versions that another replaced in the same month, never count.
    counted = versions.withColumn("ends", ends).where("ends IS NULL OR ends > begins")
    begin = F.struct(F.col("begins").alias("as_of"), F.lit(1).alias("lines"), F.col("amount").alias("revenue"))
    end = F.struct(F.col("ends").alias("as_of"), F.lit(-1).alias("lines"), (-F.col("amount")).cast("decimal(14,2)").alias("revenue"))
    both = F.when(F.col("ends").isNull(), F.array(begin)).otherwise(F.array(begin, end))
    return counted.select("year", "month", F.explode(both).alias("change")).select("year", "month", "change.*")


def revenue_as_known(raw: DataFrame) -> DataFrame:
    """Lines and revenue of each sales month as known at every month end, and the change since the one before.

    Every landed row is read once. Its changes are summed per sales month and
    month end, which leaves a small table; running totals over it give what was
    known, and month ends without a change repeat the totals.
    """
    sums = line_changes(raw).groupBy("year", "month", "as_of").agg(
        F.sum("lines").cast("bigint").alias("lines"), money_sum("revenue").alias("revenue")
    )
    month = Window.partitionBy("year", "month").orderBy("as_of")
    # The table has at most one row for each pair of months.
    last = F.max("as_of").over(Window.partitionBy())
    known = sums.withColumn("last", last).where(F.col("year").isNotNull()).select(
        "year", "month", "as_of", F.col("revenue").alias("added"),
        F.sum("lines").over(month).alias("lines"), F.sum("revenue").over(month).cast(SUM_MONEY).alias("revenue"),
        F.coalesce(F.date_sub(F.trunc(F.lead("as_of").over(month), "month"), 1), F.col("last")).alias("until"),
    )
    months = F.sequence(F.trunc("as_of", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    end = F.last_day("first")
    change = F.when(end == F.col("as_of"), F.col("added")).otherwise(0).cast(SUM_MONEY)
    return known.where("lines > 0").withColumn("first", F.explode(months)).select(
        "year", "month", end.alias("as_of"), "lines", "revenue", change.alias("change")
    )
