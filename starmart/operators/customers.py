"""Customers: scores by how recently, how often and for how much they bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.money import money_sum
from starmart.operators.reports import only_dated

SCORES = 5
# Ranges of values that are counted to find the one that holds a rank.
RANGES = 200


def purchases(lines: DataFrame) -> DataFrame:
    """Per customer with a dated line: last_date, orders and revenue."""
    return only_dated(lines).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.max("date").alias("last_date"), F.countDistinct("order_id").alias("orders"), money_sum("total_amount").alias("revenue")
    )


def values_at_ranks(rows: DataFrame, column: str, ranks: list[int]) -> list:
    """The values that a sort of ``column`` has at the given ranks (from 1), exactly, without sorting all rows.

    Equal values are counted together. Approximate quantiles cut the values into
    ranges, and their counts tell which ranges hold the ranks; only those are
    sorted, each in a task of its own.
    """
    field = rows.select(F.col(column).alias("value"))
    number = F.unix_date("value") if dict(field.dtypes)["value"] == "date" else F.col("value")
    counts = field.groupBy("value").agg(F.count("*").alias("n")).withColumn("number", number.cast("double"))
    bounds = sorted(set(counts.approxQuantile("number", [i / RANGES for i in range(1, RANGES)], 0.5 / RANGES)))
    ranged = counts.withColumn("range", F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col("number"))))
    sizes = dict(ranged.groupBy("range").agg(F.sum("n")).collect())  # at most RANGES rows
    before, start = {}, 0
    for r in sorted(sizes):
        before[r], start = start, start + sizes[r]
    wanted = [(rank, max(r for r in before if before[r] < rank)) for rank in ranks]
    upto = F.sum("n").over(Window.partitionBy("range").orderBy("value"))
    reached = ranged.where(F.col("range").isin([r for _, r in wanted])).withColumn("upto", upto)
    at = [
        F.min(F.when((F.col("range") == r) & (F.col("upto") >= rank - before[r]), F.col("value"))).alias(str(i))
        for i, (rank, r) in enumerate(wanted)
    ]
    return list(reached.agg(*at).first())


def score(column: str, limits: list) -> Column:
    """1, and 1 more for each of the limits that a value exceeds."""
    return sum((F.when(F.col(column) > F.lit(limit), 1).otherwise(0) for limit in limits), F.lit(1)).cast("int")


def rfm_scores(customers: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for last_date, orders and revenue; ``customers`` is read several times.

    A score is 1 + floor(5 * worse / all), where worse counts the customers with a
    smaller value. It is above k exactly if a value exceeds the one at rank
    ceil(k * all / 5), so four values for each column decide all scores.
    """
    n = customers.count()
    if not n:
        ranks = []
    else:
        ranks = [-(-k * n // SCORES) for k in range(1, SCORES)]
    names = {"last_date": "recency_score", "orders": "frequency_score", "revenue": "monetary_score"}
    limits = {c: values_at_ranks(customers, c, ranks) if ranks else [] for c in names}
    return customers.select("customer_id", *names, *(score(c, limits[c]).alias(s) for c, s in names.items()))
