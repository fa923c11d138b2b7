"""Products: what is bought together, unusual prices, and the demand of the next weeks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key

# A basket's products are paired in pieces of so many, which may go to different tasks.
PAIRING_PIECE = 100

# Weeks of sales that a forecast looks at, and after how many one counts half.
FORECAST_WEEKS = 26
HALF_LIFE_WEEKS = 4.0


def baskets(lines: DataFrame) -> DataFrame:
    """The different products of each order, ascending; orders without a product have none."""
    sold = lines.where("order_id IS NOT NULL AND product_id IS NOT NULL")
    return sold.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))


def pair_counts(baskets: DataFrame) -> DataFrame:
    """Baskets of every pair product_a <= product_b; a product paired with itself counts its own baskets.

    The row with null products counts all baskets. A basket of n products has
    about n*n/2 pairs: each of its pieces is paired with what follows by itself,
    so one huge basket is spread over many tasks.
    """
    pieces = baskets.select(
        "products", F.explode(F.sequence(F.lit(0), F.floor((F.size("products") - 1) / PAIRING_PIECE).cast("int"))).alias("piece")
    ).repartition(F.xxhash64("products", "piece"))
    own = F.slice("products", F.col("piece") * PAIRING_PIECE + 1, PAIRING_PIECE)
    firsts = pieces.select("products", "piece", F.posexplode(own).alias("at", "product_a"))
    rest = F.slice("products", F.col("piece") * PAIRING_PIECE + F.col("at") + 1, F.size("products"))
    # One more pair for each basket, of no products, to count baskets in the same pass.
    is_first = (F.col("piece") == 0) & (F.col("at") == 0)
    pairs = firsts.select("product_a", F.explode(F.when(is_first, F.array_append(rest, F.lit(None).cast("bigint"))).otherwise(rest)).alias("product_b"))
    a = F.when(F.col("product_b").isNotNull(), F.col("product_a"))
    return pairs.groupBy(a.alias("product_a"), "product_b").agg(F.count("*").alias("baskets"))


def affinity(counts: DataFrame) -> DataFrame:
    """Confidence and lift of every pair of different products, from ``pair_counts``, which is read several times."""
    single = counts.where("product_a = product_b")
    all_baskets = counts.where("product_b IS NULL").select(F.col("baskets").alias("all_baskets"))
    pairs = counts.where("product_a < product_b")
    for side in "ab":
        pairs = pairs.join(single.select(F.col("product_a").alias(f"product_{side}"), F.col("baskets").alias(f"baskets_{side}")), f"product_{side}")
    n, a, b = (F.col(c).cast("double") for c in ("baskets", "baskets_a", "baskets_b"))
    # all_baskets is a single row.
    return pairs.crossJoin(F.broadcast(all_baskets)).select(
        "product_a", "product_b", "baskets", "baskets_a", "baskets_b",
        (n / a).alias("confidence_ab"), (n / b).alias("confidence_ba"), (n * F.col("all_baskets") / (a * b)).alias("lift"),
    )


def usual_prices(lines: DataFrame) -> DataFrame:
    """The median price of each product: the least that at least half of its lines don't exceed.

    Lines are counted by price first, so a product that sells very often still
    has only as many rows as different prices.
    """
    counts = lines.where("product_id IS NOT NULL AND unit_price IS NOT NULL").groupBy("product_id", "unit_price").agg(F.count("*").alias("n"))
    product = Window.partitionBy("product_id")
    upto = F.sum("n").over(product.orderBy("unit_price"))
    reached = counts.select("product_id", "unit_price", (2 * upto >= F.sum("n").over(product)).alias("half")).where("half")
    return reached.groupBy("product_id").agg(F.min("unit_price").alias("usual_price"))


def price_outliers(lines: DataFrame, factor: int = 10) -> DataFrame:
    """Sale lines priced at more than ``factor`` times, or less than 1/``factor`` of, their product's usual price."""
    usual = usual_prices(lines).where("usual_price > 0")
    far = (F.col("unit_price") > factor * F.col("usual_price")) | (factor * F.col("unit_price") < F.col("usual_price"))
    return lines.join(usual, "product_id").where(far).select("sale_id", "product_id", "unit_price", "usual_price", "total_amount")


def forecast_demand(lines: DataFrame, cutoff: dt.date, weeks: int = 4) -> DataFrame:
    """Units that each product will sell in each of the ``weeks`` after ``cutoff``, from lines dated before it.

    The forecast is the mean of past weekly units, in which a week counts half as
    much as one four weeks later; weeks before the first sales of any product
    aren't counted. A steady mean errs less than any single week, whose units are
    mostly chance. Products that returned more than they sold get 0.
    """
    past = lines.select("product_id", "quantity", F.date_diff(F.lit(cutoff), date_from_key("date_id")).alias("ago")).where("ago > 0")
    week = F.floor((F.col("ago") - 1) / 7)
    weight = F.pow(F.lit(0.5), F.col("week") / HALF_LIFE_WEEKS)
    sold = past.groupBy("product_id", week.alias("week")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    recent = F.when(F.col("week") < FORECAST_WEEKS, weight * F.col("units"))
    products = sold.where("product_id IS NOT NULL").groupBy("product_id").agg(F.sum(recent).alias("weighted"), F.max("week").alias("oldest"))
    span = products.agg(F.least(F.max("oldest") + 1, F.lit(FORECAST_WEEKS)).cast("int").alias("n"))
    # span is a single row.
    total = F.aggregate(F.sequence(F.lit(0), F.col("n") - 1), F.lit(0.0), lambda s, w: s + F.pow(F.lit(0.5), w / HALF_LIFE_WEEKS))
    starts = F.array(*(F.lit(cutoff + dt.timedelta(days=7 * i)) for i in range(weeks)))
    return products.crossJoin(F.broadcast(span)).select(
        "product_id", F.explode(starts).alias("week_start"),
        F.greatest(F.coalesce(F.col("weighted") / total, F.lit(0.0)), F.lit(0.0)).alias("forecast_units"),
    )
