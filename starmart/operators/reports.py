"""Analytics over current sale lines and the dimensions of the star schema.

Every report takes the current sale lines (see ``operators.current``) and,
where it needs them, the dimension tables. Aggregations are partial on the
map side, so a hot key such as the web store only shrinks its partial rows.
Reports aggregate before they join a dimension where the result allows it,
which keeps the join input at the size of the key domain, not of the fact.
Dimensions are joined with plain equi-joins: Spark broadcasts a side whose
size statistics fall under ``spark.sql.autoBroadcastJoinThreshold`` and uses
a shuffle join (split by adaptive execution when a key is skewed) otherwise,
so a growing customer dimension never gets broadcast blindly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, weekday_monday0
from starmart.functions.money import count_sum, gross_amount, money_sum, share
from starmart.schemas import SUM_MONEY


def dated(lines: DataFrame) -> DataFrame:
    """Add date (from date_id), year, month and quarter to each line."""
    return lines.withColumn("date", date_from_key("date_id")).withColumns(
        {
            "year": F.year("date").cast("int"),
            "month": F.month("date").cast("int"),
            "quarter": F.quarter("date").cast("int"),
        }
    )


def only_dated(lines: DataFrame) -> DataFrame:
    return dated(lines).where(F.col("date").isNotNull())


def order_summary(lines: DataFrame) -> DataFrame:
    """Per order: lines, units, value and the span of its sale dates."""
    return (
        dated(lines)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_sum("quantity").alias("units"),
            money_sum("total_amount").alias("order_value"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.countDistinct("date").alias("days"),
        )
    )


def invalid_date_keys(lines: DataFrame) -> DataFrame:
    """Date keys that are null or name no real day, with their lines and revenue."""
    return (
        lines.where(date_from_key("date_id").isNull())
        .groupBy("date_id")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("revenue"))
    )


def monthly_control_totals(lines: DataFrame) -> DataFrame:
    """Lines, orders, units and revenue per month of the sale date; null month for undated."""
    return (
        dated(lines)
        .groupBy("year", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("order_id").alias("orders"),
            count_sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def dedup_scope_divergence(lines: DataFrame) -> DataFrame:
    """Per month: lines and revenue kept by a whole-batch versus a per-day order dedup.

    One pass, all aggregations partial on the map side: lines collapse to one
    row per (order, date key) holding the group's lowest sale_id and its
    amount (the per-day survivor); those rows collapse to one per order,
    whose lowest sale_id is the whole-batch survivor. The order's day rows
    (at most one per calendar day) are then counted per month, flagging the
    day row that holds the batch survivor.
    """
    per_day = lines.groupBy("order_id", "date_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("total_amount").alias("rev"),
        F.min("sale_id").alias("keep_sale"),
        F.min_by("total_amount", "sale_id").alias("keep_total"),
    )
    per_order = per_day.groupBy("order_id").agg(
        F.min("keep_sale").alias("batch_sale"),
        F.collect_list(F.struct("date_id", "n", "rev", "keep_sale", "keep_total")).alias("days"),
    )
    days = per_order.select("batch_sale", F.explode("days").alias("d")).select(
        "d.*", (F.col("d.keep_sale") == F.col("batch_sale")).alias("is_batch")
    )
    d = date_from_key("date_id")
    return (
        days.groupBy(F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
        .agg(
            F.sum("n").cast("bigint").alias("lines"),
            F.count(F.lit(1)).alias("kept_by_day"),
            F.sum(F.col("is_batch").cast("int")).cast("bigint").alias("kept_by_batch"),
            money_sum("rev").alias("revenue_lines"),
            money_sum("keep_total").alias("revenue_by_day"),
            money_sum(F.when(F.col("is_batch"), F.col("keep_total"))).alias("revenue_by_batch"),
        )
    )


def revenue_margin_by_month_subcategory(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, cost and margin per month and product subcategory."""
    prod = products.select("product_id", "subcategory", "unit_cost")
    j = only_dated(lines).join(prod, "product_id", "left")
    cost = gross_amount("quantity", "unit_cost")
    margin = F.when(F.col("total_amount").isNotNull(), F.col("total_amount") - cost)
    return (
        j.groupBy("year", "month", "subcategory")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
            money_sum(cost).alias("cost"),
            money_sum(margin).alias("margin"),
        )
    )


def revenue_by_store_country(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Stores, lines and revenue per country of the selling store, as stored."""
    per_store = lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("revenue")
    )
    j = per_store.join(stores.select("store_id", "country"), "store_id", "left")
    return j.groupBy("country").agg(
        F.count("store_id").alias("stores"),
        F.sum("lines").cast("bigint").alias("lines"),
        money_sum("revenue").alias("revenue"),
    )


def revenue_by_customer_segment(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, lines and revenue per customer country and language."""
    per_cust = lines.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("revenue")
    )
    j = per_cust.join(customers.select("customer_id", "country", "language"), "customer_id", "left")
    return j.groupBy("country", "language").agg(
        F.count("customer_id").alias("customers"),
        F.sum("lines").cast("bigint").alias("lines"),
        money_sum("revenue").alias("revenue"),
    )


def payment_device_mix(lines: DataFrame) -> DataFrame:
    """Lines, orders, revenue and revenue share per (payment_method, device_type)."""
    g = lines.groupBy("payment_method", "device_type").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        money_sum("total_amount").alias("revenue"),
    )
    # The grouped result has one row per combination, so a global window is small.
    total = F.sum("revenue").over(Window.partitionBy())
    return g.withColumn("revenue_share", share("revenue", total))


def top_products_by_revenue(lines: DataFrame, products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue; ties by lower product_id."""
    per_product = lines.groupBy("product_id").agg(
        money_sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("lines")
    )
    order = [F.col("revenue").desc(), F.col("product_id").asc_nulls_last()]
    top = per_product.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.join(products.select("product_id", "product_name"), "product_id", "left").select(
        "rank", "product_id", "product_name", "revenue", "lines"
    )


def top_stores_by_month(lines: DataFrame, n: int = 3) -> DataFrame:
    """Per month, the ``n`` stores with the highest revenue; ties by lower store_id."""
    per = only_dated(lines).groupBy("year", "month", "store_id").agg(money_sum("total_amount").alias("revenue"))
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc(), F.col("store_id").asc_nulls_last())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("year", "month", "rank", "store_id", "revenue")
    )


def date_span(lines: DataFrame) -> DataFrame:
    """One row: the least and greatest real sale date."""
    d = date_from_key("date_id")
    return lines.agg(F.min(d).alias("first_day"), F.max(d).alias("last_day"))


def days_between(span: DataFrame) -> DataFrame:
    """One row per day from first_day to last_day, both included."""
    return span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"))


def daily_revenue_running(lines: DataFrame) -> DataFrame:
    """Daily revenue with month-to-date and trailing seven-day totals, gaps filled with 0.

    The daily totals (one row per calendar day with sales) are gathered into
    one map together with the first and last day, and the spine of days is
    expanded from it: the lines are read once, and what is gathered grows
    with the calendar span, not with the data.
    """
    daily = only_dated(lines).groupBy("date").agg(
        F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("revenue")
    )
    span = daily.agg(
        F.min("date").alias("first_day"),
        F.max("date").alias("last_day"),
        F.map_from_entries(F.collect_list(F.struct("date", F.struct("lines", "revenue")))).alias("by_day"),
    )
    days = span.select(F.explode(F.sequence("first_day", "last_day")).alias("day"), "by_day")
    found = F.element_at(F.col("by_day"), F.col("day"))
    filled = days.select(
        "day",
        F.coalesce(found["lines"], F.lit(0).cast("bigint")).alias("lines"),
        F.coalesce(found["revenue"], F.lit(0).cast(SUM_MONEY)).alias("revenue"),
    )
    # One row per calendar day of the span: small, so windows over it are cheap.
    mtd = Window.partitionBy(F.year("day"), F.month("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    trailing = Window.orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    return filled.select(
        "day",
        "lines",
        "revenue",
        F.sum("revenue").over(mtd).cast(SUM_MONEY).alias("mtd_revenue"),
        F.sum("revenue").over(trailing).cast(SUM_MONEY).alias("trailing_7d_revenue"),
    )


def customer_purchase_span(lines: DataFrame) -> DataFrame:
    """Per customer: orders, lines, revenue and the span of buying dates."""
    return (
        dated(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("order_id").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            money_sum("total_amount").alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.countDistinct("date").alias("active_days"),
        )
    )


def basket_size_histogram(lines: DataFrame) -> DataFrame:
    """How many orders have each number of lines, with their revenue."""
    per_order = (
        lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("basket_lines"), F.sum("total_amount").alias("value"))
    )
    return per_order.groupBy("basket_lines").agg(
        F.count(F.lit(1)).alias("orders"), money_sum("value").alias("revenue")
    )


def _country_key(c: str):
    return F.upper(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def cross_border_sales(lines: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines and revenue per (store country, customer country) pair that differ.

    Countries are compared trimmed and upper-cased; no other spelling is merged.
    """
    pairs = (
        lines.where(F.col("store_id").isNotNull() & F.col("customer_id").isNotNull())
        .groupBy("store_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_amount").alias("revenue"))
    )
    s = stores.select("store_id", _country_key("country").alias("store_country"))
    c = customers.select("customer_id", _country_key("country").alias("customer_country"))
    j = pairs.join(s, "store_id").join(c, "customer_id")
    return (
        j.where(
            F.col("store_country").isNotNull()
            & F.col("customer_country").isNotNull()
            & (F.col("store_country") != F.col("customer_country"))
        )
        .groupBy("store_country", "customer_country")
        .agg(F.sum("lines").cast("bigint").alias("lines"), money_sum("revenue").alias("revenue"))
    )


def brand_share_by_quarter(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Each brand's revenue and share of its quarter's revenue."""
    per = (
        only_dated(lines)
        .join(products.select("product_id", "brand"), "product_id", "left")
        .groupBy("year", "quarter", "brand")
        .agg(money_sum("total_amount").alias("revenue"))
    )
    q_total = F.sum("revenue").over(Window.partitionBy("year", "quarter"))
    return per.withColumn("revenue_share", share("revenue", q_total))


def discount_band(d: str = "discount"):
    """Discount band of a fraction with two decimal places."""
    c = F.col(d)
    return (
        F.when(c.isNull(), "unknown")
        .when(c < 0, "invalid")
        .when(c == 0, "none")
        .when(c <= 0.10, "0.01-0.10")
        .when(c <= 0.20, "0.11-0.20")
        .when(c <= 0.30, "0.21-0.30")
        .otherwise("above 0.30")
    )


def discount_band_revenue(lines: DataFrame) -> DataFrame:
    """Lines, revenue and gross amount per discount band."""
    return (
        lines.withColumn("band", discount_band())
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("total_amount").alias("revenue"),
            money_sum(gross_amount()).alias("gross_amount"),
        )
    )


def repeat_customers(lines: DataFrame) -> DataFrame:
    """Customers who bought in at least two different months."""
    return (
        dated(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.countDistinct("year", "month").alias("months"),
            F.countDistinct("order_id").alias("orders"),
            money_sum("total_amount").alias("revenue"),
        )
        .where(F.col("months") >= 2)
    )


def store_rank_in_country(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Every selling store ranked by revenue within its store country."""
    per_store = lines.groupBy("store_id").agg(money_sum("total_amount").alias("revenue"))
    j = per_store.join(stores.select("store_id", "country"), "store_id", "left")
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("store_id").asc_nulls_last())
    return j.select("store_id", "country", "revenue", F.row_number().over(w).cast("int").alias("rank"))


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Active and newly acquired customers per month.

    Lines first shrink to one row per (customer, month); a customer's first
    month is then found with a window over those rows, at most one per
    calendar month, so even a customer with a huge share of the lines
    stays a small group. One scan, no join.
    """
    months = (
        only_dated(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    ym = F.col("year") * 100 + F.col("month")
    first = F.min(ym).over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_new", (ym == first).cast("int"))
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("_new").cast("bigint").alias("new_customers")
    )


def weekday_weekend_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per day of the week (Monday = 0), weekend flagged, with average per trading day."""
    g = (
        only_dated(lines)
        .withColumn("day_of_week", weekday_monday0("date"))
        .groupBy("day_of_week")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("total_amount").alias("revenue"),
            F.countDistinct("date").alias("days"),
        )
    )
    return g.select(
        "day_of_week",
        (F.col("day_of_week") >= 5).alias("is_weekend"),
        "lines",
        "revenue",
        "days",
        (F.col("revenue").cast("double") / F.col("days").cast("double")).alias("avg_revenue_per_day"),
    )


def revenue_rollup(lines: DataFrame) -> DataFrame:
    """Lines and revenue by month, quarter, year and overall in one result."""
    g = (
        only_dated(lines)
        .rollup("year", "quarter", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            money_sum("total_amount").alias("revenue"),
            F.grouping_id().alias("_gid"),
        )
    )
    level = (
        F.when(F.col("_gid") == 0, "month")
        .when(F.col("_gid") == 1, "quarter")
        .when(F.col("_gid") == 3, "year")
        .otherwise("all")
    )
    return g.select(level.alias("level"), "year", "quarter", "month", "lines", "revenue")


def payment_month_pivot(lines: DataFrame, year: int = 2025) -> DataFrame:
    """One row per payment method, one revenue column per month of ``year``."""
    months = list(range(1, 13))
    p = (
        only_dated(lines)
        .where(F.col("year") == year)
        .groupBy("payment_method")
        .pivot("month", months)
        .agg(F.sum("total_amount"))
    )
    zero = F.lit(0).cast(SUM_MONEY)
    return p.select(
        "payment_method", *[F.coalesce(F.col(str(m)).cast(SUM_MONEY), zero).alias(f"m{m:02d}") for m in months]
    )


def store_daily_revenue(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per store and sale date."""
    return (
        only_dated(lines)
        .groupBy("store_id", "date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            count_sum("quantity").alias("units"),
            money_sum("total_amount").alias("revenue"),
        )
    )


def star_join(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with its product, store, customer and calendar attributes; unknown keys kept."""
    p = products.select("product_id", "product_name", "subcategory", "brand", "unit_cost")
    s = stores.select("store_id", "store_name", "city", F.col("country").alias("store_country"))
    c = customers.select("customer_id", F.col("country").alias("customer_country"), "language")
    j = dated(lines).join(p, "product_id", "left").join(s, "store_id", "left").join(c, "customer_id", "left")
    return j.select(
        "sale_id",
        "order_id",
        "date",
        "year",
        "month",
        "quantity",
        "total_amount",
        "product_id",
        "product_name",
        "subcategory",
        "brand",
        "unit_cost",
        "store_id",
        "store_name",
        "city",
        "store_country",
        "customer_id",
        "customer_country",
        "language",
    )


def approx_distinct_customers_by_month(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per month (HyperLogLog++, relative error ``rsd``).

    The sketch state per month is fixed in size, so it stays cheap however
    many customers a month has.
    """
    return (
        only_dated(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("year", "month")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_estimate"))
    )


def order_values(lines: DataFrame) -> DataFrame:
    """Per order with a dated line: its value and the year and month of its first line date."""
    per_order = (
        dated(lines)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(money_sum("total_amount").alias("value"), F.min("date").alias("first_date"))
        .where(F.col("first_date").isNotNull())
    )
    return per_order.select(
        "order_id",
        "value",
        F.year("first_date").cast("int").alias("year"),
        F.month("first_date").cast("int").alias("month"),
    )


def approx_order_value_quantiles(lines: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Orders and estimated median, 90th and 99th percentile order value per month.

    ``percentile_approx`` keeps a bounded quantile summary per month; with
    ``accuracy`` a the rank error is at most orders / a.
    """
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    g = order_values(lines).groupBy("year", "month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return g.select(
        "year",
        "month",
        "orders",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_top_products(lines: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products on the most sale lines, in one pass over the lines.

    Counting per product is a map-side partial aggregation whose state is one
    counter per product seen by a task, so the single pass is also exact.
    """
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col("product_id").asc_nulls_last()).limit(n)
    return top.select("product_id", F.col("_n").cast("double").alias("estimated_lines"))


def customer_cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase, and how many buy again in each later month.

    Lines shrink to one row per (customer, month) first; a customer's first
    month comes from a window over those rows (at most one per calendar
    month, so a hot customer stays small). months_after is 0 for the cohort
    month itself; retention is the share of the cohort active that month.
    """
    months = (
        only_dated(lines)
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", "year", "month")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_ym", F.col("year") * 12 + F.col("month") - 1)
    )
    first = F.min("_ym").over(Window.partitionBy("customer_id"))
    flagged = months.withColumn("_first", first)
    per = flagged.groupBy(
        (F.floor(F.col("_first") / 12)).cast("int").alias("cohort_year"),
        (F.pmod(F.col("_first"), F.lit(12)) + 1).cast("int").alias("cohort_month"),
        (F.col("_ym") - F.col("_first")).cast("int").alias("months_after"),
    ).agg(F.count(F.lit(1)).alias("customers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("customers"))).over(
        Window.partitionBy("cohort_year", "cohort_month")
    )
    return per.withColumn("cohort_size", size).withColumn(
        "retention", F.col("customers").cast("double") / F.col("cohort_size").cast("double")
    )


def store_daily_anomalies(lines: DataFrame, low: float = 0.5, high: float = 2.0) -> DataFrame:
    """Store days whose revenue departs from the store's own recent pattern.

    The baseline of a store day is the mean revenue of the same store on the
    four preceding same weekdays (7, 14, 21 and 28 days before), a day
    without lines counting 0. Only days with a full four-week history (the
    store's first line at least 28 days earlier) and a baseline above zero
    are judged; a day is 'high' above ``high`` times its baseline and 'low'
    below ``low`` times it. Windows run over store-day totals, one row per
    store and calendar day, so even the busiest store is a small group.
    """
    per_day = store_daily_revenue(lines).select("store_id", "date", "revenue")
    day_no = F.unix_date("date")
    same_weekday = (
        Window.partitionBy("store_id", F.pmod(day_no, F.lit(7))).orderBy(day_no).rangeBetween(-28, -7)
    )
    first_day = F.min(day_no).over(Window.partitionBy("store_id"))
    scored = per_day.select(
        "store_id",
        "date",
        "revenue",
        F.round(F.coalesce(F.sum("revenue").over(same_weekday), F.lit(0)) * F.lit(0.25).cast("decimal(3,2)"), 2)
        .cast("decimal(38,2)")
        .alias("baseline"),
        (day_no - first_day >= 28).alias("_history"),
    ).where(F.col("_history") & (F.col("baseline") > 0))
    ratio = F.col("revenue").cast("double") / F.col("baseline").cast("double")
    flagged = scored.withColumn("ratio", ratio).withColumn(
        "direction", F.when(F.col("ratio") > high, "high").when(F.col("ratio") < low, "low")
    )
    return flagged.where(F.col("direction").isNotNull()).select("store_id", "date", "revenue", "baseline", "ratio", "direction")
