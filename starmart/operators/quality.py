"""Data-quality checks on landed sale lines and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, file_day
from starmart.functions.money import money_sum, net_amount
from starmart.operators.current import current_lines, first_lines
from starmart.schemas import SALE_COLUMNS

# Allowed values of the two label columns, compared exactly.
PAYMENT_METHODS = ["CreditCard", "DebitCard", "PayPal"]
DEVICE_TYPES = ["Mobile", "Desktop"]

# Quarantine rules in reporting order.
RULE_ORDER = [
    "order_id_null",
    "bad_date",
    "quantity",
    "unit_price",
    "discount",
    "total_null",
    "payment_method",
    "device_type",
    "unknown_product",
    "unknown_store",
    "unknown_customer",
]


def with_expected_total(lines: DataFrame) -> DataFrame:
    """sale_id, quantity, unit_price, discount and the exact expected total."""
    return lines.select("sale_id", "quantity", "unit_price", "discount", net_amount().alias("expected_total"))


def check_total_amount(lines: DataFrame) -> DataFrame:
    """Lines whose stored total is missing or differs from the exact recomputation."""
    t = lines.select("sale_id", "total_amount", net_amount().alias("expected_total"))
    diff = (F.col("total_amount") - F.col("expected_total")).cast("decimal(15,2)")
    bad = F.col("total_amount").isNull() | F.col("expected_total").isNull() | (F.col("total_amount") != F.col("expected_total"))
    return t.where(bad).select(
        "sale_id",
        "total_amount",
        "expected_total",
        diff.alias("difference"),
        F.when(diff.isNotNull(), F.abs(diff) == F.lit(0.01).cast("decimal(15,2)")).alias("one_cent"),
    )


def _known_ids(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key), F.lit(True).alias(flag)).dropDuplicates([key])


def quarantine_rules(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Every line with ``reasons``: the names of the rules it breaks, in rule order."""
    j = (
        lines.join(_known_ids(products, "product_id", "_p"), "product_id", "left")
        .join(_known_ids(stores, "store_id", "_s"), "store_id", "left")
        .join(_known_ids(customers, "customer_id", "_c"), "customer_id", "left")
    )
    c = F.col
    checks = {
        "order_id_null": c("order_id").isNull(),
        "bad_date": date_from_key("date_id").isNull(),
        "quantity": c("quantity").isNull() | (c("quantity") < 1),
        "unit_price": c("unit_price").isNull() | (c("unit_price") <= 0),
        "discount": c("discount").isNull() | (c("discount") < 0) | (c("discount") > 0.30),
        "total_null": c("total_amount").isNull(),
        "payment_method": ~F.coalesce(c("payment_method").isin(PAYMENT_METHODS), F.lit(False)),
        "device_type": ~F.coalesce(c("device_type").isin(DEVICE_TYPES), F.lit(False)),
        "unknown_product": c("product_id").isNull() | c("_p").isNull(),
        "unknown_store": c("store_id").isNull() | c("_s").isNull(),
        "unknown_customer": c("customer_id").isNotNull() & c("_c").isNull(),
    }
    reasons = F.filter(
        F.array(*[F.when(checks[name], F.lit(name)) for name in RULE_ORDER]), lambda x: x.isNotNull()
    )
    return j.withColumn("reasons", reasons).drop("_p", "_s", "_c")


def quarantine_bad_rows(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """sale_id and reasons of each line breaking at least one rule."""
    r = quarantine_rules(lines, products, stores, customers)
    return r.where(F.size("reasons") > 0).select("sale_id", "reasons")


def passing_rows(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Lines that break no rule, to pass onward."""
    r = quarantine_rules(lines, products, stores, customers)
    return r.where(F.size("reasons") == 0).drop("reasons")


def null_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows and nulls. Empty strings are not null.

    One pass computes every column's null count; the single result row is
    unpivoted into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in df.columns
    ]
    wide = df.agg(*aggs)
    return wide.unpivot("_rows", df.columns, "column_name", "nulls").select(
        "column_name", F.col("_rows").alias("rows"), F.col("nulls").cast("bigint")
    )


def dimension_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Per dimension column: rows, nulls and distinct non-null values (exact)."""
    parts = []
    for name, df in tables.items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for c in df.columns:
            aggs += [
                F.count(F.when(F.col(c).isNull(), 1)).alias(f"n_{c}"),
                F.countDistinct(c).alias(f"d_{c}"),
            ]
        wide = df.agg(*aggs)
        stack = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{c}").cast("bigint").alias("nulls"),
                        F.col(f"d_{c}").cast("bigint").alias("distinct_values"),
                    )
                    for c in df.columns
                ]
            )
        )
        parts.append(
            wide.select(F.col("_rows").alias("rows"), stack.alias("s")).select(
                F.lit(name).alias("table_name"), "s.column_name", "rows", "s.nulls", "s.distinct_values"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_keys(lines: DataFrame, products: DataFrame, stores: DataFrame, customers: DataFrame) -> DataFrame:
    """Foreign keys with no dimension row, with their lines and revenue; null ids are not orphans.

    Each line is unpivoted into its (key_kind, key_value) pairs in one pass
    and aggregated per key before the anti-join against the union of the
    dimensions' keys, so the fact is read once and the join sees one row
    per key.
    """
    pairs = lines.select(
        "total_amount",
        F.explode(
            F.array(
                F.struct(F.lit("product").alias("key_kind"), F.col("product_id").alias("key_value")),
                F.struct(F.lit("store").alias("key_kind"), F.col("store_id").alias("key_value")),
                F.struct(F.lit("customer").alias("key_kind"), F.col("customer_id").alias("key_value")),
            )
        ).alias("k"),
    ).select("k.key_kind", "k.key_value", "total_amount")
    per_key = (
        pairs.where(F.col("key_value").isNotNull())
        .groupBy("key_kind", "key_value")
        .agg(F.count(F.lit(1)).alias("lines"), money_sum("total_amount").alias("revenue"))
    )
    known = (
        products.select(F.lit("product").alias("key_kind"), F.col("product_id").alias("key_value"))
        .unionByName(stores.select(F.lit("store").alias("key_kind"), F.col("store_id").alias("key_value")))
        .unionByName(customers.select(F.lit("customer").alias("key_kind"), F.col("customer_id").alias("key_value")))
    )
    return per_key.join(known, ["key_kind", "key_value"], "left_anti")


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """sale_ids with more than one landed row: copies, landings and exact repeats."""
    cols = raw.columns
    # Whole rows are compared only where a sale_id repeats; one shuffle by sale_id serves all steps.
    copies = F.count(F.lit(1)).over(Window.partitionBy("sale_id"))
    repeated = raw.repartition("sale_id").withColumn("_copies", copies).where(F.col("_copies") > 1)
    # Distinct whole rows first (null equals null), then count per sale_id.
    per_row = repeated.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_row.groupBy("sale_id")
        .agg(
            F.sum("_n").cast("bigint").alias("copies"),
            F.countDistinct("landed_at").alias("landings"),
            F.count(F.lit(1)).alias("_distinct"),
        )
        .select("sale_id", "copies", "landings", (F.col("copies") - F.col("_distinct")).alias("exact_repeats"))
    )


# Columns compared between a line's first and latest landing, in name order.
COMPARED_COLUMNS = sorted(c for c in SALE_COLUMNS if c != "sale_id")


def conflicting_relandings(raw: DataFrame) -> DataFrame:
    """sale_ids whose values differ between their first and latest landing.

    The first and the latest row of each sale_id come from two
    ``row_number() == 1`` selections, each limited per map task before its
    shuffle, so a line with very many copies sends at most one row per task;
    the two results, one row per sale_id each, are joined on that unique key.
    """
    cols = ["sale_id", "landed_at", *COMPARED_COLUMNS]
    f = first_lines(raw.select(*cols)).select(
        "sale_id", F.col("landed_at").alias("first_landed_at"), *[F.col(c).alias(f"f_{c}") for c in COMPARED_COLUMNS]
    )
    la = current_lines(raw.select(*cols)).select(
        "sale_id", F.col("landed_at").alias("last_landed_at"), *[F.col(c).alias(f"l_{c}") for c in COMPARED_COLUMNS]
    )
    j = f.join(la, "sale_id")
    changed = F.filter(
        F.array(*[F.when(~F.col(f"f_{c}").eqNullSafe(F.col(f"l_{c}")), F.lit(c)) for c in COMPARED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    return (
        j.where(F.col("first_landed_at") != F.col("last_landed_at"))
        .select("sale_id", "first_landed_at", "last_landed_at", changed.alias("changed_columns"))
        .where(F.size("changed_columns") > 0)
    )


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Lines that landed in the file of a later day than their sale date."""
    t = lines.select(
        "sale_id",
        date_from_key("date_id").alias("sale_date"),
        file_day("object_key").alias("file_day"),
        "landed_at",
    )
    return t.where(F.col("sale_date").isNotNull() & F.col("file_day").isNotNull() & (F.col("sale_date") < F.col("file_day"))).select(
        "sale_id", "sale_date", "file_day", F.datediff("file_day", "sale_date").cast("int").alias("days_late"), "landed_at"
    )


def parsed_date_keys(raw: DataFrame) -> DataFrame:
    """One row per distinct date_id (null included) with its date, year and month."""
    keys = raw.select("date_id").distinct()
    d = date_from_key("date_id")
    return keys.select("date_id", d.alias("date"), F.year(d).cast("int").alias("year"), F.month(d).cast("int").alias("month"))
