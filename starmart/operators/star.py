"""The star schema as dashboards read it: clean labels, and keys that all have a dimension row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.dates import date_from_key

UNKNOWN = -1

# Labels as the sales source writes them.
PAYMENT_METHODS = ("CreditCard", "DebitCard", "PayPal")
DEVICE_TYPES = ("Mobile", "Desktop")

PUBLISHED_COLUMNS = [
    "sale_id", "order_id", "date_id", "product_id", "customer_id", "store_id", "quantity", "unit_price", "discount",
    "total_amount", "payment_method", "device_type", "year", "month",
]


def clean_label(column: str, labels: tuple[str, ...]) -> Column:
    """The label that a text equals but for case, spaces, tabs and line breaks; other text as it is."""
    bare = F.lower(F.translate(column, " \t\r\n", ""))
    found = F.coalesce(*(F.when(bare == label.lower(), label) for label in labels))
    return F.coalesce(found, F.col(column)).alias(column)


def known_or(lines: DataFrame, dimension: DataFrame, key: str) -> DataFrame:
    """``lines`` with ``key`` set to -1 where ``dimension`` has no such key.

    A large dimension is joined by a shuffle, in which adaptive execution splits
    frequent keys, the missing one included.
    """
    ids = dimension.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    joined = lines.join(ids, lines[key] == ids["_known"], "left")
    return joined.withColumn(key, F.coalesce("_known", F.lit(UNKNOWN).cast("long"))).drop("_known")


def publishable_fact(lines: DataFrame, dimensions: dict[str, DataFrame]) -> DataFrame:
    """Sale lines with clean labels and keys that resolve; ``dimensions`` holds them by their key column.

    Keys without a row, null included, become -1, and so do date keys that name
    no real day. year and month come from the date key, null for -1.
    """
    for key, dimension in dimensions.items():
        lines = known_or(lines, dimension, key)
    day = date_from_key("date_id")
    return lines.withColumns(
        {
            "year": F.year(day).cast("int"),
            "month": F.month(day).cast("int"),
            "date_id": F.when(day.isNotNull(), F.col("date_id")).otherwise(UNKNOWN).cast("int"),
            "payment_method": clean_label("payment_method", PAYMENT_METHODS),
            "device_type": clean_label("device_type", DEVICE_TYPES),
        }
    ).select(*PUBLISHED_COLUMNS)


def with_unknown_member(dimension: DataFrame, key: str) -> DataFrame:
    """One row for each key of ``dimension``, and the unknown member -1: its texts say Unknown, the rest is null."""
    columns = dimension.columns
    first = F.min(F.struct(*columns)).alias("_row")
    rows = dimension.where(F.col(key).isNotNull() & (F.col(key) != UNKNOWN)).groupBy(key).agg(first).select("_row.*")
    texts = {f.name for f in dimension.schema.fields if isinstance(f.dataType, T.StringType)}
    member = tuple(UNKNOWN if c == key else "Unknown" if c in texts else None for c in columns)
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in dimension.schema.fields])
    return rows.unionByName(dimension.sparkSession.createDataFrame([member], schema))
