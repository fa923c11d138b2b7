"""Declared schemas of the sales star schema.

Every read of raw or landed data uses these types instead of inference, so a
day without sales, a file with a mistyped number or a missing column still
produces the same columns with the same types.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
DISCOUNT = T.DecimalType(4, 2)
TOTAL = T.DecimalType(14, 2)
SUM_MONEY = T.DecimalType(38, 2)

# The twelve fields of a sale line, as the sales source serves them.
SALE_FIELDS = [
    T.StructField("sale_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("date_id", T.IntegerType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", MONEY),
    T.StructField("discount", DISCOUNT),
    T.StructField("total_amount", TOTAL),
    T.StructField("payment_method", T.StringType()),
    T.StructField("device_type", T.StringType()),
]
SALE_COLUMNS = [f.name for f in SALE_FIELDS]
SALE_SCHEMA = T.StructType(SALE_FIELDS)

# Landed sale lines: the sale fields plus the file that carried them.
RAW_SALES_SCHEMA = T.StructType(
    SALE_FIELDS
    + [
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# The processed fact: no date_id, a parsed date and the partition columns.
FACT_COLUMNS = [c for c in SALE_COLUMNS if c != "date_id"] + [
    "processed_timestamp",
    "date",
    "year",
    "month",
]
FACT_SCHEMA = T.StructType(
    [f for f in SALE_FIELDS if f.name != "date_id"]
    + [
        T.StructField("processed_timestamp", T.TimestampType()),
        T.StructField("date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
    ]
)

LANDED_FILES_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

NOTICE_EVENT = T.StructType(
    [
        T.StructField("event_name", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("bucket", T.StringType()),
        T.StructField("object_key", T.StringType()),
        T.StructField("object_size", T.LongType()),
    ]
)
ARRIVAL_NOTICES_SCHEMA = T.StructType(
    [
        T.StructField("notice_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("records", T.ArrayType(NOTICE_EVENT)),
    ]
)

DIM_PRODUCT_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("unit_cost", MONEY),
    ]
)
DIM_STORE_SCHEMA = T.StructType(
    [
        T.StructField("store_id", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
DIM_CUSTOMER_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)
DIM_DATE_SCHEMA = T.StructType(
    [
        T.StructField("date_id", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("is_weekend", T.BooleanType()),
    ]
)

TABLE_SCHEMAS = {
    "raw_sales": RAW_SALES_SCHEMA,
    "landed_files": LANDED_FILES_SCHEMA,
    "arrival_notices": ARRIVAL_NOTICES_SCHEMA,
    "dim_product": DIM_PRODUCT_SCHEMA,
    "dim_store": DIM_STORE_SCHEMA,
    "dim_customer": DIM_CUSTOMER_SCHEMA,
    "dim_date": DIM_DATE_SCHEMA,
}

# The three dimensions that come from the operational system.
SOURCE_DIMENSIONS = ("dim_product", "dim_store", "dim_customer")
