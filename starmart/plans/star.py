"""Publishing the star schema for dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.operators.calendar import build_dim_date
from starmart.operators.star import UNKNOWN, publishable_fact, with_unknown_member
from starmart.plans.common import CURRENT_LINES_CTE, customers, lines, products, sql_date, stores
from starmart.session import work_path
from starmart.sinks.publication import publish, published

FACT = "fact_sales"


def write_star_schema(fact: DataFrame, dimensions: dict[str, DataFrame], folder: str) -> None:
    """Write sale lines and their dimensions, given by key column, to ``folder``.

    The calendar spans all days of the fact, so it is built from the written
    fact, of which it reads the date keys only.
    """
    spark = fact.sparkSession
    rows = publishable_fact(fact, dimensions)
    rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").parquet(f"{folder}/{FACT}")
    day = date_from_key("date_id")
    span = spark.read.parquet(f"{folder}/{FACT}").agg(F.min(day).alias("first"), F.max(day).alias("last")).first()
    # Without any dated line the calendar has the unknown member only.
    first, last = (span["first"], span["last"]) if span["first"] else (dt.date(2000, 1, 2), dt.date(2000, 1, 1))
    calendar = build_dim_date(spark, first, last)
    for key, dimension in {"date_id": calendar, **dimensions}.items():
        with_unknown_member(dimension, key).write.parquet(f"{folder}/dim_{key.removesuffix('_id')}")


def publish_star_schema(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Replace the published star schema whole, for dashboards to join without losing a line; returns its fact.

    Readers find the tables in the folder that ``sinks.publication.published`` names.
    """
    root = root or work_path(spark, "star")
    dimensions = {
        "product_id": products(spark, data_dir), "store_id": stores(spark, data_dir), "customer_id": customers(spark, data_dir),
    }
    publish(spark, root, lambda folder: write_star_schema(lines(spark, data_dir), dimensions, folder))
    return spark.read.parquet(f"{published(spark, root)}/{FACT}")


def _label_sql(column: str, labels: str) -> str:
    bare = f"lower(regexp_replace({column}, '[ \\t\\r\\n]', '', 'g'))"
    return f"coalesce((SELECT l FROM (SELECT unnest({labels}) AS l) WHERE lower(l) = {bare}), {column}) AS {column}"


PUBLISH_STAR_SCHEMA_SQL = f"""WITH {CURRENT_LINES_CTE},
dated AS (SELECT *, {sql_date()} AS d FROM cur)
SELECT sale_id, order_id, CASE WHEN d IS NULL THEN {UNKNOWN} ELSE date_id END AS date_id,
       CASE WHEN product_id IN (SELECT product_id FROM dim_product) THEN product_id ELSE {UNKNOWN} END AS product_id,
       CASE WHEN customer_id IN (SELECT customer_id FROM dim_customer) THEN customer_id ELSE {UNKNOWN} END AS customer_id,
       CASE WHEN store_id IN (SELECT store_id FROM dim_store) THEN store_id ELSE {UNKNOWN} END AS store_id,
       quantity, unit_price, discount, total_amount,
       {_label_sql("payment_method", "['CreditCard', 'DebitCard', 'PayPal']")},
       {_label_sql("device_type", "['Mobile', 'Desktop']")},
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month
FROM dated"""
