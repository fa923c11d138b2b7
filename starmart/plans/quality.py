"""Data-quality queries over landed sale lines and dimensions, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import quality as Q
from starmart.operators.curate import stamp_processed as stamp
from starmart.plans.common import DATED_CTE, customers, lines, products, stores
from starmart.schemas import SALE_COLUMNS, SOURCE_DIMENSIONS
from starmart.session import work_path
from starmart.sinks import fs
from starmart.sources import tables


def with_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each current line's exact net amount, recomputed in decimal."""
    return Q.with_expected_total(lines(spark, data_dir))


# Exact net amount: DuckDB's decimal round() rounds halves away from zero.
_EXPECTED = "CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (1 - discount), 2) AS DECIMAL(14,2))"

WITH_TOTAL_AMOUNT_SQL = f"""WITH {DATED_CTE}
SELECT sale_id, quantity, unit_price, discount, {_EXPECTED} AS expected_total FROM cur"""


def check_total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines whose stored total is missing or differs from the recomputation."""
    return Q.check_total_amount(lines(spark, data_dir))


CHECK_TOTAL_AMOUNT_SQL = f"""WITH {DATED_CTE},
t AS (SELECT sale_id, total_amount, {_EXPECTED} AS expected_total FROM cur)
SELECT sale_id, total_amount, expected_total,
       CAST(total_amount - expected_total AS DECIMAL(15,2)) AS difference,
       abs(total_amount - expected_total) = 0.01 AS one_cent
FROM t WHERE total_amount IS NULL OR expected_total IS NULL OR total_amount <> expected_total"""


def quarantine_bad_rows(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Validate current lines; write failing lines with their reasons to a quarantine table.

    One pass checks every line and one write splits them by status: lines
    breaking a rule go to ``status=quarantined`` with their reasons, the
    others to ``status=passed``, ready to be curated. Returns sale_id and
    reasons of the quarantined lines, read back.
    """
    out_root = out_root or work_path(spark, "validated")
    checked = Q.quarantine_rules(
        lines(spark, data_dir), products(spark, data_dir), stores(spark, data_dir), customers(spark, data_dir)
    )
    status = F.when(F.size("reasons") > 0, "quarantined").otherwise("passed")
    checked.withColumn("status", status).write.mode("overwrite").partitionBy("status").parquet(out_root)
    bad = f"{out_root}/status=quarantined"
    schema = "sale_id bigint, reasons array<string>"
    if not fs.exists(spark, bad):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(bad).select("sale_id", "reasons")


QUARANTINE_BAD_ROWS_SQL = f"""WITH {DATED_CTE},
r AS (
  SELECT l.sale_id, list_filter([
    CASE WHEN l.order_id IS NULL THEN 'order_id_null' END,
    CASE WHEN l.d IS NULL THEN 'bad_date' END,
    CASE WHEN l.quantity IS NULL OR l.quantity < 1 THEN 'quantity' END,
    CASE WHEN l.unit_price IS NULL OR l.unit_price <= 0 THEN 'unit_price' END,
    CASE WHEN l.discount IS NULL OR l.discount < 0 OR l.discount > 0.30 THEN 'discount' END,
    CASE WHEN l.total_amount IS NULL THEN 'total_null' END,
    CASE WHEN l.payment_method IS NULL OR l.payment_method NOT IN ('CreditCard', 'DebitCard', 'PayPal') THEN 'payment_method' END,
    CASE WHEN l.device_type IS NULL OR l.device_type NOT IN ('Mobile', 'Desktop') THEN 'device_type' END,
    CASE WHEN p.product_id IS NULL THEN 'unknown_product' END,
    CASE WHEN s.store_id IS NULL THEN 'unknown_store' END,
    CASE WHEN l.customer_id IS NOT NULL AND c.customer_id IS NULL THEN 'unknown_customer' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM dated l LEFT JOIN dim_product p ON l.product_id = p.product_id
  LEFT JOIN dim_store s ON l.store_id = s.store_id
  LEFT JOIN dim_customer c ON l.customer_id = c.customer_id
)
SELECT sale_id, reasons FROM r WHERE len(reasons) > 0"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of the landed sale lines, repeats included."""
    return Q.null_profile(tables.raw_sales(spark, data_dir))


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM raw_sales"
    for c in SALE_COLUMNS + ["object_key", "landed_at"]
)


def dimension_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values per dimension column."""
    return Q.dimension_checks({name: tables.dimension(spark, data_dir, name) for name in SOURCE_DIMENSIONS})


_DIM_COLUMNS = {
    "dim_product": ["product_id", "product_name", "category", "subcategory", "brand", "unit_cost"],
    "dim_store": ["store_id", "store_name", "city", "state", "country"],
    "dim_customer": ["customer_id", "country", "language"],
}

DIMENSION_CHECKS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS nulls, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in _DIM_COLUMNS.items()
    for c in cols
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foreign keys of current lines with no dimension row, with their lines and revenue."""
    return Q.orphan_keys(lines(spark, data_dir), products(spark, data_dir), stores(spark, data_dir), customers(spark, data_dir))


ORPHAN_KEYS_SQL = f"""WITH {DATED_CTE}
SELECT 'product' AS key_kind, product_id AS key_value, count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM cur WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'store', store_id, count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2))
FROM cur WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL)
GROUP BY store_id
UNION ALL
SELECT 'customer', customer_id, count(*), CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2))
FROM cur WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL)
GROUP BY customer_id"""


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """sale_ids landed more than once: copies, landings and exact repeats."""
    return Q.duplicate_rows(tables.raw_sales(spark, data_dir))


DUPLICATE_ROWS_SQL = """WITH d AS (SELECT DISTINCT * FROM raw_sales),
a AS (SELECT sale_id, count(*) AS copies, count(DISTINCT landed_at) AS landings FROM raw_sales GROUP BY sale_id),
b AS (SELECT sale_id, count(*) AS n FROM d GROUP BY sale_id)
SELECT a.sale_id, a.copies, a.landings, a.copies - b.n AS exact_repeats
FROM a JOIN b USING (sale_id) WHERE a.copies > 1"""


def conflicting_relandings(spark: SparkSession, data_dir: str) -> DataFrame:
    """sale_ids whose values changed between their first and latest landing."""
    return Q.conflicting_relandings(tables.raw_sales(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines that landed in the file of a later day than their sale date."""
    return Q.late_arrivals(lines(spark, data_dir))


LATE_ARRIVALS_SQL = f"""WITH {DATED_CTE},
f AS (
  SELECT sale_id, d AS sale_date, landed_at,
         CAST(try_strptime(regexp_extract(object_key, '^year=(\\d{{4}})/month=(\\d{{2}})/day=(\\d{{2}})/', 1)
              || regexp_extract(object_key, '^year=(\\d{{4}})/month=(\\d{{2}})/day=(\\d{{2}})/', 2)
              || regexp_extract(object_key, '^year=(\\d{{4}})/month=(\\d{{2}})/day=(\\d{{2}})/', 3), '%Y%m%d') AS DATE) AS file_day
  FROM dated
)
SELECT sale_id, sale_date, file_day, CAST(file_day - sale_date AS INTEGER) AS days_late, landed_at
FROM f WHERE sale_date IS NOT NULL AND file_day IS NOT NULL AND sale_date < file_day"""


def parse_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct date key with its parsed date and partition values."""
    return Q.parsed_date_keys(tables.raw_sales(spark, data_dir))


PARSE_DATE_KEY_SQL = """WITH k AS (
  SELECT date_id, CASE WHEN date_id BETWEEN 10000101 AND 99991231
                       THEN CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END AS date
  FROM (SELECT DISTINCT date_id FROM raw_sales)
)
SELECT date_id, date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month FROM k"""


def stamp_processed(spark: SparkSession, data_dir: str, at: dt.datetime | None = None) -> DataFrame:
    """Current lines stamped with one processing time for the whole run."""
    return stamp(lines(spark, data_dir).select(*SALE_COLUMNS), at)


CONFLICTING_RELANDINGS_SQL = """WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at) AS f,
            row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC) AS l
  FROM raw_sales
),
p AS (
  SELECT a.sale_id, a.landed_at AS first_landed_at, b.landed_at AS last_landed_at, list_sort(list_filter([
    CASE WHEN a.customer_id IS DISTINCT FROM b.customer_id THEN 'customer_id' END,
    CASE WHEN a.date_id IS DISTINCT FROM b.date_id THEN 'date_id' END,
    CASE WHEN a.device_type IS DISTINCT FROM b.device_type THEN 'device_type' END,
    CASE WHEN a.discount IS DISTINCT FROM b.discount THEN 'discount' END,
    CASE WHEN a.order_id IS DISTINCT FROM b.order_id THEN 'order_id' END,
    CASE WHEN a.payment_method IS DISTINCT FROM b.payment_method THEN 'payment_method' END,
    CASE WHEN a.product_id IS DISTINCT FROM b.product_id THEN 'product_id' END,
    CASE WHEN a.quantity IS DISTINCT FROM b.quantity THEN 'quantity' END,
    CASE WHEN a.store_id IS DISTINCT FROM b.store_id THEN 'store_id' END,
    CASE WHEN a.total_amount IS DISTINCT FROM b.total_amount THEN 'total_amount' END,
    CASE WHEN a.unit_price IS DISTINCT FROM b.unit_price THEN 'unit_price' END
  ], lambda x: x IS NOT NULL)) AS changed_columns
  FROM (SELECT * FROM r WHERE f = 1) a JOIN (SELECT * FROM r WHERE l = 1) b USING (sale_id)
)
SELECT * FROM p WHERE len(changed_columns) > 0"""
