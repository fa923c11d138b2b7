"""Inputs shared by the queries: current sale lines and the dimensions.

Reference SQL for the queries is written for DuckDB over the same tables,
registered as views under their own names. ``CURRENT_LINES_CTE`` and
``SQL_DATE`` are the shared pieces of that SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.current import current_lines
from starmart.sources import tables


def lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current sale lines: per sale_id, its row from the latest landing."""
    return current_lines(tables.raw_sales(spark, data_dir))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dimension(spark, data_dir, "dim_product")


def stores(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dimension(spark, data_dir, "dim_store")


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.dimension(spark, data_dir, "dim_customer")


# Current sale lines in SQL: per sale_id its row with the greatest landed_at.
CURRENT_LINES_CTE = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC) AS rn FROM raw_sales
  ) WHERE rn = 1
)"""

# date_id read as a yyyyMMdd day: exactly eight digits naming a real day, else null.
SQL_DATE = (
    "(CASE WHEN {k} BETWEEN 10000101 AND 99991231 "
    "THEN CAST(try_strptime(CAST({k} AS VARCHAR), '%Y%m%d') AS DATE) END)"
)


def sql_date(col: str = "date_id") -> str:
    return SQL_DATE.format(k=col)


# Current lines with their date, year, month and quarter.
DATED_CTE = (
    CURRENT_LINES_CTE
    + """,
dated AS (
  SELECT *, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT *, """
    + sql_date()
    + """ AS d FROM cur)
)"""
)
