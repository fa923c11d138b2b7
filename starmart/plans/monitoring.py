"""Load-monitoring queries, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import monitoring as M
from starmart.operators import quality as Q
from starmart.operators.curate import to_fact_rows
from starmart.plans.common import DATED_CTE, lines
from starmart.session import work_path
from starmart.sinks.fact import partition_file_stats, read_fact, upsert_by_sale
from starmart.sources import tables


def fact_raw_reconciliation(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load the fact keyed by sale_id, then reconcile it month by month with the raw zone.

    Every difference should be zero: a non-zero month means the load lost
    or duplicated lines.
    """
    fact_path = fact_path or work_path(spark, "fact")
    cur = lines(spark, data_dir)
    upsert_by_sale(to_fact_rows(cur), fact_path)
    return M.fact_raw_reconciliation(cur, read_fact(spark, fact_path))


FACT_RAW_RECONCILIATION_SQL = f"""WITH {DATED_CTE}
SELECT year, month, count(*) AS raw_lines, count(*) AS fact_lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS raw_revenue,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS fact_revenue,
       CAST(0 AS BIGINT) AS lines_difference, CAST(0 AS DECIMAL(38,2)) AS revenue_difference
FROM dated GROUP BY year, month"""


def landing_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after the end of its day each daily file first landed, and how often it was landed."""
    return M.landing_delay(tables.raw_sales(spark, data_dir))


LANDING_DELAY_SQL = """WITH k AS (
  SELECT object_key, min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
         count(DISTINCT landed_at) AS landings,
         CAST(try_strptime(regexp_extract(object_key, '^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 1)
              || regexp_extract(object_key, '^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 2)
              || regexp_extract(object_key, '^year=([0-9]{4})/month=([0-9]{2})/day=([0-9]{2})/', 3), '%Y%m%d') AS DATE)
           AS file_day
  FROM raw_sales GROUP BY object_key
)
SELECT object_key, file_day, first_landed_at, last_landed_at, landings,
       CAST(round(CAST(epoch_us(first_landed_at) - epoch_us(CAST(file_day + 1 AS TIMESTAMP)) AS DECIMAL(20,0))
                  / CAST(3600000000 AS DECIMAL(20,0)), 3) AS DECIMAL(12,3)) AS hours_after_day
FROM k WHERE file_day IS NOT NULL"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late lines per month and days late, with their share of the month's late lines."""
    return M.late_arrival_profile(Q.late_arrivals(lines(spark, data_dir)))


LATE_ARRIVAL_PROFILE_SQL = f"""WITH {DATED_CTE},
f AS (
  SELECT d AS sale_date,
         CAST(try_strptime(regexp_extract(object_key, '^year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 1)
              || regexp_extract(object_key, '^year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 2)
              || regexp_extract(object_key, '^year=([0-9]{{4}})/month=([0-9]{{2}})/day=([0-9]{{2}})/', 3), '%Y%m%d')
              AS DATE) AS file_day
  FROM dated
),
g AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(file_day - sale_date AS INTEGER) AS days_late, count(*) AS lines
  FROM f WHERE sale_date IS NOT NULL AND file_day IS NOT NULL AND sale_date < file_day GROUP BY 1, 2, 3
)
SELECT *, CAST(lines AS DOUBLE) / CAST(sum(lines) OVER (PARTITION BY year, month) AS DOUBLE) AS share FROM g"""


def fact_file_stats(spark: SparkSession, data_dir: str, fact_path: str | None = None) -> DataFrame:
    """Load the fact keyed by sale_id, then report files, rows and bytes per month partition.

    Months with many small files are the ones ``compact_partitions`` rewrites.
    """
    fact_path = fact_path or work_path(spark, "fact")
    upsert_by_sale(to_fact_rows(lines(spark, data_dir)), fact_path)
    return partition_file_stats(spark, fact_path)
