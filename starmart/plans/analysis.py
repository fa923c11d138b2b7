"""Analyses that plan and explain: history of figures, products bought together, prices, customers, demand.

Those that read an intermediate table several times write it to a fresh folder
under the session's checkpoint root first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import customers as C
from starmart.operators import products as P
from starmart.operators import history
from starmart.plans.common import CURRENT_LINES_CTE, DATED_CTE, lines, sql_date
from starmart.session import work_path
from starmart.sources import tables


def _written(df: DataFrame, label: str) -> DataFrame:
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def revenue_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sales month's revenue as it was known at every later month end, to reproduce reports and explain restatements."""
    return history.revenue_as_known(tables.raw_sales(spark, data_dir))


REVENUE_AS_KNOWN_SQL = f"""WITH landed AS (SELECT *, CAST(timezone('UTC', landed_at) AS DATE) AS landed_on, {sql_date()} AS d FROM raw_sales),
ends AS (
  SELECT last_day(CAST(unnest(generate_series(date_trunc('month', min(landed_on)), max(landed_on), INTERVAL 1 MONTH)) AS DATE)) AS as_of
  FROM landed
),
known AS (
  SELECT as_of, d, total_amount FROM (
    SELECT *, row_number() OVER (PARTITION BY as_of, sale_id ORDER BY landed_at DESC) AS rn
    FROM ends JOIN landed ON landed_on <= as_of
  ) WHERE rn = 1 AND d IS NOT NULL
),
sums AS (
  SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, as_of, count(*) AS lines,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM known GROUP BY ALL
)
SELECT s.*, CAST(s.revenue - coalesce(p.revenue, 0) AS DECIMAL(38,2)) AS change
FROM sums s LEFT JOIN sums p ON p.year = s.year AND p.month = s.month AND p.as_of = date_trunc('month', s.as_of) - INTERVAL 1 DAY"""


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which products are bought together, how often, and how much more than by chance."""
    return P.affinity(_written(P.pair_counts(P.baskets(lines(spark, data_dir))), "product-pairs"))


PRODUCT_AFFINITY_SQL = f"""WITH {CURRENT_LINES_CTE},
b AS (SELECT DISTINCT order_id, product_id FROM cur WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY product_id),
p AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS baskets
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, baskets, a.n AS baskets_a, c.n AS baskets_b, baskets / a.n AS confidence_ab,
       baskets / c.n AS confidence_ba,
       CAST(baskets AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM b) / (CAST(a.n AS DOUBLE) * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"""


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines priced far from their product's usual price, such as slipped decimal points."""
    return P.price_outliers(lines(spark, data_dir))


PRICE_OUTLIERS_SQL = f"""WITH {CURRENT_LINES_CTE},
u AS (SELECT product_id, quantile_disc(unit_price, 0.5) AS usual_price FROM cur
      WHERE product_id IS NOT NULL AND unit_price IS NOT NULL GROUP BY product_id)
SELECT sale_id, product_id, unit_price, usual_price, total_amount FROM cur JOIN u USING (product_id)
WHERE usual_price > 0 AND (unit_price > 10 * usual_price OR 10 * unit_price < usual_price)"""


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer's scores from 1 to 5 by how recently, how often and for how much they bought."""
    return C.rfm_scores(_written(C.purchases(lines(spark, data_dir)), "customer-purchases"))


CUSTOMER_RFM_SCORES_SQL = f"""WITH {DATED_CTE},
c AS (
  SELECT customer_id, max(d) AS last_date, count(DISTINCT order_id) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dated WHERE d IS NOT NULL AND customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, CAST(1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM c"""


def forecast_product_demand(spark: SparkSession, data_dir: str, cutoff: dt.date | str = "2025-10-06") -> DataFrame:
    """Units that each product will sell in each of the four weeks from ``cutoff``, to plan replenishment."""
    return P.forecast_demand(lines(spark, data_dir), dt.date.fromisoformat(str(cutoff)))
