"""Report queries over current sale lines, each with its reference SQL.

Every query takes ``(spark, data_dir)``, where ``data_dir`` holds the
Parquet tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators import reports as R
from starmart.operators.dedup import dedup_orders
from starmart.plans.common import DATED_CTE, customers, lines, products, stores
from starmart.sources import tables


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: lines, units, value and the span of its sale dates."""
    return R.order_summary(lines(spark, data_dir))


ORDER_SUMMARY_SQL = f"""WITH {DATED_CTE}
SELECT order_id, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS order_value,
       min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS days
FROM dated WHERE order_id IS NOT NULL GROUP BY order_id"""


def monthly_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly lines, orders, units and revenue, to reconcile raw zone and fact."""
    return R.monthly_control_totals(lines(spark, data_dir))


MONTHLY_CONTROL_TOTALS_SQL = f"""WITH {DATED_CTE}
SELECT year, month, count(*) AS lines, count(DISTINCT order_id) AS orders,
       CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM dated GROUP BY year, month"""


def dedup_scope_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: lines and revenue kept by whole-batch versus per-day order dedup."""
    return R.dedup_scope_divergence(lines(spark, data_dir))


DEDUP_SCOPE_DIVERGENCE_SQL = f"""WITH {DATED_CTE},
flags AS (
  SELECT *,
    sale_id = min(sale_id) OVER (PARTITION BY order_id) AS batch_kept,
    sale_id = min(sale_id) OVER (PARTITION BY date_id, order_id) AS day_kept
  FROM dated
)
SELECT year, month, count(*) AS lines,
       count(*) FILTER (WHERE day_kept) AS kept_by_day,
       count(*) FILTER (WHERE batch_kept) AS kept_by_batch,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue_lines,
       CAST(coalesce(sum(total_amount) FILTER (WHERE day_kept), 0) AS DECIMAL(38,2)) AS revenue_by_day,
       CAST(coalesce(sum(total_amount) FILTER (WHERE batch_kept), 0) AS DECIMAL(38,2)) AS revenue_by_batch
FROM flags GROUP BY year, month"""


def revenue_margin_by_month_subcategory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, cost and margin per month and product subcategory."""
    return R.revenue_margin_by_month_subcategory(lines(spark, data_dir), products(spark, data_dir))


REVENUE_MARGIN_BY_MONTH_SUBCATEGORY_SQL = f"""WITH {DATED_CTE}
SELECT l.year, l.month, p.subcategory, count(*) AS lines,
       CAST(coalesce(sum(l.quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(l.total_amount), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(l.quantity * p.unit_cost), 0) AS DECIMAL(38,2)) AS cost,
       CAST(coalesce(sum(l.total_amount - l.quantity * p.unit_cost), 0) AS DECIMAL(38,2)) AS margin
FROM dated l LEFT JOIN dim_product p USING (product_id)
WHERE l.d IS NOT NULL GROUP BY l.year, l.month, p.subcategory"""


def revenue_by_store_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores, lines and revenue per country of the selling store, as stored."""
    return R.revenue_by_store_country(lines(spark, data_dir), stores(spark, data_dir))


REVENUE_BY_STORE_COUNTRY_SQL = f"""WITH {DATED_CTE}
SELECT s.country, count(DISTINCT l.store_id) AS stores, count(*) AS lines,
       CAST(coalesce(sum(l.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM cur l LEFT JOIN dim_store s USING (store_id) GROUP BY s.country"""


def revenue_by_customer_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, lines and revenue per customer country and language."""
    return R.revenue_by_customer_segment(lines(spark, data_dir), customers(spark, data_dir))


REVENUE_BY_CUSTOMER_SEGMENT_SQL = f"""WITH {DATED_CTE}
SELECT c.country, c.language, count(DISTINCT l.customer_id) AS customers, count(*) AS lines,
       CAST(coalesce(sum(l.total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM cur l LEFT JOIN dim_customer c USING (customer_id) GROUP BY c.country, c.language"""


def payment_device_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, orders, revenue and revenue share per payment method and device."""
    return R.payment_device_mix(lines(spark, data_dir))


PAYMENT_DEVICE_MIX_SQL = f"""WITH {DATED_CTE},
g AS (
  SELECT payment_method, device_type, count(*) AS lines, count(DISTINCT order_id) AS orders,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM cur GROUP BY payment_method, device_type
)
SELECT *, CASE WHEN sum(revenue) OVER () <> 0
               THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS revenue_share
FROM g"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue, ties by lower product_id."""
    return R.top_products_by_revenue(lines(spark, data_dir), products(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = f"""WITH {DATED_CTE},
g AS (
  SELECT product_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS lines
  FROM cur GROUP BY product_id
),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank FROM g
)
SELECT r.rank, r.product_id, p.product_name, r.revenue, r.lines
FROM r LEFT JOIN dim_product p USING (product_id) WHERE r.rank <= 10"""


def top_stores_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month, the three stores with the highest revenue."""
    return R.top_stores_by_month(lines(spark, data_dir))


TOP_STORES_BY_MONTH_SQL = f"""WITH {DATED_CTE},
g AS (
  SELECT year, month, store_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dated WHERE d IS NOT NULL GROUP BY year, month, store_id
),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year, month
                                    ORDER BY revenue DESC, store_id ASC NULLS LAST) AS INTEGER) AS rank
  FROM g
)
SELECT year, month, rank, store_id, revenue FROM r WHERE rank <= 3"""


def daily_revenue_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with month-to-date and trailing seven-day totals, gaps filled."""
    return R.daily_revenue_running(lines(spark, data_dir))


DAILY_REVENUE_RUNNING_SQL = f"""WITH {DATED_CTE},
span AS (SELECT min(d) AS a, max(d) AS b FROM dated),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
daily AS (
  SELECT d AS day, count(*) AS lines, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dated WHERE d IS NOT NULL GROUP BY d
),
f AS (
  SELECT days.day, coalesce(daily.lines, 0) AS lines,
         CAST(coalesce(daily.revenue, 0) AS DECIMAL(38,2)) AS revenue
  FROM days LEFT JOIN daily USING (day)
)
SELECT day, CAST(lines AS BIGINT) AS lines, revenue,
       CAST(sum(revenue) OVER (PARTITION BY year(day), month(day) ORDER BY day
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS mtd_revenue,
       CAST(sum(revenue) OVER (ORDER BY day RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
            AS DECIMAL(38,2)) AS trailing_7d_revenue
FROM f"""


def customer_purchase_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: orders, lines, revenue and the span of buying dates."""
    return R.customer_purchase_span(lines(spark, data_dir))


CUSTOMER_PURCHASE_SPAN_SQL = f"""WITH {DATED_CTE}
SELECT customer_id, count(DISTINCT order_id) AS orders, count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue,
       min(d) AS first_date, max(d) AS last_date, count(DISTINCT d) AS active_days
FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def basket_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many orders have one, two, three or more lines, with their revenue."""
    return R.basket_size_histogram(lines(spark, data_dir))


BASKET_SIZE_HISTOGRAM_SQL = f"""WITH {DATED_CTE},
o AS (SELECT order_id, count(*) AS n, sum(total_amount) AS v FROM cur WHERE order_id IS NOT NULL GROUP BY order_id)
SELECT n AS basket_lines, count(*) AS orders, CAST(coalesce(sum(v), 0) AS DECIMAL(38,2)) AS revenue
FROM o GROUP BY n"""


def cross_border_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and revenue where customer and store countries differ, by country pair."""
    return R.cross_border_sales(lines(spark, data_dir), stores(spark, data_dir), customers(spark, data_dir))


CROSS_BORDER_SALES_SQL = f"""WITH {DATED_CTE},
j AS (
  SELECT upper(regexp_replace(s.country, '^\\s+|\\s+$', '', 'g')) AS store_country,
         upper(regexp_replace(c.country, '^\\s+|\\s+$', '', 'g')) AS customer_country,
         l.total_amount
  FROM cur l JOIN dim_store s ON l.store_id = s.store_id JOIN dim_customer c ON l.customer_id = c.customer_id
)
SELECT store_country, customer_country, count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM j WHERE store_country IS NOT NULL AND customer_country IS NOT NULL AND store_country <> customer_country
GROUP BY store_country, customer_country"""


def brand_share_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's revenue and its share of the quarter's revenue."""
    return R.brand_share_by_quarter(lines(spark, data_dir), products(spark, data_dir))


BRAND_SHARE_BY_QUARTER_SQL = f"""WITH {DATED_CTE},
g AS (
  SELECT l.year, l.quarter, p.brand, CAST(coalesce(sum(l.total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dated l LEFT JOIN dim_product p USING (product_id) WHERE l.d IS NOT NULL
  GROUP BY l.year, l.quarter, p.brand
)
SELECT *, CASE WHEN sum(revenue) OVER (PARTITION BY year, quarter) <> 0
               THEN CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER (PARTITION BY year, quarter) AS DOUBLE)
          END AS revenue_share
FROM g"""


def discount_band_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, revenue and gross amount per discount band."""
    return R.discount_band_revenue(lines(spark, data_dir))


DISCOUNT_BAND_REVENUE_SQL = f"""WITH {DATED_CTE},
b AS (
  SELECT *, CASE WHEN discount IS NULL THEN 'unknown' WHEN discount < 0 THEN 'invalid'
                 WHEN discount = 0 THEN 'none' WHEN discount <= 0.10 THEN '0.01-0.10'
                 WHEN discount <= 0.20 THEN '0.11-0.20' WHEN discount <= 0.30 THEN '0.21-0.30'
                 ELSE 'above 0.30' END AS band
  FROM cur
)
SELECT band, count(*) AS lines, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue,
       CAST(coalesce(sum(quantity * unit_price), 0) AS DECIMAL(38,2)) AS gross_amount
FROM b GROUP BY band"""


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers who bought in at least two different months."""
    return R.repeat_customers(lines(spark, data_dir))


REPEAT_CUSTOMERS_SQL = f"""WITH {DATED_CTE}
SELECT customer_id, count(DISTINCT CASE WHEN d IS NOT NULL THEN year * 100 + month END) AS months,
       count(DISTINCT order_id) AS orders, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM dated WHERE customer_id IS NOT NULL GROUP BY customer_id
HAVING count(DISTINCT CASE WHEN d IS NOT NULL THEN year * 100 + month END) >= 2"""


def store_rank_in_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every selling store ranked by revenue within its country."""
    return R.store_rank_in_country(lines(spark, data_dir), stores(spark, data_dir))


STORE_RANK_IN_COUNTRY_SQL = f"""WITH {DATED_CTE},
g AS (SELECT store_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue FROM cur GROUP BY store_id)
SELECT g.store_id, s.country, g.revenue,
       CAST(row_number() OVER (PARTITION BY s.country ORDER BY g.revenue DESC, g.store_id ASC NULLS LAST) AS INTEGER) AS rank
FROM g LEFT JOIN dim_store s USING (store_id)"""


def monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active and newly acquired customers per month."""
    return R.monthly_active_customers(lines(spark, data_dir))


MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""WITH {DATED_CTE},
x AS (SELECT * FROM dated WHERE d IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(d) AS f FROM x GROUP BY customer_id),
newc AS (SELECT CAST(year(f) AS INTEGER) AS year, CAST(month(f) AS INTEGER) AS month, count(*) AS n FROM firsts GROUP BY 1, 2),
act AS (SELECT year, month, count(DISTINCT customer_id) AS active_customers FROM x GROUP BY year, month)
SELECT act.year, act.month, act.active_customers, CAST(coalesce(newc.n, 0) AS BIGINT) AS new_customers
FROM act LEFT JOIN newc USING (year, month)"""


def weekday_weekend_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per day of the week, weekend flagged, with average per trading day."""
    return R.weekday_weekend_revenue(lines(spark, data_dir))


WEEKDAY_WEEKEND_REVENUE_SQL = f"""WITH {DATED_CTE},
g AS (
  SELECT CAST(isodow(d) - 1 AS INTEGER) AS day_of_week, count(*) AS lines,
         CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue, count(DISTINCT d) AS days
  FROM dated WHERE d IS NOT NULL GROUP BY 1
)
SELECT day_of_week, day_of_week >= 5 AS is_weekend, lines, revenue, days,
       CAST(revenue AS DOUBLE) / CAST(days AS DOUBLE) AS avg_revenue_per_day
FROM g"""


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue rolled up by month, quarter, year and overall."""
    return R.revenue_rollup(lines(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""WITH {DATED_CTE}
SELECT CASE grouping(year, quarter, month) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'all' END AS level,
       year, quarter, month, count(*) AS lines,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY ROLLUP (year, quarter, month)"""


def payment_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """2025 revenue per payment method, one column per month."""
    return R.payment_month_pivot(lines(spark, data_dir))


PAYMENT_MONTH_PIVOT_SQL = (
    f"""WITH {DATED_CTE}
SELECT payment_method, """
    + ", ".join(
        f"CAST(coalesce(sum(total_amount) FILTER (WHERE month = {m}), 0) AS DECIMAL(38,2)) AS m{m:02d}"
        for m in range(1, 13)
    )
    + """
FROM dated WHERE year = 2025 GROUP BY payment_method"""
)


def store_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily lines, units and revenue per store."""
    return R.store_daily_revenue(lines(spark, data_dir))


STORE_DAILY_REVENUE_SQL = f"""WITH {DATED_CTE}
SELECT store_id, d AS date, count(*) AS lines, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM dated WHERE d IS NOT NULL GROUP BY store_id, d"""


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current line with its product, store, customer and calendar attributes."""
    return R.star_join(lines(spark, data_dir), products(spark, data_dir), stores(spark, data_dir), customers(spark, data_dir))


STAR_JOIN_SQL = f"""WITH {DATED_CTE}
SELECT l.sale_id, l.order_id, l.d AS date, l.year, l.month, l.quantity, l.total_amount,
       l.product_id, p.product_name, p.subcategory, p.brand, p.unit_cost,
       l.store_id, s.store_name, s.city, s.country AS store_country,
       l.customer_id, c.country AS customer_country, c.language
FROM dated l LEFT JOIN dim_product p ON l.product_id = p.product_id
LEFT JOIN dim_store s ON l.store_id = s.store_id
LEFT JOIN dim_customer c ON l.customer_id = c.customer_id"""


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day between the earliest and latest real sale date."""
    return R.days_between(R.date_span(tables.raw_sales(spark, data_dir)))


DATE_SPINE_SQL = """WITH k AS (
  SELECT CASE WHEN date_id BETWEEN 10000101 AND 99991231
              THEN CAST(try_strptime(CAST(date_id AS VARCHAR), '%Y%m%d') AS DATE) END AS d
  FROM raw_sales
)
SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM k"""


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calendar dimension over the span of real sale dates."""
    from starmart.operators.calendar import dim_date

    return dim_date(date_spine(spark, data_dir))


BUILD_DIM_DATE_SQL = f"""WITH s AS ({DATE_SPINE_SQL})
SELECT CAST(strftime(day, '%Y%m%d') AS INTEGER) AS date_id, day AS full_date,
       CAST(day(day) AS INTEGER) AS day, CAST(month(day) AS INTEGER) AS month,
       CAST(year(day) AS INTEGER) AS year, CAST(quarter(day) AS INTEGER) AS quarter,
       CAST(isodow(day) - 1 AS INTEGER) AS day_of_week, isodow(day) >= 6 AS is_weekend
FROM s"""


def invalid_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date keys of current lines that are null or name no real day."""
    return R.invalid_date_keys(lines(spark, data_dir))


INVALID_DATE_KEYS_SQL = f"""WITH {DATED_CTE}
SELECT date_id, count(*) AS lines, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
FROM dated WHERE d IS NULL GROUP BY date_id"""


def dedup_orders_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current line per order, the lowest sale_id; null orders form one group."""
    from starmart.schemas import SALE_COLUMNS

    return dedup_orders(lines(spark, data_dir), ["order_id"]).select(*SALE_COLUMNS)


DEDUP_ORDERS_SQL = f"""WITH {DATED_CTE}
SELECT sale_id, order_id, date_id, product_id, customer_id, store_id, quantity, unit_price, discount,
       total_amount, payment_method, device_type
FROM (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY sale_id) AS k FROM cur) WHERE k = 1"""


def dedup_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current line per (sale date key, order), the lowest sale_id."""
    from starmart.schemas import SALE_COLUMNS

    return dedup_orders(lines(spark, data_dir), ["date_id", "order_id"]).select(*SALE_COLUMNS)


DEDUP_ORDERS_BY_DAY_SQL = f"""WITH {DATED_CTE}
SELECT sale_id, order_id, date_id, product_id, customer_id, store_id, quantity, unit_price, discount,
       total_amount, payment_method, device_type
FROM (SELECT *, row_number() OVER (PARTITION BY date_id, order_id ORDER BY sale_id) AS k FROM cur) WHERE k = 1"""


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month, within 5%."""
    return R.approx_distinct_customers_by_month(lines(spark, data_dir))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile order value per month of purchase."""
    return R.approx_order_value_quantiles(lines(spark, data_dir))


def approx_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products sold on the most sale lines."""
    return R.approx_top_products(lines(spark, data_dir))


APPROX_TOP_PRODUCTS_SQL = f"""WITH {DATED_CTE}
SELECT product_id, CAST(count(*) AS DOUBLE) AS estimated_lines FROM cur GROUP BY product_id
ORDER BY count(*) DESC, product_id ASC NULLS LAST LIMIT 20"""


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly first-purchase cohorts and how many of each buy again in later months."""
    return R.customer_cohort_retention(lines(spark, data_dir))


CUSTOMER_COHORT_RETENTION_SQL = f"""WITH {DATED_CTE},
m AS (
  SELECT DISTINCT customer_id, year * 12 + month - 1 AS ym FROM dated
  WHERE d IS NOT NULL AND customer_id IS NOT NULL
),
f AS (SELECT *, min(ym) OVER (PARTITION BY customer_id) AS first FROM m),
g AS (
  SELECT CAST(floor(first / 12) AS INTEGER) AS cohort_year, CAST(first % 12 + 1 AS INTEGER) AS cohort_month,
         CAST(ym - first AS INTEGER) AS months_after, count(*) AS customers
  FROM f GROUP BY 1, 2, 3
)
SELECT *, max(CASE WHEN months_after = 0 THEN customers END) OVER (PARTITION BY cohort_year, cohort_month) AS cohort_size,
       CAST(customers AS DOUBLE) / CAST(max(CASE WHEN months_after = 0 THEN customers END)
                                          OVER (PARTITION BY cohort_year, cohort_month) AS DOUBLE) AS retention
FROM g"""


def store_daily_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store days far above or below the store's four-week same-weekday baseline."""
    return R.store_daily_anomalies(lines(spark, data_dir))


STORE_DAILY_ANOMALIES_SQL = f"""WITH {DATED_CTE},
s AS (
  SELECT store_id, d AS date, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dated WHERE d IS NOT NULL GROUP BY store_id, d
),
b AS (
  SELECT s.store_id, s.date, s.revenue,
         CAST(round(coalesce((SELECT sum(p.revenue) FROM s p
                              WHERE p.store_id IS NOT DISTINCT FROM s.store_id
                                AND p.date IN (s.date - 7, s.date - 14, s.date - 21, s.date - 28)), 0) * 0.25, 2)
              AS DECIMAL(38,2)) AS baseline,
         s.date - min(s.date) OVER (PARTITION BY s.store_id) >= 28 AS history
  FROM s
)
SELECT store_id, date, revenue, baseline, CAST(revenue AS DOUBLE) / CAST(baseline AS DOUBLE) AS ratio,
       CASE WHEN CAST(revenue AS DOUBLE) / CAST(baseline AS DOUBLE) > 2.0 THEN 'high' ELSE 'low' END AS direction
FROM b
WHERE history AND baseline > 0
  AND (CAST(revenue AS DOUBLE) / CAST(baseline AS DOUBLE) > 2.0 OR CAST(revenue AS DOUBLE) / CAST(baseline AS DOUBLE) < 0.5)"""
