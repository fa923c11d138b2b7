"""Estimates stay within their stated errors of the exact answers."""

import math

from pyspark.sql import functions as F

from starmart.operators.reports import approx_distinct_customers_by_month, approx_order_value_quantiles, approx_top_products, dated, order_values
from starmart.plans.common import lines


def test_distinct_customers_within_five_percent(spark, small_dir):
    cur = lines(spark, small_dir)
    est = {(r["year"], r["month"]): r["customers_estimate"] for r in approx_distinct_customers_by_month(cur).collect()}
    exact = {
        (r["year"], r["month"]): r["n"]
        for r in dated(cur).where("date is not null and customer_id is not null").groupBy("year", "month").agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert est.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(est[k] - n) <= 0.05 * n


def test_order_value_quantiles_within_two_percent(spark, small_dir):
    cur = lines(spark, small_dir)
    got = {(r["year"], r["month"]): r for r in approx_order_value_quantiles(cur).collect()}
    values = {}
    for r in order_values(cur).collect():
        values.setdefault((r["year"], r["month"]), []).append(float(r["value"]))
    assert got.keys() == values.keys()
    for k, vs in values.items():
        vs.sort()
        assert got[k]["orders"] == len(vs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = vs[max(0, math.ceil(q * len(vs)) - 1)]
            assert abs(got[k][col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_top_products_are_the_most_sold(spark, small_dir):
    cur = lines(spark, small_dir)
    got = approx_top_products(cur).collect()
    exact = sorted(((r["n"], r["product_id"]) for r in cur.groupBy("product_id").agg(F.count("*").alias("n")).collect()), key=lambda x: (-x[0], x[1] is None, x[1]))
    counts = {p: n for n, p in exact}
    assert len(got) == min(20, len(exact))
    top25 = {p for _, p in exact[:25]}
    for r in got:
        assert abs(r["estimated_lines"] - counts[r["product_id"]]) <= 0.01 * counts[r["product_id"]]
        assert r["product_id"] in top25
    assert {p for _, p in exact[:10]} <= {r["product_id"] for r in got}
