"""Analyses on made-up lines with ties, huge baskets and hot products, and the forecast's error."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from itertools import combinations

import pytest

from helpers import duck
from starmart.operators import customers as C
from starmart.operators import history
from starmart.operators import products as P
from starmart.plans import analysis
from starmart.plans.common import CURRENT_LINES_CTE, sql_date


def test_pairs_equal_brute_force_with_an_order_of_thousands_of_products(spark):
    rng = random.Random(2)
    orders = {o: {rng.randint(1, 60) for _ in range(rng.randint(1, 6))} for o in range(300)}
    orders[1000] = set(range(1, 2001))
    rows = [(o, p) for o, ps in orders.items() for p in ps for _ in range(1 + (p % 7 == 0))] + [(None, 5), (3, None), (5000, None)]
    lines = spark.createDataFrame(rows, "order_id long, product_id long")
    counts = P.pair_counts(P.baskets(lines)).cache()
    expected = Counter(pair for ps in orders.values() for pair in combinations(sorted(ps), 2))
    found = {(r["product_a"], r["product_b"]): r for r in P.affinity(counts).collect()}
    assert {pair: r["baskets"] for pair, r in found.items()} == expected
    of = Counter(p for ps in orders.values() for p in ps)
    (a, b), r = next(iter(sorted(found.items())))
    assert (r["baskets_a"], r["baskets_b"]) == (of[a], of[b])
    assert r["lift"] == pytest.approx(r["baskets"] * len(orders) / (of[a] * of[b]))
    counts.unpersist()


def test_usual_price_is_the_lower_median_with_ties_and_a_hot_product(spark):
    money = lambda x: Decimal(x).quantize(Decimal("0.01"))
    prices = {1: [1, 2, 3, 4], 2: [5], 3: [7, 7, 7, 900], 4: [0, 0, 3], 5: [10 + i % 3 for i in range(20_000)] + [110, 111, 1]}
    rows = [(i, p, money(x), None) for p, xs in prices.items() for i, x in enumerate(xs)] + [(0, None, money(1), None), (9, 1, None, None)]
    lines = spark.createDataFrame(rows, "sale_id long, product_id long, unit_price decimal(12,2), total_amount decimal(14,2)")
    usual = {r["product_id"]: int(r["usual_price"]) for r in P.usual_prices(lines).collect()}
    assert usual == {p: sorted(xs)[(len(xs) - 1) // 2] for p, xs in prices.items()}
    found = {(r["product_id"], int(r["unit_price"])) for r in P.price_outliers(lines).collect()}
    assert found == {(3, 900), (5, 111), (5, 1)}


@pytest.mark.parametrize("n", [1, 4, 5, 7, 2500])
def test_scores_follow_the_number_of_smaller_values(spark, n):
    rng = random.Random(n)
    rows = [(i, dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 30)), rng.choice([0, 1, 1, 1, 2]), Decimal(rng.randint(-500, 500))) for i in range(n)]
    table = spark.createDataFrame(rows, "customer_id long, last_date date, orders long, revenue decimal(38,2)")
    for r in C.rfm_scores(table).collect():
        for at, name in ((1, "recency_score"), (2, "frequency_score"), (3, "monetary_score")):
            assert r[name] == 1 + 5 * sum(x[at] < r[at] for x in rows) // n


def test_revenue_as_known_follows_a_line_that_moves_to_another_month(spark):
    at = lambda month, day: dt.datetime(2025, month, day, 12)
    rows = [
        (1, 20250110, Decimal("5.00"), at(1, 11)), (1, 20250110, Decimal("7.00"), at(1, 30)), (1, 20250210, Decimal("7.00"), at(3, 1)),
        (2, 20250111, Decimal("1.00"), at(5, 2)), (2, 20250111, Decimal("1.00"), at(5, 2)), (3, None, Decimal("9.00"), at(6, 3)),
    ]
    raw = spark.createDataFrame(rows, "sale_id long, date_id int, total_amount decimal(14,2), landed_at timestamp")
    found = sorted((r["month"], r["as_of"].month, r["lines"], int(r["revenue"]), int(r["change"])) for r in history.revenue_as_known(raw).collect())
    assert found == [(1, 1, 1, 7, 7), (1, 2, 1, 7, 0), (1, 5, 1, 1, 1), (1, 6, 1, 1, 0),
                     (2, 3, 1, 7, 7), (2, 4, 1, 7, 0), (2, 5, 1, 7, 0), (2, 6, 1, 7, 0)]


def test_forecast_errs_less_than_repeating_the_last_week_and_ignores_what_follows(spark, small_dir):
    cutoff = dt.date(2025, 10, 6)
    sold = duck(small_dir).execute(
        f"WITH {CURRENT_LINES_CTE} SELECT product_id, {sql_date()} AS d, coalesce(quantity, 0) FROM cur WHERE product_id IS NOT NULL"
    ).fetchall()
    actual = Counter()
    for product, day, n in sold:
        if day:
            actual[product, (day - cutoff).days // 7] += n
    found = analysis.forecast_product_demand(spark, small_dir, cutoff).collect()
    assert len(found) == 4 * len({p for p, d, _ in sold if d and d < cutoff})
    error = naive = total = real = 0
    for r in found:
        n = actual[r["product_id"], (r["week_start"] - cutoff).days // 7]
        error, naive = error + abs(r["forecast_units"] - n), naive + abs(actual[r["product_id"], -1] - n)
        total, real = total + r["forecast_units"], real + n
    assert error <= naive and abs(total - real) <= 0.25 * real
    lines = spark.createDataFrame([(1, 20251001, 3), (1, 20251006, 500), (2, 20251007, 1), (3, 20250901, -2)], "product_id long, date_id int, quantity int")
    before = {r["product_id"]: r["forecast_units"] for r in P.forecast_demand(lines, cutoff).collect()}
    after = {r["product_id"]: r["forecast_units"] for r in P.forecast_demand(lines.where("date_id < 20251006"), cutoff).collect()}
    assert before == after and set(before) == {1, 3} and before[3] == 0 < before[1] <= 3
