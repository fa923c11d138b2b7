"""Landed file bodies, daily landings and landing-level reports."""

import datetime as dt
import json
import os
from decimal import Decimal
from starmart.operators.calendar import date_spine
from starmart.schemas import LANDED_FILES_SCHEMA, RAW_SALES_SCHEMA

T0 = dt.datetime(2025, 1, 2, 0, 10)

# Made-up landed bodies of every shape.
REC = {"sale_id": 1, "order_id": 7, "date_id": 20250101, "product_id": 3, "customer_id": 4, "store_id": 1,
       "quantity": 2, "unit_price": 146.16, "discount": 0.0, "total_amount": 292.32,
       "payment_method": "CreditCard", "device_type": "Mobile"}
ODD = dict(REC, sale_id=2, quantity="2", payment_method=5, coupon_code="X1")
ODD.pop("discount")
BODIES = [
    (1, "year=2025/month=01/day=01/a.json", json.dumps([REC, ODD])),
    (2, "year=2025/month=01/day=02/b.json", json.dumps({"array": [REC]})),
    (3, "year=2025/month=01/day=03/c.json", json.dumps(REC) + "\n\n" + json.dumps(ODD) + "\n"),
    (4, "year=2025/month=01/day=04/d.json", json.dumps([REC], indent=2)),
    (5, "year=2025/month=01/day=05/e.json", "[]"),
    (6, "year=2025/month=01/day=06/f.json", ""),
    (7, "year=2025/month=01/day=07/g.json", json.dumps([REC, REC])[:-20]),
    (8, "dimensions/dim_store.json", json.dumps([{"store_id": 1}, {"store_id": 2}])),
    (9, "year=2025/month=01/day=09/h.json", json.dumps(REC)),
    (10, "year=2025/month=01/day=10/i.json", "  \n "),
    (11, "year=2025/month=01/day=11/j.json", json.dumps({"array": [REC, REC]}, indent=2)),
]


def files(spark):
    return spark.createDataFrame([(i, k, T0, b) for i, k, b in BODIES], LANDED_FILES_SCHEMA)


def _raw(spark, rows):
    """Made-up landed lines for the test: (sale_id, object_key, landed_at, total)."""
    out = []
    for sale_id, key, landed, total in rows:
        out.append((sale_id, sale_id, 20250101, 1, 1, 1, 1, Decimal("1.00"), Decimal("0.00"),
                    None if total is None else Decimal(total), "PayPal", "Mobile", key, landed))
    return spark.createDataFrame(out, RAW_SALES_SCHEMA)


def test_sales_of_a_long_range_are_ranked_without_a_join(spark, small_dir):
    from starmart.plans.curation import sales_source

    days = [20250100 + d for d in range(1, 32)] + [20250200 + d for d in range(1, 29)]
    long, short = sales_source(spark, small_dir, days), sales_source(spark, small_dir, days[:20]).unionByName(sales_source(spark, small_dir, days[20:]))
    assert "Join" not in long._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(str, long.collect())) == sorted(map(str, short.collect()))
