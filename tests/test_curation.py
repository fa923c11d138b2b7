"""Curation semantics on small hand-written landings."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from starmart.operators.curate import curate_sales, parse_sales_key, sales_for_date
from starmart.schemas import FACT_COLUMNS, RAW_SALES_SCHEMA

AT = dt.datetime(2025, 6, 1, 12, 0, 0)

# Five made-up sale lines landed as three daily files.
LINES = [
    (1, 100, 20250101, 1, 1, 1, 1, "50.25", "0.10", "45.23", "CreditCard", "Mobile"),
    (2, 100, 20250101, 2, 2, 1, 2, "100.00", "0.00", "200.00", "PayPal", "Desktop"),
    (3, 101, 20250101, 1, 2, 2, 4, "1000.00", "0.30", "2800.00", "DebitCard", "Mobile"),
    (4, 100, 20250104, 2, 1, 2, 3, "60.00", "0.25", "135.00", "PayPal", "Mobile"),
    (5, 102, 20250401, 1, 1, 1, 1, "50.05", "0.30", "35.04", "CreditCard", "Desktop"),
]
KEYS = ["sale_id", "order_id", "date_id", "product_id", "customer_id", "store_id", "quantity", "unit_price", "discount", "total_amount", "payment_method", "device_type"]


def raw_rows(spark, lines=LINES, landed=dt.datetime(2025, 6, 1)):
    rows = []
    for r in lines:
        rec = list(r[:7]) + [Decimal(r[7]), Decimal(r[8]), Decimal(r[9])] + list(r[10:])
        d = r[2] or 20250101
        key = f"year={d // 10000}/month={d // 100 % 100:02d}/day={d % 100:02d}/sales.json"
        rows.append(tuple(rec) + (key, landed))
    return spark.createDataFrame(rows, RAW_SALES_SCHEMA)


def kept(df):
    return sorted(r["sale_id"] for r in df.select("sale_id").collect())


def total(df):
    return sum((r[0] for r in df.select("total_amount").collect()), Decimal("0"))


def test_batch_scope_keeps_lowest_sale_per_order(spark):
    out = curate_sales(raw_rows(spark), "batch", AT)
    assert kept(out) == [1, 3, 5]
    assert total(out) == Decimal("2880.27")
    assert out.columns == FACT_COLUMNS


def test_day_scope_keeps_an_order_once_per_date(spark):
    out = curate_sales(raw_rows(spark), "day", AT)
    assert kept(out) == [1, 3, 4, 5]
    assert total(out) == Decimal("3015.27")


def test_processed_timestamp_is_one_value_per_run(spark):
    out = curate_sales(raw_rows(spark), "batch")
    assert out.select("processed_timestamp").distinct().count() == 1


def test_sales_for_date(spark):
    src = raw_rows(spark)
    assert kept(sales_for_date(src, "20250101")) == [1, 2, 3]
    assert kept(sales_for_date(src, "20250102")) == []
    with pytest.raises(ValueError):
        sales_for_date(src, "2025-01-01")
    assert parse_sales_key("", today=dt.date(2025, 7, 4)) == 20250704
    assert parse_sales_key(None, today=dt.date(2025, 7, 4)) == 20250704


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def _records(lines):
    return [dict(zip(KEYS, [json.loads(v) if i in (7, 8, 9) else v for i, v in enumerate(r)])) for r in lines]


def test_empty_date_range_gives_no_days(spark):
    from starmart.operators.calendar import date_spine

    assert date_spine(spark, "2025-01-02", "2025-01-01").count() == 0
    assert date_spine(spark, "2024-02-28", "2024-03-01").count() == 3
