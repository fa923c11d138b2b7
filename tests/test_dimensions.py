"""Dimension bundles, snapshots and CSV round trips keep every value."""

import datetime as dt
import json
import os
from decimal import Decimal

from starmart.operators.calendar import build_dim_date
from starmart.operators.dimensions import bundle_document, bundle_rows, compare_tables, split_bundle, table_names
from starmart.plans.dimensions import refresh_dimensions
from starmart.schemas import DIM_CUSTOMER_SCHEMA, DIM_DATE_SCHEMA, DIM_PRODUCT_SCHEMA, DIM_STORE_SCHEMA
from starmart.sinks.snapshots import read_csv_table, read_json_table, write_csv_table

# Made-up dimension rows with awkward text: spaces, quotes, commas, case, accents, nulls.
PRODUCTS = [
    (1, "Desk 1", "Furniture", "Desk", "Brand_8", Decimal("113.20")),
    (2, "  Bed, king \"XL\" ", None, "Bed", None, None),
    (3, "", "furniture", "Chair", "Brand_1", Decimal("20.00")),
    (4, "Étagère 4 ", "Furniture", "Shelf", "Brand_10", Decimal("300.00")),
]
STORES = [(1, "Store_1", "City_1", None, "USA"), (2, "Store_2", "City_2", "State_3", " Germany "), (3, "Store_3", "City_3", "State_1", "U.K.")]
CUSTOMERS = [(1, "usa", "ENGLISH"), (2, None, None), (3, " Canada", "Français"), (4, "Germany", "")]


def dims(spark):
    return {
        "dim_product": spark.createDataFrame(PRODUCTS, DIM_PRODUCT_SCHEMA),
        "dim_store": spark.createDataFrame(STORES, DIM_STORE_SCHEMA),
        "dim_customer": spark.createDataFrame(CUSTOMERS, DIM_CUSTOMER_SCHEMA),
    }


SCHEMAS = {"dim_product": DIM_PRODUCT_SCHEMA, "dim_store": DIM_STORE_SCHEMA, "dim_customer": DIM_CUSTOMER_SCHEMA}


def test_bundle_rows_keep_nulls_and_text(spark):
    rows = bundle_rows(dims(spark)).collect()
    assert len(rows) == 11
    p2 = [json.loads(r["row_json"]) for r in rows if r["table_name"] == "dim_product" and '"product_id":2' in r["row_json"]][0]
    assert p2 == {"product_id": 2, "product_name": '  Bed, king "XL" ', "category": None, "subcategory": "Bed", "brand": None, "unit_cost": None}


def test_bundle_document_splits_back_into_equal_tables(spark):
    d = dims(spark)
    doc = bundle_document(bundle_rows(d))
    text = doc.first()["document"]
    parsed = json.loads(text)
    assert sorted(parsed["tables"]) == sorted(d) and sorted(parsed["data"]) == sorted(d)
    assert sorted(r[0] for r in table_names(doc).collect()) == sorted(d)
    back = split_bundle(doc, SCHEMAS)
    for name in d:
        r = compare_tables(name, d[name], back[name]).first()
        assert (r["row_count"], r["equal_to_source"]) == (d[name].count(), True)


def test_compare_tables_sees_a_changed_row(spark):
    d = dims(spark)["dim_store"]
    changed = spark.createDataFrame(STORES[:2] + [(3, "Store_3", "City_3", "State_1", "UK")], DIM_STORE_SCHEMA)
    assert compare_tables("dim_store", d, changed).first()["equal_to_source"] is False


def test_csv_round_trip_keeps_every_value(spark, scratch):
    for name, df in dims(spark).items():
        path = os.path.join(scratch, name)
        write_csv_table(df, path)
        write_csv_table(df, path)
        back = read_csv_table(spark, path, SCHEMAS[name])
        r = compare_tables(name, df, back).first()
        assert r["equal_to_source"], name
        with open(os.path.join(path, [n for n in os.listdir(path) if n.endswith(".csv")][0])) as f:
            assert f.readline().strip() == ",".join(SCHEMAS[name].fieldNames())


def test_refresh_replaces_both_copies(spark, scratch):
    d = dims(spark)
    d["dim_date"] = build_dim_date(spark, dt.date(2025, 1, 1), dt.date(2025, 12, 31))
    counts = {r["table_name"]: r["row_count"] for r in refresh_dimensions(spark, d, scratch).collect()}
    assert counts == {"dim_product": 4, "dim_store": 3, "dim_customer": 4, "dim_date": 365}
    counts = {r["table_name"]: r["row_count"] for r in refresh_dimensions(spark, d, scratch).collect()}
    assert counts["dim_date"] == 365
    for name, df in d.items():
        schema = DIM_DATE_SCHEMA if name == "dim_date" else SCHEMAS[name]
        j = read_json_table(spark, f"{scratch}/raw/dimensions/{name}", schema)
        p = spark.read.parquet(f"{scratch}/processed/dimensions/{name}")
        assert compare_tables(name, df, j).first()["equal_to_source"]
        assert compare_tables(name, df, p).first()["equal_to_source"]


def test_calendar_2025(spark):
    cal = build_dim_date(spark, "2025-01-01", "2025-12-31")
    assert cal.count() == 365
    assert cal.where("is_weekend").count() == 104
    first = {r["date_id"]: r for r in cal.where("date_id in (20250101, 20250104, 20250401)").collect()}
    assert first[20250101]["day_of_week"] == 2
    assert first[20250104]["day_of_week"] == 5 and first[20250104]["is_weekend"]
    assert first[20250401]["quarter"] == 2
    assert cal.columns == DIM_DATE_SCHEMA.fieldNames()
