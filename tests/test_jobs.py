"""Jobs over the small tables: the laws their outputs must keep."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import duck
from starmart.plans import curation, dimensions, quality

CURRENT = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC) AS rn
              FROM raw_sales) WHERE rn = 1)"""
ZONE = """(SELECT * FROM raw_sales r WHERE landed_at = (SELECT max(landed_at) FROM raw_sales x WHERE x.object_key = r.object_key))"""


def one(con, sql):
    return con.execute(sql).fetchall()[0][0]


@pytest.fixture(scope="module")
def con(small_dir):
    return duck(small_dir)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def any_dir(request, small_dir, odd_dir):
    return small_dir if request.param == "sf0.001" else odd_dir


def test_batch_curation_keeps_one_row_per_order(spark, any_dir, scratch):
    small_dir, con = any_dir, duck(any_dir)
    fact = curation.curate_sales_batch(spark, small_dir, os.path.join(scratch, "fact"))
    orders = one(con, f"SELECT count(DISTINCT coalesce(order_id, -1)) FROM {ZONE}")
    assert fact.count() == orders
    assert fact.select("processed_timestamp").distinct().count() == 1
    raw_rows = one(con, f"SELECT count(*) FROM {ZONE} WHERE order_id IS NULL") > 0
    assert fact.where("order_id is null").count() == (1 if raw_rows else 0)
    # Every kept row is a row of its order, unchanged.
    zone = spark.read.parquet(os.path.join(small_dir, "raw_sales.parquet"))
    cols = ["sale_id", "order_id", "product_id", "customer_id", "store_id", "quantity", "unit_price", "discount", "total_amount", "payment_method", "device_type"]
    assert fact.select(*cols).exceptAll(zone.select(*cols)).count() == 0


def test_daily_curation_counts_every_landing(spark, any_dir, scratch):
    small_dir, con = any_dir, duck(any_dir)
    fact = curation.curate_sales_daily(spark, small_dir, os.path.join(scratch, "fact"))
    expected = one(con, "SELECT sum(n) FROM (SELECT count(DISTINCT coalesce(order_id, -1)) AS n FROM raw_sales GROUP BY object_key, landed_at)")
    assert fact.count() == expected


def test_upsert_holds_latest_values_and_reruns_change_nothing(spark, any_dir, scratch):
    small_dir, con = any_dir, duck(any_dir)
    path = os.path.join(scratch, "fact")
    first = curation.upsert_fact_by_sale(spark, small_dir, path)
    n = one(con, "SELECT count(DISTINCT sale_id) FROM raw_sales")
    assert first.count() == n
    cols = [c for c in first.columns if c != "processed_timestamp"]
    before = first.select(*cols).collect()
    again = curation.upsert_fact_by_sale(spark, small_dir, path)
    assert again.count() == n
    assert sorted(map(tuple, again.select(*cols).collect())) == sorted(map(tuple, before))
    total = one(con, f"SELECT sum(total_amount) FROM {CURRENT}")
    assert again.agg(F.sum("total_amount")).first()[0] == total


def test_rebuild_months_is_repeatable_and_leaves_other_months(spark, small_dir, con, scratch):
    path = os.path.join(scratch, "fact")
    curation.curate_sales_batch(spark, small_dir, path)
    other = spark.read.parquet(path).where("not (year = 2025 and month in (3, 12))").count()
    a = curation.rebuild_fact_months(spark, small_dir, [(2025, 3), (2025, 12)], path)
    first = sorted(r["sale_id"] for r in a.collect())
    b = curation.rebuild_fact_months(spark, small_dir, [(2025, 3), (2025, 12)], path)
    assert sorted(r["sale_id"] for r in b.collect()) == first
    assert spark.read.parquet(path).where("not (year = 2025 and month in (3, 12))").count() == other
    expected = one(con, f"""SELECT count(*) FROM (
        SELECT *, row_number() OVER (PARTITION BY object_key, order_id ORDER BY sale_id) AS k FROM {ZONE}) WHERE k = 1
        AND date_id IN (SELECT date_id FROM raw_sales WHERE date_id BETWEEN 20250301 AND 20250331 OR date_id BETWEEN 20251201 AND 20251231)""")
    assert len(first) == expected


@pytest.mark.parametrize("run_date,key", [("2026-11-28", 20251128), ("2026-02-14", 20250214), ("2028-02-29", 20250229)])
def test_ingest_day_lands_the_replayed_key(spark, small_dir, con, scratch, run_date, key):
    root = os.path.join(scratch, "raw")
    out = curation.ingest_day(spark, small_dir, run_date, root).collect()
    expected = one(con, f"SELECT count(*) FROM {CURRENT} WHERE date_id = {key}")
    assert [(r["date_key"], r["records"], r["status"]) for r in out] == [(key, expected, "success")]
    name = f"year=2025/month={key // 100 % 100:02d}/day={key % 100:02d}/sales_2025-{key // 100 % 100:02d}-{key % 100:02d}.json"
    assert os.path.exists(os.path.join(root, name))


def test_historical_backfill_and_day_question(spark, small_dir, con, scratch):
    fact = curation.historical_backfill(spark, small_dir, 2025, os.path.join(scratch, "raw"), os.path.join(scratch, "fact"))
    assert fact.where("year <> 2025 or year is null").count() == 0
    expected = one(con, f"""SELECT count(DISTINCT coalesce(order_id, -1)) FROM {CURRENT}
                          WHERE date_id BETWEEN 20250101 AND 20251231""")
    assert fact.count() == expected
    day = curation.curated_sales_for_day(spark, small_dir, "2025-02-06", os.path.join(scratch, "raw2"), os.path.join(scratch, "fact2"))
    assert day.count() == one(con, f"SELECT count(DISTINCT coalesce(order_id, -1)) FROM {CURRENT} WHERE date_id = 20250206")
    assert day.where(F.col("date") != F.lit(dt.date(2025, 2, 6))).count() == 0


def test_dimension_jobs(spark, small_dir):
    loads = {r["table_name"]: r["row_count"] for r in dimensions.load_dimensions(spark, small_dir).collect()}
    assert loads == {"dim_date": 365, "dim_product": 1200, "dim_store": 240, "dim_customer": 60}
    for r in dimensions.split_dimension_bundle(spark, small_dir).collect():
        assert r["equal_to_source"], r
    for r in dimensions.csv_dimension_roundtrip(spark, small_dir).collect():
        assert r["equal_to_source"], r


def test_quarantine_splits_lines_by_status(spark, any_dir, scratch):
    small_dir, con = any_dir, duck(any_dir)
    out = os.path.join(scratch, "validated")
    bad = quality.quarantine_bad_rows(spark, small_dir, out)
    passed = spark.read.parquet(os.path.join(out, "status=passed"))
    total = one(con, "SELECT count(DISTINCT sale_id) FROM raw_sales")
    assert bad.count() + passed.count() == total
    assert passed.where("size(reasons) > 0").count() == 0
    assert bad.join(passed, "sale_id").count() == 0


def test_daily_payloads_parse_back_to_the_days_rows(spark, small_dir, con):
    from starmart.schemas import SALE_SCHEMA

    p = curation.daily_payloads(spark, small_dir)
    rows = p.select("date_id", "records", F.explode(F.from_json("payload", f"array<{SALE_SCHEMA.simpleString()}>")).alias("r"))
    parsed = rows.select("r.*")
    assert p.agg(F.sum("records")).first()[0] == one(con, f"SELECT count(*) FROM {CURRENT} WHERE date_id IS NOT NULL")
    src = spark.read.parquet(os.path.join(small_dir, "raw_sales.parquet"))
    from starmart.operators.current import current_lines

    cur = current_lines(src).where("date_id is not null").select(*SALE_SCHEMA.fieldNames())
    assert parsed.exceptAll(cur).count() == 0 and cur.exceptAll(parsed).count() == 0
    import json

    first = json.loads(p.orderBy("date_id").first()["payload"])
    assert [r["sale_id"] for r in first] == sorted(r["sale_id"] for r in first)
    assert all(set(r) == set(SALE_SCHEMA.fieldNames()) for r in first)


def _python_records(body: str):
    """Records of a landed body the way the strict parser reads them, or None when unparseable."""
    import json

    text = body.strip()
    if not text:
        return []
    try:
        doc = json.loads(text)
        if isinstance(doc, list):
            return doc
        if isinstance(doc, dict) and isinstance(doc.get("array"), list) and len([x for x in body.splitlines() if x.strip()]) < 2:
            return doc["array"]
    except ValueError:
        pass
    out = []
    for line in body.splitlines():
        if line.strip():
            try:
                rec = json.loads(line)
            except ValueError:
                return None
            if not isinstance(rec, dict):
                return None
            out.append(rec)
    return out


def test_notified_landings_match_brute_force(spark, any_dir, scratch):
    small_dir = any_dir
    import re
    import urllib.parse

    import pandas as pd

    notices = pd.read_parquet(os.path.join(small_dir, "arrival_notices.parquet")).drop_duplicates("notice_id")
    announced = set()
    for recs in notices["records"]:
        for ev in recs:
            key = urllib.parse.unquote_plus(ev["object_key"])
            if ev["event_name"].startswith("ObjectCreated") and re.fullmatch(r"year=\d{4}/month=\d{2}/day=\d{2}/[^/]+\.json", key):
                announced.add((key, pd.Timestamp(ev["event_time"])))
    files = pd.read_parquet(os.path.join(small_dir, "landed_files.parquet"))
    expected = []
    for _, f in files.iterrows():
        if (f["object_key"], pd.Timestamp(f["landed_at"])) not in announced:
            continue
        recs = _python_records(f["body"]) or []
        best = {}
        for r in recs:
            sid = r.get("sale_id") if isinstance(r.get("sale_id"), int) else None
            oid = r.get("order_id") if isinstance(r.get("order_id"), int) else None
            cur = best.get(oid, "none")
            if cur == "none" or (sid is not None and (cur is None or sid < cur)):
                best[oid] = sid
        expected.extend(best.values())
    got = [r["sale_id"] for r in curation.curate_notified_landings(spark, small_dir, os.path.join(scratch, "fact")).collect()]
    key = lambda x: (x is None, x or 0)
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_passing_rows_are_the_complement_of_the_quarantine(spark, small_dir):
    from starmart.operators import quality as Q
    from starmart.plans.common import customers, lines, products, stores

    args = (lines(spark, small_dir), products(spark, small_dir), stores(spark, small_dir), customers(spark, small_dir))
    bad = Q.quarantine_bad_rows(*args)
    good = Q.passing_rows(*args)
    assert bad.count() + good.count() == args[0].count()
    assert good.join(bad, "sale_id").count() == 0


def test_fact_file_stats_cover_every_line(spark, small_dir, con, scratch):
    from starmart.plans import monitoring

    stats = monitoring.fact_file_stats(spark, small_dir, os.path.join(scratch, "fact"))
    assert stats.agg(F.sum("rows")).first()[0] == one(con, "SELECT count(DISTINCT sale_id) FROM raw_sales")
    assert stats.where("files < 1 or bytes <= 0").count() == 0
