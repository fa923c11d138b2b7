"""Column functions: date keys, money, object keys."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key, key_from_date, replay_key, utc_date, weekday_monday0
from starmart.functions.money import net_amount


def test_date_from_key_accepts_only_real_eight_digit_days(spark):
    keys = [20250101, 20250229, 2025011, 20251300, 0, None, 20241231, 20250431, -20250101, 100000101]
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    got = dict(df.select("k", date_from_key("k").alias("d")).collect())
    assert got[20250101] == dt.date(2025, 1, 1)
    assert got[20241231] == dt.date(2024, 12, 31)
    for bad in (20250229, 2025011, 20251300, 0, 20250431, -20250101, 100000101):
        assert got[bad] is None
    assert got[None] is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 1, 4),), (dt.date(2025, 4, 1),)], "d date")
    rows = df.select(key_from_date("d").alias("k"), weekday_monday0("d").alias("w"), F.quarter("d").alias("q")).collect()
    assert [tuple(r) for r in rows] == [(20250101, 2, 1), (20250104, 5, 1), (20250401, 1, 2)]


def test_replay_key_keeps_month_and_day(spark):
    df = spark.createDataFrame([(dt.date(2028, 2, 29),), (dt.date(2026, 11, 28),)], "d date")
    assert [r[0] for r in df.select(replay_key("d")).collect()] == [20250229, 20251128]


def test_utc_date_ignores_session_time_zone(spark):
    ts = dt.datetime(2025, 3, 1, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(utc_date("t")).first()[0] == dt.date(2025, 3, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_net_amount_is_exact_and_rounds_half_away_from_zero(spark):
    rows = [
        (1, Decimal("50.05"), Decimal("0.30")),  # 35.035 -> 35.04; binary floats give 35.03
        (1, Decimal("50.25"), Decimal("0.10")),  # 45.225 -> 45.23
        (-1, Decimal("50.05"), Decimal("0.30")),  # -35.035 -> -35.04
        (0, Decimal("10.00"), Decimal("0.00")),
        (2, None, Decimal("0.10")),
        (2, Decimal("1.00"), None),
    ]
    df = spark.createDataFrame(rows, "quantity int, unit_price decimal(12,2), discount decimal(4,2)")
    got = [r[0] for r in df.select(net_amount()).collect()]
    assert got == [Decimal("35.04"), Decimal("45.23"), Decimal("-35.04"), Decimal("0.00"), None, None]
