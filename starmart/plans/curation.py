"""Curation and ingest jobs: landed sale lines into the processed fact.

Jobs that write take an optional output folder; without one they write
into a fresh folder under the session's checkpoint root and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.dates import date_from_key
from starmart.functions.keys import daily_file_key, is_sales_file, percent_decode
from starmart.operators import landing as L
from starmart.operators import notices as N
from starmart.operators.curate import curate_sales, fact_for_day, parse_sales_key, sales_for_date as select_sales, to_fact_rows
from starmart.operators.current import current_lines, current_lines_where, current_zone
from starmart.operators.dedup import dedup_orders
from starmart.schemas import FACT_COLUMNS, SALE_COLUMNS
from starmart.session import work_path
from starmart.sinks.fact import read_fact, replace_partitions, upsert_by_sale, write_fact
from starmart.sinks.landing import land_daily_files, records_json
from starmart.sinks.quarantine import quarantine_files
from starmart.sources import tables
from starmart.sources.raw_zone import read_raw_zone


FEW_DAYS = 31


def sales_source(spark: SparkSession, data_dir: str, date_keys: list[int] | None = None) -> DataFrame:
    """What the sales service serves: per sale_id, its row from the latest landing.

    With ``date_keys`` only the lines dated on those keys. For a few days the
    sale_ids with a version on them are found first through a pushed-down filter,
    and only their versions are ranked. The ids of a longer range are too many to
    broadcast, and looking them up would cost more than ranking every line once.
    """
    raw = tables.raw_sales(spark, data_dir)
    if date_keys is None:
        return current_lines(raw).select(*SALE_COLUMNS)
    dated = F.col("date_id").isin([int(k) for k in date_keys])
    if len(date_keys) > FEW_DAYS:
        # A version on another day only has to win its rank: its values stay behind.
        values = [F.when(dated, F.col(c)).alias(c) for c in SALE_COLUMNS if c != "sale_id"]
        return current_lines(raw.select("sale_id", "landed_at", *values)).where(F.col("date_id").isNotNull()).select(*SALE_COLUMNS)
    return current_lines_where(raw, dated).select(*SALE_COLUMNS)


def curate_sales_batch(
    spark: SparkSession, data_dir: str, fact_path: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Backfill: curate the whole current raw zone as one batch, one row per order."""
    fact_path = fact_path or work_path(spark, "fact")
    zone = current_zone(tables.raw_sales(spark, data_dir))
    write_fact(curate_sales(zone, "batch", at), fact_path, "append")
    return read_fact(spark, fact_path)


def curate_sales_daily(
    spark: SparkSession, data_dir: str, fact_path: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Daily runs: each landing deduplicated on its own, every result appended.

    All landings are curated in one job whose dedup key is (object_key,
    landed_at, order_id); that is the same result as one run per landing,
    without a driver-side loop over files.
    """
    fact_path = fact_path or work_path(spark, "fact")
    raw = tables.raw_sales(spark, data_dir)
    write_fact(curate_sales(raw, "landing", at), fact_path, "append")
    return read_fact(spark, fact_path)


def upsert_fact_by_sale(
    spark: SparkSession, data_dir: str, fact_path: str | None = None, at: dt.datetime | None = None
) -> DataFrame:
    """Merge landings into a fact keyed by sale_id; later landings replace earlier ones."""
    fact_path = fact_path or work_path(spark, "fact")
    rows = to_fact_rows(current_lines(tables.raw_sales(spark, data_dir)), at)
    upsert_by_sale(rows, fact_path)
    return read_fact(spark, fact_path)


def rebuild_months_rows(raw: DataFrame, months: list[tuple[int, int]], at: dt.datetime | None = None) -> DataFrame:
    """Fact rows of the chosen months, rebuilt from the current raw zone.

    Per file key, one row per order (the lowest sale_id), so reruns repeat.
    Files that never held a line of those months are left out before the
    deduplication.
    """
    dated = F.lit(False)
    for y, m in months:
        dated = dated | F.col("date_id").between(y * 10000 + m * 100 + 1, y * 10000 + m * 100 + 31)
    zone = current_zone(raw.join(raw.where(dated).select("object_key").distinct(), "object_key", "left_semi"))
    kept = dedup_orders(zone, ["object_key", "order_id"])
    rows = to_fact_rows(kept, at)
    chosen = F.lit(False)
    for y, m in months:
        chosen = chosen | ((F.col("year") == y) & (F.col("month") == m))
    return rows.where(chosen)


def rebuild_fact_months(
    spark: SparkSession,
    data_dir: str,
    months: list[tuple[int, int]] = ((2025, 3), (2025, 12)),
    fact_path: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Replace the chosen (year, month) partitions of the fact whole, from the raw zone."""
    months = [(int(y), int(m)) for y, m in months]
    fact_path = fact_path or work_path(spark, "fact")
    rows = rebuild_months_rows(tables.raw_sales(spark, data_dir), months, at)
    replace_partitions(rows, fact_path, months)
    chosen = F.lit(False)
    for y, m in months:
        chosen = chosen | ((F.col("year") == y) & (F.col("month") == m))
    return read_fact(spark, fact_path).where(chosen)


def sales_for_date(spark: SparkSession, data_dir: str, date_key: str | None = "20251128") -> DataFrame:
    """Every sale line of one date key from the sales source; a non-integer key raises."""
    key = parse_sales_key(date_key)
    return select_sales(sales_source(spark, data_dir, [key]), key)


SALES_FOR_DATE_SQL = """SELECT sale_id, order_id, date_id, product_id, customer_id, store_id, quantity, unit_price,
       discount, total_amount, payment_method, device_type
FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC) AS rn FROM raw_sales)
WHERE rn = 1 AND date_id = 20251128"""


# The current lines of the sales source, as SQL.
_SOURCE_SQL = """(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sale_id ORDER BY landed_at DESC) AS rn
                  FROM raw_sales) WHERE rn = 1)"""


def daily_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's sale lines as one JSON array of records, ascending sale_id."""
    src = sales_source(spark, data_dir).where(F.col("date_id").isNotNull())
    return src.groupBy("date_id").agg(F.count(F.lit(1)).alias("records"), records_json().alias("payload"))


def replay_date_key_for(run_date: dt.date | str, year: int = 2025) -> int:
    d = dt.date.fromisoformat(str(run_date))
    return year * 10000 + d.month * 100 + d.day


def ingest_day(
    spark: SparkSession, data_dir: str, run_date: dt.date | str = "2026-11-28", root: str | None = None
) -> DataFrame:
    """Land the sales of the run date's month and day in 2025 as one file; report the count.

    Any failure raises; a day without sales lands as ``[]`` and reports 0.
    """
    root = root or work_path(spark, "raw")
    key = replay_date_key_for(run_date)
    landing = land_daily_files(sales_source(spark, data_dir, [key]), root, [key])
    return spark.createDataFrame(
        [(key, landing.records[key], "success")], "date_key int, records bigint, status string"
    )


INGEST_DAY_SQL = f"""SELECT CAST(20251128 AS INTEGER) AS date_key, count(*) AS records, 'success' AS status
FROM {_SOURCE_SQL} WHERE date_id = 20251128"""


def backfill_raw_zone(
    spark: SparkSession,
    data_dir: str,
    start: dt.date | str = "2025-01-01",
    end: dt.date | str = "2025-12-31",
    root: str | None = None,
) -> DataFrame:
    """Land every day of the range, one file per day, without curating it."""
    root = root or work_path(spark, "raw")
    s, e = dt.date.fromisoformat(str(start)), dt.date.fromisoformat(str(end))
    keys = [int((s + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range((e - s).days + 1)]
    landing = land_daily_files(sales_source(spark, data_dir, keys), root, keys)
    per_day = spark.createDataFrame(list(landing.records.items()), "date_key int, records bigint")
    return per_day.select(
        date_from_key("date_key").alias("day"), daily_file_key(date_from_key("date_key")).alias("object_key"), "records"
    )


BACKFILL_RAW_ZONE_SQL = f"""WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2025-01-01', DATE '2025-12-31', INTERVAL 1 DAY)) AS DATE) AS day
),
n AS (SELECT date_id, count(*) AS c FROM {_SOURCE_SQL} GROUP BY date_id)
SELECT day, 'year=' || strftime(day, '%Y') || '/month=' || strftime(day, '%m') || '/day=' || strftime(day, '%d')
            || '/sales_' || strftime(day, '%Y-%m-%d') || '.json' AS object_key,
       coalesce(n.c, 0) AS records
FROM days LEFT JOIN n ON n.date_id = CAST(strftime(day, '%Y%m%d') AS INTEGER)"""


def historical_backfill(
    spark: SparkSession,
    data_dir: str,
    year: int = 2025,
    root: str | None = None,
    fact_path: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Land every day of ``year`` from the sales source, then curate the year as one batch.

    Landing writes files only; nothing is curated until the whole year is
    in place, so no per-file curation runs during the backfill.
    """
    root = root or work_path(spark, "raw")
    fact_path = fact_path or work_path(spark, "fact")
    s, e = dt.date(year, 1, 1), dt.date(year, 12, 31)
    keys = [int((s + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range((e - s).days + 1)]
    land_daily_files(sales_source(spark, data_dir, keys), root, keys)
    return curate_raw_zone(spark, root, fact_path, s, e, "batch", at)


def curate_raw_zone(
    spark: SparkSession,
    raw_root: str,
    fact_path: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    scope: str = "batch",
    at: dt.datetime | None = None,
) -> DataFrame:
    """Curate the landed daily files of a date range as one batch and append them to the fact."""
    landed = read_raw_zone(spark, raw_root, start, end).select(*SALE_COLUMNS)
    write_fact(curate_sales(landed, scope, at), fact_path, "append")
    return read_fact(spark, fact_path)


def curate_notified_landings(
    spark: SparkSession,
    data_dir: str,
    fact_path: str | None = None,
    at: dt.datetime | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Curate every landed sales file that an arrival notice announced, one landing at a time.

    Notices are turned into created daily sales files (redeliveries once);
    each is matched to its landed object by key (decoded as object stores
    encode keys, so a '+' is a space) and landing time. The matched bodies
    are parsed with the strict record schema, each landing keeps one line per
    order (the lowest sale_id), and every landing's lines are appended to the
    fact. Landings nobody announced are not curated; unparseable bodies give
    no lines and go to the ``quarantine`` folder.
    """
    fact_path = fact_path or work_path(spark, "fact")
    files, notices = tables.landed_files(spark, data_dir), tables.arrival_notices(spark, data_dir)
    curate_announced(files, notices, fact_path, "append", at, quarantine or work_path(spark, "quarantine"))
    return read_fact(spark, fact_path)


def curate_announced(
    files: DataFrame,
    notices: DataFrame,
    fact_path: str,
    mode: str,
    at: dt.datetime | None = None,
    quarantine: str | None = None,
) -> None:
    """Curate the landed files that ``notices`` announce; ``mode`` as in ``write_fact``.

    With ``append_new``, a sale_id in several of the files comes from the one
    that landed first. Unparseable files go to the ``quarantine`` folder, if given.
    """
    announced = N.notice_events(notices).where(F.col("event_name").startswith("ObjectCreated")).select(
        percent_decode("raw_key", plus_is_space=True).alias("object_key"), F.col("event_time").alias("landed_at")
    ).where(is_sales_file("object_key")).distinct()
    # The span of landing times lets the scan skip the bodies of other files.
    span = announced.agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last")).first()
    landed = files.where(F.col("landed_at").between(F.lit(span["first"]), F.lit(span["last"])))
    # A few large table files hold very many bodies; spread out, all cores parse them.
    landed = landed.join(announced, ["object_key", "landed_at"], "left_semi").repartition("file_id")
    rows, broken = L.parse_landed_files(landed)
    if quarantine:
        quarantine_files(broken, quarantine)
    kept = dedup_orders(rows, ["file_id", "order_id"])
    if mode == "append_new":
        times = landed.select("file_id", F.col("landed_at").alias("_landed_at"))
        kept = dedup_orders(kept.join(times, "file_id"), ["sale_id"], ["_landed_at", "file_id"])
    write_fact(to_fact_rows(kept, at), fact_path, mode)


def quarter_bounds(day: dt.date) -> tuple[dt.date, dt.date]:
    q0 = (day.month - 1) // 3 * 3 + 1
    start = dt.date(day.year, q0, 1)
    end = dt.date(day.year + (q0 == 10), (q0 + 3 - 1) % 12 + 1, 1) - dt.timedelta(days=1)
    return start, end


def curated_sales_for_day(
    spark: SparkSession,
    data_dir: str,
    day: dt.date | str = "2025-11-28",
    root: str | None = None,
    fact_path: str | None = None,
    at: dt.datetime | None = None,
) -> DataFrame:
    """Which sales, after cleaning, belong to day D.

    Lands D's calendar quarter as daily files, reads the quarter back with
    the declared schema, curates it with per-day order dedup, writes the
    fact and selects D through its year and month partitions.
    """
    d = dt.date.fromisoformat(str(day))
    root = root or work_path(spark, "raw")
    fact_path = fact_path or work_path(spark, "fact")
    s, e = quarter_bounds(d)
    keys = [int((s + dt.timedelta(days=i)).strftime("%Y%m%d")) for i in range((e - s).days + 1)]
    land_daily_files(sales_source(spark, data_dir, keys), root, keys)
    fact = curate_raw_zone(spark, root, fact_path, s, e, "day", at)
    return fact_for_day(fact, d).select(*FACT_COLUMNS)
