"""Dimension jobs: full refresh, bundles and CSV round trips."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import dimensions as D
from starmart.operators.calendar import build_dim_date
from starmart.schemas import SOURCE_DIMENSIONS, TABLE_SCHEMAS
from starmart.session import work_path
from starmart.sinks import snapshots
from starmart.sources import tables


def source_dimensions(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: tables.dimension(spark, data_dir, name) for name in SOURCE_DIMENSIONS}


def refresh_dimensions(spark: SparkSession, dims: dict[str, DataFrame], root: str) -> DataFrame:
    """Replace every dimension's raw JSON copy and processed Parquet copy.

    Copies land at ``root/raw/dimensions/<name>`` and
    ``root/processed/dimensions/<name>``; no history is kept. Returns
    table_name and row_count, counted from the Parquet copies read back.
    """
    counts = []
    for name, df in dims.items():
        snapshots.snapshot_json(df, f"{root}/raw/dimensions/{name}")
        snapshots.snapshot_parquet(df, f"{root}/processed/dimensions/{name}")
        back = spark.read.parquet(f"{root}/processed/dimensions/{name}")
        counts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, counts)


def load_dimensions(spark: SparkSession, data_dir: str, root: str | None = None, year: int = 2025) -> DataFrame:
    """Fully refresh the 2025 calendar, products, stores and customers in both zones."""
    root = root or work_path(spark, "dimensions")
    dims = {"dim_date": build_dim_date(spark, dt.date(year, 1, 1), dt.date(year, 12, 31))}
    dims.update(source_dimensions(spark, data_dir))
    return refresh_dimensions(spark, dims, root)


def bundle_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dimension row as (table_name, row_json), as the dimension endpoint serves them."""
    return D.bundle_rows(source_dimensions(spark, data_dir))


def split_dimension_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bundle document, split it back into typed tables and compare with the sources."""
    src = source_dimensions(spark, data_dir)
    doc = D.bundle_document(D.bundle_rows(src))
    rebuilt = D.split_bundle(doc, {name: TABLE_SCHEMAS[name] for name in src})
    return reduce(DataFrame.unionByName, [D.compare_tables(n, src[n], rebuilt[n]) for n in src])


def csv_dimension_roundtrip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Write each dimension as CSV with a header, read it back typed and compare."""
    root = root or work_path(spark, "csv")
    src = source_dimensions(spark, data_dir)
    out = []
    for name, df in src.items():
        path = f"{root}/{name}"
        snapshots.write_csv_table(df, path)
        back = snapshots.read_csv_table(spark, path, TABLE_SCHEMAS[name])
        out.append(D.compare_tables(name, df, back))
    return reduce(DataFrame.unionByName, out)


LOAD_DIMENSIONS_SQL = """SELECT 'dim_date' AS table_name, CAST(365 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_product', count(*) FROM dim_product
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer"""

# Both round trips give back every source table whole.
SPLIT_DIMENSION_BUNDLE_SQL = """SELECT 'dim_product' AS table_name, count(*) AS row_count, true AS equal_to_source FROM dim_product
UNION ALL SELECT 'dim_store', count(*), true FROM dim_store
UNION ALL SELECT 'dim_customer', count(*), true FROM dim_customer"""

CSV_DIMENSION_ROUNDTRIP_SQL = SPLIT_DIMENSION_BUNDLE_SQL
