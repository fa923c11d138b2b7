"""Dimension tables as JSON rows and bundles, and multiset comparison of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_JSON_OPTIONS = {"ignoreNullFields": "false"}

BUNDLE_SCHEMA = T.StructType(
    [
        T.StructField("tables", T.ArrayType(T.StringType())),
        T.StructField("data", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
    ]
)


def bundle_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_json) for every row of every table; nulls written as JSON null."""
    parts = [
        df.select(F.lit(name).alias("table_name"), F.to_json(F.struct(*df.columns), _JSON_OPTIONS).alias("row_json"))
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bundle_document(rows: DataFrame) -> DataFrame:
    """The envelope ``{"tables": [...], "data": {name: [row, ...]}}`` as one JSON text.

    The envelope is a single document, so its size is that of all the
    dimensions together: use it only where one document is the contract.
    """
    per_table = rows.groupBy("table_name").agg(F.collect_list(F.parse_json("row_json")).alias("rows"))
    doc = per_table.agg(
        F.sort_array(F.collect_list("table_name")).alias("tables"),
        F.map_from_entries(F.collect_list(F.struct("table_name", "rows"))).alias("data"),
    )
    return doc.select(F.to_json(F.struct("tables", "data")).alias("document"))


def split_bundle(document: DataFrame, schemas: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Typed tables from a bundle document, one per entry of its ``data`` map.

    The ``tables`` list is ignored. Each row object is parsed with the
    schema of its table, so decimals keep their digits and text its spaces.
    """
    entries = document.select(F.from_json("document", BUNDLE_SCHEMA).alias("b")).select(
        F.explode("b.data").alias("table_name", "rows")
    )
    rows = entries.select("table_name", F.explode("rows").alias("row_json"))
    out = {}
    for name, schema in schemas.items():
        typed = rows.where(F.col("table_name") == name).select(F.from_json("row_json", schema).alias("r"))
        out[name] = typed.select("r.*")
    return out


def table_names(document: DataFrame) -> DataFrame:
    """The names of the entries of a bundle's data map."""
    return document.select(F.explode(F.map_keys(F.from_json("document", BUNDLE_SCHEMA)["data"])).alias("table_name"))


def compare_tables(name: str, source: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """One row: table_name, rebuilt row_count and whether both are equal as multisets.

    Rows are compared whole, null equal to null, by two ``exceptAll``s; the
    result stays a DataFrame, so nothing is collected.
    """
    rebuilt = rebuilt.select(*source.columns)
    diff = source.exceptAll(rebuilt).unionByName(rebuilt.exceptAll(source))
    counted = rebuilt.select(F.lit(1).alias("_r"), F.lit(0).alias("_d")).unionByName(
        diff.select(F.lit(0).alias("_r"), F.lit(1).alias("_d"))
    )
    return counted.agg(
        F.lit(name).alias("table_name"),
        F.coalesce(F.sum("_r"), F.lit(0)).cast("bigint").alias("row_count"),
        (F.coalesce(F.sum("_d"), F.lit(0)) == 0).alias("equal_to_source"),
    )
