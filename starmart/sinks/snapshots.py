"""Dimension snapshots: full replacements in JSON, Parquet and CSV, no history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings that keep every value as it is: spaces, quotes, commas and
# case survive, null is an unquoted empty field and "" an empty string.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "multiLine": "true",
}


def snapshot_json(df: DataFrame, path: str) -> None:
    """Replace a table's JSON copy; null fields are written, not omitted."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def snapshot_parquet(df: DataFrame, path: str) -> None:
    """Replace a table's Parquet copy."""
    df.write.mode("overwrite").parquet(path)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Replace a table's CSV copy, with one header row and no index column."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# Marks a quoted empty field while reading, so "" comes back as an empty
# string while an unquoted empty field comes back as null.
_EMPTY_MARK = "\u0000empty\u0000"


def read_csv_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a CSV table with a header; typed by ``schema``, or inferred without one."""
    reader = spark.read.options(**CSV_OPTIONS).option("emptyValue", _EMPTY_MARK)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    text = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)) for c in text})


def read_json_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)
