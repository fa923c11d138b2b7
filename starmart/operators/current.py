"""Which landed rows are current.

A daily file can be landed again under the same key, with corrected values,
and a row can be repeated inside one landing. These operators pick the rows
that count as the current state:

* :func:`current_lines` keeps, per ``sale_id``, its row from the latest
  landing (rows equal in ``sale_id`` and ``landed_at`` are copies);
* :func:`current_zone` keeps the rows of each key's latest landing, which is
  what the raw zone holds after a key is landed again;
* :func:`first_lines` keeps, per ``sale_id``, its row from the first landing.

``row_number() == 1`` over a window is planned with a partial
``WindowGroupLimit`` before the shuffle, so each map task forwards at most one
row per key and a key with many copies cannot overload one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _first_by(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def current_lines(raw: DataFrame) -> DataFrame:
    """Per sale_id, its row with the greatest landed_at."""
    return _first_by(raw, ["sale_id"], [F.col("landed_at").desc()])


def first_lines(raw: DataFrame) -> DataFrame:
    """Per sale_id, its row with the least landed_at."""
    return _first_by(raw, ["sale_id"], [F.col("landed_at").asc()])


def latest_landing_per_key(raw: DataFrame) -> DataFrame:
    """(object_key, landed_at) of each key's latest landing.

    Aggregated with a map-side partial max, so its size is the number of keys,
    not the number of rows.
    """
    return raw.groupBy("object_key").agg(F.max("landed_at").alias("landed_at"))


def current_zone(raw: DataFrame) -> DataFrame:
    """Rows whose landed_at is the greatest landed_at of their object_key.

    Exact repeats inside that landing are kept.
    """
    return raw.join(latest_landing_per_key(raw), ["object_key", "landed_at"], "left_semi")


def current_lines_where(raw: DataFrame, condition) -> DataFrame:
    """Current lines that satisfy ``condition``, without ranking the whole table.

    A line whose latest version satisfies the condition has at least one
    version that does, so the sale_ids of the matching rows (found with the
    condition pushed to the scan) bound the work: only their versions are
    ranked, and the condition is applied again to the current version.
    """
    ids = raw.where(condition).select("sale_id").distinct()
    return current_lines(raw.join(ids, "sale_id", "left_semi")).where(condition)
