"""Joining rows with values of their groups when a few groups hold much of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A group is hot if it holds more than this share of all grouped rows, so that
# at most a thousand groups are hot, whatever the size of the data.
HOT_SHARE = 1 / 1000


def join_group_values(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """``rows`` left-joined with ``groups``, one row for each key, whose column ``size`` counts its rows.

    Hot groups are broadcast, so that their rows stay where they are; only the
    rows of other groups are shuffled. Both inputs are read twice: store them
    first. Keys must not be null.
    """
    total = groups.agg(F.sum(size).alias("n")).first()["n"] or 0
    is_hot = F.col(size) > total * HOT_SHARE
    hot, others = F.broadcast(groups.where(is_hot)), groups.where(~is_hot)
    return rows.join(hot, keys).unionByName(rows.join(hot, keys, "left_anti").join(others, keys, "left"))
