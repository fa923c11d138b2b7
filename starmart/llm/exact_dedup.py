"""Exact duplicates found by progressive refinement, inside Spark's own expressions.

Texts that are alone in their length need no further look, nor do texts that
are alone in their length and beginning. Only what is left is hashed in full.
Which lengths and beginnings occur more than once is kept as a bitmap of fixed
size, so no text is ever shuffled. Different values that share a bit only
cause a hash too many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.hot_groups import join_group_values
from starmart.llm.slots import repeated_slots, with_slots
from starmart.llm.tables import stored

HEAD_BYTES = 256

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z lower-cased and nothing else changed; empty for null."""
    text = F.coalesce(text, F.lit(""))
    # lower() also changes other letters; a text of single-byte characters has none.
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def exact_duplicates(documents: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Of equal texts, which row stays.

    Texts are equal if they are identical after lower-casing A-Z; a null text
    counts as empty. Takes doc_id and text and returns one row per input row:
    doc_id, keep_id (the largest doc_id of the group, which stays),
    group_size, kept, and the columns named in ``carry``.

    Rows that repeat a doc_id with equal texts are counted one by one, and if
    that doc_id stays, each of them is marked as kept. A row without doc_id
    stays only if nobody in its group has one.
    """
    text = normalised(F.col("text"))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *carry)
    size, head = F.octet_length("text"), F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES)

    lengths = stored(repeated_slots(rows, size), "lengths")
    sized = with_slots(rows, lengths, "same_length", size)
    heads = stored(repeated_slots(sized.where("same_length"), size, head), "beginnings")
    headed = with_slots(sized, heads, "same_head", size, head)
    content = F.when(F.col("same_length") & F.col("same_head"), F.unhex(F.sha2("text", 256)))
    hashed = stored(headed.select("doc_id", content.alias("content"), *carry), "contents")

    groups = stored(
        hashed.where("content IS NOT NULL").groupBy("content")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1"),
        "groups",
    )
    # Texts without a hash have no copy; as nulls in a join they would all meet in one task.
    alone = hashed.where("content IS NULL").withColumns({"keep_id": F.lit(None).cast("long"), "group_size": F.lit(None).cast("long")})
    found = join_group_values(hashed.where("content IS NOT NULL"), groups, ["content"], "group_size").unionByName(alone)
    return found.select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.when(F.col("group_size").isNull(), True).otherwise(F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        *carry,
    )
