"""Sets of keys as bitmaps of fixed size, to sort out rows before a shuffle.

A key falls into one of a fixed number of slots. A bitmap of slots can be
broadcast whatever the number of keys; it never misses a key, and keys that
share a slot only let some rows through that a later exact step drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# Bits of a bitmap, in rows of 32,768: 4 MB to broadcast.
BITMAP_BITS = 1 << 25


def _slot(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(BITMAP_BITS)) + 1


def _bitmap(slots: DataFrame) -> DataFrame:
    return (
        slots.groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))
    )


def slots_of(rows: DataFrame, *key: Column) -> DataFrame:
    """(bucket, bits): which slots the rows fall into."""
    return _bitmap(rows.select(_slot(*key).alias("slot")))


def repeated_slots(rows: DataFrame, *key: Column) -> DataFrame:
    """(bucket, bits): which slots more than one row falls into."""
    return _bitmap(rows.select(_slot(*key).alias("slot")).groupBy("slot").count().where("count > 1"))


def with_slots(rows: DataFrame, slots: DataFrame, name: str, *key: Column) -> DataFrame:
    """``rows`` with a boolean column telling whether their key's slot is in ``slots``."""
    position = F.bitmap_bit_position(_slot(*key))
    byte = F.conv(F.hex(F.substring(F.col("bits"), (position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (position % 8).cast("int")) == 1, F.lit(False))
    return (
        rows.withColumn("bucket", F.bitmap_bucket_number(_slot(*key)))
        .join(F.broadcast(slots), "bucket", "left").withColumn(name, found).drop("bucket", "bits")
    )
