"""Packing tokenized documents into training sequences of fixed capacity.

Only documents longer than a sequence are cut. Everything but their full
pieces is dealt at random into groups of bounded size. A group is packed best
fit first and then improved by local search, so it wastes less than one
sequence beyond what its lengths make necessary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import pieces, stored, utf8
from starmart.llm.tokens import encoder

CAPACITY = 1024
GROUP_PIECES = 20_000
# Texts that are taken apart at a time: their words take many times their bytes.
ENCODED_ROWS = 250
# Exchanges that the local search of a group makes at most.
SEARCH_STEPS = 2_000


def document_pieces(tokenizer: str, end_id: int, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encodes texts and cuts the long ones; only the first piece may be short."""
    end = np.array([end_id], "<u4").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, ENCODED_ROWS):
            rows = []
            texts = [t.decode("utf-8", "replace") for t in batch["bytes"].to_pylist()]
            for doc_id, ids in zip(batch["id"].to_pylist(), encoder(tokenizer).encode(texts)):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, i, a, b - a, crc32(ids[4 * a : 4 * b])))
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
                yield pa.record_batch(
                    [pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "piece", "start", "length", "ids_crc32"]
                )

    return work


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items by bin: the longest first, each into the fullest bin that has room."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some bin has exactly r left
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        length = lengths[item]
        fitting = rooms >> length
        if fitting:
            room = (fitting & -fitting).bit_length() - 1 + length
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
            bins[chosen].append(item)
        else:
            room, chosen = capacity, len(bins)
            bins.append([item])
        with_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def empty_bins(bins: list[list[int]], lengths: list[int], capacity: int, steps: int = SEARCH_STEPS) -> list[list[int]]:
    """Local search that empties some bins into the others.

    An item goes from one underfull bin into another, by itself or in exchange
    for one or two items that are shorter together. Only exchanges that increase
    the sum of squared fills count: they make full bins fuller and the others
    emptier. The least filled bin gives first; if no exchange helps it, the next
    one does. The search ends when no bin has such an exchange, when the items
    need all bins that are left, or after ``steps`` exchanges.
    """
    least = math.ceil(sum(lengths) / capacity)
    fill = {b: sum(lengths[i] for i in items) for b, items in enumerate(bins)}
    bins = [list(items) for items in bins]
    used = len(bins)
    # What each underfull bin could give: nothing, one item, or two.
    offers = {b: _offers(bins[b], lengths) for b in fill if fill[b] < capacity}
    for _ in range(steps):
        if used <= least or len(offers) < 2:
            break
        order = sorted(offers, key=fill.__getitem__)
        bin_of = np.repeat(order, [len(offers[b][0]) for b in order])
        given = np.concatenate([offers[b][0] for b in order])
        filled = np.array([fill[b] for b in order]).repeat([len(offers[b][0]) for b in order])
        found = None
        for source in order:
            for item in bins[source]:
                gain = lengths[item] - given
                squares = gain * (filled - fill[source] + gain)
                squares[(gain <= 0) | (gain > capacity - filled) | (bin_of == source)] = 0
                k = int(squares.argmax())
                if squares[k] > (found[0] if found else 0):
                    found = int(squares[k]), item, int(bin_of[k]), k
            if found:
                break
        if not found:
            break
        _, item, target, k = found
        back = offers[target][1][k - int((bin_of == target).argmax())]
        bins[source] = [i for i in bins[source] if i != item] + list(back)
        bins[target] = [i for i in bins[target] if i not in back] + [item]
        for b in (source, target):
            fill[b] = sum(lengths[i] for i in bins[b])
            del offers[b]
            if 0 < fill[b] < capacity:
                offers[b] = _offers(bins[b], lengths)
        used -= not bins[source]
    return [b for b in bins if b]


def _offers(items: list[int], lengths: list[int]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    given = [chosen for n in (0, 1, 2) for chosen in combinations(items, n)]
    return np.array([sum(lengths[i] for i in chosen) for chosen in given]), given


def pack_group(capacity: int) -> Callable[[pa.Table], pa.Table]:
    def work(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(empty_bins(best_fit(lengths, capacity), lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = number, at
                at += lengths[item]
        numbers = pa.array(sequence + (group["group"][0].as_py() << 32))
        return group.drop_columns(["group"]).append_column("sequence_id", numbers).append_column("offset", pa.array(offset))

    return work


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Where each document's ids go in sequences of at most ``capacity`` ids.

    A document is its text's ids without special tokens, then ``end_id``; a
    null text has only that. Takes doc_id and text, ignores other columns, and
    returns one row per piece: doc_id, piece, start (its document's ids before
    it), length, ids_crc32 (of the ids as little-endian 32-bit integers),
    sequence_id and offset. Rows that repeat a doc_id are packed each.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("bytes"))
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long"
    cut = stored(texts.mapInArrow(document_pieces(tokenizer, end_id, capacity), columns), "pieces")
    short = cut.where(F.col("length") < capacity)
    groups = max(1, math.ceil(short.count() / GROUP_PIECES))
    dealt = short.withColumn("group", F.pmod(F.xxhash64("doc_id", "ids_crc32"), F.lit(groups)))
    packed = dealt.groupBy("group").applyInArrow(pack_group(capacity), f"{columns}, sequence_id long, offset long")
    full = cut.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return packed.union(full)
