"""Removing passages that an earlier document already has, word by word.

A window is ``WINDOW`` consecutive words. Each window has an anchor: the
four-word run in it that comes first in a fixed order. Consecutive windows
with the same anchor travel as one run to the partition of that anchor, so equal
windows always meet. A run has a 64-bit hash of each of its windows, which takes
eight bytes for a word of the text, however long its words are. There the runs
are sorted and their windows compared: those with the same anchor and the same
hash are equal.

Anchors that are frequent in the whole corpus come last in the order. A window
that reaches only one word beyond a widespread passage therefore goes to an
anchor of its own, and what lies inside the passage is the same packed run in
every document, of which a task sends one copy. So no partition gets a share
that grows with the spread of a passage.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.tables import pieces, stored, utf8
from starmart.llm.words import mix, run_hashes, word_hashes

WINDOW = 50
ANCHOR_WORDS = 4
# Anchors are counted in this many slots; a slot is frequent from FREQUENT
# times the mean on.
SLOT_BITS = 18
FREQUENT = 8
LEAST_FREQUENT = 16
# Windows that one comparison holds at a time, unless one anchor has more.
CHUNK_WINDOWS = 2_000_000

_SPAN = WINDOW - ANCHOR_WORDS + 1


def frequent_slots(texts: DataFrame) -> np.ndarray:
    """Which anchor slots are frequent: a bit for each of a fixed number of slots."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << SLOT_BITS, np.int64)
        for batch in pieces(batches):
            for text in batch["bytes"].to_pylist():
                slots = run_hashes(word_hashes(text.split()), ANCHOR_WORDS) >> np.uint64(64 - SLOT_BITS)
                np.add.at(counts, slots.astype(np.int64), 1)
        total = int(counts.sum())
        often = np.flatnonzero(counts >= max(LEAST_FREQUENT, FREQUENT * total / len(counts)) / 2)
        yield pa.record_batch(
            [pa.array(np.append(often, -1)), pa.array(np.append(counts[often], total))], ["slot", "n"]
        )

    # At most 2 / FREQUENT of the slots reach the bar in any task, so the result is small.
    found = {r.slot: r.n for r in texts.mapInArrow(work, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    bar = max(LEAST_FREQUENT, FREQUENT * found.pop(-1, 0) / (1 << SLOT_BITS))
    frequent = np.zeros(1 << SLOT_BITS, bool)
    frequent[[slot for slot, n in found.items() if n >= bar]] = True
    return frequent


def window_anchors(codes: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The anchor of each window of a text, from the hashes of its words."""
    runs = run_hashes(codes, ANCHOR_WORDS)
    late = frequent[(runs >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
    low = (mix(runs) >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))
    span, windows = 1, len(codes) - WINDOW + 1
    while 2 * span <= _SPAN:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:windows], low[_SPAN - span :][:windows])


def packed_runs(frequent: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cuts texts into runs of windows with one anchor: (anchor, id, first, last, windows).

    ``first`` and ``last`` are word positions, the last one exclusive, and
    ``windows`` has the hashes of the run's windows. A run that a document with
    a smaller id has in the same batch needs no further comparison: it is sent
    without them.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            anchors, ids, firsts, lasts, packed = [], [], [], [], []
            for row, text in zip(batch["id"].to_pylist(), batch["bytes"]):
                words = text.as_py().split()
                if len(words) < WINDOW:
                    continue
                codes = word_hashes(words)
                of = window_anchors(codes, frequent)
                start = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
                first = start.tolist()
                end = [*first[1:], len(of)]
                hashes = run_hashes(codes, WINDOW).tobytes()
                packed += [hashes[8 * a : 8 * b] for a, b in zip(first, end)]
                anchors.append(of[start])
                ids += [row] * len(first)
                firsts += first
                lasts += [x + WINDOW - 1 for x in end]
            if not packed:
                continue
            least: dict[bytes, int] = {}
            for run, row in zip(packed, ids):
                if least.setdefault(run, row) > row:
                    least[run] = row
            yield pa.record_batch(
                [
                    pa.array(np.concatenate(anchors).view(np.int64)),
                    pa.array(ids, pa.int64()),
                    pa.array(firsts, pa.int32()),
                    pa.array(lasts, pa.int32()),
                    pa.array([run if least[run] == row else None for run, row in zip(packed, ids)], pa.binary()),
                ],
                ["anchor", "id", "first", "last", "windows"],
            )

    return work


def repeated_windows(ids: np.ndarray, anchors: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """For each window, whether a smaller id has it too; ``ids`` ascend."""
    order = np.lexsort((hashes, anchors))
    new = np.append(True, (np.diff(hashes[order]) != 0) | (np.diff(anchors[order]) != 0))
    # Equal windows follow each other by id: the first one has the smallest.
    lead = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    out = np.zeros(len(ids), bool)
    out[order] = ids[order] > ids[lead]
    return out


def compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The repeated stretches (id, first, last) of runs sorted by anchor, windows and id."""
    rows: list[tuple] = []
    held: list[tuple] = []
    size = 0
    found: list[tuple[int, int, int]] = []

    def compare() -> None:
        held.sort(key=lambda r: r[1])
        counts = np.array([len(r[4]) // 8 for r in held])
        anchors, ids, firsts = (np.array([r[i] for r in held], np.int64) for i in range(3))
        hit = repeated_windows(np.repeat(ids, counts), np.repeat(anchors, counts), np.frombuffer(b"".join(r[4] for r in held), np.uint64))
        # A stretch ends with its run at the latest.
        ends = np.cumsum(counts)
        border = np.zeros(len(hit) + 1, bool)
        border[0] = border[ends] = True
        opens = np.flatnonzero(hit & (border[:-1] | ~np.append(False, hit[:-1])))
        closes = np.flatnonzero(hit & (border[1:] | ~np.append(hit[1:], False))) + 1
        run = np.searchsorted(ends, opens, "right")
        shift = (firsts + counts - ends)[run]
        found.extend(zip(ids[run].tolist(), (opens + shift).tolist(), (closes + shift + WINDOW - 1).tolist()))

    def close() -> None:
        """Keeps the runs of an anchor if several documents have it."""
        nonlocal size
        if len(rows) > 1 and any(r[1] != rows[0][1] for r in rows):
            held.extend(rows)
            size += sum(len(r[4]) // 8 for r in rows)
            if size >= CHUNK_WINDOWS:
                compare()
                held.clear()
                size = 0
        rows.clear()

    def result() -> pa.RecordBatch:
        columns = list(zip(*found)) or [(), (), ()]
        found.clear()
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["id", "first", "last"])

    previous = None
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "id", "first", "last", "windows"))):
            if row[4] is None:
                found.append(row[1:4])
                continue
            if previous is not None and row[0] != previous[0]:
                close()
            if previous is not None and row[0] == previous[0] and row[4] == previous[4] and row[1] > previous[1]:
                found.append(row[1:4])  # the same run as in a smaller id
                continue
            rows.append(row)
            previous = row
        yield result()
    close()
    if held:
        compare()
    yield result()


def without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words in their repeated stretches."""
    for batch in pieces(batches):
        kept, total, removed = [], [], []
        for text, stretches in zip(batch["bytes"].to_pylist(), batch["repeated"].to_pylist()):
            words = text.split()
            total.append(len(words))
            if stretches:
                change = np.zeros(len(words) + 1, np.int64)
                for s in stretches:
                    change[min(s["first"], len(words))] += 1
                    change[min(s["last"], len(words))] -= 1
                words = [w for w, depth in zip(words, np.cumsum(change).tolist()) if not depth]
            removed.append(total[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch(
            [batch["id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Every document without the passages that a document with a smaller doc_id has.

    A word goes if a window of 50 consecutive words around it also starts in a
    document with a smaller doc_id. Windows are judged on the texts as given,
    not on what is left of them. Takes doc_id and text, ignores other columns,
    and returns one row per input row: doc_id, n_words, n_removed and kept,
    the remaining words joined by single spaces (UTF-8 bytes).

    A null text has no words. A row without doc_id stays whole and removes
    nothing elsewhere. Rows that repeat a doc_id are expected to repeat the
    text: each loses what any of them would lose.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("bytes"))
    known = texts.where("id IS NOT NULL")
    runs = known.mapInArrow(
        packed_runs(frequent_slots(known)), "anchor long, id long, first int, last int, windows binary"
    )
    # Runs that are known to repeat only pass through: they go where their document's hash says.
    spread = runs.withColumn("anchor", F.when(F.col("windows").isNull(), F.xxhash64("id", "first")).otherwise(F.col("anchor")))
    found = (
        spread.repartition("anchor").sortWithinPartitions("anchor", "windows", "id")
        .mapInArrow(compare_runs, "id long, first int, last int")
    )
    repeated = stored(found, "repeated").groupBy("id").agg(F.collect_set(F.struct("first", "last")).alias("repeated"))
    return (
        texts.join(repeated, "id", "left").select("id", "bytes", "repeated")
        .mapInArrow(without, "doc_id long, n_words long, n_removed long, kept binary")
    )
