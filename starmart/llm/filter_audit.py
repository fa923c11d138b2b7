"""What each of several quality filters removes, for every order they could run in.

A document that passes all filters of a subset survives that subset. One
32-bit word holds this for all subsets of five filters, and counting each bit
over the words of a part of the corpus gives the survivors of every subset.
All figures of all filter orders follow from these counts, so texts are read
once and no order is ever run.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.hot_groups import join_group_values
from starmart.llm.tables import pieces, stored, temporary_tables, utf8

# Short texts, few different words, many capitals, symbols, copies of an earlier text.
FILTERS = "ABCDE"
SUBSETS = 1 << len(FILTERS)

_SYMBOLS = re.compile(rb"[#$%&*|]")
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
# For each pattern of failed filters: the subsets without any of them, as bits.
_SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & fails) for fails in range(SUBSETS)], np.uint32)


def failed_filters(text: bytes, characters: int) -> int:
    """The filters, as bits, that a text fails by itself."""
    words = text.split()
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    checks = (
        len(words) < 100,
        100 * len(set(words)) < 80 * len(words),
        100 * capitals > 10 * characters,
        _SYMBOLS.search(text) is not None,
    )
    return sum(failed << i for i, failed in enumerate(checks))


def _facts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches):
        texts = batch["bytes"].to_pylist()
        fails = [failed_filters(t, n) for t, n in zip(texts, batch["characters"].to_pylist())]
        digests = [hashlib.sha256(t).digest() for t in texts]
        yield pa.record_batch(
            [batch["doc_id"], batch["part"], pa.array(digests, pa.binary()), pa.array(fails, pa.int32())],
            ["doc_id", "part", "digest", "fails"],
        )


def positional_popcounts(words: np.ndarray) -> np.ndarray:
    """How many of the 32-bit words have each bit set.

    Carry-save adders turn three words of one weight into a sum word of that
    weight and a carry word of twice the weight, for all bits at once, until
    at most two words of each weight are left to be counted bit by bit.
    """
    counts, weight = np.zeros(32, np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[: 3 * third].reshape(3, third)
            carries.append((a & b) | ((a ^ b) & c))
            words = np.concatenate([a ^ b ^ c, words[3 * third :]])
        counts += weight * ((words[:, None] >> np.arange(32, dtype=np.uint32)) & 1).sum(0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], weight * 2
    return counts


def _survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of each subset in each part: of all, of good and of toxic documents."""
    for batch in batches:
        words = _SURVIVAL[batch["fails"].to_numpy()]
        coded = batch["part"].dictionary_encode()
        part = coded.indices.to_numpy()
        groups = [np.ones(len(words), bool), *(batch[c].to_numpy(zero_copy_only=False) for c in ("good", "toxic"))]
        for i, name in enumerate(coded.dictionary.to_pylist()):
            own = part == i
            counts = [positional_popcounts(words[own & group]) for group in groups]
            yield pa.record_batch(
                [pa.array([name] * SUBSETS), pa.array(np.arange(SUBSETS), pa.int32()), *map(pa.array, counts)],
                ["part", "subset", "survivors", "good", "toxic"],
            )


def order_figures(survivors: np.ndarray, good: np.ndarray, toxic: np.ndarray) -> list[tuple]:
    """(filter_order, step, figures) of all filter orders, from the survivors of all subsets."""
    everything = SUBSETS - 1
    steps = []
    for order in permutations(range(len(FILTERS))):
        before = 0
        for step, f in enumerate(order, 1):
            steps.append((order, step, f, before, before | 1 << f))
            before |= 1 << f
    shapley = [0] * len(FILTERS)
    for _, _, f, before, after in steps:
        shapley[f] += int(survivors[before] - survivors[after])
    rows = []
    for order, step, f, before, after in steps:
        removed = survivors[before] - survivors[after]
        figures = (
            survivors[after],
            removed,
            survivors[0] - survivors[1 << f] - removed,
            survivors[everything ^ 1 << f] - survivors[everything],
            good[before] - good[after],
            toxic[before] - toxic[after],
        )
        rows.append(("".join(FILTERS[i] for i in order), step, *map(int, figures), shapley[f]))
    return rows


def _all_orders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    types = [pa.string(), pa.int32(), *[pa.int64()] * 7]
    for batch in batches:
        for part, counts in zip(batch["part"].to_pylist(), batch["counts"].to_pylist()):
            figures = order_figures(*np.array([[c["survivors"], c["good"], c["toxic"]] for c in counts]).T)
            columns = [pa.array(c, t) for c, t in zip(zip(*figures), types)]
            yield pa.record_batch([pa.array([part] * len(figures)), *columns], ["part", *names])


@temporary_tables()
def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How the five filters interact in each part of the corpus, a part being a language.

    Takes doc_id, text and lang of ``documents`` and doc_id, quality and toxic
    of ``labels``, and ignores other columns. A document fails

    * A with fewer than 100 words,
    * B if fewer than 80% of its words are different,
    * C if more than 10% of its characters are capitals A-Z,
    * D if it holds one of ``#$%&*|``,
    * E if a document with a smaller doc_id has the same text.

    Returns one row for each part, order of the filters and step in it, with
    the documents of the part that are kept after the step, removed in it,
    redundant (they fail its filter, but were removed before), unique_fails
    (they fail only its filter), good_lost and toxic_lost (removed in the step
    and labelled quality 1 or toxic 1) and shapley (what the filter removes,
    summed over all orders).

    A null text is empty. Documents without a language form the part "". Rows
    that repeat a doc_id count one by one, and aren't copies of each other; a
    row without doc_id is no copy and has no label. If ``labels`` repeats a
    doc_id, one row with a 1 is enough. No documents give no rows.
    """
    texts = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        utf8(F.col("text")).alias("bytes"), F.coalesce(F.char_length("text"), F.lit(0)).alias("characters"),
    )
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    facts = texts.mapInArrow(_facts, "doc_id long, part string, digest binary, fails int")
    facts = stored(facts.join(marks, "doc_id", "left"), "filter-facts")
    copies = stored(
        facts.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")).where("copies > 1"), "copies"
    )
    copied = F.when(F.col("doc_id") > F.col("first_id"), 1 << FILTERS.index("E")).otherwise(0)
    no = F.lit(False)
    judged = join_group_values(facts, copies, ["digest"], "copies").select(
        "part", (F.col("fails") + copied).alias("fails"), F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")
    )
    counted = judged.mapInArrow(_survivors, "part string, subset int, survivors long, good long, toxic long")
    totals = counted.groupBy("part", "subset").agg(*(F.sum(c).alias(c) for c in ("survivors", "good", "toxic")))
    # A part has one count for each subset, 32 in all.
    parts = totals.groupBy("part").agg(F.sort_array(F.collect_list(F.struct("subset", "survivors", "good", "toxic"))).alias("counts"))
    figures = parts.mapInArrow(
        _all_orders,
        "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
        "good_lost long, toxic_lost long, shapley long",
    )
    return stored(figures, "filter-audit", lasting=True)
