"""Near-duplicate documents by word shingles and HyperMinHash registers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh3_128_digest

from starmart.llm import minhash
from starmart.llm.components import connected_components
from starmart.llm.slots import slots_of, with_slots
from starmart.llm.tables import pieces, stored, temporary_tables, utf8
from starmart.llm.words import mix, shingle_set

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
# Five standard deviations of a 128-register estimate below the threshold:
# a true link falls under it about once in ten million.
ESTIMATE_MARGIN = 0.2
# Registers of smaller sets depend on each other, which makes estimates less
# certain; such pairs are compared exactly at once.
LEAST_ESTIMATED = 16
# So small sets also meet by keys of their own, as few elements can miss all bands.
SMALL_SET = 8
# Elements and sets that one comparison task holds of each of its two chunks.
CHUNK_ELEMENTS = 500_000
CHUNK_SETS = 1_000

Shingles = Callable[[bytes], np.ndarray]


def word_shingles(text: bytes) -> np.ndarray:
    """Hashed distinct five-word shingles of a text, A-Z lower-cased."""
    return shingle_set(text.lower().split(), SHINGLE_WORDS)


def keys_but_one(elements: np.ndarray) -> np.ndarray:
    """A key of the set and of what is left without each of its elements.

    Sets that become equal when each loses at most one element share a key.
    """
    mixed = mix(elements)
    return np.append(mixed.sum(), mixed.sum() - mixed).view(np.int64)


def sketches(texts: DataFrame, shingles: Shingles) -> DataFrame:
    """Of each (id, bytes): its set's size, a 128-bit key of the set, its band keys and those of a small set."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingles(t) for t in batch["bytes"].to_pylist()]
            bands = [minhash.registers(s).view(np.int64) if len(s) else None for s in sets]
            close = [keys_but_one(s) if 0 < len(s) <= SMALL_SET else [] for s in sets]
            yield pa.record_batch(
                [
                    batch["id"],
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([xxh3_128_digest(s) for s in sets], pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(close, pa.list_(pa.int64())),
                ],
                ["id", "n", "set_key", "bands", "close"],
            )

    return texts.mapInArrow(work, "id long, n long, set_key binary, bands array<long>, close array<long>")


def element_sets(texts: DataFrame, shingles: Shingles) -> DataFrame:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            sets = [shingles(t).view(np.int64) for t in batch["bytes"].to_pylist()]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "elements"])

    return texts.mapInArrow(work, "id long, elements array<long>")


def similar(shared, size_a, size_b, percent: int):
    """Whether two sets' Jaccard similarity reaches ``percent``, in whole numbers."""
    return 100 * shared >= percent * (size_a + size_b - shared)


def estimated(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose registers make the wanted similarity possible, and those of small sets."""
    least = percent / 100 - ESTIMATE_MARGIN

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                of = [
                    batch[c].flatten().to_numpy().view(np.uint16).reshape(-1, minhash.REGISTERS)
                    for c in ("bands_a", "bands_b")
                ]
                small = np.minimum(batch["n_a"].to_numpy(), batch["n_b"].to_numpy()) < LEAST_ESTIMATED
                keep = pa.array(small | (minhash.estimate(*of) >= least))
                yield batch.select(["a", "b"]).filter(keep)

    bands = classes.select("id", "n", "bands")
    return (
        pairs.join(bands.toDF("a", "n_a", "bands_a"), "a").join(bands.toDF("b", "n_b", "bands_b"), "b")
        .select("a", "b", "n_a", "n_b", "bands_a", "bands_b").mapInArrow(work, "a long, b long")
    )


def chunk_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the sets of one group of (id, component, elements).

    All intersection sizes come from one product of the sets' 0/1 rows. Only
    links that join different components are returned, at most one per row.
    """

    def work(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_numpy()
        sizes = group["n"].to_numpy()
        elements = group["elements"].combine_chunks().flatten().to_numpy()
        row = np.repeat(np.arange(len(ids)), sizes)
        _, column, seen = np.unique(elements, return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        row, column = row[shared], np.unique(column[shared], return_inverse=True)[1]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common = np.zeros((len(ids), len(ids)), np.float32)
        for start in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            lo, hi = np.searchsorted(column, (start, start + 4096))
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[lo:hi], column[lo:hi] - start] = 1
            common += has @ has.T
        linked = np.triu(similar(common.astype(np.int64), sizes[:, None], sizes[None, :], percent), 1)
        root = {c: c for c in group["component"].to_pylist()}

        def find(x: int) -> int:
            while root[x] != x:
                root[x] = x = root[root[x]]
            return x

        component, out = group["component"].to_pylist(), []
        linked &= np.asarray(component)[:, None] != np.asarray(component)[None, :]
        for i, j in zip(*np.nonzero(linked)):
            a, b = find(component[i]), find(component[j])
            if a != b:
                root[a] = b
                out.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([x for x, _ in out], pa.int64()), "b": pa.array([y for _, y in out], pa.int64())})

    return work


def link_sets(classes: DataFrame, texts: DataFrame, shingles: Shingles, percent: int) -> DataFrame:
    """(id, component) of all sets that are linked to another one.

    ``classes`` has one row (id, n, bands, close) per different set, ``texts`` the
    (id, bytes) they come from. Sets that share a band form a bucket, and so do
    small sets that differ by little:

    1. Each set is compared with the smallest id of its buckets, first by
       registers, then exactly. That links all but a few sets, and costs at
       most one pair per row, whatever the size of a bucket.
    2. Buckets whose other members are still in different components could
       hide a link. Their members are compared with each other in chunks of
       bounded size, which gives at most one link per row and chunk.
    """
    keys = classes.select("id", F.posexplode(F.concat("bands", "close")).alias("band", "key"))
    bands = keys.withColumn("band", F.least("band", F.lit(minhash.BANDS)))
    first = (
        bands.groupBy("band", "key").agg(F.min("id").alias("leader"), F.count("*").alias("members"))
        .where("members > 1").drop("members")
    )
    members = stored(bands.join(stored(first, "buckets"), ["band", "key"]).where("id <> leader"), "members")
    pairs = stored(members.select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct(), "pairs")

    wanted = stored(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")
    # The bitmap keeps texts that nothing shares a band with out of the shuffle.
    some = with_slots(texts, stored(slots_of(wanted, F.col("id")), "wanted-slots"), "wanted", F.col("id")).where("wanted")
    sets = stored(element_sets(some.select("id", "bytes").join(wanted, "id", "left_semi"), shingles), "sets")

    elements = sets.select("id", "elements")
    shared = F.size(F.array_intersect("elements_a", "elements_b")).cast("long")
    links = stored(
        stored(estimated(pairs, classes, percent), "candidates")
        .join(elements.toDF("a", "elements_a"), "a").join(elements.toDF("b", "elements_b"), "b")
        .where(similar(shared, F.size("elements_a"), F.size("elements_b"), percent)).select("a", "b"),
        "links",
    )
    found = connected_components(links)

    placed = members.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = (
        placed.groupBy("band", "key")
        .agg(F.min("id").alias("b"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low <> high").select("band", "key", "b")
    )
    families = connected_components(
        members.join(stored(mixed, "mixed"), ["band", "key"]).select(F.col("id").alias("a"), "b").distinct()
    ).withColumnRenamed("component", "family")
    chunks = stored(
        families.join(classes.select("id", "n"), "id").groupBy("family")
        .agg(F.ceil(F.greatest(F.sum("n") / CHUNK_ELEMENTS, F.count("*") / CHUNK_SETS)).cast("int").alias("chunks")),
        "families",
    )
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    blocks = (
        families.join(chunks, "family").join(found, "id", "left").join(sets, "id")
        .select("family", "id", F.coalesce("component", "id").alias("component"),
                F.size("elements").cast("long").alias("n"), "elements", own.alias("own"),
                F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("other"))
        .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other")
    )
    more = stored(blocks.groupBy("family", "low", "high").applyInArrow(chunk_links(percent), "a long, b long"), "more-links")
    return found if more.isEmpty() else connected_components(links.union(more))


@temporary_tables()
def near_duplicates(documents: DataFrame) -> DataFrame:
    """The near-duplicate group of every document.

    Two documents are linked if the Jaccard similarity of their sets of
    five-word shingles is 0.75 or more; a group is what links connect. Takes
    doc_id and text, ignores other columns, and returns one row per input row:
    doc_id, n_shingles, component_id (the smallest doc_id of the group) and
    kept (true for the document with that id).

    A text that is null or has no word has no shingles and stays a group of
    its own. Rows that repeat a doc_id count as one document, which has the
    links of all of them; a row without doc_id is linked with nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("bytes"))
    every = stored(sketches(texts, word_shingles), "sketches")
    classes = stored(
        every.where("n > 0 AND id IS NOT NULL").groupBy("set_key", "n")
        .agg(F.min("id").alias("id"), F.first("bands").alias("bands"), F.first("close").alias("close")),
        "classes",
    )
    linked = link_sets(classes, texts, word_shingles, SIMILAR_PERCENT)
    group = stored(
        classes.join(linked, "id", "left").select("set_key", F.coalesce("component", "id").alias("component_id")), "groups"
    )
    found = (
        every.join(group, "set_key", "left")
        .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
    return stored(found, "near-duplicates", lasting=True)
