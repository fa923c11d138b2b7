"""Removing lines that repeat, exactly or nearly, anywhere in the corpus.

Lines are compared as sets of five-character shingles. MinHash signatures of
these sets are cut into bands; lines that share a band form a bucket. Each is
first compared with the leader of its buckets, which finds most links at the
cost of one pair per line and band; then the members of those buckets that
still hold several components are compared with each other. Links between
similar lines and equal lines form components, of which the first line in the
corpus stays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from starmart.llm.components import connected_components
from starmart.llm.near_dedup import chunk_links, similar
from starmart.llm.tables import pieces, stored, temporary_tables, utf8
from starmart.llm.words import mix, run_hashes

# Characters of a shingle.
SHINGLE = 5
SIMILAR_PERCENT = 85
# Two lines of similarity s share one of 12 bands of 6 with 1-(1-s**6)**12:
# 0.997 at the threshold, 0.9999 from 0.9 on. Shorter bands would also bring
# together lines that have only their language in common.
BANDS = 12
BAND_ROWS = 6
# Slots of the bitmap that tells which lines need an exact comparison.
SLOT_BITS = 24
# Bytes and lines that one comparison task holds of each of its two chunks.
CHUNK_BYTES = 500_000
CHUNK_LINES = 1_000
# So few lines are compared faster pair by pair than as a matrix.
FEW_LINES = 12
# Shingle sets and compared pairs that a task remembers.
REMEMBERED_SETS = 32
REMEMBERED_PAIRS = 1_000
# Lines that are hashed together: their numbers fit the processor's cache.
HASHED_LINES = 1_000

# Bytes that go on with a UTF-8 character.
_CONTINUING = bytes(range(0x80, 0xC0))
_BUCKETS = BANDS * BAND_ROWS
_BORROW = np.argsort(np.random.default_rng(7).random((_BUCKETS, _BUCKETS)), axis=1)
_BAND_SALT = mix(np.arange(1, BANDS + 1, dtype=np.uint64))


def line_ids(lines: list[bytes]) -> np.ndarray:
    """64-bit hashes that stand for lines; equal lines have equal ids."""
    return np.fromiter(map(xxh3_64_intdigest, lines), np.uint64, len(lines)).view(np.int64)


def padded(line: bytes) -> bytes:
    """The line, filled up with zeros if it has fewer characters than a shingle."""
    if len(line) >= 4 * SHINGLE:
        return line
    return line + b"\0" * (SHINGLE - len(line.translate(None, _CONTINUING)))


def characters(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 characters of all lines as numbers, and how many each line has."""
    data = np.frombuffer(b"".join(lines), np.uint8)
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    if not (data >= 0x80).any():
        return data.astype(np.uint64), sizes
    starts = (data & 0xC0) != 0x80
    first = np.cumsum(sizes) - sizes
    starts[first] = True
    at = np.flatnonzero(starts)
    length = np.diff(at, append=len(data))
    codes = data[at].astype(np.uint64)
    for k in range(1, 4):
        longer = np.flatnonzero(length > k)
        codes[longer] |= data[at[longer] + k].astype(np.uint64) << np.uint64(8 * k)
    return codes, np.add.reduceat(starts.astype(np.int64), first)


def shingle_hashes(lines: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of all lines, and their lines' numbers."""
    codes, counts = characters([padded(x) for x in lines])
    sizes = counts - SHINGLE + 1
    line = np.repeat(np.arange(len(lines)), sizes)
    # Runs that reach into the next line are left out.
    starts = np.cumsum(counts) - counts
    at = np.arange(len(line)) - np.repeat(np.cumsum(sizes) - sizes - starts, sizes)
    return run_hashes(codes, SHINGLE)[at], line


def band_keys(lines: list[bytes]) -> np.ndarray:
    """MinHash band keys, a row for each line."""
    hashes, line = shingle_hashes(lines)
    bucket = ((hashes >> np.uint64(32)) * np.uint64(_BUCKETS) >> np.uint64(32)).astype(np.int64)
    least = np.full(len(lines) * _BUCKETS, 0xFFFFFFFF, np.uint32)
    np.minimum.at(least, line * _BUCKETS + bucket, hashes.astype(np.uint32))
    least = least.reshape(-1, _BUCKETS)
    # Buckets without a shingle borrow from others in an order of their own.
    empty_line, empty = np.nonzero(least == 0xFFFFFFFF)
    signature = least.copy()
    for turn in range(_BUCKETS):
        if not len(empty):
            break
        lent = least[empty_line, _BORROW[empty, turn]]
        signature[empty_line, empty] = lent
        missing = lent == 0xFFFFFFFF
        empty_line, empty = empty_line[missing], empty[missing]
    rows = signature.astype(np.uint64).reshape(-1, BANDS, BAND_ROWS)
    key = np.zeros(rows.shape[:2], np.uint64) + _BAND_SALT
    for r in range(BAND_ROWS):
        key = mix(key ^ rows[:, :, r])
    return key.view(np.int64)


def _different_lines(batch: pa.RecordBatch) -> list[bytes]:
    lines = {line for text in batch["bytes"].to_pylist() for line in text.split(b"\n")}
    return [line for line in lines if line.strip()]


def bucket_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, id, leader): the band buckets of lines.

    Of the lines of a batch in one bucket only the one with the smallest id is
    sent there, without a leader. The others get it as their leader at once.
    """
    for batch in batches:
        ids_parts, keys_parts = [], []
        for piece in pieces([batch]):
            lines = _different_lines(piece)
            if lines:
                ids_parts.append(line_ids(lines))
                keys_parts += [band_keys(lines[i : i + HASHED_LINES]) for i in range(0, len(lines), HASHED_LINES)]
        if not ids_parts:
            continue
        ids = np.repeat(np.concatenate(ids_parts), BANDS)
        keys = np.concatenate(keys_parts).ravel()
        order = np.lexsort((ids, keys))
        ids, keys = ids[order], keys[order]
        new = np.append(True, keys[1:] != keys[:-1])
        leader = ids[np.maximum.accumulate(np.where(new, np.arange(len(ids)), 0))]
        other = ~new & (ids != leader)
        # Pairs are spread by their own hash: they only pass through.
        pairs = np.unique(np.stack([ids[other], leader[other]], axis=1), axis=0)
        key = np.concatenate([keys[new], mix(pairs.view(np.uint64).sum(1)).view(np.int64)])
        none = np.concatenate([np.ones(new.sum(), bool), np.zeros(len(pairs), bool)])
        yield pa.record_batch(
            [pa.array(key), pa.array(np.concatenate([ids[new], pairs[:, 0]])),
             pa.array(np.concatenate([ids[new], pairs[:, 1]]), mask=none)],
            ["key", "id", "leader"],
        )


def bucket_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs (a, b) of each line with the first one of its bucket, from rows sorted by key and id."""
    last_key, last_leader = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys, ids = batch["key"].to_numpy(), batch["id"].to_numpy()
        given = batch["leader"].is_valid().to_numpy(zero_copy_only=False)
        bucket = np.flatnonzero(~given)
        a, b = [ids[given]], [batch["leader"].drop_null().to_numpy()]
        if len(bucket):
            keys, ids = keys[bucket], ids[bucket]
            new = np.append(last_key is None or keys[0] != last_key, keys[1:] != keys[:-1])
            at = np.maximum.accumulate(np.where(new, np.arange(len(ids)), -1))
            leader = np.where(at < 0, last_leader, ids[at])
            other = ids != leader
            a.append(ids[other])
            b.append(leader[other])
            last_key, last_leader = keys[-1], leader[-1]
        pairs = np.sort(np.stack([np.concatenate(a), np.concatenate(b)], axis=1), axis=1)
        pairs = np.unique(pairs, axis=0)
        yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])


def wanted_lines(slots: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(id, line) of the lines whose id falls into one of the slots."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = _different_lines(batch)
            ids = line_ids(lines)
            chosen = np.flatnonzero(slots[ids.view(np.uint64) >> np.uint64(64 - SLOT_BITS)])
            yield pa.record_batch([pa.array(ids[chosen]), pa.array([lines[i] for i in chosen], pa.binary())], ["id", "line"])

    return work


def shingles(line: bytes) -> set[str]:
    text = padded(line).decode("utf-8", "replace")
    return set(map("".join, zip(*(text[i:] for i in range(SHINGLE)))))


def line_comparison() -> Callable[[bytes, bytes], bool]:
    """Tells whether two lines are similar.

    It remembers the last few shingle sets and answers: rows are sorted so that
    the same lines come up soon after each other.
    """
    known = lru_cache(maxsize=REMEMBERED_SETS)(shingles)

    def alike(one: bytes, other: bytes) -> bool:
        x, y = known(one), known(other)
        return similar(len(x & y), len(x), len(y), SIMILAR_PERCENT)

    return lru_cache(maxsize=REMEMBERED_PAIRS)(alike)


def similar_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose shingle sets are similar enough."""
    alike = line_comparison()
    for batch in batches:
        keep = list(map(alike, batch["line_a"].to_pylist(), batch["line_b"].to_pylist()))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def line_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, id, component, size): the band buckets of different lines, all members included."""
    for batch in pieces(batches):
        if batch.num_rows:
            keys = band_keys(batch["line"].to_pylist()).ravel()
            each = pa.array(np.repeat(np.arange(batch.num_rows), BANDS))
            yield pa.record_batch(
                [pa.array(keys), *(batch[c].take(each) for c in ("id", "component", "size"))], ["key", "id", "component", "size"]
            )


def links_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between different components among the lines of each (key, low, high), whose rows are neighbours."""
    compare = chunk_links(SIMILAR_PERCENT)
    alike = line_comparison()

    def links_of_few(rows: pa.Table) -> pa.Table:
        lines = sorted(zip(rows["id"].to_pylist(), rows["component"].to_pylist(), rows["line"].to_pylist()))
        found = [(a, b) for (a, one, x), (b, other, y) in combinations(lines, 2) if one != other and alike(x, y)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    def links_of_many(rows: pa.Table) -> pa.Table:
        packed, line = shingle_hashes(rows["line"].to_pylist())
        order = np.lexsort((packed, line))
        packed, line = packed[order], line[order]
        new = np.append(True, (packed[1:] != packed[:-1]) | (line[1:] != line[:-1]))
        sizes = np.bincount(line[new], minlength=rows.num_rows)
        elements = pa.LargeListArray.from_arrays(np.append(0, np.cumsum(sizes)), pa.array(packed[new].view(np.int64)))
        return compare(pa.table({"id": rows["id"], "component": rows["component"], "n": sizes, "elements": elements}))

    def links(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        rows = pa.Table.from_batches(held)
        return (links_of_few if rows.num_rows <= FEW_LINES else links_of_many)(rows).to_batches()

    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group = np.stack([batch[c].to_numpy() for c in ("key", "low", "high")], axis=1)
        starts = [0, *(np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            this = tuple(group[start].tolist())
            if held and this != last:
                yield from links(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = this
    if held:
        yield from links(held)


def links_within_buckets(lines: DataFrame, linked: DataFrame) -> DataFrame:
    """(a, b): links between lines of one bucket that ``linked`` has in different components.

    ``lines`` has (id, line) of all lines that share a bucket. Only buckets of
    three or more lines can hide a link: two were compared with each other.
    The members of a bucket are compared in pairs of chunks of bounded size,
    and of buckets with the same members only one is looked at.
    """
    placed = lines.join(linked, "id", "left").select(
        "id", "line", F.coalesce("component", "id").alias("component"), F.octet_length("line").cast("long").alias("size")
    )
    members = stored(placed.mapInArrow(line_buckets, "key long, id long, component long, size long"), "line-members")
    mixed = (
        members.groupBy("key")
        .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor("id").alias("ids"),
             F.min("component").alias("low"), F.max("component").alias("high"), F.min("id").alias("first"))
        .where("n > 2 AND low <> high")
        .groupBy("n", "size", "ids").agg(F.min("key").alias("key"), F.min("first").alias("first"))
        .select("key", "first", F.ceil(F.greatest(F.col("size") / CHUNK_BYTES, F.col("n") / CHUNK_LINES)).cast("int").alias("chunks"))
    )
    own = F.pmod(F.xxhash64("id"), "chunks").cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    chunks = (
        members.join(stored(mixed, "mixed-buckets"), "key").select("first", "key", "id", "component", own.alias("own"), other.alias("other"))
        .select("first", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "id", "component")
    )
    # A line is in one bucket for each band. Those buckets that share their first
    # line share most others too, and are compared one after another.
    near = ["first", "low", "high"]
    return (
        chunks.join(lines, "id").select(*near, "key", "id", "component", "line")
        .repartition(*near).sortWithinPartitions(*near, "key").mapInArrow(links_in_chunks, "a long, b long")
    )


def line_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, doc_id, line) of every line that isn't blank."""
    for batch in batches:
        docs, places, lines = [], [], []
        for doc_id, text in zip(batch["id"].to_pylist(), batch["bytes"].to_pylist()):
            for place, line in enumerate(text.split(b"\n")):
                if line.strip():
                    docs.append(doc_id)
                    places.append(place)
                    lines.append(line)
        yield pa.record_batch([pa.array(line_ids(lines)), pa.array(docs, pa.int64()), pa.array(places, pa.int32())], ["id", "doc_id", "line"])


def repeated_lines(texts: DataFrame) -> DataFrame:
    """(doc_id, line) of every line that has an equal or similar one before it.

    ``texts`` has id and bytes; the order of lines is by document id, then by
    place in the document.
    """
    pairs = stored(
        texts.mapInArrow(bucket_rows, "key long, id long, leader long")
        .repartition("key").sortWithinPartitions("key", "id").mapInArrow(bucket_pairs, "a long, b long").distinct(),
        "line-pairs",
    )
    ends = pairs.select(F.col("a").alias("id")).union(pairs.select("b"))
    slots = np.zeros(1 << SLOT_BITS, bool)
    slot = F.shiftrightunsigned("id", 64 - SLOT_BITS) + 1
    # A fixed number of bits, however many lines there are.
    for row in (
        ends.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect()
    ):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8), bitorder="little")
        start = (row.bucket - 1) * len(bits)
        slots[start : start + len(bits)] = bits
    lines = texts.mapInArrow(wanted_lines(slots), "id long, line binary").join(ends.distinct(), "id", "left_semi")
    lines = stored(lines.groupBy("id").agg(F.first("line").alias("line")), "lines")
    links = stored(
        pairs.join(lines.toDF("a", "line_a"), "a").join(lines.toDF("b", "line_b"), "b")
        .select("a", "b", "line_a", "line_b").mapInArrow(similar_lines, "a long, b long"),
        "line-links",
    )
    linked = connected_components(links)
    more = stored(links_within_buckets(lines, linked), "more-line-links")
    if not more.isEmpty():
        linked = connected_components(links.union(more))

    places = stored(texts.mapInArrow(line_places, "id long, doc_id long, line int"), "places")
    place = F.struct("doc_id", "line")
    firsts = places.groupBy("id").agg(F.count("*").alias("n"), F.min(place).alias("first")).join(linked, "id", "left")
    groups = firsts.where("n > 1 OR component IS NOT NULL").withColumn("component", F.coalesce("component", "id"))
    groups = stored(groups.select("id", "component", "first"), "line-groups")
    stays = groups.groupBy("component").agg(F.min("first").alias("stays"))
    stays = stored(groups.join(stays, "component").select("id", "stays"), "staying")
    return places.join(stays, "id").where(place != F.col("stays")).select("doc_id", "line")


def without_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text column of each row without the lines in its list ``_lines``."""
    for batch in pieces(batches):
        texts, removed = [], []
        for text, drop in zip(batch["text"].to_pylist(), batch["_lines"].to_pylist()):
            if drop:
                gone = set(drop)
                text = "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)
            texts.append(text)
            removed.append(len(drop or ()))
        names = [n for n in batch.schema.names if n != "_lines"]
        columns = [pa.array(texts, pa.string()) if n == "text" else batch[n] for n in names]
        yield pa.record_batch([*columns, pa.array(removed, pa.int64())], [*names, "n_lines_removed"])


@temporary_tables()
def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """Every document without lines that repeat an earlier line of the corpus.

    Lines are similar if the Jaccard similarity of their sets of five-character
    shingles is 0.85 or more. Of lines that such links or equality connect,
    the first one stays: that of the smallest doc_id, there the topmost. Blank
    lines are left alone.

    Returns all columns of ``documents``, with text changed, and
    n_lines_removed (replacing a column of that name). A null text stays null.
    A row without doc_id is left alone. Rows that repeat a doc_id are expected
    to repeat the text: each loses the same lines.
    """
    texts = documents.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("id"), utf8(F.col("text")).alias("bytes"))
    dropped = stored(repeated_lines(texts), "repeated-lines", lasting=True).groupBy("doc_id").agg(F.collect_set("line").alias("_lines"))
    rows = documents.drop("n_lines_removed")
    joined = rows.join(dropped, "doc_id", "left").select(*rows.columns, "_lines")
    return joined.mapInArrow(without_lines, StructType([*rows.schema.fields, StructField("n_lines_removed", LongType())]))
