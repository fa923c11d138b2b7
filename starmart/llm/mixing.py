"""Mixing sources to target weights by systematic sampling, inside Spark's own expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from starmart.llm.tables import stored, temporary_tables
from starmart.llm.words import word_count

# Weights of the sources in order, repeating.
WEIGHTS = (1, 2, 3)
# No source gives more than this many times its size.
MOST_COPIES = 3
# Documents of a source are ordered in strips of about equal size, and each
# strip in as many slots, so that one source can be numbered by many tasks.
STRIPS_PER_DOUBLING = 16
SLOTS = 256
# Random starts that are tried for each source.
STARTS = 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words each source should give, from (source, source_size).

    All sizes are shared out by weight. A source stops at MOST_COPIES times
    its size, and what it leaves is shared by the others, again by weight: that
    is one level, words per weight, up to which every source is filled.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*map(F.lit, WEIGHTS))
    most = F.col("source_size") * F.lit(float(MOST_COPIES))
    weighed = sizes.withColumn("weight", F.element_at(weights, F.pmod(rank - 1, F.lit(len(WEIGHTS))) + 1)).withColumn("most", most)
    full_at = (F.col("most") / F.col("weight")).alias("full_at")
    order = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after)
    levels = weighed.select("*", full_at).withColumn("level", level)
    # Sources before the first one that holds its share are full.
    chosen = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", F.isnull("source"), "source", "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size",
        F.least("most", F.coalesce(chosen, F.col("full_at")) * F.col("weight")).alias("target"),
    )


def systematic_copies(expected: Column, before: Column, offset: Column) -> Column:
    """How many whole numbers lie between the running totals before and after a document."""
    copies = F.floor(offset + expected * (before + 1)) - F.floor(offset + expected * before)
    return F.least(copies, F.ceil(expected)).cast("long")


@temporary_tables()
def mix_sources(documents: DataFrame, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words. Every document of a source is
    expected target / source_size times. Running totals of that expectation,
    from a random start, give a copy at each whole number they cross. Totals
    run from small to large documents, so that a source's words come near its
    target and not only its number of documents.

    Takes doc_id, text and source, ignores other columns, and returns one row
    per input row: doc_id, size, source_size, target (of its source), taken
    (copies * size), copies and source. Rows that repeat a doc_id count one by one. Null texts have size 0; null sources form
    a source of their own, the last. The same input and seed give the same mix.
    """
    sized = stored(
        documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes"
    ).withColumns({
        "strip": F.floor(F.log2(F.col("size") + 1) * STRIPS_PER_DOUBLING).cast("int"),
        "slot": F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(SLOTS)).cast("int"),
        # Joins need a value where source is null; the flag keeps it apart from "".
        "name": F.coalesce("source", F.lit("")),
        "unnamed": F.isnull("source"),
    })
    place = ["name", "unnamed", "strip", "slot"]
    counts = stored(sized.groupBy(*place).agg(F.count("*").alias("docs"), F.sum("size").alias("words")), "strips")
    name = F.when(~F.col("unnamed"), F.col("name")).alias("source")
    targets = source_targets(counts.groupBy("name", "unnamed").agg(F.sum("words").alias("source_size")).select(name, "source_size"))
    ahead = Window.partitionBy("name", "unnamed").orderBy("strip", "slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        counts.select(*place, F.coalesce(F.sum("docs").over(ahead), F.lit(0)).alias("ahead"))
        .join(targets.select(F.coalesce("source", F.lit("")).alias("name"), F.isnull("source").alias("unnamed"), "source_size", "target"),
              ["name", "unnamed"])
    )
    within = Window.partitionBy(*place).orderBy("size", F.xxhash64("doc_id", F.lit(seed)), "doc_id")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    ranked = stored(
        sized.withColumn("row", F.row_number().over(within)).join(stored(starts, "starts"), place)
        .select("doc_id", "name", "unnamed", "size", "source_size", "target", expected.alias("expected"),
                (F.col("ahead") + F.col("row") - 1).alias("before")),
        "ranked",
    )
    offset = lambda i: F.pmod(F.xxhash64("name", "unnamed", F.lit(seed), F.lit(i)), F.lit(1_000_003)) / 1_000_003
    copies = lambda start: systematic_copies(F.col("expected"), F.col("before"), start)
    # Of several random starts, the one whose words come nearest to the target.
    tries = ranked.groupBy("name", "unnamed", "target").agg(*(F.sum(copies(offset(i)) * F.col("size")).alias(f"taken_{i}") for i in range(STARTS)))
    misses = F.array(*(F.struct(F.abs(F.col(f"taken_{i}") - F.col("target")).alias("miss"), offset(i).alias("start")) for i in range(STARTS)))
    chosen = tries.select("name", "unnamed", F.array_min(misses)["start"].alias("start"))
    mix = (
        ranked.join(stored(chosen, "starts"), ["name", "unnamed"]).withColumn("copies", copies(F.col("start")))
        .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies",
                F.when(~F.col("unnamed"), F.col("name")).alias("source"))
    )
    return stored(mix, "mix", lasting=True)
