"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns them with the columns of ``documents``; the
last one returns the packing. ``run`` writes the result of every stage to the
shared checkpoint folder before the next one reads it, so a lost executor
never repeats an earlier stage.

    from corpus_pipeline import run
    run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/packed")

Packing needs the folder of the public tokenizers in TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import language, line_dedup, mixing, near_dedup, packing
from starmart.llm.queries import tokenizer_file
from starmart.llm.tables import stored
from starmart.llm.words import WORD
from starmart.sources.tables import read_table

# A text that no language's model codes in fewer bits than it has is in none of them.
PLAIN_BITS = 8.0


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; text without letters goes."""
    known = (F.col("lang_pred") != language.UNKNOWN) & (F.col("bits_per_byte") < PLAIN_BITS)
    return language.identified_rows(docs).where(known).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every document without lines that repeat an earlier one; one that has no word left goes."""
    kept = line_dedup.remove_repeated_lines(docs).where(F.col("text").rlike(WORD))
    if "n_chars" in docs.columns:
        shorter = F.when(F.col("n_lines_removed") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
        kept = kept.withColumn("n_chars", shorter.cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def with_own_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with an id for each different row in ``_own_id``; of equal texts under one doc_id, one row.

    That id is the doc_id, or a hash above all usual ids where rows repeat a doc_id.
    """
    repeated = stored(docs.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    own = docs.withColumn("_own_id", F.col("doc_id").cast("long"))
    if repeated.isEmpty():
        return own
    hashed = F.lit(1 << 62) + F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2)
    several = own.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).withColumn("_own_id", hashed)
    return own.join(repeated, "doc_id", "left_anti").unionByName(several)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id.

    Rows that repeat a doc_id with different texts are documents of their own,
    and give way to those with a doc_id for themselves.
    """
    rows = with_own_ids(docs)
    found = near_dedup.near_duplicates(rows.select(F.col("_own_id").alias("doc_id"), "text"))
    # Far fewer go than stay, and a short list of them spares the texts a shuffle.
    gone = stored(found.where("NOT kept AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_own_id")), "gone")
    return rows.join(gone, "_own_id", "left_anti").select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the weights of their sources ask for: not at all, once or repeated.

    Rows that repeat a doc_id all get the most copies that one of them has; a
    row without doc_id stays once.
    """
    copies = mixing.mix_sources(docs).where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("copies").alias("_copies"))
    times = F.array_repeat(F.lit(1), F.when(F.col("doc_id").isNull(), 1).otherwise(F.col("_copies").cast("int")))
    mixed = docs.join(stored(copies, "copies"), "doc_id", "left")
    return mixed.select(*docs.columns, F.explode(times).alias("_copy")).drop("_copy")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 1024."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("mixing", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in turn, applied to the ``documents`` table of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
