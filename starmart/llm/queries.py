"""The text operators applied to whole tables of a data folder.

Each function takes (spark, data_dir), reads ``documents.parquet`` or
``embeddings.parquet`` there and returns the operator's complete result, with
digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from starmart.llm import (
    exact_dedup,
    filter_audit,
    language,
    line_dedup,
    mixing,
    near_dedup,
    nearest,
    packing,
    personal_data,
    substring_dedup,
    token_files,
    toxicity,
    vector_codes,
)
from starmart.session import work_path
from starmart.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 words that an earlier document has."""
    cleaned = substring_dedup.remove_repeated_passages(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near duplicates it belongs to."""
    return near_dedup.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with an equal text."""
    documents = read_table(spark, data_dir, "documents")
    digest = F.sha2(exact_dedup.normalised(F.col("text")), 256)
    return exact_dedup.exact_duplicates(documents.withColumn("text_sha256", digest), carry=["text_sha256"])


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents as token files and describes what is read back."""
    path = work_path(spark, "token-files")
    token_files.write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), end_id=2)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    found = language.identify_languages(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, a digest and a list of the personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda i: F.size(F.filter("base", lambda s: s["kind"] == i)).cast("long")
    return found.select(
        "doc_id",
        *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.KINDS)),
        F.sha2(personal_data.written(F.col("base")), 256).alias("base_sha256"),
        personal_data.written(F.array_sort(F.concat("base", "added"))).alias("spans"),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line, exactly or nearly."""
    cleaned = line_dedup.remove_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines_removed", F.sha2("text", 256).alias("text_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest.nearest_neighbours(vectors, F.col("vec_id") % 100 == 0, k=10)


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every vector, what it loses, and a digest of the codebooks."""
    codes, codebooks = vector_codes.compress_vectors(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.withColumn("codebooks_sha256", F.lit(digest))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from each language, for every order of the filters."""
    return filter_audit.audit_filters(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic."""
    found = toxicity.find_toxic(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return found.select("doc_id", "held_out", "score", "predicted")
