"""Text operators on ties, small sets, other scripts and clashing columns. All texts are made up by the tests."""

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from starmart.llm import exact_dedup, language, line_dedup, mixing, near_dedup, personal_data, token_files

SCHEMA = "doc_id long, text string, lang string"


def test_a_null_source_may_tie_with_another(spark):
    # Sources a (weight 1) and null (weight 2) fill up at the same level.
    docs = spark.createDataFrame([(i, "w " * 10, "a" if i < 10 else None) for i in range(30)], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs)
    assert got.columns[:5] == ["doc_id", "size", "source_size", "target", "taken"]
    assert {(r.source, r.target) for r in got.collect()} == {("a", 100.0), (None, 200.0)}


def test_targets_match_a_plain_computation(spark):
    rng = random.Random(4)
    for _ in range(4):
        sizes = {name: rng.choice([0, 5, 50, 500, 5000]) for name in ["a", "b", "c", "d", "e", None][: rng.randint(2, 6)] + [None]}
        names = sorted((n for n in sizes if n is not None)) + [None]
        weight = {n: i % 3 + 1 for i, n in enumerate(names)}
        target, open_, left = {}, set(names), float(sum(sizes.values()))
        while True:
            share = {n: left * weight[n] / sum(weight[m] for m in open_) for n in open_}
            full = {n for n in open_ if share[n] > 3 * sizes[n]}
            if not full:
                break
            target.update({n: 3.0 * sizes[n] for n in full})
            left, open_ = left - sum(3 * sizes[n] for n in full), open_ - full
        target.update(share)
        table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
        assert {r.source: r.target for r in mixing.source_targets(table).collect()} == pytest.approx(target)


def test_very_short_texts_at_the_threshold_are_linked(spark):
    # 7 and 8 words have 3 and 4 shingles, of which they share 3: exactly 75%.
    rows = []
    for i in range(15_000):
        words = [f"w{i}x{k}" for k in range(8)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:7]))]
    got = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(8))
    assert got.where("component_id <> doc_id - doc_id % 2").count() == 0


def test_texts_without_a_copy_are_spread_over_tasks(spark):
    docs = spark.createDataFrame([(i, f"text {i}" if i % 50 else "copy") for i in range(5000)], "doc_id long, text string").repartition(8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_dedup.exact_duplicates(docs)
        largest = found.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert largest < 2500 and found.where("kept").count() == 4901


def test_similar_lines_in_other_scripts(spark):
    # 40 characters with one change at the end: 35 of 37 shingles are shared. Two changes in the middle leave too few.
    line = "".join(random.Random(1).choices([chr(c) for c in range(0x4E00, 0x4E80)], k=40))
    rows = [(1, line), (2, line[:-1] + "x"), (3, line[:12] + "x" + line[13:28] + "y" + line[29:]), (4, "äöü"), (5, "äöüß"), (6, "äöü")]
    got = {r.doc_id: r.n_lines_removed for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0, 5: 0, 6: 1}


def test_any_block_of_a_chunk_can_be_read_by_itself():
    ids = os.urandom(4 * (2 * token_files.BLOCK + 100))
    planes = token_files.to_planes(ids)
    size = 4 * token_files.BLOCK
    assert [token_files.from_planes(planes[4 * i : 4 * i + 4]) for i in range(3)] == [ids[:size], ids[size : 2 * size], ids[2 * size :]]


def test_language_columns_do_not_replace_those_of_the_documents(spark):
    import corpus_pipeline

    rows = [(i, "thar owen ingle " * 5, "x", 7, b"b", "mine", 80) for i in range(40)] + [(100, "12 34 !", "x", 8, b"c", "gone", 7)]
    schema = "doc_id long, text string, lang string, score int, _bytes binary, held_out string, n_chars int"
    docs = spark.createDataFrame(rows, schema)
    kept = corpus_pipeline.keep_known_languages(spark, docs, None)
    assert kept.schema == docs.schema
    assert sorted(map(tuple, kept.collect())) == sorted(rows[:-1])
    found = language.identify_languages(docs)
    assert found.columns == ["doc_id", "text", "lang", "_bytes", "n_chars", "held_out", "lang_pred", "score", "bits_per_byte"]
    assert language.identify_languages(docs.limit(0)).count() == 0


def test_the_line_stage_counts_characters_anew(spark):
    import corpus_pipeline

    line = "a line of words that two documents share"
    docs = spark.createDataFrame([(1, line, 40), (2, f"own\n{line}", 44), (3, "untouched", 5)], "doc_id long, text string, n_chars long")
    got = corpus_pipeline.drop_repeated_lines(spark, docs, None)
    assert sorted(map(tuple, got.collect())) == [(1, line, 40), (2, "own", 3), (3, "untouched", 5)]


def test_accepted_spans_beyond_the_base_patterns(spark):
    # Made-up numbers: written in national form after a cue, or as parts of order numbers and code.
    rng = random.Random(6)
    number = lambda first: f"{rng.choice(first)}{rng.randint(10, 99)}-{rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
    rows, real = [], set()
    for i in range(400):
        if i % 2:
            text = f"Please call {number('23456789')} or phone +1 ({rng.randint(201, 989)}) 555-{rng.randint(1000, 9999)} today"
            real.add(i)
        else:
            text = f"The parcel with ref #{number('01')} left, and order {number('01')} is next"
        rows.append((i, text))
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i for i, r in got.items() if r.added} == real
    texts = dict(rows)
    assert all(texts[i][s.start : s.end].count("-") == 2 and texts[i][: s.start].endswith("call ") for i in real for s in got[i].added)


def test_time_grows_with_the_text_only(spark):
    # A megabyte of short numbers, and one of addresses.
    rows = [(1, "17 4 2025 " * 100_000), (2, "a.b@example.org " * 60_000), (3, "1.2.3.4 " * 60_000)]
    start = time.monotonic()
    got = {r.doc_id: r.base for r in personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()}
    assert time.monotonic() - start < 60
    assert {i: len(b) for i, b in got.items()} == {1: 0, 2: 60_000, 3: 60_000}
    assert (got[2][-1].start, got[2][-1].end) == (59_999 * 16, 59_999 * 16 + 15)


def test_one_row_of_repeated_documents_stays_and_no_text_vanishes(spark):
    import corpus_pipeline

    text = lambda seed: " ".join(random.Random(seed).choices("ka lo mi re su ta vo ne pi du".split(), k=60))
    # 5 stands for two texts, of which one is a copy of 3's; 7 was loaded twice.
    rows = [(3, text(1)), (5, text(1)), (5, text(2)), (7, text(3)), (7, text(3)), (8, text(4)), (None, text(4)), (None, text(4))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, None).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[0], rows[2], rows[3], rows[5], rows[6], rows[7]], key=str)
