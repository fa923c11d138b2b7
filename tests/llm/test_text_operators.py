"""Text operators against brute force, round trips and held-out accuracy.

All texts are made up by the tests.
"""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starmart.llm import (
    exact_dedup, language, line_dedup, mixing, near_dedup, nearest, packing, personal_data, substring_dedup, token_files,
)
from starmart.llm.tables import stored, temporary_tables
from starmart.llm.tokens import TextEncoder

WORDS = [a + b for a in "ka lo mi re su ta vo ne pi du".split() for b in "n r s t l m".split()]


def made_up(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def with_changes(text: str, every: int) -> str:
    return " ".join("zz" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


SHARED = made_up(1, 70)
TEXTS = [
    None, "", " \n\t ", "one", "One", "One two three", SHARED, SHARED, f"{made_up(2, 40)} {SHARED} {made_up(3, 5)}",
    f"{SHARED[:200]}\u2003{made_up(4, 60)}", *(with_changes(made_up(5, 400), n) for n in (1000, 60, 40, 25, 12)),
    made_up(6, 30_000), "a " * 500, "a " * 300, "É " + SHARED, "é " + SHARED,
]
ROWS = [(i * 3 + 1, t, "x", f"s{i % 4}" if i % 5 else None) for i, t in enumerate(TEXTS)]
SCHEMA = "doc_id long, text string, kept string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode())


def test_repeated_passages_match_brute_force(docs, nothing):
    first, expected = {}, {}
    for doc_id, text, *_ in ROWS:
        w = words(text)
        gone = set()
        for i in range(len(w) - 49):
            if first.setdefault(tuple(w[i : i + 50]), doc_id) < doc_id:
                gone.update(range(i, i + 50))
        expected[doc_id] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in substring_dedup.remove_repeated_passages(docs).collect()}
    assert got == expected
    assert substring_dedup.remove_repeated_passages(nothing).count() == 0


def test_passages_travel_as_eight_bytes_a_window():
    text = made_up(1, 1_000).encode()
    batch = pa.record_batch([pa.array([1]), pa.array([text], pa.binary())], ["id", "bytes"])
    runs, = substring_dedup.packed_runs(np.zeros(1 << substring_dedup.SLOT_BITS, bool))(iter([batch]))
    assert runs.num_rows > 10
    assert sum(map(len, runs.column(4).to_pylist())) == 8 * (len(text.split()) - 49)


def test_near_duplicates_match_brute_force(docs, nothing):
    sets = {}
    for doc_id, text, *_ in ROWS:
        w = words(text and re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], i == group[i]) for i, s in sets.items()}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_exact_duplicates(docs, nothing):
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    same = lambda text: [i for i, t, *_ in ROWS if lower(t) == lower(text)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert got == {i: (max(same(t)), len(same(t)), i == max(same(t))) for i, t, *_ in ROWS}
    assert exact_dedup.exact_duplicates(nothing).count() == 0


def test_mix_reaches_its_targets(spark, nothing):
    sizes = {"a": 4_000, "b": 300, "c": 900, None: 2_000}
    rows = [(zlib.crc32(f"{s} {i}".encode()), made_up(i, 1 + i % 37), s) for s, n in sizes.items() for i in range(n // 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    of = lambda s: [r for r in got if r.source == s]
    total = sum(r.size for r in got)
    assert total == sum(len(t.split()) for _, t, _ in rows)
    assert sum(of(s)[0].target for s in sizes) == pytest.approx(total)
    for s in sizes:
        assert of(s)[0].target <= 3 * of(s)[0].source_size + 1e-6
        assert sum(r.taken for r in of(s)) == pytest.approx(of(s)[0].target, rel=0.02)
    # b and c are too small for their shares of 2/7 and 3/7 and give three times what they have.
    assert of("b")[0].target == 3 * of("b")[0].source_size
    assert max(r.copies for r in got) <= 3
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str)
    assert mixing.mix_sources(nothing).count() == 0


def test_personal_data_spans(spark, nothing):
    texts = {
        1: "write to jo.d+x@mail.example.org, or a@b.c_d@e.fg; 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8",
        2: "card 4111 1111 1111 1111 and 4111-1111-1111-1112; tel +1 (212) 555-0100. \U0001F600 +49 30 12",
        3: None, 4: "", 5: "1" * 60_000 + " " + "a" * 60_000 + "@" + ".b" * 3_000,
    }
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
             "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def good(kind, value):
        digits = [int(c) for c in value if c.isdigit()]
        if kind == "ip":
            return all(int(p) <= 255 for p in value.split("."))
        if kind == "card":
            return 14 <= len(digits) <= 19 and sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1])) % 10 == 0
        return kind == "email" or 10 <= len(digits) <= 15

    for i in (1, 2, 3, 4):
        expected = sorted((m.start(), k, m.end()) for k, kind in enumerate(plain) for m in re.finditer(plain[kind], texts[i] or "") if good(kind, m[0]))
        assert [tuple(s) for s in got[i].base] == expected
    assert [s.kind for s in got[5].base] == []
    assert personal_data.find_personal_data(nothing).count() == 0


def test_similar_lines_stay_once(spark, nothing):
    line = made_up(8, 30)
    rows = [(2, f"{line}\n\nown words here\n{line}"), (1, f"first\n{line[:-1]}x"), (3, None), (4, ""), (5, f"first\n{made_up(9, 30)}")]
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: rows[1][1], 2: "\nown words here", 3: None, 4: "", 5: made_up(9, 30)}
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def test_similar_template_lines_match_brute_force(spark, monkeypatch):
    # Made-up lines of one wording with three changing parts: most share buckets with lines they are not similar to.
    random_ = random.Random(11)
    parts = ["".join(random_.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(30)]
    lines = sorted({
        "the parcel with order number {} was handed over to the carrier {} and should arrive at the shop {} by noon on the next day".format(
            *random_.choices(parts, k=3)
        )
        for _ in range(400)
    })
    random_.shuffle(lines)
    sets = [{line[i : i + 5] for i in range(len(line) - 4)} for line in lines]
    group = list(range(len(lines)))
    for a in range(len(lines)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if group[a] != group[b] and 100 * shared >= 85 * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string").repartition(3)
    monkeypatch.setattr(line_dedup, "CHUNK_LINES", 40)  # so that large buckets take several chunks
    got = {r.doc_id for r in line_dedup.remove_repeated_lines(table).collect() if r.n_lines_removed == 0}
    assert got == {i for i, g in enumerate(group) if i == g}


def test_nearest_neighbours_match_brute_force(spark):
    random_ = np.random.default_rng(3)
    vectors = np.repeat(random_.normal(size=(150, 24)), 2, axis=0).astype(np.float32)
    odd = [(1000, None), (1001, [0.0] * 24), (1002, [float("nan")] * 24), (1003, [None] * 24), (1004, [1.0]), (None, [1.0] * 24)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=5).collect()
    x = vectors.astype(float)
    for q in range(0, 300, 10):
        away = np.sqrt(((x - x[q]) ** 2).sum(1))
        away[q] = np.inf
        best = np.lexsort((np.arange(300), away))[:5]
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.vec_id for r in mine] == best.tolist()
        assert [r.score for r in mine] == pytest.approx(away[best].tolist(), abs=1e-12)
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_repeated_vector_rows_take_no_places(spark):
    x = np.random.default_rng(4).normal(size=(40, 8))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] * 2, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(table, F.col("vec_id") < 3, k=6).orderBy("query_id", "rank").collect()
    best = [np.argsort(((x - x[q]) ** 2).sum(1))[1:7].tolist() for q in range(3)]
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(q, i + 1, v) for q in range(3) for i, v in enumerate(best[q])]


def encoded(text, name, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, end], "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_with_punctuation_are_encoded_without_the_word_rules(name, monkeypatch):
    encoder = TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    joined = []
    by_rules = encoder._encode_joined
    monkeypatch.setattr(encoder, "_encode_joined", lambda pieces: (joined.extend(pieces), by_rules(pieces)))
    texts = ["One two, Été***\nThree) four\" FIVE...%", " six; seven--\nEight|", ""]
    assert encoder.encode(texts) == [encoded(t, name, 0)[:-4] for t in texts]
    assert not joined
    texts = ["it's (one) İs\ttwo\n\n3 'll. don't's 漢字 e\u0301a\u00a0b", "\u0301 a\0b c", "<|endoftext|> x<|endoftext|>"]
    assert encoder.encode(texts) == [encoded(t, name, 0)[:-4] for t in texts]


def test_token_files_give_back_all_ids(spark, docs, nothing, scratch):
    name = "word_bpe_49k.json"
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    token_files.write_token_files(docs, f"{scratch}/ids", path, end_id=1)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(spark, f"{scratch}/ids").collect()}
    start = 0
    for doc_id, text, *_ in ROWS:
        ids = encoded(text, name, 1)
        assert got[doc_id] == (start, ids)
        start += len(ids) // 4
    token_files.write_token_files(nothing, f"{scratch}/none", path)
    assert token_files.read_token_files(spark, f"{scratch}/none").count() == 0


def test_packing_places_every_token_once(docs, nothing):
    name = "byte_bpe_50k.json"
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    got = packing.pack_documents(docs, path, end_id=2).toPandas()
    total = 0
    for doc_id, text, *_ in ROWS:
        ids, at = encoded(text, name, 2), 0
        for p in got[got.doc_id == doc_id].sort_values("piece").itertuples():
            assert p.start == at and p.ids_crc32 == zlib.crc32(ids[4 * at : 4 * (at + p.length)])
            at += p.length
        assert 4 * at == len(ids)
        total += at
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]] and sequence.length.sum() <= 1024
    assert got.sequence_id.nunique() <= -(-total // 1024) + 1
    assert packing.pack_documents(nothing, path).count() == 0


def test_local_search_empties_bins():
    # Best fit leaves 7 bins here; 6 are enough.
    lengths = [6, 6, 5, 5, 5, 5, 4, 4, 4, 4, 3, 3, 3, 3]
    start = [[0], [1], [2, 3], [4, 5], [6, 7], [8, 9], [10, 11, 12], [13]]
    packed = packing.empty_bins(start, lengths, 10)
    assert sorted(i for b in packed for i in b) == list(range(14))
    assert all(sum(lengths[i] for i in b) <= 10 for b in packed)
    assert len(packed) < len(start)


def test_local_search_saves_bins_after_best_fit():
    lengths = [16, 11, 22, 22, 24, 15, 9, 25]
    packed = packing.best_fit(lengths, 50)
    assert len(packed) == 4 and len(packing.empty_bins(packed, lengths, 50)) == 3
    # Many items of a third to a half of a bin, where best fit leaves room.
    random_ = random.Random(1)
    lengths = [random_.randint(200, 520) for _ in range(600)]
    packed = packing.best_fit(lengths, 1024)
    better = packing.empty_bins(packed, lengths, 1024)
    assert sorted(i for b in better for i in b) == list(range(600))
    assert all(sum(lengths[i] for i in b) <= 1024 for b in better) and len(better) < len(packed)


def test_languages_of_held_out_documents(spark, nothing):
    # Two made-up languages with different syllables, and labels that are missing for some.
    say = lambda lang, i: " ".join(random.Random(i).choices(["thar", "owen", "ingle"] if lang == "x" else ["quezo", "arda", "ione"], k=20))
    rows = [(i, say("xy"[i % 2], i), None if i % 7 == 0 else "xy"[i % 2]) for i in range(200)]
    rows += [(500, None, "x"), (501, "123 !?", "y"), (502, "", None)]
    got = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert all(got[i].held_out == (zlib.crc32(str(i).encode()) % 4 == 2) for i in got)
    assert all(got[i].lang_pred == "xy"[i % 2] and 0.5 < got[i].score <= 1 for i in range(200))
    assert {got[i].lang_pred for i in (500, 501, 502)} == {"und"}
    unlabelled = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language.identify_languages(unlabelled).collect()] == ["und"]


def test_rows_stay_in_spark_while_their_language_is_found(spark):
    docs = spark.createDataFrame([(1, "ein Text", "de", "x")], "doc_id long, text string, lang string, source string")
    plan = language.identified_rows(docs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "MapInArrow" not in plan


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    rows = [(i, f"{made_up(i % 40, 60)}\n{made_up(i, 12)}", "x", f"s{i % 3}", 1) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, None)
        assert result.columns == docs.columns
        docs = spark.createDataFrame(result.collect(), docs.schema)
        assert docs.count() > 0
    assert corpus_pipeline.STAGES[-1][1](spark, docs, None).count() >= docs.count()


def test_mixing_stage_with_missing_and_repeated_ids(spark):
    import corpus_pipeline

    rows = [(None, "no id here", "a"), (None, "nor here", "a"), (7, "twice the same", "a"), (7, "twice the same", "a"), (8, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix_to_targets(spark, docs, None).collect()
    copies = {r.doc_id: r.copies for r in mixing.mix_sources(docs).orderBy("copies").collect()}
    assert sorted(r.text for r in mixed if r.doc_id is None) == ["no id here", "nor here"]
    assert sum(r.doc_id == 7 for r in mixed) == 2 * copies[7]


def test_only_lasting_tables_outlive_their_block(spark):
    with temporary_tables():
        short = stored(spark.range(3), "short")
        long = stored(short.where("id > 0"), "long", lasting=True)
        assert short.count() == 3
    assert long.count() == 2
    assert not os.path.exists(short.inputFiles()[0].removeprefix("file://"))
