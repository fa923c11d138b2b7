"""Toxicity: exact tag probabilities, and accuracy on documents whose labels were withheld.

All texts are made up by the tests; the insults in them are invented words.
"""

import itertools
import random
import zlib

import numpy as np
import pytest

from starmart.llm import toxicity

INSULTS = ["grubbel", "snarfwit", "dolmkopp"]
SCHEMA = "doc_id long, text string, score string, toxic string"


def plain_marginals(model, words):
    """The probability of the toxic tag of each word, summed over all ways to tag the text."""
    total, toxic = 0.0, np.zeros(len(words))
    weight = [model.bias + sum(model.weights.get(f, 0.0) for f in toxicity.features(w)) for w in words]
    for tags in itertools.product((0, 1), repeat=len(words)):
        likely = np.exp(sum(w for w, t in zip(weight, tags) if t) + sum(model.pairs[a, b] for a, b in zip(tags, tags[1:])))
        total += likely
        toxic += likely * np.array(tags)
    return toxic / total


def test_marginals_equal_the_sum_over_all_taggings():
    rng = random.Random(3)
    weights = {f: rng.uniform(-3, 3) for w in ("abcd", "efgh", "ijkl") for f in toxicity.features(w)}
    model = toxicity.TagModel(weights, -0.5, np.array([[0.4, -1.0], [-0.7, 1.2]]))
    texts = [[rng.choice(["abcd", "efgh", "ijkl", "zz"]) for _ in range(n)] for n in (1, 0, 7, 3, 10, 0)]
    for words, found in zip(texts, model.marginals(texts)):
        assert np.allclose(found, plain_marginals(model, words) if words else [])


def test_long_texts_neither_overflow_nor_vanish():
    model = toxicity.TagModel({"abcd ": 25.0, "efgh ": -25.0}, 0.0, np.zeros((2, 2)))
    found = model.marginals([["abcd", "efgh"] * 50_000])[0]
    assert found[::2].min() > 0.99 and found[1::2].max() < 0.01


def labelled(n=1200, seed=5):
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("aeiounrstlmd", k=rng.randint(2, 9))) for _ in range(800)]
    rows, truth = [], {}
    for i in range(n):
        words = rng.choices(vocabulary, k=rng.randint(5, 80))
        toxic = rng.random() < 0.2
        for _ in range(3 if toxic else 0):
            words.insert(rng.randint(0, len(words)), rng.choice(INSULTS).title())
        rows.append((i, " ".join(words), "s", "t"))
        truth[i] = int(toxic)
    return rows, truth


@pytest.fixture(scope="module")
def scored(spark):
    rows, truth = labelled()
    odd = [(5000, None, "s", "t"), (5001, "", "s", "t"), (5002, "?! ...", "s", "t"), (None, "Snarfwit, dear grubbel!", "s", "t"),
           (5003, "ta ne " * 200_000 + "dolmkopp", "s", "t"), rows[7], rows[7]]
    documents = spark.createDataFrame(rows + odd, SCHEMA)
    marks = [(i, t, 1) for i, t in truth.items()] + [(5001, None, 1), (None, 1, 1), (7, truth[7], 1)]
    labels = spark.createDataFrame(marks, "doc_id long, toxic int, text int")
    return rows + odd, truth, toxicity.find_toxic(documents, labels).collect()


def test_withheld_documents_are_told_apart(scored):
    _, truth, found = scored
    withheld = [r for r in found if r["held_out"] and r["doc_id"] in truth]
    assert all(zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2 for r in withheld) and len(withheld) > 200
    right = [r["predicted"] == truth[r["doc_id"]] for r in withheld]
    assert sum(right) >= 0.98 * len(right)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in found)


def test_passages_are_the_offending_words(scored):
    rows, truth, found = scored
    texts = {r[0]: r[1] for r in rows}
    cut = [texts[r["doc_id"]][p["start"] : p["end"]] for r in found if r["held_out"] and truth.get(r["doc_id"]) for p in r["passages"]]
    insults = [any(x in c.lower() for x in INSULTS) for c in cut]
    assert len(cut) > 50 and sum(insults) >= 0.95 * len(insults)


def test_odd_rows_have_a_score(scored):
    rows, _, found = scored
    assert len(found) == len(rows)
    by_id = {}
    for r in found:
        by_id.setdefault(r["doc_id"], []).append(r)
    assert len(by_id[7]) == 3 and len({r["score"] for r in by_id[7]}) == 1
    assert all(by_id[i][0]["predicted"] == 0 and by_id[i][0]["passages"] == [] for i in (5000, 5001, 5002))
    assert by_id[None][0]["predicted"] == 1 and by_id[5003][0]["predicted"] == 1


def test_without_both_classes_every_score_is_zero(spark):
    documents = spark.createDataFrame([(1, "some words", "s", "t")], SCHEMA)
    for marks in ([], [(1, 0)], [(3, 1)]):
        found = toxicity.find_toxic(documents, spark.createDataFrame(marks, "doc_id long, toxic int")).collect()
        assert [(r["doc_id"], r["score"], r["predicted"]) for r in found] == [(1, 0.0, 0)]
    assert toxicity.find_toxic(documents.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
