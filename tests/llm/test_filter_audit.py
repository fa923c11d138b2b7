"""The filter audit against running every order of the filters. All texts are made up by the tests."""

import random
import re
from itertools import permutations

import numpy as np
import pytest

from starmart.llm.filter_audit import audit_filters, positional_popcounts

DOCS = "doc_id long, text string, lang string, part string, fails int"
LABELS = "doc_id long, quality int, toxic int, part string"


def made_up(seed, n):
    draw = random.Random(seed)
    texts = [None, "", "same text", "ÀÉ" * 5]
    for _ in range(n):
        words = [draw.choice("abcdefgh") * draw.randint(1, 30) for _ in range(draw.choice([20, 99, 100, 180]))]
        text = draw.choice([" ", "\n", "  "]).join(words)
        texts.append(draw.choice([text, text.upper(), text + " #", text + " A" * 20, draw.choice(texts) or ""]))
    rows = [(i * 13 % 10_007, t, draw.choice(["de", "de", "en", "", None]), "x", 1) for i, t in enumerate(texts)]
    labels = [(r[0], draw.choice([0, 1, None]), draw.choice([0, 1, None]), "x") for r in rows if draw.random() < 0.6]
    return rows, labels


def run_orders(rows, labels):
    first = {}
    for i, t, *_ in rows:
        first[t or ""] = min(first.get(t or "", i), i)
    fails = []
    for i, t, *_ in rows:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        fails.append({"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 10 * len(t),
                      "D": bool(re.search("[#$%&*|]", t)), "E": i > first[t]})
    good, toxic = {l[0] for l in labels if l[1] == 1}, {l[0] for l in labels if l[2] == 1}
    out = {}
    for part in {r[2] or "" for r in rows}:
        own = [(r[0], f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                removed_by[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(d[1][f] for d in own) - len(gone), sum(d[1][f] and sum(d[1].values()) == 1 for d in own),
                    sum(d[0] in good for d in gone), sum(d[0] in toxic for d in gone)]
        for (p, order, step), figures in out.items():
            if p == part:
                figures.append(removed_by[order[step - 1]])
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_audit_matches_running_every_order(spark, seed):
    rows, labels = made_up(seed, 150)
    got = audit_filters(spark.createDataFrame(rows, DOCS).repartition(3), spark.createDataFrame(labels, LABELS)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in got} == run_orders(rows, labels)


def test_repeated_rows_are_no_copies_of_each_other(spark):
    rows = [(1, "a", "en", "x", 1), (1, "a", "en", "x", 1), (None, "a", "en", "x", 1), (2, "a", "en", "x", 1)]
    got = audit_filters(spark.createDataFrame(rows, DOCS), spark.createDataFrame([(1, 1, 0, "x"), (1, 0, 0, "x")], LABELS))
    first = got.where("filter_order = 'EABCD' AND step = 1").first()
    assert (first.kept, first.removed, first.good_lost) == (3, 1, 0)
    assert got.where("filter_order = 'ABCDE' AND step = 1").first().good_lost == 2


def test_no_documents(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0


def test_popcounts_of_each_place():
    for n in (0, 1, 2, 3, 4, 1000, 4097):
        words = np.random.default_rng(n).integers(0, 1 << 32, n, np.uint64).astype(np.uint32)
        assert positional_popcounts(words).tolist() == [int((words >> np.uint32(i) & 1).sum()) for i in range(32)]
