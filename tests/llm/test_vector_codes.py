"""Vector codes against a plain k-means in Python's whole numbers. All vectors are made up by the tests."""

import math
import random

import numpy as np
import pytest

from starmart.llm import vector_codes as vc

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """{(vec_id, vector): (code, error)} and the codebooks, by comparing every part with every entry."""
    kept = [(i, v) for i, v, *_ in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    size = max(1, -(-max(len(v) for _, v in kept) // 8)) * 8
    cut = lambda v: [tuple(([math.floor(4096 * x) for x in v] + [0] * size)[:size][p * size // 8 : (p + 1) * size // 8]) for p in range(8)]
    kept = sorted((i, [float(np.float32(x)) for x in v]) for i, v in kept)
    parts = [cut(v) for _, v in kept]
    books = [[p[k] for p in parts[:16]] for k in range(8)]
    away = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda p, k: min(range(len(books[k])), key=lambda e: (away(p[k], books[k][e]), e))
    for _ in range(6):
        chosen = [[nearest(p, k) for k in range(8)] for p in parts]
        for k in range(8):
            for e in range(len(books[k])):
                own = [p[k] for p, c in zip(parts, chosen) if c[k] == e]
                if own:
                    books[k][e] = tuple(sum(x) // len(own) for x in zip(*own))
    codes = [[nearest(p, k) for k in range(8)] for p in parts]
    found = [(i, "".join(f"{c:02x}" for c in code), sum(away(p[k], books[k][c]) for k, c in enumerate(code)))
             for (i, _), p, code in zip(kept, parts, codes)]
    return found, books


def made_up(seed, n, size=24):
    draw = random.Random(seed)
    middles = [[draw.gauss(0, 1) for _ in range(size)] for _ in range(20)]
    return [(i * 7 % n, [m + draw.gauss(0, 0.3) for m in draw.choice(middles)], draw.choice([1, 1, 1, 2, None]), "x") for i in range(n)]


ODD = [
    (None, [1.0] * 24, 1, "x"), (1000, None, 1, "x"), (1001, [1.0, None], 1, "x"), (1002, [float("nan")] * 24, 1, "x"),
    (1003, [float("inf")] * 24, 1, "x"), (1004, [0.5, -0.25], 9, "x"), (1005, [], None, "x"), (1006, [0.0] * 24, 2, "x"),
    (5, [0.1] * 24, 3, "x"), (5, [0.1] * 24, 3, "x"), (1007, [1 / 4096, -1 / 8192] * 12, 2, "x"),
]


@pytest.mark.parametrize("rows", [made_up(1, 400) + ODD, made_up(2, 9), [(i, [float(i % 3)] * 8, 1, "x") for i in range(60)], [(1, [], None, "x")]])
def test_codes_match_plain_k_means(spark, rows):
    codes, books = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found, plain_books = plain_codes(rows)
    got = codes.collect()
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(found)
    assert [[tuple(e) for e in book] for book in books.tolist()] == plain_books
    labels = {r[0]: r[2] for r in rows}
    totals = {}
    for r in got:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    if len(labels) == len(rows):
        assert all(r.label_error == totals[labels[r.vec_id]] for r in got)


def test_label_errors_count_equal_labels_together(spark):
    rows = made_up(3, 300)
    got = vc.compress_vectors(spark.createDataFrame(rows, SCHEMA))[0].collect()
    labels = {r[0]: r[2] for r in rows}
    for r in got:
        assert r.label_error == sum(x.error for x in got if labels[x.vec_id] == labels[r.vec_id])


def test_no_vectors(spark):
    codes, books = vc.compress_vectors(spark.createDataFrame([], SCHEMA))
    assert codes.count() == 0 and books.size == 0


def test_neighbour_search_finds_the_nearest_entry():
    random_ = np.random.default_rng(4)
    for spread in (3, 50, 4000):  # few different values give many ties
        parts, entries = random_.integers(-spread, spread, (3000, 4)), random_.integers(-spread, spread, (16, 4))
        nearest = vc.squared(parts[:, None], entries[None]).argmin(1)
        for before in (np.zeros(3000, np.uint8), random_.integers(0, 16, 3000).astype(np.uint8), nearest.astype(np.uint8)):
            assert (vc.reassign(parts, before, entries) == nearest).all()
