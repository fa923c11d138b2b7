"""Toxic passages and documents by a linear-chain conditional random field.

The field tags every word of a text as toxic or not, from the word itself, its
beginnings, and the tags beside it. It learns from words that are labelled by
way of their documents: all words of a document labelled as clean are clean,
and in a toxic one those are toxic that, by themselves or by a beginning,
are marks of toxic documents. The forward-backward algorithm gives each word's
probability; from these follow a document's score and its offending passages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from starmart.llm.language import held_out
from starmart.llm.tables import pieces, pieces_by_size, stored, temporary_tables
from starmart.llm.words import mix, shingle_set

# Labelled documents of each class that the model is fitted on: half of them
# teach the tags, the other half how tags make a score.
SAMPLE_DOCUMENTS = 4_000
# Passages of each class that teach the tags, and their length in words.
PASSAGES = 10_000
PASSAGE_WORDS = 32
# Features that fewer sample documents have are not learnt.
LEAST_DOCUMENTS = 4
# A mark is this many times as frequent in toxic documents, beyond chance.
MARK_RATIO = 8.0
MARK_DEVIATIONS = 5.0
BEGINNINGS = range(4, 9)
TOXIC_SCORE = 0.3
# Words whose weights a worker remembers.
REMEMBERED = 500_000

_WORD = re.compile(r"[^\W_]+")


def features(word: str) -> list[str]:
    """The word, marked by a space after it, and its beginnings."""
    word = word.lower()
    return [word + " ", *(word[:n] for n in BEGINNINGS if n <= len(word))]


def running_products(steps: np.ndarray) -> np.ndarray:
    """(1, 1) multiplied with the first 1, 2, ... of many 2x2 matrices, each scaled to sum 1.

    The matrices are multiplied in about sqrt(n) runs side by side, which are
    then joined.
    """
    n = len(steps)
    length = max(1, math.isqrt(n))
    runs = -(-n // length)
    padded = np.broadcast_to(np.eye(2), (runs * length, 2, 2)).copy()
    padded[:n] = steps
    padded = padded.reshape(runs, length, 2, 2)
    for i in range(1, length):
        product = padded[:, i - 1] @ padded[:, i]
        padded[:, i] = product / product.max((1, 2), keepdims=True)
    start, starts = np.ones(2), np.empty((runs, 2))
    for i in range(runs):
        starts[i] = start
        start = start @ padded[i, -1]
        start = start / start.sum()
    out = np.einsum("ri,rlij->rlj", starts, padded).reshape(-1, 2)[:n]
    return out / out.sum(1, keepdims=True)


class TagModel:
    """Weights of features (of the toxic tag against the other) and of pairs of tags."""

    def __init__(self, weights: dict[str, float], bias: float, pairs: np.ndarray) -> None:
        self.weights, self.bias, self.pairs = weights, bias, pairs
        self.score_weights = np.zeros(3)
        self._known: dict[str, float] = {}

    def _evidence(self, words: list[str]) -> np.ndarray:
        if len(self._known) > REMEMBERED:
            self._known = {}
        known, weights = self._known, self.weights
        for w in set(words).difference(known):
            known[w] = self.bias + sum(weights.get(f, 0.0) for f in features(w))
        return np.clip(np.fromiter(map(known.__getitem__, words), float, len(words)), -30, 30)

    def marginals(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The probability of the toxic tag for every word of every text."""
        sizes = [len(t) for t in texts]
        if not sum(sizes):
            return [np.empty(0) for _ in texts]
        evidence = self._evidence([w for t in texts for w in t])
        steps = np.exp(self.pairs)[None].repeat(len(evidence), 0)
        # The first word of a text doesn't depend on the word before it.
        steps[[at for at, n in zip(np.cumsum([0, *sizes[:-1]]), sizes) if n]] = 1.0
        steps[:, :, 1] *= np.exp(evidence)[:, None]
        forward = running_products(steps)
        backward = np.full_like(forward, 0.5)
        backward[:-1] = running_products(steps[:0:-1].transpose(0, 2, 1))[::-1]
        toxic = forward * backward
        return np.split(toxic[:, 1] / toxic.sum(1), np.cumsum(sizes)[:-1])

    def score(self, marginals: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-summary(marginals) @ self.score_weights)))


def summary(marginals: np.ndarray) -> np.ndarray:
    """What a document's score follows from: its surest word, as log odds, and how many are likely toxic."""
    surest = min(max(marginals.max(initial=0.0), 1e-4), 1 - 1e-4)
    return np.array([math.log(surest / (1 - surest)), math.log1p(marginals[marginals > 0.5].sum()), 1.0])


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-5) -> np.ndarray:
    """Weights of a logistic model, by Newton's method."""
    w = np.zeros(x.shape[1])
    weight = weight / weight.sum()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (p - y)) + penalty * w
        curve = (x * (weight * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w))
        step = np.linalg.solve(curve, slope)
        w -= np.clip(step, -2, 2)
    return w


def fit_tags(passages: list[tuple[list[str], list[bool]]], names: set[str], rounds: int = 80) -> TagModel:
    """A model of tagged passages, by gradient descent on their likelihood; only ``names`` get weights."""
    different = sorted({w for words, _ in passages for w in words})
    place = {w: i for i, w in enumerate(different)}
    index = {f: i for i, f in enumerate(sorted(names))}
    pairs_of = [(i, index[f]) for i, w in enumerate(different) for f in features(w) if f in index]
    word_at, feature_at = np.array(pairs_of, np.int64).reshape(-1, 2).T
    longest = max(len(words) for words, _ in passages)
    words, tags, there = (np.zeros((len(passages), longest), t) for t in (np.int64, float, bool))
    for i, (w, t) in enumerate(passages):
        words[i, : len(w)], tags[i, : len(w)], there[i, : len(w)] = [place[x] for x in w], t, True

    # One vector of all parameters: features, bias, the four pairs of tags.
    size = len(index)
    parameters, squares, speed = np.zeros(size + 5), np.full(size + 5, 1e-8), 0.5
    next_there = there[:, 1:]
    before, after = tags[:, :-1], tags[:, 1:]
    seen = np.array([((1 - before) * (1 - after))[next_there].sum(), ((1 - before) * after)[next_there].sum(),
                     (before * (1 - after))[next_there].sum(), (before * after)[next_there].sum()])
    for _ in range(rounds):
        of_word = np.bincount(word_at, parameters[feature_at], len(different)) + parameters[size]
        evidence = np.exp(np.clip(of_word, -30, 30))[words]
        pairs = np.exp(parameters[size + 1 :]).reshape(2, 2)
        forward, backward = np.ones((longest, len(words), 2)), np.ones((longest, len(words), 2))
        forward[0, :, 1] = evidence[:, 0]
        forward[0] /= forward[0].sum(1, keepdims=True)
        for t in range(1, longest):
            forward[t] = forward[t - 1] @ pairs
            forward[t, :, 1] *= evidence[:, t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        expected = np.zeros((2, 2))
        for t in range(longest - 1, 0, -1):
            ahead = backward[t].copy()
            ahead[:, 1] *= evidence[:, t]
            both = forward[t - 1][:, :, None] * pairs * ahead[:, None]
            expected += (both / both.sum((1, 2), keepdims=True))[there[:, t]].sum(0)
            back = ahead @ pairs.T
            # Behind the end of a passage nothing is known.
            backward[t - 1] = np.where(there[:, t, None], back / back.sum(1, keepdims=True), 1.0)
        toxic = forward * backward
        miss = np.where(there, tags - (toxic[:, :, 1] / toxic.sum(2)).T, 0.0)
        of_word = np.bincount(words.ravel(), miss.ravel(), len(different))
        gradient = np.concatenate([np.bincount(feature_at, of_word[word_at], size), [miss.sum()], seen - expected.ravel()])
        gradient -= 0.1 * parameters
        squares += gradient**2
        parameters += speed * gradient / np.sqrt(squares)
    weights = {f: float(parameters[i]) for f, i in index.items() if abs(parameters[i]) > 1e-3}
    return TagModel(weights, float(parameters[size]), parameters[size + 1 :].reshape(2, 2))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and clean documents each feature is."""
    for batch in pieces(batches):
        counts = Counter(), Counter()
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[toxic].update({f for w in set(_WORD.findall(text)) for f in features(w)})
        names = list(counts[0].keys() | counts[1].keys())
        yield pa.record_batch(
            [pa.array(names, pa.string()), *(pa.array([c[f] for f in names], pa.int64()) for c in counts)], ["feature", "clean", "toxic"]
        )


def tagged_passages(marks: set[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Labelled documents in passages, with a tag for every word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, 100):
            rows = []
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = _WORD.findall(text)
                tags = [bool(toxic) and not marks.isdisjoint(features(w)) for w in words]
                for at in range(0, len(words), PASSAGE_WORDS):
                    part = slice(at, at + PASSAGE_WORDS)
                    rows.append((words[part], tags[part], any(tags[part])))
            columns = list(zip(*rows)) or [(), (), ()]
            types = pa.list_(pa.string()), pa.list_(pa.bool_()), pa.bool_()
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["words", "tags", "marked"])

    return work


def _summaries(model: TagModel) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces_by_size(batches, "text"):
            found = [summary(m) for m in model.marginals([_WORD.findall(t) for t in batch["text"].to_pylist()])]
            yield pa.record_batch([batch["toxic"], pa.array(found, pa.list_(pa.float64()))], ["toxic", "summary"])

    return work


def _least_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row with the least of its three-word shingles' hashes, and the least after mixing them anew."""
    for batch in pieces_by_size(batches, "text"):
        shingles = [shingle_set(t.encode().split(), 3) for t in batch["text"].to_pylist()]
        kinds = [[int(h.min()) >> 1 if len(h) else -1 for h in hashes] for hashes in (shingles, map(mix, shingles))]
        yield pa.record_batch([*batch.columns, *(pa.array(k, pa.int64()) for k in kinds)], [*batch.schema.names, "kind1", "kind2"])


def one_of_each_kind(sample: DataFrame) -> DataFrame:
    """``sample`` (doc_id, toxic, text) with few copies and near copies, which would make all their words look like marks.

    Near copies mostly have the same least shingle; of the documents that share
    one, only the first stays, for two ways to hash.
    """
    columns = "doc_id", "toxic", "text"
    rows = sample.select(*columns).mapInArrow(_least_shingles, "doc_id long, toxic int, text string, kind1 long, kind2 long")
    for kind in ("kind1", "kind2"):
        rows = rows.groupBy(kind).agg(F.min(F.struct(*(c for c in rows.columns if c != kind))).alias("first")).select("first.*")
    return rows.select(*columns)


def train(texts: DataFrame, marks: DataFrame) -> TagModel | None:
    """A model from ``texts`` (doc_id, text) and ``marks`` (doc_id, toxic 0 or 1); None if a class is missing.

    It is fitted on up to ``SAMPLE_DOCUMENTS`` whole documents of each class,
    chosen by a hash of doc_id, and weighs them as often as the class occurs.
    """
    sizes = {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return None
    chosen = [marks.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS) for c in (0, 1)]
    sample = stored(one_of_each_kind(texts.join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")), "toxicity-sample")
    teaches = F.xxhash64("doc_id", F.lit(1)) % 2 == 0
    tags, scores = sample.where(teaches), sample.where(~teaches)

    counted = (
        tags.select("text", "toxic").mapInArrow(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .where(F.col("clean") + F.col("toxic") >= LEAST_DOCUMENTS).toArrow()
    )
    documents = {r["toxic"]: r["count"] for r in tags.groupBy("toxic").count().collect()}
    clean, toxic = counted["clean"].to_numpy(), counted["toxic"].to_numpy()
    share = documents.get(1, 0) / max(sum(documents.values()), 1)
    chance = (clean + toxic) * share
    often = toxic * (1 - share) >= MARK_RATIO * share * clean
    names = counted["feature"].to_pylist()
    marks = {names[i] for i in np.flatnonzero(often & (toxic - chance >= MARK_DEVIATIONS * np.sqrt(chance * (1 - share))))}

    cut = stored(tags.select("text", "toxic").mapInArrow(tagged_passages(marks), "words array<string>, tags array<boolean>, marked boolean"), "passages")
    passages = []
    for marked in (False, True):
        rows = cut.where(F.col("marked") == marked).orderBy(F.xxhash64("words"), "words").limit(PASSAGES).collect()
        passages += [(r["words"], r["tags"]) for r in rows]
    if not passages:
        return None
    model = fit_tags(passages, set(names))

    rows = scores.select("text", "toxic").mapInArrow(_summaries(model), "toxic int, summary array<double>").collect()
    y = np.array([r["toxic"] for r in rows], float)
    if len(y):
        weight = np.where(y == 1, sizes[1] / max(y.sum(), 1), sizes[0] / max((1 - y).sum(), 1))
        model.score_weights = fit_logistic(np.array([r["summary"] for r in rows]), y, weight)
    return model


def passages_of(text: str, marginals: np.ndarray) -> list[dict[str, int]]:
    """Runs of words that are more likely toxic than not: start and end in characters, end exclusive."""
    toxic = marginals > 0.5
    if not toxic.any():
        return []
    runs: list[dict[str, int]] = []
    last = False
    for word, now in zip(_WORD.finditer(text), toxic.tolist()):
        if now and last:
            runs[-1]["end"] = word.end()
        elif now:
            runs.append({"start": word.start(), "end": word.end()})
        last = now
    return runs


@temporary_tables()
def find_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """How toxic every document is, and where.

    Takes doc_id and text of ``documents`` and doc_id and toxic of ``labels``,
    and ignores other columns. Learns only from labels of documents that
    aren't held out. Returns one row per input row: doc_id, held_out, score (0
    to 1, the probability of the label 1), predicted (1 from a score of 0.3 on,
    else 0) and passages, the offending ones as (start, end) in characters.

    A text without words gets the score of one that has no toxic word. Rows
    that repeat a doc_id are scored one by one, and one toxic label is enough;
    a row without doc_id is scored too. Without labels of both classes every
    score is 0.
    """
    marks = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    model = train(texts, marks.where(~held_out(F.col("doc_id"))))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in pieces_by_size(batches, "text"):
            rows = batch["text"].to_pylist()
            if model:
                found = model.marginals([_WORD.findall(t) for t in rows])
                scores, runs = [model.score(m) for m in found], [passages_of(t, m) for t, m in zip(rows, found)]
            else:
                scores, runs = [0.0] * len(rows), [[]] * len(rows)
            yield pa.record_batch(
                [batch["doc_id"], batch["held_out"], pa.array(scores), pa.array([int(s >= TOXIC_SCORE) for s in scores], pa.int32()),
                 pa.array(runs, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})))],
                ["doc_id", "held_out", "score", "predicted", "passages"],
            )

    return texts.withColumn("held_out", held_out(F.col("doc_id"))).select("doc_id", "held_out", "text").mapInArrow(
        work, "doc_id long, held_out boolean, score double, predicted int, passages array<struct<start:int,end:int>>"
    )
