"""Language identification by prediction by partial matching.

Each language has a context tree: how often each byte followed the up to
``CONTEXT`` bytes before it in the same word. A byte costs the bits of its
probability in the longest known context; one that is new there costs an
escape and is looked up in the next shorter context. The language whose tree
codes a text in the fewest bits is the prediction. The trees don't change
while texts are coded, so a word always costs the same and is coded once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from starmart.llm.tables import pieces_by_size, utf8

CONTEXT = 4
# Documents of each language that the trees are learnt from.
SAMPLE_DOCUMENTS = 500
UNKNOWN = "und"
# Words whose costs a worker remembers.
REMEMBERED = 100_000
# Bytes of texts that a worker takes apart at a time, unless one is longer.
PIECE_BYTES = 1_000_000

_BYTE = np.uint64(8)
_MASKS = [np.uint64((1 << 8 * (k + 1)) - 1) for k in range(CONTEXT + 1)]


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each byte of each word and the space after it: that byte with its context.

    Returns the packed bytes, the length of the context and the word's number.
    The context starts at the space before the word.
    """
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    data = np.frombuffer(b"".join(b" %b " % w for w in words), np.uint8).astype(np.uint64)
    word = np.repeat(np.arange(len(words)), sizes)
    place = np.arange(len(data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    packed = data.copy()
    for k in range(1, CONTEXT + 1):
        packed[k:] |= np.where(place[k:] >= k, data[:-k], 0).astype(np.uint64) << np.uint64(8 * k)
    coded = place > 0
    return packed[coded], np.minimum(place[coded], CONTEXT), word[coded]


class ContextTrees:
    """The code lengths of words in each of several languages."""

    def __init__(self, languages: list[str], words: list[bytes], counts: np.ndarray) -> None:
        """``counts`` has a row for each word and a column for each language."""
        self.languages = languages
        self._orders = []
        packed, length, word = _grams(words)
        for k in range(CONTEXT + 1):
            inside = length >= k
            keys, at = np.unique(packed[inside] & _MASKS[k], return_inverse=True)
            seen = np.zeros((len(keys), len(languages)))
            np.add.at(seen, at, counts[word[inside]])
            contexts, of = np.unique(keys >> _BYTE, return_inverse=True)
            total, different = np.zeros((2, len(contexts), len(languages)))
            np.add.at(total, of, seen)
            np.add.at(different, of, seen > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                # Bits of a known byte (infinite if new), and of an escape (none from an unknown context).
                known = np.log2((total + different)[of] / seen)
                escape = np.where(total > 0, np.log2((total + different) / different), 0.0)
            self._orders.append((keys, np.where(seen > 0, known, np.inf), contexts, escape))
        self._place: dict[bytes, int] = {}
        self._bits = np.zeros((0, len(languages)))

    def _gram_bits(self, packed: np.ndarray) -> np.ndarray:
        bits = np.zeros((len(packed), len(self.languages)))
        open_ = np.ones(bits.shape, bool)
        for k in range(CONTEXT, -1, -1):
            keys, known, contexts, escape = self._orders[k]
            gram = packed & _MASKS[k]
            at = np.minimum(np.searchsorted(keys, gram), len(keys) - 1)
            cost = np.where((keys[at] == gram)[:, None], known[at], np.inf)
            found = open_ & np.isfinite(cost)
            bits[found] += cost[found]
            open_ &= ~found
            at = np.minimum(np.searchsorted(contexts, gram >> _BYTE), len(contexts) - 1)
            bits += np.where(open_ & (contexts[at] == gram >> _BYTE)[:, None], escape[at], 0.0)
        return bits + 8.0 * open_

    def word_bits(self, words: list[bytes]) -> np.ndarray:
        """Bits of each word, space included, in each language."""
        packed, _, word = _grams(words)
        different, at = np.unique(packed, return_inverse=True)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        return np.add.reduceat(self._gram_bits(different)[at], starts)

    def text_bits(self, texts: list[list[bytes]]) -> np.ndarray:
        """Bits of whole texts, given as their words, in each language."""
        if len(self._place) > REMEMBERED:
            self._place, self._bits = {}, self._bits[:0]
        new = list(set().union(*texts).difference(self._place))
        if new:
            self._place.update(zip(new, range(len(self._place), len(self._place) + len(new))))
            self._bits = np.concatenate([self._bits, self.word_bits(new)])
        place = self._place.__getitem__
        return np.stack([self._bits[np.fromiter(map(place, t), np.int64, len(t))].sum(0) for t in texts])


def train(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> ContextTrees | None:
    """Trees of every language in ``labelled`` (doc_id, text, lang).

    They are learnt from up to ``sample`` whole documents per language, chosen
    by a hash of doc_id. None if no document has a language and a word.
    """
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (
        labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "lang")
        .withColumn("turn", turn).where(F.col("turn") <= sample).select("doc_id", "lang")
    )
    texts = labelled.select("doc_id", utf8(F.col("text")).alias("bytes")).join(F.broadcast(chosen), "doc_id")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["bytes"].to_pylist()):
                words, counts = np.unique(np.array(text.lower().split() or [b""], object), return_counts=True)
                yield pa.record_batch(
                    [pa.array([lang] * len(words)), pa.array(words, pa.binary()), pa.array(counts, pa.int64())], ["lang", "word", "n"]
                )

    found = (
        texts.mapInArrow(work, "lang string, word binary, n long").where(F.octet_length("word") > 0)
        .groupBy("lang", "word").agg(F.sum("n").alias("n")).toArrow()
    )
    if not found.num_rows:
        return None
    languages = sorted(set(found["lang"].to_pylist()))
    words = sorted(set(found["word"].to_pylist()))
    counts = np.zeros((len(words), len(languages)))
    row, column = {w: i for i, w in enumerate(words)}, {x: i for i, x in enumerate(languages)}
    at = [row[w] for w in found["word"].to_pylist()], [column[x] for x in found["lang"].to_pylist()]
    counts[at] = found["n"].to_numpy()
    return ContextTrees(languages, words, counts)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring accuracy: a quarter of them, by checksum."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


RESULTS = ["held_out", "lang_pred", "score", "bits_per_byte"]


def identified_rows(documents: DataFrame) -> DataFrame:
    """Every input row as a struct ``row``, with the columns that ``identify_languages`` adds."""
    trees = train(documents.where(~held_out(F.col("doc_id"))))
    shared = documents.sparkSession.sparkContext.broadcast(trees)
    new = StructType().add("lang_pred", "string").add("score", "double").add("bits_per_byte", "double")

    def judge(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        trees = shared.value
        for piece in pieces_by_size((pa.record_batch([a], ["bytes"]) for a in arrays), "bytes", PIECE_BYTES):
            texts = piece["bytes"].to_pylist()
            lang, score, rate = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.zeros(len(texts))
            known = [i for i, t in enumerate(texts) if t is not None] if trees else []
            if known:
                words = [texts[i].lower().split() for i in known]
                bits = trees.text_bits(words)
                best = bits.argmin(1)
                least = bits.min(1)
                score[known] = 1.0 / np.exp2(np.maximum(least[:, None] - bits, -1000.0)).sum(1)
                rate[known] = least / [sum(map(len, w)) + len(w) for w in words]
                for i, b in zip(known, best.tolist()):
                    lang[i] = trees.languages[b]
            yield pa.StructArray.from_arrays([pa.array(lang, pa.string()), pa.array(score), pa.array(rate)], new.names)

    # Only texts go to Python and only results come back; the rows wait in Spark.
    # Called nondeterministic, a text is judged once, however many results are used.
    judged = F.arrow_udf(judge, new).asNondeterministic()
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return documents.select(
        F.struct(*documents.columns).alias("row"), held_out(F.col("doc_id")).alias("held_out"),
        judged(F.when(letters, F.col("text").cast("binary"))).alias("found"),
    ).select("row", "held_out", "found.*")


def identify_languages(documents: DataFrame) -> DataFrame:
    """The language of every document, learnt from those that have one.

    Takes doc_id, text and lang and returns all columns of ``documents`` but
    clashing ones, with held_out (not learnt from), lang_pred, score (the
    probability of that language against the others, 0 to 1) and
    bits_per_byte (what its tree needs for the text). A text that is null or
    has no letter, or any text if no language could be learnt, is ``und`` with
    score 0. Rows that repeat a doc_id are judged one by one.
    """
    own = (F.col("row")[c].alias(c) for c in documents.columns if c not in RESULTS)
    return identified_rows(documents).select(*own, *RESULTS)
