"""Personal data in texts: fixed patterns, and further spans by weak supervision.

What the four base patterns find is always reported. Looser patterns find
further candidates: written-out addresses, national phone numbers, card
numbers with a wrong digit, addresses of the newer internet protocol. Several
labelers vote on every candidate, base ones included: its strict form, how known
values end or begin, words that announce one, and signs of something else. Expectation maximisation estimates how reliable each
labeler is, without any labelled data, and gives every pattern of votes a
probability. From these a logistic classifier of span features is trained,
which decides on the looser candidates.

All work on texts is done by Spark's own expressions. Only counts of vote
patterns, at most 2**FEATURES of each kind, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from starmart.llm.tables import stored

KINDS = ("email", "ip", "card", "phone")

# Base patterns. Each finds what its plain form (in the comment) finds. Their
# beginnings skip places inside a run that was tried before, and possessive
# repeats keep no way back, so that very long runs cost linear time.
BASE = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+, without the many that have fewer than the 14 digits a card needs
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    # \+[0-9][\x20().0-9-]+[0-9]
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

# Looser patterns of the same kinds.
LOOSE = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[(\[](?:at|AT)[)\]] ?[A-Za-z0-9-]{1,63}+(?: ?[(\[](?:dot|DOT)[)\]] ?[A-Za-z0-9-]{1,63}+|\.[A-Za-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9-])[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9-])",
    "phone": r"(?<![0-9A-Za-z+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
}

# The form that careful writers keep to; for cards it is the check sum.
STRICT = {
    "email": r"(?i)^[a-z0-9].*[a-z]{2}$",
    "ip": r"^(?:(?:0|[1-9][0-9]*)(?:\.|$)){4}|^[0-9a-f:]+$|^[0-9A-F:]+$",
    "phone": r"^(?:\+[1-9][0-9]{0,2}[ .-]?)?\(?[2-9]",
}

# Gazetteers: how true values of a kind tend to end or begin.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|info|io|de|fr|es|uk|eu)$",
    "ip": r"^(?!0|127\.|255\.|22[4-9]\.|23[0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^(?:\+?[1-9]|\([2-9])",
}

# Words that announce a value of the kind, in the text just before it.
CUES = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write to|correo|courriel|kontakt)\b",
    "ip": r"(?i)\b(?:ip|address|host|server|client|login|from)\b",
    "card": r"(?i)\b(?:card|visa|master ?card|amex|credit|debit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|telefon|t[ée]l[ée]phone|tel[ée]fono)\b",
}
CUE_CHARS = 40
# Matches that are placed together.
BLOCK = 256

# What stands just before numbers and names of other things: versions, orders, parts of code.
OTHERWISE = r"(?i)(?:\b(?:v|version|build|release|order|item|part|serial|ref|no|nr|id|isbn)[.:#]? ?|[=/_#$@]) ?$"

LABELERS = ("form", "known", "cue", "plain")
FEATURES = (*LABELERS, "base", "separated", "long")


def with_value(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` or a function in it uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def spans(text: Column, pattern: str) -> Column:
    """All matches of a pattern, leftmost first: array of (start, end, value, before).

    Places are in code points, the end exclusive. ``before`` is the end of the
    text between the match and the previous one.
    """
    # The text between matches, and with it every match's place. One piece more than matches follows them.
    found = F.filter(
        F.zip_with(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
            lambda value, gap: F.struct(F.char_length(gap).alias("gap"), F.char_length(value).alias("size"),
                                        value.alias("value"), F.right(gap, F.lit(CUE_CHARS)).alias("before")),
        ),
        lambda x: x["value"].isNotNull(),
    )
    span = "struct<start:int,end:int,value:string,before:string>"
    nothing = F.array().cast(f"array<{span}>")

    def place(done: Column, x: Column) -> Column:
        start = done["at"] + x["gap"]
        end = start + x["size"]
        new = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"), x["before"].alias("before"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(new)).alias("spans"))

    # An array is copied each time it grows, so matches are placed in blocks.
    def place_block(done: Column, block: Column) -> Column:
        placed = F.aggregate(block, F.struct(done["at"].alias("at"), nothing.alias("spans")), place)
        return with_value(placed, lambda p: F.struct(p["at"].alias("at"), F.concat(done["spans"], F.array(p["spans"])).alias("spans")))

    blocks = with_value(found, lambda f: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(f) - 1) / BLOCK).cast("int")), lambda b: F.slice(f, b * BLOCK + 1, BLOCK)
    ))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{span}>>").alias("spans"))
    return F.when(text.rlike(pattern), F.flatten(F.aggregate(blocks, none, place_block)["spans"])).otherwise(nothing)


def passes_luhn(digits: Column) -> Column:
    """The check sum of card numbers: every second digit from the right counts double."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def well_formed(kind: str, value: Column) -> Column:
    """What a base match must fulfil beyond its pattern."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        # Leading zeros aside, a part over 255 has four digits or a large first one.
        return ~value.rlike(r"(?:^|\.)0*(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2(?:5[6-9]|[6-9][0-9]))")
    if kind == "card":
        return F.char_length(digits).between(14, 19) & passes_luhn(digits)
    if kind == "phone":
        return F.char_length(digits).between(10, 15)
    return F.lit(True)


def _candidates(kind: str, text: Column, base: bool) -> Column:
    """Spans of one kind with the labelers' votes and the classifier's features."""
    order = KINDS.index(kind)

    def describe(s: Column) -> Column:
        value = s["value"]
        return F.struct(
            s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"),
            F.coalesce(value.rlike(STRICT[kind]) if kind in STRICT else well_formed(kind, value), F.lit(False)).alias("form"),
            value.rlike(KNOWN[kind]).alias("known"), s["before"].rlike(CUES[kind]).alias("cue"),
            (~s["before"].rlike(OTHERWISE)).alias("plain"),
            F.lit(base).alias("base"), value.rlike("[ ()-]").alias("separated"), (F.char_length(value) > 16).alias("long"),
        )

    found = spans(text, (BASE if base else LOOSE)[kind])
    return F.transform(F.filter(found, lambda s: well_formed(kind, s["value"])) if base else found, describe)


def labeler_agreement(counts: dict[tuple[bool, ...], int], rounds: int = 50) -> dict[tuple[bool, ...], float]:
    """Probability that candidates with a pattern of votes are true, by expectation maximisation.

    Each labeler votes for true candidates with one unknown frequency and for
    false ones with another, independently of the others.
    """
    votes = np.array(list(counts), float)
    n = np.array(list(counts.values()), float)
    share, hit, miss = 0.7, np.full(votes.shape[1], 0.8), np.full(votes.shape[1], 0.3)
    true = np.ones(len(n))
    for _ in range(rounds):
        log = [math.log(s) + (votes * np.log(p) + (1 - votes) * np.log(1 - p)).sum(1) for s, p in ((share, hit), (1 - share, miss))]
        true = 1 / (1 + np.exp(np.clip(log[1] - log[0], -50, 50)))
        # One imagined vote of each sort keeps all frequencies inside (0, 1).
        share = ((n * true).sum() + 1) / (n.sum() + 2)
        hit = ((n * true) @ votes + 1) / ((n * true).sum() + 2)
        miss = ((n * (1 - true)) @ votes + 1) / ((n * (1 - true)).sum() + 2)
    return dict(zip(counts, true.tolist()))


def span_classifier(features: np.ndarray, counts: np.ndarray, truth: np.ndarray, rounds: int = 300) -> np.ndarray:
    """Weights (the last one constant) of a logistic model fitted to probabilities."""
    x = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(x.shape[1])
    share = counts / counts.sum()
    for _ in range(rounds):
        off = truth - 1 / (1 + np.exp(-x @ weights))
        weights += 2.0 * (x.T @ (share * off) - 1e-3 * weights)
    return weights


def train(candidates: DataFrame) -> list[np.ndarray]:
    """A classifier for each kind, from all candidates (kind and features)."""
    rows = candidates.groupBy("kind", *FEATURES).count().collect()
    out = []
    for kind in range(len(KINDS)):
        own = [r for r in rows if r["kind"] == kind]
        if not own:
            out.append(np.zeros(len(FEATURES) + 1))
            continue
        counts: dict[tuple[bool, ...], int] = {}
        for r in own:
            votes = tuple(r[x] for x in LABELERS)
            counts[votes] = counts.get(votes, 0) + r["count"]
        agreed = labeler_agreement(counts)
        out.append(span_classifier(
            np.array([[r[x] for x in FEATURES] for r in own], float), np.array([r["count"] for r in own], float),
            np.array([agreed[tuple(r[x] for x in LABELERS)] for r in own]),
        ))
    return out


def find_personal_data(documents: DataFrame) -> DataFrame:
    """All spans of personal data in every document.

    Takes doc_id and text, ignores other columns, and returns one row per
    input row: doc_id, base and added, arrays of (start, kind, end) in text
    order with places in code points, the end exclusive, and kind an index
    into KINDS. ``added`` has what the classifier accepts beyond the base
    patterns; it never overlaps a base span. A null text has no spans.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    every = [_candidates(kind, text, base) for base in (True, False) for kind in KINDS]
    found = stored(documents.select("doc_id", F.concat(*every).alias("candidates")), "candidates")
    models = train(found.select(F.inline("candidates")))

    def accepted(s: Column) -> Column:
        sums = [sum((F.lit(float(w)) * s[x].cast("int") for w, x in zip(m, FEATURES)), F.lit(float(m[-1]))) for m in models]
        return F.element_at(F.array(*sums), s["kind"] + 1) > 0

    place = lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))
    base = F.filter("candidates", lambda s: s["base"])
    # Only what the classifier accepts is compared with base spans.
    more = F.filter("candidates", lambda s: ~s["base"] & accepted(s))
    added = with_value(base, lambda spans: F.filter(more, lambda s: ~F.exists(spans, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    return found.select(
        "doc_id", F.array_sort(F.transform(base, place)).alias("base"), F.array_sort(F.transform(added, place)).alias("added")
    )


def written(found: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"], s["end"])), ",")
