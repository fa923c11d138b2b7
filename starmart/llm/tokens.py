"""Encoding many texts with a public tokenizer, each different word once.

Both kinds of tokenizer used here treat the texts before and after a gap
between words on their own: no token and no rule of theirs reaches across. So a
text's ids are those of its pieces (a word with the white space before it), and
most pieces have been seen before.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from string import punctuation

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Pieces remembered in each of two generations, some 200 bytes each.
REMEMBERED = 600_000

_PIECE = re.compile(r"[ \n]*[^ \n]+")
# Pieces that may be encoded alone. Other white space than spaces and line
# feeds is left to the tokenizer, which may join it with its neighbours.
_SAFE = re.compile(r"[ \n]*\S+|")
# What any other piece has, when pieces are joined with zero bytes.
_ODD = re.compile(r"[^\S \n]|[ \n](?:\0|\Z)")

# Pieces of one Latin word and punctuation are taken apart: both tokenizers encode
# their parts alone, and a word needs none of the rules that find words. Left out are
# apostrophes, which may belong to a word, and the letter that lower-casing takes apart.
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
_MARKS = punctuation.replace("'", "")


class _Spelling(dict):
    """How byte-level vocabularies spell a character, by code point."""

    _bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, code: int) -> str:
        self[code] = spelt = self._bytes.pre_tokenize_str(chr(code))[0][0]
        return spelt


class TextEncoder:
    """Ids of whole texts as little-endian 32-bit integers, without special tokens.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        # Both vocabularies spell a token with one character per byte; a word's
        # last token may end in a mark that stands for no byte.
        mark = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        self._bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._bytes[i] = len(token.removesuffix(mark))
        self._drops_spaces = bool(mark)
        self._model = self._tokenizer.model
        self._spelling = _Spelling({0: "\0"})  # zero bytes keep words apart
        self._line_feed = self._ids("\n").tobytes()
        self._recent: dict[str, bytes | None] = {"": b""}
        self._older: dict[str, bytes | None] = {}

    def _ids(self, text: str) -> np.ndarray:
        # The batch form leaves out the tokens' places in the text, which nobody reads here.
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, pieces: set[str]) -> None:
        """Makes the ids of all pieces known; None for a piece that can't stand alone."""
        recent, older = self._recent, self._older
        new = []
        for piece in pieces.difference(recent):
            if piece in older:
                recent[piece] = older[piece]
            else:
                new.append(piece)
        if _ODD.search("\0".join(new)):
            odd = [p for p in new if not _SAFE.fullmatch(p)]
            recent.update((p, self._ids(p).tobytes() if self._drops_spaces else None) for p in odd)
            new = [p for p in new if p not in recent]
        new = self._learn_latin(new)
        if not self._drops_spaces:
            # Pieces at the start of a text have no white space that keeps them apart.
            for piece in [p for p in new if p[:1] not in (" ", "\n")]:
                recent[piece] = self._ids(piece).tobytes()
            new = [p for p in new if p[:1] in (" ", "\n")]
        for i in range(0, len(new), 2_000):
            self._encode_joined(new[i : i + 2_000])

    def _learn_latin(self, pieces: list[str]) -> list[str]:
        """Encodes the pieces of one Latin word and punctuation; returns the others."""
        recent = self._recent
        found, words, ends, others = [], [], [], []
        for piece in pieces:
            body = piece.rstrip(_MARKS)
            word = body.removeprefix("\n")
            letters = word.removeprefix(" ")
            if letters.isalpha() and (letters.isascii() or _LATIN.fullmatch(letters)):
                found.append(piece)
                words.append(word)
                ends.append(piece[len(body) :])
            else:
                others.append(piece)
        if self._drops_spaces:
            words = "\0".join(words).lower().split("\0")
        for marks in set(ends).difference(recent):
            recent[marks] = self._ids(marks).tobytes()
        self._encode_words(list(set(words).difference(recent)))
        for piece, word, marks in zip(found, words, ends):
            ids = recent[word] + recent[marks] if marks else recent[word]
            recent[piece] = self._line_feed + ids if piece[0] == "\n" else ids
        return others

    def _encode_words(self, words: list[str]) -> None:
        """Encodes single words, which need no rules that find words."""
        tokenize, ids, ends = self._model.tokenize, [], []
        for spelt in "\0".join(words).translate(self._spelling).split("\0"):
            ids += [token.id for token in tokenize(spelt)]
            ends.append(4 * len(ids))
        data = np.array(ids, "<u4").tobytes()
        self._recent.update((word, data[start:end]) for word, start, end in zip(words, [0, *ends], ends))

    def _encode_joined(self, pieces: list[str]) -> None:
        """Encodes the pieces as one text and cuts the ids where the pieces' bytes end."""
        text, spelt = "".join(pieces), pieces
        if self._drops_spaces:
            text = " ".join(pieces)
            spelt = self._tokenizer.normalizer.normalize_str(text).split(" ")
        ids = self._ids(text)
        # The zero byte after each piece is taken off again.
        marks = np.flatnonzero(np.frombuffer(("\0".join(spelt) + "\0").encode(), np.uint8) == 0)
        ends = marks - np.arange(len(marks))
        reached = np.cumsum(self._bytes[ids])
        cuts = np.searchsorted(reached, ends) + 1
        if len(marks) != len(pieces) or len(ids) < cuts[-1] or (reached[cuts - 1] != ends).any():
            self._recent.update((p, self._ids(p).tobytes()) for p in pieces)
            return
        data, start = ids.tobytes(), 0
        for piece, end in zip(pieces, (4 * cuts).tolist()):
            self._recent[piece] = data[start:end]
            start = end

    def _cut(self, text: str) -> list[str]:
        """The pieces of a text: words, with the white space before them if it counts."""
        if "\0" in text:  # marks the cuts; texts that have one are encoded whole
            return []
        if self._drops_spaces:
            return text.replace("\n", " ").split(" ")
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self._recent) > REMEMBERED:
            self._older, self._recent = self._recent, {"": b""}
        cut = [self._cut(t) for t in texts]
        self._learn(set().union(*cut))
        known, out = self._recent.__getitem__, []
        for text, pieces in zip(texts, cut):
            try:
                out.append(b"".join(map(known, pieces)) if pieces else self._ids(text).tobytes())
            except TypeError:  # a piece that can't stand alone
                out.append(self._encode_gaps(text))
        return out

    def _encode_gaps(self, text: str) -> bytes:
        """Encodes a text with gaps of several characters."""
        body = text.rstrip(" \n")
        pieces = _PIECE.findall(body)
        self._learn(set(pieces))
        ids = [self._recent[p] for p in pieces]
        if None in ids:
            return self._ids(text).tobytes()
        return b"".join(ids) + self._ids(text[len(body) :]).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per file and Python worker, which keeps what it has learnt."""
    return TextEncoder(path)
