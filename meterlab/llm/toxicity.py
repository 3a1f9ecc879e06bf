"""Toxicity from a weighted lexicon matched by Aho-Corasick.

Text is folded first: lower case, look-alike letters of other scripts and digits used as letters
become plain letters, and anything else becomes a space. The lexicon holds beginnings of words. It
is learned from labelled texts, with weights by how much more often each occurs in toxic ones.
Words and phrases that contain a lexicon entry but are usual in clean texts are exceptions, and
matches inside them don't count. The weighted matches are normalised by the text's length and
turned into a probability.

Null and empty texts have no match. Training texts of one class only give a constant score.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Characters of other scripts, and digits and signs, that stand for a letter. ``l`` and ``i`` are
#: written the same way (1, !, |), so both fold to ``i``.
LOOKALIKES = {
    "a": "4@аαаÀÁàá", "b": "8вβ", "c": "сϲ", "e": "3еєε", "i": "1!|lіıιӏ", "o": "0оοσ", "s": "5$ѕ",
    "t": "7тτ", "p": "рρ", "x": "хχ", "y": "уγ", "h": "һн", "k": "кκ", "m": "м", "n": "п", "u": "υ", "v": "ν", "j": "ј", "d": "ԁ", "w": "ԝ",
}
STEM = (4, 12)
MIN_LOG_ODDS = 3.0
#: Toxic texts that must have a stem, however many others there are, so words of rare languages count too.
MIN_TEXTS = 4
PHRASE_WORDS = 2


class _Folds(dict):
    """Translation table that decides on a character when it first occurs."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms
            c = chr(code - 0xFEE0)
        c = c.lower()
        folded = next((k for k, v in LOOKALIKES.items() if c in v or chr(code) in v), None) or (c if c.isalpha() else " ")
        self[code] = folded
        return folded


_FOLDS = _Folds()


def folded(text: str | None) -> str:
    """The text in plain letters, words apart by spaces, with a space at both ends."""
    return " " + " ".join((text or "").translate(_FOLDS).split()) + " "


@dataclass
class Lexicon:
    weights: dict[str, float]
    exceptions: set[str] = field(default_factory=set)
    slope: float = 4.0
    intercept: float = -2.0

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}

    def matches(self, text: str) -> list[tuple[int, int, float]]:
        """Start, end and weight of the matches in a folded text, without those in exceptions."""
        if not self.weights:
            return []
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for stem, weight in self.weights.items():
                self._automaton.add_word(" " + stem, (len(stem) + 1, weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (len(phrase) + 2, None))
            self._automaton.make_automaton()
        found = [(end - length + 1, end + 1, weight) for end, (length, weight) in self._automaton.iter(text)]
        allowed = sorted((a, b) for a, b, weight in found if weight is None)
        begins, furthest = [a for a, _ in allowed], [0, *accumulate((b for _, b in allowed), max)]
        return [m for m in found if m[2] is not None and furthest[bisect_right(begins, m[0])] < m[1]]

    def level(self, text: str) -> float:
        """Weighted matches, normalised by length."""
        total = sum(weight for *_, weight in self.matches(text))
        return total / math.log2(4 + text.count(" ")) if total else 0.0

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.level(folded(text)) + self.intercept))))


def learned(texts: Iterable[str], labels: Iterable[int], exceptions: Iterable[str] = ()) -> Lexicon:
    """Learn lexicon, exceptions and scale from texts labelled 1 (toxic) or 0."""
    rows = [(folded(t), y) for t, y in zip(texts, labels, strict=True)]
    n = Counter(y for _, y in rows)
    if not n[0] or not n[1]:
        return Lexicon({}, set(), 0.0, 0.0 if not rows else (3.0 if n[1] else -3.0))
    seen = (Counter(), Counter())
    for text, y in rows:
        words = set(text.split())
        seen[y].update({w[:k] for w in words for k in range(STEM[0], min(len(w), STEM[1]) + 1)})
    odds = lambda s: math.log((seen[1][s] + 0.5) / (n[1] + 1) * (n[0] + 1) / (seen[0][s] + 0.5))
    weights = {}
    for stem in sorted((s for s, k in seen[1].items() if k >= MIN_TEXTS and odds(s) >= MIN_LOG_ODDS), key=len):
        if not any(stem[:k] in weights for k in range(STEM[0], len(stem))):
            weights[stem] = round(odds(stem) / MIN_LOG_ODDS, 3)
    lexicon = Lexicon(weights)
    phrases = (Counter(), Counter())
    for text, y in rows:
        for start, *_ in lexicon.matches(text):
            words = text[start + 1 : start + 200].split()
            phrases[y].update(" ".join(words[:k]) for k in range(1, PHRASE_WORDS + 1))
    usual = {p for p, k in phrases[0].items() if k >= 2 and k * n[1] > 2 * phrases[1][p] * n[0]}
    lexicon = Lexicon(weights, usual | {folded(p).strip() for p in exceptions})
    # The scale: halfway between the levels that clean and toxic texts usually have.
    levels = [np.array([lexicon.level(t) for t, y in rows if y == k]) for k in (0, 1)]
    clean, toxic = np.quantile(levels[0], 0.98), np.quantile(levels[1], 0.05)
    middle = (clean + toxic) / 2 if toxic > clean else max(clean, 1e-3)
    lexicon.slope, lexicon.intercept = 3 / max(middle, 1e-3), -3.0
    return lexicon


def scored(docs: DataFrame, lexicon: Lexicon, into: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the probability ``into`` that each text is toxic.

    A column of that name is replaced. Repeated rows are all scored alike; an empty table gives an empty one.
    """
    docs = docs.drop(into)
    kept = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(into, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [lexicon.score(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], pa.array(values, pa.float64())], [*kept, into])

    return docs.select(*kept, "text").mapInArrow(score, schema)
