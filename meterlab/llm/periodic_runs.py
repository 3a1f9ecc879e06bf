"""Find passages that repeat themselves with a fixed period, as loops of generated text do.

A run is a stretch of words in which words ``period`` places apart are equal, that no neighbouring
word extends, and whose period is the smallest one. Runs of at least four periods and six words count.

The texts of a batch share one suffix array, sorted by prefix doubling. A place where the sorted
suffixes part after ``d`` common words splits the suffixes that share these words in two. Each
suffix of the smaller half asks whether the suffix ``d`` words further on, or back, is in the other
half: then ``d`` words stand there twice in a row, and the next word ends the repetition. Such
a square is rotated to the left as far as it goes, which gives the whole run.

Each text is handled by itself and in full. Null, empty and blank texts have no words and no runs.
Repeated rows get equal results. An empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from meterlab.llm.text import flat, slices, word_bounds, word_codes

MIN_PERIODS, MIN_WORDS = 4, 6
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_RESULT = "struct<n_words: long, runs: array<struct<start: long, length: long, period: long>>, collapsed: string>"


class Suffixes:
    """The suffixes of all texts, sorted. ``first`` holds where each text begins, and the end of the last.

    ``levels[k]`` ranks the suffixes by their first ``2**k`` words; ranks are equal only for equal
    words of the same text. In the last level all ranks differ: it is the place in ``order``.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray):
        n = len(words)
        self.n, self.first = n, first
        self.text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        ends = first[1:][self.text]
        keys = self.text * (int(words.max(initial=0)) + 1) + words
        self.order = np.argsort(keys, kind="stable")
        new = np.ones(n + 1, bool)
        new[1:n] = keys[self.order][1:] != keys[self.order][:-1]
        rank = np.full(n + 1, -1, np.int32)
        rank[self.order] = np.maximum.accumulate(np.where(new[:n], np.arange(n), 0))
        self.levels, width = [rank], 1
        while len(tied := np.flatnonzero(~(new[:n] & new[1:]))):
            some = self.order[tied]
            ahead = some + width
            after = np.where(ahead < ends[some], rank[np.minimum(ahead, n)], -1)
            both = rank[some].astype(np.int64) * (n + 1) + after + 1
            by = np.argsort(both, kind="stable")
            both, self.order[tied] = both[by], some[by]
            fresh = np.ones(len(tied), bool)
            fresh[1:] = both[1:] != both[:-1]
            new[tied] = fresh
            rank = rank.copy()
            rank[self.order[tied]] = tied[np.maximum.accumulate(np.where(fresh, np.arange(len(tied)), 0))]
            self.levels.append(rank)
            width *= 2

    def common_words(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal from the places ``a`` and ``b`` on."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            length += (self.levels[k][a + length] == self.levels[k][b + length]).astype(np.int64) << k
        return length

    def common_words_before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many words are equal back from the places ``a`` and ``b``; ``a`` is the earlier one."""
        length = np.zeros(len(a), np.int64)
        for k in reversed(range(len(self.levels))):
            back = length + (1 << k)
            begin = np.maximum(a - back, 0)
            same = (a - back >= self.first[self.text[a]]) & (self.levels[k][begin] == self.levels[k][begin + b - a])
            length = np.where(same, back, length)
        return length


def _reach(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For places ``at`` in the sorted suffixes, the half-open range of suffixes that share ``shared[at]``
    words, which the place splits. Among equal splits the range belongs to the first one."""
    positive = np.flatnonzero(np.diff(np.concatenate([[0], shared > 0, [0]])))
    longest = int((positive[1::2] - positive[::2]).max(initial=1))
    least = [np.append(shared, 0)]
    while 1 << len(least) <= longest:
        half, last = 1 << (len(least) - 1), least[-1]
        least.append(np.minimum(last, np.concatenate([last[half:], np.zeros(min(half, len(last)), last.dtype)])[: len(last)]))
    depth, left, right = shared[at], at.copy(), at + 1
    for k in reversed(range(len(least))):
        ahead = least[k][np.minimum(right, len(shared))] >= depth
        right += ahead.astype(np.int64) << k
        begin = left - (1 << k)
        behind = (begin >= 0) & (least[k][np.maximum(begin, 0)] > depth)
        left -= behind.astype(np.int64) << k
    return left - 1, right


def runs_of(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Begin, end and period of every run, by begin and period. Equal words have equal numbers."""
    s = Suffixes(words, first)
    shared = np.zeros(s.n, np.int64)
    shared[1:] = s.common_words(s.order[1:], s.order[:-1])
    size = np.diff(first)[s.text[s.order]]
    at = np.flatnonzero((shared > 0) & (MIN_PERIODS * shared <= size))
    low, high = _reach(shared, at)
    left_is_smaller = at - low <= high - at
    begin, count = np.where(left_is_smaller, low, at), np.minimum(at - low, high - at)
    split = np.repeat(np.arange(len(at)), count)
    member = s.order[begin[split] + np.arange(len(split)) - (np.cumsum(count) - count)[split]]
    depth, place = shared[at][split], s.levels[-1]
    other_begin, other_end = np.where(left_is_smaller, at, low)[split], np.where(left_is_smaller, high, at)[split]

    squares = []
    for step in (depth, -depth):
        other = np.clip(member + step, -1, s.n)  # both ends have rank -1, which no range holds
        found = (place[other] >= other_begin) & (place[other] < other_end)
        squares.append(np.stack([np.minimum(member, other)[found], depth[found]]))
    square, period = np.concatenate(squares, axis=1)
    start, end = square - s.common_words_before(square, square + period), square + 2 * period
    enough = end - start >= np.maximum(MIN_WORDS, MIN_PERIODS * period)
    start, end, period = start[enough], end[enough], period[enough]
    # A multiple of the smallest period gives the same stretch again.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    least = np.ones(len(by), bool)
    least[1:] = (start[1:] != start[:-1]) | (end[1:] != end[:-1])
    found = np.stack([start, end, period], axis=1)[least]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapsed(raw: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The ``kept`` words of each text, joined by one space."""
    some = np.flatnonzero(kept)
    text = np.searchsorted(first, some, "right") - 1
    followed = np.zeros(len(some), bool)
    followed[:-1] = text[1:] == text[:-1]
    change = np.zeros(len(raw) + 2, np.int64)
    change[starts[some]] += 1
    # The byte after a word that another one follows is white space.
    np.add.at(change, ends[some] + followed, -1)
    raw = raw.copy()
    raw[ends[some[followed]]] = 32
    taken = np.cumsum(change[: len(raw)]) > 0
    at = np.concatenate([[0], np.cumsum(taken)])[offsets]
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(raw[taken])).cast(pa.string())


def _described(texts: pa.Array) -> pa.StructArray:
    raw, offsets = flat(texts)
    starts, ends, first = word_bounds(raw, offsets)
    found = runs_of(np.unique(word_codes(raw, starts, ends), return_inverse=True)[1], first)
    begin, end, period = found.T
    gone = np.zeros(len(starts) + 1, np.int64)
    np.add.at(gone, begin + period, 1)
    np.add.at(gone, end, -1)
    text = np.searchsorted(first, begin, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(begin - first[text]), pa.array(end - begin), pa.array(period)], fields=list(_RUN))
    edges = np.searchsorted(text, np.arange(len(offsets)))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(first)), pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), runs),
         _collapsed(raw, offsets, starts, ends, first, np.cumsum(gone[:-1]) == 0)], ["n_words", "runs", "collapsed"])


def with_runs(docs: DataFrame, into: str = "repetition") -> DataFrame:
    """``docs`` with a column ``into``: the number of words, the ``runs`` of the text (start, length and
    period in words, by start and period), and ``collapsed``, the words without all periods of a run
    but its first, joined by one space. A column of that name is replaced."""
    kept = [c for c in docs.columns if c.lower() != into.lower()]
    docs = docs.select(*[docs[c] for c in kept])
    schema = T.StructType([*docs.schema.fields, T.StructField(into, T.StructType.fromDDL(f"x {_RESULT}")[0].dataType)])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays([*part.columns, _described(part.column("text"))], [*kept, into])

    return docs.mapInArrow(describe, schema)
