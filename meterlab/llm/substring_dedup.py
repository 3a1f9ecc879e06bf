"""Remove word sequences that an earlier document has too, with prefix-partitioned suffix trees.

Suffixes whose anchor is shared (see ``repeats``) are split by prefix into groups that fit in
memory. The prefix is the anchor; where that is so common that its group would grow with the
corpus, it is extended to the whole window, and each piece sends a window once. In a group the
suffixes are sorted into a suffix tree, level by level; its internal nodes at the depth of a window
are the repeats, and each knows the smallest document below it.

Windows are judged on the input and never cross documents. Null and empty texts have no words. A
null ``doc_id`` comes after all others. A document of a text that an earlier document has in full
loses all words, if it has enough for a window.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from meterlab.llm.repeats import PIECES_PER_BUCKET, Units, candidates, covered, pieces, runs, shared_anchors, sorted_suffixes
from meterlab.llm.text import RangeHash, flat, word_bounds, word_codes

WINDOW, RUN = 13, 4


def _suffixes(texts: DataFrame, anchors: DataFrame, groups: int, window: int) -> DataFrame:
    """``prefix_group, words, piece, at, count, first``: the words that ``count`` windows from ``at``
    cover, and their document. Without ``words``: windows that an earlier text of the piece has."""

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        units = Units.of(left, words=True)
        found, common = candidates(units, right, window, RUN)
        text = np.searchsorted(units.first, found.begin, "right") - 1
        ids = units.table["first"].to_numpy()
        # Windows of a common anchor go by their whole content, and only for their earliest text.
        many = found[common]
        begin = np.repeat(many.begin - np.cumsum(many.count) + many.count, many.count) + np.arange(many.count.sum())
        whole, owner = RangeHash(units.codes)(begin, begin + window), ids[np.repeat(text[common], many.count)]
        order = np.lexsort((owner, whole))
        new = np.ones(len(order), bool)
        new[1:] = whole[order][1:] != whole[order][:-1]
        least = np.empty_like(owner)
        least[order] = owner[order][np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else owner
        later = owner > least
        # What is settled here needs no group, and is spread by place.
        prefix = np.concatenate([found.gram[~common], whole[~later], begin[later].astype(np.uint64)])
        at = np.concatenate([found.begin[~common], begin[~later], begin[later]])
        count = np.concatenate([found.count[~common], np.ones(len(begin), np.int64)])
        first = np.concatenate([ids[text[~common]], owner[~later], owner[later]])
        raw, sent = units.raw.tobytes(), len(at) - later.sum()
        words = [raw[a:b] for a, b in zip(units.starts[at[:sent]], units.ends[(at + count - 2 + window)[:sent]], strict=True)]
        return pa.table({
            "prefix_group": pa.array((prefix % np.uint64(groups)).astype(np.int64)), "words": pa.array(words + [None] * int(later.sum()), pa.binary()),
            "piece": pa.array([key[0].as_py()] * len(at), pa.int64()), "at": pa.array(at), "count": pa.array(count), "first": pa.array(first)})

    return texts.groupBy("piece").cogroup(anchors.groupBy("piece")).applyInArrow(
        cut, "prefix_group long, words binary, piece long, at long, count long, first long")


def _later_windows(window: int, table: pa.Table) -> pa.Table:
    """``piece, at, count`` of the windows in a group that an earlier document has."""
    table = table.combine_chunks()
    column = lambda name: table[name].chunk(0).to_numpy(zero_copy_only=False)
    raw, offsets = flat(table["words"].chunk(0))
    starts, ends, first = word_bounds(raw, offsets)
    codes = word_codes(raw, starts, ends)
    sent = np.diff(offsets) > 0
    count = np.where(sent, column("count"), 0)
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    begin = first[row] + place
    order, shared = sorted_suffixes(lambda some, depth: codes[begin[some] + depth], len(begin), window)
    later = np.zeros(len(row), bool)
    if len(order):
        nodes = np.flatnonzero(shared < window)
        owner = column("first")[row[order]]
        least = np.minimum.reduceat(owner, nodes)
        later[order] = owner > np.repeat(least, np.diff(np.append(nodes, len(order))))
    at, length = runs(later, place == 0)
    piece, start = column("piece"), column("at")
    return pa.table({
        "piece": pa.array(np.concatenate([piece[~sent], piece[row[at]]])), "at": pa.array(np.concatenate([start[~sent], start[row[at]] + place[at]])),
        "count": pa.array(np.concatenate([column("count")[~sent], length]))})


def repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each distinct text (``key, key2``, see ``repeats.text_keys``): ``first`` (its smallest
    ``doc_id``), ``n_words``, ``n_removed`` and ``kept``, the words left to that document."""
    texts, count = pieces(docs)
    anchors = shared_anchors(texts, count, True, window, RUN)
    groups = 16 * (1 + count // PIECES_PER_BUCKET)
    found = _suffixes(texts, anchors, groups, window).groupBy("prefix_group").applyInArrow(
        lambda table: _later_windows(window, table), "piece long, at long, count long")

    def remove(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        units = Units.of(left, words=True)
        gone = covered(len(units.codes), right["at"].to_numpy(), right["count"].to_numpy(), window)
        kept, removed = [], []
        for i, text in enumerate(units.table["text"].to_pylist()):
            part = gone[units.first[i] : units.first[i + 1]]
            words = text.encode().split()
            kept.append(b" ".join([w for w, g in zip(words, part.tolist(), strict=True) if not g] if part.any() else words))
            removed.append(int(part.sum()))
        return pa.table({"key": units.table["key"], "key2": units.table["key2"], "first": units.table["first"],
                         "n_words": pa.array(np.diff(units.first)), "n_removed": pa.array(removed, pa.int64()), "kept": pa.array(kept, pa.binary())})

    return texts.groupBy("piece").cogroup(found.groupBy("piece")).applyInArrow(
        remove, "key long, key2 long, first long, n_words long, n_removed long, kept binary")
