"""Find and remove long byte strings that occur more than once, with a distributed suffix array.

Suffixes that begin at a shared anchor (see ``repeats``) are range-partitioned by their leading
bytes, with splitters from a sample. Each bucket sorts its suffixes by multikey quicksort. The
bytes that a suffix shares with its neighbours in that order bound how far its windows can match;
windows within the bound are compared. Those that also lie within what their suffix shares with the
first or last one of the bucket may have equals across the boundary and are compared over all buckets.

Strings are judged on the input and never cross documents. Null and empty texts lose nothing. Equal
texts lose everything, if they are long enough to count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from meterlab.llm.joins import saved
from meterlab.llm.repeats import Units, candidates, covered, pieces, runs, shared_anchors, sorted_suffixes
from meterlab.llm.text import RangeHash, flat

WINDOW, RUN = 400, 32
#: Pieces of text whose suffixes make one bucket, on average.
PIECES_PER_BUCKET = 2
_SPANS = "piece long, at long, count long, meeting long, windows binary"


def _spans(piece: np.ndarray, at: np.ndarray, count: np.ndarray) -> pa.Table:
    none = pa.nulls(len(at))
    return pa.table({"piece": pa.array(piece), "at": pa.array(at), "count": pa.array(count), "meeting": none.cast(pa.int64()), "windows": none.cast(pa.binary())})


def _packed(hashes: np.ndarray, piece: np.ndarray, at: np.ndarray, meetings: int) -> pa.Table:
    """Windows packed by the place where equal ones of all buckets meet, as rows of hash, piece and place."""
    to = (hashes >> np.uint64(3)) % np.uint64(meetings)
    order = np.argsort(to, kind="stable")
    some, begins = np.unique(to[order], return_index=True)
    rows = np.stack([hashes.view(np.int64), piece, at], axis=1)[order]
    none = pa.nulls(len(some)).cast(pa.int64())
    return pa.table({"piece": none, "at": none, "count": none, "meeting": pa.array(some.astype(np.int64)),
                     "windows": pa.array([x.tobytes() for x in np.split(rows, begins[1:])] if len(some) else [], pa.binary())})


def _met(table: pa.Table) -> pa.Table:
    """``piece, at, count`` of the windows that came from several buckets."""
    rows = np.frombuffer(b"".join(table["windows"].to_pylist()), np.int64).reshape(-1, 3)
    _, own, times = np.unique(rows[:, 0], return_inverse=True, return_counts=True)
    rows = rows[times[own] > 1]
    return pa.table({"piece": pa.array(rows[:, 1]), "at": pa.array(rows[:, 2]), "count": pa.array(np.ones(len(rows), np.int64))})


def _suffixes(texts: DataFrame, anchors: DataFrame, window: int) -> DataFrame:
    """``suffix, before, piece, at, count``: text from a shared anchor on, the text before it that its
    ``count`` windows from ``at`` also cover. Without ``suffix``: windows that repeat in the piece."""

    def cut(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        units = Units.of(left, words=False)
        found, _ = candidates(units, right, window, RUN)
        ends = found.begin + found.count - 1 + window
        # Equal surroundings inside the piece repeat for certain, and one of them is enough to send.
        content = RangeHash(units.codes)(found.begin, ends) ^ (found.anchor - found.begin).astype(np.uint64)
        _, sent, own, times = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
        repeated = np.zeros(len(units.codes) + 1, bool)
        for b, n in zip(found.begin[times[own] > 1], found.count[times[own] > 1], strict=True) if len(own) else ():
            repeated[b : b + n] = True
        begin, length = runs(repeated, np.zeros(len(repeated), bool))
        raw = units.raw.tobytes()
        some = found[sent]
        nothing = [None] * len(begin)
        return pa.table({
            "suffix": pa.array([raw[a:e] for a, e in zip(some.anchor, ends[sent], strict=True)] + nothing, pa.binary()),
            "before": pa.array([raw[b:a] for b, a in zip(some.begin, some.anchor, strict=True)] + nothing, pa.binary()),
            "piece": pa.array([key[0].as_py()] * (len(some.begin) + len(begin)), pa.int64()),
            "at": pa.array(np.concatenate([some.begin, begin])), "count": pa.array(np.concatenate([some.count, length]))})

    return texts.groupBy("piece").cogroup(anchors.groupBy("piece")).applyInArrow(cut, "suffix binary, before binary, piece long, at long, count long")


def _repeats(window: int, meetings: int, table: pa.Table) -> Iterator[pa.Table]:
    """Repeated windows of one bucket, and those to compare with other buckets (in ``windows``)."""
    known = table.filter(pc.is_null(table["suffix"]))
    yield _spans(known["piece"].to_numpy(), known["at"].to_numpy(), known["count"].to_numpy())
    table = table.filter(pc.is_valid(table["suffix"])).combine_chunks()
    if not table.num_rows:
        return
    column = lambda name: table[name].chunk(0)
    suffixes, offsets = flat(column("suffix"))
    sizes = np.diff(offsets)
    padded = np.concatenate([suffixes, np.zeros(8, np.uint8)])

    def eight_bytes(some: np.ndarray, depth: int) -> np.ndarray:
        at = np.minimum(offsets[some] + 8 * depth, offsets[some + 1])
        keys = padded[at[:, None] + np.arange(8)]
        keys[np.arange(8) >= (offsets[some + 1] - at)[:, None]] = 0
        return keys.view(">u8").ravel().astype(np.uint64)

    order, shared = sorted_suffixes(eight_bytes, len(sizes), -(-window // 8))
    # Bytes shared with either neighbour, and with the first or last suffix of the bucket, rounded up.
    # None shares more with any other suffix, or with one beyond the boundary.
    between = np.concatenate([[window], 8 * shared[1:] + 7, [window]])
    reach, across = np.empty(len(order), np.int64), np.empty(len(order), np.int64)
    reach[order] = np.maximum(between[:-1], between[1:])
    across[order] = np.maximum(np.minimum.accumulate(between[:-1]), np.minimum.accumulate(between[:0:-1])[::-1])

    before, starts = flat(column("before"))
    joined = np.empty(len(before) + len(suffixes), np.uint8)
    text = starts[:-1] + offsets[:-1]
    lengths = np.stack([np.diff(starts), sizes], axis=1).ravel()
    from_before = np.repeat(np.arange(2 * len(sizes)) % 2 == 0, lengths)
    joined[from_before], joined[~from_before] = before, suffixes
    count = column("count").to_numpy()
    row = np.repeat(np.arange(len(count)), count)
    place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    needed = window - (np.diff(starts)[row] - place)
    able = needed <= reach[row]
    row, place, needed = row[able], place[able], needed[able]
    begin = text[row] + place
    hashes = RangeHash.of_bytes(joined)(begin, begin + window)
    by = np.argsort(hashes, kind="stable")
    same = np.zeros(len(by) + 1, bool)
    same[1:-1] = hashes[by][1:] == hashes[by][:-1]
    twice = np.zeros(len(by), bool)
    twice[by] = same[1:] | same[:-1]
    breaks = np.ones(len(row), bool)
    breaks[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)
    at, length = runs(twice, breaks)
    piece, start = column("piece").to_numpy(), column("at").to_numpy()
    yield _spans(piece[row[at]], start[row[at]] + place[at], length)
    one = np.zeros(len(by), bool)
    one[by] = ~same[:-1]
    open_ = np.flatnonzero(one & (needed <= across[row]))
    yield _packed(hashes[open_], piece[row[open_]], start[row[open_]] + place[open_], meetings)


def repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """For each distinct text (``key, key2``, see ``repeats.text_keys``): ``n_bytes``, ``removed``
    (begin and end of the byte runs that ``window``-byte repeats cover) and ``kept``, the other bytes."""
    texts, count = pieces(docs)
    anchors = shared_anchors(texts, count, False, window, RUN)
    suffixes = saved(_suffixes(texts, anchors, window))
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), count // PIECES_PER_BUCKET)

    def bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = list(batches)
        if rows:
            for out in _repeats(window, parts, pa.Table.from_batches(rows)):
                yield from out.to_batches()

    found = saved(suffixes.repartitionByRange(parts, "suffix", "piece", "at").mapInArrow(bucket, _SPANS))
    across = found.filter("meeting is not null").select("meeting", "windows").groupBy("meeting").applyInArrow(_met, "piece long, at long, count long")
    spans = found.filter("meeting is null").select("piece", "at", "count").union(across)

    def remove(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        units = Units.of(left, words=False)
        gone = covered(len(units.raw), right["at"].to_numpy(), right["count"].to_numpy(), window)
        for i in np.flatnonzero((units.table["copies"].to_numpy() > 1) & (np.diff(units.first) >= window)):
            gone[units.first[i] : units.first[i + 1]] = True
        kept, removed = [], []
        for a, b in zip(units.first[:-1], units.first[1:], strict=True):
            part = gone[a:b]
            begin, length = runs(part, np.zeros(len(part), bool))
            removed.append([{"begin": int(x), "end": int(x + n)} for x, n in zip(begin, length, strict=True)])
            kept.append(units.raw[a:b][~part].tobytes())
        return pa.table({"key": units.table["key"], "key2": units.table["key2"], "n_bytes": pa.array(np.diff(units.first)),
                         "removed": pa.array(removed, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), "kept": pa.array(kept, pa.binary())})

    return texts.groupBy("piece").cogroup(spans.groupBy("piece")).applyInArrow(
        remove, "key long, key2 long, n_bytes long, removed array<struct<begin: long, end: long>>, kept binary")
