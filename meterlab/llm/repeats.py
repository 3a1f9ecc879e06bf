"""Narrow a corpus down to the windows that may repeat.

Windows of a fixed length are compared over the whole corpus without moving them all. Each window
names its anchor: the short run inside it with the least hash, which equal windows share wherever
they stand. Only anchors are exchanged at first, one for many windows. Where an anchor is found
once, none of its windows repeats; the others go on with their text to the method proper.

Equal texts are one text with a count. Texts are grouped by hash into pieces of about two
megabytes, which tasks handle as flat arrays. A piece always holds the same texts in the same
order, so a place in it can be named by number, also when a lost task is repeated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlab.llm.text import PIECE_BYTES, RangeHash, flat, word_bounds, word_codes

LAST_ID = 2**63 - 1
PIECES_PER_BUCKET = 32
_PLACE_BITS = np.uint64(31)
#: An anchor found more often than this is too common for its windows to meet in one group.
COMMON = 5000
TEXT_COLUMNS = "piece long, key long, key2 long, text string, first long, copies long"


def text_keys(text: Column) -> tuple[Column, Column]:
    """Two hashes that tell texts apart; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.xxhash64(text).alias("key"), F.xxhash64(F.lit(1), text).alias("key2")


def _combined(table: pa.Table) -> pa.Table:
    """One row per text, in a fixed order, with its least id and its number of documents."""
    out = table.group_by(["piece", "key", "key2", "text"]).aggregate([("first", "min"), ("copies", "sum")])
    out = out.rename_columns({"first_min": "first", "copies_sum": "copies"}).sort_by([("key", "ascending"), ("key2", "ascending")])
    return out.select(["piece", "key", "key2", "text", "first", "copies"])


def pieces(docs: DataFrame) -> tuple[DataFrame, int]:
    """The distinct texts of ``docs`` dealt out by ``piece``, and the number of pieces."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // PIECE_BYTES
    key, key2 = text_keys(docs["text"])
    rows = docs.select(
        F.pmod(key, F.lit(count)).alias("piece"), key, key2, F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(docs["doc_id"].cast("long"), F.lit(LAST_ID)).alias("first"), F.lit(1).cast("long").alias("copies"))

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _combined(pa.Table.from_batches([batch])).to_batches()

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.mapInArrow(combine, TEXT_COLUMNS).repartition(max(parts, count // 64), "piece"), count


@dataclass
class Units:
    """The bytes or words of a piece: codes, where texts begin, and where units lie in the text."""

    table: pa.Table
    raw: np.ndarray
    codes: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, words: bool) -> Units:
        table = _combined(table).combine_chunks()
        column = table.column("text").chunk(0) if table.num_rows else pa.array([], pa.string())
        raw, offsets = flat(column)
        if words:
            starts, ends, first = word_bounds(raw, offsets)
            return cls(table, raw, word_codes(raw, starts, ends), first, starts, ends)
        places = np.arange(len(raw))
        return cls(table, raw, raw.astype(np.uint64) + np.uint64(1), offsets, places, places + 1)


@dataclass
class Blocks:
    """Runs of windows with the same anchor: the anchor's hash and place, first window and number of windows."""

    gram: np.ndarray
    anchor: np.ndarray
    begin: np.ndarray
    count: np.ndarray

    def __getitem__(self, some: np.ndarray) -> Blocks:
        return Blocks(self.gram[some], self.anchor[some], self.begin[some], self.count[some])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` values in a row."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.uint64(2**64 - 1))
    padded[:n] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def blocks(units: Units, window: int, run: int) -> Blocks:
    """All windows of the texts, by anchor. The anchor is a run of ``run`` units."""
    n = len(units.codes)
    if n < window:
        none = np.zeros(0, np.int64)
        return Blocks(none.astype(np.uint64), none, none, none)
    at = np.arange(n - run + 1)
    grams = RangeHash(units.codes)(at, at + run)
    least = _sliding_min((grams >> _PLACE_BITS << _PLACE_BITS) | at.astype(np.uint64), window - run + 1)
    anchor = (least & np.uint64(2**31 - 1)).astype(np.int64)
    fits = np.zeros(n + 1, np.int64)  # windows may not cross into the next text
    sizes = np.diff(units.first)
    long = sizes >= window
    np.add.at(fits, units.first[:-1][long], 1)
    np.add.at(fits, units.first[1:][long] - window + 1, -1)
    begin = np.flatnonzero(np.cumsum(fits)[: len(anchor)])
    anchor = anchor[begin]
    new = np.ones(len(begin), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (begin[1:] != begin[:-1] + 1)
    edges = np.append(np.flatnonzero(new), len(begin))
    return Blocks(grams[anchor[new]], anchor[new], begin[new], np.diff(edges))


def shared_anchors(texts: DataFrame, count: int, words: bool, window: int, run: int) -> DataFrame:
    """``piece, grams, common``: anchors of each piece that another piece has too, packed as bytes.

    ``common`` has one byte per anchor: 1 if it is found very often.
    """
    buckets = 1 + count // PIECES_PER_BUCKET

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        grams, times = np.unique(blocks(Units.of(table, words), window, run).gram, return_counts=True)
        bucket = (grams >> np.uint64(3)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        some, begins = np.unique(bucket[order], return_index=True)
        packed = lambda x: pa.array([part.tobytes() for part in np.split(x[order], begins[1:])] if len(some) else [], pa.binary())
        return pa.table({"bucket": pa.array(some.astype(np.int64)), "piece": pa.array([key[0].as_py()] * len(some), pa.int64()),
                         "grams": packed(grams), "times": packed(np.minimum(times, 65535).astype(np.uint16))})

    def meet(key: tuple, table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        raw, offsets = flat(table.column("grams").chunk(0))
        grams, times = raw.view(np.uint64), flat(table.column("times").chunk(0))[0].view(np.uint16)
        _, own, pieces_with = np.unique(grams, return_inverse=True, return_counts=True)
        shared, times = pieces_with[own] > 1, np.bincount(own, times)[own]
        piece = np.repeat(np.arange(table.num_rows), np.diff(offsets) // 8)
        grams, times, piece = grams[shared], times[shared], piece[shared]
        edges = np.searchsorted(piece, np.arange(table.num_rows + 1))
        cut = lambda x: [x[a:b].tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.table({"piece": table.column("piece"), "grams": pa.array(cut(grams), pa.binary()), "common": pa.array(cut((times > COMMON).astype(np.uint8)), pa.binary())})

    packets = texts.groupBy("piece").applyInArrow(pack, "bucket long, piece long, grams binary, times binary")
    return packets.groupBy("bucket").applyInArrow(meet, "piece long, grams binary, common binary")


def candidates(units: Units, replies: pa.Table, window: int, run: int) -> tuple[Blocks, np.ndarray]:
    """The blocks of a piece whose anchor is found elsewhere too, and whether it is common."""
    found = blocks(units, window, run)
    join = lambda name, kind: np.frombuffer(b"".join(x or b"" for x in replies.column(name).to_pylist()), kind)
    elsewhere, common = join("grams", np.uint64), join("common", np.uint8)
    order = np.argsort(elsewhere)
    elsewhere, common = elsewhere[order], common[order]
    _, own, times = np.unique(found.gram, return_inverse=True, return_counts=True)
    at = np.minimum(np.searchsorted(elsewhere, found.gram), max(len(elsewhere) - 1, 0))
    known = elsewhere[at] == found.gram if len(elsewhere) else np.zeros(len(at), bool)
    kept = known | (times[own] > 1) if len(own) else known
    return found[kept], (known & (common[at] > 0))[kept] if len(elsewhere) else np.zeros(kept.sum(), bool)


def sorted_suffixes(key_at: Callable[[np.ndarray, int], np.ndarray], n: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Multikey quicksort of ``n`` sequences by their first ``depth`` keys.

    ``key_at`` gives the keys of some sequences at a depth. Returns the order and, for each place in
    it, how many leading keys it shares with the place before. Only ties are looked at again.
    """
    order, group, shared = np.arange(n), np.zeros(n, np.int64), np.zeros(n, np.int64)
    tied = np.arange(n)
    for d in range(depth):
        if len(tied) < 2:
            break
        keys = key_at(order[tied], d)
        by = np.lexsort((keys, group[tied]))
        order[tied], keys = order[tied][by], keys[by]
        same = np.zeros(len(tied), bool)
        same[1:] = (keys[1:] == keys[:-1]) & (group[tied][1:] == group[tied][:-1])
        shared[tied[same]] = d + 1
        group[tied] = np.maximum.accumulate(np.where(same, 0, tied))
        again = same.copy()
        again[:-1] |= same[1:]
        tied = tied[again]
    return order, shared


def runs(flags: np.ndarray, breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and length of each run of set ``flags``; a run ends where ``breaks`` is set."""
    before = np.zeros(len(flags), bool)
    before[1:] = flags[:-1]
    begin = np.flatnonzero(flags & (~before | breaks))
    stops = np.append(np.flatnonzero(~flags | breaks), len(flags))
    return begin, stops[np.searchsorted(stops, begin, "right")] - begin


def covered(n: int, begins: np.ndarray, counts: np.ndarray, window: int) -> np.ndarray:
    """Which of ``n`` units lie in one of the windows."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, begins, 1)
    np.add.at(change, begins + counts - 1 + window, -1)
    return np.cumsum(change[:-1]) > 0


