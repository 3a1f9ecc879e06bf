"""Find documents that hold a passage of a benchmark.

Every benchmark item is compared with windows of its own length in words. Windows are placed where
a document shares a shingle with an item. A 64-bit SimHash of the weighted words of each window is
looked up in a multi-index: fingerprints are cut into one block more than the radius, so one within
the radius agrees in a block at least. The radius is small, which keeps blocks long and lookups
selective. Passages that were changed more lie beyond it, so every window is also taken that has as
many shingles of its item as the similarity needs. What is found is verified by the exact similarity
of the shingles, weighted by how often they occur.

Items are taken in sets of bounded size, each held by every task while it passes over the
documents. Letters A-Z count as a-z. Null or empty texts and items match nothing. Extra columns of
the documents pass through.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.shingles import SHINGLE_WORDS
from meterlab.llm.text import RangeHash, flat, lowered, slices, word_bounds, word_codes

SIMILARITY = 0.75
RADIUS = 3
#: Bytes of items that a task holds at once.
SET_BYTES = 8 << 20
_SHIFTS = [np.uint64(i * 64 // (RADIUS + 1)) for i in range(RADIUS + 1)]
_BLOCK = np.uint64(2 ** (64 // (RADIUS + 1)) - 1)


def fingerprints(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """SimHash of the words ``starts`` to ``ends``; each occurrence of a word counts."""
    out = np.zeros(len(starts), np.uint64)
    for at in range(0, len(starts), 2048):
        first, n = starts[at : at + 2048], (ends - starts)[at : at + 2048]
        begins = np.cumsum(n) - n
        words = codes[np.repeat(first - begins, n) + np.arange(n.sum())]
        bits = np.unpackbits(words.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int32)
        votes = 2 * np.add.reduceat(bits, begins, axis=0) > n[:, None]
        out[at : at + 2048] = np.packbits(votes, axis=1).view(np.uint64).ravel()
    return out


def similarity(a: list[bytes], b: list[bytes]) -> float:
    """Common share of the shingles of two word sequences, weighted by their counts."""
    k = min(SHINGLE_WORDS, len(a), len(b))
    of = lambda w: Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    x, y = of(a), of(b)
    return (x & y).total() / (x | y).total()


class Items:
    """Benchmark items with their shingles and fingerprints, ready for lookups."""

    def __init__(self, ids: list[int], texts: list[str]):
        kept = [(i, t.encode().lower().split()) for i, t in zip(ids, texts, strict=True) if t and t.split()]
        kept = [x for x in kept if x[1]]
        self.ids, self.words = [i for i, _ in kept], [w for _, w in kept]
        self.sizes = np.array([len(w) for w in self.words], np.int64)
        raw, offsets = flat(pa.array([b" ".join(w) for w in self.words], pa.binary()))
        starts, ends, first = word_bounds(raw, offsets)
        codes = word_codes(raw, starts, ends)
        self.prints = fingerprints(codes, first[:-1], first[1:])
        self.blocks = defaultdict(list)
        for item, p in enumerate(self.prints):
            for b, shift in enumerate(_SHIFTS):
                self.blocks[b, int((p >> shift) & _BLOCK)].append(item)
        self.blocks = {k: np.array(v) for k, v in self.blocks.items()}
        # Shingles by width: hashes in order, with the item and the place in it.
        self.shingles = {}
        ranges = RangeHash(codes)
        for width in np.unique(np.minimum(self.sizes, SHINGLE_WORDS)):
            of = np.flatnonzero(self.sizes >= width) if width == SHINGLE_WORDS else np.flatnonzero(self.sizes == width)
            item = np.repeat(of, self.sizes[of] - width + 1)
            place = np.concatenate([np.arange(self.sizes[i] - width + 1) for i in of])
            hashes = ranges(first[item] + place, first[item] + place + width)
            order = np.argsort(hashes)
            self.shingles[int(width)] = hashes[order], item[order], place[order]

    def near(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Pairs of a fingerprint and an item within the radius."""
        for w, p in enumerate(prints):
            found = [self.blocks[k] for b, s in enumerate(_SHIFTS) if (k := (b, int((p >> s) & _BLOCK))) in self.blocks]
            if found:
                some = np.unique(np.concatenate(found))
                yield from ((w, int(i)) for i in some[np.bitwise_count(self.prints[some] ^ p) <= RADIUS])

    def matches(self, raw: np.ndarray, offsets: np.ndarray) -> dict[tuple[int, int], tuple[float, int]]:
        """By text and item: the best similarity and the word where it begins."""
        raw = lowered(raw)
        starts, ends, first = word_bounds(raw, offsets)
        best: dict[tuple[int, int], tuple[float, int]] = {}
        if not len(starts) or not self.ids:
            return best
        codes = word_codes(raw, starts, ends)
        ranges, text = RangeHash(codes), np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        windows, sure = [], []
        for width, (hashes, item, place) in self.shingles.items():
            begin = np.flatnonzero(np.arange(len(starts)) + width <= first[1:][text])
            own = ranges(begin, begin + width)
            low, high = np.searchsorted(hashes, own), np.searchsorted(hashes, own, "right")
            hit = np.flatnonzero(high > low)
            n = (high - low)[hit]
            which = np.repeat(low[hit], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at = np.repeat(begin[hit], n)
            start = np.maximum(at - place[which], first[:-1][text[at]])
            end = np.minimum(at - place[which] + self.sizes[item[which]], first[1:][text[at]])
            windows.append(np.stack([start, end], axis=1))
            # No more shingles can be common than places in the window where one of the item begins.
            row = item[which] * len(starts)
            shared = np.unique(row + at)
            common = np.searchsorted(shared, row + end - width, "right") - np.searchsorted(shared, row + start)
            both = end - start + self.sizes[item[which]] - 2 * (width - 1)
            enough = (1 + SIMILARITY) * common >= SIMILARITY * both
            sure.append(np.stack([start, end, item[which]], axis=1)[enough])
        windows = np.unique(np.concatenate(windows), axis=0)
        if not len(windows):
            return best
        near = [(*windows[w], item) for w, item in self.near(fingerprints(codes, windows[:, 0], windows[:, 1]))]
        for a, b, item in np.unique(np.concatenate([np.array(near, np.int64).reshape(-1, 3), *sure]), axis=0).tolist():
            alike = similarity(raw[starts[a] : ends[b - 1]].tobytes().split(), self.words[item])
            key = int(text[a]), item
            if alike >= SIMILARITY and alike > best.get(key, (0.0,))[0]:
                best[key] = alike, int(a - first[text[a]])
        return best


def item_sets(items: DataFrame) -> Iterator[Items]:
    """The benchmark in sets of bounded size."""
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sets = 1 + 2 * total // SET_BYTES
    for k in range(sets):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)) == k).select("item_id", "text").collect()
        yield Items([r["item_id"] for r in rows], [r["text"] or "" for r in rows])


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, item_id, similarity, first_word`` for every document and item that it holds."""
    found = None
    for items in item_sets(benchmark):
        def search(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                best = items.matches(*flat(part.column("text")))
                yield pa.RecordBatch.from_arrays([
                    part.column("doc_id").take(pa.array([t for t, _ in best], pa.int64())), pa.array([items.ids[i] for _, i in best], pa.int64()),
                    pa.array([s for s, _ in best.values()], pa.float64()), pa.array([w for _, w in best.values()], pa.int64()),
                ], ["doc_id", "item_id", "similarity", "first_word"])

        rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(search, "doc_id long, item_id long, similarity double, first_word long")
        found = rows if found is None else found.union(rows)
    return found


def clean(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no item, with the columns of ``docs``."""
    for items in item_sets(benchmark):
        def keep(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for part in slices(batches, "text"):
                mask = np.ones(part.num_rows, bool)
                mask[[t for t, _ in items.matches(*flat(part.column("text")))]] = False
                yield part.filter(pa.array(mask))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs
