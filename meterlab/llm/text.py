"""What the text operators share: words as Spark columns, and texts as flat byte arrays.

A word is a run of characters other than the six ASCII white space characters, everywhere in
this package. Inside Arrow tasks a batch of texts is handled as one byte array with offsets, so
that hashing and comparing run over whole batches and never over single Python strings.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
#: Bytes of text handled at once inside a task. A longer text is handled alone.
PIECE_BYTES = 2 << 20

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[ord(c) for c in SPACES]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15 | 5
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_powers = {}


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def word_count(text: Column) -> Column:
    """Number of words; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of at most ``limit`` bytes of text, one row at least."""
    for batch in batches:
        ends = np.cumsum(np.diff(flat(batch.column(column))[1]))
        first = 0
        while first < batch.num_rows:
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(first, last - first)
            first = last


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its rows; null reads as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data is not None else np.zeros(0, np.uint8)
    return raw, at - at[0]


def lowered(raw: np.ndarray) -> np.ndarray:
    """Bytes with A-Z in lower case."""
    return _LOWER[raw]


def word_bounds(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first word (one more at the end)."""
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = ~_IS_SPACE[raw]
    begins = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    begins[row_starts] = inside[1:-1][row_starts]
    last = offsets[1:][np.diff(offsets) > 0] - 1
    ends[last] = inside[1:-1][last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread a 64-bit hash over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n-1 at least, modulo 2 to the 64th; kept for the next call unless very many."""
    have = _powers.get(base, np.ones(1, np.uint64))
    if len(have) < n:
        while len(have) < n:
            have = np.concatenate([have, have[: n - len(have)] * np.uint64(pow(base, len(have), 2**64))])
        if n <= 2 * PIECE_BYTES:
            _powers[base] = have
    return have


class RangeHash:
    """64-bit hashes of any ranges of a sequence, equal for equal content wherever it stands."""

    def __init__(self, codes: np.ndarray):
        n = len(codes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(codes * powers(pow(_BASE, -1, 2**64), n)[:n], out=self.sums[1:])

    @classmethod
    def of_bytes(cls, raw: np.ndarray) -> RangeHash:
        return cls(_BYTE_CODES[raw])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * powers(_BASE, len(self.sums))[starts])


def word_codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit code of every word."""
    return RangeHash.of_bytes(raw)(starts, ends)
