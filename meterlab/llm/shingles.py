"""Word shingles of a batch of texts, as hashes in flat arrays."""

from __future__ import annotations

import numpy as np

from meterlab.llm.text import RangeHash, lowered, mixed, word_bounds, word_codes

SHINGLE_WORDS = 5


def shingle_sets(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text: their hashes, text by text, and the offsets of the texts.

    A-Z count as a-z. A text with fewer than five words has its whole sequence as one shingle;
    one without words has none.
    """
    raw = lowered(raw)
    starts, ends, first = word_bounds(raw, offsets)
    counts = np.diff(first)
    made = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(counts)), made)
    begin = first[:-1][text] + np.arange(len(text)) - (np.cumsum(made) - made)[text]
    hashes = RangeHash(word_codes(raw, starts, ends))(begin, np.minimum(begin + SHINGLE_WORDS, first[1:][text]))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One 64-bit hash per set, equal for equal sets; 0 for the empty set."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(hashes ^ np.uint64(0xA5A5A5A5)))])
    return np.where(np.diff(offsets) > 0, mixed(sums[offsets[1:]] - sums[offsets[:-1]] + np.diff(offsets).astype(np.uint64)) | np.uint64(1), np.uint64(0))
