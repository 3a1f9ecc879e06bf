"""A small byte-level convolutional network that tells good documents from bad ones.

Each filter gives every run of five bytes a value, summed from a learned table of byte weights.
The values are max-pooled over chunks of 256 bytes that overlap by half and cover the whole text;
the mean and the maximum over the chunks are combined into one probability. Everything runs on
flat byte arrays in numpy.

A null or empty text has no chunks and gets the probability of the intercept. Training texts of
one class only, or none, give a constant score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterlab.llm.text import flat, slices

WIDTH = 5
FILTERS = 8
HALF_CHUNK = 128


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Network:
    table: np.ndarray  # (WIDTH, 256, FILTERS): weight of a byte at a place, by filter
    mean_weights: np.ndarray
    max_weights: np.ndarray
    intercept: float

    def pooled(self, raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Filter maxima by half chunk, where half chunks begin, each chunk's text, and all filter values."""
        padded = np.concatenate([raw, np.zeros(WIDTH, np.uint8)])
        values = self.table[0][raw]
        for j in range(1, WIDTH):
            values += self.table[j][padded[j : j + len(raw)]]
        halves = -(-np.diff(offsets) // HALF_CHUNK)
        text = np.repeat(np.arange(len(halves)), halves)
        first = np.cumsum(halves) - halves
        begins = offsets[:-1][text] + (np.arange(len(text)) - first[text]) * HALF_CHUNK
        best = np.maximum.reduceat(values, begins, axis=0) if len(begins) else np.zeros((0, FILTERS), np.float32)
        return best, begins, text, values

    def chunks(self, best: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Maxima of the overlapping chunks, and whether each comes from the next half chunk."""
        after = np.roll(best, -1, axis=0)
        after[np.roll(text, -1) != text] = -np.inf
        if len(text):
            after[-1] = -np.inf
        return np.maximum(best, after), after > best

    def features(self, active: np.ndarray, text: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        counts = np.bincount(text, minlength=n)
        mean, most = np.zeros((n, FILTERS)), np.zeros((n, FILTERS))
        if len(text):
            begins = np.searchsorted(text, np.flatnonzero(counts))
            mean[counts > 0] = np.add.reduceat(active, begins, axis=0) / counts[counts > 0, None]
            most[counts > 0] = np.maximum.reduceat(active, begins, axis=0)
        return mean, most, counts

    def scores(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        best, _, text, _ = self.pooled(raw, offsets)
        mean, most, _ = self.features(_squash(self.chunks(best, text)[0]), text, len(offsets) - 1)
        return _squash(mean @ self.mean_weights + most @ self.max_weights + self.intercept)


def trained(texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.05, batch: int = 64) -> Network:
    """Fit the network by gradient descent (Adam), both classes weighing the same."""
    rng = np.random.default_rng(7)
    y = np.array(labels, float)
    net = Network((rng.normal(0, 0.3, (WIDTH, 256, FILTERS))).astype(np.float32), rng.normal(0, 0.5, FILTERS), rng.normal(0, 0.5, FILTERS), 0.0)
    if len(set(labels)) < 2:
        net.mean_weights[:] = net.max_weights[:] = 0
        net.intercept = 4.0 * (2 * y.mean() - 1) if len(y) else 0.0
        return net
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    params = {"table": net.table, "mean_weights": net.mean_weights, "max_weights": net.max_weights, "intercept": np.zeros(1)}
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in params.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), batch):
            some = order[at : at + batch]
            raw, offsets = flat(pa.array([texts[i] for i in some], pa.string()))
            best, begins, text, values = net.pooled(raw, offsets)
            top, from_next = net.chunks(best, text)
            active = _squash(top)
            mean, most, counts = net.features(active, text, len(some))
            p = _squash(mean @ net.mean_weights + most @ net.max_weights + net.intercept)
            error = (p - y[some]) * weight[some] / len(some)
            back = (error[:, None] * net.mean_weights / np.maximum(counts, 1)[:, None])[text]
            back = (back + (active == most[text]) * error[text, None] * net.max_weights) * active * (1 - active)
            grads = {"mean_weights": mean.T @ error, "max_weights": most.T @ error, "intercept": np.array([error.sum()]), "table": np.zeros_like(net.table)}
            # A chunk's gradient reaches the bytes of its highest value only.
            half = np.arange(len(text))[:, None] + from_next
            ends = np.append(begins[1:], len(raw))
            where = np.zeros_like(half)
            for h in range(len(text)):
                where[h] = begins[h] + values[begins[h] : ends[h]].argmax(axis=0)
            where = np.take_along_axis(where, half, axis=0)
            padded = np.concatenate([raw, np.zeros(WIDTH, np.uint8)])
            for j in range(WIDTH):
                np.add.at(grads["table"][j], (padded[where + j], np.arange(FILTERS)), back)
            step += 1
            for k, v in params.items():
                m, s = moments[k]
                m += 0.1 * (grads[k] - m)
                s += 0.01 * (grads[k] ** 2 - s)
                v -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
            net.intercept = float(params["intercept"][0])
    return net


def scored(docs: DataFrame, net: Network, into: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the probability ``into`` that each text is good.

    A column of that name is replaced. Repeated rows are all scored alike; an empty table gives an empty one.
    """
    docs = docs.drop(into)
    kept = [c for c in docs.columns if c != "text"]
    schema = T.StructType([*[docs.schema[c] for c in kept], T.StructField(into, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            values = net.scores(*flat(part.column("text")))
            yield pa.RecordBatch.from_arrays([*[part.column(c) for c in kept], pa.array(values, pa.float64())], [*kept, into])

    return docs.select(*kept, F.col("text")).mapInArrow(score, schema)
