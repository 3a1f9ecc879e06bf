"""Whitening against a full eigenvalue decomposition."""

import numpy as np
import pytest

from meterlab.llm import queries, whitening

SPECTRA = {
    "decay": 0.7 ** np.arange(40.0), "flat": 1 + 0.01 * np.arange(40.0), "equal": np.ones(40), "groups": np.repeat([9.0, 2, 1, 0.1], 10),
    "one above all": np.append(1e6, np.ones(39)), "low rank": np.append([3.0, 2, 1], np.zeros(37)), "short": np.array([2.0, 1]),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_no_component_is_missed(name):
    spectrum = SPECTRA[name]
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(spectrum), len(spectrum))))[0]
    matrix = (turn * spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.principal(matrix, 8)
    want = np.sort(spectrum[spectrum > 0])[::-1][:8]
    assert len(values) == len(want) and np.allclose(values, want, rtol=1e-9, atol=1e-12 * want[0])
    assert np.allclose(vectors.T @ vectors, np.eye(len(want)), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * want[0] * len(spectrum)


def test_vectors_are_whitened(spark):
    rng = np.random.default_rng(3)
    data = rng.normal(size=(400, 12)) @ rng.normal(size=(12, 12)) + 50
    data[:150] = data[0]  # one vector holds a third of the rows
    odd = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [1.0] * 11 + [float("nan")]), (904, [1.0] * 11 + [float("-inf")]), (905, [1.0] * 5)]
    rows = spark.createDataFrame([*enumerate(data.tolist()), *odd], "id long, embedding array<double>").selectExpr("*", "'x' as whitened", "1 as i")
    good = whitening.usable(rows.repartition(5), "embedding")
    fit = whitening.fitted(good, components=8)
    got = whitening.whitened(good, fit).collect()
    assert len(got) == fit.n == 400 and set(got[0].asDict()) == {"id", "embedding", "whitened", "i"}
    values = np.array([r["whitened"] for r in sorted(got, key=lambda r: r["id"])])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(8), atol=1e-9) and fit.identity_error() < 1e-9
    spectrum = np.linalg.eigvalsh(np.cov(data.T, bias=True))[::-1]
    assert np.allclose(fit.explained(), spectrum[:8] / spectrum.sum())


def test_whole_numbers_are_summed_exactly(spark):
    data = np.random.default_rng(5).integers(10**5, 10**5 + 900, (50, 9))
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(data.tolist())], "vec_id long, vector array<long>")
    want = ((50 * data - data.sum(axis=0)) ** 2).sum(axis=1)
    got = queries.whitened_components(rows, 3).collect()
    assert len(got) == 150 and all(r["deviation"] == want[r["vec_id"]] and r["n"] == 50 for r in got)


def test_tables_without_variance_or_rows(spark):
    rows = spark.createDataFrame([(1, [1, 2]), (2, [1, 2])], "vec_id long, vector array<long>")
    assert queries.whitened_components(rows).count() == 0
    assert queries.whitened_components(whitening.usable(rows.limit(0), "vector")).count() == 0
