"""Whitened vectors equal those of a full eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from corpus_refinery.llm.whitening import fixed_point, leading_eigenvectors, whiten


def quantised(spark, rows):
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>, n string")
    return frame.select("vec_id", "n", fixed_point("vector").alias("x"))


def test_matches_full_eigendecomposition(spark):
    random = np.random.default_rng(3)
    points = random.standard_normal((200, 12)) * np.linspace(3, 1, 12)
    odd = [(500, None, None), (501, [float("nan")] + [0.0] * 11, ""), (502, [None] + [0.0] * 11, ""), (503, [float("inf")] + [0.0] * 11, ""), (504, [], "")]
    rows = [*enumerate(points.tolist()), (7, points[7].tolist()), (None, points[8].tolist())]
    found = whiten(quantised(spark, [(*x, "clash") for x in rows] + odd), components=4).collect()
    x = np.floor(64 * points).astype(np.int64) + 1_000_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1][:, :4]
    want = centred @ axes / np.sqrt(values[:4])
    assert len(found) == 202 and {r["n"] for r in found} == {200}
    for r in found:
        k = 8 if r["vec_id"] is None else r["vec_id"]
        assert np.allclose(np.abs(r["coordinates"]), np.abs(want[k]), atol=1e-9)
        assert np.allclose(r["explained"], values[:4] / values.sum())
    assert found[0]["identity_error"] < 1e-9


def test_few_directions_and_no_vectors(spark):
    flat = [(k, [float(k), 2.0 * k, 1.0], "") for k in range(9)]
    assert {len(r["coordinates"]) for r in whiten(quantised(spark, flat)).collect()} == {1}
    assert [list(r["coordinates"]) for r in whiten(quantised(spark, [(1, [1.0, 2.0], "")] * 3)).collect()] == [[]] * 3
    assert whiten(quantised(spark, [(1, None, "")])).collect() == []
    assert whiten(quantised(spark, [])).columns == ["vec_id", "x", "coordinates", "explained", "n", "sums", "identity_error"]


def test_close_eigenvalues_are_told_apart():
    random = np.random.default_rng(5)
    axes = np.linalg.qr(random.standard_normal((80, 80)))[0]
    values = 1 + np.arange(80)[::-1] / 100
    found, vectors = leading_eigenvectors(lambda block: axes @ (values[:, None] * (axes.T @ block)), 80, 5)
    assert np.allclose(found, values[:5], rtol=1e-12)
    assert np.allclose(np.abs(axes[:, :5].T @ vectors), np.eye(5), atol=1e-9)


def test_vectors_of_different_length_are_refused(spark):
    with pytest.raises(ValueError, match="between 1 and 2"):
        whiten(quantised(spark, [(1, [1.0], ""), (2, [1.0, 2.0], "")]))
