"""Refined eigenvectors against known ones, and whitening of small tables with odd rows."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from trafficrank.llm.whitening import eigenvectors, fit_whitening, identity_error, whitened_vectors, whole_vectors

SCHEMA = "vec_id long, embedding array<float>, n string"


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [5, 5, 5, 1, 1], [1, 1 - 1e-12, 1 - 2e-12, 0.5, 0.5 - 1e-9], [1e6, 1e6 - 1e-6] + [1] * 20, [0, 0]])
def test_eigenvectors_are_right_beyond_double_precision(values):
    d, dice = len(values), np.random.default_rng(1)
    known = np.linalg.qr(dice.standard_normal((d, d)))[0].astype(np.longdouble)
    for _ in range(3):
        known = known @ (3 * np.eye(d) - known.T @ known) / 2
    matrix = known * np.array(values, np.longdouble) @ known.T
    found, axes = eigenvectors((matrix + matrix.T) / 2)
    top = max(values) or 1
    assert np.abs(found - np.array(values)).max() <= 1e-17 * top
    assert np.abs(axes.T @ axes - np.eye(d)).max() < 1e-17
    assert np.abs(matrix @ axes - axes * found).max() < 1e-17 * top


def test_whitening_equals_a_plain_computation(spark):
    dice = np.random.default_rng(2)
    rows = (dice.standard_normal((300, 6)) @ dice.standard_normal((6, 6))).astype(np.float32)
    odd = [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1.0, 2.0])]
    table = spark.createDataFrame([*((i, r.tolist(), "own") for i, r in enumerate(rows)), *((i, v, "own") for i, v in odd), (None, rows[0].tolist(), None)], SCHEMA)
    vectors = whole_vectors(table, "embedding", 1024).drop("embedding")
    fit = fit_whitening(vectors, 4)
    white = whitened_vectors(vectors, fit)
    got = {r.vec_id: r for r in white.collect()}

    whole = np.floor(1024 * np.vstack([rows, rows[:1]]).astype(float))
    n, centred = len(whole), whole - whole.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    want = centred @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = np.array([got[i].whitened for i in [*range(300), None]])
    assert fit.n == n == len(got)
    assert np.abs(found * np.sign((found * want).sum(axis=0)) - want).max() < 1e-10
    far = [[n * int(x) - int(s) for x, s in zip(row, whole.sum(axis=0), strict=True)] for row in whole]
    assert [got[i].deviation for i in range(300)] == [Decimal(sum(f * f for f in row)) for row in far[:300]]
    assert got[0].n == "own" and got[None].n is None
    assert identity_error(white, fit) < 1e-12


def test_vectors_without_variance_and_large_entries(spark):
    def whiten(vectors):
        table = whole_vectors(spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA), "embedding", 1)
        fit = fit_whitening(table, 2)
        return fit and [tuple(r) for r in whitened_vectors(table.select("vector"), fit).select("deviation", "whitened").collect()]

    assert whiten([]) is None
    assert whiten([[1.0, 2.0]] * 3) == [(0, [None, None])] * 3
    (near, left), (_, right) = whiten([[0.0, 7.0], [2.0**49, 7.0]])
    assert near == 2**98 and left[0] == -right[0] and abs(left[0]) == 1 and left[1] is None
