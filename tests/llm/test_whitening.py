"""Whitened embeddings and the eigenvalue solver against numpy."""

from __future__ import annotations

import math
from decimal import Decimal

import numpy as np
import pytest

from stowage.llm import whitening
from stowage.llm.symmetric_eigen import leading_eigenpairs

SCHEMA = "vec_id long, embedding array<float>, n string, vector long, whitened int, id string"


def matrices() -> list[np.ndarray]:
    rng = np.random.default_rng(4)
    out = [x.T @ x for x in (rng.standard_normal((3 * n, n)) for n in (1, 2, 3, 7, 60))]
    few = rng.standard_normal((3, 30))
    return [*out, few.T @ few, np.eye(9), np.zeros((6, 6)), np.diag(np.arange(12.0)), np.kron(np.eye(6), [[2, 1], [1, 2]])]


@pytest.mark.parametrize("matrix", matrices())
def test_eigenpairs(matrix):
    values, vectors = leading_eigenpairs(matrix, 8)
    size = max(1.0, np.abs(matrix).max())
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:8], atol=1e-12 * size)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * size)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(6)
    good = (rng.standard_normal((700, 12)) @ rng.standard_normal((12, 12)) / 9).astype(np.float32)
    good[5] = good[6]
    odd = [None, [], [None] * 12, [float("nan")] + [0.0] * 11, [float("inf")] * 12, [1.0] * 3]
    rows = [(k, v.tolist(), "n", 1, 2, "i") for k, v in enumerate(good)] + [(1000 + k, v, None, None, None, None) for k, v in enumerate(odd)]
    got = whitening.whiten(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()
    assert sorted(r["id"] for r in got) == list(range(700))
    x = np.array([[math.floor(1024 * float(c)) + 100_000 for c in v] for v in good])
    centred = x - x.mean(0)
    matrix = centred.T @ centred / 700
    values, vectors = np.linalg.eigh(matrix)
    expected = (centred @ vectors / np.sqrt(values))[:, ::-1][:, :8]
    found = np.array([r["whitened"] for r in sorted(got, key=lambda r: r["id"])])
    assert np.allclose(found * np.sign(found[0] * expected[0]), expected, atol=1e-7)
    for r in got:
        assert r["deviation"] == sum((700 * int(a) - int(s)) ** 2 for a, s in zip(x[r["id"]], x.sum(0)))
        assert np.allclose(r["explained"], (values / np.trace(matrix))[::-1][:8]) and r["n"] == 700
        assert r["identity_error"] < 1e-9


def test_tables_without_variance(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    none = spark.createDataFrame([(1, None), (2, [None])], "vec_id long, embedding array<float>")
    assert whitening.whiten(none).count() == 0
    same = spark.createDataFrame([(1, [0.5, 3.0]), (1, [0.5, 3.0])], "vec_id long, embedding array<double>")
    assert [(r["whitened"], r["deviation"]) for r in whitening.whiten(same).collect()] == [([], 0)] * 2


def test_huge_entries_stay_exact(spark):
    rows = [(1, [3e30, 0.0]), (2, [-1e8, 1.0]), (3, [0.0, 2.0])]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    x = [[2 ** 40 + 100_000, 100_000], [-102_400_000_000 + 100_000, 101_024], [100_000, 102_048]]
    sums = [sum(c) for c in zip(*x)]
    assert {r["id"]: r["deviation"] for r in got} == {k + 1: Decimal(sum((3 * a - s) ** 2 for a, s in zip(v, sums))) for k, v in enumerate(x)}
