"""Whitening against numpy, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np

from wardflow.llm import whitening

SCHEMA = "vec_id long, vector array<long>, copies string, key_a string"


def test_equals_numpy(spark):
    draw = np.random.default_rng(3)
    x = draw.integers(0, 9, (150, 3)) @ draw.integers(-3, 4, (3, 4)) + 100_000 + draw.integers(0, 3, (150, 4))
    x[50:] = x[49]  # two thirds of the rows are one vector
    rows = [(i, v, "c", "k") for i, v in enumerate(x.tolist())]
    left_out = [(900, None, "c", "k"), (901, [], "c", "k"), (902, [1, None, 2, 3], "c", "k"), (903, [1, 2], "c", "k")]
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(rows + left_out, SCHEMA).repartition(5), 3).collect()}
    assert sorted(found) == list(range(150))
    variance, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :3] / np.sqrt(variance[::-1][:3])
    got = np.array([found[i].whitened for i in range(150)])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want)
    assert np.allclose(found[0].explained, variance[::-1][:3] / variance.sum())
    assert found[0].identity_error < 1e-9
    assert [found[i].deviation for i in range(150)] == ((150 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()


def test_no_variance_and_huge_values(spark):
    same = whitening.whiten(spark.createDataFrame([(i, [5, 7], "", "") for i in range(3)], SCHEMA)).collect()
    assert [(r.n, r.deviation, r.whitened, r.explained, r.identity_error) for r in same] == [(3, 0, [0.0, 0.0], [0.0, 0.0], 0.0)] * 3
    far = whitening.whiten(spark.createDataFrame([(1, [1 << 62, 0], "", ""), (2, [-(1 << 62), 0], "", "")], SCHEMA)).collect()
    assert [r.deviation for r in far] == [None, None]
    near = whitening.whiten(spark.createDataFrame([(1, [1 << 62, 0], "", ""), (2, [(1 << 62) + 2, 0], "", "")], SCHEMA)).collect()
    assert [r.deviation for r in near] == [4, 4]


def test_empty(spark):
    assert whitening.whiten(spark.createDataFrame([], SCHEMA)).count() == 0
