"""Whitening against numpy's own eigenvectors, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from logweave.llm.spectrum import Spectrum
from logweave.llm.whitening import whiten

DRAW = np.random.default_rng(7)


@pytest.mark.parametrize("rows", [
    DRAW.normal(0, 40, (300, 24)),
    np.round(DRAW.normal(0, 9, (90, 3)) @ DRAW.normal(0, 3, (3, 24))),  # three directions only
    np.repeat(np.eye(24)[:3], 5, axis=0),  # equal eigenvalues
    np.full((9, 24), 2.5),
])
def test_updates_equal_the_eigenvalues_of_the_whole_matrix(rows):
    blocks, merged = Spectrum(24), Spectrum(24)
    for part in np.array_split(rows, 4):
        blocks.add_all(part)
        other = Spectrum(24)
        for row in part:
            other.add_all(row[None])
        merged.merge(other)
    away = rows - rows.mean(axis=0)
    want = np.linalg.eigvalsh(away.T @ away)
    for found in (blocks, merged):
        assert found.count == len(rows)
        assert np.allclose(found.mean, rows.mean(axis=0))
        assert np.allclose(found.values, want, atol=1e-10 * max(want[-1], 1))
        assert np.allclose(found.axes.T @ found.axes, np.eye(24), atol=1e-12)
        assert np.allclose(found.axes * found.values @ found.axes.T, away.T @ away, atol=1e-9 * max(want[-1], 1))


def test_components_equal_numpy_and_bad_vectors_go(spark):
    vectors = (DRAW.normal(0, 1, (120, 6)) * [1, 5, 2, 9, 3, 1.5]).astype(np.float32)
    good = [(k, v.tolist(), 1, "x") for k, v in enumerate([*vectors, vectors[0], vectors[0]])]
    bad = [None, [None] * 6, [1.0] * 5 + [math.nan], [1.0] * 5 + [math.inf], [], [1.0] * 7]
    table = spark.createDataFrame(good + [(900 + k, v, 1, "x") for k, v in enumerate(bad)],
                                  "vec_id long, embedding array<float>, n int, component string")
    rows = whiten(table.repartition(5)).toPandas().sort_values(["vec_id", "component"])
    assert rows.groupby("vec_id").component.apply(list).to_dict() == {k: [1, 2, 3, 4] for k in range(122)}

    x = np.floor(np.array([v for _, v, *_ in good]).astype(float) * 256)
    distinct = np.unique(x, axis=0)
    n, total = len(distinct), distinct.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - total / n) @ axes[:, :4] / np.sqrt(values[:4])
    got = rows.whitened.to_numpy().reshape(-1, 4)
    assert np.allclose(got * np.sign(got[0]), want * np.sign(want[0]), atol=1e-9)
    assert set(rows.n) == {120} == {n}
    assert rows.deviation[rows.component == 1].tolist() == ((n * x - total) ** 2).sum(axis=1).tolist()
    assert np.allclose(rows.explained.to_numpy().reshape(-1, 4), values[:4] / values.sum())
    assert rows.identity_error.max() < 1e-9


def test_without_variance_there_are_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0]), (2, [1.0, 2.0])], [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect() == []
    flat = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 2.0])], "vec_id long, embedding array<double>"))
    assert sorted((r["vec_id"], r["component"], abs(r["whitened"])) for r in flat.collect()) == [(1, 1, 1.0), (2, 1, 1.0)]
