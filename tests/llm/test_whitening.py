"""Whitened vectors against plain NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from velocast.llm import jobs, whitening
from velocast.llm.whitening import OFFSET, SCALE, whiten

SCHEMA = "vec_id long, embedding array<double>, n long, x string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, None, "own") for i, v in enumerate(vectors)], SCHEMA)


def by_numpy(vectors: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Whitened rows (absolute values), exact deviations, shares of the variance."""
    x = np.floor(vectors * SCALE).astype(np.int64) + OFFSET
    sums = x.astype(object).sum(axis=0)
    apart = len(x) * x.astype(object) - sums
    centred = (apart / len(x)).astype(float)
    eigenvalues, components = np.linalg.eigh(centred.T @ centred / len(x))
    eigenvalues, components = eigenvalues[::-1], components[:, ::-1]
    return np.abs(centred @ components / np.sqrt(eigenvalues)), (apart ** 2).sum(axis=1).tolist(), eigenvalues / eigenvalues.sum()


@pytest.mark.parametrize("offset", [0.0, 3e9])
def test_equals_numpy_at_any_offset(spark, offset):
    vectors = np.random.default_rng(1).normal(size=(300, 5)) * [5, 4, 3, 2, 1] + offset
    rows = whiten(table(spark, vectors.tolist())).orderBy("vec_id").collect()
    scores, deviations, explained = by_numpy(vectors)
    assert np.allclose(np.abs([r.whitened for r in rows]), scores, atol=1e-9)
    assert [r.deviation for r in rows] == deviations
    assert np.allclose(rows[0].explained, explained) and rows[0].identity_error < 1e-9


def test_products_of_bit_planes_are_exact():
    rng = np.random.default_rng(2)
    for high in (1, 2, 100, 2 ** 40, 2 ** 61):
        x = rng.integers(-high, high, (130, 4))
        sums, products = whitening.block_sums(x)
        exact = x.astype(object)
        assert (sums == exact.sum(axis=0)).all() and (products == exact.T @ exact).all()


def test_unusable_vectors_take_no_part(spark):
    good = [[0.0, 1.0], [2.0, 0.0], [5.0, 5.0], [5.0, 5.0]]
    bad = [None, [], [None, 1.0], [float("nan"), 1.0], [float("inf"), 1.0], [1e300, 0.0], [1.0]]
    got = whiten(table(spark, good + bad)).collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 3] and {r.n for r in got} == {4}


def test_few_or_equal_vectors(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [None])).count() == 0
    for vectors in ([[1.0, 2.0]], [[1.0, 2.0]] * 3):
        for row in whiten(table(spark, vectors)).collect():
            assert (row.whitened, row.deviation, row.identity_error) == ([None, None], 0, 0.0)


def test_deviations_beyond_64_bits_are_null(spark):
    got = whiten(table(spark, [[0.0], [2.0 ** 40], [1.0]])).orderBy("vec_id").collect()
    assert [r.deviation for r in got] == [None, None, None]


def test_one_row_for_each_vector_and_component(spark, small_dir):
    got = jobs.whitened_vectors(spark, small_dir).toPandas()
    assert (got.groupby("component").vec_id.nunique() == got.vec_id.nunique()).all() and len(got) == 32 * got.vec_id.nunique()
    assert sorted(got.component.unique()) == list(range(1, 33)) and (got.identity_error < 1e-4).all()
