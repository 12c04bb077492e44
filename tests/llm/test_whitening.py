"""Whitening against a dense computation on small vectors made up for these tests."""

import numpy as np
import pytest

from logweave.llm import whitening

SCHEMA = "vec_id long, vector array<long>, copies int, weight string"


def rows_of(vectors):
    return [(i, None if v is None else [int(x) for x in v], 1, "w") for i, v in enumerate(vectors)]


@pytest.mark.parametrize("weigh_copies", [True, False])
def test_whitening_equals_dense_computation(spark, weigh_copies):
    draw = np.random.default_rng(3)
    distinct = 1_000_000 + np.floor(64 * draw.normal(size=(60, 5)) @ draw.normal(size=(5, 5))).astype(int)
    table = np.concatenate([distinct, np.repeat(distinct[:1], 40, axis=0)])
    # Null vectors, null entries, other dimensions and no entries take no part.
    rows = rows_of([*table, None, [1, 2, 3], []]) + [(900, [1, None, 3, 4, 5], 1, "w")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA), 4, weigh_copies).toPandas()
    fit = table if weigh_copies else distinct
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = (table - sums / n) @ directions[:, ::-1] / np.sqrt(values[::-1])
    assert sorted(found.vec_id.unique()) == list(range(len(table)))
    for component, one in found.sort_values("vec_id").groupby("component"):
        ratio = one.whitened.to_numpy() / expected[:, component - 1]
        assert np.allclose(ratio, ratio[0], atol=1e-6) and abs(abs(ratio[0]) - 1) < 1e-9
        assert np.allclose(one.explained, values[::-1][component - 1] / values.sum())
    assert set(found.component) == {1, 2, 3, 4} and set(found.n) == {n}
    assert found.identity_error.max() < 1e-9
    apart = ((n * table - sums) ** 2).sum(axis=1)
    assert all(int(row.deviation) == apart[row.vec_id] for row in found.itertuples())


def test_deviations_beyond_64_bits_are_exact():
    rows = np.array([[3_000_000_000, 1], [1, 1]])
    found = whitening.squared_deviation(rows, 2, rows.sum(axis=0))
    assert [int(x) for x in found] == [2_999_999_999**2] * 2
    wide = rows * 10**8
    assert int(whitening.squared_deviation(wide, 2, wide.sum(axis=0))[0]) == 2_999_999_999**2 * 10**16


@pytest.mark.parametrize("vectors", [[], [None], [[5, 6]], [[5, 6]] * 3])
def test_vectors_without_variance_have_no_components(spark, vectors):
    assert whitening.whiten(spark.createDataFrame(rows_of(vectors), SCHEMA)).count() == 0


def test_directions_without_variance_are_left_out(spark):
    line = [[i, 2 * i, 7] for i in range(30)]
    found = whitening.whiten(spark.createDataFrame(rows_of(line), SCHEMA)).toPandas()
    assert set(found.component) == {1} and np.allclose(found.explained, 1) and len(found) == 30
