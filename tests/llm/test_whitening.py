"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from claimflow.llm.whitening import leading_eigenpairs, whiten

SCHEMA = "vec_id bigint, embedding array<float>, component string"


def rows_of(spark, vectors):
    return spark.createDataFrame([(i, v, "other") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def test_whitening_equals_plain_eigendecomposition(spark):
    draw = np.random.default_rng(5)
    good = (draw.standard_normal((300, 24)) * np.linspace(3, 0.5, 24)).astype(np.float32)
    odd = [None, [None] + [0.5] * 23, [float("nan")] * 24, [float("inf")] + [0.0] * 23]
    vectors = [v.tolist() for v in good] + odd + [good[0].tolist()]
    found = whiten(rows_of(spark, vectors), "vec_id", "embedding").toPandas()
    whole = np.floor(1024 * np.vstack([good, good[:1]]).astype(float)).astype(np.int64) + 100_000
    ids, n = [*range(300), 304], len(whole)
    centred = whole - whole.mean(axis=0)
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    values, axes = values[::-1][:8], axes[:, ::-1][:, :8]
    expected = centred @ axes / np.sqrt(values)
    table = found.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == ids and list(table.columns) == list(range(1, 9))
    sign = np.sign((table.to_numpy() * expected).sum(axis=0))
    assert np.abs(table.to_numpy() * sign - expected).max() < 1e-8
    assert found.explained[:8].to_numpy() == pytest.approx(values / np.trace(covariance), rel=1e-10)
    away = n * whole - whole.sum(axis=0)
    assert found.drop_duplicates("vec_id").sort_values("vec_id").deviation.tolist() == (away**2).sum(axis=1).tolist()
    assert found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-10 and set(found.n) == {n}


def test_large_matrix_by_its_products_alone():
    draw = np.random.default_rng(2)
    factor = draw.standard_normal((900, 300)) * np.linspace(2, 0.1, 300)
    matrix = factor.T @ factor
    widths = []
    values, axes = leading_eigenpairs(lambda block: (widths.append(block.shape[1]), matrix @ block)[1], 300)
    assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], rel=1e-12)
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() < 1e-12 * values[0]
    assert max(widths) <= 16


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 4, [[]]])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whiten(rows_of(spark, vectors), "vec_id", "embedding").count() == 0


def test_fewer_components_where_the_rows_span_fewer(spark):
    found = whiten(rows_of(spark, [[float(i), 2.0 * i, 1.0] for i in range(6)]), "vec_id", "embedding").collect()
    assert [r["component"] for r in found] == [1] * 6


def test_mixed_lengths_are_refused(spark):
    with pytest.raises(ValueError):
        whiten(rows_of(spark, [[1.0], [1.0, 2.0]]), "vec_id", "embedding")
