"""Whitening on small tables made up for the tests, against numpy's eigenvalues."""

import numpy as np
import pytest

from ledgerline.llm.queries import whitened_embeddings
from ledgerline.llm.whitening import eigenvalues_above, fit_whitening, identity_error, leading_eigenpairs, usable_vectors, whiten


def _covariances():
    rng = np.random.default_rng(3)
    turn = np.linalg.qr(rng.standard_normal((60, 60)))[0]
    yield np.cov(rng.standard_normal((300, 70)).T)
    yield turn @ np.diag(np.repeat([5.0, 5.0, 3.0, 1.0], 15)) @ turn.T  # equal eigenvalues
    yield np.cov(rng.standard_normal((10, 64)).T)  # fewer vectors than dimensions
    yield np.eye(8) * 3
    yield np.zeros((5, 5))


@pytest.mark.parametrize("matrix", list(_covariances()))
def test_leading_eigenpairs_equal_numpys(matrix):
    matrix = (matrix + matrix.T) / 2
    values, axes = leading_eigenpairs(matrix, 32)
    wanted = np.linalg.eigvalsh(matrix)[::-1]
    wanted = wanted[wanted > 1e-10][:32]
    assert len(values) == len(wanted)
    assert np.allclose(values, wanted, rtol=1e-12) and np.allclose(axes @ axes.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(matrix @ axes.T, axes.T * values, atol=1e-11)
    for shift in (0.3, 2.0, 4.0):
        assert eigenvalues_above(matrix, shift) == (np.linalg.eigvalsh(matrix) > shift).sum()


def test_whitened_rows_have_unit_covariance_far_from_zero(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) + 1e6
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = spark.createDataFrame([(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])], "vec_id long, embedding array<double>, whitened string")
    rows = usable_vectors(rows)
    model = fit_whitening(rows, components=4)
    got = np.array([r.w for r in whiten(rows, model, output_col="w").orderBy("vec_id").collect()])
    assert got.shape == (400, 4) and np.abs(np.cov(got.T, bias=True) - np.eye(4)).max() < 1e-8
    assert identity_error(rows, model) < 1e-8


def test_query_on_odd_rows(spark, tmp_path):
    rows = [(1, [0.5, 0.25], 1), (1, [0.5, 0.25], 1), (2, [-0.5, 0.75], None), (None, [0.0, -1.0], 2), (4, [0.0, None], 2), (5, None, 2)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitened_embeddings(spark, str(tmp_path)).collect()
    entries = [(32, 16), (32, 16), (-32, 48), (0, -64)]
    sums = [sum(e[k] for e in entries) for k in (0, 1)]
    wanted = [sum((4 * c - s) ** 2 for c, s in zip(e, sums, strict=True)) for e in entries]
    assert sorted(r.deviation for r in got if r.component == 1) == sorted(wanted)
    assert len(got) == 8 and {r.n for r in got} == {4} and sum({r.component: r.explained for r in got}.values()) == pytest.approx(1)


@pytest.mark.parametrize("vectors", [[], [None, []], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_tables_without_variance_give_no_rows(spark, tmp_path, vectors):
    spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitened_embeddings(spark, str(tmp_path)).collect() == []
