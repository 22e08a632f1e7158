"""Whitening against a plain eigenvector computation, and on odd vectors."""

import numpy as np
import pytest

from lethe.llm.tables import share_package
from lethe.llm.whitening import one_sided_jacobi, pivoted_cholesky, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"  # a column with a clashing name


def test_factor_gives_eigenvectors():
    rng = np.random.default_rng(3)
    for rank, size in ((7, 7), (4, 9), (1, 3)):
        half = rng.normal(size=(size, rank)) * 3.0 ** -np.arange(rank)
        matrix = half @ half.T
        factor = pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix, atol=1e-13)
        columns = one_sided_jacobi(factor)
        values = (columns ** 2).sum(axis=0)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-9)
        assert np.allclose(matrix @ columns, columns * values, atol=1e-12)


def test_matches_plain_computation(spark):
    share_package(spark)
    rng = np.random.default_rng(5)
    data = (rng.normal(size=(300, 40)) @ rng.normal(size=(40, 40))).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(data)]
    odd = [(1000, None, "x"), (1001, [None] + data[0].tolist()[1:], "x"), (1002, [float("nan")] * 40, "x"),
           (1003, [float("inf")] * 40, "x"), (1004, [], "x"), (1005, [1.0] * 3, "x")]
    extra = [(None, data[3].tolist(), "x"), (3, data[3].tolist(), "x")]  # no id, and a repeated row
    out = whiten(spark.createDataFrame(rows + odd + extra, SCHEMA).repartition(5)).toPandas()

    used = np.concatenate([data, data[[3, 3]]]).astype(float)
    x = np.floor(64 * used).astype(np.int64) + 1000000
    n = len(x)
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    assert len(out) == n * 32 and set(out.n) == {n}
    assert out.identity_error.nunique() == 1 and out.identity_error[0] < 1e-9
    deviation = ((n * x - x.sum(axis=0)) ** 2).sum(axis=1)
    for i in (0, 17, 299):
        mine = out[out.vec_id == i].sort_values("component")
        assert mine.component.tolist() == list(range(1, 33))
        assert {int(d) for d in mine.deviation} == {int(deviation[i])}
        want = centred[i] @ axes[:, :32] / np.sqrt(values[:32])
        assert np.allclose(np.abs(mine.whitened), np.abs(want), atol=1e-8)
        assert np.allclose(mine.explained, values[:32] / values.sum(), rtol=1e-9)
    assert len(out[out.vec_id == 3]) == 64 and out.vec_id.isna().sum() == 32


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_nothing_varies(spark, rows):
    share_package(spark)
    assert whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0


def test_few_directions_and_large_deviations(spark):
    share_package(spark)
    rows = [(i, [float(i) * 1e6, float(-i) * 1e6, 5.0], "x") for i in range(4)]
    out = whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(out) == 4 and all(r["explained"] == pytest.approx(1) for r in out)
    assert {r["vec_id"]: int(r["deviation"]) for r in out}[0] == 2 * (6 * 64 * 10 ** 6) ** 2
