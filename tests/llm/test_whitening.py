"""Whitened embeddings against a plain eigendecomposition."""

import numpy as np
import pytest

from oreglint.llm import vectors, whitening

SCHEMA = "vec_id long, vector array<double>, component string"


def rows(spark, data):
    made = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "clash") for i, v in enumerate(data)], SCHEMA)
    return vectors.usable(made, "vec_id", "vector")


def test_eigenvalues_are_counted_on_both_sides_of_a_shift():
    # The last matrix has nothing on its diagonal, so only pivots of two rows work.
    for matrix in (np.diag([3.0, 1, 0, -2]), np.ones((4, 4)), np.array([[0.0, 1], [1, 0]]), np.kron(np.eye(3), [[0.0, 2], [2, 0]])):
        values = np.linalg.eigvalsh(matrix)
        for shift in (-2.5, -0.5, 0.5, 1.5, 5):
            assert whitening.eigenvalues_below(matrix, shift) == (values < shift).sum()


@pytest.mark.parametrize("values", [[9, 4, 1, 1e-3], [5, 5, 5, 2], [1, 1 - 1e-9, 1 - 2e-9, 0], [0, 0, 0, 0], [7]])
def test_leading_eigenpairs(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = turn * np.array(values, float) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, components = whitening.leading_eigenpairs(matrix, 3)
    want = [v for v in values if v > 0][:3]
    assert found == pytest.approx(want, rel=1e-12) and len(components) == len(want)
    assert np.abs(matrix @ components.T - components.T * found).max(initial=0) < 1e-13
    assert np.abs(components @ components.T - np.eye(len(want))).max(initial=0) < 1e-9


def test_whitened_rows_equal_a_plain_computation(spark):
    rng = np.random.default_rng(2)
    data = np.floor(1024 * rng.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0]) + 100_000
    data[200:] = data[7]
    odd = [None, [], [None] * 6, [float("nan")] * 6, [float("inf")] * 6, [1, 2]]
    got = whitening.whiten(rows(spark, [*data, *odd]), 8).toPandas()
    n, centred = len(data), data - data.mean(axis=0)
    values, turned = np.linalg.eigh(centred.T @ centred / n)
    # The last dimension never varies, so there are five components.
    assert len(got) == n * 5 and set(got["n"]) == {n}
    whole = [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, data.sum(axis=0))) for row in data]
    for component, part in got.groupby("component"):
        part = part.sort_values("vec_id")
        want = centred @ turned[:, -component] / values[-component] ** 0.5
        sign = np.sign(want[0] * part["whitened"].iloc[0])
        assert np.abs(part["whitened"] * sign - want).max() < 1e-9
        assert part["deviation"].to_list() == whole
        assert part["explained"].iloc[0] == pytest.approx(values[-component] / values.sum(), rel=1e-12)
    assert got["identity_error"].nunique() == 1 and got["identity_error"].iloc[0] < 1e-12


def test_deviations_beyond_a_long_are_null(spark):
    got = whitening.whiten(rows(spark, [[2e9, 0], [-2e9, 1], [0, 0]]), 1).orderBy("vec_id").collect()
    assert [r.deviation for r in got] == [None, None, 1]


@pytest.mark.parametrize("data", [[], [None, []], [[1, 2]], [[3, 3]] * 4])
def test_without_variance_there_is_no_component(spark, data):
    got = whitening.whiten(rows(spark, data), 8)
    assert got.count() == 0 and got.columns[-1] == "identity_error"
