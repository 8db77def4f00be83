"""Whitening against a direct eigendecomposition, on small rows made up for the test."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlake.llm import whitening
from orderlake.llm.eigen_update import add_rank_one

SCHEMA = "vec_id long, vector array<double>, mean string"


def test_rank_one_updates_follow_a_scatter_matrix_with_equal_and_zero_eigenvalues():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(60, 9)) * np.arange(9)
    rows[20:30] = rows[3]
    rows[40:50, 4:] = 0
    values, axes, scatter = np.zeros(9), np.eye(9), np.zeros((9, 9))
    for i, row in enumerate([*rows, np.zeros(9), np.eye(9)[2], 1e-9 * rows[0], 1e6 * rows[1]]):
        values, axes = add_rank_one(values, axes, 1 / (i + 1), row)
        scatter += np.outer(row, row) / (i + 1)
        assert np.allclose(axes @ np.diag(values) @ axes.T, scatter, atol=1e-12 * (1 + abs(scatter).max()))
        assert np.allclose(axes.T @ axes, np.eye(9), atol=1e-12)
        assert (np.diff(values) >= 0).all()


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_components_equal_those_of_the_covariance(spark, partitions):
    rng = np.random.default_rng(partitions)
    rows = np.floor(rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 50) + 1_000_000
    rows[200:240] = rows[0]
    odd = [(-1, None, ""), (-2, [None] * 7, ""), (-3, [float("nan")] * 7, ""), (-4, [float("inf")] * 7, ""), (-5, [1.0], ""), (-6, [], "")]
    table = [(i, row.tolist(), "extra") for i, row in enumerate(rows)]
    vectors = spark.createDataFrame(table + odd, SCHEMA).repartition(partitions)
    fitted = whitening.fit_whitening(vectors, components=4)
    assert fitted.count == 300 and fitted.identity_error < 1e-9

    centred = rows - rows.mean(0)
    variances, axes = np.linalg.eigh(centred.T @ centred / 300)
    expected = (centred @ axes / np.sqrt(variances))[:, ::-1][:, :4]
    found = {r["vec_id"]: r["w"] for r in vectors.select("vec_id", fitted.whitened(F.col("vector")).alias("w")).collect()}
    got = np.array([found[i] for i in range(300)])
    assert np.allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-8)
    assert np.allclose(fitted.variances / fitted.total_variance, variances[::-1][:4] / variances.sum(), rtol=1e-9)
    assert all(found[i] is None for i in range(-6, 0))


def test_tables_without_variance_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]):
        vectors = spark.createDataFrame(rows, SCHEMA)
        fitted = whitening.fit_whitening(vectors)
        assert [r["w"] for r in vectors.select(fitted.whitened(F.col("vector")).alias("w")).collect()] == [[]] * len(rows)


def test_as_many_components_as_the_rows_span(spark):
    rows = [(i, [float(i), 2.0 * i, float(i == 1), 5.0], "") for i in range(5)]
    fitted = whitening.fit_whitening(spark.createDataFrame(rows, SCHEMA))
    assert len(fitted.variances) == 2 and fitted.identity_error < 1e-9
