"""Whitening against the eigenvectors of the full covariance matrix."""

import numpy as np
import pytest

from marketlake.llm.queries import whitened_embeddings
from marketlake.llm.whitening import complete, fit_whitening, identity_error, principal, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def write(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_whitened_embeddings_equal_dense_eigenvectors(spark, tmp_path):
    random = np.random.default_rng(2)
    vectors = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.3, 0.1]) @ np.linalg.qr(random.normal(size=(6, 6)))[0]
    vectors = np.concatenate([vectors, vectors[:3]]).astype(np.float32)
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [None] + [1.0] * 5, "x"), (902, [float("nan")] + [1.0] * 5, "x"), (903, [float("-inf")] + [1.0] * 5, "x"), (904, [1.0], "x")]
    got = whitened_embeddings(spark, write(spark, tmp_path, rows + odd)).collect()

    x = np.floor(64 * vectors.astype(float)) + 1_000_000
    centred = x - x.mean(0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ components / np.sqrt(values))[:, ::-1]
    table = np.full((len(x), 6), np.nan)
    for r in got:
        table[r.vec_id, r.component - 1] = r.whitened
    assert len(got) == 6 * len(x)
    np.testing.assert_allclose(table * np.sign(table[0]), want * np.sign(want[0]), atol=1e-9)
    whole = (len(x) * x.astype(np.int64) - x.astype(np.int64).sum(0)) ** 2
    assert {(r.vec_id, r.deviation, r.n) for r in got} == {(i, int(d), len(x)) for i, d in enumerate(whole.sum(1))}
    np.testing.assert_allclose([r.explained for r in got if r.vec_id == 0], values[::-1] / values.sum(), rtol=1e-9)
    assert {r.identity_error for r in got}.pop() < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None, "x")], [(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")]])
def test_without_spread_there_are_no_components(spark, tmp_path, rows):
    assert whitened_embeddings(spark, write(spark, tmp_path, rows)).count() == 0


def test_equal_and_vanishing_deviations_are_all_found(spark):
    """Four equal singular values, and dimensions that others determine."""
    random = np.random.default_rng(4)
    base = np.linalg.qr(random.normal(size=(50, 5)) - 0)[0] * [2, 2, 2, 2, 1]
    x = base @ np.linalg.qr(random.normal(size=(8, 8)))[0][:5]
    directions, values = principal(lambda w: (float((x @ w) @ (x @ w)), x.T @ (x @ w)), 8)
    np.testing.assert_allclose(values, [2, 2, 2, 2, 1, 0, 0, 0], atol=1e-9)
    np.testing.assert_allclose(directions @ directions.T, np.eye(8), atol=1e-9)
    table = spark.createDataFrame([(r.tolist(),) for r in x], "v array<double>")
    model = fit_whitening(table.filter(complete(table.v)), "v")
    assert len(model.deviations) == 5 and identity_error(table, "v", model) < 1e-9
    assert whiten(table, "v", model).count() == 50
