"""Whitening against exact fractions and known eigenvectors."""

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.whitening import exact_products, refined, whiten

SCHEMA = "vec_id long, embedding array<double>, n string, x string"


def test_products_are_exact_for_large_numbers():
    y = np.random.default_rng(1).integers(-(2**60), 2**60, (300, 4))
    whole = y.astype(object)
    assert (exact_products(y) == whole.T @ whole).all()
    assert (exact_products(y >> 50) == (y >> 50).astype(object).T @ (y >> 50).astype(object)).all()


@pytest.mark.parametrize("values", [[9, 5, 3, 2, 1, 0.5], [9, 5, 5 - 1e-9, 5 - 2e-9, 1, 1], [4, 4, 4, 4, 4, 4], [1, 1e-3, 1e-6, 1e-9, 0, 0]])
def test_refinement_separates_clustered_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(6, 6)))[0].astype(np.longdouble)
    for _ in range(4):
        turn = turn @ (3 * np.eye(6) - turn.T @ turn) / 2
    a = turn @ np.diag(np.array(values, np.longdouble)) @ turn.T
    found, x = refined(a, np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble))
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16 * 40
    assert np.abs(x.T @ x - np.eye(6)).max() < 1e-16
    assert np.abs(a @ x - x * found).max() < 1e-16 * 40
    for i, v in enumerate(values):
        if sum(abs(v - w) < 1e-12 for w in values) == 1:
            assert abs(abs(turn[:, i] @ x[:, i]) - 1) < 1e-16 * 8


def test_whitened_vectors(spark):
    draw = np.random.default_rng(5)
    c = draw.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 1000
    c[50:90] = c[50]
    odd = [None, [], [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] * 6, [1.0]]
    rows = [(i, v.tolist(), "x", "x") for i, v in enumerate(c)] + [(None, c[3].tolist(), "x", "x")] + [(900 + i, v, "x", "x") for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, SCHEMA)).toPandas()
    x = np.floor(256 * c).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    centred = fit - s / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 201 * 4 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    known = got[got["vec_id"].notna()].sort_values(["vec_id", "component"])
    assert [int(d) for d in known["deviation"][::4]] == [int(((n * r.astype(object) - s.astype(object)) ** 2).sum()) for r in x]
    z = known["whitened"].to_numpy().reshape(-1, 4)
    expected = (x - s / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.abs(np.abs(z) - np.abs(expected)).max() < 1e-8
    assert np.allclose(known["explained"][:4], values[::-1][:4] / values.sum())


def test_no_vectors_one_vector_and_no_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0], "x", "x"), (2, [1.0, 2.0], "x", "x")], SCHEMA)
    assert whiten(table.limit(0)).count() == 0
    rows = whiten(table).collect()
    assert len(rows) == 4 and {(r.n, r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in rows} == {(1, None, 0.0, None, 0)}
    flat = spark.createDataFrame([(i, [float(i), 1.0], "x", "x") for i in range(5)], SCHEMA)
    assert {(r.component, r.whitened is None, r.explained) for r in whiten(flat).collect()} == {(1, False, 1.0), (2, True, 0.0)}


def test_query_over_the_whole_table(spark, small):
    rows = queries.whitened_vectors(spark, small)
    assert dict(rows.dtypes)["deviation"] == "bigint"
    assert rows.filter("identity_error > 1e-6 or whitened is null or deviation is null").count() == 0
