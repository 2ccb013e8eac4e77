"""Hard negatives against comparing all rows."""

from types import SimpleNamespace

import numpy as np
import pytest

from cohortlab.llm import queries
from cohortlab.llm.hard_negatives import Windows, along_curve, curve_positions, hard_negatives, in_blocks, packed, score_bounds, search

SCHEMA = "vec_id long, embedding array<double>, label int, score string, block string"


def plain(ids, x, labels, anchors, positives=5, negatives=10):
    for a in anchors:
        s = x @ x[a]
        order = np.lexsort((ids, -s))
        order = order[ids[order] != ids[a]]
        for p in order[labels[order] == labels[a]][:positives]:
            fits = [i for i in order if labels[i] != labels[a] and 30 * s[p] <= 100 * s[i] <= 90 * s[p]]
            yield from ((int(ids[a]), int(ids[p]), r + 1, int(ids[i]), int(s[p]), int(s[i])) for r, i in enumerate(fits[:negatives]))


def test_the_curve_visits_neighbouring_cells_in_turn():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    order = sorted(range(len(cells)), key=lambda i: curve_positions(cells, 3)[i].tobytes())
    assert (np.abs(np.diff(cells[order], axis=0)).sum(1) == 1).all()


def test_bounds_hold_for_every_row_of_a_block():
    draw = np.random.default_rng(2)
    a, x = draw.integers(-99, 99, (20, 7)), draw.integers(-99, 99, (50, 7))
    least, most = score_bounds(a, x.min(0)[None].astype(float), x.max(0)[None].astype(float))
    assert (least <= a @ x.T).all() and (a @ x.T <= most).all()


@pytest.fixture(scope="module")
def clustered(spark):
    draw = np.random.default_rng(8)
    middle = draw.normal(size=(30, 12))
    x = middle[np.arange(1500) % 30] + 0.05 * draw.normal(size=(1500, 12))
    x[600:640] = x[600]
    labels = np.where(draw.random(1500) < 0.4, 0, draw.integers(0, 5, 1500))
    return x, labels, spark.createDataFrame([(i, v.tolist(), int(c), "x", "x") for i, (v, c) in enumerate(zip(x, labels))], SCHEMA)


def test_equals_comparing_all_rows(spark, clustered):
    x, labels, table = clustered
    odd = [(9000, None, 1), (9100, [], 1), (9200, [None] + [1.0] * 11, 1), (9300, [float("nan")] * 12, 1), (9400, x[0].tolist(), None), (None, x[0].tolist(), 1)]
    odd = spark.createDataFrame([(*r, "x", "x") for r in odd], SCHEMA)
    got = {tuple(r) for r in hard_negatives(table.union(odd).union(table.limit(200)), "vec_id % 50 = 0").collect()}
    whole = np.floor(256 * x).astype(np.int64)
    expected = set(plain(np.arange(1500), whole, labels, range(0, 1500, 50)))
    assert got == expected and len(expected) > 500


def test_most_blocks_of_clustered_vectors_are_never_read(spark, clustered, monkeypatch):
    x, labels, _ = clustered
    monkeypatch.setattr("cohortlab.llm.hard_negatives.BLOCK_ROWS", 16)
    rows = [(i, "a", np.floor(256 * v).astype(int).tolist()) for i, v in enumerate(x)]
    placed = along_curve(spark.createDataFrame(rows, "vec_id long, label string, x array<long>"))
    blocks = spark.createDataFrame(in_blocks(placed, by_label=True).toPandas(), in_blocks(placed, True).schema)
    packs = spark.createDataFrame(in_blocks(placed.filter("vec_id % 50 = 0"), by_label=False).toPandas(), blocks.schema)
    _, chosen = search(packs, blocks, 5, 30, 90)
    read = chosen.selectExpr("sum(size(windows))").first()[0]
    assert read < 0.3 * 30 * blocks.count()


def test_a_window_keeps_no_more_rows_than_asked_for_over_many_blocks():
    draw = np.random.default_rng(4)
    x, ids = draw.integers(-9, 9, (400, 5)), draw.permutation(400)
    windows = Windows(SimpleNamespace(ids=ids[:3], labels=["a"] * 3, vectors=packed(x[:3]), low=[0.0] * 5), 6, 30, 90)
    for begin in range(0, 400, 20):
        windows.look(np.arange(3), ids[begin : begin + 20], x[begin : begin + 20])
        assert max(len(found) for found, _ in windows.found.values()) <= 6
    got = windows.best()
    for i in range(3):
        scores = x @ x[i]
        order = [j for j in np.lexsort((ids, -scores)) if j != i][:6]
        assert got[got["anchor_id"] == ids[i]][["vec_id", "score"]].to_numpy().tolist() == [[ids[j], scores[j]] for j in order]


def test_no_rows_and_no_negatives(spark, clustered):
    table = clustered[2]
    assert hard_negatives(table.limit(0), "vec_id % 50 = 0").count() == 0
    assert hard_negatives(table.filter("label = 1"), "vec_id % 50 = 0").count() == 0


def test_query_over_the_whole_table(spark, small):
    table = spark.read.parquet(f"{small}/embeddings.parquet").toPandas()
    x, ids = np.floor(256 * np.stack(table["embedding"]).astype(float)).astype(np.int64), table["vec_id"].to_numpy()
    labels = np.where(ids % 7 == 0, (table["label"] + 1) % 10, table["label"])
    assert {tuple(r) for r in queries.mined_negatives(spark, small).collect()} == set(plain(ids, x, labels, np.flatnonzero(ids % 100 == 0)))
