"""Nearest neighbours against a full comparison."""

import numpy as np
import pytest

from stratalog.llm.neighbours import hilbert_place, nearest_neighbours


def test_hilbert_steps_to_a_neighbour():
    grid = np.array([(x, y, z) for x in range(8) for y in range(8) for z in range(8)])
    order = grid[np.argsort(hilbert_place(grid, 3))]
    assert (np.abs(np.diff(order, axis=0)).sum(1) == 1).all()


def test_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(5000, 16)).astype(np.float32)
    x[100:140] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(6000, None), (6020, [0.0] * 16), (6040, [float("nan")] * 16), (6060, [None] * 16), (None, [1.0] * 16), (0, x[0].tolist())]
    got = nearest_neighbours(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()
    full = x.astype(np.float64) @ x.astype(np.float64).T
    np.fill_diagonal(full, -np.inf)
    hits = 0
    for q in range(0, 5000, 20):
        mine = sorted((r for r in got if r.query_id == q), key=lambda r: r.rank)
        assert [r.rank for r in mine] == list(range(1, 21))
        assert [(r.score, -r.vec_id) for r in mine] == sorted(((r.score, -r.vec_id) for r in mine), reverse=True)
        assert all(abs(r.score - full[q, r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(np.lexsort((np.arange(5000), -full[q].round(9)))[:20].tolist()))
    assert hits / (250 * 20) >= 0.9 and {r.query_id for r in got} == set(range(0, 5000, 20))
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


@pytest.mark.parametrize("rows", [1, 3, 5, 21, 700])
def test_small_tables_equal_a_full_search(spark, rows):
    x = np.random.default_rng(rows).integers(-3, 4, (rows, 8)).astype(float) + 0.5
    table = spark.createDataFrame([(i, v.tolist(), "c") for i, v in enumerate(x)], "vec_id long, embedding array<double>, score string")
    got = sorted((r.query_id, r.rank, r.vec_id, r.score) for r in nearest_neighbours(table, query_step=1).collect())
    want = []
    for q in range(rows):
        near = sorted((-float(x[q] @ x[i]), i) for i in range(rows) if i != q)[:20]
        want += [(q, rank, i, -score) for rank, (score, i) in enumerate(near, 1)]
    assert got == want


def test_copies_of_a_common_vector_are_found(spark):
    x = np.random.default_rng(8).normal(size=(6000, 16))
    x[::2] = x[0]
    got = nearest_neighbours(spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")).collect()
    hits = [r.vec_id in [i for i in range(0, 42, 2) if i != r.query_id][:20] for r in got if r.query_id % 2 == 0]
    assert len(hits) == 300 * 20 and np.mean(hits) > 0.97
