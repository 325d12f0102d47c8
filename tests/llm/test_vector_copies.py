"""Links between similar vectors against a comparison of all pairs."""

import numpy as np
import pytest

from riskframe.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, Links int"


def all_pairs(vectors, threshold=0.9):
    units = np.asarray(vectors, np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= threshold
    np.fill_diagonal(linked, False)
    low = np.arange(len(units))
    while True:
        new = np.array([min(low[k], low[row].min(initial=len(low))) for k, row in enumerate(linked)])
        if (new == low).all():
            return linked, low
        low = new


def test_lattice_points_are_nearest():
    chance = np.random.default_rng(0)
    x = chance.uniform(-3, 3, (2_000, 8))
    point = vector_copies.nearest_point(x)
    apart = ((x - point) ** 2).sum(1)
    assert np.all((2 * point % 2 == 0).all(1) | (2 * point % 2 == 1).all(1)) and np.all(point.sum(1) % 2 == 0)
    around = ((x[:, None] - point[:, None] - vector_copies.NEIGHBOURS) ** 2).sum(-1)
    assert np.all(apart <= around.min(1) + 1e-9) and len(vector_copies.NEIGHBOURS) == 240


@pytest.mark.parametrize("slice_rows", [5_000, 100])
def test_links_equal_all_pairs(spark, monkeypatch, slice_rows):
    monkeypatch.setattr(vector_copies, "SLICE_ROWS", slice_rows)
    monkeypatch.setattr(vector_copies, "TASK_ROWS", 3_000)
    chance = np.random.default_rng(3)
    centres = chance.standard_normal((40, 64))
    near = [centres[k % 40] + 0.28 * chance.standard_normal(64) for k in range(400)] + [centres[0] + 0.1 * chance.standard_normal(64) for _ in range(300)]
    vectors = np.vstack([chance.standard_normal((800, 64)), near, [centres[1]] * 250]).astype(np.float32)
    vectors = vectors[chance.permutation(len(vectors))]
    df = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], SCHEMA)
    found = sorted(vector_copies.link_vectors(df).collect())
    linked, low = all_pairs(vectors)
    counts = np.array([row["n_links"] for row in found])
    assert len(found) == len(vectors) and np.all(counts <= linked.sum(1))
    assert counts.sum() >= 0.985 * linked.sum()
    assert np.mean([row["component_id"] for row in found] == low) > 0.99
    assert all(row["kept"] == (row["id"] == row["component_id"]) for row in found)


def test_odd_vectors_are_linked_with_nothing(spark):
    nan, long = float("nan"), [1.0] * 16
    rows = [(1, long, 0), (2, long, 0), (3, [2.0] * 16, 0), (4, None, 0), (5, [], 0), (6, [0.0] * 16, 0), (7, [nan] * 16, 0),
            (8, [None] * 16, 0), (9, [1.0], 0), (10, [-1.0] * 16, 0), (11, [1e-30] * 16, 0), (12, None, 0)]
    found = {row["id"]: tuple(row)[1:] for row in vector_copies.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {k: (3, 1, k == 1) if k in (1, 2, 3, 11) else (0, k, True) for k in range(1, 13)}
    assert vector_copies.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
