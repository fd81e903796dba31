"""Vector search and grouping against comparisons of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from bazaarlens.llm.hilbert import hilbert_keys
from bazaarlens.llm.near_vectors import group_near_vectors
from bazaarlens.llm import neighbours
from bazaarlens.llm.neighbours import nearest, newly_met, visits

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: noise, tight clusters, copies and unusable ones."""
    pick = np.random.default_rng(2)
    points = pick.normal(size=(300, 16))
    for i in range(0, 150, 10):
        points[i + 1 : i + 6] = points[i] + pick.normal(size=(5, 16)) * pick.choice([0.05, 0.15, 0.2])
    points[200:215] = points[0]
    rows = [(1000 - i, [float(np.float32(x)) for x in p], i % 10 // 7, "") for i, p in enumerate(points)]
    nan, inf = float("nan"), float("inf")
    return rows + [(1, None, 0, ""), (2, [0.0] * 16, 0, ""), (3, [nan] * 16, 0, ""), (4, [inf] + [1.0] * 15, 0, ""), (5, [None] + [1.0] * 15, 0, ""), (6, rows[0][1], None, "")]


def test_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys.tolist()) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_nearest(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    out = nearest(df, F.col("vec_id") % 10 == 0, window=0.15).collect()
    found = {}
    for r in sorted(out, key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
    usable = [(v[0], np.array(v[1], np.float32).astype(float)) for v in vectors if v[0] > 5]
    hits = total = 0
    for key, own in usable:
        if key % 10 == 0:
            near = sorted((float(np.sqrt(((own - p) ** 2).sum())), i) for i, p in usable if i != key)[:10]
            assert found[key] == sorted(found[key]) and len(found[key]) == 10
            hits += len({i for _, i in near} & {i for _, i in found[key]})
            total += 10
    assert total and hits / total >= 0.9
    assert nearest(df.limit(0), F.lit(True)).count() == 0


def recall(spark, points, asks, **settings):
    """Share of the ten nearest rows, found by comparing all pairs, that the search finds."""
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in nearest(df, F.col("vec_id").isin(asks), **settings).collect()}
    hits = 0
    for i in asks:
        away = ((points - points[i]) ** 2).sum(1)
        away[i] = np.inf
        hits += sum((i, j) in found for j in np.argsort(away, kind="stable")[:10].tolist())
    return hits / len(asks) / 10


def test_cluster_is_found_from_both_sides(spark):
    """A third of these made-up rows are distinct vectors at nearly one place; the queries lie around it."""
    pick = np.random.default_rng(4)
    points = pick.normal(size=(3000, 16))
    points[:1000] = points[0] + pick.normal(size=(1000, 16)) * 1e-9
    points[1000:1060] = points[0] + pick.normal(size=(60, 16)) * 0.1
    assert recall(spark, points, list(range(1000, 1060)), orderings=3) >= 0.95


def test_default_window_finds_nearly_all(spark):
    """Made-up vectors without any structure are the hardest to order; 3000 of them fill every range."""
    points = np.random.default_rng(5).normal(size=(3000, 64))
    assert recall(spark, points, list(range(0, 3000, 50))) >= 0.95


def test_equal_distances_go_to_smaller_ids(spark):
    """Made-up one-hot vectors are all equally far from each other."""
    rows = [(int(i), np.eye(800)[n].tolist()) for n, i in enumerate(np.random.default_rng(6).permutation(800))]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    out = nearest(df, F.col("vec_id").isin(3, 150), window=1.0, orderings=1).orderBy("query_id", "rank").collect()
    assert [r["vec_id"] for r in out] == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, *range(10)]


def test_visits_cover_repeated_bounds():
    plan = visits(np.array([10, 20, 20, 20, 30, 40]), 1).tolist()
    assert plan == [[0, 0, 0, 4], [1, 1, 0, 4], [2, 4, 0, 5], [2, 4, 0, 5], [2, 4, 0, 5], [5, 5, 2, 6], [6, 6, 5, 6]]


def test_groups(spark, vectors):
    df = spark.createDataFrame(vectors, SCHEMA)
    out = {r["vec_id"]: r for r in group_near_vectors(df).collect()}
    assert len(out) == len(vectors)
    good = [v for v in vectors if v[0] > 6]
    points = np.array([v[1] for v in good])
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    linked = (points @ points.T >= 0.98) & np.equal.outer([v[2] for v in good], [v[2] for v in good])
    least = np.array([v[0] for v in good])
    for _ in range(20):
        least = np.where(linked, least, 10**6).min(1)
    for v, n, c in zip(good, linked.sum(1) - 1, least):
        assert (out[v[0]]["n_links"], out[v[0]]["component_id"], out[v[0]]["kept"]) == (n, c, c == v[0])
    assert all(out[i]["n_links"] == 0 and out[i]["kept"] for i in range(1, 7))
    assert group_near_vectors(df.limit(0)).count() == 0


def test_rows_are_measured_in_one_ordering_only():
    pick = np.random.default_rng(6)
    places = pick.integers(0, 25, (500, 10))
    low = pick.integers(0, 20, 10)
    high = low + 4
    met = [newly_met(places, low, high, t) for t in range(10)]
    measured = [i for t, rows in enumerate(met) for i in rows.tolist() if low[t] <= places[i, t] <= high[t]]
    in_reach = ((places >= low) & (places <= high)).any(1)
    assert sorted(measured) == np.flatnonzero(in_reach).tolist()


def test_blocks_of_queries_change_nothing(spark, vectors, monkeypatch):
    df = spark.createDataFrame(vectors, SCHEMA)
    whole = sorted(map(tuple, nearest(df, F.col("vec_id") % 10 == 0).collect()))
    monkeypatch.setattr(neighbours, "QUERY_ROWS", 7)
    assert whole and sorted(map(tuple, nearest(df, F.col("vec_id") % 10 == 0).collect())) == whole
