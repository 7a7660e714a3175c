import numpy as np
import pytest

from restorekit.llm.neighbours import VantagePointTree, nearest_neighbours


def _exact(vectors, query, k):
    """Compare a query with every vector."""
    own = np.array(dict(vectors)[query])
    away = sorted((float(np.sqrt(((np.array(v) - own) ** 2).sum())), i) for i, v in vectors if i != query and len(v) == len(own))
    return [(i, pytest.approx(d)) for d, i in away[:k]]


def test_equals_comparing_all_vectors(spark):
    chance = np.random.default_rng(1)
    good = [(i, chance.normal(size=4).tolist()) for i in range(300)]
    good += [(300 + i, [1.0, 0.0, 0.0, 0.0]) for i in range(100)]  # many equal vectors
    good += [(500, [1.0, 2.0]), (501, [1.0, 3.0])]
    odd = [(600, None), (601, [0.0] * 4), (602, [1.0, None, 0.0, 0.0]), (603, [float("nan")] * 4), (604, [float("inf")] * 4), (605, [])]
    frame = spark.createDataFrame([(i, v, 0) for i, v in good + odd], "vec_id long, embedding array<double>, rank int")
    found = {}
    for r in nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=5, shard_rows=90, query_rows=15).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert found == {i: _exact(good, i, 5) for i, _ in good if i % 10 == 0}


def test_repeated_queries_are_asked_once(spark):
    vectors = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(8)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(0, [0.0, 1.0]), (0, [0.0, 1.0]), (0, [7.0, 1.0])], vectors.schema)
    found = nearest_neighbours(vectors, queries, k=4).orderBy("rank").collect()
    assert [(r.query_id, r["rank"], r.vec_id, r.score) for r in found] == [(0, i, i, float(i)) for i in range(1, 5)]


def test_relaxed_search_finds_most(spark):
    chance = np.random.default_rng(2)
    vectors, ids = chance.normal(size=(2000, 6)), np.arange(2000)
    tree = VantagePointTree(ids, vectors)
    exact, _ = tree.search(ids[:50], vectors[:50], 10)
    fast, _ = tree.search(ids[:50], vectors[:50], 10, relax=1.3)
    assert np.mean([len(set(a) & set(b)) / 10 for a, b in zip(exact, fast, strict=True)]) >= 0.9


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_neighbours(frame, frame).collect() == []
