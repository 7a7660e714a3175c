import math
import random

import numpy as np

from restorekit.llm.hard_negatives import exact_scores, mine_hard_negatives, spanning_tree

SCHEMA = "vec_id long, embedding array<float>, label int, tree string, rank int, chunk double"


def usable(row):
    return None not in row[:3] and all(x is not None and math.isfinite(x) for x in row[1])


def expected(rows, is_anchor, n_positives=5, n_negatives=10):
    """Every score in plain Python."""
    vectors, labels = {}, {}
    for vec_id, vector, label in sorted(r[:3] for r in rows if usable(r)):
        fixed = [math.floor(256 * np.float32(x).item()) for x in vector]
        if vec_id not in labels or (label, vector) < labels[vec_id]:
            labels[vec_id], vectors[vec_id] = (label, vector), fixed
    found = []
    for anchor in filter(is_anchor, vectors):
        scores = sorted((-sum(a * b for a, b in zip(vectors[anchor], v)), i) for i, v in vectors.items() if i != anchor)
        same = [(-s, i) for s, i in scores if labels[i][0] == labels[anchor][0]][:n_positives]
        for top, positive in same:
            inside = [(-s, i) for s, i in scores if labels[i][0] != labels[anchor][0] and 30 * top <= -100 * s <= 90 * top]
            found += [(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(inside[:n_negatives], 1)]
    return sorted(found)


def made_up(n, chance, width=6, groups=7):
    """Vectors in loose groups, with ties, repeated rows and rows that take no part."""
    middles = [[chance.gauss(0, 1) for _ in range(width)] for _ in range(groups)]
    rows = [(i, [round(m + chance.gauss(0, 0.2), 1) for m in middles[i % groups]], chance.randrange(3), "x", 0, 0.0)
            for i in range(n)]
    rows += [rows[0], rows[11], (12, [9.0] * width, 0, "", 1, None), (3000, None, 1, "", 1, None), (None, [1.0] * width, 1, "", 1, None),
             (3010, [1.0] * width, None, "", 1, None), (3020, [float("nan")] * width, 1, "", 1, None),
             (3030, [None] * width, 1, "", 1, None), (3040, [float("inf")] * width, 1, "", 1, None), (3050, [0.0] * width, 1, "", 1, None),
             (3060, [], 1, "", 1, None), (3070, [1.0], 2, "", 1, None)]
    return rows


def test_equals_all_scores_in_plain_python(spark):
    rows = made_up(400, random.Random(4))
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    # Small trees and chunks, so that bounds pass along edges and results of several chunks meet.
    got = mine_hard_negatives(table, table.where("vec_id % 10 = 0"), tree_rows=8, chunk_bytes=6 * 8 * 50)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 10 == 0)


def test_bounds_never_lose_a_result(spark):
    rows = made_up(300, random.Random(9), width=2, groups=40)
    table = spark.createDataFrame(rows, SCHEMA)
    got = mine_hard_negatives(table, table.where("vec_id % 3 = 0"), n_positives=2, n_negatives=3)
    assert sorted(map(tuple, got.collect())) == expected(rows, lambda i: i % 3 == 0, 2, 3)


def test_empty_tables(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "", 1, 0.0)], SCHEMA)
    assert mine_hard_negatives(table.limit(0), table.limit(0)).collect() == []
    assert mine_hard_negatives(table, table).collect() == []


def test_spanning_tree_is_shortest_and_parents_come_first():
    chance = np.random.default_rng(2)
    vectors = chance.normal(size=(40, 3))
    tree = spanning_tree(vectors)
    assert sorted(row for row, _, _ in tree) == list(range(40)) and tree[0][1] == -1
    assert all(parent < place for place, (_, parent, _) in enumerate(tree))
    for row, parent, edge in tree[1:]:
        assert np.isclose(edge, np.linalg.norm(vectors[row] - vectors[tree[parent][0]]))
    pairs = sorted((np.linalg.norm(vectors[a] - vectors[b]), a, b) for a in range(40) for b in range(a))
    part, total = list(range(40)), 0.0
    for length, a, b in pairs:
        if part[a] != part[b]:
            total += length
            part = [part[b] if p == part[a] else p for p in part]
    assert np.isclose(total, sum(edge for _, _, edge in tree))


def test_scores_beyond_the_exact_range_of_floats():
    rows = np.array([[2.0 ** 40, 1.0], [2.0 ** 50, 3.0]])
    assert exact_scores(rows, np.array([2.0 ** 20, 1.0])).tolist() == [2 ** 60 + 1, (1 << 63) - 1]
