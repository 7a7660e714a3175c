"""Nearest neighbours by vantage-point trees, one for each shard of vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class _Node:
    """A leaf has ``rows`` only. Else ``rows`` holds the vantage point, and each child comes with the least and
    the greatest distance between the vantage point and the vectors below it."""

    rows: np.ndarray
    children: tuple[tuple[float, float, _Node], ...] = ()


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def _build(vectors: np.ndarray, rows: np.ndarray, leaf_rows: int) -> _Node:
    if len(rows) <= leaf_rows:
        return _Node(rows)
    # The row furthest from an arbitrary one lies at the edge, where distances differ most.
    start = _distances(vectors[rows[:1]], vectors[rows])[0]
    edge = int(start.argmax())
    rows = np.r_[rows[edge], np.delete(rows, edge)]
    away = np.sqrt(((vectors[rows[1:]] - vectors[rows[0]]) ** 2).sum(axis=1))
    order = np.argsort(away, kind="stable")  # halves by rank, so equal distances can't unbalance the tree
    halves = np.array_split(order, 2)
    return _Node(rows[:1], tuple((away[h[0]], away[h[-1]], _build(vectors, rows[1:][h], leaf_rows)) for h in halves))


class VantagePointTree:
    """A tree over the rows of ``vectors`` with their ``ids``."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 32):
        self.ids, self.vectors = ids, vectors
        self.root = _build(vectors, np.arange(len(ids)), leaf_rows)

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, relax: float = 1.0) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows for each query, nearest first, ties to the smaller id.

        Rows with a query's own id are left out; missing places have an
        infinite distance. A subtree is skipped if ``relax`` times the least
        distance that the triangle inequality allows there exceeds the k-th
        distance found so far: 1 is exact, more skips more.
        """
        found = np.full((len(ids), k), np.iinfo(np.int64).max), np.full((len(ids), k), np.inf)
        # What each query finds on the way to its own leaf bounds the search below.
        rough = found[0].copy(), found[1].copy()
        self._descend(self.root, np.arange(len(ids)), ids, queries, rough)
        self._visit(self.root, np.arange(len(ids)), ids, queries, found, rough[1][:, -1], relax)
        return found

    def _take(self, rows, active, ids, queries, best):
        away = _distances(queries[active], self.vectors[rows])
        names = np.broadcast_to(self.ids[rows], away.shape)
        away = np.where(names == ids[active][:, None], np.inf, away)
        names = np.c_[best[0][active], np.where(np.isinf(away), np.iinfo(np.int64).max, names)]
        merged = np.c_[best[1][active], away]
        order = np.lexsort((names, merged), axis=-1)[:, :best[0].shape[1]]
        best[0][active] = np.take_along_axis(names, order, 1)
        best[1][active] = np.take_along_axis(merged, order, 1)

    def _descend(self, node, active, ids, queries, best):
        if not len(active):
            return
        self._take(node.rows, active, ids, queries, best)
        if node.children:
            (_, inner, _), (outer, _, _) = node.children
            near = _distances(queries[active], self.vectors[node.rows])[:, 0] <= (inner + outer) / 2
            self._descend(node.children[0][2], active[near], ids, queries, best)
            self._descend(node.children[1][2], active[~near], ids, queries, best)

    def _visit(self, node, active, ids, queries, best, bound, relax):
        self._take(node.rows, active, ids, queries, best)
        if node.children:
            away = _distances(queries[active], self.vectors[node.rows])[:, 0]
            for least, greatest, child in node.children:
                gap = np.maximum(away - greatest, least - away) - 1e-9 * (away + greatest)  # room for rounding
                kept = active[relax * gap <= np.minimum(bound[active], best[1][active, -1])]
                if len(kept):
                    self._visit(child, kept, ids, queries, best, bound, relax)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding (doubles) of the rows with a vector that isn't null or zero and has finite values only."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < F.lit(float("inf")), F.lit(False)))
    return (vectors.where(F.col("vec_id").isNotNull())
            .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
            .where(F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, relax: float = 1.0,
                       shard_rows: int = 10_000, query_rows: int = 1_000) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` by Euclidean distance for every row of ``queries``.

    Both tables have vec_id and embedding. Shards and blocks of queries keep
    their sizes as the tables grow, and every block meets every shard. Vectors
    that are null or zero or hold null or infinite values take no part, nor do
    other columns; vectors of different lengths never meet. A vec_id that repeats
    among the queries is asked once, with its smallest vector; one that repeats among
    the vectors is found once for each of its rows. A query has fewer
    rows if there are fewer candidates. With an empty table there are none.

    Returns query_id, rank (from 1), vec_id and score (the distance), ties to the smaller vec_id.
    """
    vectors = usable_vectors(vectors)
    queries = usable_vectors(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // query_rows))

    def spread(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(F.size("embedding").alias("length"), F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other),
                           "vec_id", "embedding")

    keys = ["length", "shard", "block"]
    schema = "query_id long, vec_id long, score double"

    def search(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if held.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        tree = VantagePointTree(held["vec_id"].to_numpy(), np.stack(held["embedding"]))
        ids = asked["vec_id"].to_numpy()
        names, away = tree.search(ids, np.stack(asked["embedding"]), k, relax)
        out = pd.DataFrame({"query_id": np.repeat(ids, k), "vec_id": names.ravel(), "score": away.ravel()})
        return out[np.isfinite(out["score"])]

    found = (spread(vectors, "shard", shards, "block", blocks).groupBy(*keys)
             .cogroup(spread(queries, "block", blocks, "shard", shards).groupBy(*keys))
             .applyInPandas(search, schema))
    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
