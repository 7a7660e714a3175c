"""Hard negatives for contrastive training: rows of another label that score high, but not too high, with an anchor.

Vectors are taken in fixed point, so that a score, the inner product of two of
them, is a whole number and ties are real ties. Near anchors are linked by a
spanning tree. A candidate's score with an anchor differs from that with the
anchor's parent by at most the length of their edge times the candidate's norm.
So the tree is walked from its root, every anchor starts from its parent's
bounds, and only candidates whose bounds reach into the wanted window are scored.

Candidates stay in chunks; the anchors, which are few, come to every chunk tree by tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

#: Vectors to which anchors are compared to bring near ones together.
PIVOTS = 64
_TREE = "tree long, place int, parent int, edge double, vec_id long, label int, vector array<double>"


def fixed_point(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """The vectors as rows of whole numbers, ``floor(scale * x)``; components that a vector lacks are 0."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors, strict=True):
        row[:len(vector)] = vector
    return np.floor(rows * scale)


def exact_scores(rows: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, exact up to the range of a 64-bit integer."""
    largest = np.abs(rows).max(initial=0) * np.abs(vector).max(initial=0) * max(len(vector), 1)
    if largest < 1 << 53:
        return (rows @ vector).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(row, vector, strict=True)) for row in rows]
    return np.array([min(max(s, -(1 << 63)), (1 << 63) - 1) for s in whole], np.int64)


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """Shortest spanning tree as (row, place of its parent in this list, length of the edge), parents first.

    The child with most descendants comes last, so that few parents at a time
    wait for further children. The first row is the root, its parent is -1.
    """
    n = len(vectors)
    near, parent, left = np.full(n, np.inf), np.full(n, -1), np.ones(n, bool)
    joined, row = [], 0
    while True:
        left[row] = False
        joined.append(row)
        if not left.any():
            break
        distance = np.sqrt(((vectors - vectors[row]) ** 2).sum(axis=1))
        closer = left & (distance < near)
        near[closer], parent[closer] = distance[closer], row
        row = int(np.where(left, near, np.inf).argmin())
        if not left[row]:  # all distances are beyond the range of a number
            row = int(left.argmax())
            near[row], parent[row] = np.inf, 0
    sizes, children = np.ones(n, int), [[] for _ in range(n)]
    for row in reversed(joined[1:]):
        sizes[parent[row]] += sizes[row]
        children[parent[row]].append(row)
    order, waiting = [], [(0, -1)]
    while waiting:
        row, place = waiting.pop()
        waiting += [(child, len(order)) for child in sorted(children[row], key=lambda c: -sizes[c])]
        order.append((row, place, float(near[row]) if place >= 0 else 0.0))
    return order


def _runs(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, sorted by ``keys``, as one frame for each key."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        starts = batch[keys].ne(batch[keys].shift()).any(axis=1).cumsum()
        for _, run in batch.groupby(starts, sort=False):
            if held and tuple(held[0][keys].iloc[0]) != tuple(run[keys].iloc[0]):
                yield pd.concat(held, ignore_index=True)
                held = []
            held.append(run)
    if held:
        yield pd.concat(held, ignore_index=True)


@dataclass
class Chunk:
    """Candidates and what is known of their scores with the anchors of one tree."""

    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray
    norms: np.ndarray = field(init=False)
    bounds: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.norms = np.sqrt((self.rows ** 2).sum(axis=1)) * (1 + 1e-9)  # rounding must not narrow a bound

    def start(self, parent: int, edge: float) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest possible scores, from those with the parent."""
        if parent < 0:
            return np.full(len(self.ids), -np.inf), np.full(len(self.ids), np.inf)
        low, high = self.bounds[parent]
        reach = edge * (1 + 1e-9) * self.norms + 1e-9 * np.maximum(np.abs(low), np.abs(high))
        return low - reach, high + reach

    def score(self, vector: np.ndarray, wanted: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Score the ``wanted`` candidates and narrow their bounds to that; returns their scores.

        If they are most of the chunk, all of it is scored, as picking them out would take longer.
        """
        if 2 * wanted.sum() > len(wanted):
            scores = exact_scores(self.rows, vector)
            low[:] = high[:] = scores
            return scores[wanted]
        scores = exact_scores(self.rows[wanted], vector)
        low[wanted] = high[wanted] = scores
        return scores


def _best(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by smaller id."""
    if len(scores) > count:
        least = np.partition(scores, -count)[-count]
        among = np.flatnonzero(scores >= least)
        return among[np.lexsort((ids[among], -scores[among]))][:count]
    return np.lexsort((ids, -scores))


def _walk(chunk: Chunk, tree: pd.DataFrame, vectors: np.ndarray, visit) -> Iterator[tuple]:
    """Call ``visit`` for every anchor of ``tree`` with the bounds that follow from its parent's."""
    waiting = tree["parent"].value_counts().to_dict()
    chunk.bounds.clear()
    for anchor, vector in zip(tree.itertuples(), vectors, strict=True):
        low, high = chunk.start(anchor.parent, anchor.edge)
        # The root tells all others where to look, so it is held against every candidate.
        if anchor.parent < 0:
            chunk.score(vector, np.ones(len(low), bool), low, high)
        else:
            waiting[anchor.parent] -= 1
            if not waiting[anchor.parent]:
                del chunk.bounds[anchor.parent]
        yield from visit(chunk, anchor, vector, low, high)
        if waiting.get(anchor.place):
            chunk.bounds[anchor.place] = low, high


def _find_positives(count: int):
    """The ``count`` best candidates of the anchor's own label: anchor, candidate, score."""

    def visit(chunk: Chunk, anchor, vector, low, high) -> Iterator[tuple]:
        same = (chunk.labels == anchor.label) & (chunk.ids != anchor.vec_id)
        if same.sum() > count:
            same &= high >= np.partition(low[same], -count)[-count]
        if same.any():
            scores, ids = chunk.score(vector, same, low, high), chunk.ids[same]
            yield from ((anchor.vec_id, ids[i], scores[i]) for i in _best(ids, scores, count))

    return visit


def _find_negatives(count: int, least: int, most: int):
    """For each positive the ``count`` best candidates in its window: anchor, positive, its score, candidate, score."""

    def visit(chunk: Chunk, anchor, vector, low, high) -> Iterator[tuple]:
        # No score lies from 30 % to 90 % of a negative one.
        windows = [(p["vec_id"], int(p["score"])) for p in anchor.positives if p["score"] >= 0]
        if not windows:
            return
        floor, ceiling = min(s for _, s in windows) * least / 100, max(s for _, s in windows) * most / 100
        other = (chunk.labels != anchor.label) & (high >= floor - 1) & (low <= ceiling + 1)
        if not other.any():
            return
        scores, ids = chunk.score(vector, other, low, high), chunk.ids[other]
        for positive, score in windows:
            # Whole numbers compare exactly: these are the first and last score in the window.
            first, last = -(-least * score // 100), most * score // 100
            inside = np.flatnonzero((scores >= first) & (scores <= last))
            for i in inside[_best(ids[inside], scores[inside], count)]:
                yield anchor.vec_id, positive, score, ids[i], scores[i]

    return visit


def _search(candidates: DataFrame, trees: DataFrame, n_chunks: int, width: int, scale: int, visit, schema: str) -> DataFrame:
    """Bring every tree of anchors to every chunk of candidates and collect what ``visit`` finds there."""
    keys = ["chunk", "is_anchor", "tree"]
    known = trees.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(n_chunks - 1)))).withColumn("is_anchor", F.lit(1))
    chunks = (candidates.withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)).cast("int"))
              .withColumns({"is_anchor": F.lit(0), "tree": F.lit(0).cast("long"), "place": F.lit(0)}))
    rows = (chunks.unionByName(known, allowMissingColumns=True).repartition(n_chunks, "chunk")
            .sortWithinPartitions(*keys, "place", "vec_id", "label", "vector"))
    columns = [part.split()[0] for part in schema.split(", ")]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, chunk = None, None
        for run in _runs(batches, keys):
            if not run["is_anchor"].iloc[0]:
                run = run.drop_duplicates("vec_id")
                number = run["chunk"].iloc[0]
                chunk = Chunk(run["vec_id"].to_numpy(), run["label"].to_numpy(), fixed_point(run["vector"], width, scale))
            elif number == run["chunk"].iloc[0]:
                found = list(_walk(chunk, run, fixed_point(run["vector"], width, scale), visit))
                if found:
                    yield pd.DataFrame(found, columns=columns)

    return rows.mapInPandas(search, schema)


def _plant(anchors: DataFrame, width: int, scale: int, tree_rows: int) -> DataFrame:
    """Spanning trees of up to ``tree_rows`` anchors near each other."""
    pivots = anchors.orderBy(F.xxhash64("vec_id")).limit(PIVOTS).select("vector").toPandas()
    middle = fixed_point(pivots["vector"], width, scale)

    def sort_out(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = fixed_point(batch["vector"], width, scale)
            away = [((rows - pivot) ** 2).sum(axis=1) for pivot in middle]
            yield batch.assign(near=np.argmin(away, axis=0))

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), tree_rows):
                rows = batch.iloc[first:first + tree_rows]
                order = spanning_tree(fixed_point(rows["vector"], width, scale))
                tree = rows.iloc[[row for row, _, _ in order]].assign(
                    tree=rows["vec_id"].min(), place=range(len(order)), parent=[p for _, p, _ in order], edge=[e for _, _, e in order])
                yield tree[["tree", "place", "parent", "edge", "vec_id", "label", "vector"]]

    near = anchors.mapInPandas(sort_out, "vec_id long, label int, vector array<double>, near int")
    return near.repartitionByRange("near", "vec_id").sortWithinPartitions("near", "vec_id").mapInPandas(plant, _TREE)


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, n_positives: int = 5, n_negatives: int = 10,
                        least_percent: int = 30, most_percent: int = 90, scale: int = 256,
                        tree_rows: int = 512, chunk_bytes: int = 64 << 20) -> DataFrame:
    """Hard negatives for each of ``anchors``, which are rows of ``embeddings`` (vec_id, embedding, label).

    An anchor's positives are the ``n_positives`` other rows of its label with
    the highest scores; ties go to the smaller vec_id. For each of them, its
    negatives are the ``n_negatives`` best rows of other labels that score from
    ``least_percent`` to ``most_percent`` of the positive's score.

    Rows with a null label, vec_id or vector, and those with a null or
    non-finite component, take no part. A vec_id that repeats counts once, with
    its smallest label and vector. An empty table gives no rows, and other
    columns are ignored. A task holds ``chunk_bytes`` of vectors at a time.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)

    def usable(rows: DataFrame) -> DataFrame:
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
                .select(F.col("vec_id").cast("long"), F.col("label").cast("int"), F.col("embedding").cast("array<double>").alias("vector")))

    def first(rows: DataFrame, n: int, by: list[str], *order: Column | str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col("rank") <= n)

    candidates = usable(embeddings)
    n_rows, width = candidates.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    n_chunks = max(spark.sparkContext.defaultParallelism, -(-n_rows * (width or 1) * 8 // chunk_bytes))
    single = usable(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    trees = _plant(single, width or 1, scale, tree_rows).checkpoint()

    found = _search(candidates, trees, n_chunks, width or 1, scale, _find_positives(n_positives),
                    "anchor_id long, vec_id long, score long")
    positives = (first(found, n_positives, ["anchor_id"], F.desc("score"), "vec_id").groupBy("anchor_id")
                 .agg(F.collect_list(F.struct("vec_id", "score")).alias("positives")))
    informed = trees.join(positives, trees["vec_id"] == positives["anchor_id"], "left").drop("anchor_id")
    informed = informed.withColumn("positives", F.coalesce("positives", F.array().cast("array<struct<vec_id: long, score: long>>")))

    found = _search(candidates, informed.checkpoint(), n_chunks, width or 1, scale,
                    _find_negatives(n_negatives, least_percent, most_percent),
                    "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return (first(found, n_negatives, ["anchor_id", "positive_id"], F.desc("negative_score"), "negative_id")
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
