"""A Merkle manifest of a dataset: one digest that vouches for every row, and a proof for each.

Every row becomes a leaf. Within each group the leaves stand in key order, and
runs of ``fanout`` neighbours are hashed together level by level until one
digest is left, the group's subroot; the subroots are joined in the same way
to the root. A row's proof lists the digests that stand beside its ancestors,
so whoever knows the root can check a row with a few hashes.

At each level a node lies in the row of its first leaf. Its siblings are then
a fixed number of rows before and behind it, and lag and lead columns fetch
them. Windows span a block of neighbouring rows, never a whole group: the
block's own digest goes on to the next pass, over far fewer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

#: The fields of a document that its leaf covers, in order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before: string, after: string>>"


def leaf_digest(*fields: str | Column) -> Column:
    """SHA-256 over the fields' lengths in bytes and their values, ``-`` standing for null; numbers are taken as decimals."""

    def framed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def fold_path(digest: str | Column, path: str | Column) -> Column:
    """The root that follows from a leaf's ``digest`` and the siblings in its ``path``."""
    leaf, steps = (F.col(c) if isinstance(c, str) else c for c in (digest, path))
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: str | Column) -> Column:
    """SHA-256 over all siblings of a path, from the leaf up, each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _numbered(nodes: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, a row's number from 0 in its group, and ``size``, the group's number of rows.

    Rows are sorted over all tasks. What a task holds of a group is a run, so
    the run's first number and the rows before it place every row, and no group
    has to fit in a task.
    """
    rows = (nodes.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
            .withColumn("number", F.monotonically_increasing_id()).withColumn("task", F.shiftright("number", 33)).checkpoint())
    runs = rows.groupBy(group, "task").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy(group)
    before = whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = runs.select(group, "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return (rows.join(places, [group, "task"]).withColumn("place", F.col("number") + F.col("shift"))
            .drop("number", "task", "shift"))


def _climb(nodes: DataFrame, group: str, fanout: int, levels: int) -> DataFrame:
    """Join ``nodes`` (group, place, size, digest) for ``levels`` levels.

    Adds ``block`` (the place of the row's ancestor then), ``path`` (its
    siblings on the way) and ``top`` (that ancestor, in the row of its first leaf).
    """
    span = fanout ** levels
    blocked = nodes.withColumn("block", F.floor(F.col("place") / span)).withColumn("node_0", F.col("digest"))
    within = Window.partitionBy(group, "block").orderBy("place")
    for level in range(levels):
        step, node = fanout ** level, F.col(f"node_{level}")
        slot = F.floor(F.col("place") / step) % fanout
        before = [F.when(slot >= i, F.lag(node, i * step).over(within)) for i in range(fanout - 1, 0, -1)]
        after = [F.when((slot + i < fanout) & (F.col("place") + i * step < F.col("size")), F.lead(node, i * step).over(within))
                 for i in range(1, fanout)]
        beside = F.struct(F.concat_ws("", *before).alias("before"), F.concat_ws("", *after).alias("after"))
        # A group that is down to one node is done.
        joined = node.isNotNull() & (F.col("size") > step)
        blocked = blocked.withColumn(f"beside_{level}", F.when(joined, beside))
        parent = F.sha2(F.concat(node, F.col(f"beside_{level}.after")), 256)
        blocked = blocked.withColumn(f"node_{level + 1}", F.when(slot == 0, F.when(joined, parent).otherwise(node)))
    upto = within.rowsBetween(Window.unboundedPreceding, 0)
    # The nearest row above that holds a node of a level holds the row's own ancestor there.
    steps = [F.when(F.col("size") > fanout ** level, F.last(f"beside_{level}", ignorenulls=True).over(upto)) for level in range(levels)]
    return (blocked.withColumn("path", F.array_compact(F.array(*steps)).cast(_PATH)).withColumn("top", F.col(f"node_{levels}"))
            .drop(*[f"node_{i}" for i in range(levels + 1)], *[f"beside_{i}" for i in range(levels)]))


def _climb_to_top(nodes: DataFrame, group: str, order: list[str], fanout: int, levels: int) -> tuple[list[DataFrame], DataFrame]:
    """All passes over ``nodes`` (with a ``digest``), the lowest first, and the top of each group: group, digest."""
    passes, current = [], _numbered(nodes, group, order)
    span, most = fanout ** levels, current.agg(F.max("size")).first()[0] or 0
    while True:
        climbed = _climb(current, group, fanout, levels)
        passes.append(climbed.drop("top"))
        # Digests alone are kept; a row's path is put together once, on the way down.
        current = climbed.where("top is not null").select(
            group, F.col("block").alias("place"), F.ceil(F.col("size") / span).alias("size"), F.col("top").alias("digest")).checkpoint()
        if most <= span:
            return passes, current.select(group, "digest")
        most = -(-most // span)


def _descend(passes: list[DataFrame], group: str, tops: DataFrame) -> DataFrame:
    """The lowest pass with whole paths; ``tops`` has a row for each group with the ``rest`` of the path beyond its top."""
    rows = passes[-1].join(tops, group).withColumn("path", F.concat("path", "rest")).drop("rest")
    carried = [c for c in tops.columns if c not in (group, "rest")]
    for below in reversed(passes[:-1]):
        parents = rows.select(group, F.col("place").alias("block"), F.col("path").alias("rest"), *carried)
        rows = below.join(parents, [group, "block"]).withColumn("path", F.concat("path", "rest")).drop("rest")
    return rows


def merkle_manifest(leaves: DataFrame, group: str, key: str, fanout: int = 2, levels: int = 8) -> DataFrame:
    """The Merkle tree over ``leaves``, which hold ``group``, ``key`` and ``digest`` (see ``leaf_digest``).

    Leaves ascend by ``key`` within their group, null first; rows with one key
    follow their digests, so repeated rows each keep a leaf. Groups ascend as
    text by their bytes, null first. An empty table gives no rows. Other
    columns are kept, unless their names are those of the added ones.
    ``levels`` levels are joined in one pass, in blocks of ``fanout ** levels`` rows.

    Adds ``place`` (from 0, in the group), ``subroot``, ``root`` and ``path``,
    the siblings before and after each ancestor from the leaf to the root.
    """
    checkpoint_root(leaves.sparkSession)
    kept = [c for c in leaves.columns if c not in ("digest", "place", "subroot", "root", "path")]
    # Null and every text get a name of their own that sorts like them.
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    named = leaves.select(name.alias("name"), F.col(key).alias("key"), "digest", F.struct(*kept).alias("row"))
    passes, subroots = _climb_to_top(named, "name", ["key", "digest"], fanout, levels)
    upper, root = _climb_to_top(subroots.withColumn("all", F.lit(0)), "all", ["name"], fanout, levels)
    nothing = root.select("all", F.col("digest").alias("root"), F.array().cast(_PATH).alias("rest"))
    tops = _descend(upper, "all", nothing).select("name", F.col("digest").alias("subroot"), "root", F.col("path").alias("rest"))
    return _descend(passes, "name", tops).select("row.*", "digest", "place", "subroot", "root", "path")


def document_manifest(documents: DataFrame, fanout: int = 2) -> DataFrame:
    """The manifest of ``documents`` (the columns in ``FIELDS``), grouped by lang and ordered by doc_id.

    Returns doc_id, lang, digest and what ``merkle_manifest`` adds.
    """
    return merkle_manifest(documents.select("doc_id", "lang", leaf_digest(*FIELDS).alias("digest")), "lang", "doc_id", fanout)


def audit_copies(documents: DataFrame, fanout: int = 2) -> DataFrame:
    """Hold a copy of every document against the manifest of the originals.

    ``documents`` has the columns in ``FIELDS`` and ``copy``, a struct of the
    same fields as the copy has them (null where the copy lacks the row, which
    fails). Rows are treated as by ``merkle_manifest``.

    Returns doc_id, leaf, subroot, root, path, folded_root (what the copy's row
    and the originals' siblings lead to) and verified (whether that is the root).
    """
    leaves = documents.select("doc_id", "lang", leaf_digest(*FIELDS).alias("digest"),
                              F.when(F.col("copy").isNotNull(), leaf_digest(*[F.col(f"copy.{f}") for f in FIELDS])).alias("copied"))
    folded = fold_path("copied", "path")
    return (merkle_manifest(leaves, "lang", "doc_id", fanout)
            .select("doc_id", F.col("digest").alias("leaf"), "subroot", "root", "path", folded.alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
