"""Group documents that share most of their five-word shingles.

One hash function orders the shingles of all documents. Inverted lists bring
documents together: short ones by so many of their lowest hashes that similar
ones always share a list, longer ones by the lowest hash that they retain in
each of ``RANGES`` ranges. Short ones are listed by shingles that many of them
have only where they have too few others, so that a common phrase does not bring
all its documents together. The lowest hashes of two documents' union
estimate their similarity and filter the pairs; whole shingle sets decide.

Groups are found without looking at all pairs of a list. First every document
meets only one other, the one that comes first in most of its lists, which
joins most copies of a text.
Then blocks of documents that share a list but not a group are compared, so
that no link between documents that share a list is missed. Only two documents
of more than ``SMALL_SET`` shingles each can be similar and share none; at 75 %
similarity that is rarer than once in 10^4 times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root, lean_steps

WORDS = 5
RANGES = 64
#: Sets of up to so many shingles share a list with every set that is similar enough.
SMALL_SET = 80
#: Shingles that more small sets than this have are common.
COMMON = 50
SKETCH = 128
#: The estimate from ``SKETCH`` values is this far below the truth about once in 10^10 times.
ESTIMATE_MARGIN = 0.25
#: Shingles in a block of documents that one task compares with another block: 2 MB.
BLOCK_VALUES = 1 << 18
#: A row can hold two such blocks, so Python gets few rows at once.
BATCH = "4m"
#: Links that one task reads, if there are so many: small graphs would else fill the disk with tiny shuffle files.
TASK_LINKS = 1 << 16

#: Odd numbers that give each word of a shingle its own weight.
_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                     0xA0761D6478BD642F], np.uint64)
_MIX, _HALF = np.uint64(0xFF51AFD7ED558CCD), np.uint64(32)
_RANGE_BITS = np.uint64(64 - 6)
#: Twice, all ranges but one are dealt into groups of three. The generator's numbers are the same everywhere.
_TRIPLES = np.concatenate([np.random.RandomState(seed).permutation(RANGES)[:63].reshape(21, 3) for seed in (1, 2)])


def shingles(text: str | None) -> np.ndarray:
    """Hashes of the text's distinct shingles, ascending.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer than five words are one shingle; no words, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(1, len(words) - WORDS + 1)
    mixed = np.zeros(count, np.uint64)
    for place in range(min(WORDS, len(words))):
        mixed += (hashes[place:place + count] ^ (hashes[place:place + count] >> _HALF)) * _WEIGHTS[place]
    for _ in range(2):
        mixed = (mixed ^ (mixed >> _HALF)) * _MIX
    return np.unique(mixed ^ (mixed >> _HALF))


def _is_small(n: int, percent: int) -> bool:
    """Whether sets of ``n`` shingles are small, or can be similar to one that is."""
    return percent * n <= 100 * SMALL_SET


def list_keys(values: np.ndarray, percent: int, common: np.ndarray | None = None) -> list[int]:
    """The inverted lists that a set of shingle hashes belongs to.

    Similar sets share at least ``percent`` in a hundred of the larger one, so
    the lowest values of both, one more than either may lack, have one in
    common. Small sets, and all that can be similar to one, are listed so. This
    holds for any order that is the same for all sets: the set's ``common``
    values, given in theirs, come after all others.

    In larger sets each range retains its lowest value, or the next one if it
    has none, and every list stands for the values that three ranges retain.
    Two documents that share little but a passage seldom agree on three.
    """
    if not len(values):
        return []
    keys = values[:0]
    if _is_small(len(values), percent):
        ordered = values if common is None else np.concatenate([values[~np.isin(values, common)], common])
        keys = ordered[:(100 - percent) * len(values) // 100 + 1]
    if len(values) > SMALL_SET:
        at = np.searchsorted(values, np.arange(RANGES, dtype=np.uint64) << _RANGE_BITS) % len(values)
        triples = values[at][_TRIPLES] * _WEIGHTS[:3]
        keys = np.concatenate([keys, triples.sum(axis=1, dtype=np.uint64) * _MIX])
    return np.unique(keys).view(np.int64).tolist()


def _summaries(documents: DataFrame, percent: int) -> DataFrame:
    """doc_id, n_shingles and digest of the shingle set of each document, with the list keys of large sets and all of small ones."""

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                values = shingles(text)
                listed = values.view(np.int64).tolist() if _is_small(len(values), percent) else list_keys(values, percent)
                rows.append((doc_id, len(values), xxhash.xxh3_128_digest(values.tobytes()), listed))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "keys"])
            del batch

    return documents.select("doc_id", "text").mapInPandas(
        summarize, "doc_id long, n_shingles long, digest binary, keys array<long>")


def _keyed(classes: DataFrame, percent: int) -> DataFrame:
    """doc_id, n and key for every list that a document of ``classes`` belongs to."""
    is_small = percent * F.col("n") <= 100 * SMALL_SET
    small = classes.where(is_small).select("doc_id", "n", "keys")
    held = small.select("doc_id", F.explode("keys").alias("value"))
    common = held.groupBy("value").agg(F.count("*").alias("sets")).where(F.col("sets") > COMMON)
    # The rarest comes first.
    last = held.join(common, "value").groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("sets", "value")))["value"].alias("common"))

    def list_small(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["keys"] = [list_keys(values.view(np.uint64), percent, None if rest is None else rest.view(np.uint64))
                             for values, rest in zip(batch["keys"], batch["common"], strict=True)]
            yield batch[["doc_id", "n", "keys"]]

    relisted = small.join(last, "doc_id", "left").mapInPandas(list_small, "doc_id long, n long, keys array<long>")
    return classes.where(~is_small).select("doc_id", "n", "keys").union(relisted).select(
        "doc_id", "n", F.explode("keys").alias("key"))


def _shingle_sets(documents: DataFrame) -> DataFrame:

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "values": [shingles(t).tobytes() for t in batch["text"]]})
            del batch

    return documents.select("doc_id", "text").mapInPandas(expand, "doc_id long, values binary")


def similarity(a: np.ndarray, b: np.ndarray, lowest: int | None = None) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets, or of what lies among the union's ``lowest`` values."""
    both = np.concatenate([a, b])
    both.sort()
    again = both[1:] == both[:-1]
    if lowest and len(both) - again.sum() > lowest:
        first = np.r_[True, ~again]
        end = np.flatnonzero(first)[lowest]  # where the next distinct value would begin
        return int(again[:end - 1].sum()), lowest
    shared = int(again.sum())
    return shared, len(both) - shared


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough: first by their lowest values, then by all."""

    def compare(rows: DataFrame, values: DataFrame, least: float, lowest: int | None) -> DataFrame:
        def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                kept = []
                for one, other in zip(batch["of_a"], batch["of_b"], strict=True):
                    shared, union = similarity(np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64), lowest)
                    kept.append(100 * shared >= least * union)
                yield batch.loc[kept, ["a", "b"]]

        sides = [values.select(F.col("doc_id").alias(x), F.col("values").alias(f"of_{x}")) for x in "ab"]
        return rows.join(sides[0], "a").join(sides[1], "b").select("a", "b", "of_a", "of_b").mapInPandas(
            keep, "a long, b long")

    sketches = sets.select("doc_id", F.substring("values", 1, 8 * SKETCH).alias("values"))
    likely = compare(pairs, sketches, percent - 100 * ESTIMATE_MARGIN, SKETCH)
    # A doc_id with several texts has several sets, and each may confirm a link.
    return compare(likely, sets, percent, None).distinct().checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from every id in ``links`` (a, b), as doc_id and component.

    Every id is linked to the smallest of its neighbours, in turns among the
    larger and the smaller ones, until each component is a star. Only counts
    reach the caller.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        # All larger neighbours of an id move to its smallest neighbour.
        turned = F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
        both = edges.select(F.explode(F.array(F.struct("a", "b"), turned)).alias("edge")).select("edge.*")
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # The smaller neighbours of an id, and the id itself, move to the smallest of them.
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(lowest)
        edges = small.where("a != b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component"))
        before, edges = now, edges.coalesce(1 + now[0] // TASK_LINKS)


def tree_roots(parents: DataFrame) -> DataFrame:
    """The root above every doc_id in ``parents`` (doc_id, component), where each has one parent with a smaller id.

    Every id moves up to its parent's parent, so each turn halves the way.
    """
    while True:
        above = parents.select(F.col("doc_id").alias("component"), F.col("component").alias("higher"))
        moved = parents.join(above, "component", "left").checkpoint()
        rows, higher = moved.agg(F.count("*"), F.count("higher")).first()
        parents = moved.select("doc_id", F.coalesce("higher", "component").alias("component")).coalesce(1 + rows // TASK_LINKS)
        if not higher:
            return parents


def _shared_lists(lists: DataFrame, components: DataFrame) -> DataFrame:
    """The rows of lists that hold several components, with the list's size and its largest component."""
    placed = (lists.join(components, "doc_id", "left")
              .select("key", "doc_id", "n", F.coalesce("component", "doc_id").alias("component")))
    largest = (placed.groupBy("key", "component").count().groupBy("key")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"),
                    F.sum("count").alias("size"), F.count("*").alias("components"))
               .where("components > 1").select("key", "largest", "size"))
    return placed.join(largest, "key").checkpoint()


def _blocks(shared: DataFrame) -> DataFrame:
    """doc_id, n, component and block of every document in ``shared``.

    A document goes with the largest component of its longest list, so that
    those who share a long list fill few blocks, of ``BLOCK_VALUES`` shingles
    each. Members of that component and others have blocks of their own.
    """
    homes = (shared.groupBy("doc_id").agg(F.min("component").alias("component"), F.min("n").alias("n"),
                                          F.max_by("largest", F.struct("size", "largest")).alias("home"))
             .withColumn("inside", F.col("component") == F.col("home")))
    parts = homes.groupBy("home", "inside").agg(F.ceil(F.sum("n") / BLOCK_VALUES).alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return homes.join(parts, ["home", "inside"]).select(
        "doc_id", "n", "component", F.xxhash64("home", "inside", part).alias("block")).checkpoint()


def block_links(components: tuple, values: tuple, percent: int) -> list[tuple[int, int]]:
    """Which components have similar documents in two blocks: each one with the smallest that such documents join it to.

    Each argument holds a sequence for either block. The second block's sets
    are turned into inverted lists, which count what every document of the
    first shares with all of them at once. Among copies of a text all pairs are
    similar, but the result has fewer rows than there are components.
    """
    sizes = np.array([len(v) for v in values[1]])
    held, owners = np.concatenate(values[1]), np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(held)
    held, owners = held[order], owners[order]
    names, places = np.unique(np.concatenate(components), return_inverse=True)
    joined, first_block, second_block = np.arange(len(names)), places[:len(values[0])], places[len(values[0]):]
    for place, own in zip(first_block, values[0], strict=True):
        first = np.searchsorted(held, own, "left")
        counts = np.searchsorted(held, own, "right") - first
        found = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        shared = np.bincount(owners[found], minlength=len(sizes))
        similar = 100 * shared >= percent * (len(own) + sizes - shared)
        joined[np.isin(joined, joined[second_block[similar]])] = joined[place]
    _, first, group = np.unique(joined, return_index=True, return_inverse=True)
    smallest = names[first[group]]
    return [*zip(names[names != smallest], smallest[names != smallest], strict=True)]


def _linked_blocks(pairs: DataFrame, blocks: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between the components of each pair of blocks (block_a, block_b)."""
    wanted = pairs.select(F.explode(F.array("block_a", "block_b")).alias("block")).distinct()
    members = (blocks.join(wanted, "block").join(sets, "doc_id").groupBy("block")
               .agg(F.collect_list(F.struct("component", "values")).alias("members")))
    sides = [members.select(F.col("block").alias(f"block_{x}"), *(F.col(f"members.{c}").alias(f"{c}_{x}")
                                                                  for c in ("component", "values"))) for x in "ab"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                values = tuple([np.frombuffer(v, np.uint64) for v in side] for side in (row.values_a, row.values_b))
                links = block_links((row.component_a, row.component_b), values, percent)
                yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return (pairs.join(sides[0], "block_a").join(sides[1], "block_b").drop("block_a", "block_b")
            .mapInPandas(compare, "a long, b long"))


def _crossing_links(lists: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that join all components whose documents share a list and are similar.

    Blocks of documents meet instead of pairs, and a block within one component
    never meets another of it. So neither a list full of copies nor one full of
    documents just below the threshold turns into a row for each pair.
    """
    shared = _shared_lists(lists, components)
    blocks = _blocks(shared)
    # "only" is the block's component if it has just one, "lone" its document if it has just one.
    facts = blocks.groupBy("block").agg(
        F.when(F.min("component") == F.max("component"), F.min("component")).alias("only"),
        F.when(F.count("*") == 1, F.min("doc_id")).alias("lone"), F.sum("n").alias("n"))
    listed = (shared.select("key", "doc_id").join(blocks.select("doc_id", "block"), "doc_id")
              .select("key", "block").distinct().join(facts, "block"))
    sides = [listed.select("key", *(F.col(c).alias(f"{c}_{x}") for c in ("block", "only", "lone", "n"))) for x in "ab"]
    # The smaller block comes first: its sets are what travels to the larger one.
    pairs = (sides[0].join(sides[1], "key")
             .where("struct(n_a, block_a) <= struct(n_b, block_b) and coalesce(only_a != only_b, true)")
             .drop("key").distinct().checkpoint())
    both_lone = F.col("lone_a").isNotNull() & F.col("lone_b").isNotNull()
    fitting = 100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b")
    single = pairs.where(both_lone & fitting).select(F.col("lone_a").alias("a"), F.col("lone_b").alias("b"))
    return _linked(single, sets, percent).union(
        _linked_blocks(pairs.where(~both_lone).select("block_a", "block_b"), blocks, sets, percent)).checkpoint()


def _connected_classes(documents: DataFrame, percent: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The documents' summaries, the classes of equal sets among them, and the component of every class that has links."""
    summaries = _summaries(documents, percent).checkpoint()

    # Equal sets are linked at once, and one document stands for each.
    classes = (summaries.where("n_shingles > 0").groupBy("digest")
               .agg(F.min("doc_id").alias("doc_id"), F.min_by("keys", "doc_id").alias("keys"), F.min("n_shingles").alias("n")))
    keyed = _keyed(classes, percent)
    shared = keyed.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first != last")
    lists = keyed.join(shared.select("key", "first"), "key").checkpoint()

    wanted = lists.select("doc_id").distinct()
    listed = documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi")
    if not summaries.groupBy("doc_id").count().where("count > 1").isEmpty():
        listed = listed.distinct()  # Equal rows need one set.
    sets = _shingle_sets(listed).checkpoint()
    # Of the documents that come first in its lists, each one meets the most frequent.
    nearest = (lists.where("doc_id != first").groupBy(F.col("doc_id").alias("b"))
               .agg(F.mode("first", deterministic=True).alias("a")).select("a", "b"))
    components = tree_roots(_linked(nearest, sets, percent).select(F.col("b").alias("doc_id"), F.col("a").alias("component")))
    more = _crossing_links(lists, components, sets, percent)
    if not more.isEmpty():
        components = connected_components(more.union(components.select(F.col("component"), F.col("doc_id"))))
    return summaries, classes, components


def near_duplicates(documents: DataFrame, percent: int = 75) -> DataFrame:
    """The group of near duplicates that every row of ``documents`` (doc_id, text) belongs to.

    Two documents are linked if the shingles that both have are at least
    ``percent`` in a hundred of those that either has; a group is what links
    connect. Documents without words (null, empty or blank texts) are linked
    with nothing. Rows that share a doc_id count as linked. An empty table
    gives no rows, and other columns are ignored.

    Returns doc_id, n_shingles and component_id, the smallest doc_id of the group.
    """
    checkpoint_root(documents.sparkSession)
    with lean_steps(documents.sparkSession, BATCH):
        summaries, classes, components = _connected_classes(documents, percent)
    groups = (classes.select("digest", "doc_id").join(components, "doc_id", "left")
              .select("digest", F.coalesce("component", "doc_id").alias("component")))
    return summaries.join(groups, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """One row of every group of near duplicates among ``docs``, that with the smallest doc_id (null last).

    All columns are kept, whatever their names. A doc_id can repeat or be null, so
    rows are told apart by numbers of their own, which a checkpoint keeps from
    changing. Of repeated rows one stays; rows without words all stay.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.monotonically_increasing_id().alias("row_id"), F.struct(*docs.columns).alias("doc")).checkpoint()
    groups = near_duplicates(rows.select(F.col("row_id").alias("doc_id"), "doc.text")).withColumnRenamed("doc_id", "row_id")
    kept = (groups.join(rows.select("row_id", "doc.doc_id"), "row_id").groupBy("component_id")
            .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_id")).alias("first")).select("first.row_id"))
    return rows.join(kept, "row_id", "left_semi").select("doc.*")
