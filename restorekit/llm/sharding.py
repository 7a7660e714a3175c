"""Split documents over shards of nearly equal size.

Keys sampled in proportion to document size give splitters at the quantiles
of the total size, and the splitters cut the documents into ranges. A range
that holds too many rows is divided by further splitters, at the quantiles of
its rows, so that no task orders more than ``rows_per_cell`` rows on average,
whatever texts repeat. Running totals over
the cells then turn every document's place into its shard and slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restorekit.session import checkpoint_root

#: Bytes that a stored document takes besides its text.
ROW_OVERHEAD = 16


def _range_of(splitters: list[tuple[int, int]], low: int = 0, high: int | None = None) -> Column:
    """The number of splitters at or below a row's key, by binary search."""
    high = len(splitters) if high is None else high
    if low == high:
        return F.lit(low)
    middle = (low + high) // 2
    group, place = splitters[middle]
    below = (F.col("text_key") < group) | ((F.col("text_key") == group) & (F.col("id_key") < place))
    return F.when(below, _range_of(splitters, low, middle)).otherwise(_range_of(splitters, middle + 1, high))


def _splitters(keyed: DataFrame, total: int, n_ranges: int, samples_per_range: int) -> list[tuple[int, int]]:
    """Quantile boundaries of keys drawn in proportion to size.

    About ``n_ranges * samples_per_range`` keys reach the caller, however many rows there are.
    """
    wanted = n_ranges * samples_per_range
    drawn = (keyed.where(F.rand(seed=7) * total < F.col("size") * wanted)
             .select("text_key", "id_key").collect())
    keys = sorted({(row.text_key, row.id_key) for row in drawn})
    return sorted({keys[len(keys) * i // n_ranges] for i in range(1, n_ranges)}) if keys else []


def _parts(ranged: DataFrame, n_ranges: int, rows_per_cell: int, samples_per_part: int) -> Column:
    """A row's part of its range: the number of further splitters at or below its key."""
    rows = {r["range"]: r["count"] for r in ranged.groupBy("range").count().collect()}
    wanted = {i: -(-n // rows_per_cell) for i, n in rows.items() if n > rows_per_cell}
    if not wanted:
        return F.lit(0)
    rates = F.array(*[F.lit(wanted.get(i, 0) * samples_per_part / rows.get(i, 1)) for i in range(n_ranges)])
    keys = {i: [] for i in wanted}
    for row in ranged.where(F.rand(seed=8) < F.get(rates, F.col("range"))).select("range", "text_key", "id_key").collect():
        keys[row["range"]].append((row.text_key, row.id_key))
    key_type = "array<struct<text_key: bigint, id_key: bigint>>"
    splitters = []
    for i in range(n_ranges):
        drawn = sorted(keys.get(i, []))
        chosen = sorted({drawn[len(drawn) * j // wanted[i]] for j in range(1, wanted[i])}) if drawn else []
        splitters.append(F.array(*[F.struct(F.lit(a).cast("long"), F.lit(b).cast("long")) for a, b in chosen]).cast(key_type))
    key = F.struct("text_key", "id_key")
    return F.size(F.filter(F.get(F.array(*splitters), F.col("range")), lambda splitter: splitter <= key))


def assign_shards(documents: DataFrame, n_shards: int = 40, ranges_per_shard: int = 4,
                  samples_per_range: int = 64, rows_per_cell: int = 200_000) -> DataFrame:
    """Give every row of ``documents`` (doc_id, text) a shard and a slot in it.

    Shards hold nearly the same number of bytes: each differs from the mean by
    one document's size at most. Equal texts lie next to each other, and are
    spread over several shards only where a border falls among them.

    A null text counts as no bytes, has checksum 0 and still takes a slot.
    Repeated rows each get their own slot. An empty table gives no rows. Other
    columns are ignored, whatever their names.

    Returns doc_id, size, text_crc32, shard (0 to ``n_shards`` - 1) and slot
    (0 upwards in each shard, without gaps).
    """
    checkpoint_root(documents.sparkSession)
    keyed = documents.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD).cast("long").alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.xxhash64("text").alias("text_key"),
        F.xxhash64("doc_id").alias("id_key"),
    ).checkpoint()
    total = keyed.agg(F.sum("size")).first()[0] or 1

    splitters = _splitters(keyed, total, n_shards * ranges_per_shard, samples_per_range)
    ranged = keyed.withColumn("range", _range_of(splitters))
    celled = ranged.withColumn("part", _parts(ranged, len(splitters) + 1, rows_per_cell, samples_per_range))

    in_order = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy("range", "part").agg(F.sum("size").alias("cell_size"), F.count("*").alias("cell_rows"))
    cells = cells.select("range", "part",
                         F.coalesce(F.sum("cell_size").over(in_order), F.lit(0)).alias("size_before"),
                         F.coalesce(F.sum("cell_rows").over(in_order), F.lit(0)).alias("rows_before"))

    within = Window.partitionBy("range", "part").orderBy("text_key", "id_key", "doc_id", "size", "text_crc32")
    placed = (celled
              .withColumn("size_to_here", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("row", F.row_number().over(within))
              .join(cells, ["range", "part"])
              .withColumn("place", F.col("rows_before") + F.col("row") - 1)
              # A document belongs to the shard that its middle byte falls in.
              .withColumn("twice_middle", 2 * (F.col("size_before") + F.col("size_to_here")) - F.col("size"))
              .withColumn("shard", F.expr(f"int(twice_middle * {n_shards} div {2 * total})"))
              .select("doc_id", "size", "text_crc32", "shard", "place")
              .checkpoint())
    first = {r["shard"]: r["first"] for r in placed.groupBy("shard").agg(F.min("place").alias("first")).collect()}
    starts = F.array(*[F.lit(first.get(i, 0)).cast("long") for i in range(n_shards)])
    return placed.select("doc_id", "size", "text_crc32", "shard",
                         (F.col("place") - F.get(starts, F.col("shard"))).alias("slot"))
