"""Restore-chain selection.

Per database, over its completed, classified backups, let ``f`` be the
highest id typed Full and ``m`` the highest id typed Full or Diff.  The
chain is every row with ``id = f`` or ``id >= m``, provided ``f`` exists:
the newest full, the newest later differential (which is ``m`` when it is
not ``f``), and every later backup of any type, untyped ones included.
"Newest" is always the highest log sequence number, never a time.

Scale notes.  One database may hold a large share of the whole log, so no
step here groups a database's rows into a single task.  Rows are split into
blocks of consecutive ids (``id >> BLOCK_BITS``; ids are unique per server,
so a block holds at most ``2**BLOCK_BITS`` rows of one database).  ``f`` and
``m`` are computed as per-block partial maxima, combined over the small
per-block table, and joined back on ``(database, block)``; step numbers are a
per-block ``row_number`` plus the count of chain rows in earlier blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restorekit.functions.backup import DIFF, FULL, LOG, backup_type_order
from restorekit.operators.entries import DATABASE_KEY, with_database_key

BLOCK_BITS = 20
BLOCK = "_blk"

CHAIN_COLUMNS = ["server_name", "database_key", "step", "id", "database_name",
                 "backup_type", "backup_type_order", "command", "end_time"]


def _keyed(df: DataFrame) -> DataFrame:
    return df if "database_key" in df.columns else with_database_key(df)


def _with_block(df: DataFrame) -> DataFrame:
    # Never NULL, so joins on the block infer no extra filter and every
    # branch reading the same input stays identical (its shuffle is reused).
    return df.withColumn(BLOCK, F.coalesce(F.shiftright(F.col("id"), BLOCK_BITS), F.lit(0)))


def _is_full():
    return F.col("backup_type") == F.lit(FULL)


def _is_full_or_diff():
    return F.col("backup_type").isin(FULL, DIFF)


def database_bounds(classified: DataFrame, keys: list[str] = DATABASE_KEY) -> DataFrame:
    """``full_id`` (f) and ``boundary_id`` (m) per database.

    A plain keyed aggregation: partial maxima are taken before the shuffle,
    so a hot database sends one row per input partition.
    """
    return (_keyed(classified).groupBy(*keys)
            .agg(F.max(F.when(_is_full(), F.col("id"))).alias("full_id"),
                 F.max(F.when(_is_full_or_diff(), F.col("id"))).alias("boundary_id")))


def _block_bounds(blocked: DataFrame, keys: list[str]) -> DataFrame:
    per_block = (blocked.groupBy(*keys, BLOCK)
                 .agg(F.max(F.when(_is_full(), F.col("id"))).alias("_bf"),
                      F.max(F.when(_is_full_or_diff(), F.col("id"))).alias("_bm")))
    whole = Window.partitionBy(*keys)
    return per_block.select(*keys, BLOCK,
                            F.max("_bf").over(whole).alias("full_id"),
                            F.max("_bm").over(whole).alias("boundary_id"))


def select_with_bounds(classified: DataFrame, keys: list[str] = DATABASE_KEY) -> DataFrame:
    """Every row with its database's ``full_id`` and ``boundary_id`` (and
    the internal block column), joined on ``(database, block)``."""
    blocked = _with_block(_keyed(classified))
    return blocked.join(_block_bounds(blocked, keys), [*keys, BLOCK])


def number_rows(df: DataFrame, keys: list[str], out: str = "step", order: str = "id") -> DataFrame:
    """Number each group's rows 1, 2, ... in the ``order`` of a column that is
    unique within a group, without gathering a group into one task.  Another
    column than the id needs its own blocks, which ascend with it."""
    if BLOCK not in df.columns:
        df = _with_block(df)
    counts = df.groupBy(*keys, BLOCK).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*keys, BLOCK).orderBy(order)
    return (df.join(offsets, [*keys, BLOCK])
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("int"))
            .drop("_offset", BLOCK))


def previous_marked_id(df: DataFrame, keys: list[str], marked: str, out: str = "prev_id") -> DataFrame:
    """Add ``out``: the highest id below each row's id, within its group,
    among rows whose boolean column ``marked`` is true (NULL when none).

    A running maximum within each id block, seeded by the maximum of the
    group's earlier blocks (a small per-block table), so no group is
    gathered into one task.
    """
    blocked = df if BLOCK in df.columns else _with_block(df)
    marked_id = F.when(F.col(marked), F.col("id"))
    per_block = blocked.groupBy(*keys, BLOCK).agg(F.max(marked_id).alias("_block_max"))
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    seeds = per_block.select(*keys, BLOCK, F.max("_block_max").over(earlier).alias("_seed"))
    before = Window.partitionBy(*keys, BLOCK).orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.join(seeds, [*keys, BLOCK])
            .withColumn(out, F.coalesce(F.max(marked_id).over(before), F.col("_seed")))
            .drop(BLOCK, "_seed"))


def chain_rows(classified: DataFrame, keys: list[str] = DATABASE_KEY) -> DataFrame:
    """Chain rows with all input columns plus ``step``, ``full_id`` and
    ``boundary_id``."""
    bounded = select_with_bounds(classified, keys)
    in_chain = bounded.where(F.col("full_id").isNotNull()
                             & ((F.col("id") == F.col("full_id")) | (F.col("id") >= F.col("boundary_id"))))
    return number_rows(in_chain, keys)


def restore_chain(classified: DataFrame) -> DataFrame:
    """The restore chain of every database, numbered by ``step``."""
    rows = chain_rows(classified)
    if "backup_type_order" not in rows.columns:
        rows = rows.withColumn("backup_type_order", backup_type_order("backup_type"))
    return rows.select(*CHAIN_COLUMNS)


def last_full(classified: DataFrame) -> DataFrame:
    """Newest Full id per database that has one."""
    return (database_bounds(classified).where(F.col("full_id").isNotNull())
            .select("server_name", "database_key", "full_id"))


def last_diff(classified: DataFrame) -> DataFrame:
    """Newest Diff after the newest Full, per database that has one.

    When the newest Full-or-Diff id exceeds the newest Full id it can only
    be a Diff, and it is the newest Diff above the Full.
    """
    return (database_bounds(classified)
            .where(F.col("boundary_id") > F.col("full_id"))
            .select("server_name", "database_key", "full_id", F.col("boundary_id").alias("diff_id")))


def log_boundary(classified: DataFrame) -> DataFrame:
    """The id after which every completed backup joins the chain."""
    return (database_bounds(classified).where(F.col("full_id").isNotNull())
            .select("server_name", "database_key", "boundary_id"))


def tail_backups(classified: DataFrame) -> DataFrame:
    """Completed backups above their database's boundary, of any type."""
    return (select_with_bounds(classified)
            .where(F.col("full_id").isNotNull() & (F.col("id") > F.col("boundary_id")))
            .select("server_name", "id", "database_key", "database_name", "backup_type"))


def in_state() -> Column:
    """Whether a row with its database's bounds can still matter for a chain."""
    return F.col("boundary_id").isNull() | (F.col("id") == F.col("full_id")) | (F.col("id") >= F.col("boundary_id"))


def chain_state(classified: DataFrame, keys: list[str] = DATABASE_KEY) -> DataFrame:
    """The compact state of a log: rows that can still matter for a chain.

    Keeps rows where ``m`` is NULL (the database has no Full or Diff yet, so
    everything may still count), or ``id = f``, or ``id >= m``.  ``f`` and
    ``m`` only grow as backups are added, so a dropped row is never needed again:
    ``state(state(A) + B) == state(A + B)`` for any split and order.  Only where
    a backup of the state is taken back do dropped rows count again.
    """
    return _state_rows(classified, keys).drop(BLOCK, "full_id", "boundary_id")


def _state_rows(classified: DataFrame, keys: list[str]) -> DataFrame:
    return select_with_bounds(classified, keys).where(in_state())


def numbered_state(classified: DataFrame, keys: list[str] = DATABASE_KEY) -> DataFrame:
    """:func:`chain_state` with ``step``, which numbers the rows of databases that
    have a full backup: those rows are their chains."""
    return (number_rows(_state_rows(classified, keys), keys).withColumn("step", F.when(F.col("full_id").isNotNull(), F.col("step")))
            .drop("full_id", "boundary_id"))


def smallest_ahead(df: DataFrame, keys: list[str], block: str, order: list[Column], values: dict[str, str]) -> DataFrame:
    """For each new column the smallest ``values`` column among the row itself and
    those before it in ``order``, within its group; NULL when there is none.

    ``order`` descends, and so do the blocks.  Each block is sorted by itself and
    starts from what the blocks before it hold, a small table, so no group is
    gathered into one task.
    """
    before = Window.partitionBy(*keys).orderBy(F.desc(block)).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    per_block = df.groupBy(*keys, block).agg(*[F.min(value).alias(f"_seed_{out}") for out, value in values.items()])
    seeds = per_block.select(*keys, block, *[F.min(f"_seed_{out}").over(before).alias(f"_seed_{out}") for out in values])
    return (df.join(seeds, [*keys, block])
            .withColumns({out: F.least(F.min(value).over(within), F.col(f"_seed_{out}")) for out, value in values.items()})
            .drop(*[f"_seed_{out}" for out in values]))


def restore_chain_as_of(classified: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The chain of each database as it stood at each requested point.

    Each distinct ``(server_name, as_of)`` request sees that server's completed
    backups with ``end_time <= as_of``.  A server's requests are numbered in time
    order.  From one request to the next, ``f`` and ``m`` can only grow, so the
    requests whose chain holds a backup follow one another: from the first that
    sees it to the last before ``m`` (for a full backup: ``f``) passes its id.
    Two sorted passes find both ends, one by time and one by id.  Only then is a
    row repeated for its requests and joined with the rest of its columns.
    """
    by_time = Window.partitionBy("server_name").orderBy("as_of")
    requests = (snapshots.where("as_of is not null").select("server_name", "as_of").distinct()
                .withColumn("request", F.row_number().over(by_time)))

    marks = requests.select("server_name", F.col("as_of").alias("time"), "request")
    slim = _keyed(classified).select(*DATABASE_KEY, "id", "backup_type", F.col("end_time").alias("time"))
    timed = slim.unionByName(marks, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    # At equal times the request comes first: it sees the backup.
    seen = (smallest_ahead(timed, ["server_name"], "day", [F.desc("time"), F.desc_nulls_last("request")], {"first": "request"})
            .where("request is null and first is not null").select(*DATABASE_KEY, "id", "backup_type", "first"))

    so_far = Window.partitionBy(*DATABASE_KEY).orderBy("first").rowsBetween(Window.unboundedPreceding, 0)
    bounds = (seen.where(_is_full_or_diff()).groupBy(*DATABASE_KEY, "first")
              .agg(F.max(F.when(_is_full(), F.col("id"))).alias("f"), F.max("id").alias("m"))
              .select(*DATABASE_KEY, "first", F.max("f").over(so_far).alias("f"), F.max("m").over(so_far).alias("m")))
    passed = bounds.select(*DATABASE_KEY, F.explode(F.array(
        F.struct(F.col("m").alias("id"), F.col("first").alias("m_passes"), F.lit(None).cast("int").alias("f_passes")),
        F.struct(F.col("f").alias("id"), F.lit(None).cast("int").alias("m_passes"), F.col("first").alias("f_passes")))).alias("bound"))
    marked = seen.unionByName(passed.select(*DATABASE_KEY, "bound.*").where("id is not null"), allowMissingColumns=True)
    # At equal ids the backup comes first: a bound passes only smaller ids.
    spans = smallest_ahead(_with_block(marked), DATABASE_KEY, BLOCK, [F.desc("id"), F.desc_nulls_last("first")],
                            {"m_end": "m_passes", "f_end": "f_passes"}).where("first is not null")

    limits = (bounds.where("f is not null").groupBy(*DATABASE_KEY).agg(F.min("first").alias("restorable"))
              .join(requests.groupBy("server_name").agg(F.max("request").alias("newest")), "server_name"))
    end = F.when(_is_full(), F.col("f_end")).otherwise(F.col("m_end")) - 1
    held = (spans.join(limits, DATABASE_KEY)
            .select("server_name", "id", F.greatest("first", "restorable").alias("start"), F.coalesce(end, "newest").alias("end"))
            .where(F.col("start") <= F.col("end"))
            .select("server_name", "id", F.explode(F.sequence("start", "end")).alias("request")))
    rows = (_keyed(classified).join(held, ["server_name", "id"]).join(requests, ["server_name", "request"]).drop("request"))
    return number_rows(rows, ["server_name", "as_of", "database_key"])


def chain_to_moment(chain: DataFrame, classified: DataFrame) -> DataFrame:
    """The backups that bring each database exactly to a requested moment.

    ``chain`` comes from :func:`restore_chain_as_of` over ``classified``.  The
    first log backup after the chain's boundary that ended past ``as_of`` holds
    that moment: it ends the chain (``is_stop``) and later backups are left out.
    Requests meet blocks of ids first, and only the two blocks that can hold
    their log backup row by row.
    """
    keys = ["server_name", "as_of", "database_key"]
    requests = chain.where(_is_full_or_diff()).groupBy(*keys).agg(F.max("id").alias("boundary_id"))
    block, own = F.shiftright("id", 10), F.shiftright("boundary_id", 10)
    logs = _keyed(classified).where(F.col("backup_type") == LOG).withColumn("_part", block)
    newest = logs.groupBy(*DATABASE_KEY, "_part").agg(F.max("end_time").alias("_newest"))
    later = (requests.join(newest, DATABASE_KEY).where((F.col("_part") > own) & (F.col("_newest") > F.col("as_of")))
             .groupBy(*keys, "boundary_id").agg(F.min("_part").alias("_part")))
    stops = (logs.join(requests.withColumn("_part", own).unionByName(later), [*DATABASE_KEY, "_part"])
             .where((F.col("end_time") > F.col("as_of")) & (F.col("id") > F.col("boundary_id")))
             .groupBy(*keys).agg(F.min("id").alias("_stop")))
    columns = [*keys, "id", "database_name", "command", "command_type", "backup_type", "is_stop"]
    before = (chain.join(stops, keys, "left").where("_stop is null or id < _stop")
              .withColumn("is_stop", F.lit(False)).select(*columns))
    last = (logs.join(stops.withColumnRenamed("_stop", "id"), [*DATABASE_KEY, "id"])
            .withColumn("is_stop", F.lit(True)).select(*columns))
    return number_rows(before.unionByName(last), keys)
