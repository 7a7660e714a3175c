"""Keep restore chains and scripts current from a stream of log exports.

Every micro-batch is added to the job's own copy of the fleet log, which
decides what the newest version of each entry is. What changed there is folded
into the chain table, which keeps only the backups that can still matter (see
:func:`restorekit.operators.chain.chain_state`); when asked, the script file of
every server whose restore statements changed is written anew.

A later export can take a backup back, for instance as failed. If that was the
newest full or differential backup of its database, older backups count again.
The table has forgotten them, so that database's rows are built anew from the log.

The chain table is split into buckets of servers, and a batch reads and writes
only those it touches. Batch ``n`` starts from the commits before ``n``,
so replaying it after a failure gives the same tables. No watermark is used: a
full backup that arrives days late still resets its database's chain.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from restorekit.functions.backup import DIFF, FULL
from restorekit.functions.common import ntz
from restorekit.operators import chain as chain_ops
from restorekit.operators import scripts as script_ops
from restorekit.operators.entries import (DATABASE_KEY, ENTRY_KEY, STATE_COLUMNS, classify_backups, completed_from_entries,
                                          current_entries, with_database_key)
from restorekit.schemas import COMMAND_LOG
from restorekit.session import checkpoint_root
from restorekit.sources.command_log import conform_command_log
from restorekit.sources.part_table import PartTable
from restorekit.streaming.log_ingest import MAX_FILE_AGE, beside, changed_entries, log_table, merge_entries, server_part

STATE_SCHEMA = StructType(
    [f for f in COMMAND_LOG.fields if f.name in STATE_COLUMNS]
    + [StructField("database_key", StringType(), True), StructField("backup_type", StringType(), True)])
STATE_FIELDS = STATE_SCHEMA.fieldNames()

#: A database that has a full backup needs no other rows than those of its chain. The rest wait for one, without a step.
CHAIN_SCHEMA = StructType(STATE_SCHEMA.fields + [StructField("step", IntegerType(), True)])


@dataclass(frozen=True)
class ChainStreamLayout:
    """Folders of one chain-maintenance job, all under ``root``."""

    root: str

    @property
    def log(self) -> str:
        return f"{self.root}/log"

    @property
    def chains(self) -> str:
        return f"{self.root}/chains"

    @property
    def scripts(self) -> str:
        return f"{self.root}/scripts"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def changed_servers(before: DataFrame, after: DataFrame) -> DataFrame:
    """The servers whose restore statements differ between two states of their chains.

    Where a database has more or fewer statements than before, its server is
    among them. Statements are made and compared only for the other servers.
    """

    def differing(old: DataFrame, new: DataFrame, *lines: str) -> DataFrame:
        signed = [rows.select(*lines, F.lit(sign).alias("sign")) for rows, sign in ((old, -1), (new, 1))]
        return (signed[0].unionAll(signed[1]).groupBy(*lines).agg(F.sum("sign").alias("more"))
                .where("more <> 0").select("server_name").distinct())

    def statements(chains: DataFrame) -> DataFrame:
        rest = chains.join(beside(resized), "server_name", "left_anti")
        return script_ops.restore_commands(rest).withColumn("digest", F.sha2("restore_command", 256))

    resized = differing(before, after, *DATABASE_KEY).checkpoint()
    return resized.unionAll(differing(statements(before), statements(after), *DATABASE_KEY, "step", "database_name", "digest"))


class ChainMaintainer:
    """The per-batch work of the chain stream (used through ``foreachBatch``)."""

    def __init__(self, spark: SparkSession, layout: ChainStreamLayout, servers: DataFrame | None = None,
                 include_copy_only: bool = True, write_scripts: bool = False):
        self.layout, self.servers, self.include_copy_only = layout, servers, include_copy_only
        self.write_scripts = write_scripts
        self.log = log_table(spark, layout.log)
        self.chains = PartTable(spark, layout.chains, CHAIN_SCHEMA)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _, parts = merge_entries(self.log, conform_command_log(batch), batch_id)
        before = self.chains.read(parts, batch_id - 1)
        new, updated = changed_entries(self.log, parts, batch_id)
        kept = self._fold(before.drop("step"), new.select(*STATE_COLUMNS), updated.select(*STATE_COLUMNS).checkpoint(), batch_id).persist()
        rows = chain_ops.numbered_state(kept)
        # Equal parts meet in one file, unless they are large.
        placed = rows.select(*CHAIN_SCHEMA.fieldNames(), server_part().alias("part")).hint("rebalance", "part")
        self.chains.replace(placed, parts, batch_id)
        kept.unpersist()
        if self.write_scripts:
            self._rewrite_scripts(before.where("step is not null"), self.chains.read(parts, batch_id).where("step is not null"))

    def _classified(self, done: DataFrame) -> DataFrame:
        return classify_backups(done, self.include_copy_only).select(*STATE_FIELDS)

    def _can_matter(self, entries: DataFrame) -> DataFrame:
        """The backups among ``entries`` that a chain may need. The others are left out before any row is moved."""
        done = with_database_key(completed_from_entries(entries))
        bounds = beside(chain_ops.database_bounds(self._classified(done)).checkpoint())
        return self._classified(done.join(bounds, DATABASE_KEY).where(chain_ops.in_state()))

    def _fold(self, before: DataFrame, new: DataFrame, updated: DataFrame, batch_id: int) -> DataFrame:
        """The backups that can matter after ``new`` entries came and ``updated`` ones took the place of their earlier versions."""
        keys = beside(updated.select(*ENTRY_KEY))
        rows = before.join(keys, ENTRY_KEY, "left_anti").unionByName(self._can_matter(new.unionByName(updated)))
        # Of full and differential backups the state holds only those that bound a chain.
        still = self._classified(with_database_key(completed_from_entries(updated)))
        lost = (before.where(F.col("backup_type").isin(FULL, DIFF)).join(keys, ENTRY_KEY, "left_semi")
                .join(still, [*ENTRY_KEY, "database_key", "backup_type"], "left_anti").select(*DATABASE_KEY).distinct().checkpoint())
        servers = lost.select("server_name", server_part().alias("part")).distinct().collect()
        if servers:
            log = self.log.read({r.part for r in servers}, batch_id).where(F.col("server_name").isin([r.server_name for r in servers]))
            done = with_database_key(completed_from_entries(current_entries(log.drop("settled"), STATE_COLUMNS)))
            history = self._classified(done.join(lost, DATABASE_KEY, "left_semi"))
            rows = rows.join(lost, DATABASE_KEY, "left_anti").unionByName(history.select(*STATE_FIELDS))
        return rows

    def _rewrite_scripts(self, before: DataFrame, after: DataFrame) -> None:
        """Write the script of every server whose statements differ between two states of its chains."""
        servers = changed_servers(before, after).checkpoint()
        if servers.isEmpty():
            return
        known = self.servers if self.servers is not None else servers.withColumn("service_name", F.lit(None).cast("string"))
        commands = script_ops.restore_commands(after.join(servers, "server_name", "left_semi"))
        generated = ntz(dt.datetime.now().replace(microsecond=0))
        script_ops.write_scripts(script_ops.script_lines(commands, script_ops.script_targets(known, servers), generated),
                                 self.layout.scripts)


def start_chain_stream(spark: SparkSession, source: str, root: str, servers: DataFrame | None = None,
                       include_copy_only: bool = True, write_scripts: bool = False, available_now: bool = True, max_files_per_trigger: int | None = None,
                       schema: StructType = COMMAND_LOG, max_file_age: str = MAX_FILE_AGE) -> StreamingQuery:
    """Start the chain-maintenance stream over export files in ``source``.

    The log, the chain table, scripts and the streaming checkpoint all live
    under ``root``.  ``write_scripts`` also rewrites each changed server's script file.
    """
    checkpoint_root(spark)
    layout = ChainStreamLayout(root)
    reader = spark.readStream.format("parquet").schema(schema).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    handler = ChainMaintainer(spark, layout, servers, include_copy_only, write_scripts)
    writer = (reader.load(source).writeStream.foreachBatch(handler)
              .option("checkpointLocation", layout.checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_state(spark: SparkSession, root: str) -> DataFrame:
    """The newest chain state of a job rooted at ``root``: every backup that can still matter for a chain."""
    return PartTable(spark, ChainStreamLayout(root).chains, CHAIN_SCHEMA).read().drop("step")


def read_chains(spark: SparkSession, root: str) -> DataFrame:
    """The newest restore chains of a job rooted at ``root``."""
    return PartTable(spark, ChainStreamLayout(root).chains, CHAIN_SCHEMA).read().where("step is not null")


def read_script_files(spark: SparkSession, root: str) -> DataFrame:
    """``(server_name, script)`` of the script files a job keeps current."""
    return script_ops.read_scripts(spark, ChainStreamLayout(root).scripts, runs=False)
