"""Upsert streamed log exports into the clean fleet log table.

Each micro-batch is added to the table as it is, so what is already there is not
written again, however large the table is. Readers get the latest version of every
entry. Servers are dealt over a fixed number of parts, and once a part consists
of ``MAX_BATCHES`` batches, the next one merges them. The table switches to its new
content at once (see :mod:`restorekit.sources.part_table`). A version older than
the stored one never replaces it, no watermark drops late rows, and replaying a
batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from restorekit.operators.entries import ENTRY_KEY, current_entries
from restorekit.schemas import COMMAND_LOG
from restorekit.sources.command_log import CSV_OPTIONS, conform_command_log, export_schema
from restorekit.sources.part_table import PartTable

#: Servers are dealt over so many parts of a table.
BUCKETS = 16
#: A part of the log is merged when it consists of so many batches.
MAX_BATCHES = 32
#: So many keys are sent to every task rather than moving the log to them.
FEW_KEYS = 1 << 20
#: A hundred years: a collector that was down for weeks still delivers all its files.
MAX_FILE_AGE = "36500d"
#: ``settled`` is minus the number of the commit that brought the entry's version:
#: of two equal versions the greater one, which stays, is the one that was there before.
TABLE_SCHEMA = StructType(COMMAND_LOG.fields + [StructField("settled", LongType(), True)])


def log_table(spark: SparkSession, table: str) -> PartTable:
    """The fleet log table in the folder ``table``."""
    return PartTable(spark, table, TABLE_SCHEMA)


def server_part() -> Column:
    """The part that holds a server's rows."""
    return (F.crc32(F.coalesce("server_name", F.lit("")).cast("binary")) % BUCKETS).cast("string")


def read_log_table(spark: SparkSession, table: str) -> DataFrame:
    """The fleet log table in the log's column order: the latest version of every entry."""
    return current_entries(log_table(spark, table).read().drop("settled")).select(*COMMAND_LOG.fieldNames())


def merge_entries(table: PartTable, batch: DataFrame, commit: int | None = None) -> tuple[int, list[str]]:
    """Merge a batch of log rows into ``table``, whose readers see the latest version of each ``(server_name, id)``.

    Returns the commit's number and the parts it touched.
    """
    number = table.newest() + 1 if commit is None else commit
    before = table.folders(number - 1)
    rows = batch.select(*COMMAND_LOG.fieldNames()).withColumns({"settled": F.lit(-number).cast("long"), "part": server_part()})
    full = [part for part, folders in before.items() if len(folders) >= MAX_BATCHES]
    if full:
        stored = table.read(full, number - 1).unionByName(rows.drop("part"))
        rows = current_entries(stored, TABLE_SCHEMA.fieldNames()).withColumn("part", server_part()).hint("rebalance", "part")
    table.replace(rows, full, number)
    after = table.folders(number)
    return number, [part for part in after if after[part] != before.get(part)]


def beside(keys: DataFrame) -> DataFrame:
    """``keys``, which are stored, to join with: unless they are many, they are sent to every task and the other rows stay where they are."""
    return F.broadcast(keys) if keys.count() <= FEW_KEYS else keys


def changed_entries(table: PartTable, parts: list[str], number: int) -> tuple[DataFrame, DataFrame]:
    """The entries in ``parts`` whose latest version came with commit ``number``: new ones, and those that had other versions.

    Ids grow, so most entries are above all that their server had before, and
    most arrive once. Those are new and are taken as they are. The others are
    compared by their export times, and whole rows only where these are equal.
    """
    rows = table.read(parts, number)
    arrived, stored = rows.where(F.col("settled") == -number), rows.where(F.col("settled") != -number)
    highest = stored.groupBy("server_name").agg(F.max("id").alias("highest"))
    again = beside(arrived.groupBy(*ENTRY_KEY).agg(F.count(F.lit(1)).alias("rows"), F.max("exported_at").alias("arrived_at"))
                   .join(highest, "server_name", "left").where("rows > 1 or id <= highest").select(*ENTRY_KEY, "arrived_at").checkpoint())
    new = arrived.where("server_name is not null and id is not null").join(again, ENTRY_KEY, "left_anti")

    before = stored.join(again, ENTRY_KEY, "left_semi").groupBy(*ENTRY_KEY).agg(F.max("exported_at").alias("stored_at"))
    later = (again.join(before, ENTRY_KEY, "left").where("arrived_at <=> stored_at or stored_at is null or arrived_at > stored_at")
             .select(*ENTRY_KEY, F.expr("arrived_at <=> stored_at").alias("equal")).checkpoint())
    versions = arrived.join(beside(later), ENTRY_KEY, "left_semi").unionByName(arrived.where("server_name is null or id is null"))
    equal = later.where("equal")
    if not equal.isEmpty():
        versions = versions.unionByName(stored.join(beside(equal), ENTRY_KEY, "left_semi"))
    return new, current_entries(versions, TABLE_SCHEMA.fieldNames()).where(F.col("settled") == -number)


def write_log_table(entries: DataFrame, table: str) -> DataFrame:
    """Write entry states as a new fleet log table and return it; an existing ``table`` is an error."""
    new = log_table(entries.sparkSession, table)
    if new.newest() >= 0:
        raise ValueError(f"{table} already holds a log table")
    new.replace(entries.select(*COMMAND_LOG.fieldNames()).withColumns({"settled": F.lit(0).cast("long"), "part": server_part()}), [])
    return read_log_table(entries.sparkSession, table)


def load_exports(spark: SparkSession, exports: DataFrame, table: str) -> DataFrame:
    """Merge log exports into the fleet log ``table`` and return the table.

    Loading the same exports again changes nothing, and a newer partial export
    leaves all other entries in place.
    """
    merge_entries(log_table(spark, table), exports)
    return read_log_table(spark, table)


def start_log_ingest(spark: SparkSession, source: str, table: str, checkpoint: str,
                     format: str = "parquet", columns: list[str] | None = None,
                     server_name: str | None = None, available_now: bool = True,
                     max_files_per_trigger: int | None = None, max_file_age: str = MAX_FILE_AGE,
                     options: dict[str, str] | None = None) -> StreamingQuery:
    """Stream export files from ``source`` into the fleet log ``table``.

    Exports are read with a declared schema (the library's or, with
    ``columns``, the original column names); ``server_name`` labels a
    single-server export that has no such column.  Progress is kept in
    ``checkpoint``; restarting resumes where the last committed batch ended.
    Files older than the newest one by more than ``max_file_age`` are ignored.
    """
    reader = spark.readStream.format(format).option("maxFileAge", max_file_age)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    reader = reader.options(**{**(CSV_OPTIONS if format == "csv" else {}), **(options or {})})
    schema = export_schema(columns) if columns else COMMAND_LOG
    stream = conform_command_log(reader.schema(schema).load(source), server_name)
    fleet_log = log_table(spark, table)
    writer = (stream.writeStream.foreachBatch(lambda df, _batch_id: merge_entries(fleet_log, df) and None)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
