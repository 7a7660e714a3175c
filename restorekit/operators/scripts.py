"""Restore statements and the emergency restore scripts built from them.

A script has five header lines, then per database (ascending by key, in
code-point order) two blank lines, a separator naming the database, its
restore statements in chain order, and a recovery statement.

Scale notes.  Line numbers come from a per-database summary (one row per
database) and a running sum over each script's databases, never from a
window over all lines of a server.  The text documents are built in two
levels: each database's block is assembled in its own group, and a script
only concatenates the finished blocks of its databases.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from restorekit.functions.backup import file_char, recovery_statement, restore_command
from restorekit.functions.script_text import (CRLF, header_lines, join_ordered, separator_line,
                                              server_label)

HEADER_LINES = 5
# Lines a database adds besides its statements: two blanks, the separator
# and the recovery statement.
DATABASE_EXTRA_LINES = 4
#: Name of a server's script in its folder.
SCRIPT_FILE = "script.txt"
# Characters that Spark encodes in the names of partition folders.
_ENCODED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def restore_commands(chain: DataFrame) -> DataFrame:
    """Add ``file_char`` and ``restore_command`` to chain rows (which carry
    ``command``, ``command_type`` and ``backup_type``)."""
    return (chain.withColumn("file_char", file_char("command", "command_type"))
            .withColumn("restore_command", restore_command("command", "file_char", "backup_type")))


def stop_at_moment(commands: DataFrame) -> DataFrame:
    """Let the statements of ``is_stop`` rows end at ``as_of`` (milliseconds, cut)."""
    moment = F.date_format("as_of", "yyyy-MM-dd'T'HH:mm:ss.SSS")
    stopped = F.concat(F.expr("left(restore_command, length(restore_command) - 1)"),
                       F.lit(", STOPAT = '"), moment, F.lit("';"))
    return commands.withColumn("restore_command", F.when(F.col("is_stop"), stopped).otherwise(F.col("restore_command")))


def script_targets(servers: DataFrame, keys: DataFrame) -> DataFrame:
    """Scripts to build, with their header label.

    ``keys`` holds one row per script (``server_name`` plus any other key
    columns); the label adds the instance name from ``servers`` when that
    server is a named instance, else it is the server name alone.
    """
    facts = servers.select("server_name", "service_name")
    return (keys.join(facts, "server_name", "left")
            .withColumn("label", server_label("server_name", "service_name"))
            .drop("service_name"))


def _database_summary(commands: DataFrame, script_keys: list[str]) -> DataFrame:
    db_keys = [*script_keys, "database_key"]
    summary = commands.groupBy(*db_keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.min_by("database_name", "step").alias("first_name"),
        F.max_by("database_name", "step").alias("last_name"))
    earlier = (Window.partitionBy(*script_keys).orderBy("database_key")
               .rowsBetween(Window.unboundedPreceding, -1))
    lines_before = F.coalesce(F.sum(F.col("n") + DATABASE_EXTRA_LINES).over(earlier), F.lit(0))
    return summary.withColumn("base", (F.lit(HEADER_LINES) + lines_before).cast("int"))


def script_lines(commands: DataFrame, targets: DataFrame, generated_at,
                 script_keys: list[str] = ("server_name",)) -> DataFrame:
    """``(script keys..., line_no, kind, line)`` for every target script.

    ``commands`` are restore-command rows (script keys, ``database_key``,
    ``step``, ``database_name``, ``restore_command``); ``targets`` comes from
    :func:`script_targets`; ``generated_at`` is a column or literal for the
    header time.
    """
    script_keys = list(script_keys)
    summary = _database_summary(commands, script_keys)

    header = (targets.select(*script_keys, F.posexplode(header_lines("label", generated_at)))
              .select(*script_keys, (F.col("pos") + 1).cast("int").alias("line_no"),
                      F.lit("header").alias("kind"), F.col("col").alias("line")))

    framing = summary.select(*script_keys, F.explode(F.array(
        F.struct((F.col("base") + 1).alias("line_no"), F.lit("blank").alias("kind"), F.lit("").alias("line")),
        F.struct((F.col("base") + 2).alias("line_no"), F.lit("blank").alias("kind"), F.lit("").alias("line")),
        F.struct((F.col("base") + 3).alias("line_no"), F.lit("separator").alias("kind"),
                 separator_line("first_name").alias("line")),
        F.struct((F.col("base") + 4 + F.col("n")).cast("int").alias("line_no"), F.lit("recovery").alias("kind"),
                 recovery_statement("last_name").alias("line")),
    )).alias("l")).select(*script_keys, F.col("l.line_no").cast("int").alias("line_no"), "l.kind", "l.line")

    statements = (commands.join(summary.select(*script_keys, "database_key", "base"),
                                [*script_keys, "database_key"])
                  .select(*script_keys, (F.col("base") + 3 + F.col("step")).cast("int").alias("line_no"),
                          F.lit("command").alias("kind"), F.col("restore_command").alias("line")))
    return header.unionByName(framing).unionByName(statements)


def _database_blocks(commands: DataFrame, script_keys: list[str]) -> DataFrame:
    """Per database: its block of script text and its line count."""
    db_keys = [*script_keys, "database_key"]
    grouped = commands.groupBy(*db_keys).agg(
        F.collect_list(F.struct(F.col("step").alias("order"), F.col("restore_command").alias("text")))
        .alias("statements"),
        F.min_by("database_name", "step").alias("first_name"),
        F.max_by("database_name", "step").alias("last_name"),
        F.count(F.lit(1)).alias("n"))
    block = F.concat_ws(CRLF, F.lit(""), F.lit(""), separator_line("first_name"),
                        join_ordered("statements"), recovery_statement("last_name"))
    return grouped.select(*db_keys, block.alias("block"),
                          (F.col("n") + DATABASE_EXTRA_LINES).alias("block_lines"))


def scripts(commands: DataFrame, targets: DataFrame, generated_at,
            script_keys: list[str] = ("server_name",)) -> DataFrame:
    """One document per target script: ``(script keys..., line_count, script)``.

    The text equals the script's lines in order joined by CR LF with no
    trailing line break; a script without databases is its header alone.
    """
    script_keys = list(script_keys)
    blocks = (_database_blocks(commands, script_keys)
              .groupBy(*script_keys)
              .agg(F.collect_list(F.struct(F.col("database_key").alias("order"),
                                           F.col("block").alias("text"))).alias("blocks"),
                   F.sum("block_lines").alias("block_lines")))
    header = F.array_join(header_lines("label", generated_at), CRLF)
    body = join_ordered("blocks")
    return (targets.join(blocks, script_keys, "left")
            .select(*script_keys,
                    (F.lit(HEADER_LINES) + F.coalesce(F.col("block_lines"), F.lit(0))).cast("int")
                    .alias("line_count"),
                    F.when(F.col("blocks").isNull(), header)
                    .otherwise(F.concat(header, F.lit(CRLF), body)).alias("script")))


def database_scripts(commands: DataFrame) -> DataFrame:
    """A stand-alone script per database: its statements in step order and
    the recovery statement, CR LF separated, no header."""
    keys = ["server_name", "database_key"]
    grouped = commands.groupBy(*keys).agg(
        F.collect_list(F.struct(F.col("step").alias("order"), F.col("restore_command").alias("text")))
        .alias("statements"),
        F.max_by("database_name", "step").alias("last_name"),
        F.count(F.lit(1)).alias("n"))
    return grouped.select(*keys, (F.col("n") + 1).cast("int").alias("line_count"),
                          F.concat_ws(CRLF, join_ordered("statements"),
                                      recovery_statement("last_name")).alias("script"))


def _mounted(spark: SparkSession, target: str) -> str | None:
    """``target`` as a path that tasks can open, or None if it lies in a store that only Spark reads."""
    scheme, colon, path = target.partition(":")
    if not colon or "/" in scheme:
        home = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS") or "file:///"
        return os.path.abspath(target) if home.startswith("file:") else None
    return "/" + path.lstrip("/") if scheme == "file" else None


def _folder_name(name: str, value: str) -> str:
    """The folder of a partition as Spark names it, so that its readers find the value again."""
    return f"{name}={_ENCODED.sub(lambda c: f'%{ord(c[0]):02X}', value) or '__HIVE_DEFAULT_PARTITION__'}"


def _write_files(root: str, folders: list[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the script of each server, whose lines follow one another, and switch to it at once.

    Returns the servers whose folder holds other files; nothing is written for them.
    """
    rows = (row for batch in batches for row in zip(*[batch[name].to_pylist() for name in [*folders, "line"]], strict=True))
    for values, script in groupby(rows, lambda row: row[:-1]):
        folder = "/".join([root, *map(_folder_name, folders, values)])
        os.makedirs(folder, exist_ok=True)
        with os.scandir(folder) as entries:
            others = any(e.name != SCRIPT_FILE and e.name[0] not in "._" and e.is_file() for e in entries)
        if others:
            yield pa.record_batch({"server_name": pa.array([values[0]], pa.string())})
            continue
        unfinished = f"{folder}/.{uuid.uuid4().hex}"
        try:
            with open(unfinished, "x", encoding="utf-8", newline="") as file:
                file.writelines(f"{row[-1] or ''}{CRLF}" for row in script)
            os.replace(unfinished, f"{folder}/{SCRIPT_FILE}")
        except BaseException:
            if os.path.exists(unfinished):
                os.remove(unfinished)
            raise


def write_scripts(lines: DataFrame, target: str, run: str | None = None) -> None:
    """Write one text file per server, and per ``run`` if one is named, from the rows of :func:`script_lines`.

    Files land in ``<target>/server_name=<s>/run=<run>/``; every line ends with
    CR LF.  Lines are sorted and written one by one, so no script has to fit in
    memory.  Other servers' files and earlier runs are kept, and rewriting a run
    replaces only that run's files.

    In a mounted folder the tasks themselves put each file in its place, and a
    reader sees the old script or the new one.  Elsewhere, and where a server's
    folder holds files of another name, Spark replaces the folder (dynamic
    partition overwrite), which its driver does for one server after another.
    """
    spark = lines.sparkSession
    # A column that cannot be NULL is written in the order given here, without another sort.
    folders = {"server_name": F.coalesce("server_name", F.lit(""))} | ({"run": F.lit(run)} if run is not None else {})

    def placed(rows: DataFrame) -> DataFrame:
        return rows.repartition("server_name").sortWithinPartitions(*folders, "line_no").select(*folders, "line")

    rows = lines.select(*[column.alias(name) for name, column in folders.items()], "line_no", "line")
    root = _mounted(spark, target)
    if root is not None:
        left = placed(rows).mapInArrow(partial(_write_files, root, list(folders)), "server_name string").collect()
        if not left:
            return
        rows = rows.join(F.broadcast(spark.createDataFrame(left, "server_name string")), "server_name", "left_semi")
    (placed(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("lineSep", CRLF)
     .partitionBy(*folders).text(target))


def read_scripts(spark, target: str, runs: bool = True) -> DataFrame:
    """Read script files back: ``(server_name, run, script)``, the script
    being the file content without its final line break.  ``runs`` tells
    whether the files were written for named runs."""
    folders = ["server_name", *["run"] * runs]
    files = spark.read.schema(", ".join(["value string", *[f"{name} string" for name in folders]])).text(target, wholetext=True)
    text = F.col("value")
    trimmed = F.when(F.endswith(text, F.lit(CRLF)), F.expr("left(value, length(value) - 2)")).otherwise(text)
    return files.select(*folders, trimmed.alias("script"))


def script_statements(scripts: DataFrame) -> DataFrame:
    """The restore statements in ``scripts`` (server_name, script): server_name, database_key, step and restore_command.

    Recovery statements are left out.  A statement may hold line breaks: it
    ends where the next line follows its closing words.
    """
    blocks = scripts.select("server_name", F.explode(F.split("script", "(?:\r\n){3}-{8}")).alias("block"))
    parts = F.split("block", "-{13}\r\n", 2)
    named = blocks.where(F.size(parts) == 2).select("server_name", F.lower(parts[0]).alias("database_key"), parts[1].alias("body"))
    lines = F.split("body", r"(?<=' WITH NORECOVERY(?:, REPLACE)?;)\r\n")
    return (named.select("server_name", "database_key", F.posexplode(F.slice(lines, 1, F.size(lines) - 1)).alias("place", "restore_command"))
            .select("server_name", "database_key", (F.col("place") + 1).alias("step"), "restore_command"))


def publish_scripts(documents: DataFrame, places: DataFrame, target: str, run: str) -> DataFrame:
    """Write each server's script once for every path in ``places`` (server_name, path), and read the files back.

    The files of a run lie below ``<target>/run=<run>``, one folder for each
    server and path; every line ends with CR LF.  A rerun replaces the files of
    its own run alone.  Returns server_name, path and script.
    """
    folder = f"{target}/run={run}"
    (places.select("server_name", "path").distinct().join(documents.select("server_name", "script"), "server_name")
     .repartition("server_name", "path").write.mode("overwrite").option("lineSep", CRLF)
     .partitionBy("server_name", "path").text(folder))
    files = documents.sparkSession.read.schema("value string, server_name string, path string").text(folder, wholetext=True)
    return files.select("server_name", "path", F.expr("left(value, length(value) - 2)").alias("script"))


#: A device and its file in a backup command; two apostrophes in the file stand for one.
_BACKUP_FILE = r"(?i)(DISK|URL) *= *N?'((?:[^']++|'')*+)'"


def named_files(command="command") -> Column:
    """The ``device`` and ``file`` of everything that a backup command is written to, in order.

    The device ``NUL`` stores nothing and is left out.
    """
    found = F.arrays_zip(F.regexp_extract_all(command, F.lit(_BACKUP_FILE), F.lit(1)).alias("device"),
                         F.regexp_extract_all(command, F.lit(_BACKUP_FILE), F.lit(2)).alias("file"))
    return F.transform(F.filter(found, lambda f: F.upper(f["file"]) != "NUL"), lambda f: F.struct(
        F.upper(f["device"]).alias("device"), F.replace(f["file"], F.lit("''"), F.lit("'")).alias("file")))


def backup_files(chain: DataFrame, *extra: str) -> DataFrame:
    """One row for each file that the ``command`` of a chain row names, in order,
    with the ``extra`` columns of its row.  A command without a file gives no row."""
    keys = ["server_name", "database_key", "step", "id"]
    return (chain.select(*keys, *extra, F.posexplode(named_files()).alias("place", "found"))
            .select(*keys, (F.col("place") + 1).alias("file_no"), "found.device", "found.file", *extra))
