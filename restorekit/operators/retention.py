"""The restore-script share: inventory, retention and misplaced scripts.

Everything here is a projection or a per-folder aggregate over a file
listing; nothing is deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.common import ntz
from restorekit.functions.paths import share_parts

RESTORE_FOLDER = "DatabaseRestore"
RETENTION_HOURS = 48


def list_script_files(files: DataFrame, root: str) -> DataFrame:
    """Every file with its server folder, parent folder and name."""
    parts = share_parts("path", root)
    return files.select("path", parts["server_folder"].alias("server_folder"),
                        parts["parent_folder"].alias("parent_folder"),
                        parts["file_name"].alias("file_name"), "modification_time", "length")


def _in_folder(root: str, folder: str):
    parts = share_parts("path", root)
    expected = F.concat(F.lit(root), parts["server_folder"], F.lit("/" + folder))
    return F.coalesce(F.lower(parts["parent_folder"]) == F.lower(expected), F.lit(False))


def expired_predicate(root: str, now, hours: int = RETENTION_HOURS, folder: str | None = RESTORE_FOLDER):
    """Modified strictly before ``now - hours`` and, unless ``folder`` is
    None, directly inside ``<root><server folder>/<folder>`` (folder names
    compared ignoring case)."""
    old = F.col("modification_time") < ntz(now) - F.make_dt_interval(F.lit(0), F.lit(hours))
    return old & _in_folder(root, folder) if folder is not None else old


def expired_script_files(files: DataFrame, root: str, now, hours: int = RETENTION_HOURS,
                         folder: str | None = RESTORE_FOLDER) -> DataFrame:
    """Files the cleanup job would delete: the list only."""
    parts = share_parts("path", root)
    return (files.where(expired_predicate(root, now, hours, folder))
            .select("path", parts["server_folder"].alias("server_folder"), "modification_time", "length"))


def is_restore_script(root: str):
    """A file whose name contains ``DatabaseRestore_`` and ends in ``.txt``,
    ignoring case."""
    name = F.lower(share_parts("path", root)["file_name"])
    return name.contains("databaserestore_") & name.endswith(".txt")


def misplaced_script_files(files: DataFrame, root: str, folder: str = RESTORE_FOLDER) -> DataFrame:
    """Restore scripts not directly in a ``DatabaseRestore`` folder, which
    the cleanup job never reaches."""
    parts = share_parts("path", root)
    return (files.where(is_restore_script(root) & ~_in_folder(root, folder))
            .select("path", parts["server_folder"].alias("server_folder"), "modification_time"))


def latest_script_file_per_server(files: DataFrame, root: str) -> DataFrame:
    """Per server folder, the newest restore script at any depth (ties go to
    the greatest path)."""
    parts = share_parts("path", root)
    newest = F.max(F.struct("modification_time", "path", "length")).alias("_n")
    return (files.where(is_restore_script(root))
            .groupBy(parts["server_folder"].alias("server_folder")).agg(newest)
            .select("server_folder", "_n.path", "_n.modification_time", "_n.length"))


def script_file_usage(files: DataFrame, root: str, now, hours: int = RETENTION_HOURS,
                      folder: str = RESTORE_FOLDER) -> DataFrame:
    """Per server folder: files and bytes held, and how much has expired."""
    parts = share_parts("path", root)
    expired = expired_predicate(root, now, hours, folder)
    return (files.groupBy(parts["server_folder"].alias("server_folder"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.count(F.when(expired, F.lit(1))).alias("expired_files"),
                 F.coalesce(F.sum(F.when(expired, F.col("length"))), F.lit(0)).cast("long")
                 .alias("expired_bytes")))


def script_cleanup_impact(servers: DataFrame, files: DataFrame, root: str, now, hours: int = RETENTION_HOURS) -> DataFrame:
    """Per server: its restore scripts, how many the cleanup would delete, and what it would leave.

    A script belongs to the server its name starts with (``_`` for each ``\\``),
    in whatever folder it lies; empty files are no scripts.
    """
    mark = "_databaserestore_"
    pieces = F.split(F.lower(share_parts("path", root)["file_name"]), mark)
    # A server's own name may hold the mark, so every text before one is a candidate.
    owners = F.transform(F.sequence(F.lit(1), F.size(pieces) - 1), lambda n: F.array_join(F.slice(pieces, 1, n), mark))
    scripts = (files.where((F.col("length") > 0) & F.lower("path").endswith(".txt") & (F.size(pieces) > 1))
               .select(F.explode(owners).alias("_owner"), "modification_time",
                       expired_predicate(root, now, hours).alias("_expired")))
    per_owner = scripts.groupBy("_owner").agg(
        F.count(F.lit(1)).alias("scripts"), F.count_if("_expired").alias("expired"),
        F.max(F.when(~F.col("_expired"), F.col("modification_time"))).alias("newest_left"))
    return (servers.select("server_name", F.lower(F.translate("server_name", "\\", "_")).alias("_owner"))
            .join(per_owner, "_owner", "left")
            .select("server_name", F.coalesce("scripts", F.lit(0)).alias("scripts"),
                    F.coalesce("expired", F.lit(0)).alias("expired"), "newest_left",
                    F.col("newest_left").isNull().alias("none_left")))


def prune_entries(entries: DataFrame, needed: DataFrame, now, days: int) -> DataFrame:
    """Entry states that started at most ``days`` before ``now``, and older ones among ``needed`` (server_name, id)."""
    recent = F.col("start_time") >= ntz(now) - F.make_dt_interval(F.lit(days))
    old = entries.where(~F.coalesce(recent, F.lit(False)))
    return entries.where(recent).unionByName(old.join(needed, ["server_name", "id"], "left_semi"))
