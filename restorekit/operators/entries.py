"""Log entries: the current state of each (server_name, id) and the
completed backups among them.

A collector exports a log row when the command starts and again when it
ends, sometimes twice unchanged, and across servers ids repeat.  An entry is
therefore ``(server_name, id)`` and its state is the version with the latest
``exported_at``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.backup import (backup_type, backup_type_order, file_char,
                                         is_backup_command, is_completed_backup)

ENTRY_KEY = ["server_name", "id"]
DATABASE_KEY = ["server_name", "database_key"]

COMPLETED_COLUMNS = ["server_name", "id", "database_name", "command", "command_type",
                     "start_time", "end_time"]

# Columns of an entry state that the backup rules read.  Every query builds
# its entry states from this one list, so within a plan the deduplicating
# aggregation is computed once and its shuffle reused.
STATE_COLUMNS = ["server_name", "id", "database_name", "command", "command_type",
                 "start_time", "end_time", "error_number", "exported_at"]


# The latest export wins; on a tie, the greatest of these, then of the other
# columns in table order, NULL lowest.  So the choice never depends on input order.
VERSION_ORDER = ["exported_at", "end_time", "error_number", "database_name", "command_type"]


def current_entries(log: DataFrame, columns: list[str] | None = None,
                    with_versions: bool = False, with_changes: bool = False) -> DataFrame:
    """One row per ``(server_name, id)``: its latest exported version.

    ``columns`` limits the payload (the scan then reads only those columns
    plus the ordering ones).  ``with_versions`` adds ``versions``, the number
    of rows the entry had; ``with_changes`` adds ``changed``, whether those
    rows were not all equal in every column (NULL equal to NULL).

    This is one aggregation keyed by the entry, so repeats collapse before
    the shuffle (partial aggregation) and no key can be hot: an entry has
    only a handful of versions.
    """
    payload = [c for c in (log.columns if columns is None else columns) if c not in ENTRY_KEY]
    order = VERSION_ORDER + [c for c in log.columns if c not in VERSION_ORDER + ENTRY_KEY]
    # Columns after the last wanted one cannot change the result.
    order = order[:max((order.index(c) for c in payload), default=0) + 1]
    aggs = [F.max(F.struct(*order)).alias("_latest")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    if with_changes:
        # A digest of all columns, NULL told from every text, so that rows are compared without moving them.
        texts = F.struct(*[F.col(c).cast("string") for c in log.columns if c not in ENTRY_KEY])
        everything = F.sha2(F.to_json(texts, {"ignoreNullFields": "false"}), 256)
        aggs.append(F.min(everything).alias("_lo"))
        aggs.append(F.max(everything).alias("_hi"))
    grouped = log.groupBy(*ENTRY_KEY).agg(*aggs)
    out = [F.col(k) for k in ENTRY_KEY] + [F.col(f"_latest.{c}").alias(c) for c in payload]
    if with_versions:
        out.append(F.col("versions"))
    if with_changes:
        out.append((F.col("_lo") != F.col("_hi")).alias("changed"))
    return grouped.select(*out)


def backup_entries(log: DataFrame) -> DataFrame:
    """Entry states of any outcome whose command type is a backup
    (NULL database names included)."""
    return current_entries(log, STATE_COLUMNS).where(is_backup_command())


def completed_backups(log: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Entries whose state is a finished, successful backup of a named
    database (``BACKUP_LOG`` or ``BACKUP_DATABASE``, an end time, error
    number exactly 0)."""
    columns = COMPLETED_COLUMNS + [c for c in extra if c not in COMPLETED_COLUMNS]
    return completed_from_entries(backup_entries(log)).select(*columns)


def completed_from_entries(entries: DataFrame) -> DataFrame:
    """The completed backups among entry states."""
    return entries.where(is_completed_backup())


def classify_backups(backups: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Add ``backup_type`` (Full, Diff, Log or NULL) and ``backup_type_order``
    from the folder named in each command."""
    kind = backup_type("command", include_copy_only)
    return backups.withColumns({"backup_type": kind, "backup_type_order": backup_type_order(kind)})


def locate_backup_files(backups: DataFrame) -> DataFrame:
    """Add ``file_char``, where the first backup file name ends."""
    return backups.withColumn("file_char", file_char("command", "command_type"))


def with_database_key(df: DataFrame) -> DataFrame:
    """Add ``database_key``: names differing only in case are one database."""
    return df.withColumn("database_key", F.lower(F.col("database_name")))
