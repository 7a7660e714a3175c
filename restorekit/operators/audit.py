"""Chain audits: which databases have no usable chain, or a doubtful one,
and how far behind their latest restorable point is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.backup import (DIFF, FULL, LOG, backup_type, device_count,
                                         full_matched_copy_only_only)
from restorekit.functions.common import hours_between, ntz
from restorekit.operators.entries import DATABASE_KEY, with_database_key

FLAGS = ["unclassified_tail", "diff_on_copy_only", "missing_extension", "striped"]


def chain_summary(chain: DataFrame) -> DataFrame:
    """One row per database with a chain: its Full and Diff, how many logs
    and untyped rows follow, and the latest point it restores to."""
    kind = F.col("backup_type")
    return chain.groupBy(*DATABASE_KEY).agg(
        F.max(F.when(kind == FULL, F.col("id"))).alias("full_id"),
        F.max(F.when(kind == FULL, F.col("end_time"))).alias("full_end_time"),
        F.max(F.when(kind == DIFF, F.col("id"))).alias("diff_id"),
        F.count(F.when(kind == LOG, F.lit(1))).alias("log_count"),
        F.count(F.when(kind.isNull(), F.lit(1))).alias("untyped_count"),
        F.count(F.lit(1)).alias("chain_rows"),
        F.max("id").alias("last_id"),
        F.max_by("end_time", "id").alias("restorable_to"))


def chain_flags(commands: DataFrame) -> DataFrame:
    """Per database with a chain: row count and the doubt flags, from
    restore-command rows (which carry ``file_char``)."""
    kind = F.col("backup_type")
    return commands.groupBy(*DATABASE_KEY).agg(
        F.count(F.lit(1)).alias("chain_rows"),
        F.bool_or(kind.isNull()).alias("unclassified_tail"),
        (F.bool_or(kind == DIFF)
         & F.bool_or((kind == FULL) & full_matched_copy_only_only("command"))).alias("diff_on_copy_only"),
        F.bool_or(F.col("file_char") == 0).alias("missing_extension"),
        F.bool_or(device_count("command") > 1).alias("striped"))


def audit_restore_chains(entries: DataFrame, commands: DataFrame) -> DataFrame:
    """Flag every database with backup history whose chain is missing or
    doubtful.

    ``entries`` are backup entry states of any outcome; ``commands`` the
    restore-command rows of the chain (copy-only counted).  ``no_full``: no
    chain at all; ``unclassified_tail``: an untyped row is in the chain;
    ``diff_on_copy_only``: a Diff follows a Full typed only through the
    copy-only folder (that Diff was not taken on top of it);
    ``missing_extension``: a command has no file extension, so its restore
    statement is cut to three characters; ``striped``: a backup went to
    several files and its restore keeps only the first.
    """
    audited = (with_database_key(entries.where(F.col("database_name").isNotNull()))
               .groupBy(*DATABASE_KEY).agg(F.count(F.lit(1)).alias("_entries")))
    flags = chain_flags(commands)
    joined = audited.join(flags, DATABASE_KEY, "left")
    rows = F.coalesce(F.col("chain_rows"), F.lit(0)).cast("long")
    return joined.select(*DATABASE_KEY, rows.alias("chain_rows"), (rows == 0).alias("no_full"),
                         *[F.coalesce(F.col(f), F.lit(False)).alias(f) for f in FLAGS])


def restore_point_lag(audit: DataFrame, summary: DataFrame, now) -> DataFrame:
    """Per audited database: the latest restorable point and how many hours
    it lies behind ``now`` (NULL without a chain)."""
    return (audit.select(*DATABASE_KEY)
            .join(summary.select(*DATABASE_KEY, "restorable_to"), DATABASE_KEY, "left")
            .select(*DATABASE_KEY, "restorable_to",
                    hours_between("restorable_to", ntz(now)).alias("lag_hours")))


def unrestorable_databases(entries: DataFrame, audit: DataFrame) -> DataFrame:
    """Databases with backup history but no chain, with the reason: no full
    backup was ever logged, or none completed."""
    attempts = (with_database_key(entries.where(F.col("database_name").isNotNull()))
                .groupBy(*DATABASE_KEY)
                .agg(F.count(F.lit(1)).alias("backup_entries"),
                     F.count(F.when(backup_type("command", True) == FULL, F.lit(1))).alias("full_attempts")))
    return (audit.where("no_full").select(*DATABASE_KEY)
            .join(attempts, DATABASE_KEY)
            .select(*DATABASE_KEY, "backup_entries", "full_attempts",
                    F.when(F.col("full_attempts") == 0, F.lit("no_full_logged"))
                    .otherwise(F.lit("no_completed_full")).alias("reason")))


def server_restore_readiness(audit: DataFrame, lag: DataFrame) -> DataFrame:
    """Per server: audited, restorable, unchained and flagged databases,
    and the oldest restorable point with its lag."""
    flagged = F.lit(False)
    for f in FLAGS:
        flagged = flagged | F.col(f)
    joined = audit.join(lag, DATABASE_KEY, "left")
    restorable = F.col("chain_rows") > 0
    return joined.groupBy("server_name").agg(
        F.count(F.lit(1)).alias("databases"),
        F.count(F.when(restorable, F.lit(1))).alias("restorable"),
        F.count(F.when(F.col("no_full"), F.lit(1))).alias("no_full"),
        F.count(F.when(flagged, F.lit(1))).alias("flagged"),
        F.min(F.when(restorable, F.col("restorable_to"))).alias("oldest_restorable_to"),
        F.max(F.when(restorable, F.col("lag_hours"))).alias("worst_lag_hours"))


def striped_chain_backups(chain: DataFrame) -> DataFrame:
    """Chain rows written to several files."""
    return (chain.withColumn("device_count", device_count("command"))
            .where(F.col("device_count") > 1)
            .select("server_name", "id", "database_key", "backup_type", "device_count"))


def chain_type_counts(chain: DataFrame) -> DataFrame:
    """Per server and backup type, the number of chain rows."""
    return chain.groupBy("server_name", "backup_type").agg(F.count(F.lit(1)).alias("chain_rows"))


def copy_only_chain_differences(chain_on: DataFrame, chain_off: DataFrame) -> DataFrame:
    """Databases whose chain changes with the copy-only setting, with both
    id lists in ascending order.

    Membership is compared row by row first (a join on the entry key), so
    id lists are gathered only for the databases that differ.
    """
    on = chain_on.select("server_name", "id", "database_key", F.lit(True).alias("_on"))
    off = chain_off.select("server_name", "id", "database_key", F.lit(True).alias("_off"))
    differing = (on.join(off, ["server_name", "id", "database_key"], "full")
                 .where(F.col("_on").isNull() | F.col("_off").isNull())
                 .select(*DATABASE_KEY).distinct())

    def ids(chain, name):
        return (chain.join(differing, DATABASE_KEY, "left_semi").groupBy(*DATABASE_KEY)
                .agg(F.array_sort(F.collect_list("id")).alias(name)))

    empty = F.array().cast("array<bigint>")
    return (differing.join(ids(chain_on, "ids_on"), DATABASE_KEY, "left")
            .join(ids(chain_off, "ids_off"), DATABASE_KEY, "left")
            .select(*DATABASE_KEY, F.coalesce("ids_on", empty).alias("ids_on"),
                    F.coalesce("ids_off", empty).alias("ids_off")))


def unclassified_backups(classified: DataFrame, chain: DataFrame) -> DataFrame:
    """Per database with untyped completed backups: how many, the newest,
    and how many of them sit in the chain."""
    untyped = with_database_key(classified).where(F.col("backup_type").isNull())
    totals = untyped.groupBy(*DATABASE_KEY).agg(F.count(F.lit(1)).alias("untyped"),
                                                F.max("id").alias("last_id"))
    in_chain = (chain.where(F.col("backup_type").isNull()).groupBy(*DATABASE_KEY)
                .agg(F.count(F.lit(1)).alias("in_chain")))
    return (totals.join(in_chain, DATABASE_KEY, "left")
            .select(*DATABASE_KEY, "untyped", "last_id",
                    F.coalesce(F.col("in_chain"), F.lit(0)).cast("long").alias("in_chain")))
