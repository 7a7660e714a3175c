"""Fleet reports over the log: outcomes, freshness, repeats, spellings,
history per database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.backup import DIFF, FULL, LOG, is_completed_backup
from restorekit.functions.common import hours_between, ntz
from restorekit.operators.entries import DATABASE_KEY, STATE_COLUMNS, current_entries, with_database_key


def backup_outcomes_by_day(entries: DataFrame) -> DataFrame:
    """Per server, start day and backup command type (upper case): how many
    backups were attempted, completed, failed, left unfinished or ended with
    an unknown result.  ``entries`` are backup entry states."""
    finished = F.col("end_time").isNotNull()
    err = F.col("error_number")
    return (entries
            .groupBy("server_name", F.to_date("start_time").alias("day"),
                     F.upper("command_type").alias("command_type"))
            .agg(F.count(F.lit(1)).alias("attempts"),
                 F.count(F.when(finished & (err == 0), F.lit(1))).alias("completed"),
                 F.count(F.when(finished & (err != 0), F.lit(1))).alias("failed"),
                 F.count(F.when(~finished, F.lit(1))).alias("unfinished"),
                 F.count(F.when(finished & err.isNull(), F.lit(1))).alias("unknown")))


def log_freshness(log: DataFrame, now) -> DataFrame:
    """Per server: rows and entries collected, the latest export, and the
    end of the latest completed backup with its age in hours at ``now``."""
    entries = current_entries(log, STATE_COLUMNS, with_versions=True)
    last_end = F.max(F.when(is_completed_backup(), F.col("end_time")))
    return (entries.groupBy("server_name")
            .agg(F.sum("versions").alias("rows"), F.count(F.lit(1)).alias("entries"),
                 F.max("exported_at").alias("last_exported_at"), last_end.alias("last_backup_end"))
            .withColumn("hours_since_last_backup", hours_between("last_backup_end", ntz(now))))


def repeated_log_rows(log: DataFrame) -> DataFrame:
    """Per server: rows, entries, entries delivered more than once, and
    entries whose deliveries differ in any column."""
    entries = current_entries(log, [], with_versions=True, with_changes=True)
    return entries.groupBy("server_name").agg(
        F.sum("versions").alias("rows"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("versions") > 1, F.lit(1))).alias("repeated_entries"),
        F.count(F.when(F.col("changed"), F.lit(1))).alias("changed_entries"))


def database_name_variants(completed: DataFrame) -> DataFrame:
    """Databases logged under more than one exact spelling."""
    return (with_database_key(completed).groupBy(*DATABASE_KEY)
            .agg(F.array_sort(F.collect_set("database_name")).alias("variants"))
            .withColumn("variant_count", F.size("variants").cast("int"))
            .where(F.col("variant_count") > 1)
            .select(*DATABASE_KEY, "variant_count", "variants"))


def backup_history_by_database(classified: DataFrame) -> DataFrame:
    """Per database: completed backups of each type and the time span."""
    kind = F.col("backup_type")
    return with_database_key(classified).groupBy(*DATABASE_KEY).agg(
        F.count(F.when(kind == FULL, F.lit(1))).alias("full_count"),
        F.count(F.when(kind == DIFF, F.lit(1))).alias("diff_count"),
        F.count(F.when(kind == LOG, F.lit(1))).alias("log_count"),
        F.count(F.when(kind.isNull(), F.lit(1))).alias("untyped_count"),
        F.min("end_time").alias("first_end"),
        F.max("end_time").alias("last_end"))
