"""Did each backup job run leave its restore script on the share, and is
every backed-up database still covered by a job?

A run of a backup job with a script step writes
``<server>_DatabaseRestore_<yyyyMMdd>_<HHmmss>.txt``, with ``_`` for each
``\\`` of the server's name and the time at which the run started.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.paths import share_parts


def expected_script_files_present(runs: DataFrame, located_steps: DataFrame, files: DataFrame, root: str) -> DataFrame:
    """One row per successful run of a job whose script has a place to go:
    the script it should have left, how many files of that name the share
    holds in any folder (empty ones do not count), and whether there is one.

    ``located_steps`` are backup steps with their resolved ``path``.
    """
    jobs = located_steps.where(F.col("path").isNotNull()).select("job_id", "server_name").distinct()
    name = F.concat(F.translate("server_name", "\\", "_"), F.lit("_DatabaseRestore_"),
                    F.date_format("started_at", "yyyyMMdd_HHmmss"), F.lit(".txt"))
    expected = (runs.where(F.col("status") == "Succeeded").join(jobs, "job_id")
                .select("server_name", "job_id", "run_id", "started_at", name.alias("script_file")))
    found = (files.where(F.col("length") > 0)
             .groupBy(F.lower(share_parts("path", root)["file_name"]).alias("_name"))
             .agg(F.count(F.lit(1)).alias("script_files")))
    return (expected.join(found, F.lower("script_file") == F.col("_name"), "left")
            .select("server_name", "job_id", "run_id", "started_at", "script_file",
                    F.coalesce("script_files", F.lit(0)).alias("script_files"),
                    F.col("script_files").isNotNull().alias("present")))


def unscheduled_backup_databases(completed: DataFrame, jobs: DataFrame, steps: DataFrame) -> DataFrame:
    """Databases with completed backups on a server that has no enabled
    backup job step: nothing will extend their chains.

    ``steps`` are backup job steps (with ``job_id`` and ``server_name``);
    ``jobs`` carries ``enabled``.  Per database: its completed backups, the
    end of the last one, and how many backup steps (all disabled) its
    server has.
    """
    per_server = (steps.join(jobs.select("job_id", "server_name", "enabled"), ["job_id", "server_name"])
                  .groupBy("server_name")
                  .agg(F.count(F.lit(1)).alias("backup_steps"),
                       F.count(F.when(F.col("enabled"), F.lit(1))).alias("_enabled")))
    databases = (completed.withColumn("database_key", F.lower("database_name"))
                 .groupBy("server_name", "database_key")
                 .agg(F.count(F.lit(1)).alias("completed_backups"), F.max("end_time").alias("last_backup_end")))
    return (databases.join(per_server, "server_name", "left")
            .where(F.coalesce(F.col("_enabled"), F.lit(0)) == 0)
            .select("server_name", "database_key", "completed_backups", "last_backup_end",
                    F.coalesce(F.col("backup_steps"), F.lit(0)).alias("backup_steps")))
