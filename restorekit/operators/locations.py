"""Backup jobs in the scheduler catalogue and where each one's restore
script is written."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.paths import (BACKUP_DIR, ERROR_LOG, ERROR_LOG_TEMPLATE, directory_argument,
                                        expand_tokens, folder_template, normalize_backslashes,
                                        scheduler_tokens)

STEP_KEY = ["server_name", "job_id", "step_id"]

# The step added after each backup step: it runs the script generator and
# sends its output to the resolved script file.  Fixed values, as the
# scheduler expects them.
NEW_STEP_ID = 2
NEW_STEP_NAME = "Generate Restore Script"
NEW_STEP_SUBSYSTEM = "CmdExec"
LOG_DATABASE = "master"
NEW_STEP_COMMAND = ('sqlcmd -E -S $(ESCAPE_SQUOTE(SRVR)) -d {log_database} '
                    '-Q "EXECUTE [dbo].[RestoreCommand]" -b')
ON_SUCCESS_GO_TO_NEXT_STEP = 3
ON_FAIL_QUIT_WITH_FAILURE = 2


def check_script_dir(script_dir: str | None) -> str:
    """Reject an empty or missing script folder setting."""
    if script_dir is None or script_dir == "":
        raise ValueError("script_dir must be 'Backup_Dir', 'Error_Log' or a folder; got "
                         f"{script_dir!r}")
    return script_dir


def backup_job_steps(jobs: DataFrame, job_steps: DataFrame) -> DataFrame:
    """Steps named ``DatabaseBackup - ...`` (ignoring case) of catalogued
    jobs, one row per step, with the job's name."""
    steps = job_steps.where(F.lower("step_name").startswith("databasebackup - "))
    return (steps.join(jobs.select("job_id", "server_name", "job_name"), ["job_id", "server_name"])
            .select("server_name", "job_id", "job_name", "step_id", "step_name", "command"))


def backup_step_directories(steps: DataFrame) -> DataFrame:
    """Add ``backup_dir`` and ``dir_status`` (explicit, default, missing)."""
    backup_dir, status = directory_argument("command")
    return steps.withColumn("backup_dir", backup_dir).withColumn("dir_status", status)


def script_path_templates(directories: DataFrame, servers: DataFrame,
                          script_dir: str = BACKUP_DIR) -> DataFrame:
    """Add ``path_template``, the unexpanded script path of each step.

    ``Backup_Dir``: the step's own folder, or the server's default backup
    folder when the step defers to the default, NULL when the argument is
    missing.  ``Error_Log``: the instance's error-log folder.  Anything else
    is a custom folder used for every step.  Text is joined as it is.
    """
    check_script_dir(script_dir)
    if script_dir == ERROR_LOG:
        return directories.withColumn("path_template", F.lit(ERROR_LOG_TEMPLATE))
    if script_dir != BACKUP_DIR:
        return directories.withColumn("path_template", folder_template(F.lit(script_dir)))
    facts = servers.select("server_name", F.col("default_backup_dir"), F.lit(True).alias("_known"))
    status = F.col("dir_status")
    template = (F.when(status == "explicit", folder_template("backup_dir"))
                .when(status == "default", folder_template("default_backup_dir")))
    return (directories.join(facts, "server_name", "left")
            .withColumn("path_template", template)
            .withColumn("unresolved_reason",
                        F.when(status == "missing", F.lit("missing"))
                        .when((status == "default") & F.col("_known").isNull(), F.lit("unknown_server"))
                        .when((status == "default") & F.col("default_backup_dir").isNull(),
                              F.lit("no_default_dir")))
            .drop("default_backup_dir", "_known"))


def normalized_script_paths(templates: DataFrame) -> DataFrame:
    """Replace ``path_template`` by its backslash-normalised form."""
    return templates.withColumn("path_template", normalize_backslashes("path_template"))


def locate_script_outputs(normalized: DataFrame, servers: DataFrame, run_at) -> DataFrame:
    """Add ``path``: the normalised template with its tokens filled for a
    run starting at ``run_at`` (a ``datetime``)."""
    facts = servers.select("server_name", "error_log_dir")
    return (normalized.join(facts, "server_name", "left")
            .withColumn("path", expand_tokens("path_template", F.col("server_name"), "error_log_dir",
                                              run_at.strftime("%Y%m%d"), run_at.strftime("%H%M%S")))
            .drop("error_log_dir"))


def unresolved_script_locations(templates: DataFrame) -> DataFrame:
    """Backup steps whose script has nowhere to go, with the reason."""
    return (templates.where(F.col("path_template").isNull())
            .select(*STEP_KEY, F.col("unresolved_reason").alias("reason")))


def plan_restore_job_steps(normalized: DataFrame, log_database: str = LOG_DATABASE) -> DataFrame:
    """The change set adding a script-generating step after each backup
    step.  ``log_database`` holds the log and the script generator.  Nothing is
    applied to any scheduler."""
    return normalized.select(
        "server_name", "job_id", F.col("step_id").alias("backup_step_id"),
        F.lit(NEW_STEP_ID).alias("step_id"), F.lit(NEW_STEP_NAME).alias("step_name"),
        F.lit(NEW_STEP_SUBSYSTEM).alias("subsystem"), F.lit(log_database).alias("database_name"),
        F.lit(NEW_STEP_COMMAND.format(log_database=log_database)).alias("command"),
        scheduler_tokens("path_template").alias("output_file_name"),
        F.lit(ON_SUCCESS_GO_TO_NEXT_STEP).alias("on_success_action"),
        F.lit(ON_FAIL_QUIT_WITH_FAILURE).alias("on_fail_action"))


def reconcile_restore_job_steps(steps: DataFrame, jobs: DataFrame, job_steps: DataFrame,
                                log_database: str = LOG_DATABASE) -> DataFrame:
    """Per job with backup steps (``steps``): must its script step be added, kept or replaced?

    A script step is one that runs the script generator, whatever its name.  It
    is kept if it is the only one, comes after the last backup step and reads
    ``log_database``.  Nothing is applied to any scheduler.
    """
    command = F.lower("command")
    existing = (job_steps.where(command.contains("restorecommand")).groupBy("job_id")
                .agg(F.count(F.lit(1)).alias("script_steps"), F.max("step_id").alias("_step"),
                     F.bool_and(command.contains(f"-d {log_database} ".lower())).alias("_fits")))
    keep = (F.col("script_steps") == 1) & (F.col("_step") > F.col("last_backup_step")) & F.col("_fits")
    return (steps.groupBy("job_id").agg(F.max("step_id").alias("last_backup_step"))
            .join(jobs.select("server_name", "job_id", "job_name", "enabled"), "job_id")
            .join(existing, "job_id", "left")
            .select("server_name", "job_id", "job_name", "enabled", "last_backup_step",
                    F.coalesce("script_steps", F.lit(0)).alias("script_steps"),
                    F.when(F.col("script_steps").isNull(), "add").when(keep, "keep").otherwise("replace").alias("action")))
