"""Every report of the library as a job over a folder of tables.

Each function takes ``(spark, tables_dir)``, reads ``<tables_dir>/<name>.parquet``
and returns a lazy DataFrame.  Time-dependent reports take their reference
time as a keyword argument; the defaults describe a nightly run at
2024-03-31 00:00, the end of the collected history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from restorekit.functions.common import ntz
from restorekit.functions.paths import BACKUP_DIR, ERROR_LOG
from restorekit.operators import (audit, chain, cleanups, entries, gaps, locations, log_positions, moves, presence, reports,
                                  retention, scripts)
from restorekit.session import checkpoint_root, work_dir
from restorekit.sources.script_share import list_share, share_address
from restorekit.sources.tables import read_table
from restorekit.streaming.log_ingest import load_exports, write_log_table

REPORT_TIME = dt.datetime(2024, 3, 31)
SHARE_ROOT = "file:/mnt/sqlbackup/"
TAIL_DIR = "D:\\TailLog\\"
CUSTOM_SCRIPT_DIR = "C:\\RestoreScripts\\"


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "command_log")


def _materialized(spark, df):
    """Write ``df`` to the shared checkpoint folder and read it from there.

    Used where one intermediate feeds several branches of a plan (the chain
    reads its classified backups three times): the log is deduplicated
    once, and a lost executor recovers from the written rows instead of
    recomputing the dedupe from the scan.
    """
    checkpoint_root(spark)
    return df.checkpoint()


def _classified(spark, tables_dir, include_copy_only=True, shared=False):
    classified = entries.classify_backups(entries.completed_backups(_log(spark, tables_dir)), include_copy_only)
    return _materialized(spark, classified) if shared else classified


def _chain_rows(spark, tables_dir, include_copy_only=True):
    return chain.chain_rows(_classified(spark, tables_dir, include_copy_only, shared=True))


def _commands(spark, tables_dir, shared=False, include_copy_only=True):
    commands = scripts.restore_commands(_chain_rows(spark, tables_dir, include_copy_only))
    return _materialized(spark, commands) if shared else commands


# --- entries and classification -------------------------------------------

def completed_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state of every completed backup entry."""
    return entries.completed_backups(_log(spark, tables_dir))


def classify_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed backups typed Full/Diff/Log, copy-only folders counted."""
    return _classified(spark, tables_dir, True).select(
        "server_name", "id", "database_name", "command_type", "backup_type", "backup_type_order")


def classify_backups_without_copy_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completed backups typed with copy-only folders left untyped."""
    return _classified(spark, tables_dir, False).select(
        "server_name", "id", "database_name", "command_type", "backup_type", "backup_type_order")


def locate_backup_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the first backup file name ends in each completed command."""
    done = entries.completed_backups(_log(spark, tables_dir))
    return entries.locate_backup_files(done).select("server_name", "id", "command_type", "file_char")


def ingest_command_log(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Load the collected exports into the fleet log ``table`` and return it:
    the latest version of every entry.  Without ``table`` a new one is
    written under the shared checkpoint folder."""
    return load_exports(spark, _log(spark, tables_dir), table or work_dir(spark, "fleet-log"))


def prune_command_log(spark: SparkSession, tables_dir: str, now: dt.datetime = REPORT_TIME, days: int = 30,
                      table: str | None = None) -> DataFrame:
    """Write a new fleet log ``table`` without entries older than ``days``,
    but with every backup that a restore chain needs, copy-only ones counted
    or not.  The old table stays as it is, so a failed run loses nothing."""
    states = _materialized(spark, entries.current_entries(_log(spark, tables_dir)))
    done = entries.completed_from_entries(states).select("server_name", "id", "database_name", "command")
    on, off = (chain.chain_rows(entries.classify_backups(done, copy_only)).select("server_name", "id")
               for copy_only in (True, False))
    return write_log_table(retention.prune_entries(states, on.union(off), now, days),
                           table or work_dir(spark, "pruned-log"))


# --- chain selection ------------------------------------------------------

def last_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chain.last_full(_classified(spark, tables_dir))


def last_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chain.last_diff(_classified(spark, tables_dir))


def log_boundary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chain.log_boundary(_classified(spark, tables_dir))


def tail_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return chain.tail_backups(_classified(spark, tables_dir, shared=True))


def restore_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database: newest full, newest later diff, every later backup."""
    return _chain_rows(spark, tables_dir, True).select(*chain.CHAIN_COLUMNS)


def restore_chain_without_copy_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _chain_rows(spark, tables_dir, False).select(*chain.CHAIN_COLUMNS)


def restore_chain_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.chain_summary(_chain_rows(spark, tables_dir))


def restore_chain_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chain of each database at each requested restore point."""
    snapshots = read_table(spark, tables_dir, "snapshots")
    rows = chain.restore_chain_as_of(_classified(spark, tables_dir, shared=True), snapshots)
    return rows.select("server_name", "as_of", "database_key", "step", "id", "backup_type")


# --- restore statements and scripts ----------------------------------------

def restore_commands(spark: SparkSession, tables_dir: str, include_copy_only: bool = True) -> DataFrame:
    """Every chain row with its restore statement."""
    return _commands(spark, tables_dir, include_copy_only=include_copy_only).select(
        "server_name", "database_key", "step", "id", "database_name", "backup_type", "restore_command")


def _server_targets(spark, tables_dir, commands):
    servers = read_table(spark, tables_dir, "servers")
    keys = servers.select("server_name").unionByName(commands.select("server_name")).distinct()
    return scripts.script_targets(servers, keys)


def restore_script_lines(spark: SparkSession, tables_dir: str,
                         generated_at: dt.datetime = REPORT_TIME, include_copy_only: bool = True) -> DataFrame:
    """Each server's restore script as numbered lines."""
    commands = _commands(spark, tables_dir, True, include_copy_only)
    return scripts.script_lines(commands, _server_targets(spark, tables_dir, commands), ntz(generated_at))


def restore_scripts(spark: SparkSession, tables_dir: str,
                    generated_at: dt.datetime = REPORT_TIME, include_copy_only: bool = True) -> DataFrame:
    """One restore script document per server."""
    commands = _commands(spark, tables_dir, True, include_copy_only)
    return scripts.scripts(commands, _server_targets(spark, tables_dir, commands), ntz(generated_at))


def database_restore_scripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stand-alone restore script per database."""
    return scripts.database_scripts(_commands(spark, tables_dir))


def _commands_as_of(spark, tables_dir):
    snapshots = read_table(spark, tables_dir, "snapshots")
    rows = chain.restore_chain_as_of(_classified(spark, tables_dir, shared=True), snapshots)
    return scripts.restore_commands(rows)


def restore_commands_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _commands_as_of(spark, tables_dir).select(
        "server_name", "as_of", "database_key", "step", "id", "restore_command")


def point_in_time_restore_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statements that bring each database exactly to each requested moment."""
    classified = _classified(spark, tables_dir, shared=True)
    as_of = _materialized(spark, chain.restore_chain_as_of(classified, read_table(spark, tables_dir, "snapshots")))
    rows = _materialized(spark, chain.chain_to_moment(as_of, classified))
    return scripts.stop_at_moment(scripts.restore_commands(rows)).select(
        "server_name", "as_of", "database_key", "step", "id", "is_stop", "restore_command")


def publish_restore_scripts(spark: SparkSession, tables_dir: str, target: str | None = None,
                            run_at: dt.datetime = REPORT_TIME, script_dir: str = BACKUP_DIR,
                            include_copy_only: bool = True) -> DataFrame:
    """Write each server's script below ``target`` for every path its backup
    jobs point to, and return the files read back.  Without ``target`` a new
    folder under the shared checkpoint folder is used."""
    places = (locate_restore_script_outputs(spark, tables_dir, script_dir, run_at)
              .where("path is not null").select("server_name", "path").distinct())
    commands = _materialized(spark, scripts.restore_commands(_chain_rows(spark, tables_dir, include_copy_only)))
    targets = scripts.script_targets(read_table(spark, tables_dir, "servers"), places.select("server_name").distinct())
    return scripts.publish_scripts(scripts.scripts(commands, targets, ntz(run_at)), places,
                                   target or work_dir(spark, "scripts"), run_at.strftime("%Y%m%d_%H%M%S"))


def publish_restore_scripts_without_copy_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publish_restore_scripts(spark, tables_dir, include_copy_only=False)


def restore_scripts_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The script each server would have had at each requested point."""
    servers = read_table(spark, tables_dir, "servers")
    requests = read_table(spark, tables_dir, "snapshots").select("server_name", "as_of").distinct()
    targets = scripts.script_targets(servers, requests)
    commands = _materialized(spark, _commands_as_of(spark, tables_dir))
    return scripts.scripts(commands, targets, F.col("as_of"),
                           script_keys=["server_name", "as_of"]).select(
        "server_name", "as_of", "line_count", "script")


# --- audits ---------------------------------------------------------------

def _audit(spark, tables_dir, shared_commands=False):
    log = _log(spark, tables_dir)
    # The audits never read export or start times once entries are resolved.
    backup = _materialized(spark, entries.backup_entries(log).drop("exported_at", "start_time"))
    classified = entries.classify_backups(entries.completed_from_entries(backup))
    commands = scripts.restore_commands(chain.chain_rows(classified))
    if shared_commands:
        commands = _materialized(spark, commands)
    return backup, commands, audit.audit_restore_chains(backup, commands)


def audit_restore_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases whose chain is missing or doubtful."""
    return _audit(spark, tables_dir)[2]


def restore_point_lag(spark: SparkSession, tables_dir: str, now: dt.datetime = REPORT_TIME) -> DataFrame:
    _, commands, audited = _audit(spark, tables_dir, shared_commands=True)
    return audit.restore_point_lag(audited, audit.chain_summary(commands), now)


def server_restore_readiness(spark: SparkSession, tables_dir: str,
                             now: dt.datetime = REPORT_TIME) -> DataFrame:
    _, commands, audited = _audit(spark, tables_dir, shared_commands=True)
    lag = audit.restore_point_lag(audited, audit.chain_summary(commands), now)
    return audit.server_restore_readiness(audited, lag)


def unrestorable_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    backup, _, audited = _audit(spark, tables_dir)
    return audit.unrestorable_databases(backup, audited)


def striped_chain_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.striped_chain_backups(_chain_rows(spark, tables_dir))


def chain_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.chain_type_counts(_chain_rows(spark, tables_dir))


def copy_only_chain_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    done = _materialized(spark, entries.completed_backups(_log(spark, tables_dir)))
    on = chain.chain_rows(entries.classify_backups(done, True))
    off = chain.chain_rows(entries.classify_backups(done, False))
    return audit.copy_only_chain_differences(on, off)


def log_chain_gap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chain steps with evidence that the log chain before them is broken."""
    log = _log(spark, tables_dir)
    backup = _materialized(spark, entries.backup_entries(log))
    classified = entries.classify_backups(entries.completed_from_entries(backup))
    commands = scripts.restore_commands(chain.chain_rows(classified))
    return gaps.log_chain_gaps(commands, backup, read_table(spark, tables_dir, "backup_sets"))


def unscheduled_backup_databases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Databases whose server has no enabled backup job step."""
    completed = entries.completed_backups(_log(spark, tables_dir))
    return presence.unscheduled_backup_databases(completed, read_table(spark, tables_dir, "jobs"),
                                                 _steps(spark, tables_dir))


def log_backup_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per database, the spacing of its completed log backups."""
    return gaps.log_backup_intervals(entries.with_database_key(_classified(spark, tables_dir)))


def expected_script_files_present(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT,
                                  run_at: dt.datetime = REPORT_TIME) -> DataFrame:
    """Whether each successful run of a backup job left its restore script on the share."""
    servers = read_table(spark, tables_dir, "servers")
    normalized = locations.normalized_script_paths(_templates(spark, tables_dir, BACKUP_DIR))
    located = locations.locate_script_outputs(normalized, servers, run_at)
    return presence.expected_script_files_present(read_table(spark, tables_dir, "job_runs"), located,
                                                  _files(spark, tables_dir), root)


def unclassified_backups(spark: SparkSession, tables_dir: str) -> DataFrame:
    classified = _classified(spark, tables_dir, shared=True)
    return audit.unclassified_backups(classified, chain.chain_rows(classified))


# --- log reports ----------------------------------------------------------

def backup_outcomes_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.backup_outcomes_by_day(entries.backup_entries(_log(spark, tables_dir)))


def log_freshness(spark: SparkSession, tables_dir: str, now: dt.datetime = REPORT_TIME) -> DataFrame:
    return reports.log_freshness(_log(spark, tables_dir), now)


def repeated_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.repeated_log_rows(_log(spark, tables_dir))


def database_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.database_name_variants(entries.completed_backups(_log(spark, tables_dir)))


def backup_history_by_database(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.backup_history_by_database(_classified(spark, tables_dir))


# --- job catalogue and script locations -------------------------------------

def _steps(spark, tables_dir):
    return locations.backup_job_steps(read_table(spark, tables_dir, "jobs"),
                                      read_table(spark, tables_dir, "job_steps"))


def _templates(spark, tables_dir, script_dir):
    locations.check_script_dir(script_dir)
    directories = locations.backup_step_directories(_steps(spark, tables_dir))
    return locations.script_path_templates(directories, read_table(spark, tables_dir, "servers"), script_dir)


def backup_job_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _steps(spark, tables_dir)


def backup_step_directories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (locations.backup_step_directories(_steps(spark, tables_dir))
            .select("server_name", "job_id", "step_id", "backup_dir", "dir_status"))


def script_path_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _templates(spark, tables_dir, BACKUP_DIR).select(
        "server_name", "job_id", "step_id", "dir_status", "path_template")


def script_path_templates_error_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _templates(spark, tables_dir, ERROR_LOG).select("server_name", "job_id", "step_id", "path_template")


def script_path_templates_custom_dir(spark: SparkSession, tables_dir: str,
                                     script_dir: str = CUSTOM_SCRIPT_DIR) -> DataFrame:
    return _templates(spark, tables_dir, script_dir).select("server_name", "job_id", "step_id", "path_template")


def normalized_script_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.normalized_script_paths(_templates(spark, tables_dir, BACKUP_DIR)).select(
        "server_name", "job_id", "step_id", "path_template")


def unresolved_script_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return locations.unresolved_script_locations(_templates(spark, tables_dir, BACKUP_DIR))


def locate_restore_script_outputs(spark: SparkSession, tables_dir: str, script_dir: str = BACKUP_DIR,
                                  run_at: dt.datetime = REPORT_TIME) -> DataFrame:
    """The file each backup step's restore script is written to on a run."""
    normalized = locations.normalized_script_paths(_templates(spark, tables_dir, script_dir))
    located = locations.locate_script_outputs(normalized, read_table(spark, tables_dir, "servers"), run_at)
    return located.select("server_name", "job_id", "step_id", "dir_status", "path")


def locate_restore_script_outputs_error_log(spark: SparkSession, tables_dir: str,
                                            run_at: dt.datetime = REPORT_TIME) -> DataFrame:
    return locate_restore_script_outputs(spark, tables_dir, ERROR_LOG, run_at).drop("dir_status")


def reconcile_restore_job_steps(spark: SparkSession, tables_dir: str, log_database: str = "dba_tools") -> DataFrame:
    """Which backup jobs need their script step added or replaced."""
    return locations.reconcile_restore_job_steps(_steps(spark, tables_dir), read_table(spark, tables_dir, "jobs"),
                                                 read_table(spark, tables_dir, "job_steps"), log_database)


def plan_restore_job_steps(spark: SparkSession, tables_dir: str, log_database: str = locations.LOG_DATABASE) -> DataFrame:
    """The change set adding a script-generating step to every backup job."""
    normalized = locations.normalized_script_paths(_templates(spark, tables_dir, BACKUP_DIR))
    return locations.plan_restore_job_steps(normalized, log_database)


# --- the script share -----------------------------------------------------

def _files(spark, tables_dir):
    return read_table(spark, tables_dir, "script_files")


def list_script_files(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT) -> DataFrame:
    return retention.list_script_files(_files(spark, tables_dir), root)


def expired_script_files(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT,
                         now: dt.datetime = REPORT_TIME) -> DataFrame:
    return retention.expired_script_files(_files(spark, tables_dir), root, now)


def expired_script_files_any_folder(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT,
                                    now: dt.datetime = REPORT_TIME) -> DataFrame:
    return retention.expired_script_files(_files(spark, tables_dir), root, now, folder=None)


def misplaced_script_files(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT) -> DataFrame:
    return retention.misplaced_script_files(_files(spark, tables_dir), root)


def latest_script_file_per_server(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT) -> DataFrame:
    return retention.latest_script_file_per_server(_files(spark, tables_dir), root)


def script_file_usage(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT,
                      now: dt.datetime = REPORT_TIME) -> DataFrame:
    return retention.script_file_usage(_files(spark, tables_dir), root, now)


def script_cleanup_impact(spark: SparkSession, tables_dir: str, root: str = SHARE_ROOT,
                          now: dt.datetime = REPORT_TIME) -> DataFrame:
    """Per server, what the cleanup would delete and whether it would leave a script."""
    return retention.script_cleanup_impact(read_table(spark, tables_dir, "servers"), _files(spark, tables_dir), root, now)


def write_cleanup_list(spark: SparkSession, share: str, target: str, now: dt.datetime) -> DataFrame:
    """List the files below ``share`` and write those past their retention to
    ``target``, for the cleanup job to delete; nothing is deleted here."""
    retention.expired_script_files(list_share(spark, share), share_address(share), now).write.parquet(target)
    return spark.read.parquet(target)


def restore_file_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every backup file a full-fleet restore would read, all stripes included."""
    return scripts.backup_files(restore_chain(spark, tables_dir))


def deleted_chain_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files that restore scripts still name although a logged cleanup has deleted them."""
    files = scripts.backup_files(restore_chain(spark, tables_dir), "end_time")
    return cleanups.deleted_files(files, cleanups.completed_cleanups(_log(spark, tables_dir)))


# --- restores proven by log positions ----------------------------------------

def _positioned(spark, tables_dir, include_copy_only=True):
    completed = entries.completed_backups(_log(spark, tables_dir))
    backups = log_positions.positioned_backups(completed, read_table(spark, tables_dir, "backup_sets"), include_copy_only)
    return _materialized(spark, log_positions.with_reach(_materialized(spark, backups)))


def proven_restore_plan(spark: SparkSession, tables_dir: str, include_copy_only: bool = True) -> DataFrame:
    """Per database, the statements that restore it as far as its log positions allow."""
    backups = _positioned(spark, tables_dir, include_copy_only)
    plans = _materialized(spark, log_positions.restore_plans(backups))
    return log_positions.with_statements(plans, _log(spark, tables_dir), backups).select(
        "server_name", "database_key", "step", "id", "backup_type", "last_lsn", "restore_command")


def restorable_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spans of time to which each database can be restored."""
    return log_positions.restorable_windows(_positioned(spark, tables_dir))


def standby_catch_up_commands(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The statements that bring a standby, last restored at an earlier moment, up to date."""
    backups = _positioned(spark, tables_dir)
    plans = _materialized(spark, log_positions.restore_plans(backups))
    standbys = log_positions.standby_positions(backups, plans, read_table(spark, tables_dir, "snapshots"))
    steps = log_positions.catch_up_plans(backups, plans, _materialized(spark, standbys))
    return log_positions.with_statements(_materialized(spark, steps), _log(spark, tables_dir), backups).select(
        "server_name", "as_of", "database_key", "step", "id", "method", "restore_command")


def planned_move_scripts(spark: SparkSession, tables_dir: str, target: str | None = None,
                         run_at: dt.datetime = REPORT_TIME, tail_dir: str = TAIL_DIR) -> DataFrame:
    """Write each server's script for a planned move below ``target`` and return the files read back,
    with the databases that they leave out.  Without ``target`` a new folder under the shared
    checkpoint folder is used.  Nothing is backed up or restored."""
    backups = _positioned(spark, tables_dir)
    log = _log(spark, tables_dir)
    plans = log_positions.with_statements(_materialized(spark, log_positions.restore_plans(backups)), log, backups, replace=False)
    states = _materialized(spark, entries.backup_entries(log).where("database_name is not null").drop("command"))
    movable = _materialized(spark, moves.movable_databases(states, _materialized(spark, plans)))
    target = target or work_dir(spark, "move-scripts")
    run = run_at.strftime("%Y%m%d_%H%M%S")
    scripts.write_scripts(moves.move_lines(movable, tail_dir, run), target, run)
    written = scripts.read_scripts(spark, target).where(F.col("run") == run)
    return moves.left_out(movable).join(written, "server_name").select("server_name", "left_out", "script")
