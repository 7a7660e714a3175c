"""The nightly (or on-demand) script refresh: write every server's current
restore script as a text file, one folder per server and run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from restorekit.functions.common import ntz
from restorekit.operators import chain, entries, scripts
from restorekit.session import checkpoint_root, work_dir
from restorekit.sources.tables import read_table

RUN_LABEL_FORMAT = "%Y%m%d_%H%M%S"
DEFAULT_RUN_TIME = dt.datetime(2024, 3, 31)


def refresh_restore_scripts(spark: SparkSession, tables_dir: str, target: str | None = None,
                            generated_at: dt.datetime = DEFAULT_RUN_TIME,
                            include_copy_only: bool = True) -> DataFrame:
    """Write the scripts of one run and return the files read back.

    Files land in ``<target>/server_name=<s>/run=<yyyyMMdd_HHmmss>/``;
    earlier runs are kept and rerunning a run replaces only its files.
    Without ``target`` a new folder under the session's checkpoint folder
    is used.  Copy-only backups count as their kind unless
    ``include_copy_only`` is off.  Nothing is ever executed against a server.
    """
    target = target or work_dir(spark, "restore-scripts")
    run = generated_at.strftime(RUN_LABEL_FORMAT)
    log = read_table(spark, tables_dir, "command_log")
    servers = read_table(spark, tables_dir, "servers")
    checkpoint_root(spark)
    classified = entries.classify_backups(entries.completed_backups(log), include_copy_only).checkpoint()
    commands = scripts.restore_commands(chain.chain_rows(classified)).checkpoint()
    keys = servers.select("server_name").unionByName(commands.select("server_name")).distinct()
    lines = scripts.script_lines(commands, scripts.script_targets(servers, keys), ntz(generated_at))
    scripts.write_scripts(lines, target, run)
    return scripts.read_scripts(spark, target).where(f"run = '{run}'")
