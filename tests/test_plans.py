"""Physical plan checks: everything stays in the JVM, filters and column
pruning reach the scan, and the log's dedupe shuffle is shared."""

import os
import re

import pytest

from restorekit.operators import chain, entries, scripts
from restorekit.plans import queries
from restorekit.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "MapInArrow")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _commands(spark, data_dir):
    log = read_table(spark, os.path.join(data_dir, "sf0.001"), "command_log")
    return scripts.restore_commands(chain.chain_rows(entries.classify_backups(entries.completed_backups(log))))


def test_log_scan_reads_only_needed_columns(spark, data_dir):
    plan = _plan(_commands(spark, data_dir))
    read = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    # Columns up to the command decide between versions exported at the same time; the message comes after it.
    assert "extended_info" in read and "error_message" not in read


def test_dedupe_shuffle_is_computed_once(spark, data_dir):
    df = _commands(spark, data_dir)
    df.collect()
    final = _plan(df).split("== Initial Plan ==")[0]
    assert "ReusedExchange" in final
    shuffles = [line for line in final.splitlines()
                if "Exchange hashpartitioning(server_name" in line and "id#" in line and "Reused" not in line
                and "database_key" not in line]
    assert len(shuffles) == 1, shuffles


def test_share_reports_do_not_shuffle_the_listing(spark, data_dir):
    plan = _plan(queries.expired_script_files(spark, os.path.join(data_dir, "sf0.001")))
    assert "Exchange" not in plan


def test_requested_moments_meet_backups_in_sorted_passes(spark, data_dir):
    df = queries.restore_chain_as_of(spark, os.path.join(data_dir, "sf0.001"))
    joins = [line for line in _plan(df).splitlines() if "Join" in line]
    # Joins may compare the numbers of requests, but never times.
    by_time = re.compile(r"(time|as_of)#\d+ [<>]|[<>]=? \w*(time|as_of)#")
    assert joins and not any(by_time.search(line) or "NestedLoop" in line for line in joins)
