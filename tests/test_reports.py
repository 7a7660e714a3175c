"""Reports on a made-up server whose databases show one condition each, with the values worked out by hand."""

import datetime as dt

import pytest

from restorekit.plans import queries, refresh
from restorekit.schemas import SERVERS, SNAPSHOTS
from tests.conftest import BASE_TIME, history_rows, log_frame

NOW = BASE_TIME + dt.timedelta(days=1)


def _with_command(row, change):
    return (*row[:11], change(row[11]), *row[12:])


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    histories = {"good": ("F L D L", 1), "failed": ("L F!", 10), "never": ("L", 20), "untyped": ("F U", 30), "based": ("Fc D", 40),
                 "copied": ("F Fc L", 50), "striped": ("F L", 60), "bare": ("F L", 70), "Case": ("F", 80), "case": ("L", 81)}
    rows = {name: history_rows(history, name, first_id=first) for name, (history, first) in histories.items()}
    rows["striped"][1] = _with_command(rows["striped"][1], lambda c: c.replace(" WITH", ", disk  = N'E:\\2.trn' WITH"))
    rows["bare"][1] = _with_command(rows["bare"][1], lambda c: c.replace(".trn", ""))
    log = [row for history in rows.values() for row in history]
    unfinished = (*rows["good"][3][:14], None, None, None, BASE_TIME)
    path = tmp_path_factory.mktemp("fleet")
    log_frame(spark, [*log, log[0], unfinished]).write.parquet(str(path / "command_log.parquet"))
    spark.createDataFrame([("srv0", "srv0", "MSSQLSERVER", None, "E:\\", None, None)], SERVERS).write.parquet(str(path / "servers.parquet"))
    moments = [("srv0", BASE_TIME + dt.timedelta(hours=h)) for h in (0, 1.5, 1.5, 30)]
    spark.createDataFrame(moments, SNAPSHOTS).write.parquet(str(path / "snapshots.parquet"))
    return str(path)


def _by_database(frame):
    return {r.database_key: r for r in frame.collect()}


def test_audit_flags(spark, folder):
    audit = _by_database(queries.audit_restore_chains(spark, folder))
    flags = {name: {f for f in ("no_full", "unclassified_tail", "diff_on_copy_only", "missing_extension", "striped") if r[f]}
             for name, r in audit.items()}
    assert flags == {"good": set(), "case": set(), "failed": {"no_full"}, "never": {"no_full"}, "untyped": {"unclassified_tail"},
                     "based": {"diff_on_copy_only"}, "copied": set(), "striped": {"striped"}, "bare": {"missing_extension"}}
    assert {n: r.chain_rows for n, r in audit.items()} == {
        "good": 3, "case": 2, "failed": 0, "never": 0, "untyped": 2, "based": 2, "copied": 2, "striped": 2, "bare": 2}


def test_missing_chains_and_their_reasons(spark, folder):
    got = {n: (r.backup_entries, r.full_attempts, r.reason) for n, r in _by_database(queries.unrestorable_databases(spark, folder)).items()}
    assert got == {"failed": (2, 1, "no_completed_full"), "never": (1, 0, "no_full_logged")}


def test_summary_lag_and_readiness(spark, folder):
    good = _by_database(queries.restore_chain_summary(spark, folder))["good"]
    end = BASE_TIME + dt.timedelta(hours=3, minutes=5)
    assert (good.full_id, good.diff_id, good.log_count, good.untyped_count, good.chain_rows, good.last_id, good.restorable_to) == (
        1, 3, 1, 0, 3, 4, end)
    lag = _by_database(queries.restore_point_lag(spark, folder, NOW))
    assert lag["good"].lag_hours == pytest.approx(21 - 5 / 60) and lag["never"].lag_hours is None
    server = queries.server_restore_readiness(spark, folder, NOW).first()
    assert (server.databases, server.restorable, server.no_full, server.flagged) == (9, 7, 2, 4)
    # The log backup under the other spelling is the first of its history, so it ended first.
    assert server.oldest_restorable_to == BASE_TIME + dt.timedelta(minutes=5)


def test_copy_only_and_untyped_backups(spark, folder):
    changed = {n: (r.ids_on, r.ids_off) for n, r in _by_database(queries.copy_only_chain_differences(spark, folder)).items()}
    assert changed == {"copied": ([51, 52], [50, 51, 52]), "based": ([40, 41], [])}
    untyped = {n: (r.untyped, r.last_id, r.in_chain) for n, r in _by_database(queries.unclassified_backups(spark, folder)).items()}
    assert untyped == {"untyped": (1, 31, 1)}
    assert [(r.id, r.device_count) for r in queries.striped_chain_backups(spark, folder).collect()] == [(61, 2)]
    counts = {r.backup_type: r.chain_rows for r in queries.chain_type_counts(spark, folder).collect()}
    assert counts == {"Full": 7, "Diff": 2, "Log": 5, None: 1}


def test_the_switch_for_copy_only_backups(spark, folder, tmp_path):
    for switch, ids in ((True, [51, 52]), (False, [50, 51, 52])):
        commands = queries.restore_commands(spark, folder, include_copy_only=switch).where("database_key = 'copied'")
        assert sorted(r.id for r in commands.collect()) == ids
        written = refresh.refresh_restore_scripts(spark, folder, str(tmp_path / str(switch)), NOW, include_copy_only=switch).first()
        assert written.script == queries.restore_scripts(spark, folder, NOW, switch).first().script
        assert written.script.count("[copied]") == len(ids) + 1
        lines = queries.restore_script_lines(spark, folder, NOW, switch)
        assert [r.line for r in lines.orderBy("line_no").collect()] == written.script.split("\r\n")


def test_log_reports(spark, folder):
    day = queries.backup_outcomes_by_day(spark, folder).where("command_type = 'BACKUP_DATABASE'").first()
    assert (day.attempts, day.completed, day.failed, day.unfinished, day.unknown) == (12, 11, 1, 0, 0)
    fresh = queries.log_freshness(spark, folder, NOW).first()
    assert (fresh.rows, fresh.entries, fresh.hours_since_last_backup) == (22, 20, pytest.approx(21 - 5 / 60))
    repeats = queries.repeated_log_rows(spark, folder).first()
    assert (repeats.rows, repeats.entries, repeats.repeated_entries, repeats.changed_entries) == (22, 20, 2, 1)
    assert [(r.database_key, r.variants) for r in queries.database_name_variants(spark, folder).collect()] == [("case", ["Case", "case"])]
    history = _by_database(queries.backup_history_by_database(spark, folder))["good"]
    assert (history.full_count, history.diff_count, history.log_count, history.untyped_count) == (1, 1, 2, 0)


def test_commands_and_scripts_at_requested_moments(spark, folder):
    got = {}
    for r in queries.restore_commands_as_of(spark, folder).where("database_key = 'good'").orderBy("step").collect():
        got.setdefault((r.as_of - BASE_TIME).total_seconds() / 3600, []).append(r.id)
    assert got == {1.5: [1, 2], 30.0: [1, 3, 4]}
    scripts = {(r.as_of - BASE_TIME).total_seconds() / 3600: r for r in queries.restore_scripts_as_of(spark, folder).collect()}
    assert sorted(scripts) == [0, 1.5, 30] and scripts[0].line_count == 5
    assert scripts[1.5].script.count("[good]") == 3
