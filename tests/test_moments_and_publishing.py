"""Restores to a moment, published scripts, and retention of the log, on small histories."""

import datetime as dt

from restorekit.operators import chain, entries, retention, scripts
from tests.conftest import BASE_TIME, history_rows, log_frame


def _classified(spark, rows):
    return entries.classify_backups(entries.completed_backups(log_frame(spark, rows)))


def _to_moment(spark, rows, hours):
    classified = _classified(spark, rows)
    moments = spark.createDataFrame([("srv0", BASE_TIME + dt.timedelta(hours=h)) for h in hours],
                                    "server_name string, as_of timestamp_ntz")
    reached = chain.chain_to_moment(chain.restore_chain_as_of(classified, moments), classified)
    found = {}
    for r in scripts.stop_at_moment(scripts.restore_commands(reached)).orderBy("as_of", "step").collect():
        found.setdefault((r.as_of - BASE_TIME).total_seconds() / 3600, []).append(r)
    return found


def test_restore_stops_inside_the_log_backup_that_holds_the_moment(spark):
    # Backup n starts n - 1 hours after the base time and takes five minutes.
    got = _to_moment(spark, history_rows("L F L D L L L"), [0.5, 1.5, 4.5, 20])
    assert {h: [(r.step, r.id, r.is_stop) for r in rows] for h, rows in got.items()} == {
        1.5: [(1, 2, False), (2, 3, True)],
        4.5: [(1, 2, False), (2, 4, False), (3, 5, False), (4, 6, True)],
        20: [(1, 2, False), (2, 4, False), (3, 5, False), (4, 6, False), (5, 7, False)]}
    moment = (BASE_TIME + dt.timedelta(hours=1.5)).isoformat(timespec="milliseconds")
    assert got[1.5][1].restore_command.endswith(f"WITH NORECOVERY, STOPAT = '{moment}';")
    assert "STOPAT" not in got[1.5][0].restore_command


def test_stop_far_above_the_boundary(spark):
    rows = history_rows("F") + history_rows("X X X X L L", first_id=50_000)
    assert [(r.id, r.is_stop) for r in _to_moment(spark, rows, [4])[4]][-1] == (50_004, True)


def test_published_scripts_are_read_back_for_every_path(spark, tmp_path):
    documents = spark.createDataFrame([("H\\A", "one\r\ntwo"), ("b", "x")], "server_name string, script string")
    places = spark.createDataFrame([("H\\A", "D:\\a b\\1.txt"), ("H\\A", "\\\\nas\\2.txt")] * 2, "server_name string, path string")
    for run in ("1", "2", "1"):
        got = {(r.server_name, r.path): r.script for r in
               scripts.publish_scripts(documents, places, str(tmp_path / "out"), run).collect()}
        assert got == {("H\\A", "D:\\a b\\1.txt"): "one\r\ntwo", ("H\\A", "\\\\nas\\2.txt"): "one\r\ntwo"}
    files = [f for f in (tmp_path / "out").rglob("*.txt") if f.is_file()]
    assert len(files) == 4 and all(f.read_bytes() == b"one\r\ntwo\r\n" for f in files)


def test_pruning_keeps_what_chains_need(spark):
    log = entries.current_entries(log_frame(spark, history_rows("L F L L")))
    needed = spark.createDataFrame([("srv0", 2)], "server_name string, id long")
    now = BASE_TIME + dt.timedelta(days=1, hours=3)
    once = retention.prune_entries(log, needed, now, 1)
    assert sorted(r.id for r in once.collect()) == [2, 4]
    assert sorted(r.id for r in retention.prune_entries(once, needed, now, 1).collect()) == [2, 4]
