"""Chain gap check and script presence, against brute force."""

import datetime as dt
import random

from restorekit.operators import chain, entries, gaps, presence, scripts
from restorekit.schemas import BACKUP_SETS, JOB_RUNS
from tests.conftest import history_rows, log_frame

TOKENS = ["F", "D", "L", "L", "L", "L?", "L~", "L!", "Lc", "X"]


def _gap_rows(spark, rows, sets=()):
    log = log_frame(spark, rows)
    backup = entries.backup_entries(log)
    classified = entries.classify_backups(entries.completed_from_entries(backup))
    commands = scripts.restore_commands(chain.chain_rows(classified))
    return {(r.database_key, r.id): r for r in gaps.log_chain_gaps(commands, backup, spark.createDataFrame(sets, BACKUP_SETS)).collect()}


def _brute(history, first_id):
    tokens = history.split()
    ids = list(range(first_id, first_id + len(tokens)))
    typed = [(i, t) for i, t in zip(ids, tokens) if t in ("F", "D", "L", "Lc")]
    fulls = [i for i, t in typed if t == "F"]
    if not fulls:
        return {}
    f, m = max(fulls), max(i for i, t in typed if t in ("F", "D"))
    chain_ids = [i for i, _ in typed if i == f or i >= m]
    out = {}
    for prev, cur in zip(chain_ids, chain_ids[1:]):
        between = [t for i, t in zip(ids, tokens) if prev < i < cur]
        out[cur] = (prev, between.count("L!"), between.count("L?"), between.count("L~"))
    return out


def test_gaps_match_brute_force(spark):
    rnd = random.Random(11)
    rows, expected = [], {}
    for db in range(10):
        history = " ".join(rnd.choice(TOKENS) for _ in range(rnd.randint(2, 14)))
        first = db * 1000 + 1
        rows += history_rows(history, database=f"db{db}", first_id=first)
        for cur, value in _brute(history, first).items():
            expected[(f"db{db}", cur)] = value
    got = _gap_rows(spark, rows)
    assert set(got) == set(expected)
    for key, (prev, failed, unfinished, unknown) in expected.items():
        r = got[key]
        assert (r.prev_id, r.failed_attempts, r.unfinished_attempts, r.unknown_attempts) == \
            (prev, failed, unfinished, unknown), key
        # A differential needs no log before it.
        assert r.suspect == (r.backup_type != "Diff" and
                             (unfinished + unknown > 0 or r.long_gap or r.out_of_order or r.cut_command))


def test_unnamed_log_between_steps_is_found(spark):
    rows = history_rows("F L L L", database="Sales")
    unnamed = list(rows[2])
    unnamed[2] = None                       # logged without a database name
    got = _gap_rows(spark, rows[:2] + [tuple(unnamed)] + rows[3:])
    assert sorted(got) == [("sales", 2), ("sales", 4)]
    assert got[("sales", 4)].unnamed_logs == 1 and got[("sales", 4)].suspect
    assert got[("sales", 2)].unnamed_logs == 0


def test_gap_blocks_far_apart(spark):
    rows = history_rows("F", first_id=5) + history_rows("L?", first_id=(1 << 22)) \
        + history_rows("L", first_id=(1 << 23))
    got = _gap_rows(spark, rows)
    assert got[("a", 1 << 23)].prev_id == 5 and got[("a", 1 << 23)].unfinished_attempts == 1


def test_missing_log_shows_in_log_positions(spark):
    rows = history_rows("F L L L")
    # Backup 3 starts where backup 2 ended; backup 4 starts past the end of 3.
    sets = [(1, "srv0", 1, 10, 20, None), (2, "srv0", 2, 15, 30, None), (3, "srv0", 3, 30, 40, None),
            (4, "srv0", 4, 45, 50, None)]
    got = _gap_rows(spark, rows, sets)
    assert {k[1]: (r.missing_log, r.suspect) for k, r in got.items()} == {
        2: (False, False), 3: (False, False), 4: (True, True)}


def test_every_run_needs_its_own_script(spark):
    day = dt.datetime(2024, 1, 1)
    runs = spark.createDataFrame(
        [(1, "J0", day, day, "Succeeded"), (2, "J0", day.replace(hour=5), day, "Succeeded"),
         (3, "J0", day.replace(hour=6), day, "Failed"), (4, "J1", day, day, "Succeeded"),
         (5, "J2", day, day, "Succeeded")], JOB_RUNS)
    located = spark.createDataFrame([("J0", "H\\A", "D:\\x"), ("J1", "H\\B", "D:\\y"), ("J2", "srv2", None)],
                                    "job_id string, server_name string, path string")
    root = "file:/mnt/sqlbackup/"
    files = spark.createDataFrame([
        (root + "H/A/archive/h_a_DatabaseRestore_20240101_000000.TXT", day, 5),
        (root + "H/A/H_A_DatabaseRestore_20240101_050000.txt", day, 0),
    ], "path string, modification_time timestamp_ntz, length bigint")
    got = presence.expected_script_files_present(runs, located, files, root).collect()
    assert {r.run_id: r.present for r in got} == {1: True, 2: False, 4: False}


def test_unscheduled_backup_databases(spark):
    completed = spark.createDataFrame(
        [("srv0", "A", dt.datetime(2024, 1, 1)), ("srv0", "a", dt.datetime(2024, 1, 2)),
         ("srv1", "b", dt.datetime(2024, 1, 3)), ("srv2", "c", dt.datetime(2024, 1, 4))],
        "server_name string, database_name string, end_time timestamp_ntz")
    jobs = spark.createDataFrame([("J0", "srv0", False), ("J1", "srv1", True)],
                                 "job_id string, server_name string, enabled boolean")
    steps = spark.createDataFrame([("J0", "srv0", 1), ("J1", "srv1", 1)],
                                  "job_id string, server_name string, step_id int")
    got = {(r.server_name, r.database_key): (r.completed_backups, r.backup_steps)
           for r in presence.unscheduled_backup_databases(completed, jobs, steps).collect()}
    assert got == {("srv0", "a"): (2, 1), ("srv2", "c"): (1, 0)}
