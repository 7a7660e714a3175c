"""Hand-written chain cases: which backups are restored, in which order."""

import pytest

from restorekit.operators import chain, entries
from tests.conftest import history_rows, log_frame

# (history, chain ids with copy-only counted, chain ids without)
CASES = {
    "full alone": ("F", [1], [1]),
    "no diff": ("F L L", [1, 2, 3], [1, 2, 3]),
    "diff replaces earlier logs": ("F L D L", [1, 3, 4], [1, 3, 4]),
    "only the last diff": ("F D L D L L", [1, 4, 5, 6], [1, 4, 5, 6]),
    "new full resets": ("F D L F L", [4, 5], [4, 5]),
    "no full": ("D L L", [], []),
    "diff before the full": ("L D F", [3], [3]),
    "failed backup": ("F L F! L", [1, 2, 4], [1, 2, 4]),
    "unfinished and null error": ("F L D? L~ L", [1, 2, 5], [1, 2, 5]),
    "copy-only full": ("F L Fc L", [3, 4], [1, 2, 3, 4]),
    "diff after copy-only full": ("F Fc D L", [2, 3, 4], [1, 3, 4]),
    "copy-only log": ("F Lc L", [1, 2, 3], [1, 2, 3]),
    "unknown folder and non-backup": ("F U X L", [1, 2, 4], [1, 2, 4]),
    "only a copy-only full": ("Fc L", [1, 2], []),
}


def chain_ids(spark, rows, include_copy_only=True):
    classified = entries.classify_backups(entries.completed_backups(log_frame(spark, rows)), include_copy_only)
    result = chain.restore_chain(classified).collect()
    return [(r.server_name, r.step, r.id) for r in sorted(result, key=lambda r: (r.server_name, r.step))]


@pytest.mark.parametrize("name", sorted(CASES))
def test_chain_case(spark, name):
    history, with_copy, without_copy = CASES[name]
    rows = history_rows(history)
    assert [i for _, _, i in chain_ids(spark, rows, True)] == with_copy
    assert [i for _, _, i in chain_ids(spark, rows, False)] == without_copy


def test_steps_follow_ids(spark):
    got = chain_ids(spark, history_rows("F D L D L L"))
    assert [(s, i) for _, s, i in got] == [(1, 1), (2, 4), (3, 5), (4, 6)]


def test_servers_sharing_names_and_ids_stay_apart(spark):
    rows = history_rows("F L D L", server="srv0") + history_rows("F D L F L", server="srv1")
    got = chain_ids(spark, rows)
    assert [(s, i) for s, _, i in got] == [("srv0", 1), ("srv0", 3), ("srv0", 4), ("srv1", 4), ("srv1", 5)]


def test_timestamps_play_no_part(spark):
    forward = chain_ids(spark, history_rows("F D L D L L"))
    backward = chain_ids(spark, history_rows("F D L D L L", reverse_times=True))
    assert forward == backward


def test_names_differing_in_case_are_one_database(spark):
    rows = history_rows("F L", database="Sales") + history_rows("L", database="SALES", first_id=3)
    got = chain_ids(spark, rows)
    assert [i for _, _, i in got] == [1, 2, 3]


def test_latest_export_decides_the_entry_state(spark):
    rows = history_rows("F L")
    started = list(rows[1])
    started[14], started[15] = None, None          # unfinished version of entry 2
    started[17] = rows[1][17].replace(minute=0)    # exported earlier than the final one
    repeat = rows[0]                               # the full exported twice unchanged
    got = chain_ids(spark, [tuple(started)] + rows + [repeat])
    assert [i for _, _, i in got] == [1, 2]


def test_large_id_gaps_span_blocks(spark):
    # Ids far apart fall in different blocks; numbering must still be 1..n.
    rows = history_rows("F", first_id=5) + history_rows("L", first_id=(1 << 21) + 7) \
        + history_rows("L", first_id=(1 << 40) + 3)
    got = chain_ids(spark, rows)
    assert [(s, i) for _, s, i in got] == [(1, 5), (2, (1 << 21) + 7), (3, (1 << 40) + 3)]


def test_bounds_reports_agree_with_chain(spark):
    rows = history_rows("F L D L", database="a") + history_rows("F L", database="b", first_id=10) \
        + history_rows("D L", database="c", first_id=20)
    classified = entries.classify_backups(entries.completed_backups(log_frame(spark, rows)))
    full = {r.database_key: r.full_id for r in chain.last_full(classified).collect()}
    diff = {r.database_key: r.diff_id for r in chain.last_diff(classified).collect()}
    bound = {r.database_key: r.boundary_id for r in chain.log_boundary(classified).collect()}
    tail = sorted(r.id for r in chain.tail_backups(classified).collect())
    assert full == {"a": 1, "b": 10}
    assert diff == {"a": 3}
    assert bound == {"a": 3, "b": 10}
    assert tail == [4, 11]


def test_as_of_chains(spark):
    import datetime as dt

    rows = history_rows("L F L D L F L", database="a") + history_rows("F L", database="b", first_id=20)
    classified = entries.classify_backups(entries.completed_backups(log_frame(spark, rows)))
    base = dt.datetime(2024, 1, 1)
    # history_rows starts row i at base + i hours and ends it 5 minutes later.
    points = [base, base + dt.timedelta(hours=1, minutes=5), base + dt.timedelta(hours=4),
              base + dt.timedelta(hours=4), base + dt.timedelta(days=3)]
    snapshots = spark.createDataFrame([("srv0", p) for p in points] + [("srv9", base)],
                                      "server_name string, as_of timestamp_ntz")
    got = {}
    for r in chain.restore_chain_as_of(classified, snapshots).collect():
        got.setdefault((r.as_of, r.database_key), []).append((r.step, r.id))
    got = {k: [i for _, i in sorted(v)] for k, v in got.items()}
    assert got == {
        (points[1], "a"): [2],
        (points[2], "a"): [2, 4],
        (points[4], "a"): [6, 7],
        (points[1], "b"): [20, 21],         # its log ends exactly at the request time
        (points[2], "b"): [20, 21],
        (points[4], "b"): [20, 21],
    }
    current = {(r.database_key, r.id) for r in chain.restore_chain(classified).collect()}
    assert {(k[1], i) for k, ids in got.items() if k[0] == points[4] for i in ids} == current
