"""Restore plans, windows and catch-ups by log position against plain Python, on random small histories."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from restorekit.operators import log_positions
from restorekit.operators.entries import completed_backups
from restorekit.schemas import BACKUP_SETS, SNAPSHOTS
from tests.conftest import BASE_TIME, log_frame

NAMES = ["id", "end_time", "backup_type", "first_lsn", "last_lsn", "base_lsn"]


def chosen_logs(position, rows):
    """Log backups that lead on from a position, walked one by one."""
    taken = []
    for row in sorted((r for r in rows if r["backup_type"] == "Log"),
                      key=lambda r: (r["first_lsn"], -r["last_lsn"], r["id"])):
        if row["last_lsn"] <= position:
            continue
        if row["first_lsn"] > position:
            break
        taken.append(row)
        position = row["last_lsn"]
    return taken, position


def starts(rows):
    """Each usable first part of a restore: a full backup, or a full and a differential backup."""
    full = [r for r in rows if r["backup_type"] == "Full"]
    found = [[r] for r in full]
    for row in rows:
        bases = [f for f in full if f["first_lsn"] == row["base_lsn"]]
        if row["backup_type"] == "Diff" and bases:
            found.append([max(bases, key=lambda r: r["id"]), row])
    return found


def plan(rows):
    found = starts(rows)
    if not found:
        return [], None
    first = max(found, key=lambda s: (s[-1]["last_lsn"], len(s) == 1, s[-1]["id"]))
    logs, position = chosen_logs(first[-1]["last_lsn"], rows)
    return first + logs, position


def windows(rows):
    ranges = sorted((s[-1]["last_lsn"], chosen_logs(s[-1]["last_lsn"], rows)[1]) for s in starts(rows))
    merged = []
    for low, high in ranges:
        if merged and low <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return {tuple(window) for window in merged}


def catch_up(rows, as_of):
    target, end = plan(rows)
    held, position = plan([r for r in rows if r["end_time"] <= as_of])
    if not target or position == end:
        return []
    if held:
        logs, reached = chosen_logs(position, rows)
        if reached == end:
            return [("logs", r["id"]) for r in logs]
        if held[0]["id"] == target[0]["id"]:
            return [("differential", r["id"]) for r in target[1:]]
    return [("full", r["id"]) for r in target]


def random_history(seed):
    """Made-up backups whose log positions overlap, repeat, run backwards and leave gaps."""
    draw = random.Random(seed)
    rows, bases = [], [3]
    for i in range(draw.randint(1, 14)):
        kind = draw.choice(["Full", "Diff", "Log", "Log", "Log"])
        # Positions step over block borders of the library.
        first = draw.randint(0, 20) << 28
        last = first + (draw.randint(-1, 4) << 28)
        rows.append(dict(zip(NAMES, (i + 1, BASE_TIME + dt.timedelta(hours=draw.randint(0, 10)), kind, first, last,
                                     draw.choice(bases) if kind == "Diff" else None))))
        if kind == "Full":
            bases.append(first)
    return rows


@pytest.fixture(scope="module")
def histories(spark):
    found = {f"db{seed}": random_history(seed) for seed in range(300)}
    rows = [("srv", name, *row.values()) for name, history in found.items() for row in history]
    # Ids are unique within a server, so each database gets its own range.
    rows = [(s, name, int(name[2:]) * 100 + row[0], *row[1:]) for s, name, *row in rows]
    frame = spark.createDataFrame(rows, "server_name string, database_key string, id long, end_time timestamp_ntz, "
                                        "backup_type string, first_lsn long, last_lsn long, base_lsn long")
    return found, log_positions.with_reach(frame).checkpoint()


def steps_of(rows, *columns):
    found = defaultdict(list)
    for row in sorted(rows, key=lambda r: r["step"]):
        found[row["database_key"]].append(tuple(row[c] % 100 if c == "id" else row[c] for c in columns))
    return dict(found)


def test_plans_equal_a_walk_over_log_positions(histories):
    found, frame = histories
    want = {name: [(i, row["id"]) for i, row in enumerate(plan(rows)[0], 1)] for name, rows in found.items()}
    got = steps_of(log_positions.restore_plans(frame).collect(), "step", "id")
    assert got == {name: steps for name, steps in want.items() if steps}


def test_windows_equal_merged_ranges(histories):
    found, frame = histories
    want = {(name, *window) for name, rows in found.items() for window in windows(rows)}
    rows = log_positions.restorable_windows(frame).collect()
    assert len(rows) == len(want) and {(r["database_key"], r["from_lsn"], r["to_lsn"]) for r in rows} == want
    for row in rows:
        ends = [r["end_time"] for r in found[row["database_key"]] if r["last_lsn"] == row["to_lsn"]]
        assert row["to_time"] == min(ends)


def test_catch_up_equals_a_standby_followed_by_hand(spark, histories):
    found, frame = histories
    moments = [BASE_TIME + dt.timedelta(hours=h) for h in (-1, 3, 6, 6, 20)]
    plans = log_positions.restore_plans(frame).checkpoint()
    asked = spark.createDataFrame([("srv", m) for m in moments], SNAPSHOTS)
    standbys = log_positions.standby_positions(frame, plans, asked).checkpoint()
    rows = log_positions.catch_up_plans(frame, plans, standbys).collect()
    for moment in moments:
        want = {name: catch_up(history, moment) for name, history in found.items()}
        assert steps_of([r for r in rows if r["as_of"] == moment], "method", "id") == {n: s for n, s in want.items() if s}
    assert {r["method"] for r in rows} == {"logs", "differential", "full"}


def entry(row_id, name, command, kind="BACKUP_DATABASE"):
    end = BASE_TIME + dt.timedelta(hours=row_id)
    return ("srv", row_id, name, *[None] * 8, command, kind, end, end, 0, None, end)


def test_kinds_and_statements_come_from_the_command(spark):
    """Made-up commands: stripes, doubled marks, and words that stand in names only."""
    log = log_frame(spark, [
        entry(1, "a]DIFFERENTIAL", "BACKUP DATABASE [a]]DIFFERENTIAL] TO DISK = N'D:\\it''s\\1.bak', url='u/2.bak' WITH CHECKSUM"),
        entry(2, "a]DIFFERENTIAL", "BACKUP DATABASE [x] TO DISK = N'D:\\COPY_ONLY\\2.bak' WITH differential"),
        entry(3, "A]DIFFERENTIAL", "BACKUP LOG [x] TO DISK = 'D:\\3.trn' WITH COPY_ONLY", "backup_log"),
        entry(4, "a]DIFFERENTIAL", "BACKUP LOG [x] TO DISK = N'NUL'", "BACKUP_LOG")])
    sets = spark.createDataFrame([(1, "srv", 1, 10, 20, None), (2, "srv", 2, 25, 30, 99), (3, "srv", 2, 25, 30, 10),
                                  (4, "srv", 3, 30, 40, None), (5, "srv", 4, 40, 50, None)], BACKUP_SETS)
    backups = log_positions.with_reach(log_positions.positioned_backups(completed_backups(log), sets))
    rows = log_positions.with_statements(log_positions.restore_plans(backups), log, backups).orderBy("step").collect()
    assert [r["restore_command"] for r in rows] == [
        "RESTORE DATABASE [a]]DIFFERENTIAL] FROM DISK = N'D:\\it''s\\1.bak', URL = N'u/2.bak' WITH NORECOVERY, REPLACE;",
        "RESTORE DATABASE [a]]DIFFERENTIAL] FROM DISK = N'D:\\COPY_ONLY\\2.bak' WITH NORECOVERY;",
        "RESTORE LOG [A]]DIFFERENTIAL] FROM DISK = N'D:\\3.trn' WITH NORECOVERY;"]
    without = log_positions.positioned_backups(completed_backups(log), sets, include_copy_only=False)
    assert {r["id"] for r in without.collect()} == {1, 2}
