"""Move scripts and deleted backup files on small made-up logs with results worked out by hand."""

from __future__ import annotations

import datetime as dt

from restorekit.operators import cleanups, moves
from tests.conftest import BASE_TIME, log_frame


def hour(n):
    return BASE_TIME + dt.timedelta(hours=n)


def test_only_databases_whose_tail_fits_move(spark):
    state = "server_name string, database_name string, command_type string, start_time timestamp_ntz, end_time timestamp_ntz, error_number int"
    states = spark.createDataFrame([
        ("s\\1", "a]", "BACKUP_LOG", hour(1), hour(2), 0),
        ("s\\1", "A]", "BACKUP_LOG", hour(8), hour(9), 5),       # failed, so it took no log
        ("s\\1", "b", "BACKUP_LOG", hour(1), hour(2), 0),
        ("s\\1", "b", "backup_log", hour(8), hour(9), None),     # may have taken log after the plan
        ("s\\1", "c", "BACKUP_DATABASE", hour(1), hour(2), 0),   # takes no log backups
        ("s\\1", "d", "BACKUP_LOG", hour(1), hour(2), 0),        # no plan
        ("s\\1", "e", "BACKUP_LOG", hour(1), hour(2), 0),
        ("t", "x", "BACKUP_DATABASE", hour(1), None, None)], state)
    plans = spark.createDataFrame(
        [("s\\1", key, step, name, hour(step), f"{key}{step};") for key, step, name in
         [("a]", 1, "a]"), ("a]", 2, "A]"), ("b", 1, "b"), ("b", 2, "b"), ("c", 1, "c"), ("e", 1, "e")]],
        "server_name string, database_key string, step int, database_name string, end_time timestamp_ntz, restore_command string")
    movable = moves.movable_databases(states, plans)
    lines = {}
    for row in moves.move_lines(movable, "D:\\it's\\", "now").orderBy("line_no").collect():
        lines.setdefault(row["server_name"], []).append(row["line"])
    file = "DISK = N'D:\\it''s\\s$1_TAIL_{}_now.trn' WITH NORECOVERY;"
    assert lines == {"t": [""], "s\\1": [
        "BACKUP LOG [A]]] TO " + file.format(1), "a]1;", "a]2;", "RESTORE LOG [A]]] FROM " + file.format(1),
        "RESTORE DATABASE [A]]] WITH RECOVERY;",
        "BACKUP LOG [e] TO " + file.format(2), "e1;", "RESTORE LOG [e] FROM " + file.format(2),
        "RESTORE DATABASE [e] WITH RECOVERY;"]}
    assert {r["server_name"]: r["left_out"] for r in moves.left_out(movable).collect()} == {"s\\1": ["b", "c", "d"], "t": ["x"]}


def test_first_cleanup_that_deleted_a_file(spark):
    def cleanup(row_id, start, command, error=0):
        return ("srv", row_id, None, *[None] * 8, command, "XP_DELETE_FILE", hour(start), hour(start + 1), error, None, hour(start + 1))

    log = log_frame(spark, [
        cleanup(1, 30, r"EXECUTE master.dbo.xp_delete_file 0, N'D:\B\It''s\', 'trn', '20240102', 0"),
        cleanup(2, 28, r"xp_delete_file 0,'d:/b/it''s','TRN','2024-01-01T05:00:00',1"),
        cleanup(3, 50, r"xp_delete_file 0, N'D:\B', N'bak', N'20240301', 1"),
        cleanup(4, 20, r"xp_delete_file 0, N'D:\B', N'bak', N'20240301', 1", error=7),
        cleanup(5, 20, r"xp_delete_file 1, N'D:\B', N'bak', N'20240301', 1"),
        cleanup(6, 20, r"xp_delete_file 0, N'D:\B', N'bak', N'20241301', 1"),
        cleanup(7, 50, r"xp_delete_file 0, N'D:\B', N'gz.bak', N'20240301', 1")])
    made = [(1, 4, "DISK", r"D:\b\it's\1.trn"),      # both cleanups of its folder; the second started first
            (2, 5, "DISK", r"D:\b\it's\2.trn"),      # as old as the date of cleanup 2, so only cleanup 1
            (3, 4, "DISK", r"D:\b\it's\x\3.trn"),    # one folder below: cleanup 2 only
            (4, 4, "DISK", r"D:\b\it's\x\y\4.trn"),  # two folders below
            (5, 4, "URL", r"D:\b\5.bak"), (6, 4, "DISK", r"D:\b\6bak"),
            (7, 49, "DISK", r"D:\b\7.gz.bak"),       # two cleanups at one time; the lower id counts
            (8, 50, "DISK", r"D:\b\8.bak")]          # made when the cleanup started
    files = spark.createDataFrame([("srv", "a", 1, i, 1, device, file, hour(end)) for i, end, device, file in made],
                                  "server_name string, database_key string, step int, id long, file_no int, "
                                  "device string, file string, end_time timestamp_ntz")
    rows = cleanups.deleted_files(files, cleanups.completed_cleanups(log)).collect()
    assert {r["id"]: (r["deleted_by"], r["deleted_at"]) for r in rows} == {
        1: (2, hour(28)), 2: (1, hour(30)), 3: (2, hour(28)), 7: (3, hour(50))}
