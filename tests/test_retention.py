"""Script share inventory and retention."""

import datetime as dt

from restorekit.operators import retention

ROOT = "file:/mnt/sqlbackup/"
NOW = dt.datetime(2024, 1, 31)


def _files(spark, rows):
    return spark.createDataFrame([(ROOT + p, t, n) for p, t, n in rows],
                                 "path string, modification_time timestamp_ntz, length bigint")


ROWS = [
    ("srv0/DatabaseRestore/a.txt", dt.datetime(2024, 1, 28, 23, 59, 59), 10),
    ("srv0/DatabaseRestore/b.txt", dt.datetime(2024, 1, 29, 0, 0, 0), 20),
    ("srv0/DatabaseRestore/notes.log", dt.datetime(2024, 1, 1), 30),
    ("srv0/DatabaseRestore/old/c.txt", dt.datetime(2024, 1, 1), 40),
    ("srv0/srv0_DatabaseRestore_1.txt", dt.datetime(2024, 1, 1), 50),
    ("srv1/databaserestore/srv1_DatabaseRestore_2.TXT", dt.datetime(2024, 1, 2), 0),
    ("srv1/INST/srv1_DatabaseRestore_3.txt", dt.datetime(2024, 2, 9), 5),
]


def test_expired_in_restore_folder(spark):
    got = {r.path[len(ROOT):] for r in retention.expired_script_files(_files(spark, ROWS), ROOT, NOW).collect()}
    assert got == {"srv0/DatabaseRestore/a.txt", "srv0/DatabaseRestore/notes.log",
                   "srv1/databaserestore/srv1_DatabaseRestore_2.TXT"}


def test_expired_any_folder(spark):
    got = {r.path[len(ROOT):] for r in
           retention.expired_script_files(_files(spark, ROWS), ROOT, NOW, folder=None).collect()}
    assert "srv0/srv0_DatabaseRestore_1.txt" in got and "srv0/DatabaseRestore/old/c.txt" in got
    assert "srv0/DatabaseRestore/b.txt" not in got and "srv1/INST/srv1_DatabaseRestore_3.txt" not in got


def test_inventory_parts(spark):
    row = [r for r in retention.list_script_files(_files(spark, ROWS), ROOT).collect()
           if r.path.endswith("c.txt")][0]
    assert (row.server_folder, row.parent_folder, row.file_name) == \
        ("srv0", ROOT + "srv0/DatabaseRestore/old", "c.txt")


def test_misplaced_and_latest(spark):
    files = _files(spark, ROWS)
    misplaced = {r.path[len(ROOT):] for r in retention.misplaced_script_files(files, ROOT).collect()}
    assert misplaced == {"srv0/srv0_DatabaseRestore_1.txt", "srv1/INST/srv1_DatabaseRestore_3.txt"}
    latest = {r.server_folder: r.path[len(ROOT):] for r in retention.latest_script_file_per_server(files, ROOT).collect()}
    assert latest == {"srv0": "srv0/srv0_DatabaseRestore_1.txt", "srv1": "srv1/INST/srv1_DatabaseRestore_3.txt"}


def test_usage(spark):
    got = {r.server_folder: r for r in retention.script_file_usage(_files(spark, ROWS), ROOT, NOW).collect()}
    assert (got["srv0"].files, got["srv0"].bytes, got["srv0"].expired_files, got["srv0"].expired_bytes) == (5, 150, 2, 40)
    assert (got["srv1"].files, got["srv1"].expired_files, got["srv1"].expired_bytes) == (2, 1, 0)
