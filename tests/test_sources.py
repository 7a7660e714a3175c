"""Readers: log exports in several formats, the share listing, the clean
log table."""

import csv
import datetime as dt
import os

from restorekit.operators.entries import current_entries
from restorekit.plans.queries import write_cleanup_list
from restorekit.schemas import COMMAND_LOG
from restorekit.sources import command_log as cl
from restorekit.sources.script_share import list_share
from restorekit.streaming.log_ingest import load_exports
from tests.conftest import history_rows, log_frame

ORIGINAL = ["ID", "DatabaseName", "Command", "CommandType", "StartTime", "EndTime", "ErrorNumber", "exported_at"]


def _original_frame(spark):
    rows = history_rows("F L")
    data = [(r[1], r[2], r[11], r[12], r[13], r[14], r[15], r[17]) for r in rows]
    return spark.createDataFrame(data, cl.export_schema(ORIGINAL)), rows


def test_csv_with_original_names(spark, tmp_path):
    df, rows = _original_frame(spark)
    path = str(tmp_path / "csv")
    df.write.option("header", "true").csv(path)
    log = cl.read_command_log(spark, path, format="csv", columns=ORIGINAL, server_name="srv0")
    got = sorted((r.server_name, r.id, r.command, r.end_time) for r in log.collect())
    assert got == sorted((r[0], r[1], r[11], r[14]) for r in rows)
    assert [(f.name, f.dataType) for f in log.schema] == [(f.name, f.dataType) for f in COMMAND_LOG]


def test_json_with_original_names(spark, tmp_path):
    df, rows = _original_frame(spark)
    path = str(tmp_path / "json")
    df.write.json(path)
    log = cl.read_command_log(spark, path, format="json", columns=ORIGINAL, server_name="srv0")
    assert sorted(r.id for r in log.collect()) == [1, 2]


def test_parquet_without_export_time_uses_file_time(spark, tmp_path):
    df, _ = _original_frame(spark)
    path = str(tmp_path / "pq")
    df.drop("exported_at").write.parquet(path)
    log = cl.read_command_log(spark, path, server_name="srv0")
    assert all(r.exported_at is not None for r in log.collect())


def test_loading_again_or_in_parts_keeps_every_entry(spark, tmp_path):
    rows, target = history_rows("F L L"), str(tmp_path / "fleet")
    first = sorted(map(repr, load_exports(spark, log_frame(spark, rows + rows), target).collect()))
    assert len(first) == 3
    for part in (rows, rows[1:2]):
        assert sorted(map(repr, load_exports(spark, log_frame(spark, part), target).collect())) == first
    later = history_rows("F L L L")[3:]
    assert load_exports(spark, log_frame(spark, later), target).count() == 4


def test_ordinary_csv_keeps_paths_quotes_and_line_breaks(spark, tmp_path):
    # A made-up command with everything that a careless reader damages.
    command = 'BACKUP LOG [a "b"]\nTO DISK = N\'\\\\nas\\b\\LOG\\a.trn\''
    with open(tmp_path / "log.csv", "w", newline="") as out:
        csv.writer(out).writerows([["ID", "Command"], [7, command], [8, "x"]])
    log = cl.read_command_log(spark, str(tmp_path / "log.csv"), format="csv", columns=["ID", "Command"], server_name="s")
    assert {r.id: r.command for r in log.collect()} == {7: command, 8: "x"}


def test_list_share_reads_metadata(spark, tmp_path):
    root = tmp_path / "share"
    (root / "srv0" / "DatabaseRestore").mkdir(parents=True)
    (root / "srv0" / "DatabaseRestore" / "a.txt").write_text("abc")
    (root / "srv0" / "srv0_DatabaseRestore_1.txt").write_text("hello")
    when = dt.datetime(2024, 1, 2, 3, 4, 5).timestamp()
    os.utime(root / "srv0" / "DatabaseRestore" / "a.txt", (when, when))
    (root / "_empty.txt").touch()
    (root / "srv0" / ".hidden").write_text("x")
    got = {r.path.rsplit("/", 1)[-1]: r for r in list_share(spark, str(root)).collect()}
    assert set(got) == {"a.txt", "srv0_DatabaseRestore_1.txt", "_empty.txt", ".hidden"}
    assert got["a.txt"].path == f"file:{root}/srv0/DatabaseRestore/a.txt" and got["_empty.txt"].length == 0
    assert list_share(spark, f"file:{root}", "*_1.txt").count() == 1
    assert got["a.txt"].length == 3 and got["srv0_DatabaseRestore_1.txt"].length == 5
    expected = dt.datetime.fromtimestamp(when, dt.timezone.utc).replace(tzinfo=None)
    assert got["a.txt"].modification_time == expected


def test_current_entries_ties_resolve_to_the_most_finished(spark):
    rows = history_rows("L")
    unfinished = list(rows[0])
    unfinished[14] = None                             # same export time, no end time
    for order in ([tuple(unfinished), rows[0]], [rows[0], tuple(unfinished)]):
        got = current_entries(log_frame(spark, order)).first()
        assert got.end_time == rows[0][14]


def test_folders_of_any_name_are_listed(spark, tmp_path):
    share = tmp_path / "a share"
    names = ["plain", "with space", "ümlaut", "x#y", "50%20off", "q?"]
    for name in names:
        (share / name / "DatabaseRestore").mkdir(parents=True)
        (share / name / "DatabaseRestore" / f"{name} 1.txt").write_text(name)
    for root in (str(share), f"file:{share}", f"file://{share}/"):
        got = {r.path: r.length for r in list_share(spark, root).collect()}
        assert got == {f"file:{share}/{name}/DatabaseRestore/{name} 1.txt": len(name.encode()) for name in names}


def test_cleanup_list_names_expired_scripts_and_deletes_nothing(spark, tmp_path):
    now = dt.datetime(2024, 3, 31)
    files = {name: tmp_path / "share" / "srv 0" / "DatabaseRestore" / name for name in ("srv 0_old.txt", "srv 0_new.txt")}
    for days, path in zip((5, 1), files.values(), strict=True):
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("x")
        written = (now - dt.timedelta(days=days)).replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (written, written))
    listed = write_cleanup_list(spark, str(tmp_path / "share"), str(tmp_path / "expired"), now)
    assert [r.path for r in listed.collect()] == [f"file:{files['srv 0_old.txt']}"]
    assert all(path.exists() for path in files.values())
