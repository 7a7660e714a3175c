"""Restore statements and the script layout."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from restorekit.operators.scripts import backup_files
from restorekit.operators import scripts
from restorekit.functions.script_text import legacy_datetime_text

# (command, command_type, backup_type, expected statement); the commands are
# made up for the test.
COMMANDS = {
    "full": ("BACKUP DATABASE [a] TO DISK = N'D:\\a\\FULL\\1.bak' WITH CHECKSUM", "BACKUP_DATABASE", "Full",
             "RESTORE DATABASE [a] FROM DISK = N'D:\\a\\FULL\\1.bak' WITH NORECOVERY, REPLACE;"),
    "diff": ("BACKUP DATABASE [a] TO DISK = N'D:\\a\\DIFF\\2.bak' WITH DIFFERENTIAL", "BACKUP_DATABASE", "Diff",
             "RESTORE DATABASE [a] FROM DISK = N'D:\\a\\DIFF\\2.bak' WITH NORECOVERY;"),
    "log": ("BACKUP LOG [a] TO DISK = N'D:\\a\\LOG\\3.trn' WITH CHECKSUM", "BACKUP_LOG", "Log",
            "RESTORE LOG [a] FROM DISK = N'D:\\a\\LOG\\3.trn' WITH NORECOVERY;"),
    "striped": ("BACKUP DATABASE [a] TO DISK = N'D:\\a\\FULL\\1.bak', DISK = N'E:\\a\\FULL\\2.bak'",
                "BACKUP_DATABASE", "Full",
                "RESTORE DATABASE [a] FROM DISK = N'D:\\a\\FULL\\1.bak' WITH NORECOVERY, REPLACE;"),
    "early cut": ("BACKUP DATABASE [a] TO DISK = N'D:\\x.bak\\FULL\\1.bak'", "BACKUP_DATABASE", "Full",
                  "RESTORE DATABASE [a] FROM DISK = N'D:\\x.bak' WITH NORECOVERY, REPLACE;"),
    "no extension": ("BACKUP DATABASE [a] TO DISK = N'D:\\a\\FULL\\1.dat'", "BACKUP_DATABASE", "Full",
                     "BAC' WITH NORECOVERY, REPLACE;"),
    "lower case": ("backup log [a] to disk = N'D:\\a\\log\\3.TRN'", "BACKUP_LOG", "Log",
                   "RESTORE LOG [a] FROM DISK = N'D:\\a\\log\\3.TRN' WITH NORECOVERY;"),
    "database named LOG": ("BACKUP DATABASE [LOG] TO DISK = N'D:\\LOG\\FULL\\1.bak'", "BACKUP_DATABASE", "Log",
                           "RESTORE DATABASE [LOG] FROM DISK = N'D:\\LOG\\FULL\\1.bak' WITH NORECOVERY;"),
    "non-latin name": ("BACKUP LOG [Ünïcødé日本] TO DISK = N'D:\\Ünïcødé日本\\LOG\\x.trn' WITH CHECKSUM",
                       "BACKUP_LOG", "Log",
                       "RESTORE LOG [Ünïcødé日本] FROM DISK = N'D:\\Ünïcødé日本\\LOG\\x.trn' WITH NORECOVERY;"),
}


@pytest.mark.parametrize("name", sorted(COMMANDS))
def test_restore_statement(spark, name):
    command, command_type, kind, expected = COMMANDS[name]
    df = spark.createDataFrame([(command, command_type, kind)], "command string, command_type string, backup_type string")
    got = scripts.restore_commands(df).select("restore_command").first()[0]
    assert got == expected


def _commands(spark):
    rows = [("srv0", "a", 1, "a", COMMANDS["full"][3]), ("srv0", "a", 2, "a", COMMANDS["diff"][3]),
            ("srv0", "a", 3, "a", COMMANDS["log"][3]),
            ("srv0", "b", 1, "b", "RESTORE DATABASE [b] FROM DISK = N'D:\\b\\FULL\\4.bak' WITH NORECOVERY, REPLACE;")]
    return spark.createDataFrame(rows, "server_name string, database_key string, step int, database_name string, "
                                       "restore_command string")


def _targets(spark, servers_rows, names):
    servers = spark.createDataFrame(servers_rows, "server_name string, service_name string")
    keys = spark.createDataFrame([(n,) for n in names], "server_name string")
    return scripts.script_targets(servers, keys)


GENERATED = dt.datetime(2024, 3, 31)

EXPECTED_BODY = [
    "", "", "--------a-------------",
    "RESTORE DATABASE [a] FROM DISK = N'D:\\a\\FULL\\1.bak' WITH NORECOVERY, REPLACE;",
    "RESTORE DATABASE [a] FROM DISK = N'D:\\a\\DIFF\\2.bak' WITH NORECOVERY;",
    "RESTORE LOG [a] FROM DISK = N'D:\\a\\LOG\\3.trn' WITH NORECOVERY;",
    "RESTORE DATABASE [a] WITH RECOVERY;",
    "", "", "--------b-------------",
    "RESTORE DATABASE [b] FROM DISK = N'D:\\b\\FULL\\4.bak' WITH NORECOVERY, REPLACE;",
    "RESTORE DATABASE [b] WITH RECOVERY;",
]


def _header(label):
    return ["/" + "*" * 65, f"Emergency Script Restore for {label}", "Generated Mar 31 2024 12:00:00:000AM",
            "Script does not perform a tail log backup. Dataloss may occur, use only for emergency DR.",
            "*" * 66 + "/"]


def test_script_lines_layout(spark):
    targets = _targets(spark, [("srv0", "MSSQLSERVER"), ("srv1", "REPORTS")], ["srv0", "srv1"])
    lines = scripts.script_lines(_commands(spark), targets, F.lit("2024-03-31 00:00:00").cast("timestamp_ntz"))
    got = {}
    for r in lines.collect():
        got.setdefault(r.server_name, {})[r.line_no] = (r.kind, r.line)
    srv0 = [got["srv0"][i][1] for i in sorted(got["srv0"])]
    assert sorted(got["srv0"]) == list(range(1, 18))
    assert srv0 == _header("srv0") + EXPECTED_BODY
    assert [got["srv0"][i][0] for i in (1, 6, 8, 9, 12, 17)] == ["header", "blank", "separator", "command",
                                                                  "recovery", "recovery"]
    # A server without a chain gets the header alone, labelled with its instance.
    assert [got["srv1"][i][1] for i in sorted(got["srv1"])] == _header("srv1\\REPORTS")


def test_scripts_join_lines(spark):
    targets = _targets(spark, [("srv0", "MSSQLSERVER"), ("srv1", "REPORTS")], ["srv0", "srv1"])
    docs = {r.server_name: r for r in scripts.scripts(_commands(spark), targets,
                                                      F.lit("2024-03-31 00:00:00").cast("timestamp_ntz")).collect()}
    assert docs["srv0"].script == "\r\n".join(_header("srv0") + EXPECTED_BODY)
    assert docs["srv0"].line_count == 17
    assert docs["srv1"].script == "\r\n".join(_header("srv1\\REPORTS"))
    assert docs["srv1"].line_count == 5


def test_database_scripts(spark):
    docs = {r.database_key: r for r in scripts.database_scripts(_commands(spark)).collect()}
    assert docs["b"].script == EXPECTED_BODY[-2] + "\r\n" + EXPECTED_BODY[-1]
    assert docs["a"].line_count == 4


def test_bracket_and_percent_kept_verbatim(spark):
    rows = [("srv0", "we]ird %d", 1, "We]ird %d", "RESTORE DATABASE [We]ird %d] FROM DISK = N'x.bak' WITH NORECOVERY;")]
    commands = spark.createDataFrame(rows, "server_name string, database_key string, step int, database_name string, "
                                           "restore_command string")
    targets = _targets(spark, [("srv0", "MSSQLSERVER")], ["srv0"])
    doc = scripts.scripts(commands, targets, F.lit("2024-03-31 00:00:00").cast("timestamp_ntz")).first()
    assert doc.script.endswith("--------We]ird %d-------------\r\n" + rows[0][4]
                               + "\r\nRESTORE DATABASE [We]]ird %d] WITH RECOVERY;")


@pytest.mark.parametrize("moment, text", [
    (dt.datetime(2024, 3, 31, 0, 0, 0), "Mar 31 2024 12:00:00:000AM"),
    (dt.datetime(2024, 1, 5, 3, 4, 5, 67000), "Jan  5 2024  3:04:05:067AM"),
    (dt.datetime(2024, 11, 15, 23, 59, 1, 500000), "Nov 15 2024 11:59:01:500PM"),
])
def test_header_time_format(spark, moment, text):
    df = spark.createDataFrame([(moment.isoformat(sep=" "),)], "t string")
    assert df.select(legacy_datetime_text(F.col("t").cast("timestamp_ntz"))).first()[0] == text


def test_write_and_read_back(spark, tmp_path):
    targets = _targets(spark, [("srv0", "MSSQLSERVER"), ("srv\\INST", "INST")], ["srv0", "srv\\INST"])
    generated = F.lit("2024-03-31 00:00:00").cast("timestamp_ntz")
    lines, target = scripts.script_lines(_commands(spark), targets, generated), str(tmp_path / "scripts")
    scripts.write_scripts(lines, target, "20240331_000000")
    scripts.write_scripts(lines, target, "20240401_000000")
    scripts.write_scripts(lines.where("server_name = 'srv0'"), target, "20240401_000000")
    back = {(r.server_name, r.run): r.script for r in scripts.read_scripts(spark, target).collect()}
    expected = {r.server_name: r.script for r in scripts.scripts(_commands(spark), targets, generated).collect()}
    assert set(back) == {(s, run) for s in expected for run in ("20240331_000000", "20240401_000000")}
    assert all(back[(s, run)] == expected[s] for s, run in back)
    raw = (tmp_path / "scripts" / "server_name=srv0" / "run=20240331_000000")
    assert "".join(p.read_bytes().decode() for p in raw.glob("*.txt")) == expected["srv0"] + "\r\n"


def test_a_script_keeps_its_place_when_it_is_written_again(spark, tmp_path):
    # Made-up server names with characters that folder names cannot hold as they are.
    names, target = ["srv0", "srv\\INST", "a:b=c%41 é", ""], f"file:{tmp_path}/scripts"
    place = lambda: sorted(str(p.relative_to(tmp_path)) for p in (tmp_path / "scripts").rglob("*") if p.is_file())
    for text in ("first", "second"):
        scripts.write_scripts(spark.createDataFrame([(n, i, f"{text} {i}") for n in names for i in (2, 1)], "server_name string, line_no int, line string"), target)
        assert len(place()) == len(names) and all(p.endswith("/script.txt") for p in place())
        back = {r.server_name: r.script for r in scripts.read_scripts(spark, target, runs=False).collect()}
        assert back == {n or None: f"{text} 1\r\n{text} 2" for n in names}


def test_files_of_another_name_are_replaced_too(spark, tmp_path):
    old = spark.createDataFrame([("srv0", "old"), ("srv1", "old")], "server_name string, line string")
    old.write.option("lineSep", "\r\n").partitionBy("server_name").text(str(tmp_path / "scripts"))
    new = spark.createDataFrame([("srv0", 1, "new"), ("srv2", 1, "new")], "server_name string, line_no int, line string")
    scripts.write_scripts(new, str(tmp_path / "scripts"))
    back = sorted(tuple(r) for r in scripts.read_scripts(spark, str(tmp_path / "scripts"), runs=False).collect())
    assert back == [("srv0", "new"), ("srv1", "old"), ("srv2", "new")]


def test_long_scripts_keep_their_line_order(spark, tmp_path):
    # Lines of made-up text, delivered in a mixed order.
    lines = spark.range(30_000).selectExpr("if(id % 3 = 0, 'a', 'b') as server_name", "cast((id * 7919) % 30000 as int) as line_no",
                                           "concat('line ', (id * 7919) % 30000) as line")
    scripts.write_scripts(lines.repartition(5), str(tmp_path / "long"))
    for r in scripts.read_scripts(spark, str(tmp_path / "long"), runs=False).collect():
        numbers = [int(line.split()[1]) for line in r.script.split("\r\n")]
        assert numbers == sorted(numbers) and len(numbers) in (10_000, 20_000)


def test_statements_are_read_back_from_scripts(spark):
    # A made-up name and a statement with a line break, which must not end the statement.
    rows = [("srv0", "odd ------ name", 1, "Odd ------ Name", "RESTORE DATABASE [x]\r\nFROM DISK = N'a.bak' WITH NORECOVERY, REPLACE;"),
            ("srv0", "odd ------ name", 2, "Odd ------ Name", "RESTORE LOG [x] FROM DISK = N'b.trn' WITH NORECOVERY;"),
            ("srv0", "z", 1, "z", "RESTORE DATABASE [z] FROM DISK = N'c.bak' WITH NORECOVERY, REPLACE;")]
    commands = spark.createDataFrame(rows, "server_name string, database_key string, step int, database_name string, restore_command string")
    documents = scripts.scripts(commands, _targets(spark, [("srv0", None), ("srv1", None)], ["srv0", "srv1"]),
                                F.lit("2024-03-31 00:00:00").cast("timestamp_ntz"))
    got = sorted(tuple(r) for r in scripts.script_statements(documents).collect())
    assert got == sorted((r[0], r[1], r[2], r[4]) for r in rows)


def test_backup_files_lists_stripes_in_order(spark):
    # Made-up commands: stripes, a doubled apostrophe, a URL, and a device that stores nothing.
    rows = [("s", "a", 1, 5, "BACKUP DATABASE [a] TO DISK = N'D:\\it''s\\1.bak', disk='D:\\2.bak', DISK = 'nul', URL=n'https://x/3'"),
            ("s", "a", 2, 6, "BACKUP LOG [a]")]
    chain = spark.createDataFrame(rows, "server_name string, database_key string, step int, id long, command string")
    got = [(r.id, r.file_no, r.device, r.file) for r in backup_files(chain).collect()]
    assert got == [(5, 1, "DISK", "D:\\it's\\1.bak"), (5, 2, "DISK", "D:\\2.bak"), (5, 3, "URL", "https://x/3")]
