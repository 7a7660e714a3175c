"""Backup step directories and script locations."""

import datetime as dt

import pytest

from restorekit.operators import locations

# Step commands are made up for the test.
STEP_CASES = {
    "P1": ("@Directory = N'D:\\B', @BackupType = 'FULL'", "D:\\B", "explicit", "D:\\B\\srv0"),
    "P2": ("@Directory = N'D:\\B\\', @BackupType = 'FULL'", "D:\\B\\", "explicit", "D:\\B\\srv0"),
    "P3": ("@Directory = N'\\\\nas\\b\\', @BackupType = 'FULL'", "\\\\nas\\b\\", "explicit", "\\\\nas\\b\\srv0"),
    "P4": ("@Directory = NULL, @BackupType = 'FULL'", None, "default", "C:\\Default\\srv0"),
    "P5": ("@Directory = 'E:\\a,F:\\b', @BackupType = 'FULL'", "E:\\a", "explicit", "E:\\a\\srv0"),
    "P6": ("@Directory = N'D:\\SAN', @BackupType = 'FULL'", "D:\\SAN", "explicit", "D:\\SAN\\srv0"),
    "P7": ("@Directory = N'D:\\B'", "D:\\B", "explicit", "D:\\B\\srv0"),
    "P8": ("@LogToTable = 'Y', @BackupType = 'FULL'", None, "missing", None),
    "empty": ("@Directory = N'', @LogToTable = 'Y'", "", "default", "C:\\Default\\srv0"),
    "lower case": ("@directory = n'D:\\low', @x = 1", "D:\\low", "explicit", "D:\\low\\srv0"),
}
FILE = "srv0_DatabaseRestore_20240131_000000.txt"
RUN = dt.datetime(2024, 1, 31)


def _steps(spark, cases):
    jobs = spark.createDataFrame([(f"J{i}", "srv0", f"job {i}") for i in range(len(cases))],
                                 "job_id string, server_name string, job_name string")
    steps = spark.createDataFrame(
        [(f"J{i}", 1, "srv0", "DatabaseBackup - USER_DATABASES - FULL", "EXECUTE [dbo].[DatabaseBackup] " + c)
         for i, c in enumerate(cases)],
        "job_id string, step_id int, server_name string, step_name string, command string")
    return locations.backup_job_steps(jobs, steps)


def _servers(spark):
    return spark.createDataFrame([("srv0", "MSSQLSERVER", "C:\\Default", "C:\\Logs")],
                                 "server_name string, service_name string, default_backup_dir string, "
                                 "error_log_dir string")


def _resolve(spark, cases, script_dir):
    dirs = locations.backup_step_directories(_steps(spark, cases))
    templates = locations.script_path_templates(dirs, _servers(spark), script_dir)
    normalized = locations.normalized_script_paths(templates)
    located = locations.locate_script_outputs(normalized, _servers(spark), RUN)
    return {r.job_id: r for r in located.collect()}


@pytest.mark.parametrize("name", sorted(STEP_CASES))
def test_backup_dir_mode(spark, name):
    command, backup_dir, status, folder = STEP_CASES[name]
    row = _resolve(spark, [command], "Backup_Dir")["J0"]
    assert (row.backup_dir, row.dir_status) == (backup_dir, status)
    assert row.path == (None if folder is None else folder + "\\" + FILE)


def test_error_log_mode(spark):
    got = _resolve(spark, [c for c, *_ in STEP_CASES.values()], "Error_Log")
    assert {r.path for r in got.values()} == {"C:\\Logs\\DatabaseRestore_srv0_20240131_000000.txt"}


def test_custom_folder(spark):
    got = _resolve(spark, [STEP_CASES["P1"][0]], "C:\\")
    assert got["J0"].path == "C:\\srv0\\" + FILE


@pytest.mark.parametrize("bad", ["", None])
def test_empty_script_dir_rejected(spark, bad):
    dirs = locations.backup_step_directories(_steps(spark, [STEP_CASES["P1"][0]]))
    with pytest.raises(ValueError):
        locations.script_path_templates(dirs, _servers(spark), bad)


def test_step_name_filter_and_job_join(spark):
    jobs = spark.createDataFrame([("J1", "srv0", "backup"), ("J2", "srv0", "other")],
                                 "job_id string, server_name string, job_name string")
    steps = spark.createDataFrame([
        ("J1", 1, "srv0", "DatabaseBackup - USER_DATABASES - FULL", "x"),
        ("J1", 2, "srv0", "databasebackup - SYSTEM_DATABASES - FULL", "x"),
        ("J1", 3, "srv0", "DatabaseBackup-NoSpace", "x"),
        ("J2", 1, "srv9", "DatabaseBackup - USER_DATABASES - LOG", "x"),
    ], "job_id string, step_id int, server_name string, step_name string, command string")
    got = sorted((r.job_id, r.step_id, r.job_name) for r in locations.backup_job_steps(jobs, steps).collect())
    assert got == [("J1", 1, "backup"), ("J1", 2, "backup")]


def test_unresolved_reasons(spark):
    jobs = spark.createDataFrame([("J1", "srv0", "a"), ("J2", "srvX", "b"), ("J3", "srv1", "c")],
                                 "job_id string, server_name string, job_name string")
    steps = spark.createDataFrame([
        ("J1", 1, "srv0", "DatabaseBackup - A", "@LogToTable = 'Y'"),
        ("J2", 1, "srvX", "DatabaseBackup - B", "@Directory = NULL, @x = 1"),
        ("J3", 1, "srv1", "DatabaseBackup - C", "@Directory = NULL, @x = 1"),
    ], "job_id string, step_id int, server_name string, step_name string, command string")
    servers = spark.createDataFrame([("srv0", "MSSQLSERVER", "C:\\D", "C:\\L"), ("srv1", "MSSQLSERVER", None, "C:\\L")],
                                    "server_name string, service_name string, default_backup_dir string, "
                                    "error_log_dir string")
    dirs = locations.backup_step_directories(locations.backup_job_steps(jobs, steps))
    templates = locations.script_path_templates(dirs, servers)
    got = {r.job_id: r.reason for r in locations.unresolved_script_locations(templates).collect()}
    assert got == {"J1": "missing", "J2": "unknown_server", "J3": "no_default_dir"}


def test_normalisation_is_one_pass(spark):
    df = spark.createDataFrame([("\\\\nas\\b\\\\{SRVR}",), ("D:\\B\\\\{SRVR}",), ("D:\\\\\\x",), (None,)], "path_template string")
    got = [r.path_template for r in locations.normalized_script_paths(df).collect()]
    assert got == ["\\\\nas\\b\\{SRVR}", "D:\\B\\{SRVR}", "D:\\\\x", None]


def test_plan_rewrites_tokens_for_the_scheduler(spark):
    dirs = locations.backup_step_directories(_steps(spark, [STEP_CASES["P1"][0]]))
    normalized = locations.normalized_script_paths(locations.script_path_templates(dirs, _servers(spark)))
    row = locations.plan_restore_job_steps(normalized).first()
    assert row.output_file_name == ("D:\\B\\$(ESCAPE_SQUOTE(SRVR))\\$(ESCAPE_SQUOTE(SRVR))_DatabaseRestore_"
                                    "$(ESCAPE_SQUOTE(STRTDT))_$(ESCAPE_SQUOTE(STRTTM)).txt")
    assert (row.step_id, row.step_name, row.subsystem, row.on_success_action, row.on_fail_action) == \
        (2, "Generate Restore Script", "CmdExec", 3, 2)


def test_quotes_in_server_values_are_doubled(spark):
    servers = spark.createDataFrame([("o'brien", "MSSQLSERVER", "C:\\D", "C:\\it's")],
                                    "server_name string, service_name string, default_backup_dir string, "
                                    "error_log_dir string")
    df = spark.createDataFrame([("o'brien", "{SQLLOGDIR}\\{SRVR}.txt")], "server_name string, path_template string")
    assert locations.locate_script_outputs(df, servers, RUN).first().path == "C:\\it''s\\o''brien.txt"
