"""Shared fixtures: one local Spark session and the test-data folder."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from restorekit.schemas import COMMAND_LOG
from restorekit.session import build_session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", app_name="restorekit-tests",
                            conf={"spark.sql.shuffle.partitions": "4"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    yield session
    session.stop()


# Commands below are made up for the tests: short histories written as
# letters become log rows.  F full, D diff, L log, Fc / Lc copy-only full /
# log, U a backup to an unknown folder, X a non-backup command.  Suffix '!'
# is a failure, '?' an unfinished run, '~' a NULL error number.
_FOLDERS = {"F": "FULL", "D": "DIFF", "L": "LOG", "Fc": "FULL_COPY_ONLY", "Lc": "LOG_COPY_ONLY", "U": "ADHOC"}
BASE_TIME = dt.datetime(2024, 1, 1)


def backup_command(code: str, database: str, row_id: int) -> tuple[str, str]:
    if code == "X":
        return f"ALTER INDEX ALL ON [{database}].[dbo].[t] REBUILD", "ALTER_INDEX"
    folder = _FOLDERS[code]
    is_log = folder.startswith("LOG")
    ext = "trn" if is_log else "bak"
    verb = "BACKUP LOG" if is_log else "BACKUP DATABASE"
    options = " WITH DIFFERENTIAL" if code == "D" else " WITH CHECKSUM"
    path = f"D:\\Backup\\srv\\{database}\\{folder}\\{database}_{row_id}.{ext}"
    return f"{verb} [{database}] TO DISK = N'{path}'{options}", ("BACKUP_LOG" if is_log else "BACKUP_DATABASE")


def history_rows(history: str, database: str = "a", server: str = "srv0", first_id: int = 1,
                 reverse_times: bool = False) -> list[tuple]:
    """Log rows (in COMMAND_LOG column order) for a history like ``"F L D? L"``."""
    rows = []
    codes = history.split()
    for i, token in enumerate(codes):
        row_id = first_id + i
        code = token.rstrip("!?~")
        outcome = token[len(code):]
        command, command_type = backup_command(code, database, row_id)
        minute = (len(codes) - i) if reverse_times else i
        start = BASE_TIME + dt.timedelta(hours=minute)
        end = None if outcome == "?" else start + dt.timedelta(minutes=5)
        error = {"": 0, "!": 1, "?": None, "~": None}[outcome]
        exported = start + dt.timedelta(minutes=10)
        rows.append((server, row_id, database, None, None, None, None, None, None, None, None,
                     command, command_type, start, end, error, None, exported))
    return rows


def log_frame(spark, rows):
    return spark.createDataFrame(rows, COMMAND_LOG)
