"""Rules that read a backup log row: is it a completed backup, which kind of
backup does its folder say it is, where does its first file name end, and
what restore statement does it turn into."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restorekit.functions.common import ascii_lower, col

BACKUP_COMMAND_TYPES = ("BACKUP_LOG", "BACKUP_DATABASE")

FULL, DIFF, LOG = "Full", "Diff", "Log"
TYPE_ORDER = {FULL: 1, DIFF: 2, LOG: 3}


def is_backup_command(command_type="command_type") -> Column:
    """Command type is a database or log backup, ignoring case."""
    return F.upper(col(command_type)).isin(*BACKUP_COMMAND_TYPES)


def is_completed_backup() -> Column:
    """A finished, successful backup of a named database.

    A NULL error number counts as a failure and a NULL database name cannot
    be restored, so both are excluded.
    """
    return (is_backup_command()
            & F.col("end_time").isNotNull()
            & F.coalesce(F.col("error_number") == 0, F.lit(False))
            & F.col("database_name").isNotNull())


def _folder_like(text: Column, folder_pattern: str) -> Column:
    # '!' is the escape character so the backslashes of the folder names are
    # literal; '_' stands for any one character.
    return F.like(text, F.lit(f"%\\{folder_pattern}\\%"), F.lit("!"))


def backup_type(command="command", include_copy_only: bool = True) -> Column:
    """Backup kind from the folder named in the command; first match wins.

    Folder tests, ignoring case: ``\\LOG\\`` (Log), ``\\LOG_COPY_ONLY\\``
    (Log), ``\\DIFF\\`` (Diff), ``\\FULL\\`` (Full), ``\\FULL_COPY_ONLY\\``
    (Full), where ``_`` is any one character.  The two copy-only tests apply
    only when ``include_copy_only`` is set.  Anything else is NULL: a
    forward-slash path or a URL names no folder the rule can read.
    """
    text = ascii_lower(command)
    tests = [(text.contains("\\log\\"), LOG)]
    if include_copy_only:
        tests.append((_folder_like(text, "log_copy_only"), LOG))
    tests.append((text.contains("\\diff\\"), DIFF))
    tests.append((text.contains("\\full\\"), FULL))
    if include_copy_only:
        tests.append((_folder_like(text, "full_copy_only"), FULL))
    expr = None
    for test, kind in tests:
        expr = F.when(test, F.lit(kind)) if expr is None else expr.when(test, F.lit(kind))
    return expr


def backup_type_order(kind="backup_type") -> Column:
    """1 for Full, 2 for Diff, 3 for Log, else NULL."""
    k = col(kind)
    return (F.when(k == FULL, F.lit(1)).when(k == DIFF, F.lit(2))
            .when(k == LOG, F.lit(3)).cast("int"))


def full_matched_copy_only_only(command="command") -> Column:
    """True when a Full-typed command reached Full only through the
    copy-only folder test, i.e. it names no plain ``\\FULL\\`` folder."""
    return ~ascii_lower(command).contains("\\full\\")


def file_char(command="command", command_type="command_type") -> Column:
    """1-based character position of the first ``.trn`` (log backups) or
    ``.bak`` (database backups), ignoring case; 0 when absent."""
    text = ascii_lower(command)
    kind = F.upper(col(command_type))
    return (F.when(kind == "BACKUP_LOG", F.instr(text, ".trn"))
            .when(kind == "BACKUP_DATABASE", F.instr(text, ".bak"))
            .otherwise(F.lit(0))).cast("int")


def restore_command(command="command", position="file_char", kind="backup_type") -> Column:
    """The restore statement for one backup.

    The command is cut three characters after the first file extension, so
    only the first device of a striped backup survives and all backup
    options are dropped.  ``BACKUP LOG``, ``BACKUP DATABASE`` and ``TO DISK``
    are then rewritten, ignoring case and wherever they occur, and the
    statement ends ``' WITH NORECOVERY`` plus ``, REPLACE;`` for a full
    backup or ``;`` otherwise.
    """
    cut = F.left(col(command), col(position) + F.lit(3))
    for old, new in (("BACKUP LOG", "RESTORE LOG"),
                     ("BACKUP DATABASE", "RESTORE DATABASE"),
                     ("TO DISK", "FROM DISK")):
        cut = F.regexp_replace(cut, F.lit(f"(?i){old}"), F.lit(new))
    tail = F.when(col(kind) == FULL, F.lit(", REPLACE;")).otherwise(F.lit(";"))
    return F.concat(cut, F.lit("' WITH NORECOVERY"), tail)


def device_count(command="command") -> Column:
    """How many times ``DISK`` followed by optional spaces and ``=`` occurs,
    ignoring case: the number of files a backup was striped over."""
    return F.regexp_count(col(command), F.lit("(?i)DISK *=")).cast("int")


def recovery_statement(name="database_name") -> Column:
    """``RESTORE DATABASE [name] WITH RECOVERY;`` with ``]`` doubled."""
    return F.concat(F.lit("RESTORE DATABASE ["), F.replace(col(name), F.lit("]"), F.lit("]]")),
                    F.lit("] WITH RECOVERY;"))
