"""Path rules: backup directory arguments, script path templates, share
paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restorekit.functions.common import col, sql_quote_doubled

# Where each backup job's script goes.
BACKUP_DIR = "Backup_Dir"
ERROR_LOG = "Error_Log"

# File-name template of a script written beside the backups or to a custom
# folder, and the template used in the error-log folder.  Tokens in braces
# are filled per run.
SCRIPT_FILE = "{SRVR}_DatabaseRestore_{STRTDT}_{STRTTM}.txt"
ERROR_LOG_TEMPLATE = "{SQLLOGDIR}\\DatabaseRestore_{SRVR}_{STRTDT}_{STRTTM}.txt"
SERVER_SUBFOLDER = "\\{SRVR}\\"

# `@Directory = ` then either N'text (up to an apostrophe or comma) or NULL.
DIRECTORY_PATTERN = r"(?i)@Directory = (?:N?'([^',]*)|(NULL)\b)"


def directory_argument(command="command") -> tuple[Column, Column]:
    """``(backup_dir, dir_status)`` read from a backup step's command.

    ``explicit`` with the text when a quoted directory is given; ``default``
    when the argument is ``NULL`` (with NULL) or an empty text; ``missing``
    when there is no such argument.  A comma list yields its first entry.
    """
    text = col(command)
    found = F.coalesce(text.rlike(DIRECTORY_PATTERN), F.lit(False))
    quoted = F.regexp_extract(text, DIRECTORY_PATTERN, 1)
    is_null_word = F.regexp_extract(text, DIRECTORY_PATTERN, 2) != F.lit("")
    explicit = found & ~is_null_word & (quoted != F.lit(""))
    status = (F.when(~found, F.lit("missing"))
              .when(explicit, F.lit("explicit"))
              .otherwise(F.lit("default")))
    return F.when(found & ~is_null_word, quoted), status


def folder_template(folder) -> Column:
    """``folder\\{SRVR}\\{SRVR}_DatabaseRestore_{STRTDT}_{STRTTM}.txt``."""
    return F.concat(col(folder), F.lit(SERVER_SUBFOLDER + SCRIPT_FILE))


def normalize_backslashes(path) -> Column:
    """Halve doubled backslashes in one left-to-right pass, keeping a
    leading ``\\\\`` network-share prefix."""
    p = col(path)
    halved = F.replace(p, F.lit("\\\\"), F.lit("\\"))
    return F.when(F.startswith(p, F.lit("\\\\")), F.concat(F.lit("\\"), halved)).otherwise(halved)


def expand_tokens(template, server_name, error_log_dir, run_date: str, run_time: str) -> Column:
    """Fill ``{SRVR}``, ``{SQLLOGDIR}``, ``{STRTDT}``, ``{STRTTM}``.

    Server values have their apostrophes doubled.  The result is NULL when
    the template is NULL or it needs a server value that is unknown.
    """
    t = col(template)
    needs_log_dir = F.coalesce(t.contains("{SQLLOGDIR}"), F.lit(False))
    filled = F.replace(t, F.lit("{SRVR}"), sql_quote_doubled(server_name))
    filled = F.replace(filled, F.lit("{SQLLOGDIR}"),
                       F.coalesce(sql_quote_doubled(error_log_dir), F.lit("")))
    filled = F.replace(filled, F.lit("{STRTDT}"), F.lit(run_date))
    filled = F.replace(filled, F.lit("{STRTTM}"), F.lit(run_time))
    unknown = col(server_name).isNull() | (needs_log_dir & col(error_log_dir).isNull())
    return F.when(~unknown, filled)


def scheduler_tokens(template) -> Column:
    """``{NAME}`` tokens written as the scheduler's ``$(ESCAPE_SQUOTE(NAME))``."""
    return F.regexp_replace(col(template), F.lit(r"\{(\w+)\}"), F.lit(r"\$(ESCAPE_SQUOTE($1))"))


def share_parts(path, root: str) -> dict[str, Column]:
    """Pieces of a file path under a share root.

    ``server_folder`` is the first segment after the root, ``parent_folder``
    the path up to its last ``/``, ``file_name`` the text after it, and
    ``depth`` the number of segments after the root (1 for a file directly
    in the server folder).
    """
    p = col(path)
    under = F.startswith(p, F.lit(root))
    rel = F.when(under, F.substring(p, len(root) + 1, 1 << 30))
    segments = F.split(rel, "/")
    return {
        "server_folder": F.when(under, F.get(segments, 0)),
        "parent_folder": F.regexp_extract(p, r"^(.*)/[^/]*$", 1),
        "file_name": F.regexp_extract(p, r"([^/]*)$", 1),
        "depth": F.size(segments) - F.lit(1),
        "second_segment": F.get(segments, 1),
    }

