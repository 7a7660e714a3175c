"""Text of the emergency restore script: header, separators, time stamp."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from restorekit.functions.common import col

# Lines joined with carriage return plus line feed, as the script files use.
CRLF = "\r\n"

# Header block, fixed text: opening rule ('/' then 65 '*'), the server label
# prefix, the generation-time prefix, the warning line, and the closing rule
# (66 '*' then '/').
HEADER_OPEN = "/" + "*" * 65
HEADER_LABEL_PREFIX = "Emergency Script Restore for "
HEADER_TIME_PREFIX = "Generated "
HEADER_WARNING = ("Script does not perform a tail log backup. Dataloss may occur, "
                  "use only for emergency DR.")
HEADER_CLOSE = "*" * 66 + "/"

# A database's block opens with 8 dashes, its name, then 13 dashes.
SEPARATOR_LEFT = "-" * 8
SEPARATOR_RIGHT = "-" * 13

DEFAULT_SERVICE = "MSSQLSERVER"


def server_label(server_name="server_name", service_name="service_name") -> Column:
    """Server name, plus ``\\`` and the instance name for a named instance."""
    service = col(service_name)
    named = service.isNotNull() & (F.upper(service) != F.lit(DEFAULT_SERVICE))
    return F.when(named, F.concat(col(server_name), F.lit("\\"), service)).otherwise(col(server_name))


def legacy_datetime_text(ts) -> Column:
    """Time as ``Mon dd yyyy hh:mi:ss:mmmAM`` with the day and the 12-hour
    hour padded with a space to two characters, e.g.
    ``Jan  5 2024  3:04:05:067AM``."""
    t = col(ts)
    return F.concat(
        F.date_format(t, "MMM"), F.lit(" "),
        F.lpad(F.date_format(t, "d"), 2, " "), F.lit(" "),
        F.date_format(t, "yyyy"), F.lit(" "),
        F.lpad(F.date_format(t, "h:mm:ss:SSSa"), 14, " "))


def header_lines(label, generated_at) -> Column:
    """The five header lines as an array, in order."""
    return F.array(
        F.lit(HEADER_OPEN),
        F.concat(F.lit(HEADER_LABEL_PREFIX), col(label)),
        F.concat(F.lit(HEADER_TIME_PREFIX), legacy_datetime_text(generated_at)),
        F.lit(HEADER_WARNING),
        F.lit(HEADER_CLOSE),
    )


def separator_line(name="database_name") -> Column:
    return F.concat(F.lit(SEPARATOR_LEFT), col(name), F.lit(SEPARATOR_RIGHT))


def join_ordered(pairs, sep: str = CRLF) -> Column:
    """Join the text of an array of ``(order, text)`` structs in order."""
    return F.array_join(F.transform(F.array_sort(col(pairs)), lambda p: p.getField("text")), sep)
