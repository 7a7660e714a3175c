"""Small expression helpers shared by the operators."""

from __future__ import annotations

import datetime as _dt
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ascii_lower(c) -> Column:
    """Lower-case ASCII letters only.

    Unlike ``lower``, the result has exactly as many characters as the input,
    so positions found in it are positions in the original text.
    """
    return F.translate(col(c), _UPPER, _LOWER)


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, _dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")


def hours_between(start, end) -> Column:
    """``end - start`` in hours, as a fraction; NULL when either is NULL."""
    return F.timestamp_diff("MICROSECOND", col(start), col(end)) / F.lit(3_600_000_000.0)


def sql_quote_doubled(c) -> Column:
    """Every apostrophe written twice, as the scheduler's escape macro does."""
    return F.replace(col(c), F.lit("'"), F.lit("''"))
