"""Reading log exports and building the clean fleet log table.

Exports may come as Parquet, CSV or JSON, with this library's column names
or the log's original ones (``ID``, ``DatabaseName``, ``CommandType``, ...).
They are conformed to :data:`restorekit.schemas.COMMAND_LOG`.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from restorekit.operators.entries import current_entries
from restorekit.schemas import COMMAND_LOG

# Column names of the original single-server log, which exports may keep.
ORIGINAL_NAMES = {
    "ID": "id", "DatabaseName": "database_name", "SchemaName": "schema_name",
    "ObjectName": "object_name", "ObjectType": "object_type", "IndexName": "index_name",
    "IndexType": "index_type", "StatisticsName": "statistics_name",
    "PartitionNumber": "partition_number", "ExtendedInfo": "extended_info",
    "Command": "command", "CommandType": "command_type", "StartTime": "start_time",
    "EndTime": "end_time", "ErrorNumber": "error_number", "ErrorMessage": "error_message",
}


# Ordinary CSV: quotes are doubled inside quoted values, which may hold line
# breaks (all are read as "\n").  A malformed row fails the read rather than losing its id.  Such a
# file is read by one task, so large exports should come as several files.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST"}


def _snake(name: str) -> str:
    if name in ORIGINAL_NAMES:
        return ORIGINAL_NAMES[name]
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()


def export_schema(columns: list[str]) -> StructType:
    """The declared schema for an export whose header uses ``columns``
    (library or original names), typed as the log's columns."""
    by_name = {f.name: f for f in COMMAND_LOG.fields}
    fields = []
    for c in columns:
        target = by_name.get(_snake(c))
        if target is None:
            raise ValueError(f"unknown log column {c!r}")
        fields.append(target.__class__(c, target.dataType, True))
    return StructType(fields)


def conform_command_log(df: DataFrame, server_name: str | None = None) -> DataFrame:
    """Rename and cast to the log's schema; missing columns become NULL.

    ``server_name`` labels a single-server export that has no such column.
    Without an ``exported_at`` column the file's modification time stands
    in for it, so later exports still win.
    """
    renamed = {(_snake(c)): c for c in df.columns}
    out = []
    for field in COMMAND_LOG.fields:
        if field.name in renamed:
            out.append(F.col(f"`{renamed[field.name]}`").cast(field.dataType).alias(field.name))
        elif field.name == "server_name" and server_name is not None:
            out.append(F.lit(server_name).alias("server_name"))
        elif field.name == "exported_at":
            out.append(F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("exported_at"))
        else:
            out.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_command_log(spark: SparkSession, path: str, format: str = "parquet",
                     columns: list[str] | None = None, server_name: str | None = None,
                     options: dict[str, str] | None = None) -> DataFrame:
    """Read log exports with a declared schema and conform them.

    ``columns`` names the export's columns in file order (required for CSV
    and JSON, whose schema is never inferred); Parquet carries its own.
    """
    reader = spark.read.format(format).options(**{**(CSV_OPTIONS if format == "csv" else {}), **(options or {})})
    if format != "parquet":
        if columns is None:
            raise ValueError("declare the export's columns for CSV or JSON input")
        reader = reader.schema(export_schema(columns))
    return conform_command_log(reader.load(path), server_name)


def ingest_command_log(log: DataFrame) -> DataFrame:
    """The clean fleet log: one row per ``(server_name, id)``, equal to its
    latest exported version, NULLs kept."""
    return current_entries(log, [f.name for f in COMMAND_LOG.fields]).select(*COMMAND_LOG.fieldNames())
