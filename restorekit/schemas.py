"""Declared schemas of the library's inputs.

Streaming reads and CSV/JSON reads always use these, never inference.
"""

from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


COMMAND_LOG = _schema(
    ("server_name", StringType()),
    ("id", LongType()),
    ("database_name", StringType()),
    ("schema_name", StringType()),
    ("object_name", StringType()),
    ("object_type", StringType()),
    ("index_name", StringType()),
    ("index_type", IntegerType()),
    ("statistics_name", StringType()),
    ("partition_number", IntegerType()),
    ("extended_info", StringType()),
    ("command", StringType()),
    ("command_type", StringType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("error_number", IntegerType()),
    ("error_message", StringType()),
    ("exported_at", TimestampNTZType()),
)

SERVERS = _schema(
    ("server_name", StringType()),
    ("computer_name", StringType()),
    ("service_name", StringType()),
    ("default_backup_dir", StringType()),
    ("error_log_dir", StringType()),
    ("product_version", StringType()),
    ("platform", StringType()),
)

JOBS = _schema(
    ("job_id", StringType()),
    ("server_name", StringType()),
    ("job_name", StringType()),
    ("enabled", BooleanType()),
    ("category_name", StringType()),
    ("date_created", TimestampNTZType()),
    ("description", StringType()),
)

JOB_STEPS = _schema(
    ("job_id", StringType()),
    ("step_id", IntegerType()),
    ("server_name", StringType()),
    ("step_name", StringType()),
    ("subsystem", StringType()),
    ("database_name", StringType()),
    ("command", StringType()),
)

SCRIPT_FILES = _schema(
    ("path", StringType()),
    ("modification_time", TimestampNTZType()),
    ("length", LongType()),
)

SNAPSHOTS = _schema(
    ("server_name", StringType()),
    ("as_of", TimestampNTZType()),
)

JOB_RUNS = _schema(
    ("run_id", LongType()),
    ("job_id", StringType()),
    ("started_at", TimestampNTZType()),
    ("ended_at", TimestampNTZType()),
    ("status", StringType()),
)

BACKUP_SETS = _schema(
    ("backup_set_id", LongType()),
    ("server_name", StringType()),
    ("log_id", LongType()),
    ("first_lsn", LongType()),
    ("last_lsn", LongType()),
    ("base_lsn", LongType()),
)

TABLES = {
    "command_log": COMMAND_LOG,
    "servers": SERVERS,
    "jobs": JOBS,
    "job_steps": JOB_STEPS,
    "script_files": SCRIPT_FILES,
    "snapshots": SNAPSHOTS,
    "job_runs": JOB_RUNS,
    "backup_sets": BACKUP_SETS,
}
