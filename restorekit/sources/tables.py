"""Load the library's tables from a folder of ``<name>.parquet`` files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from restorekit.schemas import TABLES


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` as a DataFrame.

    The library's own tables are read with their declared schema, so no
    schema-inference job runs and a file with extra or missing columns still
    reads as the expected columns.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
