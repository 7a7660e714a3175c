"""Listing the restore-script share."""

from __future__ import annotations

from collections.abc import Iterator
from fnmatch import fnmatchcase
from urllib.parse import quote

import pandas as pd
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _resolve(root: str) -> tuple[FileSystem, str, str]:
    """File system, path in it, and what stands before such a path in an address.

    ``root`` is taken as Spark takes it: no character in it is encoded.
    """
    scheme, colon, path = root.partition(":")
    if not colon or "/" in scheme or scheme == "file":
        return LocalFileSystem(), "/" + (path if scheme == "file" else root).strip("/"), "file:"
    system, path = FileSystem.from_uri(quote(root.rstrip("/"), safe=":/@"))
    return system, path, root[:root.index(path)]


def share_address(root: str) -> str:
    """``root`` as it stands at the beginning of the paths that :func:`list_share` gives."""
    _, path, prefix = _resolve(root)
    return prefix + path.rstrip("/") + "/"


def _entries(system: FileSystem, folder: str, recursive: bool) -> list[FileInfo]:
    return system.get_file_info(FileSelector(folder, recursive=recursive))


def list_share(spark: SparkSession, root: str, pattern: str | None = None) -> DataFrame:
    """``(path, modification_time, length)`` of every file under ``root``.

    Empty files and names that start with ``_`` or ``.``, which Spark's own
    readers leave out, are listed too.  Each server's folder is listed by a task
    of its own.  ``pattern`` selects file names.
    """
    system, path, prefix = _resolve(root)
    folders = [(entry.path, True) for entry in _entries(system, path, recursive=False) if entry.type == FileType.Directory]

    def listing(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for folder, recursive in zip(batch["folder"], batch["recursive"], strict=True):
                files = [(prefix + entry.path, pd.Timestamp(entry.mtime).tz_convert("UTC"), entry.size)
                         for entry in _entries(system, folder, recursive)
                         if entry.type != FileType.Directory and (pattern is None or fnmatchcase(entry.base_name, pattern))]
                if files:
                    yield pd.DataFrame(files, columns=["path", "modification_time", "length"])

    tasks = spark.createDataFrame([(path, False), *folders], "folder string, recursive boolean")
    return (tasks.repartition(len(folders) + 1).mapInPandas(listing, "path string, modification_time timestamp, length long")
            .withColumn("modification_time", F.col("modification_time").cast("timestamp_ntz")))
