"""Parquet tables that are replaced part by part, and switch to their new content at once.

A commit first writes the new content of the parts it touches into a new
folder, then one small list that names the current folders of every part: one, and
another for each time that rows were added since. Readers follow the newest list. A job killed at any point before that list is
complete leaves the table as it was, and other parts' files are never touched.

Replaced folders stay on disk, so that a running reader can finish. One job at
a time may write a table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

_LIST = "part string, folder string"


class PartTable:
    """The table under ``root``, whose rows have ``schema``. Part names may hold letters, digits, ``_``, ``-`` and ``.``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._read_last: tuple[int, dict[str, tuple[str, ...]]] = (-1, {})

    def _files(self, folder: str) -> list[str]:
        """Paths of the data files below ``folder``, from its listing alone."""
        try:
            return [unquote(f) for f in self.spark.read.schema(_LIST).parquet(folder).inputFiles()]
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return []
            raise  # a table that cannot be listed must not be taken for a new one

    def newest(self, upto: int | None = None) -> int:
        """Number of the newest commit, not above ``upto``; -1 without any."""
        numbers = (int(n) for f in self._files(f"{self.root}/commits") for n in re.findall(r"/commit=(\d+)/", f))
        return max((n for n in numbers if upto is None or n <= upto), default=-1)

    def folders(self, upto: int | None = None) -> dict[str, tuple[str, ...]]:
        """The folders of every part as of that commit."""
        number = self.newest(upto)
        if number != self._read_last[0]:
            rows = self.spark.read.schema(_LIST).parquet(f"{self.root}/commits/commit={number}").collect() if number >= 0 else []
            found: dict[str, tuple[str, ...]] = {}
            for row in rows:
                found[row.part] = (*found.get(row.part, ()), row.folder)
            self._read_last = number, found
        return dict(self._read_last[1])

    def read(self, parts: Iterable[str] | None = None, upto: int | None = None) -> DataFrame:
        """The rows of ``parts`` (by default all) as of commit ``upto`` (by default the newest)."""
        folders = self.folders(upto)
        chosen = [folder for p in (folders if parts is None else parts) for folder in folders.get(p, ())]
        if not chosen:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.root}/{folder}" for folder in chosen])

    def replace(self, rows: DataFrame, parts: Iterable[str], commit: int | None = None) -> int:
        """Make ``rows``, which name their ``part``, the whole content of ``parts``. Rows of other parts are added to those.

        Committing a number again replaces that commit, based on the one before
        it, so a repeated batch changes nothing. Returns the commit's number.
        """
        current = self.folders(None if commit is None else commit - 1)
        number = self._read_last[0] + 1 if commit is None else commit
        folder = f"parts/{uuid.uuid4().hex}"
        rows.write.partitionBy("part").parquet(f"{self.root}/{folder}")
        written = {part for f in self._files(f"{self.root}/{folder}") for part in re.findall(r"/part=([^/]+)/", f)}
        kept = {part: place for part, place in current.items() if part not in set(parts)}
        kept |= {part: (*kept.get(part, ()), f"{folder}/part={part}") for part in sorted(written)}
        pairs = [(part, place) for part, places in kept.items() for place in places]
        names = pa.table({name: pa.array([pair[i] for pair in pairs], pa.string()) for i, name in enumerate(("part", "folder"))})
        (self.spark.createDataFrame(names).coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/commits/commit={number}"))
        self._read_last = number, kept
        return number
