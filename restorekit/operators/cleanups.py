"""Backup files that a logged cleanup has deleted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from restorekit.operators.chain import smallest_ahead
from restorekit.operators.entries import current_entries

_TEXT = r"N?'((?:[^']++|'')*+)'"
# Kind of file (0: backups), folder, extension, date, and whether folders in the folder count.
_CLEANUP = rf"(?i)xp_delete_file *0 *, *{_TEXT} *, *{_TEXT} *, *{_TEXT} *, *([01])(?!\d)"


def _folder(path) -> Column:
    """A path for comparison: any case, one kind of slash, none at the end."""
    return F.regexp_replace(F.lower(F.replace(path, F.lit("/"), F.lit("\\"))), r"\\+$", "")


def completed_cleanups(log: DataFrame) -> DataFrame:
    """Cleanups of backup files that succeeded, with what they were told to delete.

    ``older_than`` is their date, or their start if that is earlier: no file made
    later can have been deleted.  Commands of another form, or with a date that is
    none, are left out.
    """
    finished = (current_entries(log, ["command", "command_type", "start_time", "end_time", "error_number"])
                .where((F.lower("command_type") == "xp_delete_file") & F.col("end_time").isNotNull()
                       & (F.col("error_number") == 0) & F.regexp_like("command", F.lit(_CLEANUP))))
    part = {name: F.replace(F.regexp_extract("command", _CLEANUP, i), F.lit("''"), F.lit("'"))
            for i, name in enumerate(["folder", "extension", "date", "below"], 1)}
    day = F.regexp_replace(part["date"], r"^(\d{4})(\d\d)(\d\d)$", "$1-$2-$3T00:00:00")
    date = F.when(F.regexp_like(day, F.lit(r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d$")), day).try_cast("timestamp_ntz")
    return (finished.select("server_name", "id", "start_time", _folder(part["folder"]).alias("folder"),
                            F.lower(part["extension"]).alias("extension"), date.alias("date"),
                            (part["below"] == "1").alias("below"))
            .where("date is not null").withColumn("older_than", F.least("date", "start_time")).drop("date"))


def deleted_files(files: DataFrame, cleanups: DataFrame) -> DataFrame:
    """The rows of ``files`` (with ``end_time``, when the backup ended) that a cleanup
    has deleted, and the first cleanup that did: ``deleted_by`` and ``deleted_at``.

    A file meets the cleanups of its folder, and of the folder around it, in one
    sorted pass by time, in blocks of days, so files and cleanups are never paired.
    """
    keys = ["server_name", "folder", "depth", "extension"]
    depths = F.when(F.col("below"), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    deleting = cleanups.select("server_name", "folder", F.explode(depths).alias("depth"), "extension",
                               F.col("older_than").alias("time"), F.struct("start_time", "id").alias("cleanup"))

    path = F.lower(F.replace("file", F.lit("/"), F.lit("\\")))
    parent = F.regexp_extract(path, r"(?s)^(.*)\\[^\\]*$", 1)
    around = F.regexp_extract(parent, r"(?s)^(.*)\\[^\\]*$", 1)
    name = F.split(F.regexp_extract(path, r"[^\\]*$", 0), r"\.")
    # "a.tar.gz" ends in a dot and "gz", and in a dot and "tar.gz".
    endings = F.transform(F.sequence(F.lit(2), F.size(name)),
                          lambda i: F.array_join(F.slice(name, i, F.size(name)), "."))
    places = F.array(F.struct(F.lit(0).alias("depth"), parent.alias("folder")), F.struct(F.lit(1).alias("depth"), around.alias("folder")))
    named = (files.where((F.col("device") == "DISK") & path.contains("\\") & (F.size(name) > 1))
             .select("server_name", "id", "file_no", F.col("end_time").alias("time"), F.explode(places).alias("place"),
                     endings.alias("endings"))
             .where("place.depth = 0 or place.folder <> ''")
             .select("server_name", "id", "file_no", "time", "place.*", F.explode("endings").alias("extension")))

    both = named.unionByName(deleting, allowMissingColumns=True).withColumn("day", F.to_date("time"))
    # At equal times the file comes first: a cleanup deletes only older ones.
    met = (smallest_ahead(both, keys, "day", [F.desc("time"), F.desc_nulls_last("id")], {"first": "cleanup"})
           .where("id is not null and first is not null")
           .groupBy("server_name", "id", "file_no").agg(F.min("first").alias("first")))
    return files.drop("end_time", "device").join(met, ["server_name", "id", "file_no"]).select(
        "server_name", "database_key", "step", "id", "file_no", "file",
        F.col("first.id").alias("deleted_by"), F.col("first.start_time").alias("deleted_at"))
