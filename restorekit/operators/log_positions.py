"""Restores that log positions prove to work.

A server's backup history says which stretch of the log each backup holds.  A
full backup, or a differential with the full backup it builds on, brings a
database to one position.  From there a log backup can be restored if it starts
at or before the position reached, and it is worth restoring if it ends after it.
Folder names and the order of ids play no part.

Scale notes.  Positions are found from ids, kinds and log positions alone; the
commands are read only for the backups that a plan holds.  Log backups are
walked in blocks of log positions, each of which starts from what earlier
blocks reach, so no database is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restorekit.functions.backup import DIFF, FULL, LOG
from restorekit.operators.chain import BLOCK, number_rows
from restorekit.operators.entries import DATABASE_KEY, ENTRY_KEY, completed_backups, with_database_key
from restorekit.operators.scripts import named_files

# Log positions in one block.  Positions advance by thousands with every log backup.
POSITION_BITS = 30

# Names in brackets and texts in apostrophes, in which a doubled closing mark stands for itself.
_QUOTED = r"\[(?:[^\]]++|\]\])*+\]|'(?:[^']++|'')*+'"


def _has_word(command, word: str) -> Column:
    """``word`` stands in the command, in any case, outside names and texts."""
    return F.regexp_like(F.regexp_replace(command, _QUOTED, " "), F.lit(rf"(?i)\b{word}\b"))


def positioned_backups(completed: DataFrame, backup_sets: DataFrame, include_copy_only: bool = True) -> DataFrame:
    """Completed backups that name a file and whose log positions are known.

    The kind comes from the command itself, not from a folder.  Of several
    history rows for one backup the highest ``backup_set_id`` counts.  Without
    ``include_copy_only``, backups made ``WITH COPY_ONLY`` are left out.
    """
    positions = ["first_lsn", "last_lsn", "base_lsn"]
    history = (backup_sets.groupBy("server_name", F.col("log_id").alias("id"))
               .agg(F.max(F.struct("backup_set_id", *positions)).alias("newest")))
    kind = (F.when(F.upper("command_type") == "BACKUP_LOG", F.lit(LOG))
            .when(_has_word("command", "DIFFERENTIAL"), F.lit(DIFF)).otherwise(F.lit(FULL)))
    usable = completed.where(F.size(named_files()) > 0)
    if not include_copy_only:
        usable = usable.where(~_has_word("command", "COPY_ONLY"))
    return (with_database_key(usable).select(*DATABASE_KEY, "id", "end_time", kind.alias("backup_type"))
            .join(history, ENTRY_KEY)
            .select(*DATABASE_KEY, "id", "end_time", "backup_type", *[f"newest.{name}" for name in positions]))


def restore_starts(backups: DataFrame) -> DataFrame:
    """Every way to start a restore: a full backup, or a differential after a full
    backup that begins at its base.

    ``start`` sorts the ways: the highest position first counts, then a full
    backup, then the highest ids.  ``usable_from`` is when its last backup ended.
    """
    full = backups.where(F.col("backup_type") == FULL)
    start = [F.col("last_lsn").alias("position"), (F.col("backup_type") == FULL).alias("is_full"), "id"]
    bases = full.select(*DATABASE_KEY, F.col("first_lsn").alias("base_lsn"), F.col("id").alias("full_id"),
                        F.col("end_time").alias("full_end"))
    after_full = (backups.where(F.col("backup_type") == DIFF).join(bases, [*DATABASE_KEY, "base_lsn"])
                  .select(*DATABASE_KEY, F.struct(*start, "full_id").alias("start"),
                          F.greatest("end_time", "full_end").alias("usable_from")))
    return (full.select(*DATABASE_KEY, F.struct(*start, F.col("id").alias("full_id")).alias("start"),
                        F.col("end_time").alias("usable_from")).unionByName(after_full))


def _logs(backups: DataFrame) -> DataFrame:
    """Log backups that hold any log, in blocks of positions."""
    return (backups.where((F.col("backup_type") == LOG) & (F.col("first_lsn") < F.col("last_lsn")))
            .withColumn(BLOCK, F.shiftright("first_lsn", POSITION_BITS)))


def _highest_before(df: DataFrame, keys: list[str], order: list[Column], value: str, out: str) -> DataFrame:
    """Add ``out``: the highest ``value`` of the rows before each row in ``order``,
    within its group; NULL where there is none.  Blocks ascend with the order."""
    earlier = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    seeds = (df.groupBy(*keys, BLOCK).agg(F.max(value).alias("_highest"))
             .select(*keys, BLOCK, F.max("_highest").over(earlier).alias("_seed")))
    return df.join(seeds, [*keys, BLOCK]).withColumn(out, F.greatest(F.max(value).over(within), "_seed")).drop("_seed")


def _by_position() -> list[Column]:
    return [F.asc("first_lsn"), F.desc("last_lsn"), F.asc("id")]


def with_reach(backups: DataFrame) -> DataFrame:
    """Add ``reached_before`` to log backups: the highest position that the database's
    log backups with an earlier beginning end at.  NULL for the first one, and for
    backups that are no logs or hold none."""
    logs = _highest_before(_logs(backups), DATABASE_KEY, _by_position(), "last_lsn", "reached_before").drop(BLOCK)
    others = backups.where(~((F.col("backup_type") == LOG) & (F.col("first_lsn") < F.col("last_lsn"))))
    return logs.unionByName(others, allowMissingColumns=True)


def following_logs(held: DataFrame, backups: DataFrame, keys: list[str], visible: Column | None = None) -> DataFrame:
    """The log backups that lead on from the ``position`` of each row of ``held`` up to the first gap.

    ``backups`` come from :func:`with_reach`.  ``keys`` identify the rows of ``held``
    and include the database.  ``visible`` may limit the log backups that a row sees.
    """
    logs = _logs(backups)
    blocks = logs.select(*DATABASE_KEY, BLOCK).distinct().join(held.select(*keys, "position"), DATABASE_KEY)
    ahead = logs.join(blocks, [*DATABASE_KEY, BLOCK]).where(F.col("last_lsn") > F.col("position"))
    if visible is not None:
        ahead = _highest_before(ahead.where(visible).drop("reached_before"), keys, _by_position(), "last_lsn", "reached_before")
    walked = ahead.withColumn("_reached", F.greatest("position", "reached_before"))
    gaps = walked.where("first_lsn > _reached").groupBy(*keys).agg(F.min("first_lsn").alias("_gap"))
    return (walked.join(gaps, keys, "left").where("last_lsn > _reached and (_gap is null or first_lsn < _gap)")
            .select(*keys, "id", "last_lsn"))


def _first_backups(starts: DataFrame, keys: list[str]) -> DataFrame:
    """The full backup and, if there is one, the differential of each ``start``."""
    both = F.when(F.col("start.is_full"), F.array("start.id")).otherwise(F.array("start.full_id", "start.id"))
    return (starts.select(*keys, F.posexplode(both).alias("place", "id"))
            .select(*keys, "id", (F.col("place") - 2).cast("long").alias("place")))


def _numbered(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``step`` by ``place``: below zero for a full or differential backup, else where a log backup ends."""
    return number_rows(rows.withColumn(BLOCK, F.shiftright("place", POSITION_BITS)), keys, order="place")


def restore_plans(backups: DataFrame) -> DataFrame:
    """The backups that take each database as far as its log positions allow, numbered by ``step``.

    A database without a full backup has no plan.  ``place`` sorts a plan's steps.
    """
    starts = restore_starts(backups).groupBy(*DATABASE_KEY).agg(F.max("start").alias("start"))
    logs = following_logs(starts.select(*DATABASE_KEY, "start.position"), backups, DATABASE_KEY)
    rows = _first_backups(starts, DATABASE_KEY).unionByName(
        logs.select(*DATABASE_KEY, "id", F.col("last_lsn").alias("place")))
    return _numbered(rows, DATABASE_KEY)


def with_statements(plan: DataFrame, log: DataFrame, backups: DataFrame, replace: bool = True) -> DataFrame:
    """Add ``restore_command`` to plan rows, with every file of a striped backup, and
    the columns that it is made of.

    Only the log rows of planned backups are read in full.  A full backup may
    overwrite a database of its name if ``replace`` is on.
    """
    planned = log.join(plan.select(*ENTRY_KEY).distinct(), ENTRY_KEY, "left_semi")
    files = F.transform(named_files(), lambda f: F.concat(
        f["device"], F.lit(" = N'"), F.replace(f["file"], F.lit("'"), F.lit("''")), F.lit("'")))
    is_log, is_full = F.col("backup_type") == LOG, F.col("backup_type") == FULL
    statement = F.concat(F.when(is_log, F.lit("RESTORE LOG [")).otherwise(F.lit("RESTORE DATABASE [")),
                         F.replace("database_name", F.lit("]"), F.lit("]]")), F.lit("] FROM "), F.array_join(files, ", "),
                         F.lit(" WITH NORECOVERY"), F.when(is_full & F.lit(replace), F.lit(", REPLACE;")).otherwise(F.lit(";")))
    details = completed_backups(planned).select(*ENTRY_KEY, "database_name", "command")
    known = backups.select(*ENTRY_KEY, "backup_type", "last_lsn", "end_time")
    return (plan.join(known, ENTRY_KEY).join(details, ENTRY_KEY)
            .withColumn("restore_command", statement).drop("command"))


def restorable_windows(backups: DataFrame) -> DataFrame:
    """The spans of log positions, and of time, to which each database can be restored.

    Log backups that follow one another without a gap form a run.  A restore that
    starts inside a run reaches its end; any other reaches its own position only.
    So restores that end at the same position share one window.
    """
    ends = _logs(backups).groupBy(*DATABASE_KEY).agg(F.max("last_lsn").alias("_last"))
    following = Window.partitionBy(*DATABASE_KEY).orderBy("first_lsn")
    # A run ends with what was reached before the next one begins.
    runs = (_logs(backups).where("reached_before is null or first_lsn > reached_before")
            .withColumn("_end", F.lead("reached_before").over(following)).join(ends, DATABASE_KEY)
            .select(*DATABASE_KEY, F.col("first_lsn").alias("position"), F.lit(0).alias("is_start"),
                    F.struct("first_lsn", F.coalesce("_end", "_last").alias("end")).alias("run")))
    starts = restore_starts(backups).select(*DATABASE_KEY, "start.position", F.lit(1).alias("is_start")).distinct()
    placed = _highest_before(
        runs.unionByName(starts, allowMissingColumns=True).withColumn(BLOCK, F.shiftright("position", POSITION_BITS)),
        DATABASE_KEY, [F.asc("position"), F.asc("is_start")], "run", "inside").where("is_start = 1")
    spans = (placed.withColumn("to_lsn", F.greatest("position", "inside.end"))
             .groupBy(*DATABASE_KEY, "to_lsn").agg(F.min("position").alias("from_lsn")))
    times = backups.groupBy(*DATABASE_KEY, "last_lsn").agg(F.min("end_time").alias("time"))
    for side in ("from", "to"):
        spans = spans.join(times.select(*DATABASE_KEY, F.col("last_lsn").alias(f"{side}_lsn"),
                                        F.col("time").alias(f"{side}_time")), [*DATABASE_KEY, f"{side}_lsn"])
    return spans.select(*DATABASE_KEY, "from_lsn", "to_lsn", "from_time", "to_time")


STANDBY_KEY = ["server_name", "as_of", "database_key"]


def _reached(rows: DataFrame, logs: DataFrame) -> DataFrame:
    """``rows`` with their ``position`` moved to where their ``logs`` end."""
    ends = logs.groupBy(*STANDBY_KEY).agg(F.max("last_lsn").alias("_end"))
    return rows.join(ends, STANDBY_KEY, "left").withColumn("position", F.coalesce("_end", "position")).drop("_end")


def standby_positions(backups: DataFrame, plans: DataFrame, moments: DataFrame) -> DataFrame:
    """The ``position`` of standbys that were last restored at ``as_of``, and the ``target`` they lack.

    ``moments`` are rows of (server_name, as_of); a standby holds what the plan of
    that moment restored.  ``plans`` are the present :func:`restore_plans`.  Each
    comes with the full backup it starts with.  A database that the standby lacks has
    no position; one that is up to date has no row.
    """
    moments = moments.select("server_name", "as_of").distinct()
    targets = (plans.join(backups.select(*ENTRY_KEY, "last_lsn"), ENTRY_KEY).groupBy(*DATABASE_KEY)
               .agg(F.max_by("last_lsn", "step").alias("target"), F.min_by("id", "step").alias("target_full")))
    # The best start of each moment is the best of all that were usable by then.
    served = moments.groupBy("server_name").agg(F.collect_set("as_of").alias("_moments"))
    first = F.array_min(F.filter("_moments", lambda moment: moment >= F.col("usable_from")))
    fresh = (restore_starts(backups).join(served, "server_name").withColumn("as_of", first)
             .groupBy(*STANDBY_KEY).agg(F.max("start").alias("start")))
    so_far = Window.partitionBy(*DATABASE_KEY).orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    built = (targets.join(moments, "server_name").join(fresh, STANDBY_KEY, "left")
             .withColumn("start", F.max("start").over(so_far))
             .select(*STANDBY_KEY, "target", "target_full", "start.position", F.col("start.full_id").alias("held_full")))
    seen = following_logs(built.where("position is not null"), backups, STANDBY_KEY, F.col("end_time") <= F.col("as_of"))
    return _reached(built, seen).where("position is null or position < target")


def catch_up_plans(backups: DataFrame, plans: DataFrame, standbys: DataFrame) -> DataFrame:
    """What brings the ``standbys`` of :func:`standby_positions` up to date, numbered by ``step``.

    ``method`` is ``logs`` where log backups lead on from the position held to the
    present end, ``differential`` where the plan starts with the full backup that the
    standby was built on, else ``full``: the whole plan.
    """
    onward = following_logs(standbys.where("position is not null"), backups, STANDBY_KEY)
    method = (F.when(F.col("position") >= F.col("target"), "logs")
              .when(F.col("held_full") == F.col("target_full"), "differential").otherwise("full"))
    chosen = _reached(standbys, onward).select(*STANDBY_KEY, "target_full", method.alias("method"))
    by_logs = (onward.join(chosen.where("method = 'logs'"), STANDBY_KEY)
               .select(*STANDBY_KEY, "id", F.col("last_lsn").alias("place"), "method"))
    by_plan = (plans.join(chosen.where("method <> 'logs'"), DATABASE_KEY)
               .where("method = 'full' or id <> target_full").select(*STANDBY_KEY, "id", "place", "method"))
    return _numbered(by_logs.unionByName(by_plan), STANDBY_KEY)
