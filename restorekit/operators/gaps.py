"""Does each restore chain really restore?

The servers' own backup history says from which log position to which each
backup reaches; a log backup that starts beyond the end of the step before it
cannot be restored.  Where a backup is missing from that history, a broken log
chain can only be inferred.  Between two consecutive chain steps we look for log backups of
the same database that may have taken part of the log without being in the
chain: runs that never finished, runs whose outcome is unknown, and
completed runs logged without a database name (the chain cannot see them,
yet they truncated the log).  We also flag a step whose restore statement
is cut to nothing (no file extension), a step that started before the
previous one ended, and a gap much longer than the database's usual
interval between chain steps.

Scale notes.  Finding the previous chain step of every row uses the same
id blocks as chain selection (:func:`restorekit.operators.chain.previous_marked_id`),
so no database is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from restorekit.functions.common import hours_between
from restorekit.operators.chain import previous_marked_id
from restorekit.operators.entries import DATABASE_KEY

# A gap counts as long when it exceeds this many times the database's median
# interval between chain steps, and at least one hour.
LONG_GAP_FACTOR = 4.0
LONG_GAP_MIN_HOURS = 1.0

# Database named by a log backup statement: BACKUP LOG [name] ...
_LOG_TARGET = r"(?i)^\s*BACKUP\s+LOG\s+\[((?:[^\]]|\]\])*)\]"


def _previous_chain_id(items: DataFrame) -> DataFrame:
    """Add ``prev_chain_id``: the highest chain id below each row's id within
    its database (``is_chain`` marks chain rows)."""
    return previous_marked_id(items, DATABASE_KEY, "is_chain", "prev_chain_id")


def _suspect_entries(entries: DataFrame) -> DataFrame:
    """Log backup entry states that may have taken log without being chain
    rows, attributed to a database."""
    is_log = F.upper(F.col("command_type")) == "BACKUP_LOG"
    named = F.lower(F.col("database_name"))
    from_command = F.lower(F.replace(F.regexp_extract("command", _LOG_TARGET, 1), F.lit("]]"), F.lit("]")))
    finished = F.col("end_time").isNotNull()
    err = F.col("error_number")
    return (entries.where(is_log)
            .select("server_name", "id",
                    F.coalesce(named, F.when(from_command != "", from_command)).alias("database_key"),
                    (finished & (err != 0)).alias("failed"),
                    (~finished).alias("unfinished"),
                    (finished & err.isNull()).alias("unknown"),
                    (finished & (err == 0) & F.col("database_name").isNull()).alias("unnamed"))
            .where(F.col("database_key").isNotNull()
                   & (F.col("failed") | F.col("unfinished") | F.col("unknown") | F.col("unnamed"))))


def log_chain_gaps(commands: DataFrame, entries: DataFrame, backup_sets: DataFrame) -> DataFrame:
    """One row per chain step after the first, with what lies between it and
    the previous step and whether the step is doubtful.  A differential
    needs no log before it, so only steps to a later backup can be.

    ``commands`` are restore-command rows of the chain (with ``file_char``,
    ``start_time``, ``end_time``); ``entries`` are backup entry states of
    any outcome; ``backup_sets`` holds the log positions of backups.
    ``missing_log`` is NULL where those of a step or its previous one are unknown.
    """
    chain = commands.select(*DATABASE_KEY, "id", "step", "backup_type", "start_time", "end_time", "file_char")
    suspects = _suspect_entries(entries)
    items = (chain.select(*DATABASE_KEY, "id", F.lit(True).alias("is_chain"))
             .unionByName(suspects.select(*DATABASE_KEY, "id", F.lit(False).alias("is_chain"))))
    located = _previous_chain_id(items)

    between = (located.where(~F.col("is_chain") & F.col("prev_chain_id").isNotNull())
               .join(suspects, [*DATABASE_KEY, "id"])
               .groupBy(*DATABASE_KEY, F.col("prev_chain_id").alias("prev_id"))
               .agg(F.count(F.when(F.col("failed"), F.lit(1))).alias("failed_attempts"),
                    F.count(F.when(F.col("unfinished"), F.lit(1))).alias("unfinished_attempts"),
                    F.count(F.when(F.col("unknown"), F.lit(1))).alias("unknown_attempts"),
                    F.count(F.when(F.col("unnamed"), F.lit(1))).alias("unnamed_logs")))

    steps = (located.where(F.col("is_chain") & F.col("prev_chain_id").isNotNull())
             .select(*DATABASE_KEY, "id", F.col("prev_chain_id").alias("prev_id"))
             .join(chain, [*DATABASE_KEY, "id"])
             .join(chain.select(*DATABASE_KEY, F.col("id").alias("prev_id"), F.col("end_time").alias("prev_end")),
                   [*DATABASE_KEY, "prev_id"])
             .join(backup_sets.select("server_name", F.col("log_id").alias("id"), "first_lsn"), ["server_name", "id"], "left")
             .join(backup_sets.select("server_name", F.col("log_id").alias("prev_id"), "last_lsn"),
                   ["server_name", "prev_id"], "left")
             .withColumn("missing_log", F.when(F.col("backup_type") == "Log", F.col("first_lsn") > F.col("last_lsn")))
             .withColumn("gap_hours", hours_between("prev_end", "start_time")))

    needs_log = ~F.col("backup_type").eqNullSafe("Diff")
    typical = steps.where(needs_log).groupBy(*DATABASE_KEY).agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY gap_hours)").alias("typical_gap_hours"))
    counts = ["failed_attempts", "unfinished_attempts", "unknown_attempts", "unnamed_logs"]
    out = (steps.join(between, [*DATABASE_KEY, "prev_id"], "left")
           .join(typical, DATABASE_KEY, "left")
           .select(*DATABASE_KEY, "step", "id", "prev_id", "backup_type", "gap_hours", "typical_gap_hours",
                   "missing_log", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts],
                   (F.col("file_char") == 0).alias("cut_command"),
                   F.coalesce(F.col("start_time") < F.col("prev_end"), F.lit(False)).alias("out_of_order"),
                   F.coalesce(needs_log & (F.col("gap_hours") > F.col("typical_gap_hours") * LONG_GAP_FACTOR)
                              & (F.col("gap_hours") > LONG_GAP_MIN_HOURS), F.lit(False)).alias("long_gap")))
    doubtful = ((F.col("unfinished_attempts") + F.col("unknown_attempts") + F.col("unnamed_logs") > 0)
                | F.col("out_of_order") | F.col("long_gap"))
    suspect = needs_log & (F.col("cut_command") | F.coalesce("missing_log", doubtful))
    return out.withColumn("suspect", suspect)


def log_backup_intervals(classified: DataFrame) -> DataFrame:
    """Per database with completed log backups: how many, the longest and
    the typical (median) time from the end of one log backup to the start
    of the next, and when the last one ended.  The longest gap is the worst
    data loss a restore from these backups could have meant.

    The median is exact; it is taken over counted gap values, so a schedule's
    usual gaps take no more memory however long the history.
    """
    logs = classified.where(F.col("backup_type") == "Log").select(
        *DATABASE_KEY, "id", "start_time", "end_time", F.lit(True).alias("_log"))
    located = previous_marked_id(logs, DATABASE_KEY, "_log")
    previous = logs.select(*DATABASE_KEY, F.col("id").alias("prev_id"), F.col("end_time").alias("_prev_end"))
    gaps = (located.join(previous, [*DATABASE_KEY, "prev_id"], "left")
            .withColumn("_gap", hours_between("_prev_end", "start_time")))
    return gaps.groupBy(*DATABASE_KEY).agg(
        F.count(F.lit(1)).alias("log_backups"),
        F.max("_gap").alias("max_gap_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _gap)").alias("typical_gap_hours"),
        F.max("end_time").alias("last_log_end"))
