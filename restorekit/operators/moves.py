"""Scripts for a planned server move: the tail of each database's log is backed
up first, then the database is restored elsewhere up to that tail, so nothing
that was written is lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from restorekit.functions.backup import recovery_statement
from restorekit.operators.entries import DATABASE_KEY, with_database_key


def movable_databases(states: DataFrame, plans: DataFrame) -> DataFrame:
    """Every database with a logged backup, and whether it can move.

    ``states`` are backup entries of any outcome, ``plans`` restore plans with
    their statements.  The tail fits if log backups are taken at all and none
    that may have succeeded started after the plan's last backup ended.  Databases
    that can move are numbered per server and carry their statements, in order.
    """
    last = F.max_by(F.struct("database_name", "end_time"), "step")
    planned = plans.groupBy(*DATABASE_KEY).agg(
        last.alias("last"), F.sort_array(F.collect_list(F.struct("step", "restore_command"))).alias("steps"))
    finished_log = (F.upper("command_type") == "BACKUP_LOG") & F.col("end_time").isNotNull()
    succeeded = F.col("error_number") == 0
    known = with_database_key(states).groupBy(*DATABASE_KEY).agg(
        F.coalesce(F.bool_or(finished_log & succeeded), F.lit(False)).alias("has_logs"),
        F.max(F.when(finished_log & (succeeded | F.col("error_number").isNull()), F.col("start_time"))).alias("last_log"))
    moves = F.coalesce(F.col("has_logs") & (F.col("last_log") <= F.col("last.end_time")), F.lit(False))
    number = F.row_number().over(Window.partitionBy("server_name", "moves").orderBy("database_key"))
    return (known.join(planned, DATABASE_KEY, "left").withColumn("moves", moves)
            .select(*DATABASE_KEY, "moves", F.when(F.col("moves"), number).alias("number"), "last.database_name",
                    F.col("steps.restore_command").alias("statements")))


def move_lines(databases: DataFrame, tail_dir: str, run: str) -> DataFrame:
    """The scripts as lines (server_name, line_no, line).  A server without a
    database that can move gets one empty line."""
    name = F.concat(F.lit("LOG ["), F.replace("database_name", F.lit("]"), F.lit("]]")), F.lit("] "))
    file = F.concat(F.lit(tail_dir), F.replace("server_name", F.lit("\\"), F.lit("$")), F.lit("_TAIL_"),
                    F.col("number").cast("string"), F.lit(f"_{run}.trn"))
    disk = F.concat(F.lit("DISK = N'"), F.replace(file, F.lit("'"), F.lit("''")), F.lit("' WITH NORECOVERY;"))
    lines = F.concat(F.array(F.concat(F.lit("BACKUP "), name, F.lit("TO "), disk)), F.col("statements"),
                     F.array(F.concat(F.lit("RESTORE "), name, F.lit("FROM "), disk), recovery_statement()))
    # Lines are numbered by database and place, so no server's lines are gathered to be counted.
    moving = (databases.where("moves").select("server_name", "number", F.posexplode(lines).alias("place", "line"))
              .select("server_name", (F.shiftleft(F.col("number").cast("long"), 32) + F.col("place")).alias("line_no"), "line"))
    empty = (databases.groupBy("server_name").agg(F.bool_or("moves").alias("any")).where("not any")
             .select("server_name", F.lit(0).cast("long").alias("line_no"), F.lit("").alias("line")))
    return moving.unionByName(empty)


def left_out(databases: DataFrame) -> DataFrame:
    """Per server, the databases that cannot move."""
    return databases.groupBy("server_name").agg(
        F.sort_array(F.collect_list(F.when(~F.col("moves"), F.col("database_key")))).alias("left_out"))
