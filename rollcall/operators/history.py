"""The stored attendance history: repaired logs and strikes, an overview of all
days, and what other campus settings would have made of the closed days.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import js_trim
from rollcall.functions.timeutil import month_start
from rollcall.operators.attendance import (
    ABSENT, LATE, ON_TIME, auto_checkout, campus_settings, fill_absences, status_of)
from rollcall.operators.common import assign_ids, broadcast_if_small
from rollcall.operators.strikes import issue_strikes, strike_counts
from rollcall.session import reliable_checkpoint


class RepairedHistory(NamedTuple):
    """``logs``, ``strikes`` and ``teachers`` have the columns of the stored tables.

    ``removed_logs`` carries a ``reason``: ``unknown_teacher`` or ``repeated_day``.
    """

    logs: DataFrame
    strikes: DataFrame
    teachers: DataFrame
    removed_logs: DataFrame
    removed_strikes: DataFrame


def repair_history(logs: DataFrame, strikes: DataFrame, teachers: DataFrame, campuses: DataFrame,
                   start: str, end: str, as_of: Column, created_at: Column) -> RepairedHistory:
    """One closed log per teacher-day and at most one strike per log.

    A teacher-day keeps its log with the lowest id.  Open logs are closed at
    wall-clock ``as_of``, statuses outside the three known ones are worked out
    again, and missed workdays from ``start`` to ``end`` get an Absent log.

    Strikes of removed repeats move to the log that stays, and the one with the
    lowest id is kept.  A strike whose log is gone or belongs to no known
    teacher stays without a reference.  Automatic check-outs without a strike
    get one, dated ``created_at``.  Repairing the result changes nothing.
    """
    day = ["teacher_id", "date"]
    known = logs.join(teachers.select(F.col("id").alias("teacher_id")), "teacher_id", "left_semi")
    lowest = known.groupBy(*day).agg(F.min("id").alias("kept_id"))
    marked = reliable_checkpoint(logs.join(lowest, day, "left"))
    kept = marked.where("id = kept_id").drop("kept_id")
    removed_logs = marked.where("kept_id is null or id != kept_id").withColumn(
        "reason", F.when(F.col("kept_id").isNull(), "unknown_teacher").otherwise("repeated_day")).drop("kept_id")

    cutoffs = broadcast_if_small(campus_settings(campuses).select("c_id", "c_cutoff"))
    judged = auto_checkout(kept, campuses, as_of).join(cutoffs, F.col("campus_id") == F.col("c_id"), "left")
    fine = F.coalesce(F.col("status").isin(ON_TIME, LATE, ABSENT), F.lit(False))
    judged = judged.withColumn("status", F.when(fine, F.col("status")).otherwise(
        status_of(F.col("check_in_at"), F.col("c_cutoff"), F.col("c_id").isNotNull())))
    top = logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    missed = assign_ids(fill_absences(kept, teachers, start, end), F.lit(top).cast("bigint"), F.unix_date("date"), day)
    missed = missed.withColumns({"gps_verified": F.lit(False), "auto_checked_out": F.lit(False),
                                 "created_at": created_at, "updated_at": created_at})
    days = reliable_checkpoint(judged.select(*logs.columns).unionByName(missed, allowMissingColumns=True))

    moved = marked.where("kept_id is not null").select(F.col("id").alias("attendance_log_id"), "kept_id")
    struck = strikes.join(moved, "attendance_log_id", "left").withColumn("_log", F.coalesce("kept_id", "attendance_log_id"))
    first = struck.where("_log is not null").groupBy("_log").agg(F.min("id").alias("_first"))
    struck = reliable_checkpoint(struck.join(first, "_log", "left").withColumn(
        "_again", F.coalesce(F.col("id") != F.col("_first"), F.lit(False))))
    removed_strikes = struck.where("_again").select(*strikes.columns)
    old = struck.where("not _again").withColumn("attendance_log_id", F.col("kept_id")).select(*strikes.columns)
    # Numbered above all strikes, removed ones included.
    new = issue_strikes(days, old.unionByName(removed_strikes.withColumn("attendance_log_id", F.lit(None).cast("bigint"))),
                        created_at)
    all_strikes = reliable_checkpoint(old.unionByName(new))
    counted = strike_counts(all_strikes).withColumnRenamed("teacher_id", "id")
    updated = (teachers.join(counted, "id", "left").withColumn("strike_count", F.coalesce("counted", F.lit(0)).cast("int"))
               .select(*teachers.columns))
    return RepairedHistory(days, all_strikes, updated, removed_logs, removed_strikes)


def days_with_strikes(logs: DataFrame, strikes: DataFrame) -> DataFrame:
    """Every log with the id of its strike, null without one."""
    own = strikes.where("attendance_log_id is not null").select(
        F.col("attendance_log_id").alias("id"), F.col("id").alias("strike_id"))
    return logs.join(own, "id", "left").select(
        "id", "teacher_id", "date", "campus_id", "check_in_at", "check_out_at", "status", "auto_checked_out", "strike_id")


def attendance_overview(days: DataFrame, teachers: DataFrame) -> DataFrame:
    """Staff, statuses and attendance rate by campus, position and month, with all totals.

    ``days`` holds every teacher-day once.  A column is null in the rows that
    total over it.  Days are first summed per teacher and month, so only those
    few rows are repeated for the eight kinds of totals.
    """
    staff = teachers.select(F.col("id").alias("teacher_id"), F.lower(js_trim("position")).alias("position"))
    counts = {"on_time_days": F.col("status") == ON_TIME, "late_days": F.col("status") == LATE,
              "absent_days": F.col("status") == ABSENT, "auto_checkouts": F.col("auto_checked_out")}
    monthly = (days.groupBy("teacher_id", "campus_id", month_start("date").alias("month"))
               .agg(*[F.count_if(test).alias(name) for name, test in counts.items()]).join(staff, "teacher_id", "left"))
    totals = monthly.cube("campus_id", "position", "month").agg(
        F.count_distinct("teacher_id").alias("staff"), *[F.sum(name).alias(name) for name in counts])
    present = F.col("on_time_days") + F.col("late_days")
    return totals.withColumn("attendance_rate", F.try_divide(present.cast("double"), present + F.col("absent_days")))


def compare_settings(before: DataFrame, after: DataFrame, campuses: DataFrame) -> DataFrame:
    """Per campus, how its days with a check-in differ between two sets of settings."""
    key = ["teacher_id", "date", "campus_id"]

    def side(days: DataFrame, name: str) -> DataFrame:
        return days.select(*key, F.struct("status", "auto_checked_out").alias(name))

    both = side(before, "old").join(side(after, "new"), key, "full")
    tests = {
        "days_gained": F.col("old").isNull(), "days_lost": F.col("new").isNull(),
        "to_late": (F.col("old.status") == ON_TIME) & (F.col("new.status") == LATE),
        "to_on_time": (F.col("old.status") == LATE) & (F.col("new.status") == ON_TIME),
        "auto_checkouts_before": F.col("old.auto_checked_out"), "auto_checkouts_after": F.col("new.auto_checked_out")}
    counts = both.groupBy("campus_id").agg(*[F.count_if(test).alias(name) for name, test in tests.items()])
    return (campuses.select(F.col("id").alias("campus_id")).join(counts, "campus_id", "left")
            .select("campus_id", *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in tests]))
