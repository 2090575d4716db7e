"""Strikes: issued for automatic check-outs, counted, and flagged at three.

Strikes never reset.  The cached ``teachers.strike_count`` is recomputed
from the strikes table, which is the source of truth.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.timeutil import utc_date
from rollcall.operators.attendance import auto_checkout
from rollcall.operators.common import assign_ids, number_rows
from rollcall.session import reliable_checkpoint

# Reason text written on strikes issued by the automatic check-out.
AUTO_CHECKOUT_REASON = "Automatic check-out: no check-out recorded before the shift closed"
# Strikes at which a teacher is flagged for review as a possible half-day absence.
STRIKE_THRESHOLD = 3


def issue_strikes(logs: DataFrame, strikes: DataFrame, created_at: Column) -> DataFrame:
    """One new strike per automatically closed log that has none yet.

    Ids continue above the largest strike id in (log date, teacher, log id)
    order.  Applying the result and running again yields no rows.
    """
    struck = strikes.filter(F.col("attendance_log_id").isNotNull()) \
        .select(F.col("attendance_log_id").alias("id"))
    need = (logs.filter(F.coalesce(F.col("auto_checked_out"), F.lit(False)))
            .select("id", "teacher_id", "date")
            .join(struck, "id", "left_anti")
            .withColumnRenamed("id", "attendance_log_id"))
    top = strikes.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    new = assign_ids(need, F.lit(int(top)).cast("bigint"), F.unix_date("date"),
                     ["date", "teacher_id", "attendance_log_id"])
    return new.select("id", "teacher_id", "attendance_log_id",
                      F.lit(AUTO_CHECKOUT_REASON).alias("reason"),
                      created_at.cast("timestamp").alias("created_at"))


def strike_counts(strikes: DataFrame) -> DataFrame:
    """Strikes per teacher id (every row counts)."""
    return strikes.groupBy("teacher_id").agg(F.count(F.lit(1)).alias("counted"))


def reconcile_strike_counts(teachers: DataFrame, strikes: DataFrame) -> DataFrame:
    """Recomputed strike count per teacher against the cached one."""
    counts = strike_counts(strikes)
    d = teachers.select(F.col("id").alias("teacher_id"), F.col("strike_count").alias("cached")) \
        .join(counts, "teacher_id", "left")
    counted = F.coalesce(F.col("counted"), F.lit(0)).cast("bigint")
    return d.select("teacher_id", "cached", counted.alias("counted"),
                    (F.col("cached").isNull() | (F.col("cached") != counted)).alias("drift"))


def flag_three_strikes(strikes: DataFrame, threshold: int = STRIKE_THRESHOLD) -> DataFrame:
    """Number each teacher's strikes by (created_at, id) and flag the third on.

    Numbering runs per (teacher, day) with offsets from a per-day summary,
    so a teacher with very many strikes is not numbered by one task.  A NULL
    ``created_at`` sorts last.
    """
    bucket = F.coalesce(F.unix_date(utc_date("created_at")).cast("bigint"), F.lit(1 << 40))
    d = number_rows(strikes, ["teacher_id"], bucket,
                    [F.col("created_at").asc_nulls_last(), F.col("id")], "strike_number")
    return d.select("id", "teacher_id", F.col("strike_number").cast("int").alias("strike_number"),
                    (F.col("strike_number") >= threshold).alias("flagged"))


def run_strikes(logs: DataFrame, strikes: DataFrame, teachers: DataFrame,
                campuses: DataFrame, as_of_wall: Column, created_at: Column):
    """Nightly strike job: close overdue logs, issue strikes, refresh counts.

    Returns ``(report, closed_logs, all_strikes, updated_teachers)``.
    """
    closed = auto_checkout(logs, campuses, as_of_wall)
    # Every result below builds on the new strikes: find them once.
    new = reliable_checkpoint(issue_strikes(closed, strikes, created_at))
    all_strikes = strikes.unionByName(new)
    totals = strike_counts(all_strikes).withColumnRenamed("counted", "total_strikes")
    added = strike_counts(new).withColumnRenamed("counted", "new_strikes")
    report = (teachers.select(F.col("id").alias("teacher_id"))
              .join(added, "teacher_id", "left").join(totals, "teacher_id", "left")
              .select("teacher_id",
                      F.coalesce("new_strikes", F.lit(0)).cast("bigint").alias("new_strikes"),
                      F.coalesce("total_strikes", F.lit(0)).cast("bigint").alias("total_strikes")))
    report = report.withColumn("flagged", F.col("total_strikes") >= STRIKE_THRESHOLD)
    updated = (teachers.join(report.select(F.col("teacher_id").alias("id"), "total_strikes"), "id")
               .withColumn("strike_count", F.col("total_strikes").cast("int"))
               .drop("total_strikes")
               .select(*teachers.columns))
    return report, closed.drop("changed"), all_strikes, updated


def half_day_review(days: DataFrame, verdicts: DataFrame, totals: DataFrame,
                    threshold: int = STRIKE_THRESHOLD) -> DataFrame:
    """Automatic check-outs that are a teacher's ``threshold``-th strike or a later one.

    ``totals`` holds the strikes issued before these ``days``.  The evidence is
    the latest scan of the day, accepted or not: a teacher who tried to check
    out but was turned away shows that attempt and its reason.
    """
    closed = days.where("auto_checked_out").select("teacher_id", "date", "campus_id", "check_in_at")
    along = Window.partitionBy("teacher_id").orderBy("date")
    struck = (closed.withColumn("_nth", F.row_number().over(along)).join(totals, "teacher_id", "left")
              .withColumn("strike_number", (F.coalesce("total_strikes", F.lit(0)) + F.col("_nth")).cast("bigint"))
              .where(F.col("strike_number") >= threshold))
    last = (verdicts.groupBy("teacher_id", F.to_date("ts").alias("date"))
            .agg(F.max(F.struct("ts", "scan_id", "kind", "reason")).alias("_last")))
    return struck.join(last, ["teacher_id", "date"], "left").select(
        "teacher_id", "date", "campus_id", "strike_number", "check_in_at", F.col("_last.scan_id").alias("last_scan_id"),
        F.col("_last.ts").alias("last_scan_at"), F.col("_last.kind").alias("last_kind"), F.col("_last.reason").alias("last_reason"))


def undo_repeated_strikes(strikes: DataFrame, teachers: DataFrame, threshold: int = STRIKE_THRESHOLD):
    """Keep one strike per log: the one with the lowest id.

    Returns ``(kept, removed, updated_teachers, report)``.  Strikes without a
    log always stay.  The report has a row for every teacher id that lost a
    strike; applied to its own output the repair removes nothing.
    """
    first = (strikes.where("attendance_log_id is not null").groupBy("attendance_log_id").agg(F.min("id").alias("_first")))
    marked = strikes.join(first, "attendance_log_id", "left").withColumn(
        "_again", F.coalesce(F.col("id") != F.col("_first"), F.lit(False)))
    kept, removed = (marked.where(c).select(*strikes.columns) for c in ("not _again", "_again"))
    counts = marked.groupBy("teacher_id").agg(F.count_if("_again").alias("removed"), F.count_if(~F.col("_again")).alias("remaining"))
    updated = (teachers.join(counts.select(F.col("teacher_id").alias("id"), "remaining"), "id", "left")
               .withColumn("strike_count", F.coalesce("remaining", F.lit(0)).cast("int")).select(*teachers.columns))
    report = counts.where("removed > 0").select(
        "teacher_id", "removed", "remaining", (F.col("removed") + F.col("remaining") >= threshold).alias("was_flagged"),
        (F.col("remaining") >= threshold).alias("is_flagged"))
    return kept, removed, updated, report
