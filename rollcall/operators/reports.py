"""Reports over daily logs and scans: summaries, views, streaks, dashboards.

A teacher-day stored twice counts once, by its lowest id
(:func:`first_by_id`).  Grouped measures are aggregations, combined map-side
before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.timeutil import (
    WALL_CLOCK_OFFSET_S, is_weekday, month_start, ntz_micros, seconds_of_day, truncate_to_second,
    week_start, workday_index)
from rollcall.operators.attendance import ABSENT, LATE, ON_TIME
from rollcall.operators.common import first_by_id, top_k
from rollcall.operators.geofence import default_campus

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri"]
# Scans reaching the collector later than this after being taken count as late.
LATE_ARRIVAL_S = 2 * 3600
MIN_ABSENCE_RUN = 3


def _one_per_teacher_day(logs: DataFrame, cols: list[str]) -> DataFrame:
    return first_by_id(logs.select("id", "teacher_id", "date", *cols), ["teacher_id", "date"])


def seconds_worked(check_in: Column, check_out: Column) -> Column:
    """Whole seconds from check-in to check-out when both exist in that order."""
    ok = check_in.isNotNull() & check_out.isNotNull() & (check_out >= check_in)
    return F.when(ok, F.timestamp_diff("SECOND", check_in, check_out))


def monthly_summary(logs: DataFrame) -> DataFrame:
    """Per teacher and month: on-time, late, absent days, auto check-outs, seconds worked."""
    return month_totals(_one_per_teacher_day(logs, ["status", "auto_checked_out", "check_in_at", "check_out_at"]))


def month_totals(days: DataFrame) -> DataFrame:
    """The monthly summary of logs that hold every teacher-day once."""
    return days.groupBy("teacher_id", month_start("date").alias("month")).agg(
        F.count_if(F.col("status") == ON_TIME).alias("on_time_days"),
        F.count_if(F.col("status") == LATE).alias("late_days"),
        F.count_if(F.col("status") == ABSENT).alias("absent_days"),
        F.count_if(F.col("auto_checked_out")).alias("auto_checkouts"),
        F.coalesce(F.sum(seconds_worked(F.col("check_in_at"), F.col("check_out_at"))),
                   F.lit(0)).cast("bigint").alias("seconds_worked"))


def payroll_report(summary: DataFrame, teachers: DataFrame) -> DataFrame:
    """Monthly summary rows of known teachers with their name, position and campus."""
    t = teachers.select(F.col("id").alias("teacher_id"), "full_name", "position", "campus_id")
    return summary.join(t, "teacher_id").select(
        "month", "campus_id", "teacher_id", "full_name", "position", "on_time_days",
        "late_days", "absent_days", "auto_checkouts", "seconds_worked")


def month_end_report(days: DataFrame, teachers: DataFrame, campuses: DataFrame, strikes_before: DataFrame,
                     threshold: int) -> DataFrame:
    """Monthly totals with names, strikes up to the month's end and the flag for a half-day review.

    ``strikes_before`` holds the ``total_strikes`` of teachers before ``days``;
    every automatic check-out of ``days`` adds one.
    """
    so_far = (Window.partitionBy("teacher_id").orderBy("month")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    totals = month_totals(days).join(strikes_before, "teacher_id", "left").withColumn(
        "total_strikes", (F.coalesce("total_strikes", F.lit(0)) + F.sum("auto_checkouts").over(so_far)).cast("bigint"))
    staff = teachers.select(F.col("id").alias("teacher_id"), "full_name", "position", "campus_id")
    sites = campuses.select(F.col("id").alias("campus_id"), F.col("name").alias("campus_name"))
    return totals.join(staff, "teacher_id").join(sites, "campus_id", "left").select(
        "month", "campus_id", "campus_name", "teacher_id", "full_name", "position", "on_time_days", "late_days",
        "absent_days", "auto_checkouts", "seconds_worked", "total_strikes",
        (F.col("total_strikes") >= threshold).alias("review"))


def attendance_history(logs: DataFrame, start: str, end: str) -> DataFrame:
    """Logs dated ``start``..``end``, numbered per teacher newest first.

    The window per teacher holds at most the teacher's logs of the range,
    about one per day, so its size is bounded by the range, not the data.
    """
    d = logs.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    w = Window.partitionBy("teacher_id").orderBy(F.col("date").desc(), F.col("id").desc())
    return d.select("id", "teacher_id", "date", "check_in_at", "check_out_at", "status",
                    F.row_number().over(w).cast("int").alias("list_position"))


def attendance_calendar(logs: DataFrame, month: str) -> DataFrame:
    """One row per teacher and Monday-started week of ``month`` (first day given).

    Weekday columns hold the stored status of that day's first log; days
    outside the month stay empty.
    """
    first = F.lit(month).cast("date")
    d = logs.filter((F.col("date") >= first) & (F.col("date") < F.add_months(first, 1)))
    d = _one_per_teacher_day(d, ["status"])
    day = F.weekday("date")
    return d.groupBy("teacher_id", week_start("date").alias("week_start")).agg(
        *[F.max(F.when(day == i, F.col("status"))).alias(name)
          for i, name in enumerate(WEEKDAY_COLUMNS)])


def hours_worked_weekly(logs: DataFrame) -> DataFrame:
    """Per teacher and week: seconds worked, closed days, automatic check-outs."""
    d = _one_per_teacher_day(logs, ["auto_checked_out", "check_in_at", "check_out_at"])
    both = F.col("check_in_at").isNotNull() & F.col("check_out_at").isNotNull()
    return d.groupBy("teacher_id", week_start("date").alias("week_start")).agg(
        F.coalesce(F.sum(seconds_worked(F.col("check_in_at"), F.col("check_out_at"))),
                   F.lit(0)).cast("bigint").alias("seconds_worked"),
        F.count_if(both).alias("days_closed"),
        F.count_if(F.col("auto_checked_out")).alias("auto_checkouts"))


def late_rate_by_campus_week(logs: DataFrame) -> DataFrame:
    """Weekly punctuality per campus: present logs and how many were late."""
    d = _one_per_teacher_day(logs, ["campus_id", "status"])
    d = d.filter(F.col("status").isin(ON_TIME, LATE))
    return (d.groupBy("campus_id", week_start("date").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("present"), F.count_if(F.col("status") == LATE).alias("late"))
            .withColumn("late_rate", F.col("late") / F.col("present")))


def top_late_teachers(logs: DataFrame, k: int = 5) -> DataFrame:
    """Per campus and month, the ``k`` teachers with the most late days."""
    d = _one_per_teacher_day(logs, ["campus_id", "status"])
    per = (d.groupBy("campus_id", month_start("date").alias("month"), "teacher_id")
           .agg(F.count_if(F.col("status") == LATE).alias("late_days"))
           .filter(F.col("late_days") >= 1))
    ranked = top_k(per, ["campus_id", "month"],
                   [F.col("late_days").desc(), F.col("teacher_id").asc()], k, "teacher_id")
    return ranked.select("campus_id", "month", F.col("rank").cast("int"), "teacher_id", "late_days")


def _day_flags(logs: DataFrame) -> DataFrame:
    """Per teacher-day: any On-Time, any Late, any Absent."""
    return logs.groupBy("teacher_id", "date").agg(
        F.coalesce(F.max(F.col("status") == ON_TIME), F.lit(False)).alias("any_on_time"),
        F.coalesce(F.max(F.col("status") == LATE), F.lit(False)).alias("any_late"),
        F.coalesce(F.max(F.col("status") == ABSENT), F.lit(False)).alias("any_absent"))


def absence_streaks(logs: DataFrame, min_days: int = MIN_ABSENCE_RUN) -> DataFrame:
    """Runs of ``min_days`` or more consecutive absent workdays per teacher.

    Workdays are numbered so that Friday is followed by Monday; a run is a
    block of consecutive numbers (gaps-and-islands).  The window per teacher
    holds at most one row per absent weekday.
    """
    d = _day_flags(logs.select("teacher_id", "date", "status"))
    d = d.filter(F.col("any_absent") & ~F.col("any_on_time") & ~F.col("any_late")
                 & is_weekday("date"))
    d = d.withColumn("_idx", workday_index("date"))
    w = Window.partitionBy("teacher_id").orderBy("_idx")
    d = d.withColumn("_grp", F.col("_idx") - F.row_number().over(w))
    runs = d.groupBy("teacher_id", "_grp").agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date"),
        F.count(F.lit(1)).cast("int").alias("days"))
    return runs.filter(F.col("days") >= min_days).select("teacher_id", "start_date",
                                                         "end_date", "days")


def on_time_streaks(logs: DataFrame) -> DataFrame:
    """Each teacher's current run of on-time dates, back from the latest log."""
    d = _day_flags(logs.select("teacher_id", "date", "status"))
    d = d.withColumn("_ok", F.col("any_on_time") & ~F.col("any_late") & ~F.col("any_absent"))
    last_bad = d.groupBy("teacher_id").agg(
        F.max(F.when(~F.col("_ok"), F.col("date"))).alias("_last_bad"))
    d = d.join(last_bad, "teacher_id")
    in_run = F.col("_last_bad").isNull() | (F.col("date") > F.col("_last_bad"))
    return d.groupBy("teacher_id").agg(
        F.count_if(in_run).cast("int").alias("streak"),
        F.min(F.when(in_run, F.col("date"))).alias("since"))


def daily_dashboard(verdicts: DataFrame) -> DataFrame:
    """Per campus and day: check-ins, check-outs, late arrivals, unverified, flagged.

    One pass over the scan verdicts.  A scan's campus is its teacher's
    campus (NULL for unknown teachers), so everything is first aggregated
    per (teacher, day) -- the day's log and its problem scans together --
    and then rolled up per (campus, day).  Both steps combine map-side.
    """
    acc = F.col("reason").isNull()
    per_day = verdicts.groupBy("teacher_id", F.to_date("ts").alias("date")).agg(
        F.min(F.when(acc & (F.col("kind") == "in"), F.col("ts"))).alias("first_in"),
        F.max(F.when(acc & (F.col("kind") == "out"), F.col("ts"))).alias("max_out"),
        F.count_if(F.col("status") == "unverified").alias("unverified"),
        F.count_if(F.col("status") == "flagged").alias("flagged"),
        F.max("teacher_campus_id").alias("campus_id"), F.max("c_cutoff").alias("c_cutoff"))
    has_log = F.col("first_in").isNotNull()
    check_in = truncate_to_second(F.col("first_in"))
    late = has_log & F.col("c_cutoff").isNotNull() & (seconds_of_day(check_in) > F.col("c_cutoff"))
    out = per_day.groupBy("campus_id", "date").agg(
        F.count_if(has_log).alias("check_ins"),
        F.count_if(has_log & (F.col("max_out") >= F.col("first_in"))).alias("check_outs"),
        F.count_if(late).alias("late_arrivals"),
        F.sum("unverified").cast("bigint").alias("unverified"),
        F.sum("flagged").cast("bigint").alias("flagged"))
    measures = ["check_ins", "check_outs", "late_arrivals", "unverified", "flagged"]
    return out.filter(" + ".join(measures) + " > 0")


def arrivals_by_hour(scans: DataFrame) -> DataFrame:
    """Check-in scans per campus, weekday (1 = Monday) and hour of day."""
    d = scans.filter(F.col("kind") == "in").select(
        "scan_id", default_campus(F.col("campus_id")).alias("campus_id"),
        (F.weekday("ts") + 1).alias("weekday"), F.hour("ts").alias("hour"))
    return (d.groupBy("campus_id", "weekday", "hour")
            .agg(F.count_distinct("scan_id").alias("scans"))
            .select("campus_id", F.col("weekday").cast("int"), F.col("hour").cast("int"), "scans"))


def late_scan_arrivals(scans: DataFrame, threshold_s: int = LATE_ARRIVAL_S) -> DataFrame:
    """Per campus and day: scans reaching the collector over two hours late."""
    delay_us = (F.unix_micros("received_at")
                - (ntz_micros("ts") - F.lit(WALL_CLOCK_OFFSET_S * 1000000)))
    d = (scans.select("scan_id", default_campus(F.col("campus_id")).alias("campus_id"),
                      F.to_date("ts").alias("date"), delay_us.alias("_delay"))
         .filter(F.col("_delay") > F.lit(threshold_s * 1000000)))
    return d.groupBy("campus_id", "date").agg(
        F.count_distinct("scan_id").alias("late_scans"),
        F.floor(F.max("_delay") / F.lit(1000000)).cast("bigint").alias("max_delay_seconds"))


def teacher_punctuality_trend(logs: DataFrame, weeks: int = 4) -> DataFrame:
    """Per teacher and week: late share over the last ``weeks`` weeks and its change.

    ``rolling_late_rate`` is late days over present days in the week and the
    ``weeks - 1`` weeks before it; ``change`` compares it with the same
    measure one window earlier, so a coach sees who is slipping before the
    strikes pile up.  The window per teacher holds one row per week.
    """
    d = _one_per_teacher_day(logs, ["status"])
    d = d.filter(F.col("status").isin(ON_TIME, LATE))
    per_week = d.groupBy("teacher_id", week_start("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("present_days"),
        F.count_if(F.col("status") == LATE).alias("late_days"))
    per_week = per_week.withColumn("_wk", F.floor(F.unix_date("week_start") / 7))
    span = Window.partitionBy("teacher_id").orderBy("_wk").rangeBetween(-(weeks - 1), 0)
    before = Window.partitionBy("teacher_id").orderBy("_wk") \
        .rangeBetween(-(2 * weeks - 1), -weeks)
    rate = F.sum("late_days").over(span) / F.sum("present_days").over(span)
    prev = F.sum("late_days").over(before) / F.sum("present_days").over(before)
    return (per_week.withColumn("rolling_late_rate", rate)
            .withColumn("change", rate - prev)
            .select("teacher_id", "week_start", "present_days", "late_days",
                    "rolling_late_rate", "change"))
