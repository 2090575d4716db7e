"""Attendance rules: verify scans, build daily logs, status, check-out, absences.

The nightly pipeline is

    scans -> verify -> daily logs -> status -> automatic check-out
          -> absences -> ids -> logs partitioned by date

Scans are the large fact table.  They are joined to campuses with a
size-checked broadcast and to teachers with a broadcast when the staff table
is small, else a shuffle join that adaptive execution splits when one
account (the shared front-desk kiosk) is hot.  Per teacher-day results are
aggregations, combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.geo import DEFAULT_RADIUS_M, both_finite, distance_meters
from rollcall.functions.timeutil import (
    at_seconds, is_weekday, local_date, seconds_of_day, truncate_to_second)
from rollcall.operators.common import assign_ids, broadcast_if_small

ON_TIME, LATE, ABSENT = "On-Time", "Late", "Absent"
# Hours after the shift end at which a still-open log is closed.
GRACE_HOURS = 2

UNKNOWN_TEACHER = "unknown_teacher"
INACTIVE_TEACHER = "inactive_teacher"
CAMPUS_NOT_FOUND = "campus_not_found"
INVALID_COORDINATES = "invalid_coordinates"
OUTSIDE = "outside"
BAD_QR = "bad_qr"
AFTER_CLOSE = "after_close"
REASONS = [UNKNOWN_TEACHER, INACTIVE_TEACHER, CAMPUS_NOT_FOUND, INVALID_COORDINATES,
           OUTSIDE, BAD_QR, AFTER_CLOSE]
UNVERIFIED_REASONS = [INVALID_COORDINATES, OUTSIDE]

VERIFY_COLUMNS = ["scan_id", "teacher_id", "campus_id", "distance_meters", "reason", "status"]
LOG_COLUMNS = ["id", "teacher_id", "date", "campus_id", "check_in_at", "check_out_at",
               "status", "gps_verified", "auto_checked_out"]


def campus_settings(campuses: DataFrame, *more: Column) -> DataFrame:
    """The columns of a campus that scans and logs are judged by, and ``more``."""
    return campuses.select(
        F.col("id").alias("c_id"), F.col("is_active").alias("c_active"),
        F.col("school_lat").cast("double").alias("c_lat"),
        F.col("school_lng").cast("double").alias("c_lng"),
        F.col("gps_radius_meters").alias("c_radius"), F.col("qr_code").alias("c_qr"),
        F.col("late_cutoff_sec").alias("c_cutoff"), F.col("shift_end_sec").alias("c_shift_end"), *more)


def close_deadline(date_col: Column, shift_end_sec: Column) -> Column:
    """Wall-clock time after which the day is closed: shift end + grace hours."""
    return at_seconds(date_col, shift_end_sec + F.lit(GRACE_HOURS * 3600))


def scan_verdicts(scans: DataFrame, teachers: DataFrame, campuses: DataFrame,
                  dedupe: bool = True, keep: tuple = ()) -> DataFrame:
    """Every distinct scan with its verdict and the columns later steps need.

    Beyond the verdict columns it keeps ``ts``, ``kind``, ``lat``, ``lng``,
    ``teacher_campus_id`` (the teacher's campus, NULL for unknown teachers),
    ``c_cutoff`` and ``c_shift_end``.  Copies of a re-sent scan are
    identical, so any one of them stands for the scan.  ``keep`` names
    further scan columns passed through.
    """
    s = scans.select("scan_id", "teacher_id", "ts", "kind", "lat", "lng", "qr_code",
                     *[c for c in keep if c != "qr_code"])
    if dedupe:
        s = s.dropDuplicates(["scan_id"])
    t = broadcast_if_small(teachers.select(
        F.col("id").alias("t_id"), F.col("campus_id").alias("teacher_campus_id"),
        F.col("is_active").alias("t_active")))
    c = broadcast_if_small(campus_settings(campuses))
    d = (s.join(t, s.teacher_id == t.t_id, "left")
         .join(c, F.col("teacher_campus_id") == F.col("c_id"), "left"))
    return judge_scans(d, keep)


def judge_scans(d: DataFrame, keep: tuple = ()) -> DataFrame:
    """Verdicts of scans that carry their teacher's and campus's columns.

    ``t_id`` and ``c_id`` are NULL where the teacher or the campus is unknown.
    """
    # The distance is its own column so the rule chain below reads it once.
    d = d.withColumn("_d", distance_meters("lat", "lng", "c_lat", "c_lng"))
    dist = F.col("_d")
    radius = F.coalesce(F.col("c_radius"), F.lit(DEFAULT_RADIUS_M))
    reason = (F.when(F.col("t_id").isNull(), F.lit(UNKNOWN_TEACHER))
              .when(~F.coalesce(F.col("t_active"), F.lit(False)), F.lit(INACTIVE_TEACHER))
              .when(F.col("c_id").isNull() | ~F.coalesce(F.col("c_active"), F.lit(False)),
                    F.lit(CAMPUS_NOT_FOUND))
              .when(~both_finite("lat", "lng"), F.lit(INVALID_COORDINATES))
              .when(dist > radius, F.lit(OUTSIDE))
              .when(F.col("c_qr").isNotNull() & ~F.col("qr_code").eqNullSafe(F.col("c_qr")),
                    F.lit(BAD_QR))
              .when(F.col("ts") > close_deadline(F.to_date("ts"), F.col("c_shift_end")),
                    F.lit(AFTER_CLOSE)))
    d = d.withColumn("reason", reason)
    reached_campus = ~F.coalesce(
        F.col("reason").isin(UNKNOWN_TEACHER, INACTIVE_TEACHER, CAMPUS_NOT_FOUND), F.lit(False))
    measured = reached_campus & ~F.coalesce(F.col("reason") == INVALID_COORDINATES, F.lit(False))
    status = (F.when(F.col("reason").isNull(), F.lit("accepted"))
              .when(F.col("reason").isin(*UNVERIFIED_REASONS), F.lit("unverified"))
              .otherwise(F.lit("flagged")))
    return d.select(
        "scan_id", "teacher_id",
        F.when(reached_campus, F.col("c_id")).alias("campus_id"),
        F.when(measured, dist).alias("distance_meters"),
        "reason", status.alias("status"),
        "ts", "kind", "lat", "lng", "teacher_campus_id", "c_cutoff", "c_shift_end", *keep)


def verify_scans(scans: DataFrame, teachers: DataFrame, campuses: DataFrame) -> DataFrame:
    """Accept a scan made inside the teacher's own fence with the entrance code.

    One row per distinct scan id; rejected scans carry their first failing
    reason and a status (unverified for position problems, else flagged).
    """
    return scan_verdicts(scans, teachers, campuses).select(*VERIFY_COLUMNS)


def daily_attendance(verdicts: DataFrame) -> DataFrame:
    """One log per teacher-day with an accepted check-in.

    The check-in is the earliest accepted ``in`` by (ts, scan id); the
    check-out is the latest accepted ``out`` not before it.  Campus, cutoff and
    shift end are those the check-in was judged by.  An aggregation per
    (teacher, day), combined map-side.
    """
    acc = verdicts.filter(F.col("reason").isNull()).withColumn("date", F.to_date("ts"))
    is_in = F.col("kind") == "in"
    agg = acc.groupBy("teacher_id", "date").agg(
        F.min(F.when(is_in, F.struct("ts", "scan_id", "lat", "lng", "teacher_campus_id", "c_cutoff",
                                     "c_shift_end"))).alias("cin"),
        F.max(F.when(F.col("kind") == "out", F.col("ts"))).alias("max_out"))
    agg = agg.filter(F.col("cin").isNotNull())
    return agg.select(
        "teacher_id", "date", F.col("cin.teacher_campus_id").alias("campus_id"),
        truncate_to_second(F.col("cin.ts")).alias("check_in_at"),
        F.col("cin.lat").alias("check_in_lat"), F.col("cin.lng").alias("check_in_lng"),
        F.when(F.col("max_out") >= F.col("cin.ts"), truncate_to_second(F.col("max_out")))
        .alias("check_out_at"),
        "cin.c_cutoff", "cin.c_shift_end")


def status_of(check_in_at: Column, cutoff_sec: Column, campus_found: Column) -> Column:
    """Absent without a check-in; else On-Time up to the cutoff (inclusive), else Late.

    NULL when there is a check-in but no campus to judge it against.
    """
    return (F.when(check_in_at.isNull(), F.lit(ABSENT))
            .when(~campus_found, F.lit(None).cast("string"))
            .when(seconds_of_day(check_in_at) <= cutoff_sec, F.lit(ON_TIME))
            .otherwise(F.lit(LATE)))


def classify_status(logs: DataFrame, campuses: DataFrame) -> DataFrame:
    """Recompute each stored log's status against its campus cutoff."""
    c = broadcast_if_small(campus_settings(campuses).select("c_id", "c_cutoff"))
    d = logs.join(c, logs.campus_id == c.c_id, "left")
    return d.select("id", "teacher_id", "date",
                    status_of(F.col("check_in_at"), F.col("c_cutoff"),
                              F.col("c_id").isNotNull()).alias("status"))


def close_open_logs(logs: DataFrame, shift_end: Column, campus_found: Column,
                    as_of: Column) -> DataFrame:
    """Close logs still open after the deadline; adds ``changed``.

    Closed logs get the later of the shift end and the check-in as
    check-out time and ``auto_checked_out`` true.  Idempotent: a closed log
    is no longer open.
    """
    end_of_shift = at_seconds(F.col("date"), shift_end)
    close = (F.col("check_in_at").isNotNull() & F.col("check_out_at").isNull()
             & campus_found & (as_of > close_deadline(F.col("date"), shift_end)))
    # Decide once, before check_out_at is overwritten: the test reads it.
    closing = F.col("changed")
    return (logs.withColumn("changed", F.coalesce(close, F.lit(False)))
            .withColumn("check_out_at", F.when(closing, F.greatest(end_of_shift,
                                                                   F.col("check_in_at")))
                        .otherwise(F.col("check_out_at")))
            .withColumn("auto_checked_out", F.when(closing, F.lit(True))
                        .otherwise(F.col("auto_checked_out"))))


def auto_checkout(logs: DataFrame, campuses: DataFrame, as_of: Column) -> DataFrame:
    """Stored logs after the automatic check-out rule at wall-clock ``as_of``."""
    c = broadcast_if_small(campus_settings(campuses).select("c_id", "c_shift_end"))
    d = logs.join(c, logs.campus_id == c.c_id, "left")
    d = close_open_logs(d, F.col("c_shift_end"), F.col("c_id").isNotNull(), as_of)
    return d.drop("c_id", "c_shift_end")


def expected_workdays(teachers: DataFrame, start: str, end: str) -> DataFrame:
    """(teacher_id, date, campus_id) for each active teacher's expected workday.

    A teacher is expected Monday to Friday from the later of ``start`` and
    the local date of ``created_at``.  Days are generated per teacher with
    ``sequence``; no join against a calendar is needed.
    """
    start_d, end_d = F.lit(start).cast("date"), F.lit(end).cast("date")
    t = teachers.filter(F.col("is_active")).select(
        F.col("id").alias("teacher_id"), "campus_id",
        F.greatest(start_d, F.coalesce(local_date("created_at"), start_d)).alias("_first"))
    days = F.when(F.col("_first") <= end_d, F.sequence(F.col("_first"), end_d))
    return (t.select("teacher_id", "campus_id", F.explode(days).alias("date"))
            .filter(is_weekday("date")))


def fill_absences(logs: DataFrame, teachers: DataFrame, start: str, end: str) -> DataFrame:
    """An Absent row for every expected teacher-workday without any log."""
    span = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    have = logs.filter(span).select("teacher_id", "date")
    missing = expected_workdays(teachers, start, end).join(have, ["teacher_id", "date"],
                                                           "left_anti")
    return missing.select("teacher_id", "date", "campus_id", F.lit(ABSENT).alias("status"))


def in_days(ts: str, start: str, end: str) -> Column:
    """Wall-clock ``ts`` within days ``start``..``end`` (a range the scan can skip by)."""
    lo = F.lit(start).cast("date").cast("timestamp_ntz")
    hi = F.date_add(F.lit(end).cast("date"), 1).cast("timestamp_ntz")
    return (F.col(ts) >= lo) & (F.col(ts) < hi)


def close_days(scans: DataFrame, teachers: DataFrame, campuses: DataFrame,
               logs: DataFrame, start: str, end: str, as_of: Column):
    """Final daily logs for days ``start``..``end`` and the rejected scans.

    Returns ``(day_logs, rejected)``.  ``day_logs`` has one row per
    teacher-day: logs with a check-in (status, automatic check-out at
    ``as_of``) and an Absent row per missed workday.  Ids lie above the
    maximum id of ``logs`` and increase by (date, teacher id); the per-date
    numbering never needs a single-partition window.
    """
    verdicts = scan_verdicts(scans.filter(in_days("ts", start, end)), teachers, campuses)
    top = logs.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    days = with_new_ids(all_days(verdicts, teachers, start, end, as_of), top)
    return days, verdicts.filter(F.col("reason").isNotNull())


def present_days(verdicts: DataFrame, as_of: Column) -> DataFrame:
    """Logs with a check-in: status, automatic check-out at ``as_of``, GPS-verified."""
    present = daily_attendance(verdicts)
    present = present.withColumn(
        "status", status_of(F.col("check_in_at"), F.col("c_cutoff"),
                            F.col("c_cutoff").isNotNull()))
    present = close_open_logs(present.withColumn("auto_checked_out", F.lit(False)),
                              F.col("c_shift_end"), F.col("c_shift_end").isNotNull(), as_of)
    return present.select(
        "teacher_id", "date", "campus_id", "check_in_at", "check_out_at", "status",
        F.lit(True).alias("gps_verified"), "auto_checked_out")


def absent_days(missing: DataFrame) -> DataFrame:
    """Absent log rows for (teacher_id, date, campus_id) rows."""
    return missing.select(
        "teacher_id", "date", "campus_id",
        F.lit(None).cast("timestamp_ntz").alias("check_in_at"),
        F.lit(None).cast("timestamp_ntz").alias("check_out_at"), F.lit(ABSENT).alias("status"),
        F.lit(False).alias("gps_verified"), F.lit(False).alias("auto_checked_out"))


def all_days(verdicts: DataFrame, teachers: DataFrame, start: str, end: str, as_of: Column) -> DataFrame:
    """Daily logs with status, automatic check-out and absences, still without ids."""
    present = present_days(verdicts, as_of)
    return present.unionByName(absent_days(fill_absences(present, teachers, start, end)))


def with_new_ids(days: DataFrame, id_floor: int) -> DataFrame:
    """Daily logs with ids above ``id_floor``, increasing by (date, teacher id)."""
    return assign_ids(days, F.lit(int(id_floor)).cast("bigint"), F.unix_date("date"),
                      ["date", "teacher_id"]).select(*LOG_COLUMNS)


def keep_ids(new_days: DataFrame, previous: DataFrame, id_floor: int,
             previous_max: int | None = None) -> DataFrame:
    """Reuse the id a teacher-day already has; number new teacher-days above all ids.

    ``previous`` holds earlier results (``teacher_id``, ``date``, ``id``) at
    least for the keys of ``new_days``.  New teacher-days get ids above
    ``max(id_floor, previous_max)`` in (date, teacher id) order;
    ``previous_max`` defaults to the largest id in ``previous``.
    """
    old = previous.select("teacher_id", "date", F.col("id").alias("_old_id"))
    d = new_days.drop("id").join(old, ["teacher_id", "date"], "left")
    if previous_max is None:
        previous_max = int(previous.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    top = max(int(previous_max), int(id_floor))
    fresh = assign_ids(d.filter(F.col("_old_id").isNull()), F.lit(top).cast("bigint"),
                       F.unix_date("date"), ["date", "teacher_id"])
    kept = d.filter(F.col("_old_id").isNotNull()).withColumn("id", F.col("_old_id"))
    return kept.unionByName(fresh).select(*LOG_COLUMNS)
