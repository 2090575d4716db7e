"""Reporting jobs over stored daily logs, scans and login attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.operators import fraud as fr
from rollcall.operators import reports as rp
from rollcall.plans import sqltext as sq
from rollcall.session import output_dir, reliable_checkpoint
from rollcall.sources.tables import read_table

HISTORY_START, HISTORY_END = "2026-02-01", "2026-02-27"
CALENDAR_MONTH = "2026-02-01"

PAYROLL_SCHEMA = T.StructType([
    T.StructField("teacher_id", T.LongType()), T.StructField("full_name", T.StringType()),
    T.StructField("position", T.StringType()), T.StructField("on_time_days", T.LongType()),
    T.StructField("late_days", T.LongType()), T.StructField("absent_days", T.LongType()),
    T.StructField("auto_checkouts", T.LongType()), T.StructField("seconds_worked", T.LongType()),
    T.StructField("month", T.DateType()), T.StructField("campus_id", T.LongType()),
])
PAYROLL_COLUMNS = ["month", "campus_id", "teacher_id", "full_name", "position", "on_time_days",
                   "late_days", "absent_days", "auto_checkouts", "seconds_worked"]


def _logs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attendance_logs")


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher and month: day counts by status, auto check-outs, seconds worked."""
    return rp.monthly_summary(_logs(spark, data_dir))


def write_payroll(report: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write the payroll report by month and campus, replacing only those partitions.

    ``file_format`` is ``parquet``, or ``csv`` for files a spreadsheet opens.
    """
    (report.write.mode("overwrite").format(file_format).option("header", True)
     .option("partitionOverwriteMode", "dynamic").partitionBy("month", "campus_id").save(path))


def export_payroll(report: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write the report and return the partitions just written, read back.

    Partitions of earlier exports stay in the folder but are not returned.
    """
    spark = report.sparkSession
    report = report.persist()
    write_payroll(report, path, file_format)
    parts = reliable_checkpoint(report.select(
        F.col("month").alias("_month"), F.col("campus_id").alias("_campus")).distinct())
    report.unpersist()
    stored = spark.read.schema(PAYROLL_SCHEMA).format(file_format).option("header", True).load(path)
    return stored.join(parts, stored.month.eqNullSafe(parts["_month"])
                       & stored.campus_id.eqNullSafe(parts["_campus"]), "left_semi") \
        .select(*PAYROLL_COLUMNS)


def export_monthly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the monthly payroll report as files and return it read back."""
    report = rp.payroll_report(rp.monthly_summary(_logs(spark, data_dir)),
                               read_table(spark, data_dir, "teachers"))
    return export_payroll(report, output_dir(spark, data_dir, "payroll_report"))


def attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every teacher's logs of the history range, newest first."""
    return rp.attendance_history(_logs(spark, data_dir), HISTORY_START, HISTORY_END)


def attendance_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher-week calendar of the report month."""
    return rp.attendance_calendar(_logs(spark, data_dir), CALENDAR_MONTH)


def hours_worked_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher and week: seconds worked, closed days, automatic check-outs."""
    return rp.hours_worked_weekly(_logs(spark, data_dir))


def late_rate_by_campus_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly share of late arrivals per campus."""
    return rp.late_rate_by_campus_week(_logs(spark, data_dir))


def top_late_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campus and month, the five teachers with most late days."""
    return rp.top_late_teachers(_logs(spark, data_dir))


def absence_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of three or more consecutive absent workdays."""
    return rp.absence_streaks(_logs(spark, data_dir))


def on_time_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each teacher's current on-time run."""
    return rp.on_time_streaks(_logs(spark, data_dir))


def arrivals_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in scans per campus, weekday and hour."""
    return rp.arrivals_by_hour(read_table(spark, data_dir, "scans"))


def late_scan_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans reaching the collector more than two hours late, per campus and day."""
    return rp.late_scan_arrivals(read_table(spark, data_dir, "scans"))


def duplicate_scans_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-sent scans and repeat taps within five minutes."""
    return fr.duplicate_scans_report(read_table(spark, data_dir, "scans"))


def scan_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bursts of repeated tapping per teacher."""
    return fr.scan_bursts(read_table(spark, data_dir, "scans"))


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive scans implying travel faster than 150 km/h."""
    return fr.impossible_travel(read_table(spark, data_dir, "scans"))


def shared_sender_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """App accounts that sent scans for more than one teacher."""
    return fr.shared_sender_accounts(read_table(spark, data_dir, "scans"))


def sender_teacher_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teachers linked through shared sending accounts."""
    return fr.sender_teacher_groups(read_table(spark, data_dir, "scans"))


def login_failure_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phones with five or more failed logins in a ten-minute window."""
    return fr.login_failure_bursts(read_table(spark, data_dir, "login_attempts"))



# Reference SQL of the jobs above, over the tables as views.

_WORKED = ("CASE WHEN check_in_at IS NOT NULL AND check_out_at IS NOT NULL "
           "AND check_out_at >= check_in_at THEN "
           "(epoch_us(check_out_at) - epoch_us(check_in_at)) // 1000000 END")

MONTHLY_SUMMARY_SQL = f"""
SELECT teacher_id, {sq.month_start('date')} AS month,
       count(*) FILTER (WHERE status = 'On-Time') AS on_time_days,
       count(*) FILTER (WHERE status = 'Late') AS late_days,
       count(*) FILTER (WHERE status = 'Absent') AS absent_days,
       count(*) FILTER (WHERE auto_checked_out) AS auto_checkouts,
       CAST(coalesce(sum({_WORKED}), 0) AS BIGINT) AS seconds_worked
FROM {sq.first_log_per_day()} GROUP BY 1, 2
"""

EXPORT_MONTHLY_REPORT_SQL = f"""
SELECT m.month, t.campus_id, m.teacher_id, t.full_name, t.position, m.on_time_days,
       m.late_days, m.absent_days, m.auto_checkouts, m.seconds_worked
FROM ({MONTHLY_SUMMARY_SQL}) m JOIN teachers t ON t.id = m.teacher_id
"""

ATTENDANCE_HISTORY_SQL = f"""
SELECT id, teacher_id, date, check_in_at, check_out_at, status,
       CAST(row_number() OVER (PARTITION BY teacher_id ORDER BY date DESC, id DESC) AS INTEGER)
         AS list_position
FROM attendance_logs WHERE date BETWEEN DATE '{HISTORY_START}' AND DATE '{HISTORY_END}'
"""

ATTENDANCE_CALENDAR_SQL = f"""
SELECT teacher_id, {sq.week_start('date')} AS week_start,
       max(status) FILTER (WHERE isodow(date) = 1) AS mon,
       max(status) FILTER (WHERE isodow(date) = 2) AS tue,
       max(status) FILTER (WHERE isodow(date) = 3) AS wed,
       max(status) FILTER (WHERE isodow(date) = 4) AS thu,
       max(status) FILTER (WHERE isodow(date) = 5) AS fri
FROM {sq.first_log_per_day()}
WHERE date >= DATE '{CALENDAR_MONTH}' AND date < DATE '{CALENDAR_MONTH}' + INTERVAL 1 MONTH
GROUP BY 1, 2
"""

HOURS_WORKED_WEEKLY_SQL = f"""
SELECT teacher_id, {sq.week_start('date')} AS week_start,
       CAST(coalesce(sum({_WORKED}), 0) AS BIGINT) AS seconds_worked,
       count(*) FILTER (WHERE check_in_at IS NOT NULL AND check_out_at IS NOT NULL) AS days_closed,
       count(*) FILTER (WHERE auto_checked_out) AS auto_checkouts
FROM {sq.first_log_per_day()} GROUP BY 1, 2
"""

LATE_RATE_BY_CAMPUS_WEEK_SQL = f"""
SELECT campus_id, {sq.week_start('date')} AS week_start, count(*) AS present,
       count(*) FILTER (WHERE status = 'Late') AS late,
       count(*) FILTER (WHERE status = 'Late') / count(*) AS late_rate
FROM {sq.first_log_per_day()} WHERE status IN ('On-Time', 'Late') GROUP BY 1, 2
"""

TOP_LATE_TEACHERS_SQL = f"""
SELECT campus_id, month, CAST(rnk AS INTEGER) AS rank, teacher_id, late_days FROM (
  SELECT campus_id, {sq.month_start('date')} AS month, teacher_id,
         count(*) FILTER (WHERE status = 'Late') AS late_days,
         row_number() OVER (PARTITION BY campus_id, {sq.month_start('date')}
                            ORDER BY count(*) FILTER (WHERE status = 'Late') DESC, teacher_id)
           AS rnk
  FROM {sq.first_log_per_day()} GROUP BY campus_id, {sq.month_start('date')}, teacher_id
  HAVING count(*) FILTER (WHERE status = 'Late') >= 1)
WHERE rnk <= 5
"""

_DAY_FLAGS = """
SELECT teacher_id, date, coalesce(bool_or(status = 'On-Time'), false) AS any_on_time,
       coalesce(bool_or(status = 'Late'), false) AS any_late,
       coalesce(bool_or(status = 'Absent'), false) AS any_absent
FROM attendance_logs GROUP BY 1, 2
"""

ABSENCE_STREAKS_SQL = f"""
WITH a AS (
  SELECT teacher_id, date,
         (date_diff('day', DATE '1970-01-05', date) // 7) * 5
           + (date_diff('day', DATE '1970-01-05', date) % 7) AS idx
  FROM ({_DAY_FLAGS})
  WHERE any_absent AND NOT any_on_time AND NOT any_late AND isodow(date) <= 5),
g AS (SELECT *, idx - row_number() OVER (PARTITION BY teacher_id ORDER BY idx) AS grp FROM a)
SELECT teacher_id, min(date) AS start_date, max(date) AS end_date, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY teacher_id, grp HAVING count(*) >= 3
"""

ON_TIME_STREAKS_SQL = f"""
WITH d AS (SELECT *, any_on_time AND NOT any_late AND NOT any_absent AS ok FROM ({_DAY_FLAGS})),
b AS (SELECT teacher_id, max(date) FILTER (WHERE NOT ok) AS last_bad FROM d GROUP BY 1)
SELECT d.teacher_id,
       CAST(count(*) FILTER (WHERE b.last_bad IS NULL OR d.date > b.last_bad) AS INTEGER) AS streak,
       min(d.date) FILTER (WHERE b.last_bad IS NULL OR d.date > b.last_bad) AS since
FROM d JOIN b USING (teacher_id) GROUP BY d.teacher_id
"""

ARRIVALS_BY_HOUR_SQL = f"""
SELECT {sq.default_campus('campus_id')} AS campus_id, CAST(isodow(ts) AS INTEGER) AS weekday,
       CAST(hour(ts) AS INTEGER) AS hour, count(DISTINCT scan_id) AS scans
FROM scans WHERE kind = 'in' GROUP BY 1, 2, 3
"""

LATE_SCAN_ARRIVALS_SQL = f"""
SELECT campus_id, date, count(DISTINCT scan_id) AS late_scans,
       max(delay_us) // 1000000 AS max_delay_seconds
FROM (SELECT scan_id, {sq.default_campus('campus_id')} AS campus_id, CAST(ts AS DATE) AS date,
             epoch_us(received_at) - (epoch_us(ts) - 25200000000) AS delay_us FROM scans)
WHERE delay_us > 7200000000 GROUP BY 1, 2
"""

_DISTINCT_SCANS = "(SELECT * FROM scans QUALIFY row_number() OVER (PARTITION BY scan_id) = 1)"

DUPLICATE_SCANS_REPORT_SQL = f"""
WITH c AS (SELECT scan_id, count(*) AS copies FROM scans GROUP BY 1),
p AS (SELECT scan_id, ts,
             lag(scan_id) OVER w AS prev_id, lag(ts) OVER w AS prev_ts
      FROM {_DISTINCT_SCANS}
      WINDOW w AS (PARTITION BY teacher_id, kind ORDER BY ts, scan_id)),
r AS (SELECT p.scan_id, c.copies,
             CASE WHEN prev_ts IS NOT NULL
                   AND epoch_us(ts) - epoch_us(prev_ts) <= 300000000 THEN prev_id END AS prev_scan_id
      FROM p JOIN c USING (scan_id))
SELECT scan_id, copies, prev_scan_id FROM r WHERE copies > 1 OR prev_scan_id IS NOT NULL
"""

SCAN_BURSTS_SQL = f"""
WITH p AS (SELECT teacher_id, scan_id, ts, kind,
                  lag(ts) OVER (PARTITION BY teacher_id ORDER BY ts, scan_id) AS prev_ts
           FROM {_DISTINCT_SCANS}),
b AS (SELECT *, sum(CASE WHEN prev_ts IS NULL
                          OR epoch_us(ts) - epoch_us(prev_ts) > 300000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY teacher_id ORDER BY ts, scan_id) AS burst
      FROM p)
SELECT teacher_id, min(ts) AS burst_start, max(ts) AS burst_end, count(*) AS scans,
       count(DISTINCT kind) AS kinds
FROM b GROUP BY teacher_id, burst HAVING count(*) >= 2
"""

IMPOSSIBLE_TRAVEL_SQL = f"""
WITH p AS (SELECT scan_id, teacher_id, ts, lat, lng,
                  lag(scan_id) OVER w AS prev_scan_id, lag(ts) OVER w AS prev_ts,
                  lag(lat) OVER w AS prev_lat, lag(lng) OVER w AS prev_lng
           FROM {_DISTINCT_SCANS} WHERE {sq.finite('lat', 'lng')}
           WINDOW w AS (PARTITION BY teacher_id ORDER BY ts, scan_id)),
q AS (SELECT scan_id, prev_scan_id, teacher_id,
             (epoch_us(ts) - epoch_us(prev_ts)) // 1000000 AS seconds,
             {sq.distance('prev_lat', 'prev_lng', 'lat', 'lng')} AS distance_meters
      FROM p WHERE prev_scan_id IS NOT NULL),
r AS (SELECT *, CASE WHEN seconds > 0 THEN distance_meters / seconds * 3.6 END AS speed_kmh
      FROM q)
SELECT scan_id, prev_scan_id, teacher_id, seconds, distance_meters, speed_kmh FROM r
WHERE distance_meters > 1000 AND (seconds = 0 OR speed_kmh > 150)
"""

SHARED_SENDER_ACCOUNTS_SQL = """
SELECT sender_telegram_id, count(DISTINCT teacher_id) AS teachers, count(DISTINCT scan_id) AS scans
FROM scans WHERE sender_telegram_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT teacher_id) >= 2
"""

LOGIN_FAILURE_BURSTS_SQL = f"""
SELECT phone, window_start, count(*) AS failures, min(attempted_at) AS first_attempt,
       max(attempted_at) AS last_attempt
FROM (SELECT {sq.strip_ws('phone')} AS phone, attempted_at,
             make_timestamptz(((epoch_us(attempted_at) // 600000000) * 600000000)) AS window_start
      FROM login_attempts WHERE NOT credential_ok)
GROUP BY 1, 2 HAVING count(*) >= 5
"""


def teacher_punctuality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per teacher and week: four-week late share and its change."""
    return rp.teacher_punctuality_trend(_logs(spark, data_dir))


TEACHER_PUNCTUALITY_TREND_SQL = f"""
WITH w AS (
  SELECT teacher_id, {sq.week_start('date')} AS week_start, count(*) AS present_days,
         count(*) FILTER (WHERE status = 'Late') AS late_days
  FROM {sq.first_log_per_day()} WHERE status IN ('On-Time', 'Late') GROUP BY 1, 2)
SELECT a.teacher_id, a.week_start, a.present_days, a.late_days,
       (SELECT sum(late_days) / sum(present_days) FROM w b WHERE b.teacher_id = a.teacher_id
          AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start)
         AS rolling_late_rate,
       (SELECT sum(late_days) / sum(present_days) FROM w b WHERE b.teacher_id = a.teacher_id
          AND b.week_start BETWEEN a.week_start - INTERVAL 21 DAY AND a.week_start)
       - (SELECT sum(late_days) / sum(present_days) FROM w b WHERE b.teacher_id = a.teacher_id
          AND b.week_start BETWEEN a.week_start - INTERVAL 49 DAY
                               AND a.week_start - INTERVAL 28 DAY) AS change
FROM w a
"""
