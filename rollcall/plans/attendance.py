"""Attendance jobs: verification, daily logs, the nightly close and its
incremental form, strikes and the dashboard.

Result tables of daily logs are written partitioned by ``date`` with dynamic
partition overwrite, so a rerun replaces exactly the days it closes and
readers prune to the days they ask for.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.timeutil import utc_instant, wall_clock, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators import reports as rp
from rollcall.operators import strikes as sk
from rollcall.operators.common import assign_ids
from rollcall.plans import sqltext as sq
from rollcall.session import output_dir
from rollcall.sources.schemas import CLOSED_LOGS
from rollcall.sources.tables import read_table
from rollcall.session import reliable_checkpoint

# The scan span the nightly close covers, and the moment it runs.
SPAN_START, SPAN_END = "2026-03-02", "2026-05-31"
CLOSE_AS_OF = "2026-06-01 00:00:00"
# Stored logs: the span absences are filled for, and the check-out run time.
LOG_START, LOG_END = "2026-01-05", "2026-02-27"
CHECKOUT_AS_OF = "2026-02-27 18:30:00"
# Strike runs: as a UTC instant (issue) and as campus wall clock (nightly job).
STRIKE_AS_OF_UTC = "2026-02-28 00:00:00"
STRIKE_AS_OF_WALL = "2026-02-28 00:00:00"
# The previous incremental run saw scans received up to this instant.
INCREMENT_MARK = "2026-05-24 00:00:00"


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    scans, teachers, campuses = _tables(spark, data_dir, "scans", "teachers", "campuses")
    return att.scan_verdicts(scans, teachers, campuses)


def verify_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict of every distinct scan: accepted, or the reason it was rejected."""
    return verdicts(spark, data_dir).select(*att.VERIFY_COLUMNS)


def daily_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log per teacher-day from accepted scans."""
    return att.daily_attendance(verdicts(spark, data_dir)).drop("c_cutoff", "c_shift_end")


def classify_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of every stored log recomputed against its campus cutoff."""
    logs, campuses = _tables(spark, data_dir, "attendance_logs", "campuses")
    return att.classify_status(logs, campuses)


def auto_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored logs after the automatic check-out at the end of the stored span."""
    logs, campuses = _tables(spark, data_dir, "attendance_logs", "campuses")
    return att.auto_checkout(logs, campuses, wall_clock(CHECKOUT_AS_OF)).select(
        "id", "check_out_at", "auto_checked_out", "changed")


def fill_absences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absent rows for expected teacher-workdays the stored logs miss."""
    logs, teachers = _tables(spark, data_dir, "attendance_logs", "teachers")
    return att.fill_absences(logs, teachers, LOG_START, LOG_END)


def assign_absence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids for the added absence rows, above the largest log id, by (date, teacher)."""
    logs = read_table(spark, data_dir, "attendance_logs")
    top = logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    added = fill_absences(spark, data_dir)
    return assign_ids(added, F.lit(int(top)).cast("bigint"), F.unix_date("date"),
                      ["date", "teacher_id"]).select("teacher_id", "date", "id")


def _read_logs(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(CLOSED_LOGS).parquet(path)
    except AnalysisException:
        return None


def write_days(days: DataFrame, path: str) -> None:
    (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date").parquet(path))


def in_span(df: DataFrame, start: str, end: str) -> DataFrame:
    return df.filter(F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))


def _replace_days(days: DataFrame, path: str, start: str, end: str) -> None:
    """Make ``days`` the whole content of the dates ``start``..``end`` stored at ``path``.

    Dates with rows are overwritten as partitions.  A stored date that has no
    rows any more is overwritten with an empty file, so nothing old remains.
    Other dates stay as they are.  ``days`` is read again for a stored table:
    pass rows that were kept or written before.
    """
    spark, emptied = days.sparkSession, []
    try:
        stored = in_span(spark.read.schema("date date").parquet(path), start, end).distinct()
    except AnalysisException:
        stored = None
    if stored is not None:
        # At most one row per day of the span.
        emptied = stored.join(days.select("date").distinct(), "date", "left_anti").collect()
    write_days(days, path)
    for row in emptied:
        (days.limit(0).drop("date").write.mode("overwrite")
         .parquet(f"{path}/date={row['date'].isoformat()}"))


def close_span(spark: SparkSession, scans: DataFrame, teachers: DataFrame, campuses: DataFrame,
               logs: DataFrame, start: str, end: str, as_of_wall: str,
               logs_path: str, quarantine_path: str) -> DataFrame:
    """Close days ``start``..``end`` into ``logs_path``; rejected scans to quarantine.

    The scan verdicts are computed once and kept (memory, spilling to disk)
    for both outputs.  Both tables are stored by date and a rerun replaces
    every day of the span.  A teacher-day already in ``logs_path`` keeps its
    id; then the new rows are checkpointed before the overwrite, so the job
    never overwrites files it is still reading.
    """
    verdicts = att.scan_verdicts(scans.filter(att.in_days("ts", start, end)), teachers,
                                 campuses).persist(StorageLevel.MEMORY_AND_DISK)
    rejected = verdicts.filter(F.col("reason").isNotNull()).select(
        "scan_id", "teacher_id", "ts", "kind", "lat", "lng", "campus_id", "distance_meters",
        "reason", "status", F.to_date("ts").alias("date"))
    _replace_days(rejected, quarantine_path, start, end)
    floor = int(logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
    # Numbering reads the days more than once, so they are stored before it.
    days = reliable_checkpoint(att.all_days(verdicts, teachers, start, end, wall_clock(as_of_wall)))
    verdicts.unpersist()
    previous = _read_logs(spark, logs_path)
    if previous is None:
        days = att.with_new_ids(days, floor)
    else:
        top = int(previous.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0])
        days = reliable_checkpoint(
            att.keep_ids(days, in_span(previous, start, end), floor, top))
    _replace_days(days.select(*att.LOG_COLUMNS), logs_path, start, end)
    return in_span(spark.read.schema(CLOSED_LOGS).parquet(logs_path), start, end) \
        .select(*att.LOG_COLUMNS)


def close_attendance_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly close of the scan span into final daily logs, written by date."""
    scans, teachers, campuses, logs = _tables(
        spark, data_dir, "scans", "teachers", "campuses", "attendance_logs")
    return close_span(spark, scans, teachers, campuses, logs, SPAN_START, SPAN_END, CLOSE_AS_OF,
                      output_dir(spark, data_dir, "closed_days"),
                      output_dir(spark, data_dir, "rejected_scans"))


def _read_mark(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path).first()["high_water_mark"]
    except AnalysisException:
        return None


def _write_mark(spark: SparkSession, path: str, mark: DataFrame) -> None:
    mark.select(F.col("m").alias("high_water_mark")).coalesce(1) \
        .write.mode("overwrite").parquet(path)


def apply_increment(spark: SparkSession, scans: DataFrame, teachers: DataFrame,
                    campuses: DataFrame, logs: DataFrame, state_path: str, mark_path: str,
                    start: str = SPAN_START, end: str = SPAN_END,
                    as_of_wall: str = CLOSE_AS_OF) -> DataFrame:
    """Merge the teacher-days touched by scans received after the last run.

    Only scans with ``received_at`` above the stored high-water mark are
    read to find the touched (teacher, day) keys.  Those keys are recomputed
    from all their scans (read from the range of touched dates only) and merged into the logs by key: a key already
    present keeps its id, a new key is numbered above the previous maximum.
    With no new scans nothing changes.
    """
    mark = _read_mark(spark, mark_path)
    fresh = scans if mark is None else scans.filter(F.col("received_at") > F.lit(mark))
    fresh = fresh.filter(att.in_days("ts", start, end))
    touched = reliable_checkpoint(
        fresh.select("teacher_id", F.to_date("ts").alias("date")).distinct())
    if touched.isEmpty():
        return in_span(spark.read.schema(CLOSED_LOGS).parquet(state_path), start, end)
    new_mark = fresh.agg(F.max("received_at").alias("m"))
    first, last = touched.agg(F.min("date"), F.max("date")).first()
    affected = (scans.filter(att.in_days("ts", first.isoformat(), last.isoformat()))
                .withColumn("date", F.to_date("ts"))
                .join(touched, ["teacher_id", "date"], "left_semi").drop("date"))
    verdicts = att.scan_verdicts(affected, teachers, campuses)
    present = att.present_days(verdicts, wall_clock(as_of_wall))
    # Absences only for touched keys: expected workdays of active teachers
    # that the recomputed logs do not cover.
    expected = (att.expected_workdays(teachers, start, end)
                .join(touched, ["teacher_id", "date"], "left_semi"))
    missing = expected.join(present.select("teacher_id", "date"), ["teacher_id", "date"],
                            "left_anti")
    days = present.unionByName(att.absent_days(missing))
    previous = spark.read.schema(CLOSED_LOGS).parquet(state_path)
    floor = logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    top = previous.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # Only the dates the increment touched are read back and rewritten
    # (partition pruning on the date-partitioned logs).
    changed_dates = touched.select("date").distinct()
    on_dates = previous.join(changed_dates, "date", "left_semi")
    merged = att.keep_ids(days, on_dates, int(floor), int(top))
    untouched = on_dates.join(touched, ["teacher_id", "date"], "left_anti")
    result = reliable_checkpoint(untouched.select(*att.LOG_COLUMNS).unionByName(merged))
    write_days(result, state_path)
    _write_mark(spark, mark_path, new_mark)
    return in_span(spark.read.schema(CLOSED_LOGS).parquet(state_path), start, end)


def incremental_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the scans received since the last run into the stored daily logs.

    Without a stored mark there is no earlier run: the span is first closed
    as of ``INCREMENT_MARK``.  A later call goes on from the mark it finds.
    """
    scans, teachers, campuses, logs = _tables(
        spark, data_dir, "scans", "teachers", "campuses", "attendance_logs")
    state = output_dir(spark, data_dir, "incremental/logs")
    mark_path = output_dir(spark, data_dir, "incremental/high_water_mark")
    if _read_mark(spark, mark_path) is None:
        earlier = scans.filter(F.col("received_at") <= utc_instant(INCREMENT_MARK))
        days, _ = att.close_days(earlier, teachers, campuses, logs, SPAN_START, SPAN_END,
                                 wall_clock(CLOSE_AS_OF))
        days.select(*att.LOG_COLUMNS).write.mode("overwrite").partitionBy("date").parquet(state)
        _write_mark(spark, mark_path, spark.range(1).select(utc_instant(INCREMENT_MARK).alias("m")))
    return apply_increment(spark, scans, teachers, campuses, logs, state, mark_path)


def daily_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campus and day: check-ins, check-outs, late arrivals, unverified, flagged."""
    return rp.daily_dashboard(verdicts(spark, data_dir))


def issue_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New strikes for automatic check-outs that have none."""
    logs, strikes = _tables(spark, data_dir, "attendance_logs", "strikes")
    return sk.issue_strikes(logs, strikes, utc_instant(STRIKE_AS_OF_UTC))


def reconcile_strike_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed strike counts against the cached ones."""
    teachers, strikes = _tables(spark, data_dir, "teachers", "strikes")
    return sk.reconcile_strike_counts(teachers, strikes)


def flag_three_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes numbered per teacher, the third and later flagged."""
    return sk.flag_three_strikes(read_table(spark, data_dir, "strikes"))


def run_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly strike job; writes closed logs, all strikes and refreshed teachers."""
    logs, strikes, teachers, campuses = _tables(
        spark, data_dir, "attendance_logs", "strikes", "teachers", "campuses")
    as_of = wall_clock(STRIKE_AS_OF_WALL)
    report, closed, all_strikes, updated = sk.run_strikes(
        logs, strikes, teachers, campuses, as_of, wall_clock_to_instant(as_of))
    closed.write.mode("overwrite").parquet(output_dir(spark, data_dir, "strike_run/attendance_logs"))
    all_strikes.write.mode("overwrite").parquet(output_dir(spark, data_dir, "strike_run/strikes"))
    updated.write.mode("overwrite").parquet(output_dir(spark, data_dir, "strike_run/teachers"))
    path = output_dir(spark, data_dir, "strike_run/report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Reference SQL of the jobs above, over the tables as views.

def _verdicts_sql(where: str = "true") -> str:
    """Verdicts, accepted-scan day logs and their status, as CTEs ``verdicts`` and ``logs``."""
    return f"""
WITH s AS (SELECT * FROM scans WHERE {where}
           QUALIFY row_number() OVER (PARTITION BY scan_id) = 1),
j AS (
  SELECT s.scan_id, s.teacher_id, s.ts, s.kind, s.lat, s.lng, s.qr_code, t.id AS tid,
         t.is_active AS tact, t.campus_id AS teacher_campus_id, c.id AS cid,
         c.is_active AS cact, c.gps_radius_meters AS r, c.qr_code AS cqr, c.shift_end_sec,
         c.late_cutoff_sec,
         CASE WHEN {sq.finite('s.lat', 's.lng')} THEN
              {sq.distance('s.lat', 's.lng', 'CAST(c.school_lat AS DOUBLE)',
                           'CAST(c.school_lng AS DOUBLE)')} END AS d
  FROM s LEFT JOIN teachers t ON t.id = s.teacher_id LEFT JOIN campuses c ON c.id = t.campus_id),
v AS (
  SELECT *, CASE WHEN tid IS NULL THEN 'unknown_teacher'
                 WHEN NOT coalesce(tact, false) THEN 'inactive_teacher'
                 WHEN cid IS NULL OR NOT coalesce(cact, false) THEN 'campus_not_found'
                 WHEN NOT ({sq.finite('lat', 'lng')}) THEN 'invalid_coordinates'
                 WHEN d > r THEN 'outside'
                 WHEN cqr IS NOT NULL AND qr_code IS DISTINCT FROM cqr THEN 'bad_qr'
                 WHEN ts > CAST(CAST(ts AS DATE) AS TIMESTAMP) + to_seconds(shift_end_sec + 7200)
                      THEN 'after_close' END AS reason
  FROM j),
verdicts AS (
  SELECT *, CASE WHEN reason IS NULL THEN 'accepted'
                 WHEN reason IN ('invalid_coordinates', 'outside') THEN 'unverified'
                 ELSE 'flagged' END AS status FROM v),
days AS (
  SELECT teacher_id, CAST(ts AS DATE) AS date, max(teacher_campus_id) AS campus_id,
         min((ts, scan_id)) FILTER (WHERE kind = 'in') AS cin,
         arg_min(lat, (ts, scan_id)) FILTER (WHERE kind = 'in') AS cin_lat,
         arg_min(lng, (ts, scan_id)) FILTER (WHERE kind = 'in') AS cin_lng,
         max(ts) FILTER (WHERE kind = 'out') AS max_out, max(late_cutoff_sec) AS cutoff
  FROM verdicts WHERE reason IS NULL GROUP BY 1, 2 HAVING cin IS NOT NULL),
logs AS (
  SELECT teacher_id, date, campus_id, date_trunc('second', cin[1]) AS check_in_at,
         cin_lat AS check_in_lat, cin_lng AS check_in_lng,
         CASE WHEN max_out >= cin[1] THEN date_trunc('second', max_out) END AS check_out_at,
         CASE WHEN {sq.seconds_of_day('cin[1]')} <= cutoff THEN 'On-Time' ELSE 'Late' END
           AS status
  FROM days)
"""


_VERDICTS = _verdicts_sql()

VERIFY_SCANS_SQL = _VERDICTS + """
SELECT scan_id, teacher_id,
       CASE WHEN reason IN ('unknown_teacher', 'inactive_teacher', 'campus_not_found')
            THEN NULL ELSE cid END AS campus_id,
       CASE WHEN reason IS NULL OR reason IN ('outside', 'bad_qr', 'after_close')
            THEN d END AS distance_meters,
       reason, status
FROM verdicts
"""

DAILY_ATTENDANCE_SQL = _VERDICTS + """
SELECT teacher_id, date, campus_id, check_in_at, check_in_lat, check_in_lng, check_out_at
FROM logs
"""

DAILY_DASHBOARD_SQL = _VERDICTS + """
, parts AS (
  SELECT campus_id, date, 1 AS check_ins, CAST(check_out_at IS NOT NULL AS INT) AS check_outs,
         CAST(status = 'Late' AS INT) AS late_arrivals, 0 AS unverified, 0 AS flagged FROM logs
  UNION ALL
  SELECT teacher_campus_id, CAST(ts AS DATE), 0, 0, 0, CAST(status = 'unverified' AS INT),
         CAST(status = 'flagged' AS INT) FROM verdicts WHERE status <> 'accepted')
SELECT campus_id, date, sum(check_ins) AS check_ins, sum(check_outs) AS check_outs,
       sum(late_arrivals) AS late_arrivals, sum(unverified) AS unverified, sum(flagged) AS flagged
FROM parts GROUP BY campus_id, date
HAVING sum(check_ins) + sum(check_outs) + sum(late_arrivals) + sum(unverified) + sum(flagged) > 0
"""

CLASSIFY_STATUS_SQL = f"""
SELECT l.id, l.teacher_id, l.date,
       CASE WHEN l.check_in_at IS NULL THEN 'Absent' WHEN c.id IS NULL THEN NULL
            WHEN {sq.seconds_of_day('l.check_in_at')} <= c.late_cutoff_sec THEN 'On-Time'
            ELSE 'Late' END AS status
FROM attendance_logs l LEFT JOIN campuses c ON c.id = l.campus_id
"""

AUTO_CHECKOUT_SQL = f"""
WITH k AS (
  SELECT l.*, CAST(l.date AS TIMESTAMP) + to_seconds(c.shift_end_sec) AS shift_end,
         coalesce(l.check_in_at IS NOT NULL AND l.check_out_at IS NULL AND c.id IS NOT NULL
                  AND TIMESTAMP '{CHECKOUT_AS_OF}' >
                      CAST(l.date AS TIMESTAMP) + to_seconds(c.shift_end_sec + 7200), false)
           AS closing
  FROM attendance_logs l LEFT JOIN campuses c ON c.id = l.campus_id)
SELECT id, CASE WHEN closing THEN greatest(shift_end, check_in_at) ELSE check_out_at END
             AS check_out_at,
       CASE WHEN closing THEN true ELSE auto_checked_out END AS auto_checked_out,
       closing AS changed
FROM k
"""

_ABSENCES = f"""
WITH days AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(TIMESTAMP '{LOG_START}', TIMESTAMP '{LOG_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5),
t AS (SELECT id, campus_id, {sq.local_date('created_at')} AS first_day FROM teachers
      WHERE is_active),
absent AS (
  SELECT t.id AS teacher_id, days.date, t.campus_id, 'Absent' AS status
  FROM t JOIN days ON t.first_day IS NULL OR days.date >= t.first_day
  WHERE NOT EXISTS (SELECT 1 FROM attendance_logs l
                    WHERE l.teacher_id = t.id AND l.date = days.date))
"""

FILL_ABSENCES_SQL = _ABSENCES + "SELECT teacher_id, date, campus_id, status FROM absent"

ASSIGN_IDS_SQL = _ABSENCES + """
SELECT teacher_id, date,
       (SELECT max(id) FROM attendance_logs) + row_number() OVER (ORDER BY date, teacher_id) AS id
FROM absent
"""

ISSUE_STRIKES_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM strikes)
         + row_number() OVER (ORDER BY date, teacher_id, id) AS id,
       teacher_id, id AS attendance_log_id, '{sk.AUTO_CHECKOUT_REASON}' AS reason,
       TIMESTAMPTZ '{STRIKE_AS_OF_UTC}+00' AS created_at
FROM attendance_logs l
WHERE auto_checked_out
  AND NOT EXISTS (SELECT 1 FROM strikes s WHERE s.attendance_log_id = l.id)
"""

RECONCILE_STRIKE_COUNTS_SQL = """
SELECT t.id AS teacher_id, t.strike_count AS cached, count(s.id) AS counted,
       t.strike_count IS NULL OR t.strike_count <> count(s.id) AS drift
FROM teachers t LEFT JOIN strikes s ON s.teacher_id = t.id
GROUP BY t.id, t.strike_count
"""

FLAG_THREE_STRIKES_SQL = """
SELECT id, teacher_id, CAST(n AS INTEGER) AS strike_number, n >= 3 AS flagged
FROM (SELECT id, teacher_id,
             row_number() OVER (PARTITION BY teacher_id ORDER BY created_at NULLS LAST, id) AS n
      FROM strikes)
"""

CLOSE_ATTENDANCE_DAYS_SQL = _verdicts_sql(
    f"ts >= TIMESTAMP '{SPAN_START}' AND ts < TIMESTAMP '{SPAN_END}' + INTERVAL 1 DAY") + f"""
, present AS (
  SELECT l.teacher_id, l.date, l.campus_id, l.check_in_at, l.status,
         CAST(l.date AS TIMESTAMP) + to_seconds(c.shift_end_sec) AS shift_end,
         l.check_out_at IS NULL AND TIMESTAMP '{CLOSE_AS_OF}' >
           CAST(l.date AS TIMESTAMP) + to_seconds(c.shift_end_sec + 7200) AS closing,
         l.check_out_at
  FROM logs l JOIN campuses c ON c.id = l.campus_id),
workdays AS (
  SELECT CAST(d AS DATE) AS date
  FROM range(TIMESTAMP '{SPAN_START}', TIMESTAMP '{SPAN_END}' + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d)
  WHERE isodow(d) <= 5),
absent AS (
  SELECT t.id AS teacher_id, w.date, t.campus_id
  FROM teachers t JOIN workdays w
    ON t.is_active AND ({sq.local_date('t.created_at')} IS NULL
                        OR w.date >= {sq.local_date('t.created_at')})
  WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.teacher_id = t.id AND p.date = w.date)),
alldays AS (
  SELECT teacher_id, date, campus_id, check_in_at,
         CASE WHEN closing THEN greatest(shift_end, check_in_at) ELSE check_out_at END
           AS check_out_at,
         status, true AS gps_verified, coalesce(closing, false) AS auto_checked_out
  FROM present
  UNION ALL
  SELECT teacher_id, date, campus_id, NULL, NULL, 'Absent', false, false FROM absent)
SELECT (SELECT max(id) FROM attendance_logs) + row_number() OVER (ORDER BY date, teacher_id) AS id,
       teacher_id, date, campus_id, check_in_at, check_out_at, status, gps_verified,
       auto_checked_out
FROM alldays
"""

RUN_STRIKES_SQL = f"""
WITH closed AS (
  SELECT l.id, l.teacher_id,
         coalesce(l.check_in_at IS NOT NULL AND l.check_out_at IS NULL AND c.id IS NOT NULL
                  AND TIMESTAMP '{STRIKE_AS_OF_WALL}' >
                      CAST(l.date AS TIMESTAMP) + to_seconds(c.shift_end_sec + 7200), false)
         OR coalesce(l.auto_checked_out, false) AS auto
  FROM attendance_logs l LEFT JOIN campuses c ON c.id = l.campus_id),
added AS (
  SELECT teacher_id, count(*) AS n FROM closed
  WHERE auto AND NOT EXISTS (SELECT 1 FROM strikes s WHERE s.attendance_log_id = closed.id)
  GROUP BY teacher_id),
had AS (SELECT teacher_id, count(*) AS n FROM strikes GROUP BY teacher_id)
SELECT t.id AS teacher_id, coalesce(a.n, 0) AS new_strikes,
       coalesce(h.n, 0) + coalesce(a.n, 0) AS total_strikes,
       coalesce(h.n, 0) + coalesce(a.n, 0) >= 3 AS flagged
FROM teachers t LEFT JOIN added a ON a.teacher_id = t.id LEFT JOIN had h ON h.teacher_id = t.id
"""
