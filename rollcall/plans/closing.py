"""Further jobs over closed attendance days: by past settings, night after
night, who is on site, payroll workbooks, half-day reviews and the clean-up of
repeated strikes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.timeutil import wall_clock, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators import strikes as sk
from rollcall.operators.accounts import link_telegram_accounts as linked_accounts
from rollcall.operators.accounts import probable_double_accounts as double_accounts
from rollcall.operators.common import assign_ids
from rollcall.operators.in_force import close_days_in_force
from rollcall.operators.occupancy import campus_occupancy as occupancy
from rollcall.operators.reports import month_end_report
from rollcall.plans.attendance import (
    CLOSE_AS_OF, SPAN_END, SPAN_START, STRIKE_AS_OF_WALL, write_days)
from rollcall.session import output_dir, reliable_checkpoint
from rollcall.sources.schemas import CLOSED_LOGS
from rollcall.sources.tables import read_tables
from rollcall.sources.workbooks import read_workbooks, write_workbooks

FIRST_NIGHT, LAST_NIGHT = dt.date(2026, 5, 27), dt.date(2026, 6, 4)
REPORT_SCHEMA = "run_date date, new_scans bigint, days_added bigint, days_changed bigint"
STATE_SCHEMA = "known_until timestamp, last_day date, top_id bigint"


def close_days_as_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days of the scan span, each by the staff records and settings of its own time."""
    scans, teachers, campuses, changes, updates = read_tables(
        spark, data_dir, "scans", "teachers", "campuses", "staff_changes", "campus_updates")
    return close_days_in_force(scans, teachers, campuses, changes, updates, SPAN_START, SPAN_END, wall_clock(CLOSE_AS_OF))


def present_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed logs with a check-in over the scan span."""
    scans, teachers, campuses = read_tables(spark, data_dir, "scans", "teachers", "campuses")
    verdicts = att.scan_verdicts(scans.where(att.in_days("ts", SPAN_START, SPAN_END)), teachers, campuses)
    return att.present_days(verdicts, wall_clock(CLOSE_AS_OF))


def closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every teacher-day of the scan span, absences included, without ids."""
    teachers, = read_tables(spark, data_dir, "teachers")
    present = reliable_checkpoint(present_days(spark, data_dir))
    return present.unionByName(att.absent_days(att.fill_absences(present, teachers, SPAN_START, SPAN_END)))


def campus_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff on site per campus at every quarter hour."""
    return occupancy(present_days(spark, data_dir))


def link_telegram_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A proposed app account for every teacher without one."""
    return linked_accounts(*read_tables(spark, data_dir, "scans", "teachers"))


def probable_double_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of staff accounts that probably belong to one person."""
    return double_accounts(*read_tables(spark, data_dir, "teachers"))


def _stored(spark: SparkSession, path: str, schema) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None


def nightly_close(scans: DataFrame, teachers: DataFrame, campuses: DataFrame, logs: DataFrame, store: str,
                  night: dt.date, start: str = SPAN_START, end: str = SPAN_END) -> tuple[dt.date, int, int, int]:
    """One run of the close at 00:00 of ``night``, going on from what ``store`` holds.

    The run knows the scans received before that moment and closes the days
    from ``start`` to the day before, ``end`` at most.  Only teacher-days that
    can differ are built again: those with new scans, those of days not closed
    before, and those still open.  New and changed ones are merged by key; a
    known teacher-day keeps its id.  Returns the night and the numbers of new
    scans, added days and changed days.

    The mark is written last.  A run that broke off before is simply repeated,
    and a run repeated at the same night changes nothing.
    """
    spark = scans.sparkSession
    days_path, state_path = f"{store}/days", f"{store}/state"
    moment = f"{night} 00:00:00"
    now = wall_clock_to_instant(wall_clock(moment))
    end = min(end, (night - dt.timedelta(days=1)).isoformat())
    state = _stored(spark, state_path, STATE_SCHEMA)
    state = state and state.first()
    known = scans.where(F.col("received_at") < now).withColumn("date", F.to_date("ts"))
    in_span = att.in_days("ts", start, end)
    fresh, closed_until = F.lit(True), None
    if state:
        fresh = F.col("received_at") >= F.lit(state.known_until)
        closed_until = state.last_day.isoformat()

    stored = _stored(spark, days_path, CLOSED_LOGS)
    workdays = att.expected_workdays(teachers, start, end)
    key = ["teacher_id", "date"]
    if stored is not None and state:
        unclosed = F.col("date") > F.lit(closed_until).cast("date")
        # One read of the newest scans serves both their count and the days they touch.
        arrived = reliable_checkpoint(known.where(fresh | (in_span & unclosed))
                                      .select("scan_id", "ts", *key, fresh.alias("_new")))
        new_scans = arrived.where("_new").agg(F.count_distinct("scan_id")).first()[0]
        still_open = stored.where("check_in_at is not null and check_out_at is null").select(*key)
        touched = reliable_checkpoint(arrived.where(in_span).select(*key).union(still_open).distinct())
        # At most the days of the span: scans and stored days of other dates are left out before the joins.
        dates = [row.date for row in touched.select("date").distinct().collect()]
        on_touched_date = F.col("date").isin(dates)
        known = known.where(in_span & on_touched_date).join(touched, key, "left_semi")
        stored = stored.where(unclosed | on_touched_date)
        workdays = (workdays.where(unclosed | on_touched_date)
                    .join(touched.withColumn("_touched", F.lit(True)), key, "left")
                    .where(unclosed | F.col("_touched")).drop("_touched"))
    else:
        new_scans = known.where(fresh).agg(F.count_distinct("scan_id")).first()[0]
        known = known.where(in_span)
    # Read twice below: the scans are judged once.
    present = reliable_checkpoint(att.present_days(att.scan_verdicts(known, teachers, campuses), wall_clock(moment)))
    days = present.unionByName(att.absent_days(workdays.join(present.select(*key), key, "left_anti")))

    if stored is None:
        stored = spark.createDataFrame([], CLOSED_LOGS)
    columns = [c for c in att.LOG_COLUMNS if c not in ("id", *key)]
    before = stored.select(*key, "id", *[F.col(c).alias(f"_{c}") for c in columns])
    differs = reduce(or_, [~F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns])
    merged = reliable_checkpoint(days.join(before, key, "left").where(F.col("id").isNull() | differs)
                                 .select("id", *key, *columns))
    added, changed = merged.agg(F.count_if(F.col("id").isNull()), F.count("id")).first()
    top = state.top_id if state else logs.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    if added or changed:
        numbered = assign_ids(merged.where("id is null").drop("id"), F.lit(top).cast("bigint"), F.unix_date("date"),
                              ["date", "teacher_id"])
        upserts = merged.where("id is not null").unionByName(numbered)
        same_dates = stored.join(merged.select("date").distinct(), "date", "left_semi").join(merged.select(*key), key, "left_anti")
        # The days being replaced are read here: keep the result before they go.
        write_days(reliable_checkpoint(same_dates.select(*att.LOG_COLUMNS).unionByName(upserts.select(*att.LOG_COLUMNS))),
                   days_path)
    until = max(end, closed_until or end)
    (spark.range(1).select(now.alias("known_until"), F.lit(until).cast("date").alias("last_day"),
                           F.lit(top + added).cast("bigint").alias("top_id"))
     .write.mode("overwrite").parquet(state_path))
    return night, new_scans, added, changed


def nightly_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The close of nine nights in a row, with what each run added and corrected.

    The runs share a store of their own, begun empty by the first night.
    """
    scans, teachers, campuses, logs = read_tables(spark, data_dir, "scans", "teachers", "campuses", "attendance_logs")
    store = output_dir(spark, data_dir, f"nightly_close/{uuid.uuid4().hex}")
    nights = [FIRST_NIGHT + dt.timedelta(days=i) for i in range((LAST_NIGHT - FIRST_NIGHT).days + 1)]
    return spark.createDataFrame([nightly_close(scans, teachers, campuses, logs, store, n) for n in nights], REPORT_SCHEMA)


def total_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strikes per teacher after the nightly strike job over the stored logs."""
    logs, strikes, teachers, campuses = read_tables(spark, data_dir, "attendance_logs", "strikes", "teachers", "campuses")
    as_of = wall_clock(STRIKE_AS_OF_WALL)
    report, *_ = sk.run_strikes(logs, strikes, teachers, campuses, as_of, wall_clock_to_instant(as_of))
    return report.select("teacher_id", "total_strikes")


def month_end_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw scans to one payroll workbook per month and campus; returns what the workbooks hold."""
    teachers, campuses = read_tables(spark, data_dir, "teachers", "campuses")
    report = reliable_checkpoint(month_end_report(closed_days(spark, data_dir), teachers, campuses, total_strikes(spark, data_dir), sk.STRIKE_THRESHOLD))
    path = output_dir(spark, data_dir, "payroll_workbooks")
    write_workbooks(report, path, "month", "campus_id", "teacher_id")
    months = [r.month for r in report.select("month").distinct().collect()]
    return read_workbooks(spark, path, report.schema, months)


def half_day_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Automatic check-outs from a teacher's third strike on, with the day's last scan as evidence."""
    scans, teachers, campuses = read_tables(spark, data_dir, "scans", "teachers", "campuses")
    verdicts = att.scan_verdicts(scans.where(att.in_days("ts", SPAN_START, SPAN_END)), teachers, campuses)
    days = att.present_days(verdicts, wall_clock(CLOSE_AS_OF))
    return sk.half_day_review(days, verdicts, total_strikes(spark, data_dir))


def undo_repeated_strikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove strikes issued again for one log; writes strikes, quarantine and teachers.

    Returns the teachers who lost strikes, read back from the stored report.
    """
    strikes, teachers = read_tables(spark, data_dir, "strikes", "teachers")
    kept, removed, updated, report = sk.undo_repeated_strikes(strikes, teachers)
    for name, table in (("strikes", kept), ("removed_strikes", removed), ("teachers", updated), ("report", report)):
        table.write.mode("overwrite").parquet(output_dir(spark, data_dir, f"strike_repair/{name}"))
    return spark.read.schema(report.schema).parquet(output_dir(spark, data_dir, "strike_repair/report"))
