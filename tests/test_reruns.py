"""Jobs run a second time on changed input: nothing old remains, nothing else is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from rollcall.plans import attendance, reports
from rollcall.sources.tables import read_table

TABLES = ("scans", "teachers", "campuses", "attendance_logs")


def _days(df) -> set:
    return {r["date"] for r in df.select("date").distinct().collect()}


def _close(spark, tables, path, start, end):
    scans, teachers, campuses, logs = tables
    return attendance.close_span(spark, scans, teachers, campuses, logs, start, end,
                                 "2026-06-01 00:00:00", f"{path}/logs", f"{path}/rejected")


def test_close_replaces_days_that_became_empty(spark, small_dir, tmp_path):
    scans, *rest = (read_table(spark, small_dir, n) for n in TABLES)
    span = ("2026-03-02", "2026-03-15")
    first = _close(spark, (scans, *rest), tmp_path, *span)
    weekend = {d for d in _days(first) if d.weekday() >= 5}
    assert weekend, "the scans hold weekend days"
    ids = {(r["teacher_id"], r["date"]): r["id"] for r in first.collect()}
    weekdays = scans.filter(F.weekday("ts") < 5)
    again = _close(spark, (weekdays, *rest), tmp_path, *span)
    assert not {d for d in _days(again) if d.weekday() >= 5}
    stored = spark.read.parquet(f"{tmp_path}/rejected")
    assert not {d for d in _days(stored) if d.weekday() >= 5}
    for r in again.collect():
        assert r["id"] == ids[(r["teacher_id"], r["date"])]


def test_closing_the_next_week_keeps_the_last_one(spark, small_dir, tmp_path):
    tables = [read_table(spark, small_dir, n) for n in TABLES]
    week = _close(spark, tables, tmp_path, "2026-03-02", "2026-03-08")
    logs, rejected = week.count(), spark.read.parquet(f"{tmp_path}/rejected").count()
    assert rejected > 0
    _close(spark, tables, tmp_path, "2026-03-09", "2026-03-15")
    until = F.col("date") <= dt.date(2026, 3, 8)
    assert spark.read.parquet(f"{tmp_path}/logs").filter(until).count() == logs
    assert spark.read.parquet(f"{tmp_path}/rejected").filter(until).count() == rejected


def test_second_increment_goes_on_from_the_stored_mark(spark, small_dir, tmp_path):
    scans, teachers, campuses, logs = (read_table(spark, small_dir, n) for n in TABLES)
    state, mark = f"{tmp_path}/logs", f"{tmp_path}/mark"
    full = _close(spark, (scans, teachers, campuses, logs), tmp_path / "full", "2026-03-02", "2026-05-31")
    half = scans.filter(F.col("received_at") < "2026-05-20")
    (_close(spark, (half, teachers, campuses, logs), tmp_path / "half", "2026-03-02", "2026-05-31")
     .write.partitionBy("date").parquet(state))
    half.agg(F.max("received_at").alias("high_water_mark")).write.parquet(mark)
    part = scans.filter(F.col("received_at") < "2026-05-25")
    attendance.apply_increment(spark, part, teachers, campuses, logs, state, mark)
    out = attendance.apply_increment(spark, scans, teachers, campuses, logs, state, mark)
    last = spark.read.parquet(mark).first()[0]
    assert last == scans.agg(F.max("received_at")).first()[0]
    columns = [c for c in full.columns if c != "id"]
    assert out.select(columns).exceptAll(full.select(columns)).isEmpty()
    assert out.count() == full.count() == out.select("id").distinct().count()


def _payroll(spark, rows):
    return spark.createDataFrame(
        [(dt.date(2026, 2, 1), campus, teacher, "A", "Teacher", 1, 0, 0, 0, 60)
         for teacher, campus in rows],
        "month date, campus_id long, teacher_id long, full_name string, position string, "
        "on_time_days long, late_days long, absent_days long, auto_checkouts long, seconds_worked long")


def test_payroll_returns_nobody_twice_after_a_move(spark, tmp_path):
    for file_format in ("parquet", "csv"):
        path = f"{tmp_path}/{file_format}"
        reports.export_payroll(_payroll(spark, [(1, 3), (2, 5), (3, None)]), path, file_format)
        moved = _payroll(spark, [(1, 5), (2, 5), (3, None)])
        out = reports.export_payroll(moved, path, file_format)
        assert sorted(map(tuple, out.collect()), key=str) == sorted(map(tuple, moved.collect()), key=str)
        assert spark.read.format(file_format).load(f"{path}/month=2026-02-01/campus_id=3").count() > 0
