"""Repaired history, the overview of all days and the preview of settings, against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from rollcall.functions.timeutil import wall_clock, wall_clock_to_instant
from rollcall.operators import history as hs
from rollcall.plans import closing, history
from rollcall.sources.schemas import ATTENDANCE_LOGS, CAMPUSES, STRIKES, TEACHERS
from rollcall.sources.tables import read_tables

MONDAY, TUESDAY = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


def at(day, hour):
    return dt.datetime(day.year, day.month, day.day, hour)


def log(id_, teacher, day, came=None, left=None, status=None, auto=False, campus=1):
    return (id_, teacher, day, came, None, None, left, status, True, auto, None, None, campus)


def repair(logs, strikes, teachers, campuses, end="2026-01-06", as_of="2026-01-07 00:00:00"):
    moment = wall_clock(as_of)
    return hs.repair_history(logs, strikes, teachers, campuses, "2026-01-05", end, moment, wall_clock_to_instant(moment))


@pytest.fixture(scope="module")
def campuses(spark):
    return spark.createDataFrame([(1, "North", 8 * 3600, None, None, 100, True, None, 17 * 3600, None)], CAMPUSES)


def test_a_worked_history(spark, campuses):
    # Made-up staff 1 and 2; teacher 9 is unknown.
    teachers = spark.createDataFrame([(i, f"T{i}", "Teacher", 1, f"01{i}", None, None, 7, True, None) for i in (1, 2)], TEACHERS)
    logs = spark.createDataFrame([
        log(10, 1, MONDAY, at(MONDAY, 7), status="on time"),             # open, odd status, struck twice through its repeat
        log(11, 1, MONDAY, at(MONDAY, 9), at(MONDAY, 16), "Late"),       # repeat of 10
        log(12, 1, TUESDAY, at(TUESDAY, 9), at(TUESDAY, 16), "On-Time"),  # a valid status stays, right or not
        log(13, 2, MONDAY, at(MONDAY, 9), status=None),                  # open, no strike yet
        log(14, 9, MONDAY, at(MONDAY, 9), status="Late"),
    ], ATTENDANCE_LOGS)
    strikes = spark.createDataFrame([
        (5, 1, 11, "a", None), (6, 1, 10, "b", None), (7, 2, None, "manual", None),
        (8, 9, 14, "c", None), (9, 1, 99, "gone", None), (20, 1, 99, "gone again", None)], STRIKES)
    done = repair(logs, strikes, teachers, campuses)
    rows = {tuple(r) for r in hs.days_with_strikes(done.logs, done.strikes).collect()}
    assert rows == {
        (10, 1, MONDAY, 1, at(MONDAY, 7), at(MONDAY, 17), "On-Time", True, 5),
        (12, 1, TUESDAY, 1, at(TUESDAY, 9), at(TUESDAY, 16), "On-Time", False, None),
        (13, 2, MONDAY, 1, at(MONDAY, 9), at(MONDAY, 17), "Late", True, 21),
        (15, 2, TUESDAY, 1, None, None, "Absent", False, None)}
    assert {(r.id, r.attendance_log_id) for r in done.strikes.collect()} == {(5, 10), (7, None), (8, None), (9, None), (21, 13)}
    assert {r.id for r in done.removed_strikes.collect()} == {6, 20}
    assert {(r.id, r.reason) for r in done.removed_logs.collect()} == {(11, "repeated_day"), (14, "unknown_teacher")}
    assert {(r.id, r.strike_count) for r in done.teachers.collect()} == {(1, 2), (2, 2)}


def test_repairing_again_changes_nothing(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        campuses, = read_tables(spark, folder, "campuses")
        once = history.repaired(spark, folder)
        again = repair(once.logs, once.strikes, once.teachers, campuses, "2026-02-27", "2026-02-28 00:00:00")
        for name in ("logs", "strikes", "teachers"):
            before, after = (sorted(map(str, getattr(x, name).collect())) for x in (once, again))
            assert before == after
        assert again.removed_logs.isEmpty() and again.removed_strikes.isEmpty()
        assert once.logs.count() == once.logs.select("teacher_id", "date").distinct().count()


def test_an_empty_history(spark, campuses):
    empty = [spark.createDataFrame([], s) for s in (ATTENDANCE_LOGS, STRIKES, TEACHERS)]
    assert all(table.isEmpty() for table in repair(*empty, campuses))


def test_overview_equals_counting_days(spark, small_dir):
    got = {(r.campus_id, r.position, r.month): tuple(r)[3:] for r in history.attendance_overview(spark, small_dir).collect()}
    teachers, = read_tables(spark, small_dir, "teachers")
    position = {r.id: r.position.strip().lower() for r in teachers.collect()}
    days = {(r.teacher_id, r.date): r for r in history.repair_attendance_history(spark, small_dir).collect()}
    days |= {(r.teacher_id, r.date): r for r in closing.closed_days(spark, small_dir).collect()}
    groups = defaultdict(list)
    for r in days.values():
        for keep in range(8):
            key = (r.campus_id, position[r.teacher_id], r.date.replace(day=1))
            groups[tuple(v if keep >> i & 1 else None for i, v in enumerate(key))].append(r)
    want = {}
    for key, rows in groups.items():
        on_time, late, absent = (sum(r.status == s for r in rows) for s in ("On-Time", "Late", "Absent"))
        total = on_time + late + absent
        want[key] = (len({r.teacher_id for r in rows}), on_time, late, absent, sum(bool(r.auto_checked_out) for r in rows),
                     (on_time + late) / total if total else None)
    assert got == want


def test_preview_compares_days_before_and_after(spark, campuses):
    schema = "teacher_id long, date date, campus_id long, status string, auto_checked_out boolean"
    before = spark.createDataFrame([(1, MONDAY, 1, "On-Time", True), (2, MONDAY, 1, "Late", False), (3, MONDAY, 1, "Late", False)], schema)
    after = spark.createDataFrame([(1, MONDAY, 1, "Late", False), (2, MONDAY, 1, "On-Time", False), (4, MONDAY, 1, "Late", True),
                                   (5, MONDAY, 1, "Late", True)], schema)
    sites = campuses.unionByName(campuses.withColumn("id", F.lit(2).cast("long")))
    assert {tuple(r) for r in hs.compare_settings(before, after, sites).collect()} == {(1, 2, 1, 1, 1, 1, 2), (2, 0, 0, 0, 0, 0, 0)}
    assert {tuple(r) for r in hs.compare_settings(before, before, sites).collect()} == {(1, 0, 0, 0, 0, 1, 1), (2, 0, 0, 0, 0, 0, 0)}
