"""Attendance and report rules on hand-written rows with the results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import table
from rollcall.operators import attendance as att
from rollcall.operators import geofence, reports, staff

HERE = {"lat": 11.5, "lng": 104.9, "qr_code": "GATE"}
FAR = {"lat": 11.51, "lng": 104.9, "qr_code": "other"}  # 0.01 degrees north: 1112 m


def at(day, hour, minute=0, second=0, micros=0):
    """A time on a day of March 2026; the 2nd is a Monday."""
    return datetime(2026, 3, day, hour, minute, second, micros)


@pytest.fixture(scope="module")
def campuses(spark):
    site = {"late_cutoff_sec": 8 * 3600, "shift_end_sec": 17 * 3600, "school_lat": Decimal("11.5"),
            "school_lng": Decimal("104.9"), "gps_radius_meters": 100, "qr_code": "GATE"}
    return table(spark, "campuses", {"id": 1, "name": "North", "is_active": True, **site},
                 {"id": 2, "name": "Closed", "is_active": False, **site})


@pytest.fixture(scope="module")
def teachers(spark):
    return table(spark, "teachers", {"id": 1, "campus_id": 1, "is_active": True},
                 {"id": 2, "campus_id": 99, "is_active": False}, {"id": 3, "campus_id": 99, "is_active": True},
                 {"id": 4, "campus_id": 2, "is_active": True})


def test_a_scan_gets_the_first_reason_that_applies(spark, campuses, teachers):
    late = at(2, 20)
    nowhere = {"lat": None, "lng": 104.9, "qr_code": None, "ts": late}
    scans = table(
        spark, "scans",
        {"scan_id": 1, "teacher_id": 77, **nowhere}, {"scan_id": 2, "teacher_id": 2, **nowhere},
        {"scan_id": 3, "teacher_id": 3, **nowhere}, {"scan_id": 4, "teacher_id": 4, **nowhere},
        {"scan_id": 5, "teacher_id": 1, **nowhere}, {"scan_id": 6, "teacher_id": 1, **FAR, "ts": late},
        {"scan_id": 7, "teacher_id": 1, **HERE, "qr_code": "gate", "ts": late},
        {"scan_id": 8, "teacher_id": 1, **HERE, "ts": at(2, 19, 0, 0, 1000)},
        {"scan_id": 9, "teacher_id": 1, **HERE, "ts": at(2, 19)}, {"scan_id": 9, "teacher_id": 1, **HERE, "ts": at(2, 19)})
    got = sorted(tuple(r) for r in att.verify_scans(scans, teachers, campuses).collect())
    assert got == [
        (1, 77, None, None, "unknown_teacher", "flagged"),
        (2, 2, None, None, "inactive_teacher", "flagged"),
        (3, 3, None, None, "campus_not_found", "flagged"),
        (4, 4, None, None, "campus_not_found", "flagged"),
        (5, 1, 1, None, "invalid_coordinates", "unverified"),
        (6, 1, 1, 1112, "outside", "unverified"),
        (7, 1, 1, 0, "bad_qr", "flagged"),
        (8, 1, 1, 0, "after_close", "flagged"),
        (9, 1, 1, 0, None, "accepted")]


def test_daily_log_with_equal_times(spark, campuses, teachers):
    def scan(scan_id, kind, when, lng=104.9):
        return {"scan_id": scan_id, "teacher_id": 1, "kind": kind, "ts": when, **HERE, "lng": lng}

    scans = table(
        spark, "scans",
        # Two check-ins at once: the lower scan id wins. A check-out at that moment counts.
        scan(12, "in", at(2, 7, 30)), scan(11, "in", at(2, 7, 30), 104.9001), scan(10, "out", at(2, 7, 30)),
        # A check-out before the first check-in does not, and one alone makes no log.
        scan(20, "out", at(3, 7)), scan(21, "in", at(3, 7, 30, 5, 900_000)), scan(30, "out", at(4, 17)))
    logs = att.daily_attendance(att.scan_verdicts(scans, teachers, campuses)).orderBy("date").collect()
    assert [(r.date, r.check_in_at, r.check_in_lng, r.check_out_at) for r in logs] == [
        (date(2026, 3, 2), at(2, 7, 30), 104.9001, at(2, 7, 30)),
        (date(2026, 3, 3), at(3, 7, 30, 5), 104.9, None)]


def test_status_at_the_cutoff(spark, campuses):
    logs = table(spark, "attendance_logs", {"id": 1, "campus_id": 1, "check_in_at": at(2, 8)},
                 {"id": 2, "campus_id": 1, "check_in_at": at(2, 8, 0, 1)}, {"id": 3, "campus_id": 1},
                 {"id": 4, "campus_id": 99, "check_in_at": at(2, 7)}, {"id": 5, "campus_id": 99})
    got = {r.id: r.status for r in att.classify_status(logs, campuses).collect()}
    assert got == {1: "On-Time", 2: "Late", 3: "Absent", 4: None, 5: "Absent"}


@pytest.mark.parametrize(("as_of", "closed"), [("2026-03-02 19:00:00", False), ("2026-03-02 19:00:01", True)])
def test_open_logs_close_after_the_grace_time(spark, campuses, as_of, closed):
    day = {"date": date(2026, 3, 2), "campus_id": 1, "auto_checked_out": False}
    logs = table(spark, "attendance_logs", {"id": 1, **day, "check_in_at": at(2, 8)},
                 {"id": 2, **day, "check_in_at": at(2, 18)},
                 {"id": 3, **day, "check_in_at": at(2, 8), "check_out_at": at(2, 9)}, {"id": 4, **day},
                 {"id": 5, **day, "campus_id": 99, "check_in_at": at(2, 8)})
    result = att.auto_checkout(logs, campuses, F.lit(as_of).cast("timestamp_ntz"))
    got = {r.id: (r.check_out_at, r.auto_checked_out) for r in result.collect()}
    assert got == {1: (at(2, 17), True) if closed else (None, False), 2: (at(2, 18), True) if closed else (None, False),
                   3: (at(2, 9), False), 4: (None, False), 5: (None, False)}


def logs_of(spark, days):
    """One stored log for each (teacher, day of March 2026, status)."""
    return table(spark, "attendance_logs", *({"id": i, "teacher_id": t, "date": date(2026, 3, d), "status": s}
                                             for i, (t, d, s) in enumerate(days)))


def test_absence_runs_cross_weekends_and_end_at_gaps(spark):
    logs = logs_of(spark, [
        (1, 5, "Absent"), (1, 6, "Absent"), (1, 9, "Absent"),
        (2, 2, "Absent"), (2, 3, "Absent"), (2, 5, "Absent"),  # no log on Wednesday
        (3, 2, "Absent"), (3, 3, "Absent"), (3, 4, "Absent"), (3, 4, "Late"),
        (4, 6, "Absent"), (4, 7, "Absent"), (4, 9, "Absent"), (4, 10, "Absent"), (4, 10, "Absent")])
    got = sorted(tuple(r) for r in reports.absence_streaks(logs).collect())
    assert got == [(1, date(2026, 3, 5), date(2026, 3, 9), 3), (4, date(2026, 3, 6), date(2026, 3, 10), 3)]


def test_on_time_run_counts_back_from_the_latest_log(spark):
    logs = logs_of(spark, [
        (1, 2, "On-Time"), (1, 3, "Late"), (1, 4, "On-Time"), (1, 6, "On-Time"), (1, 6, "On-Time"),
        (2, 2, "On-Time"), (2, 3, "On-Time"), (2, 3, "Late"), (3, 2, "On-Time"), (3, 9, "On-Time"),
        (4, 2, "On-Time"), (4, 3, None)])
    got = sorted(tuple(r) for r in reports.on_time_streaks(logs).collect())
    assert got == [(1, 2, date(2026, 3, 4)), (2, 0, None), (3, 2, date(2026, 3, 2)), (4, 0, None)]


def test_month_counts_each_day_once(spark):
    def log(id_, day, status, came=None, left=None, auto=False):
        return {"id": id_, "teacher_id": 1, "date": day, "status": status, "check_in_at": came,
                "check_out_at": left, "auto_checked_out": auto}

    logs = table(
        spark, "attendance_logs", log(2, date(2026, 3, 2), "Late", at(2, 9), at(2, 10)),
        log(1, date(2026, 3, 2), "On-Time", at(2, 8), at(2, 17), True), log(3, date(2026, 3, 3), "Late", at(3, 9)),
        log(4, date(2026, 3, 4), "On-Time", at(4, 8), at(4, 7)), log(5, date(2026, 3, 31), "Absent"),
        log(6, date(2026, 4, 1), "Absent"))
    got = sorted(tuple(r) for r in reports.monthly_summary(logs).collect())
    assert got == [(1, date(2026, 3, 1), 2, 1, 1, 1, 9 * 3600), (1, date(2026, 4, 1), 0, 0, 1, 0, 0)]


def test_fallback_campuses_show_only_without_any_campus(spark, campuses):
    fallback = spark.createDataFrame([(5, "Main")], "id bigint, name string")
    assert sorted(tuple(r) for r in geofence.campus_directory(campuses, fallback).collect()) == [(1, "North"), (2, "Closed")]
    assert [tuple(r) for r in geofence.campus_directory(campuses.limit(0), fallback).collect()] == [(5, "Main")]


def test_login_answers(spark):
    # Made-up accounts and attempts.
    accounts = table(spark, "teachers", {"id": 8, "phone": "012 345 678", "is_active": True, "full_name": "B"},
                     {"id": 7, "phone": "012345678", "is_active": True, "full_name": "A", "position": "Teacher", "campus_id": 1},
                     {"id": 9, "phone": "098765432", "is_active": False})
    tries = [("012 345678", "x", True), ("012345678", "x", False), ("098765432", "x", True), ("011111111", "x", False),
             ("012345678", "", True), (None, "x", True)]
    attempts = table(spark, "login_attempts", *({"attempt_id": i, "phone": p, "password": w, "credential_ok": ok}
                                                for i, (p, w, ok) in enumerate(tries)))
    got = {r.attempt_id: tuple(r)[2:] for r in staff.audit_logins(attempts, accounts).collect()}
    nobody = (None, None, None)
    assert got == {0: ("ok", 7, "A", "Teacher", 1), 1: ("bad_credentials", 7, *nobody), 2: ("inactive", 9, *nobody),
                   3: ("unknown_phone", None, *nobody), 4: ("invalid_input", None, *nobody),
                   5: ("invalid_input", None, *nobody)}
