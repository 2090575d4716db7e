"""Location, staff, table and report jobs on hand-written rows with the results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from compare import table
from rollcall.operators import attendance, changes, geofence, integrity, reports, staff, strikes


def march(day, hour=0, minute=0):
    """A time on a day of March 2026; the 2nd is a Monday."""
    return datetime(2026, 3, day, hour, minute)


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


@pytest.fixture(scope="module")
def campuses(spark):
    place = {"school_lat": Decimal("11.5"), "school_lng": Decimal("104.9"), "late_cutoff_sec": 28800, "shift_end_sec": 61200}
    return table(spark, "campuses", {"id": 1, "name": "North", "is_active": True, "gps_radius_meters": 111, **place},
                 {"id": 2, "name": "Closed", "is_active": False, "gps_radius_meters": 50, **place},
                 {"id": 3, "name": "Wide", "is_active": True, "gps_radius_meters": 2000, **place})


@pytest.fixture(scope="module")
def scans(spark):
    # 0.001 degrees north are 111 m, 0.01 are 1112 m.
    places = [(1, None, 11.501), (2, 0, 11.51), (3, 2, 11.5), (4, 3, 11.51), (5, 9, 11.5), (6, 1, None), (7, 9, float("nan"))]
    return table(spark, "scans", *({"scan_id": i, "campus_id": c, "lat": lat, "lng": 104.9} for i, c, lat in places))


def test_a_scan_asks_for_an_active_campus(scans, campuses):
    assert rows(geofence.resolve_campus(scans, campuses)) == [
        (1, None, 1, True, "North"), (2, 0, 1, True, "North"), (3, 2, 2, False, None), (4, 3, 3, True, "Wide"),
        (5, 9, 9, False, None), (6, 1, 1, True, "North"), (7, 9, 9, False, None)]


def test_location_verdicts_and_their_messages(scans, campuses):
    verdicts = geofence.check_locations(scans, campuses)
    assert rows(verdicts) == [
        (1, "inside", 1, "North", 111, True, 111), (2, "outside", 1, "North", 1112, False, 111),
        (3, "campus_not_found", None, None, None, None, None), (4, "inside", 3, "Wide", 1112, True, 2000),
        (5, "campus_not_found", None, None, None, None, None), (6, "invalid_coordinates", None, None, None, None, None),
        (7, "invalid_coordinates", None, None, None, None, None)]
    told = {r.scan_id: (r.scanner_unlocked, r.message) for r in geofence.location_feedback(verdicts).collect()}
    assert {i for i, (unlocked, _) in told.items() if unlocked} == {1, 4}
    assert "1112 m" in told[2][1] and "111 m" in told[2][1] and told[3] == told[5] and told[6] == told[7]


def test_one_campus_is_probed_even_when_closed(scans, campuses):
    near = scans.where("scan_id in (1, 3)")
    assert rows(geofence.probe_geofence(near, campuses, 2), "scan_id", "distance_meters", "is_inside", "allowed_radius") == [
        (1, 111, False, 50), (3, 0, True, 50)]
    assert rows(geofence.probe_geofence(near, campuses, 99)) == []


def test_phones_and_who_holds_them(spark):
    # Made-up accounts.
    accounts = table(spark, "teachers", {"id": 5, "phone": "012 345 678", "is_active": True},
                     {"id": 4, "phone": "012345678", "is_active": False}, {"id": 6, "phone": "12ab"}, {"id": 7})
    assert rows(staff.normalize_phones(accounts.where("id < 7"))) == [(4, "012345678", True), (5, "012345678", True), (6, "12ab", False)]
    attempts = table(spark, "login_attempts", {"attempt_id": 1, "phone": " 012345 678"}, {"attempt_id": 2, "phone": "099999999"},
                     {"attempt_id": 3})
    assert rows(staff.lookup_teachers_by_phone(attempts, accounts)) == [(1, 4, False, 2), (2, None, None, 0), (3, None, None, 0)]


def test_absences_fill_workdays_without_a_log(spark):
    teachers = table(spark, "teachers", {"id": 1, "campus_id": 1, "is_active": True}, {"id": 2, "campus_id": 1, "is_active": False},
                     {"id": 3, "campus_id": 2, "is_active": True, "created_at": march(9, 3)})
    logs = table(spark, "attendance_logs", {"id": 1, "teacher_id": 1, "date": date(2026, 3, 6)}, {"id": 2, "teacher_id": 3, "date": date(2026, 3, 10)})
    # Thursday to Tuesday; the third teacher joined on Monday.
    got = attendance.fill_absences(logs, teachers, "2026-03-05", "2026-03-10").collect()
    assert {(r.teacher_id, r.date.day, r.campus_id, r.status) for r in got} == {
        (1, 5, 1, "Absent"), (1, 9, 1, "Absent"), (1, 10, 1, "Absent"), (3, 9, 2, "Absent")} and len(got) == 4


@pytest.fixture(scope="module")
def stored(spark):
    """Made-up tables in which every row but the first of each breaks a rule."""
    site = {"late_cutoff_sec": 0, "school_lat": Decimal(1), "school_lng": Decimal(1), "gps_radius_meters": 1, "is_active": True}
    person = {"full_name": "A", "position": "T", "campus_id": 1, "password_hash": "made up", "is_active": True}
    return {
        "campuses": table(spark, "campuses", {"id": 1, "name": "École", **site}, {"id": 2, "name": "ecole", **site, "late_cutoff_sec": 86400}),
        "teachers": table(spark, "teachers", {"id": 1, "phone": "1", **person}, {"id": 2, "phone": "1", **person, "campus_id": 9},
                          {"id": 3, "phone": "x" * 21, **person, "full_name": None}),
        "attendance_logs": table(spark, "attendance_logs", {"id": 1, "teacher_id": 1, "date": date(2026, 3, 2), "status": "Late"},
                                 {"id": 2, "teacher_id": 1, "date": date(2026, 3, 2), "status": "late"},
                                 {"id": 3, "teacher_id": 8, "date": date(2026, 3, 3)}),
        "strikes": table(spark, "strikes", {"id": 1, "teacher_id": 1, "reason": "r"}, {"id": 2, "teacher_id": 7, "attendance_log_id": 3},
                         {"id": 3, "teacher_id": 3, "attendance_log_id": 6, "reason": "r"})}


def test_broken_rules_are_named(stored):
    assert rows(integrity.check_columns(stored)) == [
        ("attendance_logs", 2, "status", "bad_value"), ("campuses", 2, "late_cutoff_sec", "bad_value"), ("strikes", 2, "reason", "not_null"),
        ("teachers", 3, "full_name", "not_null"), ("teachers", 3, "phone", "too_long")]
    assert rows(integrity.enforce_unique(stored)) == [
        ("attendance_logs", 2, "teacher_day", 1), ("campuses", 2, "campus_name", 1), ("teachers", 2, "phone", 1)]
    assert rows(integrity.find_orphans(stored)) == [
        ("attendance_logs", 3, "teacher_id", 8), ("strikes", 2, "teacher_id", 7), ("strikes", 3, "attendance_log_id", 6),
        ("teachers", 2, "campus_id", 9)]


def test_deleting_respects_references(spark, stored):
    asked = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    report, left = integrity.delete_restricted(stored["teachers"], asked, {
        "logs": (stored["attendance_logs"], "teacher_id"), "strikes": (stored["strikes"], "teacher_id")})
    assert rows(report, "teacher_id", "logs", "strikes", "deleted") == [(1, 2, 1, False), (2, 0, 0, True), (3, 0, 1, False)]
    assert rows(left, "id") == [(1,), (3,)]
    logs, kept = integrity.delete_logs(stored["attendance_logs"], stored["strikes"], "2026-03-03", "2026-03-09")
    assert rows(logs, "id") == [(1,), (2,)]
    assert rows(kept, "id", "attendance_log_id", "cleared") == [(1, None, False), (2, None, True), (3, 6, False)]


def test_only_missing_columns_get_defaults(spark):
    given = spark.createDataFrame([(1, None)], "id long, is_active boolean")
    row = integrity.apply_defaults(given, "teachers", "2026-06-01 00:00:00").first()
    assert (row.id, row.is_active, row.strike_count, row.phone) == (1, None, 0, None) and row.created_at is not None


def test_campus_settings_take_the_latest_given_value(spark, campuses):
    updates = table(spark, "campus_updates", {"seq": 1, "campus_id": 1, "changed_at": march(3), "gps_radius_meters": 70},
                    {"seq": 2, "campus_id": 1, "changed_at": march(2), "gps_radius_meters": 60, "qr_code": "NEW"},
                    {"seq": 3, "campus_id": 3, "changed_at": march(2), "gps_radius_meters": 2000}, {"seq": 4, "campus_id": 9, "changed_at": march(2)})
    got = changes.apply_campus_settings(campuses, updates, "2026-06-01 00:00:00")
    assert rows(got.selectExpr("id", "gps_radius_meters", "qr_code", "updated_at is not null")) == [
        (1, 70, "NEW", True), (2, 50, None, False), (3, 2000, None, False)]


def test_strikes_are_counted_and_numbered(spark):
    given = table(spark, "strikes", {"id": 4, "teacher_id": 1, "created_at": march(2)}, {"id": 3, "teacher_id": 1, "created_at": march(2)},
                  {"id": 2, "teacher_id": 1}, {"id": 1, "teacher_id": 1, "created_at": march(5)}, {"id": 5, "teacher_id": 2, "created_at": march(2)})
    assert rows(strikes.flag_three_strikes(given)) == [(1, 1, 3, True), (2, 1, 4, True), (3, 1, 1, False), (4, 1, 2, False), (5, 2, 1, False)]
    teachers = table(spark, "teachers", {"id": 1, "strike_count": 4}, {"id": 2, "strike_count": 3}, {"id": 3}, {"id": 4, "strike_count": 0})
    assert rows(strikes.reconcile_strike_counts(teachers, given)) == [(1, 4, 4, False), (2, 3, 1, True), (3, None, 0, True), (4, 0, 0, False)]


def test_dashboard_counts_a_day(spark, campuses):
    teachers = table(spark, "teachers", *({"id": i, "campus_id": 1, "is_active": True} for i in (1, 2, 3)))
    here = {"lat": 11.5, "lng": 104.9}
    scans = table(spark, "scans", {"scan_id": 1, "teacher_id": 1, "kind": "in", "ts": march(2, 7), **here},
                  {"scan_id": 2, "teacher_id": 1, "kind": "in", "ts": march(2, 9), **here}, {"scan_id": 3, "teacher_id": 1, "kind": "out", "ts": march(2, 16), **here},
                  {"scan_id": 4, "teacher_id": 2, "kind": "in", "ts": march(2, 8, 1), **here}, {"scan_id": 5, "teacher_id": 3, "kind": "in", "ts": march(2, 7), "lat": 12.0, "lng": 104.9},
                  {"scan_id": 6, "teacher_id": 8, "kind": "in", "ts": march(2, 7), **here})
    got = reports.daily_dashboard(attendance.scan_verdicts(scans, teachers, campuses))
    assert rows(got) == [(1, date(2026, 3, 2), 2, 1, 1, 1, 0), (None, date(2026, 3, 2), 0, 0, 0, 0, 1)]


def test_history_and_calendar(spark):
    logs = table(spark, "attendance_logs", *({"id": i, "teacher_id": 1, "date": day, "status": s} for i, day, s in [
        (1, date(2026, 2, 27), "Late"), (2, date(2026, 3, 2), "On-Time"), (3, date(2026, 3, 2), "Late"), (4, date(2026, 3, 6), "Absent"),
        (5, date(2026, 3, 9), None)]))
    assert rows(reports.attendance_history(logs, "2026-03-01", "2026-03-06"), "id", "list_position") == [(2, 3), (3, 2), (4, 1)]
    week = [date(2026, 3, 2), "On-Time", None, None, None, "Absent"]
    got = rows(reports.attendance_calendar(logs, "2026-03-01"))
    assert [r[:7] for r in got] == [(1, *week), (1, date(2026, 3, 9), *[None] * 5)]
