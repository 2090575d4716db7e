"""Each job with reference SQL returns exactly the rows the SQL returns."""

from __future__ import annotations

import pytest

from compare import assert_same
from rollcall.plans import attendance, integrity, reports, staff


STAFF_CASES = [
    ("normalize_phones", staff.normalize_phones, staff.NORMALIZE_PHONES_SQL),
    ("validate_logins", staff.validate_logins, staff.VALIDATE_LOGINS_SQL),
    ("lookup_teachers_by_phone", staff.lookup_teachers_by_phone,
     staff.LOOKUP_TEACHERS_BY_PHONE_SQL),
    ("audit_logins", staff.audit_logins, staff.AUDIT_LOGINS_SQL),
    ("apply_staff_changes", staff.apply_staff_changes, staff.APPLY_STAFF_CHANGES_SQL),
    ("apply_campus_settings", staff.apply_campus_settings, staff.APPLY_CAMPUS_SETTINGS_SQL),
]


@pytest.mark.parametrize("name,job,sql", STAFF_CASES, ids=[c[0] for c in STAFF_CASES])
def test_staff_jobs_match_reference_sql(spark, small_dir, odd_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


INTEGRITY_CASES = [
    ("check_columns", integrity.check_columns, integrity.CHECK_COLUMNS_SQL),
    ("enforce_unique", integrity.enforce_unique, integrity.ENFORCE_UNIQUE_SQL),
    ("find_orphans", integrity.find_orphans, integrity.FIND_ORPHANS_SQL),
    ("delete_restricted", integrity.delete_restricted, integrity.DELETE_RESTRICTED_SQL),
    ("delete_logs", integrity.delete_logs, integrity.DELETE_LOGS_SQL),
    ("apply_defaults", integrity.apply_defaults, integrity.APPLY_DEFAULTS_SQL),
    ("load_tables", integrity.load_tables, integrity.LOAD_TABLES_SQL),
    ("integrity_audit", integrity.integrity_audit, integrity.INTEGRITY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,job,sql", INTEGRITY_CASES, ids=[c[0] for c in INTEGRITY_CASES])
def test_integrity_jobs_match_reference_sql(spark, small_dir, odd_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


ATTENDANCE_CASES = [
    ("verify_scans", attendance.verify_scans, attendance.VERIFY_SCANS_SQL),
    ("daily_attendance", attendance.daily_attendance, attendance.DAILY_ATTENDANCE_SQL),
    ("daily_dashboard", attendance.daily_dashboard, attendance.DAILY_DASHBOARD_SQL),
    ("classify_status", attendance.classify_status, attendance.CLASSIFY_STATUS_SQL),
    ("auto_checkout", attendance.auto_checkout, attendance.AUTO_CHECKOUT_SQL),
    ("fill_absences", attendance.fill_absences, attendance.FILL_ABSENCES_SQL),
    ("assign_ids", attendance.assign_absence_ids, attendance.ASSIGN_IDS_SQL),
    ("issue_strikes", attendance.issue_strikes, attendance.ISSUE_STRIKES_SQL),
    ("reconcile_strike_counts", attendance.reconcile_strike_counts,
     attendance.RECONCILE_STRIKE_COUNTS_SQL),
    ("flag_three_strikes", attendance.flag_three_strikes, attendance.FLAG_THREE_STRIKES_SQL),
    ("run_strikes", attendance.run_strikes, attendance.RUN_STRIKES_SQL),
]


@pytest.mark.parametrize("name,job,sql", ATTENDANCE_CASES, ids=[c[0] for c in ATTENDANCE_CASES])
def test_attendance_jobs_match_reference_sql(spark, small_dir, odd_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)


REPORT_CASES = [
    ("monthly_summary", reports.monthly_summary, reports.MONTHLY_SUMMARY_SQL),
    ("export_monthly_report", reports.export_monthly_report, reports.EXPORT_MONTHLY_REPORT_SQL),
    ("attendance_history", reports.attendance_history, reports.ATTENDANCE_HISTORY_SQL),
    ("attendance_calendar", reports.attendance_calendar, reports.ATTENDANCE_CALENDAR_SQL),
    ("hours_worked_weekly", reports.hours_worked_weekly, reports.HOURS_WORKED_WEEKLY_SQL),
    ("late_rate_by_campus_week", reports.late_rate_by_campus_week,
     reports.LATE_RATE_BY_CAMPUS_WEEK_SQL),
    ("top_late_teachers", reports.top_late_teachers, reports.TOP_LATE_TEACHERS_SQL),
    ("absence_streaks", reports.absence_streaks, reports.ABSENCE_STREAKS_SQL),
    ("on_time_streaks", reports.on_time_streaks, reports.ON_TIME_STREAKS_SQL),
    ("arrivals_by_hour", reports.arrivals_by_hour, reports.ARRIVALS_BY_HOUR_SQL),
    ("late_scan_arrivals", reports.late_scan_arrivals, reports.LATE_SCAN_ARRIVALS_SQL),
    ("duplicate_scans_report", reports.duplicate_scans_report,
     reports.DUPLICATE_SCANS_REPORT_SQL),
    ("scan_bursts", reports.scan_bursts, reports.SCAN_BURSTS_SQL),
    ("impossible_travel", reports.impossible_travel, reports.IMPOSSIBLE_TRAVEL_SQL),
    ("shared_sender_accounts", reports.shared_sender_accounts,
     reports.SHARED_SENDER_ACCOUNTS_SQL),
    ("login_failure_bursts", reports.login_failure_bursts, reports.LOGIN_FAILURE_BURSTS_SQL),
    ("teacher_punctuality_trend", reports.teacher_punctuality_trend,
     reports.TEACHER_PUNCTUALITY_TREND_SQL),
]


@pytest.mark.parametrize("name,job,sql", REPORT_CASES, ids=[c[0] for c in REPORT_CASES])
def test_report_jobs_match_reference_sql(spark, small_dir, odd_dir, name, job, sql):
    assert_same(job(spark, small_dir), small_dir, sql)
    assert_same(job(spark, odd_dir), odd_dir, sql)
