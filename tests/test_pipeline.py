"""The nightly close, its incremental form, strikes and written tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same, canon
from rollcall.functions.timeutil import wall_clock, wall_clock_to_instant
from rollcall.operators import strikes as sk
from rollcall.plans import attendance
from rollcall.sources.tables import read_table

LOG_COLS = ["teacher_id", "date", "campus_id", "check_in_at", "check_out_at", "status",
            "gps_verified", "auto_checked_out"]


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_close_matches_reference_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    out = attendance.close_attendance_days(spark, data_dir)
    assert_same(out, data_dir, attendance.CLOSE_ATTENDANCE_DAYS_SQL)


def test_close_rerun_keeps_ids_and_adds_nothing(spark, small_dir):
    first = canon([tuple(r) for r in attendance.close_attendance_days(spark, small_dir).collect()])
    again = canon([tuple(r) for r in attendance.close_attendance_days(spark, small_dir).collect()])
    assert first == again
    keys = [(r[1], r[2]) for r in first]
    assert len(keys) == len(set(keys))


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_incremental_equals_full_close_apart_from_ids(spark, request, which):
    data_dir = request.getfixturevalue(which)
    full = attendance.close_attendance_days(spark, data_dir).select(*LOG_COLS)
    inc = attendance.incremental_close_days(spark, data_dir)
    assert canon([tuple(r) for r in inc.select(*LOG_COLS).collect()]) == \
        canon([tuple(r) for r in full.collect()])
    ids = [r["id"] for r in inc.select("id").collect()]
    assert len(ids) == len(set(ids))


def test_increment_without_new_scans_changes_nothing(spark, small_dir):
    from rollcall.session import output_dir
    first = canon([tuple(r) for r in attendance.incremental_close_days(spark, small_dir).collect()])
    scans, teachers, campuses, logs = (read_table(spark, small_dir, n) for n in
                                       ("scans", "teachers", "campuses", "attendance_logs"))
    again = attendance.apply_increment(
        spark, scans, teachers, campuses, logs,
        output_dir(spark, small_dir, "incremental/logs"),
        output_dir(spark, small_dir, "incremental/high_water_mark"))
    assert canon([tuple(r) for r in again.collect()]) == first


def test_increment_keeps_ids_of_known_days(spark, small_dir):
    from rollcall.functions.timeutil import utc_instant
    from rollcall.operators import attendance as att
    scans, teachers, campuses, logs = (read_table(spark, small_dir, n) for n in
                                       ("scans", "teachers", "campuses", "attendance_logs"))
    earlier = scans.filter(F.col("received_at") <= utc_instant(attendance.INCREMENT_MARK))
    before, _ = att.close_days(earlier, teachers, campuses, logs, attendance.SPAN_START,
                               attendance.SPAN_END, wall_clock(attendance.CLOSE_AS_OF))
    before_ids = {(r["teacher_id"], r["date"]): r["id"] for r in before.collect()}
    top = max(before_ids.values())
    after = attendance.incremental_close_days(spark, small_dir).collect()
    for r in after:
        key = (r["teacher_id"], r["date"])
        if key in before_ids:
            assert r["id"] == before_ids[key]
        else:
            assert r["id"] > top


def test_strike_job_is_idempotent(spark, small_dir):
    logs, strikes, teachers, campuses = (read_table(spark, small_dir, n) for n in
                                         ("attendance_logs", "strikes", "teachers", "campuses"))
    as_of = wall_clock(attendance.STRIKE_AS_OF_WALL)
    report, closed, all_strikes, updated = sk.run_strikes(
        logs, strikes, teachers, campuses, as_of, wall_clock_to_instant(as_of))
    closed, all_strikes, updated = (closed.checkpoint(), all_strikes.checkpoint(),
                                    updated.checkpoint())
    new = report.agg(F.sum("new_strikes")).first()[0]
    assert new == all_strikes.count() - strikes.count()
    report2, _, all2, _ = sk.run_strikes(closed, all_strikes, updated, campuses, as_of,
                                         wall_clock_to_instant(as_of))
    assert report2.agg(F.sum("new_strikes")).first()[0] == 0
    assert all2.count() == all_strikes.count()
    counts = {r["teacher_id"]: r["total_strikes"] for r in report.collect()}
    for r in updated.collect():
        assert r["strike_count"] == counts[r["id"]]


def test_issue_strikes_rerun_adds_nothing(spark, small_dir):
    logs, strikes = (read_table(spark, small_dir, n) for n in ("attendance_logs", "strikes"))
    created = wall_clock_to_instant(wall_clock(attendance.STRIKE_AS_OF_WALL))
    new = sk.issue_strikes(logs, strikes, created)
    assert new.count() > 0
    assert sk.issue_strikes(logs, strikes.unionByName(new), created).count() == 0


def test_auto_checkout_is_idempotent(spark, small_dir):
    from rollcall.operators import attendance as att
    logs, campuses = (read_table(spark, small_dir, n) for n in ("attendance_logs", "campuses"))
    as_of = wall_clock(attendance.CHECKOUT_AS_OF)
    once = att.auto_checkout(logs, campuses, as_of).drop("changed")
    twice = att.auto_checkout(once, campuses, as_of)
    assert twice.filter("changed").count() == 0
    assert once.filter("auto_checked_out").count() > logs.filter("auto_checked_out").count()


def test_export_reads_back_what_was_computed(spark, small_dir):
    from rollcall.plans import reports
    from rollcall.operators import reports as rp
    out = reports.export_monthly_report(spark, small_dir)
    computed = rp.payroll_report(rp.monthly_summary(read_table(spark, small_dir, "attendance_logs")),
                                 read_table(spark, small_dir, "teachers"))
    assert canon([tuple(r) for r in out.collect()]) == \
        canon([tuple(r) for r in computed.select(*out.columns).collect()])


def test_integrity_audit_splits_every_table(spark, odd_dir):
    from rollcall.plans import integrity
    from rollcall.session import output_dir
    violations = {(r["table_name"], r["row_id"]) for r in
                  integrity.integrity_audit(spark, odd_dir).collect()}
    for name in ("campuses", "teachers", "attendance_logs", "strikes"):
        source = read_table(spark, odd_dir, name)
        clean = spark.read.parquet(output_dir(spark, odd_dir, f"integrity/clean/{name}"))
        bad = spark.read.parquet(output_dir(spark, odd_dir, f"integrity/quarantine/{name}"))
        assert clean.count() + bad.count() == source.count()
        assert {(name, r["id"]) for r in bad.select("id").collect()} == \
            {v for v in violations if v[0] == name}
        assert canon([tuple(r) for r in clean.unionByName(bad).collect()]) == \
            canon([tuple(r) for r in source.collect()])
