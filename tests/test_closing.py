"""Closed days by past settings, night after night, and what is built on them."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from compare import table
from rollcall.functions.timeutil import wall_clock, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators import changes as ch
from rollcall.operators import in_force as inf
from rollcall.operators import strikes as sk
from rollcall.operators.accounts import link_telegram_accounts
from rollcall.operators.in_force import close_days_in_force
from rollcall.operators.occupancy import campus_occupancy
from rollcall.plans.closing import nightly_close
from rollcall.sources.schemas import ATTENDANCE_LOGS, CAMPUS_UPDATES, CLOSED_LOGS, STAFF_CHANGES
from rollcall.sources.tables import read_tables

START, END, AS_OF = "2026-03-02", "2026-05-31", "2026-06-01 00:00:00"
COLUMNS = [c for c in att.LOG_COLUMNS if c != "id"]


@pytest.fixture(scope="module")
def tables(spark, small_dir):
    names = ["scans", "teachers", "campuses", "attendance_logs", "staff_changes", "campus_updates"]
    cached = dict(zip(names, (t.cache() for t in read_tables(spark, small_dir, *names)), strict=True))
    yield cached
    # Other modules share the session and read the same files: their plans must not find these copies.
    for copy in cached.values():
        copy.unpersist()


def in_order(df, columns=COLUMNS):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def full_close(tables, scans, end=END, as_of=AS_OF, teachers=None, campuses=None):
    days, _ = att.close_days(scans, teachers or tables["teachers"], campuses or tables["campuses"],
                             tables["attendance_logs"], START, end, wall_clock(as_of))
    return days


def in_force(tables, staff, updates):
    return close_days_in_force(tables["scans"], tables["teachers"], tables["campuses"], staff, updates, START, END, wall_clock(AS_OF))


def test_without_changes_the_days_are_those_of_the_plain_close(spark, tables):
    got = in_force(tables, spark.createDataFrame([], STAFF_CHANGES), spark.createDataFrame([], CAMPUS_UPDATES))
    assert in_order(got) == in_order(full_close(tables, tables["scans"]))


def test_a_quiet_day_equals_a_close_with_the_feeds_applied_until_then(tables):
    got = in_force(tables, tables["staff_changes"], tables["campus_updates"]).cache()
    busy = {r[0] for name in ("staff_changes", "campus_updates")
            for r in tables[name].select(F.to_date(F.col("changed_at") + F.expr("interval 7 hours"))).collect()}
    quiet = [d for d in (dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(91)) if d not in busy and d.weekday() < 5]
    for day in [quiet[len(quiet) // 2], quiet[-1]]:
        midnight = wall_clock_to_instant(wall_clock(f"{day} 00:00:00"))
        staff = ch.apply_staff_changes(tables["teachers"], tables["staff_changes"].where(F.col("changed_at") <= midnight))
        staff = staff.join(tables["teachers"].select("id", "created_at"), "id")
        campuses = tables["campuses"]
        updates = sorted(tables["campus_updates"].where(F.col("changed_at") <= midnight).distinct().collect(),
                         key=lambda r: (r.changed_at, r.seq))
        rows = [r.asDict() for r in campuses.select("*", F.collate("name", "UNICODE_CI_AI").alias("key")).collect()]
        plain = {r["name"]: r for r in rows}
        folded = {n: same for n in {u.name for u in updates if u.name} for same in
                  [[r.name for r in campuses.where(F.collate("name", "UNICODE_CI_AI") == F.lit(n)).collect()]]}
        for u in updates:
            hit = [r for r in rows if r["id"] == u.campus_id] if u.campus_id is not None else [plain[n] for n in folded.get(u.name, [])]
            for row in hit:
                fields = ch.CAMPUS_SETTINGS if u.campus_id is not None else ch.UPSERT_SETTINGS
                row.update({f: u[f] for f in fields if u[f] is not None})
        then = campuses.sparkSession.createDataFrame([tuple(r[c] for c in campuses.columns) for r in rows], campuses.schema)
        want = full_close(tables, tables["scans"], teachers=staff, campuses=then).where(F.col("date") == F.lit(day))
        assert in_order(got.where(F.col("date") == F.lit(day))) == in_order(want)


def test_a_later_cutoff_leaves_earlier_days_alone(spark, tables):
    noon = dt.datetime(2026, 4, 15, 5)  # 12:00 on site
    cutoff = [(1, noon, campus, None, 0, None, None, None, None, None) for campus in range(1, 1000)]
    updates = spark.createDataFrame([(i, *u[1:]) for i, u in enumerate(cutoff)], CAMPUS_UPDATES)
    got = {(r.teacher_id, r.date): r for r in in_force(tables, spark.createDataFrame([], STAFF_CHANGES), updates).collect()}
    before = {(r.teacher_id, r.date): r for r in full_close(tables, tables["scans"]).collect()}
    assert got.keys() == before.keys()
    for key, row in got.items():
        changed = row.check_in_at is not None and row.check_in_at >= dt.datetime(2026, 4, 15, 12)
        assert row.status == ("Late" if changed else before[key].status)


def test_a_scan_is_compared_with_few_of_many_versions(spark, tables, monkeypatch):
    first, campus = dt.datetime(2026, 4, 15), tables["campuses"].first().id
    updates = spark.createDataFrame([(i, first + dt.timedelta(minutes=i), campus, None, i, None, None, None, None, None)
                                     for i in range(1, 1201)], CAMPUS_UPDATES)
    teachers = spark.createDataFrame([(1, campus, True, None)], "id long, campus_id long, is_active boolean, created_at timestamp")
    # Every half minute on site, from before the first update to after the last.
    scans = spark.createDataFrame([(i, 1, first + dt.timedelta(hours=7, seconds=30 * i), "in", None, None, None) for i in range(2500)],
                                  "scan_id long, teacher_id long, ts timestamp_ntz, kind string, lat double, lng double, qr_code string")
    sent = []
    monkeypatch.setattr(inf, "broadcast_if_small", lambda df: sent.append(df) or F.broadcast(df))
    staff = inf.teacher_versions(teachers, spark.createDataFrame([], STAFF_CHANGES))
    got = {r.scan_id: r.c_cutoff for r in inf.verdicts_in_force(scans, staff, inf.campus_versions(tables["campuses"], updates)).collect()}
    before = tables["campuses"].first().late_cutoff_sec
    assert got == {i: min(i // 2, 1200) or before for i in range(2500)}
    for df in sent:
        keys = [c for c in df.columns if c in ("t_id", "v_id", "c_id", "c_version", "_of", "_parent")]
        assert df.groupBy(*keys).count().agg(F.max("count")).first()[0] <= 32


def test_nightly_runs_equal_full_closes(spark, tables, tmp_path):
    store, before, ids, last = str(tmp_path / "store"), {}, {}, None
    for night in (dt.date(2026, 5, 28), dt.date(2026, 5, 29), dt.date(2026, 5, 30), dt.date(2026, 6, 3)):
        arguments = (tables["scans"], tables["teachers"], tables["campuses"], tables["attendance_logs"], store, night)
        _, new, added, changed = nightly_close(*arguments)
        known = tables["scans"].where(F.col("received_at") < wall_clock_to_instant(wall_clock(f"{night} 00:00:00")))
        end = min(END, str(night - dt.timedelta(days=1)))
        want = {(r[0], r[1]): tuple(r) for r in full_close(tables, known, end, f"{night} 00:00:00").select(*COLUMNS).collect()}
        rows = spark.read.schema(CLOSED_LOGS).parquet(f"{store}/days").collect()
        assert {(r.teacher_id, r.date): tuple(r[c] for c in COLUMNS) for r in rows} == want and len(rows) == len(want)
        assert (added, changed) == (len(want.keys() - before.keys()), sum(want[k] != before[k] for k in before))
        scans = known.select("scan_id").distinct().count()
        assert new == scans - (last or 0)
        stored = {(r.teacher_id, r.date): r.id for r in rows}
        assert len(set(stored.values())) == len(rows) and ids.items() <= stored.items()
        before, ids, last = want, stored, scans
    assert nightly_close(*arguments)[1:] == (0, 0, 0)


def test_a_night_judges_its_scans_once(spark, tables, tmp_path, monkeypatch):
    judged, present_days = spark.sparkContext.accumulator(0), att.present_days

    def counted(*arguments):
        days = present_days(*arguments)

        def count(rows):
            for batch in rows:
                judged.add(batch.num_rows)
                yield batch
        return days.mapInArrow(count, days.schema)

    monkeypatch.setattr(att, "present_days", counted)
    arguments = (tables["scans"], tables["teachers"], tables["campuses"], tables["attendance_logs"], str(tmp_path / "store"))
    nightly_close(*arguments, dt.date(2026, 5, 28))
    present = spark.read.schema(CLOSED_LOGS).parquet(str(tmp_path / "store/days")).where("check_in_at is not null").count()
    assert judged.value == present > 0


def test_nightly_runs_take_late_repeated_and_incomplete_scans(spark, tmp_path):
    monday, tuesday, wednesday = (dt.date(2026, 5, d) for d in (25, 26, 27))
    campuses = table(spark, "campuses", {"id": 1, "late_cutoff_sec": 28800, "school_lat": Decimal("11.5"), "is_active": True,
                                         "school_lng": Decimal("104.9"), "gps_radius_meters": 100, "shift_end_sec": 61200})
    teachers = table(spark, "teachers", *({"id": i, "campus_id": 1, "is_active": True} for i in (1, 2)))

    def scan(scan_id, teacher_id, day, received, kind="in"):
        at = day and dt.datetime(day.year, day.month, day.day, 7 if kind == "in" else 16)
        received = received and dt.datetime(received.year, received.month, received.day, 10)
        return {"scan_id": scan_id, "teacher_id": teacher_id, "ts": at, "received_at": received, "kind": kind, "lat": 11.5, "lng": 104.9}

    scans = table(spark, "scans", *[scan(1, 1, monday, monday)] * 2, scan(2, None, monday, monday), scan(3, 1, None, monday),
                  scan(4, 1, monday, None), scan(5, 2, monday, tuesday), scan(5, 2, monday, tuesday), scan(6, 1, monday, tuesday, "out"),
                  scan(7, 1, tuesday, monday))
    logs, store = spark.createDataFrame([], ATTENDANCE_LOGS), str(tmp_path / "store")
    runs = [nightly_close(scans, teachers, campuses, logs, store, night, str(monday)) for night in (tuesday, wednesday, wednesday)]
    # Tuesday's scan came a day early and counts as known; it is closed with its own day.
    assert runs == [(tuesday, 4, 2, 0), (wednesday, 2, 2, 2), (wednesday, 0, 0, 0)]
    days = spark.read.schema(CLOSED_LOGS).parquet(f"{store}/days").orderBy("id").collect()
    assert [(r.id, r.teacher_id, r.date, r.status, r.auto_checked_out) for r in days] == [
        (1, 1, monday, "On-Time", False), (2, 2, monday, "On-Time", True),
        (3, 1, tuesday, "On-Time", True), (4, 2, tuesday, "Absent", False)]


def test_occupancy_equals_counting_every_stay(spark):
    rng, day = random.Random(2), dt.datetime(2026, 3, 2)
    stays = []
    for _ in range(300):
        start = day + dt.timedelta(days=rng.randrange(3), seconds=rng.randrange(86_000))
        end = rng.choice([None, start, start + dt.timedelta(seconds=rng.randrange(20_000))])
        stays.append((rng.randrange(3), start.date(), start, end))
    stays += [(9, day.date(), day.replace(hour=8, minute=1), day.replace(hour=8, minute=14)), (9, day.date(), None, None),
              (8, day.date(), day.replace(hour=23, minute=45), None)]
    count = Counter()
    for campus, date, start, end in stays:
        slot = day
        while start and slot < day + dt.timedelta(days=5):
            count[campus, slot] += start <= slot < (end or dt.datetime.combine(date, dt.time()) + dt.timedelta(days=1))
            slot += dt.timedelta(minutes=15)
    logs = spark.createDataFrame(stays, "campus_id long, date date, check_in_at timestamp_ntz, check_out_at timestamp_ntz")
    got = {(r.campus_id, r.slot_start): r.on_site for r in campus_occupancy(logs).collect()}
    assert got == {k: n for k, n in count.items() if n} and (8, day.replace(hour=23, minute=45)) in got


def test_accounts_are_linked_only_on_a_clear_mutual_best(spark):
    # Invented accounts: teacher 3 ties between two senders, "t4" is taken, "t5" prefers teacher 6, 99 is no teacher.
    sent = [(1, "t1", 3), (1, "t2", 1), (3, "a", 2), (3, "b", 2), (4, "t4", 5), (5, "t5", 1), (6, "t5", 2), (7, None, 4),
            (8, "c", 2), (99, "c", 2)]
    rows = [(f"{t}{s}{i}", t, s) for t, s, n in sent for i in range(n)]
    scans = spark.createDataFrame(rows + rows[:3], "scan_id string, teacher_id long, sender_telegram_id string")
    teachers = spark.createDataFrame([*((i, None) for i in (1, 3, 4, 5, 6, 7, 8, 10)), (2, "t4")], "id long, telegram_id string")
    got = {tuple(r) for r in link_telegram_accounts(scans, teachers).collect()}
    assert got == {(1, "t1", 3), (6, "t5", 2), *((i, None, 0) for i in (3, 4, 5, 7, 8, 10))}


def test_half_day_review_shows_the_last_attempt(spark):
    day = dt.date(2026, 3, 2)
    days = spark.createDataFrame([(1, day + dt.timedelta(days=i), 5, None, i != 1) for i in range(4)] + [(2, day, 5, None, True)],
                                 "teacher_id long, date date, campus_id long, check_in_at timestamp_ntz, auto_checked_out boolean")
    at = dt.datetime(2026, 3, 4, 8)
    verdicts = spark.createDataFrame([(1, 1, at, "in", None), (2, 1, at.replace(hour=17), "out", "outside"),
                                      (3, 1, at.replace(hour=17), "in", None), (4, 2, at, "in", None)],
                                     "scan_id long, teacher_id long, ts timestamp_ntz, kind string, reason string")
    totals = spark.createDataFrame([(1, 1)], "teacher_id long, total_strikes long")
    got = sk.half_day_review(days, verdicts, totals).orderBy("date").collect()
    assert [(r.teacher_id, r.date.day, r.strike_number, r.last_scan_id, r.last_kind, r.last_reason) for r in got] == [
        (1, 4, 3, 3, "in", None), (1, 5, 4, None, None, None)]


def test_repeated_strikes_go_once(spark):
    rows = [(1, 1, 10), (2, 1, 10), (3, 2, 10), (4, 1, None), (5, 1, None), (6, 3, 11)]
    strikes = spark.createDataFrame(rows, "id long, teacher_id long, attendance_log_id long")
    teachers = spark.createDataFrame([(1, 9), (3, None), (4, 2)], "id long, strike_count int")
    kept, removed, updated, report = sk.undo_repeated_strikes(strikes, teachers)
    assert [sorted(r.id for r in x.collect()) for x in (kept, removed)] == [[1, 4, 5, 6], [2, 3]]
    assert sorted(map(tuple, updated.collect())) == [(1, 3), (3, 1), (4, 0)]
    assert sorted(map(tuple, report.collect())) == [(1, 1, 3, True, True), (2, 1, 0, False, False)]
    assert sk.undo_repeated_strikes(kept, teachers)[3].isEmpty()
