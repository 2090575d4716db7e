"""Double accounts, distinct teachers over ranges of weeks, and warnings for open logs."""

from __future__ import annotations

import datetime as dt
import os
import random
import unicodedata
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from rollcall.functions.timeutil import at_seconds, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators import estimates as es
from rollcall.operators.accounts import probable_double_accounts
from rollcall.plans.insights import store_teacher_summaries
from rollcall.sources.tables import read_tables
from rollcall.streaming.warnings import stream_open_log_warnings


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_double_accounts_equal_comparing_all_pairs(spark):
    rng = random.Random(3)
    # Invented people; short names from few letters meet often.
    rows = [(i, "".join(rng.choices("aábA -", k=rng.randrange(0, 6))), f"0{rng.randrange(12_000_000, 12_000_060)}") for i in range(150)]
    rows += [(200, "Sok Dara", "012 345 678"), (201, "sokdará", "+85512345678"), (202, "Sok Darah", "+855 12345678x"),
             (203, "S" * 300, "bad"), (204, "S" * 301, "bad")]
    teachers = spark.createDataFrame(rows, "id long, full_name string, phone string")

    def bare(name):
        return "".join(c for c in unicodedata.normalize("NFD", name.lower()) if unicodedata.category(c)[0] != "M" and not c.isspace())

    def phone(text):
        text = text.replace(" ", "")
        text = "0" + text[4:] if text.startswith("+855") else text
        return text if text.isdigit() and len(text) in (9, 10) else None

    want = set()
    for (i, a, p), (j, b, q) in combinations(rows, 2):
        same, alike = phone(p) is not None and phone(p) == phone(q), bool(bare(a) and bare(b)) and distance(bare(a), bare(b)) <= 1
        if same or alike:
            want.add((i, j, same, alike))
    got = [tuple(r) for r in probable_double_accounts(teachers).collect()]
    assert set(got) == want and len(got) == len(want)
    assert (200, 201, True, True) in want and (203, 204, False, True) in want


def test_ranges_are_close_and_a_late_scan_changes_only_its_day(spark, tmp_path):
    rng, monday = random.Random(4), dt.datetime(2026, 3, 2, 8)
    rows = [(rng.randrange(4000), 1 + (i % 5 == 0), monday + dt.timedelta(days=rng.randrange(28)), None) for i in range(40_000)]
    verdicts = spark.createDataFrame([*rows, (9999, 3, monday, "outside")],
                                     "teacher_id long, teacher_campus_id long, ts timestamp_ntz, reason string").cache()
    path = str(tmp_path / "summaries")
    store_teacher_summaries(verdicts, path)
    before = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    late = spark.createDataFrame([(5000, 2, monday, None)], verdicts.schema)
    verdicts = verdicts.union(late)
    store_teacher_summaries(verdicts.where(F.to_date("ts") == F.lit(monday.date())), path)
    after = {f: f.stat().st_mtime_ns for f in tmp_path.rglob("*.parquet")}
    assert {f.parent.name for f in before.items() ^ after.items() for f in [f[0]]} == {"date=2026-03-02"}
    stored = spark.read.schema("campus_id long, teachers binary, date date").parquet(path)
    got = {(r.campus_id, r.start_date, r.end_date): r.teachers_approx
           for r in es.teachers_in_week_ranges(stored, "2026-03-02", "2026-03-29").collect()}
    seen = [*rows, (5000, 2, monday, None)]
    weeks = [monday.date() + dt.timedelta(days=7 * i) for i in range(4)]
    for campus in (1, 2):
        for start in weeks:
            for end in (w + dt.timedelta(days=6) for w in weeks if w >= start):
                exact = len({t for t, c, at, _ in seen if c == campus and start <= at.date() <= end})
                assert abs(got.pop((campus, start, end)) - exact) <= 0.05 * exact
    assert not got


def expected_warnings(spark, data_dir):
    """The warnings by the batch rule, over all scans at once."""
    scans, teachers, campuses = read_tables(spark, data_dir, "scans", "teachers", "campuses")
    verdicts = att.scan_verdicts(scans, teachers, campuses, keep=("received_at",))
    warn_at = wall_clock_to_instant(at_seconds(F.to_date("ts"), F.col("c_shift_end") + 3600))
    days = att.daily_attendance(verdicts.where(F.col("received_at") <= warn_at))
    due = wall_clock_to_instant(at_seconds("date", F.col("c_shift_end") + 3600))
    newest = scans.agg(F.max("received_at")).first()[0]
    return sorted(map(tuple, days.where(F.col("check_out_at").isNull() & (due < F.lit(newest)))
                      .select("teacher_id", "date", "campus_id", "check_in_at", due.alias("warn_at")).collect()))


@pytest.fixture()
def one_file_at_a_time(spark):
    spark.conf.set("rollcall.stream.maxFilesPerTrigger", "1")
    yield
    spark.conf.unset("rollcall.stream.maxFilesPerTrigger")


def test_warnings_equal_the_batch_rule_across_a_restart(spark, small_dir, tmp_path, one_file_at_a_time):
    names = ["scans", "teachers", "campuses"]
    live, parts = tmp_path / "live", tmp_path / "parts"
    scans, *others = read_tables(spark, small_dir, *names)
    for name, table in zip(names[1:], others, strict=True):
        table.coalesce(1).write.parquet(str(live / f"{name}.parquet"))
    scans.repartitionByRange(5, "received_at").write.parquet(str(parts))
    (live / "scans.parquet").mkdir()
    files = sorted(parts.glob("*.parquet"))
    for delivered in (files[:2], files[2:]):
        for file in delivered:
            at = 1_700_000_000 + files.index(file) * 60
            os.utime(file, (at, at))
            os.link(file, live / "scans.parquet" / file.name)
        got = stream_open_log_warnings(spark, str(live))
        assert sorted(map(tuple, got.collect())) == expected_warnings(spark, str(live))
    assert got.count() > 100
    assert stream_open_log_warnings(spark, str(live)).count() == got.count()
