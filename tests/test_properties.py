"""Laws the rules must keep, checked on generated and repartitioned inputs."""

from __future__ import annotations

import math
import random
import re
from datetime import datetime

from pyspark.sql import functions as F

from compare import canon, table
from rollcall.functions.geo import MAX_DISTANCE_M, distance_meters
from rollcall.operators import common, fraud
from rollcall.plans import attendance
from rollcall.sources.tables import read_table


def _points(n: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        a = (rnd.uniform(-90, 90), rnd.uniform(-180, 180))
        b = (rnd.uniform(-90, 90), rnd.uniform(-180, 180)) if i % 3 else \
            (-a[0], a[1] + 180.0)  # antipodal pairs, where rounding can push a above 1
        if i % 7 == 0:
            b = (a[0] + rnd.uniform(-1e-3, 1e-3), a[1] + rnd.uniform(-1e-3, 1e-3))
        rows.append((i, *a, *b))
    # Made-up odd coordinates: out of range, NaN, infinite and missing.
    rows += [(n, 200.0, 400.0, 11.5, 104.9), (n + 1, float("nan"), 1.0, 2.0, 3.0),
             (n + 2, float("inf"), 1.0, 2.0, 3.0), (n + 3, None, 1.0, 2.0, 3.0)]
    return rows


def test_distance_is_symmetric_bounded_and_zero_at_identity(spark):
    df = spark.createDataFrame(_points(600, 1), "i long, a double, b double, c double, d double")
    got = df.select(
        "i", distance_meters("a", "b", "c", "d").alias("ab"),
        distance_meters("c", "d", "a", "b").alias("ba"),
        distance_meters("a", "b", "a", "b").alias("aa")).collect()
    for r in got:
        if r["ab"] is None:
            assert r["ba"] is None and r["aa"] is None
            continue
        assert r["ab"] == r["ba"]
        assert r["aa"] == 0
        assert 0 <= r["ab"] <= MAX_DISTANCE_M
    finite = [r for r in got if r["ab"] is not None]
    assert len(finite) == len(got) - 3


def test_distance_rounds_half_up_before_the_fence_test(spark):
    # Made-up positions 50.4 m and 50.6 m north of a point, against a 50 m fence.
    lat0, lng0 = 11.5564, 104.9282
    per_m = 180.0 / math.pi / 6371000.0
    df = spark.createDataFrame([(lat0 + 50.4 * per_m, lng0), (lat0 + 50.6 * per_m, lng0)],
                               "lat double, lng double")
    got = [r[0] for r in df.select(distance_meters("lat", "lng", F.lit(lat0), F.lit(lng0)))
           .collect()]
    assert got == [50, 51]


def test_id_assignment_does_not_depend_on_partitioning(spark, small_dir):
    added = attendance.fill_absences(spark, small_dir)
    results = []
    for parts in (1, 3, 17):
        d = added.repartition(parts)
        ids = common.assign_ids(d, F.lit(1000).cast("bigint"), F.unix_date("date"),
                                ["date", "teacher_id"])
        results.append(canon([tuple(r) for r in ids.select("teacher_id", "date", "id").collect()]))
    assert results[0] == results[1] == results[2]
    ids = [r[2] for r in results[0]]
    assert sorted(ids) == list(range(1001, 1001 + len(ids)))


def test_sequences_do_not_depend_on_partitioning_or_bucket_width(spark, small_dir):
    scans = read_table(spark, small_dir, "scans")
    want = canon([tuple(r) for r in fraud.scan_bursts(scans).collect()])
    assert canon([tuple(r) for r in fraud.scan_bursts(scans.repartition(13)).collect()]) == want
    d = (fraud.distinct_scans(scans, "teacher_id", "ts")
         .withColumn("_us", F.expr("timestampdiff(MICROSECOND, "
                                   "timestamp_ntz'1970-01-01 00:00:00', ts)")))
    narrow = common.with_previous(d, ["teacher_id"], "_us", "scan_id", ["scan_id"],
                                  bucket_micros=60 * 1000000)
    wide = common.with_previous(d, ["teacher_id"], "_us", "scan_id", ["scan_id"],
                                bucket_micros=30 * 86400 * 1000000)
    pick = ["scan_id", "prev_scan_id"]
    assert canon([tuple(r) for r in narrow.select(*pick).collect()]) == \
        canon([tuple(r) for r in wide.select(*pick).collect()])


def test_top_k_does_not_depend_on_salting(spark, small_dir):
    logs = read_table(spark, small_dir, "attendance_logs")
    from rollcall.operators import reports as rp
    one = canon([tuple(r) for r in rp.top_late_teachers(logs).collect()])
    per = (logs.filter(F.col("status") == "Late")
           .groupBy("campus_id", F.trunc("date", "month").alias("month"), "teacher_id")
           .agg(F.countDistinct("date").alias("late_days")))
    unsalted = common.top_k(per, ["campus_id", "month"],
                            [F.col("late_days").desc(), F.col("teacher_id")], 5, "teacher_id",
                            salts=1)
    salted = common.top_k(per, ["campus_id", "month"],
                          [F.col("late_days").desc(), F.col("teacher_id")], 5, "teacher_id",
                          salts=97)
    cols = ["campus_id", "month", "rank", "teacher_id", "late_days"]
    assert canon([tuple(r) for r in unsalted.select(*cols).collect()]) == \
        canon([tuple(r) for r in salted.select(*cols).collect()])
    assert len(one) > 0


def test_bursts_move_one_time_column(spark, small_dir, capsys):
    fraud.scan_bursts(read_table(spark, small_dir, "scans")).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert any("_us#" in columns for columns in moved)
    assert not any("_us#" in columns and re.search(r"\bts#", columns) for columns in moved)


def test_bursts_of_repeated_scans_and_missing_times(spark):
    def scan(scan_id, teacher_id, *at, kind="in"):
        return {"scan_id": scan_id, "teacher_id": teacher_id, "kind": kind, "ts": datetime(2026, 3, 2, *at) if at else None}

    # Exactly five minutes apart and over the hour is one burst; a microsecond more is silence.
    scans = table(spark, "scans", *[scan(1, 1, 7, 58)] * 2, scan(2, 1, 8, 3, kind="out"), scan(3, 1, 8, 8, 0, 1),
                  scan(4, 2), scan(5, 2), scan(6, None, 7, 0), scan(7, None, 7, 1))
    got = {tuple(r) for r in fraud.scan_bursts(scans).collect()}
    assert got == {(1, datetime(2026, 3, 2, 7, 58), datetime(2026, 3, 2, 8, 3), 2, 2), (2, None, None, 2, 1),
                   (None, datetime(2026, 3, 2, 7, 0), datetime(2026, 3, 2, 7, 1), 2, 1)}
