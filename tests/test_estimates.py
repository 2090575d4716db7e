"""Approximate measures, samples and models against exact brute-force answers."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import brute
from compare import duckdb_rows
from rollcall.plans import attendance, insights, reports, staff
from rollcall.plans import sqltext as sq


def _rank_ok(values: list, q: float, got: float) -> bool:
    """Quantile tolerance: rank within 1% of n (at least 1) of the exact rank ceil(q n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    tol = max(1, math.floor(0.01 * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= tol for r in ranks)


def test_daily_unique_teachers_within_tolerance(spark, mid_dir):
    got = {(r["campus_id"], r["date"]): r["teachers_approx"]
           for r in insights.approx_daily_unique_teachers(spark, mid_dir).collect()}
    exact = {}
    v = attendance.verdicts(spark, mid_dir).filter("reason IS NULL")
    for r in (v.groupBy("teacher_campus_id", F.to_date("ts").alias("d"))
              .agg(F.countDistinct("teacher_id").alias("n")).collect()):
        exact[(r["teacher_campus_id"], r["d"])] = r["n"]
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n
        else:
            assert abs(got[k] - n) <= 0.05 * n


def test_arrival_quantiles_within_rank_tolerance(spark, mid_dir):
    _, rows = duckdb_rows(mid_dir, f"""
        SELECT campus_id, {sq.month_start('date')}, {sq.seconds_of_day('check_in_at')}
        FROM {sq.first_log_per_day()} WHERE check_in_at IS NOT NULL""")
    values = defaultdict(list)
    for c, m, s in rows:
        values[(c, m)].append(s)
    got = insights.approx_arrival_quantiles(spark, mid_dir).collect()
    assert {(r["campus_id"], r["month"]) for r in got} == set(values)
    for r in got:
        vals = values[(r["campus_id"], r["month"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, 0.5, r["p50_sec"]) and _rank_ok(vals, 0.9, r["p90_sec"])


def test_rejected_sample_is_full_sized_and_repeatable(spark, mid_dir):
    sample = insights.sample_rejected_scans(spark, mid_dir)
    rows = sample.collect()
    verdicts = {r["scan_id"]: r["reason"]
                for r in attendance.verify_scans(spark, mid_dir).collect()}
    per_reason = defaultdict(int)
    for r in verdicts.values():
        if r is not None:
            per_reason[r] += 1
    got = defaultdict(int)
    for r in rows:
        assert verdicts[r["scan_id"]] == r["reason"]
        got[r["reason"]] += 1
    assert dict(got) == {k: min(100, n) for k, n in per_reason.items()}
    assert len({r["scan_id"] for r in rows}) == len(rows)
    again = insights.sample_rejected_scans(spark, mid_dir).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def _auc(scores, labels) -> float:
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i:j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y.sum()
    neg = len(y) - pos
    return (ranks[y == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


@pytest.mark.parametrize("which", ["mid_dir"])
def test_late_risk_separates_late_arrivals(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scores = insights.late_risk_model(spark, data_dir)
    logs = (spark.read.parquet(f"{data_dir}/attendance_logs.parquet")
            .select("id", "status"))
    rows = scores.join(logs, "id").filter(F.col("status").isin("On-Time", "Late")).collect()
    assert all(0.0 <= r["p_late"] <= 1.0 for r in rows)
    auc = _auc([r["p_late"] for r in rows], [int(r["status"] == "Late") for r in rows])
    assert auc >= 0.62, auc
    ids = [r["id"] for r in scores.collect()]
    assert len(ids) == len(set(ids))


def test_risk_features_ignore_later_logs(spark, small_dir):
    from rollcall.operators.models import RISK_FEATURES, risk_features
    logs = spark.read.parquet(f"{small_dir}/attendance_logs.parquet")
    later = F.col("date") >= "2026-02-16"
    moved = logs.withColumn("check_in_at", F.when(later, F.col("check_in_at") + F.expr("INTERVAL 3 HOURS"))
                            .otherwise(F.col("check_in_at")))
    day = F.col("date") <= "2026-02-16"
    before, after = ({r["id"]: tuple(r) for r in risk_features(x).filter(day).select("id", *RISK_FEATURES)
                      .collect()} for x in (logs, moved))
    assert before and set(before) == set(after)
    for i, row in before.items():
        assert np.allclose(row, after[i], atol=1e-9)


def test_geometric_median_on_known_layouts(spark):
    from rollcall.operators.models import geometric_medians
    # Campus 1: the heavy point is just optimal, in a very flat sum.  Campus 2:
    # one point.  Campus 3: two heavy points on a line.  Campus 4: a square.
    points = [(1, 0.0, 0.0, 10), (1, 346.41, 200.0, 10), (1, -346.41, 200.0, 10), (2, 7.0, -3.0, 4),
              (3, -100.0, 0.0, 3), (3, 300.0, 0.0, 1),
              (4, 0.0, 0.0, 1), (4, 400.0, 0.0, 1), (4, 0.0, 400.0, 1), (4, 400.0, 400.0, 1)]
    df = spark.createDataFrame(points, "campus_id long, x double, y double, w long")
    got = {r["campus_id"]: (r["ex"], r["ey"], r["n"]) for r in geometric_medians(spark, df).collect()}
    for campus, (x, y, n) in {1: (0, 0, 30), 2: (7, -3, 4), 3: (-100, 0, 4), 4: (200, 200, 4)}.items():
        assert math.hypot(got[campus][0] - x, got[campus][1] - y) < 1 and got[campus][2] == n


def _sphere_sum(lat, lng, pts, w):
    p1, p2 = np.radians(lat), np.radians(pts[:, 0])
    dlat = p2 - p1
    dlng = np.radians(pts[:, 1] - lng)
    a = np.sin(dlat / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(dlng / 2) ** 2
    return float((w * 6371000 * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - np.minimum(a, 1)))).sum())


@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_recalibrated_centres_minimise_great_circle_distance(spark, request, which):
    from rollcall.operators import models
    from rollcall.sources.tables import read_table
    data_dir = request.getfixturevalue(which)
    got = insights.recalibrate_campus_centres(spark, data_dir).collect()
    pts = models.centre_points(read_table(spark, data_dir, "scans"),
                               read_table(spark, data_dir, "teachers"),
                               read_table(spark, data_dir, "campuses")).collect()
    by_campus = defaultdict(list)
    for p in pts:
        by_campus[p["campus_id"]].append(p)
    assert {r["campus_id"] for r in got} == set(by_campus)
    for r in got:
        ps = by_campus[r["campus_id"]]
        lat0, lng0 = ps[0]["c_lat"], ps[0]["c_lng"]
        xy = np.array([[p["y"], p["x"]] for p in ps])
        w = np.array([p["w"] for p in ps], dtype=float)
        assert r["scans"] == int(w.sum())
        # Back to degrees with the same local projection, then probe a 1 m ring.
        coords = np.array([[lat0 + y / 6371000 * 180 / math.pi,
                            lng0 + x / (6371000 * math.cos(math.radians(lat0))) * 180 / math.pi]
                           for y, x in xy])
        best = _sphere_sum(r["new_lat"], r["new_lng"], coords, w)
        for ang in np.linspace(0, 2 * math.pi, 16, endpoint=False):
            dlat = math.cos(ang) / 6371000 * 180 / math.pi
            dlng = math.sin(ang) / (6371000 * math.cos(math.radians(r["new_lat"]))) * 180 / math.pi
            assert _sphere_sum(r["new_lat"] + dlat, r["new_lng"] + dlng, coords, w) >= best - 1e-6


def test_sender_groups_match_union_find(spark, mid_dir):
    rows = brute.table(mid_dir, "scans")
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sender = defaultdict(set)
    for r in rows:
        if r["sender_telegram_id"] is not None:
            by_sender[r["sender_telegram_id"]].add(r["teacher_id"])
    for teachers in by_sender.values():
        ts = sorted(teachers)
        for t in ts:
            find(t)
        for t in ts[1:]:
            a, b = find(ts[0]), find(t)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for t in list(parent):
        groups[find(t)].append(t)
    want = {t: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for t in g}
    got = {r["teacher_id"]: (r["group_id"], r["group_size"])
           for r in reports.sender_teacher_groups(spark, mid_dir).collect()}
    assert got == want


def test_registration_funnel_matches_row_by_row(spark, small_dir):
    requests = brute.table(small_dir, "registration_requests")
    outcomes = brute.onboard(requests, brute.table(small_dir, "teachers"),
                             {c["id"] for c in brute.table(small_dir, "campuses")})
    checks = {r["seq"]: r["errors"]
              for r in staff.validate_registrations(spark, small_dir).collect()}
    want = defaultdict(lambda: [0] * 7)
    for r in requests:
        day = r["received_at"].astimezone(dt.timezone.utc).date()
        row = want[day]
        row[0] += 1
        idx = {"created": 1, "duplicate_phone": 2, "constraint_violation": 3,
               "malformed_body": 4}[outcomes[r["seq"]][0]]
        row[idx] += 1
        row[5] += "phone" in checks[r["seq"]]
        row[6] += "password" in checks[r["seq"]]
    got = {r["day"]: list(r)[1:] for r in staff.registration_outcomes_daily(spark, small_dir).collect()}
    assert got == dict(want)


def test_upsert_campuses_matches_row_by_row(spark, mid_dir):
    import unicodedata

    def key(name):
        return "".join(ch for ch in unicodedata.normalize("NFD", name.casefold())
                       if unicodedata.category(ch) != "Mn")

    campuses = brute.table(mid_dir, "campuses")
    updates = {u["seq"]: u for u in brute.table(mid_dir, "campus_updates")
               if u["name"] is not None}
    by_key = defaultdict(list)
    for u in sorted(updates.values(), key=lambda u: u["seq"]):
        by_key[key(u["name"])].append(u)
    settings = ("late_cutoff_sec", "school_lat", "school_lng", "gps_radius_meters")
    existing = {key(c["name"]): c for c in campuses}
    got = {r["id"]: r.asDict() for r in staff.upsert_campuses(spark, mid_dir).collect()}
    top = max(c["id"] for c in campuses)
    new_keys = sorted((k for k in by_key if k not in existing), key=lambda k: by_key[k][0]["seq"])
    assert len(got) == len(campuses) + len(new_keys)
    for c in campuses:
        g = got[c["id"]]
        ups = by_key.get(key(c["name"]))
        expect = {s: (ups[-1][s] if ups else c[s]) for s in settings}
        assert {s: g[s] for s in settings} == expect
        changed = any(expect[s] != c[s] for s in settings)
        assert (g["updated_at"] != c["updated_at"]) == changed or not changed
    for i, k in enumerate(new_keys):
        g = got[top + 1 + i]
        assert g["name"] == by_key[k][0]["name"]
        assert g["is_active"] and g["shift_end_sec"] == 61200 and g["qr_code"] is None


def test_shared_sender_share_matches_row_by_row(spark, small_dir):
    rows = brute.table(small_dir, "scans")
    teachers_of = defaultdict(set)
    for r in rows:
        if r["sender_telegram_id"] is not None:
            teachers_of[r["sender_telegram_id"]].add(r["teacher_id"])
    shared = {s for s, ts in teachers_of.items() if len(ts) >= 2}
    sender = {r["scan_id"]: r["sender_telegram_id"] for r in rows}
    want = defaultdict(lambda: [0, 0])
    for v in attendance.verdicts(spark, small_dir).collect():
        if v["reason"] is None and v["kind"] == "in":
            key = (v["teacher_campus_id"], v["ts"].date())
            want[key][0] += 1
            want[key][1] += sender[v["scan_id"]] in shared
    got = {(r["campus_id"], r["date"]): [r["check_ins"], r["shared_sender_check_ins"]]
           for r in insights.shared_sender_share(spark, small_dir).collect()}
    assert got == dict(want)


def test_fence_radius_recommendation_within_rank_tolerance(spark, mid_dir):
    from rollcall.operators import models
    from rollcall.sources.tables import read_table
    pts = models.genuine_checkin_distances(*(read_table(spark, mid_dir, n)
                                             for n in ("scans", "teachers", "campuses")))
    values = defaultdict(list)
    for r in pts.collect():
        values[r["campus_id"]].append(r["distance_meters"])
    for r in insights.fence_radius_recommendation(spark, mid_dir).collect():
        vals = values[r["campus_id"]]
        assert r["check_ins"] == len(vals)
        assert _rank_ok(vals, 0.95, r["recommended_radius"])


def test_unregistered_sites_are_dense_clusters(spark, mid_dir):
    sites = insights.discover_unregistered_sites(spark, mid_dir).collect()
    assert sites, "the scans hold clusters away from the campuses"
    for s in sites:
        assert s["scans"] >= 10 and s["cells"] >= 1 and s["teachers"] >= 1
        assert s["first_seen"] <= s["last_seen"]
        assert s["nearest_campus_id"] is not None
        assert s["nearest_campus_meters"] > 500
    assert len({s["site_id"] for s in sites}) == len(sites)


def test_a_single_site_without_stray_scans_is_found(spark):
    from rollcall.operators.models import discover_unregistered_sites
    from rollcall.sources.schemas import CAMPUSES, SCANS
    campuses = spark.createDataFrame([(1, "North", 28800, None, None, 100, True, None, 61200, None)], CAMPUSES).withColumns(
        {"school_lat": F.lit("11.5").cast("decimal(10,8)"), "school_lng": F.lit("104.9").cast("decimal(11,8)")})
    # Made-up scans: 200 at the campus, 30 just outside its fence, 40 at one place 11 km away.
    places = [(11.5, 104.9)] * 200 + [(11.502, 104.9)] * 30 + [(11.6001, 104.9001)] * 40
    scans = spark.createDataFrame([(i, i % 7, dt.datetime(2026, 3, 2, 7), "in", lat, lng, None, None, None, None)
                                   for i, (lat, lng) in enumerate(places)], SCANS)
    sites = discover_unregistered_sites(scans, campuses).collect()
    assert [(s["scans"], s["teachers"], s["nearest_campus_id"]) for s in sites] == [(40, 7, 1)]
    strays = scans.filter("scan_id < 100").withColumns({"scan_id": F.col("scan_id") + 1000, "lat": F.col("scan_id") / 50.0})
    assert [s["scans"] for s in discover_unregistered_sites(scans.unionByName(strays), campuses).collect()] == [40]
    assert discover_unregistered_sites(scans.limit(0), campuses).isEmpty()


def test_anomaly_scores_cover_every_scan_once(spark, small_dir):
    scores = insights.scan_anomaly_scores(spark, small_dir)
    rows = scores.collect()
    distinct = spark.read.parquet(f"{small_dir}/scans.parquet").select("scan_id").distinct().count()
    assert len(rows) == distinct == len({r["scan_id"] for r in rows})
    for r in rows:
        parts = [r["place_score"], r["time_score"], r["sender_score"], r["code_score"]]
        assert all(p is not None and p >= 0 for p in parts)
        assert abs(r["anomaly_score"] - sum(parts)) < 1e-9
