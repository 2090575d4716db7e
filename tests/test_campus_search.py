"""The campus search against every campus compared one by one."""

from __future__ import annotations

import numpy as np
import pytest

from rollcall.operators.geofence import nearest_campus, with_fenced_campus

CAMPUS = ("id long, name string, school_lat double, school_lng double, gps_radius_meters int, "
          "is_active boolean")


def _campuses(n: int) -> list:
    """Made-up sites: most in one city, some at the poles, the date line and anywhere."""
    rng = np.random.default_rng(n)
    lat, lng = 11.5 + rng.normal(0, 0.1, n), 104.9 + rng.normal(0, 0.1, n)
    far = rng.random(n) < 0.2
    lat[far], lng[far] = rng.uniform(-90, 90, far.sum()), rng.uniform(-180, 180, far.sum())
    radius = rng.choice([50, 150, 3_000, 60_000, 900_000], n, p=[0.5, 0.4, 0.05, 0.04, 0.01])
    rows = [(i + 1, f"c{i}", float(lat[i]), float(lng[i]), int(radius[i]), i % 10 != 9) for i in range(n)]
    if n > 5:
        rows[0] = (1, "north", 89.9995, 10.0, 150, True)
        rows[1] = (2, "date line", 0.0, 179.9999, 150, True)
        rows[2] = (3, "no radius", 11.5, 104.9, None, True)
        rows[3] = (4, "same place", 11.5, 104.9, 150, True)
    return rows


def _points(campuses: list) -> list:
    rng = np.random.default_rng(1)
    near = [(c[2] + rng.normal(0, 0.001), c[3] + rng.normal(0, 0.001)) for c in campuses[:40]]
    odd = [(0.0, 0.0), (89.9999, -170.0), (0.0001, -179.9999), (-45.0, 60.0), (104.9, 11.5),
           (11.5, 464.9), (11.5, 104.9)]
    return [(i, float(a), float(b)) for i, (a, b) in enumerate(near + odd)]


def _distances(lat, lng, campuses) -> np.ndarray:
    c = np.array([[r[2], r[3]] for r in campuses]).reshape(-1, 2)
    p1, p2 = np.radians(lat), np.radians(c[:, 0])
    a = (np.sin(np.radians(c[:, 0] - lat) / 2) ** 2
         + np.cos(p1) * np.cos(p2) * np.sin(np.radians(c[:, 1] - lng) / 2) ** 2)
    a = np.minimum(a, 1)
    return np.floor(6371000 * 2 * np.arctan2(np.sqrt(a), np.sqrt(1 - a)) + 0.5).astype(int)


@pytest.mark.parametrize("n", [0, 36, 20_000])
def test_search_equals_comparing_every_campus(spark, n):
    rows = _campuses(n)
    points = _points(rows)
    campuses = spark.createDataFrame(rows, CAMPUS)
    scans = spark.createDataFrame(points, "scan_id long, lat double, lng double")
    got = {r["scan_id"]: tuple(r)[1:] for r in nearest_campus(scans, campuses).collect()}
    fenced = {r["scan_id"]: r["f"] for r in with_fenced_campus(scans, campuses, "f").collect()}
    active = [r for r in rows if r[5]]
    assert len(got) == len(fenced) == len(points)
    for i, lat, lng in points:
        if not active:
            assert got[i] == (None, None, None) and fenced[i] is None
            continue
        d = _distances(lat, lng, active)
        best = int(np.lexsort(([r[0] for r in active], d))[0])
        radius = [50 if r[4] is None else r[4] for r in active]
        assert got[i] == (active[best][0], d[best], d[best] <= radius[best]), (lat, lng)
        inside = [(r[0], dist) for r, dist, reach in zip(active, d, radius) if dist <= reach]
        assert (tuple(fenced[i]) if fenced[i] else None) == (min(inside) if inside else None), (lat, lng)


def test_excluded_campus_is_skipped(spark):
    rows = [(1, "a", 10.0, 100.0, 100, True), (2, "b", 10.0, 100.0, 100, True)]
    scans = spark.createDataFrame([(1, 10.0, 100.0, 1), (2, 10.0, 100.0, None)],
                                  "scan_id long, lat double, lng double, own long")
    out = with_fenced_campus(scans, spark.createDataFrame(rows, CAMPUS), "f", exclude="own")
    assert {r["scan_id"]: r["f"]["id"] for r in out.collect()} == {1: 2, 2: 1}
