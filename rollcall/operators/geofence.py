"""Geofence rules: distance to a campus, the location check and its variants.

The location check answers "was this position on campus, and how far away
was it?" for a whole table of positions.  Campuses are a small dimension
(a few dozen sites), joined with a size-checked broadcast so the scan side is
never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.geo import (
    DEFAULT_RADIUS_M, EARTH_RADIUS_M, both_finite, distance_meters, haversine_raw, inside_fence)
from rollcall.operators.common import BROADCAST_MAX_ROWS, broadcast_if_small

DEFAULT_CAMPUS_ID = 1

INSIDE = "inside"
OUTSIDE = "outside"
INVALID_COORDINATES = "invalid_coordinates"
CAMPUS_NOT_FOUND = "campus_not_found"


def default_campus(campus_id: Column, default_id: int = DEFAULT_CAMPUS_ID) -> Column:
    """Requested campus with the API's default: missing or 0 means campus 1."""
    return F.when(campus_id.isNull() | (campus_id == 0), F.lit(default_id)) \
        .otherwise(campus_id).cast("bigint")


def _campus_cols(campuses: DataFrame, prefix: str = "c_") -> DataFrame:
    return campuses.select(
        F.col("id").alias(f"{prefix}id"), F.col("name").alias(f"{prefix}name"),
        F.col("school_lat").cast("double").alias(f"{prefix}lat"),
        F.col("school_lng").cast("double").alias(f"{prefix}lng"),
        F.col("gps_radius_meters").alias(f"{prefix}radius"),
        F.col("is_active").alias(f"{prefix}active"))


def resolve_campus(scans: DataFrame, campuses: DataFrame) -> DataFrame:
    """Attach the active campus each scan asks for (missing or 0 -> campus 1)."""
    active = broadcast_if_small(
        _campus_cols(campuses.filter(F.col("is_active"))).select("c_id", "c_name"))
    d = scans.withColumn("resolved_campus_id", default_campus(F.col("campus_id")))
    d = d.join(active, d.resolved_campus_id == active.c_id, "left")
    return d.select(
        "scan_id", F.col("campus_id").alias("requested_campus_id"), "resolved_campus_id",
        F.col("c_id").isNotNull().alias("found"), F.col("c_name").alias("campus_name"))


def with_distance(scans: DataFrame, campuses: DataFrame) -> DataFrame:
    """Distance in whole metres from each scan to the campus it names.

    Only scans whose ``campus_id`` names a campus (active or not) are kept.
    """
    c = broadcast_if_small(_campus_cols(campuses))
    d = scans.select("scan_id", "campus_id", "lat", "lng")
    d = d.join(c, d.campus_id == c.c_id, "inner")
    return d.select("scan_id", "campus_id",
                    distance_meters("lat", "lng", "c_lat", "c_lng").alias("distance_meters"),
                    "c_radius")


def with_geofence(scans: DataFrame, campuses: DataFrame) -> DataFrame:
    """:func:`with_distance` plus the campus radius and the inclusive fence test."""
    d = with_distance(scans, campuses)
    radius = F.coalesce(F.col("c_radius"), F.lit(DEFAULT_RADIUS_M))
    return d.select("scan_id", "campus_id", "distance_meters", radius.alias("radius"),
                    inside_fence(F.col("distance_meters"), radius).alias("is_inside"))


def geofence_verdict(df: DataFrame, campuses: DataFrame, resolved: Column,
                     lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Location-check verdict for each row of ``df``; the row count is kept.

    Rule order: invalid_coordinates (not two finite numbers), campus_not_found
    (resolved campus unknown or inactive), then inside or outside against
    the campus radius.  The campus columns are NULL for the first two.  The
    distance is computed once, as its own column, and the verdict columns
    read it.
    """
    active = broadcast_if_small(_campus_cols(campuses.filter(F.col("is_active"))))
    d = df.withColumn("_rid", resolved)
    d = d.join(active, d._rid == active.c_id, "left")
    d = (d.withColumn("_ok", both_finite(lat, lng))
         .withColumn("_d", distance_meters(lat, lng, "c_lat", "c_lng"))
         .withColumn("_r", F.coalesce(F.col("c_radius"), F.lit(DEFAULT_RADIUS_M))))
    outcome = (F.when(~F.col("_ok"), F.lit(INVALID_COORDINATES))
               .when(F.col("c_id").isNull(), F.lit(CAMPUS_NOT_FOUND))
               .when(F.col("_d") <= F.col("_r"), F.lit(INSIDE))
               .otherwise(F.lit(OUTSIDE)))
    d = d.withColumn("outcome", outcome)
    located = F.col("outcome").isin(INSIDE, OUTSIDE)

    def when_located(c: Column) -> Column:
        return F.when(located, c)

    return (d.withColumn("campus_id", when_located(F.col("c_id")))
            .withColumn("campus_name", when_located(F.col("c_name")))
            .withColumn("distance_meters", when_located(F.col("_d")))
            .withColumn("is_inside", when_located(F.col("outcome") == INSIDE))
            .withColumn("allowed_radius", when_located(F.col("_r")))
            .drop("_rid", "_ok", "_d", "_r", "c_id", "c_name", "c_lat", "c_lng", "c_radius",
                  "c_active"))


VERDICT_COLUMNS = ["outcome", "campus_id", "campus_name", "distance_meters",
                   "is_inside", "allowed_radius"]


def check_locations(scans: DataFrame, campuses: DataFrame) -> DataFrame:
    """Location-check verdict for every scan row (copies included)."""
    d = geofence_verdict(scans.select("scan_id", "lat", "lng", F.col("campus_id").alias("_req")),
                         campuses, default_campus(F.col("_req")))
    return d.select("scan_id", *VERDICT_COLUMNS)


# User-facing messages of the location check, by outcome; the outside one
# takes the distance and the allowed radius in whole metres.
MESSAGE_INSIDE = "Location verified. You are on campus; the scanner is unlocked."
MESSAGE_OUTSIDE = ("You are %d m from campus; the allowed radius is %d m. "
                   "Move closer and try again.")
MESSAGE_INVALID = "Your position could not be read. Turn on location and try again."
MESSAGE_NOT_FOUND = "Campus not found or not active. Contact the office."


def feedback_message(outcome: Column, distance: Column, radius: Column) -> Column:
    """User-facing text for a verdict, as the phone app shows it."""
    return (F.when(outcome == INSIDE, F.lit(MESSAGE_INSIDE))
            .when(outcome == OUTSIDE, F.format_string(MESSAGE_OUTSIDE, distance, radius))
            .when(outcome == INVALID_COORDINATES, F.lit(MESSAGE_INVALID))
            .otherwise(F.lit(MESSAGE_NOT_FOUND)))


def location_feedback(verdicts: DataFrame) -> DataFrame:
    """Whether the scanner unlocks, and the message, for each verdict row."""
    return verdicts.select(
        "scan_id", "outcome", (F.col("outcome") == INSIDE).alias("scanner_unlocked"),
        feedback_message(F.col("outcome"), F.col("distance_meters"),
                         F.col("allowed_radius")).alias("message"))


def check_location_requests(parsed: DataFrame, campuses: DataFrame) -> DataFrame:
    """Verdict per parsed location request; NULL campus id means campus 1.

    ``parsed`` carries ``seq``, ``received_at``, ``lat``, ``lng`` and
    ``campus_id`` as :func:`rollcall.sources.requests.parse_location_requests`
    gives them (falsy ids already NULL, unusable ids -1).
    """
    resolved = F.coalesce(F.col("_req"), F.lit(DEFAULT_CAMPUS_ID)).cast("bigint")
    d = geofence_verdict(parsed.withColumnRenamed("campus_id", "_req"), campuses, resolved)
    return d.select(
        "seq", "received_at", *VERDICT_COLUMNS,
        (F.col("outcome") == INSIDE).alias("scanner_unlocked"),
        feedback_message(F.col("outcome"), F.col("distance_meters"),
                         F.col("allowed_radius")).alias("message"))


def probe_geofence(scans: DataFrame, campuses: DataFrame,
                   campus_id: int = DEFAULT_CAMPUS_ID) -> DataFrame:
    """Test every scan position against one campus, active or not.

    The probed campus is joined on a constant key, so a missing campus gives
    an empty result.  Both positions are echoed.
    """
    one = broadcast_if_small(_campus_cols(campuses.filter(F.col("id") == campus_id)))
    d = scans.select("scan_id", "lat", "lng")
    d = d.withColumn("_probe", F.lit(campus_id).cast("bigint"))
    d = d.join(one, d._probe == one.c_id, "inner")
    d = d.withColumn("_d", distance_meters("lat", "lng", "c_lat", "c_lng"))
    return d.select(
        "scan_id", F.col("lat").alias("user_lat"), F.col("lng").alias("user_lng"),
        F.col("c_lat").alias("campus_lat"), F.col("c_lng").alias("campus_lng"),
        F.col("_d").alias("distance_meters"),
        inside_fence(F.col("_d"), F.col("c_radius")).alias("is_inside"),
        F.col("c_radius").alias("allowed_radius"))


def campus_directory(campuses: DataFrame, fallback: DataFrame | None = None) -> DataFrame:
    """All campus ids and names, inactive ones included.

    ``fallback`` (id, name) is used only when ``campuses`` has no rows: it
    is anti-joined to a one-row probe of the table, which keeps the decision
    inside the plan.
    """
    listed = campuses.select("id", "name")
    if fallback is None:
        return listed
    probe = campuses.select(F.lit(1).alias("_any")).limit(1)
    extra = (fallback.select("id", "name").withColumn("_any", F.lit(1))
             .join(probe, "_any", "left_anti").drop("_any"))
    return listed.unionByName(extra)


# Edge lengths of the search grid's cubes on the unit sphere, about 3 and 200 km;
# the last holds the whole sphere.
SEARCH_CELLS = (2.0 ** -11, 2.0 ** -5, 4.0)
# Metres by which rounded distances may mislead the search.
ROUNDING_M = 1.0


def _with_unit_vector(df: DataFrame, lat: str, lng: str) -> DataFrame:
    """Add the position on the unit sphere as ``_ux``, ``_uy``, ``_uz``.

    Three coordinates have no seam at the date line or the poles, and
    out-of-range degrees land where the distance rule puts them.  Unusable
    positions get none, so they match nothing.
    """
    p, q = F.radians(F.col(lat)), F.radians(F.col(lng))
    return df.withColumns({"_ux": F.when(both_finite(lat, lng), F.cos(p) * F.cos(q)),
                           "_uy": F.cos(p) * F.sin(q), "_uz": F.sin(p)})


def _cell(size: float, moved: str = "") -> Column:
    """Number of the cube holding the unit vector, ``moved`` by whole cubes (SQL array x, y, z)."""
    x, y, z = (f"floor(({c} + 1) / {size}D) + 1" + (f" + {moved}[{i}]" if moved else "")
               for i, c in enumerate(("_ux", "_uy", "_uz")))
    return F.expr(f"shiftleft({x}, 40) + shiftleft({y}, 20) + {z}")


def _campuses_by_cell(campuses: DataFrame, size: float, name: str) -> DataFrame:
    """One row per cube: the campuses in it and in the cubes around it, as array ``name``.

    ``campuses`` comes from :func:`_searchable`.
    """
    near = "array(0)" if size > 2.0 else "array(-1, 0, 1)"
    moves = F.expr(f"explode(flatten(flatten(transform({near}, x -> transform({near}, "
                   f"y -> transform({near}, z -> array(x, y, z)))))))")
    return (campuses.withColumn("_move", moves).groupBy(_cell(size, "_move").alias("_cell"))
            .agg(F.collect_list("_entry").alias(name)))


def _searchable(campuses: DataFrame) -> tuple[DataFrame, bool]:
    """Active campuses with a position, and whether their grid is small enough to broadcast."""
    c = (_campus_cols(campuses.filter(F.col("is_active"))).filter(both_finite("c_lat", "c_lng"))
         .withColumn("_reach", F.coalesce(F.col("c_radius"), F.lit(DEFAULT_RADIUS_M)))
         .withColumn("_entry", F.expr("struct(c_id AS id, c_lat AS lat, c_lng AS lng, _reach AS radius)")))
    c = _with_unit_vector(c, "c_lat", "c_lng")
    return c, c.count() * 27 <= BROADCAST_MAX_ROWS


def _join_cell(d: DataFrame, cells: DataFrame, size: float, small: bool, wanted: Column | None = None) -> DataFrame:
    """Rows with the campuses around them; those not ``wanted`` look nothing up."""
    cells = F.broadcast(cells) if small else cells
    cell = _cell(size) if wanted is None else F.when(wanted, _cell(size))
    return d.withColumn("_cell", cell).join(cells, "_cell", "left").drop("_cell")


def _measured(candidates: Column, lat: str, lng: str) -> Column:
    """Rounded distance to each candidate campus, as an array led by the distance."""
    return F.transform(candidates, lambda c: F.struct(
        F.round(haversine_raw(F.col(lat), F.col(lng), c["lat"], c["lng"]), 0).cast("bigint")
        .alias("d"), c["id"].alias("id"), c["radius"].alias("radius")))


def with_nearest_campus(df: DataFrame, campuses: DataFrame, name: str,
                        lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Add ``name``: struct(d, id, radius) of the nearest active campus, ties to the lower id.

    Every row looks up the campuses of its own and the touching cubes of a
    grid.  Those hold every campus within one cube's edge, so a campus found
    within that distance is the nearest; a row without one goes on to the next
    coarser grid.  The cost of a scan near a campus thus depends on its
    neighbourhood, not on the number of campuses.  NULL without any campus.
    """
    active, small = _searchable(campuses)
    d = _with_unit_vector(df, lat, lng).withColumn(
        name, F.lit(None).cast("struct<d: bigint, id: bigint, radius: int>"))
    for size in SEARCH_CELLS:
        d = _join_cell(d, _campuses_by_cell(active, size, "_near"), size, small, F.col(name).isNull())
        best = F.array_min(_measured(F.col("_near"), lat, lng))
        d = d.withColumn("_here", F.when(F.col(name).isNull(), best))
        sure = F.lit(size > 2.0) | (F.col("_here.d") + ROUNDING_M <= size * EARTH_RADIUS_M)
        d = d.withColumn(name, F.coalesce(F.col(name), F.when(sure, F.col("_here")))).drop("_near", "_here")
    return d.drop("_ux", "_uy", "_uz")


def nearest_campus(scans: DataFrame, campuses: DataFrame) -> DataFrame:
    """Nearest active campus of each scan with a usable position.

    Ties go to the lower campus id (the struct compares distance, then id).
    """
    d = scans.select("scan_id", "lat", "lng").filter(both_finite("lat", "lng"))
    d = with_nearest_campus(d, campuses, "_best")
    return d.select(
        "scan_id", F.col("_best.id").alias("nearest_campus_id"),
        F.col("_best.d").alias("distance_meters"),
        (F.col("_best.d") <= F.col("_best.radius")).alias("is_inside"))


def with_fenced_campus(df: DataFrame, campuses: DataFrame, name: str,
                       lat: str = "lat", lng: str = "lng", exclude: str | None = None) -> DataFrame:
    """Add ``name``: (id, distance) of the lowest-id active campus whose fence holds the point.

    NULL when no fence holds it.  ``exclude`` names a column whose campus id
    is skipped.  Each campus is listed in the finest grid whose cubes are
    wider than its fence, so the cubes around a point hold every fence that
    can reach it.
    """
    active, small = _searchable(campuses)
    d = _with_unit_vector(df, lat, lng).withColumn(
        name, F.lit(None).cast("struct<id: bigint, d: bigint>"))
    reach = (F.col("_reach") + ROUNDING_M) / EARTH_RADIUS_M
    finer = 0.0
    for size in SEARCH_CELLS:
        fits = (reach > finer) if size > 2.0 else (reach > finer) & (reach <= size)
        d = _join_cell(d, _campuses_by_cell(active.filter(fits), size, "_near"), size, small)
        inside = F.filter(_measured(F.col("_near"), lat, lng), lambda c: c["d"] <= c["radius"])
        if exclude:
            inside = F.filter(inside, lambda c: ~c["id"].eqNullSafe(F.col(exclude)))
        found = F.array_min(F.transform(inside, lambda c: F.struct(c["id"].alias("id"), c["d"].alias("d"))))
        d = d.withColumn(name, F.least(F.col(name), found)).drop("_near")
        finer = size
    return d.drop("_ux", "_uy", "_uz")


def wrong_campus_scans(scans: DataFrame, teachers: DataFrame, campuses: DataFrame) -> DataFrame:
    """Scans outside the teacher's own fence but inside another active campus's.

    One row per distinct scan id; the found campus is the lowest such id.
    """
    own = broadcast_if_small(_campus_cols(campuses, "o_"))
    t = teachers.select(F.col("id").alias("teacher_id"), F.col("campus_id").alias("own_campus_id"))
    d = (scans.select("scan_id", "teacher_id", "lat", "lng")
         .filter(both_finite("lat", "lng"))
         .dropDuplicates(["scan_id"])
         .join(t, "teacher_id")
         .join(own, F.col("own_campus_id") == F.col("o_id")))
    own_dist = distance_meters("lat", "lng", "o_lat", "o_lng")
    d = d.filter(own_dist > F.coalesce(F.col("o_radius"), F.lit(DEFAULT_RADIUS_M)))
    d = with_fenced_campus(d, campuses, "_found", exclude="own_campus_id")
    d = d.filter(F.col("_found").isNotNull())
    return d.select("scan_id", "teacher_id", "own_campus_id",
                    F.col("_found.id").alias("found_campus_id"),
                    F.col("_found.d").alias("distance_meters"))


def radius_what_if(scans: DataFrame, campuses: DataFrame, radii=(50, 100)) -> DataFrame:
    """Per active campus: scans that would pass at 50 m, 100 m and the current radius.

    Scans count once per scan id, against their resolved campus, when the
    position is usable.  Campuses without scans get zero counts.
    """
    active = _campus_cols(campuses.filter(F.col("is_active")))
    d = (scans.select("scan_id", "lat", "lng", default_campus(F.col("campus_id")).alias("rid"))
         .filter(both_finite("lat", "lng"))
         .dropDuplicates(["scan_id"]))
    d = d.join(broadcast_if_small(active), d.rid == active.c_id, "inner")
    dist = distance_meters("lat", "lng", "c_lat", "c_lng")
    aggs = [F.count(F.lit(1)).alias("scans")]
    aggs += [F.count_if(dist <= r).alias(f"inside_{r}") for r in radii]
    aggs += [F.count_if(dist <= F.coalesce(F.col("c_radius"), F.lit(DEFAULT_RADIUS_M)))
             .alias("inside_current")]
    counts = d.groupBy(F.col("c_id").alias("campus_id")).agg(*aggs)
    out = active.select(F.col("c_id").alias("campus_id")).join(counts, "campus_id", "left")
    names = ["scans"] + [f"inside_{r}" for r in radii] + ["inside_current"]
    return out.select("campus_id", *[F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias(n)
                                     for n in names])
