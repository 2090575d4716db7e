"""Learned and iterative estimates: late-arrival risk, campus centres,
unregistered sites and unusual scans.

Each is a distributed Spark job: features and statistics are aggregations,
the risk model is Spark ML logistic regression, and the centre estimate closes
in on the optimum with one aggregation over all points per step.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollcall.functions.geo import (
    DEFAULT_RADIUS_M, both_finite, distance_meters, from_local_xy, local_xy)
from rollcall.functions.timeutil import seconds_of_day
from rollcall.operators.attendance import LATE, ON_TIME
from rollcall.operators.common import broadcast_if_small, first_by_id
from rollcall.operators.fraud import connected_components
from rollcall.operators.geofence import nearest_campus, with_fenced_campus
from rollcall.session import reliable_checkpoint

# ---------------------------------------------------------------- late risk

RISK_FEATURES = ["teacher_rate", "recent_rate", "campus_rate", "log_history", "prev_late",
                 "arrival_margin", "dow_0", "dow_1", "dow_2", "dow_3", "dow_4"]
# Pseudo-count pulling a teacher with little history towards the campus rate.
RATE_PRIOR = 5.0
RECENT_LOGS = 10


def _cum(col: Column, w) -> Column:
    return F.coalesce(F.sum(col).over(w), F.lit(0.0))


def risk_features(logs: DataFrame) -> DataFrame:
    """Features of each teacher-day from logs dated strictly before it.

    Per teacher: late and present days so far, the late share of the last
    ten logs, whether the previous log was late and the typical arrival
    time so far; per campus: the late share and the mean arrival time of all
    earlier days; and the weekday.  Windows run per teacher over one row per day, and per campus
    over one summary row per day.
    """
    d = first_by_id(logs.select("id", "teacher_id", "date", "campus_id", "status", "check_in_at"),
                    ["teacher_id", "date"])
    present = F.col("status").isin(ON_TIME, LATE)
    d = (d.withColumn("_present", present.cast("double"))
         .withColumn("_late", (F.col("status") == LATE).cast("double"))
         .withColumn("_arrive", F.when(F.col("check_in_at").isNotNull(),
                                       seconds_of_day("check_in_at") / 3600.0)))
    before = (Window.partitionBy("teacher_id").orderBy("date")
              .rowsBetween(Window.unboundedPreceding, -1))
    recent = Window.partitionBy("teacher_id").orderBy("date").rowsBetween(-RECENT_LOGS, -1)
    ordered = Window.partitionBy("teacher_id").orderBy("date")
    d = (d.withColumn("_n", _cum(F.col("_present"), before))
         .withColumn("_l", _cum(F.coalesce(F.col("_late"), F.lit(0.0)), before))
         .withColumn("_rn", _cum(F.col("_present"), recent))
         .withColumn("_rl", _cum(F.coalesce(F.col("_late"), F.lit(0.0)), recent))
         .withColumn("_arr", F.avg("_arrive").over(before))
         .withColumn("prev_late", F.coalesce(F.lag("_late").over(ordered), F.lit(0.0))))
    per_day = (d.groupBy("campus_id", "date")
               .agg(F.sum("_present").alias("_cp"), F.sum("_late").alias("_cl"),
                    F.sum("_arrive").alias("_ca"), F.count("_arrive").alias("_cn")))
    cw = (Window.partitionBy("campus_id").orderBy("date")
          .rowsBetween(Window.unboundedPreceding, -1))
    per_day = per_day.select("campus_id", "date",
                             ((_cum(F.col("_cl"), cw) + 1.0) / (_cum(F.col("_cp"), cw) + 2.0))
                             .alias("campus_rate"),
                             F.try_divide(F.sum("_ca").over(cw), F.sum("_cn").over(cw))
                             .alias("_campus_arr"))
    d = d.join(per_day, ["campus_id", "date"], "left")
    campus_rate = F.coalesce(F.col("campus_rate"), F.lit(0.5))
    d = (d.withColumn("campus_rate", campus_rate)
         .withColumn("teacher_rate", (F.col("_l") + RATE_PRIOR * campus_rate)
                     / (F.col("_n") + RATE_PRIOR))
         .withColumn("recent_rate", (F.col("_rl") + 1.0 * campus_rate) / (F.col("_rn") + 1.0))
         .withColumn("log_history", F.log1p(F.col("_n")))
         .withColumn("arrival_margin", F.coalesce(F.col("_arr") - F.col("_campus_arr"),
                                                  F.lit(0.0))))
    dow = F.weekday("date")
    for i in range(5):
        d = d.withColumn(f"dow_{i}", (dow == i).cast("double"))
    return d.select("id", "teacher_id", "date", "status", "check_in_at", *RISK_FEATURES)


def late_risk_scores(logs: DataFrame, train_start: str, train_end: str,
                     score_start: str, score_end: str) -> DataFrame:
    """Fit logistic regression on the training days and score the later check-ins."""
    feats = risk_features(logs)
    assembled = VectorAssembler(inputCols=RISK_FEATURES, outputCol="features").transform(feats)
    day = F.col("date")
    train = (assembled.filter(day.between(F.lit(train_start).cast("date"),
                                          F.lit(train_end).cast("date"))
                              & F.col("status").isin(ON_TIME, LATE))
             .withColumn("label", (F.col("status") == LATE).cast("double")))
    model = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features",
                               labelCol="label").fit(train)
    scored = assembled.filter(day.between(F.lit(score_start).cast("date"),
                                          F.lit(score_end).cast("date"))
                              & F.col("check_in_at").isNotNull())
    out = model.transform(scored)
    return out.select("id", "teacher_id", "date",
                      vector_to_array("probability")[1].alias("p_late"))


# ---------------------------------------------------------- campus centres

CENTRE_RADIUS_M = 500
# Width of the area known to hold the best centre at which the search ends; the
# settings panel needs 1 m.
CENTRE_TOLERANCE_M = 0.5


def centre_points(scans: DataFrame, teachers: DataFrame, campuses: DataFrame,
                  radius_m: int = CENTRE_RADIUS_M) -> DataFrame:
    """Check-in positions near each active campus, by position with a weight.

    Distinct ``in`` scans of the campus's teachers with a usable position
    within ``radius_m`` of the stored centre.  Equal positions are merged
    into one weighted point, which shrinks the data the iteration reads.
    """
    c = broadcast_if_small(campuses.filter(F.col("is_active")).select(
        F.col("id").alias("campus_id"), F.col("school_lat").cast("double").alias("c_lat"),
        F.col("school_lng").cast("double").alias("c_lng")))
    t = teachers.select(F.col("id").alias("teacher_id"), "campus_id")
    s = (scans.filter((F.col("kind") == "in") & both_finite("lat", "lng"))
         .select("scan_id", "teacher_id", "lat", "lng").dropDuplicates(["scan_id"]))
    d = s.join(t, "teacher_id").join(c, "campus_id")
    d = d.filter(distance_meters("lat", "lng", "c_lat", "c_lng") <= radius_m)
    x, y = local_xy("lat", "lng", "c_lat", "c_lng")
    return (d.groupBy("campus_id", "lat", "lng", "c_lat", "c_lng")
            .agg(F.count(F.lit(1)).alias("w"))
            .select("campus_id", "c_lat", "c_lng", "w", x.alias("x"), y.alias("y")))


def _centroid(area: list) -> tuple:
    """Centre of gravity of a convex polygon; the mean corner when it has no width."""
    x0, y0 = area[0]
    total = cx = cy = 0.0
    for (ax, ay), (bx, by) in zip(area, area[1:] + area[:1]):
        cross = (ax - x0) * (by - y0) - (bx - x0) * (ay - y0)
        total += cross
        cx += cross * (ax + bx + x0) / 3
        cy += cross * (ay + by + y0) / 3
    if abs(total) < 1e-9:
        return sum(p[0] for p in area) / len(area), sum(p[1] for p in area) / len(area)
    return cx / total, cy / total


def _cut(area: list, x: float, y: float, gx: float, gy: float) -> list:
    """The part of a convex polygon that does not lie uphill of (x, y)."""
    kept = []
    for (ax, ay), (bx, by) in zip(area, area[1:] + area[:1]):
        a, b = (ax - x) * gx + (ay - y) * gy, (bx - x) * gx + (by - y) * gy
        if a <= 0:
            kept.append((ax, ay))
        if a * b < 0:
            kept.append((ax + (bx - ax) * a / (a - b), ay + (by - ay) * a / (a - b)))
    return kept or [(x, y)]


def _width(area: list) -> float:
    """Diagonal of the polygon's bounding box."""
    xs, ys = zip(*area)
    return math.hypot(max(xs) - min(xs), max(ys) - min(ys))


def geometric_medians(spark: SparkSession, points: DataFrame,
                      tolerance_m: float = CENTRE_TOLERANCE_M) -> DataFrame:
    """Position (``ex``, ``ey``) with the smallest sum of distances, per campus.

    The sum is convex: it is no smaller than at a probed position anywhere
    uphill of it, so each probe cuts that side off the area that can hold the
    optimum.  Every step probes a few positions of all campuses in one
    aggregation over the points.  A campus is done when the remaining area is
    narrower than ``tolerance_m``, or when the pull at a probe is no stronger
    than the weight of the points lying on it, which proves it optimal.  The
    driver holds one small polygon per campus.
    """
    points = reliable_checkpoint(points)
    box = points.groupBy("campus_id").agg(
        F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
        F.max("y").alias("y1"), F.sum("w").alias("n")).collect()
    total = {r["campus_id"]: r["n"] for r in box}
    areas = {r["campus_id"]: [(r["x0"], r["y0"]), (r["x1"], r["y0"]), (r["x1"], r["y1"]),
                              (r["x0"], r["y1"])] for r in box}
    dx, dy = F.col("x") - F.col("px"), F.col("y") - F.col("py")
    far = F.sqrt(dx * dx + dy * dy)
    while True:
        probes = []
        for campus, area in areas.items():
            if _width(area) > tolerance_m:
                cx, cy = _centroid(area)
                # The middle, and halfway to the corners furthest out.
                corners = {min(area), max(area), min(area, key=lambda p: p[1]),
                           max(area, key=lambda p: p[1])}
                probes += [(campus, cx, cy)] + [(campus, (cx + x) / 2, (cy + y) / 2)
                                                for x, y in sorted(corners)]
        if not probes:
            break
        at = broadcast_if_small(spark.createDataFrame(probes, "campus_id bigint, px double, py double"))
        pulls = points.join(at, "campus_id").groupBy("campus_id", "px", "py").agg(
            F.sum(F.when(far > 0, -F.col("w") * dx / far).otherwise(0.0)).alias("gx"),
            F.sum(F.when(far > 0, -F.col("w") * dy / far).otherwise(0.0)).alias("gy"),
            F.sum(F.when(far > 0, 0).otherwise(F.col("w"))).alias("on_it"))
        for r in pulls.collect():
            campus, x, y = r["campus_id"], r["px"], r["py"]
            if math.hypot(r["gx"], r["gy"]) <= r["on_it"] + 1e-12 * total[campus]:
                areas[campus] = [(x, y)]
            elif len(areas[campus]) > 1:
                areas[campus] = _cut(areas[campus], x, y, r["gx"], r["gy"])
    return spark.createDataFrame([(c, *_centroid(area), total[c]) for c, area in areas.items()],
                                 "campus_id bigint, ex double, ey double, n bigint")


def recalibrate_campus_centres(spark: SparkSession, scans: DataFrame, teachers: DataFrame,
                               campuses: DataFrame) -> DataFrame:
    """New centre per active campus: the geometric median of its check-ins."""
    pts = centre_points(scans, teachers, campuses)
    med = geometric_medians(spark, pts)
    c = campuses.select(F.col("id").alias("campus_id"),
                        F.col("school_lat").cast("double").alias("c_lat"),
                        F.col("school_lng").cast("double").alias("c_lng"))
    d = med.join(c, "campus_id")
    lat, lng = from_local_xy("ex", "ey", "c_lat", "c_lng")
    d = d.withColumn("new_lat", lat).withColumn("new_lng", lng)
    return d.select("campus_id", F.col("n").cast("bigint").alias("scans"), "new_lat", "new_lng",
                    distance_meters("c_lat", "c_lng", "new_lat", "new_lng").alias("shift_meters"))


# ------------------------------------------------------ unregistered sites

SITE_CELL_DEG = 0.002
# A dense cell holds at least this share of the scans of an average campus, and
# so many scans that a few strays don't make one.
SITE_SHARE = 0.02
SITE_SCANS = 10
# Positions this close to a campus are its own scans, read imprecisely.
SITE_DISTANCE_M = 500


def discover_unregistered_sites(scans: DataFrame, campuses: DataFrame,
                                cell_deg: float = SITE_CELL_DEG,
                                share: float = SITE_SHARE) -> DataFrame:
    """Dense clusters of scans away from every active campus.

    Grid density clustering: usable positions outside all fences, and at
    least ``SITE_DISTANCE_M`` from every campus, are counted per cell (about
    200 m).  A cell is dense when it holds ``share`` of what an average campus
    receives.  That measure comes from the registered campuses alone: it grows
    with the history, and neither other sites nor stray scans move it.
    Touching dense cells (8-neighbourhood) form one site through the same
    label propagation the sender groups use.  One row per site.
    """
    d = (scans.filter(both_finite("lat", "lng"))
         .select("scan_id", "teacher_id", "sender_telegram_id", "ts", "lat", "lng")
         .dropDuplicates(["scan_id"]))
    widened = campuses.withColumn("gps_radius_meters", F.greatest("gps_radius_meters", F.lit(SITE_DISTANCE_M)))
    away = F.col("_fence").isNull()
    d = (with_fenced_campus(d, widened, "_fence")
         .withColumn("cx", F.when(away, F.floor(F.col("lat") / cell_deg).cast("bigint")))
         .withColumn("cy", F.when(away, F.floor(F.col("lng") / cell_deg).cast("bigint"))))
    # The scans of all campuses are one row without a cell.
    counts = reliable_checkpoint(d.groupBy("cx", "cy").agg(F.count(F.lit(1)).alias("n")))
    at_campuses = counts.filter(F.col("cx").isNull()).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    usual = at_campuses / max(1, campuses.filter(F.col("is_active")).count())
    cells = (counts.filter(F.col("cx").isNotNull() & (F.col("n") >= max(SITE_SCANS, share * usual)))
             .select("cx", "cy", F.concat_ws(":", "cx", "cy").alias("cell")))
    offsets = F.array(*[F.struct(F.lit(a).alias("dx"), F.lit(b).alias("dy"))
                        for a in (-1, 0, 1) for b in (-1, 0, 1)])
    near = (cells.select("cx", "cy", "cell", F.explode(offsets).alias("o"))
            .select("cell", (F.col("cx") + F.col("o.dx")).alias("nx"),
                    (F.col("cy") + F.col("o.dy")).alias("ny")))
    ids = cells.select(F.col("cx").alias("nx"), F.col("cy").alias("ny"),
                       F.xxhash64("cell").alias("cell_id"))
    edges = near.join(ids, ["nx", "ny"]).select("cell", "cell_id")
    comp = connected_components(edges, "cell", "cell_id")
    cell_site = (cells.select("cx", "cy", F.xxhash64("cell").alias("cell_id"))
                 .join(comp, "cell_id").select("cx", "cy", F.col("label").alias("site_key")))
    pts = d.join(cell_site, ["cx", "cy"])
    sites = pts.groupBy("site_key").agg(
        F.count(F.lit(1)).alias("scans"), F.count_distinct("teacher_id").alias("teachers"),
        F.count_distinct("sender_telegram_id").alias("senders"),
        F.count_distinct("cx", "cy").alias("cells"),
        F.avg("lat").alias("center_lat"), F.avg("lng").alias("center_lng"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"))
    nearest = nearest_campus(
        sites.select(F.col("site_key").alias("scan_id"), F.col("center_lat").alias("lat"),
                     F.col("center_lng").alias("lng")), campuses)
    return (sites.join(nearest.withColumnRenamed("scan_id", "site_key"), "site_key", "left")
            .select(F.col("site_key").alias("site_id"), "center_lat", "center_lng", "scans",
                    "teachers", "senders", "cells", "first_seen", "last_seen",
                    "nearest_campus_id",
                    F.col("distance_meters").alias("nearest_campus_meters")))


# ------------------------------------------------------------ unusual scans

def scan_anomaly_scores(verdicts: DataFrame, campuses: DataFrame) -> DataFrame:
    """How unusual each distinct scan is for its teacher, by part and in total.

    * place: distance beyond the fence of the teacher's campus, in radii
      (log scale), plus the distance from the teacher's usual check-in spot;
    * time: how many standard deviations the time of day lies from the
      teacher's mean for that scan kind;
    * sender: one minus the share of the teacher's scans sent by this
      account (a missing sender counts as its own account);
    * code: one minus the share of the teacher's scans with this QR text.

    ``verdicts`` carries the scan's sender and code as well.  Teacher profiles
    are aggregations joined back on the teacher (adaptive
    execution splits the join for a very busy account).
    """
    v = verdicts.select("scan_id", "teacher_id", "ts", "kind", "lat", "lng",
                        "distance_meters", "reason", "teacher_campus_id",
                        "sender_telegram_id", "qr_code")
    fences = broadcast_if_small(campuses.select(F.col("id").alias("teacher_campus_id"),
                                                F.col("gps_radius_meters").alias("_radius")))
    v = v.join(fences, "teacher_campus_id", "left")
    d = v.withColumn("_sod", seconds_of_day("ts") / 3600.0) \
        .withColumn("_sender", F.coalesce("sender_telegram_id", F.lit("<none>"))) \
        .withColumn("_code", F.coalesce("qr_code", F.lit("<none>")))
    ok_pos = both_finite("lat", "lng")
    prof = d.groupBy("teacher_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(F.when(ok_pos & F.col("reason").isNull(), F.col("lat")), 0.5)
        .alias("_lat0"),
        F.percentile_approx(F.when(ok_pos & F.col("reason").isNull(), F.col("lng")), 0.5)
        .alias("_lng0"))
    timing = d.groupBy("teacher_id", "kind").agg(F.avg("_sod").alias("_mu"),
                                                 F.stddev_pop("_sod").alias("_sd"))
    senders = d.groupBy("teacher_id", "_sender").agg(F.count(F.lit(1)).alias("_ns"))
    codes = d.groupBy("teacher_id", "_code").agg(F.count(F.lit(1)).alias("_nc"))
    d = (d.join(prof, "teacher_id").join(timing, ["teacher_id", "kind"])
         .join(senders, ["teacher_id", "_sender"]).join(codes, ["teacher_id", "_code"]))
    fence = F.coalesce(F.col("_radius"), F.lit(DEFAULT_RADIUS_M)).cast("double")
    beyond = F.greatest(F.coalesce(F.col("distance_meters").cast("double"), F.lit(0.0)) - fence,
                        F.lit(0.0))
    usual = distance_meters("lat", "lng", "_lat0", "_lng0").cast("double")
    place = (F.log1p(beyond / fence)
             + F.coalesce(F.log1p(usual / fence), F.lit(0.0))
             + F.when(~ok_pos, F.lit(1.0)).otherwise(F.lit(0.0)))
    sd = F.greatest(F.coalesce(F.col("_sd"), F.lit(0.0)), F.lit(0.25))
    time = F.least(F.abs(F.col("_sod") - F.col("_mu")) / sd, F.lit(10.0))
    sender = 1.0 - F.col("_ns") / F.col("_n")
    code = 1.0 - F.col("_nc") / F.col("_n")
    out = d.select("scan_id", "teacher_id", place.alias("place_score"),
                   (time / 3.0).alias("time_score"), sender.alias("sender_score"),
                   code.alias("code_score"))
    return out.withColumn("anomaly_score", F.col("place_score") + F.col("time_score")
                          + F.col("sender_score") + F.col("code_score"))


# ------------------------------------------------------- fence radius advice

def fence_radius_recommendation(points_distance: DataFrame, coverage: float = 0.95) -> DataFrame:
    """Smallest whole-metre radius that would accept ``coverage`` of genuine check-ins.

    ``points_distance`` holds (campus_id, distance_meters) of genuine
    check-ins: distinct ``in`` scans of the campus's own teachers with a
    usable position within 500 m.  The quantile is approximate (rank error
    at most n / 10000); the current radius and its acceptance share are
    listed next to it.
    """
    q = F.percentile_approx("distance_meters", coverage, 10000)
    per = points_distance.groupBy("campus_id").agg(
        F.count(F.lit(1)).alias("check_ins"), q.alias("recommended_radius"),
        F.max("_radius").alias("current_radius"),
        F.count_if(F.col("distance_meters") <= F.col("_radius")).alias("_ok"))
    return per.select("campus_id", "check_ins", "current_radius",
                      (F.col("_ok") / F.col("check_ins")).alias("current_acceptance"),
                      F.col("recommended_radius").cast("int").alias("recommended_radius"))


def genuine_checkin_distances(scans: DataFrame, teachers: DataFrame,
                              campuses: DataFrame) -> DataFrame:
    """(campus_id, distance_meters, _radius) of genuine check-ins near each active campus."""
    c = broadcast_if_small(campuses.filter(F.col("is_active")).select(
        F.col("id").alias("campus_id"), F.col("school_lat").cast("double").alias("c_lat"),
        F.col("school_lng").cast("double").alias("c_lng"),
        F.col("gps_radius_meters").alias("_radius")))
    t = teachers.select(F.col("id").alias("teacher_id"), "campus_id")
    s = (scans.filter((F.col("kind") == "in") & both_finite("lat", "lng"))
         .select("scan_id", "teacher_id", "lat", "lng").dropDuplicates(["scan_id"]))
    d = s.join(t, "teacher_id").join(c, "campus_id")
    d = d.withColumn("distance_meters", distance_meters("lat", "lng", "c_lat", "c_lng"))
    return d.filter(F.col("distance_meters") <= CENTRE_RADIUS_M) \
        .select("campus_id", "distance_meters", "_radius")
