"""Fraud and abuse signals: re-sent and repeated scans, bursts, impossible
travel, shared sending accounts, password guessing and unusual scans.

Per-teacher sequences use :func:`with_previous` and :func:`running_sum`,
which work per (teacher, time bucket), so the shared front-desk account,
with a tenth of all scans, is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.geo import both_finite, distance_meters
from rollcall.functions.text import strip_all_whitespace
from rollcall.functions.timeutil import ntz_from_micros, ntz_micros
from rollcall.operators.common import linked_components, running_sum, with_previous

REPEAT_TAP_S = 300
BURST_GAP_S = 300
TRAVEL_MIN_M = 1000
TRAVEL_MAX_KMH = 150.0
FAILED_LOGIN_WINDOW = "10 minutes"
FAILED_LOGIN_MIN = 5


def distinct_scans(scans: DataFrame, *cols: str) -> DataFrame:
    """One row per scan id with ``copies``, the number of rows received."""
    return scans.groupBy("scan_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(c).alias(c) for c in cols])


def duplicate_scans_report(scans: DataFrame) -> DataFrame:
    """Scans received more than once, and repeat taps within five minutes.

    A repeat tap follows the previous scan of the same teacher and kind by
    at most 300 seconds.
    """
    d = distinct_scans(scans, "teacher_id", "kind", "ts").withColumn("_us", ntz_micros("ts"))
    d = with_previous(d, ["teacher_id", "kind"], "_us", "scan_id", ["_us", "scan_id"])
    repeat = (F.col("prev__us").isNotNull()
              & (F.col("_us") - F.col("prev__us") <= F.lit(REPEAT_TAP_S * 1000000)))
    d = d.withColumn("prev_scan_id", F.when(repeat, F.col("prev_scan_id")))
    return d.filter((F.col("copies") > 1) | repeat).select("scan_id", "copies", "prev_scan_id")


def scan_bursts(scans: DataFrame, gap_s: int = BURST_GAP_S) -> DataFrame:
    """Bursts of a teacher's scans separated by more than ``gap_s`` of silence.

    A burst starts where the gap to the previous scan exceeds the limit; the
    burst number is the running count of starts.  Bursts of two or more
    scans are reported.
    """
    # One time column is enough: the bounds of a burst are made from it at the end.
    d = distinct_scans(scans, "teacher_id", "kind", "ts").select("scan_id", "teacher_id", "kind", ntz_micros("ts").alias("_us"))
    d = with_previous(d, ["teacher_id"], "_us", "scan_id", ["_us"])
    start = (F.col("prev__us").isNull()
             | (F.col("_us") - F.col("prev__us") > F.lit(gap_s * 1000000)))
    d = d.withColumn("_start", start.cast("int"))
    d = running_sum(d, ["teacher_id"], "_us", "scan_id", "_start", "_burst")
    out = d.groupBy("teacher_id", "_burst").agg(
        ntz_from_micros(F.min("_us")).alias("burst_start"), ntz_from_micros(F.max("_us")).alias("burst_end"),
        F.count(F.lit(1)).alias("scans"), F.size(F.collect_set("kind")).cast("bigint").alias("kinds"))
    return out.filter(F.col("scans") >= 2).select("teacher_id", "burst_start", "burst_end",
                                                  "scans", "kinds")


def impossible_travel(scans: DataFrame, min_m: int = TRAVEL_MIN_M,
                      max_kmh: float = TRAVEL_MAX_KMH) -> DataFrame:
    """Consecutive positions of a teacher implying travel over ``max_kmh``."""
    d = (distinct_scans(scans.filter(both_finite("lat", "lng")), "teacher_id", "ts", "lat", "lng")
         .withColumn("_us", ntz_micros("ts")))
    d = with_previous(d, ["teacher_id"], "_us", "scan_id", ["_us", "scan_id", "lat", "lng"])
    d = d.filter(F.col("prev_scan_id").isNotNull())
    seconds = F.floor((F.col("_us") - F.col("prev__us")) / F.lit(1000000)).cast("bigint")
    dist = distance_meters("prev_lat", "prev_lng", "lat", "lng")
    d = d.withColumn("seconds", seconds).withColumn("distance_meters", dist)
    speed = F.when(F.col("seconds") > 0,
                   F.col("distance_meters") / F.col("seconds") * F.lit(3.6))
    d = d.withColumn("speed_kmh", speed)
    hit = (F.col("distance_meters") > min_m) & (
        (F.col("seconds") == 0) | (F.col("speed_kmh") > max_kmh))
    return d.filter(hit).select("scan_id", "prev_scan_id", "teacher_id", "seconds",
                                "distance_meters", "speed_kmh")


def sender_links(scans: DataFrame) -> DataFrame:
    """Distinct (sender, teacher) pairs of scans with a sender."""
    return (scans.filter(F.col("sender_telegram_id").isNotNull())
            .select("sender_telegram_id", "teacher_id").distinct())


def shared_sender_accounts(scans: DataFrame) -> DataFrame:
    """App accounts that sent scans for two or more teachers."""
    d = scans.filter(F.col("sender_telegram_id").isNotNull())
    return (d.groupBy("sender_telegram_id")
            .agg(F.count_distinct("teacher_id").alias("teachers"),
                 F.count_distinct("scan_id").alias("scans"))
            .filter(F.col("teachers") >= 2))


def connected_components(edges: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Components of a bipartite (group, node) graph: nodes are linked when a group holds both.

    Every node of a group is linked to the group's smallest node, which
    connects the same nodes with one link each.  Returns (node, label), the
    label being the smallest node id of the component, over any number of steps.
    """
    pairs = edges.select(F.col(group_col).alias("_group"), F.col(node_col).alias("_node"))
    first = pairs.groupBy("_group").agg(F.min("_node").alias("_first"))
    links = pairs.join(first, "_group").select(F.col("_node").alias("a"), F.col("_first").alias("b"))
    return linked_components(links).select(F.col("node").alias(node_col), "label")


def sender_teacher_groups(scans: DataFrame) -> DataFrame:
    """Teachers linked through shared senders, grouped into components.

    ``group_id`` is the smallest teacher id of the group; only groups of
    two or more teachers are listed.
    """
    comp = connected_components(sender_links(scans), "sender_telegram_id", "teacher_id")
    sizes = comp.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "label").filter(F.col("group_size") >= 2)
            .select("teacher_id", F.col("label").alias("group_id"), "group_size"))


def failed_login_windows(attempts: DataFrame, window: str = FAILED_LOGIN_WINDOW) -> DataFrame:
    """Failures per (whitespace-free phone, ten-minute window aligned to UTC)."""
    d = attempts.filter(~F.col("credential_ok")).select(
        strip_all_whitespace("phone").alias("phone"), "attempted_at")
    return d.groupBy("phone", F.window("attempted_at", window).alias("w")).agg(
        F.count(F.lit(1)).alias("failures"), F.min("attempted_at").alias("first_attempt"),
        F.max("attempted_at").alias("last_attempt"))


def login_failure_bursts(attempts: DataFrame, min_failures: int = FAILED_LOGIN_MIN) -> DataFrame:
    """Phones with ``min_failures`` or more failed logins in a ten-minute window."""
    return (failed_login_windows(attempts).filter(F.col("failures") >= min_failures)
            .select("phone", F.col("w.start").alias("window_start"), "failures",
                    "first_attempt", "last_attempt"))


def shared_sender_share(verdicts: DataFrame, scans: DataFrame, min_teachers: int = 2) -> DataFrame:
    """Per campus and day: accepted check-ins and how many a shared account sent.

    A shared account sent scans for ``min_teachers`` or more teachers over
    the whole table (as :func:`shared_sender_accounts` finds them).  The
    campus is the teacher's; the day is the date of the scan.  ``verdicts``
    carries each scan's ``sender_telegram_id``.
    """
    shared = (scans.filter(F.col("sender_telegram_id").isNotNull())
              .groupBy("sender_telegram_id")
              .agg(F.count_distinct("teacher_id").alias("_t"))
              .filter(F.col("_t") >= min_teachers).select("sender_telegram_id")
              .withColumn("_shared", F.lit(True)))
    acc = (verdicts.filter(F.col("reason").isNull() & (F.col("kind") == "in"))
           .select("sender_telegram_id", F.col("teacher_campus_id").alias("campus_id"),
                   F.to_date("ts").alias("date"))
           .join(shared, "sender_telegram_id", "left"))
    out = acc.groupBy("campus_id", "date").agg(
        F.count(F.lit(1)).alias("check_ins"),
        F.count_if(F.coalesce(F.col("_shared"), F.lit(False))).alias("shared_sender_check_ins"))
    return out.withColumn("shared_share", F.col("shared_sender_check_ins") / F.col("check_ins"))
