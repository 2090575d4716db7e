"""Approximate measures and review samples.

Distinct counts use mergeable HyperLogLog sketches (exact for small groups,
a fixed relative error beyond); quantiles use Spark's Greenwald-Khanna
``percentile_approx``.  Both combine map-side, so their memory per group
is bounded however large the group grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.timeutil import month_start, seconds_of_day, week_start
from rollcall.operators.common import first_by_id, top_k

# log2 of the sketch size: 16384 registers, about 0.8% standard error.
HLL_LG_K = 14
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
SAMPLE_PER_REASON = 100


def approx_daily_unique_teachers(verdicts: DataFrame) -> DataFrame:
    """Estimated distinct teachers with an accepted scan per campus and day."""
    acc = verdicts.filter(F.col("reason").isNull())
    return (acc.groupBy(F.col("teacher_campus_id").alias("campus_id"), F.to_date("ts").alias("date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("teacher_id", HLL_LG_K))
                 .cast("double").alias("teachers_approx")))


def teacher_sketches(verdicts: DataFrame) -> DataFrame:
    """One mergeable summary of the teachers with an accepted scan per campus and day."""
    return (verdicts.filter(F.col("reason").isNull())
            .groupBy(F.col("teacher_campus_id").alias("campus_id"), F.to_date("ts").alias("date"))
            .agg(F.hll_sketch_agg("teacher_id", HLL_LG_K).alias("teachers")))


def teachers_in_week_ranges(sketches: DataFrame, start: str, end: str) -> DataFrame:
    """Estimated distinct teachers per campus for every range of whole weeks within ``start``..``end``.

    ``start`` is a Monday and ``end`` a Sunday.  Days merge into weeks first;
    a range then merges its weeks, so no range reads a day again.
    """
    first, last = F.lit(start).cast("date"), F.lit(end).cast("date")
    weeks = (sketches.where(F.col("date").between(first, last))
             .groupBy("campus_id", week_start("date").alias("week")).agg(F.hll_union_agg("teachers").alias("teachers")))
    seven = F.expr("interval 7 days")
    ranges = (weeks.withColumn("start_date", F.explode(F.sequence(first, F.col("week"), seven)))
              .withColumn("end_date", F.explode(F.sequence(F.date_add("week", 6), last, seven))))
    return ranges.groupBy("campus_id", "start_date", "end_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("teachers")).cast("double").alias("teachers_approx"))


def approx_distance_quantiles(verdicts: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile distance per resolved campus.

    ``verdicts`` are location-check rows (``scan_id``, ``outcome``,
    ``campus_id``, ``distance_meters``); each scan id counts once.
    """
    d = (verdicts.filter(F.col("outcome").isin("inside", "outside"))
         .dropDuplicates(["scan_id"]))
    q = F.percentile_approx("distance_meters", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (d.groupBy("campus_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("campus_id", "n", *[F.col("_q")[i].cast("double").alias(n)
                                        for i, n in enumerate(["p50", "p90", "p99"])]))


def approx_arrival_quantiles(logs: DataFrame) -> DataFrame:
    """Median and 90th percentile check-in time of day per campus and month."""
    d = first_by_id(logs.select("id", "teacher_id", "date", "campus_id", "check_in_at"),
                    ["teacher_id", "date"])
    d = d.filter(F.col("check_in_at").isNotNull()).withColumn("_s", seconds_of_day("check_in_at"))
    q = F.percentile_approx("_s", [0.5, 0.9], QUANTILE_ACCURACY)
    return (d.groupBy("campus_id", month_start("date").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("campus_id", "month", "n", F.col("_q")[0].cast("double").alias("p50_sec"),
                    F.col("_q")[1].cast("double").alias("p90_sec")))


def sample_rejected_scans(verdicts: DataFrame, seed: int = 7,
                          per_reason: int = SAMPLE_PER_REASON) -> DataFrame:
    """Uniform sample without replacement of up to ``per_reason`` scans per reason.

    ``verdicts`` has one row per scan id (as the verification job gives it).

    Each scan gets a pseudo-random key from a hash of its id and the seed;
    the ``per_reason`` smallest keys per reason form a uniform sample (bottom-k
    sampling).  The same seed gives the same sample on any partitioning, and
    the salted two-stage ranking keeps a dominant reason from being ranked
    by one task.
    """
    d = (verdicts.filter(F.col("reason").isNotNull()).select("scan_id", "reason")
         .withColumn("_key", F.xxhash64(F.col("scan_id"), F.lit(seed))))
    ranked = top_k(d, ["reason"], [F.col("_key"), F.col("scan_id")], per_reason, "scan_id")
    return ranked.select("reason", "scan_id")
