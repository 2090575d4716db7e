"""Estimate, sampling and model jobs: approximate counts and quantiles, review
samples, late-arrival risk, campus centres, unregistered sites, unusual scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import estimates as es
from rollcall.operators import fraud as fr
from rollcall.operators import geofence as geo
from rollcall.operators import models as md
from rollcall.operators.attendance import scan_verdicts
from rollcall.plans.attendance import SPAN_END, SPAN_START, write_days
from rollcall.session import output_dir
from rollcall.sources.tables import read_table

TRAIN_START, TRAIN_END = "2026-01-05", "2026-02-13"
SCORE_START, SCORE_END = "2026-02-16", "2026-02-27"
SAMPLE_SEED = 7


def _verdicts(spark: SparkSession, data_dir: str, keep: tuple = ()) -> DataFrame:
    return scan_verdicts(read_table(spark, data_dir, "scans"),
                         read_table(spark, data_dir, "teachers"),
                         read_table(spark, data_dir, "campuses"), keep=keep)


def approx_daily_unique_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct teachers with an accepted scan per campus and day."""
    return es.approx_daily_unique_teachers(_verdicts(spark, data_dir))


def store_teacher_summaries(verdicts: DataFrame, path: str) -> None:
    """Store a summary per campus and day at ``path``; only the days in ``verdicts`` are replaced.

    For a late scan, pass all verdicts of its day.
    """
    write_days(es.teacher_sketches(verdicts), path)


def distinct_teachers_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct teachers per campus for every range of weeks, from stored daily summaries."""
    path = output_dir(spark, data_dir, "teacher_summaries")
    store_teacher_summaries(_verdicts(spark, data_dir), path)
    stored = spark.read.schema("campus_id bigint, teachers binary, date date").parquet(path)
    return es.teachers_in_week_ranges(stored, SPAN_START, SPAN_END)


def approx_distance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distance quantiles of located scans per campus."""
    v = geo.check_locations(read_table(spark, data_dir, "scans"),
                            read_table(spark, data_dir, "campuses"))
    return es.approx_distance_quantiles(v)


def approx_arrival_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate check-in time quantiles per campus and month."""
    return es.approx_arrival_quantiles(read_table(spark, data_dir, "attendance_logs"))


def sample_rejected_scans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded review sample of up to 100 rejected scans per reason."""
    return es.sample_rejected_scans(_verdicts(spark, data_dir), SAMPLE_SEED)


def late_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arrival risk of the last two weeks' check-ins, learned from earlier weeks."""
    return md.late_risk_scores(read_table(spark, data_dir, "attendance_logs"),
                               TRAIN_START, TRAIN_END, SCORE_START, SCORE_END)


def recalibrate_campus_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geometric-median centre of each active campus's check-ins."""
    return md.recalibrate_campus_centres(spark, read_table(spark, data_dir, "scans"),
                                         read_table(spark, data_dir, "teachers"),
                                         read_table(spark, data_dir, "campuses"))


def discover_unregistered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense clusters of scans outside every campus fence."""
    return md.discover_unregistered_sites(read_table(spark, data_dir, "scans"),
                                          read_table(spark, data_dir, "campuses"))


def scan_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-scan unusualness for its teacher in place, time, sender and code."""
    return md.scan_anomaly_scores(_verdicts(spark, data_dir, ("sender_telegram_id", "qr_code")),
                                  read_table(spark, data_dir, "campuses"))


def shared_sender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campus and day: check-ins sent from accounts that scan for several teachers."""
    return fr.shared_sender_share(_verdicts(spark, data_dir, ("sender_telegram_id",)),
                                  read_table(spark, data_dir, "scans"))


def fence_radius_recommendation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per active campus: the radius accepting 95% of genuine check-ins."""
    pts = md.genuine_checkin_distances(read_table(spark, data_dir, "scans"),
                                       read_table(spark, data_dir, "teachers"),
                                       read_table(spark, data_dir, "campuses"))
    return md.fence_radius_recommendation(pts)
