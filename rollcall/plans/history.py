"""Jobs over the attendance history: the repair of the stored logs, the overview
of all days and the preview of pending campus settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.timeutil import wall_clock, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators import history as hs
from rollcall.operators.changes import apply_campus_settings
from rollcall.plans.attendance import CLOSE_AS_OF, LOG_END, LOG_START, SPAN_END, SPAN_START, STRIKE_AS_OF_WALL
from rollcall.plans.closing import closed_days
from rollcall.session import output_dir
from rollcall.sources.tables import read_tables


def repaired(spark: SparkSession, data_dir: str) -> hs.RepairedHistory:
    logs, strikes, teachers, campuses = read_tables(spark, data_dir, "attendance_logs", "strikes", "teachers", "campuses")
    as_of = wall_clock(STRIKE_AS_OF_WALL)
    return hs.repair_history(logs, strikes, teachers, campuses, LOG_START, LOG_END, as_of, wall_clock_to_instant(as_of))


def repair_attendance_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the stored logs and strikes; writes them, the teachers and what was removed.

    Returns the repaired days with their strikes, read back from the stored tables.
    """
    tables = {("attendance_logs" if name == "logs" else name): t for name, t in repaired(spark, data_dir)._asdict().items()}
    stored = {}
    for name, table in tables.items():
        path = output_dir(spark, data_dir, f"history_repair/{name}")
        table.write.mode("overwrite").parquet(path)
        stored[name] = spark.read.schema(table.schema).parquet(path)
    return hs.days_with_strikes(stored["attendance_logs"], stored["strikes"])


def attendance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """All days so far, repaired old logs and newly closed ones, by campus, position and month."""
    teachers, = read_tables(spark, data_dir, "teachers")
    columns = ["teacher_id", "date", "campus_id", "status", "auto_checked_out"]
    closed = closed_days(spark, data_dir)
    old = repaired(spark, data_dir).logs.join(closed.select("teacher_id", "date"), ["teacher_id", "date"], "left_anti")
    return hs.attendance_overview(closed.select(*columns).unionByName(old.select(*columns)), teachers)


def settings_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the pending campus settings would have done to the closed days; stores nothing.

    Entrance codes stay as they are: scans of the past can't carry a new one.
    """
    scans, teachers, campuses, updates = read_tables(spark, data_dir, "scans", "teachers", "campuses", "campus_updates")
    pending = apply_campus_settings(campuses, updates.withColumn("qr_code", F.lit(None).cast("string")), CLOSE_AS_OF)
    spanned = scans.where(att.in_days("ts", SPAN_START, SPAN_END))
    before, after = (att.present_days(att.scan_verdicts(spanned, teachers, c), wall_clock(CLOSE_AS_OF))
                     for c in (campuses, pending))
    return hs.compare_settings(before, after, campuses)
