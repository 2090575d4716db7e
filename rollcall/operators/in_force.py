"""Attendance by the records in force at the time.

Staff records and campus settings change through feeds.  A feed becomes a
table of versions, each valid from one change to the next, and a scan is
joined to the version that held when it was taken.  A later change opens a
new version and leaves the days before it as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.timeutil import is_weekday, local_date, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.operators.changes import CAMPUS_SETTINGS, NAME_COLLATION, UPSERT_SETTINGS, prepare_staff_changes
from rollcall.operators.common import broadcast_if_small

# Versions, or spans of versions, of one record that a row is compared with in one step.
SPAN_VERSIONS = 32


def versions(records: DataFrame, changes: DataFrame, key: str, fields: list[str], order: str) -> DataFrame:
    """Versions of every record: ``key``, ``version`` (from 0), ``valid_from``, ``valid_to`` and ``fields``.

    ``changes`` holds ``key``, ``changed_at``, ``order`` and the new values, NULL
    where a field stays.  They apply by (changed_at, order).  The first version
    has no start and the last no end.  Of changes at one instant only the last
    state is ever in force; changes of unknown records are left out.
    """
    first = records.select(key, F.lit(None).cast("timestamp").alias("changed_at"),
                           F.lit(None).cast("bigint").alias(order), *fields)
    known = changes.join(records.select(key), key, "left_semi").select(key, "changed_at", order, *fields)
    along = Window.partitionBy(key).orderBy("changed_at", order)
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (first.unionByName(known)
            .select(key, F.col("changed_at").alias("valid_from"), F.lead("changed_at").over(along).alias("valid_to"),
                    *[F.last(f, ignorenulls=True).over(so_far).alias(f) for f in fields])
            .where("valid_from is null or valid_to is null or valid_from < valid_to")
            .withColumn("version", F.row_number().over(Window.partitionBy(key).orderBy("valid_from", "valid_to")) - 1))


def teacher_versions(teachers: DataFrame, changes: DataFrame) -> DataFrame:
    """Campus and activity of every teacher over time, with ``created_at``."""
    flag = F.when(F.col("action") == "approve", F.lit(True)).when(F.col("action") == "deactivate", F.lit(False))
    feed = prepare_staff_changes(teachers, changes).select(
        F.col("teacher_id").alias("id"), "changed_at", "change_id",
        F.when(F.col("action") == "edit", F.col("campus_id")).alias("campus_id"), flag.alias("is_active"),
        F.lit(None).cast("timestamp").alias("created_at"))
    return versions(teachers, feed, "id", ["campus_id", "is_active", "created_at"], "change_id")


def campus_versions(campuses: DataFrame, updates: DataFrame) -> DataFrame:
    """Settings of every campus over time.

    An update with a campus id patches that campus.  One without sets cutoff,
    position and radius wherever the name matches, ignoring case and accents.
    """
    feed = updates.dropDuplicates(["seq"])
    by_id = feed.where("campus_id is not null").select(F.col("campus_id").alias("id"), "changed_at", "seq", *CAMPUS_SETTINGS)
    named = campuses.select("id", F.collate("name", NAME_COLLATION).alias("_name"))
    others = [F.lit(None).cast(campuses.schema[f].dataType).alias(f) for f in CAMPUS_SETTINGS if f not in UPSERT_SETTINGS]
    by_name = (feed.where("campus_id is null").withColumn("_name", F.collate("name", NAME_COLLATION))
               .join(F.broadcast(named), "_name").select("id", "changed_at", "seq", *UPSERT_SETTINGS, *others))
    return versions(campuses.select("id", "is_active", *CAMPUS_SETTINGS),
                    by_id.unionByName(by_name).withColumn("is_active", F.lit(None).cast("boolean")),
                    "id", ["is_active", *CAMPUS_SETTINGS], "seq")


def holds_at(instant: Column, prefix: str) -> Column:
    """Whether the version with columns named after ``prefix`` is in force at ``instant``."""
    start, end = F.col(f"{prefix}_from"), F.col(f"{prefix}_to")
    return (start.isNull() | (start <= instant)) & (end.isNull() | (instant < end))


def join_in_force(rows: DataFrame, records: DataFrame, key: str, instant: str, prefix: str) -> DataFrame:
    """``rows`` with the version of record ``key`` that held at ``instant``, or NULLs.

    ``records`` are versions whose columns for id, version, start and end are
    named ``<prefix>_id``, ``_version``, ``_from`` and ``_to``.  A record changed
    many times has many versions, so a row is not compared with each of them.
    In time order they form spans of ``SPAN_VERSIONS``, and these form longer
    spans while a record has more than that.  A row finds its longest span,
    then the next one within, and last the version.
    """
    of, number, start, end = (f"{prefix}_{c}" for c in ("id", "version", "from", "to"))
    last = records.agg(F.coalesce(F.max(number), F.lit(0))).first()[0]
    widths = [1]
    while last >= widths[-1] * SPAN_VERSIONS:
        widths.append(widths[-1] * SPAN_VERSIONS)
    rows = rows.withColumn("_within", F.lit(0).cast("bigint"))
    for width in reversed(widths):
        if width == 1:
            spans = records.withColumn("_parent", F.floor(F.col(number) / SPAN_VERSIONS))
        else:
            spans = (records.groupBy(F.col(of).alias("_of"), F.floor(F.col(number) / width).alias("_span"))
                     .agg(F.min_by(start, number).alias(start), F.max_by(end, number).alias(end))
                     .withColumn("_parent", F.floor(F.col("_span") / SPAN_VERSIONS)))
        found = ((F.col(key) == F.col(of if width == 1 else "_of")) & (F.col("_within") == F.col("_parent"))
                 & holds_at(F.col(instant), prefix))
        rows = (rows.join(broadcast_if_small(spans), found, "left").drop("_within", "_parent", "_of", start, end)
                .withColumnRenamed("_span", "_within"))
    return rows


def verdicts_in_force(scans: DataFrame, teachers: DataFrame, campuses: DataFrame) -> DataFrame:
    """Verdict of every distinct scan by the versions in force when it was taken.

    The search for a campus's version brings only its number.  The settings
    follow by that number, one row for each scan.
    """
    t = teachers.select(
        F.col("id").alias("t_id"), F.col("version").alias("t_version"), F.col("campus_id").alias("teacher_campus_id"),
        F.col("is_active").alias("t_active"), F.col("valid_from").alias("t_from"), F.col("valid_to").alias("t_to"))
    c = campuses.select(F.col("id").alias("v_id"), F.col("version").alias("v_version"),
                        F.col("valid_from").alias("v_from"), F.col("valid_to").alias("v_to"))
    s = (scans.select("scan_id", "teacher_id", "ts", "kind", "lat", "lng", "qr_code")
         .withColumn("_at", wall_clock_to_instant(F.col("ts"))))
    s = join_in_force(join_in_force(s, t, "teacher_id", "_at", "t"), c, "teacher_campus_id", "_at", "v")
    settings = broadcast_if_small(att.campus_settings(campuses, F.col("version").alias("c_version")))
    return att.judge_scans(s.dropDuplicates(["scan_id"]).join(
        settings, (F.col("v_id") == F.col("c_id")) & (F.col("v_version") == F.col("c_version")), "left"))


def expected_workdays_in_force(teachers: DataFrame, start: str, end: str) -> DataFrame:
    """Workdays on which a teacher was active at midnight, with the campus of that midnight."""
    just_before = F.expr("interval 1 microsecond")
    # A version covers the midnights from its start on, its end left out.
    first = F.greatest(F.lit(start).cast("date"), local_date("created_at"),
                       F.date_add(local_date(F.col("valid_from") - just_before), 1))
    last = F.least(F.lit(end).cast("date"), local_date(F.col("valid_to") - just_before))
    spans = teachers.where("is_active").select(F.col("id").alias("teacher_id"), "campus_id", first.alias("_a"), last.alias("_b"))
    days = F.when(F.col("_a") <= F.col("_b"), F.sequence("_a", "_b"))
    return spans.select("teacher_id", "campus_id", F.explode(days).alias("date")).where(is_weekday("date"))


def close_days_in_force(scans: DataFrame, teachers: DataFrame, campuses: DataFrame, staff_changes: DataFrame,
                        campus_updates: DataFrame, start: str, end: str, as_of: Column) -> DataFrame:
    """Closed daily logs, each judged by the records and settings of its own time."""
    staff = teacher_versions(teachers, staff_changes)
    verdicts = verdicts_in_force(scans.where(att.in_days("ts", start, end)), staff, campus_versions(campuses, campus_updates))
    # One join gives both kinds of day, so the scans are judged once.
    present = att.present_days(verdicts, as_of).withColumn("_present", F.lit(True))
    absent = att.absent_days(expected_workdays_in_force(staff, start, end))
    key = ["teacher_id", "date"]
    return absent.alias("a").join(present.alias("p"), key, "full").select(
        *key, *[F.when(F.col("_present"), F.col(f"p.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
                for c in absent.columns if c not in key])
