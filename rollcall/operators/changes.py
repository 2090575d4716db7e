"""Admin feeds: staff approvals and edits, campus settings, campus upserts.

Feeds apply "in order, last non-NULL value per field wins".  That is an
aggregation, not a loop: per key and field, the maximum of
``struct(order..., value)`` over rows that carry a value is the last value.
Map-side combining keeps a busy key from landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.text import js_trim
from rollcall.functions.timeutil import utc_instant
from rollcall.operators.common import assign_ids

STAFF_FIELDS = ["full_name", "position", "campus_id", "phone"]
CAMPUS_SETTINGS = ["late_cutoff_sec", "school_lat", "school_lng", "gps_radius_meters",
                   "shift_end_sec", "qr_code"]
UPSERT_SETTINGS = ["late_cutoff_sec", "school_lat", "school_lng", "gps_radius_meters"]
CAMPUS_COLUMNS = ["id", "name", "late_cutoff_sec", "school_lat", "school_lng",
                  "gps_radius_meters", "is_active", "updated_at", "shift_end_sec", "qr_code"]
NAME_COLLATION = "UNICODE_CI_AI"
NEW_CAMPUS_SHIFT_END = 61200


def _instant(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else utc_instant(as_of)


def _last_value(cond: Column, order: list[str], value: str) -> Column:
    """Last ``value`` in ``order`` among rows where ``cond`` holds (NULL if none)."""
    return F.max(F.when(cond, F.struct(*order, F.col(value).alias("v"))))["v"]


def _changed(a: str, b: str) -> Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def prepare_staff_changes(teachers: DataFrame, changes: DataFrame) -> DataFrame:
    """Feed rows counted once, action normalised, unknown teachers dropped."""
    known = teachers.select(F.col("id").alias("teacher_id"))
    return (changes.dropDuplicates(["change_id"])
            .withColumn("action", F.lower(js_trim("action")))
            .join(known, "teacher_id", "left_semi"))


def apply_staff_changes(teachers: DataFrame, changes: DataFrame) -> DataFrame:
    """Teacher accounts after the admin feed; deactivated accounts stay."""
    ch = prepare_staff_changes(teachers, changes)
    order = ["changed_at", "change_id"]
    is_flag = F.col("action").isin("approve", "deactivate")
    aggs = [F.max(F.when(is_flag, F.struct(*order, (F.col("action") == "approve").alias("v"))))
            ["v"].alias("_is_active")]
    aggs += [_last_value((F.col("action") == "edit") & F.col(f).isNotNull(), order, f)
             .alias(f"_{f}") for f in STAFF_FIELDS]
    last = ch.groupBy("teacher_id").agg(*aggs)
    d = teachers.join(last, teachers.id == last.teacher_id, "left")
    return d.select("id", *[F.coalesce(F.col(f"_{f}"), F.col(f)).alias(f) for f in STAFF_FIELDS],
                    F.coalesce(F.col("_is_active"), F.col("is_active")).alias("is_active"))


def apply_campus_settings(campuses: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Campuses after the settings feed's patches by campus id.

    ``updated_at`` becomes ``as_of`` only when a value actually changes.
    """
    u = (updates.filter(F.col("campus_id").isNotNull()).dropDuplicates(["seq"]))
    order = ["changed_at", "seq"]
    last = u.groupBy(F.col("campus_id").alias("_cid")).agg(
        *[_last_value(F.col(f).isNotNull(), order, f).alias(f"_{f}") for f in CAMPUS_SETTINGS])
    d = campuses.join(last, campuses.id == last._cid, "left")
    for f in CAMPUS_SETTINGS:
        d = d.withColumn(f"_{f}", F.coalesce(F.col(f"_{f}"), F.col(f)))
    changed = reduce(lambda a, b: a | b, [_changed(f"_{f}", f) for f in CAMPUS_SETTINGS])
    d = d.withColumn("updated_at", F.when(changed, _instant(as_of)).otherwise(F.col("updated_at")))
    for f in CAMPUS_SETTINGS:
        d = d.withColumn(f, F.col(f"_{f}"))
    return d.select(*CAMPUS_COLUMNS)


def upsert_campuses(campuses: DataFrame, updates: DataFrame, as_of) -> DataFrame:
    """Merge name-keyed campus updates: a known name gets new settings, a new one is added.

    Names match ignoring case and accents.  The highest ``seq`` per name
    wins; a new campus is spelled as its lowest ``seq`` and numbered above
    the current maximum id in order of first ``seq``.
    """
    as_of = _instant(as_of)
    u = (updates.filter(F.col("name").isNotNull()).dropDuplicates(["seq"])
         .withColumn("_key", F.collate(F.col("name"), NAME_COLLATION)))
    per_name = u.groupBy("_key").agg(
        F.max(F.struct("seq", *UPSERT_SETTINGS)).alias("_win"),
        F.min(F.struct("seq", "name")).alias("_first"))
    keyed = campuses.withColumn("_key", F.collate(F.col("name"), NAME_COLLATION))
    d = keyed.join(per_name, "_key", "left")
    for f in UPSERT_SETTINGS:
        d = d.withColumn(f"_{f}", F.when(F.col("_win").isNotNull(), F.col("_win")[f])
                         .otherwise(F.col(f)))
    changed = reduce(lambda a, b: a | b, [_changed(f"_{f}", f) for f in UPSERT_SETTINGS])
    d = d.withColumn("updated_at", F.when(changed, as_of).otherwise(F.col("updated_at")))
    for f in UPSERT_SETTINGS:
        d = d.withColumn(f, F.col(f"_{f}"))
    existing = d.select(*CAMPUS_COLUMNS)

    top = campuses.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"]
    fresh = (per_name.join(keyed.select("_key"), "_key", "left_anti")
             .withColumn("_first_seq", F.col("_first.seq")))
    fresh = assign_ids(fresh, F.lit(int(top)).cast("bigint"),
                       F.floor(F.col("_first_seq") / F.lit(1 << 20)), ["_first_seq"])
    added = fresh.select(
        "id",
        F.col("_first.name").alias("name"),
        *[F.col("_win")[f].alias(f) for f in UPSERT_SETTINGS],
        F.lit(True).alias("is_active"), as_of.alias("updated_at"),
        F.lit(NEW_CAMPUS_SHIFT_END).alias("shift_end_sec"),
        F.lit(None).cast("string").alias("qr_code"))
    return existing.unionByName(added.select(*CAMPUS_COLUMNS))


def teacher_history(teachers: DataFrame, changes: DataFrame) -> DataFrame:
    """Versioned teacher accounts: one row per teacher and version.

    Version 1 starts at ``created_at``.  Each change that alters a value
    opens a new version at its ``changed_at``.  The state after every change
    is a running "last non-NULL value" per field over the teacher's feed
    rows, an admin feed that stays small per teacher.
    """
    ch = prepare_staff_changes(teachers, changes)
    init = teachers.select(F.col("id").alias("teacher_id"), "created_at",
                           *[F.col(f).alias(f"i_{f}") for f in STAFF_FIELDS],
                           F.col("is_active").alias("i_is_active"))
    d = ch.join(init, "teacher_id")
    w = (Window.partitionBy("teacher_id").orderBy("changed_at", "change_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for f in STAFF_FIELDS:
        edit = F.when(F.col("action") == "edit", F.col(f))
        d = d.withColumn(f"s_{f}", F.coalesce(F.last(edit, ignorenulls=True).over(w),
                                              F.col(f"i_{f}")))
    flag = (F.when(F.col("action") == "approve", F.lit(True))
            .when(F.col("action") == "deactivate", F.lit(False)))
    d = d.withColumn("s_is_active", F.coalesce(F.last(flag, ignorenulls=True).over(w),
                                               F.col("i_is_active")))
    wl = Window.partitionBy("teacher_id").orderBy("changed_at", "change_id")
    fields = STAFF_FIELDS + ["is_active"]
    # The state before the first change is the initial one; lag() would give NULL.
    first = F.row_number().over(wl) == 1
    for f in fields:
        d = d.withColumn(f"p_{f}", F.when(first, F.col(f"i_{f}")).otherwise(F.lag(f"s_{f}").over(wl)))
    effective = reduce(lambda a, b: a | b, [_changed(f"s_{f}", f"p_{f}") for f in fields])
    opened = d.filter(effective).select(
        "teacher_id", F.col("changed_at").alias("valid_from"),
        F.struct(F.lit(1).alias("o"), "changed_at", "change_id").alias("_ord"),
        *[F.col(f"s_{f}").alias(f) for f in fields])
    v1 = init.select(
        "teacher_id", F.col("created_at").alias("valid_from"),
        F.struct(F.lit(0).alias("o"), F.lit(None).cast("timestamp").alias("changed_at"),
                 F.lit(None).cast("bigint").alias("change_id")).alias("_ord"),
        *[F.col(f"i_{f}").alias(f) for f in fields])
    allv = v1.unionByName(opened)
    wv = Window.partitionBy("teacher_id").orderBy("_ord")
    return allv.select(
        "teacher_id", F.row_number().over(wv).cast("int").alias("version"), "valid_from",
        F.lead("valid_from").over(wv).alias("valid_to"), *fields)
