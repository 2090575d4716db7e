"""Table rules the database used to enforce, as data-quality jobs.

Parquet enforces no constraints, so defaults, NOT NULL, lengths, allowed
values, unique keys and foreign keys become jobs that label violating rows
instead of failing a whole batch.  Each table is scanned once per rule
family: a row's violations are built as an array and exploded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.functions.timeutil import utc_instant
from rollcall.sources.schemas import TABLE_SCHEMAS

STATUSES = ("On-Time", "Late", "Absent")
SECONDS_PER_DAY = 86400

# NOT NULL columns per stored table.
NOT_NULL = {
    "campuses": ["name", "late_cutoff_sec", "school_lat", "school_lng",
                 "gps_radius_meters", "is_active"],
    "teachers": ["full_name", "position", "campus_id", "phone", "password_hash", "is_active"],
    "attendance_logs": ["teacher_id", "date"],
    "strikes": ["teacher_id", "reason"],
}

# Character limits per stored table column.
MAX_LENGTH = {
    "campuses": {"name": 100},
    "teachers": {"full_name": 255, "position": 100, "phone": 20, "password_hash": 255,
                 "telegram_id": 100},
    "strikes": {"reason": 255},
}


def _bad_values(table: str) -> list[tuple[str, Column]]:
    if table == "attendance_logs":
        return [("status", F.col("status").isNotNull() & ~F.col("status").isin(*STATUSES))]
    if table == "campuses":
        return [(c, F.col(c).isNotNull() & ((F.col(c) < 0) | (F.col(c) >= SECONDS_PER_DAY)))
                for c in ("late_cutoff_sec", "shift_end_sec")]
    return []


def _column_checks(table: str) -> list[tuple[str, str, Column]]:
    checks = [(c, "not_null", F.col(c).isNull()) for c in NOT_NULL.get(table, [])]
    checks += [(c, "too_long", F.coalesce(F.char_length(c) > n, F.lit(False)))
               for c, n in MAX_LENGTH.get(table, {}).items()]
    checks += [(c, "bad_value", cond) for c, cond in _bad_values(table)]
    return checks


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, row id, column, rule) violation."""
    parts = []
    for table, df in tables.items():
        checks = _column_checks(table)
        if not checks:
            continue
        found = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule")))
            for col, rule, cond in checks]))
        parts.append(df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                               F.explode(found).alias("v"))
                     .select("table_name", "row_id", "v.column_name", "v.rule"))
    return reduce(DataFrame.unionByName, parts)


# Unique keys: (table, constraint name, key expressions).  Campus names
# compare ignoring case and accents, as the database collation did.
def _unique_keys(tables: dict[str, DataFrame]):
    keys = []
    if "campuses" in tables:
        keys.append(("campuses", "campus_name", [F.collate(F.col("name"), "UNICODE_CI_AI")]))
    if "teachers" in tables:
        keys.append(("teachers", "phone", [F.col("phone")]))
        keys.append(("teachers", "telegram_id", [F.col("telegram_id")]))
    if "attendance_logs" in tables:
        keys.append(("attendance_logs", "teacher_day", [F.col("teacher_id"), F.col("date")]))
    return keys


def enforce_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows that repeat a unique key; the lowest id per key is kept.

    The kept id per key comes from an aggregation joined back on the key, so
    a key repeated many times never lands whole in one window task.  Rows
    with a NULL key part never collide.
    """
    parts = []
    for table, constraint, key_exprs in _unique_keys(tables):
        names = [f"_k{i}" for i in range(len(key_exprs))]
        d = tables[table].select("id", *[e.alias(n) for e, n in zip(key_exprs, names)])
        d = d.filter(reduce(lambda a, b: a & b, [F.col(n).isNotNull() for n in names]))
        kept = d.groupBy(*names).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("_n"))
        kept = kept.filter(F.col("_n") > 1).drop("_n")
        v = d.join(kept, names).filter(F.col("id") != F.col("kept_id"))
        parts.append(v.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                              F.lit(constraint).alias("constraint_name"), "kept_id"))
    return reduce(DataFrame.unionByName, parts)


# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("teachers", "campus_id", "campuses"),
    ("attendance_logs", "teacher_id", "teachers"),
    ("strikes", "teacher_id", "teachers"),
    ("strikes", "attendance_log_id", "attendance_logs"),
]


def find_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL reference names no parent row (inactive counts)."""
    parts = []
    for child, col, parent in FOREIGN_KEYS:
        if child not in tables or parent not in tables:
            continue
        ids = tables[parent].select(F.col("id").alias("_pid")).distinct()
        c = tables[child].select("id", F.col(col).alias("missing_id")) \
            .filter(F.col("missing_id").isNotNull())
        o = c.join(ids, c.missing_id == ids._pid, "left_anti")
        parts.append(o.select(F.lit(child).alias("table_name"), F.col("id").alias("row_id"),
                              F.lit(col).alias("column_name"), "missing_id"))
    return reduce(DataFrame.unionByName, parts)


def integrity_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every broken rule per (table, row id), as sorted distinct texts.

    Column rules read ``rule:column``, unique keys their constraint name and
    foreign keys ``orphan:column``.
    """
    cols = check_columns(tables).select(
        "table_name", "row_id", F.concat_ws(":", "rule", "column_name").alias("r"))
    uniq = enforce_unique(tables).select("table_name", "row_id",
                                         F.col("constraint_name").alias("r"))
    orph = find_orphans(tables).select(
        "table_name", "row_id", F.concat(F.lit("orphan:"), "column_name").alias("r"))
    allv = cols.unionByName(uniq).unionByName(orph)
    return (allv.groupBy("table_name", "row_id")
            .agg(F.array_sort(F.collect_set("r")).alias("rules")))


def split_clean(table: str, df: DataFrame, violations: DataFrame):
    """(clean rows, quarantined rows) of one table, both with the original columns."""
    ids = violations.filter(F.col("table_name") == table).select(F.col("row_id").alias("id"))
    return df.join(ids, "id", "left_anti"), df.join(ids, "id", "left_semi")


def apply_defaults(df: DataFrame, table: str, as_of) -> DataFrame:
    """Fill the columns ``df`` omits with the table's schema defaults.

    A column present in ``df`` keeps its values, NULLs included; only absent
    columns are added.  ``as_of`` (a column, or UTC text such as
    ``2026-06-01 00:00:00``) stands for "now" in creation and update times.
    """
    as_of = as_of if isinstance(as_of, Column) else utc_instant(as_of)
    defaults = {
        "campuses": {"late_cutoff_sec": F.lit(29700), "gps_radius_meters": F.lit(50),
                     "is_active": F.lit(True), "updated_at": as_of,
                     "shift_end_sec": F.lit(61200)},
        "teachers": {"strike_count": F.lit(0), "is_active": F.lit(True), "created_at": as_of},
        "attendance_logs": {"status": F.lit("Absent"), "gps_verified": F.lit(False),
                            "auto_checked_out": F.lit(False), "created_at": as_of,
                            "updated_at": as_of},
        "strikes": {"created_at": as_of},
    }[table]
    schema: T.StructType = TABLE_SCHEMAS[table]
    out = []
    for f in schema.fields:
        if f.name in df.columns:
            out.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            out.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(*out)


def reference_counts(child: DataFrame, key: str) -> DataFrame:
    """Rows per non-NULL reference value (map-side combined)."""
    return (child.filter(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("_ref")).agg(F.count(F.lit(1)).alias("n")))


def delete_restricted(parents: DataFrame, requested: DataFrame,
                      children: dict[str, tuple[DataFrame, str]]):
    """Delete requested parent rows that no child references.

    ``requested`` holds the ids to delete (column ``id``); ``children`` maps
    a label to (child table, referencing column).  Returns
    ``(report, remaining_parents)``; the report has one count per child
    label and ``deleted``.
    """
    report = requested.select(F.col("id").alias("teacher_id")).distinct()
    for label, (child, key) in children.items():
        counts = reference_counts(child, key).withColumnRenamed("n", label)
        report = (report.join(counts, report.teacher_id == counts._ref, "left").drop("_ref")
                  .withColumn(label, F.coalesce(F.col(label), F.lit(0)).cast("bigint")))
    blocked = reduce(lambda a, b: a | b, [F.col(label) > 0 for label in children])
    report = report.withColumn("deleted", ~blocked)
    gone = report.filter("deleted").select(F.col("teacher_id").alias("id"))
    return report, parents.join(gone, "id", "left_anti")


def delete_logs(logs: DataFrame, strikes: DataFrame, start: str, end: str):
    """Delete the logs dated ``start``..``end``; their strikes keep a NULL reference.

    Returns ``(remaining_logs, updated_strikes)``; the strikes carry
    ``cleared``, true where this job set the reference to NULL.
    """
    in_range = F.coalesce(
        F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date")), F.lit(False))
    deleted = logs.filter(in_range).select(F.col("id").alias("_del")).distinct() \
        .withColumn("_hit", F.lit(True))
    s = strikes.join(deleted, strikes.attendance_log_id == deleted._del, "left")
    cleared = F.coalesce(F.col("_hit"), F.lit(False))
    flagged = (s.withColumn("attendance_log_id",
                            F.when(cleared, F.lit(None).cast("bigint"))
                            .otherwise(F.col("attendance_log_id")))
               .withColumn("cleared", cleared)
               .drop("_del", "_hit"))
    return logs.filter(~in_range), flagged
