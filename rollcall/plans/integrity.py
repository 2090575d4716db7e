"""Jobs enforcing the stored tables' rules: loading, defaults, checks, deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.operators import integrity as ig
from rollcall.session import output_dir
from rollcall.sources.schemas import STORED_TABLES, TABLE_SCHEMAS
from rollcall.sources.tables import load_report, read_table
from rollcall.session import reliable_checkpoint

AS_OF = "2026-06-01 00:00:00"
# The week of logs the log-deletion request removes.
DELETE_START, DELETE_END = "2026-01-05", "2026-01-09"


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in STORED_TABLES}


def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every source table with its declared schema; rows and columns per table."""
    return load_report(spark, data_dir)


def apply_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """New-teacher rows (id, name, position, campus, phone) completed with defaults."""
    given = read_table(spark, data_dir, "teachers").select(
        "id", "full_name", "position", "campus_id", "phone")
    return ig.apply_defaults(given, "teachers", AS_OF)


def check_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """NOT NULL, length, range and allowed-value violations of the stored tables."""
    return ig.check_columns(_stored(spark, data_dir))


def enforce_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows repeating a unique key, with the id kept for the key."""
    return ig.enforce_unique(_stored(spark, data_dir))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reference names no parent."""
    return ig.find_orphans(_stored(spark, data_dir))


def integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stored-table rules at once: quarantine violators, write clean copies.

    The violation list is written first and read back, so the per-table
    splits reuse it instead of re-running every rule.
    """
    tables = _stored(spark, data_dir)
    vpath = output_dir(spark, data_dir, "integrity/violations")
    ig.integrity_violations(tables).write.mode("overwrite").parquet(vpath)
    violations = spark.read.parquet(vpath)
    for name, df in tables.items():
        clean, bad = ig.split_clean(name, df, violations)
        clean.write.mode("overwrite").parquet(output_dir(spark, data_dir, f"integrity/clean/{name}"))
        bad.write.mode("overwrite").parquet(
            output_dir(spark, data_dir, f"integrity/quarantine/{name}"))
    return violations


def delete_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete inactive teachers nothing references; report the blocked ones."""
    teachers = read_table(spark, data_dir, "teachers")
    requested = teachers.filter(~F.col("is_active")).select("id")
    report, remaining = ig.delete_restricted(teachers, requested, {
        "referencing_logs": (read_table(spark, data_dir, "attendance_logs"), "teacher_id"),
        "referencing_strikes": (read_table(spark, data_dir, "strikes"), "teacher_id")})
    path = output_dir(spark, data_dir, "delete_restricted/report")
    report.write.mode("overwrite").parquet(path)
    remaining.write.mode("overwrite").parquet(output_dir(spark, data_dir,
                                                         "delete_restricted/teachers"))
    return spark.read.parquet(path).select("teacher_id", "referencing_logs",
                                           "referencing_strikes", "deleted")


def delete_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete one week of logs; their strikes keep a NULL log reference.

    The updated strikes are checkpointed once, then written without the
    ``cleared`` flag and reported with it.
    """
    logs, strikes = ig.delete_logs(read_table(spark, data_dir, "attendance_logs"),
                                           read_table(spark, data_dir, "strikes"),
                                           DELETE_START, DELETE_END)
    logs.write.mode("overwrite").parquet(output_dir(spark, data_dir, "delete_logs/attendance_logs"))
    flagged = reliable_checkpoint(strikes)
    flagged.drop("cleared").write.mode("overwrite").parquet(
        output_dir(spark, data_dir, "delete_logs/strikes"))
    return flagged.select("id", "teacher_id", "attendance_log_id", "cleared")


# Reference SQL of the jobs above, over the tables as views.

def _column_rules_sql() -> str:
    parts = []
    for table, cols in ig.NOT_NULL.items():
        parts += [f"SELECT '{table}' AS table_name, id AS row_id, '{c}' AS column_name, "
                  f"'not_null' AS rule FROM {table} WHERE {c} IS NULL" for c in cols]
    for table, limits in ig.MAX_LENGTH.items():
        parts += [f"SELECT '{table}', id, '{c}', 'too_long' FROM {table} WHERE length({c}) > {n}"
                  for c, n in limits.items()]
    parts.append("SELECT 'attendance_logs', id, 'status', 'bad_value' FROM attendance_logs "
                 "WHERE status IS NOT NULL AND status NOT IN ('On-Time', 'Late', 'Absent')")
    parts += [f"SELECT 'campuses', id, '{c}', 'bad_value' FROM campuses "
              f"WHERE {c} IS NOT NULL AND ({c} < 0 OR {c} > 86399)"
              for c in ("late_cutoff_sec", "shift_end_sec")]
    return "\nUNION ALL\n".join(parts)


CHECK_COLUMNS_SQL = _column_rules_sql()

ENFORCE_UNIQUE_SQL = """
SELECT 'campuses' AS table_name, id AS row_id, 'campus_name' AS constraint_name, kept_id
FROM (SELECT id, min(id) OVER (PARTITION BY lower(strip_accents(name))) AS kept_id
      FROM campuses WHERE name IS NOT NULL) WHERE id <> kept_id
UNION ALL
SELECT 'teachers', id, 'phone', kept_id
FROM (SELECT id, min(id) OVER (PARTITION BY phone) AS kept_id FROM teachers
      WHERE phone IS NOT NULL) WHERE id <> kept_id
UNION ALL
SELECT 'teachers', id, 'telegram_id', kept_id
FROM (SELECT id, min(id) OVER (PARTITION BY telegram_id) AS kept_id FROM teachers
      WHERE telegram_id IS NOT NULL) WHERE id <> kept_id
UNION ALL
SELECT 'attendance_logs', id, 'teacher_day', kept_id
FROM (SELECT id, min(id) OVER (PARTITION BY teacher_id, date) AS kept_id FROM attendance_logs
      WHERE teacher_id IS NOT NULL AND date IS NOT NULL) WHERE id <> kept_id
"""

FIND_ORPHANS_SQL = """
SELECT 'teachers' AS table_name, id AS row_id, 'campus_id' AS column_name, campus_id AS missing_id
FROM teachers WHERE campus_id IS NOT NULL AND campus_id NOT IN (SELECT id FROM campuses)
UNION ALL
SELECT 'attendance_logs', id, 'teacher_id', teacher_id FROM attendance_logs
WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM teachers)
UNION ALL
SELECT 'strikes', id, 'teacher_id', teacher_id FROM strikes
WHERE teacher_id IS NOT NULL AND teacher_id NOT IN (SELECT id FROM teachers)
UNION ALL
SELECT 'strikes', id, 'attendance_log_id', attendance_log_id FROM strikes
WHERE attendance_log_id IS NOT NULL AND attendance_log_id NOT IN (SELECT id FROM attendance_logs)
"""

DELETE_RESTRICTED_SQL = """
SELECT t.id AS teacher_id,
       (SELECT count(*) FROM attendance_logs l WHERE l.teacher_id = t.id) AS referencing_logs,
       (SELECT count(*) FROM strikes s WHERE s.teacher_id = t.id) AS referencing_strikes,
       (SELECT count(*) FROM attendance_logs l WHERE l.teacher_id = t.id) = 0
       AND (SELECT count(*) FROM strikes s WHERE s.teacher_id = t.id) = 0 AS deleted
FROM teachers t WHERE NOT t.is_active
"""

DELETE_LOGS_SQL = f"""
SELECT s.id, s.teacher_id,
       CASE WHEN d.id IS NOT NULL THEN NULL ELSE s.attendance_log_id END AS attendance_log_id,
       d.id IS NOT NULL AS cleared
FROM strikes s LEFT JOIN (SELECT DISTINCT id FROM attendance_logs
                          WHERE date BETWEEN DATE '{DELETE_START}' AND DATE '{DELETE_END}') d
  ON d.id = s.attendance_log_id
"""

APPLY_DEFAULTS_SQL = f"""
SELECT id, full_name, position, campus_id, phone, CAST(NULL AS VARCHAR) AS password_hash,
       CAST(NULL AS VARCHAR) AS telegram_id, 0 AS strike_count, true AS is_active,
       TIMESTAMPTZ '{AS_OF}+00' AS created_at
FROM teachers
"""

LOAD_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS rows, {len(schema.fields)} AS columns FROM {name}"
    for name, schema in TABLE_SCHEMAS.items())

INTEGRITY_AUDIT_SQL = f"""
WITH v AS (
  SELECT table_name, row_id, rule || ':' || column_name AS r FROM ({CHECK_COLUMNS_SQL})
  UNION ALL
  SELECT table_name, row_id, constraint_name FROM ({ENFORCE_UNIQUE_SQL})
  UNION ALL
  SELECT table_name, row_id, 'orphan:' || column_name FROM ({FIND_ORPHANS_SQL}))
SELECT table_name, row_id, list_sort(list_distinct(list(r))) AS rules
FROM v GROUP BY table_name, row_id
"""
