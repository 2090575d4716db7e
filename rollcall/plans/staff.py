"""Staff-account jobs: phones, sign-ups, logins and the admin feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.operators import changes as ch
from rollcall.operators import staff as st
from rollcall.plans import sqltext as sq
from rollcall.session import output_dir
from rollcall.sources.requests import parse_registration_requests as parse_registrations
from rollcall.sources.tables import read_table
from rollcall.session import reliable_checkpoint

# Time the feed-driven jobs treat as "now".
FEED_AS_OF = "2026-06-01 00:00:00"


def normalize_phones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored phones without whitespace, with a format flag."""
    return st.normalize_phones(read_table(spark, data_dir, "teachers"))


def validate_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Login form checks of every attempt."""
    return st.validate_logins(read_table(spark, data_dir, "login_attempts"))


def lookup_teachers_by_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """The account holding each login attempt's phone."""
    return st.lookup_teachers_by_phone(read_table(spark, data_dir, "login_attempts"),
                                       read_table(spark, data_dir, "teachers"))


def audit_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every login attempt and write the audit table (no passwords)."""
    audit = st.audit_logins(read_table(spark, data_dir, "login_attempts"),
                            read_table(spark, data_dir, "teachers"))
    path = output_dir(spark, data_dir, "login_audit")
    audit.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def parse_registration_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five sign-up fields of every registration call."""
    return parse_registrations(read_table(spark, data_dir, "registration_requests"))


def validate_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sign-up field the form would reject."""
    return st.validate_registrations(parse_registration_requests(spark, data_dir))


def onboard(spark: SparkSession, data_dir: str):
    """(outcomes, new accounts) of the sign-up log against the stored tables."""
    requests = read_table(spark, data_dir, "registration_requests")
    parsed = parse_registrations(requests, keep=("received_at",))
    return st.onboard_teachers(parsed, read_table(spark, data_dir, "teachers"),
                               read_table(spark, data_dir, "campuses"))


def onboard_teachers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create accounts from the sign-up log and report each request's outcome.

    Requests are decided once (checkpointed); the teachers snapshot with the
    new accounts appended and the outcome table both come from that.  Both
    are rebuilt from the source tables on every run, so a rerun over the
    same log creates no account twice.
    """
    requests = read_table(spark, data_dir, "registration_requests")
    teachers = read_table(spark, data_dir, "teachers")
    parsed = parse_registrations(requests, keep=("received_at",))
    decided = reliable_checkpoint(st.decide_signups(parsed, teachers,
                                                    read_table(spark, data_dir, "campuses")))
    (teachers.unionByName(st.new_accounts(decided).select(*teachers.columns))
     .write.mode("overwrite").parquet(output_dir(spark, data_dir, "teachers_onboarded")))
    path = output_dir(spark, data_dir, "signup_outcomes")
    st.signup_outcomes(decided).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def registration_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sign-up funnel."""
    requests = read_table(spark, data_dir, "registration_requests")
    outcomes, _ = onboard(spark, data_dir)
    checks = st.validate_registrations(parse_registrations(requests))
    return st.registration_outcomes_daily(requests, outcomes, checks)


def apply_staff_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teacher accounts after the admin feed."""
    return ch.apply_staff_changes(read_table(spark, data_dir, "teachers"),
                                  read_table(spark, data_dir, "staff_changes"))


def teacher_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versioned history of every teacher account."""
    return ch.teacher_history(read_table(spark, data_dir, "teachers"),
                              read_table(spark, data_dir, "staff_changes"))


def apply_campus_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campuses after the settings feed's patches by id."""
    return ch.apply_campus_settings(read_table(spark, data_dir, "campuses"),
                                    read_table(spark, data_dir, "campus_updates"), FEED_AS_OF)


def upsert_campuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campuses after the settings feed's upserts by name."""
    return ch.upsert_campuses(read_table(spark, data_dir, "campuses"),
                              read_table(spark, data_dir, "campus_updates"), FEED_AS_OF)


# Reference SQL of the jobs above, over the tables as views.

NORMALIZE_PHONES_SQL = f"""
SELECT id, {sq.strip_ws('phone')} AS phone, {sq.phone_ok(sq.strip_ws('phone'))} AS phone_valid
FROM teachers
"""

VALIDATE_LOGINS_SQL = f"""
SELECT attempt_id, p AS phone, {sq.phone_ok('p')} AS phone_ok,
       coalesce(password <> '', false) AS password_ok,
       {sq.phone_ok('p')} AND coalesce(password <> '', false) AS valid
FROM (SELECT *, {sq.strip_ws('phone')} AS p FROM login_attempts)
"""

_HOLDERS = f"""
SELECT {sq.strip_ws('phone')} AS k, min(id) AS holder_id, arg_min(is_active, id) AS holder_active,
       arg_min(full_name, id) AS full_name, arg_min(position, id) AS role,
       arg_min(campus_id, id) AS campus_id, count(*) AS holders
FROM teachers WHERE phone IS NOT NULL GROUP BY 1
"""

LOOKUP_TEACHERS_BY_PHONE_SQL = f"""
SELECT a.attempt_id, h.holder_id AS teacher_id, h.holder_active, coalesce(h.holders, 0) AS holders
FROM login_attempts a LEFT JOIN ({_HOLDERS}) h ON h.k = {sq.strip_ws('a.phone')}
"""

AUDIT_LOGINS_SQL = f"""
WITH a AS (
  SELECT attempt_id, attempted_at, credential_ok, {sq.strip_ws('phone')} AS p,
         {sq.phone_ok(sq.strip_ws('phone'))} AND coalesce(password <> '', false) AS valid
  FROM login_attempts),
o AS (
  SELECT a.*, h.*, CASE WHEN NOT a.valid THEN 'invalid_input'
                        WHEN h.holder_id IS NULL THEN 'unknown_phone'
                        WHEN NOT h.holder_active THEN 'inactive'
                        WHEN NOT a.credential_ok THEN 'bad_credentials' ELSE 'ok' END AS outcome
  FROM a LEFT JOIN ({_HOLDERS}) h ON h.k = a.p)
SELECT attempt_id, attempted_at, outcome,
       CASE WHEN outcome <> 'invalid_input' THEN holder_id END AS teacher_id,
       CASE WHEN outcome = 'ok' THEN full_name END AS full_name,
       CASE WHEN outcome = 'ok' THEN role END AS role,
       CASE WHEN outcome = 'ok' THEN campus_id END AS campus_id
FROM o
"""

_CHANGES = """
SELECT * FROM (SELECT DISTINCT change_id, teacher_id, changed_at, lower(trim(action)) AS action,
                      full_name, position, campus_id, phone FROM staff_changes)
WHERE teacher_id IN (SELECT id FROM teachers)
"""

APPLY_STAFF_CHANGES_SQL = f"""
WITH g AS (
  SELECT teacher_id,
    arg_max(action = 'approve', (changed_at, change_id))
      FILTER (WHERE action IN ('approve', 'deactivate')) AS act,
    arg_max(full_name, (changed_at, change_id))
      FILTER (WHERE action = 'edit' AND full_name IS NOT NULL) AS fn,
    arg_max(position, (changed_at, change_id))
      FILTER (WHERE action = 'edit' AND position IS NOT NULL) AS pos,
    arg_max(campus_id, (changed_at, change_id))
      FILTER (WHERE action = 'edit' AND campus_id IS NOT NULL) AS cid,
    arg_max(phone, (changed_at, change_id))
      FILTER (WHERE action = 'edit' AND phone IS NOT NULL) AS ph
  FROM ({_CHANGES}) GROUP BY teacher_id)
SELECT t.id, coalesce(g.fn, t.full_name) AS full_name, coalesce(g.pos, t.position) AS position,
       coalesce(g.cid, t.campus_id) AS campus_id, coalesce(g.ph, t.phone) AS phone,
       coalesce(g.act, t.is_active) AS is_active
FROM teachers t LEFT JOIN g ON g.teacher_id = t.id
"""

_SETTINGS = ["late_cutoff_sec", "school_lat", "school_lng", "gps_radius_meters",
             "shift_end_sec", "qr_code"]

APPLY_CAMPUS_SETTINGS_SQL = f"""
WITH u AS (SELECT DISTINCT * FROM campus_updates WHERE campus_id IS NOT NULL),
g AS (SELECT campus_id, {", ".join(
    f"arg_max({c}, (changed_at, seq)) FILTER (WHERE {c} IS NOT NULL) AS n_{c}" for c in _SETTINGS)}
      FROM u GROUP BY campus_id),
j AS (SELECT c.*, {", ".join(f"coalesce(g.n_{c}, c.{c}) AS v_{c}" for c in _SETTINGS)}
      FROM campuses c LEFT JOIN g ON g.campus_id = c.id)
SELECT id, name, v_late_cutoff_sec AS late_cutoff_sec, v_school_lat AS school_lat,
       v_school_lng AS school_lng, v_gps_radius_meters AS gps_radius_meters, is_active,
       CASE WHEN {" OR ".join(f"v_{c} IS DISTINCT FROM {c}" for c in _SETTINGS)}
            THEN TIMESTAMPTZ '2026-06-01 00:00:00+00' ELSE updated_at END AS updated_at,
       v_shift_end_sec AS shift_end_sec, v_qr_code AS qr_code
FROM j
"""
