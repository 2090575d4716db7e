"""Declared schemas of the stored tables, request logs and change feeds.

Tables are always read with these schemas, never inferred.  Coordinates keep
the database's fixed-point types in campuses and daily logs and are doubles
in scans; wall-clock columns are ``timestamp_ntz``, audit and arrival times
``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG, _INT, _STR, _BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()
_DBL, _DATE = T.DoubleType(), T.DateType()
_TS, _NTZ = T.TimestampType(), T.TimestampNTZType()
_LAT, _LNG = T.DecimalType(10, 8), T.DecimalType(11, 8)


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CAMPUSES = _schema(
    ("id", _LONG), ("name", _STR), ("late_cutoff_sec", _INT), ("school_lat", _LAT),
    ("school_lng", _LNG), ("gps_radius_meters", _INT), ("is_active", _BOOL),
    ("updated_at", _TS), ("shift_end_sec", _INT), ("qr_code", _STR))

TEACHERS = _schema(
    ("id", _LONG), ("full_name", _STR), ("position", _STR), ("campus_id", _LONG),
    ("phone", _STR), ("password_hash", _STR), ("telegram_id", _STR),
    ("strike_count", _INT), ("is_active", _BOOL), ("created_at", _TS))

SCANS = _schema(
    ("scan_id", _LONG), ("teacher_id", _LONG), ("ts", _NTZ), ("kind", _STR),
    ("lat", _DBL), ("lng", _DBL), ("campus_id", _LONG), ("qr_code", _STR),
    ("sender_telegram_id", _STR), ("received_at", _TS))

ATTENDANCE_LOGS = _schema(
    ("id", _LONG), ("teacher_id", _LONG), ("date", _DATE), ("check_in_at", _NTZ),
    ("check_in_lat", _LAT), ("check_in_lng", _LNG), ("check_out_at", _NTZ),
    ("status", _STR), ("gps_verified", _BOOL), ("auto_checked_out", _BOOL),
    ("created_at", _TS), ("updated_at", _TS), ("campus_id", _LONG))

STRIKES = _schema(
    ("id", _LONG), ("teacher_id", _LONG), ("attendance_log_id", _LONG),
    ("reason", _STR), ("created_at", _TS))

LOCATION_REQUESTS = _schema(
    ("seq", _LONG), ("received_at", _TS), ("content_type", _STR), ("body", _STR))

REGISTRATION_REQUESTS = _schema(
    ("seq", _LONG), ("received_at", _TS), ("content_type", _STR), ("body", _STR))

LOGIN_ATTEMPTS = _schema(
    ("attempt_id", _LONG), ("attempted_at", _TS), ("phone", _STR),
    ("password", _STR), ("credential_ok", _BOOL))

STAFF_CHANGES = _schema(
    ("change_id", _LONG), ("teacher_id", _LONG), ("changed_at", _TS), ("action", _STR),
    ("full_name", _STR), ("position", _STR), ("campus_id", _LONG), ("phone", _STR))

CAMPUS_UPDATES = _schema(
    ("seq", _LONG), ("changed_at", _TS), ("campus_id", _LONG), ("name", _STR),
    ("late_cutoff_sec", _INT), ("school_lat", _LAT), ("school_lng", _LNG),
    ("gps_radius_meters", _INT), ("shift_end_sec", _INT), ("qr_code", _STR))

# Daily logs as the closing job writes them.
CLOSED_LOGS = _schema(
    ("id", _LONG), ("teacher_id", _LONG), ("date", _DATE), ("campus_id", _LONG),
    ("check_in_at", _NTZ), ("check_out_at", _NTZ), ("status", _STR),
    ("gps_verified", _BOOL), ("auto_checked_out", _BOOL))

TABLE_SCHEMAS = {
    "campuses": CAMPUSES,
    "teachers": TEACHERS,
    "scans": SCANS,
    "attendance_logs": ATTENDANCE_LOGS,
    "strikes": STRIKES,
    "location_requests": LOCATION_REQUESTS,
    "registration_requests": REGISTRATION_REQUESTS,
    "login_attempts": LOGIN_ATTEMPTS,
    "staff_changes": STAFF_CHANGES,
    "campus_updates": CAMPUS_UPDATES,
}

# The four tables whose rules the database enforced.
STORED_TABLES = ("campuses", "teachers", "attendance_logs", "strikes")
