"""Shared pieces of the reference SQL kept beside the jobs.

The reference SQL states, in plain SQL over the tables as views, what a job
returns.  The tests run it in DuckDB and compare it with the Spark job, so
a misreading of a rule would have to be made twice, in two languages, to
pass.  These helpers build the repeated expressions of that SQL.
"""

from __future__ import annotations

# JavaScript whitespace as an RE2 character class (DuckDB's regex engine).
JS_WHITESPACE_RE2 = (r"[\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}"
                     r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}]")
# Phone format, matched against the whole text.
PHONE_RE2 = r"(\+855|0)[1-9][0-9]{7,8}"


def finite(*cols: str) -> str:
    return " AND ".join(f"coalesce(isfinite({c}), false)" for c in cols)


def distance(lat1: str, lng1: str, lat2: str, lng2: str) -> str:
    """Haversine metres, ``a`` capped at 1, rounded half up, as BIGINT."""
    a = (f"(pow(sin(radians(({lat2}) - ({lat1})) / 2), 2) + cos(radians({lat1})) * "
         f"cos(radians({lat2})) * pow(sin(radians(({lng2}) - ({lng1})) / 2), 2))")
    capped = f"(CASE WHEN {a} > 1 THEN 1.0 ELSE {a} END)"
    return f"CAST(round(6371000 * 2 * atan2(sqrt({capped}), sqrt(1 - {capped}))) AS BIGINT)"


def strip_ws(col: str) -> str:
    return f"regexp_replace({col}, '{JS_WHITESPACE_RE2}', '', 'g')"


def phone_ok(col: str) -> str:
    return f"coalesce(regexp_full_match({col}, '{PHONE_RE2}'), false)"


def default_campus(col: str) -> str:
    return f"(CASE WHEN {col} IS NULL OR {col} = 0 THEN 1 ELSE {col} END)"


def seconds_of_day(col: str) -> str:
    return f"(hour({col}) * 3600 + minute({col}) * 60 + CAST(floor(second({col})) AS INTEGER))"


def local_date(instant: str, offset_s: int = 25200) -> str:
    """Calendar date of an instant in UTC+offset, independent of the session zone."""
    return (f"(DATE '1970-01-01' + CAST(floor((epoch_us({instant}) + {offset_s * 1000000}) "
            f"/ 86400000000) AS INTEGER))")


def week_start(col: str) -> str:
    return f"CAST(date_trunc('week', {col}) AS DATE)"


def month_start(col: str) -> str:
    return f"CAST(date_trunc('month', {col}) AS DATE)"


def first_log_per_day(cols: str = "*") -> str:
    """Daily logs with a teacher-day stored twice kept once, by lowest id."""
    return (f"(SELECT {cols} FROM attendance_logs QUALIFY row_number() OVER "
            f"(PARTITION BY teacher_id, date ORDER BY id) = 1)")
