"""Time arithmetic that does not depend on the session time zone.

Scan times and daily-log times are campus wall-clock values
(``timestamp_ntz``, UTC+7); audit and arrival times are instants
(``timestamp``).  Every conversion here works on epoch micro-seconds so the
result is the same whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Campus wall clock offset from UTC, in seconds (Cambodia, UTC+7, no DST).
WALL_CLOCK_OFFSET_S = 7 * 3600

_NTZ_EPOCH = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_micros(c) -> Column:
    """Micro-seconds since 1970-01-01 00:00 of a ``timestamp_ntz`` value."""
    return F.timestamp_diff("MICROSECOND", F.expr(_NTZ_EPOCH), _col(c))


def ntz_from_micros(micros) -> Column:
    """``timestamp_ntz`` from micro-seconds since 1970-01-01 00:00."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_NTZ_EPOCH))


def truncate_to_second(c) -> Column:
    """Drop the fraction of a second of a ``timestamp_ntz`` value."""
    m = ntz_micros(c)
    return ntz_from_micros(m - F.pmod(m, F.lit(1000000)))


def seconds_of_day(c) -> Column:
    """Whole seconds since midnight of a wall-clock value, fraction dropped."""
    c = _col(c)
    return F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def at_seconds(date_col, seconds) -> Column:
    """``timestamp_ntz`` of ``date`` at ``seconds`` after midnight."""
    return F.timestamp_add("SECOND", _col(seconds),
                          _col(date_col).cast("timestamp_ntz"))


def wall_clock_to_instant(c, offset_s: int = WALL_CLOCK_OFFSET_S) -> Column:
    """Read a wall-clock ``timestamp_ntz`` in UTC+offset as an instant."""
    return F.timestamp_micros(ntz_micros(c) - F.lit(offset_s * 1000000))


def ntz_as_utc_instant(c) -> Column:
    """Relabel a wall-clock value as the instant with the same UTC reading.

    Used for event-time windows and watermarks on wall-clock columns: the
    day boundaries of the result match the wall clock's midnights.
    """
    return F.timestamp_micros(ntz_micros(c))


def local_date(instant, offset_s: int = WALL_CLOCK_OFFSET_S) -> Column:
    """Calendar date of an instant in UTC+offset."""
    secs = F.unix_micros(_col(instant)) / F.lit(1000000) + F.lit(offset_s)
    return F.date_from_unix_date(F.floor(secs / 86400).cast("int"))


def utc_date(instant) -> Column:
    return local_date(instant, 0)


def week_start(date_col) -> Column:
    """Monday on or before the date."""
    return F.date_sub(_col(date_col), F.weekday(_col(date_col)))


def month_start(date_col) -> Column:
    return F.trunc(_col(date_col), "month")


def is_weekday(date_col) -> Column:
    """Monday to Friday."""
    return F.weekday(_col(date_col)) < 5


def workday_index(date_col) -> Column:
    """Consecutive number of Monday-to-Friday days; Friday is followed by Monday.

    Counts weekdays from Monday 1970-01-05 (unix day 4); only meaningful for
    weekdays.
    """
    d = F.unix_date(_col(date_col)) - F.lit(4)
    return F.floor(d / 7) * 5 + F.pmod(d, F.lit(7))


def utc_instant(text: str) -> Column:
    """Instant literal for a UTC wall-clock text such as ``2026-06-01 00:00:00``."""
    return F.expr(f"timestamp'{text} UTC'")


def wall_clock(text: str) -> Column:
    """``timestamp_ntz`` literal for a campus wall-clock text."""
    return F.expr(f"timestamp_ntz'{text}'")
