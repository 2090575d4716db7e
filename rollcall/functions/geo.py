"""Great-circle distance and geofence expressions.

All functions return Spark ``Column`` expressions, so they run inside
whole-stage code generation with no Python in the data path.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used by the geofence rule.
EARTH_RADIUS_M = 6371000.0
# Fence radius used when a campus has none.
DEFAULT_RADIUS_M = 50
# Largest possible rounded distance: half the circumference.
MAX_DISTANCE_M = 20015087

_INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c) -> Column:
    """True when the value is a number that is neither NaN nor infinite."""
    c = _col(c)
    return (c.isNotNull() & ~F.isnan(c) & (c != F.lit(_INF)) & (c != F.lit(-_INF)))


def both_finite(lat, lng) -> Column:
    return is_finite(lat) & is_finite(lng)


def _rad(c: Column) -> Column:
    return c * F.lit(math.pi) / F.lit(180.0)


def haversine_raw(lat1, lng1, lat2, lng2) -> Column:
    """Unrounded haversine distance in metres, as a double.

    ``a`` is capped at 1: rounding can push it just above 1 for antipodal
    points, which would otherwise give NaN.  The cap uses ``when`` rather than
    ``least`` so that a NULL input stays NULL.
    """
    lat1, lng1, lat2, lng2 = (_col(x).cast("double") for x in (lat1, lng1, lat2, lng2))
    dlat = _rad(lat2 - lat1)
    dlng = _rad(lng2 - lng1)
    s_lat = F.sin(dlat / 2)
    s_lng = F.sin(dlng / 2)
    a = s_lat * s_lat + F.cos(_rad(lat1)) * F.cos(_rad(lat2)) * s_lng * s_lng
    a = F.when(a > 1, F.lit(1.0)).otherwise(a)
    return F.lit(EARTH_RADIUS_M) * 2 * F.atan2(F.sqrt(a), F.sqrt(1 - a))


def distance_meters(lat1, lng1, lat2, lng2) -> Column:
    """Haversine distance rounded to whole metres (halves round up), bigint.

    NULL when any coordinate is NULL, NaN or infinite.
    """
    ok = both_finite(lat1, lng1) & both_finite(lat2, lng2)
    return F.when(ok, F.round(haversine_raw(lat1, lng1, lat2, lng2), 0).cast("bigint"))


def inside_fence(distance, radius) -> Column:
    """Inclusive fence test on the rounded distance; NULL distance gives NULL."""
    radius = F.coalesce(_col(radius), F.lit(DEFAULT_RADIUS_M))
    d = _col(distance)
    return F.when(d.isNotNull(), d <= radius)


def local_xy(lat, lng, lat0, lng0):
    """Equirectangular projection in metres around (lat0, lng0).

    Accurate to well under a centimetre within a few kilometres of the
    origin; used for iterative estimates inside a campus neighbourhood.
    """
    lat, lng, lat0, lng0 = (_col(x).cast("double") for x in (lat, lng, lat0, lng0))
    x = _rad(lng - lng0) * F.cos(_rad(lat0)) * F.lit(EARTH_RADIUS_M)
    y = _rad(lat - lat0) * F.lit(EARTH_RADIUS_M)
    return x, y


def from_local_xy(x, y, lat0, lng0):
    """Inverse of :func:`local_xy`."""
    x, y, lat0, lng0 = (_col(c).cast("double") for c in (x, y, lat0, lng0))
    lat = lat0 + y / F.lit(EARTH_RADIUS_M) * F.lit(180.0 / math.pi)
    lng = lng0 + x / (F.lit(EARTH_RADIUS_M) * F.cos(_rad(lat0))) * F.lit(180.0 / math.pi)
    return lat, lng
