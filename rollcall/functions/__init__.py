"""Column expressions shared by the operators."""

from rollcall.functions.geo import (
    DEFAULT_RADIUS_M, EARTH_RADIUS_M, MAX_DISTANCE_M, both_finite, distance_meters,
    haversine_raw, inside_fence, is_finite)
from rollcall.functions.text import (
    JS_WHITESPACE_CLASS, PHONE_PATTERN, is_blank, is_valid_phone, js_trim,
    strip_all_whitespace, utf16_length)

__all__ = [
    "DEFAULT_RADIUS_M", "EARTH_RADIUS_M", "MAX_DISTANCE_M", "both_finite",
    "distance_meters", "haversine_raw", "inside_fence", "is_finite",
    "JS_WHITESPACE_CLASS", "PHONE_PATTERN", "is_blank", "is_valid_phone", "js_trim",
    "strip_all_whitespace", "utf16_length",
]
