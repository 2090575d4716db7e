"""String rules of the sign-up and login forms as Spark expressions.

The forms run in a browser, so "whitespace" and "length" follow JavaScript:
``\\s`` there also covers the no-break space and other Unicode spaces, and
``String.length`` counts UTF-16 code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript's whitespace class (what \s and String.prototype.trim use):
# tab, LF, VT, FF, CR, space, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029,
# U+202F, U+205F, U+3000, U+FEFF.  Written as a Java regex character class.
JS_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r \\u00A0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000\\uFEFF]"
)

# Cambodian mobile number: +855 or 0, a non-zero digit, then 7 or 8 digits.
# \z anchors at the true end (Java's $ would also accept a final newline).
PHONE_PATTERN = "^(\\+855|0)[1-9][0-9]{7,8}\\z"

# Shortest password the sign-up form accepts, in UTF-16 code units.
MIN_PASSWORD_UNITS = 8


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_all_whitespace(c) -> Column:
    """Remove every JavaScript whitespace character (used on phones)."""
    return F.regexp_replace(_col(c), JS_WHITESPACE_CLASS, "")


def js_trim(c) -> Column:
    """JavaScript ``String.prototype.trim``."""
    cls = JS_WHITESPACE_CLASS
    return F.regexp_replace(_col(c), f"^{cls}+|{cls}+\\z", "")


def is_valid_phone(c) -> Column:
    """Phone format test; NULL input gives false."""
    return F.coalesce(_col(c).rlike(PHONE_PATTERN), F.lit(False))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``length``."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def is_blank(c) -> Column:
    """NULL or empty after a JavaScript trim."""
    c = _col(c)
    return c.isNull() | (js_trim(c) == "")


def strip_leading_bom(c) -> Column:
    """Drop one leading byte-order mark (U+FEFF)."""
    return F.regexp_replace(_col(c), "^\\uFEFF", "")


def media_type(content_type) -> Column:
    """Lower-cased media type without parameters (``; charset=...``)."""
    return F.trim(F.lower(F.split(_col(content_type), ";").getItem(0)))
