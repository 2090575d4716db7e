"""Staff accounts: phone rules, form validation, sign-up and login audits.

Phones are compared after removing whitespace only, so the ``+855`` and
``0`` prefixes stay different accounts, as in the stored data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import (
    MIN_PASSWORD_UNITS, is_blank, is_valid_phone, js_trim, strip_all_whitespace,
    utf16_length)
from rollcall.functions.timeutil import utc_date
from rollcall.operators.common import assign_ids, broadcast_if_small

# Column length limits of the teacher table, in characters.
MAX_FULL_NAME = 255
MAX_POSITION = 100
MAX_PHONE = 20

CREATED = "created"
DUPLICATE_PHONE = "duplicate_phone"
CONSTRAINT_VIOLATION = "constraint_violation"
MALFORMED_BODY = "malformed_body"


def normalize_phones(teachers: DataFrame) -> DataFrame:
    """Stored phones without whitespace, and whether each fits the format."""
    phone = strip_all_whitespace("phone")
    return teachers.select("id", phone.alias("phone"), is_valid_phone(phone).alias("phone_valid"))


def validate_logins(attempts: DataFrame, keep: tuple = ()) -> DataFrame:
    """Login form checks: phone format and a non-empty password.

    The password itself never leaves this function.  ``keep`` names further
    columns of the attempts passed through.
    """
    phone = strip_all_whitespace("phone")
    phone_ok = is_valid_phone(phone)
    password_ok = F.coalesce(F.col("password") != "", F.lit(False))
    return attempts.select(
        "attempt_id", phone.alias("phone"), phone_ok.alias("phone_ok"),
        password_ok.alias("password_ok"), (phone_ok & password_ok).alias("valid"), *keep)


def phone_holders(teachers: DataFrame, *profile: str) -> DataFrame:
    """One row per whitespace-free phone: lowest holder id, its flag, holder count.

    ``profile`` names further columns of that holder.  An aggregation, so
    map-side combining keeps a phone held many times from landing whole in
    one task.
    """
    return (teachers.select(strip_all_whitespace("phone").alias("phone_key"), "id", "is_active",
                            *profile)
            .filter(F.col("phone_key").isNotNull())
            .groupBy("phone_key")
            .agg(F.min(F.struct("id", "is_active", *profile)).alias("_h"),
                 F.count(F.lit(1)).alias("holders"))
            .select("phone_key", F.col("_h.id").alias("holder_id"),
                    F.col("_h.is_active").alias("holder_active"), "holders",
                    *[F.col(f"_h.{c}").alias(c) for c in profile]))


def lookup_teachers_by_phone(attempts: DataFrame, teachers: DataFrame) -> DataFrame:
    """The account, active or not, holding each login attempt's phone."""
    holders = phone_holders(teachers)
    a = attempts.select("attempt_id", strip_all_whitespace("phone").alias("phone_key"))
    d = a.join(holders, "phone_key", "left")
    return d.select("attempt_id", F.col("holder_id").alias("teacher_id"), "holder_active",
                    F.coalesce(F.col("holders"), F.lit(0)).cast("bigint").alias("holders"))


def audit_logins(attempts: DataFrame, teachers: DataFrame) -> DataFrame:
    """Answer of the login flow for every attempt, without passwords.

    Order: invalid_input, unknown_phone, inactive (whatever the password
    check said), bad_credentials, ok.  Profile columns only for ok.
    """
    checks = validate_logins(attempts, keep=("attempted_at", "credential_ok"))
    holders = phone_holders(teachers, "full_name", "position", "campus_id")
    d = checks.join(holders, checks.phone == holders.phone_key, "left")
    outcome = (F.when(~F.col("valid"), F.lit("invalid_input"))
               .when(F.col("holder_id").isNull(), F.lit("unknown_phone"))
               .when(~F.col("holder_active"), F.lit("inactive"))
               .when(~F.col("credential_ok"), F.lit("bad_credentials"))
               .otherwise(F.lit("ok")))
    d = d.withColumn("outcome", outcome)
    ok = F.col("outcome") == "ok"
    return d.select(
        "attempt_id", "attempted_at", "outcome",
        F.when(F.col("outcome") != "invalid_input", F.col("holder_id")).alias("teacher_id"),
        F.when(ok, F.col("full_name")).alias("full_name"),
        F.when(ok, F.col("position")).alias("role"),
        F.when(ok, F.col("campus_id")).alias("campus_id"))


def validate_registrations(parsed: DataFrame) -> DataFrame:
    """Every sign-up field the form would reject, in form order.

    The confirmation field is taken equal to the password.  Rows that could
    not be parsed fail all five checks.  No password is returned.
    """
    bad = ~F.col("parse_ok")

    def err(name: str, cond: Column) -> Column:
        return F.when(bad | cond, F.lit(name))

    errors = F.array_compact(F.array(
        err("full_name", is_blank("full_name")),
        err("position", is_blank("position")),
        err("campus_id", F.col("campus_id").isNull()),
        err("phone", ~is_valid_phone(strip_all_whitespace("phone"))),
        err("password", F.col("password").isNull()
            | (utf16_length("password") < MIN_PASSWORD_UNITS)),
    ))
    return parsed.select(
        "seq", js_trim("full_name").alias("full_name"), js_trim("position").alias("position"),
        "campus_id", strip_all_whitespace("phone").alias("phone"),
        errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def decide_signups(parsed: DataFrame, teachers: DataFrame, campuses: DataFrame,
                   last_id: int | None = None) -> DataFrame:
    """Outcome and new id of every sign-up request, handled in ``seq`` order.

    The sequential rule needs no loop: a request is *storable* when it
    parses and meets the table constraints.  Per phone, the first storable
    request (by seq) with no existing holder is created; any later request
    with that phone is a duplicate; an earlier one keeps its own error.  A
    failed request reserves nothing.  New ids follow ``seq`` above the
    current maximum.  The rows keep the request fields for the new account.

    With ``last_id``, the highest id in use, ``teachers`` need only hold the
    accounts whose phones are asked for.
    """
    campus_ids = broadcast_if_small(campuses.select(F.col("id").alias("_campus")))
    taken = teachers.select(strip_all_whitespace("phone").alias("phone_key")).distinct() \
        .withColumn("_taken", F.lit(True))
    d = (parsed.withColumn("phone_key", strip_all_whitespace("phone"))
         .join(campus_ids, F.col("campus_id") == F.col("_campus"), "left")
         .join(taken, "phone_key", "left"))
    storable = (F.col("parse_ok") & F.col("_campus").isNotNull()
                & F.col("full_name").isNotNull() & F.col("position").isNotNull()
                & F.col("phone").isNotNull() & F.col("password").isNotNull()
                & (F.char_length("full_name") <= MAX_FULL_NAME)
                & (F.char_length("position") <= MAX_POSITION)
                & (F.char_length("phone") <= MAX_PHONE))
    d = d.withColumn("_storable", F.coalesce(storable, F.lit(False)))
    winners = (d.filter(F.col("_storable") & F.col("_taken").isNull())
               .groupBy("phone_key").agg(F.min("seq").alias("_win_seq")))
    d = d.join(winners, "phone_key", "left")
    outcome = (F.when(~F.col("parse_ok"), F.lit(MALFORMED_BODY))
               .when(F.col("_taken").isNotNull(), F.lit(DUPLICATE_PHONE))
               .when(F.col("_win_seq").isNotNull() & (F.col("seq") > F.col("_win_seq")),
                     F.lit(DUPLICATE_PHONE))
               .when(F.col("seq") == F.col("_win_seq"), F.lit(CREATED))
               .otherwise(F.lit(CONSTRAINT_VIOLATION)))
    d = d.withColumn("outcome", outcome).drop("password", "_campus", "_taken", "_storable",
                                              "_win_seq", "phone_key")
    start = highest_id(teachers) if last_id is None else last_id
    created = assign_ids(d.filter(F.col("outcome") == CREATED),
                         F.lit(start).cast("bigint"),
                         F.floor(F.col("seq") / F.lit(1 << 20)), ["seq"], "teacher_id")
    others = d.filter(F.col("outcome") != CREATED) \
        .withColumn("teacher_id", F.lit(None).cast("bigint"))
    return created.unionByName(others)


def highest_id(teachers: DataFrame) -> int:
    return int(teachers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).first()["m"])


def signup_outcomes(decided: DataFrame) -> DataFrame:
    return decided.select("seq", "outcome", "teacher_id")


def new_accounts(decided: DataFrame) -> DataFrame:
    """Teacher rows for created requests, with the schema defaults (no password)."""
    created = decided.filter(F.col("outcome") == CREATED)
    return created.select(
        F.col("teacher_id").alias("id"), "full_name", "position", "campus_id", "phone",
        F.lit(None).cast("string").alias("password_hash"),
        F.lit(None).cast("string").alias("telegram_id"),
        F.lit(0).alias("strike_count"), F.lit(True).alias("is_active"),
        (F.col("received_at") if "received_at" in decided.columns
         else F.lit(None).cast("timestamp")).alias("created_at"))


def onboard_teachers(parsed: DataFrame, teachers: DataFrame, campuses: DataFrame,
                     last_id: int | None = None):
    """``(outcomes, new_teachers)`` of the sign-up requests; see :func:`decide_signups`."""
    decided = decide_signups(parsed, teachers, campuses, last_id)
    return signup_outcomes(decided), new_accounts(decided)


def registration_outcomes_daily(requests: DataFrame, outcomes: DataFrame,
                                checks: DataFrame) -> DataFrame:
    """Sign-up funnel per UTC day: requests, outcomes and top form failures."""
    d = (requests.select("seq", utc_date("received_at").alias("day"))
         .join(outcomes.select("seq", "outcome"), "seq", "left")
         .join(checks.select("seq", "errors"), "seq", "left"))

    def n_outcome(name: str) -> Column:
        return F.count_if(F.col("outcome") == name).alias(name)

    return d.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        n_outcome(CREATED), n_outcome(DUPLICATE_PHONE), n_outcome(CONSTRAINT_VIOLATION),
        n_outcome(MALFORMED_BODY),
        F.count_if(F.array_contains("errors", "phone")).alias("invalid_phone"),
        F.count_if(F.array_contains("errors", "password")).alias("short_password"))
