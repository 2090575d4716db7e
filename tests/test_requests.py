"""Request parsing, sign-ups and the admin feed against row-by-row Python."""

from __future__ import annotations

import pytest

import brute
from compare import canon
from rollcall.plans import staff

DIRS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("which", DIRS)
def test_registration_bodies_match_row_by_row_parse(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = [(r["seq"], *brute.parse_registration(r["content_type"], r["body"]))
            for r in brute.table(data_dir, "registration_requests")]
    got = [tuple(r) for r in staff.parse_registration_requests(spark, data_dir).collect()]
    assert canon(got) == canon(want)


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_onboarding_matches_one_request_at_a_time(spark, request, which):
    data_dir = request.getfixturevalue(which)
    requests = brute.table(data_dir, "registration_requests")
    teachers = brute.table(data_dir, "teachers")
    campus_ids = {c["id"] for c in brute.table(data_dir, "campuses")}
    want = brute.onboard(requests, teachers, campus_ids)
    got = {r["seq"]: (r["outcome"], r["teacher_id"])
           for r in staff.onboard_teachers(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_teacher_history_matches_one_change_at_a_time(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = brute.staff_history(brute.table(data_dir, "teachers"),
                               brute.table(data_dir, "staff_changes"))
    got = [tuple(r) for r in staff.teacher_history(spark, data_dir).collect()]
    assert canon(got) == canon(want)


def test_teacher_history_ends_in_current_state(spark, mid_dir):
    hist = staff.teacher_history(spark, mid_dir).filter("valid_to IS NULL").drop(
        "version", "valid_from", "valid_to").withColumnRenamed("teacher_id", "id")
    now = staff.apply_staff_changes(spark, mid_dir)
    assert canon([tuple(r) for r in hist.collect()]) == canon([tuple(r) for r in now.collect()])


@pytest.mark.parametrize("which", ["small_dir", "mid_dir", "odd_dir"])
def test_form_validation_matches_row_by_row(spark, request, which):
    data_dir = request.getfixturevalue(which)
    want = [(r["seq"], *brute.validate_registration(
        brute.parse_registration(r["content_type"], r["body"])))
        for r in brute.table(data_dir, "registration_requests")]
    got = [(r["seq"], r["full_name"], r["position"], r["campus_id"], r["phone"],
            list(r["errors"]), r["valid"])
           for r in staff.validate_registrations(spark, data_dir).collect()]
    assert canon(got) == canon(want)


def test_form_validation_edge_rows(spark):
    # Made-up sign-up rows: no-break spaces, astral characters, short passwords.
    rows = [(1, True, " Dara　", " Teacher ", 3, "012 345 678", "p\U0001F600ssw0r"),
            (2, True, " \t", "", None, "012-345-678", "1234567"),
            (3, False, None, None, None, None, None)]
    df = spark.createDataFrame(rows, "seq long, parse_ok boolean, full_name string, "
                                     "position string, campus_id long, phone string, password string")
    from rollcall.operators.staff import validate_registrations
    got = {r["seq"]: (r["full_name"], r["position"], r["phone"], list(r["errors"]), r["valid"])
           for r in validate_registrations(df).collect()}
    assert got[1] == ("Dara", "Teacher", "012345678", [], True)
    assert got[2] == ("", "", "012-345-678",
                      ["full_name", "position", "campus_id", "phone", "password"], False)
    assert got[3][3] == ["full_name", "position", "campus_id", "phone", "password"]
