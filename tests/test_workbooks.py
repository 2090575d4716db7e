"""Payroll workbooks: what is written is read back, and only a finished run shows."""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.etree import ElementTree

import pytest
from pyspark.sql import functions as F

from rollcall.operators.reports import month_end_report
from rollcall.sources.workbooks import column_name, read_workbooks, write_workbooks

MARCH, APRIL = dt.date(2026, 3, 1), dt.date(2026, 4, 1)
SCHEMA = "month date, campus_id long, teacher_id long, name string, share double, review boolean"
# Invented names with everything a sheet could change.
NAMES = ["=1+1", "  padded  ", "Søk \"&<>\" é", "", None, "tab\tline\nreturn\r", "\x01 and _x0041_", "0012", "漢字 😀", "+855"]


def rows_of(spark, path, schema, months=(MARCH, APRIL)):
    return sorted(map(tuple, read_workbooks(spark, path, schema, list(months)).collect()), key=str)


def test_rows_come_back_as_written(spark, tmp_path):
    rows = [(m, c, 10 ** 10 + i, name, i / 3, i % 2 == 0) for m in (MARCH, APRIL) for c in (1, 2, None) for i, name in enumerate(NAMES)]
    report = spark.createDataFrame(rows, SCHEMA)
    write_workbooks(report, str(tmp_path), "month", "campus_id", "teacher_id")
    assert rows_of(spark, str(tmp_path), report.schema) == sorted(rows, key=str)
    assert {f.relative_to(tmp_path).as_posix() for f in tmp_path.rglob("*.xlsx")} == {
        f"{m}/campus_id-{c}.xlsx" for m in ("2026-03", "2026-04") for c in (1, 2, None)}
    with zipfile.ZipFile(tmp_path / "2026-03" / "campus_id-1.xlsx") as book:
        sheet = {name: ElementTree.fromstring(book.read(name)) for name in book.namelist()}["xl/worksheets/sheet1.xml"]
    assert not [e for e in sheet.iter() if e.tag.endswith("}f")]  # no formula


def test_a_rerun_replaces_its_months_and_a_failed_run_nothing(spark, tmp_path):
    first = spark.createDataFrame([(MARCH, 1, 7, "a", 0.5, True), (APRIL, 1, 7, "a", 0.5, True)], SCHEMA)
    write_workbooks(first, str(tmp_path), "month", "campus_id", "teacher_id")
    moved = first.where(F.col("month") == F.lit(MARCH)).withColumn("campus_id", F.lit(2).cast("long"))
    write_workbooks(moved, str(tmp_path), "month", "campus_id", "teacher_id")
    want = [(MARCH, 2, 7, "a", 0.5, True), (APRIL, 1, 7, "a", 0.5, True)]
    assert rows_of(spark, str(tmp_path), first.schema) == want
    broken = first.withColumn("name", F.when(F.col("month") == F.lit(APRIL), F.raise_error(F.lit("made to fail"))).otherwise("b"))
    with pytest.raises(Exception, match="made to fail"):
        write_workbooks(broken, str(tmp_path), "month", "campus_id", "teacher_id")
    assert rows_of(spark, str(tmp_path), first.schema) == want
    assert sorted(f.name for f in tmp_path.iterdir() if f.is_dir()) == ["2026-03", "2026-04"]


def test_column_names():
    assert [column_name(i) for i in (0, 25, 26, 701, 702)] == ["A", "Z", "AA", "ZZ", "AAA"]


def test_strikes_add_up_over_the_months(spark):
    at = dt.datetime(2026, 3, 2, 8)
    days = [(1, dt.date(2026, 3, d), "Late", True, at, at.replace(hour=10)) for d in (2, 3)] + [
        (1, dt.date(2026, 4, 1), "On-Time", True, None, None), (2, dt.date(2026, 4, 1), "Absent", False, None, None)]
    days = spark.createDataFrame(days, "teacher_id long, date date, status string, auto_checked_out boolean,"
                                       "check_in_at timestamp_ntz, check_out_at timestamp_ntz")
    teachers = spark.createDataFrame([(1, " A ", "T", 5), (2, "=B", "T", 6), (3, "C", "T", 6)],
                                     "id long, full_name string, position string, campus_id long")
    report = month_end_report(days, teachers, spark.createDataFrame([(5, "Site")], "id long, name string"),
                              spark.createDataFrame([(1, 0), (2, 4)], "teacher_id long, total_strikes long"), 3)
    assert sorted(tuple(r) for r in report.drop("position").collect()) == [
        (MARCH, 5, "Site", 1, " A ", 0, 2, 0, 2, 14400, 2, False), (APRIL, 5, "Site", 1, " A ", 1, 0, 0, 1, 0, 3, True),
        (APRIL, 6, None, 2, "=B", 0, 0, 1, 0, 0, 4, True)]
