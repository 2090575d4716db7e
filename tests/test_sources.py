"""Strict readers: declared schemas, refusal of files that differ."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rollcall.sources.schemas import TABLE_SCHEMAS
from rollcall.sources.tables import SchemaMismatch, load_report, read_table


def test_declared_schema_is_used(spark, small_dir):
    for name, schema in TABLE_SCHEMAS.items():
        df = read_table(spark, small_dir, name)
        assert [(f.name, f.dataType) for f in df.schema.fields] == \
            [(f.name, f.dataType) for f in schema.fields]


def test_wrong_type_or_missing_column_is_refused(spark, small_dir, tmp_path):
    scans = read_table(spark, small_dir, "scans")
    bad_type = scans.withColumn("lat", F.col("lat").cast("string"))
    bad_type.write.parquet(os.path.join(tmp_path, "scans.parquet"))
    with pytest.raises(SchemaMismatch, match="lat"):
        read_table(spark, str(tmp_path), "scans")
    missing = read_table(spark, small_dir, "campuses").drop("qr_code")
    missing.write.parquet(os.path.join(tmp_path, "campuses.parquet"))
    with pytest.raises(SchemaMismatch, match="qr_code"):
        read_table(spark, str(tmp_path), "campuses")


def test_load_report_counts_every_row(spark, odd_dir):
    got = {r["table_name"]: (r["rows"], r["columns"]) for r in load_report(spark, odd_dir).collect()}
    for name, schema in TABLE_SCHEMAS.items():
        df = spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet"))
        assert got[name] == (df.count(), len(schema.fields))
