"""Strict table readers.

A table is a Parquet file or folder ``<data_dir>/<name>.parquet``.  Readers
apply the declared schema and refuse a file whose columns or types differ,
instead of silently filling missing columns with NULL.
"""

from __future__ import annotations

import posixpath
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rollcall.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not have its declared columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return posixpath.join(data_dir, f"{name}.parquet")


def _shape(schema: T.StructType) -> list:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(found: T.StructType, declared: T.StructType, name: str) -> None:
    """Raise :class:`SchemaMismatch` unless names, order aside, and types agree."""
    have = dict(_shape(found))
    problems = []
    for col, typ in _shape(declared):
        if col not in have:
            problems.append(f"missing column {col}")
        elif have[col] != typ:
            problems.append(f"column {col} is {have[col]}, declared {typ}")
    extra = sorted(set(have) - {c for c, _ in _shape(declared)})
    if extra:
        problems.append(f"undeclared columns {extra}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` with its declared schema after checking the file's.

    The check reads only Parquet footers.  The returned DataFrame scans lazily,
    so column pruning and filter push-down still reach the files.
    """
    schema = schema or TABLE_SCHEMAS[name]
    path = table_path(data_dir, name)
    check_schema(spark.read.parquet(path).schema, schema, name)
    return spark.read.schema(schema).parquet(path)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def load_report(spark: SparkSession, data_dir: str, names=None) -> DataFrame:
    """One row per table: its name, row count (copies included), column count.

    All tables are checked first, so one mismatching file fails the job
    before any data is scanned.  The counts run as a single Spark job.
    """
    names = list(names or TABLE_SCHEMAS)
    frames = [read_table(spark, data_dir, n) for n in names]
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), F.col("rows").cast("bigint"),
                     F.lit(len(df.columns)).cast("int").alias("columns"))
             for n, df in zip(names, frames)]
    return reduce(DataFrame.unionByName, parts)
