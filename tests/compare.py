"""Row-set comparison of a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from rollcall.sources.schemas import TABLE_SCHEMAS


def duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 6):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    return v


def canon(rows, digits: int = 6):
    out = [tuple(norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 6) -> int:
    cols, ref = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert [c.lower() for c in cols] == [c.lower() for c in got_cols], (cols, got_cols)
    got = canon([tuple(r) for r in spark_df.collect()], digits)
    want = canon(ref, digits)
    if got != want:
        gs, ws = set(got), set(want)
        extra = [r for r in got if r not in ws][:5]
        missing = [r for r in want if r not in gs][:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} reference rows; "
                             f"only in Spark: {extra}; only in SQL: {missing}")
    return len(got)


def table(spark, name, *rows):
    """A stored table of hand-written rows; columns not given are null."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(row.get(c) for c in schema.fieldNames()) for row in rows], schema)
