"""Intermediate tables in the folder that ``spark.checkpoint.dir`` names.

A table written there can be read again by every executor, so the loss of one
never repeats the work before it.  It is deleted when the application that
wrote it ends.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame

from rollcall.session import checkpoint_root


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table of its own and return that table."""
    spark = df.sparkSession
    path = posixpath.join(checkpoint_root(spark), "rollcall", "steps", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    made = spark._jvm.org.apache.hadoop.fs.Path(path)
    made.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(made)
    return spark.read.schema(df.schema).parquet(path)
