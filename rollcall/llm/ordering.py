"""Positions in a sorted table of any size."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window, functions as F

from rollcall.llm.storage import written


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str = "position") -> DataFrame:
    """``rows`` with their place in ``order`` within ``group``, from 0, and the ``size`` of the group.

    The rows are sorted into ranges and stored; a range is numbered on its own
    and shifted by the rows of its group in the ranges before it, so a group
    that holds most of the table is numbered by many tasks.  Nulls come first.
    ``rows`` is read twice and should be a stored table; rows equal in
    ``order`` may swap places.
    """
    stored = written(rows.repartitionByRange(*group, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    keys = [*group, "_part"]
    whole = Window.partitionBy(*group)
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = stored.groupBy(*keys).agg(F.count("*").alias("_n"))
    offsets = counts.select(*[F.col(k).alias(f"_of_{k}") for k in keys],
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
                            F.sum("_n").over(whole).alias("size"))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys])
    within = Window.partitionBy(*keys).orderBy(*order)
    return (stored.withColumn("_row", F.row_number().over(within)).join(offsets, same)
            .select(*rows.columns, (F.col("_before") + F.col("_row") - 1).alias(name), "size"))
