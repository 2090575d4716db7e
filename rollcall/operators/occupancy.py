"""Who is on site: presence per campus over the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.functions.timeutil import ntz_from_micros, ntz_micros

SLOT_MINUTES = 15


def campus_occupancy(logs: DataFrame, slot_minutes: int = SLOT_MINUTES) -> DataFrame:
    """Number of stays that cover each slot start, per campus; empty slots are left out.

    A stay runs from its check-in to its check-out, or to the end of its day
    while it is open.  It enters as one arrival and one departure, so the rows
    to sort are the slots with a change and not the stays times their slots.
    """
    slot = slot_minutes * 60 * 1000000

    def first_slot(moment: Column) -> Column:
        return F.ceil(ntz_micros(moment) / F.lit(slot)).cast("bigint")

    end = F.coalesce(F.col("check_out_at"), F.date_add("date", 1).cast("timestamp_ntz"))
    stays = logs.where("check_in_at is not null").select(
        "campus_id", first_slot(F.col("check_in_at")).alias("a"), first_slot(end).alias("b")).where("a < b")
    steps = stays.select("campus_id", F.explode(F.array(
        F.struct(F.col("a").alias("slot"), F.lit(1).alias("step")),
        F.struct(F.col("b").alias("slot"), F.lit(-1).alias("step")))).alias("e"))
    changes = steps.groupBy("campus_id", F.col("e.slot").alias("slot")).agg(F.sum("e.step").alias("step"))
    along = Window.partitionBy("campus_id").orderBy("slot")
    level = F.sum("step").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = changes.select("campus_id", "slot", level.alias("on_site"), F.lead("slot").over(along).alias("next")).where("on_site > 0")
    return runs.select("campus_id", F.explode(F.sequence("slot", F.col("next") - 1)).alias("s"), "on_site").select(
        "campus_id", ntz_from_micros(F.col("s") * slot).alias("slot_start"), "on_site")
