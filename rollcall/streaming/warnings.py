"""Warnings for teachers who forgot to check out, sent while they still can.

The first check-in and the last check-out of a teacher-day wait in the stream's
state until one hour after the shift end.  A timer then sends the warnings of
all teachers who have not checked out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rollcall.functions.timeutil import at_seconds, ntz_from_micros, ntz_micros, truncate_to_second, wall_clock_to_instant
from rollcall.operators import attendance as att
from rollcall.sources.tables import read_table
from rollcall.streaming.jobs import append_to_table, read_stream

WARN_AFTER_SHIFT_S = 3600

#: Teachers of one day and due time wait in so many groups.
GROUPS = 32
#: What a scan leaves behind; times in micro-seconds of the wall clock.
SCAN = ["teacher_id", "is_in", "at", "scan_id", "campus_id"]
OUTPUT = "teacher_id long, date date, campus_id long, in_at long, warn_at long"


def first_in_last_out(scans: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame]:
    """The first check-in and the last check-out of every teacher."""
    arrived = scans["is_in"] == 1
    return (scans[arrived].sort_values(["at", "scan_id"]).drop_duplicates("teacher_id"),
            scans[~arrived].sort_values("at").drop_duplicates("teacher_id", keep="last"))


def follow_days(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the days of a group of teachers up to date, and settle them once their timer is due."""
    date, warn_at, _ = key
    held = np.frombuffer(state.get[0] if state.exists else b"", np.int64).reshape(-1, len(SCAN))
    held = pd.DataFrame(held, columns=SCAN)
    if state.hasTimedOut:
        state.remove()
        first, last = first_in_last_out(held)
        left_at = first["teacher_id"].map(last.set_index("teacher_id")["at"])
        waiting = first[~(left_at >= first["at"])]
        yield pd.DataFrame({"teacher_id": waiting["teacher_id"], "date": date, "campus_id": waiting["campus_id"],
                            "in_at": waiting["at"], "warn_at": warn_at})
        return
    for scans in batches:
        held = pd.concat(first_in_last_out(pd.concat([held, scans[SCAN].astype("int64")])))
    state.update((held.to_numpy(np.int64).tobytes(),))
    state.setTimeoutTimestamp(int(warn_at) // 1000)


def open_log_warnings(scans: DataFrame, teachers: DataFrame, campuses: DataFrame) -> DataFrame:
    """One warning per teacher-day without a check-out an hour after the shift end.

    ``scans`` is a stream in order of ``received_at``.  What arrives after the
    warning is due neither raises nor withdraws it.  Copies of a scan change
    nothing, so they need no state of their own.
    """
    verdicts = att.scan_verdicts(scans.withWatermark("received_at", "0 seconds"), teachers, campuses, dedupe=False,
                                 keep=("received_at",))
    date = F.to_date("ts")
    warn_at = wall_clock_to_instant(at_seconds(date, F.col("c_shift_end") + WARN_AFTER_SHIFT_S))
    in_time = (verdicts.where(F.col("reason").isNull() & (F.col("received_at") <= warn_at) & F.col("kind").isin("in", "out"))
               .select("received_at", date.alias("date"), F.unix_micros(warn_at).alias("warn_at"),
                       F.pmod(F.xxhash64("teacher_id"), F.lit(GROUPS)).alias("group"), "teacher_id",
                       (F.col("kind") == "in").cast("long").alias("is_in"), ntz_micros("ts").alias("at"), "scan_id",
                       F.col("teacher_campus_id").alias("campus_id")))
    due = in_time.groupBy("date", "warn_at", "group").applyInPandasWithState(
        follow_days, OUTPUT, "scans binary", "append", GroupStateTimeout.EventTimeTimeout)
    return due.select("teacher_id", "date", "campus_id", truncate_to_second(ntz_from_micros("in_at")).alias("check_in_at"),
                      F.timestamp_micros("warn_at").alias("warn_at"))


def stream_open_log_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each warning to a table once it is due; a restart neither loses nor repeats one."""
    warnings = open_log_warnings(read_stream(spark, data_dir, "scans"), read_table(spark, data_dir, "teachers"),
                                 read_table(spark, data_dir, "campuses"))
    return append_to_table(warnings, data_dir, "open_log_warnings")
