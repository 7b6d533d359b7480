"""Sessionize button presses to detect bursts of activity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lag

from platewise.functions.time import seconds_between, time_slot
from platewise.operators.skew import HotKeys, lookup_join, reduce_per_key
from platewise.sources.scratch import ScratchSpace

PRESS_COLUMNS = ("user_id", "id", "created_at")


def find_bursts(
    presses: DataFrame, gap_seconds: int, min_presses: int, scratch: ScratchSpace
) -> DataFrame:
    """Find user sessions with at least ``min_presses`` distinct presses.

    Consecutive presses in a session are at most ``gap_seconds`` apart. Only sessions containing an
    ``is_new`` press are returned. The result must be consumed before ``scratch`` is closed.

    Presses are bucketed into time slots of ``gap_seconds``, so all presses in a slot belong to the
    same session and can be pre-aggregated. Sessionization then runs on slots, whose count is
    bounded by the time span even for the most active user. Deduplication happens last, on the few
    sessions that have enough rows.
    """
    bucketed = presses.withColumn("slot", time_slot("created_at", gap_seconds))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    session_window = Window.partitionBy("user_id", "run")

    def find_candidate_slots(df: DataFrame) -> DataFrame:
        return (
            df.groupBy("user_id", "slot")
            .agg(
                F.min("created_at").alias("first_at"),
                F.max("created_at").alias("last_at"),
                count("*").alias("slot_rows"),
                bool_or("is_new").alias("slot_is_new"),
            )
            .withColumn(
                "pause", seconds_between(lag("last_at").over(user_window), "first_at")
            )
            .withColumn("run", count_if(col("pause") > gap_seconds).over(user_window))
            .withColumns(
                {
                    "started_at": F.min("first_at").over(session_window),
                    "run_rows": F.sum("slot_rows").over(session_window),
                    "run_is_new": bool_or("slot_is_new").over(session_window),
                }
            )
            .filter(col("run_is_new") & (col("run_rows") >= min_presses))
            .select("user_id", "slot", "started_at")
        )

    hot_users = HotKeys(presses, ["user_id"])
    slots = scratch.materialize(
        reduce_per_key(bucketed, hot_users, find_candidate_slots)
    )
    return (
        lookup_join(bucketed, slots, ["user_id", "slot"])
        .select(*PRESS_COLUMNS, "started_at")
        .distinct()
        .groupBy("user_id", "started_at")
        .agg(
            F.max("created_at").alias("ended_at"),
            count("*").alias("presses"),
            count_distinct("id").alias("review_count"),
        )
        .filter(col("presses") >= min_presses)
    )
