"""Streaming detection of bursts of reaction button presses per user."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit, make_dt_interval
from pyspark.sql.streaming import StreamingQuery

from platewise.operators.reviews import filter_valid_reviews
from platewise.operators.sessions import PRESS_COLUMNS, find_bursts
from platewise.operators.sizing import prefilter_by_keys
from platewise.operators.skew import lookup_join
from platewise.sources.inputs import stream_input
from platewise.sources.scratch import ScratchSpace, resolve_output_dir
from platewise.sources.tables import Batch, StoredTable
from platewise.streaming.feeds import (
    month_partition_expr,
    read_affected_partitions,
    start_feed,
)
from platewise.streaming.upserts import KeyedTable

_INTERVAL_COLUMNS = ("started_at", "ended_at")
_PRESSES_SCHEMA = "user_id long, id long, created_at timestamp_ntz"
_BURSTS_SCHEMA = """
    user_id long, started_at timestamp_ntz, ended_at timestamp_ntz, presses long, review_count long
"""


class ReactionBursts:
    """Detects sessions of at least ``min_presses`` presses with gaps of at most ``gap_seconds``.

    Each batch reads only the presses for its users and nearby time ranges, then upserts the bursts
    it started, extended or merged. Changing the thresholds requires a new ``out_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        gap_seconds: int = 300,
        min_presses: int = 10,
    ):
        self.gap_seconds = gap_seconds
        self.min_presses = min_presses
        self.presses = StoredTable.create(
            spark,
            f"{out_dir}/reaction_presses",
            _PRESSES_SCHEMA,
            partition_by=month_partition_expr("created_at"),
        )
        self.bursts = KeyedTable(
            spark,
            f"{out_dir}/reaction_bursts",
            _BURSTS_SCHEMA,
            ["user_id"],
            _drop_nested_bursts,
            gap_seconds=gap_seconds,
            min_presses=min_presses,
        )

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        presses_df = filter_valid_reviews(bronze_df).select(*PRESS_COLUMNS)
        return start_feed(presses_df, "bronze", self.presses, self._store, every)

    def _store(self, rows: DataFrame, batch: Batch) -> None:
        commit = self.presses.append(rows, batch)
        new_df = self.presses.read([commit])
        presses_df = new_df.withColumn("is_new", lit(True))
        if prior_commits := [
            c for c in self.presses.commits() if c.number < commit.number
        ]:
            ranges_df = self._spans_in_reach(new_df)
            candidates_df = read_affected_partitions(
                self.presses,
                "created_at",
                ranges_df,
                prior_commits,
                between=_INTERVAL_COLUMNS,
            )
            existing_df = prefilter_by_keys(candidates_df, new_df, ["user_id"])
            presses_df = presses_df.unionByName(
                existing_df.withColumn("is_new", lit(False))
            )
        with ScratchSpace(self.presses.spark) as scratch:
            bursts = find_bursts(
                presses_df, self.gap_seconds, self.min_presses, scratch
            )
            self.bursts.upsert(bursts, batch)

    def _spans_in_reach(self, new_df: DataFrame) -> DataFrame:
        """Return time ranges covering all stored presses that may share a session with a new one.

        Such a press belongs either to a stored burst that overlaps the batch's padded time range,
        or to a session below the burst threshold, which spans fewer than ``min_presses`` gaps.
        """
        padding = make_dt_interval(secs=lit(self.gap_seconds * self.min_presses))
        ranges_df = new_df.groupBy(
            "user_id", expr(month_partition_expr("created_at")).alias("month")
        ).agg(
            (F.min("created_at") - padding).alias("first"),
            (F.max("created_at") + padding).alias("last"),
        )
        overlapping_df = lookup_join(
            self.bursts.table.read(), ranges_df, ["user_id"]
        ).filter((col("ended_at") >= col("first")) & (col("started_at") <= col("last")))
        return overlapping_df.select(*_INTERVAL_COLUMNS).union(
            ranges_df.select("first", "last")
        )


def _drop_nested_bursts(bursts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop bursts contained in another burst. Bursts only grow, so these are stale versions."""
    window = Window.partitionBy(*keys).orderBy("started_at", desc("presses"))
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_covered = (col("started_at") <= max_prior_end).eqNullSafe(True)
    return (
        bursts.withColumn("is_covered", is_covered)
        .filter("NOT is_covered")
        .drop("is_covered")
    )


def stream_reaction_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
    gap_seconds: int = 300,
    min_presses: int = 10,
) -> DataFrame:
    """Incrementally detect and return bursts of rapid reactions per user."""
    detector = ReactionBursts(
        spark, resolve_output_dir(spark, out_dir), gap_seconds, min_presses
    )
    detector.start(
        stream_input(spark, data_dir, "user_reviews_bronze"), every
    ).awaitTermination()
    return detector.bursts.read()
