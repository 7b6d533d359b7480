"""Incrementally maintained review statistics and word counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, greatest, lit, window
from pyspark.sql.streaming import StreamingQuery

from platewise.functions.reactions import (
    COUNT_COLUMNS,
    percentage_columns,
    sum_counts,
    weighted_reaction_counts,
)
from platewise.functions.time import date_parts
from platewise.operators.lexicon import Lexicon
from platewise.operators.menus import filter_open_menus
from platewise.operators.reviews import (
    GRAINS,
    compute_period_stats,
    find_review_changes,
    filter_valid_reviews,
)
from platewise.operators.sizing import use_all_cores
from platewise.plans.views import read_lexicon
from platewise.settings import IDS_PER_PARTITION
from platewise.sources.inputs import stream_input
from platewise.sources.scratch import ScratchSpace, resolve_output_dir
from platewise.sources.tables import Batch
from platewise.streaming.feeds import read_affected_partitions, start_feed
from platewise.streaming.review_tables import get_or_create_silver_table
from platewise.streaming.upserts import KeyedTable, merge_totals

# ID ranges wrap around at this limit to cap the partition count when IDs are sparse.
_MAX_ID_PARTITIONS = 4096

_DAILY_ACTIVITY_SCHEMA = """
    restaurant_name string, window_start timestamp_ntz, window_end timestamp_ntz,
    positive_reviews long, neutral_reviews long, negative_reviews long, total_reviews long
"""
_WORD_COUNTS_SCHEMA = """
    restaurant_name string, word string, frequency long, first_date date, last_date date
"""


class DailyActivity:
    """Counts valid reactions per restaurant and day, including old versions and duplicates."""

    def __init__(self, spark: SparkSession, out_dir: str):
        keys = ["restaurant_name", "window_start", "window_end"]
        self.counts = KeyedTable(
            spark,
            f"{out_dir}/daily_activity",
            _DAILY_ACTIVITY_SCHEMA,
            keys,
            merge_totals(sum_counts()),
        )

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        windowed_df = filter_valid_reviews(bronze_df).withColumn(
            "day", window("created_at", "1 day")
        )
        bounds = [
            col("day.start").alias("window_start"),
            col("day.end").alias("window_end"),
        ]
        counts_df = windowed_df.select(
            "restaurant_name", *bounds, *weighted_reaction_counts(lit(1))
        )
        return self.counts.start(counts_df, "bronze", every)


class MonthlyStats:
    """Maintains statistics of current reviews per restaurant and month as reviews change.

    Counts are never fully recomputed. Each batch retracts superseded versions from their groups
    and adds the new versions to theirs. Reviews are partitioned by ID range, and each batch reads
    only the partitions containing its IDs.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        partition_expr = (
            f"pmod(id DIV {IDS_PER_PARTITION.get(spark)}, {_MAX_ID_PARTITIONS})"
        )
        self.reviews = get_or_create_silver_table(
            spark, f"{out_dir}/monthly_stats_reviews", partition_by=partition_expr
        )
        schema = compute_period_stats(
            self.reviews.table.read([]), "restaurant_month"
        ).schema
        keys = GRAINS["restaurant_month"]
        self.stats = KeyedTable(
            spark, f"{out_dir}/monthly_stats", schema, keys, _compute_net_stats
        )

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_feed(
            filter_valid_reviews(bronze_df),
            "bronze",
            self.stats.table,
            self._store,
            every,
        )

    def _store(self, rows: DataFrame, batch: Batch) -> None:
        existing_df = read_affected_partitions(self.reviews.table, "id", rows)
        with ScratchSpace(existing_df.sparkSession) as scratch:
            changes_df = scratch.materialize(find_review_changes(existing_df, rows))
            signed_versions = explode(create_map(lit(-1), "old", lit(1), "new"))
            deltas_df = (
                changes_df.select(signed_versions.alias("sign", "version"))
                .filter(col("version").isNotNull())
                .select("sign", "version.*")
                .withColumns(date_parts("created_at"))
                .select(*self.stats.keys, *weighted_reaction_counts(col("sign")))
            )
            # Write the reviews last, because the deltas depend on their previous state.
            self.stats.upsert(deltas_df, batch)
            self.reviews.upsert(changes_df.select("id", "new.*"), batch)


def _compute_net_stats(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum counts and deltas, dropping groups whose counts all net to zero."""
    totals_df = counts.groupBy(*keys).agg(*sum_counts())
    return totals_df.filter(greatest(*map(F.abs, COUNT_COLUMNS)) > 0).withColumns(
        percentage_columns()
    )


class WordCounts:
    """Maintains word frequencies per restaurant, with each word's first and last seen dates."""

    def __init__(self, spark: SparkSession, out_dir: str, lexicon: Lexicon):
        aggregations = [
            F.sum("frequency").alias("frequency"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        keys = ["restaurant_name", "word"]
        self.counts = KeyedTable(
            spark,
            f"{out_dir}/word_counts",
            _WORD_COUNTS_SCHEMA,
            keys,
            merge_totals(aggregations),
        )
        self.lexicon = lexicon

    def start(self, bronze_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_feed(
            filter_open_menus(bronze_df),
            "bronze",
            self.counts.table,
            self._store,
            every,
        )

    def _store(self, menus: DataFrame, batch: Batch) -> None:
        occurrences_df = self.lexicon.words(use_all_cores(menus)).select(
            "restaurant_name",
            "word",
            lit(1).alias("frequency"),
            col("menu_date").alias("first_date"),
            col("menu_date").alias("last_date"),
        )
        self.counts.upsert(occurrences_df, batch)


def stream_daily_windows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return reaction counts per restaurant and day."""
    activity = DailyActivity(spark, resolve_output_dir(spark, out_dir))
    activity.start(
        stream_input(spark, data_dir, "user_reviews_bronze"), every
    ).awaitTermination()
    return activity.counts.read()


def stream_stats_monthly(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return monthly review statistics per restaurant."""
    monthly = MonthlyStats(spark, resolve_output_dir(spark, out_dir))
    monthly.start(
        stream_input(spark, data_dir, "user_reviews_bronze"), every
    ).awaitTermination()
    return monthly.stats.read()


def stream_word_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update and return menu word counts per restaurant."""
    word_counts = WordCounts(
        spark, resolve_output_dir(spark, out_dir), read_lexicon(spark, data_dir)
    )
    word_counts.start(
        stream_input(spark, data_dir, "menus_bronze"), every
    ).awaitTermination()
    return word_counts.counts.read()
