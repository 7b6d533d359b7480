"""The gold review tables: current reviews and their reaction counts by day, month and year."""

from pyspark.sql import DataFrame, SparkSession

from platewise.functions.reactions import (
    percentage_columns,
    reaction_counts,
    sum_counts,
)
from platewise.functions.time import local_date
from platewise.operators import reviews
from platewise.plans.views import read_current_reviews, read_review_log
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import Batch, overwrite_table

TABLE_BY_GRAIN = {
    "restaurant_month": "stats_restaurant_monthly",
    "restaurant_year": "stats_restaurant_yearly",
    "total_month": "stats_total_monthly",
    "total_year": "stats_total_yearly",
}


def rebuild_gold(
    silver: DataFrame, out_dir: str, version: Batch | None = None
) -> dict[str, DataFrame]:
    """Overwrite all six gold tables from one silver snapshot, and return them by name.

    Silver is read once, and each later table is aggregated from a stored, finer-grained one.
    Tables already built from this ``version`` of silver are not rewritten.
    """
    tables = {}

    def write_table(name: str, df: DataFrame) -> DataFrame:
        tables[name] = overwrite_table(df, f"{out_dir}/{name}", version)
        return tables[name]

    gold = write_table("reviews_gold", reviews.dated_reviews(silver))
    daily = write_table("stats_daily", reviews.compute_daily_stats(gold))
    finest_grain, *coarser_grains = TABLE_BY_GRAIN
    monthly = write_table(
        TABLE_BY_GRAIN[finest_grain], reviews.roll_up(daily, finest_grain)
    )
    for grain in coarser_grains:
        write_table(TABLE_BY_GRAIN[grain], reviews.roll_up(monthly, grain))
    return tables


def reviews_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the table of current reviews, with year, month and day columns."""
    # Other jobs may read current reviews from this table, but it must be built from the bronze log.
    gold = reviews.dated_reviews(
        reviews.current_reviews(read_review_log(spark, data_dir))
    )
    return overwrite_table(gold, f"{resolve_output_dir(spark, out_dir)}/reviews_gold")


def stats_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the reaction counts per restaurant and day."""
    stats = reviews.compute_daily_stats(read_current_reviews(spark, data_dir))
    return overwrite_table(stats, f"{resolve_output_dir(spark, out_dir)}/stats_daily")


def stats_restaurant_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the reaction counts and percentages per restaurant and month."""
    return _rebuild_period_stats(spark, data_dir, out_dir, "restaurant_month")


def stats_restaurant_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the reaction counts and percentages per restaurant and year."""
    return _rebuild_period_stats(spark, data_dir, out_dir, "restaurant_year")


def stats_total_monthly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the reaction counts and percentages per month, across all restaurants."""
    return _rebuild_period_stats(spark, data_dir, out_dir, "total_month")


def stats_total_yearly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the reaction counts and percentages per year, across all restaurants."""
    return _rebuild_period_stats(spark, data_dir, out_dir, "total_year")


def stats_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly and yearly statistics, per restaurant and overall, in one DataFrame."""
    monthly = reviews.compute_period_stats(
        read_current_reviews(spark, data_dir), "restaurant_month"
    )
    return reviews.aggregate_all_grains(monthly, sum_counts()).withColumns(
        percentage_columns()
    )


def stats_daily_local_time(
    spark: SparkSession, data_dir: str, zone: str = "Europe/Helsinki"
) -> DataFrame:
    """Count reactions per restaurant and local date in the given time zone."""
    return (
        read_current_reviews(spark, data_dir)
        .groupBy("restaurant_name", local_date("created_at", zone).alias("local_date"))
        .agg(*reaction_counts())
    )


def _rebuild_period_stats(
    spark: SparkSession, data_dir: str, out_dir: str | None, grain: str
) -> DataFrame:
    """Overwrite the table for ``grain`` and return it sorted by period. Storage is unordered."""
    stats = reviews.compute_period_stats(read_current_reviews(spark, data_dir), grain)
    stored = overwrite_table(
        stats, f"{resolve_output_dir(spark, out_dir)}/{TABLE_BY_GRAIN[grain]}"
    )
    return stored.orderBy(
        [column for column in ("year", "month") if column in stored.columns]
    )
