"""Forecast daily review counts per restaurant."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, to_date

from platewise.models.holdout import DEFAULT_CUTOFF, is_before, recency_weight
from platewise.plans.views import read_current_reviews
from platewise.sources.scratch import materialize

_LOOKBACK_DAYS = 28
_HALF_LIFE_DAYS = 14


def forecast_daily_reviews(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    horizon_days: int = 28,
) -> DataFrame:
    """Forecast daily review counts from the cutoff for restaurants reviewed in the lookback window.

    The forecast is the restaurant's recency-weighted weekly volume over the last four weeks, times
    the weekday's share of all past reviews. Actual counts are included for comparison.
    """
    daily_counts = materialize(
        read_current_reviews(spark, data_dir)
        .groupBy("restaurant_name", to_date("created_at").alias("date"))
        .agg(F.count("*").alias("actual_reviews"))
    )
    history = daily_counts.filter(is_before("date", cutoff))
    weekday_shares = _compute_weekday_shares(history)

    # Expected weighted review count over the lookback window at a rate of one review per week.
    exposure = sum(
        0.5 ** (age / _HALF_LIFE_DAYS)
        * weekday_shares[(cutoff - timedelta(age)).weekday()]
        for age in range(1, _LOOKBACK_DAYS + 1)
    )
    weighted_reviews = col("actual_reviews") * recency_weight(
        "date", cutoff, _HALF_LIFE_DAYS
    )
    forecast_dates = sequence(lit(cutoff), lit(cutoff + timedelta(horizon_days - 1)))
    forecast = col("weekly_reviews") * lit(weekday_shares)[F.weekday("date")]
    return (
        history.filter(~is_before("date", cutoff - timedelta(_LOOKBACK_DAYS)))
        .groupBy("restaurant_name")
        .agg((F.sum(weighted_reviews) / exposure).alias("weekly_reviews"))
        .withColumn("date", explode(forecast_dates))
        .join(
            daily_counts.filter(~is_before("date", cutoff)),
            ["restaurant_name", "date"],
            "left",
        )
        .fillna({"actual_reviews": 0})
        .select(
            "restaurant_name",
            "date",
            "actual_reviews",
            forecast.alias("forecast_reviews"),
        )
    )


def _compute_weekday_shares(daily_counts: DataFrame) -> list[float]:
    """Return each weekday's share of reviews, Monday first. Add-one smoothing avoids zeros."""
    totals = dict(
        daily_counts.groupBy(F.weekday("date")).agg(F.sum("actual_reviews")).collect()
    )
    counts = [totals.get(weekday, 0) + 1 for weekday in range(7)]
    return [count / sum(counts) for count in counts]
