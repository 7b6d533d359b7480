"""Per-restaurant trends in current reviews.

Window functions run over daily or monthly aggregates to limit skew: even the busiest restaurant
has at most one row per calendar day in its partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, make_date, sqrt, unix_date

from platewise.functions.reactions import COUNT_COLUMNS, like_share
from platewise.functions.time import month_number
from platewise.operators.ranking import rank_all
from platewise.operators.reviews import compute_daily_stats, compute_period_stats
from platewise.plans.views import read_current_reviews


def restaurant_monthly_ranking(
    spark: SparkSession, data_dir: str, min_reviews: int = 10
) -> DataFrame:
    """Rank restaurants with at least ``min_reviews`` reviews in each month by like share."""
    month_keys = ["year", "month"]
    eligible_stats = (
        _read_monthly_stats(spark, data_dir)
        .filter(col("total_reviews") >= min_reviews)
        .select(
            *month_keys,
            "restaurant_name",
            "positive_reviews",
            "total_reviews",
            "like_share",
        )
    )
    order_by = [desc("like_share"), desc("total_reviews"), "restaurant_name"]
    ranked = rank_all(eligible_stats, month_keys, order_by, "month_rank")
    return ranked.withColumn("month_rank", col("month_rank").cast("int"))


def restaurant_rolling_stats(
    spark: SparkSession, data_dir: str, days: int = 28
) -> DataFrame:
    """Sum reactions per restaurant over the ``days`` calendar days ending on each review date."""
    date_window = Window.partitionBy("restaurant_name").orderBy(unix_date("date"))
    sums = [
        F.sum(name).over(date_window.rangeBetween(1 - days, 0)).alias(name)
        for name in COUNT_COLUMNS
    ]
    return (
        compute_daily_stats(read_current_reviews(spark, data_dir))
        .select(
            "restaurant_name", "date", col("total_reviews").alias("day_reviews"), *sums
        )
        .withColumn("like_share", like_share())
    )


def restaurant_bad_days(
    spark: SparkSession,
    data_dir: str,
    days: int = 28,
    min_dislikes: int = 5,
    min_deviations: float = 3.0,
) -> DataFrame:
    """Detect days when a restaurant's dislikes are anomalously high against its trailing baseline.

    ``usual_share`` is the baseline: the dislike share over the preceding ``days`` days, with
    Laplace (add-one) smoothing. ``deviations`` is the z-score of the day's dislike count.
    """
    date_window = Window.partitionBy("restaurant_name").orderBy(unix_date("date"))
    lookback = date_window.rangeBetween(-days, -1)
    dislikes, reviews, baseline = map(
        col, ["negative_reviews", "total_reviews", "usual_share"]
    )
    smoothed_share = (F.sum(dislikes).over(lookback) + 1) / (
        F.sum(reviews).over(lookback) + 2
    )
    z_score = (dislikes - reviews * baseline) / sqrt(
        reviews * baseline * (1 - baseline)
    )
    return (
        compute_daily_stats(read_current_reviews(spark, data_dir))
        .select(
            "restaurant_name",
            "date",
            reviews,
            dislikes,
            smoothed_share.alias("usual_share"),
        )
        .withColumn("deviations", z_score)
        .filter(
            (dislikes >= min_dislikes) & (F.round("deviations", 6) >= min_deviations)
        )
    )


def restaurant_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly review counts and like shares month over month and year over year."""
    month_window = Window.partitionBy("restaurant_name").orderBy("month_number")

    def build_lag_columns(prefix: str, lag_months: int) -> list[Column]:
        lag_window = month_window.rangeBetween(-lag_months, -lag_months)
        review_count = coalesce(F.max("total_reviews").over(lag_window), lit(0))
        share = F.max("like_share").over(lag_window)
        return [review_count.alias(f"{prefix}_reviews"), share.alias(f"{prefix}_share")]

    return (
        _read_monthly_stats(spark, data_dir)
        .withColumn("month_number", month_number(make_date("year", "month", lit(1))))
        .select(
            "restaurant_name",
            "year",
            "month",
            "total_reviews",
            "like_share",
            *build_lag_columns("previous_month", 1),
            *build_lag_columns("previous_year", 12),
        )
    )


def _read_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats = compute_period_stats(
        read_current_reviews(spark, data_dir), "restaurant_month"
    )
    return stats.withColumn("like_share", like_share())
