"""Batch jobs for user behaviour, retention and restaurant audience overlap."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    lead,
    lit,
    max_by,
    product,
    stack,
    struct,
    to_date,
    when,
)

from platewise.functions.reactions import COUNT_COLUMNS, reaction_counts
from platewise.functions.time import month_number, month_start
from platewise.operators.components import find_component_roots
from platewise.operators.overlap import compute_audience_overlap
from platewise.operators.skew import HotKeys, lookup_join, reduce_per_key
from platewise.plans.views import (
    read_current_reviews,
    read_stored_reviews,
    read_valid_reviews,
)
from platewise.sources.scratch import materialize

# A profile aggregation task holds up to two groups per review.
_REVIEWS_PER_TASK = 250_000


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's current reviews: reactions, active period and favourite restaurant."""
    stored_reviews = read_stored_reviews(spark, data_dir)
    num_partitions = math.ceil(stored_reviews.count() / _REVIEWS_PER_TASK)
    return reduce_per_key(
        read_current_reviews(spark, data_dir),
        HotKeys(stored_reviews.dropna(subset=["user_id"]), ["user_id"]),
        _build_user_profiles,
        max(num_partitions, spark.sparkContext.defaultParallelism),
    )


def _build_user_profiles(reviews: DataFrame) -> DataFrame:
    # Aggregate by (user, restaurant) and by (user, date) in one pass. Grouping sets would do the
    # same, but reshuffle rows that are already co-located.
    stacked_keys = stack(
        lit(2), "restaurant_name", lit(None), lit(None), to_date("created_at")
    )
    subtotals = (
        reviews.select(
            "user_id",
            "reaction_type",
            "created_at",
            stacked_keys.alias("restaurant_name", "date"),
        )
        .groupBy("user_id", "restaurant_name", "date")
        .agg(
            *reaction_counts(),
            F.min("created_at").alias("first"),
            F.max("created_at").alias("last"),
        )
    )
    is_date_row = col("date").isNotNull()
    likes = col("positive_reviews")
    most_liked = F.min(
        when(~is_date_row & (likes > 0), struct(-likes, "restaurant_name"))
    )
    return subtotals.groupBy("user_id").agg(
        *(F.sum(when(is_date_row, col(name))).alias(name) for name in COUNT_COLUMNS),
        count("restaurant_name").alias("restaurant_count"),
        count("date").alias("active_days"),
        F.min("first").alias("first_review_at"),
        F.max("last").alias("last_review_at"),
        most_liked["restaurant_name"].alias("favourite_restaurant"),
    )


def user_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for user cohorts defined by the month of their first reaction."""
    # Both windows have at most one row per calendar month in each partition.
    first_month = F.min("month").over(Window.partitionBy("user_id"))
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_month"))
    months_later = month_number("month") - month_number("cohort_month")
    return (
        read_valid_reviews(spark, data_dir)
        .select("user_id", month_start("created_at").alias("month"))
        .distinct()
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_users"))
    )


def return_after_reaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how soon users return to a restaurant after a like, neutral or dislike reaction.

    A visit is a user's last review of a restaurant on a given day. Visits with no subsequent visit
    are right-censored at the restaurant's last visit by any user. ``return_share`` accounts for
    this: it is the Kaplan-Meier estimate of the share who return within ``wait_days``.
    """
    last_reaction = max_by("reaction_type", struct("created_at", "id"))
    visit_window = Window.partitionBy("user_id", "restaurant_name").orderBy("date")
    visits = materialize(
        read_current_reviews(spark, data_dir)
        .groupBy("user_id", "restaurant_name", to_date("created_at").alias("date"))
        .agg(last_reaction.alias("reaction_type"))
        .withColumn("next", lead("date").over(visit_window))
        .drop("user_id")
    )
    last_dates = visits.groupBy("restaurant_name").agg(F.max("date").alias("last"))
    wait_days = datediff(coalesce("next", "last"), "date").alias("wait_days")
    reaction_window = Window.partitionBy("reaction_type")
    survival = product(1 - col("returned") / col("at_risk"))
    return (
        lookup_join(visits, last_dates, ["restaurant_name"])
        .groupBy("reaction_type", wait_days)
        .agg(count("*").alias("visits"), count("next").alias("returned"))
        .withColumn(
            "at_risk", F.sum("visits").over(reaction_window.orderBy(desc("wait_days")))
        )
        .filter(col("returned") > 0)
        .withColumn(
            "return_share", 1 - survival.over(reaction_window.orderBy("wait_days"))
        )
        .select("reaction_type", "wait_days", "at_risk", "returned", "return_share")
    )


def message_tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the votes on each message, using only each user's latest review of it."""
    last_reaction = max_by("reaction_type", struct("created_at", "id"))
    return (
        read_current_reviews(spark, data_dir)
        .groupBy("message_id", "restaurant_name", "user_id")
        .agg(last_reaction.alias("reaction_type"), (count("*") - 1).alias("surplus"))
        .groupBy("message_id", "restaurant_name")
        .agg(*reaction_counts(), F.sum("surplus").alias("surplus_reviews"))
    )


def restaurant_audience_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 5
) -> DataFrame:
    """Find pairs of restaurants with at least ``min_shared`` users in common."""
    return compute_audience_overlap(
        _read_user_restaurant_pairs(spark, data_dir), min_shared
    )


def restaurant_audience_groups(
    spark: SparkSession, data_dir: str, min_shared: int = 5, min_overlap: float = 0.25
) -> DataFrame:
    """Group restaurants into the connected components of the audience overlap graph.

    Each group is named after its alphabetically first restaurant.
    """
    user_restaurants = _read_user_restaurant_pairs(spark, data_dir)
    edges = compute_audience_overlap(user_restaurants, min_shared, min_overlap)
    roots = find_component_roots(edges.select("restaurant_a", "restaurant_b"))
    non_root_members = roots.toDF("restaurant_name", "group_name")
    members = (
        user_restaurants.select("restaurant_name")
        .distinct()
        .join(non_root_members, "restaurant_name", "left")
        .withColumn("group_name", coalesce("group_name", "restaurant_name"))
    )
    group_sizes = non_root_members.groupBy("group_name").agg(
        (count("*") + 1).alias("group_size")
    )
    hot_groups = HotKeys(non_root_members, ["group_name"])
    return lookup_join(
        members, group_sizes, ["group_name"], "left", hot_keys=hot_groups
    ).select(
        "restaurant_name",
        "group_name",
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _read_user_restaurant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = read_current_reviews(spark, data_dir)
    return materialize(reviews.select("user_id", "restaurant_name").distinct())
