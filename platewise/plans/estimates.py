"""Approximate aggregations using mergeable sketches whose size is independent of the row count."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from platewise.functions.time import date_parts, second_of_day
from platewise.operators.reviews import GRAINS, aggregate_all_grains
from platewise.operators.similarity import nearest_neighbours
from platewise.operators.words import compute_tf_idf, count_word_frequencies
from platewise.plans.views import read_current_reviews, read_menu_words

# 2 ** 14 registers give a standard error of 0.8%, so a 5% error is about six standard errors.
_HLL_PRECISION = 14

# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000

# Number of groups that per-partition top-k sketches are merged into before the final merge.
_MERGE_GROUPS = 256


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct word counts within 5%, per restaurant and overall (null name)."""
    return (
        read_menu_words(spark, data_dir)
        .groupBy("restaurant_name")
        .agg(
            count("*").alias("words"),
            hll_sketch_agg("word", _HLL_PRECISION).alias("sketch"),
        )
        .rollup("restaurant_name")
        .agg(
            F.sum("words").alias("total_words"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("vocabulary_estimate"),
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct user counts within 5% for each monthly and yearly grain."""
    user_sketch = hll_sketch_agg("user_id", _HLL_PRECISION)
    monthly_sketches = (
        read_current_reviews(spark, data_dir)
        .withColumns(date_parts("created_at"))
        .groupBy(*GRAINS["restaurant_month"])
        .agg(count("*").alias("reviews"), user_sketch.alias("sketch"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("sketch"))
    return aggregate_all_grains(
        monthly_sketches,
        [F.sum("reviews").alias("total_reviews"), estimate.alias("users_estimate")],
    )


def approx_frequent_words(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent words across all menus, as candidate domain-specific stop words.

    Returns every word with at least ``min_share`` of all occurrences, and none with less than half
    that share. The sketch error is guaranteed to be below ``min_share / 8``.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(21 / min_share)
    sketches = (
        read_menu_words(spark, data_dir)
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("words"),
            expr(f"approx_top_k_accumulate(word, {max_items_tracked})").alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an unreadable null sketch.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("words").alias("total_words"),
        expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
    )
    top_words = inline(expr(f"approx_top_k_estimate(sketch, {k})"))
    return merged.select(
        top_words.alias("word", "frequency_estimate"), "total_words"
    ).filter(col("frequency_estimate") >= 0.75 * min_share * col("total_words"))


def approx_reaction_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate review time-of-day quantiles per restaurant, in seconds since midnight UTC."""
    levels = {"p10_seconds": 0.1, "p50_seconds": 0.5, "p90_seconds": 0.9}
    quantiles = percentile_approx(
        second_of_day("created_at"), list(levels.values()), _QUANTILE_ACCURACY
    )
    return (
        read_current_reviews(spark, data_dir)
        .groupBy("restaurant_name")
        .agg(count("*").alias("total_reviews"), quantiles.alias("quantiles"))
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(levels)}
        )
        .drop("quantiles")
    )


def approx_similar_restaurants(
    spark: SparkSession, data_dir: str, neighbours: int = 5, tolerance: float = 0.05
) -> DataFrame:
    """Find each restaurant's nearest neighbours by cosine similarity of menu TF-IDF vectors.

    Each neighbour is guaranteed to be within ``tolerance`` of the exact result at its rank. A
    higher tolerance ends the search sooner; a tolerance of 1 runs a single pass.
    """
    tf_idf = compute_tf_idf(count_word_frequencies(read_menu_words(spark, data_dir)))
    vectors = tf_idf.select("restaurant_name", "word", "score").toDF(
        "item", "feature", "weight"
    )
    return nearest_neighbours(vectors, neighbours, tolerance).toDF(
        "restaurant_name", "neighbour_rank", "neighbour_name", "similarity"
    )
