"""Exact audience overlap between restaurants, robust to skew from heavy users."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from platewise.operators.ranking import rank_all, top_k
from platewise.operators.skew import HotKeys, lookup_join, many_to_many_join
from platewise.sources.scratch import ScratchSpace, materialize

# Users with at most this many restaurants generate few enough pairs to count without pruning.
HEAVY_USER_THRESHOLD = 32


def compute_audience_overlap(
    visits: DataFrame, min_shared: int, min_overlap: float = 0.0
) -> DataFrame:
    """Return restaurant pairs with at least ``min_shared`` users in common, and their ``overlap``.

    ``overlap`` is the Jaccard similarity of the two audiences and must be at least ``min_overlap``.
    ``visits`` holds distinct ``user_id`` and ``restaurant_name`` pairs, and is read several times.

    A user with n restaurants generates n * n / 2 pairs, nearly all below the thresholds when n is
    large. Each restaurant therefore prunes its heaviest users, up to one fewer than it must share.
    A qualifying pair is still generated by its shared user with the fewest restaurants, whom
    neither side can have pruned (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006). Pruned
    users are then added back for the candidate pairs, so the counts are exact.
    """
    if min_shared < 1:
        raise ValueError("min_shared must be at least 1")
    sizes = visits.groupBy("restaurant_name").count()
    with ScratchSpace(visits.sparkSession) as scratch:
        pruned_visits = scratch.materialize(
            _find_prunable_visits(visits, sizes, min_shared, min_overlap)
        )
        if pruned_visits.isEmpty():
            shared_counts = _count_meetings(visits)
        else:
            prefix_visits = scratch.materialize(
                visits.join(pruned_visits, visits.columns, "left_anti")
            )
            shared_counts = _add_pruned_counts(
                scratch.materialize(_count_meetings(prefix_visits)),
                prefix_visits,
                pruned_visits,
            )
        pairs = materialize(shared_counts.filter(col("shared_users") >= min_shared))

    with_sizes = pairs
    for side, size_col in (("restaurant_a", "users_a"), ("restaurant_b", "users_b")):
        with_sizes = lookup_join(
            with_sizes,
            sizes.toDF(side, size_col),
            [side],
            hot_keys=HotKeys(pairs, [side]),
        )
    union_size = col("users_a") + col("users_b") - col("shared_users")
    return with_sizes.select(
        "restaurant_a",
        "restaurant_b",
        "users_a",
        "users_b",
        "shared_users",
        (col("shared_users") / union_size).alias("overlap"),
    ).filter(col("overlap") >= min_overlap)


def _find_prunable_visits(
    visits: DataFrame, sizes: DataFrame, min_shared: int, min_overlap: float
) -> DataFrame:
    restaurant_counts = visits.groupBy("user_id").agg(count("*").alias("reach"))
    heavy_user_visits = lookup_join(
        visits,
        restaurant_counts.filter(col("reach") > HEAVY_USER_THRESHOLD),
        ["user_id"],
    )
    keys = ["restaurant_name"]
    order_by = [desc("reach"), "user_id"]
    if min_overlap <= 0:
        return top_k(heavy_user_visits, keys, order_by, min_shared - 1, "place").select(
            visits.columns
        )
    ranked = lookup_join(
        rank_all(heavy_user_visits, keys, order_by, "place"), sizes, keys
    )
    is_prunable = (col("place") < min_shared) | (
        col("place") / col("count") < min_overlap
    )
    return ranked.filter(is_prunable).select(visits.columns)


def _alias_restaurant(side: str, visits: DataFrame) -> DataFrame:
    return visits.withColumnRenamed("restaurant_name", side)


def _count_meetings(visits: DataFrame) -> DataFrame:
    return (
        many_to_many_join(
            _alias_restaurant("restaurant_a", visits),
            _alias_restaurant("restaurant_b", visits),
            ["user_id"],
        )
        .filter(col("restaurant_a") < col("restaurant_b"))
        .groupBy("restaurant_a", "restaurant_b")
        .agg(count("*").alias("shared_users"))
    )


def _add_pruned_counts(
    candidate_pairs: DataFrame, prefix_visits: DataFrame, pruned_visits: DataFrame
) -> DataFrame:
    """Add shared users pruned from either restaurant to each candidate pair's count."""

    def match_pruned_users(
        side: str, other_side: str, other_visits: DataFrame
    ) -> DataFrame:
        pruned_users = lookup_join(
            candidate_pairs, _alias_restaurant(side, pruned_visits), [side]
        )
        shared_users = pruned_users.join(
            _alias_restaurant(other_side, other_visits),
            [other_side, "user_id"],
            "left_semi",
        )
        return shared_users.select(
            "restaurant_a", "restaurant_b", lit(1).alias("shared_users")
        )

    # Users pruned from both sides are matched only from the first, to avoid double counting.
    return (
        candidate_pairs.unionByName(
            match_pruned_users(
                "restaurant_a", "restaurant_b", prefix_visits.unionByName(pruned_visits)
            )
        )
        .unionByName(match_pruned_users("restaurant_b", "restaurant_a", prefix_visits))
        .groupBy("restaurant_a", "restaurant_b")
        .agg(F.sum("shared_users").alias("shared_users"))
    )
