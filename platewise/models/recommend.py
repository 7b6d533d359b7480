"""Restaurant recommendations from item-to-item co-occurrence in consecutive reviews."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    desc,
    explode,
    isnull,
    least,
    lit,
    sequence,
    when,
)

from platewise.functions.reactions import is_like
from platewise.models.holdout import DEFAULT_CUTOFF, is_before, recency_weight
from platewise.operators.ranking import rank_all, top_k
from platewise.operators.skew import lookup_join
from platewise.plans.views import read_current_reviews
from platewise.sources.scratch import materialize

_HALF_LIFE_DAYS = 60
# A visit without a like still signals that the restaurant is open and accessible.
_BASE_VISIT_WEIGHT = 0.5

# Entries read from each ranking in the first pass. Affects performance, not results.
_FIRST_DEPTH = 32

# Name of the global ranking, and name prefix of the per-restaurant rankings.
_OVERALL, _AROUND = "overall", "around "


def recommend_restaurants(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF, picks: int = 5
) -> DataFrame:
    """Recommend restaurants that each user had not reviewed before the cutoff.

    Each restaurant has a ranking (``chart``) of the restaurants its visitors reviewed immediately
    before and after it, weighted by likes and recency. A review therefore contributes to at most
    two such rankings, regardless of the user's history length. Recommendations are the top-scoring
    unseen restaurants in the ranking of any restaurant the user reviewed, weighted by the user's
    review count there and backfilled from the global ranking.

    Users are never cross joined with restaurants: a ranking's best unseen entries must be within
    its first (restaurants seen + ``picks``) rows. The first pass reads the top of each ranking. The
    second reads to that depth only if the next entry could still qualify, so the result is exact.
    """
    reaction_weight = when(is_like(), 1.0).otherwise(_BASE_VISIT_WEIGHT)
    appeal = (
        reaction_weight * recency_weight("created_at", cutoff, _HALF_LIFE_DAYS)
    ).alias("appeal")
    reviews = read_current_reviews(spark, data_dir).filter(
        is_before("created_at", cutoff)
    )
    reviews = materialize(
        reviews.select("user_id", "created_at", "id", "restaurant_name", appeal)
    )
    visits = materialize(reviews.groupBy("user_id", "restaurant_name").count())
    rankings, ranking_lengths = _build_rankings(reviews)

    user_rankings = lookup_join(
        materialize(_get_user_rankings(visits)), ranking_lengths, ["chart"]
    )
    required_depth = least(col("seen") + picks, "length")
    initial_candidates = _generate_candidates(
        user_rankings, rankings, least(required_depth, lit(_FIRST_DEPTH))
    )
    initial_picks = materialize(_select_top_unseen(initial_candidates, visits, picks))

    next_entries = rankings.filter(col("place") == _FIRST_DEPTH + 1)
    truncated_rankings = lookup_join(
        user_rankings.filter(required_depth > _FIRST_DEPTH), next_entries, ["chart"]
    )
    thresholds = initial_picks.filter(col("pick_rank") == picks).selectExpr(
        "user_id", "strength AS bar"
    )
    rankings_to_expand = (
        lookup_join(materialize(truncated_rankings), thresholds, ["user_id"], "left")
        .filter(col("bar").isNull() | (_candidate_strength() >= col("bar")))
        .select(user_rankings.columns)
    )
    entries = _generate_candidates(
        rankings_to_expand, rankings, required_depth
    ).unionByName(initial_picks.drop("pick_rank"))
    return _select_top_unseen(entries, visits, picks).select(
        "user_id", "pick_rank", "restaurant_name"
    )


def _candidate_strength() -> Column:
    """Return the candidate score. Global ranking entries are negative so that they rank last."""
    personalized_score = col("count") * col("score")
    return when(col("chart") == _OVERALL, -col("place")).otherwise(personalized_score)


def _generate_candidates(
    user_rankings: DataFrame, rankings: DataFrame, depth: Column
) -> DataFrame:
    positions = user_rankings.withColumn("place", explode(sequence(lit(1), depth)))
    entries = lookup_join(positions, rankings, ["chart", "place"])
    return entries.select(
        "user_id", "restaurant_name", _candidate_strength().alias("strength")
    )


def _select_top_unseen(entries: DataFrame, visits: DataFrame, picks: int) -> DataFrame:
    unseen = (
        entries.unionByName(
            visits.select("user_id", "restaurant_name"), allowMissingColumns=True
        )
        .groupBy("user_id", "restaurant_name")
        .agg(
            F.max("strength").alias("best"),
            bool_or(isnull("strength")).alias("is_seen"),
        )
        .filter("NOT is_seen")
        .select("user_id", "restaurant_name", col("best").alias("strength"))
    )
    return top_k(
        unseen, ["user_id"], [desc("strength"), "restaurant_name"], picks, "pick_rank"
    )


def _get_user_rankings(visits: DataFrame) -> DataFrame:
    """Return each user's rankings with their review ``count`` and total restaurants ``seen``."""
    seen_counts = visits.groupBy("user_id").agg(count("*").alias("seen"))
    visited_rankings = lookup_join(visits, seen_counts, ["user_id"]).select(
        "user_id",
        "seen",
        concat(lit(_AROUND), "restaurant_name").alias("chart"),
        "count",
    )
    return visited_rankings.unionByName(
        seen_counts.withColumn("chart", lit(_OVERALL)), allowMissingColumns=True
    )


def _build_rankings(reviews: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the restaurant rankings, scored by appeal per vote, and each ranking's ``length``."""
    global_votes = reviews.select(
        lit(_OVERALL).alias("chart"), "restaurant_name", "appeal"
    )
    entries = materialize(
        global_votes.unionByName(_build_adjacent_review_votes(reviews))
        .groupBy("chart", "restaurant_name")
        .agg(F.sum("appeal").alias("appeal"), count("*").alias("votes"))
    )
    totals = entries.groupBy("chart").agg(count("*"), F.sum("votes") + 1)
    totals = materialize(totals.toDF("chart", "length", "all_votes"))
    with_totals = lookup_join(entries, totals, ["chart"])
    # The last digits of a double sum are nondeterministic, so cast to float before ranking.
    score = (col("appeal") / col("all_votes")).cast("float").alias("score")
    scored = with_totals.select("chart", "restaurant_name", score)
    rankings = rank_all(scored, ["chart"], [desc("score"), "restaurant_name"], "place")
    return materialize(rankings), totals.drop("all_votes")


def _build_adjacent_review_votes(reviews: DataFrame) -> DataFrame:
    """Emit each review as a vote in the rankings of the user's previous and next restaurants."""
    ordered_reviews = rank_all(reviews, ["user_id"], ["created_at", "id"], "step")
    neighbours = ordered_reviews.select(
        "user_id",
        col("restaurant_name").alias("neighbour"),
        explode(array(col("step") - 1, col("step") + 1)).alias("step"),
    )
    return (
        ordered_reviews.join(neighbours, ["user_id", "step"])
        .filter(col("neighbour") != col("restaurant_name"))
        .select(
            concat(lit(_AROUND), "neighbour").alias("chart"),
            "restaurant_name",
            "appeal",
        )
    )
