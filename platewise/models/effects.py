"""Model review scores as a global mean plus user and restaurant effects."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, zeroifnull

from platewise.functions.reactions import reaction_score
from platewise.models.holdout import DEFAULT_CUTOFF, is_before
from platewise.operators.linear import solve_diagonally_dominant
from platewise.operators.skew import HotKeys, lookup_join
from platewise.plans.views import read_current_reviews
from platewise.sources.scratch import ScratchSpace, materialize

USER = ["user_id"]
RESTAURANT = ["restaurant_name"]

_NEUTRAL_SCORE = 2.0


def restaurant_adjusted_scores(
    spark: SparkSession, data_dir: str, shrinkage: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Score restaurants from 1 to 3, adjusting for each user's rating bias.

    The user and restaurant effects minimize the squared error of the scores plus an L2 penalty
    weighted by ``shrinkage``. Each adjusted score is guaranteed to be within ``tolerance`` of the
    exact solution.
    """
    with ScratchSpace(spark) as scratch:
        reviews = read_current_reviews(spark, data_dir).withColumn(
            "score", reaction_score()
        )
        pair_stats, mean = _centre_scores(
            scratch.materialize(_aggregate_user_restaurant_scores(reviews))
        )
        n, residual = col("reviews"), col("surplus")

        # Given the restaurant effects, a user's effect is sum(residual - n * effect) / user_weight.
        # Substituting this back leaves a linear system in the restaurant effects alone.
        user_stats = pair_stats.groupBy(USER).agg(
            (F.sum(n) + shrinkage).alias("user_weight"),
            F.sum(residual).alias("user_surplus"),
        )
        share = col("share")
        weighted_pairs = scratch.materialize(
            lookup_join(pair_stats, user_stats, USER).withColumn(
                "share", n / col("user_weight")
            )
        )
        system = weighted_pairs.groupBy(RESTAURANT).agg(
            F.sum(n).alias("total_reviews"),
            (F.sum("points") / F.sum(n)).alias("mean_score"),
            F.sum(residual - share * col("user_surplus")).alias("target"),
            (shrinkage + F.sum(n - n * share)).alias("diagonal"),
            (shrinkage * (1 + F.sum(share))).alias("dominance"),
        )

        hot_restaurants = HotKeys(weighted_pairs, RESTAURANT)
        hot_users = HotKeys(weighted_pairs, USER)

        def multiply(effects: DataFrame) -> DataFrame:
            values = effects.select(*RESTAURANT, "value")
            user_sums = (
                lookup_join(
                    weighted_pairs, values, RESTAURANT, hot_keys=hot_restaurants
                )
                .groupBy(USER)
                .agg(F.sum(n * col("value")).alias("user_sum"))
            )
            user_terms = lookup_join(
                weighted_pairs, user_sums, USER, hot_keys=hot_users
            ).select(*RESTAURANT, (-share * col("user_sum")).alias("term"))
            restaurant_term = (col("total_reviews") + shrinkage) * col("value")
            return user_terms.unionByName(
                effects.select(*RESTAURANT, restaurant_term.alias("term"))
            )

        solution = solve_diagonally_dominant(
            system, "restaurant_name", multiply, tolerance
        )
    adjusted_score = (mean + col("solution")).alias("adjusted_score")
    return solution.select(*RESTAURANT, "total_reviews", "mean_score", adjusted_score)


def predict_user_reactions(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = DEFAULT_CUTOFF,
    shrinkage: float = 10.0,
) -> DataFrame:
    """Predict the score of each review on or after the cutoff, training on earlier reviews.

    The prediction is the mean score plus three effects, each fitted to the residuals of the
    previous ones: restaurant, user, and user-restaurant interaction. Effects with fewer reviews
    shrink more towards 0, and are 0 for keys not seen in training.
    """
    reviews = materialize(
        read_current_reviews(spark, data_dir).select(
            "id",
            *USER,
            *RESTAURANT,
            reaction_score().alias("score"),
            is_before("created_at", cutoff).alias("is_past"),
        )
    )
    pair_stats, mean = _centre_scores(
        materialize(_aggregate_user_restaurant_scores(reviews.filter("is_past")))
    )
    holdout = reviews.filter("NOT is_past").drop("is_past")
    residuals = pair_stats
    predictions = holdout.withColumn("predicted_score", lit(mean))
    for keys in (RESTAURANT, USER, USER + RESTAURANT):
        effect = F.sum("surplus") / (F.sum("reviews") + shrinkage * len(keys))
        effects = materialize(residuals.groupBy(keys).agg(effect.alias("effect")))
        residuals = (
            lookup_join(residuals, effects, keys, hot_keys=HotKeys(pair_stats, keys))
            .withColumn("surplus", col("surplus") - col("reviews") * col("effect"))
            .drop("effect")
        )
        predictions = (
            lookup_join(
                predictions, effects, keys, "left", hot_keys=HotKeys(holdout, keys)
            )
            .withColumn(
                "predicted_score", col("predicted_score") + zeroifnull("effect")
            )
            .drop("effect")
        )
    clipped_score = least(greatest("predicted_score", lit(1.0)), lit(3.0))
    return predictions.select(*holdout.columns, clipped_score.alias("predicted_score"))


def _aggregate_user_restaurant_scores(reviews: DataFrame) -> DataFrame:
    """Return the sufficient statistics: review count and score sum per user and restaurant."""
    aggregations = [count("*").alias("reviews"), F.sum("score").alias("points")]
    return reviews.groupBy(*USER, *RESTAURANT).agg(*aggregations)


def _centre_scores(pair_stats: DataFrame) -> tuple[DataFrame, float]:
    """Return ``pair_stats`` with the mean-centred score sum as ``surplus``, and the global mean."""
    mean = (
        pair_stats.agg(F.sum("points") / F.sum("reviews")).first()[0] or _NEUTRAL_SCORE
    )
    return pair_stats.withColumn("surplus", col("points") - mean * col("reviews")), mean
