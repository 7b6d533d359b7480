"""Review validation rules and the metrics shared by all review statistics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, try_divide, when

# Data quality rules that a bronze review must pass, as SQL predicates keyed by rule name.
REVIEW_RULES = {
    "valid_id": "id IS NOT NULL",
    "valid_info": (
        "user_id IS NOT NULL AND message_id IS NOT NULL"
        " AND created_at IS NOT NULL AND restaurant_name IS NOT NULL"
    ),
    "valid_review": "reaction_type IN ('like', 'neutral', 'dislike')",
}

# Names of the count and percentage columns in the statistics tables.
COUNT_COLUMN_BY_REACTION = {
    "like": "positive_reviews",
    "neutral": "neutral_reviews",
    "dislike": "negative_reviews",
}
PERCENTAGE_COLUMN_BY_COUNT = {
    "positive_reviews": "positives_of_total",
    "neutral_reviews": "neutrals_of_total",
    "negative_reviews": "negatives_of_total",
}
COUNT_COLUMNS = (*COUNT_COLUMN_BY_REACTION.values(), "total_reviews")


def is_like() -> Column:
    return col("reaction_type") == "like"


def reaction_score() -> Column:
    """Map a valid reaction to a score: 3 for like, 2 for neutral, 1 for dislike."""
    return when(is_like(), 3).when(col("reaction_type") == "neutral", 2).otherwise(1)


def reaction_counts() -> list[Column]:
    """Return aggregate expressions that compute ``COUNT_COLUMNS`` from reviews."""
    reaction = col("reaction_type")
    count_exprs = [
        count_if(reaction == value).alias(name)
        for value, name in COUNT_COLUMN_BY_REACTION.items()
    ]
    return [*count_exprs, count(reaction).alias("total_reviews")]


def weighted_reaction_counts(weight: Column) -> list[Column]:
    """Return a valid review's contribution to ``COUNT_COLUMNS``, scaled by ``weight``."""
    count_exprs = [
        when(col("reaction_type") == value, weight).otherwise(0).alias(name)
        for value, name in COUNT_COLUMN_BY_REACTION.items()
    ]
    return [*count_exprs, weight.alias("total_reviews")]


def sum_counts() -> list[Column]:
    """Return aggregate expressions that roll up ``COUNT_COLUMNS`` from a finer grain."""
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def percentage(part: str, total: str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if the total is 0.

    Rounds half up to three decimals, using integer arithmetic so that ties round correctly. With
    doubles, 23 out of 320 evaluates to slightly less than 7.1875.
    """
    thousandths = expr(f"(200000 * `{part}` + `{total}`) DIV nullif(2 * `{total}`, 0)")
    return thousandths / 1000


def percentage_columns() -> dict[str, Column]:
    """Return the three percentage columns derived from ``COUNT_COLUMNS``."""
    return {
        name: percentage(count_col, "total_reviews")
        for count_col, name in PERCENTAGE_COLUMN_BY_COUNT.items()
    }


def like_share() -> Column:
    """Return likes as a fraction of all reviews, or null if there are no reviews."""
    return try_divide("positive_reviews", "total_reviews")
