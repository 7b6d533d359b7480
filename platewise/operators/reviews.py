"""Derive current reviews and their statistics from the bronze reaction log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, grouping, struct, to_date, when

from platewise.functions.reactions import (
    COUNT_COLUMNS,
    REVIEW_RULES,
    percentage_columns,
    reaction_counts,
    sum_counts,
)
from platewise.functions.time import date_parts
from platewise.operators.expectations import filter_valid
from platewise.operators.latest import apply_changes
from platewise.operators.sizing import prefilter_by_keys
from platewise.schemas import REVIEW_TIE_BREAK

# Columns that order a review's versions; the highest version is the current one.
REVIEW_SEQUENCE_COLUMNS = ("created_at", *REVIEW_TIE_BREAK)

GRAINS = {
    "restaurant_month": ("restaurant_name", "year", "month"),
    "restaurant_year": ("restaurant_name", "year"),
    "total_month": ("year", "month"),
    "total_year": ("year",),
}


def filter_valid_reviews(log: DataFrame) -> DataFrame:
    """Return rows that pass all ``REVIEW_RULES``, including old versions and duplicates."""
    return filter_valid(log, REVIEW_RULES)


def current_reviews(log: DataFrame) -> DataFrame:
    """Return the latest valid version of each review, ignoring any newer invalid rows."""
    return apply_changes(filter_valid_reviews(log), ["id"], REVIEW_SEQUENCE_COLUMNS)


def find_review_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the reviews whose current version is inserted or updated by ``incoming`` rows.

    Both inputs must contain valid versions. Each ``id`` is returned with its ``old`` version (null
    for inserts) and its ``new`` version. If ``incoming`` is small, only existing rows with a
    matching id are shuffled.
    """
    version = struct(*REVIEW_SEQUENCE_COLUMNS)
    existing = prefilter_by_keys(existing, incoming, ["id"])
    return (
        existing.select("id", version.alias("old"))
        .unionByName(
            incoming.select("id", version.alias("new")), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .filter(col("old").isNull() | (col("new") > col("old")))
    )


def dated_reviews(reviews: DataFrame) -> DataFrame:
    """Project reviews to the gold schema, adding the year, month and day of ``created_at``."""
    columns = [
        "id",
        "user_id",
        "message_id",
        "reaction_type",
        "restaurant_name",
        "created_at",
    ]
    return reviews.select(columns).withColumns(date_parts("created_at"))


def compute_daily_stats(reviews: DataFrame) -> DataFrame:
    """Count reactions per restaurant and UTC date."""
    return (
        reviews.groupBy("restaurant_name", to_date("created_at").alias("date"))
        .agg(*reaction_counts())
        .withColumns(date_parts("date"))
        .select("restaurant_name", "date", "year", "month", "day", *COUNT_COLUMNS)
    )


def compute_period_stats(reviews: DataFrame, grain: str) -> DataFrame:
    """Compute reaction counts and percentages at one of the ``GRAINS``."""
    grouped = reviews.withColumns(date_parts("created_at")).groupBy(*GRAINS[grain])
    return grouped.agg(*reaction_counts()).withColumns(percentage_columns())


def roll_up(counts: DataFrame, grain: str) -> DataFrame:
    """Roll up finer-grained counts to match ``compute_period_stats`` without rereading reviews."""
    return (
        counts.groupBy(*GRAINS[grain])
        .agg(*sum_counts())
        .withColumns(percentage_columns())
    )


def aggregate_all_grains(monthly: DataFrame, aggregates: Sequence[Column]) -> DataFrame:
    """Aggregate restaurant-month rows to all ``GRAINS`` in one pass, labelled by ``grain``."""
    finest_grain = GRAINS["restaurant_month"]
    grain = concat_ws(
        "_",
        when(grouping("restaurant_name") == 0, "restaurant").otherwise("total"),
        when(grouping("month") == 0, "month").otherwise("year"),
    )
    grouped = monthly.groupingSets(
        [list(columns) for columns in GRAINS.values()], *finest_grain
    )
    stats = grouped.agg(*aggregates, grain.alias("grain"))
    return stats.select("grain", *stats.columns[:-1])
