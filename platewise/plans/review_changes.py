"""Review change history, derived from the versions in the bronze log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, when

from platewise.functions.reactions import is_like
from platewise.functions.time import date_parts, month_start, seconds_between
from platewise.operators.latest import get_latest_per_key
from platewise.operators.merge import find_unmatched_rows
from platewise.operators.reviews import (
    REVIEW_SEQUENCE_COLUMNS,
    find_review_changes,
    filter_valid_reviews,
)
from platewise.operators.skew import reduce_per_key
from platewise.operators.timeline import build_version_timeline
from platewise.plans.views import (
    get_hot_review_keys,
    read_review_log,
    read_valid_reviews,
)
from platewise.schemas import REVIEW_TIE_BREAK, REVIEW_VERSION_KEY
from platewise.sources.inputs import read_input
from platewise.sources.scratch import materialize, resolve_output_dir
from platewise.sources.tables import overwrite_table


def reviews_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history table: every review version with its validity interval."""
    history = _read_review_versions(spark, data_dir).select(
        "id",
        col("version_number").cast("int"),
        "user_id",
        "message_id",
        "reaction_type",
        "restaurant_name",
        col("created_at").alias("valid_from"),
        col("next_time").alias("valid_to"),
        col("next_time").isNull().alias("is_current"),
    )
    return overwrite_table(
        history, f"{resolve_output_dir(spark, out_dir)}/reviews_history"
    )


def reaction_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and mean elapsed time of each reaction transition per restaurant."""
    transition_keys = ["restaurant_name", "from_reaction", "to_reaction"]
    return (
        _read_review_versions(spark, data_dir)
        .filter(col("previous").isNotNull())
        .withColumn("from_reaction", col("previous.reaction_type"))
        .withColumnRenamed("reaction_type", "to_reaction")
        .groupBy(*transition_keys, "id")
        .agg(
            count("*").alias("steps"),
            F.sum(seconds_between("previous.created_at", "created_at")).alias(
                "seconds"
            ),
        )
        .groupBy(transition_keys)
        .agg(
            F.sum("steps").alias("transitions"),
            count("*").alias("review_count"),
            (F.sum("seconds").cast("double") / F.sum("steps")).alias("mean_seconds"),
        )
    )


def reviews_load_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the inserts and updates that the next load will make to the current reviews."""
    log = read_review_log(spark, data_dir)
    source = filter_valid_reviews(read_input(spark, data_dir, "user_reactions"))
    new_rows = materialize(find_unmatched_rows(source, log, REVIEW_VERSION_KEY))
    diff_columns = [
        col(f"{side}.{column}").alias(f"{side}_{column}")
        for column in ("reaction_type", "created_at", "restaurant_name")
        for side in ("old", "new")
    ]
    change_type = (
        when(col("old").isNull(), "insert").otherwise("update").alias("change_type")
    )
    return find_review_changes(filter_valid_reviews(log), new_rows).select(
        "id", change_type, *diff_columns
    )


def stats_monthly_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's monthly counts as of month end with their current values.

    The month-end counts include reviews whose latest version at that time fell in that month. The
    current counts exclude those since superseded by a version in a later month.
    """

    def get_month_end_versions(log: DataFrame) -> DataFrame:
        log_with_month = log.withColumn("month_start", month_start("created_at"))
        month_end_versions = get_latest_per_key(
            log_with_month, ["id", "month_start"], REVIEW_SEQUENCE_COLUMNS
        )
        next_version_month = lead("month_start").over(
            Window.partitionBy("id").orderBy("month_start")
        )
        return month_end_versions.withColumn("stands", next_version_month.isNull())

    log = read_valid_reviews(spark, data_dir)
    hot_keys = get_hot_review_keys(spark, data_dir, ["id"])
    return (
        reduce_per_key(log, hot_keys, get_month_end_versions)
        .withColumns(date_parts("month_start"))
        .groupBy("restaurant_name", "year", "month")
        .agg(
            count("*").alias("total_at_close"),
            count_if(is_like()).alias("positive_at_close"),
            count_if("stands").alias("total_now"),
            count_if(col("stands") & is_like()).alias("positive_now"),
        )
    )


def _read_review_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    log = read_valid_reviews(spark, data_dir)
    hot_keys = get_hot_review_keys(spark, data_dir, ["id"])
    return build_version_timeline(
        log, hot_keys, "created_at", REVIEW_TIE_BREAK, carry=["reaction_type"]
    )
