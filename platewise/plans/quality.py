"""Data quality and source reconciliation reports for the bronze logs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from platewise.functions.menus import is_listed
from platewise.functions.reactions import REVIEW_RULES
from platewise.functions.text import digest, normalize_name
from platewise.operators import expectations
from platewise.operators.menus import is_complete
from platewise.operators.profile import profile_columns
from platewise.operators.skew import HotKeys, reduce_per_key
from platewise.plans.ingest import LOADS, BronzeLoad
from platewise.plans.views import read_menu_log, read_review_log
from platewise.sources.inputs import read_input
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import overwrite_table


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze reviews that pass and fail each validation rule."""
    return expectations.rule_metrics(read_review_log(spark, data_dir), REVIEW_RULES)


def reviews_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split the review log into a clean table and a quarantine table that lists the failed rules.

    Returns the quarantine table. Every row of the log is written to exactly one of the two.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    log = read_review_log(spark, data_dir)
    overwrite_table(
        expectations.filter_valid(log, REVIEW_RULES), f"{out_dir}/reviews_clean"
    )
    return overwrite_table(
        expectations.filter_invalid(log, REVIEW_RULES), f"{out_dir}/reviews_quarantine"
    )


def review_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per day, to show when the source began sending invalid rows.

    Rows without a timestamp are grouped under a null date.
    """
    is_dropped = expectations.violates_rule(expectations.passes_all(REVIEW_RULES))
    dropped_count = count_if(is_dropped).alias("dropped_rows")
    return (
        read_review_log(spark, data_dir)
        .groupBy(to_date("created_at").alias("date"))
        .agg(*expectations.failure_counts(REVIEW_RULES), dropped_count)
        .withColumnsRenamed(
            {rule: rule.replace("valid_", "failed_") for rule in REVIEW_RULES}
        )
        .withColumn("dropped_share", col("dropped_rows") / col("total_rows"))
    )


def bronze_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate merge keys with the number of distinct rows (``variants``) for each.

    One variant means harmless exact duplicates; more mean versions ordered only by a tie-breaker.
    """

    def find_conflicts(load: BronzeLoad) -> DataFrame:
        def count_variants(log: DataFrame) -> DataFrame:
            variants_by_key = log.groupBy(log.columns).count().groupBy(*load.keys)
            return variants_by_key.agg(F.sum("count"), count("*"))

        log = _prepare_for_comparison(read_input(spark, data_dir, load.target), load)
        return (
            reduce_per_key(log, HotKeys(log, load.keys), count_variants)
            .toDF("id", "version_time", "row_count", "variants")
            .filter(col("row_count") > 1)
            .select(lit(load.target).alias("table_name"), "*")
        )

    return reduce(DataFrame.unionByName, map(find_conflicts, LOADS))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source table with its bronze log by id.

    Findings are ``not_loaded`` for ids only in the source, ``deleted`` for ids only in the log,
    ``new_version`` for a timestamp missing from the log, and ``lost_edit`` for a row updated
    without a new timestamp, which an insert-only load can never pick up.
    """
    in_source = col("in_source")
    in_log = col("in_log")

    def reconcile(load: BronzeLoad) -> DataFrame:
        def read_with_origin(name: str) -> DataFrame:
            origin = {
                "in_source": lit(name == load.source),
                "in_log": lit(name == load.target),
            }
            return _prepare_for_comparison(
                read_input(spark, data_dir, name), load
            ).withColumns(origin)

        def summarize_ids(rows: DataFrame) -> DataFrame:
            origin_flags = [
                bool_or(in_source).alias("in_source"),
                bool_or(in_log).alias("in_log"),
            ]
            return (
                rows.groupBy(load.schema.names)
                .agg(*origin_flags)
                .groupBy(*load.keys)
                .agg(*origin_flags, bool_or(~in_log).alias("has_unlogged_row"))
                .groupBy("id")
                .agg(
                    *origin_flags,
                    bool_or(~in_log).alias("has_unlogged_time"),
                    bool_or(in_log & col("has_unlogged_row")).alias("has_lost_edit"),
                )
            )

        combined = read_with_origin(load.source).unionByName(
            read_with_origin(load.target)
        )
        summary = reduce_per_key(combined, HotKeys(combined, ["id"]), summarize_ids)
        findings = array(
            when(~in_log, "not_loaded"),
            when(~in_source, "deleted"),
            when(in_log & col("has_unlogged_time"), "new_version"),
            when(col("has_lost_edit"), "lost_edit"),
        )
        source_table = lit(load.source).alias("source_table")
        return summary.select(
            source_table, "id", explode(findings).alias("finding")
        ).dropna()

    return reduce(DataFrame.unionByName, map(reconcile, LOADS))


def restaurant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map names that differ only in case or whitespace to their most frequent spelling."""
    spellings = (
        read_menu_log(spark, data_dir)
        .select("restaurant_name")
        .unionByName(read_review_log(spark, data_dir).select("restaurant_name"))
        .filter(col("restaurant_name").isNotNull())
        .groupBy("restaurant_name")
        .agg(count("*").alias("row_count"))
        .withColumn("folded_name", normalize_name("restaurant_name"))
    )
    most_frequent = min_by(
        "restaurant_name", struct(-col("row_count"), "restaurant_name")
    )
    canonical_names = spellings.groupBy("folded_name").agg(
        most_frequent.alias("usual_name")
    )
    return spellings.join(canonical_names, "folded_name").select(
        "restaurant_name", "folded_name", "usual_name", "row_count"
    )


def menus_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each menu column's type and non-null count before and after the menu filters."""
    menus = read_menu_log(spark, data_dir)
    filters = {
        "non_null_all": lit(True),
        "non_null_listed": is_listed(),
        "non_null_open": is_listed() & is_complete(menus.columns),
    }
    return profile_columns(menus, filters)


def _prepare_for_comparison(rows: DataFrame, load: BronzeLoad) -> DataFrame:
    """Keep rows with a complete merge key, and replace any menu text with its hash."""
    keyed = rows.filter(is_complete(load.keys))
    return (
        keyed.withColumn("menu_raw", digest("menu_raw"))
        if "menu_raw" in rows.columns
        else keyed
    )
