"""Review table maintenance beyond insert-only loads and refreshes: repair, sync and erasure."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    lower,
    min_by,
    struct,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructType

from platewise.functions.reactions import COUNT_COLUMNS, REVIEW_RULES
from platewise.operators.expectations import violates_rule, filter_invalid, passes_all
from platewise.operators.reviews import (
    GRAINS,
    REVIEW_SEQUENCE_COLUMNS,
    find_review_changes,
    filter_valid_reviews,
)
from platewise.operators.sizing import prefilter_by_keys
from platewise.operators.skew import HotKeys, lookup_join
from platewise.plans.ingest import REVIEW_LOAD, get_erasures_path
from platewise.plans.views import read_review_log
from platewise.schemas import REVIEWS_SCHEMA
from platewise.sources.inputs import read_input
from platewise.sources.scratch import materialize, resolve_output_dir
from platewise.sources.tables import Batch, StoredTable, overwrite_table
from platewise.streaming.feeds import make_restart_batch
from platewise.streaming.review_tables import ReviewTables

# Auxiliary tables that also hold row-level review data, in addition to the eight refresh tables.
_REPAIRS = "review_repairs"
_QUARANTINE = "reviews_quarantine"
_SYNC_LOG = "review_sync_log"


def repair_quarantined_reviews(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair rejected reviews whose values can be inferred from the log, and return the changes.

    Reactions are trimmed and lowercased, and missing restaurants are imputed from other reviews of
    the same message. Rows that become valid propagate through clean and silver to gold; the rest
    stay quarantined. Bronze is not modified. ``review_repairs`` records each repaired row with its
    ``original`` so that no row is repaired twice.
    """
    tables = _refresh_through_silver(spark, data_dir, out_dir)
    before_df = tables.silver.read()
    log_df = read_review_log(spark, data_dir)
    schema = StructType([*REVIEWS_SCHEMA]).add("original", REVIEWS_SCHEMA)
    repairs = StoredTable.create(spark, f"{tables.out_dir}/{_REPAIRS}", schema)

    is_invalid = violates_rule(passes_all(REVIEW_RULES))
    rejected_df = materialize(
        log_df.filter(is_invalid).exceptAll(repairs.read().select("original.*"))
    )
    candidates_df = _attempt_repairs(rejected_df, filter_valid_reviews(log_df))
    repaired_df = filter_valid_reviews(candidates_df)
    unrepairable_df = candidates_df.filter(is_invalid).select("original.*")
    overwrite_table(
        filter_invalid(unrepairable_df, REVIEW_RULES), f"{tables.out_dir}/{_QUARANTINE}"
    )
    # Read the rows back so their size is known, which avoids shuffling silver when there are few.
    repaired_df = repairs.read(
        [] if repaired_df.isEmpty() else [repairs.append(repaired_df)]
    )
    # A previous run may have failed after recording its repairs but before propagating them.
    propagated_batches = {commit.batch for commit in tables.clean.history()}
    for commit in repairs.commits():
        if (
            commit.first == commit.number
            and Batch("repair", commit.number) not in propagated_batches
        ):
            tables.clean.append(repairs.read([commit]), Batch("repair", commit.number))
    tables.update_silver()
    tables.update_gold()

    change_type = (
        when(col("old").isNull(), "insert").otherwise("update").alias("change_type")
    )
    old_reaction = col("old.reaction_type").alias("old_reaction_type")
    changes_df = find_review_changes(before_df, repaired_df).select(
        "id", "new.*", "old"
    )
    return changes_df.select(*REVIEWS_SCHEMA.names, change_type, old_reaction)


def sync_reviews_with_source(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reconcile silver and gold with a full source snapshot, and return the changes.

    The source takes precedence even with an older timestamp, which catches silent edits. IDs
    missing from the source are deleted, and IDs with only invalid source rows are left unchanged.
    Changes are appended to ``review_sync_log`` before being applied. Bronze is not modified.
    """
    tables = _refresh_through_silver(spark, data_dir, out_dir)
    schema = StructType([*REVIEWS_SCHEMA]).add("change_type", StringType())
    sync_log = StoredTable.create(spark, f"{tables.out_dir}/{_SYNC_LOG}", schema)
    silver_df = tables.silver.read()
    source = read_input(spark, data_dir, REVIEW_LOAD.source)
    changes_df = materialize(_diff_against_source(silver_df, source))
    if not changes_df.isEmpty():
        # Log once per silver version, so a retry applies the changes that were already logged.
        changes_df = sync_log.read(
            [sync_log.append(changes_df, tables.silver.table.version())]
        )
        upserts_df = changes_df.filter(col("change_type") != "delete").drop(
            "change_type"
        )
        tables.silver.table.replace(
            silver_df.join(changes_df, "id", "left_anti").unionByName(upserts_df)
        )
    tables.update_gold()
    return changes_df


def erase_inactive_users(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    active_since: date = date(2023, 1, 1),
) -> DataFrame:
    """Erase users with no reactions since ``active_since``, reload, and restate monthly counts.

    Their rows are removed from bronze, clean, silver and gold, and later loads into this log do not
    restore them. Returns each restaurant's monthly counts alongside ``reviews_before``.

    No files are deleted. Directories that held the rows are listed as superseded for a retention
    job to remove, and a log adopted from plain Parquet stops reading the original files.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    bronze = REVIEW_LOAD.open_log(spark, data_dir, out_dir)
    tables = ReviewTables(spark, data_dir, out_dir, str(bronze.path))
    before_df = tables.refresh()["stats_restaurant_monthly"]

    cutoff = lit(active_since).cast("timestamp_ntz")
    inactive_users_df = materialize(
        bronze.read()
        .withColumn("in_bronze", lit(True))
        .unionByName(
            read_input(spark, data_dir, REVIEW_LOAD.source), allowMissingColumns=True
        )
        .groupBy("user_id")
        .agg(
            count_if(col("created_at") >= cutoff).alias("recent"),
            bool_or("in_bronze").alias("in_bronze"),
        )
        .filter(col("user_id").isNotNull() & (col("recent") == 0))
        .select("user_id", cutoff.alias("erased_before"), "in_bronze")
    )
    new_erasures_df = inactive_users_df.drop("in_bronze")
    erasures = StoredTable.create(
        spark, get_erasures_path(str(bronze.path)), new_erasures_df.schema
    )
    latest_cutoff = F.max("erased_before").alias("erased_before")
    erasures.replace(
        erasures.read()
        .unionByName(new_erasures_df)
        .groupBy("user_id")
        .agg(latest_cutoff)
    )
    _erase_users(inactive_users_df, bronze, tables)

    REVIEW_LOAD.run_in_folder(spark, data_dir, out_dir)
    after_df = tables.refresh()["stats_restaurant_monthly"]
    join_keys = list(GRAINS["restaurant_month"])
    before_df = before_df.select(
        *join_keys, col("total_reviews").alias("reviews_before")
    )
    return before_df.join(
        after_df.select(*join_keys, *COUNT_COLUMNS), join_keys, "full"
    ).fillna(0)


def _refresh_through_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> ReviewTables:
    tables = ReviewTables(spark, data_dir, resolve_output_dir(spark, out_dir))
    tables.update_clean()
    tables.update_silver()
    return tables


def _attempt_repairs(rejected_df: DataFrame, valid_df: DataFrame) -> DataFrame:
    """Normalize reactions and impute restaurant names, keeping each input row in ``original``."""
    has_name = col("restaurant_name").isNotNull()
    # Materialize so Spark doesn't estimate this subset to be as large as all rejected rows.
    missing_name_df = materialize(rejected_df.filter(~has_name))
    most_common_name = min_by(
        "restaurant_name", struct(-col("reviews"), "restaurant_name")
    )
    name_lookup_df = (
        prefilter_by_keys(valid_df, missing_name_df, ["message_id"])
        .groupBy("message_id", "restaurant_name")
        .agg(count_distinct("id").alias("reviews"))
        .groupBy("message_id")
        .agg(most_common_name.alias("usual_name"))
    )
    repair_exprs = {
        "original": struct(*REVIEWS_SCHEMA.names),
        "reaction_type": lower(trim("reaction_type")),
        "restaurant_name": coalesce("restaurant_name", "usual_name"),
    }
    enriched_df = materialize(
        lookup_join(missing_name_df, name_lookup_df, ["message_id"], "left")
    )
    combined_df = rejected_df.filter(has_name).unionByName(
        enriched_df, allowMissingColumns=True
    )
    return combined_df.withColumns(repair_exprs).select(
        *REVIEWS_SCHEMA.names, "original"
    )


def _diff_against_source(silver_df: DataFrame, source: DataFrame) -> DataFrame:
    """Return the row to upsert or delete for each changed ID, with its ``change_type``."""
    version = struct(*REVIEW_SEQUENCE_COLUMNS)
    valid_version = when(passes_all(REVIEW_RULES), version).alias("new")
    source_versions_df = source.select(
        "id", valid_version, lit(True).alias("is_listed")
    )
    change_type = (
        when(col("is_listed").isNull(), "delete")
        .when(col("old").isNull() & col("new").isNotNull(), "insert")
        .when(col("old") != col("new"), "update")
    )
    return (
        silver_df.select("id", version.alias("old"))
        .unionByName(source_versions_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(*(F.max(name).alias(name) for name in ("old", "new", "is_listed")))
        .select(
            "id",
            coalesce("new", "old").alias("version"),
            change_type.alias("change_type"),
        )
        .filter(col("change_type").isNotNull())
        .select("id", "version.*", "change_type")
        .select(*REVIEWS_SCHEMA.names, "change_type")
    )


def _erase_users(
    users_df: DataFrame, bronze: StoredTable, tables: ReviewTables
) -> None:
    """Overwrite each table without the users' rows, using restart batches so streams can resume.

    ``users_df`` holds each ``user_id`` to erase; ``in_bronze`` flags those with rows in bronze.
    """
    user_ids_df = users_df.select("user_id")
    has_overrides = _has_silver_overrides(tables)
    # If all rows came from bronze, its hot keys can be detected once and reused for every table.
    hot_users = None if has_overrides else HotKeys(bronze.read(), ["user_id"])

    def join_user_ids(df: DataFrame, how: str) -> DataFrame:
        return lookup_join(
            df, user_ids_df, ["user_id"], how, hot_keys=hot_users
        ).select(df.columns)

    for name in (_REPAIRS, _QUARANTINE, _SYNC_LOG):
        if StoredTable.exists(bronze.spark, location := f"{tables.out_dir}/{name}"):
            table = StoredTable(bronze.spark, location)
            table.replace(join_user_ids(table.read(), "left_anti"))
    silver_df = tables.silver.read()
    if (
        users_df.filter("in_bronze").isEmpty()
        and join_user_ids(silver_df, "left_semi").isEmpty()
    ):
        return
    overwrite_commit = bronze.replace(join_user_ids(bronze.read(), "left_anti"))
    clean_df = join_user_ids(tables.clean.read(), "left_anti")
    overwrite_commit = tables.clean.replace(
        clean_df, make_restart_batch(overwrite_commit)
    )
    # If a review's current version is erased, fall back to an earlier version by another user.
    versions_df = tables.clean.read()
    if has_overrides:
        erased_ids_df = join_user_ids(silver_df, "left_semi").select("id")
        fallback_df = lookup_join(versions_df, erased_ids_df, ["id"], "left_semi")
        versions_df = join_user_ids(silver_df, "left_anti").unionByName(fallback_df)
    tables.silver.replace(versions_df, make_restart_batch(overwrite_commit))


def _has_silver_overrides(tables: ReviewTables) -> bool:
    """Return whether silver may differ from the latest versions in the clean table.

    Also checks for the sync log, since a sync's commit may have expired from silver's history.
    """
    batches = [commit.batch for commit in tables.silver.table.history()]
    is_derived_from_clean = all(
        batch and batch.feed.startswith(("clean", "restart")) for batch in batches
    )
    return not is_derived_from_clean or StoredTable.exists(
        tables.spark, f"{tables.out_dir}/{_SYNC_LOG}"
    )
