"""Streaming menu ingestion and incremental joins of menus with reactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from platewise.operators.menus import MENU_DAY_KEYS, is_complete, filter_open_menus
from platewise.operators.merge import find_unmatched_rows
from platewise.operators.reviews import filter_valid_reviews
from platewise.operators.skew import many_to_many_join
from platewise.schemas import MENU_VERSION_KEY, MENUS_SCHEMA
from platewise.sources.inputs import get_or_create_log, stream_input
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import Batch, StoredTable
from platewise.streaming.feeds import (
    month_partition_expr,
    read_affected_partitions,
    start_feed,
)

_MENU_COLUMNS = (*MENU_DAY_KEYS, "menu_id", "menu_timestamp")
_REVIEW_COLUMNS = (
    *MENU_DAY_KEYS,
    "review_id",
    "user_id",
    "reaction_type",
    "created_at",
)
_PAIRS_SCHEMA = """
    restaurant_name string, menu_date date, menu_id long, menu_timestamp timestamp_ntz,
    review_id long, user_id long, reaction_type string, created_at timestamp_ntz
"""


class MenuIngest:
    """Appends each menu version to bronze once, regardless of duplicate or late delivery.

    All bronze keys, including those from other loads, are copied to a table partitioned by month,
    from which each batch reads only the affected months. Rows with a null key column cannot be
    deduplicated, so they are quarantined instead.
    """

    def __init__(self, bronze: StoredTable, out_dir: str):
        spark = bronze.spark
        key_schema = StructType([MENUS_SCHEMA[name] for name in MENU_VERSION_KEY])
        self.bronze = bronze
        self.quarantine = StoredTable.create(
            spark, f"{out_dir}/menus_quarantine", MENUS_SCHEMA
        )
        self.keys = StoredTable.create(
            spark,
            f"{bronze.path}/_keys",
            key_schema,
            partition_by=month_partition_expr("menu_timestamp"),
        )

    def start(self, source: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_feed(source, "source", self.bronze, self._store, every)

    def gained(self) -> DataFrame:
        """Return the rows added to bronze by streaming writes."""
        return self.bronze.read(
            commit for commit in self.bronze.commits() if commit.batch
        )

    def _store(self, rows: DataFrame, batch: Batch) -> None:
        has_key = is_complete(MENU_VERSION_KEY)
        valid_df = rows.filter(has_key)
        self._copy_new_keys()
        existing_keys_df = read_affected_partitions(
            self.keys, "menu_timestamp", valid_df
        )
        new_df = find_unmatched_rows(
            valid_df, existing_keys_df, MENU_VERSION_KEY, deduplicate_by=()
        )
        self.bronze.append(new_df, batch)
        self.quarantine.append(rows.filter(~has_key), batch)

    def _copy_new_keys(self) -> None:
        high_water_mark = max(
            (commit.batch.number for commit in self.keys.history()), default=-1
        )
        if new_commits := [
            commit
            for commit in self.bronze.commits()
            if commit.number > high_water_mark
        ]:
            valid_df = self.bronze.read(new_commits).filter(
                is_complete(MENU_VERSION_KEY)
            )
            self.keys.append(valid_df, Batch("bronze", new_commits[-1].number))


class MenuReactions:
    """Joins open menus with valid reactions on restaurant and day, regardless of arrival order.

    Spark's stream-stream join would keep both sides in its state store indefinitely, with all rows
    for a hot key in one partition. A table is used instead, and batches read only affected months.
    """

    def __init__(self, spark: SparkSession, out_dir: str):
        self.arrivals = StoredTable.create(
            spark,
            f"{out_dir}/menu_reactions_arrivals",
            _PAIRS_SCHEMA,
            partition_by=month_partition_expr("menu_date"),
        )
        self.pairs = StoredTable.create(
            spark, f"{out_dir}/menu_reactions", _PAIRS_SCHEMA
        )

    def start(
        self, menus: DataFrame, reviews: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        menus = (
            filter_open_menus(menus)
            .withColumnRenamed("id", "menu_id")
            .select(*_MENU_COLUMNS)
        )
        reviews = (
            filter_valid_reviews(reviews)
            .withColumns({"review_id": col("id"), "menu_date": to_date("created_at")})
            .select(*_REVIEW_COLUMNS)
        )
        combined_df = menus.unionByName(reviews, allowMissingColumns=True)
        return start_feed(combined_df, "bronze", self.arrivals, self._store, every)

    def _store(self, rows: DataFrame, batch: Batch) -> None:
        commit = self.arrivals.append(rows, batch)
        new_df = self.arrivals.read([commit])
        prior_commits = [c for c in self.arrivals.commits() if c.number < commit.number]
        existing_df = read_affected_partitions(
            self.arrivals, "menu_date", new_df, prior_commits
        )
        # Emit each pair once, in the batch that contains its later-arriving side.
        pairs_df = _join_menus_and_reviews(
            new_df, existing_df.unionByName(new_df)
        ).unionByName(_join_menus_and_reviews(existing_df, new_df))
        self.pairs.append(pairs_df, batch)


def _join_menus_and_reviews(
    menu_source_df: DataFrame, review_source_df: DataFrame
) -> DataFrame:
    menus = menu_source_df.filter(col("menu_id").isNotNull()).select(*_MENU_COLUMNS)
    reviews = review_source_df.filter(col("review_id").isNotNull()).select(
        *_REVIEW_COLUMNS
    )
    return many_to_many_join(reviews, menus, MENU_DAY_KEYS)


def stream_ingest_menus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream menus into bronze, ingesting each version once, and return the added rows."""
    out_dir = resolve_output_dir(spark, out_dir)
    ingest = MenuIngest(
        get_or_create_log(spark, data_dir, out_dir, "menus_bronze", MENUS_SCHEMA),
        out_dir,
    )
    ingest.start(stream_input(spark, data_dir, "menus"), every).awaitTermination()
    return ingest.gained()


def stream_menu_reactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Join the reaction and menu streams on restaurant and day, and return the matched pairs."""
    matcher = MenuReactions(spark, resolve_output_dir(spark, out_dir))
    menus = stream_input(spark, data_dir, "menus_bronze")
    reviews = stream_input(spark, data_dir, "user_reviews_bronze")
    matcher.start(menus, reviews, every).awaitTermination()
    return matcher.pairs.read()
