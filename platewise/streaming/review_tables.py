"""Review refresh pipeline: bronze, clean, silver and the six gold tables."""

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, year

from platewise.functions.reactions import (
    COUNT_COLUMN_BY_REACTION,
    REVIEW_RULES,
    reaction_counts,
)
from platewise.operators.expectations import filter_valid
from platewise.operators.reviews import REVIEW_SEQUENCE_COLUMNS, filter_valid_reviews
from platewise.plans.gold import rebuild_gold
from platewise.plans.ingest import REVIEW_LOAD
from platewise.schemas import REVIEW_TIE_BREAK, REVIEWS_SCHEMA
from platewise.sources.catalog import (
    is_path,
    ensure_schema,
    publish_view,
    build_select_sql,
    stream_table,
)
from platewise.sources.files import SharedPath
from platewise.sources.inputs import resolve_input_path, read_input, stream_input
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import Batch, StoredTable
from platewise.streaming.feeds import follow_table
from platewise.streaming.upserts import KeyedTable, merge_latest
from platewise.streaming.validation import RULE_METRICS_SCHEMA, start_validation

# Matches the event that the source writes when a user withdraws a reaction.
WITHDRAWN_CONDITION = "reaction_type = 'removed'"


def get_or_create_silver_table(
    spark: SparkSession,
    location: str,
    key: str = "id",
    sequence_by: str = "created_at",
    delete_when: Column | None = None,
    partition_by: str | None = None,
) -> KeyedTable:
    """Return the table holding the latest version of each review, creating it if needed."""
    merge_fn = merge_latest([sequence_by, *REVIEW_TIE_BREAK])
    return KeyedTable(
        spark,
        location,
        REVIEWS_SCHEMA,
        [key],
        merge_fn,
        delete_when,
        partition_by,
        sequence_by=sequence_by,
    )


class ReviewTables:
    """Maintains the clean, silver and six gold tables in ``out_dir`` from a bronze log.

    The source is ``bronze_table``, a catalog name or a path. It defaults to the log in ``data_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        bronze_table: str | None = None,
    ):
        self.spark, self.out_dir = spark, out_dir
        self._data_dir = data_dir
        self._bronze_table = bronze_table
        self.clean = StoredTable.create(
            spark, f"{out_dir}/reviews_bronze_clean", REVIEWS_SCHEMA
        )

    @cached_property
    def silver(self) -> KeyedTable:
        return get_or_create_silver_table(self.spark, f"{self.out_dir}/reviews_silver")

    def refresh(self) -> dict[str, DataFrame]:
        """Refresh all eight tables and return them keyed by name."""
        self.update_clean()
        self.update_silver()
        upstream = {
            "reviews_bronze_clean": self.clean.read(),
            "reviews_silver": self.silver.read(),
        }
        return upstream | self.update_gold()

    def update_clean(self) -> None:
        """Validate the bronze rows that no earlier run has processed."""
        metrics_table = StoredTable.create(
            self.spark, f"{self.out_dir}/rule_metrics", RULE_METRICS_SCHEMA
        )
        bronze_df, feed = self._follow_bronze()
        start_validation(
            bronze_df, REVIEW_RULES, self.clean, metrics_table, feed=feed
        ).awaitTermination()

    def update_silver(self) -> None:
        self.silver.start(
            *follow_table(self.clean, "clean", self.silver.replace)
        ).awaitTermination()

    def update_gold(self) -> dict[str, DataFrame]:
        """Rebuild the gold tables if silver has changed, and update the published views."""
        gold_tables = rebuild_gold(
            self.silver.read(), self.out_dir, self.silver.table.version()
        )
        for schema in filter(
            self.spark.catalog.databaseExists, self._published_in().names()
        ):
            publish_view(
                self.spark,
                f"{schema}.reviews_silver",
                _build_merged_view_sql(self.silver.table),
            )
            for name in ("reviews_bronze_clean", *gold_tables):
                table = StoredTable(self.spark, f"{self.out_dir}/{name}")
                publish_view(self.spark, f"{schema}.{name}", build_select_sql(table))
        return gold_tables

    def publish_in(self, schema: str) -> None:
        """Publish all eight tables as views in ``schema`` on every subsequent gold update."""
        marker = self._published_in() / schema
        if not marker.exists():
            marker.write_text("")

    def _published_in(self) -> SharedPath:
        return SharedPath(self.spark, f"{self.out_dir}/_published_in")

    def _follow_bronze(self) -> tuple[DataFrame, str]:
        def rebuild_clean(df: DataFrame, batch: Batch) -> None:
            self.clean.replace(filter_valid_reviews(df), batch)

        table = self._bronze_table or resolve_input_path(
            self.spark, self._data_dir, REVIEW_LOAD.target
        )
        if is_path(table) and StoredTable.exists(self.spark, table):
            return follow_table(
                StoredTable(self.spark, table), "validation", rebuild_clean
            )
        if self._bronze_table:
            return stream_table(self.spark, table, REVIEWS_SCHEMA), "validation"
        return _stream_bronze(self.spark, self._data_dir), "validation"


def reviews_bronze_clean(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate the bronze stream, append valid rows to the clean table, and return that table."""
    tables = ReviewTables(spark, data_dir, resolve_output_dir(spark, out_dir))
    tables.update_clean()
    return tables.clean.read()


def reviews_silver(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the bronze stream's valid rows directly into the silver table, and return it."""
    silver = get_or_create_silver_table(
        spark, f"{resolve_output_dir(spark, out_dir)}/reviews_silver"
    )
    silver.start(
        filter_valid_reviews(_stream_bronze(spark, data_dir)), "bronze"
    ).awaitTermination()
    return silver.read()


def reviews_silver_with_deletes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "id",
    sequence_by: str = "created_at",
    delete_when: str = WITHDRAWN_CONDITION,
) -> DataFrame:
    """Maintain a silver table that excludes reviews whose latest change is a delete.

    ``delete_when`` is the SQL condition that marks a delete. A newer change restores the review; a
    late-arriving older change never does.
    """
    rules = {
        **REVIEW_RULES,
        "valid_review": f"{REVIEW_RULES['valid_review']} OR ({delete_when})",
    }
    location = f"{resolve_output_dir(spark, out_dir)}/reviews_silver_with_deletes"
    silver = get_or_create_silver_table(
        spark, location, key, sequence_by, expr(delete_when)
    )
    silver.start(
        filter_valid(_stream_bronze(spark, data_dir), rules), "bronze"
    ).awaitTermination()
    return silver.read()


def refresh_review_tables(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    bronze_table: str | None = None,
) -> DataFrame:
    """Refresh all review tables and return their row and reaction counts for reconciliation.

    ``bronze_table``, a catalog name or a path, overrides the bronze log in ``data_dir``.
    """
    tables = ReviewTables(
        spark, data_dir, resolve_output_dir(spark, out_dir), bronze_table
    ).refresh()
    return reduce(
        DataFrame.unionByName,
        (_summarize_table(name, df) for name, df in tables.items()),
    )


def reviews_source_to_gold(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load new reactions, refresh all review tables, and return the daily stats table.

    The first run builds the tables from the existing bronze log before loading.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    bronze = REVIEW_LOAD.open_log(spark, data_dir, out_dir)
    tables = ReviewTables(spark, data_dir, out_dir, str(bronze.path))
    if not tables.silver.table.commits():
        tables.refresh()
    REVIEW_LOAD.run_in_folder(spark, data_dir, out_dir)
    return tables.refresh()["stats_daily"]


def publish_review_tables(
    spark: SparkSession,
    data_dir: str,
    bronze_table: str | None = None,
    schema: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Load reactions into a catalog table, then refresh and publish all eight downstream tables.

    If ``bronze_table`` doesn't exist, it is seeded from the log in ``data_dir``. The tables are
    published as views in ``schema``, which every later refresh keeps up to date. Returns each
    table's row and reaction counts per year, read through those views.
    """
    schema, out_dir = ensure_schema(spark, schema, out_dir)
    bronze_table = bronze_table or f"{schema}.{REVIEW_LOAD.target}"
    if not spark.catalog.tableExists(bronze_table):
        read_input(spark, data_dir, REVIEW_LOAD.target).write.saveAsTable(bronze_table)
    REVIEW_LOAD.run(
        spark, resolve_input_path(spark, data_dir, REVIEW_LOAD.source), bronze_table
    )
    tables = ReviewTables(spark, data_dir, out_dir, bronze_table)
    tables.publish_in(schema)

    def summarize_by_year(name: str) -> DataFrame:
        df = spark.table(f"{schema}.{name}")
        with_year_df = (
            df if "year" in df.columns else df.withColumn("year", year("created_at"))
        )
        return _summarize_table(name, with_year_df, "year")

    return reduce(DataFrame.unionByName, map(summarize_by_year, tables.refresh()))


def _stream_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_input(spark, data_dir, REVIEW_LOAD.target)


def _build_merged_view_sql(silver_table: StoredTable) -> str:
    """Build the view SQL equivalent of ``KeyedTable.read`` for the silver table."""
    commits = silver_table.commits()
    if len(commits) <= 1:
        return build_select_sql(silver_table, commits)
    base_sql = build_select_sql(silver_table, commits[:1])
    recent_sql = build_select_sql(silver_table, commits[1:])
    columns = ", ".join(REVIEWS_SCHEMA.names)
    sequence_columns = ", ".join(REVIEW_SEQUENCE_COLUMNS)
    return f"""
        WITH bulk AS ({base_sql}), recent AS ({recent_sql}),
        contested AS (SELECT * FROM bulk SEMI JOIN recent USING (id) UNION ALL TABLE recent)
        SELECT * FROM bulk ANTI JOIN recent USING (id)
        UNION ALL
        SELECT latest.* FROM (
            SELECT max_by(struct({columns}), struct({sequence_columns})) AS latest
            FROM contested GROUP BY id
        )
    """


def _summarize_table(name: str, table: DataFrame, *group_columns: str) -> DataFrame:
    """Return the row and reaction counts of a row-level or aggregated table, overall or per group."""
    count_columns = list(COUNT_COLUMN_BY_REACTION.values())
    if "reaction_type" in table.columns:
        reaction_aggs = reaction_counts()
    else:
        reaction_aggs = [
            coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns
        ]
    totals_df = table.groupBy(*group_columns).agg(
        count("*").alias("row_count"), *reaction_aggs
    )
    return totals_df.select(
        lit(name).alias("table_name"), *group_columns, "row_count", *count_columns
    )
