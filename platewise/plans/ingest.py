"""Ingestion from the source tables into the append-only bronze logs."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from platewise import schemas
from platewise.operators.merge import find_unmatched_rows
from platewise.operators.profile import count_table_rows
from platewise.operators.sizing import is_small
from platewise.operators.skew import lookup_join
from platewise.sources.catalog import create_if_absent, is_path, read_table
from platewise.sources.inputs import get_or_create_log, resolve_input_path, read_input
from platewise.sources.jdbc import Database, extract_table
from platewise.sources.scratch import ScratchSpace, resolve_output_dir
from platewise.sources.tables import StoredTable


@dataclass(frozen=True)
class BronzeLoad:
    """An insert-only merge of a full source snapshot into its log. Existing rows never change.

    ``source`` and ``target`` are table names within a data directory. ``nulls_match`` and
    ``deduplicate_by`` are passed to ``find_unmatched_rows``.
    """

    source: str
    target: str
    schema: StructType
    keys: Sequence[str]
    nulls_match: bool = False
    deduplicate_by: Sequence[str] | None = None

    def run(self, spark: SparkSession, source: str, target: str) -> None:
        """Load ``source`` into ``target`` (table names or paths), creating the target if absent."""
        self._merge(read_table(spark, source, self.schema), target)

    def run_from_database(
        self,
        spark: SparkSession,
        database: Database,
        table: str,
        target: str,
        **slicing: Any,
    ) -> None:
        """Load a database table, passing the ``slicing`` partition options to ``extract_table``.

        The extract is staged in scratch space first, so the database is read only once.
        """
        with ScratchSpace(spark) as scratch:
            source_df = extract_table(spark, database, table, self.schema, **slicing)
            self._merge(scratch.materialize(source_df), target)

    def run_in_folder(
        self, spark: SparkSession, data_dir: str, out_dir: str
    ) -> StoredTable:
        """Load the source in ``data_dir`` into the log in ``out_dir``, and return that log."""
        log = self.open_log(spark, data_dir, out_dir)
        self.run(spark, resolve_input_path(spark, data_dir, self.source), str(log.path))
        return log

    def open_log(self, spark: SparkSession, data_dir: str, out_dir: str) -> StoredTable:
        """Return the log in ``out_dir``, seeding it from the log in ``data_dir`` if it is new."""
        return get_or_create_log(spark, data_dir, out_dir, self.target, self.schema)

    def _merge(self, source: DataFrame, target: str) -> None:
        table = create_if_absent(source.sparkSession, target, self.schema)
        existing_rows = table.read()
        new_rows = find_unmatched_rows(
            _exclude_erased_rows(source, target),
            existing_rows,
            self.keys,
            nulls_match=self.nulls_match,
            deduplicate_by=self.deduplicate_by,
        )
        # A large log gets few new rows per load, so rebalance to avoid one small file per task.
        table.append(
            new_rows if is_small(existing_rows) else new_rows.hint("rebalance")
        )


MENU_LOAD = BronzeLoad(
    "menus", "menus_bronze", schemas.MENUS_SCHEMA, schemas.MENU_VERSION_KEY
)
REVIEW_LOAD = BronzeLoad(
    "user_reactions",
    "user_reviews_bronze",
    schemas.REVIEWS_SCHEMA,
    schemas.REVIEW_VERSION_KEY,
)
LOADS = (MENU_LOAD, REVIEW_LOAD)


def get_erasures_path(log_path: str) -> str:
    """Return the path of a review log's table of ``erased_before`` cutoffs per ``user_id``."""
    return f"{log_path}/_erasures"


def _exclude_erased_rows(source: DataFrame, target: str) -> DataFrame:
    """Drop erased rows so they aren't re-ingested. Rows at or after a user's cutoff are kept."""
    spark = source.sparkSession
    if not (is_path(target) and StoredTable.exists(spark, get_erasures_path(target))):
        return source
    joined = lookup_join(
        source,
        StoredTable(spark, get_erasures_path(target)).read(),
        ["user_id"],
        "left",
    )
    cutoff = col("erased_before")
    return joined.filter(cutoff.isNull() | (col("created_at") >= cutoff)).select(
        source.columns
    )


def ingest_menus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = MENU_LOAD.source,
    target: str = MENU_LOAD.target,
) -> DataFrame:
    """Append new and changed menus to the bronze log, and return the log."""
    load = replace(MENU_LOAD, source=source, target=target)
    return load.run_in_folder(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    ).read()


def ingest_reviews(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    source: str = REVIEW_LOAD.source,
    target: str = REVIEW_LOAD.target,
) -> DataFrame:
    """Append new and changed reactions to the bronze log, and return the log."""
    load = replace(REVIEW_LOAD, source=source, target=target)
    return load.run_in_folder(
        spark, data_dir, resolve_output_dir(spark, out_dir)
    ).read()


def ingest_reviews_idempotent(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    nulls_match: bool = True,
    deduplicate: bool = True,
    runs: int = 2,
) -> DataFrame:
    """Load reactions idempotently, and return the rows inserted across all runs.

    Key matching is null-safe and the source is deduplicated by key, so reruns insert nothing.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    deduplicate_by = schemas.REVIEW_TIE_BREAK if deduplicate else None
    load = replace(REVIEW_LOAD, nulls_match=nulls_match, deduplicate_by=deduplicate_by)
    log = load.open_log(spark, data_dir, out_dir)
    initial_commit_count = len(log.commits())
    for _ in range(runs):
        load.run_in_folder(spark, data_dir, out_dir)
    return log.read(log.commits()[initial_commit_count:])


def ingest_first_load_and_rerun(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, runs: int = 2
) -> DataFrame:
    """Run the initial load of both bronze logs, rerun it, and report row counts for each run.

    Each rerun reinserts rows with a null key column, because nulls never match.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    reports = []
    for load in LOADS:
        target = f"{out_dir}/{load.target}"
        for run_number in range(1, runs + 1):
            load.run(spark, resolve_input_path(spark, data_dir, load.source), target)
            log = StoredTable(spark, target)
            counts = count_table_rows(
                source_rows=read_input(spark, data_dir, load.source),
                inserted_rows=log.read(log.commits()[-1:]),
                target_rows=log.read(),
            )
            run_columns = lit(load.source).alias("source_table"), lit(run_number).alias(
                "run_number"
            )
            reports.append(counts.select(*run_columns, "*"))
    return reduce(DataFrame.unionByName, reports)
