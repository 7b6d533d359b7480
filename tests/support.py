"""Test helpers for building input tables and comparing results."""

import math
import uuid
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from platewise.definitions import load_sql_definitions, with_shared_views
from platewise.schemas import INPUT_SCHEMAS
from platewise.settings import BATCH_BYTES, HOT_KEY_ROWS, LEXICON_BYTES, REWRITE_BYTES

SQL_DEFINITIONS = load_sql_definitions()

# Force small inputs through the code paths used for large and skewed data.
LARGE_DATA_CONF = {
    LEXICON_BYTES.key: 0,
    HOT_KEY_ROWS.key: 20,
    REWRITE_BYTES.key: 0,
    BATCH_BYTES.key: 1,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
}


def at(text: str | None) -> datetime | None:
    return text and datetime.fromisoformat(text)


def review(
    id=1, time="2023-05-02 11:00", reaction="like", restaurant="aino", user=1, message=1
):
    return id, user, message, reaction, at(time), restaurant


def menu(
    text="keitto", id=1, day="2023-05-02", restaurant="aino", time="2023-05-02 06:00"
):
    return id, day and date.fromisoformat(day), text, restaurant, at(time)


def add_rows(folder: Path | str, table_name: str, rows: Iterable[tuple]) -> None:
    """Append rows to an input table as a single Parquet file."""
    schema = to_arrow_schema(INPUT_SCHEMAS[table_name])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write and then rename so a running stream never reads a partial file.
    pq.write_table(pa.Table.from_pylist(records, schema), table_dir / "_unfinished")
    (table_dir / "_unfinished").rename(table_dir / f"{uuid.uuid4().hex}.parquet")


def write_tables(folder: Path, **rows: Iterable[tuple]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for table_name in INPUT_SCHEMAS:
        add_rows(folder, table_name, rows.get(table_name, ()))
    return str(folder)


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table_name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{table_name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(table_name)
    return connection


def run_reference_query(query: str, data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    """Run a query over the shared SQL views to get exact results for validating an estimate."""
    return connect_duckdb(data_dir).execute(with_shared_views(query))


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def assert_same_rows(
    actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows are equal as multisets, with a relative tolerance of 1e-10 for doubles."""

    def sort_rows(rows):
        return sorted(
            rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
        )

    def values_equal(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10)
        return left == right

    actual = sort_rows(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual
    )
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql_definition(
    df: DataFrame, job: str, data_dir: Path | str
) -> None:
    """Assert that ``df`` has the same columns, types and rows as the job's SQL definition."""
    connection = connect_duckdb(data_dir)
    expected = connection.sql(SQL_DEFINITIONS[job])
    types = [_SPARK_TYPES[str(data_type)] for data_type in expected.types]
    assert df.dtypes == list(zip(expected.columns, types, strict=True)), df.dtypes
    assert_same_rows(df, expected.fetchall())


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return sum_shuffle_records(execution.executedPlan())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]):
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
