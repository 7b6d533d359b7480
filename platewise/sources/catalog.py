"""Table access by catalog name or path.

An identifier containing a slash is a path to a stored table or plain Parquet. Any other identifier
refers to a view or table in the Spark catalog, such as ``lunch.menus_bronze``.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.sources.files import SharedPath
from platewise.sources.parquet import (
    conform_to_schema,
    read_external_parquet,
    stream_external_parquet,
)
from platewise.sources.scratch import resolve_output_dir
from platewise.sources.tables import Commit, StoredTable


class CatalogTable:
    """A catalog table used as a load target. Append atomicity depends on the table format."""

    def __init__(self, spark: SparkSession, name: str, schema: StructType):
        """Open the table, creating it in the session's default format if it does not exist."""
        self.spark = spark
        self.name = name
        self.schema = schema
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, schema=schema)

    def read(self) -> DataFrame:
        return conform_to_schema(self.spark.table(self.name), self.schema)

    def append(self, df: DataFrame) -> None:
        conform_to_schema(df, self.spark.table(self.name).schema).write.insertInto(
            self.name
        )


def is_path(table: str) -> bool:
    return "/" in table


def read_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read the table's current rows, conformed to ``schema``."""
    if not is_path(table):
        return conform_to_schema(spark.table(table), schema)
    if not StoredTable.exists(spark, table):
        return read_external_parquet(spark, table, schema)
    stored_table = StoredTable(spark, table)
    if _is_keyed_table(stored_table):
        raise ValueError(
            f"{table} takes upserts, which only its KeyedTable can merge for reading"
        )
    return conform_to_schema(stored_table.read(), schema)


def stream_table(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Read an append-only table as a stream, conformed to ``schema``."""
    if not is_path(table):
        return conform_to_schema(spark.readStream.table(table), schema)
    if StoredTable.exists(spark, table):
        return conform_to_schema(StoredTable(spark, table).stream(), schema)
    return stream_external_parquet(spark, table, schema)


def create_if_absent(
    spark: SparkSession, table: str, schema: StructType
) -> StoredTable | CatalogTable:
    """Get or create a table to append to, preserving any existing rows.

    A new stored table supersedes ``<path>.parquet``, so it is initialized with any rows there.
    """
    if not is_path(table):
        return CatalogTable(spark, table, schema)
    source = SharedPath(spark, f"{table.rstrip('/')}.parquet")
    return StoredTable.create(
        spark, table, schema, adopt=str(source) if source.exists() else None
    )


def register_views(spark: SparkSession, directory: str) -> list[str]:
    """Register snapshots of a directory's stored tables as temporary views and return their names.

    Upsert tables are skipped because they must be read through their ``KeyedTable``.
    """
    views = []
    for name in SharedPath(spark, directory).names():
        location = f"{directory}/{name}"
        if StoredTable.exists(spark, location):
            table = StoredTable(spark, location)
            if not _is_keyed_table(table):
                table.read().createOrReplaceTempView(f"`{name}`")
                views.append(name)
    return views


def ensure_schema(
    spark: SparkSession, schema: str | None, out_dir: str | None
) -> tuple[str, str]:
    """Create a catalog schema if needed and return its name and stored table directory.

    For a named schema, the directory is ``out_dir`` or defaults to a subdirectory of the schema
    location, so a job can resume from the schema name alone. If no name is given, a new schema is
    created under ``out_dir`` or a scratch directory.
    """
    create_sql = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
    if schema:
        spark.sql(create_sql, {"name": schema})
        return (
            schema,
            out_dir or f"{spark.catalog.getDatabase(schema).locationUri}/stored-tables",
        )
    schema = f"platewise_{uuid.uuid4().hex}"
    out_dir = resolve_output_dir(spark, out_dir)
    location = SharedPath(spark, f"{out_dir}/{schema}").absolute()
    spark.sql(
        f"{create_sql} LOCATION :location", {"name": schema, "location": location}
    )
    return schema, f"{location}/stored-tables"


def build_select_sql(
    table: StoredTable, commits: Sequence[Commit] | None = None
) -> str:
    """Build a SELECT over the table's current snapshot or the given commits.

    Only covers rows that the table wrote itself, not adopted data.
    """
    commits = table.commits() if commits is None else commits
    if not commits:
        nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        )
        return f"SELECT {', '.join(nulls)} WHERE false"
    commit_dirs = ",".join(commit.location.rpartition("/")[2] for commit in commits)
    path_glob = f"{table.path.absolute()}/{{{commit_dirs}}}".replace("`", "``")
    return f"SELECT {', '.join(table.schema.names)} FROM parquet.`{path_glob}`"


def publish_view(spark: SparkSession, name: str, query: str) -> None:
    """Create or replace a catalog view in a single statement. Readers only need Spark SQL."""
    spark.sql(f"CREATE OR REPLACE VIEW IDENTIFIER(:name) AS {query}", {"name": name})


def _is_keyed_table(table: StoredTable) -> bool:
    return "keys" in table.properties
