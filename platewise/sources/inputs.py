"""Access to the input tables in a data directory.

Table ``name`` resolves to the stored table ``<data_dir>/<name>`` if a load has created one, and
falls back to the Parquet file or directory ``<data_dir>/<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.schemas import INPUT_SCHEMAS
from platewise.sources.catalog import read_table, stream_table
from platewise.sources.files import SharedPath
from platewise.sources.tables import StoredTable, stream_appends


def resolve_input_path(spark: SparkSession, data_dir: str, name: str) -> str:
    table_path = f"{data_dir}/{name}"
    return (
        table_path if StoredTable.exists(spark, table_path) else f"{table_path}.parquet"
    )


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(
        spark, resolve_input_path(spark, data_dir, name), INPUT_SCHEMAS[name]
    )


def stream_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    table_path = f"{data_dir}/{name}"
    schema = INPUT_SCHEMAS[name]
    if StoredTable.exists(spark, table_path):
        return stream_table(spark, table_path, schema)
    # A checkpointed stream cannot change sources, so include appends from future loads up front.
    return stream_appends(spark, table_path, schema, adopted=f"{table_path}.parquet")


def get_or_create_log(
    spark: SparkSession, data_dir: str, out_dir: str, name: str, schema: StructType
) -> StoredTable:
    """Return the writable log ``name`` in ``out_dir``, initializing it from ``data_dir`` if new."""
    input_path = resolve_input_path(spark, data_dir, name)
    seed_path = input_path if SharedPath(spark, input_path).exists() else None
    return StoredTable.create(spark, f"{out_dir}/{name}", schema, adopt=seed_path)
