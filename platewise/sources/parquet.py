"""Batch and streaming Parquet readers, and helpers to conform DataFrames to a declared schema."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType, TimestampNTZType, TimestampType

from platewise.functions.time import from_utc_ntz, to_utc_ntz
from platewise.schemas import SOURCE_COLUMN_NAMES
from platewise.settings import BATCH_BYTES
from platewise.sources.files import SharedPath

_COLUMN_ALIASES = SOURCE_COLUMN_NAMES | {
    alias: name for name, alias in SOURCE_COLUMN_NAMES.items()
}


def read_parquet(
    spark: SparkSession, locations: list[str], schema: StructType
) -> DataFrame:
    """Read Parquet paths written with ``schema``, or return an empty DataFrame if given none."""
    if not locations:
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_columns).limit(0)
    return spark.read.schema(schema).parquet(*locations).select(schema.names)


def read_external_parquet(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read externally written Parquet, conformed to ``schema``. Fails on missing columns."""
    return conform_to_schema(
        read_parquet(spark, [location], _infer_schema(spark, location, schema)), schema
    )


def stream_external_parquet(
    spark: SparkSession, location: str, schema: StructType
) -> DataFrame:
    """Read externally written Parquet as a stream, conformed to ``schema``."""
    return conform_to_schema(
        stream_parquet(spark, location, _infer_schema(spark, location, schema)), schema
    )


def stream_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file, directory or glob as a stream that processes each file once."""
    if SharedPath(spark, location).is_file():
        # The file source accepts a single file only when its path is a glob pattern.
        location = f"{location[:-1]}[{location[-1]}]"
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", BATCH_BYTES.get(spark))
        # By default, a file that is moved in a week after it was written would be ignored.
        .option("maxFileAge", "36500d")
        .parquet(location)
        .select(schema.names)
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name and cast them to its types, dropping other columns.

    Either name in a ``SOURCE_COLUMN_NAMES`` pair is accepted. Timestamps without a time zone are
    treated as UTC.
    """
    types = {field.name.lower(): field.dataType for field in df.schema}

    def conform_column(field: StructField) -> Column | str:
        name = (
            field.name
            if field.name.lower() in types
            else _COLUMN_ALIASES.get(field.name, field.name)
        )
        source_type = types.get(name.lower())
        target_type = field.dataType
        if name == field.name and source_type == target_type:
            return name
        if (source_type, target_type) == (TimestampType(), TimestampNTZType()):
            return to_utc_ntz(name).alias(field.name)
        if (source_type, target_type) == (TimestampNTZType(), TimestampType()):
            return from_utc_ntz(name).alias(field.name)
        return col(name).cast(target_type).alias(field.name)

    return df.select([conform_column(field) for field in schema])


def _infer_schema(
    spark: SparkSession, location: str, default_schema: StructType
) -> StructType:
    """Infer the schema from the files, falling back to ``default_schema`` if there are none."""
    try:
        return spark.read.parquet(location).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return default_schema
