"""Table profiling: row counts and per-column non-null counts."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, inline, lit, struct


def profile_columns(df: DataFrame, subsets: Mapping[str, Column]) -> DataFrame:
    """Return each column's name, type and non-null count per named subset, in a single scan."""
    profiles = [
        struct(
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            *(
                count_if(col(column).isNotNull() & condition).alias(name)
                for name, condition in subsets.items()
            ),
        )
        for column, data_type in df.dtypes
    ]
    return df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def count_table_rows(**tables: DataFrame) -> DataFrame:
    """Return a single row with each table's row count in a column named after the table."""
    tagged_dfs = (df.select(lit(name).alias("origin")) for name, df in tables.items())
    counts = [count_if(col("origin") == name).alias(name) for name in tables]
    return reduce(DataFrame.union, tagged_dfs).agg(*counts)
