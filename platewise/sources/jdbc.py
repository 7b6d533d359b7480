"""Parallel full-table extraction from a relational database over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from platewise.sources.parquet import conform_to_schema


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    The password is passed only through the ``password`` JDBC option, which Spark redacts from
    plans and logs. ``options`` are forwarded to Spark's JDBC source.
    """

    url: str
    user: str
    password: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def postgres(
        cls, host: str, port: int, name: str, user: str, password: str
    ) -> Database:
        url = f"jdbc:postgresql://{host}:{port}/{name}"
        return cls(url, user, password, {"driver": "org.postgresql.Driver"})

    def read(
        self, spark: SparkSession, table: str, slices: list[str] | None = None
    ) -> DataFrame:
        """Read a table or parenthesized query, with one connection per predicate in ``slices``."""
        # Without a fetch size, the PostgreSQL driver buffers a partition's entire result in memory.
        options = {"fetchsize": "10000", "preferTimestampNTZ": "true", **self.options}
        credentials = {"user": self.user, "password": self.password}
        return spark.read.jdbc(
            self.url, table, predicates=slices, properties=options | credentials
        )


def extract_table(
    spark: SparkSession,
    database: Database,
    table: str,
    schema: StructType,
    *,
    view: str | None = None,
    slice_by: str = "id",
    slices: int = 8,
    bounds: tuple | None = None,
) -> DataFrame:
    """Read a full table over ``slices`` parallel connections and conform it to ``schema`` by name.

    Partitions are equal-width ranges of the integer, date or timestamp column ``slice_by`` within
    ``bounds``, which default to its minimum and maximum. Partitioning only affects performance. If
    ``view`` is given, the result is also registered as a temporary view with that name.
    """
    bounds_query = f"(SELECT MIN({slice_by}) AS low, MAX({slice_by}) AS high FROM {table}) extremes"
    lower, upper = bounds or database.read(spark, bounds_query).first()
    predicates = (
        None
        if lower is None
        else _build_partition_predicates(slice_by, lower, upper, slices)
    )
    df = conform_to_schema(database.read(spark, table, predicates), schema)
    if view:
        df.createOrReplaceTempView(view)
    return df


def _build_partition_predicates(
    column: str, lower: int | date, upper: int | date, slices: int
) -> list[str]:
    """Build predicates that match each row exactly once, including null and out-of-bounds values.

    Equivalent to Spark's ``partitionColumn``, which rejects timestamps without a time zone.
    """
    values = [lower + (upper - lower) * i // slices for i in range(1, slices)]
    splits = [
        f"'{value}'" if isinstance(value, date) else str(value)
        for value in sorted(values)
    ]
    if not splits:
        return ["1 = 1"]
    ranges = [
        f"{column} >= {start} AND {column} < {end}" for start, end in pairwise(splits)
    ]
    return [
        f"{column} < {splits[0]} OR {column} IS NULL",
        *ranges,
        f"{column} >= {splits[-1]}",
    ]
