"""Ranking within groups that may be too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from platewise.operators.sizing import broadcast_if_small
from platewise.operators.skew import partition_by_range


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1000, Spark also applies the limit before the shuffle, so each task emits at
    most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= k)


def rank_all(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Number all rows of each group from 1, sorted by ``order_by``. Keys must not be null.

    A window would sort each group in a single task. This uses range partitioning instead, then
    offsets each partition's row numbers by the group's row count in the preceding partitions.
    """
    partitioned = partition_by_range(df, [*keys, *order_by])
    cumulative_count = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(count("*").alias("rows"), F.max("_row").alias("last_row"))
        .select(*keys, "_range", (cumulative_count - col("last_row")).alias("_shift"))
    )
    with_offsets = partitioned.join(broadcast_if_small(offsets), [*keys, "_range"])
    return with_offsets.select(
        *df.columns, (col("_row") + col("_shift")).alias(rank_col)
    )
