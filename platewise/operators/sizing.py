"""Size estimation and size-based broadcast and partitioning helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

# Spark doesn't create file splits smaller than this.
_MIN_FILE_SPLIT_BYTES = 4 * 1024 * 1024

# Typical maximum size of a Parquet row group, which Spark cannot split.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# The measured size may be this many times the broadcast threshold, which is meant for file sizes.
_MAX_EXPANSION_FACTOR = 8


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate from the source files, or a huge value if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_small(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def is_small_in_memory(df: DataFrame) -> bool:
    """Check ``is_small``, allowing for repetitive data that is highly compressed on disk.

    If the estimate is small, the rows are scanned and measured by their serialized JSON size.
    """
    if not is_small(df):
        return False
    (json_bytes,) = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()
    return (json_bytes or 0) <= _MAX_EXPANSION_FACTOR * _get_broadcast_threshold(df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark one side of a join for broadcast if it is small. Otherwise the join shuffles."""
    return broadcast(df) if is_small(df) else df


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` ahead of a shuffle, using a broadcast semi join.

    Matching rows are always kept. If there are too many keys to broadcast, ``df`` is not filtered.
    """
    keys_df = keys_df.select(*keys).distinct()
    return (
        df.join(broadcast(keys_df), list(keys), "left_semi")
        if is_small(keys_df)
        else df
    )


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition an input with too few splits to use all cores, before expensive per-row work.

    Larger inputs already have enough splits and aren't shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    has_few_splits = size_bytes < cores * _MIN_FILE_SPLIT_BYTES or (
        size_bytes < cores * _ROW_GROUP_BYTES and len(df.inputFiles()) < cores
    )
    return df.repartition(cores) if has_few_splits else df


def coalesce_to_cores(df: DataFrame) -> DataFrame:
    """Coalesce without a shuffle for training, where each task sends a full model per iteration."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return max(df.sparkSession._jconf.autoBroadcastJoinThreshold(), 0)
