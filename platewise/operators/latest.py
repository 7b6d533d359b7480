"""Deduplication of a change log to the latest row per key (slowly changing dimension, type 1)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Nulls sort lowest. With partial aggregation, each task emits one row per key regardless of how
    many versions or duplicates it reads. The reduction is associative, so a log can be deduplicated
    in batches and the results deduplicated again.
    """
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    if not sort_cols:
        return df.distinct()
    latest = df.groupBy(*keys).agg(F.max(struct(*sort_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(df.columns)


def drop_deleted(latest: DataFrame, delete_when: Column | None) -> DataFrame:
    """Drop keys whose latest change is a delete. A null condition keeps the row."""
    return (
        latest if delete_when is None else latest.filter(~delete_when.eqNullSafe(True))
    )


def apply_changes(
    changes: DataFrame,
    keys: Sequence[str],
    sequence_by: Sequence[str],
    delete_when: Column | None = None,
) -> DataFrame:
    """Return the current state from a log of upserts and deletes, regardless of row order."""
    return drop_deleted(get_latest_per_key(changes, keys, sequence_by), delete_when)
