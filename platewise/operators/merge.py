"""Insert-only merge that preserves the full version history in bronze tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from platewise.operators.latest import get_latest_per_key
from platewise.operators.skew import lookup_join


def find_unmatched_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    *,
    nulls_match: bool = False,
    deduplicate_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return source rows with no matching key in the target, for an insert-only merge to append.

    By default, keys compare as in SQL ``MERGE``: a row with a null in its key never matches, and
    new rows with duplicate keys are all kept. ``nulls_match`` enables null-safe equality.
    ``deduplicate_by`` keeps only the latest new row per key, ordered by those columns. With both
    set, the merge is idempotent.
    """
    columns = source.columns
    target = target.select(*keys)
    join_keys = list(keys)
    if nulls_match:
        # Nulls inside a struct compare as equal.
        null_safe_key = struct(*keys).alias("_key")
        source = source.select("*", null_safe_key)
        target = target.select(null_safe_key)
        join_keys = ["_key"]
    unmatched_df = lookup_join(
        source, target.distinct(), join_keys, "left_anti"
    ).select(columns)
    return (
        unmatched_df
        if deduplicate_by is None
        else get_latest_per_key(unmatched_df, keys, deduplicate_by)
    )
