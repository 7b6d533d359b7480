"""Skew-resistant joins and aggregations for data with hot keys.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, and
it detects skew by input bytes. These joins also handle an aggregated side, and keys whose output is
much larger than their input. A hot key's rows are salted, and the matching rows on the other side
are replicated once per salt. Other keys incur no overhead.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from platewise.operators.sizing import is_small, is_small_in_memory
from platewise.settings import HOT_KEY_ROWS, SHUFFLE_PARTITIONS
from platewise.sources.scratch import materialize

# A key outside this many most frequent keys has under 0.01% of the rows and needs no salting.
_MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key with ``HOT_KEY_ROWS`` rows.
_SAMPLED_ROWS_PER_KEY = 32

# A key is hot if it exceeds this fraction of an average task's rows.
_TASK_SHARE = 1 / 4

# A many-to-many join task outputs the product of its two sides, so the threshold is much lower.
_MANY_TO_MANY_THRESHOLD_DIVISOR = 32


class HotKeys:
    """Detects keys with too many rows for one task; ``threshold_divisor`` lowers that threshold.

    Detection runs lazily on a sample of the key columns. The sample only affects routing: every row
    is processed, and the result is the same regardless of which keys are hot. ``rows`` can thus be
    any table with a similar key distribution, ideally one that is read without filters or shuffles.
    ``exact`` counts all rows instead of sampling, which suits a small table.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        threshold_divisor: int = 1,
        exact: bool = False,
    ):
        self.keys = list(keys)
        self._rows = rows.select(*keys)
        self._finer = threshold_divisor
        self._exact = exact
        self._key_hash = "xxhash64({})".format(", ".join(f"`{key}`" for key in keys))

    def exist(self) -> bool:
        return bool(self._hashes_by_salts)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` into those with regular keys and those with hot keys."""
        return rows.filter(self._salts == 1), rows.filter(self._salts > 1)

    def salt(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Assign each row one of its key's salt values.

        The salt is a hash of the row and its partition ID, independent of randomness and row order.
        Task retries therefore produce the same salts, while identical rows from different
        partitions are still spread across salts.
        """
        salt = pmod(xxhash64(*rows.columns, spark_partition_id()), self._salts).cast(
            "int"
        )
        return rows.withColumn(salt_column, when(self._salts > 1, salt).otherwise(0))

    def replicate(self, rows: DataFrame, salt_column: str) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return rows.withColumn(salt_column, explode(sequence(lit(0), self._salts - 1)))

    @cached_property
    def _salts(self) -> Column:
        """The salt count for a row's key. Built as SQL to send thousands of hashes in one call."""
        cases = [
            f"WHEN {self._key_hash} IN ({', '.join(f'{value}L' for value in hashes)}) THEN {num_salts}"
            for num_salts, hashes in self._hashes_by_salts.items()
        ]
        return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else lit(1)

    @cached_property
    def _hashes_by_salts(self) -> dict[int, list[int]]:
        """Hot key hashes by salt count, rounded up to a power of two to limit the group count."""
        spark = self._rows.sparkSession
        min_rows = HOT_KEY_ROWS.get(spark)
        fraction = 1.0 if self._exact else min(1.0, _SAMPLED_ROWS_PER_KEY / min_rows)
        top_key_counts = dict(
            self._rows.sample(fraction, seed=0)
            .rollup(expr(self._key_hash))
            .agg((count("*") / fraction).alias("rows"))
            .filter(col("rows") > min_rows / self._finer)
            .orderBy(desc("rows"))
            .take(_MAX_HOT_KEYS)
        )
        rows_per_task = top_key_counts.pop(None, 0) / SHUFFLE_PARTITIONS.get(spark)
        rows_per_salt = max(min_rows, _TASK_SHARE * rows_per_task) / self._finer
        hashes = defaultdict(list)
        for key_hash, row_count in top_key_counts.items():
            if row_count > max(rows_per_salt, 1):
                hashes[2 ** math.ceil(math.log2(row_count / rows_per_salt))].append(
                    key_hash
                )
        return hashes


def reduce_per_key(
    rows: DataFrame,
    hot_keys: HotKeys,
    aggregate: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Run ``aggregate(rows)`` in one shuffle, for chained aggregations that all group by the key.

    Regular keys are repartitioned once, and every aggregation reuses that partitioning. Hot keys
    still shuffle at each step, because each of those shuffles is preceded by a partial aggregation.

    Spark sizes tasks by shuffle bytes. If the aggregations need far more memory than that, set
    ``num_partitions`` for the regular keys.
    """
    regular, hot = hot_keys.split(rows)
    keys = hot_keys.keys
    result = aggregate(
        regular.repartition(num_partitions, *keys)
        if num_partitions
        else regular.repartition(*keys)
    )
    return result.unionByName(aggregate(hot)) if hot_keys.exist() else result


def partition_by_range(rows: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into balanced partitions, adding partition ID ``_range`` and increasing row ID ``_row``.

    The result is materialized, since recomputing the sort could change the partition boundaries.
    """
    # Use the source partition as the last sort key so that identical rows can span several ranges.
    return materialize(
        rows.withColumn("_origin", spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
        .withColumns(
            {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
        )
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a lookup table with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. A small ``lookup`` is broadcast. Pass
    ``hot_keys`` to reuse detection across joins, or to sample a cheaper table than ``rows``.
    """
    if is_small(lookup):
        return rows.join(broadcast(lookup), list(keys), how)
    _require_same_key_types(rows, lookup, keys)
    hot_keys = hot_keys or HotKeys(rows, keys)
    if not hot_keys.exist():
        return rows.join(lookup, list(keys), how)
    rows = hot_keys.salt(rows, "_salt")
    lookup = hot_keys.replicate(lookup, "_salt")
    return rows.join(lookup, [*keys, "_salt"], how).drop("_salt")


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides."""
    _require_same_key_types(left, right, keys)
    if is_small_in_memory(right):
        return _repartition_for_fanout(right, left, keys).join(
            broadcast(right), list(keys)
        )
    if is_small_in_memory(left):
        return broadcast(left).join(
            _repartition_for_fanout(left, right, keys), list(keys)
        )
    hot_left, hot_right = (
        HotKeys(side, keys, _MANY_TO_MANY_THRESHOLD_DIVISOR) for side in (left, right)
    )
    salt_columns = []
    if hot_left.exist():
        salt_columns.append("_left_salt")
        left, right = hot_left.salt(left, salt_columns[-1]), hot_left.replicate(
            right, salt_columns[-1]
        )
    if hot_right.exist():
        salt_columns.append("_right_salt")
        left, right = hot_right.replicate(left, salt_columns[-1]), hot_right.salt(
            right, salt_columns[-1]
        )
    # Force a sort-merge join, or the planner might still broadcast a side based on its file size.
    return left.join(right.hint("merge"), [*keys, *salt_columns]).drop(*salt_columns)


def _repartition_for_fanout(
    broadcast_side: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Evenly repartition the ``rows`` that each match many rows on the broadcast side."""
    hot_keys = HotKeys(
        broadcast_side, keys, _MANY_TO_MANY_THRESHOLD_DIVISOR, exact=True
    )
    if not hot_keys.exist():
        return rows
    regular, hot = hot_keys.split(rows)
    return regular.unionByName(
        hot.repartition(SHUFFLE_PARTITIONS.get(rows.sparkSession))
    )


def _require_same_key_types(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> None:
    """Raise if join key types differ: equal values would hash differently and salts mismatch."""
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")
