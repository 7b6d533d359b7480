"""Shuffle large numbers of small entries by bundling them into array columns.

Some operators emit a hash for every few bytes of text, and Spark's per-row overhead would far
exceed the cost of the hash itself. Each task therefore bundles its entries into one row per bucket.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, lit, pmod

from platewise.llm.arrays import flatten_list_column, to_list_array, find_runs

# Number of entries a task bundles at a time, and the average bucket size.
ENTRIES_PER_BUCKET = 500_000

# With more buckets than this, bundles would shrink to a few entries each.
MAX_FAN_OUT = 16_384


def choose_bucket_count(
    spark: SparkSession, entries: float, per_bucket: int = ENTRIES_PER_BUCKET
) -> int:
    """Return a bucket count high enough to keep buckets small and use all cores."""
    return max(
        math.ceil(entries / per_bucket), 2 * spark.sparkContext.defaultParallelism
    )


def group_by_bucket(rows: DataFrame, bucket_key: Column, buckets: int) -> GroupedData:
    """Group rows by a ``bucket`` column, computed as ``bucket_key`` modulo ``buckets``.

    Buckets are equal in size, so they are assigned to partitions round-robin. Hash partitioning
    would introduce skew.
    """
    num_partitions = min(
        buckets, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    bucketed = rows.withColumn("bucket", pmod(bucket_key, lit(buckets)).cast("int"))
    return bucketed.repartitionById(num_partitions, "bucket").groupBy("bucket")


@dataclass(frozen=True)
class BucketShuffle:
    """Shuffles entries into ``buckets`` buckets. ``columns`` maps column names to Spark types.

    Above ``MAX_FAN_OUT`` buckets, the shuffle runs in two stages, first to a range of buckets and
    then within that range, so that bundles stay large at any scale.
    """

    buckets: int
    columns: Mapping[str, str]

    @property
    def schema(self) -> str:
        """The output schema of ``pack``."""
        return _build_bundle_schema(
            {**self.columns, "onward": "int"} if self._range > 1 else self.columns
        )

    def bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket using its upper 32 bits."""
        return (hashes.view(np.uint64) >> np.uint64(32)).astype(np.int64) % self.buckets

    def pack(
        self, sender_id: int, bucket: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Bundle entries by ``bucket``. ``sender_id`` values should be evenly distributed."""
        if self._range == 1:
            return _bundle_by_bucket(bucket, **columns)
        offset = (bucket % self._range).astype(np.int32)
        return _bundle_by_bucket(
            bucket - offset + sender_id % self._range, **columns, onward=offset
        )

    def deliver(self, packed: DataFrame) -> GroupedData:
        """Shuffle the bundles and group them by their destination ``bucket``."""

        def rebucket(group: pa.Table) -> pa.Table:
            range_start = group["bucket"].to_numpy()[:1] // self._range * self._range
            columns = {name: flatten_list_column(group, name) for name in self.columns}
            return _bundle_by_bucket(
                range_start + flatten_list_column(group, "onward"), **columns
            )

        if self._range > 1:
            intermediate = group_by_bucket(
                packed, col("bucket"), self.buckets + self._range
            )
            packed = intermediate.applyInArrow(
                rebucket, _build_bundle_schema(self.columns)
            )
        return group_by_bucket(packed, col("bucket"), self.buckets)

    @property
    def _range(self) -> int:
        return math.isqrt(self.buckets) if self.buckets > MAX_FAN_OUT else 1


def _build_bundle_schema(columns: Mapping[str, str]) -> str:
    return ", ".join(
        ["bucket long", *(f"{name} array<{dtype}>" for name, dtype in columns.items())]
    )


def _bundle_by_bucket(bucket: np.ndarray, **columns: np.ndarray) -> pa.Table:
    sort_keys = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    order = np.argsort(sort_keys, kind="stable")
    starts, counts = find_runs(sort_keys[order])
    bundled = {
        name: to_list_array(values[order], counts) for name, values in columns.items()
    }
    return pa.table({"bucket": bucket[order[starts]].astype(np.int64), **bundled})
