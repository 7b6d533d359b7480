"""Upserts into a stored table, at a cost that scales with batch size rather than table size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, shiftright, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from platewise.operators.latest import drop_deleted, get_latest_per_key
from platewise.operators.sizing import is_small
from platewise.settings import REWRITE_BYTES
from platewise.sources.files import SharedPath
from platewise.sources.scratch import materialize
from platewise.sources.tables import Batch, Commit, StoredTable
from platewise.streaming.feeds import start_feed

MergeFunction = Callable[[DataFrame, Sequence[str]], DataFrame]

# IDs that differ only in this many low-order bits belong to the same key range.
_RANGE_BITS = 10


def merge_latest(sequence_by: Sequence[str]) -> MergeFunction:
    """Return a merge function that keeps each key's latest row by ``sequence_by``, not by arrival."""
    return lambda df, keys: get_latest_per_key(df, keys, sequence_by)


def merge_totals(agg_exprs: Sequence[Column]) -> MergeFunction:
    """Return a merge function that combines partial aggregates, for example by summing counts."""
    return lambda df, keys: df.groupBy(*keys).agg(*agg_exprs)


class KeyedTable:
    """A stored table in which rows with the same non-null ``keys`` are combined by ``merge_fn``.

    ``merge_fn`` must be associative and commutative. A batch is compacted with only the table's
    recent, smaller commits, so each row is rewritten a logarithmic number of times. The remaining
    commits are merged on read.

    Rows matching ``delete_when`` are hidden from reads but kept as tombstones to supersede
    late-arriving older rows. ``settings`` are the job parameters that the stored rows depend on;
    the table can't be reopened with different ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge_fn: MergeFunction,
        delete_when: Column | None = None,
        partition_by: str | None = None,
        **settings: object,
    ):
        self.keys = list(keys)
        self.merge = merge_fn
        self.delete_when = delete_when
        properties = {"keys": self.keys, **settings}
        self.table = StoredTable.create(
            spark, location, schema, properties=properties, partition_by=partition_by
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Merge ``df`` into the table. The input may omit columns that ``merge`` derives."""
        recent_commits = self._worth_rewriting(self.table.commits())
        combined_df = self.table.read(recent_commits).select(df.columns).unionByName(df)
        self.table.rewrite(recent_commits, self.merge(combined_df, self.keys), batch)

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with the rows of ``df``, merged by key."""
        self.table.replace(self.merge(df, self.keys), batch)

    def start(
        self, stream_df: DataFrame, feed: str, every: str | None = None
    ) -> StreamingQuery:
        """Upsert each non-empty micro-batch of a stream; see ``start_feed``."""

        def upsert_batch(batch_df: DataFrame, batch: Batch) -> None:
            if not (self.table.commits() and batch_df.isEmpty()):
                self.upsert(batch_df, batch)

        return start_feed(stream_df, feed, self.table, upsert_batch, every)

    def read(self) -> DataFrame:
        return drop_deleted(self._merged(), self.delete_when)

    def _merged(self) -> DataFrame:
        commits = self.table.commits()
        if len(commits) <= 1:
            return self.table.read(commits)
        base_df = self.table.read(commits[:1])
        recent_df = self.table.read(commits[1:])
        unchanged_df, candidates_df = self._part(base_df, recent_df)
        return unchanged_df.unionByName(
            self.merge(candidates_df.unionByName(recent_df), self.keys)
        )

    def _part(
        self, base_df: DataFrame, recent_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``base_df`` into definitely unchanged rows and merge candidates, without a shuffle.

        When there are too many recent keys to broadcast, their key ranges may still fit, since new
        IDs are mostly sequential.
        """
        join_key = xxhash64(*self.keys)
        recent_keys_df = recent_df.select(join_key.alias("_touched"))
        if (
            not is_small(recent_keys_df)
            and base_df.schema[self.keys[0]].dataType == LongType()
        ):
            join_key = shiftright(self.keys[0], _RANGE_BITS)
            recent_keys_df = materialize(
                recent_df.select(join_key.alias("_touched")).distinct()
            )
        if not is_small(recent_keys_df):
            return base_df.limit(0), base_df
        recent_keys_df = broadcast(recent_keys_df)
        condition = join_key == col("_touched")
        return base_df.join(recent_keys_df, condition, "left_anti"), base_df.join(
            recent_keys_df, condition, "left_semi"
        )

    def _worth_rewriting(self, commits: list[Commit]) -> list[Commit]:
        """Return the trailing commits to compact.

        They start at the oldest commit that is small, or no larger than all later commits combined.
        """
        spark = self.table.spark
        sizes = [SharedPath(spark, commit.location).size() for commit in commits]
        for index, size in enumerate(sizes):
            if size <= max(REWRITE_BYTES.get(spark), sum(sizes[index + 1 :])):
                return commits[index:]
        return []
