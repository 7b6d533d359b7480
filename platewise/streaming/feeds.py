"""Exactly-once streaming writes to stored tables.

After a failure, Spark replays the unfinished micro-batch with the same rows and batch ID. Each
table records its committed batches and skips replays. A step that writes several tables can
therefore fail safely at any point, as long as it writes each table only after any outputs that
depend on that table's previous state.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from platewise.sources.tables import Batch, Commit, StoredTable

# Above this limit, evaluating the range predicates on every row costs more than it saves.
_MAX_RANGE_FILTERS = 64


def start_feed(
    stream_df: DataFrame,
    feed_name: str,
    table: StoredTable,
    write_batch: Callable[[DataFrame, Batch], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``write_batch`` for each micro-batch, resuming from the named feed's checkpoint.

    The checkpoint is stored inside ``table`` so that both are kept or dropped together. The query
    stops after processing all available data, unless ``every`` sets an interval such as "1 minute".
    """
    checkpoint = table.path / "_checkpoints" / feed_name
    has_run = any(
        commit.batch and commit.batch.feed == feed_name for commit in table.history()
    )
    if has_run and not checkpoint.exists():
        raise RuntimeError(
            f"{checkpoint} is gone, so new batches would be taken for stored ones"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, Batch(feed_name, batch_id))

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", str(checkpoint)).start()


def follow_table(
    source: StoredTable,
    feed_name: str,
    rebuild_target: Callable[[DataFrame, Batch], object],
) -> tuple[DataFrame, str]:
    """Return a stream and feed name for a source table that may have been overwritten.

    After an overwrite, ``rebuild_target`` is called with the new contents, and subsequent appends
    are streamed under a new feed name.
    """
    overwrite_commit = source.last_replacement()
    if not overwrite_commit:
        return source.stream(), feed_name
    rebuild_target(
        source.read([overwrite_commit]), make_restart_batch(overwrite_commit)
    )
    return (
        source.stream(after=overwrite_commit),
        f"{feed_name}_after_{overwrite_commit.number}",
    )


def make_restart_batch(overwrite_commit: Commit) -> Batch:
    """Return the batch used to rebuild a downstream table after its source is overwritten."""
    return Batch("restart", overwrite_commit.number)


def month_partition_expr(column: str) -> str:
    """Return a SQL expression that partitions by the month of a date or timestamp_ntz column."""
    return f"12 * year({column}) + month({column})"


def read_affected_partitions(
    table: StoredTable,
    column: str,
    incoming_df: DataFrame,
    commits: Sequence[Commit] | None = None,
    between: tuple[str, str] | None = None,
) -> DataFrame:
    """Read a superset of the rows that match ``incoming_df`` on the partitioning ``column``.

    With ``between``, each incoming row matches the range between those two columns instead. Only
    affected partitions are read, and one range is collected for each so that Parquet can also skip
    files and row groups. A late row therefore adds only its own partition, not those in between.
    """
    commits = table.commits() if commits is None else commits
    if not commits:
        return table.read([])
    partition_expr = expr(table.partition_by or "0")
    ranges = (
        incoming_df.select(*(between or (column, column)))
        .toDF("low", "high")
        .withColumn(column, col("low"))
        .withColumn("first", partition_expr)
        .withColumn(column, col("high"))
        .groupBy("first")
        # Collect timestamps as strings to avoid conversion to the driver's local time zone.
        .agg(
            F.max(partition_expr),
            F.min("low").cast("string"),
            F.max("high").cast("string"),
        )
        .collect()
    )
    partitions = {
        partition for first, last, *_ in ranges for partition in range(first, last + 1)
    }
    df = table.read(commits, partitions)
    if len(ranges) > _MAX_RANGE_FILTERS:
        return df
    data_type = table.schema[column].dataType
    range_filters = (
        col(column).between(lit(low).cast(data_type), lit(high).cast(data_type))
        for *_, low, high in ranges
    )
    return df.filter(reduce(or_, range_filters, lit(False)))
