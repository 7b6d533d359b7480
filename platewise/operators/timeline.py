"""Operators that process each key's rows in time order: version history and as-of join.

Regular keys need one shuffle and one window. A window would put a hot key in a single task, so hot
keys are partitioned into balanced time ranges. Each range is processed independently, and one
summary row per range carries state across range boundaries. The summary rows are broadcast, since
their count is at most the number of hot keys plus the number of shuffle partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from platewise.operators.latest import get_latest_per_key
from platewise.operators.skew import HotKeys, partition_by_range
from platewise.sources.scratch import materialize


def build_version_timeline(
    log: DataFrame,
    hot_keys: HotKeys,
    version_time: str,
    tie_break: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate by key and timestamp, keeping the highest ``tie_break``, and link the versions.

    Adds ``version_number`` (from 1), ``next_time``, and ``previous``: a struct of the preceding
    version's timestamp and ``carry`` columns. The key columns come from ``hot_keys``. Keys and
    timestamps must not be null.
    """

    def link_versions(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(version_time)
        return df.withColumns(
            {
                "version_number": row_number().over(window).cast("long"),
                "previous": lag(struct(version_time, *carry)).over(window),
                "next_time": lead(version_time).over(window),
            }
        )

    keys = hot_keys.keys
    version_keys = [*keys, version_time]
    range_keys = [*keys, "_range"]
    regular, hot = hot_keys.split(log)
    timeline = link_versions(
        get_latest_per_key(regular.repartition(*keys), version_keys, tie_break), keys
    )
    if not hot_keys.exist():
        return timeline

    hot = partition_by_range(
        get_latest_per_key(hot, version_keys, tie_break), version_keys
    )
    range_window = Window.partitionBy(*keys).orderBy("_range")
    boundary_state = (
        hot.groupBy(*range_keys)
        .agg(
            count("*").alias("versions"),
            F.min(version_time).alias("first_time"),
            F.max(struct(version_time, *carry)).alias("last"),
        )
        .select(
            *range_keys,
            (F.sum("versions").over(range_window) - col("versions")).alias(
                "_versions_before"
            ),
            lag("last").over(range_window).alias("_before"),
            lead("first_time").over(range_window).alias("_after"),
        )
    )
    adjusted_columns = {
        "version_number": col("version_number") + col("_versions_before"),
        "previous": coalesce("previous", "_before"),
        "next_time": coalesce("next_time", "_after"),
    }
    hot_timeline = link_versions(hot, range_keys).join(
        broadcast(boundary_state), range_keys
    )
    return timeline.unionByName(
        hot_timeline.withColumns(adjusted_columns).select(timeline.columns)
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    hot_keys: HotKeys,
    event_time: str,
    version_time: str,
) -> DataFrame:
    """Left join each event to its key's latest version at or before the event time.

    The join keys come from ``hot_keys``. Versions with the same timestamp are ordered by their
    other columns. Null keys and timestamps never match. Events and versions are unioned and
    forward-filled rather than paired, so the cost scales with the sum of the two input sizes.
    """
    keys = hot_keys.keys
    # A version's null ``_is_event`` sorts first, so it applies to events with the same timestamp.
    order_by = ["_at", "_is_event"]
    range_keys = [*keys, "_range"]
    output_columns = [*events.columns, "_version.*"]

    def fill_forward(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn("_version", F.max("_version").over(running_window)).filter(
            "_is_event"
        )

    version = struct(version_time, *versions.drop(*keys, version_time).columns)
    merged = (
        versions.dropna(subset=[*keys, version_time])
        .select(*keys, col(version_time).alias("_at"), version.alias("_version"))
        .unionByName(
            events.withColumns({"_at": col(event_time), "_is_event": lit(True)}),
            allowMissingColumns=True,
        )
    )
    if not hot_keys.exist():
        return fill_forward(merged, keys).select(output_columns)

    regular, hot = hot_keys.split(materialize(merged))
    hot = partition_by_range(hot, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    boundary_state = (
        hot.groupBy(*range_keys)
        .agg(F.max("_version").alias("_version"))
        .select(*range_keys, F.max("_version").over(preceding_window).alias("_before"))
    )
    hot_joined = (
        fill_forward(hot, range_keys)
        .join(broadcast(boundary_state), range_keys, "left")
        .withColumn("_version", greatest("_version", "_before"))
    )
    return (
        fill_forward(regular, keys)
        .select(output_columns)
        .unionByName(hot_joined.select(output_columns))
    )
