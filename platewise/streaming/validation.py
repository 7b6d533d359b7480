"""Streaming validation: store the rows that pass named rules and record pass/fail counts."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructType

from platewise.operators.expectations import (
    Rules,
    failure_counts,
    filter_valid,
    metrics_by_rule,
    rule_metrics,
)
from platewise.sources.tables import Batch, StoredTable
from platewise.streaming.feeds import start_feed

RULE_METRICS_SCHEMA = (
    StructType()
    .add("batch", LongType())
    .add("rule_name", StringType())
    .add("passed", LongType())
    .add("failed", LongType())
)


def start_validation(
    stream_df: DataFrame,
    rules: Rules,
    clean_table: StoredTable,
    metrics_table: StoredTable,
    every: str | None = None,
    feed: str = "validation",
) -> StreamingQuery:
    """Append valid rows to ``clean_table`` and each batch's rule metrics to ``metrics_table``.

    The metrics follow ``RULE_METRICS_SCHEMA``.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if clean_table.commit_of(batch):
            # An earlier run stopped between the two writes and lost its counts, so recompute them.
            metrics_df = rule_metrics(batch_df, rules)
        else:
            observation = Observation()
            clean_table.append(
                filter_valid(
                    batch_df.observe(observation, *failure_counts(rules)), rules
                ),
                batch,
            )
            count_columns = [
                lit(count).alias(name) for name, count in observation.get.items()
            ]
            metrics_df = metrics_by_rule(
                clean_table.spark.range(1, numPartitions=1).select(count_columns), rules
            )
        metrics_table.append(metrics_df.withColumn("batch", lit(batch.number)), batch)

    return start_feed(stream_df, feed, clean_table, process_batch, every)
