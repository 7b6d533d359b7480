"""Tuning settings read from the Spark session. They affect job execution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

_MIB = 1024 * 1024


@dataclass(frozen=True)
class Setting:
    """An integer Spark configuration entry with a default."""

    key: str
    default: int

    def get(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum Parquet size at which the two lexicon tables are broadcast to every task.
LEXICON_BYTES = Setting("spark.platewise.lexiconBytes", 8 * _MIB)

# Hot key threshold: keys at or below this row count are never split, however skewed the table is.
HOT_KEY_ROWS = Setting("spark.platewise.hotKeyRows", 2_000)

# Maximum number of rows that an ordered join buffers in memory per task to look up matches.
HELD_ROWS = Setting("spark.platewise.heldRows", 1_000_000)

# Size threshold below which an upsert fully rewrites the existing rows.
REWRITE_BYTES = Setting("spark.platewise.rewriteBytes", 256 * _MIB)

# Input size per micro-batch, which also bounds how much a stream reprocesses after a restart.
BATCH_BYTES = Setting("spark.platewise.batchBytes", 512 * 1024 * _MIB)

# Number of consecutive review ids per partition, in tables that are looked up by id.
IDS_PER_PARTITION = Setting("spark.platewise.idsPerPartition", 2**24)

SHUFFLE_PARTITIONS = Setting("spark.sql.shuffle.partitions", 200)
