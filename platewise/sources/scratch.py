"""Intermediate results, written to the cluster's shared directory to survive executor loss."""

import tempfile
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from platewise.sources.files import SharedPath, TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"

_UNCOMPRESSED_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir():
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return tempfile.mkdtemp(prefix="platewise-")


class ScratchSpace(TemporaryFolder):
    """A temporary directory for intermediate tables, under the shared directory."""

    def __init__(self, spark: SparkSession):
        super().__init__(SharedPath(spark, get_shared_dir(spark)))
        self._tables = 0

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        """Compute ``rows`` once and persist to Parquet, truncating lineage and exposing size stats.

        ``options`` are passed to the Parquet writer.
        """
        self._tables += 1
        location = f"{self}/{self._tables}"
        rows.write.options(**options).parquet(location)
        return rows.sparkSession.read.schema(rows.schema).parquet(location)

    def join_side(self, rows: DataFrame) -> DataFrame:
        """Materialize a join input so that Spark can broadcast it if it is small enough.

        Spark decides based on file size, and repetitive data can compress 1000x on disk.
        Compression and dictionary encoding are disabled so file size reflects the actual data size.
        """
        return self.materialize(rows, **_UNCOMPRESSED_WRITE_OPTIONS)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and persist the result until the Spark application ends."""
    return ScratchSpace(rows.sparkSession).materialize(rows)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return the job's output directory: ``out_dir`` if given, else a new scratch directory."""
    return str(out_dir or ScratchSpace(spark))
