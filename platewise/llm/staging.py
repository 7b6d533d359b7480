"""Staging tables for the corpus operators, stored in the cluster's shared directory."""

from pyspark.sql import DataFrame

from platewise.sources.scratch import ScratchSpace

_WRITE_CONF = {
    # Materializing truncates the lineage, so shuffle files can be deleted after the write.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # With long documents, the default 10,000-row batch would use too much Python worker memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.compression.codec": "zstd",
}


class Workspace(ScratchSpace):
    """A scratch directory for tables computed from an entire corpus."""

    def materialize(self, rows: DataFrame, **options: str) -> DataFrame:
        conf = rows.sparkSession.conf
        original_conf = {key: conf.get(key) for key in _WRITE_CONF}
        try:
            for key, value in _WRITE_CONF.items():
                conf.set(key, value)
            return super().materialize(rows, **options)
        finally:
            for key, value in original_conf.items():
                conf.set(key, value)


def stage_table(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` into a staging table that lasts until the Spark application ends."""
    return Workspace(rows.sparkSession).materialize(rows)
