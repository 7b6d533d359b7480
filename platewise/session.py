"""SparkSession builders with the configuration that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One refresh overflows the default codegen cache (100 classes), forcing the next to recompile
    # everything. Disabling artifact isolation lets streaming queries share the cached classes too.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression costs several JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "platewise", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partitions are left to ``spark-submit``."""
    builder = SparkSession.builder.appName(name)
    return builder.config(map={**_DEFAULTS, **(conf or {})}).getOrCreate()


def build_local_session(
    cores: int | str = "*", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with minimal logging, for tests and experiments."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
        "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC",
        # Without its native library, Hadoop runs several shell commands per local file. To limit
        # that overhead, skip checksum and _SUCCESS files and use plain renames for checkpoints.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
    }
    return build_session(conf={**local_conf, **(conf or {})})
