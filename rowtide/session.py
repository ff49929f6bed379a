"""SparkSession builders with recommended settings for these jobs. The library also works with any existing session."""

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # A continuous export reuses a few hundred generated classes in every batch. Keep them in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Rendering the plan at every AQE step and capturing each column's Python call site both slow down planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Use the parallel (throughput) GC with a fixed-size young generation, and transparent huge pages where available.
_LOCAL_JVM_OPTIONS = (
    "-XX:+UseParallelGC",
    "-Xms3g",
    "-Xmn1g",
    "-XX:MetaspaceSize=512m",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+IgnoreUnrecognizedVMOptions",
    "-XX:+UseTransparentHugePages",
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start or reuse a session. Master, memory and ``spark.checkpoint.dir`` are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("rowtide")
        .config(map={**RECOMMENDED_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def set_if_unset(spark: SparkSession, key: str, value: int) -> None:
    """Set a config value for the rest of the session, unless it is already set explicitly."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


def limit_python_batch_size(spark: SparkSession) -> None:
    """Default Arrow batches to 2 MiB. A Python worker holds several copies of a batch and retains its peak memory."""
    set_if_unset(spark, "spark.sql.execution.arrow.maxBytesPerBatch", 2 << 20)


def build_local_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session tuned for the core count and for small inputs."""
    cores = cores or os.cpu_count()
    local_settings = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(_LOCAL_JVM_OPTIONS),
        "spark.buffer.pageSize": "2m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session({**local_settings, **(settings or {})})
