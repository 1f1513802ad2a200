"""Spark session setup, tuned for these jobs.

Results do not depend on these settings: every function works with the session it is given.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Estimated cost of opening a file, expressed in bytes parsed.
FILE_OPEN_BYTES = 64 * 2**10

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in its own session. Without these two settings, each recompiles the same code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

_LOCAL_MODE_SETTINGS = {
    SHUFFLE_PARTITIONS: str(os.cpu_count() or 8),
    "spark.ui.showConsoleProgress": "false",
    # Listing a local folder directly is faster than launching a Spark task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Without Hadoop's native library, the default manager spawns several processes for each checkpoint file.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    # Load jobs need GC throughput rather than short pauses.
    "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=256m",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Omit ``master`` when running under ``spark-submit``."""
    conf = dict(_SETTINGS)
    if master:
        conf["spark.master"] = master
        if master.startswith("local"):
            conf.update(_LOCAL_MODE_SETTINGS)
    conf.update(settings or {})
    return SparkSession.builder.appName("lauter").config(map=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for buckets, streaming state and other data that Spark cannot coalesce when small.

    This is the session's number of shuffle partitions. In local mode, it defaults to one per core if unset.
    """
    if is_local_mode(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get(SHUFFLE_PARTITIONS))


def file_task_count(spark: SparkSession) -> int:
    """Return the task count for processing files that may be too small to justify a task each."""
    return max(shuffle_partitions(spark), 2 * spark.sparkContext.defaultParallelism)


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def using_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Like :func:`using_settings`, but apply only the ``settings`` that are unset in the session."""
    return using_settings(
        spark,
        {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        },
    )
