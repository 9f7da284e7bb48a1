"""SparkSession builder with the recommended settings for the jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Call-site tracking makes building wide plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # TCP adds about 40 ms of latency per Python task, which accumulates over training iterations.
    "spark.python.unix.domain.socket.enabled": "true",
    # Workers retain up to 128 MiB of freed memory. Releasing each array to the OS and page-faulting
    # it back in takes as long as the forest computation itself.
    "spark.executorEnv.GLIBC_TUNABLES": (
        f"glibc.malloc.mmap_threshold={32 << 20}:glibc.malloc.trim_threshold={128 << 20}"
    ),
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Results do not depend on any of the recommended settings."""
    builder = SparkSession.builder.appName("starsieve")
    if master:
        builder = builder.master(master)
    spark = builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    partitions_key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(partitions_key, None) is None:
        # Streams cannot coalesce small partitions, and the default 200 is too many for one machine.
        spark.conf.set(partitions_key, sc.defaultParallelism)
    return spark
