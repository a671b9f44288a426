"""Build a Spark session tuned for this library. Any other session also works."""

import math
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods above this size, and the generated code for the feature table exceeds it.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MB per file would limit each task to a few dozen small files.
    "spark.sql.files.openCostInBytes": "64k",
    # Each row is a whole file, so the default batch size would send a Python worker thousands of files at once.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split join partitions skewed by a hot symbol, even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let AQE coalesce and split the partitions of cached plans too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # INT96, the default, has no statistics and so does not support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Loading the ICU case tables takes seconds in every JVM, and plain lower-casing does not need them.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Recording the call site of every expression dominates the time to build the plan for a wide feature table.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Target rows per task, for stages where memory use depends on row count rather than compressed size.
TASK_ROWS = 500_000

# Reference counts of active `using_defaults` contexts per session and setting, across all threads.
_default_users = Counter()
_defaults_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tapeloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_defaults(spark, partition_defaults(spark))
    return spark


def runs_locally(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before any coalescing."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def target_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses every core and limits each partition to about `TASK_ROWS` rows."""
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def partition_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for one shuffle partition per core in local mode, where Spark's default of 200 is too many."""
    return (
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
        if runs_locally(spark)
        else {}
    )


def listing_defaults(spark: SparkSession) -> dict[str, str]:
    """Return settings for two file listing tasks per core. Spark's default is one per subfolder, up to 10,000."""
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            2 * spark.sparkContext.defaultParallelism
        )
    }


@contextmanager
def using_defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` not already set on the session. Streams started in the context keep them."""
    with _defaults_lock:
        acquired_keys = {
            *(key for key in settings if _default_users[id(spark), key]),
            *_apply_defaults(spark, settings),
        }
        _default_users.update((id(spark), key) for key in acquired_keys)
    try:
        yield
    finally:
        with _defaults_lock:
            _default_users.subtract((id(spark), key) for key in acquired_keys)
            for key in (
                key for key in acquired_keys if not _default_users[id(spark), key]
            ):
                del _default_users[id(spark), key]
                spark.conf.unset(key)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
