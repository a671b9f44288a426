"""Helpers for temporary paths on shared storage, materialization, caching and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tapeloom.session import partition_defaults, runs_locally, using_defaults


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not runs_locally(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(Path(tempfile.mkdtemp(prefix="tapeloom-")).as_uri())
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Truncate the lineage of `rows` by writing it to Parquet and reading it back. The data survives executor loss."""
    spark = rows.sparkSession
    path = new_temp_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, prefix: str, *aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize `rows` and also return the named `aggregates`, observed during the write."""
    observation = Observation()
    return materialize(rows.observe(observation, *aggregates), prefix), observation.get


def materialize_with_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Materialize `rows` and also return the row count, so loops can check for convergence without an extra job."""
    materialized_df, metrics = materialize_with_metrics(
        rows, prefix, F.count("*").alias("rows")
    )
    return materialized_df, metrics["rows"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    # By default, Spark does not coalesce the partitions of a cached result.
    with using_defaults(rows.sparkSession, partition_defaults(rows.sparkSession)):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(spark: SparkSession, *actions: Callable[[], object]) -> Iterator[None]:
    """Run `actions` concurrently with the block, so that small side outputs use otherwise idle cores.

    On exit, wait for all actions and raise if any failed. Actions must not write data that the block reads.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        yield
        for future in futures:
            future.result()
