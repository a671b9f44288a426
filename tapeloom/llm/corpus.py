"""Corpus table access, plus constants and helpers shared by all text operators."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm.batches import ROW_OVERHEAD

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Shards are fairly large because tokenization gets cheaper the more words a task has already seen.
SHARD_BYTES = 96 << 20

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 << 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `conversations` table from a corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def select_id_and_text(docs_df: DataFrame) -> DataFrame:
    """Select only `doc_id` and a non-null `text`, to avoid name collisions with an operator's own columns."""
    limit_arrow_batch_size(docs_df.sparkSession)
    return docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default of 10,000 rows suits narrow rows. With documents, both the JVM and Python would hold several large
    copies of a batch.
    """
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def estimate_row_bytes() -> Column:
    """Estimate a row's size in bytes for sharding. The fixed overhead gives even empty texts a nonzero size."""
    return F.octet_length("text").cast("long") + ROW_OVERHEAD


def compute_shard_count(
    spark: SparkSession, total_bytes: int | None, shard_bytes: int = SHARD_BYTES
) -> int:
    """Return the number of shards of up to about `shard_bytes`, rounded up to a multiple of the default parallelism."""
    parallelism = spark.sparkContext.defaultParallelism
    return parallelism * math.ceil((total_bytes or 1) / shard_bytes / parallelism)


def duplicate_row_salt() -> Column:
    """Return the input partition ID as a salt for duplicate rows. The salt is stable across task retries."""
    return F.spark_partition_id()
