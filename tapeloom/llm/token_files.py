"""Read and write token ids as ORC files, sorted by ascending `doc_id`.

A dataset contains `shards/`, with one file per id range and one row per document, and `manifest/`, with the offset of
each shard in the global token stream. Integers are run-length encoded. Every stripe has a row index and Bloom filters
on `doc_id`, so Spark reads stripes in parallel and prunes files, stripes and row groups through predicate pushdown.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapeloom.llm.batches import rebatch_by_bytes, to_list_array
from tapeloom.llm.corpus import (
    SHARD_BYTES,
    duplicate_row_salt,
    select_id_and_text,
    estimate_row_bytes,
    compute_shard_count,
)
from tapeloom.llm.tokens import BLOCK_BYTES, Encoder, Vocabulary

SHARD_SCHEMA = (
    "shard int, doc_id long, shard_offset long, n_tokens long, token_ids array<int>"
)
MANIFEST_SCHEMA = "shard int, first_doc_id long, last_doc_id long, n_docs long, n_tokens long, shard_start long"

# Spark samples the sort keys for range partitioning, so keep them small: a text prefix of this length plus a hash.
PREFIX_CHARS = 32


@dataclass(frozen=True)
class OrcLayout:
    """ORC layout: text bytes per file, stripe size, documents per row group and Bloom filter false-positive rate."""

    shard_bytes: int = SHARD_BYTES
    stripe_bytes: int = 16 << 20
    row_group_docs: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the ORC writer options."""
        return {
            "compression": self.compression,
            # Format version 0.12 encodes integers with RLE v2.
            "orc.write.format": "0.12",
            "orc.stripe.size": str(self.stripe_bytes),
            # Rows are whole documents, so a stripe would exceed its target size at the default check interval.
            "orc.rows.between.memory.checks": "100",
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.row_group_docs),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode each text in full, append `eos_id`, and write the token ids to `path`, which must be a new directory.

    A null or empty text encodes to just `eos_id`. Every row is a document, and null ids sort last. Rows that share an
    id are ordered by text prefix and then by hash, and span several files if there are many of them. Empty input
    produces files with no rows.
    """

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, eos_id)
        tokens_written = 0
        for batch in rebatch_by_bytes(batches, BLOCK_BYTES):
            ids, bounds = encoder.encode(batch["text"])
            yield pa.record_batch(
                {
                    "shard": batch["shard"],
                    "doc_id": batch["doc_id"],
                    "shard_offset": tokens_written + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "token_ids": to_list_array(ids.view(np.int32), bounds),
                }
            )
            tokens_written += bounds[-1]

    texts = select_id_and_text(docs)
    num_shards = compute_shard_count(
        docs.sparkSession,
        texts.agg(F.sum(estimate_row_bytes())).first()[0],
        layout.shard_bytes,
    )
    tiebreakers = {
        "opening": F.substring("text", 1, PREFIX_CHARS),
        "text_hash": F.xxhash64("text"),
        "salt": duplicate_row_salt(),
    }
    sort_keys = [F.col("doc_id").asc_nulls_last(), *tiebreakers]
    shards = (
        texts.withColumns(tiebreakers)
        .repartitionByRange(num_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(F.spark_partition_id().alias("shard"), "doc_id", "text")
    )
    shards.mapInArrow(encode_shard, SHARD_SCHEMA).write.options(**layout.options()).orc(
        f"{path}/shards"
    )
    # Write the manifest last, so its presence marks the dataset as complete.
    _build_manifest(_read_shards(docs.sparkSession, path)).write.orc(f"{path}/manifest")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read `doc_id`, `start` (token stream offset), `n_tokens` and `token_ids` for all documents, or only `doc_ids`.

    Any further filter on `doc_id` is also pushed down to the ORC statistics and Bloom filters.
    """
    rows = _read_shards(spark, path)
    if doc_ids is not None:
        rows = rows.filter(F.col("doc_id").isin(list(doc_ids)))
    # Safe to broadcast: two numbers per file is smaller than the file listing that Spark already holds.
    shard_starts = (
        spark.read.schema(MANIFEST_SCHEMA)
        .orc(f"{path}/manifest")
        .select("shard", "shard_start")
    )
    start = F.col("shard_start") + F.col("shard_offset")
    return rows.join(F.broadcast(shard_starts), "shard").select(
        "doc_id", start.alias("start"), "n_tokens", "token_ids"
    )


@F.arrow_udf(LongType())
def ids_crc32(token_ids: pa.Array) -> pa.Array:
    """Compute the unsigned CRC-32 of each list of token ids, encoded as little-endian 32-bit integers."""
    ids = token_ids.values.to_numpy().astype("<i4", copy=False)
    return pa.array(
        [
            zlib.crc32(ids[start:end])
            for start, end in pairwise(token_ids.offsets.to_pylist())
        ],
        pa.int64(),
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHARD_SCHEMA).orc(f"{path}/shards")


def _build_manifest(rows: DataFrame) -> DataFrame:
    shard_stats = rows.groupBy("shard").agg(
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
        F.count("*").alias("n_docs"),
        F.sum("n_tokens").alias("n_tokens"),
    )
    return shard_stats.withColumn(
        "shard_start",
        F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens"),
    )
