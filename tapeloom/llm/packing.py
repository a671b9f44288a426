"""Hierarchical multi-length sequence packing, based on Yao et al., "Hierarchical Balance Packing" (2025).

A single shuffle partitions documents into shards in a deterministic pseudorandom order. Each task tokenizes its shard
and packs it in blocks of bounded size, so token ids are never shuffled:

1. Each document is split into full windows of the longest context. The remainder goes to the shortest tier it fits.
2. Tiers are packed from longest to shortest, longest piece first. Remaining space is filled with the longest pending
   piece that fits, usually from a shorter tier. If none fits, the shortest piece is split to fill the sequence.
3. Sequences in the same tier are grouped into training steps, in which all ranks get equal token counts and similar
   attention cost.

As a result, at most one sequence per block is shorter than its tier's context length.
"""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.batches import to_binary_array, rebatch_by_bytes, lengths_to_offsets
from tapeloom.llm.corpus import (
    SHARD_BYTES,
    duplicate_row_salt,
    select_id_and_text,
    estimate_row_bytes,
    compute_shard_count,
)
from tapeloom.llm.tokens import BLOCK_BYTES, Encoder, Vocabulary

PIECE_SCHEMA = """
    doc_id long, copy int, start long, length long, doc_tokens long, sequence_id long, offset long,
    context long, step_id long, rank long, token_ids binary"""

# Sequence and step ids use this many low bits for a per-shard counter, and the high bits for the shard id.
SHARD_SHIFT = 32
# Duplicates of a row are divided into splits, sized so that this many would fill a shard.
SPLITS_PER_SHARD = 4


@dataclass(frozen=True)
class PackingSchedule:
    """The context length of each tier, the number of data-parallel ranks, and the tokens per rank per step."""

    contexts: tuple[int, ...] = (128, 256, 512, 1024)
    ranks: int = 8
    rank_tokens: int = 2048

    def __post_init__(self):
        if (
            not self.contexts
            or list(self.contexts) != sorted(set(self.contexts))
            or self.contexts[0] < 1
        ):
            raise ValueError("contexts must be positive and ascending")
        if any(self.rank_tokens % context for context in self.contexts):
            raise ValueError("rank_tokens must be a multiple of every context")


class Placement(NamedTuple):
    """Parallel arrays, with one entry per piece."""

    document: np.ndarray
    start: np.ndarray
    length: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    schedule: PackingSchedule = PackingSchedule(),
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize and pack `docs`, returning one row per piece. Every token, including `end_id`, is in exactly one piece.

    A piece covers `length` of its document's `doc_tokens` tokens, beginning at `start`, and stores them in `token_ids`
    as little-endian unsigned 32-bit integers. It is placed at `offset` in sequence `sequence_id`, which has context
    length `context` and is assigned to `rank` in training step `step_id`.

    Null or empty text is encoded as just `end_id`. All rows are packed, including those with a null id. `copy` numbers
    duplicate rows (same id and text) from 0, and may have gaps when the duplicates span several shards. Empty input
    produces no pieces.
    """

    def pack_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary, end_id)
        sequence_count = 0
        step_count = 0
        for block in rebatch_by_bytes(batches, BLOCK_BYTES):
            base_id = block["shard"][0].as_py() << SHARD_SHIFT
            token_ids, doc_offsets = encoder.encode(block["text"])
            lengths = np.diff(doc_offsets)
            pieces, contexts = place_pieces(lengths, schedule.contexts)
            steps, ranks = balance_steps(
                contexts, np.bincount(pieces.sequence, pieces.length**2), schedule
            )
            yield pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(pieces.document),
                    "copy": block["copy"].take(pieces.document),
                    "start": pieces.start,
                    "length": pieces.length,
                    "doc_tokens": lengths[pieces.document],
                    "sequence_id": base_id + sequence_count + pieces.sequence,
                    "offset": pieces.offset,
                    "context": contexts[pieces.sequence],
                    "step_id": base_id + step_count + steps[pieces.sequence],
                    "rank": ranks[pieces.sequence],
                    "token_ids": to_binary_array(
                        token_ids, lengths_to_offsets(pieces.length)
                    ).cast(pa.binary()),
                }
            )
            sequence_count += len(contexts)
            step_count += steps.max() + 1

    return _shard_documents(select_id_and_text(docs), shard_bytes).mapInArrow(
        pack_shard, PIECE_SCHEMA
    )


def _shard_documents(texts: DataFrame, shard_bytes: int) -> DataFrame:
    """Return (shard, doc_id, copy, text) with one partition per shard, salting heavily duplicated rows to avoid skew."""
    spark = texts.sparkSession
    hashed_df = texts.withColumn("lot", F.xxhash64("doc_id", "text"))
    split_count = F.ceil(F.col("bytes") * SPLITS_PER_SHARD / shard_bytes).cast("int")
    total_bytes, hot_key_splits = (
        hashed_df.groupBy("lot")
        .agg(F.sum(estimate_row_bytes()).alias("bytes"))
        .agg(
            F.sum("bytes"),
            F.map_from_entries(
                F.collect_list(F.when(split_count > 1, F.struct("lot", split_count)))
            ),
        )
        .first()
    )
    # Each hot key is larger than one split, so there are fewer than SPLITS_PER_SHARD hot keys per shard.
    splits_table = pa.table(
        {
            "lot": pa.array(hot_key_splits.keys(), pa.int64()),
            "portions": pa.array(hot_key_splits.values(), pa.int32()),
        }
    )
    duplicate_window = Window.partitionBy("lot", "portion", "doc_id").orderBy("lot")
    return (
        hashed_df.withColumn("salt", duplicate_row_salt())
        .join(F.broadcast(spark.createDataFrame(splits_table)), "lot", "left")
        .fillna({"portions": 1})
        .withColumn("portion", F.col("salt") % F.col("portions"))
        .repartition(
            compute_shard_count(spark, total_bytes, shard_bytes), "lot", "portion"
        )
        .withColumn(
            "copy",
            (F.row_number().over(duplicate_window) - 1) * F.col("portions")
            + F.col("portion"),
        )
        # Sort by copy number first to spread duplicates apart and keep them out of the same sequence.
        .sortWithinPartitions("copy", "lot", "doc_id")
        .select(F.spark_partition_id().alias("shard"), "doc_id", "copy", "text")
    )


def place_pieces(
    lengths: np.ndarray, contexts: tuple[int, ...]
) -> tuple[Placement, np.ndarray]:
    """Pack documents by `lengths`. Return the pieces sorted by (document, start) and each sequence's context length."""
    max_context = contexts[-1]
    pool = _BestFitPool()
    placements = []
    sequence_contexts = []
    for doc_idx, length in enumerate(lengths.tolist()):
        remainder = length % max_context
        for start in range(0, length - remainder, max_context):
            placements.append((doc_idx, start, max_context, len(sequence_contexts), 0))
            sequence_contexts.append(max_context)
        pool.put(doc_idx, length - remainder, remainder)

    while longest := pool.longest(max_context):
        context = contexts[bisect_left(contexts, longest)]
        offset = 0
        while offset < context and (
            length := pool.longest(context - offset) or pool.shortest()
        ):
            doc_idx, start = pool.take(length)
            packed_length = min(length, context - offset)
            placements.append(
                (doc_idx, start, packed_length, len(sequence_contexts), offset)
            )
            pool.put(doc_idx, start + packed_length, length - packed_length)
            offset += packed_length
        sequence_contexts.append(context)
    return Placement(*np.array(sorted(placements), np.int64).T.copy()), np.array(
        sequence_contexts, np.int64
    )


def balance_steps(
    contexts: np.ndarray, costs: np.ndarray, schedule: PackingSchedule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each sequence a training step and a rank based on its context length and attention cost.

    Each step takes sequences of similar cost from one tier and assigns them to ranks in snake order.
    Step numbers are shuffled to interleave tiers and costs. The last step of a tier may be incomplete.
    """
    steps = np.empty_like(contexts)
    ranks = np.empty_like(contexts)
    step_count = 0
    for context in np.unique(contexts):
        indices = np.flatnonzero(contexts == context)
        indices = indices[np.argsort(-costs[indices], kind="stable")]
        step, slot = np.divmod(
            np.arange(len(indices)), schedule.ranks * schedule.rank_tokens // context
        )
        round_idx, rank = np.divmod(slot, schedule.ranks)
        steps[indices], ranks[indices] = step_count + step, np.where(
            round_idx % 2, schedule.ranks - 1 - rank, rank
        )
        step_count += step[-1] + 1
    return np.random.default_rng(step_count).permutation(step_count)[steps], ranks


class _BestFitPool:
    """Pending pieces indexed by length. A bitmask of available lengths finds the best fit without a scan."""

    def __init__(self):
        self.by_length: dict[int, list[tuple[int, int]]] = defaultdict(list)
        self.stocked = 0

    def put(self, doc_idx: int, start: int, length: int) -> None:
        if length:
            self.by_length[length].append((doc_idx, start))
            self.stocked |= 1 << (length - 1)

    def take(self, length: int) -> tuple[int, int]:
        if len(self.by_length[length]) == 1:
            self.stocked ^= 1 << (length - 1)
        return self.by_length[length].pop()

    def longest(self, limit: int) -> int:
        """Return the longest available length up to `limit`, or 0 if there is none."""
        return (self.stocked & ((1 << limit) - 1)).bit_length()

    def shortest(self) -> int:
        """Return the shortest available length, or 0 if the pool is empty."""
        return (self.stocked & -self.stocked).bit_length()
