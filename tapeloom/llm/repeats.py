"""Exact substring deduplication: remove every repeated passage in a corpus using a bucketed suffix array.

A window is the prefix of a suffix, 200 bytes by default. Its seed is the short substring with the minimum hash (a
minimizer; Schleimer et al., 2003). Equal windows have the same seed at the same offset, so they map to the same suffix
array bucket. Adjacent windows usually share a seed, and are shuffled together as a single piece of text.

1. Count only the seeds across the corpus. Most occur once, so their windows cannot be duplicates and are skipped.
2. Partition the remaining pieces into buckets by seed. If a bucket would be oversized, split its pieces and bucket them
   by the longer substring (the core) that their windows share. If it is still oversized, split into single windows.
3. Sort and verify each bucket's suffixes with `suffix_sort`. Suffixes that match an adjacent one are duplicates.
4. Any remaining oversized bucket holds copies of one window. These need no sort; a partial aggregation verifies them.

Hashes only determine how suffixes are grouped. Equality is always checked on the bytes.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.llm.arrays import merge_spans, replace_spans
from tapeloom.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    flatten_bytes,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)
from tapeloom.llm.corpus import duplicate_row_salt, select_id_and_text
from tapeloom.llm.suffix_sort import PrefixHashes, sort_suffixes
from tapeloom.operators.heavy_hitters import HeavyHitters
from tapeloom.operators.skew import balanced_join, hot_keys
from tapeloom.session import using_defaults
from tapeloom.workspace import materialize, materialize_with_count

WINDOW_BYTES = 200
BUCKET_PIECES = 2048
WINDOWS_PER_STEP = 1 << 15
PIECES_PER_BATCH = 2048
PIECE_CACHE_SIZE = 150_000
SORT_BATCH_BYTES = 1 << 18
SEED_SALTS = 64
# Without this, the seed shuffle files would stay on disk alongside those for the texts and pieces.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# `seed_at` is relative to the start of the piece. A row with only the span columns set is a confirmed duplicate.
PIECE_SCHEMA = pa.schema(
    dict.fromkeys(("row_key", "doc_id"), pa.int64())
    | dict.fromkeys(("start", "end", "seed_at"), pa.int32())
    | {"bucket": pa.int64(), "bytes": pa.binary()}
)
SPAN_COLUMNS = ["row_key", "doc_id", "start", "end"]


class SeedRuns(NamedTuple):
    """Parallel arrays with one entry per run of windows that share a seed. `first` and `seed_at` are byte offsets."""

    row: np.ndarray
    first: np.ndarray
    windows: np.ndarray
    seed_at: np.ndarray
    seed: np.ndarray


def remove_repeats(
    docs: DataFrame, window: int = WINDOW_BYTES, bucket_pieces: int = BUCKET_PIECES
) -> DataFrame:
    """Return each row's `doc_id`, `n_bytes`, maximal `removed` UTF-8 byte spans (start, end) and `kept` bytes.

    A byte is removed if it lies in a substring of `window` bytes that also occurs at another position in any text. All
    occurrences are removed, including every copy of a duplicate row's text. `kept` is binary because a span boundary
    may fall inside a character. Buckets are capped at roughly `bucket_pieces` pieces no matter how many texts share a
    passage; the cap does not affect the result.

    Nothing is removed from null, empty or short texts. Null ids are treated like any other id, and empty input
    produces no rows.
    """
    texts = select_id_and_text(docs).select(
        F.xxhash64("doc_id", "text").alias("row_key"),
        "doc_id",
        F.col("text").cast("binary").alias("text"),
    )
    hot_keys = _find_heavy_hitter_rows(texts)

    def build_pieces(seeds: DataFrame) -> DataFrame:
        # Row order determines which copies of a piece are emitted, so sort to make task retries deterministic.
        sorted_texts = balanced_join(
            texts, seeds, ["row_key"], duplicate_row_salt(), hot=hot_keys
        ).sortWithinPartitions("row_key")
        return sorted_texts.mapInArrow(
            lambda batches: _emit_piece_batches(_extract_pieces(batches, window)),
            from_arrow_schema(PIECE_SCHEMA),
        )

    with using_defaults(docs.sparkSession, SHUFFLE_CLEANUP_CONF):
        regular_seeds, skewed_seeds = _find_shared_seeds(texts, window, bucket_pieces)
        skewed_seeds, n_skewed_rows = materialize_with_count(
            skewed_seeds, "crowded-seeds"
        )
        split_pieces, confirmed_spans = (
            _split_skewed_buckets(build_pieces(skewed_seeds), window, bucket_pieces)
            if n_skewed_rows
            else ([], [])
        )
    spans = reduce(
        DataFrame.union,
        confirmed_spans,
        _sorted_spans(
            reduce(DataFrame.union, split_pieces, build_pieces(regular_seeds)), window
        ),
    )

    spans_by_row = spans.groupBy("row_key").agg(
        F.collect_set(F.struct("start", "end", "doc_id")).alias("spans")
    )
    doc_spans = F.filter(
        F.coalesce("spans", F.array()),
        lambda span: span["doc_id"].eqNullSafe(F.col("doc_id")),
    )
    removed_spans = merge_spans(
        F.transform(doc_spans, lambda span: span.dropFields("doc_id"))
    )
    deduplicated_text = replace_spans(
        F.col("text"), F.col("removed"), lambda span: F.lit("")
    ).cast("binary")
    return (
        balanced_join(
            texts, spans_by_row, ["row_key"], duplicate_row_salt(), "left", hot_keys
        )
        .withColumn("removed", removed_spans)
        .select(
            "doc_id",
            F.octet_length("text").cast("long").alias("n_bytes"),
            "removed",
            deduplicated_text.alias("kept"),
        )
    )


def _find_heavy_hitter_rows(texts: DataFrame) -> HeavyHitters:
    """Find hot row keys. A row key can only be hot if its id is, so checking ids first usually avoids a text scan."""
    hot_ids = hot_keys(texts, ["doc_id"])
    return hot_keys(texts, ["row_key"]) if hot_ids.counts else hot_ids


def _find_shared_seeds(
    texts: DataFrame, window: int, bucket_pieces: int
) -> list[DataFrame]:
    """Return two DataFrames of non-unique `seeds` per `row_key`: those that fit in a bucket, and the skewed ones."""
    seeds = texts.select("row_key", "text").mapInArrow(
        lambda batches: _extract_seeds(batches, window),
        "row_key long, seed long, runs long",
    )
    row_salt = F.pmod(F.hash("row_key", duplicate_row_salt()), F.lit(SEED_SALTS))
    salted_seeds = materialize(seeds.withColumn("salt", row_salt), "seeds")
    used_salts = F.filter(
        F.sequence(F.lit(0), F.lit(SEED_SALTS - 1)),
        lambda salt: F.getbit("salts", salt) == 1,
    )
    shared_seeds = (
        salted_seeds.groupBy("seed")
        .agg(
            F.sum("runs").alias("runs"),
            F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"),
        )
        .where(F.col("runs") > 1)
        .select(
            "seed",
            (F.col("runs") <= bucket_pieces).alias("fits"),
            F.explode(used_salts).alias("salt"),
        )
    )
    conditions = {"fitting": F.col("fits"), "crowded": ~F.col("fits")}
    seed_sets = [
        F.collect_set(F.when(condition, F.col("seed"))).alias(name)
        for name, condition in conditions.items()
    ]
    seeds_by_row = materialize(
        salted_seeds.join(shared_seeds, ["seed", "salt"])
        .groupBy("row_key")
        .agg(*seed_sets),
        "shared-seeds",
    )
    return [
        seeds_by_row.where(F.size(name) > 0).select(
            "row_key", F.col(name).alias("seeds")
        )
        for name in conditions
    ]


def _split_skewed_buckets(
    crowded: DataFrame, window: int, bucket_pieces: int
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split the skewed pieces in `crowded` into DataFrames of pieces that fit their buckets and of duplicate spans."""
    split_pieces, confirmed_spans = [], []

    def materialize_and_extract_spans(df: DataFrame) -> DataFrame:
        df = materialize(df, "pieces")
        confirmed_spans.append(df.where(F.isnull("bucket")).select(SPAN_COLUMNS))
        return df.where(F.isnotnull("bucket"))

    def subdivide(df: DataFrame, width: int) -> DataFrame:
        return df.mapInArrow(
            lambda batches: _emit_piece_batches(
                _subdivide_pieces(batches, window, width)
            ),
            from_arrow_schema(PIECE_SCHEMA),
        )

    crowded = materialize_and_extract_spans(crowded)
    for width in (math.isqrt(window), 1):
        pieces = materialize_and_extract_spans(subdivide(crowded, width))
        bucket_sizes = pieces.groupBy("bucket").count()
        skewed_buckets, n_skewed_buckets = materialize_with_count(
            bucket_sizes.where(F.col("count") > bucket_pieces), "crowds"
        )
        if not n_skewed_buckets:
            return [*split_pieces, pieces], confirmed_spans
        regular_pieces, crowded = (
            balanced_join(pieces, skewed_buckets, ["bucket"], "row_key", how).select(
                PIECE_SCHEMA.names
            )
            for how in ("left_anti", "left_semi")
        )
        split_pieces.append(regular_pieces)
    return split_pieces, [*confirmed_spans, _find_duplicate_windows(crowded)]


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    """Return the spans of single-window pieces, excluding unique ones, which only appear here on a hash collision."""
    window_counts = windows.groupBy("bytes").agg(
        F.count("*").alias("copies"), *[F.min(name) for name in SPAN_COLUMNS]
    )
    return windows.select(SPAN_COLUMNS).subtract(
        window_counts.where(F.col("copies") == 1).drop("bytes", "copies")
    )


def _sorted_spans(pieces: DataFrame, window: int) -> DataFrame:
    """Find duplicate spans in `pieces`. Identical pieces are duplicates in full, and only one copy is suffix-sorted."""
    salted_pieces = pieces.withColumn(
        "bucket", F.coalesce("bucket", F.xxhash64("row_key", duplicate_row_salt()))
    )
    window_spec = Window.partitionBy("bucket").orderBy("bytes")
    is_first = ~F.lag("bytes").over(window_spec).eqNullSafe(F.col("bytes"))
    equals_next = F.lead("bytes").over(window_spec).eqNullSafe(F.col("bytes"))
    flagged_pieces = salted_pieces.withColumns(
        {"bytes": F.when(is_first, F.col("bytes")), "whole": ~is_first | equals_next}
    )
    return flagged_pieces.sortWithinPartitions("bucket").mapInArrow(
        lambda batches: _find_repeated_spans(batches, window),
        "row_key long, doc_id long, start int, end int",
    )


def _iter_seed_runs(
    data: np.ndarray, text_offsets: np.ndarray, window: int
) -> Iterator[SeedRuns]:
    """Yield the seed runs of all windows that lie within a single text, processing `data` in bounded chunks."""
    seed_bytes = max(window // 3, 1)
    for offset in range(0, len(data) - window + 1, WINDOWS_PER_STEP):
        hashes = PrefixHashes(
            data[offset : offset + WINDOWS_PER_STEP + window - 1]
        ).sliding(seed_bytes)
        seed_offsets = _sliding_argmin(hashes, window - seed_bytes + 1)

        rows = np.arange(
            np.searchsorted(text_offsets, offset, "right") - 1,
            np.searchsorted(text_offsets, offset + len(seed_offsets)),
        )
        valid_starts = (text_offsets[rows] - offset).clip(0)
        valid_ends = (text_offsets[rows + 1] - offset - window + 1).clip(
            valid_starts, len(seed_offsets)
        )
        boundaries = np.unique(
            np.concatenate(
                [
                    find_run_starts(seed_offsets),
                    valid_starts,
                    valid_ends,
                    [len(seed_offsets)],
                ]
            )
        )
        row_indices = np.searchsorted(valid_starts, boundaries[:-1], "right") - 1
        is_valid = boundaries[:-1] < valid_ends[row_indices]
        run_starts = boundaries[:-1][is_valid]
        seeds = hashes[seed_offsets[run_starts]].view(np.int64)
        yield SeedRuns(
            rows[row_indices[is_valid]],
            offset + run_starts,
            np.diff(boundaries)[is_valid],
            offset + seed_offsets[run_starts],
            seeds,
        )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, by upper 32 bits. Ties go to the leftmost."""
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32).astype(np.int64)


def _extract_seeds(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the seed of each run, aggregating consecutive runs with the same seed into one row with a count."""
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            if seed_runs := [
                (runs.row, runs.seed)
                for runs in _iter_seed_runs(
                    *flatten_bytes(batch["text"][chunk]), window
                )
            ]:
                rows, seeds = map(np.concatenate, zip(*seed_runs))
                group_starts = find_run_starts(rows, seeds)
                yield pa.record_batch(
                    {
                        "row_key": batch["row_key"][chunk].take(rows[group_starts]),
                        "seed": seeds[group_starts],
                        "runs": np.diff(group_starts, append=len(rows)),
                    }
                )


def _extract_pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield a piece for each run whose seed appears in the `seeds` column."""
    for sub_batch in (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    ):
        data, text_offsets = flatten_bytes(sub_batch["text"])
        text = data.tobytes()
        target_seeds = set(sub_batch["seeds"].flatten().to_numpy().tolist())
        row_keys = sub_batch["row_key"].to_pylist()
        doc_ids = sub_batch["doc_id"].to_pylist()
        text_starts = text_offsets.tolist()
        for runs in _iter_seed_runs(data, text_offsets, window):
            for row, run_start, n_windows, seed_offset, seed in zip(
                *(column.tolist() for column in runs)
            ):
                if seed in target_seeds:
                    piece = text[run_start : run_start + n_windows + window - 1]
                    start = run_start - text_starts[row]
                    yield row_keys[row], doc_ids[row], start, start + len(
                        piece
                    ), seed_offset - run_start, seed, piece


def _subdivide_pieces(
    batches: Iterator[pa.RecordBatch], window: int, width: int
) -> Iterator[tuple]:
    """Split pieces into subpieces of up to `width` windows, bucketed by the core substring those windows share.

    Split points are aligned to the seed, so a window's core depends only on its own bytes and equal windows still map
    to the same bucket.
    """
    for batch in batches:
        for row_key, doc_id, start, _, seed_offset, _, piece in zip(
            *(batch[name].to_pylist() for name in PIECE_SCHEMA.names)
        ):
            for core_offset in range(
                seed_offset % width, len(piece) - window + width, width
            ):
                offset = max(core_offset - width + 1, 0)
                subpiece = piece[offset : core_offset + window]
                core = piece[core_offset : core_offset + window - width + 1]
                bucket = xxhash.xxh64_intdigest(core) >> 1
                yield row_key, doc_id, start + offset, start + offset + len(
                    subpiece
                ), seed_offset - offset, bucket, subpiece


def _emit_piece_batches(pieces: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Batch pieces, emitting each cached piece at most twice. Later copies are known duplicates and emitted as spans."""
    piece_counts = Counter()
    while batch := list(islice(pieces, PIECES_PER_BATCH)):
        if len(piece_counts) > PIECE_CACHE_SIZE:
            piece_counts.clear()
        piece_rows, span_rows = [], []
        for row in batch:
            row_key, doc_id, start, end, _, _, piece = row
            piece_counts[piece] += 1
            if piece_counts[piece] <= 2:
                piece_rows.append(row)
            elif (
                span_rows
                and span_rows[-1][:2] == [row_key, doc_id]
                and span_rows[-1][2] <= start <= span_rows[-1][3]
            ):
                span_rows[-1][3] = max(span_rows[-1][3], end)
            else:
                span_rows.append([row_key, doc_id, start, end, None, None, None])
        yield pa.record_batch(
            list(map(list, zip(*piece_rows, *span_rows))), PIECE_SCHEMA
        )


def _find_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate spans from pieces sorted by bucket, buffering only the last, incomplete bucket."""
    buffer = None
    for batch in batches:
        yield batch.filter(batch["whole"]).select(SPAN_COLUMNS)
        pieces = batch.filter(batch["bytes"].is_valid())
        for chunk in iter_chunk_slices(pieces["bytes"], SORT_BATCH_BYTES):
            buffer = (
                pieces[chunk]
                if buffer is None
                else pa.concat_batches([buffer, pieces[chunk]])
            )
            last_bucket_start = find_run_starts(buffer["bucket"].to_numpy())[-1]
            yield from _sort_buckets(buffer[:last_bucket_start], window)
            buffer = buffer[last_bucket_start:]
    if buffer is not None:
        yield from _sort_buckets(buffer, window)


def _sort_buckets(pieces: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    if not len(pieces):
        return
    data, offsets = flatten_bytes(pieces["bytes"])
    hashes = PrefixHashes(data)
    starts = pieces["start"].to_numpy()
    seed_offsets = pieces["seed_at"].to_numpy()
    bucket_ids = offsets_to_segment_ids(
        np.append(find_run_starts(pieces["bucket"].to_numpy()), len(pieces))
    )

    window_counts = np.where(
        np.bincount(bucket_ids)[bucket_ids] > 1, np.diff(offsets) - window + 1, 0
    )
    suffixes = ranges(offsets[:-1], window_counts)
    piece_ids = offsets_to_segment_ids(lengths_to_offsets(window_counts))
    group_keys = (bucket_ids * window + offsets[:-1] + seed_offsets)[
        piece_ids
    ] - suffixes
    group_keys, suffixes = np.divmod(np.sort(group_keys << 32 | suffixes), 1 << 32)
    sorted_suffixes, equals_next = sort_suffixes(
        hashes,
        suffixes,
        np.append(find_run_starts(group_keys), len(group_keys)),
        window,
    )

    duplicate_offsets = np.sort(sorted_suffixes[equals_next | np.roll(equals_next, 1)])
    piece_ids = np.searchsorted(offsets, duplicate_offsets, "right") - 1
    # All windows in a piece overlap, so its duplicate windows merge into a single span.
    run_starts = find_run_starts(piece_ids)
    piece_ids, base_offsets = (
        piece_ids[run_starts],
        (starts - offsets[:-1])[piece_ids[run_starts]],
    )
    yield pa.record_batch(
        {
            "row_key": pieces["row_key"].take(piece_ids),
            "doc_id": pieces["doc_id"].take(piece_ids),
            "start": (base_offsets + duplicate_offsets[run_starts]).astype(np.int32),
            "end": (
                base_offsets
                + np.maximum.reduceat(duplicate_offsets, run_starts)
                + window
            ).astype(np.int32),
        }
    )
