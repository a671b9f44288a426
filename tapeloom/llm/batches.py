"""Helpers for vectorised processing of Arrow text batches as flat NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Bytes added to each row's size estimate, so that empty texts also count towards the chunk size.
ROW_OVERHEAD = 16


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Return consecutive slices that split `texts` on row boundaries into chunks of about `chunk_bytes`."""
    starts = find_run_starts(
        np.cumsum(_estimate_row_sizes(texts)) // chunk_bytes
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about `target_bytes` of `text`, independent of Spark's batch boundaries."""
    buffered, total_bytes = [], 0
    for batch in batches:
        offsets = total_bytes + lengths_to_offsets(_estimate_row_sizes(batch["text"]))
        start, total_bytes = 0, offsets[-1]
        for stop in np.flatnonzero(np.diff(offsets // target_bytes)) + 1:
            yield pa.concat_batches([*buffered, batch[start:stop]])
            buffered, start = [], stop
        if start < len(batch):
            buffered.append(batch[start:])
    if buffered:
        yield pa.concat_batches(buffered)


def _estimate_row_sizes(texts: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_OVERHEAD
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and their n + 1 offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Invert `flatten_bytes` without copying `data`. `offsets` are in elements, which may be wider than a byte."""
    byte_offsets = np.asarray(offsets, np.int64) * data.itemsize
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)],
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array that shares the `values` buffer, split at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of n consecutive segments to n + 1 offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment `offsets`."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order, using a single sort."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]
