"""Stateful ordered scan for recursive indicators, where each value depends on the previous one.

Window frames cannot express these. Spark partitions and sorts the bars by symbol, and each task then iterates over
time, vectorized across hundreds of symbols, so the Python overhead is per trading day rather than per row or symbol.
"""

from collections.abc import Iterator, Sequence
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from tapeloom.operators.bars import BAR_KEY

# Approximate number of bars a task buffers in memory at a time.
HELD_ROWS = 250_000


class Recurrence(Protocol):
    """An indicator that `scan` can compute. Its `inputs` are columns or the outputs of an earlier recurrence.

    `start` is the initial state for each symbol. If `skips_gaps` is set, a bar with a missing input produces null
    outputs and leaves the state unchanged.
    """

    inputs: Sequence[str]
    outputs: Sequence[str]
    start: Sequence[float]
    skips_gaps: bool = True

    def step(
        self, state: np.ndarray, *inputs: np.ndarray
    ) -> tuple[Sequence[np.ndarray], Sequence[np.ndarray]]:
        """Return the next state and the outputs for one bar. Arrays have one entry per symbol; NaN means missing."""


def scan(bars: DataFrame, *recurrences: Recurrence) -> DataFrame:
    """Add the outputs of all `recurrences` to cleaned bars in a single pass.

    Catalyst cannot push filters or projections through the scan, so filter and select first. Apply per-symbol date
    windows first too, so that they share the scan's shuffle and sort.
    """
    return _scan(bars, recurrences, with_memory=False)


def resume_scan(
    bars: DataFrame, save_state: Column, *recurrences: Recurrence
) -> DataFrame:
    """Like `scan`, but resume each series from saved state instead of requiring its full history.

    `bars` must have the column `memory array<double>`. In the result, it holds the state before each bar for which
    `save_state` is true. A series that starts at such a bar produces exactly the same results as a full scan.
    """
    return _scan(
        bars.withColumn("_remember", save_state), recurrences, with_memory=True
    ).drop("_remember")


def _scan(
    bars: DataFrame, recurrences: Sequence[Recurrence], with_memory: bool
) -> DataFrame:
    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_symbol(batches):
            yield from _with_outputs(table, recurrences, with_memory).to_batches()

    output_fields = [
        StructField(name, DoubleType())
        for recurrence in recurrences
        for name in recurrence.outputs
    ]
    sorted_bars = bars.repartition("symbol").sortWithinPartitions(*BAR_KEY)
    return sorted_bars.mapInArrow(
        scan_partition, StructType(bars.schema.fields + output_fields)
    )


def _rebatch_by_symbol(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables split on symbol boundaries."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= HELD_ROWS:
            table = pa.Table.from_batches(buffer)
            last_symbol_start = pc.index(table["symbol"], table["symbol"][-1]).as_py()
            if last_symbol_start > 0:
                yield table.slice(0, last_symbol_start)
                buffer = table.slice(last_symbol_start).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _with_outputs(
    table: pa.Table, recurrences: Sequence[Recurrence], with_memory: bool
) -> pa.Table:
    rows_by_step = _row_indices_by_step(table["symbol"])
    initial_states = np.tile(
        np.concatenate([recurrence.start for recurrence in recurrences]),
        (len(rows_by_step[0]), 1),
    )
    save_mask = np.zeros(len(table), bool)
    if with_memory:
        restored = table["memory"].take(rows_by_step[0])
        initial_states[restored.is_valid().to_numpy()] = (
            pc.list_flatten(restored).to_numpy().reshape(-1, initial_states.shape[1])
        )
        save_mask = table["_remember"].to_numpy()
    states = np.split(
        initial_states.T,
        np.cumsum([len(recurrence.start) for recurrence in recurrences]),
    )
    saved_states = []
    for recurrence, state in zip(recurrences, states):
        inputs = np.array([table[name].to_numpy() for name in recurrence.inputs])
        with np.errstate(all="ignore"):
            outputs, saved_state = _run_recurrence(
                recurrence, rows_by_step, state, inputs, save_mask
            )
        saved_states.append(saved_state)
        for name, values in zip(recurrence.outputs, outputs):
            table = table.append_column(
                name, pa.array(values, mask=~np.isfinite(values))
            )
    return (
        _with_state_column(table, np.concatenate(saved_states), save_mask)
        if with_memory
        else table
    )


def _row_indices_by_step(symbols: pa.ChunkedArray) -> list[np.ndarray]:
    """Return one array of row indices per step, where step n holds the n-th bar of every series.

    Series are ordered by descending length, so the active series at each step are a prefix of the previous step's.
    """
    ends = pc.run_end_encode(symbols.combine_chunks()).run_ends.to_numpy()
    lengths = np.diff(ends, prepend=0)
    first_rows = (ends - lengths)[np.argsort(-lengths, kind="stable")]
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return [first_rows[:count] + step for step, count in enumerate(active_counts)]


def _run_recurrence(
    recurrence: Recurrence,
    rows_by_step: list[np.ndarray],
    state: np.ndarray,
    inputs: np.ndarray,
    save_mask: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the outputs for all rows and the state before each row selected by `save_mask`."""
    is_valid = ~(np.isnan(inputs).any(axis=0) & recurrence.skips_gaps)
    outputs = np.empty((len(recurrence.outputs), len(is_valid)))
    saved_state = np.empty((len(state), save_mask.sum()))
    save_indices = np.cumsum(save_mask) - 1
    for rows in rows_by_step:
        state = state[:, : len(rows)]
        if (should_save := save_mask[rows]).any():
            saved_state[:, save_indices[rows[should_save]]] = state[:, should_save]
        next_state, outputs[:, rows] = recurrence.step(state, *inputs[:, rows])
        state = np.where(is_valid[rows], next_state, state)
    return np.where(is_valid, outputs, np.nan), saved_state


def _with_state_column(
    table: pa.Table, memory: np.ndarray, save_mask: np.ndarray
) -> pa.Table:
    offsets = np.append(0, np.cumsum(save_mask) * len(memory)).astype(np.int32)
    field_index = table.schema.get_field_index("memory")
    field = table.schema.field("memory")
    state_column = pa.ListArray.from_arrays(
        offsets, memory.T.ravel(), field.type, mask=pa.array(~save_mask)
    )
    return table.set_column(field_index, field, state_column)
