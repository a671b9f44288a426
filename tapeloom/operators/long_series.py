"""Ordered windows over series that may be too large for one task, such as the strikes of a skewed symbol.

A long series is range-partitioned into slabs (chunks of consecutive rows) that are windowed in parallel. Only
a few overlap rows or a subtotal are exchanged between slabs. Boundaries are sampled by hash, so they are
deterministic across task retries, and they affect only how work is distributed, never the result. Sampling
is eager: it takes one narrow pass over the input when the operator is called. If no series needs splitting,
the plan is a plain window.

In both operators `keys` identify a series, and `keys` plus `order_by` uniquely identify a row. All must be non-null.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tapeloom.functions.barriers import evaluated_once
from tapeloom.functions.windows import so_far, whole
from tapeloom.operators.merge import tail_rows
from tapeloom.session import shuffle_partitions

# Session config key and default for the target number of rows per slab.
SLAB_ROWS_SETTING = "spark.tapeloom.slabRows"
SLAB_ROWS = 25_000

# Maximum boundaries per shuffle partition, so very large tables get larger slabs rather than more of them.
BOUNDARIES_PER_PARTITION = 4

FRAMES = {"so_far": so_far, "total": whole}


def apply_trailing_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lookback: int,
    compute: Callable[[DataFrame, WindowSpec], DataFrame],
    bulk: DataFrame | None = None,
) -> DataFrame:
    """Apply `compute(df, window)`, which adds columns that depend on at most `lookback` preceding rows of `window`.

    If only a subset of `df` can cause skew, pass it as `bulk` to sample boundaries from that subset alone.
    """
    boundaries = _sample_slab_boundaries(df if bulk is None else bulk, keys, order_by)
    if not boundaries:
        return compute(df, Window.partitionBy(*keys).orderBy(*order_by))
    slabs_df = _with_slab_id(df, keys, order_by, boundaries)
    slab_id = F.col("_slab")
    # A slab may have only one row, so replicate each slab's trailing rows to the next `lookback` slabs.
    overlap_df = tail_rows(
        slabs_df.filter(_is_split_series(keys, boundaries)),
        [*keys, "_slab"],
        order_by,
        lookback,
    ).withColumn("_slab", F.explode(F.sequence(slab_id + 1, slab_id + lookback)))
    padded_df = slabs_df.withColumn("_own", F.lit(True)).unionByName(
        overlap_df.withColumn("_own", F.lit(False))
    )
    return (
        compute(padded_df, Window.partitionBy(*keys, "_slab").orderBy(*order_by))
        .filter("_own")
        .drop("_own", "_slab")
    )


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a running sum `<col>_so_far` and series total `<col>_total` for each of `value_cols` (must be non-null)."""
    boundaries = _sample_slab_boundaries(df, keys, order_by)
    if not boundaries:
        return df.withColumns(_window_sums(keys, order_by, value_cols))
    slabs_df = _with_slab_id(df, keys, order_by, boundaries)
    slab_keys = [*keys, "_slab"]
    subtotals = (
        slabs_df.filter(_is_split_series(keys, boundaries))
        .groupBy(*slab_keys)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .withColumns(_window_sums(keys, ["_slab"], value_cols))
    )
    offsets = {
        f"{name}_{suffix}": F.col(f"{name}_{suffix}") - F.col(name)
        for name in value_cols
        for suffix in FRAMES
    }
    offsets_df = subtotals.select(
        *slab_keys,
        F.struct(*[value.alias(name) for name, value in offsets.items()]).alias(
            "_outside"
        ),
    )
    # There are fewer than two slabs per boundary, so the boundary limit also caps the size of this broadcast.
    return (
        slabs_df.withColumns(_window_sums(slab_keys, order_by, value_cols))
        .join(F.broadcast(offsets_df), slab_keys, "left")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_outside.{name}", F.lit(0))
                for name in offsets
            }
        )
        .drop("_slab", "_outside")
    )


def _window_sums(
    keys: Sequence[str], order_by: Sequence[str], value_cols: Sequence[str]
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return {
        f"{name}_{suffix}": F.sum(name).over(frame(window))
        for name in value_cols
        for suffix, frame in FRAMES.items()
    }


def _sample_slab_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> list[Row]:
    """Collect a bounded, sorted, uniform sample of rows. Series sampled only once are short enough to leave unsplit."""
    slab_rows = int(df.sparkSession.conf.get(SLAB_ROWS_SETTING, str(SLAB_ROWS)))
    max_boundaries = BOUNDARIES_PER_PARTITION * shuffle_partitions(df.sparkSession)
    row_hash = F.xxhash64(*keys, *order_by)
    sample_df = (
        df.select(*keys, *order_by)
        .filter(F.pmod(row_hash, F.lit(slab_rows)) == 0)
        .orderBy(row_hash)
        .limit(max_boundaries)
    )
    boundaries = (
        sample_df.orderBy(*keys, *order_by)
        .withColumn("series_hash", F.xxhash64(*keys))
        .collect()
    )
    sample_counts = Counter(boundary.series_hash for boundary in boundaries)
    return [
        boundary for boundary in boundaries if sample_counts[boundary.series_hash] > 1
    ]


def _is_split_series(keys: Sequence[str], boundaries: list[Row]) -> Column:
    return F.xxhash64(*keys).isin(*{boundary.series_hash for boundary in boundaries})


def _with_slab_id(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], boundaries: list[Row]
) -> DataFrame:
    """Add `_slab`, the number of boundaries at or before each row, using binary search."""
    schema = ArrayType(df.select(*keys, *order_by).schema)
    boundary_array = F.from_json(
        F.lit(json.dumps([boundary.asDict() for boundary in boundaries], default=str)),
        schema,
    )
    slab_id = F.col("_slab")
    df = df.withColumns({"_place": F.struct(*keys, *order_by), "_slab": F.lit(0)})
    for power in reversed(range(len(boundaries).bit_length())):
        candidate = slab_id + 2**power
        df = df.withColumn(
            "_slab",
            F.when(
                F.get(boundary_array, candidate - 1) <= F.col("_place"), candidate
            ).otherwise(slab_id),
        )
    return df.drop("_place").withColumn("_slab", evaluated_once(slab_id))
