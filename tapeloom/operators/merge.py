"""Deduplication and top-N selection per key. All operators reduce before the shuffle, so they tolerate key skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Tied rows must be exact duplicates."""
    return _deduplicate_by(F.min_by, df, keys, order_by)


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Tied rows must be exact duplicates."""
    return _deduplicate_by(F.max_by, df, keys, order_by)


def top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, numbered from 1 in `rank_col`.

    Spark applies the row-number limit to each input partition first, so only each partition's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def tail_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the last `n` rows per key by `order_by`."""
    return top_rows(df, keys, [F.desc(name) for name in order_by], n, "_from_end").drop(
        "_from_end"
    )


def _deduplicate_by(
    agg_fn: Callable[..., Column],
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Aggregating each column separately avoids a struct, so numeric rows use a hash aggregate with no sort.
        return grouped.agg(
            *[agg_fn(name, order_by[0]).alias(name) for name in value_cols]
        )
    return grouped.agg(
        agg_fn(F.struct(*value_cols), F.struct(*order_by)).alias("kept")
    ).select(*keys, "kept.*")
