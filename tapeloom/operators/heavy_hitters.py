"""Single-pass, bounded-memory detection of heavy hitters: keys that account for a large share of a table's rows.

Each task builds a Misra-Gries sketch of its key hashes. Only the sketches are merged, so the keys are never
shuffled, regardless of their cardinality.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.workspace import materialize_with_metrics

# The sketch reports every key whose share of rows exceeds 7 / counters. Spark caps it at a million counters.
COUNTERS_PER_KEY, MOST_COUNTERS = 8, 1_000_000


@dataclass(frozen=True)
class HeavyHitters:
    """The `total` row count and upper-bound `counts` of the frequent keys, by key hash in descending count order."""

    total: int
    counts: Mapping[int, int]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], min_share: float) -> "HeavyHitters":
        """Find all keys above `min_share` of the rows, and possibly some just below it. Reads only `keys`."""
        return cls._from_sketch(
            min_share, **df.agg(*_sketch(keys, min_share)).first().asDict()
        )

    @classmethod
    def while_writing(
        cls, df: DataFrame, keys: Sequence[str], min_share: float
    ) -> tuple[DataFrame, "HeavyHitters"]:
        """Materialize `df` and find its heavy hitters in the same pass."""
        materialized_df, metrics = materialize_with_metrics(
            df, "sketched", *_sketch(keys, min_share)
        )
        return materialized_df, cls._from_sketch(min_share, **metrics)

    @classmethod
    def _from_sketch(
        cls, min_share: float, total: int, top: Sequence[tuple[int, int]]
    ) -> "HeavyHitters":
        return cls(
            total,
            {key_hash: count for key_hash, count in top if count > min_share * total},
        )


def find_frequent_keys(
    df: DataFrame, keys: Sequence[str], min_share: float
) -> DataFrame:
    """Return exactly the keys above `min_share` of the rows, with their `row_count` and `row_share`.

    The sketch finds candidate keys, and a second pass counts only those. Null is treated as a regular key.
    """
    heavy_hitters = HeavyHitters.of(df, keys, min_share)
    return (
        df.filter(F.xxhash64(*keys).isin(list(heavy_hitters.counts)))
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > min_share * heavy_hitters.total)
        .withColumn("row_share", F.try_divide("row_count", F.lit(heavy_hitters.total)))
    )


def _sketch(keys: Sequence[str], min_share: float) -> list[Column]:
    num_counters = min(math.ceil(COUNTERS_PER_KEY / min_share), MOST_COUNTERS)
    top_k = F.call_function(
        "approx_top_k",
        F.xxhash64(*keys),
        F.lit(max(num_counters // 4, 1)),
        F.lit(num_counters),
    )
    return [F.count("*").alias("total"), top_k.alias("top")]
