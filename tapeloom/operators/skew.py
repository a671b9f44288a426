"""Joins that mitigate data skew by salting hot keys."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.heavy_hitters import HeavyHitters
from tapeloom.session import shuffle_partitions

MAX_BROADCAST_BYTES = 8 << 20
# A salt bucket is a fraction of an average partition. Keys with more rows are hot and split into buckets of that size.
SLICES_PER_PARTITION, LEAST_SLICE_ROWS = 4, 8
SALT_COLUMN = "_salt"


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    hot: HeavyHitters | None = None,
) -> DataFrame:
    """Use `salted_join` unless either side's estimated size is within the broadcast threshold, where skew is harmless.

    The result is the same either way.
    """
    if _is_small(right) or _is_small(left):
        return left.join(right, list(join_keys), how)
    return salted_join(left, right, join_keys, salt_by, how, hot)


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    salt_by: Column | str,
    how: str = "inner",
    hot: HeavyHitters | None = None,
) -> DataFrame:
    """Join `left` to `right`, salting hot keys with a hash of `salt_by` to distribute their rows across tasks.

    Other keys join as usual, and rows of `right` are replicated only for hot keys. If `hot` is not given, hot keys are
    detected eagerly: for a table scan the key columns are read, and any more expensive plan is materialized once so
    that nested joins do not recompute it. `how` must be inner, left, left_semi or left_anti.
    """
    if hot is None and _is_table_scan(left):
        hot = hot_keys(left, join_keys)
    elif hot is None:
        left, hot = HeavyHitters.while_writing(
            left, join_keys, _salt_bucket_share(left)
        )
    bucket_size = max(_salt_bucket_share(left) * hot.total, LEAST_SLICE_ROWS)
    bucket_counts = {
        key_hash: math.ceil(count / bucket_size)
        for key_hash, count in hot.counts.items()
        if count > bucket_size
    }
    if not bucket_counts:
        return left.join(right, list(join_keys), how)
    num_buckets = _salt_bucket_count(
        bucket_counts,
        {key: left.schema[key].dataType.simpleString() for key in join_keys},
    )
    salted = left.withColumn(
        SALT_COLUMN, F.pmod(F.xxhash64(salt_by), num_buckets).cast("int")
    )
    replicated = right.withColumn(
        SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted.join(replicated, [*join_keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def hot_keys(df: DataFrame, join_keys: Sequence[str]) -> HeavyHitters:
    """Find the keys that would skew a join. Compute them once and reuse them if `df` is joined repeatedly."""
    return HeavyHitters.of(df, join_keys, _salt_bucket_share(df))


def fits_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether `df`, serialized as JSON, is at most `max_bytes`. This triggers a Spark job."""
    return (
        df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    ) <= max_bytes


def _salt_bucket_count(
    bucket_counts: dict[int, int], key_types: dict[str, str]
) -> Column:
    """Return the salt bucket count for a row's key. Keys are cast to `key_types` so both sides get the same hash."""
    key_hash = f"xxhash64({', '.join(f'try_cast(`{key}` AS {data_type})' for key, data_type in key_types.items())})"
    hashes, counts = (
        ", ".join(values)
        for values in (
            [f"{hot_hash}L" for hot_hash in bucket_counts],
            map(str, bucket_counts.values()),
        )
    )
    # Spark map lookups are linear scans, so the IN check skips the lookup for the many rows without a hot key.
    return F.expr(
        f"if({key_hash} IN ({hashes}), map_from_arrays(array({hashes}), array({counts}))[{key_hash}], 1)"
    )


def _salt_bucket_share(df: DataFrame) -> float:
    return 1 / (SLICES_PER_PARTITION * shuffle_partitions(df.sparkSession))


def _is_small(df: DataFrame) -> bool:
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes))
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_table_scan(df: DataFrame) -> bool:
    """Return whether the optimized plan of `df` has only projections and filters over a single table."""
    node = df._jdf.queryExecution().optimizedPlan()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.children().isEmpty()
