"""Streaming deduplication that tolerates skew from heavily duplicated rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def once_each(rows: DataFrame, identity: str, time: str, lateness: str) -> DataFrame:
    """Deduplicate on the `identity` and `time` columns, with a watermark delay of `lateness` on `time`.

    Spark's streaming deduplication has no partial aggregation and shuffles all duplicates of a row to one task, so rows
    are first deduplicated map-side. That step is stateless and deterministic across task retries.
    """
    return (
        deduplicate_within_batches(rows, [identity, time])
        .withWatermark(time, lateness)
        .dropDuplicates([identity, time])
    )


def deduplicate_within_batches(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the first row per `keys` within each Arrow batch, without a shuffle. Nulls compare as equal."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                {**{key: batch[key] for key in keys}, "_place": np.arange(len(batch))}
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    return rows.mapInArrow(deduplicate, rows.schema)
