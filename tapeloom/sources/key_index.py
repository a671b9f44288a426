"""A Bloom filter index of a table's existing keys, for hash keys where min/max pruning is ineffective.

Each load has a Bloom filter of six bytes per key, stored in shards of bounded size. Incoming keys are joined to the
shards, and only the candidate files are read for an exact check. The index is derived from immutable loads, so it can
safely be stale or lost: a load without a filter is simply scanned.

A few keys, such as recurring headlines, appear in every batch and are stored in the oldest and largest loads. Files are
sorted by key, so a predicate pushed down to the Parquet page index reads one page per key instead of a whole load.
"""

import math
from collections import defaultdict
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.bloom import WORD_BITS, BloomLayout
from tapeloom.operators.skew import balanced_join
from tapeloom.sources.manifest import LiveFile, group_by_load, to_ordinal
from tapeloom.sources.table import Table
from tapeloom.workspace import cached

# A single false positive causes a load to be read, so there must be almost none even in a large batch.
BITS_PER_KEY, PROBES = 48, 4
SHARD_KEYS = 1 << 14
BLOOM_FILTER_SCHEMA = (
    "covers string, shards int, words int, shard int, bits array<long>"
)
# Maximum number of keys collected for a pushdown predicate. Loads that would exceed it are scanned instead.
MOST_LOOKUPS = 256


class LookupPlan(NamedTuple):
    """Files that need a full scan (`whole`) and files that need only point lookups of `keys` (`looked_up`)."""

    whole: list[LiveFile]
    looked_up: list[LiveFile]
    keys: list


class KeyIndex:
    """Bloom filter index for a `table` with a single key column."""

    def __init__(self, table: Table):
        self.table = table
        (self.key,) = table.keys
        self.filters = Table(
            table.spark,
            f"{table.path}/_index",
            BLOOM_FILTER_SCHEMA,
            ["covers", "shard"],
        )

    def catch_up(self) -> None:
        """Build Bloom filters for the unindexed loads, reading only their keys."""
        self.next_filters()()

    def next_filters(self) -> Callable[[], None]:
        """Return a deferred `catch_up` for the current loads, which is safe to run during writes to the table.

        Loads written without a manifest have no known size or key range, so they are compacted immediately.
        """
        if any(file.load_rows is None for file in self.table.files()):
            self.table.compact()
        return partial(self._build, self._split_files()[1])

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is not in the table. `df` is evaluated several times, so cache it."""
        scan_files, lookup_files, lookup_keys = self._checks(df)
        if not scan_files and not lookup_files:
            return df
        existing_keys = self.table.scan(scan_files).select(self.key)
        if lookup_files:
            existing_keys = existing_keys.union(
                self.table.scan(lookup_files)
                .select(self.key)
                .filter(_build_in_filter(F.col(self.key), lookup_keys))
            )
        # Semi-join first to avoid shuffling the existing keys when `df` is small enough to broadcast.
        return df.join(
            existing_keys.join(df, self.key, "left_semi"), self.key, "left_anti"
        )

    def files_to_check(self, df: DataFrame) -> list[LiveFile]:
        """Return the files that may contain a key of `df` by Bloom filter and key range, plus all unindexed files."""
        plan = self._checks(df)
        return [*plan.looked_up, *plan.whole]

    def _checks(self, df: DataFrame) -> LookupPlan:
        indexed_files, unindexed_files = self._split_files()
        if not indexed_files:
            return LookupPlan(unindexed_files, [], [])
        with cached(self._admitted(df, indexed_files)) as candidates:
            hit_counts = dict(candidates.groupBy("number").count().collect())
            sparse_ids = self._sparse_files(hit_counts, indexed_files)
            lookup_keys_df = (
                candidates.filter(F.col("number").isin(sparse_ids))
                .select(self.key)
                .distinct()
            )
            lookup_keys = (
                [key for (key,) in lookup_keys_df.collect()] if sparse_ids else []
            )
        scan_files = [
            indexed_files[file_id]
            for file_id in sorted(hit_counts.keys() - set(sparse_ids))
        ]
        return LookupPlan(
            [*scan_files, *unindexed_files],
            [indexed_files[file_id] for file_id in sparse_ids],
            lookup_keys,
        )

    def _sparse_files(
        self, hit_counts: dict[int, int], indexed_files: list[LiveFile]
    ) -> list[int]:
        """Return the positions of files with fewer hits than pages, prioritizing loads that need the fewest lookups."""
        file_ids_by_load = defaultdict(list)
        sparse_ids = []
        lookup_budget = MOST_LOOKUPS
        for file_id, count in sorted(hit_counts.items()):
            file = indexed_files[file_id]
            if count * self.table.upkeep.page_rows < file.load_rows / file.load_files:
                file_ids_by_load[file.load].append(file_id)

        def count_lookups(file_ids: list[int]) -> int:
            # Files in a load with the same key range match the same keys, so count each range once.
            return sum(
                {
                    tuple(indexed_files[file_id].ranges[0]): hit_counts[file_id]
                    for file_id in file_ids
                }.values()
            )

        for file_ids in sorted(file_ids_by_load.values(), key=count_lookups):
            if (lookup_budget := lookup_budget - count_lookups(file_ids)) >= 0:
                sparse_ids += file_ids
        return sparse_ids

    def _admitted(self, df: DataFrame, indexed_files: list[LiveFile]) -> DataFrame:
        """Pair each key of `df` with the position (`number`) of every file in `indexed_files` that may contain it."""
        shard_counts = sorted(
            {
                _get_filter_dimensions(load_files)[0]
                for load_files in group_by_load(indexed_files).values()
            }
        )
        probes = df.select(self.key, F.explode(F.lit(shard_counts)).alias("shards"))
        filters = self.filters.read().filter(F.col("covers") >= indexed_files[0].load)
        candidates = balanced_join(
            probes.withColumn("shard", self._shard()),
            filters,
            ["shards", "shard"],
            self.key,
        )
        candidates = candidates.filter(
            _bloom_layout().might_contain(F.col("bits"), F.col(self.key))
        ).select("covers", self.key)
        ranges = [
            (file_id, file.load, *file.ranges[0])
            for file_id, file in enumerate(indexed_files)
        ]
        ranges_df = df.sparkSession.createDataFrame(
            pa.table(list(zip(*ranges)), ["number", "covers", "low", "high"])
        )
        in_range = to_ordinal(self.table.schema[self.key], F.col(self.key)).between(
            F.col("low"), F.col("high")
        )
        return (
            candidates.join(ranges_df, "covers")
            .filter(in_range)
            .select("number", self.key)
        )

    def _build(self, files: list[LiveFile]) -> None:
        if not files:
            return
        map_entries = [
            F.lit(value)
            for load, load_files in group_by_load(files).items()
            for value in (load, _get_filter_dimensions(load_files))
        ]
        dimensions = F.create_map(*map_entries)[F.col("load")]
        keys_df = self.table.scan(files).select(
            self.key,
            F.col("load").alias("covers"),
            dimensions[0].alias("shards"),
            dimensions[1].alias("words"),
        )
        group_columns = ["covers", "shards", "words", "shard"]
        self.filters.append(
            _bloom_layout().build(
                keys_df.withColumn("shard", self._shard()),
                F.col(self.key),
                group_columns,
            )
        )

    def _split_files(self) -> tuple[list[LiveFile], list[LiveFile]]:
        """Split the table's files into (indexed, unindexed). Relies on filters being built in load order."""
        last_indexed_load = max(
            (file.ranges[0][1] for file in self.filters.files()), default=""
        )
        files = [file for file in self.table.files() if file.load_rows != 0]
        return [file for file in files if file.load <= last_indexed_load], [
            file for file in files if file.load > last_indexed_load
        ]

    def _shard(self) -> Column:
        return F.pmod(F.xxhash64(self.key), "shards").cast("int")


def _build_in_filter(key: Column, values: list) -> Column:
    """Build an OR of equalities so Parquet prunes pages per value. A long `isin` prunes only by its min and max."""
    mid = len(values) // 2
    return (
        _build_in_filter(key, values[:mid]) | _build_in_filter(key, values[mid:])
        if mid
        else key == F.lit(values[0])
    )


def _bloom_layout() -> BloomLayout:
    return BloomLayout(F.col("words"), PROBES)


def _get_filter_dimensions(load_files: list[LiveFile]) -> list[int]:
    """Return [shard count, words per shard]. Power-of-two counts limit the distinct shards a key probes across loads."""
    row_count = load_files[0].load_rows
    shard_count = 1 << ((row_count - 1) // SHARD_KEYS).bit_length()
    return [
        shard_count,
        math.ceil(row_count / shard_count * BITS_PER_KEY / WORD_BITS) + WORD_BITS,
    ]
