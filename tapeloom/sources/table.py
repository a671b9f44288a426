"""A Parquet table stored as a sequence of immutable loads.

Each write goes to a new numbered directory, such as `load=00000007-append`, and is committed by its `_SUCCESS` file.
That file is the manifest: it lists all live files in the table with their key ranges. Committed loads are never
rewritten or deleted, and an empty incremental write adds no load. As a result, an interrupted run cannot lose history,
symbols without new data are untouched, and the cost of an update scales with its own size rather than the table's.

Recent upserts are merged on read. Compaction later rewrites only the files they supersede rows in and combines small
files, so reads do not slow down as loads accumulate. A table supports one writer at a time.
"""

import copy
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import takewhile
from operator import and_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeloom.session import WIDE_ROW_SETTINGS, using_defaults
from tapeloom.sources.folders import (
    resolve_hadoop_path,
    glob_entries,
    glob_paths,
    read_json,
    write_json,
)
from tapeloom.sources.manifest import (
    LiveFile,
    KeyRanges,
    group_by_load,
    key_ranges,
    find_files_overlapping_upserts,
    collapse_paths,
)

# The table writes `_SUCCESS` itself, once it has decided to commit the load.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


@dataclass(frozen=True)
class CompactionPolicy:
    """Compaction settings: merge once there are `upserts` unmerged upserts or `loads` loads with small files.

    `file_bytes` is the target file size, and a file under a quarter of that counts as small. Key filters can skip
    data within a file in pages of `page_rows` rows. `compression` defaults to the session's codec.
    """

    upserts: int = 5
    loads: float = 16
    file_bytes: int = 128 << 20
    page_rows: int = 20_000
    compression: str | None = None


class Table:
    """A table at `path` with the declared `schema`, whose rows are identified by the non-null `keys`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compaction_policy: CompactionPolicy = CompactionPolicy(),
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.upkeep = compaction_policy
        self._sorts = True

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return self._newest_load() is not None

    def files(self) -> list[LiveFile]:
        """Return the live data files, oldest first."""
        latest_load = self._newest_load()
        manifest = (
            read_json(self.spark, f"{latest_load}/_SUCCESS") if latest_load else []
        )
        return (
            self._files_without_manifest()
            if manifest is None
            else [LiveFile(**file) for file in manifest]
        )

    def read(self, missing_ok: bool = True) -> DataFrame:
        """Return a snapshot of the current rows. Later loads do not change the result."""
        files = self.files()
        if not files and not missing_ok and not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}")
        return self._current(files, files).drop("load")

    def scan(self, files: Sequence[LiveFile]) -> DataFrame:
        """Read all rows in `files` with their `load` name, including rows superseded by an upsert."""
        if not files:
            return self.empty().withColumn("load", F.lit(""))
        paths = [f"{self.path}/{path}" for path in collapse_paths(files)]
        return (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema. Catalyst prunes joins and unions with it."""
        return self.spark.range(0).to(self.schema).limit(0)

    def read_symbol(self, symbol: str) -> DataFrame:
        """Read one symbol's rows. Files are sorted by key, so files and row groups of other symbols are skipped."""
        ranges = [
            [symbol, symbol] if key == "symbol" else [None, None] for key in self.keys
        ]
        return self._within(self.files(), ranges).filter(F.col("symbol") == symbol)

    def around(self, df: DataFrame) -> DataFrame:
        """Return the stored rows within the key ranges of `df`. Computing the ranges triggers an action on `df`.

        New rows have recent dates or IDs, so the manifest prunes nearly all files of a long history. `df` may omit
        trailing key columns, which are then not used for pruning.
        """
        if not (files := self.files()):
            return self.empty()
        keys = list(takewhile(lambda key: key in df.columns, self.keys))
        min_max_exprs = [F.array(F.min(key), F.max(key)) for key in keys]
        ranges, *key_bounds = df.agg(
            key_ranges([self.schema[key] for key in keys]), *min_max_exprs
        ).first()
        in_range = reduce(
            and_, [F.col(key).between(*bounds) for key, bounds in zip(keys, key_bounds)]
        )
        return self._within(files, list(ranges)).filter(in_range)

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` whose keys are not yet in the table."""
        return df.join(self.around(df).select(*self.keys), self.keys, "left_anti")

    def with_columns(self, schema: str) -> "Table":
        """Return a handle to this table with extra columns. Its writes include them, and other readers ignore them."""
        extended_table = copy.copy(self)
        extended_table.schema = StructType([*self.schema, *StructType.fromDDL(schema)])
        return extended_table

    def presorted(self) -> "Table":
        """Return a handle to this table that skips the sort and its buffering. Partitions must already be in key order."""
        presorted_table = copy.copy(self)
        presorted_table._sorts = False
        return presorted_table

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows whose keys are known to be new. Like every write, this returns the rows as stored."""
        return self._write(df, "append")

    def append_clustered(self, df: DataFrame) -> DataFrame:
        """Append a large load, range-partitioned so each file has its own key range. Evaluates `df` twice."""
        return self._commit(
            df.repartitionByRange(*self.keys), "append", self.files(), clustered=True
        )[0]

    def insert_new(self, df: DataFrame) -> DataFrame:
        """Insert rows with new keys, leaving existing rows unchanged."""
        return self.append(self.unseen(df))

    def insert_strays(self, df: DataFrame) -> DataFrame:
        """Like `insert_new`, but rebalance first, since sparse rejected rows would produce a tiny file per task."""
        return self.append(self.unseen(df).hint("rebalance"))

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert rows, replacing all stored rows with the same key. If keyed by symbol, whole symbols are replaced."""
        return self._write(df, "upsert")

    def replace(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df`. Earlier loads are no longer read and may be archived."""
        return self._write(df, "full")

    def rewrite(self, df: DataFrame) -> DataFrame:
        """Overwrite the table with a `df` of similar size, clustered by key. Evaluates `df` twice."""
        return self._commit(
            self._clustered(df, self.files()), "full", [], clustered=True
        )[0]

    def compact(self) -> DataFrame:
        """Compact all loads into one, clustered by key."""
        return self.rewrite(self.read(missing_ok=False))

    def merge(self) -> None:
        """Merge pending upserts into the files containing superseded rows, and compact small files.

        All other files are unchanged. Recent rows are written separately from those of large, older files, so that
        later corrections, which also target recent rows, do not have to rewrite the large files again.
        """
        files = self.files()
        recent_files = [file for file in files if file.replaces or self._is_small(file)]
        stale_files = self._outdated(
            [
                file
                for file in find_files_overlapping_upserts(files)
                if not (file.replaces or self._is_small(file))
            ]
        )
        if (
            not stale_files
            and len(group_by_load(recent_files)) <= 1
            and not any(file.replaces for file in recent_files)
        ):
            return
        clustered_dfs = [
            self._clustered(self._current(group, files), group)
            for group in (stale_files, recent_files)
            if group
        ]
        merged_file_ids = {file[:2] for file in (*stale_files, *recent_files)}
        retained_files = [file for file in files if file[:2] not in merged_file_ids]
        self._commit(
            reduce(DataFrame.union, clustered_dfs),
            "merge",
            retained_files,
            clustered=True,
        )

    def tails(self, schema: str) -> "Table":
        """Return a sidecar table for the last rows of each series, so a job can resume without reading this table.

        It is stored in a hidden directory of the latest load, so the next write invalidates it and it is never stale.
        """
        return Table(
            self.spark, f"{self._newest_load() or self.path}/_tails", schema, self.keys
        )

    def _write(self, df: DataFrame, load_type: str) -> DataFrame:
        written_df, files = self._commit(
            df, load_type, [] if load_type == "full" else self.files()
        )
        upsert_loads = group_by_load([file for file in files if file.replaces])
        small_file_loads = group_by_load([*filter(self._is_small, files)])
        if (
            len(upsert_loads) >= self.upkeep.upserts
            or len(small_file_loads) >= self.upkeep.loads
        ):
            self.merge()
        return written_df

    def _commit(
        self,
        df: DataFrame,
        load_type: str,
        retained_files: list[LiveFile],
        clustered: bool = False,
    ) -> tuple[DataFrame, list[LiveFile]]:
        """Commit a new load alongside `retained_files`, and return the written rows and all live files."""
        load_paths = self._started_loads()
        load_number = (
            int(load_paths[-1].rpartition("load=")[2].partition("-")[0]) + 1
            if load_paths
            else 1
        )
        load_name = f"{load_number:08d}-{load_type}"
        row_count, ranges = self._write_files(
            df, self._folder(load_name), self._sorts or clustered
        )
        if not row_count and load_type != "full":
            file_system, load_path = resolve_hadoop_path(
                self.spark, self._folder(load_name)
            )
            file_system.delete(load_path, True)
            return self.empty(), retained_files
        replaces = load_type == "upsert" and any(
            file.overlaps(ranges) for file in retained_files
        )
        new_files = self._files_of(load_name, ranges, replaces, row_count)
        written_df = self.scan(new_files)
        if clustered and len(new_files) > 1:
            ranges_by_file = dict(
                written_df.groupBy("_metadata.file_name")
                .agg(self._key_ranges())
                .collect()
            )
            new_files = [
                file._replace(ranges=list(ranges_by_file.get(file.name, ranges)))
                for file in new_files
            ]
        write_json(
            self.spark,
            f"{self._folder(load_name)}/_SUCCESS",
            [file._asdict() for file in retained_files + new_files],
        )
        return written_df.drop("load"), retained_files + new_files

    def _write_files(
        self, df: DataFrame, load_path: str, sort: bool
    ) -> tuple[int, KeyRanges]:
        """Write `df` and return its row count and key ranges, observed during the write to avoid reading it back."""
        observation = Observation()
        observed_df = df.selectExpr(*self.schema.names).to(self.schema)
        observed_df = observed_df.observe(
            observation, F.count("*").alias("rows"), self._key_ranges().alias("ranges")
        )
        # Computed doubles rarely repeat, and attempting dictionary encoding on them makes a wide write twice as slow.
        double_columns = [
            name
            for name, dtype in observed_df.dtypes
            if dtype == "double" and name not in self.keys
        ]
        encoding_options = {
            f"parquet.enable.dictionary#{name}": "false" for name in double_columns
        }
        page_options = {"parquet.page.row.count.limit": self.upkeep.page_rows}
        sorted_df = (
            observed_df.sortWithinPartitions(*self.keys) if sort else observed_df
        )
        with using_defaults(df.sparkSession, WIDE_ROW_SETTINGS):
            sorted_df.write.options(
                **encoding_options, **page_options, **NO_SUCCESS_MARKER_OPTIONS
            ).parquet(load_path, compression=self.upkeep.compression)
        metrics = observation.get
        return metrics["rows"], list(metrics["ranges"])

    def _files_of(
        self, load_name: str, ranges: KeyRanges, replaces: bool, row_count: int | None
    ) -> list[LiveFile]:
        entries = glob_entries(self.spark, f"{self._folder(load_name)}/*.parquet")
        return [
            LiveFile(
                load_name,
                entry.name,
                entry.size,
                ranges,
                replaces,
                len(entries),
                row_count,
            )
            for entry in entries
        ]

    def _files_without_manifest(self) -> list[LiveFile]:
        """List the files of committed loads from the last full load onward. Used when the latest `_SUCCESS` is empty."""
        files = []
        for load_path in filter(self._is_finished, reversed(self._started_loads())):
            files[:0] = self._files_of(
                load_path.rpartition("load=")[2],
                None,
                load_path.endswith("-upsert"),
                None,
            )
            if load_path.endswith("-full"):
                break
        return files

    def _within(self, files: list[LiveFile], ranges: KeyRanges) -> DataFrame:
        overlapping_files = [file for file in files if file.overlaps(ranges)]
        return self._current(overlapping_files, overlapping_files).drop("load")

    def _current(
        self, files_to_scan: list[LiveFile], files: list[LiveFile]
    ) -> DataFrame:
        """Return the rows in `files_to_scan` that are not superseded by an upsert in `files`."""
        upsert_files = [file for file in files if file.replaces]
        return (
            self._join_upserts(self.scan(files_to_scan), upsert_files, "left_anti")
            if upsert_files
            else self.scan(files_to_scan)
        )

    def _outdated(self, candidate_files: list[LiveFile]) -> list[LiveFile]:
        """Return the `candidate_files` that contain a superseded row. Only key columns are read."""
        if not candidate_files:
            return []
        keys_df = self.scan(candidate_files).select(
            *self.keys, "load", F.col("_metadata.file_name").alias("_file")
        )
        superseded_df = self._join_upserts(
            keys_df, [file for file in self.files() if file.replaces], "left_semi"
        )
        stale_file_ids = set(
            map(tuple, superseded_df.select("load", "_file").distinct().collect())
        )
        return [file for file in candidate_files if file[:2] in stale_file_ids]

    def _join_upserts(
        self, df: DataFrame, upsert_files: list[LiveFile], how: str
    ) -> DataFrame:
        latest_upserts = (
            self.scan(upsert_files)
            .groupBy(*self.keys)
            .agg(F.max("load").alias("newest_load"))
        )
        key_conditions = [df[key] == latest_upserts[key] for key in self.keys]
        return df.join(
            latest_upserts, [*key_conditions, F.col("load") < F.col("newest_load")], how
        )

    def _clustered(self, df: DataFrame, source_files: list[LiveFile]) -> DataFrame:
        """Range-partition `df` by key, with a partition count based on `source_files` size. A hot key may span several."""
        num_partitions = max(
            math.ceil(sum(file.size for file in source_files) / self.upkeep.file_bytes),
            1,
        )
        return df.select(*self.schema.names).repartitionByRange(
            num_partitions, *self.keys, F.xxhash64(*self.schema.names)
        )

    def _key_ranges(self) -> Column:
        return key_ranges([self.schema[key] for key in self.keys])

    def _is_small(self, file: LiveFile) -> bool:
        return file.size < self.upkeep.file_bytes / 4

    def _folder(self, load_name: str) -> str:
        return f"{self.path}/load={load_name}"

    def _started_loads(self) -> list[str]:
        return glob_paths(self.spark, f"{self.path}/load=*")

    def _newest_load(self) -> str | None:
        return next(filter(self._is_finished, reversed(self._started_loads())), None)

    def _is_finished(self, load_path: str) -> bool:
        file_system, marker = resolve_hadoop_path(self.spark, f"{load_path}/_SUCCESS")
        return file_system.exists(marker)
