"""Approximate nearest neighbour search using a permutation index (Amato and Savino, 2008).

Nearby vectors rank a set of pivots in a similar order. Each vector is represented by its nearest pivots in order and
added to the posting lists of the first few. A query probes only the posting lists of its own nearest pivots, ranks the
postings by Spearman's footrule against its own permutation, and reranks the best candidates by exact distance. The
pivot count grows with the square root of the row count, so queries scan a smaller fraction of a larger table.

Each posting list is one shard, or several for a hot pivot, and its queries are processed in blocks of bounded size.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.batches import lengths_to_offsets, to_list_array, ranges
from tapeloom.operators.merge import top_rows
from tapeloom.workspace import materialize

VALUES_PER_STEP = 1 << 21
MAX_PIVOTS = np.iinfo(np.int16).max
# A query's pivot ranks are clipped to this value when computing the footrule distance.
HORIZON = 256
POSTING_LIST_KEY = ["length", "pivot"]
SEARCH_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters.

    For n vectors, `pivots_per_root` * sqrt(n) are sampled as pivots, capped at `pivot_values` elements across all
    pivots. Each vector stores its `prefix` nearest pivots and is added to the posting lists of the first `homes`.
    Shards and query blocks are limited to roughly `shard_rows` rows. Calibration runs `trial_queries` brute-force
    queries to choose the probe count and footrule radius that reach `target_recall` at k = `neighbours`.
    """

    pivots_per_root: float = 16
    pivot_values: int = 1 << 21
    prefix: int = 24
    homes: int = 6
    shard_rows: int = 2048
    neighbours: int = 10
    trial_queries: int = 200
    target_recall: float = 0.98


@dataclass(frozen=True)
class PivotSpace:
    """The `pivots` for one vector dimension. A query scans `probes` posting lists and reranks postings within `radius`.

    A dimension with too few vectors for pivots has a single posting list, which is reranked in full.
    """

    pivots: np.ndarray | None = None
    probes: int = 1
    radius: float = math.inf
    trial_recall: float = 1.0

    def orders(self, vectors: np.ndarray, k: int = MAX_PIVOTS) -> np.ndarray:
        """Return the indices of each vector's `k` nearest pivots, nearest first."""
        if self.pivots is None:
            return np.zeros((len(vectors), 1), np.int16)
        return _find_nearest_indices(vectors, self.pivots, k).astype(np.int16)


@dataclass(frozen=True)
class PermutationIndex:
    """Vectors with their permutations (`entries`) and posting list sizes per (length, pivot) (`file_sizes`)."""

    entries: DataFrame
    spaces: Mapping[int, PivotSpace]
    file_sizes: pa.Table
    settings: IndexSettings

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PermutationIndex":
        """Index all valid (vec_id, embedding) rows. Vectors of different dimensions are indexed separately.

        A row is skipped if its id is null, or if its vector is null, all zeros or contains a null or non-finite value.
        """
        valid_df = _select_valid_embeddings(embeddings)
        counts_by_dim = dict(valid_df.groupBy("length").count().collect())
        total_values = sum(dim * count for dim, count in counts_by_dim.items())
        spaces = dict.fromkeys(counts_by_dim, PivotSpace())
        trials = {}
        for dim, count in counts_by_dim.items():
            limits = (
                settings.pivots_per_root * count**0.5,
                count / 2,
                settings.pivot_values * count / total_values,
            )
            if (pivot_count := int(min(*limits, MAX_PIVOTS))) > 2 * settings.prefix:
                sample = valid_df.filter(F.col("length") == dim).orderBy(
                    F.xxhash64("vec_id", "vector")
                )
                sample = sample.limit(pivot_count + settings.trial_queries).toArrow()
                spaces[dim] = PivotSpace(
                    np.unique(_lists_to_matrix(sample["vector"][:pivot_count]), axis=0)
                )
                trials[dim] = sample["vec_id"][
                    pivot_count:
                ].to_numpy(), _lists_to_matrix(sample["vector"][pivot_count:])

        def add_permutations(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for dim, batch in _batch_by_dimension(batches, spaces):
                permutations = spaces[dim].orders(
                    _lists_to_matrix(batch["vector"]), settings.prefix
                )
                yield batch.append_column(
                    "permutation",
                    _matrix_to_lists(
                        permutations, np.full(len(batch), permutations.shape[1])
                    ),
                )

        permutations_df = valid_df.mapInArrow(
            add_permutations, f"{valid_df.schema.toDDL()}, permutation array<short>"
        )
        entries = materialize(permutations_df, "index")
        posting_counts = (
            _build_postings(entries, settings)
            .groupBy(*POSTING_LIST_KEY)
            .agg(F.count("*").alias("postings"))
            .toArrow()
        )
        return cls(
            entries,
            spaces | _calibrate_spaces(entries, spaces, trials, settings),
            posting_counts,
            settings,
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return each query's nearest neighbours by Euclidean distance as (query_id, rank, vec_id, score).

        `queries` has columns (vec_id, embedding); invalid queries return no rows. A query matches only vectors of the
        same dimension, excluding its own id. It returns `settings.neighbours` results, or all candidates if there are
        fewer, with ties broken by the smaller id. Queries are deduplicated by id, keeping the smallest vector, while
        duplicate index rows count as separate neighbours.
        """
        settings = self.settings
        probes_df = self.visits(queries)
        radii = {dim: space.radius for dim, space in self.spaces.items()}

        def split_count(count_col: str) -> Column:
            return F.ceil(F.col(count_col) / settings.shard_rows).cast("int")

        def salt_and_replicate(
            df: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted_df = df.join(F.broadcast(splits_df), POSTING_LIST_KEY).withColumn(
                salt_col, F.pmod(F.hash("vec_id"), f"{salt_col}s")
            )
            replica_ids = F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1))
            return salted_df.select(
                *df.columns, salt_col, replica_ids.alias(replica_col)
            )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            batches = (
                _search_shard(shard, query_block, radii, settings)
                if len(shard) and len(query_block)
                else []
            )
            return pa.Table.from_batches(batches, SEARCH_RESULT_SCHEMA)

        # At most one row per pivot, which bounds the broadcast size.
        splits_df = (
            probes_df.groupBy(*POSTING_LIST_KEY)
            .count()
            .join(
                queries.sparkSession.createDataFrame(self.file_sizes), POSTING_LIST_KEY
            )
        )
        splits_df = materialize(
            splits_df.withColumns(
                {"ways": split_count("postings"), "blocks": split_count("count")}
            ),
            "files",
        )
        shards = salt_and_replicate(
            _build_postings(self.entries, settings), "way", "block"
        ).groupBy(*POSTING_LIST_KEY, "way", "block")
        candidates = shards.cogroup(
            salt_and_replicate(probes_df, "block", "way").groupBy(
                *POSTING_LIST_KEY, "way", "block"
            )
        )
        candidates = candidates.applyInArrow(
            search_shard, "query_id long, vec_id long, score double"
        )
        nearest_df = top_rows(
            candidates, ["query_id"], ["score", "vec_id"], settings.neighbours
        )
        return nearest_df.select("query_id", "rank", "vec_id", "score")

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and probed posting list, with the query's pivot `order` and the pivot's rank (`place`).

        `needed` is the number of leading posting lists that guarantees enough candidates. These are always probed.
        """
        spaces = self.spaces
        settings = self.settings
        added_columns = ("needed", "probes", "order")
        dims, pivots, posting_counts = (
            self.file_sizes[name].to_numpy() for name in (*POSTING_LIST_KEY, "postings")
        )

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for dim, batch in _batch_by_dimension(batches, spaces):
                permutations = spaces[dim].orders(_lists_to_matrix(batch["vector"]))
                list_sizes = np.bincount(
                    pivots[dims == dim],
                    posting_counts[dims == dim],
                    permutations.shape[1],
                )
                min_postings = settings.homes * (
                    settings.neighbours + batch["own_rows"].to_numpy()
                )
                min_probes = 1 + (
                    list_sizes[permutations].cumsum(axis=1)[:, :-1]
                    < min_postings[:, None]
                ).sum(axis=1, dtype=np.int32)
                probes = np.maximum(min_probes, spaces[dim].probes)
                prefixes = _matrix_to_lists(
                    permutations,
                    np.maximum(probes, min(HORIZON, permutations.shape[1])),
                )
                yield pa.record_batch(
                    [*batch.columns, min_probes, probes, prefixes],
                    [*batch.column_names, *added_columns],
                )

        deduped_df = (
            _select_valid_embeddings(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        id_counts_df = self.entries.groupBy("vec_id").agg(
            F.count("*").alias("own_rows")
        )
        deduped_df = (
            deduped_df.join(id_counts_df, "vec_id", "left")
            .fillna(0, ["own_rows"])
            .withColumn("length", F.size("vector"))
        )
        plan_df = deduped_df.mapInArrow(
            plan_probes,
            f"{deduped_df.schema.toDDL()}, needed int, probes int, order array<short>",
        )
        probed_pivots = F.posexplode(F.slice("order", 1, F.col("probes"))).alias(
            "place", "pivot"
        )
        return materialize(plan_df, "queries").select(
            "vec_id", "vector", "length", "needed", "order", probed_pivots
        )


def places(permutations: pa.Array, pivot_count: int) -> np.ndarray:
    """Return the rank of every pivot in each permutation, or `MAX_PIVOTS` where the pivot is absent."""
    lengths = pc.list_value_length(permutations).to_numpy()
    ranks = np.full((len(permutations), pivot_count), MAX_PIVOTS, np.int16)
    ranks[
        np.repeat(np.arange(len(permutations)), lengths), pc.list_flatten(permutations)
    ] = ranges(0 * lengths, lengths)
    return ranks


def footrule_distance(query_ranks: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule, given the query's rank for each of a vector's pivots along the last axis."""
    vector_ranks = np.arange(query_ranks.shape[-1], dtype=np.int16)
    return np.abs(np.minimum(query_ranks, HORIZON) - vector_ranks).sum(
        axis=-1, dtype=np.int32
    )


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    radii: Mapping[int, float],
    settings: IndexSettings,
) -> Iterator[pa.RecordBatch]:
    ids = shard["vec_id"].to_numpy()
    vectors = _lists_to_matrix(shard["vector"])
    permutations = _lists_to_matrix(shard["permutation"], np.int16)
    k = min(settings.neighbours, len(shard))
    pivot_count = 1 + max(
        int(permutations.max()), pc.max(pc.list_flatten(query_block["order"])).as_py()
    )
    for batch in query_block.to_batches(
        max(VALUES_PER_STEP // max(vectors.size, permutations.size, pivot_count), 1)
    ):
        query_ids, probe_rank, min_probes = (
            batch[name].to_numpy()[:, None] for name in ("vec_id", "place", "needed")
        )
        query_ranks = places(batch["order"], pivot_count)[:, permutations]
        # A vector appears in several posting lists. Deduplicate by keeping it only in the first one the query probes.
        is_candidate = (
            query_ranks[:, :, : settings.homes].min(axis=2) == probe_rank
        ) & (ids != query_ids)
        footrules = np.where(is_candidate, footrule_distance(query_ranks), np.inf)
        top_k_cutoff = np.where(
            probe_rank < min_probes, np.partition(footrules, k - 1)[:, [k - 1]], 0
        )
        query_idx, posting_idx = np.nonzero(
            is_candidate
            & (footrules <= np.maximum(top_k_cutoff, radii[vectors.shape[1]]))
        )
        distances = np.linalg.norm(
            vectors[posting_idx] - _lists_to_matrix(batch["vector"])[query_idx], axis=1
        )
        reranked = np.lexsort((ids[posting_idx], distances, query_idx))
        top_k = reranked[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        yield pa.record_batch(
            [query_ids[query_idx[top_k], 0], ids[posting_idx[top_k]], distances[top_k]],
            SEARCH_RESULT_SCHEMA,
        )


def _calibrate_spaces(
    entries: DataFrame,
    spaces: Mapping[int, PivotSpace],
    trials: dict,
    settings: IndexSettings,
) -> dict:
    """Tune each space's probe count and radius for the target recall, using the trial queries' exact neighbours."""

    def find_exact_neighbours(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranks_by_dim = {
            dim: np.argsort(spaces[dim].orders(queries))
            for dim, (_, queries) in trials.items()
        }
        for dim, batch in _batch_by_dimension(
            batches, dict.fromkeys(trials, PivotSpace())
        ):
            (query_ids, queries), vectors = trials[dim], _lists_to_matrix(
                batch["vector"]
            )
            nearest = _find_nearest_indices(queries, vectors, settings.neighbours + 1)
            query_idx, rank = np.nonzero(
                batch["vec_id"].to_numpy()[nearest] != query_ids[:, None]
            )
            row_idx = nearest[query_idx, rank]
            query_ranks = ranks_by_dim[dim][
                query_idx[:, None],
                _lists_to_matrix(batch["permutation"], np.int16)[row_idx],
            ]
            distances = np.linalg.norm(vectors[row_idx] - queries[query_idx], axis=1)
            depths = query_ranks[:, : settings.homes].min(1)
            yield pa.record_batch(
                [
                    0 * query_idx + dim,
                    query_idx,
                    distances,
                    depths,
                    footrule_distance(query_ranks),
                ],
                names=list(columns),
            )

    columns = {
        "length": "long",
        "trial": "long",
        "distance": "double",
        "depth": "long",
        "rule": "int",
    }
    candidates_df = entries.mapInArrow(
        find_exact_neighbours, ", ".join(map(" ".join, columns.items()))
    )
    ground_truth = (
        top_rows(
            candidates_df, ["length", "trial"], list(columns)[2:], settings.neighbours
        ).toArrow()
        if trials
        else None
    )
    calibrated = {}
    miss_budget = 1 - settings.target_recall
    for dim in trials:
        depths, footrules = (
            ground_truth.filter(pc.field("length") == dim)[name].to_numpy()
            for name in ("depth", "rule")
        )
        if len(depths):
            # Probing a posting list costs more than reranking, so spend most of the miss budget on fewer probes.
            probes = int(np.quantile(depths, 1 - 0.8 * miss_budget)) + 1
            radius = np.quantile(footrules, 1 - 0.2 * miss_budget)
            recall = np.mean((depths < probes) & (footrules <= radius))
            calibrated[dim] = replace(
                spaces[dim], probes=probes, radius=radius, trial_recall=recall
            )
    return calibrated


def _select_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Select valid embeddings, preserving float32 input to halve the index size. Distances are computed in float64."""
    vector_type = (
        "array<float>"
        if dict(embeddings.dtypes).get("embedding") == "array<float>"
        else "array<double>"
    )
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast(vector_type).alias("vector"),
    )
    # Spark orders NaN above infinity, so one comparison rules out both.
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )
    return valid_df.withColumn("length", F.size("vector"))


def _build_postings(entries: DataFrame, settings: IndexSettings) -> DataFrame:
    return entries.withColumn(
        "pivot", F.explode(F.slice("permutation", 1, settings.homes))
    )


def _batch_by_dimension(
    batches: Iterator[pa.RecordBatch], spaces: Mapping[int, PivotSpace]
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield (dimension, batch) for dimensions in `spaces`, sizing batches to bound the pivot distance matrix."""
    for batch in batches:
        for dim in sorted(spaces.keys() & set(batch["length"].unique().to_pylist())):
            rows, pivots = (
                batch.filter(pc.equal(batch["length"], dim)),
                spaces[dim].pivots,
            )
            batch_size = max(
                VALUES_PER_STEP // (dim if pivots is None else len(pivots)), 1
            )
            yield from (
                (dim, rows[start : start + batch_size])
                for start in range(0, len(rows), batch_size)
            )


def _find_nearest_indices(
    vectors: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the `k` nearest `candidates` for each vector, nearest first."""
    centroid = candidates.mean(axis=0)
    distances = ((candidates - centroid) ** 2).sum(axis=1) - 2 * (
        vectors - centroid
    ) @ (candidates - centroid).T
    if k >= len(candidates):
        return np.argsort(distances, axis=1, kind="stable")
    top_k = np.sort(np.argpartition(distances, k, axis=1)[:, :k])
    return np.take_along_axis(
        top_k, np.argsort(np.take_along_axis(distances, top_k, 1), kind="stable"), 1
    )


def _lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, dtype: type = np.float64
) -> np.ndarray:
    return np.asarray(pc.list_flatten(lists), dtype).reshape(len(lists), -1)


def _matrix_to_lists(matrix: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array, truncating row i to `lengths[i]` values."""
    return to_list_array(
        matrix[np.arange(matrix.shape[1]) < lengths[:, None]],
        lengths_to_offsets(lengths),
    )
