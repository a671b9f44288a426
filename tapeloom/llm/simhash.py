"""Near-duplicate clustering with SimHash (Charikar, 2002), using vantage-point trees for exact neighbour search.

A tree fitted on a sample assigns each fingerprint a home shard, and replicates it (flagged as `guest`) to other shards
whose boundary is within the search radius. The sample only affects shard balance, never the matches. Fingerprints are
deduplicated before and after the shuffle, so duplicates add no work. Each shard searches its own tree and emits groups
rather than pairs. The replicas connect groups across shards.

The sample has 64 fingerprints per shard, capped at 500,000 in total.
"""

from collections.abc import Iterator
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.batches import distinct, to_list_array, find_run_starts
from tapeloom.llm.corpus import limit_arrow_batch_size, text_or_empty
from tapeloom.llm.vantage_tree import HammingIndex, VantageTree
from tapeloom.operators.graphs import component_labels
from tapeloom.operators.skew import balanced_join
from tapeloom.session import shuffle_partitions
from tapeloom.workspace import materialize

HASH_SEED = 42
FINGERPRINTS_PER_SHARD = 1_000_000
SAMPLE_PER_SHARD, LARGEST_SAMPLE = 64, 500_000
SHINGLES_PER_STEP = 60_000

ROUTED_SCHEMA = "shard long, guest boolean, fingerprints array<long>"
SEARCH_RESULT_SCHEMA = "fingerprint long, root long, guest boolean"


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of `text` as a signed long: the bitwise majority of its shingles' XXH64 hashes.

    A-Z are lower-cased first. A text shorter than `shingle_words` is a single shingle. Null or blank text hashes to 0.
    """

    def hash_text(utf8: bytes) -> int:
        words = utf8.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), SHINGLES_PER_STEP):
            bits = np.unpackbits(
                hashes[start : start + SHINGLES_PER_STEP].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(value.as_py() or b"") for value in texts], pa.int64()
        )

    return simhash(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints match if they differ in at most `max_distance` bits. Null, empty and blank texts form one group.
    Duplicate rows are preserved. Null ids are included, but label a component only if it has no other id.
    """
    rows = _assign_row_groups(docs, shingle_words, max_distance)
    representatives = rows.groupBy("group").agg(F.min("row_key").alias("keeper"))
    return balanced_join(rows, representatives, ["group"], "row_key").select(
        "row_key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, with all its columns, choosing the smallest id and then smallest text hash."""
    representatives = (
        _assign_row_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min("row_key").alias("row_key"))
    )
    dedup_window = Window.partitionBy("row_key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    return (
        docs.select(F.struct("*").alias("row"), _row_key().alias("row_key"))
        # Spark also applies this limit before the shuffle, so heavily duplicated rows do not cause skew.
        .withColumn("copy", F.row_number().over(dedup_window))
        .filter(F.col("copy") == 1)
        # Unlike a semi join, an inner join is not pushed below the window, so it reuses the window's shuffle.
        .join(representatives, "row_key")
        .select("row.*")
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    shard_fingerprints: int = FINGERPRINTS_PER_SHARD,
) -> DataFrame:
    """Return (fingerprint, group) for each `fingerprint` value that matches another. A member labels each group."""
    count = fingerprints.count()
    num_shards = max(
        shuffle_partitions(fingerprints.sparkSession), count // shard_fingerprints
    )
    # Sample by hash of the value, so heavily duplicated fingerprints are not over-represented.
    in_sample = (
        F.pmod(
            F.xxhash64("fingerprint"),
            F.lit(max(count // (SAMPLE_PER_SHARD * num_shards), 1)),
        )
        == 0
    )
    sample = (
        fingerprints.filter(in_sample)
        .distinct()
        .orderBy(F.xxhash64("fingerprint"))
        .limit(LARGEST_SAMPLE)
        .toArrow()
    )
    tree = VantageTree.fit(
        sample["fingerprint"].to_numpy().view(np.uint64), num_shards.bit_length()
    )
    matches = materialize(
        fingerprints.mapInArrow(
            lambda batches: (
                _route_to_shards(batch, tree, max_distance) for batch in batches
            ),
            ROUTED_SCHEMA,
        )
        .repartition(num_shards, "shard")
        .sortWithinPartitions("shard", "guest")
        .mapInArrow(
            lambda batches: _search_shards(batches, max_distance), SEARCH_RESULT_SCHEMA
        ),
        "shard-groups",
    )
    home_roots = matches.filter(~F.col("guest")).select("fingerprint", "root")
    replicas = (
        matches.filter("guest")
        .select("fingerprint", F.col("root").alias("host"))
        .join(home_roots, "fingerprint", "left")
    )
    root = F.coalesce("root", "fingerprint")
    edges = replicas.select(
        F.stack(F.lit(2), root, "host", "host", root).alias("source", "target")
    ).distinct()
    labels = component_labels(materialize(edges, "links")).toDF("root", "label")
    members = home_roots.union(labels.select("root", "root")).distinct()
    groups = balanced_join(members, labels, ["root"], "fingerprint", "left")
    return materialize(
        groups.select("fingerprint", F.coalesce("label", "root").alias("group")),
        "groups",
    )


def _row_key() -> Column:
    """Build a key that distinguishes rows even without a unique id, and sorts by id with nulls last."""
    key = F.struct(F.col("doc_id").isNull(), "doc_id", F.xxhash64(text_or_empty()))
    # Make the fields nullable, as they are when read back from a file, so joins need no cast or extra shuffle.
    return key.cast("struct<no_id: boolean, doc_id: long, text_hash: long>")


def _assign_row_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return the `row_key`, `fingerprint` and `group` of each row."""
    limit_arrow_batch_size(docs.sparkSession)
    hashed = docs.select(
        _row_key().alias("row_key"),
        fingerprint(F.col("text"), shingle_words).alias("fingerprint"),
    )
    rows = materialize(hashed, "fingerprints")
    groups = cluster_fingerprints(rows.select("fingerprint"), max_distance)
    grouped = balanced_join(rows, groups, ["fingerprint"], "row_key", "left")
    return materialize(
        grouped.withColumn("group", F.coalesce("group", "fingerprint")), "grouped-rows"
    )


def _route_to_shards(
    batch: pa.RecordBatch, tree: VantageTree, max_distance: int
) -> pa.RecordBatch:
    """Group a batch's fingerprints into one list per shard and role (home or replica)."""
    points = distinct(batch["fingerprint"].to_numpy().view(np.uint64))
    point_idx, shard = tree.reach(points, max_distance)
    home_shard = tree.homes(points)[point_idx]
    # A cross-shard match only needs to be found in one of the two shards.
    should_route = shard <= home_shard
    routing_key = (2 * shard + (shard < home_shard))[should_route]
    order = np.argsort(routing_key)
    starts = find_run_starts(routing_key[order])
    shard, is_replica = np.divmod(routing_key[order][starts], 2)
    point_lists = to_list_array(
        points[point_idx[should_route][order]].view(np.int64),
        np.append(starts, len(order)),
    )
    return pa.record_batch(
        {"shard": shard, "guest": is_replica.astype(bool), "fingerprints": point_lists}
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield the root of each fingerprint matched in its home shard, then stream replicas and yield matching roots."""
    point_lists = (
        (shard.as_py(), is_replica.as_py(), values.values.to_numpy().view(np.uint64))
        for batch in batches
        for shard, is_replica, values in zip(*batch.columns)
    )

    def to_result_batch(
        points: np.ndarray, roots: np.ndarray, is_replica: bool
    ) -> pa.RecordBatch:
        columns = [
            points.view(np.int64),
            roots.view(np.int64),
            np.full(len(points), is_replica),
        ]
        return pa.record_batch(columns, names=["fingerprint", "root", "guest"])

    indexed_shard = None
    for (shard, is_replica), rows in groupby(point_lists, itemgetter(0, 1)):
        if not is_replica:
            indexed_shard = shard
            index = HammingIndex(
                distinct(np.concatenate([points for _, _, points in rows]))
            )
            roots = np.arange(len(index.points))
            for left, right in index.matches(index.points, max_distance):
                _union_components(roots, left, right)
            roots = _find_roots(roots, np.arange(len(roots)))
            has_match = np.bincount(roots)[roots] > 1
            yield to_result_batch(
                index.points[has_match], index.points[roots[has_match]], False
            )
        elif shard == indexed_shard:
            for _, _, replicas in rows:
                for replica_idx, point_idx in index.matches(replicas, max_distance):
                    replica_idx, root = np.divmod(
                        distinct(replica_idx * len(roots) + roots[point_idx]),
                        len(roots),
                    )
                    yield to_result_batch(
                        replicas[replica_idx], index.points[root], True
                    )


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the roots of `nodes` in a union-find forest, applying path compression in place."""
    while not np.array_equal(
        node_parents := parents[nodes], grandparents := parents[node_parents]
    ):
        parents[nodes] = grandparents
    return node_parents


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left, right = np.split(_find_roots(parents, np.concatenate([left, right])), 2)
        disjoint = left != right
        left, right = left[disjoint], right[disjoint]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
