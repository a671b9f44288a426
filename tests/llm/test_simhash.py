"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from tapeloom.llm import queries
from tapeloom.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicate_groups,
)
from tapeloom.llm.vantage_tree import HammingIndex
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(fingerprints: set[int]) -> set[frozenset]:
    groups = set()
    for fingerprint in fingerprints:
        connected = {
            group
            for group in groups
            if any((fingerprint ^ other).bit_count() <= 2 for other in group)
        }
        groups = groups - connected | {frozenset({fingerprint}).union(*connected)}
    return groups


def reference_result(rows: list[tuple]) -> Counter:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    component_ids = {}
    for group in reference_groups({fingerprint for _, fingerprint in doc_fingerprints}):
        ids = (
            doc_id
            for doc_id, fingerprint in doc_fingerprints
            if fingerprint in group and doc_id is not None
        )
        component_ids |= dict.fromkeys(group, min(ids, default=None))
    return Counter(
        (doc_id, fingerprint, component_ids[fingerprint])
        for doc_id, fingerprint in doc_fingerprints
    )


def generate_fingerprints(seed: int) -> set[int]:
    """Generate random fingerprints, long chains of near neighbours, and one dense cluster."""
    rng = random.Random(seed)
    values = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(900):
        values.append(
            values[-1]
            ^ sum(
                1 << bit
                for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 2, 3]))
            )
        )
    return {*values, *(values[0] ^ rng.getrandbits(14) for _ in range(400))}


@pytest.mark.parametrize("max_distance", [0, 2, 5])
def test_vp_tree_finds_exactly_the_pairs_within_max_distance(max_distance):
    index = HammingIndex(np.array(list(generate_fingerprints(0)), np.uint64))
    actual = [
        pair
        for batch in index.matches(index.points, max_distance)
        for pair in zip(*batch)
    ]
    within_distance = (
        np.bitwise_count(index.points[:, None] ^ index.points) <= max_distance
    )
    assert sorted(actual) == list(zip(*np.nonzero(within_distance)))


def test_vp_tree_prunes_most_leaves():
    index = HammingIndex(np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64))
    assert len(index.tree.reach(index.points, 2)[0]) < 0.03 * len(index.points) * len(
        index.leaf_sizes
    )


def test_clustering_is_transitive_across_shards(spark):
    signed = np.array(list(generate_fingerprints(1)), np.uint64).view(np.int64)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in signed.tolist()], "fingerprint long"
    )
    groups = {}
    for row in cluster_fingerprints(
        fingerprints_df, 2, shard_fingerprints=200
    ).collect():
        groups.setdefault(row.group, set()).add(row.fingerprint % 2**64)
    assert set(map(frozenset, groups.values())) == {
        group for group in reference_groups(generate_fingerprints(1)) if len(group) > 1
    }


def test_simhash_groups_query_matches_reference(spark, tiny_dir):
    actual = queries.simhash_groups(spark, tiny_dir).collect()
    assert all(re.fullmatch("[0-9a-f]{16}", row.fingerprint) for row in actual)
    expected = reference_result(
        read_sample_rows(tiny_dir, "documents", "doc_id", "text")
    )
    assert (
        Counter(
            (row.doc_id, int(row.fingerprint, 16), row.component_id) for row in actual
        )
        == expected
    )


def test_groups_edge_case_rows(spark):
    actual = find_near_duplicate_groups(
        make_documents(spark, edge_case_rows(), clashing=True)
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == reference_result(edge_case_rows())


def test_deduplication_keeps_one_row_per_group(spark):
    docs = make_documents(
        spark,
        [
            *edge_case_rows(),
            (9, generate_text(2, 80).upper()),
            (10, generate_text(4, 40_000) + " more"),
        ],
        clashing=True,
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [1, None, 4, 4, -5, 2**40, 6, 7]
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents(spark, [])).isEmpty()
