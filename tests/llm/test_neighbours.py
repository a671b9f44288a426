"""Test the permutation index against brute-force nearest neighbour search."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.neighbours import (
    POSTING_LIST_KEY,
    IndexSettings,
    PermutationIndex,
    footrule_distance,
    places,
)
from tests.llm.samples import read_sample_rows

SCHEMA = "vec_id long, embedding array<double>"


def recall(results: list, vectors: np.ndarray) -> float:
    hits = 0
    for row in results:
        distances = np.linalg.norm(vectors - vectors[row.query_id], axis=1)
        assert row.score == pytest.approx(distances[row.vec_id], abs=1e-12)
        hits += row.vec_id in np.argsort(distances)[1:11]
    return hits / len(results)


def postings_per_query(spark, index: PermutationIndex, query_df) -> float:
    probed_df = index.visits(query_df).join(
        spark.createDataFrame(index.file_sizes), POSTING_LIST_KEY
    )
    return probed_df.agg(F.sum("postings")).first()[0] / query_df.count()


def test_footrule_distance_sums_rank_differences():
    perms = np.array([np.random.default_rng(seed).permutation(9) for seed in range(30)])
    expected = [
        sum(
            abs(perms[0].tolist().index(pivot) - rank)
            for rank, pivot in enumerate(row[:4])
        )
        for row in perms
    ]
    assert (
        footrule_distance(places(pa.array([perms[0]]), 9)[0, perms[:, :4]]).tolist()
        == expected
    )


def test_few_probes_give_high_recall_and_postings_read_grow_sublinearly(spark):
    vectors = np.random.default_rng(0).normal(size=(3000, 16))
    postings_read = []
    for count in (600, 3000):
        embeddings_df = spark.createDataFrame(
            list(enumerate(vectors[:count].tolist())), SCHEMA
        )
        index = PermutationIndex.build(embeddings_df, IndexSettings(shard_rows=100))
        postings_read.append(
            postings_per_query(spark, index, embeddings_df.filter("vec_id % 2 = 0"))
        )
    results = index.search(embeddings_df.filter("vec_id % 2 = 0")).collect()
    space = index.spaces[16]
    assert (
        postings_read[1] < 3.5 * postings_read[0]
        and space.probes < len(space.pivots) / 20
        and space.trial_recall >= 0.97
    )
    assert len(results) == 15_000 and recall(results, vectors) >= 0.95


def test_searches_each_dimensionality_separately_and_shards_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(size=(300, 4)).tolist(),
        *rng.normal(size=(200, 6)).tolist(),
        [1.0],
        [3.0],
    ]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors + [[9.0] * 4] * 300)), SCHEMA
    )
    index = PermutationIndex.build(embeddings_df, IndexSettings(shard_rows=50))
    results = sorted(index.search(embeddings_df.filter("vec_id % 10 = 0")).collect())
    for start, stop in ((0, 300), (300, 500)):
        subset = [
            Row(query_id=q - start, vec_id=v - start, score=score)
            for q, _, v, score in results
            if start <= q < stop
        ]
        assert (
            len(subset) == stop - start
            and recall(subset, np.array(vectors[start:stop])) >= 0.9
        )
    assert [row for row in results if row.query_id == 500] == [(500, 1, 501, 2.0)]
    assert [row.vec_id for row in results if row.query_id == 800] == list(
        range(502, 512)
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors, 100),
        (None, [1.0, 1.0]),
        (0, [4.0, 5.0]),
        (2, [1.0, 1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        rows + [(vec_id, [1.0, 1.0]) for vec_id in range(60, 0, -1)], SCHEMA
    )
    embeddings_df = embeddings_df.withColumns(
        {name: F.lit("extra") for name in ("vector", "shard", "rank", "score")}
    )
    query_df = embeddings_df.filter("vec_id in (0, 2) or vec_id > 99")
    results = sorted(PermutationIndex.build(embeddings_df).search(query_df).collect())
    assert results[:10] == [
        (0, rank, vec_id, 5.0)
        for rank, vec_id in enumerate([1, 2, 2, 3, 4, 5, 6, 7, 8, 9], 1)
    ]
    assert results[10:] == [
        (2, rank, vec_id, 0.0) for rank, vec_id in enumerate([1, *range(3, 12)], 1)
    ]


@pytest.mark.parametrize(("count", "pairs"), [(0, 0), (1, 0), (3, 6)])
def test_tiny_tables_return_all_pairs(spark, count, pairs):
    embeddings_df = spark.createDataFrame(
        [(vec_id, [1.0, float(vec_id)]) for vec_id in range(count)], SCHEMA
    )
    assert PermutationIndex.build(embeddings_df).search(embeddings_df).count() == pairs


def test_nearest_neighbours_has_high_recall_on_sample_data(spark, small_dir):
    vectors = np.array(
        [
            vector
            for _, vector in sorted(
                read_sample_rows(small_dir, "embeddings", "vec_id", "embedding")
            )
        ]
    )
    results = queries.nearest_neighbours(spark, small_dir).collect()
    assert len(results) == 10 * len(vectors[::100]) and recall(results, vectors) >= 0.9
