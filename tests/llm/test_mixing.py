"""Test source mixing against a reference budget allocation and a full sort by sampling key."""

from collections import Counter
from itertools import accumulate

import pytest

from tapeloom.llm import queries
from tapeloom.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)


def reference_budget_allocation(sizes: dict, budget: float) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }
    targets = {}
    while True:
        scale = (budget * sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if weight * scale > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weight * scale for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del uncapped_weights[source]


def test_source_mix_meets_targets_on_sample_data(spark, small_dir):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for source, text in read_sample_rows(small_dir, "documents", "source", "text"):
        sizes[source] += len(text.encode().split())
    targets = reference_budget_allocation(sizes, 1.5)
    for row in queries.source_mix(spark, small_dir).collect():
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_thresholds_are_monotonic_in_budget_and_match_full_sort(spark, broadcast_bytes):
    sources = ["hot", "hot", "é", "Z", None]
    rows = [
        (doc_id, "w " * (1 + doc_id % 17), sources[doc_id % 5])
        for doc_id in range(3000)
    ]
    mix = plan_mix(
        make_documents(spark, rows),
        cyclic_weights(3, 1, 2),
        [0.3, 1.5],
        broadcast_bytes=broadcast_bytes,
    )
    sorted_rows = sorted(mix.sizes.collect(), key=lambda row: row.lot)
    copies = {
        (row.budget, row.doc_id): row.copies for row in mix.allotments().collect()
    }
    sizes = {
        source: sum(row.size for row in sorted_rows if row.origin.source == source)
        for source in sources
    }
    for budget in (0.3, 1.5):
        for source, target in reference_budget_allocation(sizes, budget).items():
            candidates = 2 * [row for row in sorted_rows if row.origin.source == source]
            abs_errors = [
                abs(total - target)
                for total in accumulate((row.size for row in candidates), initial=0)
            ]
            expected = Counter(
                row.doc_id for row in candidates[: abs_errors.index(min(abs_errors))]
            )
            assert all(
                copies[budget, row.doc_id] == expected[row.doc_id] for row in candidates
            )
    assert all(copies[0.3, doc_id] <= copies[1.5, doc_id] for doc_id in range(3000))


def test_upsamples_edge_case_rows_and_preserves_columns(spark):
    rows = [(*row, "kept") for row in edge_case_rows()] + [
        (20, None, "wordless"),
        (21, generate_text(1, 30), None),
    ]
    docs_df = make_documents(spark, rows, clashing=True)
    mix = plan_mix(docs_df, named_weights({"kept": 1, "wordless": 5}), [3.0])
    mixed_df = mix.apply(docs_df, 3.0)
    assert mixed_df.columns == docs_df.columns
    assert Counter(map(tuple, mixed_df.select("doc_id", "text").collect())) == Counter(
        2 * edge_case_rows()
    )
    assert mix.allotments().count() == len(rows)


def test_empty_input_returns_empty_mix(spark):
    assert queries.plan_production_mix(make_documents(spark, [])).allotments().isEmpty()


def test_duplicate_rows_are_sampled_to_target_regardless_of_partitioning(spark):
    results = []
    for n_partitions in (1, 7):
        docs_df = spark.range(0, 1000, 1, n_partitions).selectExpr(
            "1L doc_id", "repeat('w ', 10) text", "'s' source"
        )
        mix = queries.plan_production_mix(docs_df)
        results.append(Counter(row.copies for row in mix.allotments().collect()))
    assert results == [{1: 500, 2: 500}] * 2 and mix.apply(docs_df, 1.5).count() == 1500
