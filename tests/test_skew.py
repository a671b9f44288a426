"""Tests comparing heavy-hitter estimates with exact counts, and salted joins with unsalted joins."""

import pytest
from pyspark.sql import functions as F

from tapeloom.operators.heavy_hitters import HeavyHitters, find_frequent_keys
from tapeloom.operators.skew import balanced_join, fits_broadcast
from tapeloom.plans.catalog import QUERIES
from tapeloom.sources.inputs import InputTables
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.meters import metered


def make_skewed_rows(spark):
    """Build a DataFrame in which half of the rows share one key and some keys are null."""
    return spark.range(400).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 > 0 THEN id END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(no_broadcasts, how):
    skewed_df = make_skewed_rows(no_broadcasts)
    lookup_df = no_broadcasts.range(200).selectExpr("id % 100 AS key", "id AS value")
    assert_same_rows(
        balanced_join(skewed_df, lookup_df, ["key"], "id", how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_hot_key_is_distributed_across_partitions(no_broadcasts):
    no_broadcasts.conf.set("spark.sql.adaptive.enabled", "false")
    no_broadcasts.conf.set("spark.sql.shuffle.partitions", "8")
    joined_df = balanced_join(
        make_skewed_rows(no_broadcasts),
        no_broadcasts.range(1).toDF("key"),
        ["key"],
        "id",
    )
    assert (
        max(
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 70
    )


def test_fits_broadcast_measures_data_size(spark):
    assert fits_broadcast(spark.range(10), 80) and not fits_broadcast(
        spark.range(11), 80
    )


def test_sketch_finds_all_heavy_hitters_among_rare_keys(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 10 = 1 THEN NULL WHEN id > 289000 THEN -2 ELSE id END AS key"
    df = spark.range(300_000, numPartitions=7).selectExpr(key_expr)
    exact_counts = dict(df.groupBy("key").count().filter("count > 6000").collect())
    heavy_hitters = HeavyHitters.of(df, ["key"], 0.02)
    assert (
        heavy_hitters.total == 300_000
        and len(heavy_hitters.counts) == len(exact_counts) == 3
    )
    assert all(
        0 <= estimate - exact < 3000
        for estimate, exact in zip(
            heavy_hitters.counts.values(), sorted(exact_counts.values())[::-1]
        )
    )
    assert (
        dict(find_frequent_keys(df, ["key"], 0.02).drop("row_share").collect())
        == exact_counts
    )


def test_replicates_only_hot_key_match_even_when_key_types_differ(no_broadcasts):
    lookup_df = no_broadcasts.range(400).selectExpr("int(id) AS key")
    joined_df = balanced_join(
        make_skewed_rows(no_broadcasts), lookup_df, ["key"], "id", "left_semi"
    )
    with metered(no_broadcasts) as metrics:
        matched_count = len(joined_df.collect())
    assert matched_count == make_skewed_rows(no_broadcasts).dropna().count()
    assert 0 < metrics.rows_shuffled - matched_count - 400 < 8


@pytest.mark.parametrize(
    ("name", "large"),
    [
        ("pcr_by_strike", "option_legs"),
        ("score_headlines", "headlines"),
        ("tag_entities", "headlines"),
    ],
)
def test_large_table_is_scanned_at_most_twice_without_broadcasts(
    no_broadcasts, tiny_dir, monkeypatch, name, large
):
    original_read = InputTables.read
    rows_scanned = no_broadcasts.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    def read_and_count(inputs: InputTables, table: str):
        df = original_read(inputs, table)
        return df.mapInArrow(count_rows, df.schema) if table == large else df

    row_count = InputTables(no_broadcasts, tiny_dir).read(large).count()
    monkeypatch.setattr(InputTables, "read", read_and_count)
    assert_same_rows(
        QUERIES[name](no_broadcasts, tiny_dir), run_reference_sql(name, tiny_dir)
    )
    assert row_count <= rows_scanned.value <= 2 * row_count
