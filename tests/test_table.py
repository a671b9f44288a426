"""Tests for incrementally loaded tables."""

import random

import pytest
from pyspark.sql import functions as F

from tapeloom.sources.table import NO_SUCCESS_MARKER_OPTIONS, Table, CompactionPolicy
from tests.support.build import make_df, values
from tests.support.meters import metered

SCHEMA = "symbol string, number int, note string"


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "a table"), SCHEMA, ["symbol", "number"])


def rows(table: Table, *records: tuple):
    return make_df(table.spark, SCHEMA, list(records))


def content(table: Table) -> list[tuple]:
    return values(table.read(), "symbol", "number", "note")


def test_missing_table_reads_as_empty_unless_required(table):
    assert not table.exists()
    assert content(table) == []
    with pytest.raises(FileNotFoundError):
        table.read(missing_ok=False)


def test_insert_skips_existing_keys_and_upsert_overwrites_them(table):
    table.insert_new(rows(table, ("A", 1, "first"), ("B", 1, "first")))
    inserted_df = table.insert_new(rows(table, ("A", 1, "second"), ("A", 2, "second")))
    assert values(inserted_df, "symbol", "number") == [("A", 2)]
    table.upsert(rows(table, ("A", 2, "third"), ("B", 1, "third"), ("C", 1, "third")))
    table.upsert(rows(table, ("B", 1, None)))
    assert content(table) == [
        ("A", 1, "first"),
        ("A", 2, "third"),
        ("B", 1, None),
        ("C", 1, "third"),
    ]


def test_upsert_keyed_by_symbol_replaces_all_rows_for_symbol(spark, tmp_path):
    table = Table(spark, str(tmp_path / "table"), SCHEMA, ["symbol"])
    table.upsert(rows(table, ("A", 1, "old"), ("A", 2, "old"), ("B", 1, "old")))
    table.upsert(rows(table, ("A", 3, "new"), ("A", 4, "new")))
    assert content(table) == [("A", 3, "new"), ("A", 4, "new"), ("B", 1, "old")]


def test_writes_preserve_existing_files_and_read_snapshots(table, tmp_path):
    table.append(rows(table, ("A", 1, "old"), ("B", 1, "old")))
    snapshot_df = table.read()
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    table.upsert(rows(table, ("A", 1, "new")))
    table.compact()
    assert content(table) == [("A", 1, "new"), ("B", 1, "old")]
    table.replace(rows(table, ("C", 1, "only")))
    assert content(table) == [("C", 1, "only")]
    assert values(snapshot_df, "note") == ["old", "old"]
    assert original_files == {path: path.read_bytes() for path in original_files}


def test_uncommitted_load_is_ignored(table):
    table.append(rows(table, ("A", 1, "whole")))
    uncommitted_writer = rows(table, ("B", 1, "half")).write.options(
        **NO_SUCCESS_MARKER_OPTIONS
    )
    uncommitted_writer.parquet(f"{table.path}/load=00000002-full")
    assert content(table) == [("A", 1, "whole")]
    table.insert_new(rows(table, ("B", 1, "again")))
    assert content(table) == [("A", 1, "whole"), ("B", 1, "again")]


def test_empty_write_creates_load_only_for_replace(table, tmp_path):
    assert table.append(rows(table)).isEmpty() and not table.exists()
    table.append(rows(table, ("A", 1, "only")))
    table.insert_new(rows(table, ("A", 1, "again")))
    table.upsert(rows(table))
    table.replace(rows(table))
    assert sorted(path.name for path in tmp_path.glob("*/load=*")) == [
        "load=00000001-append",
        "load=00000002-full",
    ]
    assert table.exists() and content(table) == []


def test_write_collects_row_count_and_key_ranges_in_single_job(spark, table):
    df = spark.range(900, numPartitions=3).selectExpr(
        "'S' || id AS symbol", "int(id) AS number", "'' AS note"
    )
    with metered(spark) as metrics:
        table.append(df)
        table.append(df.filter("number < 0"))
    assert metrics.jobs == 2
    assert [(file.load_rows, file.ranges) for file in table.files()] == [
        (900, [["S0", "S99"], [0, 899]])
    ] * 3


def test_manifest_prunes_files_by_key_range(table):
    for number, symbol in enumerate("ABC"):
        table.upsert(rows(table, (symbol, number, "apart")).coalesce(1))
    assert not any(file.replaces for file in table.files())
    assert (
        len(table.read_symbol("B").inputFiles())
        == len(table.around(rows(table, ("C", 2, ""))).inputFiles())
        == 1
    )


def test_compaction_rewrites_large_files_only_if_they_contain_stale_rows(
    spark, tmp_path
):
    table = Table(
        spark,
        str(tmp_path),
        SCHEMA,
        ["symbol", "number"],
        CompactionPolicy(upserts=2, file_bytes=40_000),
    )
    df = spark.range(8000).selectExpr(
        "'S' || id % 40 AS symbol", "int(id) AS number", "md5(string(id)) AS note"
    )
    table.append(df.repartition(4, "symbol"))
    original_files = table.files()
    table.upsert(rows(table, ("S1", 1, "first"), ("S1", 9000, "first")))
    table.upsert(rows(table, ("S1", 1, "second"), ("S1", 41, "second")))
    assert len([file for file in original_files if file in table.files()]) == 3
    assert (
        not any(file.replaces for file in table.files())
        and table.read().count() == 8001
    )
    upserted_rows = values(table.read().filter(F.length("note") < 32), "number", "note")
    assert upserted_rows == [(1, "second"), (41, "second"), (9000, "first")]


def test_read_cost_does_not_grow_with_upsert_count(spark, table):
    rng = random.Random(0)
    expected = {}
    read_costs = []
    for load in range(31):
        changes = {
            ("A", number): str(load)
            for number in (rng.sample(range(30), 9) if load else range(30))
        }
        table.upsert(
            rows(table, *[(*key, note) for key, note in changes.items()]).coalesce(1)
        )
        expected |= changes
        assert len(table.files()) <= CompactionPolicy().upserts
        if load in (5, 30):
            with metered(spark) as metrics:
                assert {row[:2]: row.note for row in table.read().collect()} == expected
            read_costs.append((len(table.files()), metrics))
    assert read_costs[0] == read_costs[1]


def test_small_appends_are_compacted(spark, tmp_path):
    table = Table(
        spark, str(tmp_path), SCHEMA, ["symbol", "number"], CompactionPolicy(loads=3)
    )
    for number in range(5):
        assert values(table.append(rows(table, ("A", number, ""))), "number") == [
            number
        ]
    assert len(table.files()) == 1 and values(table.read(), "number") == list(range(5))


def test_committed_loads_without_manifest_support_reads_and_inserts(table):
    for load, note in (("1-append", "gone"), ("2-full", "old"), ("3-upsert", "new")):
        rows(table, ("A", 1, note), (note, 1, note)).write.parquet(
            f"{table.path}/load=0000000{load}"
        )
    table.insert_new(rows(table, ("A", 1, "late"), ("B", 1, "late")))
    assert content(table) == [
        ("A", 1, "new"),
        ("B", 1, "late"),
        ("new", 1, "new"),
        ("old", 1, "old"),
    ]
