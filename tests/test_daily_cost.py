"""Check that the rows read by a daily run do not grow with history size. All titles and prices are synthetic."""

import pytest
from pyspark.sql import functions as F

from tapeloom.jobs import news, options, prices
from tapeloom.jobs.ledger import LoadLedger
from tapeloom.jobs.store import Store
from tapeloom.models.token_weights import WEIGHT_COLUMNS, TokenWeightModel
from tapeloom.sources import key_index
from tapeloom.sources.inputs import NEWS_HISTORY_SCHEMA, InputTables
from tapeloom.sources.key_index import KeyIndex
from tapeloom.sources.table import Table, CompactionPolicy
from tests.support import build
from tests.support.build import (
    day,
    make_download_row,
    make_df,
    append_input_file,
    utc_timestamp,
    values,
)
from tests.support.meters import metered
from tests.support.stops import stopped_at


def make_hash_keys(spark, *bounds: int):
    return spark.range(*bounds, numPartitions=2).selectExpr(
        "unhex(sha2(string(id), 256)) AS key", "id"
    )


def test_ledger_reads_only_new_files_and_detects_replaced_files(spark, store, tmp_path):
    def run_ledger() -> tuple[list, list, int]:
        landing = InputTables(spark, str(tmp_path)).landing("vendor_bars")
        with metered(spark) as metrics:
            ledger = LoadLedger(store.bars(), landing, F.col("run_date"), "row_id")
        ledger.finish()
        return (
            sorted(ledger.pending_days),
            values(ledger.pending(), "row_id"),
            metrics.rows_read,
        )

    append_input_file(
        tmp_path,
        "vendor_bars",
        [make_download_row(1, 0, "A", 0, 1.0), make_download_row(2, 1, "A", 1, 1.0)],
    )
    (first_file,) = tmp_path.glob("vendor_bars.parquet/*")
    assert run_ledger() == ([day(0), day(1)], [1, 2], 2)
    assert run_ledger() == ([], [], 0)
    append_input_file(tmp_path, "vendor_bars", [make_download_row(3, 1, "B", 1, 1.0)])
    assert run_ledger() == ([day(1)], [2, 3], 1)
    first_file.unlink()
    append_input_file(
        tmp_path,
        "vendor_bars",
        [make_download_row(9, 0, "A", 0, 1.0), make_download_row(2, 1, "A", 1, 1.0)],
    )
    assert run_ledger() == ([day(0)], [9], 3)


def test_price_refresh_reads_do_not_grow_with_history(spark, tmp_path, record_property):
    def measure_rows_read(days: int) -> int:
        folder = tmp_path / str(days)
        listings = build.make_listings(spark, "A")
        inputs = InputTables(spark, str(folder))
        store = Store(spark, str(folder / "store"))
        append_input_file(
            folder, "bar_history", build.make_history_rows("A", [10.0] * (days // 2))
        )
        for run_days in (range(days), [days]):
            rows = [
                make_download_row(2 * offset + i, offset, symbol, offset, 9.0)
                for offset in run_days
                for i, symbol in enumerate("AX")
            ]
            append_input_file(folder, "vendor_bars", rows)
            with metered(spark) as metrics:
                prices.refresh_features(
                    inputs.landing("bar_history"),
                    inputs.landing("vendor_bars"),
                    listings,
                    store,
                )
        assert store.bar_features().read().count() == days + 1
        record_property(f"rows read after {days} days", metrics.rows_read)
        return metrics.rows_read

    assert measure_rows_read(300) <= 1.1 * measure_rows_read(30)


def test_ingestion_and_versioning_reads_do_not_grow_with_history(
    spark, tmp_path, record_property
):
    def measure_rows_read(days: int) -> int:
        folder = tmp_path / str(days)
        listings = build.make_listings(spark, "A")
        inputs = InputTables(spark, str(folder))
        store = Store(spark, str(folder / "store"))
        append_input_file(
            folder, "bar_history", build.make_history_rows("A", [9.0] * (days // 2))
        )
        for run_days in (range(days), [days]):
            append_input_file(
                folder,
                "vendor_bars",
                [
                    make_download_row(offset, offset, "A", offset, 9.0)
                    for offset in run_days
                ],
            )
            with metered(spark) as metrics:
                prices.ingest_downloads(inputs.landing("vendor_bars"), listings, store)
                prices.record_bar_versions(
                    inputs.landing("bar_history"),
                    inputs.landing("vendor_bars"),
                    listings,
                    store,
                )
        assert (
            store.bar_versions().read().count()
            == store.accepted_downloads().read().count()
            == days + 1
        )
        record_property(f"rows read after {days} days", metrics.rows_read)
        return metrics.rows_read

    assert measure_rows_read(300) <= 1.1 * measure_rows_read(30)


def test_front_expiry_refresh_reads_do_not_grow_with_history(
    spark, tmp_path, record_property
):
    def measure_rows_read(days: int) -> int:
        folder = tmp_path / str(days)
        listings = build.make_listings(spark, "A")
        inputs = InputTables(spark, str(folder))
        store = Store(spark, str(folder / "store"))
        for run_days in (range(days), [days]):
            responses = [
                (offset, symbol, build.make_chain_payload({1: (offset + 1, 10)}))
                for offset in run_days
                for symbol in "AX"
            ]
            rows = [
                (2 * offset + (symbol == "X"), day(offset), symbol, 200, payload)
                for offset, symbol, payload in responses
            ]
            append_input_file(folder, "option_chains", rows)
            with metered(spark) as metrics:
                options.refresh_front_expiry(
                    inputs.landing("option_chains"), listings, store
                )
        assert values(store.front_expiry_pcr().read(), "pcr_5day_avg")[
            -1
        ] == pytest.approx((days - 1) / 10)
        record_property(f"rows read after {days} days", metrics.rows_read)
        return metrics.rows_read

    assert measure_rows_read(300) <= 1.1 * measure_rows_read(30)


def test_news_refresh_reads_do_not_grow_with_history(spark, tmp_path, record_property):
    model = TokenWeightModel(make_df(spark, "model_weights", []))

    def measure_rows_read(title_count: int) -> int:
        folder = tmp_path / str(title_count)
        inputs = InputTables(spark, str(folder))
        store = Store(spark, str(folder / "store"))
        history = spark.range(title_count).selectExpr(
            "id line_no", "'' date_label", "0d sentiment", "'old' || id title"
        )
        news.import_title_history(history, store)
        for offset in (0, 1):
            feed = build.make_company_feed_payload(
                *[
                    (f"new {i}", utc_timestamp(offset))
                    for i in range(50 * offset, 50 * offset + 100)
                ]
            )
            append_input_file(
                folder,
                "news_responses",
                [(offset, utc_timestamp(offset, 2), 1, "A.NS", 200, feed)],
            )
            with metered(spark) as metrics:
                news.refresh_news(inputs.landing("news_responses"), model, store)
        assert store.news_sentiment().read().count() == title_count + 150
        record_property(f"rows read after {title_count} titles", metrics.rows_read)
        return metrics.rows_read

    assert measure_rows_read(40_000) <= 1.1 * measure_rows_read(400)


def test_lookup_reads_one_page_per_existing_title(spark, store, record_property):
    history = spark.range(200_000).selectExpr(
        "id line_no", "'' date_label", "0d sentiment", "'old' || id title"
    )
    news.import_title_history(history, store)
    feed = build.make_company_feed_payload(
        *[(title, utc_timestamp(0)) for title in ("old1", "old20", "old300", "new")]
    )
    responses = make_df(
        spark, "news_responses", [(1, utc_timestamp(0, 2), 1, "A.NS", 200, feed)]
    )
    with metered(spark) as metrics:
        added = news.append_new_titles(
            responses, TokenWeightModel(make_df(spark, "model_weights", [])), store
        )
    record_property("rows read for 3 standing titles among 200000", metrics.rows_read)
    assert values(added, "title") == ["new"]
    assert metrics.rows_read < 4 * store.news_sentiment().upkeep.page_rows


@pytest.mark.parametrize("most_lookups, loads_read_whole", [(0, 2), (20, 1), (256, 0)])
def test_loads_over_lookup_limit_fall_back_to_full_scan(
    spark, tmp_path, monkeypatch, most_lookups, loads_read_whole
):
    monkeypatch.setattr(key_index, "MOST_LOOKUPS", most_lookups)
    table = Table(
        spark,
        str(tmp_path),
        "key binary, id long",
        ["key"],
        CompactionPolicy(loads=99, page_rows=100),
    )
    table.append(make_hash_keys(spark, 20_000))
    table.append_clustered(make_hash_keys(spark, 20_000, 40_000))
    index = KeyIndex(table)
    index.catch_up()
    batch = make_hash_keys(spark, 0, 20_000, 1600).union(
        make_hash_keys(spark, 20_000, 42_000, 1000)
    )
    with metered(spark) as metrics:
        assert sorted(row.id for row in index.unseen(batch).collect()) == [
            40_000,
            41_000,
        ]
    assert metrics.rows_read // 20_000 == loads_read_whole


def test_index_prunes_files_without_matching_keys(no_broadcasts, tmp_path, monkeypatch):
    monkeypatch.setattr(key_index, "SHARD_KEYS", 300)
    table = Table(
        no_broadcasts,
        str(tmp_path),
        "key binary, id long",
        ["key"],
        CompactionPolicy(loads=99, file_bytes=20_000),
    )
    index = KeyIndex(table)
    for load in range(4):
        index.catch_up()
        table.append(
            make_hash_keys(no_broadcasts, 1000 * load, 1000 * load + 250 * (load + 1))
        )
    batch = make_hash_keys(no_broadcasts, 10_000, 30_000).union(
        make_hash_keys(no_broadcasts, 1001, 4000, 2000)
    )
    assert {file.load[-8] for file in index.files_to_check(batch)} == {"2", "4"}
    assert values(index.unseen(batch), "id") == list(range(10_000, 30_000))

    table.compact()
    index.catch_up()
    assert len(index.files_to_check(batch)) <= 2 < len(table.files()) - 2
    assert (
        index.unseen(batch).count() == 20_000
        and index.unseen(make_hash_keys(no_broadcasts, 4000)).count() == 1500
    )


def test_rescoring_preserves_previous_scores_across_daily_runs(spark, store):
    weights = make_df(
        spark, "model_weights", [("up", 0.0, 0.0, 50.0), ("flat", 0.0, 50.0, 0.0)]
    )
    inverted_model = TokenWeightModel(
        weights, WEIGHT_COLUMNS | {"Negative": "w_positive", "Positive": "w_negative"}
    )
    history_rows = [
        (1, None, 1.0, "up"),
        (2, None, 0.5, "flat"),
        (3, None, -1.0, "up up"),
    ]
    news.import_title_history(make_df(spark, NEWS_HISTORY_SCHEMA, history_rows), store)
    for expected_changes in (2, 0):
        assert news.rescore_titles(inverted_model, store) == expected_changes
        assert values(
            news.get_score_changes(store),
            "title",
            "previous_sentiment",
            "sentiment",
            "outcome",
        ) == [
            ("flat", 0.5, 0.0, "changed"),
            ("up", 1.0, -1.0, "flipped"),
            ("up up", -1.0, -1.0, "unchanged"),
        ]
    feed = build.make_company_feed_payload(
        ("up", utc_timestamp(0)), ("up again", utc_timestamp(0))
    )
    responses = make_df(
        spark, "news_responses", [(1, utc_timestamp(0, 2), 1, "A.NS", 200, feed)]
    )
    with stopped_at(store.news_index().filters, after_write=False):
        news.refresh_news(responses, inverted_model, store)
    news.refresh_news(responses, inverted_model, store)
    outcomes = [
        ("flat", "changed"),
        ("up", "flipped"),
        ("up again", "unchanged"),
        ("up up", "unchanged"),
    ]
    assert values(news.get_score_changes(store), "title", "outcome") == outcomes
