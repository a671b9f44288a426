"""Batch jobs across multiple runs: incremental loads, idempotent reruns and recovery after interruption."""

from datetime import date
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.jobs import news, options, prices
from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.bars import BAR_KEY, stored_bars
from tapeloom.operators.indicators import with_all_features
from tapeloom.sources.inputs import InputTables
from tests.support import build
from tests.support.build import (
    REPORT_HEADER,
    archive_name,
    make_chain_payload,
    day,
    make_download_row,
    make_df,
    utc_timestamp,
    values,
    make_zip,
)
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.stops import stopped_at


@pytest.fixture
def inputs(spark, tiny_dir) -> InputTables:
    return InputTables(spark, tiny_dir)


def test_feature_refresh_resumed_after_interruption_matches_full_load(inputs, store):
    history, downloads, listings = map(
        inputs.read, ["bar_history", "vendor_bars", "listings"]
    )
    prices.refresh_features(
        history, downloads.where("date_text < '2025-04-25'"), listings, store
    )
    initial_count = store.bar_features().read().count()
    with stopped_at(store.bar_features(), after_write=False):
        prices.refresh_features(history, downloads, listings, store)
    assert store.bar_features().read().count() == initial_count

    prices.refresh_features(history, downloads, listings, store)
    expected = run_reference_sql("refresh_bar_features", inputs.folder)
    assert (
        sum(values(store.bars_added().read(), "added_bars"))
        == len(expected) - initial_count
        > 0
    )

    prices.refresh_features(history, downloads, listings, store)
    assert store.bars_added().read().isEmpty()
    assert_same_rows(store.bar_features().read().drop("run_date"), expected)
    assert (
        store.undated_bars().read().count()
        == history.where("trade_date IS NULL").count()
    )
    validated_rows = run_reference_sql("ingest_vendor_bars", inputs.folder).to_pylist()
    rejects = sorted(
        (row["row_id"], row["status"])
        for row in validated_rows
        if row["status"] != "accepted"
    )
    assert values(store.rejected_downloads().read(), "row_id", "status") == rejects


def test_cached_tails_are_reused_until_invalidated_by_another_write(spark, store):
    closes = [100.0 + (i * 37) % 11 for i in range(60)]
    listings = build.make_listings(spark, "A")

    def make_history(count: int):
        return make_df(
            spark,
            "bar_history",
            build.make_history_rows("A", closes[:count])
            + build.make_history_rows("B", [5.0], 99),
        )

    def make_downloads(*days: int):
        return make_df(
            spark,
            "vendor_bars",
            [
                make_download_row(offset, 60, "A", offset, closes[offset])
                for offset in days
            ],
        )

    def run_refresh(*days: int) -> int:
        prices.refresh_features(
            make_history(50), make_downloads(*days), listings, store
        )
        return prices.load_series_tails(store).where("symbol = 'A'").count()

    assert [run_refresh(50), run_refresh(51), run_refresh(52, 53)] == [19, 19, 19]
    with stopped_at(store.bar_features(), after_write=True):
        run_refresh(54)
    assert run_refresh(54, 55) == 19
    closes[10] = 150.0
    prices.restate_features(make_downloads(10), listings, store)
    assert not store.feature_tails().exists()
    run_refresh(56)
    run_refresh(57, 58, 59)
    features = store.bar_features().read().drop("run_date")
    assert_same_rows(
        features,
        with_all_features(stored_bars(make_history(60))).select(*features.columns),
    )


def test_each_symbol_is_stored_in_one_file_sorted_by_date(inputs, store):
    prices.refresh_features(
        *map(inputs.read, ["bar_history", "vendor_bars", "listings"]), store
    )
    paths = Path(store.bar_features().path).glob("load=*/*.parquet")
    files = [pd.read_parquet(path, columns=BAR_KEY) for path in paths]
    assert all(file.equals(file.sort_values(BAR_KEY)) for file in files)
    assert (
        sum(file["symbol"].nunique() for file in files)
        == pd.concat(files)["symbol"].nunique()
        > 1
    )


def test_daily_load_preserves_stored_prices_and_upsert_corrects_them(spark, store):
    history = make_df(
        spark,
        "bar_history",
        build.make_history_rows("A", [10.0, 11.0])
        + build.make_history_rows("GONE", [5.0], 9),
    )
    rows = [
        make_download_row(1, 2, "A", 0, 10.0),
        make_download_row(2, 2, "A", 1, 99.0),
        make_download_row(4, 2, "A", 2, 12.0),
    ]
    downloads = make_df(
        spark,
        "vendor_bars",
        [
            *rows,
            make_download_row(3, 3, "A", 2, 13.0),
            make_download_row(5, 2, "NEW", 0, 1.0),
        ],
    )
    listings = build.make_listings(spark, "A", "NEW")

    prices.refresh_features(history, downloads, listings, store)
    expected = [("A", 10.0), ("A", 11.0), ("A", 13.0), ("GONE", 5.0), ("NEW", 1.0)]
    assert values(store.bar_features().read(), "symbol", "close_price") == expected

    restated = prices.restate_features(downloads, listings, store)
    assert values(restated, "trade_date", "close_price", "lag_1d") == [
        (day(1), 99.0, 10.0),
        (day(2), 13.0, 99.0),
    ]
    assert prices.restate_features(downloads, listings, store).isEmpty()

    prices.apply_corrections(history, downloads, listings, store)
    assert values(store.bar_changes().read(), "outcome") == [
        "inserted",
        "inserted",
        "unchanged",
        "updated",
    ]
    prices.apply_corrections(history, downloads, listings, store)
    assert values(store.bar_changes().read(), "outcome") == ["unchanged"] * 4
    assert values(store.bars().read(), "close_price") == [1.0, 5.0, 10.0, 13.0, 99.0]


def test_late_strike_is_included_in_window_without_overwriting_stored_rows(
    spark, store
):
    listings = build.make_listings(spark, "A")
    balanced_strikes = {strike: (1, 1) for strike in (1, 2, 3, 4, 6)}
    for response_id, (offset, strikes) in enumerate(
        [(0, balanced_strikes), (1, balanced_strikes), (0, {4: (9, 1), 5: (6, 1)})]
    ):
        responses = make_df(
            spark,
            "option_chains",
            [(response_id, day(offset), "A", 200, make_chain_payload(strikes))],
        )
        options.refresh_strike_history(responses, listings, store)
    first_day = store.strike_pcr().read().where(F.col("trade_date") == day(0))
    stored = values(first_day, "strike", "pcr_ratio", "pcr_5day_avg")
    assert stored[3:] == [(4.0, 1.0, None), (5.0, 6.0, 2.0), (6.0, 1.0, 1.0)]
    tails = store.strike_pcr().tails(options.STRIKE_TAILS_SCHEMA).read()
    assert values(tails, "trade_date", "strike") == [
        (day(1), strike) for strike in (2.0, 3.0, 4.0, 6.0)
    ]


def test_volume_job_requires_puts_and_calls_and_uppercases_symbols(spark, store):
    payloads = [
        make_chain_payload({1: (5, None)}),
        make_chain_payload({1: (3, None), 2: (None, 4)}),
        make_chain_payload({1: (7, 7)}),
    ]
    responses = make_df(
        spark,
        "option_chains",
        [(n, day(0), "ab", 200, payload) for n, payload in enumerate(payloads)],
    )
    added = options.refresh_volume_history(
        responses, build.make_listings(spark, "ab"), store
    )
    assert values(added, "symbol", "strike", "put_volume", "pcr_ratio") == [
        ("AB", 1.0, 3, None),
        ("AB", 2.0, 0, 0.0),
    ]


def test_front_expiry_requires_history_and_late_data_updates_later_windows(
    spark, store
):
    listings = build.make_listings(spark, "A", "LATE")

    def run_refresh(*snapshots: tuple[str, int, int]) -> None:
        rows = [
            (n, day(offset), symbol, 200, make_chain_payload({1: (puts, 10)}))
            for n, (symbol, offset, puts) in enumerate(snapshots)
        ]
        options.refresh_front_expiry(
            make_df(spark, "option_chains", rows), listings, store
        )

    run_refresh(("A", 0, 10), ("A", 1, 10), ("A", 3, 10), ("A", 4, 20), ("LATE", 1, 10))
    assert values(store.front_expiry_pcr().read(), "pcr_5day_avg") == [None] * 4
    run_refresh(("A", 2, 10), ("A", 4, 990), ("LATE", 2, 10))
    stored = values(
        store.front_expiry_pcr().read(),
        "trade_date",
        "pcr_ratio",
        "pcr_5day_avg",
        "label",
    )
    assert stored == [
        *[(day(n), 1.0, None, "hold") for n in range(4)],
        (day(4), 2.0, 1.2, "sell"),
    ]
    assert values(store.skipped_symbols().read(), "symbol", "skipped_days") == [
        ("LATE", 1)
    ]


def test_news_refresh_deduplicates_titles_across_runs(spark, inputs, store):
    model = TokenWeightModel(inputs.read("model_weights"))

    def run_refresh(*responses: tuple) -> list[tuple]:
        rows = [
            (response_id, utc_timestamp(offset, 2), 1, "A.NS", 200, payload)
            for response_id, offset, payload in responses
        ]
        news.refresh_news(make_df(spark, "news_responses", rows), model, store)
        return values(store.titles_added().read(), "run_at", "added_titles")

    monday = (
        1,
        0,
        build.make_company_feed_payload(
            ("hidden", utc_timestamp(-2)),
            ("hidden", utc_timestamp(0)),
            ("kept", utc_timestamp(-1)),
        ),
    )
    tuesday = (
        2,
        1,
        build.make_company_feed_payload(
            ("hidden", utc_timestamp(1)),
            ("kept", utc_timestamp(1)),
            ("early", utc_timestamp(1, 3)),
        ),
    )
    with stopped_at(store.news_sentiment(), after_write=True):
        run_refresh(monday, (3, 0, "<html>"))
    assert run_refresh(monday, tuesday, (3, 0, "<html>")) == [
        (utc_timestamp(0, 2), 0),
        (utc_timestamp(1, 2), 1),
    ]
    assert run_refresh() == []
    stored = values(store.news_sentiment().read(), "title", "run_at", "news_date")
    assert stored == [
        ("hidden", utc_timestamp(1, 2), day(1)),
        ("kept", utc_timestamp(0, 2), day(-1)),
    ]
    assert values(
        store.failed_responses().read(), "response_id", "reason", "payload"
    ) == [(3, "bad_json", "<html>")]
