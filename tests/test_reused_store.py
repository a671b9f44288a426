"""Test incremental jobs on an existing store: new symbols, empty runs, reruns, late data and history imports."""

from pathlib import Path

import pytest

from tapeloom.jobs import news, options, prices
from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.versions import versions_as_of
from tapeloom.plans.catalog import QUERIES
from tapeloom.sources.inputs import FRONT_EXPIRY_HISTORY_SCHEMA, NEWS_HISTORY_SCHEMA
from tests.support import build
from tests.support.build import (
    REPORT_HEADER,
    archive_name,
    make_chain_responses,
    day,
    make_download_row,
    make_df,
    append_input_file,
    utc_timestamp,
    values,
    make_zip,
)
from tests.support.stops import stopped_at


def list_data_folders(store) -> set[Path]:
    """Return all load and staging folders, excluding reports, which every run overwrites."""
    paths = {*Path(store.folder).rglob("load=*"), *Path(store.folder).glob("staging/*")}
    return {path for path in paths if "reports" not in path.parts}


def report(puts: int) -> bytes:
    return make_zip(f"{REPORT_HEADER}\nA,PE,2025-01-30,{puts}\nA,CE,2025-01-30,10")


def test_new_symbol_is_backfilled_from_bar_history(spark, store):
    initial = build.make_history_rows("A", [10.0])
    listings = build.make_listings(spark, "A", "NEW")
    extended = initial + build.make_history_rows(
        "NEW", [50.0 + i for i in range(30)], 100
    )
    for history, downloads in [
        (initial, []),
        (
            extended,
            [
                make_download_row(1, 30, "NEW", 30, 80.0),
                make_download_row(2, 30, "NEW", 3, 1.0),
            ],
        ),
    ]:
        for job in (prices.refresh_features, prices.apply_corrections):
            job(
                make_df(spark, "bar_history", history),
                make_df(spark, "vendor_bars", downloads),
                listings,
                store,
            )
    features = values(store.bar_features().read_symbol("NEW"), "close_price", "rsi")
    assert (len(features), features[0], features[-1]) == (
        31,
        (50.0, None),
        (80.0, 100.0),
    )
    assert values(store.bars_added().read(), "symbol", "added_bars") == [("NEW", 1)]
    assert store.bars().read_symbol("NEW").count() == 31


def test_fetch_plans_screens_and_indicators_reflect_store_updates(
    spark, store, tmp_path
):
    append_input_file(tmp_path, "listings", [("A",), ("B",)])
    append_input_file(
        tmp_path,
        "bar_history",
        build.make_history_rows("A", [10.0 + i for i in range(14)]),
    )
    append_input_file(
        tmp_path,
        "vendor_bars",
        [
            make_download_row(1, 14, "A", 14, 30.0),
            make_download_row(2, 14, "A", 0, 9.0),
        ],
    )

    def run_query(name: str, **kwargs):
        return QUERIES[name](spark, str(tmp_path), store_dir=store.folder, **kwargs)

    assert values(
        run_query("bar_fetch_plan", today=day(14)), "symbol", "fetch_from"
    ) == [("A", day(14)), ("B", None)]
    run_query("refresh_bar_features")
    assert values(run_query("bar_fetch_plan", today=day(14)), "fetch_from", "status")[
        1
    ] == (day(15), "up_to_date")
    assert values(
        run_query("latest_signal_screen", today=day(15)), "close_price", "label"
    ) == [(30.0, "SELL")]
    run_query("upsert_bar_corrections")
    closes = values(run_query("ema_trend"), "close_price")
    assert (len(closes), closes[0], closes[-1]) == (15, 9.0, 30.0)


def test_daily_loop_log_is_idempotent_after_interruption(spark, store, tmp_path):
    append_input_file(tmp_path, "listings", [("A",), ("B",)])
    append_input_file(tmp_path, "bar_history", build.make_history_rows("A", [10.0]))
    downloads = [
        make_download_row(1, 2, "A", 2, 12.0),
        make_download_row(2, 3, "A", 1, 99.0),
        make_download_row(3, 3, "B", 0, 5.0),
    ]
    append_input_file(tmp_path, "vendor_bars", downloads)
    with stopped_at(store.bar_features(), after_write=True):
        QUERIES["run_daily_price_loop"](spark, str(tmp_path), store.folder)
    for _ in range(2):
        log = QUERIES["run_daily_price_loop"](spark, str(tmp_path), store.folder)
        assert values(
            log,
            "run_date",
            "symbol",
            "fetch_from",
            "status",
            "added_bars",
            "close_price",
        ) == [
            (day(2), "A", day(1), "due", 1, 12.0),
            (day(2), "B", None, "no_history", 0, None),
            (day(3), "A", day(3), "due", 0, 12.0),
            (day(3), "B", None, "no_history", 1, 5.0),
        ]


def test_bar_versions_accumulate_across_runs_and_support_as_of_reads(spark, store):
    history = make_df(spark, "bar_history", build.make_history_rows("A", [10.0]))
    listings = build.make_listings(spark, "A")
    downloads = [
        make_download_row(run, run, "A", 0, close)
        for run, close in enumerate([10.0, 11.0, 11.0, 10.0], 1)
    ]
    for batch in (downloads[:2], downloads[2:], downloads):
        prices.record_bar_versions(
            history, make_df(spark, "vendor_bars", batch), listings, store
        )
    versions = store.bar_versions().read()
    assert values(
        versions, "version_no", "known_from", "known_until", "close_price"
    ) == [
        (1, None, day(2), 10.0),
        (2, day(2), day(4), 11.0),
        (3, day(4), None, 10.0),
    ]
    assert [
        values(versions_as_of(versions, day(offset)), "version_no")
        for offset in (1, 2, 4)
    ] == [[1], [2], [3]]


def test_first_run_without_responses_is_noop(spark, store):
    listings = build.make_listings(spark, "A")
    options.refresh_front_expiry(make_chain_responses(spark), listings, store)
    assert not list_data_folders(store)
    options.refresh_front_expiry(
        make_chain_responses(spark, (1, "A", 0, 5)), listings, store
    )
    assert values(store.front_expiry_pcr().read(), "pcr_ratio") == [0.5]


def test_history_import_adds_symbol_missing_from_initial_load(spark, store):
    listings = build.make_listings(spark, "A", "B")
    responses = make_chain_responses(spark, (1, "A", 0, 5), (2, "B", 1, 20))
    options.refresh_front_expiry(responses, listings, store)
    external_history = make_df(
        spark,
        FRONT_EXPIRY_HISTORY_SCHEMA,
        [("B", day(offset), "N/A", 1, 1, 1.0) for offset in range(-4, 0)] * 2,
    )
    for _ in range(2):
        options.import_front_expiry_history(external_history, store)
        options.refresh_front_expiry(responses, listings, store)
        stored = values(
            store.front_expiry_pcr().read_symbol("B"),
            "trade_date",
            "pcr_5day_avg",
            "origin",
        )
        assert stored == [
            *[(day(offset), None, "adopted") for offset in range(-4, 0)],
            (day(1), 1.2, "added"),
        ]


def test_imported_titles_keep_their_scores_and_are_not_duplicated(spark, store):
    history_rows = [
        (2, None, 0.9, "old"),
        (1, "06-01-2025 00:00:00 ", -0.5, "old"),
        (3, "soon", 0.1, None),
    ]
    feed = build.make_company_feed_payload(
        ("old", utc_timestamp(3)), ("Old", utc_timestamp(3))
    )
    responses = make_df(
        spark, "news_responses", [(1, utc_timestamp(3, 2), 1, "A.NS", 200, feed)]
    )
    for expected_count in (2, 0):
        assert (
            news.import_title_history(
                make_df(spark, NEWS_HISTORY_SCHEMA, history_rows), store
            ).count()
            == expected_count
        )
        folders_before = list_data_folders(store)
        news.refresh_news(
            responses, TokenWeightModel(make_df(spark, "model_weights", [])), store
        )
    assert list_data_folders(store) == folders_before
    assert values(
        store.news_sentiment().read(), "title", "news_date", "sentiment", "origin"
    ) == [
        ("", None, 0.1, "adopted"),
        ("Old", day(3), -0.333, "added"),
        ("old", day(0), -0.5, "adopted"),
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (options.refresh_strike_history, "strike_pcr"),
        (options.refresh_volume_history, "volume_pcr"),
        (options.refresh_front_expiry, "front_expiry_pcr"),
    ],
)
def test_rerun_is_noop_but_late_responses_are_loaded(spark, store, job, table):
    listings = build.make_listings(spark, "A", "B")
    initial_responses = [(1, "A", 0, 1), (2, "B", 0, 2), (3, "A", 1, 3), (5, "A", 2, 5)]
    job(make_chain_responses(spark, *initial_responses), listings, store)
    folders_before = list_data_folders(store)
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(options, "parse_chains")
        job(make_chain_responses(spark, *initial_responses), listings, store)
    assert list_data_folders(store) == folders_before
    job(
        make_chain_responses(spark, *initial_responses, (4, "B", 1, 4), (6, "A", 1, 9)),
        listings,
        store,
    )
    assert values(getattr(store, table)().read(), "pcr_ratio") == [
        0.1,
        0.2,
        0.3,
        0.4,
        0.5,
    ]
