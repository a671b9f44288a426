"""Listing changes and initialization of the front-expiry history across multiple runs."""

from pathlib import Path

import pytest

from tapeloom.jobs import options, prices
from tapeloom.jobs.front_expiry import get_eligibility_status
from tests.support import build
from tests.support.build import (
    make_chain_responses,
    day,
    make_download_row,
    make_df,
    values,
)
from tests.support.stops import stopped_at

HISTORY_TABLES_BY_JOB = {
    "refresh_strike_pcr": "strike_pcr",
    "refresh_volume_pcr": "volume_pcr",
    "backfill_expiry_pcr": "expiry_pcr",
}

# A starts on day 0, B's day-0 response arrives in a separate batch, and C starts on day 1.
FIRST = [(1, "A", 0, 1)]
STRAGGLER = [(2, "B", 0, 2)]
SECOND = [(3, "A", 1, 3), (4, "B", 1, 4), (5, "C", 1, 5)]


def list_stored_files(store) -> set[Path]:
    return {
        path for path in Path(store.folder).rglob("*") if "reports" not in path.parts
    }


def test_replay_parses_only_skipped_responses(spark, store):
    responses = make_chain_responses(spark, *FIRST, *STRAGGLER, *SECOND)
    options.refresh_strike_history(
        responses, build.make_listings(spark, "A"), store, stage=False
    )
    added = options.refresh_strike_history(
        responses, build.make_listings(spark, "A", "B"), store
    )
    assert values(added, "symbol", "pcr_ratio") == [("B", 0.2), ("B", 0.4)]
    assert set(
        values(spark.read.csv(f"{store.folder}/staging/*", header=True), "symbol")
    ) == {"B"}


def test_newly_listed_symbol_is_backfilled_from_completed_runs(spark, store):
    history = make_df(spark, "bar_history", build.make_history_rows("A", [10.0]))
    downloads = make_df(
        spark,
        "vendor_bars",
        [make_download_row(1, 1, "A", 1, 11.0), make_download_row(2, 1, "B", 1, 5.0)],
    )
    for symbols in ("A", "AB"):
        prices.refresh_features(
            history, downloads, build.make_listings(spark, *symbols), store
        )
    assert values(store.bar_features().read(), "symbol", "close_price") == [
        ("A", 10.0),
        ("A", 11.0),
        ("B", 5.0),
    ]


def test_newly_listed_symbol_is_ingested_once_with_all_versions(spark, store):
    history = make_df(spark, "bar_history", [])
    downloads = make_df(
        spark,
        "vendor_bars",
        [make_download_row(1, 1, "B", 1, 5.0), make_download_row(2, 2, "B", 1, 6.0)],
    )
    for symbols in ("A", "AB"):
        prices.ingest_downloads(downloads, build.make_listings(spark, *symbols), store)
        prices.record_bar_versions(
            history, downloads, build.make_listings(spark, *symbols), store
        )
    assert values(prices.read_validated_downloads(store), "row_id", "status") == [
        (1, "accepted"),
        (2, "accepted"),
    ]
    assert values(store.bar_versions().read(), "known_from", "close_price") == [
        (day(1), 5.0),
        (day(2), 6.0),
    ]


def test_late_row_for_completed_run_is_superseded_by_later_runs(spark, store):
    history = make_df(spark, "bar_history", build.make_history_rows("A", [10.0]))
    listings = build.make_listings(spark, "A")
    initial_rows = [
        make_download_row(1, 1, "A", 0, 10.0),
        make_download_row(2, 2, "A", 0, 10.0),
    ]
    for rows in (initial_rows, [*initial_rows, make_download_row(3, 1, "A", 0, 99.0)]):
        prices.record_bar_versions(
            history, make_df(spark, "vendor_bars", rows), listings, store
        )
    assert values(store.bar_versions().read(), "version_no", "close_price") == [
        (1, 10.0),
        (2, 99.0),
        (3, 10.0),
    ]


def test_failed_first_day_still_sets_history_start_date(spark, store):
    failed = make_df(spark, "option_chains", [(0, day(0), "A", 500, None)])
    listings = build.make_listings(spark, "A")
    for responses in (failed, failed.union(make_chain_responses(spark, *SECOND))):
        options.refresh_front_expiry(responses, listings, store)
    assert store.front_expiry_pcr().read().isEmpty()
    assert get_eligibility_status(listings, store).orderBy("symbol").first() == (
        "A",
        "no_history",
        day(0),
        0,
        1,
        day(1),
    )


@pytest.mark.parametrize(
    "runs", [(FIRST, SECOND, STRAGGLER), (SECOND, FIRST + STRAGGLER)]
)
def test_front_expiry_history_is_independent_of_batching(spark, store, runs):
    for run in runs:
        options.refresh_front_expiry(
            make_chain_responses(spark, *run), build.make_listings(spark, *"ABC"), store
        )
    assert values(store.front_expiry_pcr().read(), "pcr_ratio") == [0.1, 0.2, 0.3, 0.4]
    assert values(store.waiting_front_ratios().read(), "symbol") == ["C"]


def test_front_expiry_windows_are_correct_after_late_data_and_interruptions(
    spark, store
):
    history = store.front_expiry_pcr()
    listings = build.make_listings(spark, "A", "B")

    def run_refresh(symbols: str, *days: int) -> None:
        rows = [
            (2 * offset + (symbol == "B"), symbol, offset, offset * offset + 1)
            for offset in days
            for symbol in symbols
        ]
        options.refresh_front_expiry(
            make_chain_responses(spark, *rows), listings, store
        )

    run_refresh("AB", 0, 1, 2, 3, 5)
    run_refresh("A", 4)
    run_refresh("B", 4, 6)
    with stopped_at(history, after_write=True):
        run_refresh("A", 6)
    run_refresh("A", 6, 7)
    run_refresh("B", 7)
    means = [
        sum(i * i + 1 for i in range(offset - 4, offset + 1)) / 50
        for offset in range(4, 8)
    ]
    expected = list(
        zip(map(day, range(8)), [None] * 4 + list(map(pytest.approx, means)))
    )
    for symbol in "AB":
        assert (
            values(history.read_symbol(symbol), "trade_date", "pcr_5day_avg")
            == expected
        )


def test_explicit_start_date_persists_and_newly_listed_eligible_symbol_is_not_reparsed(
    spark, store, monkeypatch
):
    responses = make_chain_responses(spark, *FIRST, *SECOND)
    options.refresh_front_expiry(
        responses, build.make_listings(spark, "A"), store, founding_day=day(1)
    )
    monkeypatch.delattr(options, "parse_chains")
    options.refresh_front_expiry(responses, build.make_listings(spark, "A", "C"), store)
    assert values(store.front_expiry_pcr().read(), "symbol", "pcr_ratio") == [
        ("A", 0.1),
        ("A", 0.3),
        ("C", 0.5),
    ]
