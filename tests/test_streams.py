"""Streaming tests covering micro-batch boundaries, late data, duplicate delivery and failure recovery."""

import pytest

from tapeloom.plans.catalog import QUERIES
from tapeloom.sources.inputs import InputTables
from tapeloom.streaming import news
from tapeloom.streaming.catalog import StreamCatalog
from tapeloom.streaming.copies import deduplicate_within_batches
from tapeloom.streaming.replay import replay
from tapeloom.streaming.store import STREAM_DEFAULTS, StreamStore
from tests.support.build import (
    day,
    make_download_row,
    make_df,
    make_history_rows,
    append_input_file,
    utc_timestamp,
    values,
)
from tests.support.compare import assert_same_rows, run_reference_sql
from tests.support.meters import get_job_metrics
from tests.support.stops import stopped_at


@pytest.fixture
def streams(spark, store, tmp_path) -> StreamCatalog:
    """Return a catalog of streaming jobs that read from `tmp_path`, with symbol A listed."""
    append_input_file(tmp_path, "listings", [("A", ["A"], True)])
    append_input_file(tmp_path, "model_weights", [("up", 0.0, 0.0, 50.0)])
    inputs = InputTables(spark, str(tmp_path))
    return StreamCatalog(inputs, inputs, store)


def make_headline(
    article_id: int, published_at, received_at, feed: int = 1, title: str = "up"
) -> tuple:
    return article_id, feed, "A.NS", title, published_at, received_at


def test_duplicate_articles_are_deduplicated_before_shuffle(
    spark, streams, store, tmp_path, record_property
):
    duplicates = [make_headline(1, utc_timestamp(0, 1), utc_timestamp(0, 2))] * 60_000
    append_input_file(
        tmp_path,
        "headlines",
        [*duplicates, make_headline(2, utc_timestamp(0, 1), utc_timestamp(0, 2))],
    )
    query = streams.hourly_sentiment()
    query.awaitTermination()
    rows_shuffled = get_job_metrics(spark, str(query.runId)).rows_shuffled
    record_property("rows shuffled for 60000 copies", rows_shuffled)
    assert values(store.hourly_sentiment().read(), "headline_count") == [2]
    assert 0 < rows_shuffled < 50


def test_deduplication_keeps_one_row_per_key_including_nulls(spark):
    df = make_df(
        spark,
        "id long, on int, note string",
        [(1, 1, "a"), (1, 2, "b"), (None, 1, "c"), (1, None, None)] * 3,
    )
    assert values(deduplicate_within_batches(df.coalesce(1), ["id", "on"]), "note") == [
        None,
        "a",
        "b",
        "c",
    ]
    assert deduplicate_within_batches(df.limit(0), ["id", "on"]).isEmpty()


def test_replay_delivers_complete_days_in_order(spark, tiny_dir):
    archive = InputTables(spark, tiny_dir)
    run_dates = values(archive.read("vendor_bars"), "run_date")
    snapshots = [
        values(landing.read("vendor_bars"), "run_date")
        for landing in replay(archive, ["vendor_bars"], 3)
    ]
    assert len(snapshots[0]) < len(snapshots[1]) < len(snapshots[2]) == len(run_dates)
    assert all(
        snapshot == [run_date for run_date in run_dates if run_date <= snapshot[-1]]
        for snapshot in snapshots
    )


@pytest.mark.parametrize("after_write", [False, True])
def test_retried_batch_preserves_original_statuses(
    streams, store, tmp_path, after_write
):
    append_input_file(tmp_path, "bar_history", make_history_rows("A", [10.0]))
    first_run = [
        make_download_row(1, 2, "A", 0, 99.0),
        make_download_row(2, 2, "A", 2, 11.0),
        make_download_row(3, 2, "A", 2, 12.0),
    ]
    append_input_file(
        tmp_path,
        "vendor_bars",
        [
            *first_run,
            make_download_row(4, 3, "A", 1, 99.0),
            make_download_row(5, 3, "B", 3, 99.0),
        ],
    )
    with stopped_at(store.bar_features(), after_write):
        streams.bar_features().awaitTermination()
    streams.bar_features().awaitTermination()
    assert values(store.bar_features().read(), "trade_date", "close_price") == [
        (day(0), 10.0),
        (day(2), 12.0),
    ]
    statuses = ["late", "superseded", "accepted", "late", "unknown_ticker"]
    assert values(store.download_verdicts().read(), "row_id", "status") == list(
        enumerate(statuses, 1)
    )


@pytest.mark.parametrize("after_write", [False, True])
def test_rsi_alerts_recover_from_failure_during_state_update(
    streams, store, tmp_path, after_write
):
    closes = (
        [10.0 + step for step in range(16)]
        + [None]
        + [25.0 - 2 * step for step in range(12)]
    )
    bars = make_history_rows("A", closes)
    append_input_file(tmp_path, "bar_history", bars[:15])
    with stopped_at(store.rsi_memory(), after_write):
        streams.rsi_alerts().awaitTermination()
    append_input_file(tmp_path, "bar_history", bars[15:])
    streams.rsi_alerts().awaitTermination()
    assert [
        label for _, label in values(store.rsi_alerts().read(), "trade_date", "label")
    ] == ["SELL", "HOLD", "BUY"]
    assert_same_rows(
        store.rsi_alerts().read(), run_reference_sql("stream_rsi_alerts", str(tmp_path))
    )


def test_only_newer_or_revised_bar_replaces_latest_bar(streams, store, tmp_path):
    downloads = [
        make_download_row(5, 3, "A", 3, 13.0),
        make_download_row(9, 4, "A", 2, 99.0),
        make_download_row(1, 4, "A", 3, 14.0),
    ]
    for download, expected_close in zip(
        [*downloads, downloads[0]], [13.0, 13.0, 14.0, 14.0]
    ):
        append_input_file(tmp_path, "vendor_bars", [download])
        streams.latest_bars().awaitTermination()
        assert values(store.latest_bars().read(), "close_price") == [expected_close]


def test_running_totals_are_idempotent_on_batch_retry(streams, store, tmp_path):
    append_input_file(
        tmp_path, "option_legs", [(1, "A", day(0), "OPTSTK", "PE", None, None, 30)]
    )
    with stopped_at(store.running_pcr(), after_write=True):
        streams.running_pcr().awaitTermination()
    append_input_file(
        tmp_path, "option_legs", [(2, "A", day(0), "OPTSTK", "CE", None, None, 20)]
    )
    streams.running_pcr().awaitTermination()
    assert values(store.running_pcr().read(), "leg_count", "pcr_ratio", "pcr_flag") == [
        (2, 1.5, "HIGH_PCR")
    ]


def test_stream_keeps_running_with_processing_time_trigger(
    spark, streams, store, tmp_path
):
    append_input_file(tmp_path, "vendor_bars", [make_download_row(1, 0, "A", 0, 10.0)])
    query = StreamCatalog(
        streams.landing,
        streams.static,
        StreamStore(spark, store.folder, "100 milliseconds"),
    ).latest_bars()
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path, "vendor_bars", [make_download_row(2, 1, "A", 1, 11.0)]
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(store.latest_bars().read(), "close_price") == [11.0]
    assert all(spark.conf.get(setting, None) is None for setting in STREAM_DEFAULTS)


def test_article_at_max_allowed_lateness_updates_hourly_window(
    streams, store, tmp_path
):
    last_accepted_at = utc_timestamp(2, seconds=-1)
    first_article = make_headline(1, utc_timestamp(0), utc_timestamp(0))
    append_input_file(
        tmp_path,
        "headlines",
        [first_article, make_headline(2, last_accepted_at, last_accepted_at)],
    )
    streams.hourly_sentiment().awaitTermination()
    accepted_article = make_headline(3, utc_timestamp(0), last_accepted_at, title=None)
    too_late_article = make_headline(4, utc_timestamp(0), utc_timestamp(2))
    append_input_file(
        tmp_path, "headlines", [first_article, accepted_article, too_late_article]
    )
    streams.hourly_sentiment().awaitTermination()
    hourly_counts = values(
        store.hourly_sentiment().read(),
        "hour_start",
        "headline_count",
        "negative_count",
    )
    assert hourly_counts == [(utc_timestamp(0), 2, 1), (utc_timestamp(1, 23), 1, 0)]


@pytest.mark.parametrize("after_write", [False, True])
def test_hourly_sentiment_matches_batch_with_large_model_after_failure(
    no_broadcasts, tmp_path, after_write
):
    append_input_file(
        tmp_path,
        "model_weights",
        [(f"w{n}", n % 3 / 2, 0.6, n % 5 / 4) for n in range(60_000)],
    )
    inputs = InputTables(no_broadcasts, str(tmp_path))
    store = StreamStore(no_broadcasts, str(tmp_path / "store"))
    articles = [
        make_headline(
            n, utc_timestamp(0, n % 2), utc_timestamp(0, 5), title=f"w{n} w{59_999 - n}"
        )
        for n in range(20)
    ]
    append_input_file(tmp_path, "headlines", articles[:9])
    with stopped_at(store.hourly_sentiment(), after_write):
        StreamCatalog(inputs, inputs, store).hourly_sentiment().awaitTermination()
    append_input_file(tmp_path, "headlines", articles[9:])
    StreamCatalog(inputs, inputs, store).hourly_sentiment().awaitTermination()
    scored_df = QUERIES["score_headlines"](no_broadcasts, inputs.folder)
    scores = [score for _, score in values(scored_df, "article_id", "sentiment")]
    assert values(
        store.hourly_sentiment().read(),
        "hour_start",
        "headline_count",
        "mean_sentiment",
    ) == [
        (utc_timestamp(0, hour), 10, pytest.approx(sum(scores[hour::2]) / 10))
        for hour in (0, 1)
    ]


def test_running_stream_publishes_closed_and_open_sessions(
    spark, streams, store, tmp_path, monkeypatch
):
    append_input_file(
        tmp_path,
        "headlines",
        [
            make_headline(1, utc_timestamp(0), utc_timestamp(0)),
            make_headline(2, utc_timestamp(9), utc_timestamp(9)),
        ],
    )
    interval_store = StreamStore(spark, store.folder, "100 milliseconds")
    query = StreamCatalog(
        streams.landing, streams.static, interval_store
    ).news_sessions()
    query.processAllAvailable()
    original_publish = news.publish_sessions
    observations = []

    def publish_and_stop(target_store: StreamStore) -> None:
        observations.append(
            (
                query.isActive,
                original_publish(target_store).count(),
                target_store.open_sessions().read().count(),
            )
        )
        query.stop()

    monkeypatch.setattr(news, "publish_sessions", publish_and_stop)
    news.poll_and_publish_sessions(query, interval_store, poll_seconds=0.1)
    assert observations[0] == (True, 2, 1)


def test_late_article_merges_sessions_and_open_sessions_are_reported(
    streams, store, tmp_path
):
    batches = [
        [
            make_headline(1, utc_timestamp(0), utc_timestamp(0)),
            make_headline(2, utc_timestamp(0, 4), utc_timestamp(0, 4), feed=2),
        ],
        [
            make_headline(3, utc_timestamp(0, 2), utc_timestamp(1)),
            make_headline(4, utc_timestamp(0, 6, seconds=1), utc_timestamp(1)),
        ],
        [make_headline(5, utc_timestamp(9), utc_timestamp(9))],
        [make_headline(6, utc_timestamp(9, 1), utc_timestamp(9, 1))],
    ]
    for batch in batches:
        append_input_file(tmp_path, "headlines", batch)
        streams.news_sessions().awaitTermination()
    sessions = values(
        news.publish_sessions(store), "first_published", "headline_count", "feed_count"
    )
    assert sessions == [
        (utc_timestamp(0), 3, 2),
        (utc_timestamp(0, 6, seconds=1), 1, 1),
        (utc_timestamp(9), 2, 1),
    ]
    assert values(store.open_sessions().read(), "last_published") == [
        utc_timestamp(9, 1)
    ]


@pytest.mark.parametrize("name", ["hourly_sentiment", "news_sessions", "news_bar_join"])
def test_state_is_bounded_as_watermark_advances(streams, tmp_path, name):
    state_row_counts = []
    for day_offset in (0, 10, 20):
        append_input_file(
            tmp_path,
            "headlines",
            [
                make_headline(
                    day_offset, utc_timestamp(day_offset), utc_timestamp(day_offset)
                )
            ],
        )
        append_input_file(
            tmp_path,
            "vendor_bars",
            [make_download_row(day_offset, day_offset, "A", day_offset, 10.0)],
        )
        query = getattr(streams, name)()
        query.awaitTermination()
        state_row_counts.append(
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        )
    assert 0 < state_row_counts[2] <= state_row_counts[1]


@pytest.mark.parametrize("leader", ["headlines", "vendor_bars"])
def test_stream_stream_join_matches_when_either_side_arrives_first(
    streams, store, tmp_path, leader
):
    day_offsets = (0, 10, 20)
    rows_by_table = {
        "headlines": [
            make_headline(offset, utc_timestamp(offset, 23), utc_timestamp(offset + 1))
            for offset in day_offsets
        ]
        * 2,
        "vendor_bars": [
            make_download_row(offset, offset, "A", offset, 10.0)
            for offset in day_offsets
        ]
        * 2
        + [make_download_row(99, 20, "A", 10, 10.0)],
    }
    for is_first_batch in (True, False):
        for table_name, rows in rows_by_table.items():
            append_input_file(
                tmp_path,
                table_name,
                rows if (table_name == leader) == is_first_batch else [],
            )
        streams.news_bar_join().awaitTermination()
    assert values(news.read_news_bar_matches(store), "article_id", "row_id") == [
        (offset, offset) for offset in day_offsets
    ]
