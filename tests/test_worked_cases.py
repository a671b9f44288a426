"""Small test cases with hand-computed expected results. All companies, prices and headlines are synthetic."""

from datetime import date
from math import sqrt

import pytest

from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators import (
    backtests,
    events,
    headlines,
    loads,
    market,
    pcr,
    pcr_signals,
    phrases,
    sentiment,
)
from tapeloom.operators.bars import resample, stored_bars
from tapeloom.plans.refresh import upsert_expiry_pcr
from tapeloom.sources.vendor_bars import validate_downloads
from tests.support import build
from tests.support.build import (
    day,
    make_download_row,
    make_df,
    make_history_rows,
    append_input_file,
    utc_timestamp,
    values,
)

RATIOS_SCHEMA = "symbol string, trade_date date, strike double, pcr_ratio double"
TOTALS_SCHEMA = "symbol string, trade_date date, strike double, put_contracts bigint, call_contracts bigint"
RETURNS_SCHEMA = (
    "symbol string, trade_date date, daily_return double, close_price double"
)
NEWS_DAYS_SCHEMA = (
    "symbol string, news_date date, headline_count bigint, mean_sentiment double"
)
STORIES_SCHEMA = "article_id bigint, title string, news_date date"

# The RSI starts on day 13. It is 0 on days 13 and 14, above 80 on days 15 and 16, and about 50 on day 17.
FALL_AND_JUMP_CLOSES = [114.0 - step for step in range(15)] + [200.0, 220.0, 132.0]


def near(*rows: tuple) -> list:
    return [pytest.approx(row) for row in rows]


def bars(spark, **closes: list):
    rows = [
        row
        for symbol, series in closes.items()
        for row in make_history_rows(symbol, series)
    ]
    return stored_bars(make_df(spark, "bar_history", rows))


def make_leg_rows(*legs: tuple) -> list[tuple]:
    """Build staged option leg rows from (symbol, day, side, open_interest, volume) tuples."""
    return [
        (row_id, symbol, day(offset), "OPTSTK", side, 1.0, day(24), *amounts)
        for row_id, (symbol, offset, side, *amounts) in enumerate(legs)
    ]


@pytest.fixture
def model(spark):
    """Return a sentiment model that scores "up" as 1, "down" as -1 and "flat" as 0."""
    weights = [
        ("down", 50.0, 0.0, 0.0),
        ("flat", 0.0, 50.0, 0.0),
        ("up", 0.0, 0.0, 50.0),
    ]
    return TokenWeightModel(make_df(spark, "model_weights", weights))


def test_strike_zscore_requires_nine_ratios_and_uses_stddev_of_deviations(spark):
    rows = [
        ("A", day(0), float(strike), ratio)
        for strike, ratio in enumerate([1.0] * 8 + [6.0])
    ]
    scored_df = pcr_signals.with_strike_signals(make_df(spark, RATIOS_SCHEMA, rows))
    # The deviations 0, 0, 0, 0, 4 have a sample standard deviation of 4 / sqrt(5).
    assert values(scored_df, "strike", "pcr_deviation", "pcr_zscore")[-2:] == near(
        (7, 0, None), (8, 4, sqrt(5))
    )


def test_same_strike_signals_are_partitioned_by_strike(spark):
    series = {1.0: [6.0] * 8 + [1.0], 2.0: [3.0] * 9}
    rows = [
        ("A", day(offset), strike, ratio)
        for strike, ratios in series.items()
        for offset, ratio in enumerate(ratios)
    ]
    scored_df = pcr_signals.with_same_strike_signals(
        make_df(spark, RATIOS_SCHEMA, rows)
    ).filter(f"trade_date = '{day(8)}'")
    signals = values(scored_df, "pcr_5day_avg", "pcr_zscore", "pcr_spike_dip_signal")
    assert signals == near((3, None, "NORMAL"), (5, -sqrt(5), "DIP"))


def test_expiry_zscore_uses_whole_batch_and_threshold_is_exclusive(spark):
    series = {"A": [1.0, 2.0, 3.0], "B": [1.0, 1.0, 1.0, 5.0], "C": [2.0, 2.0]}
    rows = [
        (symbol, day(offset), 0.0, ratio)
        for symbol, ratios in series.items()
        for offset, ratio in enumerate(ratios)
    ]
    scored_df = pcr_signals.with_expiry_signals(
        make_df(spark, RATIOS_SCHEMA, rows).withColumnRenamed("strike", "expiry_date")
    )
    assert sorted(
        set(values(scored_df, "symbol", "pcr_zscore", "pcr_spike_dip_signal"))
    ) == [
        *[("A", zscore, "Normal") for zscore in (-1, 0, 1)],
        ("B", -0.5, "Normal"),
        ("B", 1.5, "Spike"),
        ("C", None, "Normal"),
    ]


def test_front_zscore_uses_stddev_of_five_ratios(spark):
    rows = [
        ("A", day(offset), 0.0, ratio) for offset, ratio in enumerate([1.0] * 5 + [6.0])
    ]
    scored_df = pcr_signals.with_front_signals(
        make_df(spark, RATIOS_SCHEMA, rows), limit=1.5
    ).dropna(subset="pcr_5day_avg")
    signals = values(
        scored_df, "pcr_5day_avg", "pcr_zscore", "pcr_spike_dip_signal", "label"
    )
    assert signals == near(
        (1, None, "Normal", "hold"), (2, 4 / sqrt(5), "Spike", "sell")
    )


def test_market_ratios_aggregate_sector_totals(spark):
    leg_rows = make_leg_rows(
        ("A", 0, "PE", 6, 1),
        ("A", 0, "CE", 3, 4),
        ("B", 0, "PE", 3, 1),
        ("OFF", 0, "CE", 99, 99),
    )
    listings_df = make_df(
        spark,
        "listings",
        [("A", [], True, "Banks"), ("B", [], True, None), ("OFF", [], False, "Banks")],
    )
    ratios_df = pcr.sector_ratios(make_df(spark, "option_legs", leg_rows), listings_df)
    assert values(
        ratios_df, "grain", "sector", "symbol_count", "interest_pcr", "volume_pcr"
    ) == [
        ("market", None, 2, 3.0, 0.5),
        ("sector", None, 1, None, None),
        ("sector", "Banks", 1, 2.0, 0.25),
    ]


def test_near_band_includes_strikes_exactly_two_percent_from_latest_close(spark):
    strikes = [("A", day(3), strike, 1, 2) for strike in (97.0, 98.0, 102.0, 103.0)] + [
        ("A", day(-1), 100.0, 1, 0)
    ]
    bands_df = pcr.moneyness_ratios(
        make_df(spark, TOTALS_SCHEMA, strikes), bars(spark, A=[50.0, 100.0, 0.0])
    )
    assert values(bands_df, "band", "close_date", "strike_count", "pcr_ratio") == [
        ("above", day(1), 1, 0.5),
        ("below", day(1), 1, 0.5),
        ("near", day(1), 2, 0.5),
        ("unknown", None, 1, None),
    ]


def test_final_reports_replace_provisional_ratios(spark, tmp_path):
    final_report = build.make_zip(
        f"{build.REPORT_HEADER}\nA,PE,{day(24)},3\nA,CE,{day(24)},1"
    )
    append_input_file(tmp_path, "listings", [("A", [], True)])
    append_input_file(
        tmp_path,
        "option_legs",
        make_leg_rows(
            *[("A", offset, side, 0, 2) for offset in (0, 1) for side in ("PE", "CE")]
        ),
    )
    append_input_file(
        tmp_path,
        "eod_archives",
        [(build.archive_name(offset), final_report) for offset in (1, 2)],
    )
    assert values(
        upsert_expiry_pcr(spark, str(tmp_path)),
        "trade_date",
        "pcr_ratio",
        "previous_ratio",
        "outcome",
    ) == [
        (day(0), 1.0, None, "kept"),
        (day(1), 3.0, 1.0, "replaced"),
        (day(2), 3.0, None, "inserted"),
    ]


def test_resample_uses_first_and_last_non_null_prices_for_open_and_close(spark):
    resampled_df = resample(bars(spark, A=[None, 5.0, 9.0, 4.0, 6.0, 7.0, None, 8.0]))
    assert values(resampled_df, *resampled_df.columns[1:]) == [
        ("month", date(2025, 1, 1), 5.0, 10.0, 3.0, 8.0, 800, 8),
        ("week", day(0), 5.0, 10.0, 3.0, 7.0, 700, 7),
        ("week", day(7), 8.0, 9.0, 7.0, 8.0, 100, 1),
    ]


def test_load_summary_counts_row_on_last_stored_date_as_stale(spark):
    history_df = make_df(spark, "bar_history", make_history_rows("A", [1.0, 1.0]))
    listings_df = build.make_listings(spark, "A", "B")
    rows = [
        make_download_row(row_id, 3, "A", offset, 1.0)
        for row_id, offset in [(1, 1), (2, 2), (2, 2), (3, 2), (4, 3), (5, 4)]
    ]
    summary_df = loads.summarize_load(
        history_df,
        validate_downloads(make_df(spark, "vendor_bars", rows), listings_df),
        listings_df,
    )
    assert sorted(summary_df.collect()) == [
        ("A", 2, day(1), 5, 1, 1, 2, day(3)),
        ("B", 0, None, 0, 0, 0, 0, None),
    ]


def test_news_funnel_counts_title_as_added_in_first_run_where_it_is_recent(spark):
    items = [
        (1, "x", utc_timestamp(0)),
        (1, "x", utc_timestamp(1)),
        (1, "y", utc_timestamp(0, seconds=-1)),
    ]
    items += [(2, "x", utc_timestamp(2)), (2, "y", utc_timestamp(2))]
    schema = "response_id long, item_no int, run_at timestamp, provider_rank int, title string, published timestamp"
    articles_df = make_df(
        spark,
        schema,
        [
            (run, item_no, utc_timestamp(run), 0, *item)
            for item_no, (run, *item) in enumerate(items)
        ],
    )
    responses_df = make_df(
        spark, "news_responses", [(run, utc_timestamp(run)) for run in (1, 1, 2, 3)]
    )
    funnel = [
        row[1:]
        for row in sorted(headlines.run_funnel(responses_df, articles_df).collect())
    ]
    assert funnel == [(1, 3, 2, 1, 1, 1), (1, 2, 2, 2, 1, 2), (1, 0, 0, 0, 0, 2)]


def test_crossover_compares_with_last_close_not_equal_to_indicator(spark):
    crossovers_df = events.detect_crossovers(
        bars(spark, A=[100.0] * 20 + [90.0, 150.0])
    ).filter("indicator_name != 'sar'")
    # On day 19 the close equals the EMA and both Bollinger bands, so day 20 is not a crossover.
    expected = [
        (name, day(21), "up", day(20)) for name in ("boll_lower", "boll_upper", "ema20")
    ]
    assert (
        values(
            crossovers_df, "indicator_name", "trade_date", "direction", "previous_date"
        )
        == expected
    )


def test_episodes_and_round_trips_are_derived_from_signal_labels(spark):
    bars_df = bars(spark, A=FALL_AND_JUMP_CLOSES, B=FALL_AND_JUMP_CLOSES[:14])
    assert values(
        events.signal_episodes(bars_df),
        "symbol",
        "start_date",
        "label",
        "bar_count",
        "is_open",
    ) == [
        ("A", day(13), "BUY", 2, False),
        ("A", day(15), "SELL", 2, False),
        ("B", day(13), "BUY", 1, True),
    ]
    trades = values(
        events.round_trips(bars_df),
        "symbol",
        "entry_price",
        "exit_price",
        "trip_return",
        "days_held",
    )
    assert trades == near(("A", 101, 200, 99 / 101, 2), ("B", 101, None, None, None))


def test_latest_signals_use_latest_bar_as_of_given_date(spark):
    numeric_fields = ", ".join(
        f"{name} double"
        for name in ("close_price", "rsi", "adx", "macd_hist", "atr", "sar_diff")
    )
    rows = [
        ("A", day(1), "BUY"),
        ("A", day(6), "HOLD"),
        ("B", day(1), "SELL"),
        ("B", day(5), "HOLD"),
    ]
    features_df = make_df(
        spark, f"symbol string, trade_date date, label string, {numeric_fields}", rows
    )
    assert values(
        events.latest_signals(features_df, day(5)), "symbol", "age_days", "label"
    ) == [("A", 4, "BUY")]


def test_forward_returns_after_signals(spark):
    bars_df = bars(spark, A=FALL_AND_JUMP_CLOSES)
    forward_returns_df = backtests.forward_returns_by_label(bars_df, [1]).filter(
        "label != 'HOLD'"
    )
    assert values(
        forward_returns_df, "label", "bar_count", "mean_return", "up_share"
    ) == near(("BUY", 2, (1 - 1 / 101) / 2, 0.5), ("SELL", 2, (0.1 - 0.4) / 2, 0.5))
    # The threshold is exclusive: an RSI of exactly 0 is not below a lower limit of 0.
    sweep_results = values(
        backtests.sweep_rsi(bars_df, [14], [0, 30], 2),
        "lower_limit",
        "label",
        "signal_count",
        "hit_share",
    )
    assert sweep_results == [
        (0, "BUY", 0, None),
        (0, "SELL", 0, None),
        (30, "BUY", 2, 1.0),
        (30, "SELL", 1, 1.0),
    ]

    pcr_labels_df = make_df(
        spark, "symbol string, trade_date date, label string", [("A", day(15), "sell")]
    )
    news_df = make_df(
        spark, NEWS_DAYS_SCHEMA, [("A", day(15), 1, 0.0), ("A", day(16), 1, -0.5)]
    )
    combinations_df = backtests.returns_by_signal_combination(
        bars_df, pcr_labels_df, news_df
    ).filter("rsi_label = 'SELL'")
    outcomes = values(combinations_df, "pcr_label", "news_mood", "mean_return")
    assert outcomes == near(("none", "negative", -0.4), ("sell", "neutral", 0.1))


def test_portfolio_returns_exclude_entry_day_and_include_exit_day(spark):
    portfolio_df = backtests.signal_portfolio(bars(spark, A=FALL_AND_JUMP_CLOSES))
    rows = values(
        portfolio_df,
        "trade_date",
        "positions",
        "entries",
        "exits",
        "portfolio_value",
        "drawdown",
        "market_value",
    )
    assert [row[1:] for row in rows[12:16]] == near(
        (0, 1, 0, 1, 0, 101 / 114),
        (1, 0, 0, 100 / 101, 1 / 101, 100 / 114),
        (1, 0, 1, 200 / 101, 0, 200 / 114),
        (0, 0, 0, 200 / 101, 0, 220 / 114),
    )


def test_information_coefficients_use_average_rank_for_ties(spark):
    cases = [("A", 1.0, 11.0), ("B", 1.0, 12.0), ("C", 2.0, 13.0)]
    rows = [
        row
        for symbol, x, next_close in cases
        for row in [
            (symbol, day(0), 10.0, x, 7.0),
            (symbol, day(1), next_close, 0.0, 0.0),
        ]
    ]
    features_df = make_df(
        spark,
        "symbol string, trade_date date, close_price double, tied double, constant double",
        rows,
    )
    result_df = backtests.information_coefficients(features_df, ["tied", "constant"])
    assert values(result_df, *result_df.columns) == near(
        ("constant", 0, 0, None, None), ("tied", 1, 3, sqrt(3) / 2, None)
    )


def test_price_equal_to_pivot_level_counts_as_hit(spark):
    # The first bar has R1 = 101, R2 = 102, R3 = 103 and S1 = 99. The second ranges from 100 to 102.
    hits = dict(
        values(
            backtests.level_hit_rates(bars(spark, A=[100.0, 101.0])),
            "level_name",
            "hit_count",
        )
    )
    assert [hits[name] for name in ("r1", "r2", "r3", "s1")] == [1, 1, 0, 0]


def test_news_joins_to_bar_at_most_five_days_old(spark):
    news_df = make_df(
        spark, NEWS_DAYS_SCHEMA, [("A", day(offset), 1, 0.5) for offset in (5, 6)]
    )
    returns_df = backtests.returns_after_news(
        news_df, bars(spark, A=[10.0, *[None] * 7, 15.0])
    )
    assert values(returns_df, "news_date", "base_date", "return_1") == [
        (day(5), day(0), 0.5),
        (day(6), None, None),
    ]


def test_breadth_excludes_unchanged_symbol_from_advancers_and_decliners(spark):
    bars_df = bars(
        spark, A=[10.0 + n for n in range(20)], B=[10.0] * 20, C=[30.0] * 19 + [29.0]
    )
    assert max(market.compute_breadth(bars_df).collect()) == (
        day(19),
        3,
        1,
        1,
        1,
        2,
        1,
        18,
    )


def test_movers_and_sector_indices(spark):
    rows = [
        ("A", day(0), 0.5),
        ("B", day(0), 0.5),
        ("C", day(0), -0.25),
        ("D", day(0), 0.0),
        ("A", day(1), -0.2),
    ]
    returns_df = make_df(spark, RETURNS_SCHEMA, rows)
    movers = values(market.biggest_moves(returns_df, 1), "trade_date", "side", "symbol")
    assert movers == [
        (day(0), "gainer", "A"),
        (day(0), "loser", "C"),
        (day(1), "loser", "A"),
    ]
    listings_df = make_df(
        spark, "listings", [(symbol, [], True, "Banks") for symbol in "ABC"] + [("D",)]
    )
    assert values(
        market.sector_indices(returns_df, listings_df), "member_count", "index_level"
    ) == near((1, 100), (3, 125))


def test_betas_require_full_window_and_zero_variance_gives_null_correlation(spark):
    returns_by_symbol = {"A": [0.2, -0.2, 0.6], "B": [0.0, 0.0, 0.0]}
    rows = [
        (symbol, day(offset), ret)
        for symbol, series in returns_by_symbol.items()
        for offset, ret in enumerate(series)
    ]
    betas_df = market.market_betas(make_df(spark, RETURNS_SCHEMA, rows), size=3)
    assert values(betas_df, "symbol", "beta", "correlation") == near(
        ("A", 2, 1), ("B", 0, None)
    )


def test_deduplicates_exact_titles_by_earliest_arrival_and_reports_feed_overlap(spark):
    arrivals = [
        (1, 2, "x", 0),
        *[(2, 1, "x", 0)] * 2,
        (3, 0, "x", 1),
        (4, 0, "X", 1),
        (5, 0, None, 2),
        (6, 1, "", 3),
    ]
    rows = [
        (article_id, feed, None, title, None, utc_timestamp(0, hour))
        for article_id, feed, title, hour in arrivals
    ]
    headlines_df = make_df(spark, "headlines", rows)
    deduplicated = values(
        headlines.deduplicate_titles(headlines_df), "title", "article_id", "copies"
    )
    assert deduplicated == [("", 5, 2), ("X", 4, 1), ("x", 2, 3)]
    assert sorted(headlines.feed_overlaps(headlines_df, [0, 1, 2]).collect()) == [
        (0, 1, 2, 1, 1, 0, 1, -3600.0),
        (0, 2, 2, 1, 1, 0, 1, -3600.0),
        (1, 2, 1, 1, 1, 0, 0, 0.0),
    ]


def test_topics_match_whole_phrases_in_domestic_business_news(spark):
    titles = [
        ("Rate CUT, rate-cut and tariffs", "in"),
        ("accurate cutter", "in"),
        ("rate cut", "IN"),
    ]
    rows = [
        (n, 0, None, title, None, None, country, "en", "business")
        for n, (title, country) in enumerate(titles)
    ]
    topic_phrases_df = make_df(
        spark,
        "topic_phrases",
        [("rate cut", "policy"), ("Rate Cut", "banks"), ("tariffs", "policy")],
    )
    matched_df = phrases.filter_news_by_topic(
        make_df(spark, "headlines", rows), topic_phrases_df
    )
    assert values(matched_df, "article_id", "topics", "phrase_count") == [
        (0, "banks,policy", 2)
    ]


def test_same_day_news_starts_at_midnight(spark):
    articles = [
        ("A.NS", utc_timestamp(1)),
        ("A.NS", utc_timestamp(1, seconds=-1)),
        ("B.NS", utc_timestamp(1)),
    ]
    rows = [
        (n, 1, ticker, None, published, utc_timestamp(1, 2))
        for n, (ticker, published) in enumerate(articles)
    ]
    result_df = headlines.same_day_news(
        make_df(spark, "headlines", rows * 2), build.make_listings(spark, "A")
    )
    assert values(result_df, "article_id", "symbol", "news_date", "title") == [
        (0, "A", day(1), "")
    ]


def test_news_burst_requires_more_than_three_times_fourteen_day_mean(spark):
    series = {
        "A": [(0, 28), (14, 6)],
        "B": [(0, 27), (14, 6)],
        "C": [(0, 99), (15, 5)],
        "D": [(15, 4)],
    }
    rows = [
        (symbol, day(offset), count, 0.0)
        for symbol, daily_counts in series.items()
        for offset, count in daily_counts
    ]
    bursts_df = sentiment.detect_news_bursts(
        make_df(spark, NEWS_DAYS_SCHEMA, rows)
    ).filter(f"news_date > '{day(0)}'")
    assert values(bursts_df, "symbol", "prior_count") == [("B", 27), ("C", 0)]


def test_confusion_matrix_excludes_invalid_labels_and_null_titles(spark, model):
    labels = [
        ("up", "Positive"),
        ("down", "Positive"),
        ("down", "Negative"),
        ("up", "Unsure"),
        (None, "Neutral"),
    ]
    matrix_df = sentiment.confusion_matrix(
        make_df(spark, "title string, tone string", labels), model
    )
    assert matrix_df.count() == 9
    assert sorted(matrix_df.filter("row_count > 0").collect()) == [
        ("Negative", "Negative", 1, 1.0, 0.5),
        ("Positive", "Negative", 1, 0.5, 0.5),
        ("Positive", "Positive", 1, 0.5, 1.0),
    ]


def test_symbol_sentiment_and_seven_day_rolling_market_sentiment(spark, model):
    rows = [
        (1, "A up, says A", day(0)),
        (2, "A and B flat", day(0)),
        (3, "down", day(6)),
        (4, "B down", day(7)),
    ]
    stories_df = make_df(spark, STORIES_SCHEMA, rows)
    assert sorted(
        sentiment.symbol_sentiment(
            stories_df, build.make_listings(spark, "A", "B"), model
        ).collect()
    ) == [
        ("A", day(0), 2, 1, 0, 0.5),
        ("B", day(0), 1, 0, 0, 0.0),
        ("B", day(7), 1, 0, 1, -1.0),
    ]
    trend = values(
        sentiment.market_sentiment(stories_df, model),
        "news_date",
        "mean_sentiment",
        "mean_sentiment_7d",
    )
    assert trend == [(day(0), 0.5, 0.5), (day(6), -1.0, 0.0), (day(7), -1.0, -1.0)]
