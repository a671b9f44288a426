"""Test operator edge cases against hand-computed results."""

import pytest
from tapeloom.operators.bars import select_closes, stored_bars
from tapeloom.operators.days import asof_join
from tapeloom.operators.indicators import with_bollinger_bands, with_returns
from tapeloom.operators.market import max_drawdowns
from tapeloom.operators.merge import keep_first, keep_last
from tapeloom.operators.modelling_rows import with_pooled_news
from tapeloom.operators.open_interest import (
    open_interest_changes,
    top_open_interest_strikes,
    max_pain,
)
from tapeloom.operators.pcr import strike_ratios, with_first_expiry
from tests.support.build import day, make_df, make_history_rows, make_listings, values


def bars(spark, prices: list):
    return stored_bars(make_df(spark, "bar_history", make_history_rows("A", prices)))


def make_staged_lines(spark, *legs: tuple):
    """Build staged option legs for symbol A from (trade day, option type, strike, expiry day, open interest) tuples."""
    rows = [
        (
            i,
            "A",
            day(trade_day),
            "OPTSTK",
            option_type,
            strike,
            day(expiry_day),
            open_interest,
        )
        for i, (trade_day, option_type, strike, expiry_day, open_interest) in enumerate(
            legs
        )
    ]
    return make_df(spark, "option_legs", rows)


@pytest.mark.parametrize("order", [["first"], ["first", "second"]])
def test_deduplication_keeps_entire_row_including_nulls(spark, order):
    schema = "key int, first int, second int, value int"
    df = make_df(
        spark, schema, [(1, 2, 0, 5), (1, 3, 0, None), (1, 1, 0, None), (1, 3, 0, None)]
    ).repartition(3)
    assert values(keep_first(df, ["key"], order), "first", "value") == [(1, None)]
    assert values(keep_last(df, ["key"], order), "first", "value") == [(3, None)]


def test_asof_join_matches_same_day_but_not_future_or_stale_rows(spark):
    left = make_df(
        spark,
        "symbol string, asked date",
        [("A", day(offset)) for offset in (0, 1, 3, 4, 9)] + [("B", day(9))],
    )
    right = make_df(
        spark,
        "symbol string, known date, value int",
        [("A", day(1), 7), ("A", day(8), None)],
    )
    joined = values(
        asof_join(left, right, "asked", "known", within_days=2),
        "symbol",
        "asked",
        "known",
        "value",
    )
    no_match = (None, None)
    assert [row[2:] for row in joined] == [
        no_match,
        (day(1), 7),
        (day(1), 7),
        no_match,
        (day(8), None),
        no_match,
    ]


def test_returns_are_null_instead_of_infinite_and_do_not_span_gaps(spark):
    returns = with_returns(bars(spark, [10.0, 0.0, 10.0, None, 10.0, 10.0]))
    rows = values(returns, "trade_date", "daily_return", "log_return")
    assert [row[1:] for row in rows] == [
        (None, None),
        (-1.0, None),
        *[(None, None)] * 3,
        (0.0, 0.0),
    ]


def test_bollinger_bands_exactly_equal_constant_close(spark):
    bands = with_bollinger_bands(bars(spark, [0.1] * 20)).dropna()
    assert values(bands, "trade_date", "boll_upper", "boll_lower") == [
        (day(19), 0.1, 0.1)
    ]


def test_max_drawdown_breaks_ties_by_earliest_peak_and_trough(spark):
    drawdowns = max_drawdowns(
        bars(spark, [8.0, 10.0, 10.0, 5.0, 0.0, 5.0, 10.0, 20.0, 10.0])
    )
    assert values(drawdowns, *drawdowns.columns) == [("A", 0.5, day(1), day(3), day(6))]


def test_weekend_news_rolls_to_next_bar_and_out_of_range_news_is_dropped(spark):
    history = make_df(
        spark, "bar_history", [(offset, "A", day(offset)) for offset in (4, 7, 8)]
    )
    daily_news = [(3, 9, 1.0), (4, 1, 0.5), (5, 3, 1.0), (7, 1, -1.0), (9, 9, 1.0)]
    schema = (
        "symbol string, news_date date, headline_count bigint, mean_sentiment double"
    )
    news = make_df(
        spark,
        schema,
        [("A", day(offset), count, mean) for offset, count, mean in daily_news],
    )
    pooled = with_pooled_news(select_closes(stored_bars(history)), news)
    expected = [(day(4), 1, 0.5), (day(7), 4, 0.5), (day(8), 0, None)]
    assert values(pooled, "trade_date", "headline_count", "mean_sentiment") == expected


def test_strike_ratio_aggregates_all_expiries_and_uses_first_row_expiry(spark):
    staged = make_staged_lines(
        spark,
        (0, "XX", None, 60, 9),
        (0, "PE", 10.0, 30, 4),
        (0, "PE", 10.0, 60, 2),
        (0, "CE", 10.0, 3, 4),
    )
    ratios = with_first_expiry(strike_ratios(staged, make_listings(spark, "A")), staged)
    assert values(ratios, "strike", "expiry_date", "pcr_ratio") == [
        (10.0, day(60), 1.5)
    ]


def test_max_pain_and_open_interest_walls_break_ties_by_lower_strike(spark):
    calls = [(0, "CE", 10.0, 9, 5), (0, "CE", 20.0, 9, 5), (0, "CE", 40.0, 9, 0)]
    staged = make_staged_lines(spark, *calls, (0, "PE", 30.0, 9, 10))
    listings = make_listings(spark, "A")
    assert values(
        max_pain(staged, listings), "strike_count", "max_pain_strike", "payout"
    ) == [(4, 20.0, 150.0)]
    top_strikes = values(
        top_open_interest_strikes(staged, listings),
        "option_type",
        "wall_rank",
        "strike",
        "interest_share",
    )
    assert top_strikes == [
        ("CE", 1, 10.0, 0.5),
        ("CE", 2, 20.0, 0.5),
        ("PE", 1, 30.0, 1.0),
    ]


def test_open_interest_change_splits_into_buildup_unwinding_and_expiry(spark):
    before = [(0, "CE", 10.0, 2, 7), (0, "CE", 10.0, 3, 5), (0, "CE", 20.0, 9, 4)]
    after = [(3, "CE", 20.0, 9, 6), (3, "CE", 30.0, 9, 1)]
    changes = open_interest_changes(
        make_staged_lines(spark, *before, *after), make_listings(spark, "A")
    )
    assert values(changes, *changes.columns) == [
        ("A", day(3), "CE", day(0), 7, 3, 5, 7),
        ("A", day(3), "PE", day(0), 0, 0, 0, 0),
    ]
