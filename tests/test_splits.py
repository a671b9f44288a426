"""Tests for adjusting price bars for stock splits."""

import pytest

from tapeloom.operators.bars import stored_bars
from tapeloom.operators.splits import adjust_for_splits
from tests.support.build import make_df, make_history_rows, values


@pytest.mark.parametrize(
    ("closes", "adjusted"),
    [
        (
            [100.0, 102.0, None, 50.0, 51.0, 10.0, 10.0],
            [10.0, 10.2, None, 10.0, 10.2, 10.0, 10.0],
        ),
        ([10.0, 41.0, 42.0], [40.0, 41.0, 42.0]),
        ([1000.0, 40.0, 41.0], [40.0, 40.0, 41.0]),
        ([150.0, 101.0, 99.0], [100.0, 101.0, 99.0]),
        ([100.0, 40.0, 41.0], [40.0, 40.0, 41.0]),
        ([100.0, 62.0, 61.0], [100.0, 62.0, 61.0]),
        ([100.0, 50.0, 100.0, 101.0], [100.0, 50.0, 100.0, 101.0]),
        ([100.0, 0.0, 100.0], [100.0, 0.0, 100.0]),
    ],
    ids=[
        "two splits",
        "reverse split",
        "25 for 1",
        "3 for 2",
        "5 for 2",
        "crash",
        "one bad print",
        "zero price",
    ],
)
def test_adjusts_only_sustained_price_changes_matching_split_ratios(
    spark, closes, adjusted
):
    bars_df = adjust_for_splits(
        stored_bars(make_df(spark, "bar_history", make_history_rows("A", closes)))
    )
    assert [
        close for _, close in values(bars_df, "trade_date", "close_price")
    ] == adjusted


def test_split_on_latest_bar_is_pending_until_next_bar(spark):
    def get_split_fields(*closes: float) -> list[tuple]:
        bars_df = adjust_for_splits(
            stored_bars(make_df(spark, "bar_history", make_history_rows("A", closes)))
        )
        return [
            row[1:]
            for row in values(
                bars_df, "trade_date", "adjustment", "split_ratio", "pending_ratio"
            )
        ]

    assert get_split_fields(101.0, 102.0, 10.2) == [
        (1.0, None, None),
        (1.0, None, None),
        (1.0, None, 10.0),
    ]
    assert get_split_fields(101.0, 102.0, 10.2, 10.3)[1:] == [
        (10.0, None, None),
        (1.0, 10.0, None),
        (1.0, None, None),
    ]
