"""Tests comparing approximate aggregations with exact results."""

from datetime import timedelta

import numpy as np
import pytest

from tapeloom.operators.sketches import estimate_distinct_titles, estimate_percentiles
from tapeloom.plans.market import approx_return_quantiles
from tapeloom.plans.news import approx_distinct_titles
from tapeloom.plans.options import approx_pcr_bands, approx_traded_contracts
from tests.support.build import day, make_df, utc_timestamp, values
from tests.support.compare import connect, run_reference_sql


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=2)


@pytest.mark.parametrize(
    ("query", "statement", "key", "value"),
    [
        (approx_return_quantiles, "traded_returns", "trade_date", "daily_return"),
        (approx_pcr_bands, "pcr_by_strike", "symbol", "pcr_ratio"),
    ],
)
def test_quantiles_are_input_values_within_rank_tolerance(
    spark, small_dir, query, statement, key, value
):
    groups = (
        run_reference_sql(statement, small_dir)
        .to_pandas()
        .dropna(subset=value)
        .groupby(key)[value]
    )
    rows = query(spark, small_dir).collect()
    assert sorted(row[0] for row in rows) == sorted(groups.groups)
    for row in rows:
        sorted_values = np.sort(groups.get_group(row[0]))
        assert row[1] == len(sorted_values)
        for name, estimate in list(row.asDict().items())[2:]:
            ranks = np.flatnonzero(sorted_values == estimate) + 1
            assert (
                abs(ranks - int(name[1:]) / 100 * len(sorted_values)).min()
                <= 0.01 * len(sorted_values) + 1
            )


def test_quantiles_are_accurate_for_large_group_across_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "1 AS key", "double(id * 7919 % 100000) AS value"
    )
    estimates = estimate_percentiles(df, "key", "value", (5, 50), "count").first()
    assert estimates == pytest.approx((1, 100_000, 5_000, 50_000), abs=200)


def test_distinct_title_estimates_are_close_to_exact_counts(spark, small_dir):
    articles_sql = "SELECT provider_rank, received_at::DATE, title FROM headlines WHERE title IS NOT NULL"
    with connect(small_dir) as connection:
        articles = connection.sql(articles_sql).fetchall()

    def get_titles(feed: int, end_date, days: int) -> list[str]:
        return [
            title
            for rank, received_date, title in articles
            if rank == feed and end_date - timedelta(days) < received_date <= end_date
        ]

    expected = [
        (
            *key,
            len(get_titles(*key, 1)),
            approx_count(len(set(get_titles(*key, 1)))),
            approx_count(len(set(get_titles(*key, 7)))),
        )
        for key in sorted({article[:2] for article in articles})
    ]
    estimates_df = approx_distinct_titles(spark, small_dir)
    assert values(estimates_df, *estimates_df.columns) == expected


def test_distinct_titles_count_empty_strings_and_use_seven_day_window(spark):
    arrivals = [("", 0), ("a", 0), ("a", 0), (None, 3), ("a", 6), ("b", 7)]
    rows = [
        {"provider_rank": 0, "title": title, "received_at": utc_timestamp(day_offset)}
        for title, day_offset in arrivals
    ]
    daily_df = estimate_distinct_titles(make_df(spark, "headlines", rows))
    estimates = values(
        daily_df, "received_date", "row_count", "titles_day", "titles_7d"
    )
    assert estimates == [(day(0), 3, 2, 2), (day(6), 1, 1, 2), (day(7), 1, 1, 2)]


def test_traded_contract_estimates_are_close_to_exact_counts(spark, small_dir):
    legs_pdf = (
        run_reference_sql("listed_legs", small_dir)
        .to_pandas()
        .dropna(subset=["strike", "expiry_date"])
        .query("volume > 0")
    )
    weekly_groups = legs_pdf.groupby(
        [
            legs_pdf["sector"].fillna(""),
            legs_pdf["trade_date"].map(lambda date: date - timedelta(date.weekday())),
        ]
    )
    contract_keys = ["symbol", "option_type", "strike", "expiry_date"]
    expected = [
        (
            *key,
            group["volume"].sum(),
            approx_count(len(group.drop_duplicates(contract_keys))),
        )
        for key, group in weekly_groups
    ]
    estimates_df = approx_traded_contracts(spark, small_dir).fillna("")
    assert values(estimates_df, *estimates_df.columns) == expected
