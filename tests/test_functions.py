"""Edge-case tests for column expressions."""

from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tapeloom.functions import levels, numbers, signals, text, tickers, times, tones
from tapeloom.functions.barriers import evaluated_once
from tests.support.build import day, make_df, utc_timestamp


@pytest.fixture
def check(spark):
    """Return a helper that checks an expression against cases: inputs matching `schema`, then the expected value."""

    def assert_cases(schema: str, expression, cases: list[tuple]) -> None:
        df = make_df(spark, schema, [case[:-1] for case in cases])
        actual = df.select(expression(*map(F.col, df.columns))).toArrow()[0].to_pylist()
        assert [
            (*case[:-1], value) for case, value in zip(cases, actual, strict=True)
        ] == cases

    return assert_cases


def test_non_finite_numbers_become_null(check):
    check(
        "a double",
        numbers.finite,
        [(-1.5, -1.5), (float("nan"), None), (float("-inf"), None), (None, None)],
    )


def test_ratio_rounds_half_to_even(check):
    cases = [
        (203, 200, 1.02),
        (205, 200, 1.02),
        (1, 8, 0.12),
        (3, 8, 0.38),
        (0, 0, 0.0),
        (2**62, 0, 2**62 * 1e8),
    ]
    check(
        "a bigint, b bigint",
        lambda a, b: numbers.rounded_ratio(a, b, 2, Decimal("1e-8")).cast("double"),
        cases,
    )


def test_dates_must_match_their_pattern_exactly(check):
    invalid_dates = [
        "2025-02-29",
        "2025-4-01",
        " 2025-04-01",
        "2025-04-01 ",
        "2025-04-01T00",
        "",
    ]
    invalid_dates += ["+12025-04-01", "0000-01-01"]
    check(
        "a string",
        times.parse_date,
        [
            ("2024-02-29", date(2024, 2, 29)),
            *[(value, None) for value in invalid_dates],
        ],
    )


def test_out_of_range_epoch_seconds_become_null(check):
    cases = [
        (0, datetime(1970, 1, 1, tzinfo=timezone.utc)),
        (times.MAX_EPOCH_SECONDS + 1, None),
        (-(2**62), None),
    ]
    check("a bigint", times.from_epoch_seconds, cases)


def test_is_recent_covers_start_of_yesterday_through_now(check):
    now = utc_timestamp(1, 2.5)
    cases = [
        (utc_timestamp(0), now, True),
        (utc_timestamp(0, seconds=-1), now, False),
        (now, now, True),
        (utc_timestamp(1, 3), now, False),
    ]
    check("a timestamp, b timestamp", times.is_recent, cases)


def test_days_before_1970_are_floored(check):
    check(
        "a timestamp",
        times.utc_day,
        [(datetime(1969, 12, 31, 23, 59, 59, 5, timezone.utc), date(1969, 12, 31))],
    )


def test_day_label_keeps_trailing_space(check):
    check("a date", times.day_label, [(day(0), "06-01-2025 00:00:00 ")])


def test_weekdays_after_excludes_start_date_and_weekends(check):
    cases = [
        (day(3), day(7), [day(4), day(7)]),
        (day(3), day(3), []),
        (day(9), day(3), []),
    ]
    check("a date, b date", times.weekdays_after, cases)


def test_tokens_are_lowercase_alphanumeric_sequences(check):
    cases = [
        ("Fuel-Prices UP 2.5%", ["fuel", "prices", "up", "2", "5"]),
        ("ÉCO_Банк 📊", ["éco", "банк"]),
        ("", []),
    ]
    check("a string", text.tokens, cases)


def test_only_nse_tickers_map_to_symbols(check):
    check(
        "a string",
        tickers.symbol_of,
        [("A&B.NS", "A&B"), ("A.NS.NS", "A.NS"), ("a.ns", None), ("INDEX", None)],
    )


def test_rsi_thresholds_are_exclusive(check):
    cases = [
        (70.0, "HOLD"),
        (70.01, "SELL"),
        (30.0, "HOLD"),
        (29.99, "BUY"),
        (None, "HOLD"),
    ]
    check("a double", lambda rsi: signals.classify_rsi(rsi)["label"], cases)


def test_pcr_thresholds_are_exclusive(check):
    check(
        "a double",
        signals.pcr_level,
        [(1.3, "NEUTRAL"), (1.31, "HIGH_PCR"), (0.0, "LOW_PCR"), (None, "NEUTRAL")],
    )
    check(
        "a double",
        signals.pcr_band,
        [(0.9 - 0.7, "0"), (0.2001, "1"), (-0.2001, "-1"), (None, "0")],
    )
    cases = [
        (1.21, "1", "sell"),
        (1.2, "1", "hold"),
        (0.79, "-1", "buy"),
        (0.79, "0", "hold"),
        (None, "1", "hold"),
    ]
    check("a double, b string", signals.pcr_trade_label, cases)


def test_price_levels_match_known_values(spark):
    prices = F.lit(12.0), F.lit(6.0), F.lit(12.0)
    level_columns = (
        levels.pivot_levels(*prices)
        | levels.fibonacci_levels(*prices)
        | levels.camarilla_levels(*prices)
    )
    expected = {
        "pivot": 10,
        "r1": 14,
        "s1": 8,
        "r2": 16,
        "s2": 4,
        "r3": 20,
        "s3": 2,
        "fib_s2": 9.708,
        "cam_r4": 15.3,
    }
    assert spark.range(1).select(
        *[level_columns[name] for name in expected]
    ).first() == pytest.approx(tuple(expected.values()))


def test_softmax_is_numerically_stable_and_ties_resolve_to_first_label(check):
    def score(logits):
        return tones.signed_sentiment(
            tones.top_class(logits, tones.SENTIMENT_LABELS),
            tones.top_probability(logits, 3),
        )

    cases = [
        ([0.0, 0.0, 0.0], -0.333),
        ([0.0, 1.0, 1.0], 0.0),
        ([-9e3, 0.0, 9e3], 1.0),
        ([0.0, 0.0, 1.0], 0.576),
    ]
    check("a array<double>", score, cases)


def test_optimizer_barrier_preserves_values(check):
    check(
        "a array<int>", evaluated_once, [([1, None], [1, None]), ([], []), (None, None)]
    )
