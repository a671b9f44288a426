"""Test that daily rank correlations limit shuffling and give the same results when a day is too large for one task."""

import pytest

from tapeloom.operators.backtests import information_coefficients
from tests.support.compare import assert_same_rows
from tests.support.meters import metered

FEATURES = ["varied", "tied", "patchy", "constant", "absent"]


@pytest.fixture
def rows(spark):
    """Return feature rows for 60 symbols over five days, with only 30 symbols on the last day."""
    return spark.range(270).selectExpr(
        "concat('S', id % 60) AS symbol",
        "date_add(date '2025-01-06', int(id / 60)) AS trade_date",
        "1e0 + id * id % 7 AS close_price",
        "sin(id) AS varied",
        "id % 3 AS tied",
        "CASE id % 4 WHEN 0 THEN NULL WHEN 1 THEN double('NaN') ELSE cos(id) END AS patchy",
        "1 AS constant",
        "double(NULL) AS absent",
    )


def test_rows_are_shuffled_at_most_twice_regardless_of_feature_count(spark, rows):
    with metered(spark) as metrics:
        coefficients = information_coefficients(rows, FEATURES).collect()
    assert {row.feature: row.pair_count for row in coefficients} == dict(
        zip(FEATURES, [210, 210, 104, 0, 0])
    )
    assert metrics.rows_shuffled <= 2 * 270


def test_coefficients_are_unchanged_when_days_exceed_row_limit(rows):
    assert_same_rows(
        information_coefficients(rows, FEATURES, day_rows=40),
        information_coefficients(rows, FEATURES),
    )
