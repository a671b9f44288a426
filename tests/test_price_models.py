"""Test price models against NumPy reference results and evaluate them on held-out dates."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tapeloom.models import factor, forecasts
from tapeloom.models.autoregression import fit_autoregressions
from tapeloom.models.clusters import CLUSTER_FEATURES, with_clusters
from tapeloom.plans import learning
from tapeloom.plans.common import clean_bars
from tests.support.build import day, make_df, values
from tests.support.compare import assert_same_rows, run_reference_sql

RETURNS_SCHEMA = "symbol string, trade_date date, daily_return double"
KEY_COLUMNS = ["symbol", "trade_date"]


@pytest.fixture(scope="module")
def priced(small_dir) -> pd.DataFrame:
    """Return sample bars with a positive close, adding the daily return, per-symbol row index and next close."""
    bars = (
        run_reference_sql("stored_bars", small_dir)
        .to_pandas()
        .query("close_price > 0")
        .sort_values(KEY_COLUMNS)
    )
    closes = bars.groupby("symbol")["close_price"]
    return bars.assign(
        daily_return=closes.pct_change(),
        earlier=closes.cumcount(),
        next_close=closes.shift(-1),
    )


def held_out(bars: pd.DataFrame, target_column: str) -> pd.DataFrame:
    in_test_set = (bars["earlier"] >= 20) & (
        bars["trade_date"] >= learning.PRICES_TEST_FROM
    )
    return bars[in_test_set].dropna(subset=target_column).set_index(KEY_COLUMNS)


def test_direction_model_beats_chance_on_held_out_dates(spark, small_dir, priced):
    predictions = (
        learning.predict_next_day_direction(spark, small_dir)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    test_set = held_out(priced, "next_close")
    assert (
        predictions["went_up"].to_dict()
        == (test_set["next_close"] > test_set["close_price"]).to_dict()
    )
    num_positive = predictions["went_up"].sum()
    num_negative = (~predictions["went_up"]).sum()
    auc = (
        predictions["up_probability"].rank()[predictions["went_up"]].mean()
        - (num_positive + 1) / 2
    ) / num_negative
    assert predictions["up_probability"].between(0, 1).all()
    assert auc >= 0.52


def test_volatility_forecast_beats_naive_baseline_on_held_out_dates(
    spark, small_dir, priced
):
    predictions = (
        learning.forecast_volatility(spark, small_dir)
        .toPandas()
        .set_index(KEY_COLUMNS)
        .sort_index()
    )
    returns = priced.groupby("symbol")["daily_return"]
    rolling_std = returns.transform(
        lambda series: series.rolling(5).apply(
            lambda window: window.std(ddof=1), raw=True
        )
    )
    test_set = held_out(
        priced.assign(
            past=rolling_std, coming=rolling_std.groupby(priced["symbol"]).shift(-5)
        ),
        "coming",
    )
    assert predictions.index.equals(test_set.index)
    realized_volatility = predictions[["past_volatility", "next_volatility"]]
    np.testing.assert_allclose(
        realized_volatility, test_set[["past", "coming"]], atol=1e-9
    )
    mae = (
        predictions[["forecast", "past_volatility"]]
        .sub(predictions["next_volatility"], axis=0)
        .abs()
        .mean()
    )
    assert predictions["forecast"].min() >= 0
    assert mae["forecast"] <= 0.95 * mae["past_volatility"]


@pytest.mark.parametrize(
    ("forecast", "column"),
    [
        (forecasts.next_day_direction, "up_probability"),
        (forecasts.next_volatility, "forecast"),
    ],
)
def test_forecast_has_no_lookahead_bias(spark, tiny_dir, forecast, column):
    bars = clean_bars(spark, tiny_dir)
    up_to_cutoff = F.col("trade_date") <= "2025-02-05"
    perturbed = bars.withColumn(
        "close_price",
        F.col("close_price") * F.when(up_to_cutoff, 1).otherwise(F.day("trade_date")),
    )
    expected, actual = (
        forecast(df, learning.PRICES_TEST_FROM)
        .where(up_to_cutoff)
        .select(*KEY_COLUMNS, column)
        for df in (bars, perturbed)
    )
    assert not expected.isEmpty()
    assert_same_rows(expected, actual)


def test_autoregressions_match_numpy_least_squares(spark, small_dir, priced):
    expected = {}
    for symbol, returns in priced.dropna(subset="daily_return").groupby("symbol")[
        "daily_return"
    ]:
        series = returns.to_numpy()
        if len(series) >= 63:
            design = np.column_stack(
                [np.ones(len(series) - 2), series[2:], series[1:-1], series[:-2]]
            )
            coeffs, rss, rank, _ = np.linalg.lstsq(design[:-1], series[3:])
            if rank == 4:
                count = len(series) - 3
                expected[symbol] = pytest.approx(
                    (count, *coeffs, (rss[0] / count) ** 0.5, design[-1] @ coeffs),
                    abs=1e-9,
                )
    assert {
        row[0]: row[1:]
        for row in learning.fit_return_autoregression(spark, small_dir).collect()
    } == expected


def test_autoregression_skips_rank_deficient_and_short_series(spark):
    noise = np.random.default_rng(1).normal(0, 0.02, 70).tolist()
    series = {
        "FLAT": [0.0] * 70,
        "STEADY": [0.01] * 70,
        "SEESAW": [0.1, -0.07] * 35,
        "CYCLE": [0.1, 0.02, -0.3] * 24,
    }
    series |= {"SHORT": noise[:62], "FIT": noise[:63]}
    rows = [
        (symbol, day(offset), value)
        for symbol, returns in series.items()
        for offset, value in enumerate(returns)
    ]
    assert values(
        fit_autoregressions(make_df(spark, RETURNS_SCHEMA, rows)),
        "symbol",
        "observation_count",
    ) == [("FIT", 60)]


@pytest.mark.parametrize("one_pass_days", [0, factor.ONE_PASS_DAYS])
def test_factor_loadings_match_leading_singular_vector(
    spark, small_dir, priced, monkeypatch, one_pass_days
):
    monkeypatch.setattr(factor, "ONE_PASS_DAYS", one_pass_days)
    matrix = priced.pivot(index="trade_date", columns="symbol", values="daily_return")
    matrix = matrix.loc[:, (matrix.count() >= 60) & (matrix.std() > 1e-9)]
    leading_vector = np.linalg.svd(((matrix - matrix.mean()) / matrix.std()).fillna(0))[
        2
    ][0]
    loadings = (
        learning.market_factor_loadings(spark, small_dir)
        .toPandas()
        .set_index("symbol")
        .sort_index()
    )
    assert loadings["return_count"].to_dict() == matrix.count().to_dict()
    np.testing.assert_allclose(
        loadings["loading"], leading_vector * np.sign(leading_vector.sum()), atol=1e-7
    )


def test_clusters_are_compact_and_deterministic(spark, small_dir, priced):
    clustered = learning.cluster_symbols(spark, small_dir)
    symbols = clustered.toPandas().set_index("symbol").sort_index()
    by_symbol = priced.assign(
        log_volume=np.log(priced["volume"].where(priced["volume"] > 0))
    ).groupby("symbol")
    expected_features = by_symbol.agg(
        {"daily_return": ["mean", "std"], "log_volume": "mean"}
    )
    expected_features = expected_features[
        by_symbol["daily_return"].count() >= 30
    ].dropna()
    np.testing.assert_allclose(symbols[CLUSTER_FEATURES], expected_features, atol=1e-12)
    z_scores = (symbols[CLUSTER_FEATURES] - symbols[CLUSTER_FEATURES].mean()) / symbols[
        CLUSTER_FEATURES
    ].std()
    residuals = z_scores - z_scores.groupby(symbols["cluster_id"]).transform("mean")
    assert set(symbols["cluster_id"]) == set(range(5))
    assert (residuals**2).sum().sum() <= 0.6 * (z_scores**2).sum().sum()
    assert clustered.select(F.spark_partition_id()).distinct().count() > 1
    assert_same_rows(
        with_clusters(clustered.drop("cluster_id").repartition(5)), clustered
    )


def test_symbols_with_identical_features_share_one_cluster(spark):
    schema = "symbol string, mean_return double, std_return double, log_volume double"
    features = make_df(spark, schema, [(symbol, 0.0, 0.0, 1.0) for symbol in "ABC"])
    assert values(with_clusters(features), "cluster_id") == [0] * 3
