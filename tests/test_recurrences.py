"""Test recursive indicators against bar-by-bar reference implementations, and check scan invariants."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.operators import scan
from tapeloom.operators.bars import HIGH_LOW_CLOSE
from tapeloom.operators.recurrences import (
    Adx,
    Atr,
    Change,
    Ema,
    Macd,
    Lag,
    RollingMean,
    Rsi,
    Sar,
)

NAN = float("nan")

# Sample from a small set of prices so that ties, flat periods and highs below lows occur often.
prices = st.sampled_from([0.0, 9.5, 10.0, 10.0, 10.5, 11.0, 12.25, 14.0, 30.0, NAN])
markets = st.lists(
    st.lists(st.tuples(prices, prices, prices), min_size=1, max_size=40),
    min_size=1,
    max_size=4,
)


def exponential_smoothing(values: list[float], alpha: float) -> list[float]:
    result = values[:1]
    for value in values[1:]:
        result.append(result[-1] + alpha * (value - result[-1]))
    return result


def wilder_smoothing(values: list[float], period: int) -> list[float]:
    if len(values) < period:
        return [0.0] * len(values)
    return [0.0] * (period - 1) + exponential_smoothing(
        [sum(values[:period]) / period, *values[period:]], 1 / period
    )


def mask_warmup(values: list[float], count: int) -> list[float]:
    return [NAN] * min(count, len(values)) + values[count:]


def slow_ema(close):
    return mask_warmup(exponential_smoothing(close, 2 / 4), 2)


def slow_macd_histogram(close):
    macd_line = [
        fast - slow
        for fast, slow in zip(
            exponential_smoothing(close, 2 / 3), exponential_smoothing(close, 2 / 5)
        )
    ]
    signal_line = macd_line[:3] + exponential_smoothing(macd_line[3:], 2 / 4)
    return mask_warmup(
        [macd - signal for macd, signal in zip(macd_line, signal_line)], 5
    )


def slow_rsi(close):
    changes = [
        current - previous for previous, current in zip(close[:1] + close, close)
    ]
    gains, losses = (
        exponential_smoothing([max(sign * change, 0) for change in changes], 1 / 3)
        for sign in (1, -1)
    )
    return mask_warmup(
        [
            100 * gain / (gain + loss) if loss else 100
            for gain, loss in zip(gains, losses)
        ],
        2,
    )


def slow_atr(high, low, close):
    true_ranges = [bar_high - bar_low for bar_high, bar_low in zip(high, low)]
    for i in range(1, len(close)):
        true_ranges[i] = max(
            true_ranges[i], abs(high[i] - close[i - 1]), abs(low[i] - close[i - 1])
        )
    return wilder_smoothing(true_ranges, 3)


def slow_adx(high, low, _close):
    plus_dm = minus_dm = 0.0
    dx_values = []
    for i in range(1, len(high)):
        up_move = high[i] - high[i - 1]
        down_move = low[i - 1] - low[i]
        decay = 1 if i <= 3 else 2 / 3
        plus_dm = plus_dm * decay + (up_move if up_move > max(down_move, 0) else 0)
        minus_dm = minus_dm * decay + (down_move if down_move > max(up_move, 0) else 0)
        if i >= 3:
            dx_values.append(
                100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm)
                if plus_dm + minus_dm
                else 0.0
            )
    return [0.0] * min(3, len(high)) + wilder_smoothing(dx_values, 3)


def slow_sar(high, low, close):
    stops = close[:2]
    is_uptrend = True
    extreme = high[0]
    acceleration = 0.02
    for i in range(2, len(close)):
        stop = stops[-1] + acceleration * (extreme - stops[-1])
        if low[i] < stop if is_uptrend else high[i] > stop:
            stop, extreme, acceleration, is_uptrend = (
                extreme,
                low[i] if is_uptrend else high[i],
                0.02,
                not is_uptrend,
            )
        elif is_uptrend:
            stop = next((price for price in low[i - 2 : i] if price < stop), stop)
            if high[i] > extreme:
                extreme = high[i]
                acceleration = min(acceleration + 0.02, 0.06)
        else:
            stop = next((price for price in high[i - 2 : i] if price > stop), stop)
            if low[i] < extreme:
                extreme = low[i]
                acceleration = min(acceleration + 0.02, 0.06)
        stops.append(stop)
    return stops


# Use short periods so that generated series get past the warm-up.
CASES = {
    "ema3": (Ema(3), slow_ema),
    "macd_hist": (Macd(2, 4, 3), slow_macd_histogram),
    "rsi": (Rsi(3), slow_rsi),
    "atr": (Atr(3), slow_atr),
    "adx": (Adx(3), slow_adx),
    "sar": (Sar(cap=0.06), slow_sar),
}


def to_arrow_table(market: list[list[tuple]]) -> pa.Table:
    rows = [(str(i), *bar) for i, series in enumerate(market) for bar in series]
    return pa.table(list(zip(*rows)), names=["symbol", *HIGH_LOW_CLOSE])


def compute_recurrence(recurrence, market: list[list[tuple]]) -> dict[str, np.ndarray]:
    result = scan._with_outputs(to_arrow_table(market), [recurrence], with_memory=False)
    return {name: result[name].to_numpy() for name in recurrence.outputs}


@pytest.mark.parametrize("output", CASES)
@settings(deadline=None, database=None)
@given(market=markets)
def test_multi_symbol_scan_matches_per_series_reference(output, market):
    recurrence, reference_fn = CASES[output]
    expected = []
    for series in market:
        bars = np.array(series)[:, -len(recurrence.inputs) :]
        valid_mask = ~np.isnan(bars).any(axis=1)
        results = iter(
            reference_fn(*bars[valid_mask].T.tolist()) if valid_mask.any() else []
        )
        expected += [next(results) if is_valid else NAN for is_valid in valid_mask]
    np.testing.assert_allclose(
        compute_recurrence(recurrence, market)[output], expected, atol=1e-9
    )


@pytest.mark.parametrize("output", CASES)
@settings(deadline=None, database=None, max_examples=40)
@given(market=markets)
def test_appending_bars_does_not_change_earlier_rows(output, market):
    recurrence = CASES[output][0]
    before = compute_recurrence(recurrence, market[:1])
    after = compute_recurrence(recurrence, [market[0] + market[-1]])
    for name, expected in before.items():
        np.testing.assert_allclose(after[name][: len(expected)], expected, atol=1e-12)


@settings(deadline=None, database=None)
@given(market=markets, data=st.data())
def test_resumed_scan_exactly_matches_full_scan(market, data):
    recurrences = [recurrence for recurrence, _ in CASES.values()]
    recurrences += [
        Lag("rsi", "previous"),
        Change("adx", "change"),
        RollingMean("sar_diff", "mean"),
    ]
    checkpoints = [data.draw(st.integers(0, len(series) - 1)) for series in market]
    offsets = np.concatenate(
        [
            np.arange(len(series)) - checkpoint
            for series, checkpoint in zip(market, checkpoints)
        ]
    )
    bars = to_arrow_table(market).append_column("_remember", pa.array(offsets == 0))
    bars = bars.append_column("memory", pa.nulls(len(bars), pa.list_(pa.float64())))
    expected = scan._with_outputs(bars, recurrences, with_memory=True).filter(
        offsets >= 0
    )
    resumed = scan._with_outputs(
        expected.select(bars.column_names), recurrences, with_memory=True
    )
    assert resumed.drop_columns(bars.column_names).equals(
        expected.drop_columns(bars.column_names)
    )


def test_rebatching_keeps_each_symbol_in_one_batch(monkeypatch):
    monkeypatch.setattr(scan, "HELD_ROWS", 5)
    symbols = list("AABBBBBBBBBBBBCDDDEEEEEF")
    tables = list(
        scan._rebatch_by_symbol(iter(pa.table({"symbol": symbols}).to_batches(3)))
    )
    batches = [table["symbol"].to_pylist() for table in tables]
    assert sum(batches, []) == symbols
    assert len(batches) > 2
    assert sum(len(set(batch)) for batch in batches) == len(set(symbols))
