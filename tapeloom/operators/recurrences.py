"""Recursive indicators computed by `scan`, each defined as a per-bar state update.

RSI, ATR, ADX and SAR are from Wilder, "New Concepts in Technical Trading Systems" (1978), and MACD is from
Appel, "Technical Analysis: Power Tools for Active Investors" (2005).
"""

from dataclasses import dataclass
from math import nan

import numpy as np

from tapeloom.operators.bars import HIGH_LOW_CLOSE
from tapeloom.operators.scan import Recurrence

CLOSE = ("close_price",)


@dataclass(frozen=True)
class Ema(Recurrence):
    """Exponential moving average of the close. Null until `span` closes have been processed."""

    span: int = 20
    inputs = CLOSE
    start = (0, nan)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (f"ema{self.span}",)

    def step(self, state, close):
        count, average = state
        count = count + 1
        average = _ema_step(average, close, self.span)
        return (count, average), (np.where(count >= self.span, average, nan),)


@dataclass(frozen=True)
class Macd(Recurrence):
    """MACD line (fast EMA minus slow EMA of the close), signal line and histogram."""

    fast: int = 12
    slow: int = 26
    signal: int = 9
    inputs = CLOSE
    outputs = ("macd", "macd_signal", "macd_hist")
    start = (0, nan, nan, nan)

    def step(self, state, close):
        count, fast, slow, signal = state
        count = count + 1
        fast = _ema_step(fast, close, self.fast)
        slow = _ema_step(slow, close, self.slow)
        macd_line = np.where(count >= self.slow, fast - slow, nan)
        signal = _ema_step(signal, macd_line, self.signal)
        signal_line = np.where(count >= self.slow + self.signal - 1, signal, nan)
        return (count, fast, slow, signal), (
            macd_line,
            signal_line,
            macd_line - signal_line,
        )


@dataclass(frozen=True)
class Rsi(Recurrence):
    """Relative strength index, which is 100 while the average loss is 0. Average gain and loss are seeded with 0."""

    length: int = 14
    name: str = "rsi"
    inputs = CLOSE
    start = (0, nan, 0, 0)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)

    def step(self, state, close):
        count, prev_close, avg_gain, avg_loss = state
        avg_gain = _wilder_step(avg_gain, np.fmax(close - prev_close, 0), self.length)
        avg_loss = _wilder_step(avg_loss, np.fmax(prev_close - close, 0), self.length)
        rsi = np.where(avg_loss > 0, 100 - 100 / (1 + avg_gain / avg_loss), 100)
        return (count + 1, close, avg_gain, avg_loss), (
            np.where(count + 1 >= self.length, rsi, nan),
        )


@dataclass(frozen=True)
class Atr(Recurrence):
    """True range and average true range. The average is 0 until `length` bars have been processed."""

    length: int = 14
    inputs = HIGH_LOW_CLOSE
    outputs = ("true_range", "atr")
    start = (0, nan, 0)

    def step(self, state, high, low, close):
        count, prev_close, acc = state
        true_range = np.fmax(
            high - low, np.maximum(abs(high - prev_close), abs(low - prev_close))
        )
        acc, atr = _seeded_wilder_step(acc, true_range, count + 1, self.length)
        return (count + 1, close, acc), (true_range, atr)


@dataclass(frozen=True)
class Adx(Recurrence):
    """Average directional index, which is 0 until `2 * length` bars have been processed."""

    length: int = 14
    inputs = HIGH_LOW_CLOSE
    outputs = ("adx",)
    start = (0, nan, nan, 0, 0, 0)

    def step(self, state, high, low, _close):
        count, prev_high, prev_low, plus_dm, minus_dm, acc = state
        up_move = high - prev_high
        down_move = prev_low - low
        decay = np.where(count > self.length, (self.length - 1) / self.length, 1)
        plus_dm = plus_dm * decay + np.where(
            (up_move > down_move) & (up_move > 0), up_move, 0
        )
        minus_dm = minus_dm * decay + np.where(
            (down_move > up_move) & (down_move > 0), down_move, 0
        )
        dx = np.where(
            (count >= self.length) & (plus_dm + minus_dm > 0),
            100 * abs(plus_dm - minus_dm) / (plus_dm + minus_dm),
            0,
        )
        acc, adx = _seeded_wilder_step(acc, dx, count + 1 - self.length, self.length)
        return (count + 1, high, low, plus_dm, minus_dm, acc), (adx,)


@dataclass(frozen=True)
class Sar(Recurrence):
    """Parabolic stop and reverse (SAR) and the close's distance from it. SAR equals the close on the first two bars."""

    acceleration: float = 0.02
    cap: float = 0.2
    inputs = HIGH_LOW_CLOSE
    outputs = ("sar", "sar_diff")

    @property
    def start(self) -> tuple[float, ...]:
        return 0, 1, self.acceleration, *[nan] * 6

    def step(self, state, high, low, close):
        count, trend, factor, extreme, sar, high_1, low_1, high_2, low_2 = state
        # Treat a downtrend (-1) as an uptrend on negated prices, with highs and lows swapped.
        is_uptrend, is_warmed_up = trend > 0, count >= 2
        trend_high = np.where(is_uptrend, high, -low)
        trend_low = np.where(is_uptrend, low, -high)
        trend_low_1 = np.where(is_uptrend, low_1, -high_1)
        trend_low_2 = np.where(is_uptrend, low_2, -high_2)
        raw_sar = trend * sar + factor * (extreme - trend * sar)
        is_reversal = is_warmed_up & (trend_low < raw_sar)
        is_new_extreme = is_warmed_up & (trend_high > extreme)
        clamped_sar = np.where(
            trend_low_2 < raw_sar, trend_low_2, np.minimum(trend_low_1, raw_sar)
        )
        sar = np.where(
            is_warmed_up, trend * np.where(is_reversal, extreme, clamped_sar), close
        )
        factor = np.where(
            is_reversal,
            self.acceleration,
            np.minimum(factor + is_new_extreme * self.acceleration, self.cap),
        )
        extreme = np.where(
            is_reversal,
            -trend_low,
            np.where(is_new_extreme | (count == 0), trend_high, extreme),
        )
        trend = np.where(is_reversal, -trend, trend)
        return (count + 1, trend, factor, extreme, sar, high, low, high_1, low_1), (
            sar,
            close - sar,
        )


@dataclass(frozen=True)
class Lag(Recurrence):
    """The previous bar's value of `source`, output as `name`.

    This and its subclasses are equivalent to window functions, but avoid a second shuffle on a recurrence's output.
    """

    source: str
    name: str
    skips_gaps = False
    start = (nan,)

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.source,)

    @property
    def outputs(self) -> tuple[str, ...]:
        return (self.name,)

    def step(self, state, value):
        return (value,), state


class Change(Lag):
    """The change in `source` from the previous bar."""

    def step(self, state, value):
        return (value,), value - state


@dataclass(frozen=True)
class RollingMean(Lag):
    """The mean of the last `size` values of `source`, or null if any of them is missing."""

    size: int = 5

    @property
    def start(self) -> tuple[float, ...]:
        return (nan,) * (self.size - 1)

    def step(self, state, value):
        return (*state[1:], value), ((state.sum(axis=0) + value) / self.size,)


ADX_TREND = (Adx(), Change("adx", "adx_change"), RollingMean("adx", "rolling_adx_5"))
SAR_TREND = (Sar(), RollingMean("sar_diff", "rolling_sar_5"))


def _ema_step(average: np.ndarray, value: np.ndarray, span: int) -> np.ndarray:
    alpha = 2 / (span + 1)
    return np.where(np.isnan(average), value, (1 - alpha) * average + alpha * value)


def _wilder_step(average: np.ndarray, value: np.ndarray, length: int) -> np.ndarray:
    return ((length - 1) * average + value) / length


def _seeded_wilder_step(
    acc: np.ndarray, value: np.ndarray, count: np.ndarray, length: int
) -> tuple:
    """Return the next accumulator and output: 0 in warm-up, the mean at `count == length`, then Wilder's average."""
    warmup_acc = np.where(count == length, (acc + value) / length, acc + value)
    acc = np.where(count > length, _wilder_step(acc, value, length), warmup_acc)
    return acc, np.where(count >= length, acc, 0)
