"""Flags and labels derived from indicators. Thresholds are exclusive, and null inputs are treated as neutral."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tapeloom.functions.numbers import EPSILON

# Maps each RSI-derived column to its (overbought, oversold, neutral) values.
RSI_LABELS = {
    "rsi_flag": (1, -1, 0),
    "meaning": ("Overbought", "Oversold", "Neutral"),
    "market_mood": ("Too Many", "Too Many", "Balanced"),
    "possible_action": ("Sell", "Buy", "No Signal"),
    "label": ("SELL", "BUY", "HOLD"),
}

# Labels for high, low and normal z-scores in the per-strike and per-expiry histories.
STRIKE_ANOMALY_LABELS = ("SPIKE", "DIP", "NORMAL")
EXPIRY_ANOMALY_LABELS = ("Spike", "Dip", "Normal")


def label_by_thresholds(
    value: Column, lower: Column | float, upper: Column | float, labels: Sequence
) -> Column:
    """Return the first of three `labels` if `value` is above `upper`, the second if below `lower`, else the third."""
    above, below, between = labels
    return F.when(value > upper, above).when(value < lower, below).otherwise(between)


def classify_rsi(
    rsi: Column, oversold: float = 30, overbought: float = 70
) -> dict[str, Column]:
    """Return the flag, description and trade label columns for an RSI value."""
    return {
        column: label_by_thresholds(rsi, oversold, overbought, labels)
        for column, labels in RSI_LABELS.items()
    }


def pcr_level(ratio: Column, low: float = 0.7, high: float = 1.3) -> Column:
    """Classify a put/call ratio as high, low or neutral using absolute thresholds."""
    return label_by_thresholds(ratio, low, high, ("HIGH_PCR", "LOW_PCR", "NEUTRAL"))


def classify_pcr_anomaly(
    zscore: Column, threshold: float, labels: Sequence[str]
) -> Column:
    """Label a put/call ratio by whether its z-score is above `threshold`, below `-threshold` or in between."""
    return label_by_thresholds(zscore, -threshold, threshold, labels)


def pcr_band(distance: Column, width: float = 0.2) -> Column:
    """Classify a ratio's `distance` from its mean as above ('1'), below ('-1') or inside ('0') the band."""
    return label_by_thresholds(
        distance, -width - EPSILON, width + EPSILON, ("1", "-1", "0")
    )


def pcr_trade_label(
    ratio: Column, band: Column, buy_below: float = 0.8, sell_above: float = 1.2
) -> Column:
    """Return 'sell' for a high ratio above its band, 'buy' for a low ratio below its band, otherwise 'hold'."""
    is_sell = (band == "1") & (ratio > sell_above)
    is_buy = (band == "-1") & (ratio < buy_below)
    return F.when(is_sell, "sell").when(is_buy, "buy").otherwise("hold")
