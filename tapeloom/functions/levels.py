"""Support and resistance levels of a single bar."""

from pyspark.sql import Column

# Fibonacci levels are offset from the close by these fractions of the bar's range.
FIBONACCI_RATIOS = (0.236, 0.382, 0.618)

# Camarilla levels are offset from the close by (high - low) * multiplier / divisor.
CAMARILLA_MULTIPLIER = 1.1
CAMARILLA_DIVISORS = (12, 6, 4, 2)


def pivot_levels(high: Column, low: Column, close: Column) -> dict[str, Column]:
    """Return the classic pivot point with three resistance and three support levels."""
    pivot = (high + low + close) / 3
    pairs = [
        (2 * pivot - low, 2 * pivot - high),
        (pivot + (high - low), pivot - (high - low)),
        (high + 2 * (pivot - low), low - 2 * (high - pivot)),
    ]
    levels = {"pivot": pivot}
    for number, (resistance, support) in enumerate(pairs, 1):
        levels |= {f"r{number}": resistance, f"s{number}": support}
    return levels


def fibonacci_levels(high: Column, low: Column, close: Column) -> dict[str, Column]:
    """Return three pairs of Fibonacci resistance and support levels, centred on the close."""
    return _build_symmetric_levels(
        close, "fib", [(high - low) * ratio for ratio in FIBONACCI_RATIOS]
    )


def camarilla_levels(high: Column, low: Column, close: Column) -> dict[str, Column]:
    """Return four pairs of Camarilla resistance and support levels, centred on the close."""
    return _build_symmetric_levels(
        close,
        "cam",
        [
            (high - low) * CAMARILLA_MULTIPLIER / divisor
            for divisor in CAMARILLA_DIVISORS
        ],
    )


def is_resistance(level_name: str) -> bool:
    """Return whether a level such as `r1` or `fib_s2` is a resistance rather than a support."""
    return level_name.rpartition("_")[2].startswith("r")


def _build_symmetric_levels(
    centre: Column, prefix: str, offsets: list[Column]
) -> dict[str, Column]:
    resistances = {
        f"{prefix}_r{number}": centre + offset
        for number, offset in enumerate(offsets, 1)
    }
    supports = {
        f"{prefix}_s{number}": centre - offset
        for number, offset in enumerate(offsets, 1)
    }
    return resistances | supports
