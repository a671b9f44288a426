"""Put/call ratios (PCR) per strike, expiry, symbol and sector."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.numbers import rounded_ratio
from tapeloom.functions.signals import label_by_thresholds
from tapeloom.operators.bars import filter_positive_close
from tapeloom.operators.days import asof_join
from tapeloom.operators.legs import (
    OPEN_INTEREST,
    STOCK_OPTION,
    SYMBOL_DAY,
    TRADED_VOLUME,
    Measure,
    has_both_sides,
    is_call,
    is_put,
    join_on_symbol_day,
    aggregate_legs,
    filter_stock_options,
    with_strike,
)
from tapeloom.operators.merge import keep_first

# Substituted for a zero call total in the per-expiry and front-expiry ratios.
EXPIRY_ZERO_CALLS_EPSILON = Decimal("0.000001")
FRONT_ZERO_CALLS_EPSILON = Decimal("0.00000001")

SIDE_INTEREST = Measure("open_interest", "put_interest", "call_interest")


def strike_ratios(staged_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute the open-interest PCR per symbol, day and strike from staged rows, across all expiries."""
    totals = aggregate_legs(
        with_strike(filter_stock_options(staged_df)),
        listings,
        ["strike"],
        *OPEN_INTEREST.totals(),
    )
    return totals.withColumn("pcr_ratio", OPEN_INTEREST.ratio())


def with_first_expiry(ratios: DataFrame, staged_df: DataFrame) -> DataFrame:
    """Add the expiry of the first stock option row for each symbol and day, which may not be the nearest expiry."""
    stock_options = staged_df.filter(F.col("instrument") == STOCK_OPTION)
    first_expiries = stock_options.groupBy(*SYMBOL_DAY).agg(
        F.min_by("expiry_date", "leg_id").alias("expiry_date")
    )
    return join_on_symbol_day(ratios, first_expiries, "left")


def snapshot_ratios(
    legs: DataFrame, measure: Measure = OPEN_INTEREST, two_sided: bool = False
) -> DataFrame:
    """Compute the PCR per symbol, day and strike from option chain legs, using only the day's first response.

    `expiry_date` is taken from the response's first leg. With `two_sided`, only responses with both calls
    and puts qualify, and `expiry_date` is taken from the first call.
    """
    label_order = F.when(is_call(), F.col("leg_no")) if two_sided else F.col("leg_no")
    strike_totals = legs.groupBy(*SYMBOL_DAY, "response_id", "strike").agg(
        *measure.totals(),
        F.min_by("expiry_date", label_order).alias("expiry_date"),
        F.min(label_order).alias("label_order"),
        F.bool_or(is_call()).alias("has_call"),
        F.bool_or(is_put()).alias("has_put"),
    )
    # The strikes of a response came in one payload, so they fit in one task.
    response_window = Window.partitionBy("response_id")
    is_two_sided = F.bool_or("has_call").over(response_window) & F.bool_or(
        "has_put"
    ).over(response_window)
    expiry_label = F.min_by("expiry_date", "label_order").over(response_window)
    return (
        strike_totals.withColumns(
            {
                "expiry_date": expiry_label,
                "qualifies": is_two_sided if two_sided else F.lit(True),
            }
        )
        .filter("qualifies")
        .withColumn(
            "place",
            F.rank().over(Window.partitionBy(*SYMBOL_DAY).orderBy("response_id")),
        )
        .filter(F.col("place") == 1)
        .transform(with_strike)
        .select(
            *SYMBOL_DAY,
            "strike",
            "expiry_date",
            measure.puts,
            measure.calls,
            measure.ratio().alias("pcr_ratio"),
        )
    )


def expiry_ratios(legs: DataFrame, listings: DataFrame | None = None) -> DataFrame:
    """Compute the volume PCR for each expiry that has both calls and puts, as an exact decimal with four places."""
    totals = aggregate_legs(
        legs.filter(F.col("expiry_date").isNotNull()),
        listings,
        ["expiry_date"],
        *TRADED_VOLUME.totals(),
        has_both_sides().alias("both_sides"),
    )
    puts = F.col(TRADED_VOLUME.puts)
    calls = F.col(TRADED_VOLUME.calls)
    return totals.filter("both_sides").select(
        *SYMBOL_DAY,
        "expiry_date",
        puts.alias("put_contracts"),
        F.when(calls == 0, float(EXPIRY_ZERO_CALLS_EPSILON))
        .otherwise(calls)
        .alias("call_contracts"),
        rounded_ratio(puts, calls, 4, EXPIRY_ZERO_CALLS_EPSILON).alias("pcr_ratio"),
    )


def front_expiry_ratios(
    legs: DataFrame, listings: DataFrame | None = None
) -> DataFrame:
    """Compute the front-expiry PCR per symbol and day from option chain legs, using the day's first response.

    The ratio uses open interest and is an exact decimal with two places. The contract columns hold traded volume.
    """
    masked_legs = legs.withColumn(
        "option_type", F.when(F.col("in_front_expiry"), F.col("option_type"))
    )
    totals = aggregate_legs(
        masked_legs,
        listings,
        ["response_id", "front_expiry"],
        *TRADED_VOLUME.totals(),
        *SIDE_INTEREST.totals(),
    )
    return _select_front_expiry_columns(keep_first(totals, SYMBOL_DAY, ["response_id"]))


def nearest_expiry_ratios(
    staged_df: DataFrame, listings: DataFrame, expiry_format: str
) -> DataFrame:
    """Compute the same columns as `front_expiry_ratios` from staged rows, using each day's earliest expiry."""
    legs = filter_stock_options(staged_df).filter(F.col("expiry_date").isNotNull())
    totals = aggregate_legs(
        legs,
        listings,
        ["expiry_date"],
        *TRADED_VOLUME.totals(),
        *SIDE_INTEREST.totals(),
    )
    nearest_df = keep_first(totals, SYMBOL_DAY, ["expiry_date"])
    return _select_front_expiry_columns(
        nearest_df.withColumn(
            "front_expiry", F.date_format("expiry_date", expiry_format)
        )
    )


def _select_front_expiry_columns(totals: DataFrame) -> DataFrame:
    ratio = rounded_ratio(
        F.col(SIDE_INTEREST.puts),
        F.col(SIDE_INTEREST.calls),
        2,
        FRONT_ZERO_CALLS_EPSILON,
    )
    return totals.select(
        *SYMBOL_DAY,
        F.col("front_expiry").alias("expiry_text"),
        F.col(TRADED_VOLUME.puts).alias("put_contracts"),
        F.col(TRADED_VOLUME.calls).alias("call_contracts"),
        ratio.alias("pcr_ratio"),
    )


def daily_ratios(staged_df: DataFrame, listings: DataFrame | None) -> DataFrame:
    """Compute the open-interest PCR per symbol and day, across all strikes and expiries. Supports streaming input."""
    totals = aggregate_legs(
        filter_stock_options(staged_df),
        listings,
        [],
        F.count("*").alias("leg_count"),
        *OPEN_INTEREST.totals(),
    )
    return totals.withColumn("pcr_ratio", OPEN_INTEREST.ratio())


def sector_ratios(staged_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Compute daily open-interest and volume PCRs for each sector and for the whole market."""
    value_cols = [
        SIDE_INTEREST.puts,
        SIDE_INTEREST.calls,
        TRADED_VOLUME.puts,
        TRADED_VOLUME.calls,
    ]
    symbol_totals = (
        filter_stock_options(staged_df)
        .groupBy(*SYMBOL_DAY)
        .agg(*SIDE_INTEREST.totals(), *TRADED_VOLUME.totals())
    )
    return (
        symbol_totals.join(
            listings.filter("has_options").select("symbol", "sector"), "symbol"
        )
        .groupingSets(
            [["trade_date", "sector"], ["trade_date"]], "trade_date", "sector"
        )
        .agg(
            F.when(F.grouping("sector") == 1, "market")
            .otherwise("sector")
            .alias("grain"),
            F.count("*").alias("symbol_count"),
            *[F.sum(name).alias(name) for name in value_cols],
        )
        .select(
            "trade_date",
            "grain",
            "sector",
            "symbol_count",
            *value_cols,
            SIDE_INTEREST.ratio().alias("interest_pcr"),
            TRADED_VOLUME.ratio().alias("volume_pcr"),
        )
    )


def moneyness_ratios(
    ratios: DataFrame, bars: DataFrame, near_bounds: tuple[float, float] = (0.98, 1.02)
) -> DataFrame:
    """Aggregate per-strike `ratios` into moneyness bands: below, near and above the underlying's latest known close."""
    closes = filter_positive_close(bars).select(
        "symbol", F.col("trade_date").alias("close_date"), "close_price"
    )
    # Run the as-of join per symbol and day rather than per strike, to avoid skew from symbols with many strikes.
    asof_closes = asof_join(
        ratios.select(*SYMBOL_DAY).distinct(), closes, "trade_date", "close_date"
    )
    band = F.when(F.col("close_price").isNull(), "unknown").otherwise(
        label_by_thresholds(
            F.col("strike") / F.col("close_price"),
            *near_bounds,
            ("above", "below", "near"),
        )
    )
    return (
        join_on_symbol_day(ratios, asof_closes)
        .groupBy(*SYMBOL_DAY, band.alias("band"), "close_date", "close_price")
        .agg(
            F.count("*").alias("strike_count"),
            F.sum(OPEN_INTEREST.puts).alias(OPEN_INTEREST.puts),
            F.sum(OPEN_INTEREST.calls).alias(OPEN_INTEREST.calls),
        )
        .withColumn("pcr_ratio", OPEN_INTEREST.ratio())
    )
