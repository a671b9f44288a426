"""Approximate quantiles and distinct counts. Sketches are merged map-side, so large groups do not cause skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.times import utc_day
from tapeloom.operators.days import aggregate_trailing_days
from tapeloom.operators.legs import (
    CONTRACT_KEY,
    filter_valid_contracts,
    filter_stock_options,
)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000

# 2^13 registers give distinct counts a standard error of about 1.2 percent.
HLL_LG_CONFIG_K = 13


def estimate_percentiles(
    df: DataFrame,
    key: str,
    value_column: str,
    percentiles: Sequence[int],
    count_name: str,
) -> DataFrame:
    """Return, per `key`, the non-null value count and an approximate `pNN` column for each of `percentiles`."""
    estimates = F.percentile_approx(
        value_column,
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    summary = (
        df.dropna(subset=[value_column])
        .groupBy(key)
        .agg(F.count("*").alias(count_name), estimates.alias("estimates"))
    )
    columns = [
        F.col("estimates")[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
    return summary.select(key, count_name, *columns)


def estimate_distinct_titles(headlines: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimate distinct titles per feed and received date, both for that day and over the trailing `window_days`."""
    daily_sketches = (
        headlines.filter(F.col("title").isNotNull())
        .groupBy("provider_rank", utc_day(F.col("received_at")).alias("received_date"))
        .agg(F.count("*").alias("row_count"), _hll_sketch("title").alias("sketch"))
        .withColumn("titles_day", F.hll_sketch_estimate("sketch"))
    )
    window_estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(
        f"titles_{window_days}d"
    )
    return aggregate_trailing_days(
        daily_sketches,
        ["provider_rank"],
        "received_date",
        window_days,
        ["row_count", "titles_day"],
        window_estimate,
    )


def estimate_traded_contracts(contracts: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the total volume and approximate distinct count of traded contracts per sector and week."""
    return (
        filter_valid_contracts(filter_stock_options(contracts))
        .filter(F.col("volume") > 0)
        .groupBy("symbol", F.trunc("trade_date", "week").alias("week_start"))
        .agg(
            F.sum("volume").alias("volume"), _hll_sketch(*CONTRACT_KEY).alias("sketch")
        )
        .join(listings.filter("has_options").select("symbol", "sector"), "symbol")
        .groupBy("sector", "week_start")
        .agg(
            F.sum("volume").alias("volume"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("contract_count"),
        )
    )


def _hll_sketch(*columns: str) -> Column:
    # Hash first to support multiple columns and to count empty strings, which the sketch would otherwise ignore.
    return F.hll_sketch_agg(F.xxhash64(*columns), HLL_LG_CONFIG_K)
