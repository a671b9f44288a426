"""Open interest analytics: distribution across strikes, max pain and day-over-day changes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import sum_where
from tapeloom.functions.windows import symbol_date_window
from tapeloom.operators.legs import (
    CALL,
    OPEN_INTEREST,
    PUT,
    SYMBOL_DAY,
    Measure,
    filter_valid_contracts,
    join_on_symbol_day,
    filter_optionable,
    aggregate_legs,
    filter_stock_options,
    with_strike,
)
from tapeloom.operators.long_series import with_running_totals
from tapeloom.operators.merge import top_rows
from tapeloom.session import target_partition_count
from tapeloom.workspace import materialize_with_count

SIDE_KEY = [*SYMBOL_DAY, "option_type"]


def top_open_interest_strikes(
    staged_df: DataFrame, listings: DataFrame, n: int = 3
) -> DataFrame:
    """Return the top `n` strikes by open interest per symbol, day and side, with their share of the side's total."""
    strike_totals = aggregate_legs(
        with_strike(filter_stock_options(staged_df)),
        listings,
        ["strike"],
        *OPEN_INTEREST.totals(),
    )
    oi_by_side = F.create_map(
        F.lit(CALL), OPEN_INTEREST.calls, F.lit(PUT), OPEN_INTEREST.puts
    )
    unpivoted_df = strike_totals.select(
        *SYMBOL_DAY,
        "strike",
        F.explode(oi_by_side).alias("option_type", "open_interest"),
    )
    open_strikes = unpivoted_df.filter(F.col("open_interest") > 0)
    side_totals = open_strikes.groupBy(*SIDE_KEY).agg(
        F.sum("open_interest").alias("side_interest")
    )
    top_strikes = top_rows(
        open_strikes, SIDE_KEY, [F.desc("open_interest"), "strike"], n, "wall_rank"
    )
    share = F.col("open_interest") / F.col("side_interest")
    return top_strikes.join(side_totals, SIDE_KEY).select(
        *SIDE_KEY, "wall_rank", "strike", "open_interest", share.alias("interest_share")
    )


def max_pain(staged_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the settlement strike that minimizes the payout to option holders, per symbol, day and expiry.

    The payout at each strike is derived from running totals of open interest and of open interest times strike,
    so the cost is linear in the number of strikes.
    """
    chain_key = [*SYMBOL_DAY, "expiry_date"]
    strike = F.col("strike")
    puts = F.col(OPEN_INTEREST.puts)
    calls = F.col(OPEN_INTEREST.calls)
    legs = filter_valid_contracts(filter_stock_options(staged_df))
    strike_totals = aggregate_legs(
        legs, listings, ["expiry_date", "strike"], *OPEN_INTEREST.totals()
    )
    amounts = {
        "calls": calls,
        "puts": puts,
        "call_value": calls * strike,
        "put_value": puts * strike,
    }
    running_totals = with_running_totals(
        strike_totals.withColumns(amounts), chain_key, ["strike"], list(amounts)
    )
    call_payout = strike * F.col("calls_so_far") - F.col("call_value_so_far")
    puts_above = F.col("puts_total") - F.col("puts_so_far")
    put_payout = (
        F.col("put_value_total") - F.col("put_value_so_far") - strike * puts_above
    )
    candidate = F.struct(
        F.round(call_payout + put_payout, 2).alias("payout"),
        strike.alias("max_pain_strike"),
    )
    min_payouts = running_totals.groupBy(*chain_key).agg(
        F.count("*").alias("strike_count"), F.min(candidate).alias("least")
    )
    return min_payouts.select(
        *chain_key, "strike_count", "least.max_pain_strike", "least.payout"
    )


def open_interest_changes(staged_df: DataFrame, listings: DataFrame) -> DataFrame:
    """Split each side's change since the symbol's previous snapshot into positions built, unwound and expired.

    Each contract's open interest is added on its own date and subtracted on the next snapshot date. Summing per
    contract and date then gives the change, including for contracts present in only one of the two snapshots.
    """
    contract_cols = ["strike", "expiry_date"]
    totals = aggregate_legs(
        filter_valid_contracts(filter_stock_options(staged_df)),
        None,
        contract_cols,
        *Measure("open_interest", PUT, CALL).totals(),
    )
    contracts, row_count = materialize_with_count(totals, "contracts")
    snapshots = filter_optionable(
        contracts.select(*SYMBOL_DAY).distinct(), listings
    ).withColumns(
        {
            "previous_date": F.lag("trade_date").over(symbol_date_window()),
            "next_date": F.lead("trade_date").over(symbol_date_window()),
        }
    )
    period_key = [*SYMBOL_DAY, "previous_date"]
    positive_entry = F.struct("trade_date", "previous_date", F.lit(1).alias("sign"))
    negative_entry = F.struct(
        F.col("next_date").alias("trade_date"),
        F.col("trade_date").alias("previous_date"),
        F.lit(-1).alias("sign"),
    )
    # Repartition first: groups have at most two rows, so map-side aggregation would only waste the join task's memory.
    return (
        join_on_symbol_day(contracts, snapshots)
        .select(
            "symbol",
            *contract_cols,
            PUT,
            CALL,
            F.inline(F.array(positive_entry, negative_entry)),
        )
        .dropna(subset=period_key)
        .repartition(
            target_partition_count(staged_df.sparkSession, 2 * row_count),
            *period_key,
            *contract_cols,
        )
        .groupBy(*period_key, *contract_cols)
        .agg(*_contract_change(CALL), *_contract_change(PUT))
        .groupBy(*period_key)
        .agg(F.array(_side_change(CALL), _side_change(PUT)).alias("sides"))
        .select(*period_key, F.inline("sides"))
        .select(
            *SIDE_KEY, "previous_date", "open_interest", "built", "unwound", "expired"
        )
    )


def _contract_change(side: str) -> list[Column]:
    open_interest, sign = F.col(side), F.col("sign")
    return [
        sum_where(sign > 0, open_interest).alias(f"{side}_interest"),
        F.sum(sign * open_interest).alias(f"{side}_rise"),
    ]


def _side_change(side: str) -> Column:
    oi_change = F.col(f"{side}_rise")
    is_expired = F.col("expiry_date") < F.col("trade_date")
    return F.struct(
        F.lit(side).alias("option_type"),
        F.sum(f"{side}_interest").alias("open_interest"),
        sum_where(oi_change > 0, oi_change).alias("built"),
        sum_where((oi_change < 0) & ~is_expired, -oi_change).alias("unwound"),
        sum_where((oi_change < 0) & is_expired, -oi_change).alias("expired"),
    )
