"""Option chain jobs that build put/call ratio (PCR) history per strike and for the front expiry."""

import threading
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.jobs.backlog import Backlog
from tapeloom.jobs.front_expiry import (
    FRONT_VALUE_COLUMNS,
    HistoryBootstrap,
    load_eligible_ratios,
    insert_ratios,
)
from tapeloom.jobs.ledger import LoadLedger, reset_ledger, compute_data_version
from tapeloom.jobs.store import Store
from tapeloom.operators.legs import (
    SYMBOL_DAY,
    TRADED_VOLUME,
    filter_optionable,
    optionable_symbols,
)
from tapeloom.operators.loads import is_append_only
from tapeloom.operators.merge import keep_first
from tapeloom.operators.pcr import (
    front_expiry_ratios,
    snapshot_ratios,
    strike_ratios,
    with_first_expiry,
)
from tapeloom.operators.pcr_signals import (
    incremental_strike_signals,
    strike_lookback_rows,
    with_strike_signals,
)
from tapeloom.sources.inputs import InputSource
from tapeloom.sources.option_chains import (
    explode_legs,
    get_failed_chains,
    parse_chains,
    stage_legs,
)
from tapeloom.sources.table import Table
from tapeloom.workspace import alongside, cached

STRIKE_TAILS_SCHEMA = "symbol string, trade_date date, strike double, pcr_ratio double"

ParseFn = Callable[[DataFrame], DataFrame]


@contextmanager
def shared_parsing() -> Iterator[ParseFn]:
    """Yield a memoized `parse_chains`. Within the context, jobs with equivalent input plans share a cached result."""
    cache_entries, lock = [], threading.Lock()

    def parse(responses: DataFrame) -> DataFrame:
        with lock:
            for seen_responses, chains in cache_entries:
                if seen_responses.sameSemantics(responses):
                    return chains
            chains = stack.enter_context(cached(parse_chains(responses)))
            cache_entries.append((responses, chains))
            return chains

    with ExitStack() as stack:
        yield parse


def refresh_strike_history(
    responses: InputSource,
    listings: DataFrame,
    store: Store,
    stage: bool = True,
    parse: ParseFn | None = None,
) -> DataFrame:
    """Run `add_strike_snapshots` on the `responses` for pending runs and newly listed symbols."""

    def load(pending_responses: DataFrame) -> DataFrame:
        return add_strike_snapshots(pending_responses, listings, store, stage, parse)

    return _load_pending(store.strike_pcr(), responses, listings, load)


def add_strike_snapshots(
    responses: DataFrame,
    listings: DataFrame,
    store: Store,
    stage: bool,
    parse: ParseFn | None = None,
) -> DataFrame:
    """Insert per-strike open-interest ratios with their signals, and return the inserted rows.

    If `stage` is set, the legs are also staged as CSV files that remain in the store for other tools to read.
    Concurrent jobs can share parsed chains by passing the function from `shared_parsing` as `parse`.
    """
    with (
        cached((parse or parse_chains)(responses)) as chains,
        alongside(
            store.spark,
            lambda: store.failed_responses().insert_strays(get_failed_chains(chains)),
        ),
    ):
        legs = (
            stage_legs(explode_legs(chains), store.staging_folder())
            if stage
            else explode_legs(chains)
        )
        ratios = filter_optionable(snapshot_ratios(legs), listings)
        return insert_strike_ratios(
            store.strike_pcr(), ratios.withColumn("origin", F.lit("new"))
        )


def refresh_volume_history(
    responses: InputSource,
    listings: DataFrame,
    store: Store,
    parse: ParseFn | None = None,
) -> DataFrame:
    """Insert per-strike volume ratios from responses with both calls and puts, and return the inserted rows."""

    def load(pending_responses: DataFrame) -> DataFrame:
        chains = filter_optionable(
            (parse or parse_chains)(pending_responses), listings
        ).withColumn("symbol", F.upper("symbol"))
        ratios = snapshot_ratios(explode_legs(chains), TRADED_VOLUME, two_sided=True)
        return insert_strike_ratios(store.volume_pcr(), ratios)

    return _load_pending(store.volume_pcr(), responses, listings, load)


def insert_strike_ratios(history: Table, ratios: DataFrame) -> DataFrame:
    """Insert new per-strike `ratios`, using `history` as lookback for the signal windows. Existing keys are skipped."""
    with cached(ratios):
        lookback, new_ratios = _get_lookback_and_new_ratios(history, ratios)
        written = history.append(incremental_strike_signals(lookback, new_ratios))
    if history.exists() and not history.tails(STRIKE_TAILS_SCHEMA).exists():
        history.tails(STRIKE_TAILS_SCHEMA).replace(
            strike_lookback_rows(lookback.union(written.select(*lookback.columns)))
        )
    return written


def _load_pending(
    history: Table, responses: InputSource, listings: DataFrame, load_fn: Callable
) -> DataFrame:
    ledger = LoadLedger(history, responses, F.col("run_date"), "response_id")
    backlog = Backlog(history, ledger, optionable_symbols(listings))
    symbol = F.col("symbol")
    with alongside(history.spark, lambda: backlog.hold_pending(symbol)):
        written = (
            load_fn(backlog.rows_to_load(symbol))
            if backlog.has_work()
            else history.empty()
        )
    backlog.release()
    ledger.finish()
    return written


def _get_lookback_and_new_ratios(
    history: Table, ratios: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the lookback rows for the signal windows and the `ratios` not yet in `history`.

    Skips the history scan if each symbol's ratios come after the tail saved by the previous run.
    """
    tails = history.tails(STRIKE_TAILS_SCHEMA)
    if tails.exists() and is_append_only(ratios, tails.read()):
        return tails.read(), ratios
    return history.read().select(*tails.schema.names), history.unseen(ratios)


def insert_staged_history(lines: DataFrame, listings: DataFrame, store: Store) -> None:
    """Insert open-interest history from staged option lines, skipping existing keys."""
    ratios = with_first_expiry(
        with_strike_signals(strike_ratios(lines, listings)), lines
    )
    store.strike_pcr().insert_new(ratios.withColumn("origin", F.lit("stored")))


def refresh_front_expiry(
    responses: InputSource,
    listings: DataFrame,
    store: Store,
    may_found: bool = True,
    founding_day: date | None = None,
) -> None:
    """Insert one front-expiry ratio per symbol and new date, for listed symbols that already have history.

    If `may_found` is set, an empty history is bootstrapped from the earliest run, even if that run yields no rows.
    If an earlier run arrives late, it becomes the bootstrap run, and symbols with no ratio in it move back to the
    waiting table. Pass `founding_day` to pin the bootstrap date permanently.
    """
    history = store.front_expiry_pcr()
    waiting_table = store.waiting_front_ratios()
    ledger = LoadLedger(history, responses, F.col("run_date"), "response_id")
    bootstrap = HistoryBootstrap(
        history, ledger.landed_days if may_found else (), founding_day
    )
    eligibility_version = (
        f"{bootstrap.day} {compute_data_version(optionable_symbols(listings))}"
    )
    needs_recheck = (
        ledger.has_changed("admission", eligibility_version)
        or bootstrap.day in ledger.pending_days
    )
    if ledger.pending_days:
        with cached(
            front_expiry_ratios(explode_legs(parse_chains(ledger.pending())))
        ) as ratios:
            load_eligible_ratios(ratios, listings, bootstrap, needs_recheck, store)
    elif bootstrap.has_moved or (needs_recheck and waiting_table.exists()):
        load_eligible_ratios(
            waiting_table.empty(), listings, bootstrap, needs_recheck, store
        )
    bootstrap.save()
    ledger.finish()


def import_front_expiry_history(ratios: DataFrame, store: Store) -> None:
    """Import external front-expiry `ratios`, skipping existing keys and dropping rows with a null key.

    Use this to onboard a symbol after the bootstrap date. The next refresh loads its ratios from the waiting table.
    """
    history = store.front_expiry_pcr()
    valid_ratios = ratios.select(*SYMBOL_DAY, *FRONT_VALUE_COLUMNS).dropna(
        subset=SYMBOL_DAY
    )
    with cached(
        history.unseen(keep_first(valid_ratios, SYMBOL_DAY, FRONT_VALUE_COLUMNS))
    ) as new_ratios:
        if not new_ratios.isEmpty():
            reset_ledger(history)
            insert_ratios(history, new_ratios, "adopted")
