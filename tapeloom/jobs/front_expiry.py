"""Front-expiry history, restricted to symbols that had a ratio on the bootstrap date or were imported.

The bootstrap date is persisted separately, so it applies even if that date produced no rows. Ratios that cannot be
loaded, because their symbol has no history or is not optionable, go to a pending table and are retried whenever a
symbol may have become eligible. The same responses therefore produce the same history, regardless of how they are
batched into runs or the order of those runs.

Each run saves the latest ratios per symbol. These tail rows identify the member symbols and provide the lookback for
the next day's windows, so the history itself is read only for late-arriving dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.windows import so_far, symbol_date_window
from tapeloom.jobs.ledger import StateRecord
from tapeloom.jobs.store import FRONT_TOTALS_SCHEMA, Store
from tapeloom.operators.legs import SYMBOL_DAY, filter_optionable, optionable_symbols
from tapeloom.operators.loads import is_append_only
from tapeloom.operators.merge import tail_rows
from tapeloom.operators.pcr_signals import WINDOW_SIZE, with_front_signals
from tapeloom.sources.table import Table
from tapeloom.workspace import alongside

FRONT_VALUE_COLUMNS = ["expiry_text", "put_contracts", "call_contracts", "pcr_ratio"]
FRONT_TAILS_SCHEMA = f"{FRONT_TOTALS_SCHEMA}, pcr_ratio decimal(32,2), origin string"


class HistoryBootstrap:
    """Tracks the bootstrap date (`day`) of a `history`: the `pinned` date, or else the earliest date ever landed.

    A history initialized from imported rows has no bootstrap date unless one is pinned.
    """

    def __init__(
        self,
        history: Table,
        landed_days: Sequence[date | None] = (),
        pinned: date | None = None,
    ):
        self._record = StateRecord(history, "founding")
        self._recorded = self._record.read()
        saved_day = (
            date.fromisoformat(self._recorded["day"]) if self._recorded else None
        )
        self._is_pinned = bool(pinned or self._recorded.get("pinned"))
        is_fixed = self._is_pinned or (not saved_day and history.exists())
        self.day = (
            (pinned or saved_day)
            if is_fixed
            else min(filter(None, [saved_day, *landed_days]), default=None)
        )
        self.has_moved = saved_day not in (None, self.day)

    def save(self) -> None:
        """Persist the bootstrap date. Must be called before any rows for that date are written."""
        if (
            self.day
            and (state := {"day": self.day.isoformat(), "pinned": self._is_pinned})
            != self._recorded
        ):
            self._record.write(state)
            self._recorded = state


def load_eligible_ratios(
    ratios: DataFrame,
    listings: DataFrame,
    bootstrap: HistoryBootstrap,
    retry_pending: bool,
    store: Store,
) -> None:
    """Insert `ratios` for eligible symbols and save the rest as pending. Stored ratios are never overwritten.

    With `retry_pending`, pending ratios are also re-evaluated and take precedence over incoming ones.
    """
    history = store.front_expiry_pcr()
    pending = store.waiting_front_ratios()
    is_bootstrap_day = F.col("trade_date") == F.lit(bootstrap.day).cast("date")
    ratios = ratios.to(pending.schema)
    if bootstrap.has_moved:
        _move_ineligible_to_pending(
            ratios.union(pending.read())
            .union(history.read().to(pending.schema))
            .filter(is_bootstrap_day),
            store,
        )
    bootstrap.save()
    if retry_pending := retry_pending and pending.exists():
        ratios = pending.read().unionByName(pending.unseen(ratios))
    candidates = history.unseen(ratios)
    members = (
        _load_series_tails(history)
        .select("symbol")
        .union(candidates.filter(is_bootstrap_day).select("symbol"))
        .distinct()
    )
    eligible_symbols = filter_optionable(members, listings)
    deferred = candidates.join(eligible_symbols, "symbol", "left_anti")
    skipped = (
        filter_optionable(deferred, listings)
        .groupBy("symbol")
        .agg(F.count("*").alias("skipped_days"))
    )
    with alongside(
        store.spark,
        lambda: pending.insert_new(deferred),
        lambda: store.skipped_symbols().replace(skipped),
    ):
        insert_ratios(
            history, candidates.join(eligible_symbols, "symbol", "left_semi"), "added"
        )
    if retry_pending:
        pending.replace(deferred)


def insert_ratios(history: Table, new_ratios: DataFrame, origin: str) -> DataFrame:
    """Insert `new_ratios` with their signals, using `history` for the window lookback."""
    new_ratios = _select_base_ratios(
        new_ratios.withColumn("origin", F.lit(origin)), is_new=True
    )
    tails = _load_series_tails(history)
    if not history.exists() or is_append_only(new_ratios, tails):
        written = history.append(
            with_front_signals(new_ratios.union(tails)).filter("is_new")
        )
        latest = tails.union(_select_base_ratios(written))
    else:
        written = history.upsert(
            _recompute_affected_signals(new_ratios, _select_base_ratios(history.read()))
        )
        latest = tails.union(_select_base_ratios(written)).distinct()
    if history.exists() and not history.tails(FRONT_TAILS_SCHEMA).exists():
        history.tails(FRONT_TAILS_SCHEMA).replace(_select_tail_rows(latest))
    return written


def get_eligibility_status(listings: DataFrame, store: Store) -> DataFrame:
    """Return stored and pending day counts and `status` ('member', 'no_history', 'unlisted') per symbol with ratios."""
    history = store.front_expiry_pcr()
    stored, pending = (
        table.read().select(*SYMBOL_DAY, F.lit(table is history).alias("is_stored"))
        for table in (history, store.waiting_front_ratios())
    )
    counts = stored.union(pending).groupBy("symbol")
    counts = counts.agg(
        F.count_if("is_stored").alias("stored_days"),
        F.count_if(~F.col("is_stored")).alias("waiting_days"),
        F.min("trade_date").alias("first_date"),
    )
    status = F.when(F.col("listed").isNull(), "unlisted").when(
        F.col("stored_days") == 0, "no_history"
    )
    return counts.join(
        optionable_symbols(listings).withColumn("listed", F.lit(True)), "symbol", "left"
    ).select(
        "symbol",
        status.otherwise("member").alias("status"),
        F.lit(HistoryBootstrap(history).day).cast("date").alias("founding_date"),
        *counts.columns[1:],
    )


def _load_series_tails(history: Table) -> DataFrame:
    """Load the latest ratios for each member symbol.

    No saved tails exist after an interruption, symbol removal or compaction, so one run scans the full history.
    """
    saved_tails = history.tails(FRONT_TAILS_SCHEMA)
    return (
        _select_base_ratios(saved_tails.read())
        if saved_tails.exists()
        else _select_tail_rows(_select_base_ratios(history.read()))
    )


def _select_tail_rows(ratios: DataFrame) -> DataFrame:
    return tail_rows(ratios, ["symbol"], ["trade_date"], WINDOW_SIZE - 1)


def _select_base_ratios(df: DataFrame, is_new: bool = False) -> DataFrame:
    decimal_ratio = F.col("pcr_ratio").try_cast("decimal(32,2)").alias("pcr_ratio")
    return df.select(
        *SYMBOL_DAY,
        *FRONT_VALUE_COLUMNS[:-1],
        decimal_ratio,
        "origin",
        F.lit(is_new).alias("is_new"),
    )


def _recompute_affected_signals(new_ratios: DataFrame, stored: DataFrame) -> DataFrame:
    """Compute signals for `new_ratios` and for later `stored` rows, whose windows are shifted by late-arriving data."""
    is_earlier = F.col("trade_date") < new_ratios.agg(F.min("trade_date")).scalar()
    merged = with_front_signals(
        new_ratios.union(stored.filter(~is_earlier)).union(
            _select_tail_rows(stored.filter(is_earlier))
        )
    )
    return merged.withColumn(
        "changed", F.bool_or("is_new").over(so_far(symbol_date_window()))
    ).filter("changed")


def _move_ineligible_to_pending(bootstrap_ratios: DataFrame, store: Store) -> None:
    """Move rows to the pending table if their symbol was eligible only under the previous bootstrap date."""
    history = store.front_expiry_pcr()
    stored = history.read()
    retained_symbols = bootstrap_ratios.select("symbol").union(
        stored.filter(F.col("origin") == "adopted").select("symbol")
    )
    ineligible = stored.join(retained_symbols, "symbol", "left_anti")
    if not ineligible.isEmpty():
        store.waiting_front_ratios().insert_new(ineligible)
        history.replace(stored.join(retained_symbols, "symbol", "left_semi"))
