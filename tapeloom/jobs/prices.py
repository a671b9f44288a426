"""Price jobs: importing files, ingesting downloads, the daily feature refresh and vendor corrections."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.tickers import symbol_of
from tapeloom.jobs.backlog import Backlog
from tapeloom.jobs.ledger import LoadLedger
from tapeloom.jobs.store import Store
from tapeloom.operators.bars import (
    BAR_COLUMNS,
    BAR_KEY,
    clean_downloaded_bars,
    stored_bars,
)
from tapeloom.operators.bloom import bloom_prefilter
from tapeloom.operators.indicators import (
    finalize_features,
    scan_incremental,
    with_all_features,
    with_features_and_state,
)
from tapeloom.operators.loads import (
    accepted,
    bar_changes,
    extend_series,
    build_fetch_plan,
    upsert_series,
    rejected_downloads,
)
from tapeloom.operators.versions import initial_versions, compute_version_changes
from tapeloom.session import SMALL_FILE_SETTINGS, using_defaults
from tapeloom.sources.bar_files import (
    IMPORTED,
    ISO_DATES,
    file_accounts,
    file_lines,
    judge_bar_files,
)
from tapeloom.sources.inputs import InputSource, LandingTable, rows_of
from tapeloom.sources.table import Table
from tapeloom.sources.vendor_bars import validate_downloads
from tapeloom.workspace import alongside, cached, materialize


def import_files(
    folder: str, store: Store, date_formats: Sequence[str] = ISO_DATES
) -> None:
    """Import lines with a valid date from the price files under `folder`, recording skipped files and rejected lines."""
    with using_defaults(store.spark, SMALL_FILE_SETTINGS):
        files = materialize(
            judge_bar_files(store.spark, folder, date_formats), "bar-files"
        )
    is_imported = F.col("status") == IMPORTED
    has_date = F.col("trade_date").isNotNull()
    lines = file_lines(files.filter(is_imported))
    with alongside(
        store.spark,
        lambda: store.skipped_bar_files().replace(
            files.filter(~is_imported).hint("rebalance")
        ),
        lambda: store.rejected_bar_lines().replace(
            lines.filter(~has_date).hint("rebalance")
        ),
        lambda: store.bar_file_accounts().replace(
            file_accounts(files).hint("rebalance")
        ),
    ):
        store.imported_bars().replace(lines.filter(has_date))


def ingest_downloads(downloads: InputSource, listings: DataFrame, store: Store) -> None:
    """Store downloaded rows that pass validation, and quarantine the rest with a rejection reason.

    Only pending runs and earlier downloads for newly listed symbols are validated.
    """
    table = store.accepted_downloads()

    def load(validated: DataFrame) -> None:
        table.insert_new(accepted(validated).distinct())
        store.rejected_downloads().insert_new(rejected_downloads(validated))

    _load_pending(table, _create_run_ledger(table, downloads), listings, load)


def read_validated_downloads(store: Store) -> DataFrame:
    """Return each ingested row once. A row accepted after its symbol was listed no longer counts as rejected."""
    accepted_rows = store.accepted_downloads().read()
    return accepted_rows.unionByName(
        store.rejected_downloads().read().join(accepted_rows, "row_id", "left_anti")
    )


def refresh_features(
    history: InputSource, downloads: InputSource, listings: DataFrame, store: Store
) -> None:
    """Append downloaded bars after each symbol's last stored date, with all indicators and signals.

    Only pending runs and earlier downloads for newly listed symbols are validated. Symbols missing from the feature
    table are backfilled from the raw `history`; a `LandingTable` is rescanned only when its files have changed.
    All other symbols are updated incrementally from the feature table.
    """
    features = store.bar_features()
    symbol = symbol_of(F.col("ticker"))
    ledger = _create_run_ledger(features, downloads)
    backlog = Backlog(features, ledger, listings)
    history_changed = _has_history_changed(history, ledger)
    validated = validate_downloads(backlog.rows_to_load(symbol), listings)
    downloaded = clean_downloaded_bars(accepted(validated))
    quarantine = store.rejected_downloads()
    with alongside(
        store.spark,
        lambda: quarantine.insert_new(rejected_downloads(validated)),
        lambda: backlog.hold_pending(symbol),
    ):
        if not features.exists():
            written = bootstrap_features(rows_of(history), downloaded, store)
        else:
            if history_changed:
                backfill_new_symbols(rows_of(history), store)
            written = (
                append_features(downloaded, store)
                if backlog.has_work()
                else features.empty()
            )
        store.bars_added().replace(
            written.groupBy("symbol").agg(F.count("run_date").alias("added_bars"))
        )
    backlog.release()
    ledger.finish()


def load_runs_sequentially(
    history: DataFrame, downloads: DataFrame, listings: DataFrame, store: Store
) -> list[date]:
    """Load runs in date order, building each fetch plan from the current table state, and return all run dates.

    Runs before the latest one that added a bar are treated as complete and skipped.
    """
    run_dates = sorted(
        run_date for (run_date,) in downloads.select("run_date").distinct().collect()
    )
    with cached(accepted(validate_downloads(downloads, listings))) as accepted_rows:
        if store.bar_features().exists():
            backfill_new_symbols(history, store)
        else:
            bootstrap_features(
                history, clean_downloaded_bars(accepted_rows.limit(0)), store
            )
        last_loaded_date = (
            store.bar_features().read().agg(F.max("run_date")).first()[0] or date.min
        )
        for run_date in (
            run_date for run_date in run_dates if run_date >= last_loaded_date
        ):
            plan = build_fetch_plan(
                load_series_tails(store), listings, run_date
            ).select("symbol", "fetch_from")
            fetched = clean_downloaded_bars(
                accepted_rows.filter(F.col("run_date") == run_date)
            ).join(plan, "symbol")
            in_fetch_range = F.col("fetch_from").isNull() | (
                F.col("trade_date") >= F.col("fetch_from")
            )
            append_features(fetched.filter(in_fetch_range).drop("fetch_from"), store)
    return run_dates


def bootstrap_features(
    history: DataFrame, downloaded: DataFrame, store: Store
) -> DataFrame:
    """Write the feature table's initial load from the raw `history` and any later `downloaded` bars."""
    features = with_features_and_state(extend_series(stored_bars(history), downloaded))
    # The scan output is already sorted by key. The rows are now ten times wider, so sorting again would spill to disk.
    table = (
        store.bar_features()
        .with_columns("is_tail boolean, memory array<double>")
        .presorted()
    )
    with alongside(store.spark, lambda: _quarantine_undated(history, store)):
        written = table.replace(features)
    # Read the tails back from the written load to avoid caching the full history or scanning it twice.
    store.feature_tails().replace(written.filter("is_tail"))
    return written


def backfill_new_symbols(history: DataFrame, store: Store) -> None:
    """Backfill symbols missing from the feature table using the raw `history`."""
    new_bars = _get_new_symbol_history(load_series_tails(store), history)
    if new_bars or not store.undated_bars().exists():
        _quarantine_undated(history, store)
    if new_bars:
        append_features(
            new_bars.withColumn("run_date", F.lit(None).cast("date")), store
        )


def append_features(downloaded: DataFrame, store: Store) -> DataFrame:
    """Append features for `downloaded` bars newer than the stored ones. Later bars never affect earlier rows."""
    with cached(
        scan_incremental(extend_series(load_series_tails(store), downloaded))
    ) as scanned:
        written = store.bar_features().append(finalize_features(scanned))
        if not store.feature_tails().exists():
            store.feature_tails().replace(scanned.filter("is_tail"))
    return written


def load_series_tails(store: Store) -> DataFrame:
    """Return the stored bars needed to compute each symbol's features incrementally.

    Normally these are the tails saved by the previous run, so the cost is independent of history length. After a
    restatement, compaction or interrupted run there are no tails, and the next run falls back to a full scan.
    """
    tails = store.feature_tails()
    if tails.exists():
        return tails.read()
    return (
        store.bar_features()
        .read()
        .select(*BAR_COLUMNS, F.lit(None).cast("array<double>").alias("memory"))
    )


def apply_corrections(
    history: DataFrame, downloads: DataFrame, listings: DataFrame, store: Store
) -> None:
    """Upsert all downloads into the OHLCV bar table, regardless of age, to apply revisions and fill gaps."""
    bars = store.bars()
    if new_bars := _get_new_symbol_history(bars.read(), history):
        bars.append(new_bars)
    downloaded = clean_downloaded_bars(
        accepted(validate_downloads(downloads, listings))
    )
    changes = store.bar_changes().replace(
        bar_changes(bars.around(downloaded), downloaded)
    )
    bars.upsert(changes.filter(F.col("outcome") != "unchanged"))


def restate_features(
    downloads: DataFrame, listings: DataFrame, store: Store
) -> DataFrame:
    """Upsert revised and late-arriving bars into the feature table, and return the rewritten rows.

    A corrected bar affects all later indicators for its symbol. Earlier rows and other symbols are unchanged.
    """
    features = store.bar_features()
    with cached(
        clean_downloaded_bars(accepted(validate_downloads(downloads, listings)))
    ) as downloaded:
        # Range pruning is not enough: a single full-history download widens the key ranges to the whole table.
        outcomes = bar_changes(
            bloom_prefilter(features.around(downloaded), downloaded, BAR_KEY),
            downloaded,
        )
        changes = materialize(
            outcomes.filter(F.col("outcome") != "unchanged").drop("outcome"),
            "changed-bars",
        )
    series = upsert_series(
        bloom_prefilter(features.read(missing_ok=False), changes, ["symbol"]), changes
    )
    return features.upsert(with_all_features(series).filter("is_stale"))


def record_bar_versions(
    history: InputSource, downloads: InputSource, listings: DataFrame, store: Store
) -> None:
    """Record every version of each bar (SCD Type 2). Runs must arrive complete and in order, and may be replayed.

    A single load closes superseded versions and inserts new ones, so an interruption leaves no gaps or overlaps.
    Completed runs are skipped, and only stored versions around the downloaded dates are read.
    """
    versions = store.bar_versions()
    ledger = _create_run_ledger(versions, downloads)
    ledger.reopen_later_days()
    if _has_history_changed(history, ledger) and (
        new_bars := _get_new_symbol_history(versions.read(), rows_of(history))
    ):
        versions.append(initial_versions(new_bars))

    def load(validated: DataFrame) -> None:
        versions.upsert(
            compute_version_changes(
                versions.around(accepted(validated)), accepted(validated)
            )
        )

    _load_pending(versions, ledger, listings, load)


def _create_run_ledger(table: Table, downloads: InputSource) -> LoadLedger:
    return LoadLedger(table, downloads, F.col("run_date"), "row_id")


def _has_history_changed(history: InputSource, ledger: LoadLedger) -> bool:
    return not isinstance(history, LandingTable) or ledger.has_changed(
        "history", history.version()
    )


def _load_pending(
    table: Table,
    ledger: LoadLedger,
    listings: DataFrame,
    load_fn: Callable[[DataFrame], None],
) -> None:
    """Call `load_fn` on the validated downloads for pending runs and newly listed symbols, then mark them processed."""
    backlog = Backlog(table, ledger, listings)
    symbol = symbol_of(F.col("ticker"))
    with alongside(table.spark, lambda: backlog.hold_pending(symbol)):
        if backlog.has_work():
            load_fn(validate_downloads(backlog.rows_to_load(symbol), listings))
    backlog.release()
    ledger.finish()


def _get_new_symbol_history(
    existing: DataFrame, history: DataFrame
) -> DataFrame | None:
    """Return cleaned `history` bars for symbols not in `existing`. If there are none, return None without reading prices."""
    dated_bars = history.filter(F.col("trade_date").isNotNull())
    new_symbols = (
        dated_bars.select("symbol")
        .distinct()
        .join(existing.select("symbol").distinct(), "symbol", "left_anti")
    )
    return (
        None
        if new_symbols.isEmpty()
        else stored_bars(history).join(new_symbols, "symbol", "left_semi")
    )


def _quarantine_undated(history: DataFrame, store: Store) -> None:
    undated_bars = history.filter(F.col("trade_date").isNull())
    store.undated_bars().insert_strays(
        undated_bars.withColumn("reason", F.lit("undated"))
    )
