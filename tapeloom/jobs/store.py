"""Table definitions for a store folder."""

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from tapeloom.operators.bars import BAR_KEY
from tapeloom.operators.indicators import FEATURE_SCHEMA
from tapeloom.operators.legs import SYMBOL_DAY
from tapeloom.operators.pcr_signals import STRIKE_KEY
from tapeloom.sources.key_index import KeyIndex
from tapeloom.sources.table import Table, CompactionPolicy

BARS_SCHEMA = """
    symbol string, trade_date date,
    open_price double, high_price double, low_price double, close_price double, volume bigint"""

VALIDATED_DOWNLOADS_SCHEMA = (
    f"row_id bigint, run_date date, {BARS_SCHEMA}, status string"
)

STRIKES_SCHEMA = "symbol string, trade_date date, strike double, expiry_date date"

EXPIRY_TOTALS_SCHEMA = "symbol string, trade_date date, expiry_date date, put_contracts bigint, call_contracts double"

FRONT_TOTALS_SCHEMA = "symbol string, trade_date date, expiry_text string, put_contracts bigint, call_contracts bigint"

STRIKE_SIGNALS_SCHEMA = """
    pcr_ratio double, pcr_5day_avg double, pcr_deviation double, pcr_zscore double,
    pcr_spike_dip_signal string, pcr_flag string"""

TRADE_SIGNALS_SCHEMA = """
    pcr_ratio double, pcr_5day_avg double, pcr_vs_5day_avg double, pcr_deviation double, pcr_zscore double,
    pcr_spike_dip_signal string, pcr_flag string, label string"""


@dataclass(frozen=True)
class Store:
    """Catalog of the tables that jobs write under `folder`, with their names, schemas and keys."""

    spark: SparkSession
    folder: str

    def bars(self) -> Table:
        """OHLCV bars with vendor corrections applied."""
        return self._table("bars", BARS_SCHEMA, BAR_KEY)

    def bar_changes(self) -> Table:
        """Outcome of the latest upsert for each downloaded bar."""
        return self._table(
            "reports/bar_changes", f"{BARS_SCHEMA}, outcome string", BAR_KEY
        )

    def bar_versions(self) -> Table:
        """SCD Type 2 history of each bar, with the run dates between which each version was current."""
        schema = f"{BARS_SCHEMA}, version_no int, known_from date, known_until date"
        return self._table("bar_versions", schema, [*BAR_KEY, "version_no"])

    def imported_bars(self) -> Table:
        """Rows from the latest price file import, usable as the `history` input of the price jobs."""
        return self._table(
            "imported_bars", f"bar_id bigint, {BARS_SCHEMA}", ["symbol", "bar_id"]
        )

    def bar_file_accounts(self) -> Table:
        """Audit report for the latest import, with the status and line counts of each file."""
        schema = """
            path string, symbol string, status string, date_format string, line_count bigint, bar_count bigint,
            superseded_lines bigint, rejected_lines bigint, first_date date, last_date date, last_close double"""
        return self._table("reports/bar_files", schema, ["path"])

    def bar_features(self) -> Table:
        """Bars with all indicators and the `run_date` of their source download."""
        # By far the largest table. Zstandard stores its doubles in 20% less space than Snappy.
        return self._table(
            "bar_features",
            f"{FEATURE_SCHEMA}, run_date date",
            BAR_KEY,
            CompactionPolicy(compression="zstd"),
        )

    def feature_tails(self) -> Table:
        """Each symbol's latest bars and indicator state, if saved for the current version of the feature table."""
        return self.bar_features().tails(f"{BARS_SCHEMA}, memory array<double>")

    def bars_added(self) -> Table:
        """Number of bars added per symbol by the latest price run."""
        return self._table(
            "reports/bars_added", "symbol string, added_bars bigint", ["symbol"]
        )

    def accepted_downloads(self) -> Table:
        """Downloaded rows that passed validation."""
        return self._table("accepted_downloads", VALIDATED_DOWNLOADS_SCHEMA, ["row_id"])

    def download_verdicts(self) -> Table:
        """All streamed download rows with their validation status: accepted, or the rejection reason."""
        return self._table("download_verdicts", VALIDATED_DOWNLOADS_SCHEMA, ["row_id"])

    def strike_pcr(self) -> Table:
        """Open-interest ratios and signals per strike. `origin` is 'stored' for staged lines and 'new' for chains."""
        schema = f"{STRIKES_SCHEMA}, put_contracts bigint, call_contracts bigint, {STRIKE_SIGNALS_SCHEMA}, origin string"
        return self._table("strike_pcr", schema, STRIKE_KEY)

    def volume_pcr(self) -> Table:
        """Traded-volume put/call ratios and signals per strike."""
        schema = f"{STRIKES_SCHEMA}, put_volume bigint, call_volume bigint, {STRIKE_SIGNALS_SCHEMA}"
        return self._table("volume_pcr", schema, STRIKE_KEY)

    def expiry_pcr(self) -> Table:
        """Traded-volume put/call ratios and signals per expiry."""
        return self._table(
            "expiry_pcr",
            f"{EXPIRY_TOTALS_SCHEMA}, {TRADE_SIGNALS_SCHEMA}",
            [*SYMBOL_DAY, "expiry_date"],
        )

    def reported_ratios(self) -> Table:
        """Exact per-expiry ratios for all symbols in the daily reports, persisted to avoid extracting a report twice."""
        return self._table(
            "reported_ratios",
            f"{EXPIRY_TOTALS_SCHEMA}, pcr_ratio decimal(32,4)",
            ["trade_date"],
        )

    def report_series(self) -> Table:
        """All end-of-day report series received so far."""
        return self._table("report_series", "series string", ["series"])

    def missing_reports(self) -> Table:
        """End-of-day reports that were expected but missing in the latest backfill."""
        schema = "series string, missing_date date, last_stored date"
        return self._table(
            "reports/missing_reports", schema, ["series", "missing_date"]
        )

    def front_expiry_pcr(self) -> Table:
        """Daily front-expiry put/call ratios and signals. `origin` is 'adopted' or 'added'."""
        return self._table(
            "front_expiry_pcr",
            f"{FRONT_TOTALS_SCHEMA}, {TRADE_SIGNALS_SCHEMA}, origin string",
            SYMBOL_DAY,
        )

    def waiting_front_ratios(self) -> Table:
        """Deferred front-expiry ratios for symbols that have no history or are not listed as optionable."""
        return self._table(
            "waiting_front_ratios",
            f"{FRONT_TOTALS_SCHEMA}, pcr_ratio decimal(32,2)",
            SYMBOL_DAY,
        )

    def skipped_symbols(self) -> Table:
        """Symbols skipped by the latest front-expiry run because they have no history."""
        return self._table(
            "reports/skipped_symbols", "symbol string, skipped_days bigint", ["symbol"]
        )

    def news_sentiment(self) -> Table:
        """Deduplicated titles with their sentiment, its value before the last rescoring, and `origin` ('adopted' or 'added').

        Auto-compaction is disabled because a run with many duplicate titles scans each load that contains them.
        Pages are kept small because a run with only a few duplicates reads one page per title.
        """
        schema = """
            title string, run_at timestamp, news_date date, date_label string, sentiment double, origin string,
            digest binary, previous_sentiment double"""
        return self._table(
            "news_sentiment",
            schema,
            ["digest"],
            CompactionPolicy(loads=math.inf, page_rows=1000),
        )

    def news_index(self) -> KeyIndex:
        """Index of stored title digests."""
        return KeyIndex(self.news_sentiment())

    def symbol_sentiment(self) -> Table:
        """Headline counts and mean sentiment per symbol and day."""
        schema = """
            symbol string, news_date date, headline_count bigint, positive_count bigint, negative_count bigint,
            mean_sentiment double"""
        return self._table("symbol_sentiment", schema, ["symbol", "news_date"])

    def modelling_rows(self) -> Table:
        """Price, option and news features per symbol and trading day."""
        schema = """
            symbol string, trade_date date, close_price double, rsi double, rsi_flag int, macd_hist double,
            daily_return double, volatility_5 double, pcr_date date, pcr_ratio double,
            headline_count bigint, mean_sentiment double"""
        return self._table("modelling_rows", schema, BAR_KEY)

    def titles_added(self) -> Table:
        """Number of titles added from each run loaded by the latest news job."""
        return self._table(
            "reports/titles_added", "run_at timestamp, added_titles bigint", ["run_at"]
        )

    def rejected_downloads(self) -> Table:
        """Downloaded rows that failed validation; `status` holds the reason."""
        return self._table(
            "quarantine/downloads", VALIDATED_DOWNLOADS_SCHEMA, ["row_id"]
        )

    def undated_bars(self) -> Table:
        """Raw bar history rows with a null `trade_date`."""
        return self._table(
            "quarantine/bar_history",
            f"bar_id bigint, {BARS_SCHEMA}, reason string",
            ["bar_id"],
        )

    def failed_responses(self) -> Table:
        """Option and news responses that produced no records, with the payload and failure reason."""
        schema = """
            source_table string, response_id bigint, run_date date, requested string, reason string, payload string"""
        return self._table(
            "quarantine/responses", schema, ["source_table", "response_id"]
        )

    def skipped_archives(self) -> Table:
        """End-of-day files that could not be processed."""
        return self._table(
            "quarantine/archives",
            "file_name string, reason string",
            ["file_name", "reason"],
        )

    def skipped_bar_files(self) -> Table:
        """Price files skipped by the latest import; `status` holds the reason."""
        return self._table(
            "quarantine/bar_files",
            "path string, symbol string, status string",
            ["path"],
        )

    def rejected_bar_lines(self) -> Table:
        """Lines with unparseable dates in the latest import, from files that also contain valid dates."""
        return self._table(
            "quarantine/bar_lines",
            f"path string, bar_id bigint, date_text string, {BARS_SCHEMA}",
            ["bar_id"],
        )

    def staging_folder(self) -> str:
        """Return a unique path for one run's staged files."""
        return f"{self.folder}/staging/{uuid.uuid4().hex}"

    def _table(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        compaction: CompactionPolicy = CompactionPolicy(),
    ) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, keys, compaction)
