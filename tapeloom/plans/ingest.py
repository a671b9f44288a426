"""Queries that ingest landed downloads, responses and archives into tables and audit rejected or missing data."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.text import tokens
from tapeloom.jobs import backfill, prices
from tapeloom.operators import audits, headlines, loads, pcr
from tapeloom.operators.bars import BAR_KEY, stored_bars
from tapeloom.operators.heavy_hitters import find_frequent_keys
from tapeloom.operators.legs import filter_optionable
from tapeloom.plans.common import (
    DEFAULT_TODAY,
    open_store,
    read,
    read_inputs,
    read_validated_inputs,
    read_landed_inputs,
)
from tapeloom.sources.archives import landed_reports, read_archives
from tapeloom.sources.bar_files import IMPORTED, ISO_DATES
from tapeloom.sources.inputs import InputTables
from tapeloom.sources.news_feeds import (
    SEARCH_FEED,
    limit_articles_per_response,
    get_failed_feeds,
    explode_articles,
    parse_feeds,
)
from tapeloom.sources.option_chains import (
    explode_legs,
    get_failed_chains,
    parse_chains,
    stage_legs,
)
from tapeloom.sources.vendor_bars import validate_downloads
from tapeloom.workspace import materialize


def ingest_vendor_bars(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest vendor downloads and return each row once, conformed to the bar schema, as stored or quarantined."""
    store = open_store(spark, store_dir)
    prices.ingest_downloads(
        *read_landed_inputs(spark, data_dir, "vendor_bars", "listings"), store
    )
    return prices.read_validated_downloads(store)


def import_bar_files(
    spark: SparkSession,
    data_dir: str,
    history_dir: str,
    store_dir: str | None = None,
    date_formats: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Import the price files in `history_dir`, returning one row per bar and one per skipped file with the reason."""
    store = open_store(spark, store_dir)
    prices.import_files(history_dir, store, date_formats)
    bars = stored_bars(store.imported_bars().read()).withColumn(
        "status", F.lit(IMPORTED)
    )
    return bars.unionByName(
        store.skipped_bar_files().read().drop("path"), allowMissingColumns=True
    )


def audit_bar_import(
    spark: SparkSession,
    data_dir: str,
    history_dir: str,
    store_dir: str | None = None,
    date_formats: Sequence[str] = ISO_DATES,
) -> DataFrame:
    """Import the price files in `history_dir` and return an audit report covering every file and line."""
    store = open_store(spark, store_dir)
    prices.import_files(history_dir, store, date_formats)
    return store.bar_file_accounts().read().drop("path", "date_format")


def bar_fetch_plan(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TODAY,
    store_dir: str | None = None,
) -> DataFrame:
    """Return the ticker and date range to download next for each listed symbol.

    If `store_dir` is given, symbols resume from the last date the price job loaded there; others use the raw history.
    """
    history, listings = read_inputs(spark, data_dir, "bar_history", "listings")
    if store_dir and (store := open_store(spark, store_dir)).bar_features().exists():
        last_loaded_dates = loads.last_dates(prices.load_series_tails(store))
        history = (
            loads.last_dates(history)
            .join(last_loaded_dates, "symbol", "left_anti")
            .union(last_loaded_dates)
            .toDF(*BAR_KEY)
        )
    return loads.build_fetch_plan(history, listings, today)


def bar_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the rows fetched, rejected and inserted by the daily price load for each listed symbol."""
    history, downloads, listings = read_inputs(
        spark, data_dir, "bar_history", "vendor_bars", "listings"
    )
    return loads.summarize_load(
        history, validate_downloads(downloads, listings), listings
    )


def ingest_option_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode option chain responses into one row per call or put leg, stage them as CSV and read them back."""
    legs = explode_legs(
        parse_chains(*read_validated_inputs(spark, data_dir, "option_chains"))
    )
    return stage_legs(legs, open_store(spark, store_dir).staging_folder())


def ingest_eod_archives(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Ingest all rows of the zipped reports in `archive_dir` or the archive input table, dated by file name."""
    return backfill.ingest_archives(
        read_archives(InputTables(spark, data_dir), archive_dir),
        open_store(spark, store_dir),
    )


def archive_load_report(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Report which end-of-day files and rows feed the put/call history and why the others are excluded."""
    inputs = InputTables(spark, data_dir)
    store = open_store(spark, store_dir)
    return backfill.account_for_archives(
        read_archives(inputs, archive_dir), inputs.checked("listings"), store
    )


def missing_archive_days(
    spark: SparkSession, data_dir: str, today: date = DEFAULT_TODAY
) -> DataFrame:
    """List the weekdays with no landed report since the last staged option row, per report series."""
    archives, staged_legs = read_inputs(spark, data_dir, "eod_archives", "option_legs")
    return audits.missing_report_days(landed_reports(archives), staged_legs, today)


def ingest_news_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all three news feeds into one article table with UTC timestamps."""
    return explode_articles(parse_feeds(read(spark, data_dir, "news_responses")))


def cap_feed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the search feed's articles, capped at its per-request limit."""
    responses = read(spark, data_dir, "news_responses").filter(
        F.col("provider_rank") == SEARCH_FEED.rank
    )
    return limit_articles_per_response(parse_feeds(responses))


def news_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the articles remaining after each stage and the new titles in each news run."""
    return headlines.run_funnel(
        read(spark, data_dir, "news_responses"), ingest_news_feeds(spark, data_dir)
    )


def quarantine_responses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine option and news responses that yield no data, and list them for retry."""
    chains, feeds = read_validated_inputs(
        spark, data_dir, "option_chains", "news_responses"
    )
    quarantine = open_store(spark, store_dir).failed_responses()
    quarantine.insert_strays(
        get_failed_chains(parse_chains(chains)).union(
            get_failed_feeds(parse_feeds(feeds))
        )
    )
    return quarantine.read().drop("payload")


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data quality issues in each symbol's stored bars that would distort its indicators."""
    return audits.bar_quality(read(spark, data_dir, "bar_history"))


def bar_history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days within each symbol's history. The daily load never backfills these gaps."""
    return audits.history_gaps(read(spark, data_dir, "bar_history"))


def universe_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the symbol list with the price, option and news data to find misspelt and unloaded symbols."""
    return audits.coverage(
        *read_inputs(
            spark, data_dir, "listings", "bar_history", "option_legs", "headlines"
        )
    )


def busiest_keys(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Find hot keys that can cause data skew: symbols, tickers, titles and words exceeding `share` of their table."""
    legs, articles = read_inputs(spark, data_dir, "option_legs", "headlines")
    keys_by_kind = {
        "option_symbol": legs.select("symbol"),
        "news_ticker": articles.select("ticker"),
        "title": articles.select("title"),
        "title_word": articles.select(F.explode(tokens(F.col("title")))),
    }
    hot_keys = [
        find_frequent_keys(df, df.columns, share).select(F.lit(kind), "*")
        for kind, df in keys_by_kind.items()
    ]
    return reduce(DataFrame.union, hot_keys).toDF(
        "kind", "value", "row_count", "row_share"
    )


def reconcile_option_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily open interest mismatches between staged legs and chain responses, which a merge would hide."""
    staged_legs, responses, listings = read_inputs(
        spark, data_dir, "option_legs", "option_chains", "listings"
    )
    staged_dates = staged_legs.agg(F.collect_set("trade_date")).scalar()
    overlapping_chains = parse_chains(
        responses.filter(F.array_contains(staged_dates, F.col("run_date")))
    )
    chain_legs = materialize(
        explode_legs(filter_optionable(overlapping_chains, listings)), "legs"
    )
    overlapping_legs = staged_legs.filter(
        F.col("trade_date") >= chain_legs.agg(F.min("trade_date")).scalar()
    )
    return audits.source_differences(
        pcr.strike_ratios(overlapping_legs, listings), pcr.snapshot_ratios(chain_legs)
    )
