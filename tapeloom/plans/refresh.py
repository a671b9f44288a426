"""Jobs that refresh stored datasets and return the resulting tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.jobs import (
    backfill,
    daily,
    front_expiry,
    news,
    option_list,
    options,
    prices,
)
from tapeloom.jobs.store import Store
from tapeloom.operators.bars import BAR_KEY, BAR_VALUES
from tapeloom.operators.loads import build_run_log
from tapeloom.operators.pcr_signals import STRIKE_KEY
from tapeloom.operators.sentiment import SentimentModel
from tapeloom.operators.versions import versions_as_of
from tapeloom.plans.common import (
    DEFAULT_TODAY,
    open_store,
    read_validated_inputs,
    read_landed_inputs,
    resolve_model,
)
from tapeloom.sources.archives import read_archives
from tapeloom.sources.inputs import (
    FRONT_EXPIRY_HISTORY_SCHEMA,
    NEWS_HISTORY_SCHEMA,
    InputTables,
    read_with_schema,
)


def daily_update_run(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the news, price and option jobs in order, and summarize the three datasets."""
    return daily.run_daily(InputTables(spark, data_dir), open_store(spark, store_dir))


def refresh_bar_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add newly downloaded bars to each symbol's history, with all 51 indicator and signal columns."""
    store = open_store(spark, store_dir)
    prices.refresh_features(
        *read_landed_inputs(spark, data_dir, "bar_history", "vendor_bars", "listings"),
        store
    )
    return store.bar_features().read().drop("run_date")


def run_daily_price_loop(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Plan and run each day's incremental load in order, and return a run log with each symbol's latest signal."""
    store = open_store(spark, store_dir)
    history, downloads, listings = read_validated_inputs(
        spark, data_dir, "bar_history", "vendor_bars", "listings"
    )
    runs = prices.load_runs_sequentially(history, downloads, listings, store)
    return build_run_log(store.bar_features().read(), listings, runs)


def bar_version_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Record bar versions and return them with their validity intervals, filtered to the `as_of` date if given."""
    store = open_store(spark, store_dir)
    prices.record_bar_versions(
        *read_landed_inputs(spark, data_dir, "bar_history", "vendor_bars", "listings"),
        store
    )
    versions = (
        store.bar_versions()
        .read()
        .select(*BAR_KEY, "version_no", "known_from", "known_until", *BAR_VALUES)
    )
    return versions_as_of(versions, as_of) if as_of else versions


def upsert_bar_corrections(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert all downloads into the bar store and return each bar with its merge outcome."""
    store = open_store(spark, store_dir)
    prices.apply_corrections(
        *read_validated_inputs(
            spark, data_dir, "bar_history", "vendor_bars", "listings"
        ),
        store
    )
    outcomes = store.bar_changes().read().select(*BAR_KEY, "outcome")
    return (
        store.bars().read().join(outcomes, BAR_KEY, "left").fillna("kept", ["outcome"])
    )


def restate_bar_features(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the daily price job, then recompute the features affected by revised and late-arriving downloads."""
    store = open_store(spark, store_dir)
    history, downloads, listings = read_validated_inputs(
        spark, data_dir, "bar_history", "vendor_bars", "listings"
    )
    prices.refresh_features(history, downloads, listings, store)
    prices.restate_features(downloads, listings, store)
    return store.bar_features().read().drop("run_date")


def refresh_news_sentiment(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Merge the three feeds, drop duplicate and stale titles, and add the rest to the scored history."""
    store = open_store(spark, store_dir)
    news.refresh_news(
        *read_landed_inputs(spark, data_dir, "news_responses"),
        resolve_model(spark, data_dir, model),
        store
    )
    return store.news_sentiment().read().select(*news.NEWS_COLUMNS)


def adopt_news_history(
    spark: SparkSession,
    data_dir: str,
    history_dir: str,
    store_dir: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Import the sentiment history in `history_dir`, preserving its dates and scores, then refresh it."""
    store = open_store(spark, store_dir)
    news.import_title_history(
        read_with_schema(spark, "of adopted news", history_dir, NEWS_HISTORY_SCHEMA),
        store,
    )
    news.refresh_news(
        *read_landed_inputs(spark, data_dir, "news_responses"),
        resolve_model(spark, data_dir, model),
        store
    )
    return store.news_sentiment().read().select(*news.NEWS_COLUMNS, "origin")


def rescore_news_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Rescore the stored news history after the model or its label order changes, and return the differences."""
    store = open_store(spark, store_dir)
    news.rescore_titles(resolve_model(spark, data_dir, model), store)
    return news.get_score_changes(store)


def refresh_strike_pcr(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the per-strike open-interest put/call ratio history and its anomaly signals from the option chains."""
    store = open_store(spark, store_dir)
    options.refresh_strike_history(
        *read_landed_inputs(spark, data_dir, "option_chains", "listings"), store
    )
    return store.strike_pcr().read().drop("origin")


def refresh_volume_pcr(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Refresh the per-strike traded-volume put/call ratio history and its anomaly signals from the option chains."""
    store = open_store(spark, store_dir)
    options.refresh_volume_history(
        *read_landed_inputs(spark, data_dir, "option_chains", "listings"), store
    )
    return store.volume_pcr().read()


def refresh_front_expiry_pcr(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    founding_day: date | None = None,
) -> DataFrame:
    """Add one front-expiry put/call ratio per symbol and day, with five-day signals and trade labels."""
    store = open_store(spark, store_dir)
    responses, listings = read_landed_inputs(
        spark, data_dir, "option_chains", "listings"
    )
    options.refresh_front_expiry(responses, listings, store, founding_day=founding_day)
    return store.front_expiry_pcr().read().drop("origin")


def front_expiry_admissions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the front-expiry job and report whether each symbol is in the history or why its ratios are pending."""
    store = open_store(spark, store_dir)
    responses, listings = read_landed_inputs(
        spark, data_dir, "option_chains", "listings"
    )
    options.refresh_front_expiry(responses, listings, store)
    return front_expiry.get_eligibility_status(listings, store)


def adopt_front_expiry_history(
    spark: SparkSession, data_dir: str, history_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Import the front-expiry history in `history_dir` and refresh it, so one failed day does not exclude a symbol."""
    store = open_store(spark, store_dir)
    options.import_front_expiry_history(
        read_with_schema(
            spark, "of adopted ratios", history_dir, FRONT_EXPIRY_HISTORY_SCHEMA
        ),
        store,
    )
    options.refresh_front_expiry(
        *read_landed_inputs(spark, data_dir, "option_chains", "listings"),
        store,
        may_found=False
    )
    return store.front_expiry_pcr().read()


def merge_pcr_snapshots(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Seed the per-strike history from the staged legs, merge in chain snapshots, and tag each row's origin."""
    store = open_store(spark, store_dir)
    staged_legs, responses, listings = read_validated_inputs(
        spark, data_dir, "option_legs", "option_chains", "listings"
    )
    options.insert_staged_history(staged_legs, listings, store)
    options.refresh_strike_history(responses, listings, store, stage=False)
    value_columns = [
        "expiry_date",
        "put_contracts",
        "call_contracts",
        "pcr_ratio",
        "pcr_5day_avg",
    ]
    return store.strike_pcr().read().select(*STRIKE_KEY, *value_columns, "origin")


def backfill_expiry_pcr(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Upsert per-expiry volume ratios from the zipped reports in `archive_dir` or the archive input table."""
    store = open_store(spark, store_dir)
    inputs = InputTables(spark, data_dir)
    backfill.backfill_expiry_history(
        read_archives(inputs, archive_dir), inputs.checked("listings"), store, today
    )
    return store.expiry_pcr().read()


def upsert_expiry_pcr(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert final per-expiry ratios over the provisional ones and return each row with its merge outcome."""
    store = open_store(spark, store_dir)
    history = store.expiry_pcr()
    staged_legs, archives, listings = read_validated_inputs(
        spark, data_dir, "option_legs", "eod_archives", "listings"
    )
    backfill.insert_provisional_ratios(staged_legs, listings, store)
    previous_ratios = history.read().select(
        *history.keys, F.col("pcr_ratio").alias("previous_ratio")
    )
    upserted_keys = backfill.upsert_final_ratios(archives, listings, store).select(
        *history.keys
    )
    outcome = F.when(F.col("previous_ratio").isNull(), "inserted").otherwise("replaced")
    outcomes = upserted_keys.join(previous_ratios, history.keys, "left").withColumn(
        "outcome", outcome
    )
    ratios = history.read().select(
        *history.keys, "put_contracts", "call_contracts", "pcr_ratio"
    )
    return ratios.join(outcomes, history.keys, "left").fillna("kept", ["outcome"])


def apply_option_list_change(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Backfill the put/call histories of newly optionable symbols from landed data, and summarize each stored day."""
    return option_list.history_days(
        _sync_option_list(spark, data_dir, store_dir, archive_dir, today)
    )


def option_backlog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    archive_dir: str | None = None,
    today: date = DEFAULT_TODAY,
) -> DataFrame:
    """Update the put/call histories and return the symbols that have landed data but are not listed as optionable."""
    return option_list.waiting_symbols(
        _sync_option_list(spark, data_dir, store_dir, archive_dir, today)
    )


def _sync_option_list(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None,
    archive_dir: str | None,
    today: date,
) -> Store:
    store = open_store(spark, store_dir)
    responses, listings = read_landed_inputs(
        spark, data_dir, "option_chains", "listings"
    )
    archives = read_archives(InputTables(spark, data_dir), archive_dir)
    option_list.follow_option_list(responses, archives, listings, store, today)
    return store
