"""News jobs: load titles from feed responses into the sentiment history, and rescore that history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import null_to_empty, title_digest
from tapeloom.functions.times import day_label, day_start, parse_day_label, utc_day
from tapeloom.jobs.ledger import LoadLedger
from tapeloom.jobs.store import Store
from tapeloom.operators.headlines import first_recent_titles
from tapeloom.operators.merge import keep_first
from tapeloom.operators.sentiment import SentimentModel, with_sentiment
from tapeloom.sources.inputs import InputSource
from tapeloom.sources.news_feeds import get_failed_feeds, explode_articles, parse_feeds
from tapeloom.workspace import alongside, cached, materialize_with_metrics

# History columns exposed to downstream consumers.
NEWS_COLUMNS = ["title", "run_at", "news_date", "date_label", "sentiment"]


def refresh_news(responses: InputSource, model: SentimentModel, store: Store) -> None:
    """Load titles from pending runs and record the number of titles added per run."""
    ledger = LoadLedger(
        store.news_sentiment(), responses, utc_day(F.col("run_at")), "response_id"
    )
    pending = ledger.pending()
    written = store.news_sentiment().empty()
    if any(ledger.pending_days):
        # Filter on the raw column so file statistics can skip data; a predicate on the derived date cannot use them.
        pending = pending.filter(
            F.col("run_at") >= day_start(F.lit(min(filter(None, ledger.pending_days))))
        )
        written = append_new_titles(pending, model, store)
    with alongside(store.spark, store.news_index().catch_up):
        added_counts = written.groupBy("run_at").agg(F.count("*").alias("added_titles"))
        store.titles_added().replace(
            pending.select("run_at")
            .distinct()
            .join(added_counts, "run_at", "left")
            .fillna(0)
        )
    ledger.finish()


def append_new_titles(
    responses: DataFrame, model: SentimentModel, store: Store
) -> DataFrame:
    """Append and return recent titles that are not yet stored. Scoring runs last, on the new titles only."""
    with (
        cached(parse_feeds(responses)) as feeds,
        alongside(
            store.spark,
            lambda: store.failed_responses().insert_strays(get_failed_feeds(feeds)),
        ),
        cached(_with_digest(first_recent_titles(explode_articles(feeds)))) as titles,
        cached(store.news_index().unseen(titles)) as new_titles,
    ):
        day = utc_day(F.col("published"))
        scored = with_sentiment(new_titles, model).withColumns(
            {"news_date": day, "date_label": day_label(day)}
        )
        return store.news_sentiment().append(_with_origin(scored, "added"))


def import_title_history(lines: DataFrame, store: Store) -> DataFrame:
    """Import a history of (line_no, date_label, sentiment, title), preserving its dates and scores.

    Deduplicates by title, keeping the first line, and skips titles that are already stored. Returns the inserted rows.
    """
    normalized = lines.select(
        "line_no",
        "date_label",
        "sentiment",
        null_to_empty(F.col("title")).alias("title"),
    )
    with cached(
        _with_digest(
            keep_first(normalized, ["title"], ["line_no", "date_label", "sentiment"])
        )
    ) as titles:
        extra_columns = {
            "news_date": parse_day_label(F.col("date_label")),
            "run_at": F.lit(None),
        }
        new_titles = store.news_index().unseen(titles).withColumns(extra_columns)
        written = store.news_sentiment().append_clustered(
            _with_origin(new_titles, "adopted")
        )
    store.news_index().catch_up()
    return written


def rescore_titles(model: SentimentModel, store: Store) -> int:
    """Rescore all stored titles with `model`, retaining their previous scores, and return how many scores changed.

    The history is replaced atomically, so an interruption leaves either all old scores or all new ones. If no score
    changes, nothing is written and `previous_sentiment` keeps its values from the last actual change.
    """
    history = store.news_sentiment()
    stored = (
        history.read()
        .drop("previous_sentiment")
        .withColumnRenamed("sentiment", "previous_sentiment")
    )
    changed_count = F.count_if(
        ~F.col("sentiment").eqNullSafe(F.col("previous_sentiment"))
    ).alias("differing")
    scored, metrics = materialize_with_metrics(
        with_sentiment(stored, model).to(history.schema), "rescored", changed_count
    )
    if metrics["differing"]:
        history.rewrite(scored)
    store.news_index().catch_up()
    return metrics["differing"]


def get_score_changes(store: Store) -> DataFrame:
    """Return the history with each title's previous score and `outcome`: 'unchanged', 'flipped' (sign) or 'changed'."""
    previous = F.col("previous_sentiment")
    current = F.col("sentiment")
    outcome = F.when(previous.eqNullSafe(current), "unchanged").when(
        F.sign(previous) * F.sign(current) < 0, "flipped"
    )
    columns = [
        *NEWS_COLUMNS[:-1],
        "origin",
        previous,
        current,
        outcome.otherwise("changed").alias("outcome"),
    ]
    return store.news_sentiment().read().select(*columns)


def _with_digest(titles: DataFrame) -> DataFrame:
    return titles.withColumn("digest", title_digest(F.col("title")))


def _with_origin(scored: DataFrame, origin: str) -> DataFrame:
    return scored.withColumns(
        {"origin": F.lit(origin), "previous_sentiment": F.col("sentiment")}
    )
