"""Catalog of streaming jobs, wired to the tables in an input directory."""

from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

from tapeloom.models.token_weights import TokenWeightModel
from tapeloom.operators.sentiment import SentimentModel
from tapeloom.sources.inputs import InputTables
from tapeloom.streaming import alerts, news, options, prices
from tapeloom.streaming.store import StreamStore


@dataclass(frozen=True)
class StreamCatalog:
    """Each method starts one job, reading its streaming sources from `landing` and its other tables from `static`.

    Without a `model`, titles are scored with the token weights in `static`.
    """

    landing: InputTables
    static: InputTables
    store: StreamStore
    model: SentimentModel | None = None

    def bar_features(self) -> StreamingQuery:
        history = self.static.read("bar_history")
        listings = self.static.read("listings")
        return prices.start_bar_features(
            self.landing.stream("vendor_bars"), history, listings, self.store
        )

    def latest_bars(self) -> StreamingQuery:
        return prices.start_latest_bars(
            self.landing.stream("vendor_bars"), self.static.read("listings"), self.store
        )

    def rsi_alerts(self) -> StreamingQuery:
        return alerts.start_rsi_alerts(self.landing.stream("bar_history"), self.store)

    def strike_pcr(self) -> StreamingQuery:
        return options.start_strike_pcr(
            self.landing.stream("option_chains"),
            self.static.read("listings"),
            self.store,
        )

    def running_pcr(self) -> StreamingQuery:
        return options.start_running_pcr(
            self.landing.stream("option_legs"), self.static.read("listings"), self.store
        )

    def news_sentiment(self) -> StreamingQuery:
        return news.start_news_sentiment(
            self.landing.stream("news_responses"), self._model(), self.store
        )

    def hourly_sentiment(self) -> StreamingQuery:
        return news.start_hourly_sentiment(
            self.landing.stream("headlines"), self._model(), self.store
        )

    def news_sessions(self) -> StreamingQuery:
        return news.start_news_sessions(self.landing.stream("headlines"), self.store)

    def news_bar_join(self) -> StreamingQuery:
        headlines = self.landing.stream("headlines")
        downloads = self.landing.stream("vendor_bars")
        return news.start_news_bar_join(headlines, downloads, self.store)

    def _model(self) -> SentimentModel:
        return self.model or TokenWeightModel(self.static.read("model_weights"))


STREAM_NAMES = tuple(
    name
    for name, member in vars(StreamCatalog).items()
    if callable(member) and not name.startswith("_")
)
