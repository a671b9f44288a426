"""Phrase matching in titles: company names for tagging, and search phrases for topics.

A phrase matches where its tokens occur consecutively, ignoring case, punctuation and spacing. A size-bounded Bloom
filter discards nearly all non-matching tokens map-side, and an equi-join removes the false positives. The phrase
list can therefore be of any size: a longer list only lets more false positives through to the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.text import tokens
from tapeloom.operators.bloom import BloomLayout
from tapeloom.operators.headlines import distinct_articles
from tapeloom.operators.skew import balanced_join

# Column values that identify domestic English-language business news.
DOMESTIC_BUSINESS_NEWS = {"country": "in", "lang": "en", "category": "business"}

# The Bloom filter uses one 64-bit word per phrase, clamped to between 8 kB and 16 MB.
BLOOM_FILTER_WORDS = (1 << 10, 1 << 21)


def match_phrases(
    titles: DataFrame,
    phrases: DataFrame,
    bloom_size_bounds: tuple[int, int] = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return one row per occurrence of a `phrase` in a `title`, with the other columns of both inputs.

    In the result, `position` is the token offset of the match and `phrase` is normalized to space-separated tokens.
    """
    ngrams = candidate_ngrams(titles, phrases, bloom_size_bounds)
    normalized_phrases = phrases.withColumn(
        "phrase", F.concat_ws(" ", tokens(F.col("phrase")))
    ).distinct()
    return balanced_join(
        ngrams, normalized_phrases, ["phrase"], F.struct(*ngrams.columns)
    )


def candidate_ngrams(
    titles: DataFrame,
    phrases: DataFrame,
    bloom_size_bounds: tuple[int, int] = BLOOM_FILTER_WORDS,
) -> DataFrame:
    """Return the title n-grams that may match a phrase, as `position` and `phrase`, without shuffling the titles.

    The Bloom filter contains each phrase and its first token. N-grams of each phrase length are generated only from
    tokens that pass the filter, and are then checked against it too. There are no false negatives.
    """
    words = F.col("_words")
    position = F.col("position")
    length = F.col("_length")
    tokenized_phrases = phrases.select(tokens(F.col("phrase")).alias("_words")).filter(
        F.size(words) > 0
    )
    phrase_count, phrase_lengths = tokenized_phrases.agg(
        F.count("*"), F.sort_array(F.collect_set(F.size(words)))
    ).first()
    layout = BloomLayout(
        F.lit(min(max(phrase_count, bloom_size_bounds[0]), bloom_size_bounds[1]))
    )
    # A trailing space distinguishes a first-token entry from a single-token phrase.
    entries = F.explode(
        F.array(F.concat(words[0], F.lit(" ")), F.concat_ws(" ", words))
    )
    bloom_filter = layout.build(
        tokenized_phrases.select(entries.alias("entry")), F.col("entry")
    ).scalar()
    passthrough_columns = [name for name in titles.columns if name != "title"]
    return (
        titles.select(*passthrough_columns, tokens(F.col("title")).alias("_words"))
        .select("*", F.posexplode_outer(words).alias("position", "_first"))
        .filter(layout.might_contain(bloom_filter, F.concat("_first", F.lit(" "))))
        .withColumn(
            "_length", F.explode_outer(F.lit(phrase_lengths).cast("array<int>"))
        )
        .filter(position + length <= F.size(words))
        .select(
            *passthrough_columns,
            "position",
            F.concat_ws(" ", F.slice(words, position + 1, length)).alias("phrase")
        )
        .filter(layout.might_contain(bloom_filter, F.col("phrase")))
    )


def company_mentions(titles: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per occurrence of a listed company's alias in a title, with the company's `symbol`."""
    return match_phrases(
        titles, listings.select("symbol", F.explode("aliases").alias("phrase"))
    ).drop("phrase")


def tag_companies(titles: DataFrame, listings: DataFrame) -> DataFrame:
    """Return one row per title and mentioned company, with the offset of the earliest mention as `first_token`.

    All columns other than `title` are used as the title's key and are preserved.
    """
    key_columns = [name for name in titles.columns if name != "title"]
    return (
        company_mentions(titles, listings)
        .groupBy(*key_columns, "symbol")
        .agg(F.min("position").alias("first_token"))
    )


def filter_news_by_topic(
    headlines: DataFrame, phrases: DataFrame, attributes: dict[str, str] | None = None
) -> DataFrame:
    """Return the articles that match `attributes` and mention any of `phrases`, with the matched phrases' topics."""
    for name, value in (
        DOMESTIC_BUSINESS_NEWS if attributes is None else attributes
    ).items():
        headlines = headlines.filter(F.col(name) == value)
    articles = distinct_articles(headlines, "title", "published")
    topics = (
        match_phrases(articles.select("article_id", "title"), phrases)
        .groupBy("article_id")
        .agg(
            F.array_join(F.sort_array(F.collect_set("topic")), ",").alias("topics"),
            F.size(F.collect_set("phrase")).cast("long").alias("phrase_count"),
        )
    )
    return articles.join(topics, "article_id")
