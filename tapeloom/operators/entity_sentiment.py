"""Entity-level sentiment for each company mentioned in a headline."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions.signals import label_by_thresholds
from tapeloom.functions.text import tokens
from tapeloom.operators.phrases import company_mentions, tag_companies
from tapeloom.operators.sentiment import SentimentModel, with_sentiment

# Split clauses at a line break or sentence punctuation, or before a contrasting conjunction. All words are preserved.
CLAUSE_BREAK = r"\n|[.;!?]\s|\s(?=(?i:while|but|whereas|although)\s)"

# Words that mark the following company as an opponent of the preceding one, as in "loses order to".
OPPOSING_WORDS = (
    "to",
    "from",
    "over",
    "against",
    "beats",
    "outbids",
    "outpaces",
    "overtakes",
    "trails",
    "lags",
)


def company_sentiment(
    articles: DataFrame, listings: DataFrame, model: SentimentModel
) -> DataFrame:
    """Compute tone and sentiment per article and mentioned company from (article_id, title) rows.

    A company is scored only on the clauses that mention it. The model's score for a clause applies to its
    subject, the first company mentioned. Partners get the same score as the subject, and opponents get the
    negated score.
    """
    position = F.col("position")
    clauses = F.col("clauses")
    tokenized = articles.select(
        "article_id",
        F.transform(F.split("title", CLAUSE_BREAK), tokens).alias("clauses"),
    ).select(
        "article_id",
        "clauses",
        F.flatten(clauses).alias("words"),
        F.flatten(
            F.transform(
                clauses, lambda words, index: F.array_repeat(index, F.size(words))
            )
        ).alias("clause_at"),
    )
    clause_no = F.get("clause_at", position)
    mentions = (
        company_mentions(articles, listings)
        .join(tokenized, "article_id")
        .select(
            "article_id",
            "symbol",
            position,
            clause_no.alias("clause_no"),
            F.array_join(F.get(clauses, clause_no), " ").alias("title"),
            F.get("words", position - 1).isin(*OPPOSING_WORDS).alias("opposed"),
        )
    )
    subject_position = F.min(position).over(
        Window.partitionBy("article_id", "clause_no")
    )
    role = (
        F.when(position == subject_position, "subject")
        .when(F.col("opposed"), "opponent")
        .otherwise("partner")
    )
    entity_sentiment = F.when(
        F.col("role") == "opponent", -F.col("sentiment")
    ).otherwise(F.col("sentiment"))
    return (
        with_sentiment(mentions.withColumn("role", role).distinct(), model)
        .groupBy("article_id", "symbol")
        .agg(
            F.min_by("role", position).alias("role"),
            F.bround(F.avg(entity_sentiment), 6).alias("sentiment"),
        )
        .withColumn(
            "tone",
            label_by_thresholds(
                F.col("sentiment"), 0, 0, ("Positive", "Negative", "Neutral")
            ),
        )
        .select("article_id", "symbol", "role", "tone", "sentiment")
    )


def mark_company_context(pairs: DataFrame, listings: DataFrame, key: str) -> DataFrame:
    """Prefix each title token in (`key`, title, symbol) `pairs` with "before" or "after", relative to the company.

    This lets a classifier learn that "loses order to" is negative for the preceding company and positive for the
    following one. Pairs whose title does not mention the symbol are dropped.
    """

    def add_position_prefix(token: Column, index: Column) -> Column:
        return F.concat(
            F.when(index < F.col("first_token"), "before").otherwise("after"), token
        )

    return (
        pairs.join(tag_companies(pairs.select(key, "title"), listings), [key, "symbol"])
        .withColumn(
            "title",
            F.concat_ws(" ", F.transform(tokens(F.col("title")), add_position_prefix)),
        )
        .drop("first_token")
    )
