"""Co-mention graph of companies that appear in the same headlines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.phrases import tag_companies
from tapeloom.session import shuffle_partitions
from tapeloom.workspace import materialize

# Target number of companies per block when a title's self-join is split across tasks.
BLOCK_SIZE = 200


def co_mention_links(headlines: DataFrame, listings: DataFrame) -> DataFrame:
    """Build bidirectional (source, target, weight) edges between companies that share at least two titles."""
    titles = headlines.groupBy("title").agg(F.min("article_id").alias("title_id"))
    return shared_title_links(
        materialize(
            tag_companies(titles, listings).select("title_id", "symbol"), "mentions"
        )
    )


def shared_title_links(mentions: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Build edges from distinct (title_id, symbol) mentions, weighted by the number of shared titles.

    A market roundup may mention every company, so enumerating its pairs would be quadratic. This is avoidable:
    of two shared titles, the smaller one (by company count) cannot be either company's largest title. Each
    company's largest title is therefore excluded from candidate generation and only looked up afterwards to
    complete the candidates' weights. The result is exact.
    """
    title_sizes = (
        mentions.groupBy("title_id")
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    co_mentions = mentions.join(title_sizes, "title_id")
    largest_titles = co_mentions.groupBy("symbol").agg(
        F.max(F.struct("crowd", "title_id"))["title_id"].alias("aside_id")
    )
    candidate_mentions = co_mentions.join(largest_titles, "symbol").filter(
        F.col("title_id") != F.col("aside_id")
    )

    def build_mention_lookup(endpoint: str, title_column: str) -> DataFrame:
        return mentions.select("symbol", "title_id", F.lit(1)).toDF(
            endpoint, title_column, f"{endpoint}_named"
        )

    candidate_pairs = (
        _count_candidate_pairs(candidate_mentions, block_size)
        .join(
            build_mention_lookup("target", "source_aside"),
            ["target", "source_aside"],
            "left",
        )
        .join(
            build_mention_lookup("source", "target_aside"),
            ["source", "target_aside"],
            "left",
        )
    )
    # If each company appears in the other's excluded title, both excluded the same title, so count it once.
    weight = F.col("weight") + F.coalesce("source_named", "target_named", F.lit(0))
    edges = candidate_pairs.withColumn("weight", weight).filter(F.col("weight") > 1)
    forward = F.struct("source", "target", "weight")
    backward = F.struct(
        F.col("target").alias("source"), F.col("source").alias("target"), "weight"
    )
    return edges.select(F.inline(F.array(forward, backward)))


def _count_candidate_pairs(mentions: DataFrame, block_size: int) -> DataFrame:
    """Count shared titles per company pair. Titles with many companies are self-joined in blocks to avoid skew."""
    num_blocks = F.ceil(F.col("crowd") / block_size)
    replicated = mentions.select(
        "title_id",
        F.pmod(F.xxhash64("symbol"), num_blocks),
        F.explode(F.sequence(F.lit(0), num_blocks - 1)),
        "symbol",
        "aside_id",
    )
    sources = replicated.toDF(
        "title_id", "source_block", "target_block", "source", "source_aside"
    )
    targets = replicated.toDF(
        "title_id", "target_block", "source_block", "target", "target_aside"
    )
    join_keys = ["title_id", "source_block", "target_block"]
    # Blocks are small in bytes but expensive to join, so fix the partition count to prevent AQE coalescing.
    return (
        sources.repartition(shuffle_partitions(mentions.sparkSession), *join_keys)
        .join(targets, join_keys)
        .filter(F.col("source") < F.col("target"))
        .groupBy("source", "target", "source_aside", "target_aside")
        .agg(F.count("*").alias("weight"))
    )
