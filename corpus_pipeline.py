"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory, and processes the full output of the
previous stage. Every stage except the last preserves its input columns, regardless of their names. No stage truncates
long texts or special-cases null ids, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.corpus import read_table
from tapeloom.llm.pii import redact_pii
from tapeloom.llm.simhash import drop_near_duplicates
from tapeloom.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit the quality classifier on the corpus labels and drop documents that score below the threshold.

    Null and empty texts are kept or dropped together, as are duplicate rows. Without labels, all rows are kept.
    """
    return docs.filter(
        queries.fit_quality_model(docs, sf_dir).score(F.col("text"))
        >= queries.DECISION_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each SimHash group of near duplicates.

    Texts without words form a single group, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags and recompute `n_chars` if the column exists.

    All rows are kept, including duplicates. Null and empty texts are unchanged.
    """
    redacted = redact_pii(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target weight. A document sampled twice appears as two identical rows.

    A null source is its own group, null or empty texts have zero weight, and every duplicate row is counted.
    """
    return queries.plan_production_mix(docs).apply(docs, queries.MIX_BUDGET)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into training sequences and return the segments with their token ids.

    A null or empty text yields only its end token, and each duplicate row is packed as a separate `copy`.
    """
    return queries.pack_with_production_settings(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("pii_redaction", redact),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
