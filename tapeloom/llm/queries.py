"""Predefined queries. Each runs one operator with production settings on a full table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import mixing, packing, simhash, token_files
from tapeloom.llm.conversations import repair_conversations
from tapeloom.llm.corpus import read_table
from tapeloom.llm.licences import distinct_span_labels, scan_licences
from tapeloom.llm.neighbours import PermutationIndex
from tapeloom.llm.pii import detect_pii
from tapeloom.llm.pii_kinds import PII_KINDS
from tapeloom.llm.quality_classifier import QualityClassifier
from tapeloom.llm.quality_rules import evaluate_quality
from tapeloom.llm.repeats import remove_repeats
from tapeloom.llm.spelling import group_variants, extract_word_occurrences
from tapeloom.llm.tokens import Vocabulary
from tapeloom.llm.toxicity import ToxicityClassifier
from tapeloom.workspace import new_temp_path

FILE_TOKENIZER = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_TOKENIZER = "byte_bpe_50k.json"
PACKING_END_ID = 0
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_EPOCHS = 2
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
# (number of folds, holdout fold). Folds are assigned by a checksum of the id; holdout labels are never trained on.
QUALITY_FOLD, TOXICITY_FOLD = (3, 1), (5, 0)
DECISION_THRESHOLD = 0.5
QUERY_ID_STEP = 100


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base PII span counts by kind, a digest of those spans, and all spans as kind:start:end."""

    def format_spans(spans: Column) -> Column:
        return F.concat_ws(
            ",",
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    def count_base_spans(kind: str) -> Column:
        return (
            F.size(F.filter("base", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    detections = detect_pii(read_table(spark, data_dir, "documents"))
    return detections.withColumn(
        "base", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        *(count_base_spans(kind.name) for kind in PII_KINDS if kind.base),
        F.sha2(format_spans(F.col("base")), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to ORC as token ids, then read them back and return each one's offset and checksum."""
    output_dir = new_temp_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, Vocabulary.from_file(FILE_TOKENIZER), FILE_END_ID
    )
    return token_files.read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        "n_tokens",
        token_files.ids_crc32("token_ids").alias("ids_crc32"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts, and whether it passes the rule-based quality filter."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents")).verdicts
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted quality score, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    return _predict_holdout(
        docs, fit_quality_model(docs, data_dir).score(F.col("text")), QUALITY_FOLD
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how much of each document is covered by duplicate 200-byte substrings, and a digest of the remainder."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of up to 1,024 tokens, and return each piece's position and checksum."""
    return pack_with_production_settings(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix of 150% of the corpus, capped at two epochs."""
    sampled_words = F.col("size") * F.col("copies")
    allocations = plan_production_mix(
        read_table(spark, data_dir, "documents")
    ).allotments()
    return allocations.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted toxicity score, and whether its label was held out."""
    docs = read_table(spark, data_dir, "documents")
    model = ToxicityClassifier.fit(
        docs, _read_training_labels(spark, data_dir, "toxic", TOXICITY_FOLD)
    )
    return _predict_holdout(docs, model.score(F.col("text")), TOXICITY_FOLD)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each embedding whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % QUERY_ID_STEP == 0)
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal, and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def conversation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's validation errors, and the minimum-cost edits that make it valid."""
    return repair_conversations(read_table(spark, data_dir, "conversations")).report()


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's licence family mentions, all its licence labels and the best coverage."""
    scanned = scan_licences(read_table(spark, data_dir, "documents"))
    return scanned.withColumn(
        "names", F.filter("spans", lambda span: span.base)
    ).select(
        "doc_id",
        "n_words",
        F.size("names").cast("long").alias("n_base"),
        F.array_min("names.start_word").alias("first_word"),
        F.array_max("names.start_word").alias("last_word"),
        F.array_join(distinct_span_labels(F.col("names")), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recurring long word with its spelling variants, its far more frequent form if any, and group root."""
    return group_variants(
        extract_word_occurrences(read_table(spark, data_dir, "documents"))
    )


QUERIES = {
    query.__name__: query
    for query in (
        personal_data,
        orc_token_files,
        quality_votes,
        quality_scores,
        repeated_passages,
        packed_sequences,
        source_mix,
        toxicity_scores,
        nearest_neighbours,
        simhash_groups,
        conversation_audit,
        licence_scan,
        spelling_groups,
    )
}


def pack_with_production_settings(docs: DataFrame) -> DataFrame:
    """Pack `docs` with the production settings, including each piece's token ids and their checksum."""
    pieces = packing.pack_documents(
        docs, Vocabulary.from_file(PACKING_TOKENIZER), PACKING_END_ID
    )
    return pieces.select(
        *(
            "doc_id",
            "start",
            "length",
            F.crc32("token_ids").alias("ids_crc32"),
            "doc_tokens",
            "sequence_id",
            "offset",
        ),
        *("context", "step_id", "rank", "copy", "token_ids"),
    )


def plan_production_mix(docs: DataFrame) -> mixing.Mix:
    """Build the mix plan for `docs` with the production settings."""
    return mixing.plan_mix(
        docs, mixing.cyclic_weights(*MIX_WEIGHTS), [MIX_BUDGET], MIX_MAX_EPOCHS
    )


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit the quality classifier on `docs`, excluding the holdout fold."""
    return QualityClassifier.fit(
        docs,
        _read_training_labels(docs.sparkSession, data_dir, "quality", QUALITY_FOLD),
    )


def _is_held_out(fold: tuple[int, int]) -> Column:
    n_folds, holdout_fold = fold
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(holdout_fold)


def _read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, fold: tuple[int, int]
) -> DataFrame:
    return (
        read_table(spark, data_dir, "labels")
        .filter(~_is_held_out(fold))
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _predict_holdout(
    docs: DataFrame, score: Column, fold: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(fold).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= DECISION_THRESHOLD).cast("int")
    )
