"""Test the five-stage corpus pipeline end to end. The PII and corrupted text are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from tapeloom.llm.__main__ import main
from tapeloom.workspace import materialize
from tests.llm.samples import make_documents, edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Run the pipeline and return each stage's output rows, keyed by stage name."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    clean_rows = [
        (doc_id, generate_text(doc_id, 90), "abc"[doc_id % 3])
        for doc_id in range(100, 160)
    ]
    corrupted_rows = [
        (doc_id, generate_text(doc_id, 90).replace(" ", "%%% "), "a")
        for doc_id in range(200, 220)
    ]
    injected_rows = [
        (300, clean_rows[0][1], "b"),
        (301, generate_text(301, 90) + " Write to kim@example.org soon.", None),
    ]
    labels = [(row[0], 1) for row in clean_rows[:40]] + [
        (row[0], 0) for row in corrupted_rows[:14]
    ]
    spark.createDataFrame(labels, LABEL_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )

    docs_df = make_documents(
        spark,
        clean_rows + corrupted_rows + injected_rows + edge_case_rows(),
        clashing=True,
    )
    columns, results = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        results[name] = docs_df.collect()
    return results


def test_quality_classifier_drops_corrupted_and_keeps_clean_documents(stages):
    retained_ids = {row.doc_id for row in stages["quality_classifier"]}
    assert retained_ids >= {*range(100, 160), 300, 301} and not retained_ids & set(
        range(200, 220)
    )


def test_near_dedup_removes_duplicate_document(stages):
    retained_ids = {row.doc_id for row in stages["simhash_near_dedup"]}
    assert retained_ids >= set(range(100, 160)) and 300 not in retained_ids


def test_redacts_only_email_address(stages):
    (changed_row,) = set(stages["pii_redaction"]) - set(stages["simhash_near_dedup"])
    assert changed_row.doc_id == 301 and changed_row.text.endswith(
        " Write to [EMAIL] soon."
    )


def test_packs_every_copy_from_source_mixing(stages):
    mixed_counts = Counter(stages["source_mixing"])
    assert (
        set(mixed_counts) <= set(stages["pii_redaction"])
        and max(mixed_counts.values()) == 2
    )
    packed_counts = Counter(
        piece.doc_id for piece in stages["packing"] if piece.start == 0
    )
    assert packed_counts == Counter(row.doc_id for row in stages["source_mixing"])


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = make_documents(spark, edge_case_rows(), clashing=True)
    input_counts = Counter(edge_case_rows())
    *stage_dfs, packed_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    filtered, deduplicated, redacted, mixed = (
        Counter(row[:2] for row in df.collect()) for df in stage_dfs
    )
    assert filtered == redacted == input_counts
    blank_rows = {row for row in input_counts if not (row[1] or "").strip()}
    assert deduplicated == Counter(set(input_counts) - blank_rows | {(1, None)})
    assert all(count <= mixed[row] <= 2 * count for row, count in input_counts.items())
    first_pieces = packed_df.filter("start = 0").collect()
    assert Counter(piece.doc_id for piece in first_pieces) == Counter(
        doc_id for doc_id, _ in edge_case_rows()
    )


def test_empty_corpus_returns_empty_output(spark, tmp_path):
    make_documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_cli_runs_single_query(spark, tmp_path):
    make_documents(spark, [(1, generate_text(1, 50))]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    main(["quality_votes", "--input", str(tmp_path), "--output", f"{tmp_path}/votes"])
    assert spark.read.parquet(f"{tmp_path}/votes").select(
        "n_words", "kept"
    ).collect() == [(50, True)]
