"""Test quality rules against reference counts, and both quality filters against unseen labels."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.quality_classifier import (
    QualityClassifier,
    log_count_ratios,
    extract_ngram_sets,
)
from tapeloom.llm.quality_rules import evaluate_quality
from tapeloom.llm.svm import fit_linear_svm, sample_labelled_documents
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
LABEL_SCHEMA = "doc_id long, label int"


def reference_counts(doc_id: int | None, text: str | None) -> tuple:
    utf8 = (text or "").encode()
    words = utf8.split()
    lines = [line for line in utf8.split(b"\n") if line.split()]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    repeated = len(
        {
            start + i
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for i in range(8)
        }
    )
    failed = len(words) < 20 or 100 * repeated > 30 * len(words)
    symbols = sum(byte in b"#*$%&|<>" for byte in utf8)
    return (
        doc_id,
        len(words),
        len(b"".join(words).decode()),
        symbols,
        len(lines) - len(set(lines)),
        repeated,
        failed,
    )


def test_counts_match_reference_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    parts = ["a ", "a ", "a ", "é# ", "\n", "\t", "a\r\n"]
    rows = [
        (100 + size, "".join(rng.choices(parts, k=size))) for size in range(80)
    ] + edge_case_rows()
    verdicts = evaluate_quality(make_documents(spark, rows, clashing=True)).verdicts
    assert Counter(map(tuple, verdicts.select(*COUNT_COLUMNS).collect())) == Counter(
        reference_counts(*row) for row in rows
    )
    assert verdicts.filter(
        "kept is null or quality is null or (kept and base_failed)"
    ).isEmpty()


def test_rejection_requires_multiple_negative_votes(spark):
    rows = [(doc_id, generate_text(doc_id, 100)) for doc_id in range(30)]
    # Synthetic cases: clean text without full stops, and text corrupted with symbols.
    rows += [
        (30, generate_text(30, 100).replace(".", "")),
        (31, generate_text(31, 100).replace(" ", "### ")),
    ]
    result = evaluate_quality(make_documents(spark, rows))
    verdicts = {row.doc_id: row for row in result.verdicts.collect()}
    assert -1 in verdicts[30].votes and not verdicts[31].base_failed
    assert [doc_id for doc_id, row in verdicts.items() if not row.kept] == [31]
    assert result.accuracies["closed_lines"] < result.accuracies["plain_words"]


def test_rules_match_sample_labels(spark, small_dir):
    labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "quality"))
    verdicts = [
        row
        for row in queries.quality_votes(spark, small_dir).collect()
        if row.doc_id in labels
    ]
    assert (
        np.mean(
            [row.kept == labels[row.doc_id] for row in verdicts if not row.base_failed]
        )
        > 0.98
    )


def test_classifier_is_accurate_on_held_out_labels(spark, small_dir):
    labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "quality"))
    scored = queries.quality_scores(spark, small_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scored
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in scored if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9


def test_dual_coordinate_descent_finds_maximum_margin():
    points = np.array([[1.0, 1], [3, 2], [-1, -1], [-2, -4]])
    weights, bias = fit_linear_svm(
        [(slice(None), point) for point in points], np.array([1, 1, 0, 0]), 2, 100, 1e-9
    )
    assert [*weights, bias] == pytest.approx([0.5, 0.5, 0], abs=1e-6)


def test_log_count_ratio_sign_matches_ngram_class():
    ratios = log_count_ratios(
        [np.array([0, 1]), np.array([1, 2])], np.array([1, 0]), smoothing=2
    )
    assert ratios[:4] == pytest.approx([np.log(2), 0, -np.log(2), 0])


def test_ngrams_do_not_depend_on_neighbouring_texts():
    texts = pa.array([text for _, text in edge_case_rows()] + ["a", "a"])
    ngrams, bounds = extract_ngram_sets(texts)
    for i, batched_ngrams in enumerate(np.split(ngrams, bounds[1:-1])):
        assert np.array_equal(batched_ngrams, extract_ngram_sets(texts[i : i + 1])[0])


def plain_ngrams(text: str) -> set[tuple]:
    """Return the unhashed token and token-shape n-grams of an ASCII text."""
    raw_tokens = re.findall(r"[A-Za-z0-9]+|\n+|[^A-Za-z0-9\s]+", text)
    tokens = [token.lower() for token in raw_tokens]

    def get_shape(token: str, repeats_previous: bool) -> tuple | str:
        boundary_flags = [
            (char.isupper(), char.isdigit()) for char in (token[0], token[-1])
        ]
        return (
            (*boundary_flags, repeats_previous, len(token) <= 3)
            if token.isalnum()
            else token
        )

    shapes = [
        get_shape(token, token.lower() == previous)
        for token, previous in zip(raw_tokens, [None, *tokens])
    ]
    ngram_specs = [(tokens, 1), (tokens, 2), (shapes, 1), (shapes, 2), (shapes, 3)]
    return {
        tuple(sequence[i : i + size])
        for sequence, size in ngram_specs
        for i in range(len(sequence) - size + 1)
    }


def test_scores_match_reference_nbsvm(spark):
    texts = [
        generate_text(seed, 25).replace(
            " ", " #1 " if seed % 3 == 0 else " ", 1 + seed % 5
        )
        for seed in range(36)
    ]
    labels = np.array([seed % 3 > 0 for seed in range(24)])
    ngram_sets = list(map(plain_ngrams, texts))
    ngrams = list(set().union(*ngram_sets))
    present = np.array(
        [[ngram in ngram_set for ngram in ngrams] for ngram_set in ngram_sets]
    )
    positive_freq, negative_freq = (
        present[:24][labels == label].mean(axis=0) + 4 / 24 for label in (True, False)
    )
    scaled = present * np.log(positive_freq / negative_freq)
    features = np.c_[
        scaled / np.sqrt(1 + (scaled**2).sum(axis=1, keepdims=True)),
        np.ones(len(texts)),
    ]
    signed_features = features[:24] * np.where(labels, 1, -1)[:, None]
    duals = np.zeros(24)
    gram = signed_features @ signed_features.T
    for _ in range(20_000):
        duals = (duals - (gram @ duals - 1) / np.trace(gram)).clip(0, 10)
    expected = 1 / (1 + np.exp(-3 * features @ (duals @ signed_features)))

    docs = make_documents(spark, list(enumerate(texts)))
    model = QualityClassifier.fit(
        docs, spark.createDataFrame(list(enumerate(map(int, labels))), LABEL_SCHEMA)
    )
    scores = docs.select("doc_id", model.score(F.col("text"))).collect()
    assert [score for _, score in sorted(scores)] == pytest.approx(expected, abs=0.03)


def test_sample_is_capped_per_class_and_skips_invalid_labels(spark):
    docs = make_documents(
        spark, edge_case_rows() + [(doc_id, "text") for doc_id in range(10, 20)]
    )
    rows = [(4, 1), (4, 1), (6, 0), (6, 1), (7, None), (None, 1), (99, 1), (2, 5)] + [
        (n, 0) for n in range(10, 20)
    ]
    sample = sample_labelled_documents(
        docs, spark.createDataFrame(rows, LABEL_SCHEMA), per_class=3
    ).collect()
    assert len(sample) == 4 and [row.doc_id for row in sample if row.label] == [4]


@pytest.mark.parametrize(
    ("labels", "least", "most"),
    [([], 0.5, 0.5), ([(4, 1)], 0.6, 1), ([(1, 0), (2, 1), (6, 1), (7, 0)], 0, 1)],
)
def test_scores_all_edge_case_rows(spark, labels, least, most):
    docs = make_documents(spark, edge_case_rows(), clashing=True)
    model = QualityClassifier.fit(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert docs.filter(model.score(F.col("text")).between(least, most)).count() == len(
        edge_case_rows()
    )


def test_empty_input_returns_no_verdicts(spark):
    assert evaluate_quality(make_documents(spark, [])).verdicts.isEmpty()
