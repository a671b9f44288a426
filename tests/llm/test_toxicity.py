"""Test the string kernel against its definition, and the classifier on obfuscated insults. All texts are synthetic."""

import math
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeloom.llm import queries
from tapeloom.llm.sentences import SentenceTokenizer
from tapeloom.llm.string_kernel import Landmarks, SubsequenceKernel
from tapeloom.llm.toxicity import ToxicityClassifier
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

INSULTS = ("nincompoop", "dimwit", "blockhead")
LABEL_SCHEMA = "doc_id long, label int"


@cache
def vector(word: bytes) -> Counter:
    padded, weights = b" " + word + b" ", Counter()
    for indices in combinations(range(len(padded)), 4):
        if (skipped := indices[-1] - indices[0] - 3) <= 2:
            weights[bytes(padded[i] for i in indices)] += 0.7**skipped
    return weights


def reference_kernel(first: bytes, second: bytes) -> float:
    def dot(left: bytes, right: bytes) -> float:
        return sum(
            weight * vector(right)[subsequence]
            for subsequence, weight in vector(left).items()
        )

    return (dot(first, second) / (dot(first, first) * dot(second, second)) ** 0.5) ** 2


def generate_text_with_word(seed: int, word: str, n_words: int = 60) -> str:
    words = generate_text(seed, n_words).split(" ")
    return " ".join([*words[:-3], word, *words[-3:]])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text_with_word(n, INSULTS[n % 3] if n < 160 else ""))
        for n in range(100, 300)
    ] + edge_case_rows()
    labels = [(n, int(n < 160)) for n in range(100, 300)] + [
        (1, 1),
        (2, 0),
        (4, 0),
        (7, 0),
    ]
    return ToxicityClassifier.fit(
        make_documents(spark, rows, clashing=True),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )


def test_kernel_and_nystroem_features_match_reference():
    words = [b"dimwit", b"dimxwit", b"banana", b"an", "pièce".encode()]
    landmarks = Landmarks(SubsequenceKernel(), words)
    (similarities,) = landmarks.similarities(pa.array(words))
    expected = np.array(
        [[reference_kernel(first, second) for second in words] for first in words]
    )
    features = similarities @ landmarks.whitening()
    assert similarities == pytest.approx(
        expected
    ) and features @ features.T == pytest.approx(expected)


def read(
    tokenizer: SentenceTokenizer, *texts: str | None
) -> list[tuple[int, set[str]]]:
    sentences = tokenizer.read(pa.array(texts, pa.string()))
    word_lists = sentences.words(np.arange(len(sentences.text))).to_pylist()
    return list(
        zip(
            sentences.text.tolist(),
            [{word.decode() for word in words} for words in word_lists],
        )
    )


def test_sentences_include_split_and_joined_tokens():
    texts = [
        "You F.o.o! Él b a r\nend x",
        None,
        "y",
        "...",
        "“ab”,cd\u00a0e\u200bf… gh",
    ]
    assert read(SentenceTokenizer(), *texts) == [
        (0, {"you", "f", "o", "foo"}),
        (0, {"él", "b", "a", "r", "bar"}),
        (0, {"end", "x"}),
        (2, {"y"}),
        (4, {"ab", "cd", "abcd", "e", "f", "ef"}),
        (4, {"gh"}),
    ]
    assert read(SentenceTokenizer(), None, "") == []


def test_rejoins_known_words_within_text_unless_pair_is_allowlisted():
    tokenizer = SentenceTokenizer(known=[b"dimwit"], innocent=[b"dim wit"])
    actual = read(tokenizer, "a di mw it", "u r a d i m w i t", "dim wit", "dimw", "it")
    assert ["dimwit" in words for _, words in actual] == [
        True,
        True,
        False,
        False,
        False,
    ]


def test_splits_long_words_and_sentences_into_overlapping_windows():
    assert read(
        SentenceTokenizer(word_bytes=4, sentence_words=4),
        "abcdefg",
        "aa bb cc dd ee ff gg",
    ) == [
        (0, {"abcd", "cdef", "efg"}),
        (1, {"aa", "bb", "cc", "dd"}),
        (1, {"cc", "dd", "ee", "ff"}),
        (1, {"ee", "ff", "gg"}),
    ]


def test_document_score_is_max_of_reference_sentence_scores(spark, model):
    def compute_margin(sentence: str) -> float:
        words = {word.encode() for word in sentence.lower().split() if len(word) > 1}
        terms = zip(model.landmarks.words, model.coefficients)
        return model.bias + sum(
            weight * reference_kernel(word, landmark)
            for landmark, weight in terms
            for word in words
        )

    texts = [
        re.sub(r"\b[Aa]\b", "an", generate_text_with_word(n, word, 30))
        for n, word in enumerate(["", "dimwit", "blokhead"])
    ]
    scores = (
        make_documents(spark, list(enumerate(texts)))
        .select(model.score(F.col("text")))
        .collect()
    )
    expected = [
        1 / (1 + math.exp(-3 * max(map(compute_margin, text.split(".")[:-1]))))
        for text in texts
    ]
    assert [score for (score,) in scores] == pytest.approx(expected)


@pytest.mark.parametrize("insult", INSULTS)
def test_detects_insults_obfuscated_by_punctuation_or_gaps(model, insult):
    texts = [
        f"Well,{insult},leave now.",
        f"“{insult}”",
        f"you-are-a-{insult}",
        f"u r a {' '.join(insult)}",
    ]
    texts += [f"{insult[:i]} {insult[i:]}" for i in range(1, len(insult))] + [
        f"{insult[:3]}x{insult[3:]}"
    ]
    texts += [f"{'and so ' * 23}on {insult[:3]} {insult[3:]} for ever"]
    assert [
        text
        for text, score in zip(texts, model.score_block(pa.array(texts)))
        if score < 0.5
    ] == []


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    variants = [
        "dimwit",
        "D-I-M-W-I-T",
        "d i m w i t",
        "dim7wit",
        "blockkhead",
        "ninxcomypoop",
        "nincom poop",
    ]
    toxic = [
        generate_text_with_word(1000 + n, word) for n, word in enumerate(variants)
    ] + [generate_text_with_word(9, "blockhead", 30_000)]
    docs = make_documents(
        spark,
        list(
            enumerate(toxic + [generate_text(seed, 300) for seed in range(2000, 2040)])
        ),
    )
    flagged = docs.filter(model.score(F.col("text")) >= 0.5).select("doc_id").collect()
    assert sorted(row.doc_id for row in flagged) == list(range(len(toxic)))


def test_edge_case_rows_are_not_toxic(spark, model):
    docs = make_documents(spark, edge_case_rows(), clashing=True)
    assert docs.filter(model.score(F.col("text")).between(0, 0.49)).count() == len(
        edge_case_rows()
    )


def test_model_trained_on_empty_input_flags_nothing(spark):
    empty_model = ToxicityClassifier.fit(
        make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        make_documents(spark, edge_case_rows())
        .filter(empty_model.score(F.col("text")) >= 0.5)
        .isEmpty()
    )


def test_toxicity_scores_query_is_accurate_on_held_out_labels(spark, small_dir):
    labels = dict(read_sample_rows(small_dir, "labels", "doc_id", "toxic"))
    scored = [
        row
        for row in queries.toxicity_scores(spark, small_dir).collect()
        if row.held_out
    ]
    for label, min_recall in ((0, 0.95), (1, 0.75)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scored
                    if labels.get(row.doc_id) == label
                ]
            )
            >= min_recall
        )
