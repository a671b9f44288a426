"""Text quality classifier: a support vector machine on naive Bayes features (NBSVM; Wang and Manning, 2012).

Each text is represented as a set of hashed token n-grams and token shape n-grams. Shapes generalise to words and
languages missing from the training data. Each binary feature is scaled by its log-count ratio between the two
classes, and a linear model is fitted with hinge loss. Scoring takes one pass over the texts and needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.batches import (
    iter_chunk_slices,
    distinct,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
)
from tapeloom.llm.svm import fit_linear_svm, sample_labelled_documents, margin_to_score

FEATURE_BITS = 20
TOKEN_ORDER, SHAPE_ORDER = 2, 3
SAMPLE_PER_CLASS = 4000
CHUNK_BYTES = 1 << 18

# A token is a run of bytes of the same class. Non-ASCII bytes are treated as letters.
BLANK, LINE_BREAK, LETTER, MARK = range(4)
BYTE_CLASSES = np.full(256, MARK, np.uint8)
BYTE_CLASSES[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = (
    LETTER
)
BYTE_CLASSES[list(b" \t\r\v\f")] = BLANK
BYTE_CLASSES[ord("\n")] = LINE_BREAK
BYTE_CASES = np.array(
    [bytes([byte]).isupper() + 2 * bytes([byte]).isdigit() for byte in range(256)],
    np.uint64,
)

# Tabulation hashing: one random value for each lower-cased byte at each of 32 positions in a token.
LOWER_CASE = list(bytes(range(256)).lower())
BYTE_HASHES = (
    np.random.default_rng(0)
    .integers(0, 2**64, (32, 256), np.uint64)[:, LOWER_CASE]
    .ravel()
)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted NBSVM model, with a log-count ratio and a weight for each hashed n-gram."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = SAMPLE_PER_CLASS,
        cost: float = 10.0,
    ) -> "QualityClassifier":
        """Fit on the full text of at most `max_per_class` documents per label; see `sample_labelled_documents`.

        If only one class is present, it is predicted for every text. With no labels, every score is 0.5.
        """

        @F.arrow_udf("array<int>")
        def extract_ngrams(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    to_list_array(*extract_ngram_sets(texts[chunk]))
                    for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
                ]
            )

        features = sample_labelled_documents(docs, labels, max_per_class).select(
            "doc_id", "label", extract_ngrams("text").alias("ngrams")
        )
        sample = features.toArrow().sort_by("doc_id")
        ngram_sets = [ngram_list.values.to_numpy() for ngram_list in sample["ngrams"]]
        classes = sample["label"].to_numpy()
        ratios = log_count_ratios(ngram_sets, classes)
        sparse_rows = [
            (ngrams, ratios[ngrams] / np.hypot(1, np.linalg.norm(ratios[ngrams])))
            for ngrams in ngram_sets
        ]
        weights, bias = fit_linear_svm(sparse_rows, classes, len(ratios), cost)
        return cls(ratios, weights.astype(np.float32), bias)

    def score(self, text: Column) -> Column:
        """Return a quality score from 0 to 1, where higher is better.

        The score depends only on the full text, so duplicate rows get the same score and other columns are ignored.
        A null or empty text has no n-grams and is scored by the bias alone.
        """

        @F.arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            margins = [
                self.margins(texts[chunk])
                for chunk in iter_chunk_slices(texts, CHUNK_BYTES)
            ]
            return pa.array(margin_to_score(np.concatenate(margins)))

        return quality_score(text)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return each text's signed margin from the decision boundary, with its features scaled to a norm below 1."""
        ngrams, offsets = extract_ngram_sets(texts)
        text_ids = offsets_to_segment_ids(offsets)
        feature_values = self.ratios[ngrams]
        norms = np.sqrt(1 + np.bincount(text_ids, feature_values**2, len(texts)))
        return (
            np.bincount(text_ids, feature_values * self.weights[ngrams], len(texts))
            / norms
            + self.bias
        )


def log_count_ratios(
    ngram_sets: list[np.ndarray], classes: np.ndarray, smoothing: float = 4.0
) -> np.ndarray:
    """Compute the log ratio of each n-gram's relative document frequency in class 1 to that in class 0.

    The `smoothing` pseudocounts are split in proportion to class size, so unseen n-grams get 0.
    """
    counts = np.zeros((2, 1 << FEATURE_BITS), np.float32)
    for ngrams, label in zip(ngram_sets, classes):
        counts[label, ngrams] += 1
    class_sizes = np.bincount(classes, minlength=2).clip(1)
    frequencies = counts / class_sizes[:, None] + smoothing / class_sizes.sum()
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def extract_ngram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashed n-grams of each text in one flat array, and the n + 1 offsets that delimit them."""
    text_ids, tokens, shapes = _tokenize(*flatten_bytes(texts))
    key_prefixes = text_ids.astype(np.uint64) << FEATURE_BITS
    keys = []
    for symbols, order in ((tokens, TOKEN_ORDER), (shapes, SHAPE_ORDER)):
        hashes = np.zeros(len(symbols), np.uint64)
        for shift in range(min(order, len(symbols) + 1)):
            count = len(symbols) - shift
            hashes = (hashes[:count] + symbols[shift:]) * HASH_MULTIPLIER
            keys.append(
                (key_prefixes[:count] | hashes >> (64 - FEATURE_BITS))[
                    text_ids[:count] == text_ids[shift:]
                ]
            )
    unique_keys = distinct(np.concatenate(keys))
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint64) << FEATURE_BITS
    )
    return (unique_keys & ((1 << FEATURE_BITS) - 1)).astype(np.int32), offsets


def _tokenize(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and shape of each token.

    A word's shape encodes the case of its first and last byte, whether it is short, and whether it repeats the
    previous token. All other tokens use their hash as their shape.
    """
    byte_classes = BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    positions = (
        np.arange(len(data)) - np.repeat(boundaries[:-1], np.diff(boundaries))
    ) & 31
    prefix_sums = np.concatenate(
        [np.zeros(1, np.uint64), np.cumsum(BYTE_HASHES[positions << 8 | data])]
    )

    is_token = byte_classes[boundaries[:-1]] != BLANK
    starts = boundaries[:-1][is_token]
    ends = boundaries[1:][is_token]
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))
    hashes = prefix_sums[ends] - prefix_sums[starts]
    is_repeat = np.zeros(len(starts), np.uint64)
    is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
    shape_codes = (
        BYTE_CASES[data[starts]] << 4
        | BYTE_CASES[data[ends - 1]] << 2
        | is_repeat << 1
        | (ends - starts <= 3)
    )
    return (
        text_ids,
        hashes,
        np.where(byte_classes[starts] == LETTER, ~BYTE_HASHES[shape_codes], hashes),
    )
