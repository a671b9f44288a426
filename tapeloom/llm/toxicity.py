"""Toxicity classifier: a sentence-level SVM with a subsequence kernel and Nyström landmarks.

The kernel between two sentences is the sum of the string kernel over all their word pairs, and a text's score is its
maximum sentence score. Labels may apply to single sentences or whole documents. For document labels, training
sentences are selected as in multiple-instance learning (Andrews et al., 2002):

1. Spark computes the toxic and clean document frequencies of each word and its byte n-grams, which give the word's
   log odds of toxicity. This table covers the full vocabulary and is joined to the sentences.
2. The positive examples are the sentences containing each toxic document's highest-scoring words. These keywords
   become the landmarks, which excludes words that merely co-occur with them. Recurring keywords are also augmented
   with character insertions, and are rejoined during tokenization if they have been split by separators.
3. Any sentence of a clean document is a negative example. Each round of hard negative mining adds those the model
   scores highest, and adds their highest-scoring words to the landmarks.

Scoring takes a single pass with no shuffle, and evaluates the kernel once per distinct word in each block.
"""

import random
from collections import Counter
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from string import ascii_lowercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.batches import (
    lengths_to_offsets,
    iter_chunk_slices,
    distinct,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)
from tapeloom.llm.sentences import SentenceTokenizer, TokenizedSentences
from tapeloom.llm.string_kernel import Landmarks, SubsequenceKernel
from tapeloom.llm.svm import fit_linear_svm, sample_labelled_documents, margin_to_score
from tapeloom.operators.merge import top_rows
from tapeloom.operators.skew import balanced_join
from tapeloom.workspace import materialize

BLOCK_BYTES = 3 << 20
FRAGMENT_BYTES = 4
# Pseudo-count of documents used to smooth estimates of the toxic document rate.
DOUBT = 3
# Additional sentences of a toxic text are positive examples if their log odds are within this of the text's maximum.
SLACK = 1.5
# Keywords of at least RECURRING sentences are obfuscated twice per sentence, up to MOST_DISGUISES times.
RECURRING, MOST_DISGUISES = 3, 24
# Minimum length in bytes for a word to remain recognisable after two insertions.
LONG_WORD_LENGTH = 7


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. The limits apply to training examples and model size, never to the scored data.

    Up to `per_class` labelled texts are sampled per class, and each yields up to `sentences_per_text` examples per
    pass. A positive sentence must contain a word with log odds above `least_odds`, which filters out mislabelled
    texts. The landmarks are the most frequent toxic words, their obfuscated variants, and hard negative words from
    each of the `rounds`. `cost` weights the hinge loss. Two adjacent words that spell a toxic word are not merged if
    their expected bigram frequency in clean texts, assuming independence, exceeds `chance_rate`.
    """

    per_class: int = 2500
    sentences_per_text: int = 3
    least_odds: float = 0.0
    toxic_landmarks: int = 256
    disguised_landmarks: int = 128
    rounds: int = 2
    landmarks_per_round: int = 64
    cost: float = 3.0
    chance_rate: float = 1e-8
    kernel: SubsequenceKernel = SubsequenceKernel()
    reader: SentenceTokenizer = SentenceTokenizer()


@dataclass(frozen=True)
class ToxicityClassifier:
    """Kernel SVM whose sentence margin is the bias plus a weighted sum of kernel values against the landmarks."""

    reader: SentenceTokenizer
    landmarks: Landmarks
    coefficients: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        settings: TrainingSettings = TrainingSettings(),
    ) -> "ToxicityClassifier":
        """Fit on a bounded sample of whole texts; see `sample_labelled_documents`.

        If no toxic word is found, the model classifies every text as clean.
        """
        grouped_texts = sample_labelled_documents(
            docs, labels, settings.per_class
        ).groupBy("text", "label")
        sample = materialize(
            grouped_texts.agg(F.min("doc_id").alias("doc_id")), "labelled-texts"
        )
        word_counts = materialize(_count_words(sample, settings.reader), "word-counts")
        keyword_by_sentence = _select_toxic_sentences(
            sample.filter("label = 1"), _compute_word_log_odds(word_counts), settings
        )
        keyword_counts = dict(
            Counter(keyword_by_sentence.values()).most_common(settings.toxic_landmarks)
        )
        tokenizer = replace(
            settings.reader,
            known=list(keyword_counts),
            innocent=_find_benign_word_pairs(keyword_counts, word_counts, settings),
        )
        variants = _obfuscated_variants(keyword_counts)
        toxic, clean = [*keyword_by_sentence, *((word,) for word in variants)], []
        words = [*keyword_counts, *variants[: settings.disguised_landmarks]]
        model = cls(
            tokenizer, Landmarks(settings.kernel, words), np.ones(len(words)), -1.0
        )
        for _ in range(settings.rounds if toxic else 0):
            clean = sorted(
                {
                    *clean,
                    *model._worst_sentences(
                        sample.filter("label = 0"), settings.sentences_per_text
                    ),
                }
            )
            words = words + model._most_toxic(
                {word for sentence in clean for word in sentence} - set(words), settings
            )
            model = cls.fit_sentences(
                toxic,
                clean,
                tokenizer,
                Landmarks(settings.kernel, words),
                settings.cost,
            )
        return model

    @classmethod
    def fit_sentences(
        cls,
        toxic: list[tuple],
        clean: list[tuple],
        tokenizer: SentenceTokenizer,
        landmarks: Landmarks,
        cost: float,
    ) -> "ToxicityClassifier":
        """Fit a linear SVM on the Nyström features of labelled sentences, each given as a tuple of words."""
        sentences = toxic + clean
        whitening = landmarks.whitening()
        sentence_ids = offsets_to_segment_ids(
            lengths_to_offsets([len(sentence) for sentence in sentences])
        )
        offset = 0
        kernel_values = np.zeros((len(sentences), len(landmarks.words)), np.float32)
        for block in landmarks.similarities(
            pa.array([word for sentence in sentences for word in sentence], pa.binary())
        ):
            run_starts = find_run_starts(sentence_ids[offset : offset + len(block)])
            kernel_values[sentence_ids[offset + run_starts]] += np.add.reduceat(
                block, run_starts
            )
            offset += len(block)
        features = [
            (slice(None), row) for row in kernel_values @ whitening.astype(np.float32)
        ]
        weights, bias = fit_linear_svm(
            features, np.arange(len(sentences)) < len(toxic), whitening.shape[1], cost
        )
        return cls(tokenizer, landmarks, whitening @ weights, bias)

    def score(self, text: Column) -> Column:
        """Return a toxicity score from 0 to 1, where higher is more toxic. Nulls and texts with no words score 0.

        The score depends only on the full text, so duplicate rows get the same score regardless of other columns.
        """

        @F.arrow_udf("double")
        def toxicity_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        self.score_block(texts[chunk])
                        for chunk in iter_chunk_slices(texts, BLOCK_BYTES)
                    ]
                )
            )

        return toxicity_score(text)

    def score_block(self, texts: pa.Array) -> np.ndarray:
        """Score an in-memory array of texts; see `score`."""
        sentences = self.reader.read(texts)
        max_margins = np.full(len(texts), -np.inf)
        np.maximum.at(max_margins, sentences.text, self.margins(sentences))
        return margin_to_score(max_margins)

    def margins(self, sentences: TokenizedSentences) -> np.ndarray:
        """Return each sentence's signed distance from the decision boundary."""
        return (
            sentences.reduce(np.add, self._contributions(sentences.vocabulary))
            + self.bias
        )

    def _contributions(self, words: pa.Array) -> np.ndarray:
        chunks = (
            np.einsum("wl,l->w", block, self.coefficients)
            for block in self.landmarks.similarities(words)
        )
        return np.concatenate([np.zeros(0), *chunks])

    def _most_toxic(self, words: set[bytes], settings: TrainingSettings) -> list[bytes]:
        candidates = pa.array(sorted(words), pa.binary())
        return candidates.take(
            np.argsort(-self._contributions(candidates))[: settings.landmarks_per_round]
        ).to_pylist()

    def _worst_sentences(self, texts: DataFrame, top_k: int) -> list[tuple]:
        """Return the `top_k` sentences with the highest margins from each text."""

        def select_top_sentences(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for _, sentences in _tokenize_blocks(batches, self.reader):
                order = np.lexsort((-self.margins(sentences), sentences.text))
                sizes = np.bincount(sentences.text)
                yield pa.record_batch(
                    {"words": sentences.words(order[ranges(0 * sizes, sizes) < top_k])}
                )

        top_sentences = (
            texts.mapInArrow(select_top_sentences, "words array<binary>")
            .toArrow()["words"]
            .to_pylist()
        )
        return [tuple(sorted(words)) for words in top_sentences]


def _tokenize_blocks(
    batches: Iterator[pa.RecordBatch], tokenizer: SentenceTokenizer
) -> Iterator[tuple[pa.RecordBatch, TokenizedSentences]]:
    for batch in batches:
        yield from (
            (batch[chunk], tokenizer.read(batch["text"][chunk]))
            for chunk in iter_chunk_slices(batch["text"], BLOCK_BYTES)
        )


def _count_words(sample: DataFrame, tokenizer: SentenceTokenizer) -> DataFrame:
    """Count the texts (`texts`), toxic texts (`toxic`) and clean-text sentences (`clean_uses`) containing each word."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, (vocabulary, word_ids, offsets, text_ids) in _tokenize_blocks(
            batches, tokenizer
        ):
            is_toxic = batch["label"].to_numpy() == 1
            text_ids = text_ids[offsets_to_segment_ids(offsets)]
            pair_text_ids, pair_word_ids = np.divmod(
                distinct(text_ids << 32 | word_ids), 1 << 32
            )
            occurrences = (
                pair_word_ids,
                pair_word_ids[is_toxic[pair_text_ids]],
                word_ids[~is_toxic[text_ids]],
            )
            counts = [
                np.bincount(ids, minlength=len(vocabulary)) for ids in occurrences
            ]
            yield pa.record_batch(
                [vocabulary.cast(pa.binary()), *counts], names=["word", *count_cols]
            )

    count_cols = ("texts", "toxic", "clean_uses")
    partial_counts = sample.mapInArrow(
        count_words, "word binary, texts long, toxic long, clean_uses long"
    )
    return partial_counts.groupBy("word").agg(
        *[F.sum(name).alias(name) for name in count_cols]
    )


def _compute_word_log_odds(word_counts: DataFrame) -> DataFrame:
    """For each `word` seen in a toxic text, compute the `log_odds` that a text containing it is toxic.

    Estimates for rare words are noisy, so each word's toxic rate is smoothed towards the highest rate of its n-grams.
    """
    padded = F.concat(F.lit(b" "), "word", F.lit(b" "))
    starts = F.sequence(
        F.lit(1), F.greatest(F.length(padded) - FRAGMENT_BYTES + 1, F.lit(1))
    )
    ngrams = F.array_distinct(
        F.transform(starts, lambda start: F.substring(padded, start, FRAGMENT_BYTES))
    )
    word_ngrams = word_counts.withColumn("fragment", F.explode(ngrams))
    ngram_rates = word_ngrams.groupBy("fragment").agg(
        (F.sum("toxic") / (F.sum("texts") + DOUBT)).alias("share")
    )
    smoothed_rate = (F.col("toxic") + DOUBT * F.max("share")) / (F.col("texts") + DOUBT)
    return (
        word_ngrams.filter("toxic > 0")
        .join(ngram_rates, "fragment")
        .groupBy(*word_counts.columns)
        .agg(F.log(smoothed_rate / (1 - smoothed_rate)).alias("log_odds"))
        .select("word", "log_odds")
    )


def _select_toxic_sentences(
    texts: DataFrame, log_odds: DataFrame, settings: TrainingSettings
) -> dict[tuple, bytes]:
    """Return the top-scoring sentences of the toxic `texts`, each mapped to its word with the highest log odds."""

    def explode_sentences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, sentences in _tokenize_blocks(batches, settings.reader):
            sizes = np.bincount(sentences.text)
            words = sentences.words(np.arange(len(sentences.text)))
            doc_ids = batch["doc_id"].take(sentences.text)
            yield pa.record_batch(
                {"doc_id": doc_ids, "number": ranges(0 * sizes, sizes), "words": words}
            )

    key_cols = ["doc_id", "number"]
    sentences = materialize(
        texts.mapInArrow(
            explode_sentences, "doc_id long, number long, words array<binary>"
        ),
        "lines",
    )
    scored_words = balanced_join(
        sentences.select(*key_cols, F.explode("words").alias("word")),
        log_odds,
        ["word"],
        F.struct(*key_cols),
    )
    scored_sentences = (
        scored_words.groupBy(*key_cols)
        .agg(F.max(F.struct("log_odds", "word")).alias("mark"))
        .select(*key_cols, "mark.*")
    )
    top_sentences = (
        top_rows(
            scored_sentences,
            ["doc_id"],
            [F.desc("log_odds"), "number"],
            settings.sentences_per_text,
        )
        .withColumn("worst", F.max("log_odds").over(Window.partitionBy("doc_id")))
        .filter(
            F.col("log_odds")
            > F.greatest(F.col("worst") - SLACK, F.lit(settings.least_odds))
        )
        .join(sentences, key_cols)
    )
    words, keywords = (
        top_sentences.select(F.sort_array("words").alias("words"), "word")
        .toArrow()
        .to_pydict()
        .values()
    )
    return dict(sorted(zip(map(tuple, words), keywords)))


def _find_benign_word_pairs(
    keywords: Collection[bytes], word_counts: DataFrame, settings: TrainingSettings
) -> list[bytes]:
    """Find two-word splits of `keywords` whose parts are frequent enough in clean texts to be adjacent by chance."""
    splits = [(word[:i], word[i:]) for word in keywords for i in range(1, len(word))]
    lookup_words = pa.table(
        {
            "word": pa.array(
                sorted({part for pair in splits for part in pair}), pa.binary()
            )
        }
    )
    frequency = F.try_divide(
        "clean_uses", word_counts.agg(F.sum("clean_uses")).scalar()
    )
    matched_words = word_counts.filter("clean_uses > 0").join(
        word_counts.sparkSession.createDataFrame(lookup_words), "word", "left_semi"
    )
    frequencies = Counter(
        dict(
            zip(*matched_words.select("word", frequency).toArrow().to_pydict().values())
        )
    )
    return [
        left + b" " + right
        for left, right in splits
        if frequencies[left] * frequencies[right] > settings.chance_rate
    ]


def _obfuscated_variants(keyword_counts: dict[bytes, int]) -> list[bytes]:
    """Generate variants of recurring keywords with one random letter or digit inserted, and also two for long words."""
    rng = random.Random(0)

    def insert_char(word: bytes) -> bytes:
        position = rng.randrange(1, max(len(word), 2))
        return (
            word[:position]
            + rng.choice(ascii_lowercase + digits).encode()
            + word[position:]
        )

    base_words = [
        word
        for word, count in keyword_counts.items()
        if count >= RECURRING
        for _ in range(min(2 * count, MOST_DISGUISES))
    ]
    variants = [insert_char(word) for word in base_words] + [
        insert_char(insert_char(word))
        for word in base_words
        if len(word) >= LONG_WORD_LENGTH
    ]
    rng.shuffle(variants)
    return variants
