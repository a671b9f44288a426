"""Detect and redact PII with weak supervision, using only built-in Spark functions.

1. Regexes extract candidate spans: the leftmost, non-overlapping matches for each PII kind.
2. Format, gazetteer and context labelers vote on each candidate.
3. Expectation-maximisation over the votes of the whole corpus estimates each labeler's accuracy.
4. The resulting labels train a logistic span classifier. It also uses shape and context features (`traits`), so it can
   classify candidates on which the labelers abstain or disagree.

Emails, IP addresses, card numbers and international phone numbers that pass validation are accepted regardless of the
classifier. Text is read once and never shuffled. Only the counts per combination of kind, votes and traits are
collected to the driver, and there are fewer than 120,000 combinations.
"""

from dataclasses import dataclass
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import let, merge_spans, replace_spans, prefix_scan
from tapeloom.llm.corpus import text_or_empty
from tapeloom.llm.label_model import LabelModel, sigmoid, vote
from tapeloom.llm.pii_kinds import (
    NEGATIVE_CUES,
    PII_KINDS,
    PLACEHOLDER_PATTERN,
    PiiKind,
    build_prefilters,
)
from tapeloom.workspace import materialize

LABELERS = ("format", "gazetteer", "placeholder", "cue", "counter_cue", "glued")
CONTEXT_CHARS = 32
TRAITS, TRAIT_VALUES = 3, 4
# Span features are numerous and individually weak, so they are regularised more strongly than votes.
VOTE_PENALTY, TRAIT_PENALTY = 0.05, 2.0
NEWTON_STEPS = 30


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression on votes and per-kind span features, with estimated labeler accuracies (`reliabilities`)."""

    reliabilities: dict[str, float]
    vote_weights: list[float]
    trait_weights: list[float]

    @classmethod
    def fit(cls, candidates_df: DataFrame) -> "SpanClassifier":
        """Fit on the `candidates` of all rows, weighting each candidate by the label model's confidence."""
        histogram = sorted(
            candidates_df.select(F.inline("candidates"))
            .groupBy("votes", "traits")
            .count()
            .collect()
        )
        votes = np.array([row.votes for row in histogram], float).reshape(
            -1, len(LABELERS)
        )
        counts = np.array([row["count"] for row in histogram], float)
        features = np.zeros((len(histogram), len(PII_KINDS) * TRAITS * TRAIT_VALUES))
        for i, row in enumerate(histogram):
            features[i, row.traits] = 1

        label_model = LabelModel.fit(votes, counts)
        soft_labels = label_model.expected_truth(votes)
        penalties = np.repeat(
            [VOTE_PENALTY, TRAIT_PENALTY], [votes.shape[1], features.shape[1]]
        )
        weights = _fit_logistic(
            np.hstack([votes, features]),
            soft_labels > 0,
            counts * np.abs(soft_labels),
            penalties,
        ).tolist()
        reliabilities = dict(zip(LABELERS, label_model.accuracies.tolist()))
        return cls(reliabilities, weights[: len(LABELERS)], weights[len(LABELERS) :])

    def probability(self, candidate: Column) -> Column:
        """Return the probability that the candidate is PII."""
        feature_weights = F.lit(self.trait_weights)
        vote_logit = sum(
            candidate["votes"][i] * weight for i, weight in enumerate(self.vote_weights)
        )
        return sigmoid(
            F.aggregate(
                candidate["traits"], vote_logit, lambda acc, i: acc + feature_weights[i]
            )
        )

    def accepted(self, candidates: Column) -> Column:
        """Keep candidates that are accepted by rule (`base`) or have a PII probability above 0.5."""
        return F.filter(
            candidates,
            lambda candidate: candidate["base"] | (self.probability(candidate) > 0.5),
        )


def detect_pii(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and PII `spans` (kind, start, end, base), sorted by start and then by kind.

    Offsets are in code points. Spans accepted only by the classifier are dropped if nested in another span. Null or
    empty text has no spans. Duplicate rows and null ids are processed normally, and empty input returns no rows.
    """
    candidates_df = materialize(
        docs.select(
            "doc_id", find_candidate_spans(text_or_empty()).alias("candidates")
        ),
        "candidates",
    )
    spans = _drop_nested_spans(
        SpanClassifier.fit(candidates_df).accepted(F.col("candidates"))
    )
    sorted_spans = F.sort_array(
        F.transform(
            spans, lambda span: _select_fields(span, "start", "kind", "end", "base")
        )
    )
    named_spans = F.transform(
        sorted_spans, lambda span: span.withField("kind", _kind_name(span))
    )
    return candidates_df.select("doc_id", named_spans.alias("spans"))


def redact_pii(docs: DataFrame) -> DataFrame:
    """Replace each PII span in `text` with a tag such as [EMAIL], preserving all rows and columns of `docs`.

    Overlapping or adjacent spans are merged under the first span's tag. Text without spans, including null, is unchanged.
    """
    df = docs.select(
        F.struct("*").alias("row"),
        find_candidate_spans(text_or_empty()).alias("candidates"),
    )
    candidates_df = materialize(df, "candidates")
    accepted_spans = SpanClassifier.fit(candidates_df).accepted(F.col("candidates"))
    byte_spans = F.transform(
        accepted_spans,
        lambda span: _select_fields(span, "byte_start", "byte_end", "kind"),
    ).cast("array<struct<start: int, end: int, kind: int>>")
    redacted = replace_spans(
        F.col("row.text").cast("binary"),
        merge_spans(byte_spans),
        lambda span: F.printf(F.lit("[%S]"), _kind_name(span)),
    )
    return candidates_df.select(
        F.col("row").withField("text", redacted).alias("row")
    ).select("row.*")


def find_candidate_spans(text: Column) -> Column:
    """Return all candidate spans in `text`, each with its offsets, kind index, `base`, `votes` and `traits`."""

    def extract_matches(prefilters: Column) -> Column:
        by_kind = (
            F.when(
                prefilters[kind.clue] if kind.clue else F.lit(True),
                _matches(text, kind),
            )
            for kind in PII_KINDS
        )
        return F.flatten(F.array_compact(F.array(*by_kind)))

    return F.transform(
        let(build_prefilters(text), extract_matches),
        lambda match: _apply_labelers(match),
    )


def _matches(text: Column, kind: PiiKind) -> Column:
    """Return matches of `kind` with offsets and context, or null. Offsets are prefix sums of gap and match lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def end_offsets(length_fn) -> Column:
            return prefix_scan(
                F.transform(
                    values, lambda value, i: length_fn(gaps[i]) + length_fn(value)
                ),
                add,
            )

        def build_match(end: Column, i: Column) -> Column:
            return F.struct(
                F.lit(PII_KINDS.index(kind)).alias("kind"),
                (end["chars"] - F.length(values[i])).alias("start"),
                end["chars"].alias("end"),
                (end["bytes"] - F.octet_length(values[i])).alias("byte_start"),
                end["bytes"].alias("byte_end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], F.lit(2)).alias("after"),
            )

        def pair_offsets(char_offset: Column, byte_offset: Column) -> Column:
            return F.struct(char_offset.alias("chars"), byte_offset.alias("bytes"))

        return F.transform(
            F.zip_with(
                end_offsets(F.length), end_offsets(F.octet_length), pair_offsets
            ),
            build_match,
        )

    return let(
        F.regexp_extract_all(text, F.lit(kind.pattern), 0),
        lambda values: F.when(
            F.size(values) > 0,
            let(F.split(text, kind.pattern), lambda gaps: locate_matches(values, gaps)),
        ),
    )


def _apply_labelers(match: Column) -> Column:
    """Add labeler votes and span features to a match, and drop its text fields."""
    value = match["value"]
    before = match["before"]
    after = match["after"]

    def select_by_kind(conditions: dict[PiiKind, Column]) -> Column:
        return F.coalesce(
            *(
                F.when(match["kind"] == PII_KINDS.index(kind), condition)
                for kind, condition in conditions.items()
            )
        )

    def follows_cue(cues: str, max_words_between: int) -> Column:
        return before.rlike(
            rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+$"
        )

    is_valid = select_by_kind({kind: kind.check(value) for kind in PII_KINDS})
    has_cue = select_by_kind({kind: follows_cue(kind.cues, 2) for kind in PII_KINDS})
    in_gazetteer = select_by_kind(
        {kind: value.rlike(kind.gazetteer) for kind in PII_KINDS if kind.gazetteer}
    )
    needs_cue = select_by_kind({kind: F.lit(kind.needs_cue) for kind in PII_KINDS}) & (
        ~in_gazetteer | is_valid.eqNullSafe(False)
    )
    votes = {
        "format": vote(yes=is_valid, no=~is_valid),
        "gazetteer": vote(yes=in_gazetteer),
        "placeholder": vote(no=value.rlike(PLACEHOLDER_PATTERN)),
        "cue": vote(yes=has_cue, no=needs_cue & ~has_cue),
        "counter_cue": vote(no=follows_cue(NEGATIVE_CUES, 1)),
        "glued": vote(
            no=before.rlike(r"[\p{L}0-9]-?\z") | after.rlike(r"^-?[\p{L}0-9]")
        ),
    }
    features = (
        F.least(F.floor(F.length(value) / 8), F.lit(TRAIT_VALUES - 1)),
        F.ceil(
            (TRAIT_VALUES - 1) * F.regexp_count(value, F.lit("[0-9]")) / F.length(value)
        ),
        F.when(before.rlike(r"[:=]\W{0,3}\z"), 1)
        .when(before.rlike(r"(?:^|[\n.!?])\x20?\z"), 2)
        .otherwise(0),
    )
    feature_indices = (
        (match["kind"] * TRAITS + i) * TRAIT_VALUES + feature
        for i, feature in enumerate(features)
    )
    return F.struct(
        *(
            match[name].alias(name)
            for name in ("kind", "start", "end", "byte_start", "byte_end")
        ),
        (
            select_by_kind({kind: F.lit(kind.base) for kind in PII_KINDS}) & is_valid
        ).alias("base"),
        F.array(*(votes[name] for name in LABELERS)).alias("votes"),
        F.array(*feature_indices).cast("array<int>").alias("traits"),
    )


def _drop_nested_spans(spans: Column) -> Column:
    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span["base"]
            | (i == 0)
            | (span["end"] > F.get(max_ends, i - 1)),
        )

    keyed_spans = F.transform(
        spans,
        lambda span: F.struct(
            span["start"], -span["end"], ~span["base"], span.alias("span")
        ),
    )
    return let(
        F.sort_array(keyed_spans)["span"],
        lambda sorted_spans: let(
            prefix_scan(sorted_spans["end"], F.greatest),
            lambda max_ends: filter_nested(sorted_spans, max_ends),
        ),
    )


def _select_fields(span: Column, *names: str) -> Column:
    return F.struct(*(span[name].alias(name) for name in names))


def _kind_name(span: Column) -> Column:
    return F.lit([kind.name for kind in PII_KINDS])[span["kind"]]


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Fit a weighted, L2-regularised logistic regression using Newton's method with a bounded step size."""
    weights = np.zeros(features.shape[1])
    for _ in range(NEWTON_STEPS):
        predicted = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (sample_weights * (predicted - labels)) + penalties * weights
        )
        hessian = (
            features.T * (sample_weights * predicted * (1 - predicted))
        ) @ features + np.diag(penalties)
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return weights
