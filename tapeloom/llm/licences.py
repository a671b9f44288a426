"""Detect licences in documents using a word-level generalised suffix automaton built from licence templates.

Each text is streamed through the automaton once, in linear time regardless of the number of templates, to find the
longest template substring ending at each word. Full template matches are detected directly. Long partial matches are
also chained when they appear in the same order in both the text and a template, so a notice is still recognised if it
includes a copyright holder's name, is partly reworded or is truncated. No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.llm.corpus import select_id_and_text
from tapeloom.llm.licence_templates import LicenceTemplate, build_standard_templates
from tapeloom.llm.suffix_automaton import SuffixAutomaton

# Words consist of ASCII alphanumerics and non-ASCII characters. The table lowercases A-Z and maps separators to spaces.
WORD_PATTERN = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
NORMALISATION_TABLE = bytes(
    byte if WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

# The automaton is serialised to every task, where it uses about 1 KB of memory per word.
MAX_TEMPLATE_WORDS = 300_000
# Score for a document that matches only a licence family name.
NAME_MATCH_SCORE = 0.5

SPAN_TYPE = pa.struct(
    {"label": pa.string(), "base": pa.bool_(), "coverage": pa.float64()}
    | dict.fromkeys(
        ("start", "end", "start_word", "end_word", "template_start", "template_end"),
        pa.int64(),
    )
)
SCAN_RESULT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(SPAN_TYPE)}
)


@dataclass(frozen=True)
class ChainingSettings:
    """Thresholds for chaining partial matches.

    Matches of at least `match_words` are chained across gaps of up to `gap_words`. A chain must cover at least
    `covered_words` to qualify.
    """

    match_words: int = 4
    gap_words: int = 25
    covered_words: int = 12


class MatchChain(NamedTuple):
    """Aligned, end-exclusive word ranges in a text and a `template`. `covered` is the number of matched words."""

    start: int
    end: int
    template: int
    template_start: int
    template_end: int
    covered: int


class LicenceScanner:
    """Scans individual texts for licences using a suffix automaton built from `templates`."""

    def __init__(
        self,
        templates: Sequence[LicenceTemplate],
        chaining: ChainingSettings = ChainingSettings(),
    ):
        sequences = [_tokenize(template.text.encode()) for template in templates]
        self.templates = list(templates)
        self.chaining = chaining
        self.sizes = list(map(len, sequences))
        if sum(self.sizes) > MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The templates have over {MAX_TEMPLATE_WORDS} words; scan for them in several parts"
            )
        self.automaton = SuffixAutomaton(sequences, chaining.match_words)
        self.shortest = min([chaining.match_words, *self.sizes])

    def scan(self, text_bytes: bytes) -> tuple[int, list[tuple]]:
        """Return the word count and ordered licence spans of a UTF-8 text."""
        words = _tokenize(text_bytes)
        full_matches, maximal_matches = self._matches(words)
        if not full_matches and not maximal_matches:
            return len(words), []
        name_matches = [
            chain for chain in full_matches if self.templates[chain.template].base
        ]
        candidates = [
            chain
            for chain in (*full_matches, *self._chains(maximal_matches))
            if not self.templates[chain.template].base
        ]
        chains = sorted([*name_matches, *self._best_apart(candidates, len(words))])
        boundary_indices = {
            index for chain in chains for index in (chain.start, chain.end - 1)
        }
        indexed_words = zip(
            range(max(boundary_indices, default=-1) + 1),
            WORD_PATTERN.finditer(text_bytes.decode(errors="replace")),
        )
        offsets = {
            index: word.span()
            for index, word in indexed_words
            if index in boundary_indices
        }
        return len(words), [
            self._span(chain, offsets[chain.start][0], offsets[chain.end - 1][1])
            for chain in chains
        ]

    def _matches(
        self, words: list[bytes]
    ) -> tuple[list[MatchChain], dict[int, tuple[int, int]]]:
        """Return the full template matches and a {start: (end, state)} map of maximal matches long enough to chain."""
        full_matches, maximal_matches = [], {}
        for end, length, state in self.automaton.matching_statistics(
            words, self.shortest
        ):
            for template_id in self.automaton.wholes[state]:
                if (size := self.sizes[template_id]) <= length:
                    full_matches.append(
                        MatchChain(end - size, end, template_id, 0, size, size)
                    )
            if length >= self.chaining.match_words:
                maximal_matches[end - length] = end, state
        return full_matches, maximal_matches

    def _chains(
        self, maximal_matches: dict[int, tuple[int, int]]
    ) -> Iterator[MatchChain]:
        """Yield the highest-coverage chain ending at each template occurrence of a match, if it covers enough words."""
        max_gap = self.chaining.gap_words
        active_chains = defaultdict(list)
        for start, (end, state) in maximal_matches.items():
            length = end - start
            for template_id, template_end in self.automaton.places[state]:
                predecessors = [
                    chain
                    for chain in active_chains[template_id]
                    if start - chain.end <= max_gap
                ]
                best_chain = MatchChain(
                    start, end, template_id, template_end - length, template_end, length
                )
                for chain in predecessors:
                    gain = min(
                        length, end - chain.end, template_end - chain.template_end
                    )
                    if (
                        gain > 0
                        and template_end - length - chain.template_end <= max_gap
                        and chain.covered + gain > best_chain.covered
                    ):
                        best_chain = chain._replace(
                            end=end,
                            template_end=template_end,
                            covered=chain.covered + gain,
                        )
                active_chains[template_id] = [*predecessors, best_chain]
                if best_chain.covered >= self.chaining.covered_words:
                    yield best_chain

    def _best_apart(
        self, chains: Iterable[MatchChain], word_count: int
    ) -> Iterator[MatchChain]:
        """Greedily select non-overlapping chains, ranked by covered word count times coverage.

        Licences share much of their wording, so several chains can match the same words.
        """
        used_mask = bytearray(word_count)
        for chain in sorted(
            chains,
            key=lambda candidate: (
                -candidate.covered * self._coverage(candidate),
                candidate,
            ),
        ):
            if used_mask.find(1, chain.start, chain.end) < 0:
                used_mask[chain.start : chain.end] = b"\1" * (chain.end - chain.start)
                yield chain

    def _coverage(self, chain: MatchChain) -> float:
        return chain.covered / self.sizes[chain.template]

    def _span(self, chain: MatchChain, start: int, end: int) -> tuple:
        label, _, is_base = self.templates[chain.template]
        word_offsets = chain.start, chain.end, chain.template_start, chain.template_end
        return label, is_base, self._coverage(chain), start, end, *word_offsets


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    chaining: ChainingSettings = ChainingSettings(),
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, the `spans` matching `templates`, their sorted `labels` and a `score`.

    Each span has a `label`, start and end offsets in both code points and words, the matched word range in the
    template, and the fraction of the template covered. Matching ignores ASCII case, punctuation and whitespace. The
    score is the maximum span coverage, with `base` name matches scored as `NAME_MATCH_SCORE`.

    Null and empty texts have no words or spans and score 0, and texts are never truncated. Every input row produces
    one output row, regardless of its ID or any duplicates. Other columns are ignored, and empty input produces empty
    output.
    """
    scanner = LicenceScanner(
        build_standard_templates() if templates is None else templates, chaining
    )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [scanner.scan(text.as_py()) for text in batch["text"]]
            yield pa.record_batch(
                [
                    batch["doc_id"],
                    *([result[index] for result in results] for index in (0, 1)),
                ],
                SCAN_RESULT_SCHEMA,
            )

    texts_df = select_id_and_text(docs_df).withColumn(
        "text", F.col("text").cast("binary")
    )
    scores = F.transform(
        "spans",
        lambda span: F.when(span["base"], NAME_MATCH_SCORE).otherwise(span["coverage"]),
    )
    return texts_df.mapInArrow(
        scan_batches, from_arrow_schema(SCAN_RESULT_SCHEMA)
    ).withColumns(
        {
            "labels": distinct_span_labels(F.col("spans")),
            "score": F.coalesce(F.array_max(scores), F.lit(0.0)),
        }
    )


def distinct_span_labels(spans: Column) -> Column:
    """Return the sorted, distinct labels of `spans`."""
    return F.sort_array(F.array_distinct(spans["label"]))


def _tokenize(text_bytes: bytes) -> list[bytes]:
    return text_bytes.translate(NORMALISATION_TABLE).split()
