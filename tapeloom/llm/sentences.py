"""Tokenize texts into sentences of normalised words, for models that must be robust to simple obfuscation."""

import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    distinct,
    flatten_bytes,
    to_list_array,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)

BLANK, MARK, STOP, LETTER = range(4)
SENTENCE_TERMINATORS = ".!?…。！？"


class TokenizedSentences(NamedTuple):
    """Dictionary-encoded sentences: vocabulary, word codes, sentence offsets and each sentence's source text index."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    text: np.ndarray

    def reduce(self, ufunc: np.ufunc, word_values: np.ndarray) -> np.ndarray:
        """Aggregate each sentence with `ufunc` (e.g. sum or maximum), given one value per vocabulary word."""
        return ufunc.reduceat(word_values[self.codes], self.bounds[:-1])

    def words(self, indices: np.ndarray) -> pa.Array:
        """Return the sentences at `indices` as lists of words."""
        lengths = np.diff(self.bounds)[indices]
        words = self.vocabulary.take(self.codes[ranges(self.bounds[indices], lengths)])
        return to_list_array(words.cast(pa.binary()), lengths_to_offsets(lengths))


@dataclass(frozen=True)
class SentenceTokenizer:
    """Splits full texts into sentences of words, including de-obfuscated word candidates.

    Every lower-cased run of Unicode letters and digits is a word. Adjacent runs are also emitted as a merged word if
    only punctuation separates them ("f.o.o"), if they are single letters ("f o o"), or if they spell one of the `known`
    words ("fo o") and are not in `innocent`, an allowlist of space-separated pairs.

    A sentence ends at a line break or at a terminator that ends a word. Words are deduplicated per sentence, so
    repeating a harmless word has no effect. Words longer than `word_bytes` and sentences longer than `sentence_words`
    are split into windows with 50% overlap, so nothing is dropped and any span under half a window appears intact.
    """

    word_bytes: int = 32
    sentence_words: int = 48
    known: Collection[bytes] = ()
    innocent: Collection[bytes] = ()

    def read(self, texts: pa.Array) -> TokenizedSentences:
        data, text_bounds = flatten_bytes(pc.utf8_lower(texts))
        classes = _classify_bytes(data)
        is_letter = classes == LETTER
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = is_letter[1:] != is_letter[:-1]
        is_boundary[text_bounds] = True
        starts = np.flatnonzero(is_boundary[:-1] & is_letter)
        ends = np.flatnonzero(is_boundary[1:] & is_letter) + 1
        # From here on, offsets index the letters-only buffer, so merged runs are contiguous.
        letters = data[is_letter]
        offsets = lengths_to_offsets(ends - starts)
        text_ids = offsets_to_segment_ids(np.searchsorted(starts, text_bounds))

        is_separator = np.append(classes == BLANK, True)
        is_separator[text_bounds] = True
        sentence_ends = np.flatnonzero(
            (classes == STOP) & is_separator[1:] | (data == ord("\n"))
        )
        sentence_bounds = distinct(
            np.searchsorted(starts, np.append(sentence_ends, text_bounds))
        )
        token_ids = np.cumsum(is_separator, dtype=np.int32)[starts]
        is_single_char = ends - starts == _utf8_char_widths(data[starts])
        char_group_ids = np.cumsum(~(is_single_char & np.roll(is_single_char, 1)))
        merged = [
            _find_multi_member_groups(find_run_starts(text_ids, ids), len(starts))
            for ids in (token_ids, char_group_ids)
        ]
        runs = np.arange(len(starts))
        first, stop = map(
            np.concatenate,
            zip(
                (runs, runs + 1),
                *merged,
                *self._spelt_known(letters, offsets, text_ids),
            ),
        )

        word_ids, window_offsets, sizes = _build_overlapping_windows(
            offsets[stop] - offsets[first], self.word_bytes
        )
        first = first[word_ids]
        encoded = _gather_byte_ranges(
            letters, offsets[first] + window_offsets, sizes
        ).dictionary_encode()
        sentence_ids = offsets_to_segment_ids(sentence_bounds)[first]
        stride = self.sentence_words // 2
        window_sentences = _build_overlapping_windows(
            np.diff(sentence_bounds), self.sentence_words
        )[0]
        window_bounds = np.searchsorted(
            window_sentences, np.arange(len(sentence_bounds))
        )
        window_ids = (
            window_bounds[sentence_ids]
            + (first - sentence_bounds[sentence_ids]) // stride
        )
        codes = encoded.indices.to_numpy()
        has_previous = window_ids > window_bounds[sentence_ids]
        current = np.minimum(window_ids, window_bounds[sentence_ids + 1] - 1)
        previous = window_ids[has_previous] - 1
        keys = distinct(
            np.concatenate(
                [current << 32 | codes, previous << 32 | codes[has_previous]]
            )
        )
        bounds = np.searchsorted(keys, np.arange(len(window_sentences) + 1) << 32)
        return TokenizedSentences(
            encoded.dictionary,
            keys & 0xFFFFFFFF,
            bounds,
            text_ids[sentence_bounds[window_sentences]],
        )

    def _spelt_known(
        self, letters: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (first, stop) spans of adjacent runs that spell a known word, extending each while it is a prefix."""
        prefixes = {word[:size] for word in self.known for size in range(1, len(word))}
        runs = to_binary_array(letters, offsets)
        first = np.flatnonzero(_is_in(runs, prefixes))
        run_count = 1
        while len(first := first[first + run_count < len(text_ids)]):
            first = first[text_ids[first + run_count] == text_ids[first]]
            run_count = run_count + 1
            candidates = _gather_byte_ranges(
                letters, offsets[first], offsets[first + run_count] - offsets[first]
            )
            hits = first[_is_in(candidates, self.known)]
            first = first[_is_in(candidates, prefixes)]
            if run_count == 2:
                pairs = pc.binary_join_element_wise(
                    runs.take(hits), runs.take(hits + 1), pa.scalar(b" ", runs.type)
                )
                hits = hits[~_is_in(pairs, self.innocent)]
            yield hits, hits + run_count


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return the character class of each byte. Each distinct multi-byte character is looked up once."""
    classes = np.array(
        [*(_classify_character(chr(byte)) for byte in range(128)), *[LETTER] * 128],
        np.uint8,
    )[data]
    starts = np.flatnonzero(data >= 0xC0)
    widths = _utf8_char_widths(data[starts])
    encoded = _gather_byte_ranges(data, starts, widths).dictionary_encode()
    char_classes = np.array(
        [_classify_character(char.decode()) for char in encoded.dictionary.to_pylist()],
        np.uint8,
    )[encoded.indices]
    non_letter = char_classes != LETTER
    classes[ranges(starts[non_letter], widths[non_letter])] = np.repeat(
        char_classes[non_letter], widths[non_letter]
    )
    return classes


def _classify_character(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return LETTER
    return (
        BLANK
        if character.isspace()
        else STOP if character in SENTENCE_TERMINATORS else MARK
    )


def _utf8_char_widths(lead_bytes: np.ndarray) -> np.ndarray:
    """Return the byte length of each UTF-8 character, given its lead byte."""
    return (
        1
        + (lead_bytes >= 0xC0).astype(np.int64)
        + (lead_bytes >= 0xE0)
        + (lead_bytes >= 0xF0)
    )


def _find_multi_member_groups(
    starts: np.ndarray, total: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (start, stop) indices of groups with more than one member."""
    stops = np.append(starts, total)[1:]
    return starts[stops - starts > 1], stops[stops - starts > 1]


def _build_overlapping_windows(
    lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (segment, offset, size) of sliding windows over segments of `lengths`, with a stride of half `width`."""
    counts = 1 + np.maximum(lengths - width + width // 2 - 1, 0) // (width // 2)
    segment = offsets_to_segment_ids(lengths_to_offsets(counts))
    offset = ranges(np.zeros_like(counts), counts) * (width // 2)
    return segment, offset, np.minimum(lengths[segment] - offset, width)


def _gather_byte_ranges(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    return to_binary_array(data[ranges(starts, sizes)], lengths_to_offsets(sizes))


def _is_in(words: pa.Array, value_set: Collection[bytes]) -> np.ndarray:
    return pc.is_in(words, pa.array(list(value_set), words.type)).to_numpy(
        zero_copy_only=False
    )
