"""Batch encoding of texts to token ids, using a tokenizer file from the `tokenizers` library.

The library encodes about 1 MB/s and spends most of that time on repeated words. To avoid this, texts are split into
pieces at the tokenizer's own boundaries, and only pieces missing from a per-task cache are sent to the library.
Cache lookups use a fixed-size hash table and verify each hit byte by byte, so hash collisions never affect the ids.
"""

import os
from array import array
from bisect import bisect_right
from dataclasses import dataclass, field
from itertools import chain, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapeloom.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    iter_chunk_slices,
    flatten_bytes,
    ranges,
)

BLOCK_BYTES = 6 << 20
CACHED_PIECES = 700_000
MAX_CACHE_BYTES = 32 << 20
PIECES_PER_CALL = 1000
SLOT_BITS = 22
PLAIN_WORD = "^ [A-Za-zÀ-ÖØ-öø-ÿА-я]+$"
WORDS_PER_LINE = 100

# Multilinear hashing: one random multiplier per byte position in a piece.
POSITION_MULTIPLIERS = np.random.default_rng(0).integers(0, 2**64, 64, np.uint64)

# Leading bytes of ASCII letters and of characters from U+00C0 to U+07FF. None of these is whitespace.
IS_WORD_START_BYTE = np.array(
    [chr(byte).isalpha() and byte < 128 or 0xC3 <= byte <= 0xDF for byte in range(256)]
)

# Every pair of these is placed around each delimiter to check that splitting is safe for a given tokenizer.
PROBE_PARTS = (
    *("word", "Éa", "it's", "ΑΣ", "7", "語", ".", ",", "'"),
    *(" ", "  ", "\n", "\n\n", "\t", "\u00a0", "\u0301"),
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized with the job so executors do not need access to the file."""

    definition: str = field(repr=False)
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls, name: str, folder: str | None = None, specials_as_text: bool = False
    ) -> "Vocabulary":
        """Load the tokenizer file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable.

        If `specials_as_text` is set, special tokens that appear literally in a text are encoded as ordinary text.
        """
        folder = folder or os.environ.get("TOKENIZER_DIR")
        if not folder:
            raise ValueError(
                "Pass the folder of the tokenizer files, or set TOKENIZER_DIR"
            )
        return cls(Path(folder, name).read_text(encoding="utf-8"), specials_as_text)


class Encoder:
    """Per-task batch encoder that appends `end_id` to each text and adds no other special tokens."""

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary.definition)
        self.tokenizer.encode_special_tokens = vocabulary.specials_as_text
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.end_id = end_id
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocab_items = self.tokenizer.get_vocab().items() if suffix else ()
        self.word_ends = np.array(
            [token_id for token, token_id in vocab_items if token.endswith(suffix)],
            "<u4",
        )
        self.pieces = _ByteStringPool()
        self.piece_ids = _ByteStringPool()
        self.entries = np.zeros(1 << SLOT_BITS, np.int32)
        self.by_pieces = self._cuts_change_nothing()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids of `texts` and the n + 1 offsets that delimit each text."""
        id_chunks = [np.empty(0, "<u4")]
        lengths = [np.empty(0, np.int64)]
        for chunk in iter_chunk_slices(texts):
            ids, offsets = (
                self._from_cache(texts[chunk])
                if self.by_pieces
                else self._from_library(texts[chunk])
            )
            id_chunks.append(np.insert(ids, offsets[1:], self.end_id))
            lengths.append(np.diff(offsets) + 1)
        # Otherwise Arrow retains freed pages for the lifetime of the worker, which far outlives this task.
        pa.default_memory_pool().release_unused()
        return np.concatenate(id_chunks), lengths_to_offsets(np.concatenate(lengths))

    def _cuts_change_nothing(self) -> bool:
        """Check that encoding a probe text piece by piece gives the same ids as encoding it whole.

        Tokenizers that merge across split points or mark the start of a text fail this check and bypass the cache.
        """
        probe = pa.array(
            ["".join(map("".join, product(PROBE_PARTS, " \n.,", PROBE_PARTS)))]
        )
        return np.array_equal(self._from_cache(probe)[0], self._from_library(probe)[0])

    def _from_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, "<u4")], []
        for start in range(0, len(texts), PIECES_PER_CALL):
            batch = (
                texts.slice(start, PIECES_PER_CALL)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_ids = [
                encoding.ids
                for encoding in self.tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
            lengths.extend(map(len, batch_ids))
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)

    def _from_cache(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_bytes(texts)
        split_offsets = _find_split_offsets(data, text_offsets)
        dict_encoded = to_binary_array(data, split_offsets).dictionary_encode()
        ids, byte_offsets = flatten_bytes(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return (
            ids.view("<u4"),
            byte_offsets[np.searchsorted(split_offsets, text_offsets)] // 4,
        )

    def _new_ids(self, pieces: pa.Array) -> pa.Array:
        """Encode uncached pieces and return the token ids of each.

        If the tokenizer has an end-of-word suffix, plain words are concatenated into lines, which halves the cost.
        """
        if len(self.word_ends):
            is_plain = pc.match_substring_regex(pieces, PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            data, offsets = flatten_bytes(pieces.filter(is_plain))
            lines = to_binary_array(
                data, np.append(offsets[:-1:WORDS_PER_LINE], offsets[-1])
            )
            ids, _ = self._from_library(lines.cast(pa.large_string()))
            end_offsets = 1 + np.flatnonzero(np.isin(ids, self.word_ends))
            # Every word has at least one end-of-word token, so equal counts mean each has exactly one.
            if len(end_offsets) == is_plain.sum():
                other_ids = to_binary_array(
                    *self._from_library(pieces.filter(~is_plain))
                )
                indices = (
                    np.where(
                        is_plain,
                        np.cumsum(is_plain),
                        len(end_offsets) + np.cumsum(~is_plain),
                    )
                    - 1
                )
                return pa.concat_arrays(
                    [to_binary_array(ids, np.append(0, end_offsets)), other_ids]
                ).take(indices)
        return to_binary_array(*self._from_library(pieces))

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct `pieces`, caching misses whose hash slot is empty."""
        slots = _hash_to_slots(pieces)
        cache_size = len(self.pieces)
        entries = self.entries[slots]
        entries[entries >= cache_size] = 0
        is_mismatch = pc.not_equal(self.pieces.take(entries), pieces).to_numpy(
            zero_copy_only=False
        )
        cacheable = np.flatnonzero(entries == 0)
        collisions = np.flatnonzero(is_mismatch & (entries > 0))
        misses = np.concatenate([cacheable, collisions])
        self.pieces.extend(pieces.take(cacheable))
        self.piece_ids.extend(
            self._new_ids(pieces.take(misses).cast(pa.large_string()))
        )
        entries[misses] = cache_size + np.arange(len(misses))
        ids = self.piece_ids.take(entries)

        # Frequent words appear early, so a full cache keeps its oldest entries.
        num_retained = min(
            CACHED_PIECES,
            self.pieces.within(MAX_CACHE_BYTES),
            self.piece_ids.within(MAX_CACHE_BYTES),
        )
        admitted = cacheable[entries[cacheable] < num_retained]
        self.entries[slots[admitted]] = entries[admitted]
        self.pieces.truncate(num_retained)
        self.piece_ids.truncate(num_retained)
        return ids


class _ByteStringPool:
    """Indexed byte strings in buffers that grow in place. Index 0 is the empty string, a sentinel for no entry."""

    def __init__(self):
        self.data = bytearray()
        self.bounds = array("q", [0, 0])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, indices: np.ndarray) -> pa.Array:
        return to_binary_array(
            np.frombuffer(self.data, np.uint8), np.frombuffer(self.bounds, np.int64)
        ).take(indices)

    def extend(self, strings: pa.Array) -> None:
        data, offsets = flatten_bytes(strings)
        self.bounds.frombytes((len(self.data) + offsets[1:]).tobytes())
        self.data.extend(data.data)

    def within(self, size: int) -> int:
        """Return the number of leading strings that fit in `size` bytes."""
        return bisect_right(self.bounds, size) - 1

    def truncate(self, count: int) -> None:
        del self.data[self.bounds[count] :], self.bounds[count + 1 :]


def _hash_to_slots(pieces: pa.Array) -> np.ndarray:
    """Return the hash table slot of each piece. All pieces must be non-empty."""
    data, offsets = flatten_bytes(pieces)
    positions = ranges(np.zeros(len(pieces), np.int64), np.diff(offsets)) % len(
        POSITION_MULTIPLIERS
    )
    return np.add.reduceat(POSITION_MULTIPLIERS[positions] * data, offsets[:-1]) >> (
        64 - SLOT_BITS
    )


def _find_split_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets at which to split `data` into pieces.

    Splits fall at text boundaries, before a space or on both sides of a newline that precedes a word, and before a
    period or comma that follows a word.
    """
    is_letter = IS_WORD_START_BYTE[data]
    is_newline = data == ord("\n")
    # The first letter of a text must not trigger a split in the previous text's trailing whitespace.
    is_letter[text_offsets[text_offsets < len(data)]] = False
    is_split = np.zeros(len(data) + 1, bool)
    is_split[:-2] = (is_newline | (data == ord(" ")))[:-1] & is_letter[1:]
    is_split[1:-1] |= is_newline[:-1] & is_letter[1:]
    is_split[1:-1] |= is_letter[:-1] & ((data == ord(".")) | (data == ord(",")))[1:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)
