"""The gap-weighted subsequence kernel on words (Lodhi et al., 2002), and its Nyström approximation.

Two words are similar if they share subsequences, each discounted for the bytes that it skips. Inserting a character
into a word preserves all its subsequences at a lower weight, whereas it would break most of its n-grams.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tapeloom.llm.batches import (
    iter_chunk_slices,
    flatten_bytes,
    offsets_to_segment_ids,
    ranges,
    find_run_starts,
)

CHUNK_BYTES = 1 << 14
CODE_BITS, GAP_BITS = 32, 4


@dataclass(frozen=True)
class SubsequenceKernel:
    """Kernel on subsequences of `order` bytes (at most 4) that skip up to `max_gap` bytes, scaled by `decay` per skip.

    The kernel is normalised and raised to `degree`, so that weak similarities do not accumulate over a long sentence.
    """

    order: int = 4
    max_gap: int = 2
    decay: float = 0.7
    degree: int = 2

    def features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's L2-normalised sparse vector as (word, subsequence, weight) arrays.

        Words are padded with a space at each end. A single letter has no features.
        """
        data, bounds = flatten_bytes(words)
        padded = np.insert(data, np.repeat(bounds, 2)[1:-1], ord(" ")).astype(np.int64)
        word_ids = offsets_to_segment_ids(bounds + 2 * np.arange(len(bounds)))
        keys = []
        for offsets in combinations(
            range(1, self.order + self.max_gap), self.order - 1
        ):
            starts = np.flatnonzero(word_ids[: -offsets[-1]] == word_ids[offsets[-1] :])
            codes = padded[starts]
            for offset in offsets:
                codes = codes << 8 | padded[starts + offset]
            keys.append(
                (word_ids[starts] << CODE_BITS | codes) << GAP_BITS
                | (offsets[-1] + 1 - self.order)
            )
        sorted_keys = np.sort(np.concatenate(keys))
        discounts = self.decay ** np.arange(self.max_gap + 1)
        run_starts = find_run_starts(sorted_keys >> GAP_BITS)
        weights = np.add.reduceat(
            discounts[sorted_keys & ((1 << GAP_BITS) - 1)], run_starts
        )
        feature_keys = sorted_keys[run_starts] >> GAP_BITS
        word_ids = feature_keys >> CODE_BITS
        codes = feature_keys & ((1 << CODE_BITS) - 1)
        return (
            word_ids,
            codes,
            weights / np.sqrt(np.bincount(word_ids, weights**2))[word_ids],
        )


class Landmarks:
    """A fixed set of reference words for similarity queries, with an inverted index from subsequence to landmarks."""

    def __init__(self, kernel: SubsequenceKernel, words: list[bytes]):
        self.kernel, self.words = kernel, words
        landmark_ids, codes, weights = kernel.features(pa.array(words, pa.binary()))
        order = np.argsort(codes, kind="stable")
        self.landmark = landmark_ids[order]
        self.weight = weights[order]
        self.starts = find_run_starts(codes[order])
        self.codes, self.sizes = codes[order][self.starts], np.diff(
            self.starts, append=len(codes)
        )

    def similarities(self, words: pa.Array) -> Iterator[np.ndarray]:
        """Yield the kernel matrix between `words` and the landmarks, in chunks of a few hundred rows."""
        for chunk in iter_chunk_slices(words, CHUNK_BYTES):
            word_ids, codes, weights = self.kernel.features(words[chunk])
            code_idx = pc.index_in(codes, pa.array(self.codes)).fill_null(-1).to_numpy()
            shared = np.flatnonzero(code_idx >= 0)
            sizes = self.sizes[code_idx[shared]]
            postings = ranges(self.starts[code_idx[shared]], sizes)
            shape = (chunk.stop - chunk.start, len(self.words))
            cells = (
                np.repeat(word_ids[shared] * shape[1], sizes) + self.landmark[postings]
            )
            cosines = np.bincount(
                cells,
                np.repeat(weights[shared], sizes) * self.weight[postings],
                shape[0] * shape[1],
            )
            kernel_values = cosines.astype(float)
            for _ in range(self.kernel.degree - 1):
                kernel_values *= cosines
            yield kernel_values.reshape(shape)

    def whitening(self) -> np.ndarray:
        """Return the matrix that maps similarities to Nyström features (Williams and Seeger, 2001)."""
        eigvals, eigvecs = np.linalg.eigh(
            np.vstack(list(self.similarities(pa.array(self.words, pa.binary()))))
        )
        return eigvecs[:, eigvals > 1e-8] / np.sqrt(eigvals[eigvals > 1e-8])
