"""Bloom filters built with aggregations and probed with column expressions.

A filter is an array of 64-bit words, so it can be stored in a table, joined, or passed to every task as a scalar
subquery. Each probe of a key sets or tests several bits of one word (Putze, Sanders and Singler, 2007). There are no
false negatives. The false positive rate is below 1e-3 with 32 bits per key and one probe, and below 1e-7 with 48 bits
per key and four probes.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_BITS = 64
BITS_PER_PROBE = 5
# Number of hash bits needed to address one bit within a word.
PLACE_BITS = 6
# `bloom_prefilter` allocates one word per key, capped at 8 MB.
MAX_WORDS = 1 << 20


@dataclass(frozen=True)
class BloomLayout:
    """Layout of a Bloom filter with `words` words, where each key sets bits in up to `probes` of them."""

    words: Column
    probes: int = 1

    def build(
        self, df: DataFrame, key: Column, group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Build one filter per group in the `bits` column. Returns exactly one row if `group_columns` is empty."""
        probe_masks = F.array(
            *[
                F.struct(word.alias("word"), mask.alias("mask"))
                for word, mask in self._marks(key)
            ]
        )
        nonzero_words = F.col("marked")

        def pad_with_zeros(entry: Column, index: Column) -> Column:
            gap = entry["word"] - F.coalesce(
                F.get(nonzero_words, index - 1)["word"] + 1, F.lit(0)
            )
            return F.array_append(
                F.array_repeat(F.lit(0).cast("long"), gap), entry["mask"]
            )

        return (
            df.select(*group_columns, F.inline(probe_masks))
            .groupBy(*group_columns, "word")
            .agg(F.bit_or("mask").alias("mask"))
            .groupBy(*group_columns)
            .agg(F.sort_array(F.collect_list(F.struct("word", "mask"))).alias("marked"))
            .select(
                *group_columns,
                F.flatten(F.transform(nonzero_words, pad_with_zeros)).alias("bits")
            )
        )

    def might_contain(self, bits: Column, key: Column) -> Column:
        """Test whether `key` may be in the filter `bits`. Its data type must match the one used to build the filter."""
        return reduce(
            Column.__and__,
            [
                _has_mask_bits(F.get(bits, word), mask)
                for word, mask in self._marks(key)
            ],
        )

    def _marks(self, key: Column) -> list[tuple[Column, Column]]:
        one, probe_masks = F.lit(1).cast("long"), []
        for probe in range(self.probes):
            key_hash = F.xxhash64(F.lit(probe), key)
            *bit_hashes, word_hash = (
                F.shiftrightunsigned(key_hash, PLACE_BITS * i)
                for i in range(BITS_PER_PROBE + 1)
            )
            bits = [
                F.call_function("shiftleft", one, bit_hash.bitwiseAND(WORD_BITS - 1))
                for bit_hash in bit_hashes
            ]
            probe_masks.append(
                ((word_hash % self.words).cast("int"), reduce(Column.bitwiseOR, bits))
            )
        return probe_masks


def bloom_prefilter(
    df: DataFrame, build_side: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose join `keys` may be in `build_side`, to reduce the join's shuffle. False positives can remain."""
    layout = BloomLayout(F.lit(min(build_side.count() + 1, MAX_WORDS)))
    key = F.xxhash64(*keys)
    return df.filter(layout.might_contain(layout.build(build_side, key).scalar(), key))


def _has_mask_bits(word: Column, mask: Column) -> Column:
    """Test whether `word` has all `mask` bits set. Trailing zero words are not stored, so null returns false."""
    return F.bitwise_not(word).bitwiseAND(mask).eqNullSafe(0)
