"""Mix sources to target weights with hash-threshold histograms, using only built-in Spark functions.

Each document gets a hash-based sampling key (the `lot` column). A source is repeated for as many full epochs as its
target allows, and the remainder is sampled by a threshold on the key. A histogram of word counts by key prefix locates
the bucket where the target is reached, and only that bucket is refined using the next bits. Thresholds are applied as
a filter, so documents are never sorted. Each histogram has at most 128 rows, regardless of source size. Only the
targets are computed in a single task, on one row per source.

Sampling keys do not depend on the budget, so the mix for a smaller budget is a subset of the mix for any larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.corpus import WORD_PATTERN, text_or_empty
from tapeloom.operators.skew import MAX_BROADCAST_BYTES, fits_broadcast, salted_join
from tapeloom.workspace import materialize, materialize_with_count

# A sampling key's high bits hash the id and text. Its low bits hash the row position to distinguish duplicates.
CONTENT_BITS, COPY_BITS = 42, 21
SAMPLING_KEY_BITS = CONTENT_BITS + COPY_BITS
BUCKET_BITS = 7
PLAN_COLUMNS = ("origin", "budget", "source_size", "target", "epochs")


@dataclass(frozen=True)
class Mix:
    """Word counts per document (`sizes`) and sampling `thresholds` per source and budget."""

    sizes: DataFrame
    thresholds: DataFrame
    seed: int
    attach: Callable[[DataFrame, DataFrame], DataFrame]

    def allotments(self) -> DataFrame:
        """Return one row per document and `budget` with its `size`, source size and `target`, and `copies` count."""
        return self.attach(self.sizes, self.thresholds).select(
            "doc_id",
            "origin.source",
            "budget",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the rows of `docs` with all columns, each repeated by its copy count in the mix for `budget`."""
        keyed_df = docs.select(
            F.struct("*").alias("row"), *_source_and_sampling_keys(self.seed)
        )
        return (
            self.attach(keyed_df, self.thresholds.filter(F.col("budget") == budget))
            .select("row", F.explode(F.array_repeat(F.lit(True), _copy_count())))
            .select("row.*")
        )


def cyclic_weights(*cycle: float) -> Column:
    """Assign the weights in `cycle` round-robin to sources in code-point order, with the null source last."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(F.lit([float(weight) for weight in cycle]), source_index % len(cycle))


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name, using `default` for unlisted sources and the null source."""
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return F.coalesce(F.try_element_at(weight_map, F.col("source")), F.lit(default))


def plan_mix(
    docs: DataFrame,
    weight: Column,
    budgets: Sequence[float],
    max_epochs: float = 2.0,
    seed: int = 0,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> Mix:
    """Plan one mix of `docs` per budget, given as a fraction of the total word count. `weight` may reference `source`.

    Each budget is split across sources by weight. A source is capped at `max_epochs` times its word count, and the
    excess is redistributed. Documents are never split, so a source misses its target by at most half a document.

    Null text counts as zero words, a null source is its own group, and sources with no words or weight contribute
    nothing. Duplicate rows (same id and text) all count and are sampled as needed, accurate to one document or one
    millionth of the duplicate count. Duplicates are interchangeable, so reruns give the same result. Empty input
    produces an empty mix.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = materialize(
        docs.select(
            "doc_id", *_source_and_sampling_keys(seed), word_count.alias("size")
        ),
        "sizes",
    )
    sources_df = (
        sizes_df.groupBy("origin.source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", weight)
    )
    plan_df, plan_count = materialize_with_count(
        _compute_source_targets(sources_df, budgets, max_epochs), "targets"
    )
    can_broadcast = fits_broadcast(plan_df, broadcast_bytes)

    def join_by_source(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        keys = [name for name in ("origin", "budget") if name in df.columns]
        return (
            df.join(F.broadcast(lookup_df), keys)
            if can_broadcast
            else salted_join(df, lookup_df, keys, "lot")
        )

    boundary_df = join_by_source(sizes_df, plan_df)
    for shift in range(SAMPLING_KEY_BITS - BUCKET_BITS, 0, -BUCKET_BITS):
        refined_df = join_by_source(
            boundary_df.select("origin", "budget", "lot", "size"),
            _refine_boundary_bucket(boundary_df, shift),
        )
        refined_df = refined_df.filter(
            F.shiftright("lot", shift) == F.col("bucket")
        ).hint("rebalance")
        boundary_df, boundary_count = materialize_with_count(refined_df, "boundary")
        if boundary_count <= plan_count:
            break
    plan_df = materialize(_refine_boundary_bucket(boundary_df, 0), "thresholds")
    # The final bucket is a single sampling key. Include it if that brings the source closer to its target.
    threshold = F.col("bucket") + (2 * F.col("wanted") > F.col("words")).cast("long")
    no_remainder = F.col("target") == F.col("epochs") * F.col("source_size")
    thresholds_df = plan_df.select(
        *PLAN_COLUMNS, F.when(no_remainder, 0).otherwise(threshold).alias("threshold")
    )
    return Mix(sizes_df, thresholds_df, seed, join_by_source)


def _source_and_sampling_keys(seed: int) -> list[Column]:
    content_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), "doc_id", text_or_empty()), 64 - CONTENT_BITS
    )
    copy_hash = F.shiftrightunsigned(
        F.xxhash64(F.monotonically_increasing_id()), 64 - COPY_BITS
    )
    # Wrap the source in a struct to make the join key null-safe.
    return [
        F.struct("source").alias("origin"),
        (F.shiftleft(content_hash, COPY_BITS) + copy_hash).alias("lot"),
    ]


def _copy_count() -> Column:
    return F.col("epochs") + (F.col("lot") < F.col("threshold")).cast("int")


def _compute_source_targets(
    sources_df: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` per source and budget, split into full `epochs` and a remainder in words (`wanted`).

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. Capping any prefix of that order and
    splitting the remaining budget gives a lower bound on words per unit weight, which is exact for the correct prefix.
    """
    cap = F.when(
        F.col("weight") > 0, F.col("source_size") * float(max_epochs)
    ).otherwise(0.0)
    by_budget = Window.partitionBy("budget")
    preceding = by_budget.orderBy(F.try_divide(cap, "weight"), "source").rowsBetween(
        Window.unboundedPreceding, -1
    )
    remaining_words = F.col("budget") * F.sum("source_size").over(
        by_budget
    ) - F.zeroifnull(F.sum(cap).over(preceding))
    remaining_weight = F.sum("weight").over(by_budget) - F.zeroifnull(
        F.sum("weight").over(preceding)
    )
    return (
        sources_df.withColumn(
            "budget", F.explode(F.lit(sorted({float(budget) for budget in budgets})))
        )
        .withColumn("level", F.try_divide(remaining_words, remaining_weight))
        .withColumn(
            "target", F.least(cap, F.col("weight") * F.max("level").over(by_budget))
        )
        .withColumn(
            "epochs",
            F.zeroifnull(F.floor(F.try_divide("target", "source_size"))).cast("int"),
        )
        .withColumn("wanted", F.col("target") - F.col("epochs") * F.col("source_size"))
        .withColumns({"origin": F.struct("source"), "bucket": F.lit(0).cast("long")})
        .select(*PLAN_COLUMNS, "wanted", "bucket")
    )


def _refine_boundary_bucket(boundary_df: DataFrame, shift: int) -> DataFrame:
    """Find the sub-bucket where the target is reached, with its word count (`words`) and the remainder (`wanted`)."""
    sub_bucket = F.shiftright("lot", shift).alias("bucket")
    histogram_df = boundary_df.groupBy(*PLAN_COLUMNS, "wanted", sub_bucket).agg(
        F.sum("size").alias("words")
    )
    by_bucket = Window.partitionBy("origin", "budget").orderBy("bucket")
    remaining_words = F.col("wanted") - (
        F.sum("words").over(by_bucket) - F.col("words")
    )
    return (
        histogram_df.withColumns(
            {
                "wanted": remaining_words,
                "is_last": F.lead("bucket").over(by_bucket).isNull(),
            }
        )
        .filter(
            (F.col("wanted") >= 0)
            & ((F.col("wanted") < F.col("words")) | F.col("is_last"))
        )
        .drop("is_last")
    )
