"""Find each symbol's most correlated peers within its industry.

Exact results require every pairwise correlation, but the pairs need not be materialized as rows. Each industry is
split into blocks of bounded size. A task correlates one pair of blocks (a tile) by matrix multiplication and emits
only the top N peers per symbol. A typical industry fits in one block; a very large one is distributed across tasks.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.numbers import EPSILON
from tapeloom.operators.merge import top_rows

# Correlations that are equal to this many decimal places are ranked as ties.
RANK_DECIMALS = 9

# A variance this small relative to its raw sum of squares is unreliable due to catastrophic cancellation.
CANCELLATION_THRESHOLD = 1e-4

CANDIDATE_SCHEMA = "symbol string, peer string, shared_days bigint, correlation double, strength double"


def top_correlated_peers(
    returns: DataFrame,
    listings: DataFrame,
    top_n: int = 3,
    min_days: int = 30,
    block_size: int = 500,
) -> DataFrame:
    """Return each symbol's `top_n` peers by return correlation, requiring at least `min_days` overlapping days."""
    members = listings.filter(F.col("industry").isNotNull()).select(
        "symbol", "industry"
    )
    block_counts = members.groupBy("industry").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    series = returns.groupBy("symbol").agg(
        F.collect_list(
            F.struct(F.unix_date("trade_date").alias("day"), "daily_return")
        ).alias("series")
    )
    block = F.col("block")
    other_block = F.col("other_block")
    tiles = (
        series.filter(F.size("series") >= min_days)
        .join(members.join(block_counts, "industry"), "symbol")
        .withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        .select("industry", "low", "high", "block", "symbol", "series")
    )

    def find_tile_candidates(key: tuple, tile: pa.Table) -> pa.Table:
        return _top_peers_in_tile(tile, key[1].as_py(), key[2].as_py(), top_n, min_days)

    candidates = tiles.groupBy("industry", "low", "high").applyInArrow(
        find_tile_candidates, CANDIDATE_SCHEMA
    )
    top_peers = top_rows(
        candidates, ["symbol"], [F.desc("strength"), "peer"], top_n, "peer_rank"
    )
    return top_peers.select("symbol", "peer_rank", "peer", "shared_days", "correlation")


def _top_peers_in_tile(
    tile: pa.Table, low_block: int, high_block: int, top_n: int, min_days: int
) -> pa.Table:
    tile = tile.sort_by("symbol")
    matrix = _return_matrix(tile["series"].combine_chunks())
    left, right = (
        np.flatnonzero(tile["block"].to_numpy() == block)
        for block in (low_block, high_block)
    )
    shared_days, correlation = _correlate(matrix[left], matrix[right], min_days)
    directions = [(left, right, shared_days, correlation)]
    if low_block == high_block:
        np.fill_diagonal(correlation, np.nan)
    else:
        directions.append((right, left, shared_days.T, correlation.T))
    return pa.concat_tables(
        _select_top_peers(tile["symbol"], *direction, top_n) for direction in directions
    )


def _return_matrix(series: pa.ListArray) -> np.ndarray:
    """Build a matrix of returns with one row per symbol and one column per day. Missing returns are NaN."""
    points = series.flatten()
    days, column_indices = np.unique(
        points.field("day").to_numpy(), return_inverse=True
    )
    matrix = np.full((len(series), len(days)), np.nan)
    matrix[pc.list_parent_indices(series).to_numpy(), column_indices] = points.field(
        "daily_return"
    ).to_numpy()
    return matrix


def _correlate(
    left: np.ndarray, right: np.ndarray, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping day count and Pearson correlation (NaN if undefined) per `left` and `right` row pair."""
    has_x = np.isfinite(left).astype(float)
    has_y = np.isfinite(right).astype(float)
    x, y = np.nan_to_num(left), np.nan_to_num(right)
    shared_days = has_x @ has_y.T
    sum_x = x @ has_y.T
    sum_y = has_x @ y.T
    sum_sq_x = x**2 @ has_y.T
    sum_sq_y = has_x @ (y**2).T
    with np.errstate(all="ignore"):
        xx = sum_sq_x - sum_x**2 / shared_days
        yy = sum_sq_y - sum_y**2 / shared_days
        xy = x @ y.T - sum_x * sum_y / shared_days
        is_imprecise = (shared_days >= min_days) & (
            (xx < CANCELLATION_THRESHOLD * sum_sq_x)
            | (yy < CANCELLATION_THRESHOLD * sum_sq_y)
        )
        for i, j in zip(*np.nonzero(is_imprecise)):
            overlap = has_x[i] * has_y[j] > 0
            (xx[i, j], xy[i, j]), (_, yy[i, j]) = (
                np.cov(x[i, overlap], y[j, overlap], ddof=0) * shared_days[i, j]
            )
        is_defined = (shared_days >= min_days) & (
            np.minimum(xx, yy) > EPSILON**2 * (shared_days - 1)
        )
        return shared_days.astype(np.int64), np.where(
            is_defined, np.clip(xy / np.sqrt(xx * yy), -1, 1), np.nan
        )


def _select_top_peers(
    symbols: pa.ChunkedArray,
    symbol_indices: np.ndarray,
    peer_indices: np.ndarray,
    shared_days: np.ndarray,
    correlation: np.ndarray,
    top_n: int,
) -> pa.Table:
    # Peers are ordered by symbol and NaN sorts last, so a stable sort breaks ties the same way as the final ranking.
    strength = np.round(correlation, RANK_DECIMALS)
    top_indices = np.argsort(-strength, axis=1, kind="stable")[:, :top_n]
    rows, ranks = np.nonzero(
        np.isfinite(np.take_along_axis(strength, top_indices, axis=1))
    )
    cells = rows, top_indices[rows, ranks]
    return pa.table(
        {
            "symbol": symbols.take(symbol_indices[cells[0]]),
            "peer": symbols.take(peer_indices[cells[1]]),
            "shared_days": shared_days[cells],
            "correlation": correlation[cells],
            "strength": strength[cells],
        }
    )
