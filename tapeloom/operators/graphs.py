"""Groups and centrality in an undirected network, given as (source, target, weight) links in both directions.

Both algorithms iterate, and both write their progress to the shared folder, so plans stay short and a lost
executor costs a few steps at most. The links of a hub and the members of a giant group are spread over the tasks.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.heavy_hitters import HeavyHitters
from tapeloom.operators.skew import balanced_join, hot_keys
from tapeloom.workspace import materialize, materialize_with_count

CHECKPOINT_INTERVAL = 6
MAX_ITERATIONS = 300


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Per `symbol` of `nodes`: the first symbol and the size of its connected group, and its number of links."""
    links = materialize(links.select("source", "target"), "links")
    degrees = links.groupBy(F.col("source").alias("symbol")).agg(
        F.count("*").alias("link_count")
    )
    labels = component_labels(links).toDF("symbol", "label")
    members = nodes.join(labels, "symbol", "left").withColumn(
        "label", F.coalesce("label", "symbol")
    )
    groups = members.groupBy("label").agg(
        F.min("symbol").alias("group_symbol"), F.count("*").alias("group_size")
    )
    return (
        balanced_join(members, groups, ["label"], "symbol")
        .join(degrees, "symbol", "left")
        .select(
            "symbol",
            "group_symbol",
            "group_size",
            F.coalesce("link_count", F.lit(0)).alias("link_count"),
        )
    )


def component_labels(links: DataFrame, level: int = 0) -> DataFrame:
    """(node, label) for every linked node; two nodes have the same label exactly if they are connected.

    Randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    every node merges into the neighbour with the least hash, and the smaller network is solved the same
    way. Each level shrinks it by a constant factor, so even a long chain takes logarithmically many.
    """

    def draw(end: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(level), end).alias("lot"), F.col(end).alias("node")
        )

    chosen = F.min(F.least(draw("source"), draw("target")))["node"]
    merged = materialize(
        links.groupBy(F.col("source").alias("node")).agg(chosen.alias("label")),
        "merged",
    )
    from_labels = balanced_join(
        links, merged.toDF("source", "source_label"), ["source"], "target"
    )
    between = (
        balanced_join(
            from_labels, merged.toDF("target", "target_label"), ["target"], "source"
        )
        .select(
            F.col("source_label").alias("source"), F.col("target_label").alias("target")
        )
        .filter(F.col("source") != F.col("target"))
    )
    remaining, count = materialize_with_count(between.distinct(), "links")
    if not count:
        return merged
    coarser = component_labels(remaining, level + 1).toDF("label", "coarser_label")
    labelled = balanced_join(merged, coarser, ["label"], "node", "left")
    return materialize(
        labelled.select("node", F.coalesce("coarser_label", "label").alias("label")),
        "labels",
    )


def page_rank(
    links: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Per linked `symbol`, its summed `link_weight` and its weighted PageRank `score`.

    It stops once no node's residual exceeds `tolerance` times the base score. Errors spread through the
    network just as the base score does, so every score is then within that fraction of the true one.
    """
    links = materialize(links, "links")
    nodes = links.groupBy("source").agg(F.sum("weight").alias("link_weight"))
    share = (F.col("weight") / F.col("link_weight")).alias("share")
    shares = balanced_join(links, nodes, ["source"], "target").select(
        "source", "target", share
    )
    # An empty link to itself hands each node its own last scores, so a step reads the scores only once.
    routes = materialize(
        shares.union(nodes.select("source", "source", F.lit(0.0))), "routes"
    )
    start = nodes.select(
        "source", F.lit(1.0).alias("score"), F.lit(1.0).alias("previous")
    )
    scores = _iterate_until_converged(routes, start, damping, tolerance * (1 - damping))
    total = scores.agg(F.sum("previous")).scalar()
    return nodes.join(scores, "source").select(
        F.col("source").alias("symbol"),
        "link_weight",
        (F.col("previous") / total).alias("score"),
    )


def _iterate_until_converged(
    routes: DataFrame, scores: DataFrame, damping: float, largest_residual: float
) -> DataFrame:
    hubs = hot_keys(routes, ["source"])
    for step, boost in enumerate(
        islice(_chebyshev_weights(damping), MAX_ITERATIONS), 1
    ):
        scores = _page_rank_step(routes, hubs, scores, damping, boost)
        if step % CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores, "scores")
            if scores.filter(F.col("residual") > largest_residual).isEmpty():
                return scores
    raise ValueError(
        f"PageRank did not converge in {MAX_ITERATIONS} steps; are the links given in both directions?"
    )


def _page_rank_step(
    routes: DataFrame,
    hubs: HeavyHitters,
    scores: DataFrame,
    damping: float,
    boost: float,
) -> DataFrame:
    """The next `score`, the current one as `previous`, and the `residual` of that one. Scores average 1."""
    own = F.col("source") == F.col("target")
    gathered = (
        balanced_join(routes, scores, ["source"], "target", hot=hubs)
        .groupBy("target")
        .agg(
            (1 - damping + damping * F.sum(F.col("share") * F.col("score"))).alias(
                "plain"
            ),
            F.max(F.when(own, F.col("score"))).alias("score"),
            F.max(F.when(own, F.col("previous"))).alias("previous"),
        )
    )
    return gathered.select(
        F.col("target").alias("source"),
        (boost * F.col("plain") + (1 - boost) * F.col("previous")).alias("score"),
        F.col("score").alias("previous"),
        F.abs(F.col("plain") - F.col("score")).alias("residual"),
    )


def _chebyshev_weights(damping: float) -> Iterator[float]:
    """Weights of Chebyshev's semi-iteration (Golub and Varga, 1961).

    An undirected network has real eigenvalues, and then these weights cut the number of steps to a third.
    """
    yield 1.0
    boost = 2.0
    while True:
        boost = 1 / (1 - damping**2 * boost / 4)
        yield boost
