"""Test co-mention links, connected components, PageRank and correlated peers against brute-force results."""

import random
from collections import Counter
from itertools import pairwise, permutations

import numpy as np
import pandas as pd
import pytest

from tapeloom.operators.co_mentions import shared_title_links
from tapeloom.operators.graphs import connected_components, page_rank
from tapeloom.operators.peers import top_correlated_peers
from tapeloom.plans.news import co_mention_rank
from tests.support.build import day, make_df, make_listings, values
from tests.support.compare import run_reference_sql

LINKS_SCHEMA = "source string, target string, weight bigint"
MENTIONS_SCHEMA = "title_id bigint, symbol string"


def add_reverse_links(links: list[tuple]) -> list[tuple]:
    return links + [(target, source, weight) for source, target, weight in links]


def exact_ranks(links: list[tuple]) -> dict[str, float]:
    weights = pd.DataFrame(links).pivot(index=1, columns=0, values=2).fillna(0)
    num_nodes = len(weights)
    scores = np.linalg.solve(
        np.eye(num_nodes) - 0.85 * weights / weights.sum(),
        np.full(num_nodes, 0.15 / num_nodes),
    )
    return dict(zip(weights.index, scores))


@pytest.mark.parametrize("block_size", [2, 200])
def test_link_weights_match_brute_force_pair_counts(spark, block_size):
    rng = random.Random(5)
    symbols = [f"S{i}" for i in range(30)]
    titles = [rng.sample(symbols, size) for size in [25, 9, 9, 9] + [1, 2, 2, 3] * 15]
    mentions = make_df(
        spark,
        MENTIONS_SCHEMA,
        [(i, symbol) for i, mentioned in enumerate(titles) for symbol in mentioned],
    )
    pair_counts = Counter(
        pair for mentioned in titles for pair in permutations(mentioned, 2)
    )
    expected = sorted(
        (*pair, weight) for pair, weight in pair_counts.items() if weight > 1
    )
    assert (
        values(shared_title_links(mentions, block_size), "source", "target", "weight")
        == expected
    )


def test_title_mentioning_all_symbols_avoids_pair_explosion(spark):
    # Generating all five billion pairs for this title would never finish.
    skewed_mentions = spark.range(100_000).selectExpr(
        "0L AS title_id", "string(id) AS symbol"
    )
    links = shared_title_links(
        skewed_mentions.union(make_df(spark, MENTIONS_SCHEMA, [(1, "7"), (1, "8")]))
    )
    assert values(links, "source", "target", "weight") == [("7", "8", 2), ("8", "7", 2)]


def test_connected_components_span_long_chains(spark):
    chain = [f"C{i:03d}" for i in range(120)]
    star = [("Hub", f"Leaf{i}", 2) for i in range(20)]
    links = make_df(
        spark,
        LINKS_SCHEMA,
        add_reverse_links([(*pair, 2) for pair in pairwise(chain)] + star),
    )
    nodes = make_listings(
        spark, *chain, "Hub", *[leaf for _, leaf, _ in star], "Alone"
    ).select("symbol")
    components = values(
        connected_components(nodes, links), "group_symbol", "group_size", "link_count"
    )
    chain_counts = {("C000", 120, 1): 2, ("C000", 120, 2): 118}
    star_counts = {("Hub", 21, 1): 20, ("Hub", 21, 20): 1}
    assert Counter(components) == {("Alone", 1, 0): 1, **chain_counts, **star_counts}


def test_page_rank_converges_on_stars_and_chains(spark):
    star = [("Hub", f"Leaf{i}", 2 + i) for i in range(200)]
    links = add_reverse_links(
        star + [(f"C{i}", f"C{i + 1}", 2 ** (1 + i % 9)) for i in range(30)]
    )
    ranks = dict(
        values(page_rank(make_df(spark, LINKS_SCHEMA, links)), "symbol", "score")
    )
    assert ranks == pytest.approx(exact_ranks(links), rel=1e-3)
    assert sum(ranks.values()) == pytest.approx(1, abs=1e-12)


def test_co_mention_rank_matches_exact_solution_on_sample_news(spark, small_dir):
    links = [
        tuple(link.values())
        for link in run_reference_sql("co_mention_links", small_dir).to_pylist()
    ]
    ranks = co_mention_rank(spark, small_dir).toPandas().set_index("symbol")
    assert ranks["score"].to_dict() == pytest.approx(exact_ranks(links), rel=1e-3)
    assert (
        ranks["link_weight"].to_dict()
        == pd.DataFrame(links).groupby(0)[2].sum().to_dict()
    )


@pytest.mark.parametrize("block_size", [1, 4, 500])
def test_top_peers_match_full_correlation_matrix(spark, block_size):
    rng = np.random.default_rng(2)
    wide_returns = pd.DataFrame(
        rng.normal(0, 0.02, (60, 12)), columns=list("ABCDEFGHIJKL")
    )
    wide_returns = wide_returns.mask(rng.random(wide_returns.shape) < 0.25)
    wide_returns["TWIN1"] = wide_returns["TWIN2"] = wide_returns["A"].fillna(0.01)
    wide_returns["SHORT"] = wide_returns["TWIN1"][:29]
    expected = []
    for symbol, correlations in wide_returns.corr(min_periods=30).items():
        ranked = sorted(
            correlations.drop(symbol).dropna().items(),
            key=lambda peer: (-round(peer[1], 9), peer[0]),
        )
        expected += [
            (symbol, rank, peer, pytest.approx(value))
            for rank, (peer, value) in enumerate(ranked[:3], 1)
        ]
    wide_returns["FLAT"], wide_returns["STEADY"] = 0.0, 0.7
    rows = [
        (symbol, day(offset), value)
        for (offset, symbol), value in wide_returns.stack().items()
    ]
    returns = make_df(
        spark, "symbol string, trade_date date, daily_return double", rows
    )
    peers = top_correlated_peers(
        returns, make_listings(spark, *wide_returns.columns), block_size=block_size
    )
    assert values(peers, "symbol", "peer_rank", "peer", "correlation") == sorted(
        expected, key=lambda row: row[:2]
    )
