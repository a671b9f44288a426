"""Find all word pairs at edit distance 1, traversing tries by repeatedly joining a frontier to an edge table.

A search state consists of a `word`, the `position` consumed so far, the current trie `node` and the number of `edits`
used. Each iteration joins all states to the outgoing edges of their nodes. A state that reaches the end of another word
with one edit is a match. Four optimisations limit the frontier size and the number of iterations:

- There is one trie per word length, and a word searches only its own and the next shorter one. A character is only
  substituted by one that sorts later, so each pair is found in one direction only.
- One half of any matching pair contains no edit. Tries are therefore also built on the reversed words, and every search
  starts with its first half already matched, skipping the high-fanout nodes near the root (Mihov and Schulz, 2004).
- Edges are path-compressed up to the next branching node, so long words need no more iterations than short ones.
- Nodes are keyed by prefix, and each iteration derives its edges by aggregating the words still at those nodes.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.operators.skew import balanced_join
from tapeloom.workspace import materialize_with_metrics

# Join key for a trie node: its prefix, plus the word length and direction that identify the trie.
NODE_KEY = ["node", "length", "backward"]


def one_edit_pairs(words: DataFrame) -> DataFrame:
    """Return one (word, n, near, near_n) row for each pair of the distinct `words` (word, n) at edit distance 1.

    An edit inserts, deletes or substitutes a code point. Neither input column may be null.
    """
    frontier = _initial_frontier(words)
    has_active_states = True
    match_dfs = []
    while has_active_states:
        joined = balanced_join(frontier, _outgoing_edges(frontier), NODE_KEY, "word")
        is_active = F.col("near_n").isNull()
        states, metrics = materialize_with_metrics(
            _advance_frontier(joined),
            "frontier",
            F.count_if(is_active).alias("walking"),
        )
        frontier = states.filter(is_active).drop("near_n")
        has_active_states = metrics["walking"]
        match_dfs.append(states.filter(~is_active))
    matches = reduce(DataFrame.union, match_dfs)
    return matches.select(
        _reverse_if_backward("word").alias("word"),
        "n",
        _reverse_if_backward("node").alias("near"),
        "near_n",
    )


def _initial_frontier(words: DataFrame) -> DataFrame:
    length = F.col("length")
    backward = F.col("backward")
    half_length = F.shiftright(length + backward.cast("int"), 1)
    return (
        words.select(
            "word",
            "n",
            F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"),
        )
        .filter(length >= 0)
        .withColumn("backward", F.explode(F.lit([False, True])))
        .withColumn("word", _reverse_if_backward("word"))
        .withColumns(
            {
                "node": F.left("word", half_length),
                "position": half_length,
                "edits": F.lit(0),
            }
        )
    )


def _outgoing_edges(frontier: DataFrame) -> DataFrame:
    """Return the edges from frontier nodes to each `child`. Edges to a leaf carry that word's count as `near_n`."""
    exact_states = frontier.filter(
        (F.col("edits") == 0) & (F.length("word") == F.col("length"))
    )
    min_word = F.col("least")
    max_word = F.col("greatest")
    is_leaf = F.col("least") == F.col("greatest")
    mismatches = F.zip_with(
        F.split(min_word, ""), F.split(max_word, ""), lambda left, right: left != right
    )
    common_prefix = F.left(min_word, F.array_position(mismatches, True).cast("int") - 1)
    child = F.when(is_leaf, min_word).otherwise(common_prefix)
    return (
        exact_states.groupBy(*NODE_KEY, F.substring("word", F.col("position") + 1, 1))
        .agg(
            F.min("word").alias("least"),
            F.max("word").alias("greatest"),
            F.max("n").alias("n"),
        )
        .select(
            *NODE_KEY, child.alias("child"), F.when(is_leaf, F.col("n")).alias("near_n")
        )
    )


def _advance_frontier(joined: DataFrame) -> DataFrame:
    """Advance each state along every edge that it matches, either exactly or by using its one allowed edit."""
    word, child, position, length = (
        F.col(name) for name in ("word", "child", "position", "length")
    )
    length_diff = F.length(word) - length
    edge_length = F.length(child) - F.length("node")
    edge_label = F.right(child, edge_length)
    is_exact_match = F.substring(word, position + 1, edge_length) == edge_label
    segment = F.substring(word, position + 1, edge_length + length_diff)
    is_edit_match = (
        (F.col("edits") == 0)
        & ((length_diff == 1) | (segment < edge_label))
        & (F.levenshtein(segment, edge_label, 1) == 1)
    )
    # At a leaf, an unused edit deletes the last character. The forward search covers pairs with the same first half.
    half_length = F.shiftright(length, 1)
    is_redundant = (word == child) | (
        F.col("backward") & (F.right(word, half_length) == F.right(child, half_length))
    )
    return joined.filter(
        (is_exact_match | is_edit_match) & (F.col("near_n").isNull() | ~is_redundant)
    ).select(
        "word",
        "n",
        "length",
        "backward",
        child.alias("node"),
        (
            position + edge_length + F.when(is_exact_match, 0).otherwise(length_diff)
        ).alias("position"),
        F.when(is_exact_match, F.col("edits")).otherwise(1).alias("edits"),
        "near_n",
    )


def _reverse_if_backward(col_name: str) -> Column:
    return F.when(F.col("backward"), F.reverse(col_name)).otherwise(F.col(col_name))
