"""Group the spelling variants in a corpus: rare words at edit distance 1 from a much more frequent word.

Uses only built-in Spark functions. Only word counts are shuffled, never texts; `trie_frontier` finds the neighbours.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.corpus import text_or_empty
from tapeloom.llm.trie_frontier import one_edit_pairs
from tapeloom.operators.skew import balanced_join
from tapeloom.workspace import materialize, materialize_with_metrics

LETTER_PATTERN = "[A-Za-zÀ-ÿ]"
SHORTEST_WORD, LEAST_COUNT, FORM_FACTOR = 7, 2, 10


def extract_word_occurrences(
    docs: DataFrame, min_length: int = SHORTEST_WORD
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least `min_length` Latin-1 letters, with A-Z lower-cased.

    Texts are not truncated, null and empty texts yield no words, duplicate rows count and other columns are ignored.
    """
    matches = F.regexp_extract_all(
        text_or_empty(), F.lit(f"{LETTER_PATTERN}{{{min_length},}}"), 0
    )
    occurrences = docs.select("doc_id", F.explode(matches).alias("word"))
    return occurrences.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = SHORTEST_WORD,
    min_count: int = LEAST_COUNT,
    factor: float = FORM_FACTOR,
) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for each `word` meeting `min_length` (code points) and `min_count`.

    Two such words are neighbours if they differ by one inserted, deleted or replaced code point. A word's `form` is its
    most frequent neighbour (ties go to the first in code-point order) if that is at least `factor` times as frequent,
    and null otherwise. Its `root` is the end of the chain of forms, and identifies its group.

    Null words and other columns are ignored, there is no maximum word length, and empty input returns no rows.
    """
    if factor <= 1:
        raise ValueError(
            "The factor must exceed 1, or two words could be each other's form"
        )
    word_counts = (
        occurrences.filter(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
    )
    words = materialize(word_counts.filter(F.col("n") >= min_count), "words")
    word_forms = materialize(
        _with_preferred_forms(words, one_edit_pairs(words), factor), "forms"
    )
    return word_forms.join(_resolve_roots(word_forms), "word", "left").select(
        "word",
        "form",
        F.coalesce("root", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def _with_preferred_forms(
    words: DataFrame, pairs: DataFrame, factor: float
) -> DataFrame:
    symmetric_pairs = F.stack(
        F.lit(2), *pairs.columns, "near", "near_n", "word", "n"
    ).alias(*pairs.columns)
    sort_key = F.when(
        F.col("near").isNotNull(), F.struct(-F.col("near_n"), "near", "near_n")
    )
    form = F.when(F.col("best.near_n") >= factor * F.col("n"), F.col("best"))
    return (
        words.unionByName(pairs.select(symmetric_pairs), allowMissingColumns=True)
        .groupBy("word", "n")
        .agg(F.count("near").alias("n_near"), F.min(sort_key).alias("best"))
        .select(
            "word",
            "n",
            "n_near",
            form["near"].alias("form"),
            form["near_n"].alias("form_n"),
        )
    )


def _resolve_roots(word_forms: DataFrame) -> DataFrame:
    """Return (word, root) for each word with a form, using pointer jumping.

    Each iteration doubles the hops covered, and chains are short because the word count multiplies with each hop.
    """
    roots = word_forms.select("word", F.col("form").alias("root")).dropna()
    changed = True
    while changed:
        joined = balanced_join(
            roots, roots.toDF("root", "further"), ["root"], "word", "left"
        )
        joined, metrics = materialize_with_metrics(
            joined, "roots", F.count("further").alias("moved")
        )
        roots = joined.select("word", F.coalesce("further", "root").alias("root"))
        changed = metrics["moved"]
    return roots
