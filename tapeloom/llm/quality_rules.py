"""Weakly supervised quality filtering with heuristic rules, using only built-in Spark functions.

Requiring every rule to pass would drop good documents whenever any one rule is wrong. Instead, each rule votes good
or bad only when it is fairly confident, and abstains otherwise. A label model estimates each rule's accuracy from how
often the rules agree across the corpus, and documents are filtered on the resulting probability of being good.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import let
from tapeloom.llm.corpus import WORD_PATTERN, select_id_and_text
from tapeloom.llm.label_model import LabelModel, vote
from tapeloom.workspace import materialize

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30

# The most common function words (stop words) in English, German, French and Spanish.
FUNCTION_WORDS = """
    the of and to a in is that it for was on with as are be this by from at
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine
    de la le et les en un du une que est pour qui dans par pas au sur avec
    el y los del se las por con no una su para al es""".split()


@dataclass(frozen=True)
class QualityResult:
    """Quality evaluation output: one row of `verdicts` per document, and estimated `accuracies` by rule name."""

    verdicts: DataFrame
    accuracies: dict[str, float]


def default_rules() -> dict[str, Column]:
    """Return each rule's vote over the `compute_text_signals` columns: 1 for good, -1 for bad, 0 to abstain."""

    def per_word(count_col: str) -> Column:
        return F.try_divide(count_col, "n_words")

    def per_line(count_col: str) -> Column:
        return F.try_divide(count_col, "n_lines")

    # Vocabulary size grows sublinearly with text length (Heaps' law).
    lexical_diversity = F.try_divide("n_distinct_words", F.pow("n_words", 0.9))
    function_word_ratio = per_word("n_function_words")
    noisy_word_ratio = per_word("n_odd_words")
    return {
        "plain_words": vote(
            yes=noisy_word_ratio + per_word("n_echo_words") < 0.08,
            no=noisy_word_ratio > 0.2,
        ),
        "function_words": vote(
            yes=function_word_ratio > 0.2, no=function_word_ratio < 0.1
        ),
        "variety": vote(yes=lexical_diversity > 0.95, no=lexical_diversity < 0.7),
        "symbols": vote(no=per_word("n_symbols") > 0.1),
        "capitals": vote(no=per_word("n_capital_runs") > 0.3),
        "echoes": vote(no=per_word("n_echo_words") > 0.2),
        "repeated_passages": vote(no=per_word("n_repeat_words") > 0.2),
        "repeated_lines": vote(no=per_line("n_dup_lines") > 0.3),
        "closed_lines": vote(no=per_line("n_closed_lines") < 0.5),
        "word_length": vote(no=~per_word("word_chars").between(3, 10)),
    }


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id` and quality signal counts, computed over its full text.

    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words` counts words in
    8-word windows that occur more than once. `n_echo_words` counts words equal to the previous word, and
    `n_odd_words` counts words containing a digit, a symbol or consecutive ! or ? characters.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_closed_lines": F.size(
            F.filter(lines, lambda line: F.right(line, F.lit(3)).rlike("[.!?…。]\\W*$"))
        ),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_function_words": F.size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
        "n_echo_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_odd_words": count_matches(r"[0-9#*$%&|<>=@^_~{}\\!?](?<![^!?][!?])\S*+"),
        "n_capital_runs": count_matches(r"\p{Lu}{2,}+"),
    }
    tokenized = select_id_and_text(docs).withColumns(
        {
            "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
            "lines": F.filter(
                F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
            ),
        }
    )
    return tokenized.select(
        "doc_id", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def evaluate_quality(
    docs: DataFrame, rules: dict[str, Column] | None = None, threshold: float = 0.5
) -> QualityResult:
    """Compute each row's signals, `votes`, `quality` probability, and `base_failed` and `kept` flags.

    A document fails outright if it has fewer than 20 words or over 30% of them are in repeated windows. Otherwise it
    is kept if its quality is at least `threshold`. The texts are scanned once, and only the count of each vote pattern
    is collected to the driver.

    A null or empty text has all counts 0 and fails. Duplicate rows and null ids are evaluated like any other row. If
    all rules abstain, the quality is 0.5. Empty input produces no verdicts.
    """
    rules = rules or default_rules()
    with_votes = materialize(compute_text_signals(docs), "text-signals").withColumn(
        "votes", F.array(*rules.values())
    )
    histogram = sorted(with_votes.groupBy("votes").count().collect())
    vote_patterns = np.array([votes for votes, _ in histogram]).reshape(-1, len(rules))
    model = LabelModel.fit(vote_patterns, np.array([count for _, count in histogram]))

    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    verdicts = with_votes.withColumns(
        {
            "quality": model.probability(F.col("votes")),
            "base_failed": (F.col("n_words") < MIN_WORDS) | is_repetitive,
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    return QualityResult(verdicts, dict(zip(rules, model.accuracies.tolist())))


def _count_repeated_words(words: Column) -> Column:
    def count_duplicate_coverage(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_windows, i - 1)["window"],
                F.get(sorted_windows, i + 1)["window"],
            )

        return let(
            F.sort_array(F.filter(sorted_windows, is_duplicate)["start"]),
            _count_covered_words,
        )

    def count_from_windows(windows: Column) -> Column:
        indexed_windows = F.transform(
            windows,
            lambda window, i: F.struct(window.alias("window"), i.alias("start")),
        )
        # Most texts have no duplicate windows, and a hash set detects that faster than a sort.
        has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
        return F.when(
            has_duplicates, let(F.sort_array(indexed_windows), count_duplicate_coverage)
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1)
    windows = F.transform(
        starts, lambda start: F.concat_ws(" ", F.slice(words, start, WINDOW_WORDS))
    )
    return F.when(
        F.size(words) > WINDOW_WORDS, let(windows, count_from_windows)
    ).otherwise(0)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at `starts`, which must be in ascending order."""
    increments = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
    )
    return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)
