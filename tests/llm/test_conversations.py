"""Test conversation repair against known cases and a reference implementation. All chat turns are synthetic."""

import hashlib
import random
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tapeloom.llm import edit_search, queries
from tapeloom.llm.conversations import repair_conversations
from tapeloom.llm.edit_search import cheapest_edits
from tests.llm.plain import reference_report
from tests.llm.samples import read_sample_rows
from tests.support.build import make_df

SCHEMA = "conv_id long, turn long, role string, text string"
EMPTY_REPORT = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())


def collect_reports(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def reference_reports(rows: list[tuple]) -> dict:
    return {
        conv_id: reference_report([row[1:] for row in rows if row[0] == conv_id])
        for conv_id in {r[0] for r in rows}
    }


def generate_random_messages(n_conversations: int, max_length: int) -> list[tuple]:
    rng = random.Random(max_length)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
    texts = [
        None,
        "",
        " \t",
        "Again.",
        "Cut",
        "{}?\n",
        "{}!",
        "{}.",
        "{}.",
        "{}",
        "{} ",
    ]
    rows = [
        (
            conv_id or None,
            rng.choice([None, *range(-2, size * 2)]),
            rng.choice(roles),
            text and text.format(i),
        )
        for conv_id in range(n_conversations)
        for size in [rng.randint(1, max_length)]
        for i, text in enumerate(rng.choices(texts, k=size))
    ]
    return rows + rng.choices(rows, k=len(rows) // 5)


@pytest.mark.parametrize(
    ("roles", "edits", "cost"),
    [
        ("sua", "KKK", 0),
        ("u", "KI", 2),
        ("U", "D", 3),
        ("uu", "KR", 2),
        ("asua", "DKKK", 3),
        ("st", "KIR", 4),
    ],
)
def test_edit_search_matches_known_cases_with_uppercase_as_truncated(
    roles, edits, cost
):
    assert cheapest_edits([(role.lower(), role.isupper()) for role in roles]) == (
        edits,
        cost,
    )


def test_edit_search_matches_reference_on_all_short_patterns():
    for pattern in (
        combo
        for size in range(5)
        for combo in product(product("suat", (False, True)), repeat=size)
    ):
        messages = [
            (i, role, f"{i}{'' if truncated else '.'}")
            for i, (role, truncated) in enumerate(pattern)
        ]
        assert cheapest_edits(pattern)[::-1] == reference_report(messages)[5:7]


def test_edit_search_matches_reference_on_long_random_patterns():
    rng = random.Random(0)
    for roles, truncation_rate in (
        list(product(["ua", "uat", "uauas", "uattts"], [0, 0.3])) * 100
    ):
        pattern = [
            (rng.choice(roles), rng.random() < truncation_rate)
            for _ in range(rng.randint(5, 40))
        ]
        messages = [
            (i, role, f"{i}{'' if truncated else '.'}")
            for i, (role, truncated) in enumerate(pattern)
        ]
        assert cheapest_edits(pattern)[::-1] == reference_report(messages)[5:7]


@pytest.mark.parametrize("exchange", ["uta", "uttta", "uat", "uata", "sua", "uua"])
def test_edit_search_visits_per_message_are_bounded_with_tool_calls(exchange):
    pattern = [(role, False) for role in exchange * 100]
    with patch.object(edit_search, "Visit", wraps=edit_search.Visit) as visit_spy:
        cheapest_edits(pattern)
    assert visit_spy.call_count < 10 * len(pattern)


@pytest.mark.parametrize(("longest", "stretch_messages"), [(12, 512), (6, 1), (40, 5)])
def test_reports_are_independent_of_chunk_size(
    no_broadcasts, longest, stretch_messages
):
    rows = generate_random_messages(120, longest)
    extra_cols = {
        name: F.lit("extra")
        for name in ("lot", "stretch", "copies", "seen", "cost", "messages", "wanted")
    }
    repairs = repair_conversations(
        make_df(no_broadcasts, SCHEMA, rows).withColumns(extra_cols), stretch_messages
    )
    assert collect_reports(repairs.report()) == reference_reports(rows)


@pytest.mark.parametrize("stretch_messages", [512, 2])
def test_repair_renumbers_messages_and_preserves_text(spark, stretch_messages):
    long_text = "word " * 200_000 + "end."
    rows = [
        (1, 0, "assistant", "Hi."),
        (1, 2, "user", "Why"),
        (1, 3, "user", long_text),
        (1, 3, "user", long_text),
    ]
    assert sorted(
        repair_conversations(make_df(spark, SCHEMA, rows), stretch_messages)
        .messages()
        .collect()
    ) == [
        (1, 0, None, "user", "", "I"),
        (1, 1, 0, "assistant", "Hi.", "K"),
        (1, 2, 2, "user", "Why", "K"),
        (1, 3, 3, "assistant", long_text, "R"),
    ]


def test_large_conversation_with_duplicates_is_split_across_rows(spark):
    roles = random.Random(0).choices(["user", "assistant", "tool"], k=3000)
    rows = [(1, turn, role, f"{turn % 2900}.") for turn, role in enumerate(roles)] + [
        (1, 7, "user", "Same.")
    ] * 3000
    repairs = repair_conversations(make_df(spark, SCHEMA, rows), 100)
    assert repairs.split.count() > 30 and repairs.whole.isEmpty()
    assert collect_reports(repairs.report()) == reference_reports(rows)


def test_expected_conversations_without_messages_get_empty_reports(spark):
    repairs = repair_conversations(make_df(spark, SCHEMA, []))
    assert repairs.report().isEmpty()
    assert collect_reports(
        repairs.report(make_df(spark, SCHEMA, [(3,), (3,), (None,)]))
    ) == {3: EMPTY_REPORT, None: EMPTY_REPORT}


def test_conversation_audit_matches_reference_on_sample_data(spark, small_dir):
    rows = read_sample_rows(
        small_dir, "conversations", "conv_id", "turn", "role", "text"
    )
    assert collect_reports(
        queries.conversation_audit(spark, small_dir)
    ) == reference_reports(rows)
