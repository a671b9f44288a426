"""Test the suffix automaton and licence scanner against brute force. Copyright holders and prose are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeloom.llm import queries
from tapeloom.llm.licence_templates import (
    GNU_NOTICE,
    LICENCE_TEXTS,
    LicenceTemplate,
    build_standard_templates,
)
from tapeloom.llm.licences import LicenceScanner, scan_licences
from tapeloom.llm.suffix_automaton import SuffixAutomaton
from tests.llm.samples import (
    make_documents,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)

LICENCE_NAMES = {
    ("mit", "license"): "mit",
    ("apache", "license"): "apache",
    ("general", "public", "license"): "gpl",
}


@pytest.fixture(scope="module")
def scanner() -> LicenceScanner:
    return LicenceScanner(build_standard_templates())


def covered(scanner: LicenceScanner, text: str) -> list[tuple[str, float]]:
    return [
        (label, coverage)
        for label, base, coverage, *_ in scanner.scan(text.encode())[1]
        if not base
    ]


def reference_licence_matches(text: str | None) -> tuple[int, list[tuple[int, str]]]:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    candidates = ((i, name) for i in range(len(words)) for name in LICENCE_NAMES)
    return len(words), [
        (i, LICENCE_NAMES[name])
        for i, name in candidates
        if tuple(words[i : i + len(name)]) == name
    ]


@settings(deadline=None)
@given(st.lists(st.text("abc", max_size=8), max_size=4), st.text("abcd", max_size=20))
def test_matching_statistics_and_end_positions_match_brute_force(sequences, text):
    automaton = SuffixAutomaton(sequences)
    stats_by_end = {end: rest for end, *rest in automaton.matching_statistics(text)}
    for end in range(1, len(text) + 1):
        suffix = next(
            (
                text[i:end]
                for i in range(end)
                if any(text[i:end] in seq for seq in sequences)
            ),
            "",
        )
        length, state = stats_by_end.get(end, (0, 0))
        assert length == len(suffix)
        ends = [
            (n, i)
            for n, seq in enumerate(sequences)
            for i in range(len(seq) + 1)
            if seq[:i].endswith(suffix)
        ]
        assert not suffix or sorted(automaton.places[state]) == ends
        full_matches = [
            seq_id
            for seq_id in automaton.wholes[state]
            if len(sequences[seq_id]) <= length
        ]
        assert sorted(full_matches) == [
            n for n, seq in enumerate(sequences) if seq and text[:end].endswith(seq)
        ]


def test_distinguishes_templates_with_shared_wording(scanner):
    for template in (t for t in build_standard_templates() if not t.base):
        commented = "\n".join(f" * {line}" for line in template.text.splitlines())
        assert covered(
            scanner, f"{generate_text(1, 30)}\n/*{commented} */ {generate_text(2, 30)}"
        ) == [(template.label, 1.0)]


def test_chains_matches_across_holder_names_and_rewording(scanner):
    named_bsd = re.sub(
        "(?i)the copyright holders?",
        "Quillfeather Widgets of Somewhere",
        LICENCE_TEXTS["bsd-3-clause"],
    )
    lgpl_notice = GNU_NOTICE.format(
        name="Lesser General Public License", version="2.1"
    ).replace("program", "library")
    partial_mit = " ".join(
        word for i, word in enumerate(LICENCE_TEXTS["mit"].split()) if i % 12
    )
    matches = covered(
        scanner,
        f"{named_bsd} {generate_text(3, 200)} {lgpl_notice} {partial_mit} {LICENCE_TEXTS['mit']}",
    )
    assert [label for label, _ in matches] == ["bsd-3-clause", "lgpl-2.1", "mit", "mit"]
    assert (
        all(0.85 < coverage < 1 for _, coverage in matches[:3]) and matches[3][1] == 1
    )


def test_reports_partial_coverage_and_ignores_scattered_or_reordered_fragments(scanner):
    words = LICENCE_TEXTS["mit"].split()
    ((label, coverage),) = covered(scanner, " ".join(words[:20]))
    assert label == "mit" and 0.1 < coverage < 0.15
    fragments = [" ".join(words[i : i + 5]) for i in range(0, 40, 5)]
    assert covered(scanner, " zz ".join(fragments))
    assert not covered(
        scanner, f" {generate_text(4, 40)} ".join(fragments)
    ) and not covered(scanner, " zz ".join(fragments[::-1]))


def test_spans_have_correct_offsets_and_include_names_nested_in_notices(spark):
    text = (
        "😀 é: Licensed under the APACHE-license, version 2.0! mit license MIT_License"
    )
    (row,) = scan_licences(make_documents(spark, [(1, text)])).collect()
    assert [
        (span.label, text[span.start : span.end], span.start_word) for span in row.spans
    ] == [
        ("apache", "APACHE-license", 5),
        ("apache-2.0", "APACHE-license, version 2.0", 5),
        ("mit", "MIT_License", 11),
    ]
    assert (row.n_words, row.labels, row.score) == (
        13,
        ["apache", "apache-2.0", "mit"],
        1.0,
    )


def test_handles_edge_case_rows_and_custom_templates(spark):
    rows = [
        *edge_case_rows(),
        (8, f"{generate_text(5, 100_000)} For internal eyes only"),
        (9, "for internal eyes only " * 5000),
    ]
    results = scan_licences(
        make_documents(spark, rows, clashing=True),
        [LicenceTemplate("own", "For internal eyes only")],
    ).collect()
    assert [(row.doc_id, row.n_words) for row in results] == [
        (doc_id, reference_licence_matches(text)[0]) for doc_id, text in rows
    ]
    assert [(len(row.spans), row.score) for row in results] == [(0, 0.0)] * len(
        edge_case_rows()
    ) + [(1, 1.0), (5000, 1.0)]
    assert scan_licences(make_documents(spark, [])).isEmpty()
    assert (
        scan_licences(make_documents(spark, [(1, "MIT License")]), []).first().labels
        == []
    )


def test_licence_scan_finds_all_licence_names_in_sample_data(spark, small_dir):
    texts = dict(read_sample_rows(small_dir, "documents", "doc_id", "text"))
    for row in queries.licence_scan(spark, small_dir).collect():
        n_words, matches = reference_licence_matches(texts.pop(row.doc_id))
        starts = [start for start, _ in matches] or [None]
        labels = sorted({label for _, label in matches})
        assert row[1:6] == (
            n_words,
            len(matches),
            starts[0],
            starts[-1],
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(",")) and bool(row.labels) == (
            0 < row.score <= 1
        )
    assert not texts
