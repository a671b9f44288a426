"""Naive reference implementations of conversation repair and spelling variant grouping."""

import hashlib
import re
from collections import Counter, defaultdict
from collections.abc import Iterable

ROLES = {"u": "user", "a": "assistant"}


def reference_report(messages: list[tuple]) -> tuple:
    """Build the report for one conversation of (turn, role, text), keeping the cheapest edit script per last role."""
    filled = [
        (turn, *(" " if value is None else value for value in rest))
        for turn, *rest in messages
    ]
    rows = [
        row[1:]
        for row in sorted(
            filled, key=lambda row: (row[0] is not None, row[0] or 0, *row[1:])
        )
    ]
    turns = {turn for turn, _, _ in filled if turn is not None}
    defect_counts = Counter()
    seen = set()

    def prune_candidates(candidates: Iterable[tuple]) -> list[tuple]:
        best_by_last_role = {}
        for candidate in sorted(candidates, key=lambda c: c[:2]):
            if re.fullmatch("s?(ua)*u?", candidate[2]):
                best_by_last_role.setdefault(candidate[2][-1:], candidate)
        return list(best_by_last_role.values())

    def append_edit(prev: tuple, edit: str, cost: int, role: str, text: str) -> tuple:
        return (
            prev[0] + cost,
            prev[1] + edit,
            prev[2] + (role[:1] or "?"),
            (*prev[3], f"{role}:{text}"),
        )

    def add_insertions(candidates: list[tuple]) -> list[tuple]:
        for _ in range(3):
            inserted = [
                append_edit(c, "I", 2, role, "")
                for c in candidates
                for role in ROLES.values()
            ]
            candidates = prune_candidates([*candidates, *inserted])
        return candidates

    candidates = add_insertions([(0, "", "", ())])
    for role, text in rows:
        non_space = re.findall(r"[^\x20\x09-\x0D]", text)
        defect = (
            "blank"
            if not non_space
            else "duplicate" if (role, text) in seen else non_space[-1] not in ".!?"
        )
        defect_counts[defect] += 1
        seen.add((role, text))
        edits = (
            []
            if isinstance(defect, str)
            else [("K", 0, role), *(("R", 2, other) for other in ROLES.values())]
        )
        kept = [
            append_edit(c, edit, cost + defect, new_role, text)
            for c in candidates
            for edit, cost, new_role in edits
        ]
        deleted = [
            (cost + 3, edit_script + "D", *rest)
            for cost, edit_script, *rest in candidates
        ]
        candidates = add_insertions(prune_candidates([*kept, *deleted]))
    cost, edit_script, _, lines = min(
        c for c in candidates if re.fullmatch("(s?(ua)+)?", c[2])
    )
    invalid_transitions = sum(
        a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])
    )
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    digest = hashlib.sha256("\n".join(lines).encode()).hexdigest()
    return (
        gaps,
        defect_counts["blank"],
        defect_counts["duplicate"],
        defect_counts[True],
        invalid_transitions,
        cost,
        edit_script,
        digest,
    )


def reference_spelling_variants(
    occurrences: Iterable[str], min_length: int = 7
) -> list[tuple]:
    """Return sorted spelling variant rows by checking every single-character deletion and substitution."""
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if n >= 2 and len(word) >= min_length
    }
    neighbours = defaultdict(set)
    wildcard_buckets = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            wildcard_buckets[word[:i], word[i + 1 :]].add(word)
            if (deletion := word[:i] + word[i + 1 :]) in counts:
                neighbours[word].add(deletion)
                neighbours[deletion].add(word)
    for bucket in wildcard_buckets.values():
        for word in bucket:
            neighbours[word] |= bucket - {word}
    best_match = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbours[word]
    }
    corrections = {
        word: other
        for word, other in best_match.items()
        if counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in sorted(counts.items())
    ]
