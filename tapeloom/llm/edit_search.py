"""Find the minimum-cost edits that fix a conversation's role order, using iterative-deepening A* (Korf, 1985).

A valid conversation is either empty or an optional system message followed by user/assistant message pairs. Roles are
compared by their first letter. The search runs depth-first under a cost bound, tries edit codes in alphabetical order,
and raises the bound by the minimum needed. The first accepted path therefore has the lowest cost, with ties broken by
ASCII order. A transposition table stores a lower bound on the remaining cost of each failed node.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import inf
from typing import NamedTuple

DELETE, INSERT, KEEP, REROLE = "DIKR"
EDIT_COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1

# The state tracks the last message of the repaired conversation: none, system, user or assistant.
START, OPENED, ASKED, ANSWERED = STATES = range(4)
NEXT_ROLE = ("user", "user", "assistant", "user")
OTHER_SPEAKER = {"u": "a", "a": "u"}
# Cost of completing the conversation from each state.
TERMINAL_COSTS = (0, 2 * EDIT_COSTS[INSERT], EDIT_COSTS[INSERT], 0)

# A shape holds one (role initial, is truncated) pair per message. A node is a (message position, state) pair.
Shape = Sequence[tuple[str, bool]]
Node = tuple[int, int]


@dataclass
class Visit:
    """Stack frame for a node on the current search path. `refused` is the minimum total cost pruned in its subtree."""

    node: Node
    edit: str
    spent: int
    untried: Iterator[tuple[str, int, Node]]
    refused: float = inf


class Outlook(NamedTuple):
    """Lower bound on the cost of the remaining messages: `certain`, plus `clash` unless the expected role is `in_step`.

    A truncated message incurs a penalty, and a role other than user or assistant incurs a role change. Two successive
    user or assistant messages conflict if alternating roles across the messages between them does not lead from the
    first role to the second. Resolving a conflict requires an insertion or deletion between them, or an edit to either.
    Editing one message can resolve the conflicts on both sides of it, so together they count as at most one edit.
    """

    certain: int
    in_step: str | None
    clash: int

    def cost_if(self, expected_initial: str) -> int:
        """Return the lower bound given the initial of the next expected role."""
        return self.certain + self.clash * (expected_initial != self.in_step)

    def before(self, initial: str, is_truncated: bool) -> "Outlook":
        """Return the lower bound after prepending one message."""
        truncation_penalty = TRUNCATED_COST * is_truncated
        if initial in OTHER_SPEAKER:
            remaining_cost = self.cost_if(OTHER_SPEAKER[initial])
            return Outlook(
                truncation_penalty + remaining_cost,
                initial,
                EDIT_COSTS[REROLE] - (remaining_cost - self.certain),
            )
        message_cost = EDIT_COSTS[REROLE] + truncation_penalty
        return Outlook(
            message_cost + self.certain,
            OTHER_SPEAKER.get(self.in_step),
            min(self.clash, EDIT_COSTS[DELETE] - message_cost),
        )


def get_next_state(state: int, edit: str, initial: str) -> int | None:
    """Return the state after applying `edit` to a message with this role `initial`, or None if it cannot be kept."""
    if edit == DELETE:
        return state
    if edit != KEEP or initial == NEXT_ROLE[state][0]:
        return ANSWERED if state == ASKED else ASKED
    return OPENED if (state, initial) == (START, "s") else None


def cheapest_edits(
    shape: Shape, entry: int = START, goal: int | None = None
) -> tuple[str, int] | None:
    """Return (edits, cost) for the minimum-cost path from state `entry` to the end of a valid conversation.

    Pass `goal` when more messages follow: the final edit must then consume the last message and end in that state.
    Return None if no such path exists.
    """
    heuristic = _make_cost_heuristic(shape, goal)
    transposition_table = {}

    def iter_successors(position: int, state: int) -> Iterator[tuple[str, int, Node]]:
        initial, is_truncated = (
            shape[position] if position < len(shape) else ("", False)
        )
        for edit in (
            sorted(EDIT_COSTS) if position < len(shape) else [INSERT] * (goal is None)
        ):
            if (next_state := get_next_state(state, edit, initial)) is not None:
                truncation_penalty = TRUNCATED_COST * (
                    is_truncated and edit in (KEEP, REROLE)
                )
                yield edit, EDIT_COSTS[edit] + truncation_penalty, (
                    position + (edit != INSERT),
                    next_state,
                )

    def is_goal(position: int, state: int) -> bool:
        return position == len(shape) and (
            TERMINAL_COSTS[state] == 0 if goal is None else state == goal
        )

    root = (0, entry)
    bound = heuristic(*root)
    while bound < inf:
        path = [Visit(root, "", 0, iter_successors(*root))]
        while path:
            frame = path[-1]
            if is_goal(*frame.node):
                return "".join(step.edit for step in path), frame.spent
            for edit, cost, node in frame.untried:
                estimated_total = (
                    frame.spent
                    + cost
                    + max(transposition_table.get(node, 0), heuristic(*node))
                )
                if estimated_total <= bound:
                    path.append(
                        Visit(node, edit, frame.spent + cost, iter_successors(*node))
                    )
                    break
                frame.refused = min(frame.refused, estimated_total)
            else:
                transposition_table[path.pop().node] = frame.refused - frame.spent
                if path:
                    path[-1].refused = min(path[-1].refused, frame.refused)
        bound = transposition_table[root]
    return None


def _make_cost_heuristic(shape: Shape, goal: int | None) -> Callable[[int, int], float]:
    """Build an admissible heuristic, which never overestimates the remaining cost."""
    suffix_bounds = [Outlook(0, None, 0)]
    for initial, is_truncated in reversed(shape):
        suffix_bounds.append(suffix_bounds[-1].before(initial, is_truncated))
    suffix_bounds.reverse()

    def estimate_remaining_cost(position: int, state: int) -> float:
        if goal in (START, OPENED):
            return (
                inf
                if state > goal
                else EDIT_COSTS[DELETE] * max(len(shape) - position - (goal - state), 0)
            )
        # In START, one message can still be kept as the system message, which saves at most one deletion.
        return max(
            suffix_bounds[position].cost_if(NEXT_ROLE[state][0])
            - EDIT_COSTS[DELETE] * (state == START),
            0,
        )

    return estimate_remaining_cost
