"""A generalised suffix automaton (Blumer et al., 1987): the minimal automaton of all substrings of word sequences."""

from collections.abc import Hashable, Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents the substrings with the same end positions; the longest has `depths[state]` words.

    `places[state]` lists those positions as (sequence, end) if the state's depth is at least `min_indexed_length`.
    `wholes[state]` lists the input sequences that are suffixes of the state's longest substring.
    """

    def __init__(
        self, sequences: Sequence[Sequence[Hashable]], min_indexed_length: int = 1
    ):
        self.moves: list[dict] = [{}]
        self.links, self.depths = [-1], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = 0
            for end, word in enumerate(sequence, 1):
                state = self._extend(state, word)
                prefixes.append((state, sequence_id, end))

        self.places, self.wholes = [[] for _ in self.moves], [[] for _ in self.moves]
        for state, sequence_id, end in prefixes:
            self.places[state].append((sequence_id, end))
            if end == len(sequences[sequence_id]):
                self.wholes[state].append(sequence_id)
        states_by_depth = sorted(range(1, len(self.moves)), key=self.depths.__getitem__)
        for state in states_by_depth:
            self.wholes[state] += self.wholes[self.links[state]]
        for state in reversed(states_by_depth):
            if self.depths[self.links[state]] >= min_indexed_length:
                self.places[self.links[state]] += self.places[state]

    def matching_statistics(
        self, words: Iterable[Hashable], min_length: int = 1
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (end, length, state) of the longest match ending at each word, if it is at least `min_length` long."""
        transitions = self.moves
        suffix_links = self.links
        depths = self.depths
        vocabulary = self.moves[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = suffix_links[state]
                length = depths[state]
            state = transitions[state][word]
            length = length + 1
            if length >= min_length:
                yield end, length, state

    def _extend(self, last: int, word: Hashable) -> int:
        if word in self.moves[last]:
            return self._split(last, word)
        new_state = self._add_state({}, 0, self.depths[last] + 1)
        state = last
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: Hashable) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning a deeper state if needed."""
        target = self.moves[state][word]
        if self.depths[target] == self.depths[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.links[target], self.depths[state] + 1
        )
        self.links[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.links[state]
        return clone

    def _add_state(self, transitions: dict, suffix_link: int, depth: int) -> int:
        self.moves.append(transitions)
        self.links.append(suffix_link)
        self.depths.append(depth)
        return len(self.moves) - 1
