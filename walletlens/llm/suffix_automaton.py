"""Word-level suffix automaton over a small set of passages (Blumer et al., "The smallest automaton recognizing the
subwords of a text", 1985). It has at most two states per word, and construction and matching both take linear time.
"""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Accepts every word-level substring of the passages. Matches never cross a passage boundary."""

    def __init__(self, passages: Iterable[Iterable[Hashable]] = ()) -> None:
        # Per state: its transitions, its suffix link, and the length of its longest substring.
        self._moves: list[dict[Hashable, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        self._last = 0
        for passage in passages:
            self.add(passage)

    def add(self, passage: Iterable[Hashable]) -> None:
        """Add a passage to the automaton."""
        for word in (*passage, None):
            self._last = self._extend(self._last, word)

    def matching_statistics(self, words: Iterable[Hashable]) -> list[int]:
        """Return, for each word, the length of the longest substring that ends there and occurs in a passage."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = match_length = 0
        match_lengths = []
        for word in words:
            while state and word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            match_lengths.append(match_length)
        return match_lengths

    def _extend(self, last: int, word: Hashable) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._new_state({}, 0, lengths[last] + 1)
        state = last
        while state >= 0 and word not in transitions[state]:
            transitions[state][word] = new_state
            state = links[state]
        if state >= 0:
            links[new_state] = target = transitions[state][word]
            if lengths[target] > lengths[state] + 1:
                clone = self._new_state(
                    transitions[target].copy(), links[target], lengths[state] + 1
                )
                links[new_state] = links[target] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return new_state

    def _new_state(
        self, transitions: dict[Hashable, int], link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._lengths.append(length)
        return len(self._links) - 1
