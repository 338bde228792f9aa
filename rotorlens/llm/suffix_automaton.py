"""A generalised suffix automaton that indexes all substrings of a set of sequences (Blumer et al. 1987)."""

from collections.abc import Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton over integer sequences. State 0 is the empty string.

    Each state represents substrings with the same set of end positions. `lengths` holds the length of its longest
    substring, and `links` holds its suffix link: the state of the longest suffix with more end positions.
    """

    def __init__(self, sequences: Iterable[Iterable[int]]):
        self.moves: list[dict[int, int]] = [{}]
        self.links, self.lengths = [-1], [0]
        for sequence in sequences:
            state = 0
            for symbol in sequence:
                state = self._extend(state, symbol)

    def _new_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _exact_successor(self, state: int, symbol: int) -> int:
        """Return the state whose longest string is that of `state` plus `symbol`, cloning the target if needed."""
        target = self.moves[state][symbol]
        length = self.lengths[state] + 1
        if self.lengths[target] == length:
            return target
        self.links[target] = clone = self._new_state(
            dict(self.moves[target]), self.links[target], length
        )
        while state >= 0 and self.moves[state].get(symbol) == target:
            self.moves[state][symbol] = clone
            state = self.links[state]
        return clone

    def _extend(self, state: int, symbol: int) -> int:
        if symbol in self.moves[state]:
            return self._exact_successor(state, symbol)
        new_state = self._new_state({}, 0, self.lengths[state] + 1)
        while state >= 0 and symbol not in self.moves[state]:
            self.moves[state][symbol] = new_state
            state = self.links[state]
        if state >= 0:
            self.links[new_state] = self._exact_successor(state, symbol)
        return new_state

    def matches(self, symbols: Iterable[int]) -> Iterator[tuple[int, int]]:
        """After each symbol, yield the state and length of the longest input suffix found in any indexed sequence."""
        transitions = self.moves
        links = self.links
        lengths = self.lengths
        state = length = 0
        for symbol in symbols:
            while state and symbol not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if state := transitions[state].get(symbol, 0):
                length += 1
            yield state, length
