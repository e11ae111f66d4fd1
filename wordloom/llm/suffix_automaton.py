"""A generalised suffix automaton (Blumer et al., 1987) that indexes all substrings of a set of sequences."""

import sys
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

ROOT = 0


class SuffixAutomaton:
    """Suffix automaton in which each state represents the substrings with the same set of end positions.

    These are the suffixes of the state's longest substring, of length ``longest[state]``, down to but excluding
    the longest substring of its suffix link ``link[state]``. The built automaton is stored as flat integer arrays.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        builder = _Builder()
        for sequence in sequences:
            state = ROOT
            for symbol in sequence:
                state = builder.append(state, symbol)
        self.longest = array("i", builder.longest)
        self.link = array("i", builder.link)
        self._first_edge = array("i", accumulate(map(len, builder.edges), initial=0))
        self._symbols = array(
            "i", (symbol for edges in builder.edges for symbol in sorted(edges))
        )
        self._targets = array(
            "i", (edges[symbol] for edges in builder.edges for symbol in sorted(edges))
        )

    def __len__(self) -> int:
        return len(self.link)

    def stream(
        self, symbols: Iterable[int], limit: int = sys.maxsize
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol, capped at ``limit``."""
        first_edge = self._first_edge
        labels = self._symbols
        state, length = ROOT, 0
        for symbol in symbols:
            while True:
                end = first_edge[state + 1]
                edge = bisect_left(labels, symbol, first_edge[state], end)
                if edge < end and labels[edge] == symbol:
                    state, length = self._targets[edge], length + 1
                    break
                if state == ROOT:
                    break
                state = self.link[state]
                length = self.longest[state]
            if length > limit:
                length = limit
                if self.longest[self.link[state]] == limit:
                    state = self.link[state]
            yield state, length


class _Builder:
    def __init__(self):
        self.longest = [0]
        self.link = [-1]
        self.edges = [{}]

    def append(self, state: int, symbol: int) -> int:
        """Extend the prefix ending at ``state`` by one symbol and return the resulting state."""
        if symbol in self.edges[state]:
            return self._direct_target(state, symbol)
        new_state = self._add_state(self.longest[state] + 1, ROOT, {})
        while state >= 0 and symbol not in self.edges[state]:
            self.edges[state][symbol] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._direct_target(state, symbol)
        return new_state

    def _direct_target(self, state: int, symbol: int) -> int:
        """Follow a transition, first cloning the target state if it also represents longer substrings."""
        target = self.edges[state][symbol]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._add_state(
            self.longest[state] + 1, self.link[target], dict(self.edges[target])
        )
        self.link[target] = clone
        while state >= 0 and self.edges[state][symbol] == target:
            self.edges[state][symbol] = clone
            state = self.link[state]
        return clone

    def _add_state(
        self, max_length: int, suffix_link: int, edges: dict[int, int]
    ) -> int:
        self.longest.append(max_length)
        self.link.append(suffix_link)
        self.edges.append(edges)
        return len(self.edges) - 1
