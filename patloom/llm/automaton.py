"""Suffix automaton (Blumer et al., 1985) that accepts exactly the substrings of a sequence."""

from collections.abc import Hashable, Iterable, Iterator


class SuffixAutomaton:
    """A suffix automaton, built in linear time with fewer than two states per symbol. State 0 is the initial state.

    For each state, ``moves`` holds its transitions, ``depths`` the length of its longest substring, ``links`` its
    suffix link, and ``first_ends`` the end position of the first occurrence of its substrings.
    """

    def __init__(self, symbols: Iterable[Hashable]):
        transitions = [{}]
        depths = [0]
        links = [-1]
        first_ends = [-1]
        last = 0
        for position, symbol in enumerate(symbols):
            state, last = last, len(transitions)
            transitions.append({})
            depths.append(position + 1)
            links.append(0)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if depths[target] == depths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            depths.append(depths[state] + 1)
            links.append(links[target])
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = links[state]
        self.moves = transitions
        self.depths = depths
        self.links = links
        self.first_ends = first_ends

    def matches(
        self, symbols: Iterable[Hashable], min_length: int
    ) -> Iterator[tuple[int, int]]:
        """Scan ``symbols`` for matching statistics: the length of the longest match ending at each position.

        Yields each position where that length is at least ``min_length``, paired with the end position of the first
        occurrence of those last ``min_length`` symbols in the indexed sequence.
        """
        transitions = self.moves
        depths = self.depths
        links = self.links
        first_ends = self.first_ends
        state = length = 0
        for position, symbol in enumerate(symbols):
            while state and symbol not in transitions[state]:
                state = links[state]
                length = depths[state]
            state = transitions[state].get(symbol, 0)
            length = length + 1 if state else 0
            if length >= min_length:
                while depths[links[state]] >= min_length:
                    state = links[state]
                yield position, first_ends[state]
