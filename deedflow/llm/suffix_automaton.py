"""Suffix automaton construction (Blumer et al., 1985) and matching statistics."""

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognizes every substring of a symbol sequence, using fewer than two states per symbol.

    A state represents the substrings that share the same set of end positions. It stores the length
    of the longest one, its transitions by symbol, and a suffix link to the state of the longest
    suffix that also ends at other positions.
    """

    def __init__(self, symbols: Iterable[Hashable]):
        transitions = [{}]
        suffix_links = [-1]
        lengths = [0]
        last_state = 0
        for symbol in symbols:
            state, last_state = last_state, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            while (
                state >= 0
                and (target := transitions[state].setdefault(symbol, last_state))
                == last_state
            ):
                state = suffix_links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last_state] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            suffix_links[target] = suffix_links[last_state] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
        self._moves = transitions
        self._links = suffix_links
        self._lengths = lengths

    def matching_statistics(self, symbols: Iterable[Hashable]) -> list[int]:
        """Return the length of the longest matching substring that ends at each input position."""
        transitions = self._moves
        suffix_links = self._links
        lengths = self._lengths
        match_lengths, state, length = [], 0, 0
        for symbol in symbols:
            while (target := transitions[state].get(symbol)) is None and state:
                state = suffix_links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            match_lengths.append(length)
        return match_lengths
