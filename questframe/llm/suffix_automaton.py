"""The suffix automaton of some passages, and matching statistics against it. This runs inside tasks."""

from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, Self

# Passages are ordered by their place: a document's key, then the number of their first word in it.
Position = tuple[int, bytes, int]

_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Recognises every run of words in its passages (Blumer et al., 1985), and knows where each first ends.

    A state stands for runs that end at the same positions. ``lengths`` has the longest, ``links`` the state of its
    longest suffix that also ends elsewhere, and ``first_ends`` the first such position. Positions count through all
    passages, which start at ``offsets``.
    """

    transitions: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_ends: list[int]
    places: list[Position]
    offsets: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[Position, Sequence[bytes]]]) -> Self:
        """Build the automaton, in linear time, from passages in the order of their places."""
        automaton = cls([{}], [-1], [0], [-1], [], [0])
        last = 0
        for place, words in passages:
            last = automaton._extend(last, [*words, _SEPARATOR])
            automaton.places.append(place)
            automaton.offsets.append(automaton.lengths[last])
        return automaton

    def matching_statistics(
        self, place: Position, words: Sequence[bytes]
    ) -> Iterator[int]:
        """For each word, the length of the longest run ending there that the automaton has at an earlier place."""
        transitions, links, lengths, first_ends = self[:4]
        index = bisect_left(self.places, place)
        horizon = self.offsets[index]
        # One of the automaton's own passages can also match its own earlier words.
        advance = self.places[index : index + 1] == [place]
        state = length = 0
        for word in words:
            while (target := transitions[state].get(word)) is None or first_ends[
                target
            ] >= horizon:
                if state == 0:
                    break
                state = links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            yield length
            horizon += advance

    def _extend(self, last: int, words: Sequence[bytes]) -> int:
        transitions, links, lengths, first_ends = self[:4]
        for position, word in enumerate(words, lengths[last]):
            state, last = last, len(links)
            transitions.append({})
            links.append(0)
            lengths.append(position + 1)
            first_ends.append(position)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(links)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_ends.append(first_ends[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
        return last


def find_maximal_spans(statistics: Iterable[int], min_length: int) -> list[list[int]]:
    """The stretches ``[start, end)`` that matches of at least ``min_length`` words cover."""
    spans = []
    for end, length in enumerate(statistics, 1):
        if length < min_length:
            continue
        if spans and end - length <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([end - length, end])
    return spans
