"""A generalised suffix automaton over the words of benchmark items.

The automaton has a path for every contiguous word sequence in any item, and at most two states per word (Blumer et
al., "The smallest automaton recognizing the subwords of a text", 1985). Scanning a text takes linear time and gives,
at each word, the longest sequence that ends there and occurs in some item.
"""

from __future__ import annotations

import math
from array import array
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence

_ROOT, _NOWHERE = 0, -1


class ItemAutomaton:
    """Matches text against windows of items, given as pairs of an item id and a sequence of word ids below 2**32.

    A window is ``window`` consecutive words of an item, or the fraction ``item_share`` of its words if that is shorter.
    """

    def __init__(
        self,
        items: Sequence[tuple[Hashable, Sequence[int]]],
        window: int,
        item_share: float = 1.0,
    ):
        self._longest = array("i", [0])
        self._link = array("i", [_NOWHERE])
        transitions: list[dict[int, int]] = [{}]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(transitions, state, word)
        # A single transition table uses a third of the memory of one dict per state.
        self._moves = {
            state << 32 | word: dst
            for state, row in enumerate(transitions)
            for word, dst in row.items()
        }

        # A (state, length) pair uniquely identifies a word sequence.
        self.items_with: dict[tuple[int, int], list] = defaultdict(list)
        for item_id, words in items:
            width = min(window, math.ceil(item_share * len(words)))
            for state in set(self._window_states(words, width)):
                self.items_with[state, width].append(item_id)
        self._widths: dict[int, tuple[int, ...]] = {}
        for state, width in self.items_with:
            self._widths[state] = (*self._widths.get(state, ()), width)
        self.shortest_window = min(
            (width for _, width in self.items_with), default=window
        )

        # Output links: for each state, the nearest state on its suffix link chain (itself included) that has a window.
        self._nearest = array("i", [_ROOT]) * len(transitions)
        for state in sorted(range(1, len(transitions)), key=self._longest.__getitem__):
            self._nearest[state] = (
                state if state in self._widths else self._nearest[self._link[state]]
            )

    def find(self, words: Sequence[int]) -> Iterator[tuple[int, int, tuple[int, int]]]:
        """Yield (exclusive end, longest match length at that position, ``items_with`` key) for each window occurrence.

        Every word in ``words`` must occur in some item.
        """
        transitions = self._moves
        suffix_links = self._link
        max_lengths = self._longest
        output_links = self._nearest
        state = match_length = 0
        for end, word in enumerate(words, 1):
            while (next_state := transitions.get(state << 32 | word)) is None:
                state = suffix_links[state]
                match_length = max_lengths[state]
            state, match_length = next_state, match_length + 1
            output_state = output_links[state]
            while output_state:
                for width in self._widths[output_state]:
                    if width <= match_length:
                        yield end, match_length, (output_state, width)
                output_state = output_links[suffix_links[output_state]]

    def _window_states(self, words: Sequence[int], width: int) -> Iterator[int]:
        """Yield the state for each window of ``width`` words in an item."""
        state = _ROOT
        for end, word in enumerate(words, 1):
            state = self._moves[state << 32 | word]
            while self._longest[self._link[state]] >= width:
                state = self._link[state]
            if end >= width:
                yield state

    def _extend(
        self, transitions: list[dict[int, int]], last_state: int, word: int
    ) -> int:
        """Extend the item prefix ending at ``last_state`` by one word and return the resulting state."""
        if word in transitions[last_state]:
            return self._split(transitions, last_state, word)
        new_state = self._add_state(
            transitions, {}, self._longest[last_state] + 1, _ROOT
        )
        state = last_state
        while state != _NOWHERE and word not in transitions[state]:
            transitions[state][word] = new_state
            state = self._link[state]
        if state != _NOWHERE:
            self._link[new_state] = self._split(transitions, state, word)
        return new_state

    def _split(self, transitions: list[dict[int, int]], state: int, word: int) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = transitions[state][word]
        length = self._longest[state] + 1
        if self._longest[target] == length:
            return target
        self._link[target] = clone = self._add_state(
            transitions, dict(transitions[target]), length, self._link[target]
        )
        while state != _NOWHERE and transitions[state].get(word) == target:
            transitions[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self,
        transitions: list[dict[int, int]],
        row: dict[int, int],
        max_length: int,
        link: int,
    ) -> int:
        transitions.append(row)
        self._longest.append(max_length)
        self._link.append(link)
        return len(transitions) - 1
