"""A word-level generalised suffix automaton (Blumer et al., 1987) for finding benchmark n-grams in a text."""

from __future__ import annotations

from collections.abc import Hashable, Iterable, Iterator, Sequence

from motefield.shipping import runs_on_executors

_ROOT = 0


@runs_on_executors
class SuffixAutomaton:
    """Recognises every contiguous word sequence in the benchmark items, using at most two states per item word.

    An item's windows are its n-grams of ``window`` words. A shorter item counts as a single window.
    """

    def __init__(self, items: Sequence[tuple[Hashable, Sequence[bytes]]], window: int):
        self._moves: list[dict[bytes, int]] = [{}]
        self._link = [_ROOT]
        self._longest = [0]
        for _, words in items:
            state = _ROOT
            for word in words:
                state = self._extend(state, word)
        states_by_length = sorted(
            range(1, len(self._moves)), key=self._longest.__getitem__
        )
        self._windows = self._mark_windows(items, window, states_by_length)
        # For each state's suffix link chain, precompute the nearest state with a window and the minimum window length.
        self._nearest = [_ROOT] * len(self._moves)
        self._shortest = [max(self._longest) + 1] * len(self._moves)
        for state in states_by_length:
            state_windows = self._windows.get(state, {})
            link = self._link[state]
            self._nearest[state] = state if state_windows else self._nearest[link]
            self._shortest[state] = min([self._shortest[link], *state_windows])

    def _add_state(
        self, max_length: int, transitions: dict[bytes, int], link: int
    ) -> int:
        self._longest.append(max_length)
        self._moves.append(transitions)
        self._link.append(link)
        return len(self._moves) - 1

    def _suffixes(self, state: int) -> Iterator[int]:
        while state != _ROOT:
            yield state
            state = self._link[state]
        yield _ROOT

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._moves[last_state]:
            return self._exact_target(last_state, word)
        new_state = self._add_state(self._longest[last_state] + 1, {}, _ROOT)
        for state in self._suffixes(last_state):
            if word in self._moves[state]:
                self._link[new_state] = self._exact_target(state, word)
                break
            self._moves[state][word] = new_state
        return new_state

    def _exact_target(self, source: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``source`` plus ``word``, cloning the target if needed."""
        target = self._moves[source][word]
        if self._longest[target] == self._longest[source] + 1:
            return target
        clone = self._add_state(
            self._longest[source] + 1, dict(self._moves[target]), self._link[target]
        )
        self._link[target] = clone
        for state in self._suffixes(source):
            if self._moves[state].get(word) != target:
                break
            self._moves[state][word] = clone
        return clone

    def _mark_windows(
        self, items: Sequence, window: int, states_by_length: list[int]
    ) -> dict[int, dict[int, set]]:
        """Map each state and window length to the IDs of the items that contain that window."""
        window_state = list(range(len(self._moves)))
        for state in states_by_length:
            if self._longest[self._link[state]] >= window:
                window_state[state] = window_state[self._link[state]]
        windows: dict[int, dict[int, set]] = {}
        for item_id, words in items:
            state, length = _ROOT, min(window, len(words))
            for prefix_length, word in enumerate(words, 1):
                state = self._moves[state][word]
                if prefix_length >= length:
                    windows.setdefault(window_state[state], {}).setdefault(
                        length, set()
                    ).add(item_id)
        return windows

    def scan(self, words: Iterable[bytes]) -> tuple[list[tuple[int, int]], set, int]:
        """Find benchmark windows in a word sequence.

        Returns the word spans covering all window matches, the matched item IDs, and the length of the longest
        contiguous word sequence shared with any item.
        """
        transitions = self._moves
        link = self._link
        max_length = self._longest
        min_window = self._shortest
        spans, matched_windows = [], set()
        state = match_length = longest_match = 0
        for end, word in enumerate(words, 1):
            while state and word not in transitions[state]:
                state = link[state]
                match_length = max_length[state]
            state = transitions[state].get(word, _ROOT)
            if state:
                match_length += 1
                if match_length > longest_match:
                    longest_match = match_length
                if match_length >= min_window[state]:
                    current_windows = list(self._windows_within(state, match_length))
                    matched_windows.update(current_windows)
                    spans.append(
                        (end - max(length for _, length in current_windows), end)
                    )
        return (
            spans,
            set().union(
                *(self._windows[state][length] for state, length in matched_windows)
            ),
            longest_match,
        )

    def _windows_within(
        self, state: int, match_length: int
    ) -> Iterator[tuple[int, int]]:
        while (state := self._nearest[state]) != _ROOT:
            yield from (
                (state, length)
                for length in self._windows[state]
                if length <= match_length
            )
            state = self._link[state]
