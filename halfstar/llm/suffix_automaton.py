"""Word-level generalised suffix automata (Blumer et al., 1985), stored in flat arrays at about 35 bytes per word."""

from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

from halfstar.llm.arrays import lengths_to_offsets

_ROOT_STATE = 0
_NONE = -1


class WordAutomaton:
    """A suffix automaton that recognises every substring of its items, which are sequences of word ids.

    There are at most two states per input word. Each state's transitions are sorted by word id.
    """

    def __init__(self, items: Iterable[Sequence[int]]):
        builder = _AutomatonBuilder()
        for item_index, item in enumerate(items):
            builder.add(item, item_index)
        self._link = builder.link
        self._longest = builder.longest
        self._first_item = builder.first_item
        self._moves = array("i", [0])
        self._words = array("i")
        self._targets = array("i")
        for state in range(len(self._link)):
            for word, target in builder.take_moves(state):
                self._words.append(word)
                self._targets.append(target)
            self._moves.append(len(self._words))

    def matching_statistics(self, words: Iterable[int], n_items: int) -> list[int]:
        """Return the length of the longest match ending at each word, considering only the first ``n_items`` items."""
        return [length for _, length in self._stream(words, n_items)]

    def _stream(self, words: Iterable[int], n_items: int) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each word.

        All substrings of a state occur in the same items, so skipping the states that only later items reach
        gives an automaton for the first ``n_items`` items.
        """
        transition_offsets = self._moves
        transition_words = self._words
        targets = self._targets
        link = self._link
        longest = self._longest
        first_item = self._first_item
        state, length = _ROOT_STATE, 0
        for word in words:
            while True:
                end = transition_offsets[state + 1]
                transition = bisect_left(
                    transition_words, word, transition_offsets[state], end
                )
                if (
                    transition < end
                    and transition_words[transition] == word
                    and first_item[targets[transition]] < n_items
                ):
                    state, length = targets[transition], length + 1
                    break
                if state == _ROOT_STATE:
                    break
                state = link[state]
                length = longest[state]
            yield state, length


class SuffixAutomaton(WordAutomaton):
    """An automaton for n-gram matching: a match is ``window_sizes[i]`` consecutive words of item ``i``."""

    def __init__(self, items: Sequence[Sequence[int]], window_sizes: Sequence[int]):
        super().__init__(items)
        self._windows = array("i", window_sizes)
        state_item_keys = array("q")
        for item_index, (item, window_size) in enumerate(
            zip(items, window_sizes, strict=True)
        ):
            state_item_keys.extend(
                state * len(items) + item_index
                for state in self._window_states(item, window_size)
            )
        states, item_indices = np.divmod(np.unique(state_item_keys), max(len(items), 1))
        self._marks = array(
            "i", lengths_to_offsets(np.bincount(states, minlength=len(self._link)))
        )
        self._marked_items = array("i", item_indices)
        self._nearest_marked = array("i", [_ROOT_STATE]) * len(self._link)
        for state in memoryview(np.argsort(self._longest, kind="stable")[1:]):
            is_marked = self._marks[state] < self._marks[state + 1]
            self._nearest_marked[state] = (
                state if is_marked else self._nearest_marked[self._link[state]]
            )

    def matches(self, words: Iterable[int]) -> Iterator[tuple[int, int, int]]:
        """Yield ``(start, end, item_index)`` for each matching window in ``words``, ordered by end position.

        Windows that end at a word are suffixes of the longest match there, so following suffix links finds them all.
        """
        nearest_marked = self._nearest_marked
        mark_offsets = self._marks
        window_sizes = self._windows
        for end, (state, length) in enumerate(
            self._stream(words, len(window_sizes)), 1
        ):
            marked_state = nearest_marked[state]
            while marked_state != _ROOT_STATE:
                for item_index in self._marked_items[
                    mark_offsets[marked_state] : mark_offsets[marked_state + 1]
                ]:
                    if window_sizes[item_index] <= length:
                        yield end - window_sizes[item_index], end, item_index
                marked_state = nearest_marked[self._link[marked_state]]

    def _window_states(self, item: Sequence[int], window_size: int) -> Iterator[int]:
        state = _ROOT_STATE
        for end, word in enumerate(item, 1):
            state = self._targets[
                bisect_left(
                    self._words, word, self._moves[state], self._moves[state + 1]
                )
            ]
            if end >= window_size:
                while self._longest[self._link[state]] >= window_size:
                    state = self._link[state]
                yield state


class _AutomatonBuilder:
    """Online suffix automaton construction, restarting at the root for each item.

    Most states have only one transition, so the first is stored in flat arrays and any others in dictionaries.
    """

    def __init__(self) -> None:
        self.link, self.longest, self.first_item, self._word, self._target = (
            array("i") for _ in range(5)
        )
        self._further: dict[int, dict[int, int]] = {}
        self._new_state(_NONE, 0, 0)

    def add(self, item: Iterable[int], item_index: int) -> None:
        last_state = _ROOT_STATE
        for word in item:
            is_new = self._move(last_state, word) == _NONE
            last_state = (
                self._extend(last_state, word, item_index)
                if is_new
                else self._exact_target(last_state, word)
            )

    def take_moves(self, state: int) -> list[tuple[int, int]]:
        """Return the state's sorted ``(word, target)`` transitions. Destructive: call only once per state."""
        if self._word[state] == _NONE:
            return []
        return sorted(
            [
                (self._word[state], self._target[state]),
                *self._further.pop(state, {}).items(),
            ]
        )

    def _extend(self, last_state: int, word: int, item_index: int) -> int:
        new_state = self._new_state(
            _ROOT_STATE, self.longest[last_state] + 1, item_index
        )
        state = last_state
        while state != _NONE and self._move(state, word) == _NONE:
            self._set_move(state, word, new_state)
            state = self.link[state]
        if state != _NONE:
            self.link[new_state] = self._exact_target(state, word)
        return new_state

    def _exact_target(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._move(state, word)
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            self.link[target], self.longest[state] + 1, self.first_item[target]
        )
        self._word[clone], self._target[clone], self.link[target] = (
            self._word[target],
            self._target[target],
            clone,
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        while state != _NONE and self._move(state, word) == target:
            self._set_move(state, word, clone)
            state = self.link[state]
        return clone

    def _move(self, state: int, word: int) -> int:
        if self._word[state] == word:
            return self._target[state]
        return (
            self._further[state].get(word, _NONE) if state in self._further else _NONE
        )

    def _set_move(self, state: int, word: int, target: int) -> None:
        if self._word[state] in (_NONE, word):
            self._word[state], self._target[state] = word, target
        else:
            self._further.setdefault(state, {})[word] = target

    def _new_state(self, suffix_link: int, max_length: int, first_item: int) -> int:
        self.link.append(suffix_link)
        self.longest.append(max_length)
        self.first_item.append(first_item)
        self._word.append(_NONE)
        self._target.append(_NONE)
        return len(self.link) - 1
