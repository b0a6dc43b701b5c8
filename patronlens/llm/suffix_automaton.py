"""A generalised suffix automaton over the words of test items (Blumer et al., 1987), stored as flat arrays."""

import itertools
from collections import defaultdict
from dataclasses import dataclass
from typing import Self

import numpy as np

from patronlens.llm.arrays import lengths_to_offsets, concat_ranges, iter_batch_slices

# Texts are split into lanes of this many words and scanned in lockstep, so that each step is vectorized.
_WORDS_PER_LANE = 32
# Thousands of items may share a preamble, so groups are expanded in batches of about this many items.
ITEM_BATCH_SIZE = 1 << 18


def _build_automaton(
    items: list[list[int]],
) -> tuple[list[dict[int, int]], list[int], list[int]]:
    """Return the transitions, suffix link and longest substring length of each state. State 0 is the initial state."""
    transitions, links, lengths = [{}], [-1], [0]

    def add_state(outgoing: dict[int, int], link: int, length: int) -> int:
        transitions.append(outgoing)
        links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    def get_or_clone_target(state: int, word: int) -> int:
        """Return the target of ``state`` on ``word``, cloning it if it is more than one word longer than ``state``."""
        target = transitions[state][word]
        if lengths[target] == lengths[state] + 1:
            return target
        clone = links[target] = add_state(
            dict(transitions[target]), links[target], lengths[state] + 1
        )
        while state >= 0 and transitions[state].get(word) == target:
            transitions[state][word], state = clone, links[state]
        return clone

    for item in items:
        last = 0
        for word in item:
            if word in transitions[last]:
                last = get_or_clone_target(last, word)
                continue
            state, last = last, add_state({}, 0, lengths[last] + 1)
            while state >= 0 and word not in transitions[state]:
                transitions[state][word], state = last, links[state]
            if state >= 0:
                links[last] = get_or_clone_target(state, word)
    return transitions, links, lengths


@dataclass(frozen=True)
class SuffixAutomaton:
    """Recognises all substrings of the items, and marks the states in which a window of an item ends.

    Attributes:
        keys, targets: the transitions, sorted by ``state << 32 | word``.
        links, lengths: each state's suffix link and the length of its longest substring.
        marked: the nearest marked state on each state's suffix-link path (including itself), or 0 if none.
        mark_offsets, marks: the (window length, group id) pairs of each state.
        group_offsets, group_items: the distinct groups of items that share a window.
    """

    keys: np.ndarray
    targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    marked: np.ndarray
    mark_offsets: np.ndarray
    marks: np.ndarray
    group_offsets: np.ndarray
    group_items: np.ndarray
    shortest_window: int
    longest_window: int

    @classmethod
    def of(cls, items: list[list[int]], window_lengths: list[int]) -> Self:
        """Build the automaton from ``items`` (lists of word ids) and the window length of each item."""
        transitions, links, lengths = _build_automaton(items)
        items_by_mark, groups = defaultdict(list), {}
        for item_id, (item, window_length) in enumerate(
            zip(items, window_lengths, strict=True)
        ):
            state = 0
            for n_read, word in enumerate(item, 1):
                state = transitions[state][word]
                while lengths[links[state]] >= window_length:
                    state = links[state]
                if n_read >= window_length and items_by_mark[state, window_length][
                    -1:
                ] != [item_id]:
                    items_by_mark[state, window_length].append(item_id)
        marks = [
            (*mark, groups.setdefault(tuple(item_ids), len(groups)))
            for mark, item_ids in items_by_mark.items()
        ]
        marks = np.array(sorted(marks), np.int32).reshape(-1, 3)
        n_marks = np.bincount(marks[:, 0], minlength=len(transitions))
        marked = np.zeros(len(transitions), np.int32)
        for state in np.argsort(lengths)[1:].tolist():
            marked[state] = state if n_marks[state] else marked[links[state]]
        pairs = (
            (state << 32 | word, outgoing[word])
            for state, outgoing in enumerate(transitions)
            for word in sorted(outgoing)
        )
        keys, targets = (
            np.fromiter(itertools.chain.from_iterable(pairs), np.int64).reshape(-1, 2).T
        )
        state_arrays = (
            np.array(links, np.int32),
            np.array(lengths, np.int32),
            marked,
            lengths_to_offsets(n_marks),
        )
        distinct_lengths = np.unique(marks[:, 1]).tolist() or [1]
        group_arrays = lengths_to_offsets(list(map(len, groups))), np.fromiter(
            itertools.chain.from_iterable(groups), np.int32
        )
        arrays = (
            keys.copy(),
            targets.astype(np.int32),
            *state_arrays,
            marks[:, 1:].copy(),
            *group_arrays,
        )
        return cls(*arrays, distinct_lengths[0], distinct_lengths[-1])

    def _advance(
        self, states: np.ndarray, lengths: np.ndarray, words: np.ndarray
    ) -> None:
        """Advance each lane by one word in place, following suffix links until the match can be extended."""
        pending = np.arange(len(words))
        while len(pending):
            keys = states[pending] << 32 | words[pending]
            indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
            has_transition = self.keys[indices] == keys
            advanced = pending[has_transition]
            pending = pending[~has_transition]
            states[advanced], lengths[advanced] = (
                self.targets[indices[has_transition]],
                lengths[advanced] + 1,
            )
            states[pending] = self.links[states[pending]]
            lengths[pending] = self.lengths[states[pending]]

    def _longest_matches(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the end positions, states and lengths of the matches long enough to contain a window."""
        n_lanes = -((starts - ends) // _WORDS_PER_LANE)
        lane_starts = np.repeat(starts, n_lanes) + _WORDS_PER_LANE * concat_ranges(
            np.zeros_like(starts), n_lanes
        )
        # Lanes overlap so that every window is fully contained in at least one lane.
        sizes = np.minimum(
            np.repeat(ends, n_lanes) - lane_starts,
            _WORDS_PER_LANE + self.longest_window - 1,
        )
        lane_starts = lane_starts[np.argsort(-sizes)]
        states = np.zeros_like(lane_starts)
        lengths = np.zeros_like(lane_starts)
        matches = [np.zeros((3, 0), np.int64)]
        for step in range(sizes.max(initial=0)):
            n_active = np.count_nonzero(sizes > step)
            self._advance(
                states[:n_active],
                lengths[:n_active],
                words[lane_starts[:n_active] + step],
            )
            matched_lanes = np.flatnonzero(lengths[:n_active] >= self.shortest_window)
            matches.append(
                np.stack(
                    [
                        lane_starts[matched_lanes] + step + 1,
                        states[matched_lanes],
                        lengths[matched_lanes],
                    ]
                )
            )
        return np.hstack(matches)

    def windows(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the start, end and group of every item window that occurs in the given ranges of ``words``.

        All words in the ranges must occur in the items; any other word would only reset the match.
        """
        is_long_enough = ends - starts >= self.shortest_window
        match_ends, states, lengths = self._longest_matches(
            words, starts[is_long_enough], ends[is_long_enough]
        )
        matches = [np.zeros((3, 0), np.int64)]
        while len(states := self.marked[states]):
            match_ends = match_ends[states > 0]
            lengths = lengths[states > 0]
            states = states[states > 0]
            n_marks = self.mark_offsets[states + 1] - self.mark_offsets[states]
            window_lengths, groups = self.marks[
                concat_ranges(self.mark_offsets[states], n_marks)
            ].T
            window_ends = np.repeat(match_ends, n_marks)
            is_within_match = window_lengths <= np.repeat(lengths, n_marks)
            matches.append(
                np.stack([window_ends - window_lengths, window_ends, groups])[
                    :, is_within_match
                ]
            )
            states = self.links[states]
        return np.hstack(matches)

    def group_sizes(self, groups: np.ndarray) -> np.ndarray:
        """Return the number of items in each of ``groups``."""
        return self.group_offsets[groups + 1] - self.group_offsets[groups]

    def items_of(
        self, text_indices: np.ndarray, groups: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Expand (text index, group) pairs into distinct (text index, item) pairs, in ascending order."""
        sizes = self.group_sizes(groups)
        pairs = np.zeros(0, np.int64)
        for batch in iter_batch_slices(lengths_to_offsets(sizes), ITEM_BATCH_SIZE):
            items = self.group_items[
                concat_ranges(self.group_offsets[groups[batch]], sizes[batch])
            ]
            pairs = np.union1d(
                pairs, np.repeat(text_indices[batch], sizes[batch]) << 32 | items
            )
        return pairs >> 32, pairs & 0xFFFFFFFF
