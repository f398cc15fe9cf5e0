"""A generalised suffix automaton over the words of test items, stored in flat arrays."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from stationcast.llm.arrays import find_sorted, lengths_to_offsets, concat_ranges

NONE = -1


class _AutomatonBuilder:
    """Builds the automaton incrementally, one word at a time (Blumer et al., 1987)."""

    def __init__(self):
        self.edges: list[dict[int, int]] = [{}]
        self.links = [NONE]
        self.lengths = [0]

    def _add(self, length: int, link: int, edges: dict[int, int]) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.edges) - 1

    def _solid_target(self, state: int, word: int) -> int:
        """Return the state whose longest string is `state`'s plus `word`, cloning if needed."""
        target = self.edges[state][word]
        if self.lengths[target] == self.lengths[state] + 1:
            return target
        clone = self._add(
            self.lengths[state] + 1, self.links[target], dict(self.edges[target])
        )
        self.links[target] = clone
        while state != NONE and self.edges[state].get(word) == target:
            self.edges[state][word] = clone
            state = self.links[state]
        return clone

    def extend(self, state: int, word: int) -> int:
        """Append `word` to the item prefix ending at `state` and return the resulting state."""
        if word in self.edges[state]:
            return self._solid_target(state, word)
        new_state = self._add(self.lengths[state] + 1, 0, {})
        while state != NONE and word not in self.edges[state]:
            self.edges[state][word] = new_state
            state = self.links[state]
        if state != NONE:
            self.links[new_state] = self._solid_target(state, word)
        return new_state

    def window_states(self, item: list[int], width: int) -> Iterator[int]:
        """Yield the state for each `width`-word window of a previously added item."""
        state = 0
        for words_read, word in enumerate(item, 1):
            state = self.edges[state][word]
            while self.lengths[self.links[state]] >= width:
                state = self.links[state]
            if words_read >= width:
                yield state


def _pack_key(high, low):
    """Pack two integers, such as a state and a word id or length, into one sortable key."""
    return high << 32 | low


@dataclass(frozen=True)
class SuffixAutomaton:
    """Matches any contiguous word sequence in the items and indexes their windows (n-grams).

    Distinct windows are assigned ids in (state, width) order. `inherited` maps each state to the
    longest window reachable through its suffix links, and `shorter` maps each window to the longest
    window that is a proper suffix of it.
    """

    edge_keys: np.ndarray
    edge_targets: np.ndarray
    links: np.ndarray
    lengths: np.ndarray
    inherited: np.ndarray
    window_keys: np.ndarray
    widths: np.ndarray
    shorter: np.ndarray
    owner_offsets: np.ndarray
    owners: np.ndarray

    def longest_matches(
        self, words: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> Iterator:
        """Match many ranges of in-vocabulary `words` at once, advancing each by one word per step.

        Yields the current positions, the states reached, and the length of the longest match
        against any item that ends at each position.
        """
        positions = starts
        states = np.zeros_like(starts)
        match_lengths = np.zeros_like(starts)
        while len(positions):
            pending = np.arange(len(positions))
            while len(pending):
                found, edges = find_sorted(
                    self.edge_keys,
                    _pack_key(states[pending], words[positions[pending]]),
                )
                states[pending[found]] = self.edge_targets[edges]
                pending = pending[~found]
                states[pending] = self.links[states[pending]]
                match_lengths[pending] = self.lengths[states[pending]]
            match_lengths += 1
            yield positions, states, match_lengths
            active = positions + 1 < ends
            positions = positions[active] + 1
            ends = ends[active]
            states = states[active]
            match_lengths = match_lengths[active]

    def longest_windows(
        self, states: np.ndarray, match_lengths: np.ndarray
    ) -> np.ndarray:
        """Return the id of the longest window that is a suffix of each match, or NONE."""
        window_ids = (
            np.searchsorted(self.window_keys, _pack_key(states, match_lengths), "right")
            - 1
        )
        in_same_state = (window_ids != NONE) & (
            self.window_keys[window_ids] >> 32 == states
        )
        return np.where(in_same_state, window_ids, self.inherited[states])

    def items_of(
        self, text_ids: np.ndarray, window_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text id, item id) for the items that own a matched window or a suffix of one."""
        while len(window_ids):
            text_ids, window_ids = np.divmod(
                np.unique(_pack_key(text_ids, window_ids)), 1 << 32
            )
            starts = self.owner_offsets[window_ids]
            counts = self.owner_offsets[window_ids + 1] - starts
            pairs = np.unique(
                _pack_key(
                    np.repeat(text_ids, counts),
                    self.owners[concat_ranges(starts, counts)],
                )
            )
            yield from (divmod(pair, 1 << 32) for pair in pairs.tolist())
            window_ids = self.shorter[window_ids]
            text_ids = text_ids[window_ids != NONE]
            window_ids = window_ids[window_ids != NONE]


def build_automaton(items: list[list[int]], widths: list[int]) -> SuffixAutomaton:
    """Build the automaton from `items` (lists of word ids) and each item's window width."""
    builder = _AutomatonBuilder()
    for item in items:
        state = 0
        for word in item:
            state = builder.extend(state, word)

    items_by_window = defaultdict(list)
    for item_id, (item, width) in enumerate(zip(items, widths)):
        for state in set(builder.window_states(item, width)):
            items_by_window[state, width].append(item_id)
    windows = sorted(items_by_window)
    longest_window_by_state = {
        state: window_id for window_id, (state, _) in enumerate(windows)
    }
    inherited = [NONE] * len(builder.links)
    for state in np.argsort(builder.lengths)[1:].tolist():
        link = builder.links[state]
        inherited[state] = longest_window_by_state.get(link, inherited[link])
    suffix_windows = [
        (
            window_id - 1
            if window_id and windows[window_id - 1][0] == state
            else inherited[state]
        )
        for window_id, (state, _) in enumerate(windows)
    ]

    keys = np.fromiter(
        (_pack_key(s, w) for s, edges in enumerate(builder.edges) for w in edges),
        np.int64,
    )
    targets = np.fromiter(
        (target for edges in builder.edges for target in edges.values()), np.int32
    )
    order = np.argsort(keys)
    return SuffixAutomaton(
        edge_keys=keys[order],
        edge_targets=targets[order],
        links=np.array(builder.links, np.int32),
        lengths=np.array(builder.lengths, np.int32),
        inherited=np.array(inherited, np.int32),
        window_keys=np.array([_pack_key(*window) for window in windows], np.int64),
        widths=np.array([width for _, width in windows], np.int32),
        shorter=np.array(suffix_windows, np.int32),
        owner_offsets=lengths_to_offsets(
            [len(items_by_window[window]) for window in windows]
        ),
        owners=np.array(
            [item_id for window in windows for item_id in items_by_window[window]],
            np.int32,
        ),
    )
