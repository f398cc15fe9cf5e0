"""Set similarity join of two blocks: build a prefix tree on one and probe it with the other."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np

from stationcast.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class OrderedSet:
    """Sorted element IDs. Elements unique to this set are omitted but still count toward `size`."""

    elements: np.ndarray
    size: int


@dataclass
class Node:
    """A path-compressed prefix tree node, with pruning bounds for all sets in its subtree."""

    edge: np.ndarray
    smallest_size: int
    heaviest_path: int
    children: dict[int, "Node"] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)

    def split(self, index: int) -> None:
        """Split the edge at `index`, moving its suffix, children and set IDs to a new child."""
        bounds = self.smallest_size, self.heaviest_path
        child = Node(self.edge[index:], *bounds, self.children, self.ending)
        self.edge, self.children, self.ending = (
            self.edge[:index],
            {child.edge[0]: child},
            [],
        )


def build_tree(sets: Sequence[OrderedSet], weights: np.ndarray) -> list[Node]:
    """Build a prefix tree from non-empty `sets` and return its root nodes."""
    roots: dict[int, Node] = {}
    for set_id, ordered_set in enumerate(sets):
        path_weight = int(weights[ordered_set.elements].sum())
        children, suffix = roots, ordered_set.elements
        while len(suffix):
            node = children.setdefault(
                suffix[0], Node(suffix, ordered_set.size, path_weight)
            )
            prefix_len = min(len(suffix), len(node.edge))
            mismatches = np.flatnonzero(suffix[:prefix_len] != node.edge[:prefix_len])
            prefix_len = mismatches[0] if len(mismatches) else prefix_len
            if prefix_len < len(node.edge):
                node.split(prefix_len)
            node.smallest_size = min(node.smallest_size, ordered_set.size)
            node.heaviest_path = max(node.heaviest_path, path_weight)
            children = node.children
            suffix = suffix[prefix_len:]
        node.ending.append(set_id)
    return list(roots.values())


class _ProbeIndex:
    """An index over the probe-side sets for vectorised membership and weight lookups."""

    def __init__(self, sets: Sequence[OrderedSet], weights: np.ndarray):
        self.sizes = np.array([ordered_set.size for ordered_set in sets])
        self._bits = np.zeros((len(weights), (len(sets) + 7) // 8), np.uint8)
        for set_id, ordered_set in enumerate(sets):
            self._bits[ordered_set.elements, set_id // 8] |= 128 >> set_id % 8
        self._stride = len(weights)
        self._keys = np.concatenate(
            [s.elements + i * self._stride for i, s in enumerate(sets)]
        )
        self._weight_before = lengths_to_offsets(weights[self._keys % self._stride])
        self._ends = np.cumsum([len(ordered_set.elements) for ordered_set in sets])

    def holding(self, elements: np.ndarray, probe_ids: np.ndarray) -> np.ndarray:
        """Return a 0/1 membership matrix with one row per element and one column per probe."""
        return np.unpackbits(self._bits[elements], axis=1).take(probe_ids, axis=1)

    def weight_after(self, element: int, probe_ids: np.ndarray) -> np.ndarray:
        """Return the total weight of the elements after `element` in each probe set."""
        suffix_starts = np.searchsorted(
            self._keys, probe_ids * self._stride + element, "right"
        )
        return (
            self._weight_before[self._ends[probe_ids]]
            - self._weight_before[suffix_starts]
        )


def find_similar_sets(
    build_sets: Sequence[OrderedSet],
    probe_sets: Sequence[OrderedSet],
    weights: np.ndarray,
    start_mask: np.ndarray,
    threshold_percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (build set index, probe set indices) with Jaccard similarity >= `threshold_percent`.

    Element e represents `weights[e]` set members. The overlap along an edge is computed once for
    all sets in its subtree. A probe is pruned when its remaining weight, or that of the heaviest
    path, is too small to reach the threshold, and subtrees with no candidates are skipped. A pair
    is only emitted if `start_mask` is true for its first common element.
    """
    index = _ProbeIndex(probe_sets, weights)

    def meets_threshold(
        overlap: np.ndarray, candidates: np.ndarray, size: int
    ) -> np.ndarray:
        return 100 * overlap >= threshold_percent * (
            index.sizes[candidates] + size - overlap
        )

    probe_ids = np.arange(len(probe_sets))
    stack = [
        (node, 0, probe_ids, np.zeros_like(probe_ids))
        for node in build_tree(build_sets, weights)
    ]
    while stack:
        node, depth, candidates, overlap = stack.pop()
        membership = index.holding(node.edge, candidates)
        edge_weights = weights[node.edge]
        edge_overlap = np.einsum("e,ep->p", edge_weights, membership)
        allowed = (
            (overlap > 0)
            | (edge_overlap == 0)
            | start_mask[node.edge][membership.argmax(axis=0)]
        )
        overlap, depth = overlap + edge_overlap, depth + edge_weights.sum()
        remaining = np.minimum(
            index.weight_after(node.edge[-1], candidates), node.heaviest_path - depth
        )
        is_candidate = allowed & meets_threshold(
            overlap + remaining, candidates, node.smallest_size
        )
        candidates, overlap = candidates[is_candidate], overlap[is_candidate]
        if len(candidates):
            for set_id in node.ending:
                yield set_id, candidates[
                    meets_threshold(overlap, candidates, build_sets[set_id].size)
                ]
            stack.extend(
                (child, depth, candidates, overlap) for child in node.children.values()
            )
