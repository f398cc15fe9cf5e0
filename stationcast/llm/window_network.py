"""A small neural network that predicts a masked token from its left and right context.

The context embeddings pass through one tanh layer. The output is a hierarchical softmax over a
Huffman tree (Morin and Bengio, 2005), which is exactly normalised and costs about ten dot products
per token, regardless of vocabulary size.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from stationcast.llm.arrays import find_runs, lengths_to_offsets, concat_ranges

# Token id used to pad both ends of a text. It is never predicted.
PADDING_ID = 0
# Tokens per scoring batch, small enough for the intermediate arrays to fit in the CPU cache.
SCORING_BATCH_SIZE = 1024
# A token up to this depth is frequent enough to score its occurrences with one matrix product.
FREQUENT_DEPTH = 12
# Number of batches whose tree paths are prefetched together during training.
PREFETCH_BATCHES = 16


@dataclass(frozen=True)
class TokenTree:
    """Stores each token's path from the root as internal `nodes` and branch `turns` (+1 or -1)."""

    starts: np.ndarray
    depths: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    # Prior log-odds of the +1 branch at each internal node, based only on token counts.
    log_odds: np.ndarray

    def batches(self, tokens: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (indices into `tokens`, path step indices) in batches of equal path length.

        Occurrences of a frequent token share a single path; other batches have a column per index.
        """
        order = np.argsort(tokens, kind="stable")
        sorted_tokens = tokens.take(order)
        starts = self.starts.take(sorted_tokens)
        depths = self.depths.take(sorted_tokens)
        is_frequent = depths <= FREQUENT_DEPTH
        for run_start, run_length in zip(
            *find_runs(np.where(is_frequent, starts, -depths))
        ):
            for start in range(run_start, run_start + run_length, SCORING_BATCH_SIZE):
                batch = slice(
                    start, min(start + SCORING_BATCH_SIZE, run_start + run_length)
                )
                path_starts = (
                    starts[run_start] if is_frequent[run_start] else starts[batch]
                )
                yield order[batch], path_starts + np.arange(depths[run_start])[:, None]


def build_huffman_tree(counts: list[int]) -> TokenTree:
    """Build a Huffman tree for token ids 1, 2, ... from their counts, which must be positive."""
    paths = [[] for _ in range(len(counts) + 1)]
    heap = sorted((count, [token]) for token, count in enumerate(counts, 1))
    log_odds = []
    while len(heap) > 1:
        (left_count, left), (right_count, right) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        for turn, tokens in ((-1, left), (1, right)):
            for token in tokens:
                paths[token].append((len(log_odds), turn))
        log_odds.append(np.log(right_count / left_count))
        heapq.heappush(heap, (left_count + right_count, left + right))
    depths = np.array([len(path) for path in paths])
    nodes, turns = (
        np.array([step for path in paths for step in path], np.int32).reshape(-1, 2).T
    )
    return TokenTree(
        lengths_to_offsets(depths)[:-1],
        depths,
        nodes.copy(),
        np.float32(turns),
        np.float32(log_odds),
    )


class _PathSteps(NamedTuple):
    """Flattened tree path steps for a batch of tokens, each tagged with its example index."""

    examples: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    log_odds: np.ndarray

    def pulls(self, scores: np.ndarray) -> np.ndarray:
        """Return the gradient of the log-likelihood with respect to each step's score."""
        return (self.turns - np.tanh((scores + self.log_odds) / 2)) / 2


def _iter_path_steps(
    tree: TokenTree, targets: np.ndarray, batch_size: int
) -> Iterator[_PathSteps]:
    """Yield the path steps for each batch of `targets`, prefetching several batches at a time."""
    for start in range(0, len(targets), batch_size * PREFETCH_BATCHES):
        tokens = targets[start : start + batch_size * PREFETCH_BATCHES]
        depths = tree.depths.take(tokens)
        steps = concat_ranges(tree.starts.take(tokens), depths)
        examples = np.repeat(np.arange(len(tokens)) % batch_size, depths)
        nodes = tree.nodes.take(steps).astype(np.intp)
        fields = examples, nodes, tree.turns.take(steps), tree.log_odds.take(nodes)
        for batch_start, batch_end in pairwise(
            [*lengths_to_offsets(depths)[:-1:batch_size].tolist(), len(steps)]
        ):
            yield _PathSteps(*[field[batch_start:batch_end] for field in fields])


@dataclass(frozen=True)
class WindowNetwork:
    """A model over `radius` context tokens per side, with all parameters flattened in `weights`."""

    tree: TokenTree
    radius: int
    embedding_size: int
    hidden_size: int
    weights: np.ndarray

    @classmethod
    def untrained(
        cls, tree: TokenTree, radius: int, embedding_size: int, hidden_size: int
    ):
        """Initialise a network that predicts the unigram distribution regardless of context."""
        template = cls(tree, radius, embedding_size, hidden_size, np.zeros(0))
        network = replace(
            template,
            weights=np.zeros(sum(map(np.prod, template._shapes())), np.float32),
        )
        embeddings, hidden_weights, _ = network._tables()
        rng = np.random.default_rng(0)
        embeddings[:] = rng.normal(0, 0.1, embeddings.shape)
        hidden_weights[:] = rng.normal(
            0, len(hidden_weights) ** -0.5, hidden_weights.shape
        )
        return network

    def _shapes(self) -> list[tuple[int, int]]:
        return [
            (len(self.tree.depths), self.embedding_size),
            (2 * self.radius * self.embedding_size, self.hidden_size),
            (len(self.tree.log_odds), self.hidden_size),
        ]

    def _tables(self) -> list[np.ndarray]:
        """Return views of `weights`: embeddings, hidden layer weights and internal node vectors."""
        shapes = self._shapes()
        offsets = lengths_to_offsets([n_rows * n_cols for n_rows, n_cols in shapes])
        return [
            self.weights[a:b].reshape(shape)
            for a, b, shape in zip(offsets, offsets[1:], shapes)
        ]

    def _contexts(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the context tokens around each position."""
        offsets = [
            offset for offset in range(2 * self.radius + 1) if offset != self.radius
        ]
        n_windows = max(len(tokens) - 2 * self.radius, 0)
        contexts = np.stack(
            [tokens[offset : offset + n_windows] for offset in offsets], axis=1
        )
        return contexts.take(positions - self.radius, axis=0)

    def _read(self, tables: list[np.ndarray], context: np.ndarray):
        """Return the concatenated embeddings and hidden activations for each `context`."""
        embeddings, hidden_weights, _ = tables
        inputs = embeddings.take(context.ravel(), axis=0).reshape(len(context), -1)
        return inputs, np.tanh(inputs @ hidden_weights)

    def log_probabilities(
        self, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return ln P(token | context) at `positions`, which need `radius` tokens on each side."""
        tree = self.tree
        tables = self._tables()
        log_probs = np.empty(len(positions))
        node_vectors = tables[-1]
        contexts = self._contexts(tokens, positions)
        for batch, steps in tree.batches(tokens.take(positions)):
            _, hidden = self._read(tables, contexts.take(batch, axis=0))
            nodes = tree.nodes.take(steps)
            path_vectors = node_vectors.take(nodes, axis=0)
            is_shared_path = steps.shape[1] == 1
            scores = (
                path_vectors[:, 0] @ hidden.T
                if is_shared_path
                else np.einsum("dth,th->dt", path_vectors, hidden)
            )
            margins = tree.turns.take(steps) * (scores + tree.log_odds.take(nodes))
            # Each factor is at most 2, so it is safe to take a single log of the path's product.
            factors = 1 + np.exp(-np.abs(margins))
            log_probs[batch] = np.minimum(margins, 0).sum(axis=0) - np.log(
                factors.prod(axis=0)
            )
        return log_probs

    def trained(
        self,
        tokens: np.ndarray,
        masked_positions: np.ndarray,
        batch_size: int,
        learning_rate: float,
    ):
        """Return a copy trained for one AdaGrad epoch on `masked_positions`, in the given order."""
        network = replace(self, weights=self.weights.copy())
        embeddings, hidden_weights, node_vectors = tables = network._tables()
        if not len(node_vectors):
            return network
        accumulators = [np.full(len(table), 0.01, np.float32) for table in tables]
        embedding_cells = _cell_indices(
            2 * self.radius * batch_size, self.embedding_size
        )
        hidden_cells = _cell_indices(
            int(self.tree.depths.max()) * batch_size, self.hidden_size
        )
        contexts = self._contexts(tokens, masked_positions)
        for batch_index, steps in enumerate(
            _iter_path_steps(self.tree, tokens.take(masked_positions), batch_size)
        ):
            context = contexts[
                batch_index * batch_size : (batch_index + 1) * batch_size
            ]
            inputs, hidden = self._read(tables, context)
            path_vectors = node_vectors.take(steps.nodes, axis=0)
            step_hidden = hidden.take(steps.examples, axis=0)
            _scale_rows(
                steps.pulls(np.einsum("sh,sh->s", path_vectors, step_hidden)),
                step_hidden,
                path_vectors,
            )
            hidden_grad = np.zeros(hidden.shape, hidden.dtype)
            _scatter_add_rows(hidden_cells, hidden_grad, steps.examples, path_vectors)
            _apply_gradients(
                node_vectors,
                accumulators[2],
                *_sum_gradients_by_index(hidden_cells, steps.nodes, step_hidden),
                learning_rate,
            )
            hidden_grad *= 1 - hidden**2
            input_grad = (hidden_grad @ hidden_weights.T).reshape(
                -1, self.embedding_size
            )
            _apply_gradients(
                embeddings,
                accumulators[0],
                *_sum_gradients_by_index(embedding_cells, context, input_grad),
                learning_rate,
            )
            # Every example updates the hidden layer, so it uses a lower learning rate.
            hidden_weights += _adagrad_step(
                accumulators[1], inputs.T @ hidden_grad, learning_rate / 4
            )
        return network


def _cell_indices(n_rows: int, width: int) -> np.ndarray:
    """Return flat cell indices for a matrix. If `width` is even, a cell is two adjacent values."""
    cells_per_row = width if width % 2 else width // 2
    return np.arange(n_rows * cells_per_row).reshape(n_rows, cells_per_row)


def _scale_rows(factors: np.ndarray, *matrices: np.ndarray) -> None:
    """Multiply each row by its factor, in place. NumPy is slow to broadcast along short rows."""
    expanded_factors = factors.repeat(matrices[0].shape[1]).reshape(matrices[0].shape)
    for matrix in matrices:
        matrix *= expanded_factors


def _scatter_add_rows(
    cells: np.ndarray, sums: np.ndarray, groups: np.ndarray, rows: np.ndarray
) -> None:
    """Scatter-add `rows` into `sums` by group, adding each two-value cell as one complex number."""
    cell_dtype = (
        rows.dtype
        if cells.shape[1] == rows.shape[1]
        else np.result_type(rows, np.complex64)
    )
    flat_indices = cells.take(groups, axis=0).ravel()
    np.add.at(
        sums.ravel().view(cell_dtype), flat_indices, rows.ravel().view(cell_dtype)
    )


def _sum_gradients_by_index(
    cells: np.ndarray, indices: np.ndarray, gradients: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique `indices` and the sum of `gradients` for each. Most indices occur once."""
    indices, positions = indices.ravel().astype(np.intp), np.arange(
        indices.size, dtype=np.int32
    )
    position_by_index = np.empty(indices.max(initial=0) + 1, np.int32)
    position_by_index.put(indices[::-1], positions[::-1])
    is_first = position_by_index.take(indices) == positions
    (first_positions,), (duplicate_positions,) = (
        is_first.nonzero(),
        (~is_first).nonzero(),
    )
    unique_indices = indices.take(first_positions)
    sums = gradients.take(first_positions, axis=0)
    position_by_index[unique_indices] = positions[: len(unique_indices)]
    _scatter_add_rows(
        cells,
        sums,
        position_by_index.take(indices.take(duplicate_positions)),
        gradients.take(duplicate_positions, axis=0),
    )
    return unique_indices, sums


def _adagrad_step(
    accumulator: np.ndarray, gradients: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Update the squared-gradient `accumulator`, then scale `gradients` into row-wise steps."""
    accumulator += np.einsum("rc,rc->r", gradients, gradients) / gradients.shape[1]
    _scale_rows(learning_rate / np.sqrt(accumulator), gradients)
    return gradients


def _apply_gradients(
    table: np.ndarray,
    accumulator: np.ndarray,
    row_indices: np.ndarray,
    gradients: np.ndarray,
    learning_rate: float,
) -> None:
    """Apply one AdaGrad update in place to the given rows of `table`, from their summed gradients."""
    row_accumulator = accumulator.take(row_indices)
    updated_rows = _adagrad_step(row_accumulator, gradients, learning_rate)
    updated_rows += table.take(row_indices, axis=0)
    accumulator[row_indices] = row_accumulator
    row_dtype = f"V{table.strides[0]}"
    table.view(row_dtype).put(row_indices, updated_rows.view(row_dtype))
