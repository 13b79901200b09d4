"""A small causal self-attention network in numpy, with its gradients.

The model is one masked attention block and a feed-forward layer, both residual (Vaswani et al.,
2017). Positions are encoded as a linear distance bias (ALiBi; Press, Smith and Lewis, 2022), so a
window may start anywhere. The next subword is predicted by hierarchical softmax over a Huffman tree
(Morin and Bengio, 2005), which gives exact probabilities over the whole vocabulary for about ten
dot products.
"""

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallygrid.llm import arrays

_DISTANCE_PENALTY = 0.5
_SCORE_LIMIT = 30
# Batch sizes in windows: per gradient step, per forward pass, and per sort of the targets.
_TRAINING_WINDOWS = 32
_ATTENDED_WINDOWS = 64
_SORTED_WINDOWS = 20_000
# Training steps prepared at a time, and stacks (buckets of tiles of similar depth) per step.
_PLANNED_STEPS, _STACKS = 16, 4
# Targets per tile (multiplied with their path nodes in one matmul), and tiles per scoring batch.
_TILE, _SCORED_TILES = 24, 128
# Lookup tables over the columns of a tile. Signs are 1 before a split index and -1 from it on;
# weights are 1/2 within a (start, stop) range and 0 outside it.
_TILE_SPLIT_SIGNS = 2 * np.tri(_TILE + 1, _TILE, -1, np.float32) - 1
_TILE_RANGE_WEIGHTS = (_TILE_SPLIT_SIGNS - _TILE_SPLIT_SIGNS[:, None]).reshape(
    -1, _TILE
) / 4
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Architecture:
    """Embedding `width`, feed-forward `hidden` size, and window `context` length and `overlap`."""

    width: int = 16
    hidden: int = 32
    context: int = 32
    overlap: int = 8


class ContextWindows(NamedTuple):
    """Rows of `context + 1` subwords, where each subword is predicted from the preceding ones."""

    subwords: np.ndarray
    scored: np.ndarray
    text: np.ndarray


def build_context_windows(
    subwords: np.ndarray, bounds: np.ndarray, eos_id: int, shape: Architecture
) -> ContextWindows:
    """Split texts into overlapping windows that score each subword and a final `eos_id` once.

    `eos_id` is also prepended to each text. Overlapping positions are used as context only.
    """
    stride = shape.context - shape.overlap
    lengths = np.diff(bounds) + 1
    counts = np.maximum(-((shape.overlap - lengths) // stride), 1)
    text_ids = np.arange(len(counts)).repeat(counts)
    offsets = arrays.concat_ranges(np.zeros_like(counts), counts) * stride
    stream = np.pad(np.insert(subwords, bounds, eos_id), (0, shape.context), "edge")
    rows = sliding_window_view(stream, shape.context + 1)[
        bounds[text_ids] + text_ids + offsets
    ]
    prefix_masks = np.tri(shape.context + 1, shape.context, -1, bool)
    is_new = (~prefix_masks).take(np.where(offsets, shape.overlap, 0), axis=0)
    return ContextWindows(
        rows,
        is_new & prefix_masks.take(lengths[text_ids] - offsets, axis=0, mode="clip"),
        text_ids,
    )


@dataclass(frozen=True)
class CodeTree:
    """A Huffman tree for hierarchical softmax.

    `turn_into` holds the incoming branch of each subword, followed by that of each internal node.
    `log_odds` holds the prior log-odds of each branch.
    """

    turn_into: np.ndarray
    log_odds: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CodeTree":
        """Build the tree. Branches `2 * node` and `2 * node + 1` lead to a node's two children."""
        size = len(counts)
        heap = sorted(zip(counts.tolist(), range(size)))
        parent_branch = np.full(2 * size - 1, -1)
        log_odds = np.zeros((size - 1, 2), np.float32)
        for node in range(size - 1):
            (left_count, left), (right_count, right) = heapq.heappop(
                heap
            ), heapq.heappop(heap)
            heapq.heappush(heap, (left_count + right_count, size + node))
            parent_branch[left], parent_branch[right] = 2 * node, 2 * node + 1
            log_odds[node] = left_count / right_count, right_count / left_count
        return cls(parent_branch, np.log(log_odds).ravel())

    @property
    def size(self) -> int:
        return len(self.turn_into) // 2 + 1

    def paths(self, subwords: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the subwords' leaf-to-root branches, concatenated, and each path's offsets."""
        levels = [self.turn_into[subwords]]
        while (branch := levels[-1]).max(initial=-1) >= 0:
            levels.append(
                np.where(branch >= 0, self.turn_into[self.size + (branch >> 1)], -1)
            )
        paths = np.column_stack(levels)
        return paths[paths >= 0], arrays.lengths_to_offsets((paths >= 0).sum(axis=1))


class _Subtree:
    """The part of a code tree formed by the given subwords and their ancestors.

    `leaves` holds the subwords from left to right, `nodes` their ancestors, and `rows` the
    parameter table rows of both. A leaf's rank is its index in `leaves`; the rank `len(leaves)` is
    a sentinel for no leaf.
    """

    def __init__(self, tree: CodeTree, subwords: np.ndarray) -> None:
        branches, bounds = tree.paths(subwords)
        leaf_counts = np.bincount(branches, minlength=len(tree.log_odds))
        depths = np.diff(bounds)
        left_cumsum = arrays.lengths_to_offsets(
            leaf_counts[branches ^ 1] * (branches & 1)
        )
        order = np.diff(left_cumsum[bounds]).argsort()
        self.leaves = subwords[order]
        self.nodes = np.flatnonzero(leaf_counts[::2] + leaf_counts[1::2])
        self.rows = np.append(self.leaves, tree.size + self.nodes)

        node_index = np.empty(tree.size, np.intp)
        start_ranks = np.empty_like(self.nodes)
        node_index[self.nodes] = np.arange(len(self.nodes))
        self._paths = node_index[branches >> 1]
        self._starts = np.append(bounds[order], 0)
        self._depths = np.append(depths[order], 0)
        # Each node's range of leaf ranks: start, split (start of the right child) and stop.
        start_ranks[self._paths] = (
            left_cumsum[bounds[1:]].repeat(depths) - left_cumsum[1:]
        )
        self._middles = start_ranks + leaf_counts[2 * self.nodes]
        self._stops = self._middles + leaf_counts[2 * self.nodes + 1]
        # Interleave each leaf's number of ancestors shared with its left neighbour, and its depth.
        shared_depths = self._depths - np.bincount(
            start_ranks, minlength=len(self._depths)
        )
        self._above = (
            np.column_stack([shared_depths, self._depths]).astype(np.int16).ravel()
        )

    def visits(self, ranks: np.ndarray, groups: np.ndarray) -> list[np.ndarray]:
        """Find the distinct ancestors of the leaves in each row of `ranks`.

        `groups` gives each row's group and must be ascending; ranks must be sorted within a group.

        Returns the node count per row, then four arrays with an entry per node, in row order: its
        index in `self.rows`, and the start, split and stop columns of its leaves. The split column
        is where the leaves of the right child start.
        """
        (height, width), flat, num_ranks = ranks.shape, ranks.ravel(), len(self._depths)
        is_run_start = np.append(True, flat[1:] != flat[:-1])
        is_run_start[::width] = True
        run_starts = np.flatnonzero(is_run_start)
        leaves = flat.take(run_starts).astype(np.intp)
        rows = run_starts // width
        row_bounds = arrays.find_run_offsets(rows)
        # Each leaf adds only the nodes below its lowest common ancestor with the previous leaf.
        shared_depths = np.roll(np.minimum.reduceat(self._above, 2 * leaves + 1), 1)
        shared_depths[row_bounds[:-1]] = 0
        num_added = self._depths.take(leaves) - shared_depths
        bounds = arrays.lengths_to_offsets(num_added)
        leaf_idx = np.arange(len(num_added)).repeat(num_added)
        path_idx = (self._starts.take(leaves) + bounds[1:] - 1).take(
            leaf_idx
        ) - np.arange(len(leaf_idx))
        nodes = self._paths.take(path_idx)
        counts = np.diff(bounds.take(row_bounds))

        # Map each (group, rank) key to the first flat index with an equal or greater key.
        keys = np.concatenate(
            [
                [-1],
                groups.take(rows) * num_ranks + leaves,
                (groups[-1:] + 1) * num_ranks,
            ]
        )
        lower_bound = (
            np.append(run_starts, len(flat)).astype(np.int32).repeat(np.diff(keys))
        )
        group_starts = (groups * num_ranks).repeat(counts)
        row_starts = (np.arange(height, dtype=np.int32) * width).repeat(counts)
        splits, stops = (
            (lower_bound.take(group_starts + node_ranks.take(nodes)) - row_starts).clip(
                0, width
            )
            for node_ranks in (self._middles, self._stops)
        )
        return [
            counts,
            nodes + len(self.leaves),
            (run_starts - rows * width).take(leaf_idx),
            splits,
            stops,
        ]


class _Blocks(NamedTuple):
    """Windows rearranged so that the first `prefix_len` positions are context and need no output.

    A window that also scores its prefix gets a second block, `shifted` right by `prefix_len`. The
    blocks of window `i` are `bounds[i]` to `bounds[i + 1]`. Unscored targets are set to `pad_id`.
    """

    inputs: np.ndarray
    targets: np.ndarray
    shifted: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, subwords: np.ndarray, scored: np.ndarray, prefix_len: int, pad_id: int
    ) -> "_Blocks":
        scores_prefix = scored[:, :prefix_len].any(axis=1)
        subwords = subwords.astype(np.min_scalar_type(pad_id))
        bounds = arrays.lengths_to_offsets(1 + scores_prefix)
        rows = subwords.repeat(1 + scores_prefix, axis=0)
        mask = scored.repeat(1 + scores_prefix, axis=0)
        extra_idx = bounds[:-1][scores_prefix] + 1
        shifted = np.zeros(len(rows), np.intp)
        shifted[extra_idx], mask[extra_idx, prefix_len:] = 1, False
        rows[extra_idx], mask[extra_idx] = (
            np.roll(arr[extra_idx], prefix_len, axis=1) for arr in (rows, mask)
        )
        targets = np.where(mask[:, prefix_len:], rows[:, prefix_len + 1 :], pad_id)
        return cls(rows[:, :-1], targets, shifted, bounds)

    def batches(self, batch_size: int) -> list[slice]:
        """Return the slice of blocks for each batch of `batch_size` windows."""
        offsets = [*self.bounds[:-1:batch_size].tolist(), len(self.inputs)]
        return [slice(start, stop) for start, stop in pairwise(offsets)]


class _TargetTiles(NamedTuple):
    """One step's targets, tiled by neighbouring leaves so that a tile's targets share most nodes.

    `order` holds each tile's target indices. The nodes of all tiles occupy the rows `slots` of one
    padded grid. Each entry of `stacks` is a (tile slice, grid row slice) pair whose tiles have the
    same number of rows. For each grid row, `nodes`, `sides` and `between` index the parameter
    table, `_TILE_SPLIT_SIGNS` and `_TILE_RANGE_WEIGHTS` respectively.
    """

    order: np.ndarray
    slots: np.ndarray
    stacks: list[tuple[slice, slice]]
    nodes: np.ndarray
    sides: np.ndarray
    between: np.ndarray


class _TrainingStep(NamedTuple):
    """A batch with equally many blocks per replica. `inputs` indexes the replicas' joint table."""

    inputs: np.ndarray
    shifted: np.ndarray
    tiles: _TargetTiles


def _iter_training_steps(
    subtree: _Subtree, blocks: _Blocks, offsets: np.ndarray, size: int
) -> Iterator[_TrainingStep]:
    """Yield training steps. In step `i`, replica `j` gets the blocks starting at `offsets[i, j]`.

    Each replica has `size` table rows, and the blocks hold subtree ranks. Padding blocks read the
    table's last row and have no targets, so they have no effect.
    """
    num_replicas = offsets.shape[1]
    multiple = _TILE // math.gcd(_TILE, blocks.targets.shape[1])
    block_counts = -(-np.diff(offsets, axis=0).max(axis=1) // multiple) * multiple
    block_idx = arrays.concat_ranges(
        offsets[:-1].ravel(), block_counts.repeat(num_replicas)
    )
    groups = np.arange(offsets[1:].size).repeat(block_counts.repeat(num_replicas))
    is_padding = block_idx >= offsets[1:].take(groups)
    block_idx = block_idx.clip(max=len(blocks.inputs) - 1)
    inputs = blocks.inputs[block_idx] + (groups % num_replicas * size)[:, None]
    targets = blocks.targets.take(block_idx, axis=0)
    shifted = blocks.shifted.take(block_idx)
    inputs[is_padding], targets[is_padding] = num_replicas * size - 1, len(
        subtree.leaves
    )

    step_tiles = _iter_target_tiles(
        subtree,
        targets.ravel(),
        block_counts * targets.shape[1] // _TILE,
        num_replicas,
        size,
    )
    for step_slice, tiles in zip(
        _lengths_to_slices(block_counts * num_replicas), step_tiles
    ):
        yield _TrainingStep(inputs[step_slice], shifted[step_slice], tiles)


def _iter_target_tiles(
    subtree: _Subtree,
    targets: np.ndarray,
    tile_counts: np.ndarray,
    num_replicas: int,
    size: int,
) -> Iterator[_TargetTiles]:
    """Yield each step's tiles of `targets`. Step `i` has `tile_counts[i]` tiles per replica."""
    step_sizes = tile_counts * num_replicas
    groups = arrays.offsets_to_row_indices(
        arrays.lengths_to_offsets(tile_counts.repeat(num_replicas))
    )
    order = np.empty(len(targets), np.intp)
    ranks = np.empty_like(targets)
    for step_slice in _lengths_to_slices(step_sizes * _TILE):
        by_replica = (
            targets[step_slice].reshape(num_replicas, -1).argsort(kind="stable")
        )
        order[step_slice] = (
            by_replica + np.arange(0, by_replica.size, by_replica.shape[1])[:, None]
        ).ravel()
        ranks[step_slice] = targets[step_slice].take(order[step_slice])
    counts, nodes, starts, splits, stops = subtree.visits(
        ranks.reshape(-1, _TILE), groups
    )
    nodes += (groups % num_replicas * size).repeat(counts)

    by_depth = np.lexsort([counts, groups // num_replicas])
    num_stacks = min(_STACKS, step_sizes.min())
    order = order.reshape(-1, _TILE).take(by_depth, axis=0)
    stack_sizes = (step_sizes[:, None] + np.arange(num_stacks)) // num_stacks
    depths = counts[by_depth[stack_sizes.cumsum() - 1]]
    grid_starts = np.empty_like(counts)
    stack_rows = stack_sizes * depths.reshape(stack_sizes.shape)
    grid_starts[by_depth] = arrays.lengths_to_offsets(
        depths.repeat(stack_sizes.ravel())
    )[:-1]
    # Padding rows keep an empty column range, so their weights are zero.
    grid = np.zeros((3, stack_rows.sum()), np.intp)
    slots = arrays.concat_ranges(grid_starts, counts)
    for field, values in zip(
        grid, (nodes, splits, starts * len(_TILE_SPLIT_SIGNS) + stops)
    ):
        field[slots] = values.astype(np.intp, copy=False)
    lengths = (
        step_sizes,
        arrays.row_sums(counts, arrays.lengths_to_offsets(step_sizes)),
        stack_rows.sum(axis=1),
    )
    for step, (tile_slice, node_slice, grid_slice) in enumerate(
        zip(*map(_lengths_to_slices, lengths))
    ):
        stacks = list(
            zip(
                _lengths_to_slices(stack_sizes[step]),
                _lengths_to_slices(stack_rows[step]),
            )
        )
        yield _TargetTiles(
            order[tile_slice],
            slots[node_slice] - grid_slice.start,
            stacks,
            *grid[:, grid_slice],
        )


class AttentionNetwork:
    """A language model with one parameter `table`: embeddings, tree nodes, then layer weights."""

    def __init__(
        self, shape: Architecture, tree: CodeTree, table: np.ndarray | None = None
    ) -> None:
        self.shape, self.tree = shape, tree
        self._size = tree.size
        self._first_layer_row = 2 * self._size - 1
        self.table = self._initial_table() if table is None else table

    def _initial_table(self) -> np.ndarray:
        """Initialise the table. Tree nodes are zero, so initial predictions are unigram frequencies."""
        num_rows = self._first_layer_row + _layer_offsets(self.shape)[-1]
        width = self.shape.width
        table = (
            np.random.default_rng(0).standard_normal((num_rows, width), np.float32)
            * width**-0.5
        )
        table[self._size : self._first_layer_row] = 0
        return table

    def log_probabilities(self, windows: ContextWindows) -> np.ndarray:
        """Return the natural log-probability of each window's scored subwords."""
        layers = _Layers(self.shape, self.table[None])
        log_probs = []
        for subwords, scored in _split_into_batches(
            windows.subwords, windows.scored, _SORTED_WINDOWS
        ):
            blocks = _Blocks.of(subwords, scored, layers.lead, self._size)
            outputs = _aligned_empty(
                (*blocks.targets.shape, self.shape.width), self.table.dtype
            )
            for batch in blocks.batches(_ATTENDED_WINDOWS):
                layers.attend(
                    blocks.inputs[batch], blocks.shifted[batch], outputs[batch]
                )
            outputs = outputs.reshape(-1, self.shape.width)
            targets = blocks.targets.ravel()
            losses = self._losses(outputs, targets, layers.room)
            log_probs.append(
                -arrays.row_sums(losses, blocks.bounds * blocks.targets.shape[1])
            )
        return np.concatenate(log_probs)

    def fit(self, subwords: np.ndarray, scored: np.ndarray, rate: float) -> None:
        """Train for one epoch with Adagrad, taking the windows in order."""
        rows, (trained,) = self.fit_copies(
            subwords, scored, np.array([0, len(scored)]), rate
        )
        self.table[rows] = trained

    def fit_copies(
        self, subwords: np.ndarray, scored: np.ndarray, bounds: np.ndarray, rate: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Train replica `i` of the network on the windows from `bounds[i]` to `bounds[i + 1]`.

        Returns the table rows that may have changed, and their values in each replica. Replicas
        train independently, but their steps are batched together because a single step is too small
        to amortise the numpy call overhead.
        """
        replicas = _NetworkReplicas(self, subwords, scored, bounds)
        table = replicas.layers.table
        buffers = replicas.layers.room
        grad_sq_sums = _aligned_empty(table.shape, np.float32)
        grad_sq_sums.fill(1)
        for rows, grads in replicas.gradients(_TRAINING_WINDOWS):
            row_sq_sums = np.square(grads, out=buffers["a", *grads.shape])
            row_sq_sums += grad_sq_sums.take(rows, axis=0)
            _put_rows(grad_sq_sums, rows, row_sq_sums)
            grads *= rate
            grads /= np.sqrt(row_sq_sums, out=row_sq_sums)
            updated = buffers.take("a", table, rows)
            updated -= grads
            _put_rows(table, rows, updated)
        return replicas.rows, table.reshape(-1, len(replicas.rows), self.shape.width)

    def gradient(
        self, subwords: np.ndarray, scored: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse gradient of the negative log-likelihood as (table rows, gradients)."""
        replica = _NetworkReplicas(self, subwords, scored, np.array([0, len(scored)]))
        rows, grads = next(replica.gradients(len(scored)))
        order = replica.rows[rows].argsort()
        return replica.rows[rows[order]], grads[order]

    def _losses(
        self, outputs: np.ndarray, targets: np.ndarray, buffers: "_Room"
    ) -> np.ndarray:
        """Return each target's negative log-probability, or 0 for padding, which sorts last.

        Equal targets are grouped into tiles. A partial tile is padded by repeating its last target.
        """
        order = targets.argsort(kind="stable")[: np.count_nonzero(targets < self._size)]
        run_offsets = arrays.find_run_offsets(targets.take(order))
        losses = np.zeros(len(targets), outputs.dtype)
        branches, path_offsets = self.tree.paths(targets[order[run_offsets[:-1]]])
        vectors = self.table.take(
            self._size + (branches >> 1), axis=0
        ) * -_branch_signs(branches)
        log_odds = self.tree.log_odds[branches]
        tile_counts = -(-np.diff(run_offsets) // _TILE)
        run_ids = np.arange(len(tile_counts)).repeat(tile_counts)
        depths = np.diff(path_offsets).repeat(tile_counts)
        repeats = np.ones(len(order), np.intp)
        repeats[run_offsets[1:] - 1] += tile_counts * _TILE - np.diff(run_offsets)
        padded_tiles = order.repeat(repeats).reshape(-1, _TILE)
        for depth in np.unique(depths):
            tile_ids = np.flatnonzero(depths == depth)
            for batch, path_starts in _split_into_batches(
                tile_ids, path_offsets[run_ids[tile_ids], None], _SCORED_TILES
            ):
                tiles = padded_tiles.take(batch, axis=0)
                branch_idx = path_starts + np.arange(depth)
                outputs_t = buffers.copy("b", buffers.take("a", outputs, tiles).mT)
                odds = buffers.product(
                    "c", buffers.take("a", vectors, branch_idx), outputs_t
                )
                odds -= log_odds.take(branch_idx).repeat(_TILE).reshape(odds.shape)
                if odds.max() > _SCORE_LIMIT:
                    odds.clip(-np.inf, _SCORE_LIMIT, out=odds)
                np.exp(odds, out=odds)
                odds += 1
                losses[tiles] = np.ones(depth, odds.dtype) @ np.log(odds, out=odds)
        return losses.astype(float)


class _NetworkReplicas:
    """Per-replica copies of the table `rows` that the given windows use. See `fit_copies`."""

    def __init__(
        self,
        network: AttentionNetwork,
        subwords: np.ndarray,
        scored: np.ndarray,
        bounds: np.ndarray,
    ) -> None:
        shape = network.shape
        tree = network.tree
        table = network.table
        self._subtree = subtree = _Subtree(
            tree, np.flatnonzero(np.bincount(subwords.ravel()))
        )
        self.rows = np.append(subtree.rows, np.arange(len(tree.turn_into), len(table)))
        tables = _aligned_empty(
            (len(bounds) - 1, len(self.rows), shape.width), table.dtype
        )
        tables[:] = table.take(self.rows, axis=0)
        self.layers = _Layers(shape, tables)
        self._room, self._sums = self.layers.room, _RowAccumulator(
            self.layers.table, self.layers.room
        )

        ranks = np.zeros(tree.size, np.min_scalar_type(tree.size))
        num_leaves = len(subtree.leaves)
        ranks[subtree.leaves], self._bounds = np.arange(num_leaves), bounds
        self._blocks = _Blocks.of(ranks[subwords], scored, self.layers.lead, num_leaves)
        # Store log-odds / 2 as two quarters, so that a matmul can broadcast it across a tile.
        quarter_odds = np.zeros(tables.shape[:2], table.dtype)
        quarter_odds[:, num_leaves : len(subtree.rows)] = (
            tree.log_odds[2 * subtree.nodes] / 4
        )
        self._quarter_odds = quarter_odds.repeat(2).reshape(-1, 2)
        self._across_tile = np.ones((2, _TILE), table.dtype)
        self._sides = self._room.copy("sides", _TILE_SPLIT_SIGNS)
        self._between = self._room.copy("between", _TILE_RANGE_WEIGHTS)

    def gradients(self, batch_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Lazily yield gradients for `batch_size` windows per replica, using the current table."""
        offsets = np.arange(0, np.diff(self._bounds).max() + batch_size, batch_size)[
            :, None
        ]
        block_offsets = self._blocks.bounds[
            np.minimum(self._bounds[:-1] + offsets, self._bounds[1:])
        ]
        for start in range(0, len(block_offsets) - 1, _PLANNED_STEPS):
            step_offsets = block_offsets[start : start + _PLANNED_STEPS + 1]
            yield from map(
                self._gradient,
                _iter_training_steps(
                    self._subtree, self._blocks, step_offsets, len(self.rows)
                ),
            )

    def _gradient(self, step: _TrainingStep) -> tuple[np.ndarray, np.ndarray]:
        layers = self.layers
        tiles = step.tiles
        width = self.layers.table.shape[1]
        layer_start = step.inputs.size
        node_start = step.inputs.size + len(layers.rows)
        grads = self._room["slopes", node_start + len(tiles.nodes), width]
        outputs = self._room["outputs", tiles.order.size, width]
        trace = layers.attend(step.inputs, step.shifted, outputs)
        d_outputs = self._tree_slopes(outputs, tiles, grads[node_start:])
        layers.slopes(
            trace, d_outputs, grads[:layer_start], grads[layer_start:node_start]
        )
        rows = np.concatenate(
            [step.inputs.ravel(), layers.rows, tiles.nodes.take(tiles.slots)]
        )
        grad_idx = np.concatenate([np.arange(node_start), tiles.slots + node_start])
        return self._sums(rows, grad_idx, grads)

    def _tree_slopes(
        self, outputs: np.ndarray, tiles: _TargetTiles, d_nodes: np.ndarray
    ) -> np.ndarray:
        """Return the output gradients, overwriting `outputs`, and write node gradients to `d_nodes`.

        The factors of 1/2 come from sigmoid(x) = (tanh(x / 2) + 1) / 2.
        """
        buffers = self._room
        tiled = buffers.take("a", outputs, tiles.order)
        half_outputs = buffers.copy("outputs", tiled.mT)
        half_outputs *= 0.5
        vectors = buffers.take("c", self.layers.table, tiles.nodes)
        errors = buffers["d", len(vectors), _TILE]
        stacks = [
            [
                tile_slice,
                *(
                    _reshape_to_tiles(grid[rows], tile_slice)
                    for grid in (vectors, errors, d_nodes)
                ),
            ]
            for tile_slice, rows in tiles.stacks
        ]
        for tile_slice, stack_vectors, stack_errors, _ in stacks:
            np.matmul(stack_vectors, half_outputs[tile_slice], stack_errors)

        errors += buffers.product(
            "b", self._quarter_odds.take(tiles.nodes, axis=0), self._across_tile
        )
        np.tanh(errors, out=errors)
        errors -= buffers.take("b", self._sides, tiles.sides)
        errors *= buffers.take("b", self._between, tiles.between)

        d_tiled = buffers["b", *tiled.shape]
        for tile_slice, stack_vectors, stack_errors, stack_grads in stacks:
            np.matmul(stack_errors.mT, stack_vectors, d_tiled[tile_slice])
            np.matmul(stack_errors, tiled[tile_slice], stack_grads)
        inverse_order = np.empty(len(outputs), np.intp)
        inverse_order[tiles.order.ravel()] = np.arange(len(inverse_order))
        return buffers.take("outputs", d_tiled.reshape(outputs.shape), inverse_order)


class _Layers:
    """Forward and backward passes. The weights are the last `rows` of each equal-sized table.

    A batch has the same number of blocks for each table. The results of a pass are stored in the
    `room` buffers and are only valid until the next pass.
    """

    def __init__(self, shape: Architecture, tables: np.ndarray) -> None:
        self.table = tables.reshape(-1, shape.width)
        self.room = _Room(tables.dtype)
        self.lead = min(shape.overlap, shape.context // 2)
        bounds = _layer_offsets(shape)
        stops = np.arange(1, len(tables) + 1) * tables.shape[1]
        self.rows = np.add.outer(stops, np.arange(-bounds[-1], 0)).ravel()
        self._layers = np.split(tables[:, -bounds[-1] :], bounds[1:-1], axis=1)
        self._by_table = len(tables), -1, shape.width
        distance = np.subtract.outer(np.arange(shape.context), np.arange(shape.context))
        mask = np.tril(np.exp(-_DISTANCE_PENALTY * np.abs(distance)))[self.lead :]
        masks = np.array(
            [mask, mask * (np.arange(shape.context) >= self.lead)], np.float32
        )
        self._masks = self.room.copy("masks", masks)
        # A matmul with ones sums short rows and broadcasts the sums faster than numpy's own loops.
        self._across_width = self.room.copy(
            "across width", np.ones((shape.context, shape.width))
        )
        self._across_context = self.room.copy("across context", self._across_width.T)

    def attend(
        self, rows: np.ndarray, shifted: np.ndarray, outputs: np.ndarray
    ) -> "_Trace":
        """Run the forward pass on blocks whose inputs are these table `rows`, writing to `outputs`.

        Keys and values are never materialised: their projections are applied to the queries and to
        the attention-weighted inputs instead.
        """
        (w_query, w_key, w_value, w_up, w_down), buffers = self._layers, self.room
        inputs = buffers.take("inputs", self.table, rows)
        # Small matmuls are much slower when the right operand is a transposed view, so copy it.
        inputs_t = buffers.copy("columns", inputs.mT)
        query_inputs = buffers.copy("asking", inputs[:, self.lead :]).reshape(
            self._by_table
        )
        w_qk = buffers.product("pairing", w_query, w_key.mT.copy())
        queries = buffers.product("queries", query_inputs, w_qk).reshape(
            len(rows), -1, inputs.shape[2]
        )
        weights = buffers.product("weights", queries, inputs_t)
        if max(weights.max(), -weights.min()) > _SCORE_LIMIT:
            weights.clip(-_SCORE_LIMIT, _SCORE_LIMIT, out=weights)
        np.exp(weights, out=weights)
        weights *= buffers.take("d", self._masks, shifted)
        totals = buffers.product(
            "totals", weights.reshape(*query_inputs.shape[:2], -1), self._across_width
        )
        context = buffers.product("mixed", weights, inputs).reshape(query_inputs.shape)
        context /= totals
        attn_out = buffers.product("attended", context, w_value)
        attn_out += query_inputs
        hidden = buffers.product("active", attn_out, buffers.copy("layer", w_up.mT))
        np.maximum(hidden, buffers.zeros("d", hidden.shape), out=hidden)
        outputs = np.matmul(hidden, w_down, outputs.reshape(query_inputs.shape))
        outputs += attn_out
        attn_state = inputs, inputs_t, query_inputs, w_qk, queries, weights, totals
        return _Trace(*attn_state, context, attn_out, hidden)

    def slopes(
        self,
        trace: "_Trace",
        d_outputs: np.ndarray,
        d_inputs: np.ndarray,
        d_layers: np.ndarray,
    ) -> None:
        """Backpropagate `d_outputs`, writing the gradients to `d_inputs` and `d_layers`.

        The buffers in `trace` are overwritten once their values are no longer needed.
        """
        (w_query, w_key, w_value, w_up, w_down), buffers = self._layers, self.room
        d_outputs = d_outputs.reshape(self._by_table)
        d_w_down = d_outputs.mT @ trace.active
        d_hidden = buffers.product("d", d_outputs, buffers.copy("layer", w_down.mT))
        d_hidden *= buffers.copy("active", (trace.active > 0).view(np.uint8))
        d_w_up = trace.attended.mT @ d_hidden
        d_attn_out = buffers.product("attended", d_hidden, w_up)
        d_attn_out += d_outputs

        d_context = buffers.product(
            "outputs", d_attn_out, buffers.copy("layer", w_value.mT)
        )
        d_context /= trace.totals
        d_w_value = trace.mixed.mT @ d_attn_out
        d_totals = np.multiply(d_context, trace.mixed, out=trace.mixed)
        d_sums = d_context.reshape(trace.queries.shape)
        d_scores = buffers.product("d", d_sums, trace.columns)
        d_scores -= buffers.product("active", d_totals, self._across_context).reshape(
            d_scores.shape
        )
        d_scores *= trace.weights
        d_inputs = np.matmul(
            trace.weights.mT, d_sums, d_inputs.reshape(trace.inputs.shape)
        )
        d_inputs += buffers.product("weights", d_scores.mT, trace.queries)
        d_queries = buffers.product("queries", d_scores, trace.inputs).reshape(
            d_context.shape
        )
        d_attn_out += buffers.product(
            "d", d_queries, buffers.copy("layer", trace.pairing.mT)
        )
        d_inputs[:, self.lead :] += d_attn_out.reshape(d_sums.shape)
        d_w_qk = trace.asking.mT @ d_queries
        layer_grads = (
            d_w_qk @ w_key,
            d_w_qk.mT @ w_query,
            d_w_value,
            d_w_up.mT,
            d_w_down.mT,
        )
        np.concatenate(layer_grads, axis=1, out=d_layers.reshape(self._by_table))


class _Trace(NamedTuple):
    """Intermediate values of a forward pass, saved for the backward pass."""

    inputs: np.ndarray
    columns: np.ndarray
    asking: np.ndarray
    pairing: np.ndarray
    queries: np.ndarray
    weights: np.ndarray
    totals: np.ndarray
    mixed: np.ndarray
    attended: np.ndarray
    active: np.ndarray


class _Room(dict):
    """A pool of scratch buffers, accessed as `buffers[name, *shape]`.

    Arrays with the same name share memory and overwrite each other. Unlike numpy's temporaries,
    they are aligned and stay in the CPU cache between steps. The names "a" to "d" are for
    short-lived values.
    """

    def __init__(self, dtype: np.dtype) -> None:
        self._dtype, self._memory = dtype, {}

    def __missing__(self, key: tuple) -> np.ndarray:
        name, size = key[0], math.prod(key[1:])
        if name not in self._memory or len(self._memory[name]) < size:
            self._memory[name] = _aligned_empty((size + size // 4,), self._dtype)
            for stale_key in [
                cached_key for cached_key in self if cached_key[0] == name
            ]:
                del self[stale_key]
        return self.setdefault(key, self._memory[name][:size].reshape(key[1:]))

    def zeros(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        buffer = self[name, *shape]
        buffer.view(np.uint8).fill(0)
        return buffer

    def copy(self, name: str, values: np.ndarray) -> np.ndarray:
        buffer = self[name, *values.shape]
        buffer[...] = values
        return buffer

    def take(self, name: str, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Gather `values[rows]` into the named buffer, clipping out-of-range indices."""
        return values.take(rows, 0, self[name, *rows.shape, *values.shape[1:]], "clip")

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.matmul(left, right, self[name, *left.shape[:-1], right.shape[-1]])


class _RowAccumulator:
    """Sums vectors by table row, on flattened arrays because `np.add.at` is only fast in 1-D."""

    def __init__(self, table: np.ndarray, buffers: _Room) -> None:
        self._places = np.empty(len(table), np.intp)
        self._room = buffers
        # Viewing pairs of floats as complex numbers adds two values per operation.
        self._unit = (
            table.dtype if table.shape[1] % 2 else np.result_type(table, np.complex64)
        )
        self._cells = np.empty(0, np.intp)

    def __call__(
        self, rows: np.ndarray, indices: np.ndarray, vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct `rows` and the sum of `vectors[indices]` for each.

        Modifies `vectors` in place: each sum is accumulated into the row's first vector.
        """
        flat = vectors.ravel().view(self._unit)
        if len(flat) > self._cells.size:
            self._cells = np.arange(len(flat)).reshape(len(vectors), -1)
        self._places[rows[::-1].copy()] = indices[::-1].copy()
        first_idx = self._places.take(rows)
        (distinct,), (duplicates,) = (first_idx == indices).nonzero(), (
            first_idx != indices
        ).nonzero()
        flat_idx = self._cells.take(first_idx.take(duplicates), axis=0)
        updates = self._room.take("c", vectors, indices.take(duplicates))
        np.add.at(flat, flat_idx.ravel(), updates.ravel().view(self._unit))
        return rows.take(distinct), self._room.take(
            "c", vectors, indices.take(distinct)
        )


def _lengths_to_slices(lengths: np.ndarray) -> list[slice]:
    return [
        slice(*bounds) for bounds in pairwise(accumulate(lengths.tolist(), initial=0))
    ]


def _reshape_to_tiles(rows: np.ndarray, tile_slice: slice) -> np.ndarray:
    return rows.reshape(tile_slice.stop - tile_slice.start, -1, rows.shape[1])


def _layer_offsets(shape: Architecture) -> np.ndarray:
    return arrays.lengths_to_offsets([shape.width] * 3 + [shape.hidden] * 2)


def _aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an empty cache-line-aligned array, so that no SIMD access spans two cache lines."""
    memory = np.empty(
        math.prod(shape) * np.dtype(dtype).itemsize + _CACHE_LINE_BYTES, np.uint8
    )
    return np.ndarray(shape, dtype, memory, -memory.ctypes.data % _CACHE_LINE_BYTES)


def _put_rows(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Assign `matrix[rows] = values`, copying each row as one contiguous element."""
    row_dtype = _void_dtype(matrix.strides[0])
    values = values.astype(matrix.dtype, copy=False)
    np.frombuffer(matrix, row_dtype)[rows] = np.frombuffer(values, row_dtype)


@cache
def _void_dtype(size: int) -> np.dtype:
    return np.dtype((np.void, size))


def _branch_signs(branches: np.ndarray) -> np.ndarray:
    return 1 - 2 * (branches[:, None] & 1).astype(np.float32)


def _split_into_batches(
    first: np.ndarray, second: np.ndarray, size: int
) -> list[tuple]:
    return [
        (first[i : i + size], second[i : i + size]) for i in range(0, len(first), size)
    ]
