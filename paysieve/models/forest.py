"""Train a random forest without storing per-row, per-tree state.

MLlib stores a sample count and a node ID for every row and tree, which costs kilobytes per row. Here
each task regenerates a tree's bootstrap sample from its seed on every pass. Partition histograms
are reduced by tree in a shuffle, and only the updated trees are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel

from paysieve.models.binning import Bins, Block
from paysieve.models.trees import Tree

# Caps histogram memory per task (a few kilobytes per node), regardless of tree depth.
NODES_PER_PASS = 20_000

_SAMPLING_ROWS, _SAMPLING_SLOTS = 1, 2


def grow_forest(
    blocks: RDD[Block],
    bins: Bins,
    class_weights: Sequence[float],
    num_trees: int,
    max_depth: int,
    seed: int,
) -> list[Tree]:
    """Grow regression trees on the binary label, whose variance is half the Gini impurity."""
    forest = {tree_id: Tree() for tree_id in range(num_trees)}
    blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(max_depth):
            active_trees = [
                (tree_id, tree) for tree_id, tree in forest.items() if tree.open
            ]
            max_open_nodes = max(
                (len(tree.open) for _, tree in active_trees), default=1
            )
            for batch in batched(
                active_trees, max(NODES_PER_PASS // max_open_nodes, 1)
            ):
                forest |= _grow_level(
                    blocks, bins, class_weights, dict(batch), seed % 2**64
                )
    finally:
        blocks.unpersist()
    return [_prune_tree(tree) for tree in forest.values()]


def _grow_level(
    blocks: RDD[Block],
    bins: Bins,
    class_weights: Sequence[float],
    trees: dict[int, Tree],
    seed: int,
) -> dict[int, Tree]:
    broadcast_trees = blocks.context.broadcast(
        {
            tree_id: (tree, _sample_candidate_slots(bins, tree, tree_id, seed))
            for tree_id, tree in trees.items()
        }
    )

    def build_histograms(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple[int, np.ndarray]]:
        partition = list(partition)
        for tree_id, (tree, candidates) in broadcast_trees.value.items():
            rng = np.random.default_rng([seed, _SAMPLING_ROWS, tree_id, partition_id])
            counts = np.zeros((*candidates.shape, 2, bins.width), np.int64)
            for block in partition:
                bootstrap_rows = rng.integers(
                    block.size, size=block.size, dtype=np.int32
                )
                rows_by_node = _group_rows_by_open_node(
                    tree, bins, block, bootstrap_rows
                )
                for rows, slots, node_counts in zip(
                    rows_by_node, candidates.tolist(), counts
                ):
                    _add_counts(node_counts, bins, block, slots, rows)
            yield tree_id, counts.astype(np.min_scalar_type(counts.max()))

    def split_nodes(tree_counts: tuple[int, np.ndarray]) -> tuple[int, Tree]:
        tree_id, counts = tree_counts
        previous_tree, candidates = broadcast_trees.value[tree_id]
        tree = Tree(
            dict(previous_tree.nodes), dict(previous_tree.splits), previous_tree.open
        )
        histogram = np.concatenate([counts, counts * np.array([[0.0], [1.0]])], axis=2)
        tree.grow(bins, candidates, histogram, class_weights)
        tree.open = [node for node in tree.open if 0 < tree.nodes[node].mean < 1]
        return tree_id, tree

    try:
        num_reducers = min(len(trees), blocks.getNumPartitions())
        counts = blocks.mapPartitionsWithIndex(build_histograms)
        totals = counts.reduceByKey(partial(np.add, dtype=np.int64), num_reducers)
        return totals.map(split_nodes).collectAsMap()
    finally:
        broadcast_trees.destroy()


def _sample_candidate_slots(
    bins: Bins, tree: Tree, tree_id: int, seed: int
) -> np.ndarray:
    """Sample ceil(sqrt(num_slots)) feature slots without replacement for each open node."""
    rng = np.random.default_rng([seed, _SAMPLING_SLOTS, tree_id, tree.open[0]])
    num_slots = len(bins.slots)
    sample_size = math.ceil(math.sqrt(num_slots))
    return np.array(
        [rng.choice(num_slots, sample_size, replace=False) for _ in tree.open]
    )


def _group_rows_by_open_node(
    tree: Tree, bins: Bins, block: Block, rows: np.ndarray
) -> list[np.ndarray]:
    """Return the ascending row indices for each open node, using one sort on (node, row) keys."""
    row_bits = block.size.bit_length()
    num_nodes = len(tree.open)
    dtype = np.int32 if (num_nodes + 1) << row_bits < 2**31 else np.int64
    keys = tree.places(tree.open, bins, block).take(rows).astype(dtype)
    keys <<= row_bits
    keys |= rows
    keys.sort()
    ends = keys.searchsorted(np.arange(1, num_nodes + 1, dtype=dtype) << row_bits)
    keys &= (1 << row_bits) - 1
    return np.split(keys.astype(np.intp), ends)[:-1]


def _add_counts(
    counts: np.ndarray, bins: Bins, block: Block, slots: Sequence[int], rows: np.ndarray
) -> None:
    """Update ``counts`` in place by slot, label and bin. ``rows`` must be sorted ascending."""
    first_fraud = rows.searchsorted(block.first_fraud)
    codes_by_column = {}
    for index, slot in enumerate(slots):
        column, category, _ = bins.slots[slot]
        if column not in codes_by_column:
            codes = block.codes[column].take(rows)
            codes_by_column[column] = codes[:first_fraud], codes[first_fraud:]
        for label, codes in enumerate(codes_by_column[column]):
            if category is None:
                counts[index, label] += np.bincount(codes, minlength=bins.width)
            else:
                num_matches = np.count_nonzero(codes == category)
                counts[index, label, 0] += len(codes) - num_matches
                counts[index, label, 1] += num_matches


def _prune_tree(tree: Tree) -> Tree:
    """Merge sibling leaves that predict the same label, as MLlib does."""
    for node in sorted(tree.splits, reverse=True):
        left, right = 2 * node, 2 * node + 1
        are_leaves = left not in tree.splits and right not in tree.splits
        if are_leaves and (tree.nodes[left].mean > 0.5) == (
            tree.nodes[right].mean > 0.5
        ):
            del tree.splits[node], tree.nodes[left], tree.nodes[right]
    return tree
