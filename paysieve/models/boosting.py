"""Gradient boosting with log loss over binned blocks, following MLlib's algorithm step for step.

Each tree level takes one pass that aggregates the blocks' histograms. Only the smaller sibling's
histogram is built; the other is derived by subtracting it from the parent's. Residuals are quantized
just enough for their sums to be exact, so the trees do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import SparkSession

from paysieve.files import Folder
from paysieve.models.binning import Bins, Block
from paysieve.models.trees import ROOT, Tree
from paysieve.models.weights import ClassCounts
from paysieve.workspace import get_shared_folder

CHECKPOINT_ROUNDS = 25
# Above this many tasks, use treeReduce to merge histograms on executors before the driver.
_MAX_DIRECT_REDUCE_TASKS = 128
# Maximum cells in a joint histogram: per node, and across all nodes in a pass.
_NODE_CELLS, _PASS_CELLS = 2048, 32_768
# Blocks are split into chunks of this many rows so that temporary arrays fit in the CPU cache.
_PIECE_ROWS = 50_000

# A single-label block and its current margins (half log-odds), which are None before the first tree.
ScoredBlock = tuple[Block, np.ndarray | None]


def fit_boosted_trees(
    spark: SparkSession,
    blocks: RDD[Block],
    bins: Bins,
    classes: ClassCounts,
    tree_weights: Sequence[float],
    depth: int,
    min_rows: int,
) -> list[Tree]:
    """Fit one tree per entry in ``tree_weights``, each on the residuals of the preceding trees."""
    get_shared_folder(spark)
    trees, checkpoint = [], None
    previous = scored = blocks.flatMap(_pieces).map(lambda chunk: (chunk, None))
    try:
        for iteration, weight in enumerate(tree_weights):
            scored.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration and iteration % CHECKPOINT_ROUNDS == 0:
                scored.checkpoint()
            trees.append(_grow_tree(scored, bins, classes, depth, min_rows))
            if iteration:
                previous.unpersist()
            if scored.isCheckpointed():
                stale_checkpoint, checkpoint = checkpoint, Folder(
                    spark, scored.getCheckpointFile()
                )
                if stale_checkpoint:
                    stale_checkpoint.remove()
            previous, scored = scored, scored.map(
                partial(_update_margins, bins, trees[-1], weight)
            )
    finally:
        previous.unpersist()
        scored.unpersist()
        if checkpoint:
            checkpoint.remove()
    return trees


def _grow_tree(
    scored: RDD[ScoredBlock],
    bins: Bins,
    classes: ClassCounts,
    depth: int,
    min_rows: int,
) -> Tree:
    # Residuals are bounded by 4, so in multiples of this unit their sum fits a double's 53 bits.
    unit = 2.0 ** (classes.rows.bit_length() - 51)
    tree = Tree()
    histograms = {}
    active_nodes = [ROOT]
    for _ in range(depth):
        partials = scored.mapPartitions(
            partial(_build_histogram, bins, tree, active_nodes, unit)
        )
        direct_reduce = scored.getNumPartitions() <= _MAX_DIRECT_REDUCE_TASKS
        for node, histogram in zip(
            active_nodes,
            partials.reduce(add) if direct_reduce else partials.treeReduce(add),
        ):
            histograms[node] = histogram
            if node != ROOT:
                histograms[node ^ 1] = histograms[node // 2] - histogram

        candidate_slots = np.tile(np.arange(len(bins.slots)), (len(tree.open), 1))
        level_histograms = np.array([histograms[node] for node in tree.open])
        tree.grow(bins, candidate_slots, level_histograms, classes.ratio, min_rows)
        tree.open = [
            node for node in tree.open if tree.nodes[node].rows >= 2 * min_rows
        ]
        smaller_siblings = {
            min(n & ~1, n | 1, key=lambda node: tree.nodes[node].rows)
            for n in tree.open
        }
        if not (active_nodes := sorted(smaller_siblings)):
            break
    return tree


def _build_histogram(
    bins: Bins,
    tree: Tree,
    nodes: Sequence[int],
    unit: float,
    own: Iterable[ScoredBlock],
) -> Iterator[np.ndarray]:
    """Build one partition's histogram by marginalising joint histograms of column groups.

    Each row adds ``target + 1j`` to a cell, so one addition updates both the sum and the count.
    """
    groups = _group_columns(bins.sizes, min(_NODE_CELLS, _PASS_CELLS // len(nodes)))
    joint_hists = [
        np.zeros((2, len(nodes), *np.take(bins.sizes, group)), complex)
        for group in groups
    ]
    for block, margins in own:
        node_indices = tree.places(nodes, bins, block)
        label = int(block.first_fraud == 0)
        rows = (
            slice(None) if ROOT in nodes else np.flatnonzero(node_indices < len(nodes))
        )
        targets = sign = 2.0 * label - 1
        if margins is not None:
            targets = (
                np.rint(4 * sign / unit / (1 + np.exp(2 * sign * margins[rows]))) * unit
            )
        increments = targets + 1j
        for group, joint_hist in zip(groups, joint_hists):
            cell_indices = node_indices.astype(
                np.min_scalar_type(joint_hist[label].size)
            )
            for column in group:
                cell_indices *= bins.sizes[column]
                cell_indices += block.codes[column]
            np.add.at(
                joint_hist[label].reshape(-1),
                cell_indices[rows].astype(np.intp),
                increments,
            )

    totals = np.zeros((len(nodes), len(bins.slots), 2, bins.width), complex)
    column_hists = {
        column: np.einsum(joint_hist, range(joint_hist.ndim), [1, 0, axis])
        for group, joint_hist in zip(groups, joint_hists)
        for axis, column in enumerate(group, 2)
    }
    for slot_index, (column, category, _) in enumerate(bins.slots):
        sums = column_hists[column]
        if category is not None:
            sums = np.stack(
                [sums.sum(axis=2) - sums[..., category], sums[..., category]], axis=2
            )
        totals[:, slot_index, :, : sums.shape[2]] = sums
    yield np.concatenate([totals.imag, totals.real], axis=2)


def _group_columns(sizes: Sequence[int], max_cells: int) -> list[list[int]]:
    """Greedily pack columns into groups of at most ``max_cells`` bin combinations, or one column."""
    groups = []
    for column in sorted(range(len(sizes)), key=lambda column: -sizes[column]):
        for group in groups:
            if (
                math.prod(max(sizes[member], 2) for member in (*group, column))
                <= max_cells
            ):
                group.append(column)
                break
        else:
            groups.append([column])
    return groups


def _pieces(block: Block) -> Iterator[Block]:
    """Split a block into single-label chunks of at most ``_PIECE_ROWS`` rows."""
    for label, codes in enumerate(np.split(block.codes, [block.first_fraud], axis=1)):
        for start in range(0, codes.shape[1], _PIECE_ROWS):
            chunk = np.ascontiguousarray(codes[:, start : start + _PIECE_ROWS])
            yield Block(chunk, 0 if label else chunk.shape[1])


def _update_margins(
    bins: Bins, tree: Tree, weight: float, scored: ScoredBlock
) -> ScoredBlock:
    block, margins = scored
    leaf_values = np.array([weight * tree.nodes[leaf].mean for leaf in tree.leaves])
    deltas = leaf_values[tree.places(tree.leaves, bins, block)]
    return block, deltas if margins is None else margins + deltas
