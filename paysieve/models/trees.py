"""A decision tree grown level by level from histograms of all its training rows.

Histograms have the axes (node, candidate slot, statistic, bin). The four statistics are the row
count for each label, followed by the target sum for each label.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from paysieve.models.binning import Bins, Block

ROOT = 1
WHOLE_COLUMN_SPLITS = 255
# Relative tolerance below which a difference in means is treated as rounding error.
_EPSILON = 1e-12


class Node(NamedTuple):
    """A node's training row count, total weight and weighted target sum."""

    rows: float
    weight: float
    total: float

    @property
    def mean(self) -> float:
        return self.total / self.weight


class Split(NamedTuple):
    """A node split. ``left`` is the highest bin sent left or, for unordered slots, all of them."""

    slot: int
    left: int | list[int]
    gain: float


@dataclass
class Tree:
    """A binary tree where node n has children 2n and 2n + 1. ``open`` nodes may still be split."""

    nodes: dict[int, Node] = field(default_factory=dict)
    splits: dict[int, Split] = field(default_factory=dict)
    open: list[int] = field(default_factory=lambda: [ROOT])

    @property
    def leaves(self) -> list[int]:
        return [node for node in self.nodes if node not in self.splits]

    def rows_at(
        self, nodes: Iterable[int], bins: Bins, block: Block, rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the subset of the block's ``rows`` that reaches each node, preserving row order."""
        rows_by_node, left_masks = {ROOT: rows}, {}
        for node in nodes:
            for shift in reversed(range(node.bit_length() - 1)):
                child = node >> shift
                if child in rows_by_node:
                    continue
                parent, is_right = divmod(child, 2)
                if parent not in left_masks:
                    left_masks[parent] = self._goes_left(
                        parent, bins, block, rows_by_node[parent]
                    )
                mask = ~left_masks[parent] if is_right else left_masks[parent]
                rows_by_node[child] = rows_by_node[parent].compress(mask)
            yield rows_by_node[node]

    def places(self, nodes: Sequence[int], bins: Bins, block: Block) -> np.ndarray:
        """Return the index in ``nodes`` of the node each row reaches, or ``len(nodes)`` if none.

        Comparing a whole byte column is much cheaper than gathering a node's rows from it, so each
        split is evaluated on all rows unless there are more than ``WHOLE_COLUMN_SPLITS`` splits.
        """
        index_type = np.min_scalar_type(len(nodes)).type
        sentinel = index_type(len(nodes))
        ancestors = {
            node >> shift for node in nodes for shift in range(1, node.bit_length())
        }
        if len(ancestors) > WHOLE_COLUMN_SPLITS:
            node_indices = np.full(block.size, sentinel)
            for i, rows in enumerate(
                self.rows_at(nodes, bins, block, np.arange(block.size))
            ):
                node_indices[rows] = i
            return node_indices

        subtree_indices = {node: index_type(i) for i, node in enumerate(nodes)}
        # Traverse in postorder so that only a few columns are in memory at a time.
        for node in sorted(ancestors, key=bin, reverse=True):
            left = subtree_indices.pop(2 * node, sentinel)
            right = subtree_indices.pop(2 * node + 1, sentinel)
            left_mask = self._goes_left(node, bins, block).view(np.uint8)
            subtree_indices[node] = right ^ ((left ^ right) * left_mask)
        return np.broadcast_to(subtree_indices[ROOT], block.size)

    def _goes_left(
        self, node: int, bins: Bins, block: Block, rows: np.ndarray | None = None
    ) -> np.ndarray:
        slot, left, _ = self.splits[node]
        bin_indices = block.bins_of(bins.slots[slot], rows)
        if not bins.slots[slot].unordered:
            return bin_indices <= left
        is_left = np.zeros(max(bins.width, 256), bool)
        is_left[left] = True
        if bin_indices.itemsize > 1:
            return is_left.take(bin_indices)
        # Unlike ``take``, ``translate`` avoids upcasting every byte to the index dtype.
        return np.frombuffer(bin_indices.tobytes().translate(is_left.tobytes()), bool)

    def grow(
        self,
        bins: Bins,
        candidate_slots: np.ndarray,
        histogram: np.ndarray,
        weights: Sequence[float],
        min_rows: int = 1,
    ) -> None:
        """Split each open node on the candidate slot with the largest variance reduction.

        Categories are scanned in order of mean target, which is enough to find their best split.
        """
        is_unordered = np.array([slot.unordered for slot in bins.slots])[
            candidate_slots
        ]
        bin_order = np.tile(np.arange(bins.width), (*candidate_slots.shape, 1))
        with np.errstate(divide="ignore", invalid="ignore"):
            bin_order[is_unordered] = _node_from_histogram(
                histogram[is_unordered], weights
            ).mean.argsort(kind="stable")
            cumsums = np.take_along_axis(
                histogram, bin_order[:, :, None], axis=3
            ).cumsum(axis=3)
            left = _node_from_histogram(cumsums, weights)
            right = _node_from_histogram(cumsums[..., -1:] - cumsums, weights)
            mean_diff = left.mean - right.mean
            gains = (
                left.weight * right.weight * (mean_diff / left.weight[..., -1:]) ** 2
            )
            means_differ = np.abs(mean_diff) > _EPSILON * np.abs(left.mean)
        gains = np.where(
            means_differ & (np.minimum(left.rows, right.rows) >= min_rows), gains, 0
        )

        def extract_node(stats: Node, *index: int) -> Node:
            return Node(*(values.item(index) for values in stats))

        parents, self.open = self.open, []
        for i, node in enumerate(parents):
            self.nodes[node] = extract_node(left, i, 0, -1)
            best_candidate, split_bin = divmod(int(gains[i].argmax()), bins.width)
            if gain := gains.item(i, best_candidate, split_bin):
                left_bins = sorted(
                    bin_order[i, best_candidate, : split_bin + 1].tolist()
                )
                split_value = (
                    left_bins if is_unordered[i, best_candidate] else split_bin
                )
                self.splits[node] = Split(
                    candidate_slots.item(i, best_candidate), split_value, gain
                )
                for child, stats in enumerate((left, right), 2 * node):
                    self.nodes[child] = extract_node(
                        stats, i, best_candidate, split_bin
                    )
                    self.open.append(child)


def _node_from_histogram(histogram: np.ndarray, weights: Sequence[float]) -> Node:
    legitimate_count, fraud_count, legitimate_sum, fraud_sum = np.moveaxis(
        histogram, -2, 0
    )
    return Node(
        legitimate_count + fraud_count,
        weights[0] * legitimate_count + weights[1] * fraud_count,
        weights[0] * legitimate_sum + weights[1] * fraud_sum,
    )
