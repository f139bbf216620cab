"""Tests that compare tree passes over binned rows with a naive reference, on synthetic bins."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.models import boosting, forest, trees
from paysieve.models.binning import Bins, Block
from paysieve.models.trees import Split, Tree

ROWS, FIRST_FRAUD = 3000, 2500
OPEN_NODES = [4, 6, 7]


def make_two_level_tree(
    categories: int, one_hot: bool
) -> tuple[Bins, Block, Tree, np.ndarray]:
    """Return bins, a block, a two-level tree and the ID of the node each row reaches."""
    bins = Bins(
        [np.arange(5.0), np.arange(30.0), np.arange(0.0)], [categories], one_hot
    )
    rng = np.random.default_rng(0)
    codes = np.array([rng.integers(size, size=ROWS) for size in bins.sizes])
    category_split = (
        Split(3 + 2, 0, 1.0) if one_hot else Split(3, [0, 2, categories - 1], 1.0)
    )
    tree = Tree(
        {}, {1: Split(0, 2, 1.0), 2: Split(1, 9, 1.0), 3: category_split}, OPEN_NODES
    )
    is_right = codes[3] == 2 if one_hot else ~np.isin(codes[3], category_split.left)
    node_ids = np.where(codes[0] <= 2, 4 + (codes[1] > 9), 6 + is_right)
    return (
        bins,
        Block(codes.astype(np.min_scalar_type(categories)), FIRST_FRAUD),
        tree,
        node_ids,
    )


@pytest.mark.parametrize("whole_columns", [True, False])
def test_sampled_rows_are_grouped_by_open_node(monkeypatch, whole_columns):
    if whole_columns:
        monkeypatch.setattr(
            Tree, "rows_at", lambda *_: pytest.fail("rows were picked by level")
        )
    else:
        monkeypatch.setattr(trees, "WHOLE_COLUMN_SPLITS", 0)
    bins, block, tree, node_ids = make_two_level_tree(4, one_hot=True)
    sample = np.random.default_rng(1).integers(ROWS, size=ROWS, dtype=np.int32)
    actual = [
        rows.tolist()
        for rows in forest._group_rows_by_open_node(tree, bins, block, sample)
    ]
    assert actual == [sorted(sample[node_ids[sample] == node]) for node in OPEN_NODES]


@pytest.mark.parametrize(
    ("categories", "one_hot"), [(4, False), (300, False), (4, True)]
)
def test_joint_column_counting_matches_per_slot_histograms(
    monkeypatch, categories, one_hot
):
    monkeypatch.setattr(boosting, "_PIECE_ROWS", 700)
    bins, block, tree, node_ids = make_two_level_tree(categories, one_hot)
    margins = np.random.default_rng(1).normal(size=ROWS)
    unit = 2.0**-30
    chunks = list(boosting._pieces(block))
    scored_chunks = zip(
        chunks, np.split(margins, np.cumsum([chunk.size for chunk in chunks]))
    )
    (actual,) = boosting._build_histogram(bins, tree, OPEN_NODES, unit, scored_chunks)

    labels = (np.arange(ROWS) >= FIRST_FRAUD).astype(int)
    signs = 2.0 * labels - 1
    residuals = np.rint(4 * signs / (1 + np.exp(2 * signs * margins)) / unit) * unit
    expected = np.zeros((len(OPEN_NODES), len(bins.slots), 4, bins.width))
    for node, node_hist in zip(OPEN_NODES, expected):
        rows = np.flatnonzero(node_ids == node)
        for slot, slot_hist in zip(bins.slots, node_hist):
            np.add.at(slot_hist, (labels[rows], block.bins_of(slot, rows)), 1)
            np.add.at(
                slot_hist,
                (2 + labels[rows], block.bins_of(slot, rows)),
                residuals[rows],
            )
    assert np.array_equal(actual, expected)
