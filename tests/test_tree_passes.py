"""Compare single-pass operations on binned rows with a row-by-row tree traversal."""

import numpy as np
import pytest

from fleetwatt.models import histogram_trees as trees

BIN_COUNTS = [64, 64, 24, 2, 300]
FIELDS = trees._allocate_bit_fields([np.arange(size - 1) for size in BIN_COUNTS])
ROWS = 500


def traverse_tree(bins: np.ndarray, splits: list) -> int:
    node = 0
    while node < len(splits):
        _, field, threshold_bin, left_child = splits[node]
        node = left_child + int(bins[FIELDS.index(field)] > threshold_bin)
    return node


@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_unpacks_each_split_feature_once_per_pass(monkeypatch, depth):
    rng = np.random.default_rng(depth)
    bins = rng.integers(BIN_COUNTS, size=(ROWS, len(BIN_COUNTS)), dtype=np.uint16)
    words = np.zeros((max(FIELDS).word + 1, ROWS), np.uint16)
    for field, feature_bins in zip(FIELDS, bins.T):
        words[field.word] |= feature_bins << field.shift
    hashes = rng.integers(2**32, size=ROWS, dtype=np.uint32)
    residuals = np.float32(rng.integers(-99, 99, ROWS))
    split_features = enumerate(rng.integers(len(BIN_COUNTS), size=2**depth - 1))
    splits = [
        (n, FIELDS[f], int(rng.integers(BIN_COUNTS[f] - 1)), 2 * n + 1)
        for n, f in split_features
    ]
    nodes = list(range(len(splits), 2 * len(splits) + 1, 2))

    leaf_ids = [traverse_tree(row, splits) for row in bins]
    expected = np.zeros((len(nodes), 2, len(BIN_COUNTS), 512))
    for row, leaf_id, row_hash, residual in zip(bins, leaf_ids, hashes, residuals):
        if leaf_id in nodes and row_hash <= 3 << 30:
            expected[nodes.index(leaf_id), :, range(len(BIN_COUNTS)), row] += [
                1,
                residual,
            ]

    unpacked_fields, original_unpack = [], trees._bins

    def unpack_spy(packed, field):
        unpacked_fields.append(field)
        return original_unpack(packed, field)

    monkeypatch.setattr(trees, "_bins", unpack_spy)
    block = (words, hashes), residuals
    (actual,) = trees._build_histograms(
        [block], splits, nodes, FIELDS, np.uint32(1), np.uint32(3 << 30)
    )
    assert np.array_equal(actual, expected)
    assert sorted(unpacked_fields) == sorted({field for _, field, _, _ in splits})
    node_values = np.arange(2 * len(splits) + 1, dtype=np.float32)
    assert np.array_equal(
        trees._update_residuals(block, [(splits, node_values)]), residuals - leaf_ids
    )
