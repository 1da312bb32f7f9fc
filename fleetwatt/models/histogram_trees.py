"""Histogram-based gradient boosting for large tables, aggregated over all rows with Spark.

MLlib's trainer caches several JVM objects per row and visits each one at every level of every tree,
which exhausts executor memory and then disk. Here each row is a few 16-bit words of packed bin
indices, a hash and a residual. Each level still takes one pass, but aggregates all features in a
word at once, and only for the smaller child of each split. The sibling uses histogram subtraction.

Rows are subsampled by hash, so they need no shuffle into a fixed order. Sums are accumulated in
double precision and used in single precision, so that summation order doesn't affect the model.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, CPickleSerializer, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, pmod, shiftright

from fleetwatt.models.specs import BoostingParams

# As in MLlib, bin edges are computed from a fixed-size sample and then applied to all rows.
_BIN_EDGE_SAMPLE_ROWS = 50_000
_ROWS_PER_TASK = 4_000_000
_BATCHES_PER_BLOCK = 10
_BITS_PER_WORD = 12
_TREES_PER_LINEAGE = 20
_MAX_HISTOGRAMS_TO_COLLECT = 200
_REUSED_BYTES = 30 << 20

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BitField(NamedTuple):
    """The location of a feature's bin index in a packed row: word index, bit offset and width."""

    word: int
    shift: int
    bits: int


# Thousands of rows in columnar form: one array per packed word, and the row hashes.
Block = tuple[np.ndarray, np.ndarray]
# Node ID, the split feature's bit field, the last bin routed left, and the left child's ID.
Split = tuple[int, BitField, int, int]


@dataclass
class Node:
    """A tree node with the mean residual of its rows. The right child is at ``left + 1``."""

    rows: int
    mean: float
    gain: float = 0.0
    feature: int | None = None
    last_bin: int | None = None
    left: int | None = None


@dataclass(frozen=True)
class BinnedRows:
    """Binned training rows in blocks. Edge ``n`` is the inclusive upper bound of bin ``n``."""

    blocks: RDD[Block]
    labels: RDD[np.ndarray]
    edges: list[np.ndarray]
    fields: list[BitField]


@contextmanager
def binned_rows(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    row_hash: str,
    row_count: int,
    bins: int,
) -> Iterator[BinnedRows]:
    """Bin materialized, null-free rows and cache them evenly across cores until context exit."""
    feature_cols = [col(name).cast("double") for name in features]
    stride = max(row_count // _BIN_EDGE_SAMPLE_ROWS, 1)
    sample = rows.where(pmod(row_hash, stride) == 0).select(*feature_cols).toArrow()
    edges = [_compute_bin_edges(column.to_numpy(), bins) for column in sample.columns]
    fields = _allocate_bit_fields(edges)
    word_dtype = np.min_scalar_type(
        2 ** max(field.shift + field.bits for field in fields) - 1
    )

    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(row_count / (num_cores * _ROWS_PER_TASK))
    columns = [
        *feature_cols,
        shiftright(row_hash, 32).cast("int"),
        col(label).cast("float"),
    ]
    packed_df = rows.select(*columns).mapInArrow(
        partial(_pack_blocks, edges=edges, fields=fields, code=word_dtype),
        "words binary, hashes binary, labels binary",
    )
    # Sort so that a recomputed partition stays aligned with its cached residuals.
    packed_rdd = (
        packed_df.repartition(num_partitions)
        .sortWithinPartitions(*packed_df.columns)
        .rdd
    )
    blocks = _unbatch_blocks(packed_rdd.map(partial(_unpack_block, code=word_dtype)))
    labels = _unbatch_blocks(
        packed_rdd.map(lambda block: np.frombuffer(block.labels, np.float32))
    )
    try:
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        yield BinnedRows(blocks, labels.persist(StorageLevel.DISK_ONLY), edges, fields)
    finally:
        blocks.unpersist()
        labels.unpersist()


def fit_boosted_trees(binned: BinnedRows, settings: BoostingParams) -> list[list[Node]]:
    """Fit the first tree to the labels and each subsequent tree to the residuals."""
    rng = np.random.default_rng(settings.seed % 2**64)
    trees, corrections, cached_rdds = [], [], []
    try:
        for tree_id in range(settings.trees):
            # Periodically recompute residuals from the labels to keep the RDD lineage short.
            reset_lineage = tree_id % _TREES_PER_LINEAGE == 0
            base_rdd, first_pending = (
                (binned.labels, 0) if reset_lineage else (cached_rdds[-1], tree_id - 1)
            )
            apply_corrections = partial(
                _update_residuals, corrections=corrections[first_pending:]
            )
            residuals = _unbatch_blocks(
                binned.blocks.zip(base_rdd).map(apply_corrections)
            )
            cached_rdds.append(residuals.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            tree = _grow_tree(binned, residuals, settings, rng)
            if tree_id:
                cached_rdds.pop(0).unpersist()
            weight = settings.learning_rate if tree_id else 1.0
            node_values = np.float32([weight * node.mean for node in tree])
            corrections.append((_get_splits(tree, binned.fields), node_values))
            trees.append(tree)
    finally:
        for residuals in cached_rdds:
            residuals.unpersist()
    return trees


def _grow_tree(
    binned: BinnedRows,
    residuals: RDD[np.ndarray],
    settings: BoostingParams,
    rng: np.random.Generator,
) -> list[Node]:
    """Grow a tree level by level from histograms of counts and residual sums by feature and bin."""
    blocks = binned.blocks.zip(residuals)
    fields = binned.fields
    aggregate_partition = partial(
        _build_histograms,
        fields=fields,
        scrambler=np.uint32(rng.integers(2**32) | 1),
        last_drawn=np.uint32(math.ceil(settings.row_share * 2**32) - 1),
    )
    use_tree_reduce = blocks.getNumPartitions() > _MAX_HISTOGRAMS_TO_COLLECT

    def aggregate_histograms(splits: list[Split], nodes: list[int]) -> np.ndarray:
        partial_histograms = blocks.mapPartitions(
            partial(aggregate_partition, splits=splits, nodes=nodes)
        )
        return (
            partial_histograms.treeReduce(np.add)
            if use_tree_reduce
            else sum(partial_histograms.collect())
        )

    level_histograms = {0: aggregate_histograms([], [0])[0]}
    tree = [_make_leaf(level_histograms[0][:, 0])]
    for depth in range(1, settings.depth + 1):
        level_splits = []
        for node_id, histogram in sorted(level_histograms.items()):
            feature_mask = rng.permutation(len(fields)) < settings.feature_share * len(
                fields
            )
            if best_split := _find_best_split(
                histogram, feature_mask, settings.min_leaf_rows
            ):
                node = tree[node_id]
                node.gain, node.feature, node.last_bin, node.left = *best_split, len(
                    tree
                )
                tree += map(
                    _make_leaf,
                    np.hsplit(histogram[:, node.feature], [node.last_bin + 1]),
                )
                children = sorted(
                    (node.left, node.left + 1), key=lambda child: tree[child].rows
                )
                level_splits.append((*children, histogram))
        if not level_splits or depth == settings.depth:
            break
        child_histograms = aggregate_histograms(
            _get_splits(tree, fields), [smaller for smaller, _, _ in level_splits]
        )
        level_histograms = {}
        for (smaller, larger, parent_histogram), histogram in zip(
            level_splits, child_histograms
        ):
            level_histograms |= {
                smaller: histogram,
                larger: parent_histogram - histogram,
            }
    return tree


def _find_best_split(
    histogram: np.ndarray, feature_mask: np.ndarray, min_rows: int
) -> tuple[float, int, int] | None:
    """Return (gain, feature, last left bin) for the split that most reduces variance, if any."""
    left = histogram.cumsum(axis=2)
    (left_count, left_sum), (right_count, right_sum) = left, left[:, :, -1:] - left
    mean_diff = left_sum / left_count.clip(1) - right_sum / right_count.clip(1)
    gains = (
        left_count * right_count * (mean_diff / (left_count + right_count).clip(1)) ** 2
    )
    gains[~feature_mask[:, None] | (np.minimum(left_count, right_count) < min_rows)] = 0
    feature, last_bin = np.unravel_index(
        np.float32(np.sqrt(gains)).argmax(), gains.shape
    )
    gain = float(gains[feature, last_bin])
    return (gain, int(feature), int(last_bin)) if gain > 0 else None


def _make_leaf(bins: np.ndarray) -> Node:
    row_count, residual_sum = bins.sum(axis=1)
    return Node(int(row_count), float(np.float32(residual_sum / max(row_count, 1))))


def _get_splits(tree: list[Node], fields: list[BitField]) -> list[Split]:
    internal_nodes = [(node_id, node) for node_id, node in enumerate(tree) if node.left]
    return [
        (node_id, fields[node.feature], node.last_bin, node.left)
        for node_id, node in internal_nodes
    ]


def _unbatch_blocks(blocks: RDD) -> RDD:
    """Serialize one block per record, as ``zip`` would reserialize batched records in Python."""
    return blocks._reserialize(CPickleSerializer())


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoints between distinct values that form at most ``bins`` equal-frequency bins."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= bins:
        return midpoints
    edges = []
    for midpoint, rank in zip(midpoints, (counts.cumsum() - counts / 2)[1:]):
        if rank > (len(edges) + 1) * len(values) / bins:
            edges.append(midpoint)
    return np.array(edges)


def _allocate_bit_fields(edges: list[np.ndarray]) -> list[BitField]:
    """Assign each feature to the first word with enough free bits for its bin index."""
    fields, used_bits = [], [0] * len(edges)
    for feature_edges in edges:
        bits = len(feature_edges).bit_length()
        word = next(
            n
            for n, used in enumerate(used_bits)
            if used <= max(_BITS_PER_WORD - bits, 0)
        )
        fields.append(BitField(word, used_bits[word], bits))
        used_bits[word] += bits
    return fields


def _pack_blocks(
    batches: Iterator[pa.RecordBatch],
    edges: list[np.ndarray],
    fields: list[BitField],
    code: np.dtype,
) -> Iterator[pa.RecordBatch]:
    while block_batches := list(islice(batches, _BATCHES_PER_BLOCK)):
        *features, hashes, labels = (
            column.to_numpy() for column in pa.Table.from_batches(block_batches)
        )
        if (
            any(np.isnan(values).any() for values in features)
            or not np.isfinite(labels).all()
        ):
            raise ValueError("A training row lacks a feature or a finite label")
        words = np.zeros((max(fields).word + 1, len(labels)), code)
        for field, feature_edges, values in zip(fields, edges, features):
            words[field.word] |= (
                np.searchsorted(feature_edges, values).astype(code) << field.shift
            )
        arrays = {"words": words, "hashes": hashes, "labels": labels}
        yield pa.record_batch(
            {name: [array.tobytes()] for name, array in arrays.items()}
        )


def _unpack_block(packed: Row, code: np.dtype) -> Block:
    hashes = np.frombuffer(packed.hashes, np.uint32)
    return np.frombuffer(packed.words, code).reshape(-1, len(hashes)), hashes


def _route_rows(
    words: np.ndarray, splits: list[Split], node_tags: np.ndarray
) -> np.ndarray:
    """Return the tag of each row's leaf, given a small unsigned integer tag per node.

    Vectorized comparisons on byte columns are faster than per-row lookups.
    """
    bins_by_field = {
        field: _bins(words, field) for field in {split[1] for split in splits}
    }
    subtree_tags = dict(enumerate(node_tags))
    for node_id, field, last_bin, left in reversed(splits):
        left_tags = subtree_tags.pop(left)
        right_tags = subtree_tags.pop(left + 1)
        row_tags = (bins_by_field[field] > last_bin).view(np.uint8) * (
            left_tags ^ right_tags
        )
        row_tags ^= left_tags
        subtree_tags[node_id] = row_tags
    return np.broadcast_to(subtree_tags[0], words.shape[1])


def _bins(words: np.ndarray, field: BitField) -> np.ndarray:
    bit_mask = 2**field.bits - 1
    return (words[field.word] >> field.shift).astype(
        np.min_scalar_type(bit_mask)
    ) & bit_mask


def _reuse_memory() -> None:
    """Raise the allocator's trim threshold so that each block reuses the previous block's memory.

    The C allocator returns free memory to the OS once it exceeds twice the largest array freed so
    far (up to 32 MB). The page faults for each block can take as long as building its histograms.
    """
    np.empty(_REUSED_BYTES, np.uint8)


def _update_residuals(
    block: tuple[Block, np.ndarray], corrections: list[tuple[list[Split], np.ndarray]]
) -> np.ndarray:
    _reuse_memory()
    (words, _), residuals = block
    for splits, node_values in corrections:
        node_ids = np.arange(
            len(node_values), dtype=np.min_scalar_type(len(node_values))
        )
        residuals = residuals - node_values.take(_route_rows(words, splits, node_ids))
    return residuals


def _build_histograms(
    blocks: Iterator[tuple[Block, np.ndarray]],
    splits: list[Split],
    nodes: list[int],
    fields: list[BitField],
    scrambler: np.uint32,
    last_drawn: np.uint32,
) -> Iterator[np.ndarray]:
    """Build one partition's histogram for each node, using the rows sampled for this tree."""
    _reuse_memory()
    cells_per_node = 2 ** max(field.shift + field.bits for field in fields)
    node_slots = np.full(
        2 * len(splits) + 1, len(nodes), np.min_scalar_type(len(nodes))
    )
    node_slots[nodes] = np.arange(len(nodes))
    index_dtype = np.min_scalar_type(
        max(len(nodes) * cells_per_node - 1, cells_per_node)
    )
    # Store the count and sum as the parts of a complex number so that one addition updates both.
    totals = np.zeros((max(fields).word + 1, len(nodes) * cells_per_node), complex)
    for (words, hashes), residuals in blocks:
        is_sampled = hashes * scrambler <= last_drawn
        if splits:
            row_slots = _route_rows(words, splits, node_slots)
            row_indices = np.flatnonzero(is_sampled & (row_slots < len(nodes)))
            cell_indices = words.take(row_indices, axis=1, mode="clip").astype(
                index_dtype, copy=False
            )
            cell_indices += (
                row_slots.take(row_indices).astype(index_dtype) * cells_per_node
            )
            counts, residuals = 1, residuals.take(row_indices)
        else:
            # The root includes most rows, so zero-weighting the rest is faster than filtering.
            cell_indices = words
            counts = is_sampled.astype(np.float32)
            residuals = residuals * counts
        increments = np.empty(len(residuals), complex)
        increments.real, increments.imag = counts, residuals
        for word_totals, indices in zip(totals, cell_indices):
            np.add.at(word_totals, indices, increments)

    histograms = np.zeros(
        (len(nodes), len(fields), 2 ** max(field.bits for field in fields)), complex
    )
    for feature, (word, shift, bits) in enumerate(fields):
        joint_histogram = totals[word].reshape(len(nodes), -1, 2**bits, 2**shift)
        histograms[:, feature, : 2**bits] = joint_histogram.sum(axis=(1, 3))
    yield np.stack([histograms.real, histograms.imag], axis=1)
