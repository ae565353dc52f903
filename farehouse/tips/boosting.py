"""Histogram-based gradient-boosted regression trees for data too large for executor memory.

Each row is stored once, as its label and a one-byte bin index per feature. Each tree level takes
one scan to aggregate residuals by node, feature and bin. Nothing is cached, tasks hold one block at
a time, and only the aggregates are shuffled. Loss, gain and tree weights match `GBTRegressor`.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farehouse.operators.sampling import random_sample
from farehouse.scratch import temporary_folder
from farehouse.session import default_setting

# As in Spark ML, sampling is only used to compute bin edges. Training uses all rows.
_BINS = 32
_EDGE_SAMPLE_ROWS = 20_000

_BLOCK_ROWS = 50_000
_BLOCK_SCHEMA = "labels binary, bins binary"
_NODE_STATS = ("rows", "errors", "squares")

# Each block is a single record of over 1 MB, so Parquet and Arrow must buffer only a few at a time.
_BLOCK_WRITE_OPTIONS = {
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
}
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


@dataclass
class Node:
    """A tree node with residual statistics (count, sum, sum of squares) and an optional split."""

    sums: np.ndarray
    feature: int = -1
    last_left_bin: int = -1
    gain: float = -1.0
    children: Sequence["Node"] = ()

    @property
    def value(self) -> float:
        """The mean residual, used as the leaf prediction."""
        return float(self.sums[1] / self.sums[0])


@dataclass(frozen=True)
class FittedTree:
    """A tree's ensemble weight and its nodes in breadth-first order, starting at the root."""

    weight: float
    nodes: list[Node]

    def child_numbers(self) -> list[list[int]]:
        """Return the indices in `nodes` of each node's children."""
        index_by_id = {id(node): index for index, node in enumerate(self.nodes)}
        return [
            [index_by_id[id(child)] for child in node.children] for node in self.nodes
        ]

    def for_tasks(self) -> tuple[list[tuple], np.ndarray]:
        """Return splits and weighted values as plain types, so executors don't need this module."""
        pairs = zip(self.nodes, self.child_numbers(), strict=True)
        splits = [
            (node.feature, node.last_left_bin, children) for node, children in pairs
        ]
        return splits, self.weight * np.array([node.value for node in self.nodes])


@dataclass(frozen=True)
class BinnedRows:
    """Binned training data stored in blocks, with the upper bin edges of each feature."""

    blocks: DataFrame
    edges: Sequence[np.ndarray]

    def boost(
        self, num_trees: int, max_depth: int, step_size: float, min_leaf_rows: int
    ) -> list[FittedTree]:
        """Fit the first tree to the labels and each subsequent tree to the pseudo-residuals."""
        trees: list[FittedTree] = []
        for _ in range(num_trees):
            trees.append(
                FittedTree(
                    step_size if trees else 1.0, [Node(np.ones(len(_NODE_STATS)))]
                )
            )
            self._grow_last(trees, max_depth, min_leaf_rows)
        return trees

    def _grow_last(
        self, trees: Sequence[FittedTree], max_depth: int, min_leaf_rows: int
    ) -> None:
        nodes, (root_histogram,) = trees[-1].nodes, self._histograms(trees, [0])
        nodes[0].sums, frontier = root_histogram[0].sum(axis=0), {0: root_histogram}
        for depth in range(1, max_depth + 1):
            splits = []
            for node_index, histogram in frontier.items():
                _split(nodes[node_index], histogram, min_leaf_rows)
                if children := nodes[node_index].children:
                    child_indices = len(nodes), len(nodes) + 1
                    nodes.extend(children)
                    splits.append(
                        (
                            *sorted(child_indices, key=lambda i: nodes[i].sums[0]),
                            histogram,
                        )
                    )
            if depth == max_depth or not splits:
                return
            # Histogram subtraction: compute only the smaller child; its sibling is parent - child.
            smaller_histograms = self._histograms(trees, [split[0] for split in splits])
            frontier = {}
            for (smaller, larger, parent_histogram), histogram in zip(
                splits, smaller_histograms, strict=True
            ):
                frontier |= {smaller: histogram, larger: parent_histogram - histogram}

    def _histograms(
        self, trees: Sequence[FittedTree], node_indices: list[int]
    ) -> np.ndarray:
        """Compute `_NODE_STATS` by node, feature and bin for `node_indices` of the last tree."""
        *fitted_trees, (current_splits, _) = (tree.for_tasks() for tree in trees)
        shape = len(node_indices), len(self.edges), _BINS, len(_NODE_STATS)
        node_offsets = np.full(len(current_splits), -1)
        node_offsets[node_indices] = np.arange(len(node_indices)) * _BINS

        def get_leaf_indices(
            splits: list[tuple], bins: np.ndarray, node_index: int = 0
        ) -> np.ndarray:
            feature, last_left_bin, children = splits[node_index]
            if not children:
                return np.full(
                    bins.shape[1], node_index, np.min_scalar_type(len(splits))
                )
            left, right = (get_leaf_indices(splits, bins, child) for child in children)
            # Byte arithmetic is much faster than `np.where`.
            return left + (right - left) * (bins[feature] > last_left_bin).view(
                np.uint8
            )

        def accumulate_block(
            stats: np.ndarray, labels: np.ndarray, bins: np.ndarray
        ) -> None:
            offsets = node_offsets.take(get_leaf_indices(current_splits, bins))
            if len(row_indices := np.flatnonzero(offsets >= 0)) < len(labels):
                offsets, labels, bins = (
                    array.take(row_indices, axis=-1)
                    for array in (offsets, labels, bins)
                )
            predictions = sum(
                values.take(get_leaf_indices(splits, bins))
                for splits, values in fitted_trees
            )
            residuals = 2 * (labels - predictions) if fitted_trees else labels.copy()
            stat_weights = None, residuals, residuals**2
            for feature, feature_bins in enumerate(bins):
                bin_indices = offsets + feature_bins
                for stat_index, weights in enumerate(stat_weights):
                    bin_totals = np.bincount(bin_indices, weights, shape[0] * _BINS)
                    stats[:, feature, :, stat_index] += bin_totals.reshape(-1, _BINS)

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            stats = np.zeros(shape)
            for batch in batches:
                for labels, bins in zip(batch["labels"], batch["bins"], strict=True):
                    bins_by_feature = np.frombuffer(bins.as_buffer(), np.uint8).reshape(
                        shape[1], -1
                    )
                    accumulate_block(
                        stats, np.frombuffer(labels.as_buffer()), bins_by_feature
                    )
            stats_by_cell = stats.reshape(-1, len(_NODE_STATS))
            nonempty_cells = np.flatnonzero(stats_by_cell[:, 0])
            yield pa.record_batch(
                [nonempty_cells, *stats_by_cell[nonempty_cells].T],
                ["cell", *_NODE_STATS],
            )

        schema = ", ".join(["cell long", *(f"{name} double" for name in _NODE_STATS)])
        grouped_stats = self.blocks.mapInArrow(aggregate_partition, schema).groupBy(
            "cell"
        )
        cell_indices, *totals = (
            grouped_stats.agg(*map(F.sum, _NODE_STATS)).toArrow().columns
        )
        histograms = np.zeros(shape)
        histograms.reshape(-1, len(_NODE_STATS))[cell_indices.to_numpy()] = (
            np.column_stack(totals)
        )
        return histograms


@contextmanager
def binned(df: DataFrame, row_count: int, seed: int) -> Iterator[BinnedRows]:
    """Bin the features of `df` and store the result for the duration of a `with` block.

    `df` must contain the label followed by the features, all finite, non-null doubles.
    """
    sample = random_sample(df, _EDGE_SAMPLE_ROWS, seed, row_count).toArrow()
    edges = [_compute_bin_edges(values.to_numpy()) for values in sample.columns[1:]]

    def encode_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        labels, *features = (
            values.to_numpy() for values in pa.Table.from_batches(batches).columns
        )
        if not all(np.isfinite(values).all() for values in (labels, *features)):
            raise ValueError("Labels and features must be finite numbers.")
        bins = np.array([*map(np.searchsorted, edges, features)], np.uint8)
        return pa.record_batch({"labels": [labels.tobytes()], "bins": [bins.tobytes()]})

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= _BLOCK_ROWS:
                yield encode_block(buffer)
                buffer = []
        if buffer:
            yield encode_block(buffer)

    spark = df.sparkSession
    with temporary_folder(spark) as temp_dir, default_setting(
        spark, _ARROW_BATCH_BYTES_CONF, "4m"
    ):
        df.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
            **_BLOCK_WRITE_OPTIONS
        ).parquet(temp_dir)
        yield BinnedRows(spark.read.schema(_BLOCK_SCHEMA).parquet(temp_dir), edges)


def _compute_bin_edges(sample: np.ndarray) -> np.ndarray:
    """Return midpoints between distinct values; if too many, keep those nearest the quantiles."""
    values, counts = np.unique(sample, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) < _BINS:
        return midpoints
    cumulative_counts = counts.cumsum()[:-1]
    target_counts = np.arange(1, _BINS) * len(sample) / _BINS
    return midpoints[
        np.unique(np.abs(cumulative_counts - target_counts[:, None]).argmin(axis=1))
    ]


def _split(node: Node, histogram: np.ndarray, min_leaf_rows: int) -> None:
    """Apply the valid split with the largest variance reduction, if its gain is positive."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    left_mean, right_mean = (
        side[..., 1] / np.maximum(side[..., 0], 1) for side in (left, right)
    )
    gains = (
        left[..., 0] * right[..., 0] * ((left_mean - right_mean) / node.sums[0]) ** 2
    )
    gains[
        (np.minimum(left[..., 0], right[..., 0]) < min_leaf_rows)
        | (histogram[..., 0] == 0)
    ] = 0
    best = np.unravel_index(gains.argmax(), gains.shape)
    if gains[best] > 0:
        node.feature, node.last_left_bin = map(int, best)
        node.gain, node.children = float(gains[best]), (
            Node(left[best]),
            Node(right[best]),
        )
