"""Similarity self-join by blockwise multiplication of a sparse set-by-shingle matrix.

The matrix is multiplied by its transpose. Two sets that meet the threshold must share one of the
rarest few shingles of each (the prefix filter of Bayardo, Ma and Srikant, "Scaling Up All Pairs
Similarity Search", 2007). A shingle's leader is the smallest row ID with that shingle in its
prefix, and serves as the blocking key. Rows are compared only within blocks, and large blocks are
split into tiles of bounded size. Pairs never leave a tile, which emits one record per linked row.

Large blocks consist mostly of near-duplicates of one text. Rows proven to be pairwise similar (see
`cliques`) are counted by aggregation, and are multiplied only with the rest of the block.
"""

from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from farehouse.llm.arrays import (
    lengths_to_offsets,
    chunk_by_cost,
    from_list_array,
    parent_indices,
    concat_ranges,
)
from farehouse.llm.cliques import find_cliques
from farehouse.llm.skew import salted_join
from farehouse.llm.tasks import ship_package
from farehouse.scratch import Store

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Dense multiplication is cheaper for columns that affect more than this fraction of a tile's cells.
_DENSITY_THRESHOLD = 1 / 256
_CELLS_PER_BATCH = 2**20


@dataclass(frozen=True)
class JaccardThreshold:
    """A Jaccard similarity threshold as an integer percentage, with bounds based on set sizes."""

    percent: int

    def __post_init__(self) -> None:
        if not 1 <= self.percent <= 100:
            raise ValueError("The similarity must be between 1 and 100 percent.")

    def reached(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Return whether sets with these sizes and this intersection size meet the threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's elements that can be missing from a similar set."""
        return call_function("div", size * (100 - self.percent), lit(100))


@dataclass(frozen=True)
class TilingConfig:
    """The target row count and total shingle count of a stripe, which is one side of a tile."""

    rows: int = 1024
    shingles: int = 2**19

    def stripes(self, n_rows: Column, n_shingles: Column) -> Column:
        """Return the number of stripes needed for the given row and shingle counts."""
        load = greatest(n_rows / self.rows, n_shingles / self.shingles)
        return least(ceil(load), n_rows)


def link_similar_rows(
    matrix_df: DataFrame,
    threshold: JaccardThreshold,
    tiling: TilingConfig,
    store: Store,
) -> DataFrame:
    """Find all similar rows of a materialised matrix (row_id, size, weight, shared).

    `shared` lists a row's shingles that may occur in other rows, in a global order, rarest first.
    Returns (row_id, root, linked_weight). The row-to-root edges have the same connected components
    as the similarity graph, and a row's `linked_weight` values sum to its neighbours' total weight.
    """
    ship_package(matrix_df.sparkSession)

    def link_tile_rows(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        stripes = np.asarray(tile["stripe"])
        left, right = (np.flatnonzero(stripes == stripe.as_py()) for stripe in key[1:])
        return _summarize_tile_links(
            tile, *_find_similar_pairs(tile, left, right, threshold)
        )

    blocks_df = _assign_blocks(matrix_df, threshold, store)
    cliques_df = find_cliques(
        matrix_df,
        _find_oversized_block_rows(blocks_df, tiling, store),
        threshold.reached,
        store,
    )
    members_df = blocks_df.join(cliques_df.select("row_id", "clique"), "row_id", "left")
    striped_df = _assign_stripes(members_df, tiling, store).join(matrix_df, "row_id")
    tiles_df = striped_df.withColumn(
        "other", explode(sequence(lit(0), col("stripes") - 1))
    )
    tile_keys = {"low": least("stripe", "other"), "high": greatest("stripe", "other")}
    grouped = (
        tiles_df.withColumns(tile_keys)
        .drop("other", "stripes")
        .groupBy("leader", *tile_keys)
    )
    links_df = grouped.applyInArrow(
        link_tile_rows, "row_id long, root long, linked_weight long"
    )
    return links_df.unionByName(cliques_df.withColumnRenamed("clique", "root"))


def _assign_blocks(
    matrix_df: DataFrame, threshold: JaccardThreshold, store: Store
) -> DataFrame:
    """Assign rows to blocks by `leader`, listing each row's smaller leaders in `earlier`."""
    n_shared = F.size("shared")
    prefix_length = threshold.slack(col("size")) + 1 - (col("size") - n_shared)
    prefix_shingle = explode(F.slice("shared", 1, prefix_length.cast("int"))).alias(
        "shingle"
    )
    prefixes_df = matrix_df.select("row_id", n_shared.alias("n_shared"), prefix_shingle)
    shingle_stats_df = prefixes_df.groupBy("shingle").agg(
        F.min("row_id").alias("leader"), count("*").alias("n_rows")
    )
    shared_df = store(shingle_stats_df.filter(col("n_rows") > 1))
    joined_df = salted_join(
        prefixes_df, shared_df, "shingle", count="n_rows", spread_by="row_id"
    )
    leaders = sort_array(collect_set("leader")).alias("leaders")
    row_leaders_df = joined_df.groupBy("row_id", "n_shared").agg(leaders)
    members_df = row_leaders_df.select(
        "*", posexplode("leaders").alias("place", "leader")
    )
    earlier_leaders = F.slice("leaders", 1, col("place")).alias("earlier")
    return store(members_df.select("leader", "row_id", "n_shared", earlier_leaders))


def _find_oversized_block_rows(
    blocks_df: DataFrame, tiling: TilingConfig, store: Store
) -> DataFrame:
    """Return the rows of multi-tile blocks, each with its largest block's leader as `crowd`."""
    n_stripes = tiling.stripes(count("*"), F.sum("n_shared")).alias("stripes")
    sizes_df = blocks_df.groupBy("leader").agg(count("*").alias("n_rows"), n_stripes)
    oversized_df = store(sizes_df.filter(col("stripes") > 1))
    members_df = salted_join(
        blocks_df, oversized_df, "leader", count="n_rows", spread_by="row_id"
    )
    largest_block = F.max(struct("n_rows", "leader"))["leader"]
    return store(members_df.groupBy("row_id").agg(largest_block.alias("crowd")))


def _assign_stripes(
    blocks_df: DataFrame, tiling: TilingConfig, store: Store
) -> DataFrame:
    """Hash each row of a block to a `stripe`, to be paired with stripes 0 to `stripes` - 1.

    The core clique's stripes come last and need not be compared with each other.
    """
    layouts_df = store(_plan_block_layouts(blocks_df, tiling))
    joined_df = salted_join(
        blocks_df, layouts_df, "leader", count="n_rows", spread_by="row_id"
    )
    n_outer = col("outer")
    n_inner = col("inner")
    row_hash = xxhash64("row_id", "leader")
    in_core = col("clique") == col("core")
    return joined_df.filter(n_outer > 0).select(
        "leader",
        "row_id",
        "earlier",
        coalesce("clique", "row_id").alias("clique"),
        when(in_core, n_outer).otherwise(n_outer + n_inner).alias("stripes"),
        when(in_core, n_outer + pmod(row_hash, n_inner))
        .otherwise(pmod(row_hash, n_outer))
        .alias("stripe"),
    )


def _plan_block_layouts(blocks_df: DataFrame, tiling: TilingConfig) -> DataFrame:
    """Return each block's `core` and its stripe counts for core (`inner`) and other (`outer`) rows.

    The core is the largest clique. A mixed block that fits one tile gets none, which is cheaper.
    """
    n_rows = col("n_rows")
    n_shared = col("n_shared")
    total_shared = F.sum(n_shared).alias("n_shared")
    clique_sizes_df = blocks_df.groupBy("leader", "clique").agg(
        count("*").alias("n_rows"), total_shared
    )
    clique_stats = when(col("clique").isNotNull(), struct(n_rows, n_shared, "clique"))
    block_sizes_df = clique_sizes_df.groupBy("leader").agg(
        F.sum(n_rows).alias("n_rows"),
        total_shared,
        F.max(clique_stats).alias("largest"),
    )
    use_core = (tiling.stripes(n_rows, n_shared) > 1) | (
        col("largest.n_rows") == n_rows
    )
    core = when(use_core, col("largest"))
    core_rows, core_shared = (
        coalesce(core[name], lit(0)) for name in ("n_rows", "n_shared")
    )
    return block_sizes_df.select(
        "leader",
        "n_rows",
        core["clique"].alias("core"),
        tiling.stripes(core_rows, core_shared).alias("inner"),
        tiling.stripes(n_rows - core_rows, n_shared - core_shared).alias("outer"),
    )


def _find_similar_pairs(
    tile: pa.Table, left: np.ndarray, right: np.ndarray, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    """Find similar pairs across a tile's sides, skipping any sharing a clique or earlier block."""

    def count_overlaps(col_name: str) -> np.ndarray:
        return incidence_product(tile[col_name].take(left), tile[col_name].take(right))

    sizes = np.asarray(tile["size"])
    cliques = np.asarray(tile["clique"])
    pair_sizes = sizes[left, None], sizes[right]
    is_candidate = threshold.reached(np.minimum(*pair_sizes), *pair_sizes)
    if np.array_equal(left, right):
        is_candidate = np.triu(is_candidate, 1)
    is_candidate &= (cliques[left, None] != cliques[right]) & (
        count_overlaps("earlier") == 0
    )
    row_mask = is_candidate.any(axis=1)
    col_mask = is_candidate.any(axis=0)
    left, right, is_candidate = (
        left[row_mask],
        right[col_mask],
        is_candidate[row_mask][:, col_mask],
    )
    is_similar = is_candidate & threshold.reached(
        count_overlaps("shared"), sizes[left, None], sizes[right]
    )
    left_idx, right_idx = np.nonzero(is_similar)
    return left[left_idx], right[right_idx]


def _summarize_tile_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Return each linked row's component root (minimum ID) and total neighbour weight in a tile."""
    ids = np.asarray(tile["row_id"])
    weights = np.asarray(tile["weight"])
    source = np.concatenate((left, right))
    target = np.concatenate((right, left))
    linked_weight = np.zeros(len(ids), np.int64)
    np.add.at(linked_weight, source, weights[target])
    component = np.arange(len(ids))
    while (component[left] != component[right]).any():
        np.minimum.at(component, source, component[target])
        component = component[component]
    min_ids = ids.copy()
    np.minimum.at(min_ids, component, ids)
    summary = pa.table(
        {"row_id": ids, "root": min_ids[component], "linked_weight": linked_weight}
    )
    return summary.filter(linked_weight > 0)


class _IncidenceMatrix:
    """A binary matrix in compressed sparse column (CSC) format."""

    def __init__(
        self, columns: np.ndarray, row_lengths: np.ndarray, width: int
    ) -> None:
        self.height = len(row_lengths)
        self.counts = np.bincount(columns, minlength=width)
        self._firsts = lengths_to_offsets(self.counts)
        self._rows = parent_indices(row_lengths)[np.argsort(columns)]

    def entries(self, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero entries of these columns as (row index, index into `columns`)."""
        counts = self.counts[columns]
        return self._rows[concat_ranges(self._firsts[columns], counts)], parent_indices(
            counts
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix."""
        dense = np.zeros((self.height, len(columns)), np.float32)
        dense[self.entries(columns)] = 1
        return dense


def incidence_product(
    left_sets: pa.ChunkedArray, right_sets: pa.ChunkedArray
) -> np.ndarray:
    """Return the pairwise intersection sizes of the left and right lists of distinct integers."""
    left_members, left_sizes = from_list_array(left_sets)
    right_members, right_sizes = from_list_array(right_sets)
    overlaps = np.zeros((len(left_sizes), len(right_sizes)), np.int64)
    if len(left_members) == 0 or len(right_members) == 0:
        return overlaps
    members, columns = np.unique(
        np.concatenate((left_members, right_members)), return_inverse=True
    )
    left = _IncidenceMatrix(columns[: len(left_members)], left_sizes, len(members))
    right = _IncidenceMatrix(columns[len(left_members) :], right_sizes, len(members))
    pair_counts = left.counts * right.counts
    is_dense = pair_counts > _DENSITY_THRESHOLD * overlaps.size

    dense_cols = np.flatnonzero(is_dense)
    for chunk in chunk_by_cost(
        np.full(len(dense_cols), max(overlaps.shape)), _CELLS_PER_BATCH
    ):
        overlaps += (
            left.panel(dense_cols[chunk]) @ right.panel(dense_cols[chunk]).T
        ).astype(np.int64)
    sparse_cols = np.flatnonzero(~is_dense & (pair_counts > 0))
    for chunk in chunk_by_cost(pair_counts[sparse_cols], _CELLS_PER_BATCH):
        left_rows, col_idx = left.entries(sparse_cols[chunk])
        right_rows, entry_idx = right.entries(sparse_cols[chunk][col_idx])
        np.add.at(
            overlaps.reshape(-1), left_rows[entry_idx] * right.height + right_rows, 1
        )
    return overlaps
