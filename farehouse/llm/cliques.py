"""Find cliques in large groups of near-duplicates without pairwise comparisons.

A group's centroid is the set of shingles found in more than half of its rows, so it is less than
twice the average row size. Two rows with `a` and `b` of its `c` shingles overlap by at least
`a + b - c`. This bound and the similarity predicate are both linear, so if two rows each pass
against a row with identical counts, they also pass against each other. Such rows form a clique.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    count,
    explode,
    size,
)

from farehouse.llm.skew import salted_join
from farehouse.scratch import Store

# Takes (overlap, size_a, size_b) and returns whether the two sets meet the similarity threshold.
SimilarityPredicate = Callable[[Column, Column, Column], Column]

_COLUMNS = ("row_id", "clique", "linked_weight")


def find_cliques(
    matrix_df: DataFrame,
    groups_df: DataFrame,
    is_similar: SimilarityPredicate,
    store: Store,
) -> DataFrame:
    """Return (row_id, clique, linked_weight) for the clique in each group of matrix rows.

    `groups_df` (row_id, crowd) must already be materialised. A clique has at least two rows and is
    identified by its smallest row id. `linked_weight` is the total weight of its other rows. Rows
    too far from their group's centroid are omitted.
    """
    if groups_df.isEmpty():
        return matrix_df.select("row_id", "row_id", "weight").limit(0).toDF(*_COLUMNS)
    members_df = matrix_df.join(groups_df, "row_id")
    centroids_df = store(_compute_centroids(members_df, groups_df, store))
    joined_df = salted_join(
        members_df, centroids_df, "crowd", count="n_rows", spread_by="row_id"
    )
    min_overlap = 2 * size(array_intersect("shared", "centre")).cast("long") - size(
        "centre"
    )
    is_close = is_similar(min_overlap, col("size"), col("size"))
    similar_df = store(joined_df.filter(is_close).select("crowd", "row_id", "weight"))

    totals_df = similar_df.groupBy("crowd").agg(
        F.min("row_id").alias("clique"),
        F.sum("weight").alias("total"),
        count("*").alias("n_rows"),
    )
    cliques_df = store(totals_df.filter(col("n_rows") > 1))
    labelled_df = salted_join(
        similar_df, cliques_df, "crowd", count="n_rows", spread_by="row_id"
    )
    return store(
        labelled_df.select("row_id", "clique", col("total") - col("weight")).toDF(
            *_COLUMNS
        )
    )


def _compute_centroids(
    members_df: DataFrame, groups_df: DataFrame, store: Store
) -> DataFrame:
    """Return each group's row count and centroid, omitting groups with no majority shingle."""
    shingles_df = members_df.select("crowd", explode("shared").alias("shingle"))
    counts_df = shingles_df.groupBy("crowd", "shingle").agg(count("*").alias("votes"))
    sizes_df = store(groups_df.groupBy("crowd").agg(count("*").alias("n_rows")))
    joined_df = salted_join(
        counts_df, sizes_df, "crowd", count="n_rows", spread_by="shingle"
    )
    majority_df = joined_df.filter(2 * col("votes") > col("n_rows"))
    return majority_df.groupBy("crowd", "n_rows").agg(
        collect_list("shingle").alias("centre")
    )
