"""Distributed connected components for graphs too large for one machine.

Large-star and small-star steps alternate, as in Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). Neither adds edges, and each iteration roughly halves a long path.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from farehouse.operators.frames import explode_to_rows
from farehouse.operators.joins import left_join_size_aware
from farehouse.scratch import Store, stored_copy


def connected_components(edges_df: DataFrame, store: Store = stored_copy) -> DataFrame:
    """Map each `node` of a two-column edge list to `root`, the smallest id in its component.

    The roots themselves are omitted. `store` materialises the result of each iteration.
    """
    endpoints = greatest(*edges_df.columns).alias("high"), least(
        *edges_df.columns
    ).alias("low")
    edges_df = store(_clean_edges(edges_df.select(*endpoints)))
    while not _is_star_forest(edges_df):
        edges_df = store(_clean_edges(_small_star(_large_star(edges_df, store))))
    return edges_df.toDF("node", "root")


def _clean_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = explode_to_rows(
        {"node": col(name), "is_high": lit(name == "high")} for name in edges_df.columns
    )
    is_unconverged = bool_or("is_high") & (count("*") > 1)
    nodes_df = (
        edges_df.select(endpoints)
        .groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
    )
    return nodes_df.filter("unsettled").count() == 0


def _large_star(edges_df: DataFrame, store: Store) -> DataFrame:
    """Connect each node's larger neighbours to the smallest of the node and its neighbours."""
    min_neighbour_df = store(
        edges_df.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    )
    joined_df = left_join_size_aware(edges_df, min_neighbour_df, "low")
    return joined_df.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_df = edges_df.withColumn(
        "lowest", F.min("low").over(Window.partitionBy("high"))
    )
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return with_min_df.select(new_high.alias("high"), col("lowest").alias("low"))
