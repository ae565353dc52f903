"""Exact order statistics and top-N queries that avoid sorting a whole group in one task."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    isnull,
    lit,
    log1p,
    pmod,
    signum,
    sort_array,
    when,
)

from farehouse.operators.frames import NamedColumns, alias_columns
from farehouse.operators.joins import join_null_safe, materialize_lookup_table

_BUCKETS_PER_RANK = 16


def quantile_position(numerator: int, denominator: int) -> Column:
    """Return the position ceil(n * numerator / denominator) in a group of n values."""
    return ceil(col("group_size") * numerator / denominator)


def values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    positions: NamedColumns,
    *,
    weight: str | None = None,
    sums: NamedColumns | None = None,
    resolution: int = 64,
) -> DataFrame:
    """Return one row per group with `group_size`, `sums` and the exact value at each position.

    Positions are 1-based ascending ranks, given as expressions over `group_size`. Values must be
    finite and non-null; null keys are grouped like any other. If `df` is already a histogram,
    `weight` names its count column. `sums` are extra aggregates that are additive across buckets.

    The first pass counts rows in log-scale buckets (`resolution` per factor of e) and finds the
    bucket containing each position. The second counts rows per distinct value in those buckets
    only. Both passes aggregate before the shuffle, and a task sorts only a group's buckets or a
    bucket's distinct values, regardless of group size.
    """
    sums = sums or {}
    row_count = (F.sum(weight) if weight else count("*")).alias("held")
    bucket = floor(signum(value_col) * log1p(F.abs(value_col)) * resolution)
    bucketed_df = df.withColumn("bucket", bucket)

    group_window = Window.partitionBy(*keys)
    histogram_df = bucketed_df.groupBy(*keys, "bucket").agg(
        row_count, *alias_columns(sums)
    )
    cumulative_df = histogram_df.withColumns(
        {
            "below": F.sum("held").over(group_window.orderBy("bucket")) - col("held"),
            "group_size": F.sum("held").over(group_window),
            **{name: F.sum(name).over(group_window) for name in sums},
        }
    )
    in_bucket = (
        (pos - col("below")).between(1, col("held")) for pos in positions.values()
    )
    target_buckets_df = materialize_lookup_table(
        cumulative_df.filter(reduce(operator.or_, in_bucket)).drop("held")
    )

    bucket_window = Window.partitionBy(*keys, "bucket").orderBy(value_col)
    order_stats = {
        name: F.min(when(col("reached") >= pos, col(value_col)))
        for name, pos in positions.items()
    }
    return (
        join_null_safe(bucketed_df, target_buckets_df, [*keys, "bucket"])
        .groupBy(*target_buckets_df.columns, value_col)
        .agg(row_count)
        .withColumn("reached", col("below") + F.sum("held").over(bucket_window))
        .groupBy(*keys, "group_size", *sums)
        .agg(*alias_columns(order_stats))
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first `n` rows per group by `order_by`, with a 1-based row number in `place`.

    Spark also pushes the row number limit into each map task, so even a heavily skewed group
    shuffles at most `n` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Deduplicate by key, keeping the first row in the given order."""
    return top_n_per_group(df, keys, order_by, 1).drop("place")


def filter_top_n_candidates(
    df: DataFrame, keys: Sequence[str], measures: Sequence[str], n: int
) -> DataFrame:
    """Filter out rows that cannot be in their group's top `n` for any measure.

    This avoids sorting all rows in `top_n_per_group`. A first pass hashes each group into buckets
    and takes their maxima. If `n` buckets reach a value, at least `n` rows do, so that value is a
    lower bound for the top `n`. Measures must not be null.
    """
    bucket = pmod(F.hash(*measures), lit(_BUCKETS_PER_RANK * n))
    maxima_df = df.groupBy(*keys, bucket).agg(
        *(F.max(name).alias(name) for name in measures)
    )
    bound_cols = {name: f"_floor_{name}" for name in measures}
    lower_bounds = (
        get(sort_array(collect_list(name), asc=False), n - 1).alias(bound)
        for name, bound in bound_cols.items()
    )
    bounds_df = materialize_lookup_table(maxima_df.groupBy(*keys).agg(*lower_bounds))
    meets_bound = (
        isnull(bound) | (col(name) >= col(bound)) for name, bound in bound_cols.items()
    )
    candidates_df = join_null_safe(df, bounds_df, keys).filter(
        reduce(operator.or_, meets_bound)
    )
    return candidates_df.drop(*bound_cols.values())
