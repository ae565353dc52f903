"""Global ranks and running totals without a single-partition sort."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from farehouse.scratch import stored_copy

# `monotonically_increasing_id` puts the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    totals: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a consecutive, zero-based `rank` and inclusive running totals in the given order.

    `totals` maps each output column name to the column to sum. Rows are range-partitioned, sorted
    and materialised, so the partitions stay stable even if an executor is lost. Only the subtotals,
    one row per shuffle partition, are processed in a single task and then broadcast.
    """
    totals = totals or {}
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    stored_df = stored_copy(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    indexed_df = stored_df.withColumn("_range", shiftright("_place", _ROW_BITS))

    value_cols = {
        "rank": lit(1),
        **{name: col(source) for name, source in totals.items()},
    }
    offset_window = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offset_cols = (
        coalesce(F.sum(F.sum(value_col)).over(offset_window), lit(0)).alias(
            f"_before_{name}"
        )
        for name, value_col in value_cols.items()
    )
    offsets_df = indexed_df.groupBy("_range").agg(*offset_cols)

    partition_window = Window.partitionBy("_range").orderBy("_place")
    local_totals = {
        name: F.sum(source).over(partition_window) for name, source in totals.items()
    }
    local_totals["rank"] = col("_place") % 2**_ROW_BITS
    global_totals = (
        (col(f"_before_{name}") + local_totals[name]).alias(name) for name in value_cols
    )
    return indexed_df.join(broadcast(offsets_df), "_range").select(
        *df.columns, *global_totals
    )
