"""Shard rows along a Hilbert curve over several metadata columns, using only DataFrame functions.

Rows with similar values in all the columns are clustered into the same shard, so a filter on any
of them can skip most files. A plain sort would only enable data skipping on its leading column.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    col,
    count,
    get,
    lit,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import ArrayType

from farehouse.functions.names import column_named
from farehouse.llm.hilbert import hilbert_index
from farehouse.llm.ordering import with_running_totals
from farehouse.session import run_in_parallel

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    *,
    bits: int = 8,
    tie_breakers: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add `curve_index`, a zero-based `shard` and `slot`, the consecutive row index in the shard.

    Each dimension may have any sortable atomic type and is binned into at most 2**bits quantile
    buckets, with nulls first. Rows are sorted by curve index, then by `tie_breakers`, and split
    into contiguous ranges whose row counts differ by at most one. A dense grid cell therefore
    spans several tasks and shards. Duplicate rows each get their own slot, and some shards are
    empty if there are fewer rows than shards. Output columns overwrite existing columns of the
    same name; all others, including text of any length, pass unchanged through a single shuffle.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    n_rows = max(docs.count(), 1)
    buckets = run_in_parallel(
        docs.sparkSession,
        lambda name: _quantile_bucket(docs, name, bits, n_rows),
        dimensions,
    )
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in _SHARD_COLUMNS
    ]
    bucketed_df = docs.select(
        struct(*map(column_named, passthrough_cols)).alias("row"),
        struct(*map(column_named, tie_breakers)).alias("ties"),
        array(*buckets).alias("cells"),
    )
    index = hilbert_index([col("cells")[axis] for axis in range(len(buckets))], bits)
    indexed_df = bucketed_df.select("row", "ties", index.alias("curve_index"))
    ranked_df = with_running_totals(indexed_df, ["curve_index", "ties"])
    shard = _integer_divide(col("rank") * n_shards, n_rows)
    slot = col("rank") - _integer_divide(shard * n_rows + n_shards - 1, n_shards)
    shard_cols = "curve_index", shard.cast("int").alias("shard"), slot.alias("slot")
    return ranked_df.select("row.*", *shard_cols)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))


def _quantile_bucket(docs: DataFrame, col_name: str, bits: int, n_rows: int) -> Column:
    """Map each column value to one of 2**bits buckets by its exact mid-rank percentile."""
    value = column_named(col_name)
    counts_df = docs.groupBy(value.alias("value")).agg(count("*").alias("rows"))
    cumulative_df = with_running_totals(counts_df, ["value"], {"rows_up_to": "rows"})
    bucket = _integer_divide(
        (2 * col("rows_up_to") - col("rows")) * 2**bits, 2 * n_rows
    )
    min_value = F.min("value").cast("string").alias("lowest")
    splits = (
        cumulative_df.dropna(subset="value")
        .groupBy(bucket.alias("cell"))
        .agg(min_value)
        .collect()
    )
    splits.sort()
    lower_bounds = lit([row.lowest for row in splits]).cast(
        ArrayType(counts_df.schema["value"].dataType)
    )

    def binary_search_step(position: Column, stride: Column) -> Column:
        candidate = position + stride
        return when(
            try_element_at(lower_bounds, candidate) <= value, candidate
        ).otherwise(position)

    strides = lit([2**bit for bit in reversed(range(bits + 1))])
    return get(
        lit([0, *(row.cell for row in splits)]),
        aggregate(strides, lit(0), binary_search_step),
    )


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's `n_rows` and per-dimension min/max in the `lowest`/`highest` structs."""
    min_values = struct(*(F.min(column_named(name)).alias(name) for name in dimensions))
    max_values = struct(*(F.max(column_named(name)).alias(name) for name in dimensions))
    return sharded_df.groupBy("shard").agg(
        count("*").alias("n_rows"),
        min_values.alias("lowest"),
        max_values.alias("highest"),
    )


def write_shards(sharded_df: DataFrame, dimensions: Sequence[str], path: str) -> None:
    """Write `assign_shards` output to a new path, partitioned by shard, with schema and bounds."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        f"{path}/rows"
    )
    sharded_df.limit(0).write.parquet(f"{path}/schema")
    shard_bounds(sharded_df, dimensions).write.parquet(f"{path}/bounds")


def read_shards(
    spark: SparkSession, path: str, ranges: Mapping[str, tuple[object, object]]
) -> DataFrame:
    """Read the rows within inclusive per-dimension ranges, pruning shards by their bounds."""
    bounds_df = spark.read.parquet(f"{path}/bounds")
    df = spark.read.schema(spark.read.parquet(f"{path}/schema").schema).parquet(
        f"{path}/rows"
    )
    for name, (low, high) in ranges.items():
        bounds_df = bounds_df.filter(
            (col("highest")[name] >= low) & (col("lowest")[name] <= high)
        )
        df = df.filter(column_named(name).between(low, high))
    return df.filter(
        col("shard").isin([row.shard for row in bounds_df.select("shard").collect()])
    )
