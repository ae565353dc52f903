"""Sketch-based approximations for aggregates that would otherwise shuffle every trip.

Each scan task builds one sketch per month. Sketches are merged in two stages, first within buckets
of tasks and then across buckets, so that no single task has to merge all the sketches for a month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    spark_partition_id,
)

from farehouse.defaults import TARGET_YEAR
from farehouse.functions.digests import fingerprint
from farehouse.gold.drilldown import ROUTE
from farehouse.lake import Lake
from farehouse.silver.periods import picked_up_in
from farehouse.silver.schema import KEY_COLUMNS
from farehouse.sources.merging import staged
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.table import Table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_MEASURES = {
    "fare": "fare_amount",
    "distance": "trip_distance",
    "minutes": "trip_duration_minutes",
    "tip_pct": "tip_pct",
}

# A KLL sketch of this size takes about 200 KB, with a rank error under 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192

# HyperLogLog with 2^15 registers: at most 32 KB per sketch and a standard error of 0.6%.
_REGISTER_BITS = 15

_NUM_BUCKETS = 256


def _bucket_id() -> Column:
    return spark_partition_id() % _NUM_BUCKETS


def monthly_quantiles(silver_df: DataFrame, year: int = TARGET_YEAR) -> DataFrame:
    """Estimate p50, p90 and p99 of each measure per pickup month; month 0 is the full year."""
    size = _QUANTILE_SKETCH_SIZE
    sketch_aggs = (
        kll_sketch_agg_double(col, size).alias(name) for name, col in _MEASURES.items()
    )
    merge_aggs = [kll_merge_agg_double(name, size).alias(name) for name in _MEASURES]
    quantile_cols = (
        kll_sketch_get_quantile_double("sketch", lit(probability)).alias(name)
        for name, probability in _QUANTILES.items()
    )
    trips_df = silver_df.select("pickup_datetime", "pickup_month", *_MEASURES.values())
    buckets_df = (
        trips_df.filter(picked_up_in(year))
        .groupBy("pickup_month", _bucket_id())
        .agg(*sketch_aggs)
    )
    return (
        buckets_df.rollup("pickup_month")
        .agg(*merge_aggs)
        .unpivot("pickup_month", list(_MEASURES), "measure", "sketch")
        .select(
            coalesce("pickup_month", lit(0)).alias("pickup_month"),
            "measure",
            kll_sketch_get_n_double("sketch").alias("trip_count"),
            *quantile_cols,
        )
    )


def sketch_table(lake: Lake) -> Table:
    """Return the table of distinct-count sketches, with one row per monthly file."""
    return lake.table("gold/distinct_sketches")


def write_distinct_sketches(table: Table, cleaned_df: DataFrame) -> None:
    """Build HLL sketches of trip keys and routes, and upsert one row per `file_month`."""
    trips_df = cleaned_df.select(FILE_MONTH, *KEY_COLUMNS)
    buckets_df = trips_df.groupBy(FILE_MONTH, _bucket_id()).agg(
        count("*").alias("trip_count"),
        hll_sketch_agg(fingerprint(*KEY_COLUMNS), _REGISTER_BITS).alias("key_sketch"),
        hll_sketch_agg(fingerprint(*ROUTE), _REGISTER_BITS).alias("route_sketch"),
    )
    monthly_df = buckets_df.groupBy(FILE_MONTH).agg(
        F.sum("trip_count").alias("trip_count"),
        hll_union_agg("key_sketch").alias("key_sketch"),
        hll_union_agg("route_sketch").alias("route_sketch"),
    )
    with staged(table, monthly_df, FILE_MONTH) as staged_batch:
        staged_batch.merge()


def distinct_counts(
    sketches_df: DataFrame, first: date | None = None, last: date | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct key and route counts within a date range."""
    if first is not None:
        sketches_df = sketches_df.filter(F.col(FILE_MONTH) >= first)
    if last is not None:
        sketches_df = sketches_df.filter(F.col(FILE_MONTH) <= last)
    # An unpartitioned window is safe here because there is only one row per month.
    window = Window.orderBy(FILE_MONTH)
    return sketches_df.select(
        FILE_MONTH,
        "trip_count",
        hll_sketch_estimate("key_sketch").alias("distinct_keys"),
        hll_sketch_estimate("route_sketch").alias("distinct_routes"),
        hll_sketch_estimate(hll_union_agg("key_sketch").over(window)).alias(
            "keys_so_far"
        ),
        hll_sketch_estimate(hll_union_agg("route_sketch").over(window)).alias(
            "routes_so_far"
        ),
    )
