"""Queries that run the streaming jobs by replaying source tables, with a restart halfway."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, trunc, xxhash64
from farehouse.gold.marts import HOURLY, LOCATION
from farehouse.gold.queries import create_lake_with_marts
from farehouse.lake import Lake
from farehouse.operators.frames import union_all, union_with_label
from farehouse.silver.queries import lake_with_silver
from farehouse.silver.schema import SILVER_COLUMNS
from farehouse.sources.datasets import TEXT_TRIP_TABLE, read_dataset, read_datasets
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.streaming import aggregates, cutoff, validation
from farehouse.streaming.feed import Feed
from farehouse.streaming.replay import replay
from farehouse.tips.queries import load_active_model


def _quarterly_batch_key(date_col: Column | str = FILE_MONTH) -> Column:
    """Return a batch key that replays trip files chronologically, one quarter at a time."""
    return trunc(date_col, "quarter")


def _out_of_order_batch_key() -> Column:
    """Return a batch key that hashes corrections into three batches, ignoring time order."""
    return pmod(xxhash64("update_id"), lit(3))


def stream_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw trips and return the resulting hourly mart."""
    lake = Lake.scratch(spark)
    raw_trips = read_dataset(spark, data_dir, "trips_raw")
    replay(
        raw_trips,
        _quarterly_batch_key(),
        lambda feed: aggregates.start_hourly_mart(lake, feed),
    )
    return HOURLY.table(lake).read()


def stream_district_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip counts and fares per district in one-hour windows sliding every 30 minutes."""
    lake = Lake.scratch(spark)
    raw_trips, zones = read_datasets(spark, data_dir, "trips_raw", "trip_zones")
    replay(
        raw_trips,
        _quarterly_batch_key(),
        lambda feed: aggregates.start_district_windows(lake, feed, zones),
    )
    return aggregates.district_windows(lake)


def stream_quality_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed and quarantined row counts per file month and validation outcome."""
    lake = Lake.scratch(spark)
    raw_trips = read_dataset(spark, data_dir, "trips_raw")
    replay(
        raw_trips,
        _quarterly_batch_key(),
        lambda feed: validation.start_validation(lake, feed),
    )
    return validation.validation_report(lake)


def stream_late_trip_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals that close after the allowed lateness, alongside late-trip totals."""
    lake = Lake.scratch(spark)
    raw_trips = read_dataset(spark, data_dir, "trips_raw")
    replay(
        raw_trips,
        _quarterly_batch_key(),
        lambda feed: cutoff.start_daily_totals(lake, feed),
    )
    return cutoff.daily_totals_report(lake)
