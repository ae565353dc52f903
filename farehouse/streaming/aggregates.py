"""Stateful streaming aggregations backed by Spark's state store.

Meter timestamps are unreliable, so neither stream uses an event-time watermark: a single pickup
dated years ahead would make Spark drop all subsequent valid trips. State size matches the result
size, which grows with the time range and number of districts, not with the number of trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, struct, to_json, window, year
from pyspark.sql.streaming import StreamingQuery

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR
from farehouse.functions.numbers import money_sum
from farehouse.gold.drilldown import with_pickup_zone
from farehouse.gold.marts import HOURLY
from farehouse.lake import Lake
from farehouse.operators.joins import broadcast_if_small
from farehouse.silver.periods import picked_up_since
from farehouse.silver.transform import to_silver, valid_trips
from farehouse.sources.merging import staged
from farehouse.sources.table import Table
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, Batch, Feed


def start_hourly_mart(lake: Lake, feed: Feed) -> StreamingQuery:
    """Start a stream that overwrites the hourly mart (at most 168 rows) on every micro-batch."""
    table = HOURLY.table(lake)
    mart = HOURLY.build(to_silver(feed.read(lake.spark, TRIP_FILE_SCHEMA)))
    table.create_if_absent(mart.schema)
    return feed.start_aggregation(
        mart, lambda batch: table.overwrite(batch.rows), "complete"
    )


def _windows_table(lake: Lake) -> Table:
    return lake.table("gold/district_windows", "window_year")


def district_windows(lake: Lake) -> DataFrame:
    """Read the stored trip counts and fare totals per district and sliding window."""
    return _windows_table(lake).read().drop("window_key", "window_year")


def start_district_windows(
    lake: Lake,
    feed: Feed,
    zones: DataFrame,
    window_duration: str = "60 minutes",
    slide_duration: str = "30 minutes",
    first_year: int = FIRST_PLAUSIBLE_YEAR,
) -> StreamingQuery:
    """Aggregate trips and fares by district and sliding window; late trips update stored rows."""
    table = _windows_table(lake)
    trips = valid_trips(feed.read(lake.spark, TRIP_FILE_SCHEMA)).filter(
        picked_up_since(first_year)
    )
    windows = (
        with_pickup_zone(
            trips, broadcast_if_small(zones.select("location_id", "district"))
        )
        .groupBy(window("pickup_datetime", window_duration, slide_duration), "district")
        .agg(count("*").alias("trip_count"), money_sum("fare_amount").alias("fare_sum"))
        .select(
            col("window.start").alias("window_start"),
            col("window.end").alias("window_end"),
            "district",
            "trip_count",
            "fare_sum",
            # Serialize the merge key as JSON so it is non-null even when the district is null.
            to_json(struct("window.start", "district")).alias("window_key"),
            year("window.start").alias("window_year"),
        )
    )
    table.create_if_absent(windows.schema)

    def upsert_batch(batch: Batch) -> None:
        with staged(table, batch.rows, "window_key", "window_start") as staged_updates:
            staged_updates.merge()

    return feed.start_aggregation(windows, upsert_batch, "update")
