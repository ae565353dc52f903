"""Entry points that run the gold jobs, marts and dashboard feeds on a source data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, make_date

from farehouse.functions.times import timestamp_ntz_literal
from farehouse.gold import dashboards, drilldown, jobs, sketches
from farehouse.gold.marts import HOURLY, LOCATION, MONTHLY, MONTHLY_ALL_YEARS, Mart
from farehouse.gold.speeds import trimmed_speeds
from farehouse.lake import Lake
from farehouse.operators.frames import union_with_label
from farehouse.silver.merge import merge_updates
from farehouse.silver.queries import lake_with_silver, silver_trips
from farehouse.silver.transform import valid_trips
from farehouse.sources.datasets import read_dataset
from farehouse.sources.monthly_folders import FILE_MONTH


def create_lake_with_marts(
    spark: SparkSession, data_dir: str, marts: Sequence[Mart]
) -> Lake:
    """Create a scratch lake with marts built from the main raw table, without writing silver."""
    lake = Lake.scratch(spark)
    jobs.write_marts(lake, silver_trips(spark, data_dir), marts)
    return lake


def gold_hourly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares, tips, durations and speeds by pickup hour and weekday."""
    return HOURLY.build(silver_trips(spark, data_dir))


def gold_location_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares, tips, durations and airport trip rate by pickup zone."""
    return LOCATION.build(silver_trips(spark, data_dir))


def gold_monthly_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue and averages by pickup month for all years, exposing invalid timestamps."""
    return MONTHLY_ALL_YEARS.build(silver_trips(spark, data_dir))


def gold_monthly_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly mart from the silver table, excluding invalid years, and read it back."""
    lake = lake_with_silver(spark, data_dir)
    jobs.build_monthly(lake)
    return MONTHLY.table(lake).read()


def gold_marts_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold job on the silver table and return the union of all three marts."""
    lake = lake_with_silver(spark, data_dir)
    jobs.build_gold(lake)
    marts = {"hourly": HOURLY, "location": LOCATION, "monthly": MONTHLY_ALL_YEARS}
    mart_dfs = {
        label: mart.table(lake)
        .read()
        .withColumnRenamed(mart.count_column, "trip_count")
        for label, mart in marts.items()
    }
    union_df = union_with_label("mart", mart_dfs)
    key_cols = ["mart", *(key for mart in marts.values() for key in mart.keys)]
    return union_df.select(
        *key_cols, *(name for name in union_df.columns if name not in key_cols)
    )


def gold_refresh_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest batch into an up-to-date lake and refresh only the affected months."""
    lake = lake_with_silver(spark, data_dir)
    updates_df = read_dataset(spark, data_dir, "trip_updates")
    is_latest = col("delivered_at") == timestamp_ntz_literal(
        updates_df.agg(F.max("delivered_at")).first()[0]
    )
    merge_updates(lake.silver, updates_df.filter(~is_latest))
    jobs.build_monthly(lake)
    refreshed_months = jobs.merge_and_refresh(lake, updates_df.filter(is_latest))
    month = make_date("pickup_year", "pickup_month", lit(1))
    return (
        MONTHLY.table(lake).read().withColumn("refreshed", month.isin(refreshed_months))
    )


def warehouse_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the marts, then republish over the existing tables, validating each load."""
    lake = create_lake_with_marts(spark, data_dir, jobs.PUBLISHED_MARTS)
    jobs.publish(lake)
    return jobs.publish(lake)


def gold_multi_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by month, district and payment type, with all subtotals."""
    zones_df = read_dataset(spark, data_dir, "trip_zones")
    return drilldown.subtotals(silver_trips(spark, data_dir), zones_df)


def gold_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, fare, tip percentage and median duration per route."""
    return drilldown.route_stats(silver_trips(spark, data_dir))


def dashboard_fare_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fare-by-hour chart data: trip-weighted average fares and a column per weekday."""
    return dashboards.fare_by_hour(gold_hourly_stats(spark, data_dir))


def dashboard_zone_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips-by-location chart data: named pickup zones ranked by trip count."""
    zones_df = read_dataset(spark, data_dir, "trip_zones")
    return dashboards.zone_ranking(gold_location_stats(spark, data_dir), zones_df)


def dashboard_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly trend data: month-over-month and year-to-date revenue."""
    return dashboards.monthly_trend(MONTHLY.build(silver_trips(spark, data_dir)))


def approx_quantiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of fare, distance, duration and tip per month and for the year."""
    return sketches.monthly_quantiles(silver_trips(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per monthly file, then estimate distinct trips and routes from them alone."""
    table = sketches.sketch_table(Lake.scratch(spark))
    raw_df = read_dataset(spark, data_dir, "trips_raw")
    sketches.write_distinct_sketches(table, valid_trips(raw_df, keep=[FILE_MONTH]))
    return sketches.distinct_counts(table.read())


def approx_busy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least one in 500 trips."""
    return drilldown.busy_routes(silver_trips(spark, data_dir))


def speed_outlier_trimming(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average speeds by hour and weekday, before and after iteratively trimming meter outliers."""
    return trimmed_speeds(silver_trips(spark, data_dir))
