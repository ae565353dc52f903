"""Drill-down marts: subtotals by month, district and payment type, and route statistics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    grouping,
    lit,
    sort_array,
    when,
)

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR
from farehouse.functions.numbers import sum_or_zero
from farehouse.functions.times import month_start
from farehouse.gold import marts
from farehouse.operators.ranking import quantile_position, values_at_positions
from farehouse.scratch import checkpoint_df
from farehouse.silver.periods import picked_up_since
from farehouse.silver.transform import trip_duration_seconds

ROUTE = ("pu_location_id", "do_location_id")


def with_pickup_zone(df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Left join the zone lookup on pickup location; null or unmatched IDs get null zone columns."""
    join_condition = col("pu_location_id") == col("location_id")
    return df.join(zones_df, join_condition, "left").drop("location_id")


def subtotals(
    silver_df: DataFrame, zones_df: DataFrame, first_year: int = FIRST_PLAUSIBLE_YEAR
) -> DataFrame:
    """Aggregate trips, revenue and tips over a cube of month, district and payment type.

    The `by_...` flags distinguish subtotals from groups with a null key. Trips are pre-aggregated,
    so neither the join nor the cube's eight grouping sets process trip-level rows.
    """
    month = month_start("pickup_datetime").alias("month_start")
    trips_df = silver_df.filter(picked_up_since(first_year))
    agg_df = trips_df.groupBy(month, "pu_location_id", "payment_type").agg(
        *marts.totals()
    )
    keys = {
        "by_month": "month_start",
        "by_district": "district",
        "by_payment": "payment_type",
    }
    flags = ((grouping(key) == 0).alias(flag) for flag, key in keys.items())
    cube_df = (
        with_pickup_zone(agg_df, zones_df)
        .cube(*keys.values())
        .agg(*flags, *marts.rollup_totals())
    )
    return cube_df.select(
        *keys,
        *keys.values(),
        marts.TRIPS.alias("trip_count"),
        marts.REVENUE.alias("total_revenue"),
        marts.TIPS.alias("total_tips"),
        marts.MEAN_TIP_PCT.alias("avg_tip_pct"),
    )


def route_stats(silver_df: DataFrame) -> DataFrame:
    """Compute trip count, fare, tip and exact median duration per route, including null zones."""
    routes_df = values_at_positions(
        silver_df.withColumn("seconds", trip_duration_seconds()),
        ROUTE,
        "seconds",
        {
            "lower_middle": quantile_position(1, 2),
            "upper_middle": floor(col("group_size") / 2) + 1,
        },
        sums={
            name: expr(marts.TOTALS[name])
            for name in ("fare_cents", "tip_pct_hundredths")
        },
        resolution=8,
    )
    origin, dest = map(col, ROUTE)
    trip_count = col("trips")
    two_way_count = F.sum(trip_count).over(
        Window.partitionBy(sort_array(array(origin, dest)))
    )
    return_count = when(origin.eqNullSafe(dest), trip_count).otherwise(
        two_way_count - trip_count
    )
    return routes_df.withColumnRenamed("group_size", "trips").select(
        *ROUTE,
        trip_count.alias("trip_count"),
        marts.MEAN_FARE.alias("avg_fare"),
        marts.MEAN_TIP_PCT.alias("avg_tip_pct"),
        ((col("lower_middle") + col("upper_middle")) / 2 / 60).alias("median_minutes"),
        (trip_count / F.sum(trip_count).over(Window.partitionBy(origin))).alias(
            "origin_share"
        ),
        return_count.alias("return_trips"),
    )


def busy_routes(silver_df: DataFrame, one_in_n: int = 500) -> DataFrame:
    """Return routes with at least a 1/`one_in_n` share of trips where both zones are non-null.

    Route cardinality is low enough to count every route within each task, so the estimates are
    exact and cost no more than a sketch would.
    """
    non_null_df = silver_df.dropna(subset=ROUTE)
    routes_df = checkpoint_df(
        non_null_df.groupBy(*ROUTE).agg(count("*").alias("estimated_trips"))
    )
    total_trips = routes_df.agg(sum_or_zero("estimated_trips")).first()[0]
    busy_routes_df = routes_df.filter(col("estimated_trips") * one_in_n >= total_trips)
    return busy_routes_df.withColumn("total_trips", lit(total_trips).cast("bigint"))
