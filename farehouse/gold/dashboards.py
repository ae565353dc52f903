"""Dashboard feeds.

Feeds read marts instead of trip-level data, so windows run over one row per hour, zone or month.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rank, try_divide, when

from farehouse.gold.drilldown import with_pickup_zone

# Weekday names in `pickup_dayofweek` order.
WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def fare_by_hour(hourly_df: DataFrame) -> DataFrame:
    """Return the trip-weighted average fare per hour, with weekday fares pivoted into columns."""
    fare = col("avg_fare")
    trip_count = col("trip_count")
    weekday_fares = (
        F.max(when(col("pickup_dayofweek") == day_number, fare)).alias(
            f"fare_{day_name}"
        )
        for day_number, day_name in enumerate(WEEKDAYS, start=1)
    )
    return hourly_df.groupBy("pickup_hour").agg(
        F.sum(trip_count).alias("trip_count"),
        (F.sum(fare * trip_count) / F.sum(trip_count)).alias("avg_fare"),
        *weekday_fares,
    )


def zone_ranking(location_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Rank pickup zones by trip count, overall and by district. Ties get equal ranks and shares."""
    trip_count = col("trip_count")
    rank_window = Window.orderBy(trip_count.desc())
    total_trips = F.sum(trip_count).over(Window.partitionBy())
    return with_pickup_zone(location_df, zones_df).select(
        "pu_location_id",
        "zone_name",
        "district",
        trip_count,
        rank().over(rank_window).alias("overall_rank"),
        rank().over(rank_window.partitionBy("district")).alias("district_rank"),
        (trip_count / total_trips).alias("trip_share"),
        (F.sum(trip_count).over(rank_window) / total_trips).alias("cumulative_share"),
    )


def monthly_trend(monthly_df: DataFrame) -> DataFrame:
    """Compare revenue with the previous calendar month and compute year-to-date totals."""
    month_window = Window.orderBy(col("pickup_year") * 12 + col("pickup_month"))
    previous_revenue = F.max("total_revenue").over(month_window.rangeBetween(-1, -1))
    ytd_window = Window.partitionBy("pickup_year").orderBy("pickup_month")
    return monthly_df.select(
        "pickup_year",
        "pickup_month",
        "total_trips",
        "total_revenue",
        previous_revenue.alias("previous_revenue"),
        try_divide("total_revenue", previous_revenue).alias("revenue_ratio"),
        F.sum("total_trips").over(ytd_window).alias("year_to_date_trips"),
        F.round(F.sum("total_revenue").over(ytd_window), 2).alias(
            "year_to_date_revenue"
        ),
    )
