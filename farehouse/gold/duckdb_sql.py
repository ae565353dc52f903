"""DuckDB reference queries that compute expected gold results from the source tables for tests."""

from farehouse.gold.dashboards import WEEKDAYS
from farehouse.silver.duckdb_sql import MERGED_SILVER, SILVER, build_silver_sql


def _mean(column: str, scale: int, digits: int = 4) -> str:
    """Build SQL to average multiples of 1/`scale`, rounding half up in exact integer arithmetic."""
    total = f"sum(({column} * {scale})::HUGEINT)"
    divisor = f"({scale} * count({column}))"
    return (
        f"((2 * {10**digits} * {total} + {divisor}) // (2 * {divisor})) / {10**digits}"
    )


def hourly_mart(silver_sql: str) -> str:
    """Build the hourly mart SQL from a silver subquery."""
    return f"""
    SELECT pickup_hour, pickup_dayofweek, count(*) AS trip_count,
           {_mean("fare_amount", 100)} AS avg_fare, {_mean("tip_pct", 100)} AS avg_tip_pct,
           {_mean("trip_duration_minutes", 60)} AS avg_trip_duration_minutes,
           round(avg(speed_mph), 4) AS avg_speed_mph, {_mean("tip_amount", 100)} AS avg_tip_amount
    FROM ({silver_sql}) GROUP BY ALL"""


def location_mart(silver_sql: str) -> str:
    """Build the location mart SQL from a silver subquery."""
    return f"""
    SELECT pu_location_id, count(*) AS trip_count,
           {_mean("fare_amount", 100)} AS avg_fare, {_mean("tip_pct", 100)} AS avg_tip_pct,
           {_mean("trip_duration_minutes", 60)} AS avg_trip_duration_minutes,
           {_mean("tip_amount", 100)} AS avg_tip_amount,
           {_mean("is_airport_trip", 1)} AS airport_trip_rate
    FROM ({silver_sql}) GROUP BY ALL"""


def monthly_mart(silver_sql: str, first_year: int = 0, fare_digits: int = 4) -> str:
    """Build the monthly mart SQL from a silver subquery."""
    return f"""
    SELECT year(pickup_datetime)::INT AS pickup_year, pickup_month, count(*) AS total_trips,
           round(sum(fare_amount), 2) AS total_revenue, round(sum(tip_amount), 2) AS total_tips,
           {_mean("fare_amount", 100, fare_digits)} AS avg_fare,
           {_mean("tip_pct", 100)} AS avg_tip_pct, round(avg(speed_mph), 4) AS avg_speed_mph,
           {_mean("trip_duration_minutes", 60)} AS avg_trip_duration_minutes
    FROM ({silver_sql}) WHERE pickup_year >= {first_year} GROUP BY ALL"""


HOURLY_STATS = hourly_mart(SILVER)
LOCATION_STATS = location_mart(SILVER)
MONTHLY_STATS_ALL_YEARS = monthly_mart(SILVER)
MONTHLY_STATS = monthly_mart(SILVER, 2020, 2)

STACKED_MARTS = f"""
SELECT mart, pickup_hour, pickup_dayofweek, pu_location_id, pickup_year, pickup_month,
       coalesce(trip_count, total_trips) AS trip_count, avg_fare, avg_tip_pct,
       avg_trip_duration_minutes, avg_speed_mph, avg_tip_amount, airport_trip_rate, total_revenue,
       total_tips
FROM (SELECT 'hourly' AS mart, * FROM ({HOURLY_STATS})
      UNION ALL BY NAME SELECT 'location' AS mart, * FROM ({LOCATION_STATS})
      UNION ALL BY NAME SELECT 'monthly' AS mart, * FROM ({MONTHLY_STATS_ALL_YEARS}))
"""

REFRESHED_MONTHLY_STATS = f"""
SELECT *, make_date(pickup_year, pickup_month, 1) IN (
    SELECT date_trunc('month', pickup_datetime) FROM ({build_silver_sql("trip_updates", "delivered_at")})
    WHERE delivered_at = (SELECT max(delivered_at) FROM trip_updates)) AS refreshed
FROM ({monthly_mart(MERGED_SILVER, 2020, 2)})
"""

PUBLISHED_TABLES = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS table_name, count(*) AS source_rows, count(*) AS published_rows,
               {column_count} AS column_count, coalesce(sum({trips_col}), 0)::BIGINT AS trips
        FROM ({mart_sql})"""
    for table_name, mart_sql, column_count, trips_col in (
        ("gold_hourly_stats", HOURLY_STATS, 8, "trip_count"),
        ("gold_location_stats", LOCATION_STATS, 7, "trip_count"),
        ("gold_monthly_stats", MONTHLY_STATS, 9, "total_trips"),
    )
)

SUBTOTALS = f"""
SELECT grouping(month_start) = 0 AS by_month, grouping(district) = 0 AS by_district,
       grouping(payment_type) = 0 AS by_payment, month_start, district, payment_type,
       count(*) AS trip_count, round(sum(fare_amount), 2) AS total_revenue,
       round(sum(tip_amount), 2) AS total_tips, avg(tip_pct) AS avg_tip_pct
FROM (SELECT *, date_trunc('month', pickup_datetime)::DATE AS month_start FROM ({SILVER}))
LEFT JOIN trip_zones ON location_id = pu_location_id WHERE year(pickup_datetime) >= 2020
GROUP BY CUBE (month_start, district, payment_type) HAVING trip_count > 0
"""

ROUTE_STATS = f"""
WITH routes AS (
    SELECT pu_location_id, do_location_id, count(*) AS trip_count, avg(fare_amount) AS avg_fare,
           avg(tip_pct) AS avg_tip_pct, median(trip_duration_minutes) AS median_minutes
    FROM ({SILVER}) GROUP BY ALL
)
SELECT out.*,
       out.trip_count / sum(out.trip_count) OVER (PARTITION BY out.pu_location_id) AS origin_share,
       coalesce(back.trip_count, 0) AS return_trips
FROM routes out LEFT JOIN routes back
  ON back.pu_location_id IS NOT DISTINCT FROM out.do_location_id
 AND back.do_location_id IS NOT DISTINCT FROM out.pu_location_id
"""

BUSY_ROUTES = f"""
SELECT pu_location_id, do_location_id, count(*) AS estimated_trips,
       (sum(count(*)) OVER ())::BIGINT AS total_trips
FROM ({SILVER}) WHERE pu_location_id IS NOT NULL AND do_location_id IS NOT NULL
GROUP BY 1, 2 QUALIFY estimated_trips * 500 >= total_trips
"""

_WEEKDAY_FARES = ", ".join(
    f"max(avg_fare) FILTER (pickup_dayofweek = {day_number}) AS fare_{day_name}"
    for day_number, day_name in enumerate(WEEKDAYS, start=1)
)
FARE_BY_HOUR = f"""
SELECT pickup_hour, sum(trip_count)::BIGINT AS trip_count,
       sum(avg_fare * trip_count) / sum(trip_count) AS avg_fare, {_WEEKDAY_FARES}
FROM ({HOURLY_STATS}) GROUP BY pickup_hour
"""

ZONE_RANKING = f"""
WITH z AS (SELECT * FROM ({LOCATION_STATS}) LEFT JOIN trip_zones ON location_id = pu_location_id)
SELECT pu_location_id, zone_name, district, trip_count,
       (SELECT 1 + count(*) FROM z o WHERE o.trip_count > z.trip_count)::INT AS overall_rank,
       (SELECT 1 + count(*) FROM z o WHERE o.trip_count > z.trip_count
           AND o.district IS NOT DISTINCT FROM z.district)::INT AS district_rank,
       trip_count / sum(trip_count) OVER () AS trip_share,
       (SELECT sum(o.trip_count) FROM z o WHERE o.trip_count >= z.trip_count)
           / sum(trip_count) OVER () AS cumulative_share
FROM z
"""

MONTHLY_TREND = f"""
WITH m AS (SELECT *, make_date(pickup_year, pickup_month, 1) AS day FROM ({MONTHLY_STATS}))
SELECT m.pickup_year, m.pickup_month, m.total_trips, m.total_revenue,
       p.total_revenue AS previous_revenue, m.total_revenue / p.total_revenue AS revenue_ratio,
       (sum(m.total_trips) OVER so_far)::BIGINT AS year_to_date_trips,
       round(sum(m.total_revenue) OVER so_far, 2) AS year_to_date_revenue
FROM m LEFT JOIN m p ON p.day = m.day - INTERVAL 1 MONTH
WINDOW so_far AS (PARTITION BY m.pickup_year ORDER BY m.pickup_month)
"""

EXACT_DISTINCT_COUNTS = f"""
WITH t AS (SELECT file_month, row_id, (pu_location_id, do_location_id) AS route
           FROM ({build_silver_sql("trips_raw", "file_month")}))
SELECT file_month, count(*) AS trip_count, count(DISTINCT row_id) AS distinct_keys,
       count(DISTINCT route) AS distinct_routes,
       (SELECT count(DISTINCT row_id) FROM t e WHERE e.file_month <= t.file_month) AS keys_so_far,
       (SELECT count(DISTINCT route) FROM t e WHERE e.file_month <= t.file_month) AS routes_so_far
FROM t GROUP BY file_month
"""

_TRIM_PASS_CTES = ", ".join(
    f"""left_{n} AS MATERIALIZED (
        SELECT * FROM left_{n - 1} WINDOW slot AS (PARTITION BY pickup_hour, pickup_dayofweek)
        QUALIFY min(speed) OVER slot = max(speed) OVER slot
             OR abs(speed - avg(speed) OVER slot) <= 3 * stddev_samp(speed) OVER slot)"""
    for n in range(1, 11)
)
_TRIM_PASS_STATS = " UNION ALL ".join(
    f"""SELECT pickup_hour, pickup_dayofweek, count(*) AS n, avg(speed) AS mean, max(speed) AS top
        FROM left_{n} GROUP BY ALL"""
    for n in range(11)
)
TRIMMED_SPEEDS = f"""
WITH left_0 AS MATERIALIZED (
    SELECT pickup_hour, pickup_dayofweek, speed_mph AS speed FROM ({SILVER}) WHERE speed IS NOT NULL
), {_TRIM_PASS_CTES}
SELECT pickup_hour, pickup_dayofweek, max(n) AS trip_count, min(n) AS kept_trips,
       arg_max(mean, n) AS raw_avg_speed, arg_min(mean, n) AS trimmed_avg_speed,
       min(top) AS max_kept_speed, count(DISTINCT n)::INT - 1 AS rounds
FROM ({_TRIM_PASS_STATS}) GROUP BY ALL
"""
