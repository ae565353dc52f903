"""DuckDB reference queries over the source tables, used by tests to verify streaming results."""

from farehouse.silver.duckdb_sql import (
    KEY,
    RAW_WITH_FAILURES,
    SUMMARY_AGGREGATES,
    SILVER,
    SILVER_WITH_SOURCE_MONTH,
    build_silver_sql,
)
from farehouse.tips.duckdb_sql import feature_matrix, scored

UNIQUE_TRIPS = f"""
SELECT row_id, {KEY} FROM ({SILVER}) UNION SELECT row_id, {KEY} FROM ({build_silver_sql("trip_updates")})
"""

TOTALS_BY_INGESTION_PHASE = f"""
SELECT unnest(['streamed', 'backfilled', 'resumed'][
           CASE WHEN file_month IN (SELECT file_month FROM trips_raw_text) THEN 3
                WHEN file_month IN (SELECT file_month FROM trips_raw) THEN 2 ELSE 1 END:
       ]) AS phase, *
FROM (SELECT file_month, {SUMMARY_AGGREGATES} FROM ({SILVER_WITH_SOURCE_MONTH}) GROUP BY file_month)
"""

DISTRICT_WINDOWS = f"""
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, district, count(*) AS trip_count,
       round(sum(fare_amount), 2) AS fare_sum
FROM (SELECT *, time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(unnest([0, 30]))
                 AS window_start
      FROM ({SILVER}) WHERE year(pickup_datetime) >= 2020)
LEFT JOIN trip_zones ON location_id = pu_location_id GROUP BY ALL
"""

OUTCOME_COUNTS = f"""
SELECT file_month, coalesce(failures[1], 'valid') AS outcome, count(*) AS row_count,
       count(failures[1]) AS quarantined_rows
FROM ({RAW_WITH_FAILURES}) GROUP BY ALL
"""

_DISTINCT_UPDATES = build_silver_sql(
    "(SELECT DISTINCT * FROM trip_updates)", "update_id"
)
DELIVERY_SCORES = f"""
SELECT update_id, row_id, tip_pct, prediction
FROM ({scored(feature_matrix(_DISTINCT_UPDATES, SILVER, "update_id"))})
"""

DAILY_TOTALS = f"""
WITH trips AS (
    SELECT *, pickup_datetime::DATE AS pickup_date, pickup_date < file_month - 31 AS late
    FROM ({build_silver_sql("trips_raw", "file_month")})
)
SELECT pickup_date, pickup_date < (SELECT max(file_month) - 31 FROM trips) AS is_closed,
       count(*) FILTER (NOT late) AS trip_count,
       round(sum(if(late, 0, fare_amount)), 2) AS fare_sum, count(*) FILTER (late) AS late_trips,
       round(sum(if(late, fare_amount, 0)), 2) AS late_fare_sum
FROM trips GROUP BY pickup_date
"""
