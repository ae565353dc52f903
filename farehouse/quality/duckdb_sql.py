"""DuckDB reference queries that compute expected audit results from the input tables for tests."""

from farehouse.quality.feeds import CHARGE_COLUMNS
from farehouse.silver.duckdb_sql import (
    CONFORMED_MAIN,
    IS_VALID,
    KEY,
    RAW_IS_VALID,
    SILVER,
    TARGET_YEAR_SILVER,
    build_latest_updates_sql,
)
from farehouse.silver.schema import VALUE_COLUMNS

LAYER_RECONCILIATION = " UNION ALL ".join(
    f"""SELECT '{layer}' AS layer, count(*) AS trips,
               if({has_fares}, coalesce(sum((fare_amount * 100)::BIGINT), 0), NULL)::BIGINT
                   AS fare_cents,
               if({is_checked}, count(*), NULL) AS expected_trips
        FROM ({CONFORMED_MAIN}) WHERE {condition}"""
    for layer, condition, has_fares, is_checked in (
        ("bronze", "true", True, False),
        ("rejected", f"{IS_VALID} IS NOT TRUE", True, False),
        ("silver", IS_VALID, True, True),
        ("bad_years", f"{IS_VALID} AND year(pickup_datetime) < 2020", True, False),
        ("gold_hourly", IS_VALID, False, True),
        ("gold_location", IS_VALID, False, True),
        ("gold_monthly", f"{IS_VALID} AND year(pickup_datetime) >= 2020", True, True),
    )
)

TIMELINESS_BY_FILE = f"""
SELECT file_month,
       CASE WHEN pickup_datetime IS NULL THEN 'no_pickup'
            WHEN year(pickup_datetime) < 2020 THEN 'corrupt_year'
            WHEN pickup_datetime < file_month THEN 'late'
            WHEN pickup_datetime::DATE > last_day(file_month) THEN 'future'
            ELSE 'on_time' END AS timing,
       count(*) AS row_count, count(*) FILTER ({IS_VALID}) AS valid_count,
       min(date_diff('month', pickup_datetime, file_month))::INT AS min_months_late,
       max(date_diff('month', pickup_datetime, file_month))::INT AS max_months_late
FROM ({CONFORMED_MAIN}) GROUP BY ALL
"""

VENDOR_SCORECARD = f"""
WITH cards AS (
    SELECT file_month, vendorid AS vendor_id, count(*) AS row_count,
           count(*) FILTER ({RAW_IS_VALID}) AS valid_count,
           count(*) - count(passenger_count) AS missing_passengers,
           count(*) FILTER (fare_amount < 0) AS negative_fares,
           count(*) - count(DISTINCT whole_row) AS surplus_copies,
           valid_count / row_count AS valid_rate
    FROM trips_raw whole_row GROUP BY 1, 2
)
SELECT c.*, p.valid_rate AS previous_valid_rate FROM cards c LEFT JOIN cards p
  ON p.vendor_id IS NOT DISTINCT FROM c.vendor_id AND p.file_month = c.file_month - INTERVAL 1 MONTH
"""

TOTAL_DISCREPANCIES = f"""
SELECT file_month, vendorid AS vendor_id, count(*) AS row_count,
       count(*) - count(gap) AS no_total_rows, count(*) FILTER (gap = 0) AS balanced_rows,
       count(*) FILTER (gap > 0) AS over_rows, count(*) FILTER (gap < 0) AS under_rows,
       coalesce(sum(gap), 0)::BIGINT AS net_gap_cents, coalesce(max(abs(gap)), 0) AS max_gap_cents
FROM (SELECT *, (100 * (total_amount - list_sum([0, {", ".join(CHARGE_COLUMNS)}])))::BIGINT AS gap
      FROM trips_raw) GROUP BY ALL
"""

REVERSALS = f"""
WITH reversed AS (
    SELECT {KEY}, count(*) AS reversal_rows
    FROM (SELECT * REPLACE (-fare_amount AS fare_amount) FROM ({CONFORMED_MAIN}))
    WHERE fare_amount > 0 AND pickup_datetime IS NOT NULL AND dropoff_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT reversed.*, coalesce(trips, 0) AS counterpart_rows,
       least(reversal_rows, counterpart_rows) AS cancelled_trips,
       cancelled_trips * fare_amount AS overstated_revenue
FROM reversed LEFT JOIN (SELECT ({KEY}) AS trip, count(*) AS trips FROM ({SILVER}) GROUP BY ALL)
  ON trip IS NOT DISTINCT FROM ({KEY})
"""

ZONE_USAGE = """
WITH counted AS (
    SELECT id, (SELECT count(*) FROM trips_raw WHERE pulocationid IS NOT DISTINCT FROM id) AS ups,
           (SELECT count(*) FROM trips_raw WHERE dolocationid IS NOT DISTINCT FROM id) AS offs
    FROM (SELECT location_id AS id FROM trip_zones
          UNION SELECT pulocationid FROM trips_raw UNION SELECT dolocationid FROM trips_raw)
)
SELECT id AS location_id,
       CASE WHEN id IS NULL THEN 'missing'
            WHEN id NOT IN (SELECT location_id FROM trip_zones) THEN 'unlisted'
            WHEN ups + offs = 0 THEN 'unused' ELSE 'ok' END AS status,
       ups AS pickups, offs AS dropoffs
FROM counted
"""

VOLUME_GAPS = f"""
WITH trips AS (
    SELECT vendor_id::BIGINT AS vendor_id, pickup_datetime::DATE AS pickup_date, row_id
    FROM ({TARGET_YEAR_SILVER}) WHERE vendor_id IS NOT NULL
), days AS (
    SELECT vendor_id, pickup_date, count(row_id) AS trip_count
    FROM (SELECT vendor_id, DATE '2023-01-01' + unnest(range(365))::INT AS pickup_date
          FROM (SELECT DISTINCT vendor_id FROM trips))
    LEFT JOIN trips USING (vendor_id, pickup_date) GROUP BY ALL
)
SELECT d.vendor_id, d.pickup_date, d.trip_count, avg(e.trip_count) AS expected_trips,
       coalesce(d.trip_count < expected_trips / 2, false) AS is_gap
FROM days d LEFT JOIN days e
  ON e.vendor_id = d.vendor_id AND d.pickup_date - e.pickup_date IN (7, 14, 21, 28)
GROUP BY 1, 2, 3
"""

OUTLIERS_BY_ZONE = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (zone ORDER BY v) AS place, count(*) OVER zone AS n
    FROM (SELECT pu_location_id,
                 unnest(['fare_cents', 'distance_hundredths', 'seconds']) AS measure,
                 unnest([fare_amount * 100, trip_distance * 100, trip_duration_minutes * 60])
                     ::BIGINT AS v
          FROM ({SILVER}))
    WINDOW zone AS (PARTITION BY pu_location_id, measure)
), fenced AS (
    SELECT *, max(v) FILTER (place = ceil(n / 4)) OVER zone AS q1,
           max(v) FILTER (place = ceil(3 * n / 4)) OVER zone AS q3
    FROM ranked WINDOW zone AS (PARTITION BY pu_location_id, measure)
)
SELECT pu_location_id, measure, n AS trip_count, q1, q3,
       count(*) FILTER (2 * v < 5 * q1 - 3 * q3) AS low_outliers,
       count(*) FILTER (2 * v > 5 * q3 - 3 * q1) AS high_outliers, max(v) AS max_value
FROM fenced GROUP BY 1, 2, 3, 4, 5
"""

MONTHLY_DRIFT = f"""
WITH observed AS (
    SELECT pickup_month, measure, list(v ORDER BY v) AS sorted, count(*) AS n, avg(v) AS mean_value
    FROM (SELECT pickup_month, unnest(['fare', 'distance', 'seconds', 'tip_pct']) AS measure,
                 unnest([fare_amount, trip_distance, round(trip_duration_minutes * 60), tip_pct])
                     AS v
          FROM ({TARGET_YEAR_SILVER})) GROUP BY ALL
), edges AS (
    SELECT measure, unnest([sorted[ceil(k * n / 10)::BIGINT] FOR k IN range(1, 10)]) AS high
    FROM observed WHERE pickup_month = 1
    UNION SELECT measure, 'inf'::DOUBLE FROM observed WHERE pickup_month = 1
), bins AS (
    SELECT *, lag(high, 1, '-inf'::DOUBLE) OVER (PARTITION BY measure ORDER BY high) AS low,
           count(*) OVER (PARTITION BY measure) AS bin_count FROM edges
), shares AS (
    SELECT pickup_month, measure, high,
           (len([v FOR v IN sorted IF v > low AND v <= high]) + 0.5) / (n + 0.5 * bin_count) AS p
    FROM observed JOIN bins USING (measure)
), indexes AS (
    SELECT s.pickup_month, measure, sum((s.p - j.p) * ln(s.p / j.p)) AS psi
    FROM shares s JOIN shares j USING (measure, high) WHERE j.pickup_month = 1 GROUP BY ALL
)
SELECT pickup_month, measure, n AS trip_count, mean_value, psi
FROM observed LEFT JOIN indexes USING (pickup_month, measure)
"""

CORRUPT_YEAR_IMPACT = f"""
SELECT if(grouping(pickup_hour) = 0, 'hourly', 'location') AS mart, pickup_hour, pickup_dayofweek,
       pu_location_id, count(*) AS trips_all, count(*) FILTER (kept) AS trips_kept,
       avg(fare_amount) AS avg_fare_all, avg(fare_amount) FILTER (kept) AS avg_fare_kept,
       avg(tip_pct) AS avg_tip_pct_all, avg(tip_pct) FILTER (kept) AS avg_tip_pct_kept
FROM (SELECT *, year(pickup_datetime) >= 2020 AS kept FROM ({SILVER}))
GROUP BY GROUPING SETS ((pickup_hour, pickup_dayofweek), (pu_location_id)) HAVING NOT bool_and(kept)
"""

CLAMPED_AMOUNTS = f"""
SELECT file_month, column_name, count(*) AS valid_trips, count(*) - count(amount) AS null_rows,
       count(*) FILTER (amount < 0) AS negative_rows,
       round(sum(if(amount < 0, -amount, 0)), 2) AS amount_added
FROM (SELECT file_month, unnest(['tip_amount', 'total_amount']) AS column_name,
             unnest([tip_amount, total_amount]) AS amount
      FROM trips_raw WHERE {RAW_IS_VALID}) GROUP BY ALL
"""

_OLD_AND_NEW_VALUES = ", ".join(
    f"{{column_name: '{name}', was: s.{name}::VARCHAR, becomes: w.{name}::VARCHAR}}"
    for name in VALUE_COLUMNS
)
OVERWRITTEN_VALUES = f"""
SELECT column_name, count(*) AS matched_rows,
       count(*) FILTER (was IS DISTINCT FROM becomes) AS changed_rows,
       count(becomes) FILTER (was IS NULL) AS filled_rows,
       count(was) FILTER (becomes IS NULL) AS cleared_rows
FROM (SELECT unnest([{_OLD_AND_NEW_VALUES}], recursive := true)
      FROM ({SILVER}) s JOIN ({build_latest_updates_sql("trip_updates")}) w USING (row_id)) GROUP BY ALL
"""
