"""DuckDB reference queries over the source tables, giving expected results for the tip tests."""

from farehouse.gold.duckdb_sql import hourly_mart, location_mart
from farehouse.silver.duckdb_sql import SILVER, TARGET_YEAR_SILVER
from farehouse.tips.features import FEATURES, TRIP_FEATURES

_FEATURE_NAMES = list(FEATURES)
_RMSE = "sqrt(avg((prediction - tip_pct) ** 2))"
_MAE = "avg(abs(prediction - tip_pct))"
_R2 = """if(min(tip_pct) < max(tip_pct),
    1 - sum((prediction - tip_pct) ** 2) / (var_pop(tip_pct) * count(*)), NULL)"""


def feature_matrix(trips_sql: str, mart_trips_sql: str, extra_columns: str = "") -> str:
    """Return SQL for the 2023 feature rows of `trips_sql`, with marts from `mart_trips_sql`."""
    return f"""
    SELECT row_id, tip_pct, {", ".join(f"t.{name}::DOUBLE AS {name}" for name in TRIP_FEATURES)},
           h.avg_fare AS g_avg_fare_hour, h.avg_tip_pct AS g_avg_tip_pct_hour,
           h.avg_trip_duration_minutes AS g_avg_duration_hour, h.avg_speed_mph AS g_avg_speed_hour,
           z.avg_fare AS g_avg_fare_loc, z.avg_tip_pct AS g_avg_tip_pct_loc,
           z.avg_trip_duration_minutes AS g_avg_duration_loc,
           z.airport_trip_rate AS g_airport_rate_loc, z.airport_trip_rate AS is_airport_trip, {extra_columns}
    FROM ({trips_sql}) t LEFT JOIN ({hourly_mart(mart_trips_sql)}) h USING (pickup_hour, pickup_dayofweek)
    LEFT JOIN ({location_mart(mart_trips_sql)}) z USING (pu_location_id)
    WHERE year(pickup_datetime) = 2023"""


def _tree_traversal_ctes(features_sql: str, version: int) -> str:
    """Return CTEs that number the rows (`trips`) and find their leaf in each tree (`leaves`)."""
    return f"""
    WITH RECURSIVE trips AS MATERIALIZED (
        SELECT *, row_number() OVER () AS trip, [{", ".join(FEATURES)}] AS vector FROM ({features_sql})
    ), nodes AS (
        SELECT n.*, list_position({_FEATURE_NAMES}, feature_name) AS slot
        FROM tip_model_nodes n LEFT JOIN tip_model_inputs USING (model_version, feature_no)
        WHERE model_version = {version}
    ), walk AS (
        SELECT trip, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no, 0 AS node_no
        FROM trips
        UNION ALL
        SELECT trip, tree_no, if(vector[slot] <= threshold, left_no, right_no)
        FROM walk JOIN nodes USING (tree_no, node_no) JOIN trips USING (trip) WHERE feature_no >= 0
    ), leaves AS (
        SELECT trip, tree_no, tree_weight * leaf_value AS output
        FROM walk JOIN nodes USING (tree_no, node_no) WHERE feature_no = -1
    )"""


def scored(features_sql: str, version: int = 2) -> str:
    """Return SQL that adds a saved model's prediction to the feature rows."""
    return f"""{_tree_traversal_ctes(features_sql, version)}
    SELECT * FROM trips
    JOIN (SELECT trip, sum(output) AS prediction FROM leaves GROUP BY trip) USING (trip)"""


def metrics_table(scores_sql: str) -> str:
    """Return SQL for the metrics table: RMSE, MAE, R2 and the scored row count."""
    return f"""
    SELECT unnest(['RMSE', 'MAE', 'R2', 'scored_rows']) AS metric,
           unnest([{_RMSE}, {_MAE}, {_R2}, count(*)]) AS value FROM ({scores_sql})"""


FEATURE_MATRIX = feature_matrix(SILVER, SILVER)
_SCORED = scored(feature_matrix(SILVER, SILVER, "pickup_month"))
ALL_SCORES = f"SELECT row_id, tip_pct, prediction FROM ({_SCORED})"

# Only valid while the trip count is below the scoring job's sampling threshold.
UNSAMPLED_METRICS = metrics_table(_SCORED)

PRIOR_MONTH_FEATURES = f"""
WITH history AS (
    SELECT *, unnest(range(1, 13)) AS seen_from FROM ({SILVER}) WHERE year(pickup_datetime) >= 2020
), known AS (
    SELECT * REPLACE (seen_from AS pickup_month) FROM history
    WHERE pickup_datetime < make_date(2023, seen_from, 1)
)
SELECT row_id, tip_pct, is_airport_trip, coalesce(h.n, 0) AS hour_trips, h.fare AS g_avg_fare_hour,
       h.tip AS g_avg_tip_pct_hour, coalesce(z.n, 0) AS zone_trips, z.fare AS g_avg_fare_loc,
       z.tip AS g_avg_tip_pct_loc
FROM ({TARGET_YEAR_SILVER})
LEFT JOIN (SELECT pickup_month, pickup_hour, pickup_dayofweek, count(*) AS n,
                  avg(fare_amount) AS fare, avg(tip_pct) AS tip FROM known GROUP BY ALL) h
USING (pickup_month, pickup_hour, pickup_dayofweek)
LEFT JOIN (SELECT pickup_month, pu_location_id, count(*) AS n,
                  avg(fare_amount) AS fare, avg(tip_pct) AS tip FROM known GROUP BY ALL) z
USING (pickup_month, pu_location_id)
"""

MODEL_INPUT_CHECK = f"""
SELECT model_version, feature_no, feature_name, feature_name IN {FEATURES} AS supplied, null_rows,
       bool_and(supplied) OVER (PARTITION BY model_version) AS model_ready
FROM tip_model_inputs LEFT JOIN (
    SELECT unnest({_FEATURE_NAMES}) AS feature_name,
           unnest([{", ".join(f"count(*) - count({name})" for name in FEATURES)}]) AS null_rows
    FROM ({FEATURE_MATRIX})
) USING (feature_name)
"""

ERRORS_BY_SEGMENT = f"""
SELECT dimension, segment, count(*) AS scored_rows, {_RMSE} AS rmse, {_MAE} AS mae,
       avg(prediction - tip_pct) AS bias, {_R2} AS r2
FROM (SELECT tip_pct, prediction,
             unnest(['all', 'pickup_month', 'pickup_hour', 'payment_type', 'pu_location_id'])
                 AS dimension,
             unnest([NULL, pickup_month, pickup_hour, payment_type, pu_location_id])::INT AS segment
      FROM ({_SCORED})) GROUP BY dimension, segment
"""

CALIBRATION = f"""
SELECT (2 * floor(prediction / 2))::INT AS band_start, count(*) AS scored_rows,
       avg(prediction) AS avg_prediction, avg(tip_pct) AS avg_tip_pct,
       avg((tip_pct = 0)::INT) AS zero_tip_share,
       list_sort(list(abs(prediction - tip_pct)))[(9 * count(*) + 9) // 10] AS p90_abs_error
FROM ({_SCORED}) GROUP BY band_start
"""

_WITH_HISTORY = f"""
WITH silver AS MATERIALIZED (
    SELECT *, pu_location_id IS NOT NULL AND date_trunc('month', pickup_datetime) > greatest(
        min(pickup_datetime) OVER (PARTITION BY pickup_hour, pickup_dayofweek),
        min(pickup_datetime) OVER (PARTITION BY pu_location_id)) AS has_history
    FROM ({SILVER}) WHERE year(pickup_datetime) BETWEEN 2020 AND 2023
)"""
_HISTORY_GROUP_KEYS = "pickup_month, has_history"
_ALL_MONTHS_MATRIX = feature_matrix("FROM silver", "FROM silver", _HISTORY_GROUP_KEYS)
_PRIOR_MONTHS_MATRIX = " UNION ALL ".join(
    feature_matrix(
        f"FROM silver WHERE pickup_month = {month}",
        f"FROM silver WHERE pickup_datetime < '2023-{month}-01'",
        _HISTORY_GROUP_KEYS,
    )
    for month in range(1, 13)
)
LEAKAGE = f"""
FROM (SELECT {_HISTORY_GROUP_KEYS}, count(*) AS scored_rows, {_RMSE} AS rmse_usual_marts
      FROM ({scored(_WITH_HISTORY + _ALL_MONTHS_MATRIX)}) GROUP BY ALL)
JOIN (SELECT {_HISTORY_GROUP_KEYS}, {_RMSE} AS rmse_prior_marts
      FROM ({scored(_WITH_HISTORY + _PRIOR_MONTHS_MATRIX)}) GROUP BY ALL)
USING ({_HISTORY_GROUP_KEYS})
"""

# Use the marts as of each month's end, excluding the 25% of row IDs held out for testing.
_POINT_IN_TIME_MATRIX = " UNION ALL ".join(
    feature_matrix(
        f"FROM silver WHERE pickup_month = {month}",
        f"""FROM silver WHERE row_id >= '4'
            AND date_trunc('month', pickup_datetime) BETWEEN '2020-01-01' AND '2023-{month}-01'""",
        "pickup_month",
    )
    for month in range(1, 13)
)
POINT_IN_TIME_ERRORS = f"""
SELECT pickup_month, count(*) AS scored_rows, {_MAE} AS mae
FROM ({scored(f"WITH silver AS MATERIALIZED ({SILVER}) {_POINT_IN_TIME_MATRIX}")}) GROUP BY ALL
"""

_ERRORS_BY_VERSION = " UNION ALL ".join(
    f"""SELECT {version} AS model_version, count(*) AS n, {_RMSE} AS rmse, {_MAE} AS mae,
               {_R2} AS r2 FROM ({scored(FEATURE_MATRIX, version)})"""
    for version in (1, 2, 3)
)
MODEL_COMPARISON = f"""
SELECT v.model_version, if(missing_features IS NULL, 'scored', 'refused') AS status,
       missing_features, coalesce(n, 0) AS scored_rows, rmse, mae, r2,
       rmse IS NOT NULL AND row_number() OVER (ORDER BY rmse, v.model_version DESC) = 1 AS is_best
FROM (SELECT model_version, string_agg(feature_name, ',' ORDER BY feature_no)
                 FILTER (feature_name NOT IN {FEATURES}) AS missing_features
      FROM tip_model_inputs GROUP BY ALL) v
LEFT JOIN ({_ERRORS_BY_VERSION}) e ON e.model_version = v.model_version AND missing_features IS NULL
"""

ERRORS_BY_TREE_COUNT = f"""{_tree_traversal_ctes(FEATURE_MATRIX, 2)}
SELECT tree_count, count(*) AS scored_rows, {_RMSE} AS rmse, {_MAE} AS mae,
       row_number() OVER (ORDER BY rmse, tree_count) = 1 AS is_best
FROM (SELECT trip, (count(*) OVER so_far)::INT AS tree_count, sum(output) OVER so_far AS prediction
      FROM leaves WINDOW so_far AS (PARTITION BY trip ORDER BY tree_no))
JOIN trips USING (trip) GROUP BY tree_count
"""

_ABLATED_COLUMNS = ", ".join(
    f"if(blinded = '{name}', avg({name}) OVER (PARTITION BY blinded), {name}) AS {name}"
    for name in FEATURES
)
_ABLATED_MATRIX = f"""
SELECT blinded, tip_pct, {_ABLATED_COLUMNS}
FROM (SELECT *, unnest({["nothing", *FEATURES]}) AS blinded FROM ({FEATURE_MATRIX}))
"""
FEATURE_IMPORTANCE = f"""
WITH errors AS MATERIALIZED (SELECT blinded, {_RMSE} AS rmse FROM ({scored(_ABLATED_MATRIX)}) GROUP BY ALL)
SELECT feature_name,
       (SELECT count(*) FROM tip_model_nodes n
        WHERE n.model_version = 2 AND n.feature_no = i.feature_no) AS split_count,
       (SELECT rmse FROM errors WHERE blinded = 'nothing') AS base_rmse, rmse AS blinded_rmse
FROM tip_model_inputs i LEFT JOIN errors ON blinded = feature_name WHERE model_version = 2
"""

MART_BASELINES = f"""
WITH trips AS ({TARGET_YEAR_SILVER}), history AS (FROM trips WHERE pickup_month <= 10), guesses AS (
    SELECT tip_pct, (SELECT avg(tip_pct) FROM history) AS overall,
           unnest(['overall', 'hourly', 'location']) AS baseline,
           unnest([(SELECT avg(tip_pct) FROM history), h.mean, z.mean]) AS own
    FROM trips
    LEFT JOIN (SELECT pickup_hour, pickup_dayofweek, avg(tip_pct) AS mean FROM history
               GROUP BY ALL) h USING (pickup_hour, pickup_dayofweek)
    LEFT JOIN (SELECT pu_location_id, avg(tip_pct) AS mean FROM history GROUP BY ALL) z
    USING (pu_location_id) WHERE pickup_month > 10
)
SELECT baseline, count(*) AS scored_rows, count(*) - count(own) AS fallback_rows,
       {_RMSE} AS rmse, {_MAE} AS mae, {_R2} AS r2
FROM (SELECT *, coalesce(own, overall) AS prediction FROM guesses) GROUP BY baseline
"""

_FACTORS = {
    "payment_type": "by_payment",
    "pu_location_id": "by_zone",
    "pickup_hour": "by_hour",
}
_SWEEPS = ", ".join(
    f"""step_{step} AS MATERIALIZED (
        SELECT * REPLACE (
            sum(tip_pct - overall_mean - {" - ".join(e for e in _FACTORS.values() if e != effect)})
                OVER level / (count(*) OVER level + 20) AS {effect})
        FROM step_{step - 1} WINDOW level AS (PARTITION BY {factor}))"""
    for step, (factor, effect) in enumerate(list(_FACTORS.items()) * 10, start=1)
)
ADDITIVE_EFFECTS = f"""
WITH step_0 AS (
    SELECT {", ".join(_FACTORS)}, tip_pct, avg(tip_pct) OVER () AS overall_mean,
           0 AS by_payment, 0 AS by_zone, 0 AS by_hour FROM ({TARGET_YEAR_SILVER})
), {_SWEEPS}
SELECT factor, factor_level, count(*) AS trip_count, max(effect) AS effect, overall_mean
FROM (SELECT unnest({list(_FACTORS)}) AS factor, unnest([{", ".join(_FACTORS)}]) AS factor_level,
             unnest([{", ".join(_FACTORS.values())}]) AS effect, overall_mean FROM step_30)
GROUP BY ALL
"""
