"""DuckDB reference queries that compute expected silver results from the input tables for tests.

Silver rows omit `silver_loaded_utc`, which differs from run to run.
"""

from collections.abc import Mapping

from farehouse.bronze.duckdb_sql import RAW_TRIPS_UNION, cells, column_types
from farehouse.silver.schema import KEY_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA

KEY = ", ".join(KEY_COLUMNS)
_TRIP_COLUMNS_SQL = ", ".join(TRIP_COLUMNS)
_SOURCES = [
    (column.name, (column.sources or [column.name])[0], column.data_type.simpleString())
    for column in TRIP_SCHEMA.columns
]

_IS_NUMBER = r"regexp_full_match(trim(@, ' '), '-?[0-9]+(\.[0-9]+)?')"
_IS_TIME = r"regexp_full_match(trim(@, ' '), '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')"
_TYPED_CASTS = {"int": "try_cast(trunc(@::DOUBLE) AS INT)"}
_TEXT_CASTS = {
    "int": f"if({_IS_NUMBER}, try_cast(split_part(trim(@, ' '), '.', 1) AS INT), NULL)",
    "double": f"if({_IS_NUMBER}, try_cast(@ AS DOUBLE), NULL)",
    "timestamp_ntz": f"if({_IS_TIME}, try_cast(trim(@, ' ') AS TIMESTAMP), NULL)",
}


def conformed(
    relation: str, extra_columns: str = "", casts: Mapping[str, str] = _TYPED_CASTS
) -> str:
    """Build SQL that renames and casts a raw relation's columns to the silver schema."""
    columns = (
        f"{casts.get(dtype, '@').replace('@', raw)} AS {name}"
        for name, raw, dtype in _SOURCES
    )
    return f"SELECT {', '.join(columns)}, {extra_columns} FROM {relation}"


def _derived_columns_sql(relation: str) -> str:
    return f"""
    SELECT *, date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS trip_duration_minutes,
        if(trip_duration_minutes > 0.5, trip_distance / (trip_duration_minutes / 60), NULL)
            AS speed_mph,
        if(fare_amount > 0, sign(tip_amount) * (
            (20000 * abs(tip_amount * 100)::BIGINT + (fare_amount * 100)::BIGINT)
            // (2 * (fare_amount * 100)::BIGINT)) / 100, 0) AS tip_pct,
        hour(pickup_datetime)::INT AS pickup_hour,
        dayofweek(pickup_datetime)::INT + 1 AS pickup_dayofweek,
        month(pickup_datetime)::INT AS pickup_month,
        (ratecode_id IN (2, 3))::INT AS is_airport_trip,
        md5(concat(pickup_datetime, '|', dropoff_datetime, '|', pu_location_id, '|',
                   do_location_id, '|', fare_amount)) AS row_id
    FROM ({relation})"""


IS_VALID = """(dropoff_datetime > pickup_datetime AND fare_amount > 0 AND trip_distance > 0
    AND passenger_count BETWEEN 1 AND 8)"""
RAW_IS_VALID = IS_VALID.replace("dropoff_", "tpep_dropoff_").replace(
    "pickup_", "tpep_pickup_"
)


def build_silver_sql(
    relation: str, extra_columns: str = "", casts: Mapping[str, str] = _TYPED_CASTS
) -> str:
    """Build SQL that transforms a raw relation into silver rows."""
    return _derived_columns_sql(f"""
    SELECT * REPLACE (if(tip_amount > 0, tip_amount, 0) AS tip_amount,
                      if(total_amount > 0, total_amount, 0) AS total_amount)
    FROM ({conformed(relation, extra_columns, casts)}) WHERE {IS_VALID}""")


def build_latest_updates_sql(updates_relation: str) -> str:
    """Build SQL that selects the latest valid update for each key as a silver row."""
    return f"""
    SELECT * EXCLUDE (delivered_at, update_id)
    FROM ({build_silver_sql(updates_relation, "delivered_at, update_id")})
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY delivered_at DESC, update_id DESC) = 1
    """


CONFORMED_MAIN = conformed("trips_raw", "file_month")
CONFORMED_TRIPS = conformed(f"({RAW_TRIPS_UNION})", "file_month")
CONFORMED_TEXT = conformed("trips_raw_text", casts=_TEXT_CASTS)
SILVER = build_silver_sql("trips_raw")
SILVER_OF_ALL_LAYOUTS = build_silver_sql(f"({RAW_TRIPS_UNION})")
TARGET_YEAR_SILVER = f"SELECT * FROM ({SILVER}) WHERE year(pickup_datetime) = 2023"

MERGED_SILVER = f"""
WITH stored AS ({SILVER}), winners AS ({build_latest_updates_sql("trip_updates")})
SELECT * FROM stored WHERE row_id NOT IN (SELECT row_id FROM winners)
UNION ALL
SELECT winners.* FROM winners LEFT JOIN stored ON stored.row_id = winners.row_id
"""

UNCLEANED_FEATURES = f"""
SELECT pickup_datetime, dropoff_datetime, fare_amount, tip_amount, trip_duration_minutes, speed_mph,
       tip_pct, pickup_hour, pickup_dayofweek, pickup_month,
       year(pickup_datetime)::INT AS pickup_year, is_airport_trip, row_id
FROM ({_derived_columns_sql(CONFORMED_MAIN)})
"""


def _cast_losses_sql(table: str, casts: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{dtype}' THEN {cast} IS NOT NULL" for dtype, cast in casts.items()
    )
    return f"""
    SELECT months.file_month, name AS column_name, row_count, count(column_name) = 0 AS is_absent,
           row_count - count(cell) AS raw_nulls, count(cell) FILTER (NOT kept) AS lost_values,
           count(cell) FILTER (kept AND kind = 'int' AND try_cast(cell AS DOUBLE) % 1 != 0)
               AS cut_values
    FROM (SELECT file_month, count(*) AS row_count, unnest({[s[0] for s in _SOURCES]}) AS name
          FROM {table} GROUP BY file_month) months
    LEFT JOIN (
        SELECT *, CASE kind {when_clauses.replace("@", "cell")} ELSE true END AS kept
        FROM ({cells(table)})
        JOIN (VALUES {", ".join(map(str, _SOURCES))}) sources(name, raw, kind) ON raw = column_name
    ) USING (file_month, name) GROUP BY 1, 2, 3"""


CAST_LOSSES = " UNION ALL ".join(
    [
        _cast_losses_sql(table, _TYPED_CASTS)
        for table in ("trips_raw", "trips_raw_old", "trips_raw_new")
    ]
    + [_cast_losses_sql("trips_raw_text", _TEXT_CASTS)]
)

_RULES = {
    "pickup_known": "tpep_pickup_datetime IS NOT NULL",
    "dropoff_known": "tpep_dropoff_datetime IS NOT NULL",
    "fare_positive": "fare_amount > 0",
    "distance_positive": "trip_distance > 0",
    "passengers_known": "passenger_count IS NOT NULL",
    "passengers_in_range": "passenger_count >= 1 AND passenger_count <= 8",
    "dropoff_after_pickup": "tpep_dropoff_datetime > tpep_pickup_datetime",
}
_RULE_FAILURE_EXPRS = ", ".join(
    f"if({condition}, NULL, '{name}')" for name, condition in _RULES.items()
)
RAW_WITH_FAILURES = f"""
SELECT *, list_filter([{_RULE_FAILURE_EXPRS}], lambda name: name IS NOT NULL) AS failures FROM trips_raw
"""

CLEANING_FUNNEL = " UNION ALL ".join(
    f"""
    SELECT {index + 1} AS rule_no, '{name}' AS rule_name, count(*) FILTER (reached) AS rows_in,
           count(*) FILTER (reached AND failed) AS rows_dropped,
           count(*) FILTER (reached AND NOT failed) AS rows_out,
           count(*) FILTER (failed) AS rows_failing,
           count(*) FILTER (failures = ['{name}']) AS rows_failing_only
    FROM (SELECT failures, NOT list_has_any(failures, {list(_RULES)[:index]}) AS reached,
                 list_contains(failures, '{name}') AS failed FROM ({RAW_WITH_FAILURES}))"""
    for index, name in enumerate(_RULES)
)

REJECTS = f"""
SELECT * EXCLUDE (failures), failures[1] AS first_rule,
       array_to_string(failures, ',') AS failed_rules
FROM ({RAW_WITH_FAILURES}) WHERE len(failures) > 0
"""

KEY_COLLISIONS = f"""
SELECT row_id, {KEY}, count(*) AS row_count, count(DISTINCT ({_TRIP_COLUMNS_SQL})) AS variant_count,
       min(tip_amount) AS min_tip, max(tip_amount) AS max_tip,
       if(variant_count = 1, 'repeat', 'conflict') AS kind
FROM ({SILVER}) GROUP BY row_id, {KEY} HAVING row_count > 1
"""

_IS_FIRST_PER_KEY = f"""row_number() OVER (
    PARTITION BY row_id ORDER BY {", ".join(f"{name} NULLS FIRST" for name in TRIP_COLUMNS)}) = 1"""

DEDUPLICATED_SILVER = f"""
SELECT *, count(*) OVER (PARTITION BY row_id) AS row_count FROM ({SILVER})
QUALIFY {_IS_FIRST_PER_KEY}
"""

SILVER_WITH_SOURCE_MONTH = f"""
{build_silver_sql(f"({RAW_TRIPS_UNION})", "file_month")}
UNION ALL {build_silver_sql("trips_raw_text", "file_month", casts=_TEXT_CASTS)}
"""

TOTALS_AFTER_MERGING_MONTHS = f"""
SELECT pickup_month, count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys,
       round(sum(tip_amount), 2) AS tip_sum
FROM ({SILVER_WITH_SOURCE_MONTH}) GROUP BY pickup_month
"""

SUMMARY_AGGREGATES = """count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys,
    round(sum(fare_amount), 2) AS fare_sum, round(sum(tip_amount), 2) AS tip_sum"""

EXPORTED_TOTALS = " UNION ALL ".join(
    f"""SELECT {export_no} AS export_no, pickup_month, {SUMMARY_AGGREGATES}, 28 AS column_count
        FROM ({query}) GROUP BY pickup_month"""
    for export_no, query in enumerate((SILVER, MERGED_SILVER), start=1)
)

MERGE_PREVIEW = f"""
WITH keys AS (
    SELECT coalesce(s.pickup_datetime, w.pickup_datetime) AS pickup, count(s.row_id) AS stored_rows,
           CASE WHEN stored_rows = 0 THEN 'insert' WHEN count(w.row_id) = 0 THEN 'untouched'
                WHEN bool_and(s IS NOT DISTINCT FROM w) THEN 'same' ELSE 'change' END AS action
    FROM ({SILVER}) s FULL JOIN ({build_latest_updates_sql("trip_updates")}) w ON s.row_id = w.row_id
    GROUP BY pickup, coalesce(s.row_id, w.row_id)
)
SELECT year(pickup)::INT AS pickup_year, month(pickup)::INT AS pickup_month, action,
       count(*) AS key_count, sum(stored_rows)::BIGINT AS rows_before,
       if(action = 'insert', key_count, rows_before) AS rows_after
FROM keys GROUP BY 1, 2, 3
"""

DELIVERY_LOG = f"""
WITH valid AS ({build_silver_sql("trip_updates", "delivered_at, update_id")}), winners AS (
    SELECT delivered_at, row_id, count(*) AS copies, arg_max(tip_amount, update_id) AS tip,
           lag(tip) OVER (PARTITION BY row_id ORDER BY delivered_at) AS earlier_tip
    FROM valid GROUP BY delivered_at, row_id
)
SELECT delivered_at, received_rows, coalesce(sum(copies), 0)::BIGINT AS valid_rows,
       count(tip) - count(earlier_tip) AS inserted_rows, count(earlier_tip) AS updated_rows,
       (sum(inserted_rows) OVER so_far)::BIGINT AS table_rows,
       round(coalesce(sum(sum(tip - coalesce(earlier_tip, 0))) OVER so_far, 0), 2) AS tip_sum
FROM (SELECT delivered_at, count(*) AS received_rows FROM trip_updates GROUP BY ALL)
LEFT JOIN winners USING (delivered_at)
GROUP BY delivered_at, received_rows WINDOW so_far AS (ORDER BY delivered_at)
"""

INCREMENTAL_LOAD_LOG = f"""
WITH months AS (
    SELECT file_month, count(*) FILTER ({IS_VALID}) AS trips,
           if(file_month IN (SELECT file_month FROM trips_raw), 1, 2) AS first_run
    FROM ({CONFORMED_TRIPS}) GROUP BY file_month
)
SELECT run_no::INT AS run_no, file_month, if(run_no = first_run, 'loaded', 'skipped') AS action,
       if(run_no = first_run, trips, 0) AS rows_added,
       (sum(trips) OVER (PARTITION BY run_no))::BIGINT AS table_rows
FROM (SELECT *, unnest(generate_series(first_run, 3)) AS run_no FROM months)
"""

PARTITION_TOTALS = f"""
SELECT pickup_month, count(*) AS row_count, count(DISTINCT row_id) AS distinct_keys,
       round(sum(fare_amount), 2) AS fare_sum
FROM ({SILVER}) GROUP BY ALL
"""

_STORED_SILVER = f"SELECT *, 'now' AS silver_loaded_utc FROM ({build_silver_sql('trips_raw', 'file_month')})"
TABLE_DESCRIPTION = f"""
SELECT column_name, data_type, column_name = 'pickup_month' AS is_partition,
       count(*) - count(cell) AS null_count, count(*) AS row_count
FROM ({cells(f"({_STORED_SILVER})")}) JOIN ({column_types(_STORED_SILVER)}) USING (column_name) GROUP BY ALL
"""

TIPS_BY_YEAR = f"""
SELECT pickup_year, count(*) AS trip_count, (sum(count(*)) OVER ())::BIGINT AS total_trips,
       avg(tip) AS tip_mean, stddev_samp(tip) AS tip_stddev, min(tip) AS tip_min,
       max(tip) AS tip_max
FROM (SELECT year(pickup_datetime)::INT AS pickup_year, if(pickup_year = 2023, tip_pct, NULL) AS tip
      FROM ({SILVER})) GROUP BY pickup_year
"""

ROWS_BY_PERIOD = f"""
SELECT pickup_month, year(pickup_datetime)::INT AS pickup_year, count(*) AS rows_sent,
       count(*) AS rows_stored,
       (sum(count(*)) OVER (PARTITION BY pickup_month))::BIGINT AS partition_rows,
       (sum(count(*)) OVER (PARTITION BY pickup_year))::BIGINT AS year_rows, true AS matches
FROM ({SILVER}) GROUP BY 1, 2
"""

EXTREME_TRIPS = f"""
SELECT file_month, measure, (row_number() OVER (
           PARTITION BY file_month, measure ORDER BY measure_value DESC, {KEY}))::INT AS place,
       measure_value, {KEY}
FROM (SELECT *, unnest(['fare', 'distance', 'seconds']) AS measure,
             unnest([fare_amount, trip_distance, round(trip_duration_minutes * 60)])
                 AS measure_value
      FROM ({build_silver_sql("trips_raw", "file_month")}))
QUALIFY place <= 5
"""

HASH_SAMPLES = f"""
SELECT target_rows, row_id, {KEY}
FROM (SELECT *, count(*) OVER () AS total, unnest([500000, 1000]) AS target_rows
      FROM ({TARGET_YEAR_SILVER}))
WHERE ('0x' || row_id[:8])::BIGINT::HUGEINT * total < 4294967296 * target_rows
"""
