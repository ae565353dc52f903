"""DuckDB reference queries over the source tables, used by tests to verify bronze results."""

from farehouse.bronze.schema import CODE_COLUMNS, KEY_NUMERIC_COLUMNS, WIDE_SCHEMA
from farehouse.sources.datasets import TYPED_TRIP_TABLES

RAW_TRIPS_UNION = " UNION ALL BY NAME ".join(
    f"SELECT * FROM {table}" for table in TYPED_TRIP_TABLES
)


def column_types(relation: str) -> str:
    """Build SQL that lists the columns of a table or query with their Spark type names."""
    return f"""
    SELECT column_name, CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
           WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE {relation})"""


def cells(relation: str) -> str:
    """Build SQL that unpivots all columns except `file_month` into one string value per row."""
    return f"""
    SELECT file_month::DATE AS file_month, column_name, cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {relation})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (file_month))))"""


_MONTHLY_COLUMN_STATS = " UNION ALL ".join(
    f"""SELECT file_month, column_name, data_type, count(*) AS row_count,
               count(*) - count(cell) AS null_count
        FROM ({cells(table)}) JOIN ({column_types(table)}) USING (column_name) GROUP BY ALL"""
    for table in TYPED_TRIP_TABLES
)

WIDE_UNION = (
    f"SELECT {', '.join(WIDE_SCHEMA.names)}, file_month FROM ({RAW_TRIPS_UNION})"
)

LANDED_MONTHS = f"""
SELECT file_month, strftime(file_month, 'year=%Y/month=%m') AS folder, count(*) AS row_count,
       column_count, round(sum(fare_amount), 2) AS fare_sum
FROM ({RAW_TRIPS_UNION})
JOIN (SELECT file_month, count(*)::INT AS column_count FROM ({_MONTHLY_COLUMN_STATS}) GROUP BY ALL)
USING (file_month) GROUP BY ALL
"""

WIDE_VALIDATION = f"""
WITH wide AS ({WIDE_UNION})
SELECT column_name, list_position({WIDE_SCHEMA.names}, column_name)::INT AS ordinal, data_type,
       count(*) - count(cell) AS null_count, count(*) AS row_count,
       (SELECT min(tpep_pickup_datetime) FROM wide) AS min_pickup,
       (SELECT max(tpep_pickup_datetime) FROM wide) AS max_pickup
FROM ({cells("wide")}) JOIN ({column_types(WIDE_UNION)}) USING (column_name)
GROUP BY column_name, data_type
"""

NULL_PROFILE = f"""
SELECT *, null_count / row_count AS null_share, null_count > 0 AS has_nulls FROM ({_MONTHLY_COLUMN_STATS})
"""

NUMERIC_PROFILE = f"""
SELECT file_month, column_name, count(number) AS value_count,
       count(cell) - count(number) AS nan_count,
       round(min(number), 4) AS min_value, round(max(number), 4) AS max_value,
       round(avg(number), 4) AS mean_value, round(stddev_samp(number), 4) AS stddev_value
FROM (
    SELECT *, nullif(try_cast(cell AS DOUBLE), 'NaN'::DOUBLE) AS number
    FROM ({" UNION ALL ".join(map(cells, TYPED_TRIP_TABLES))})
    WHERE column_name IN {KEY_NUMERIC_COLUMNS}
) GROUP BY ALL
"""

SCHEMA_DRIFT = f"""
WITH found AS ({_MONTHLY_COLUMN_STATS}), expected AS (
    SELECT months.file_month, column_name, data_type
    FROM (SELECT DISTINCT file_month FROM found) months
    JOIN found ON found.file_month = (SELECT min(file_month) FROM found)
)
SELECT file_month, (SELECT min(file_month) FROM found) AS baseline_month, column_name,
       CASE WHEN expected.data_type IS NULL THEN 'added' WHEN found.data_type IS NULL THEN 'removed'
            ELSE 'retyped' END AS change_kind,
       expected.data_type AS baseline_type, found.data_type AS month_type
FROM found FULL JOIN expected USING (file_month, column_name)
WHERE found.data_type IS DISTINCT FROM expected.data_type
"""

PROBE_SUMMARY = f"""
WITH months AS (
    SELECT file_month, count(*) AS row_count,
           count(*) FILTER (fare_amount < 0) AS negative_fare_count,
           count(*) FILTER (trip_distance < 0) AS negative_distance_count,
           min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
           min(tpep_dropoff_datetime) AS min_dropoff, max(tpep_dropoff_datetime) AS max_dropoff
    FROM ({RAW_TRIPS_UNION}) GROUP BY ALL
), vendors AS (
    SELECT file_month,
           string_agg(coalesce(vendorid::VARCHAR, 'null'), ',' ORDER BY vendorid NULLS FIRST) AS ids
    FROM (SELECT DISTINCT file_month, vendorid FROM ({RAW_TRIPS_UNION})) GROUP BY ALL
), blanks AS (
    SELECT file_month, sum(null_count)::BIGINT AS null_cells FROM ({_MONTHLY_COLUMN_STATS}) GROUP BY ALL
), calendar AS (
    SELECT unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE
           AS file_month FROM months
)
SELECT file_month, if(row_count IS NULL, 'error', 'ok') AS status, row_count, null_cells,
       negative_fare_count, negative_distance_count, min_pickup, max_pickup, min_dropoff,
       max_dropoff, ids AS vendor_ids,
       if(row_count > 0, file_month IN (SELECT file_month FROM ({SCHEMA_DRIFT})), NULL) AS has_drift
FROM calendar LEFT JOIN months USING (file_month) LEFT JOIN vendors USING (file_month)
LEFT JOIN blanks USING (file_month)
"""

CODE_FREQUENCIES = f"""
SELECT file_month, column_name, cell AS code_value, count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY file_month, column_name) AS month_share,
       file_month = min(file_month) OVER (PARTITION BY column_name, cell) AS is_new
FROM ({cells("trips_raw")}) WHERE column_name IN {CODE_COLUMNS}
GROUP BY file_month, column_name, cell
"""
