"""DuckDB reference queries that compute the expected run reports from the input tables for tests."""

from farehouse.bronze.duckdb_sql import RAW_TRIPS_UNION
from farehouse.gold.duckdb_sql import hourly_mart, location_mart, monthly_mart
from farehouse.silver.duckdb_sql import MERGED_SILVER, SILVER, SILVER_OF_ALL_LAYOUTS
from farehouse.tips.duckdb_sql import feature_matrix, metrics_table, scored


def _stage_counts(raw_sql: str, silver_sql: str) -> str:
    def row_count_sql(*queries: str) -> str:
        return " + ".join(f"(SELECT count(*) FROM ({query}))" for query in queries)

    from_silver = "FROM silver"
    marts = hourly_mart(from_silver), location_mart(from_silver)
    counts = {
        "bronze_probe": row_count_sql(raw_sql),
        "silver": row_count_sql(from_silver),
        "gold": row_count_sql(*marts, monthly_mart(from_silver)),
        "gold_monthly": row_count_sql(monthly_mart(from_silver, 2020)),
        "publish": row_count_sql(*marts, monthly_mart(from_silver, 2020)),
        "score": row_count_sql(f"{from_silver} WHERE year(pickup_datetime) = 2023"),
    }
    return f"WITH silver AS MATERIALIZED ({silver_sql}) " + " UNION ALL ".join(
        f"SELECT {stage_no} AS stage_no, '{stage}' AS stage, {count} AS row_count"
        for stage_no, (stage, count) in enumerate(counts.items(), start=1)
    )


_METRICS = metrics_table(
    scored(feature_matrix(SILVER_OF_ALL_LAYOUTS, SILVER_OF_ALL_LAYOUTS))
)

# Only valid while the trip count is below the scoring stage's sampling threshold.
UNSAMPLED_RUN_REPORT = f"""
WITH metrics AS MATERIALIZED ({_METRICS})
SELECT stage_no, stage, 'ok' AS status, row_count,
       (SELECT value::BIGINT FROM metrics WHERE metric = 'scored_rows' AND stage = 'score')
           AS scored_rows,
       (SELECT value FROM metrics WHERE metric = 'RMSE' AND stage = 'score') AS rmse
FROM ({_stage_counts(RAW_TRIPS_UNION, SILVER_OF_ALL_LAYOUTS)})
"""

INTERRUPTED_RUN_REPORT = f"""
SELECT run_no, stage_no, stage,
       CASE WHEN stage_no < 4 THEN ['ok', 'skipped'][run_no]
            WHEN run_no = 2 THEN 'ok' WHEN stage_no = 4 THEN 'failed' ELSE 'blocked' END AS status,
       CASE status WHEN 'ok' THEN 1 WHEN 'failed' THEN 2 ELSE 0 END AS attempts,
       if(status IN ('ok', 'skipped'), row_count, NULL) AS row_count
FROM (SELECT *, unnest([1, 2]) AS run_no FROM ({_stage_counts("FROM trips_raw", SILVER)}))
"""

INTERRUPTED_MERGE_PHASES = " UNION ALL ".join(
    f"""SELECT unnest({phases}) AS phase, pickup_month, count(*) AS row_count,
               count(DISTINCT row_id) AS distinct_keys, round(sum(tip_amount), 2) AS tip_sum
        FROM ({table}) GROUP BY pickup_month"""
    for phases, table in (
        (["before", "stopped"], SILVER),
        (["resumed", "repeated"], MERGED_SILVER),
    )
)
