"""Tests for building, refreshing and publishing gold marts, and for approximate aggregates."""

from bisect import bisect_left, bisect_right

import pytest

from farehouse.errors import RowCountMismatchError
from farehouse.gold import dashboards, drilldown, duckdb_sql, jobs, queries, sketches
from farehouse.gold.marts import (
    HOURLY,
    LOCATION,
    MONTHLY,
    MONTHLY_ALL_YEARS,
    build_marts_single_scan,
)
from farehouse.gold.speeds import trimmed_speeds
from farehouse.silver.duckdb_sql import TARGET_YEAR_SILVER
from farehouse.silver.merge import merge_updates
from farehouse.silver.transform import valid_trips
from farehouse.sources.table import Table, parse_partition_values
from farehouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, create_duckdb_connection
from tests.rows import FEBRUARY, JANUARY, MARCH, raw, silver, trip, update, updates


class LossyWarehouse(Warehouse):
    def replace(self, table, df):
        super().replace(table, df.limit(0))


def test_update_gold_reads_only_changed_partitions_and_matches_full_rebuild(
    spark, lake, monkeypatch
):
    def update_and_get_scanned_partitions():
        scanned_parts = []
        original_located = Table.located
        marts = (HOURLY, LOCATION, MONTHLY)
        with monkeypatch.context() as patch:
            patch.setattr(
                Table,
                "located",
                lambda t, parts: scanned_parts.extend(parts)
                or original_located(t, parts),
            )
            jobs.update_gold(lake, marts)
        for mart in marts:
            assert_same_rows(mart.table(lake).read(), mart.build(lake.silver.read()))
        return {parse_partition_values(part)[0] for part in scanned_parts}

    lake.silver.overwrite(silver(spark, trip(), trip("2023-02-01"), trip("2001-03-01")))
    assert update_and_get_scanned_partitions() == {"1", "2", "3"}
    assert update_and_get_scanned_partitions() == set()
    merge_updates(
        lake.silver, updates(spark, update(1, "2023-05-01", trip(tip_amount=5.0)))
    )
    assert update_and_get_scanned_partitions() == {"1"}


def test_averages_ignore_nulls(spark):
    silver_df = silver(
        spark,
        trip(ratecodeid=2, fare_amount=20.0),
        trip(seconds=30, ratecodeid=None),
        trip("2023-01-10 09:00", 30, ratecodeid=None, pulocationid=None),
    )
    assert_same_rows(
        HOURLY.build(silver_df),
        [(8, 3, 2, 15.0, 15.0, 5.25, 12.0, 2.0), (9, 3, 1, 10.0, 20.0, 0.5, None, 2.0)],
    )
    rates_df = LOCATION.build(silver_df).select("pu_location_id", "airport_trip_rate")
    assert_same_rows(rates_df, [(1, 1.0), (None, None)])


def test_single_scan_marts_match_individually_built_marts(spark):
    silver_df = silver(
        spark, trip(), trip("2009-01-10 08:00"), trip("2036-02-01", pulocationid=None)
    )
    marts = [HOURLY, LOCATION, MONTHLY, MONTHLY_ALL_YEARS]
    for mart, mart_df in zip(
        marts, build_marts_single_scan(silver_df, marts), strict=True
    ):
        assert_same_rows(mart_df, mart.build(silver_df))


def test_monthly_job_removes_out_of_range_months(spark, lake):
    lake.silver.overwrite(
        silver(spark, trip("2020-01-01"), trip("2019-12-31 23:59:59"))
    )
    assert jobs.build_gold(lake)[MONTHLY.name] == (2, 2)
    assert jobs.build_monthly(lake) == (1, 1)
    assert_same_rows(MONTHLY.table(lake).read().select(*MONTHLY.keys), [(2020, 1)])


def test_hourly_mart_is_written_sorted_by_weekday_and_hour(spark, lake):
    silver_df = silver(
        spark, *map(trip, ("2023-01-02 01:00", "2023-01-01 09:00", "2023-01-01 03:00"))
    )
    jobs.write_marts(lake, silver_df, [HOURLY])
    assert [row[:2] for row in HOURLY.table(lake).read().collect()] == [
        (3, 1),
        (9, 1),
        (1, 2),
    ]


def test_incremental_refresh_matches_full_rebuild_and_preserves_other_partitions(
    spark, lake
):
    lake.silver.overwrite(silver(spark, trip(), trip("2022-01-10"), trip("2023-02-10")))
    jobs.build_monthly(lake)
    mart_table = MONTHLY.table(lake)
    unaffected_parts = mart_table.parts_of([(2022, 1), (2023, 2)])
    records = (trip(tip_amount=7.0), trip("2023-03-01"), trip("2009-02-01"))
    updates_df = updates(
        spark, *(update(n, "2023-04-01", t) for n, t in enumerate(records))
    )
    assert jobs.merge_and_refresh(lake, updates_df) == [JANUARY, MARCH]
    assert_same_rows(mart_table.read(), MONTHLY.build(lake.silver.read()))
    assert mart_table.parts_of([(2022, 1), (2023, 2)]) == unaffected_parts


def test_publish_copies_marts_and_raises_on_row_count_mismatch(spark, lake, tmp_path):
    jobs.write_marts(
        lake, silver(spark, trip(), trip(pulocationid=None)), jobs.PUBLISHED_MARTS
    )
    jobs.publish(lake)
    for mart in jobs.PUBLISHED_MARTS:
        published_df = lake.warehouse.read(spark, mart.name)
        mart_df = mart.table(lake).read()
        assert published_df.dtypes == mart_df.dtypes
        assert_same_rows(published_df, mart_df)
    with pytest.raises(RowCountMismatchError, match="published table"):
        jobs.publish(lake, LossyWarehouse.in_folder(str(tmp_path / "lossy")))


def test_monthly_trend_compares_only_consecutive_months(spark):
    silver_df = silver(spark, trip("2022-12-05"), trip(), trip(), trip("2023-03-05"))
    assert_same_rows(
        dashboards.monthly_trend(MONTHLY.build(silver_df)),
        [
            (2022, 12, 1, 10.0, None, None, 1, 10.0),
            (2023, 1, 2, 20.0, 10.0, 2.0, 2, 20.0),
            (2023, 3, 1, 10.0, None, None, 3, 30.0),
        ],
    )


def test_route_stats_are_directional_and_use_exact_median(spark):
    outbound_trips = (
        trip(seconds=seconds, dolocationid=None) for seconds in (60, 120, 180, 6000)
    )
    silver_df = silver(
        spark,
        *outbound_trips,
        trip(pulocationid=None, dolocationid=1),
        trip(dolocationid=1),
    )
    assert_same_rows(
        drilldown.route_stats(silver_df).drop("avg_fare", "avg_tip_pct"),
        [
            (1, None, 4, 2.5, 0.8, 1),
            (None, 1, 1, 10.0, 1.0, 4),
            (1, 1, 1, 10.0, 0.2, 1),
        ],
    )


def test_trimmed_speeds_removes_outlier_masked_by_larger_outlier(spark):
    miles = [2.0] * 30 + [20.0, 2000.0]
    silver_df = silver(
        spark, *(trip(trip_distance=m) for m in miles), trip("2023-01-10 09:00")
    )
    assert_same_rows(
        trimmed_speeds(silver_df).drop("pickup_dayofweek"),
        [(8, 32, 30, 390.0, 12.0, 12.0, 2), (9, 1, 1, 12.0, 12.0, 12.0, 0)],
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, either_dir):
    duck = create_duckdb_connection(either_dir)
    duck.execute(
        f"""CREATE TABLE trips AS SELECT pickup_month, fare_amount AS fare, tip_pct,
        trip_distance AS distance, trip_duration_minutes AS minutes FROM ({TARGET_YEAR_SILVER})"""
    )
    estimates = queries.approx_quantiles_by_month(spark, either_dir).collect()
    months = duck.sql("SELECT 0 UNION SELECT pickup_month FROM trips").fetchall()
    groups = [
        (m, name)
        for (m,) in months
        for name in ("fare", "distance", "minutes", "tip_pct")
    ]
    assert_same_rows([row[:2] for row in estimates], groups)
    for month, measure, count, *quantiles in estimates:
        sql = (
            f"SELECT {measure} FROM trips WHERE {month} IN (0, pickup_month) ORDER BY 1"
        )
        values = [value for (value,) in duck.sql(sql).fetchall()]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_approx_distinct_counts_are_within_five_percent(spark, either_dir):
    exact = (
        create_duckdb_connection(either_dir)
        .sql(duckdb_sql.EXACT_DISTINCT_COUNTS)
        .fetchall()
    )
    estimated = queries.approx_distinct_counts(spark, either_dir).collect()
    for actual, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05)


def test_stored_sketches_support_month_range_queries(spark, lake):
    table = sketches.sketch_table(lake)
    initial_trips = [trip(file_month=month) for month in (JANUARY, FEBRUARY, MARCH)]
    reloaded_trips = [trip(file_month=MARCH), trip("2023-03-02", dolocationid=None)]
    for trips in (initial_trips, reloaded_trips):
        sketches.write_distinct_sketches(
            table, valid_trips(raw(spark, *trips), ["file_month"])
        )
    assert_same_rows(
        sketches.distinct_counts(table.read(), first=FEBRUARY),
        [(FEBRUARY, 1, 1, 1, 1, 1), (MARCH, 2, 2, 2, 2, 2)],
    )
