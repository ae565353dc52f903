"""Tests for streaming jobs with restarts, batch replays and late or duplicate files."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from farehouse.gold.jobs import write_marts
from farehouse.gold.marts import HOURLY
from farehouse.limits import STATE_PARTITIONS
from farehouse.sources.monthly_folders import folder_name
from farehouse.sources.table import Table
from farehouse.streaming import aggregates, cutoff, validation
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, Feed
from tests.compare import assert_same_rows
from tests.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    ZONE_FILE_SCHEMA,
    make_dataframe,
    silver,
    trip,
    update,
    write_parquet_file,
)

UNDATED_FILE_SCHEMA = TRIP_FILE_SCHEMA.removesuffix(", file_month date")


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "inbox").mkdir()
    return Feed(str(tmp_path / "inbox"), str(tmp_path / "progress"))


@pytest.fixture
def deliver(lake, feed):
    """Stream one file, then replay its micro-batch to simulate recovery from a crash."""

    def process_and_replay(start_query, rows, schema=TRIP_FILE_SCHEMA):
        batch_id = len(list(Path(feed.inbox).iterdir()))
        write_parquet_file(Path(feed.inbox, f"{batch_id}.parquet"), schema, rows)
        start_query(lake, feed).awaitTermination()
        for filename in (str(batch_id), f".{batch_id}.crc"):
            Path(feed.progress, "commits", filename).unlink()
        replay_query = start_query(lake, feed)
        replay_query.awaitTermination()
        assert replay_query.lastProgress["batchId"] == batch_id

    return process_and_replay


def test_feed_supports_string_schema_with_month_from_folder_name(spark, lake, feed):
    column_names = [column.split()[0] for column in UNDATED_FILE_SCHEMA.split(", ")]
    schema = ", ".join(f"{name} string" for name in column_names)
    string_row = {name: str(trip()[name]) for name in column_names}
    write_parquet_file(
        Path(feed.inbox, folder_name(APRIL), "trips.parquet"), schema, [string_row]
    )
    cutoff.start_daily_totals(lake, replace(feed, schema=schema)).awaitTermination()
    assert_same_rows(
        cutoff.daily_totals_report(lake), [(date(2023, 1, 10), True, 0, 0.0, 1, 10.0)]
    )


def test_daily_totals_fail_without_file_month(lake, feed):
    write_parquet_file(Path(feed.inbox, "trips.parquet"), UNDATED_FILE_SCHEMA, [trip()])
    with pytest.raises(StreamingQueryException, match="no monthly folder"):
        cutoff.start_daily_totals(lake, feed).awaitTermination()


def test_hourly_mart_matches_full_rebuild_after_each_batch(spark, lake, deliver):
    ingested_trips = []
    for batch in (
        [trip(), trip(seconds=10)],
        [trip(fare_amount=30.0), trip("2001-01-01")],
    ):
        deliver(aggregates.start_hourly_mart, batch)
        ingested_trips += batch
        assert_same_rows(
            HOURLY.table(lake).read(), HOURLY.build(silver(spark, *ingested_trips))
        )


def test_state_partition_count_is_independent_of_session_setting(
    spark, configure, feed, deliver
):
    configure(STATE_PARTITIONS.setting, 2)
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    deliver(aggregates.start_hourly_mart, [trip()])
    assert len(list(Path(feed.progress).glob("state/0/[0-9]*"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == shuffle_partitions != "2"


def test_late_trip_updates_windows_after_future_timestamp(spark, lake, deliver):
    def start_query(lake, feed):
        return aggregates.start_district_windows(
            lake, feed, make_dataframe(spark, ZONE_FILE_SCHEMA, [])
        )

    deliver(start_query, [trip("2023-01-10 08:00"), trip("2036-01-01")])
    deliver(start_query, [trip("2023-01-10 08:30")])
    windows_df = aggregates.district_windows(lake).filter("year(window_start) = 2023")
    assert_same_rows(
        windows_df.drop("window_end"),
        [
            (datetime(2023, 1, 10, 7, 30), None, 1, 10.0),
            (datetime(2023, 1, 10, 8, 0), None, 2, 20.0),
            (datetime(2023, 1, 10, 8, 30), None, 1, 10.0),
        ],
    )


def test_invalid_rows_are_counted_and_quarantined_once(lake, deliver):
    deliver(
        validation.start_validation, [trip(), trip(fare_amount=None, passenger_count=0)]
    )
    deliver(validation.start_validation, [trip()])
    assert_same_rows(
        validation.validation_report(lake),
        [(JANUARY, "valid", 2, 0), (JANUARY, "fare_positive", 1, 1)],
    )


def test_closed_days_are_immutable_and_future_timestamps_do_not_close_days(
    lake, deliver
):
    future_trip = trip("2036-01-01", file_month=JANUARY)
    deliver(cutoff.start_daily_totals, [trip(), future_trip])
    deliver(cutoff.start_daily_totals, [trip(file_month=FEBRUARY), trip("2023-04-02")])
    deliver(cutoff.start_daily_totals, [trip(), trip(file_month=APRIL)])
    assert_same_rows(
        cutoff.daily_totals_report(lake),
        [
            (date(2023, 1, 10), True, 2, 20.0, 2, 20.0),
            (date(2023, 4, 2), False, 1, 10.0, 0, 0.0),
            (date(2036, 1, 1), False, 1, 10.0, 0, 0.0),
        ],
    )
