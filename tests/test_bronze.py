"""Tests for validation and profiling of monthly bronze files."""

import math
from datetime import datetime
from pathlib import Path

import pytest

from farehouse.bronze import profile
from farehouse.bronze.probe import probe_bronze, reports
from farehouse.sources.monthly_folders import folder_name
from tests.compare import assert_same_rows
from tests.rows import (
    APRIL,
    FEBRUARY,
    JANUARY,
    MARCH,
    make_dataframe,
    write_parquet_file,
)

PICKUP = datetime(2023, 1, 2, 3, 4, 5)


@pytest.fixture
def drifting(lake):
    """Return a lake with a January baseline, no February, March schema drift and an empty April."""
    schema_prefix = (
        "vendorid bigint, fare_amount double, airport_fee double, tpep_pickup_datetime"
    )
    data_by_month = {
        JANUARY: (
            f"{schema_prefix} timestamp_ntz",
            [
                (2, -1.0, 1.25, PICKUP),
                (None, 3.0, None, None),
                (10, math.nan, 1.25, None),
            ],
        ),
        MARCH: (
            "vendorid int, fare_amount double, Airport_fee double",
            [(1, math.inf, 2.0)],
        ),
        APRIL: ("vendorid bigint", []),
    }
    for month, (schema, rows) in data_by_month.items():
        write_parquet_file(
            Path(lake.bronze.root, folder_name(month), "trips.parquet"), schema, rows
        )
    return lake


def test_probe_report_includes_all_months_and_schema_drift(drifting):
    probe = probe_bronze(drifting)
    assert_same_rows(
        probe.months.select(
            "file_month", "status", "null_cells", "vendor_ids", "has_drift"
        ),
        [
            (JANUARY, "ok", 4, "null,2,10", False),
            (FEBRUARY, "error", None, None, None),
            (MARCH, "ok", 0, "1", True),
            (APRIL, "error", None, None, None),
        ],
    )
    report = reports(drifting).read_json(probe.report_name)
    assert report["summary"] == {
        "total_rows": 4,
        "months_ok": ["2023-01", "2023-03"],
        "months_error": ["2023-02", "2023-04"],
        "schema_drift_count": 1,
    }
    january = report["months"]["2023-01"]
    assert january["negative_fare_count"] == 1
    assert january["timestamp_range"]["min_pickup"] == str(PICKUP)
    assert january["null_counts"]["tpep_pickup_datetime"] == 2
    assert january["numeric_stats"] == {
        "fare_amount": {
            "value_count": 2,
            "nan_count": 1,
            "min_value": -1.0,
            "max_value": 3.0,
            "mean_value": 1.0,
            "stddev_value": 2.8284,
        }
    }
    assert "no folder" in report["months"]["2023-02"]["error"]
    (drift,) = report["schema_drift"]
    assert list(drift["added"]) == ["Airport_fee"]
    assert list(drift["removed"]) == ["airport_fee", "tpep_pickup_datetime"]
    assert drift["retyped"] == {
        "vendorid": {"baseline_type": "bigint", "month_type": "int"}
    }


def test_probe_writes_report_when_all_months_are_missing(lake):
    probe = probe_bronze(lake, [JANUARY])
    assert reports(lake).read_json(probe.report_name)["summary"]["months_error"] == [
        "2023-01"
    ]


def test_schema_drift_uses_first_month_as_baseline(spark):
    dfs = [
        make_dataframe(spark, "b int, file_month date", [(1, FEBRUARY), (1, MARCH)]),
        make_dataframe(spark, "a int, b int, file_month date", [(1, 1, JANUARY)]),
        make_dataframe(spark, "b int, a int, file_month date", [(1, 1, APRIL)]),
    ]
    assert_same_rows(
        profile.drift_from_first_month(dfs),
        [(month, JANUARY, "a", "removed", "int", None) for month in (FEBRUARY, MARCH)],
    )


def test_probe_aggregates_mixed_schema_files_within_month(lake):
    month_dir = Path(lake.bronze.root, folder_name(JANUARY))
    write_parquet_file(
        month_dir / "a.parquet", "vendorid int, fare_amount double", [(1, -1.0)]
    )
    write_parquet_file(
        month_dir / "b.parquet",
        "VendorID bigint, fare_amount int",
        [(2, -2), (None, 3)],
    )
    months_df = probe_bronze(lake).months.select(
        "row_count", "negative_fare_count", "vendor_ids"
    )
    assert_same_rows(months_df, [(3, 2, "null,1,2")])
