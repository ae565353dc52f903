"""Tests for retrying, stopping and resuming pipeline stages."""

from dataclasses import replace

import pytest

from farehouse.lake import Lake
from farehouse.plans.monthly import (
    StageOutcome,
    Stage,
    build_monthly_stages,
    run_stages,
)
from farehouse.silver.merge import merge_updates
from farehouse.sources.storage import Journal
from farehouse.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.rows import raw, trip, update, updates


def stages(calls, failures):
    """Build three stages that record each call; the second fails its first `failures` attempts."""

    def make_stage(name):
        def run(_lake):
            calls.append(name)
            if name == "b" and calls.count("b") <= failures:
                raise OSError("disk full")
            return StageOutcome(row_count=ord(name))

        return Stage(name, run)

    return [make_stage(name) for name in "abc"]


def collect_outcomes(report_df):
    return [(row.status, row.attempts, row.row_count) for row in report_df.collect()]


def test_retry_recovers_from_transient_failure(lake):
    report_df = run_stages(lake, stages([], failures=1))
    assert collect_outcomes(report_df) == [("ok", 1, 97), ("ok", 2, 98), ("ok", 1, 99)]


def test_run_resumes_from_persisted_state(spark, lake):
    calls = []
    failed_report_df = run_stages(lake, stages(calls, failures=2))
    assert collect_outcomes(failed_report_df) == [
        ("ok", 1, 97),
        ("failed", 2, None),
        ("blocked", 0, None),
    ]
    assert failed_report_df.collect()[1].error == "OSError: disk full"
    resumed_report_df = run_stages(
        Lake(spark, lake.root), stages(calls, failures=0), resume=True
    )
    assert collect_outcomes(resumed_report_df) == [
        ("skipped", 0, 97),
        ("ok", 1, 98),
        ("ok", 1, 99),
    ]
    assert calls == list("abbbc")


def test_resume_ignores_earlier_successful_run(lake):
    run_stages(lake, stages([], failures=0))
    run_stages(lake, stages([], failures=2))
    calls = []
    run_stages(lake, stages(calls, failures=0), resume=True)
    assert calls == ["b", "c"]


@pytest.mark.parametrize("change", ["finished", "parameters", "bronze"])
def test_resume_requires_unfinished_run_with_same_inputs(spark, lake, change):
    run_stages(lake, stages([], failures=0 if change == "finished" else 2))
    calls = []
    rerun_stages = stages(calls, failures=0)
    if change == "parameters":
        rerun_stages[2] = replace(rerun_stages[2], parameters={"year": 2024})
    if change == "bronze":
        lake.bronze.land(raw(spark, trip()))
    run_stages(lake, rerun_stages, resume=True)
    assert calls == list("abc")


def test_stage_parameters_depend_on_warehouse_and_year_but_not_password():
    def get_stage_parameters(year=2023, **options):
        warehouse = Warehouse("jdbc", {"dbtable": "{table}", **options})
        return [stage.parameters for stage in build_monthly_stages(warehouse, year)]

    # Dummy password used only in this test.
    assert get_stage_parameters() == get_stage_parameters(password="changed")
    assert (
        get_stage_parameters(year=2024)
        != get_stage_parameters()
        != get_stage_parameters(url="elsewhere")
    )


def test_run_journal_records_skipped_months(spark, lake):
    lake.bronze.land(raw(spark, trip(), trip("2023-03-01")))
    run_stages(lake, build_monthly_stages()[:2])
    _, run_record = Journal(spark, lake.path("runs")).latest()
    assert [stage["skipped_months"] for stage in run_record["stages"].values()] == [
        "2023-02"
    ] * 2


def test_incremental_run_preserves_updates_and_skips_loaded_months(spark, lake):
    probe_and_silver_stages = build_monthly_stages(incremental=True)[:2]
    lake.bronze.land(raw(spark, trip(), trip("2023-02-01")))
    run_stages(lake, probe_and_silver_stages)
    merge_updates(
        lake.silver, updates(spark, update(1, "2023-03-01", trip(tip_amount=5.0)))
    )
    lake.bronze.land(raw(spark, trip("2023-03-01")))
    assert collect_outcomes(run_stages(lake, probe_and_silver_stages)) == [
        ("ok", 1, 2),
        ("ok", 1, 3),
    ]
    assert_same_rows(lake.silver.read().select("tip_amount"), [(5.0,), (2.0,), (2.0,)])
