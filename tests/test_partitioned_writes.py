"""Tests that partitioned trip writes avoid a sort, even without the library's session config."""

import re
from importlib import import_module

import pytest

from farehouse.session import SETTINGS
from tests.event_log import measured_shuffles

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
PARTITION_SORT_PATTERN = (
    r"WriteFiles\s+\+- (?:\*\(\d+\) )?Sort \[(year|pickup_month|month_start|arrival)#"
)


def get_plans_with_default_config(spark, job, data_dir, event_log_dir):
    spark.conf.unset(MAX_CONCURRENT_WRITERS_KEY)
    try:
        with measured_shuffles(spark, event_log_dir) as metrics:
            job(spark, data_dir)
        assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY, None) is None
    finally:
        spark.conf.set(MAX_CONCURRENT_WRITERS_KEY, SETTINGS[MAX_CONCURRENT_WRITERS_KEY])
    plans = "\n".join(metrics.plans)
    assert "WriteFiles" in plans
    return plans


@pytest.mark.parametrize(
    ("layer", "name"),
    [
        ("gold", "gold_refresh_after_merge"),
        ("streaming", "stream_hourly_stats"),
        ("gold", "gold_monthly_stats"),
    ],
)
def test_writes_do_not_sort_or_shuffle_by_partition_column(
    spark, data_dir, tmp_path, layer, name
):
    job = getattr(import_module(f"farehouse.{layer}.queries"), name)
    plans = get_plans_with_default_config(spark, job, data_dir, tmp_path)
    assert re.findall(PARTITION_SORT_PATTERN, plans) == []
    assert re.findall(r"hashpartitioning\(month_start#", plans) == []
