"""Build, refresh and publish the mart tables."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from farehouse.defaults import FIRST_PLAUSIBLE_YEAR
from farehouse.errors import require_equal
from farehouse.functions.numbers import sum_or_zero
from farehouse.functions.times import month_start
from farehouse.gold.marts import (
    HOURLY,
    LOCATION,
    MONTHLY,
    MONTHLY_ALL_YEARS,
    Mart,
    build_marts_single_scan,
)
from farehouse.gold.totals import build_marts_incrementally
from farehouse.lake import Lake
from farehouse.operators.frames import create_report_df
from farehouse.session import run_in_parallel
from farehouse.silver.merge import merge_updates
from farehouse.silver.periods import picked_up_during
from farehouse.silver.transform import valid_trips
from farehouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

ALL_YEARS_MARTS = (HOURLY, LOCATION, MONTHLY_ALL_YEARS)
PUBLISHED_MARTS = (HOURLY, LOCATION, MONTHLY)


class MartSize(NamedTuple):
    """A mart's row count and the number of silver rows aggregated into it."""

    rows: int
    trips: int


def build_gold(
    lake: Lake, marts: Sequence[Mart] = ALL_YEARS_MARTS
) -> dict[str, MartSize]:
    """Overwrite the marts from a single scan of the silver table and return their sizes."""
    return write_marts(lake, lake.silver.read(), marts)


def write_marts(
    lake: Lake, silver_df: DataFrame, marts: Sequence[Mart]
) -> dict[str, MartSize]:
    """Overwrite the marts from a single scan of `silver_df` and return their sizes."""
    return _write_built_marts(lake, marts, build_marts_single_scan(silver_df, marts))


def update_gold(
    lake: Lake, marts: Sequence[Mart] = ALL_YEARS_MARTS
) -> dict[str, MartSize]:
    """Like `build_gold`, but read only the silver partitions that changed since the last run."""
    return _write_built_marts(lake, marts, build_marts_incrementally(lake, marts))


def build_monthly(lake: Lake, first_year: int = FIRST_PLAUSIBLE_YEAR) -> MartSize:
    """Overwrite the monthly mart, excluding invalid years before `first_year`; return its size."""
    mart = replace(MONTHLY, first_year=first_year)
    return _write_mart(lake, mart, mart.build(lake.silver.read()))


def refresh_months(lake: Lake, months: Sequence[date], mart: Mart = MONTHLY) -> None:
    """Recompute only the given months of the monthly mart from their silver partitions."""
    table = mart.table(lake)
    mart_df = mart.build(lake.silver.read().filter(picked_up_during(months)))
    table.append(
        mart_df, replacing=table.parts_of((month.year, month.month) for month in months)
    )


def merge_and_refresh(
    lake: Lake, updates_df: DataFrame, mart: Mart = MONTHLY
) -> list[date]:
    """Merge a batch of updates into silver, then refresh and return the affected months.

    The months are derived from the batch rather than from the rows the merge changed, so retrying
    a run that failed between the two steps still brings the mart up to date.
    """
    merge_updates(lake.silver, updates_df)
    months_df = (
        mart.covered(valid_trips(updates_df))
        .select(month_start("pickup_datetime"))
        .distinct()
    )
    affected_months = sorted(month for (month,) in months_df.collect())
    refresh_months(lake, affected_months, mart)
    return affected_months


def publish(
    lake: Lake,
    warehouse: Warehouse | None = None,
    marts: Sequence[Mart] = PUBLISHED_MARTS,
) -> DataFrame:
    """Overwrite each mart's warehouse table, read it back and fail if row or trip counts differ."""
    target = warehouse or lake.warehouse

    def publish_mart(mart: Mart) -> tuple:
        source_df = mart.table(lake).read()
        expected = _compute_mart_size(mart, source_df)
        target.replace(mart.name, source_df.hint("rebalance"))
        published_df = target.read(lake.spark, mart.name)
        actual = _compute_mart_size(mart, published_df)
        require_equal(f"The published table {mart.name}", actual, expected)
        return (
            mart.name,
            expected.rows,
            actual.rows,
            len(published_df.columns),
            actual.trips,
        )

    return create_report_df(
        lake.spark,
        run_in_parallel(lake.spark, publish_mart, marts),
        "table_name string, source_rows bigint, published_rows bigint, "
        "column_count int, trips bigint",
    )


def _write_built_marts(
    lake: Lake, marts: Sequence[Mart], mart_dfs: Sequence[DataFrame]
) -> dict[str, MartSize]:
    pairs = zip(marts, mart_dfs, strict=True)
    sizes = run_in_parallel(lake.spark, lambda pair: _write_mart(lake, *pair), pairs)
    return {mart.name: size for mart, size in zip(marts, sizes, strict=True)}


def _write_mart(lake: Lake, mart: Mart, df: DataFrame) -> MartSize:
    table = mart.table(lake)
    sorted_df = df.hint("rebalance", *mart.partition_by).sortWithinPartitions(
        mart.order
    )
    table.overwrite(sorted_df, rebalance=False)
    size = _compute_mart_size(mart, table.read())
    log.info(
        "%s holds %d rows, made from %d silver rows.", mart.name, size.rows, size.trips
    )
    return size


def _compute_mart_size(mart: Mart, df: DataFrame) -> MartSize:
    return MartSize(*df.agg(count("*"), sum_or_zero(mart.count_column)).first())
