"""Merge deliveries of corrected and late-arriving trips into the silver table.

Updates are raw trip rows with `delivered_at` and `update_id`. Invalid ones are dropped first and
never delete existing rows. The fare is part of the trip key, so a corrected fare inserts a new row.
"""

from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from farehouse.errors import JobError
from farehouse.functions.digests import fingerprint
from farehouse.functions.numbers import to_hundredths, sum_or_zero
from farehouse.operators.frames import create_report_df, union_all
from farehouse.scratch import temporary_copy
from farehouse.session import run_in_parallel
from farehouse.silver.keys import latest_per_key
from farehouse.silver.periods import with_calendar_columns
from farehouse.silver.schema import (
    KEY_COLUMNS,
    SILVER_COLUMNS,
    TRIP_SCHEMA,
    UPDATE_VERSION,
    VALUE_COLUMNS,
)
from farehouse.silver.transform import CLEANING_RULES, finalize_silver, valid_trips
from farehouse.sources.merging import Incoming, share_broadcast_budget, staged
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.table import (
    Check,
    Table,
    aggregate_by_file,
    folder_of,
    is_in_parts,
)

# The merge key, and a column determined by that key which is used to prune the target scan.
MERGE_KEYS = ("row_id", "pickup_datetime")

_DELIVERY_LOG_SCHEMA = (
    "delivered_at timestamp_ntz, received_rows bigint, valid_rows bigint, "
    "inserted_rows bigint, updated_rows bigint, table_rows bigint, tip_sum double"
)


class _Totals(NamedTuple):
    rows: int
    tips: float


def get_lineage_columns(silver: Table) -> list[str]:
    """Return the optional lineage columns present in the table."""
    table_columns = silver.current().schema.names
    return [name for name in (FILE_MONTH, *UPDATE_VERSION) if name in table_columns]


def require_mergeable(silver: Table) -> None:
    """Reject an externally written table whose schema or partitioning could hide key matches."""
    version = silver.current()
    if silver.exists() and (missing := set(SILVER_COLUMNS) - set(version.schema.names)):
        raise JobError(
            f"{silver.path} lacks the columns {sorted(missing)}; import it first."
        )
    if unexpected := set(version.partition_by) - {"pickup_month"}:
        raise JobError(
            f"{silver.path} is partitioned by {sorted(unexpected)}; import it first."
        )


def merge_updates(
    silver: Table,
    updates: DataFrame,
    *,
    track_versions: bool = False,
    loaded_at: str | None = None,
    check: Check | None = None,
) -> None:
    """Upsert the latest valid update of each trip by `row_id`.

    The table is created if it does not exist. With `track_versions` it stores each row's update
    version from then on, so that an older or replayed delivery cannot overwrite a newer one.
    """
    require_mergeable(silver)
    lineage_columns = get_lineage_columns(silver)
    latest_df = finalize_silver(
        latest_per_key(_valid_updates(updates, lineage_columns)), loaded_at
    )
    if not track_versions:
        latest_df = latest_df.select(*SILVER_COLUMNS, *lineage_columns)
    with staged(silver, latest_df, *MERGE_KEYS) as batch:
        _merge(batch, check)


def merge_deliveries(silver: Table, updates: DataFrame) -> DataFrame:
    """Merge deliveries in order, oldest first, and return one log row per delivery.

    Only the merges run sequentially. All deliveries are deduplicated in one job and staged
    partitioned by delivery, and the totals of all table versions are computed together at the end.
    """
    require_mergeable(silver)
    spark = silver.spark
    lineage_columns = get_lineage_columns(silver)
    label = col("delivered_at").cast("string").alias("label")
    deliveries = sorted(
        TRIP_SCHEMA.conform(updates, keep=["delivered_at"])
        .groupBy("delivered_at")
        .agg(
            label,
            count("*").alias("rows"),
            count_if(CLEANING_RULES.passes()).alias("valid"),
        )
        .collect()
    )
    latest_df = finalize_silver(
        latest_per_key(_valid_updates(updates, lineage_columns), "delivered_at")
    )
    labelled_df = latest_df.select(*SILVER_COLUMNS, *lineage_columns, label).hint(
        "rebalance", "label"
    )

    versions = [silver.current().parts]
    with temporary_copy(labelled_df, "label") as staged_df:
        batch_dfs = (
            staged_df.filter(col("label") == d.label).drop("label") for d in deliveries
        )
        batches = run_in_parallel(
            spark, lambda df: Incoming.measure(silver, df, *MERGE_KEYS), batch_dfs
        )
        for batch in share_broadcast_budget(batches):
            _merge(batch)
            versions.append(silver.current().parts)

    log_rows = []
    totals_pairs = pairwise(_totals_by_version(silver, versions))
    for delivery, batch, (before, after) in zip(
        deliveries, batches, totals_pairs, strict=True
    ):
        inserted = after.rows - before.rows
        updated = batch.row_count - inserted
        log_rows.append(
            (
                delivery.delivered_at,
                delivery.rows,
                delivery.valid,
                inserted,
                updated,
                *after,
            )
        )
    return create_report_df(spark, log_rows, _DELIVERY_LOG_SCHEMA)


def preview_merge(target_df: DataFrame, updates: DataFrame) -> DataFrame:
    """Count per pickup month the keys that a merge would insert, change, rewrite or not touch.

    `target_df` holds cleaned trips or silver rows, and nothing is written. To avoid a join, source
    and target are unioned and aggregated, shuffling only the key and a hash of the value columns.
    The probability that a hash collision hides a change is one in 2^64.
    """
    value_hash = fingerprint(*VALUE_COLUMNS)
    latest_df = latest_per_key(_valid_updates(updates))
    hashed_dfs = (
        target_df.select(*KEY_COLUMNS, value_hash.alias("held")),
        latest_df.select(*KEY_COLUMNS, value_hash.alias("offered")),
    )
    target_count = count("held")
    source_hash = F.max("offered")
    action = (
        when(source_hash.isNull(), "untouched")
        .when(target_count == 0, "insert")
        .when((F.min("held") == source_hash) & (F.max("held") == source_hash), "same")
        .otherwise("change")
    )
    actions_df = (
        union_all(hashed_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(action.alias("action"), target_count.alias("rows"))
    )
    return (
        with_calendar_columns(actions_df)
        .groupBy("pickup_year", "pickup_month", "action")
        .agg(
            count("*").alias("key_count"),
            F.sum("rows").alias("rows_before"),
            F.sum(greatest("rows", lit(1))).alias("rows_after"),
        )
    )


def _valid_updates(
    updates: DataFrame, lineage_columns: Sequence[str] = ()
) -> DataFrame:
    return valid_trips(
        updates, keep=list(dict.fromkeys([*lineage_columns, *UPDATE_VERSION]))
    )


def _merge(batch: Incoming, check: Check | None = None) -> None:
    version_columns = [name for name in UPDATE_VERSION if name in batch.rows.columns]
    batch.merge(version=version_columns, check=check)


def _totals_by_version(
    silver: Table, versions: Sequence[Sequence[str]]
) -> list[_Totals]:
    """Return the totals of each table version, given as its parts. Shared files are read once."""
    folders = sorted({folder_of(part) for parts in versions for part in parts})
    aggregates = count("*"), sum_or_zero(to_hundredths("tip_amount"))
    totals_by_file = (
        aggregate_by_file(silver.located(folders), *aggregates) if folders else {}
    )

    def sum_totals(parts: set[str]) -> _Totals:
        totals = [
            totals_by_file[file] for file in totals_by_file if is_in_parts(file, parts)
        ]
        return _Totals(
            sum(rows for rows, _ in totals), sum(tips for _, tips in totals) / 100
        )

    return [sum_totals(set(parts)) for parts in versions]
