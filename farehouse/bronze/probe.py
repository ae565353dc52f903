"""Bronze probe: profile each month and write a single JSON report to the lake."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    collect_list,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    when,
)

from farehouse.bronze import profile
from farehouse.bronze.jobs import layouts_or_empty
from farehouse.lake import Lake
from farehouse.operators.frames import create_report_df
from farehouse.scratch import checkpoint_df
from farehouse.session import run_in_parallel
from farehouse.sources.monthly_folders import FILE_MONTH, MonthlyFiles
from farehouse.sources.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ProbeResult:
    """Summary metrics (one row per month) and the file name of the detailed report."""

    months: DataFrame
    report_name: str


def reports(lake: Lake) -> Storage:
    """Return the storage location for probe reports."""
    return Storage(lake.spark, lake.path("reports"))


def probe_bronze(lake: Lake, months: Sequence[date] | None = None) -> ProbeResult:
    """Profile `months` (default: first through last partition) and write the JSON report.

    Missing, unreadable or empty months are recorded with a reason and do not fail the job.
    """
    probed_at = datetime.now(timezone.utc)
    profiles_df = checkpoint_df(_profile_months(lake, lake.bronze.read(months)))
    report = _build_report(
        lake, probed_at, sorted(profiles_df.collect(), key=lambda row: row[FILE_MONTH])
    )
    report_name = f"bronze_probe_{probed_at:%Y%m%dT%H%M%S_%f}.json"
    reports(lake).write_json(report_name, report)
    log.info("Wrote %s: %s", report_name, report["summary"])
    return ProbeResult(_summarize_profiles(profiles_df), report_name)


def _profile_months(lake: Lake, files: MonthlyFiles) -> DataFrame:
    """Return one row per month with its profile, vendors and schema drift from the first month."""
    layouts = layouts_or_empty(lake, files.whole_months)
    profilers = (profile.full_profile, profile.vendors_by_month)
    profiles_df, vendors_df = run_in_parallel(
        lake.spark, lambda fn: checkpoint_df(fn(layouts)), profilers
    )
    type_map = map_from_arrays("fields.column_name", "fields.data_type")
    drift_df = profile.schema_changes(
        profiles_df.select(FILE_MONTH, type_map.alias("types"))
    )
    changes = sort_array(collect_list(struct(*drift_df.drop(FILE_MONTH).columns)))
    reasons = [(status.month, status.reason) for status in files.statuses]
    return (
        create_report_df(lake.spark, reasons, "file_month date, reason string")
        .join(profiles_df, FILE_MONTH, "left")
        .join(vendors_df, FILE_MONTH, "left")
        .join(
            drift_df.groupBy(FILE_MONTH).agg(changes.alias("changes")),
            FILE_MONTH,
            "left",
        )
    )


def _summarize_profiles(profiles_df: DataFrame) -> DataFrame:
    has_rows = col("row_count") > 0
    null_cells = aggregate(
        "fields.null_count", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return profiles_df.select(
        FILE_MONTH,
        when(has_rows, "ok").otherwise("error").alias("status"),
        "row_count",
        null_cells.alias("null_cells"),
        *profile.NEGATIVE_COUNTS,
        *profile.TIME_RANGE,
        array_join(col("vendors").cast("array<string>"), ",", "null").alias(
            "vendor_ids"
        ),
        when(has_rows, col("changes").isNotNull()).alias("has_drift"),
    )


def _build_report(lake: Lake, probed_at: datetime, profiles: list[Row]) -> dict:
    by_month = {f"{row[FILE_MONTH]:%Y-%m}": row for row in profiles}
    drift = [
        _build_drift_entry(month, row.changes)
        for month, row in by_month.items()
        if row.changes
    ]
    return {
        "probe_utc": probed_at.isoformat(),
        "root": lake.root,
        "months": {month: _build_month_entry(row) for month, row in by_month.items()},
        "schema_drift": drift,
        "summary": {
            "total_rows": sum(row.row_count or 0 for row in profiles),
            "months_ok": [month for month, row in by_month.items() if row.row_count],
            "months_error": [
                month for month, row in by_month.items() if not row.row_count
            ],
            "schema_drift_count": len(drift),
        },
    }


def _build_month_entry(row: Row) -> dict:
    if not row.row_count:
        return {"error": row.reason or "the folder holds no rows"}
    return {
        "row_count": row.row_count,
        "schema": {field.column_name: field.data_type for field in row.fields},
        "null_counts": {field.column_name: field.null_count for field in row.fields},
        "null_shares": {
            field.column_name: field.null_count / row.row_count
            for field in row.fields
            if field.null_count
        },
        "numeric_stats": {
            stats.column_name: _serialize_stats(stats) for stats in row.numbers or []
        },
        **{name: row[name] for name in profile.NEGATIVE_COUNTS},
        "timestamp_range": {name: row[name] for name in profile.TIME_RANGE},
        "distinct_vendor_ids": row.vendors,
    }


def _serialize_stats(stats: Row) -> dict:
    """Convert column stats to a dict. Infinity and NaN are invalid JSON, so they become strings."""
    return {
        name: value if value is None or math.isfinite(value) else str(value)
        for name, value in stats.asDict().items()
        if name != "column_name"
    }


def _build_drift_entry(month: str, changes: list[Row]) -> dict:
    entry = {"month": month, "added": {}, "removed": {}, "retyped": {}}
    for change in changes:
        entry["baseline_month"] = f"{change.baseline_month:%Y-%m}"
        types = {"baseline_type": change.baseline_type, "month_type": change.month_type}
        entry[change.change_kind][change.column_name] = types
    return entry
