"""Date arithmetic on timezone-naive timestamps."""

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, unix_timestamp, year


def timestamp_ntz_literal(value: date | None) -> Column:
    """Return a timestamp_ntz literal, avoiding the local time zone that `lit` would apply."""
    return lit(value.isoformat() if value else None).cast("timestamp_ntz")


def elapsed_seconds(start_col: str, end_col: str) -> Column:
    """Return whole seconds between two timezone-naive columns, ignoring DST transitions."""
    return unix_timestamp(end_col) - unix_timestamp(start_col)


def month_start(timestamp_col: str) -> Column:
    """Truncate a timestamp column to the first day of the month."""
    return trunc(col(timestamp_col).cast("date"), "month")


def month_index(timestamp_col: str) -> Column:
    """Return an index that increases by one per month, including across year boundaries."""
    return year(timestamp_col) * 12 + F.month(timestamp_col)


def next_month(month: date) -> date:
    """Return the first day of the following month."""
    return date(month.year + month.month // 12, month.month % 12 + 1, 1)


def month_range(start_date: date, end_date: date) -> list[date]:
    """Return the first day of each month, from the start date's through the end date's."""
    months = []
    month = start_date.replace(day=1)
    while month <= end_date:
        months.append(month)
        month = next_month(month)
    return months


def utc_now_iso() -> str:
    """Return the current UTC time as an ISO string. Jobs call this once to timestamp all rows."""
    return (
        datetime.now(timezone.utc)
        .replace(tzinfo=None)
        .isoformat(timespec="microseconds")
    )
