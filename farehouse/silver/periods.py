"""Filter trips by pickup time.

The filters are range predicates on the pickup timestamp, which are pushed down to the Parquet
scan; a predicate on its extracted year would not be.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farehouse.functions.times import (
    month_range,
    month_start,
    next_month,
    timestamp_ntz_literal,
)


def with_calendar_columns(trips_df: DataFrame) -> DataFrame:
    """Add the `pickup_year` and `pickup_month` columns if they are missing."""
    extractors = {"pickup_year": F.year, "pickup_month": F.month}
    missing = [name for name in extractors if name not in trips_df.columns]
    return trips_df.withColumns(
        {name: extractors[name]("pickup_datetime") for name in missing}
    )


def picked_up_since(year: int) -> Column:
    """Return a predicate for pickups in `year` or later."""
    return col("pickup_datetime") >= timestamp_ntz_literal(date(year, 1, 1))


def picked_up_in(year: int) -> Column:
    """Return a predicate for pickups in `year`."""
    return picked_up_since(year) & ~picked_up_since(year + 1)


def picked_up_between(start: date, end: date) -> Column:
    """Return a partition-pruning predicate for silver rows picked up in [`start`, `end`)."""
    pickup = col("pickup_datetime")
    in_range = (pickup >= timestamp_ntz_literal(start)) & (
        pickup < timestamp_ntz_literal(end)
    )
    return in_range & _month_partition_filter(
        [month for month in month_range(start, end) if month < end]
    )


def picked_up_during(months: Sequence[date]) -> Column:
    """Return a predicate for silver rows picked up in `months`, each given by its first day."""
    if not months:
        return lit(False)
    in_range = picked_up_between(min(months), next_month(max(months)))
    return (
        in_range
        & _month_partition_filter(months)
        & month_start("pickup_datetime").isin(*months)
    )


def _month_partition_filter(months: Sequence[date]) -> Column:
    month_numbers = sorted({month.month for month in months})
    return (
        lit(True)
        if len(month_numbers) == 12
        else col("pickup_month").isin(month_numbers)
    )
