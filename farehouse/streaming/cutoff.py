"""Daily totals that close after an allowed lateness, with a side table for late-arriving trips.

The cutoff advances with the file month, never with meter timestamps. Spark's built-in watermark
tracks the maximum event time, so one pickup dated years ahead would close every day; it also drops
late rows silently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, greatest, lit
from pyspark.sql.streaming import StreamingQuery

from farehouse.functions.numbers import to_hundredths
from farehouse.lake import Lake
from farehouse.silver.transform import valid_trips
from farehouse.sources.merging import increment_aggregates
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.table import Table
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, Batch, Feed

ALLOWED_LATENESS_DAYS = 31

# Commit metadata key on the daily totals table that stores the earliest open date.
_OPEN_FROM_KEY = "open_from"


def daily_totals_table(lake: Lake) -> Table:
    """Return the table of trip counts and fare cents per pickup date. Closed days are immutable."""
    return lake.table("gold/daily_totals")


def late_trips_table(lake: Lake) -> Table:
    """Return the table of valid trips that arrived after their pickup date was closed."""
    return lake.table("silver/late_trips", FILE_MONTH)


def start_daily_totals(
    lake: Lake, feed: Feed, lateness_days: int = ALLOWED_LATENESS_DAYS
) -> StreamingQuery:
    """Aggregate valid trips by day, close old days, and route late trips to the side table.

    Each monthly file closes all days more than `lateness_days` before that month. A future-dated
    pickup only opens its own day. As long as months arrive in order, the result is independent of
    micro-batch boundaries.
    """
    totals_table = daily_totals_table(lake)
    late_table = late_trips_table(lake)
    trips = valid_trips(feed.read(lake.spark, TRIP_FILE_SCHEMA), keep=[FILE_MONTH])
    totals_table.create_if_absent(_aggregate_by_day(trips).schema)
    late_table.create_if_absent(trips.schema)

    def process_batch(batch: Batch) -> None:
        # Totals are committed last, so a retried batch sees the same cutoff as the first attempt.
        if not batch.is_new_to(totals_table):
            return
        previous_cutoff = _get_cutoff_date(totals_table)
        cutoff = greatest(previous_cutoff, date_sub(FILE_MONTH, lateness_days))
        is_late = (_pickup_date() < cutoff).eqNullSafe(True)
        if batch.is_new_to(late_table):
            late_table.append(batch.rows.filter(is_late), notes=batch.receipt)
        new_cutoff = batch.rows.agg(coalesce(F.max(cutoff), previous_cutoff)).first()[0]
        notes = {**batch.receipt, _OPEN_FROM_KEY: new_cutoff}
        increment_aggregates(
            totals_table,
            _aggregate_by_day(batch.rows.filter(~is_late)),
            ["pickup_date"],
            notes,
        )
        batch.compact_if_due(late_table)

    return feed.start(trips, process_batch)


def daily_totals_report(lake: Lake) -> DataFrame:
    """Return each day's totals, its closed status, and the totals of excluded late trips."""
    totals_table = daily_totals_table(lake)
    late_totals = _aggregate_by_day(late_trips_table(lake).read()).toDF(
        "pickup_date", "late_trips", "late_cents"
    )
    daily_totals = (
        totals_table.read().join(late_totals, "pickup_date", "full").fillna(0)
    )
    return daily_totals.select(
        "pickup_date",
        (col("pickup_date") < _get_cutoff_date(totals_table))
        .eqNullSafe(True)
        .alias("is_closed"),
        "trip_count",
        (col("fare_cents") / 100).alias("fare_sum"),
        "late_trips",
        (col("late_cents") / 100).alias("late_fare_sum"),
    )


def _get_cutoff_date(totals_table: Table) -> Column:
    return lit(totals_table.current().notes.get(_OPEN_FROM_KEY)).cast("date")


def _pickup_date() -> Column:
    return col("pickup_datetime").cast("date")


def _aggregate_by_day(trips: DataFrame) -> DataFrame:
    return trips.groupBy(_pickup_date().alias("pickup_date")).agg(
        count("*").alias("trip_count"),
        F.sum(to_hundredths("fare_amount")).alias("fare_cents"),
    )
