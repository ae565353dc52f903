"""Streaming trip validation: quarantine rejected rows and keep running counts by outcome."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit
from pyspark.sql.streaming import StreamingQuery

from farehouse.lake import Lake
from farehouse.silver.quarantine import get_rejected_rows
from farehouse.silver.schema import TRIP_SCHEMA
from farehouse.silver.transform import CLEANING_RULES
from farehouse.sources.merging import increment_aggregates
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.table import Table
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, Batch, Feed

_KEYS = [FILE_MONTH, "outcome"]


def outcome_counts_table(lake: Lake) -> Table:
    """Return the table of ingested row counts per file month and validation outcome."""
    return lake.table("gold/outcome_counts")


def arrival_quarantine_table(lake: Lake) -> Table:
    """Return the streaming quarantine table, separate from the one the batch job overwrites."""
    return lake.table("silver/arrival_quarantine", FILE_MONTH)


def start_validation(lake: Lake, feed: Feed) -> StreamingQuery:
    """Quarantine rejected rows and count all rows by outcome (first failed rule, or valid)."""
    quarantine_table = arrival_quarantine_table(lake)
    counts_table = outcome_counts_table(lake)
    raw_trips = feed.read(lake.spark, TRIP_FILE_SCHEMA)
    quarantine_table.create_if_absent(get_rejected_rows(raw_trips).schema)
    counts_table.create_if_absent(_count_outcomes(raw_trips).schema)

    def process_batch(batch: Batch) -> None:
        if batch.is_new_to(quarantine_table):
            quarantine_table.append(get_rejected_rows(batch.rows), notes=batch.receipt)
        if batch.is_new_to(counts_table):
            increment_aggregates(
                counts_table, _count_outcomes(batch.rows), _KEYS, batch.receipt
            )
        batch.compact_if_due(quarantine_table)

    return feed.start(raw_trips, process_batch)


def validation_report(lake: Lake) -> DataFrame:
    """Return the running outcome counts alongside the actual quarantine row counts."""
    rejected = (
        arrival_quarantine_table(lake).read().withColumnRenamed("first_rule", "outcome")
    )
    quarantine_counts = rejected.groupBy(*_KEYS).agg(
        count("*").alias("quarantined_rows")
    )
    return (
        outcome_counts_table(lake)
        .read()
        .join(quarantine_counts, _KEYS, "full")
        .fillna(0)
    )


def _count_outcomes(raw_trips: DataFrame) -> DataFrame:
    outcome = coalesce(CLEANING_RULES.first_failure(), lit("valid")).alias("outcome")
    conformed = TRIP_SCHEMA.conform(raw_trips, keep=[FILE_MONTH])
    return conformed.groupBy(FILE_MONTH, outcome).agg(count("*").alias("row_count"))
