"""Builders for small test inputs. All trips, zones and models are synthetic."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from farehouse.silver.transform import to_silver
from farehouse.streaming.feed import TRIP_FILE_SCHEMA, UPDATE_FILE_SCHEMA

JANUARY, FEBRUARY, MARCH, APRIL = (date(2023, month, 1) for month in range(1, 5))

ZONE_FILE_SCHEMA = "location_id bigint, district string, zone_name string"
MODEL_INPUTS_SCHEMA = "model_version int, feature_no int, feature_name string"
MODEL_NODES_SCHEMA = (
    "model_version int, tree_no int, node_no int, feature_no int, threshold double, "
    "left_no int, right_no int, leaf_value double, tree_weight double"
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}


def trip(
    pickup: str = "2023-01-10 08:00", seconds: int = 600, **changes: object
) -> dict:
    """Build a valid raw trip whose `file_month` is its pickup month, then apply column overrides."""
    pickup_time = datetime.fromisoformat(pickup)
    return {
        "vendorid": 1,
        "tpep_pickup_datetime": pickup_time,
        "tpep_dropoff_datetime": pickup_time + timedelta(seconds=seconds),
        "passenger_count": 1,
        "trip_distance": 2.0,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 2,
        "payment_type": 1,
        "fare_amount": 10.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 13.5,
        "congestion_surcharge": 0.0,
        "airport_fee": 0.0,
        "file_month": pickup_time.date().replace(day=1),
    } | changes


def update(update_id: int, delivered_at: str, record: Mapping) -> dict:
    """Build an update record by adding an ID and a delivery timestamp to a raw trip."""
    return {
        "update_id": update_id,
        "delivered_at": datetime.fromisoformat(delivered_at),
        **record,
    }


def make_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from mappings or tuples and a DDL schema such as 'a int, b string'."""
    fields = [field.rsplit(" ", 1) for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name.strip("`"), _ARROW_TYPES[dtype]) for name, dtype in fields]
    )
    records = [
        r if isinstance(r, Mapping) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_parquet_file(path: Path, schema: str, rows: Iterable[Mapping | tuple]) -> str:
    """Write rows to a single Parquet file, as an upstream source would, and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def raw(spark: SparkSession, *trips: Mapping) -> DataFrame:
    """Create a DataFrame of raw trips with the standard trip file schema."""
    return make_dataframe(spark, TRIP_FILE_SCHEMA, trips)


def updates(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Create a DataFrame of trip update records."""
    return make_dataframe(spark, UPDATE_FILE_SCHEMA, records)


def silver(spark: SparkSession, *trips: Mapping) -> DataFrame:
    """Transform raw trips into a silver DataFrame."""
    return to_silver(raw(spark, *trips))


def make_decision_stump(
    version: int,
    tree_no: int,
    feature_no: int,
    threshold: float,
    left_value: float,
    right_value: float,
    weight=1.0,
) -> list[tuple]:
    """Build the node rows for a decision tree with a single split."""
    return [
        (version, tree_no, 0, feature_no, threshold, 1, 2, 0.0, weight),
        (version, tree_no, 1, -1, 0.0, -1, -1, left_value, weight),
        (version, tree_no, 2, -1, 0.0, -1, -1, right_value, weight),
    ]
