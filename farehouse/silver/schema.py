"""Schema and column groups of the silver table."""

from pyspark.sql.types import DoubleType, IntegerType, StringType, TimestampNTZType

from farehouse.operators.conform import TargetColumn, TargetSchema

# The 19 trip columns: silver name, silver type and, where it differs, the name in raw files.
TRIP_SCHEMA = TargetSchema(
    (
        TargetColumn("vendor_id", IntegerType(), ("vendorid",)),
        TargetColumn("pickup_datetime", TimestampNTZType(), ("tpep_pickup_datetime",)),
        TargetColumn(
            "dropoff_datetime", TimestampNTZType(), ("tpep_dropoff_datetime",)
        ),
        TargetColumn("passenger_count", IntegerType()),
        TargetColumn("trip_distance", DoubleType()),
        TargetColumn("ratecode_id", IntegerType(), ("ratecodeid",)),
        TargetColumn("store_and_fwd_flag", StringType()),
        TargetColumn("pu_location_id", IntegerType(), ("pulocationid",)),
        TargetColumn("do_location_id", IntegerType(), ("dolocationid",)),
        TargetColumn("payment_type", IntegerType()),
        TargetColumn("fare_amount", DoubleType()),
        TargetColumn("extra", DoubleType()),
        TargetColumn("mta_tax", DoubleType()),
        TargetColumn("tip_amount", DoubleType()),
        TargetColumn("tolls_amount", DoubleType()),
        TargetColumn("improvement_surcharge", DoubleType()),
        TargetColumn("total_amount", DoubleType()),
        TargetColumn("congestion_surcharge", DoubleType()),
        TargetColumn("airport_fee", DoubleType()),
    )
)

TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)

# Meter records have no id. These columns form a trip's natural key, and `row_id` is their hash.
KEY_COLUMNS = (
    "pickup_datetime",
    "dropoff_datetime",
    "pu_location_id",
    "do_location_id",
    "fare_amount",
)

# The non-key trip columns, which an update can change.
VALUE_COLUMNS = tuple(name for name in TRIP_COLUMNS if name not in KEY_COLUMNS)

# The columns that silver derives from the trip columns.
DERIVED_COLUMNS = (
    "trip_duration_minutes",
    "speed_mph",
    "tip_pct",
    "pickup_hour",
    "pickup_dayofweek",
    "pickup_month",
    "is_airport_trip",
    "row_id",
)

# The timestamp of the run that inserted or last updated a row.
LOADED_AT = "silver_loaded_utc"

SILVER_COLUMNS = (*TRIP_COLUMNS, *DERIVED_COLUMNS, LOADED_AT)

# These columns order the updates to a trip; the highest version takes precedence.
UPDATE_VERSION = ("delivered_at", "update_id")
