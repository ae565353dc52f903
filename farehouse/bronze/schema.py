"""Schema definitions for raw trip files."""

from pyspark.sql.types import DoubleType, LongType, StringType, TimestampNTZType

from farehouse.operators.conform import TargetColumn, TargetSchema

# The 19 trip columns with their raw names and types widened to fit every known source schema.
WIDE_SCHEMA = TargetSchema(
    (
        TargetColumn("vendorid", LongType()),
        TargetColumn("tpep_pickup_datetime", TimestampNTZType()),
        TargetColumn("tpep_dropoff_datetime", TimestampNTZType()),
        TargetColumn("passenger_count", DoubleType()),
        TargetColumn("trip_distance", DoubleType()),
        TargetColumn("ratecodeid", DoubleType()),
        TargetColumn("store_and_fwd_flag", StringType()),
        TargetColumn("pulocationid", LongType()),
        TargetColumn("dolocationid", LongType()),
        TargetColumn("payment_type", LongType()),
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

# Columns profiled for min, max, mean and standard deviation.
KEY_NUMERIC_COLUMNS = (
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
)

# Low-cardinality categorical columns.
CODE_COLUMNS = ("vendorid", "ratecodeid", "payment_type", "store_and_fwd_flag")
