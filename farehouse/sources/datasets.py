"""Read the input tables, each stored as one Parquet file or folder in a shared data directory."""

from pyspark.sql import DataFrame, SparkSession

from farehouse.session import run_in_parallel

# Raw trip tables with typed columns. Each has its own schema and covers different months.
TYPED_TRIP_TABLES = ("trips_raw_old", "trips_raw", "trips_raw_new")

# Raw trip table that was exported with every trip column as a string.
TEXT_TRIP_TABLE = "trips_raw_text"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` with its stored schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_datasets(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables in parallel, each with its own schema."""
    return run_in_parallel(
        spark, lambda name: read_dataset(spark, data_dir, name), names
    )
