"""Entry points that run the monthly pipeline and recovery drills on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from farehouse.plans import drills
from farehouse.plans.monthly import build_monthly_stages, run_stages
from farehouse.silver.queries import lake_with_silver
from farehouse.sources.datasets import read_dataset
from farehouse.tips.queries import import_models


def silver_merge_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silver totals before a merge and after an interruption, a retry and a repeat run."""
    updates = read_dataset(spark, data_dir, "trip_updates")
    return drills.simulate_interrupted_merge(lake_with_silver(spark, data_dir), updates)
