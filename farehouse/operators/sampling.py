"""Random and hash-based sampling to an approximate row count, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farehouse.functions.digests import digest_to_unit_interval
from farehouse.operators.frames import explode_to_rows


def sampling_fraction(target_rows: int, total_rows: int) -> float:
    """Return the sampling fraction that yields approximately `target_rows` rows."""
    return target_rows / total_rows if total_rows > target_rows else 1.0


def random_sample(
    df: DataFrame, target_rows: int, seed: int, total_rows: int | None = None
) -> DataFrame:
    """Take a Bernoulli sample, which is reproducible only while the file layout is unchanged."""
    total_rows = df.count() if total_rows is None else total_rows
    fraction = sampling_fraction(target_rows, total_rows)
    return df if fraction == 1 else df.sample(fraction=fraction, seed=seed)


def hash_samples(
    df: DataFrame, digest_col: str, target_sizes: Sequence[int]
) -> DataFrame:
    """Take one sample per target size based on a hex digest, labelled by `target_rows`.

    Sampling is deterministic across runs, clusters and file layouts. Rows with the same digest are
    included or excluded together, and each sample is a subset of every larger one.
    """
    total_rows = df.count()
    sample_specs = explode_to_rows(
        {"target_rows": lit(size), "_share": lit(sampling_fraction(size, total_rows))}
        for size in target_sizes
    )
    return (
        df.withColumn("_position", digest_to_unit_interval(col(digest_col)))
        .select("*", sample_specs)
        .filter(col("_position") < col("_share"))
        .select("target_rows", *df.columns)
    )
