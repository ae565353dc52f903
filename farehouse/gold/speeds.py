"""Average speeds excluding outliers caused by meter faults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    greatest,
    least,
    max_by,
    min_by,
    stddev_samp,
)

from farehouse.gold.marts import HOURLY
from farehouse.operators.frames import union_with_label
from farehouse.scratch import checkpoint_df, temporary_copy

_GROUP_KEYS = list(HOURLY.keys)


def trimmed_speeds(
    silver_df: DataFrame, num_stddevs: float = 3.0, max_iter: int = 10
) -> DataFrame:
    """Compute the mean speed per hour and weekday, before and after iterative sigma clipping.

    Each iteration drops speeds more than `num_stddevs` sample standard deviations from the group's
    current mean, until convergence or `max_iter`. The remaining speeds always form a range, so the
    state is one row per group, and an iteration reads three columns without shuffling trip rows.
    """
    in_range = col("speed_mph").between(col("low"), col("high"))
    with temporary_copy(
        silver_df.select(*_GROUP_KEYS, "speed_mph").dropna(subset="speed_mph")
    ) as speeds_df:
        stats = [_compute_speed_stats(speeds_df)]
        while len(stats) <= max_iter:
            bounds_df = _compute_trim_bounds(stats[-1], num_stddevs)
            if bounds_df.isEmpty():
                break
            # There are at most 168 hour/weekday groups, so the bounds are always safe to broadcast.
            stats.append(
                _compute_speed_stats(
                    speeds_df.join(broadcast(bounds_df), _GROUP_KEYS).filter(in_range)
                )
            )
    history_df = union_with_label("passes", dict(enumerate(stats)))
    return history_df.groupBy(*_GROUP_KEYS).agg(
        F.max("trips").alias("trip_count"),
        F.min("trips").alias("kept_trips"),
        min_by("mean", "passes").alias("raw_avg_speed"),
        max_by("mean", "passes").alias("trimmed_avg_speed"),
        F.min("fastest").alias("max_kept_speed"),
        F.max("passes").alias("rounds"),
    )


def _compute_speed_stats(speeds_df: DataFrame) -> DataFrame:
    return checkpoint_df(
        speeds_df.groupBy(*_GROUP_KEYS).agg(
            count("*").alias("trips"),
            avg("speed_mph").alias("mean"),
            stddev_samp("speed_mph").alias("spread"),
            F.min("speed_mph").alias("slowest"),
            F.max("speed_mph").alias("fastest"),
        )
    )


def _compute_trim_bounds(stats_df: DataFrame, num_stddevs: float) -> DataFrame:
    """Return the lower and upper speed bounds for each group that still has outliers."""
    slowest = col("slowest")
    fastest = col("fastest")
    margin = num_stddevs * col("spread")
    low = greatest(slowest, col("mean") - margin)
    high = least(fastest, col("mean") + margin)
    to_trim_df = stats_df.filter(
        (slowest < fastest) & ((low > slowest) | (high < fastest))
    )
    return to_trim_df.select(*_GROUP_KEYS, low.alias("low"), high.alias("high"))
