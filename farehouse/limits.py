"""Tuning limits read from the session config. They affect execution plans but never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """A Spark session config key and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of the broadcast side of a join, in bytes of uncompressed rows.
BROADCAST_BYTES = Limit("spark.farehouse.broadcastBytes", 64 * 2**20)

# Rows per join key above which a shuffle join treats the key as skewed and splits it across tasks.
HOT_KEY_ROWS = Limit("spark.farehouse.hotKeyRows", 100_000)

# Maximum size, in 64-bit words, of the Bloom filter used when there are too many keys to broadcast.
# It is accurate up to four keys per word and uses about 40 bytes of executor memory per word.
KEY_FILTER_WORDS = Limit("spark.farehouse.keyFilterWords", 4_000_000)

# Partition count for streaming aggregation state. The state is only as large as the result, and
# each partition writes files every batch, so a large cluster's shuffle partition count is wasteful.
STATE_PARTITIONS = Limit("spark.farehouse.statePartitions", 4)

# Partition count for a stream's seen-key state, which grows with trip volume. 0 means one per core.
KEY_STATE_PARTITIONS = Limit("spark.farehouse.keyStatePartitions", 0)

# Number of micro-batches between compactions of the table that a stream appends to.
BATCHES_PER_COMPACTION = Limit("spark.farehouse.batchesPerCompaction", 25)
