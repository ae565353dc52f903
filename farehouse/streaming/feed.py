"""A checkpointed, resumable streaming source over a directory of incoming Parquet files."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error
from pyspark.sql.streaming import StreamingQuery

from farehouse.limits import (
    BATCHES_PER_COMPACTION,
    KEY_STATE_PARTITIONS,
    STATE_PARTITIONS,
)
from farehouse.session import changed_setting
from farehouse.sources.compaction import compact
from farehouse.sources.monthly_folders import FILE_MONTH, month_of_path
from farehouse.sources.storage import Storage
from farehouse.sources.table import Table

# Default schemas for incoming trip files and correction files.
TRIP_FILE_SCHEMA = (
    "vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, ratecodeid bigint, store_and_fwd_flag string, "
    "pulocationid bigint, dolocationid bigint, payment_type bigint, fare_amount double, "
    "extra double, mta_tax double, tip_amount double, tolls_amount double, "
    "improvement_surcharge double, total_amount double, congestion_surcharge double, "
    "airport_fee double, file_month date"
)
UPDATE_FILE_SCHEMA = f"update_id bigint, delivered_at timestamp_ntz, {TRIP_FILE_SCHEMA}"

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a failure, Spark replays the last batch with the same batch ID.

    For idempotent writes, tables commit the batch's `receipt` with its rows to detect replays.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def receipt(self) -> dict[str, int]:
        """Commit metadata that marks this batch as applied."""
        return {f"stream {self.stream_id}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to `table`."""
        return table.current().notes.get(f"stream {self.stream_id}", -1) < self.number

    def compact_if_due(self, table: Table) -> None:
        """Compact the table periodically; no other job can while the stream is its only writer."""
        if (self.number + 1) % BATCHES_PER_COMPACTION.of(table.spark) == 0:
            compact(table)


Sink = Callable[[Batch], None]


@dataclass(frozen=True)
class Feed:
    """The source directory (`inbox`) and checkpoint location (`progress`) of one streaming query.

    The query processes all available files and then stops, unless `keep_running` is set.
    `schema` overrides the default file schema.
    """

    inbox: str
    progress: str
    files_per_batch: int = 1000
    keep_running: bool = False
    schema: str | None = None

    def read(self, spark: SparkSession, default_schema: str) -> DataFrame:
        """Read incoming files as a stream, using `schema` if set and `default_schema` otherwise.

        A missing `file_month` is derived from the partition directory, `year=YYYY/month=MM`. If the
        file is not in such a directory, any job that uses the month fails.
        """
        df = self._files(spark, "parquet", self.schema or default_schema)
        path = col("_metadata.file_path")
        missing_month_error = raise_error(
            concat(lit(f"No {FILE_MONTH} and no monthly folder: "), path)
        )
        month_cols = [col(FILE_MONTH).cast("date")] if FILE_MONTH in df.columns else []
        return df.withColumn(
            FILE_MONTH, coalesce(*month_cols, month_of_path(path), missing_month_error)
        )

    def read_paths(self, spark: SparkSession) -> DataFrame:
        """Stream the `path` of each incoming file without opening it."""
        return self._files(spark, "binaryFile", _BINARY_FILE_SCHEMA).select("path")

    def has_started(self, spark: SparkSession) -> bool:
        """Return True if there is a checkpoint to resume from."""
        return Storage(spark, self.progress).exists("metadata")

    def start(self, stream_df: DataFrame, sink: Sink) -> StreamingQuery:
        """Start or resume the streaming query, calling `sink` for each micro-batch."""
        return self._start(stream_df, sink, "append")

    def start_aggregation(
        self, aggregated_df: DataFrame, sink: Sink, output_mode: str
    ) -> StreamingQuery:
        """Start or resume a streaming aggregation with low-cardinality grouping keys."""
        spark = aggregated_df.sparkSession
        # A query copies the session config at startup, which fixes its state partition count.
        with changed_setting(
            spark, "spark.sql.shuffle.partitions", STATE_PARTITIONS.of(spark)
        ):
            return self._start(aggregated_df, sink, output_mode)

    def start_deduplicated(
        self, stream_df: DataFrame, key: str, sink: Sink
    ) -> StreamingQuery:
        """Like `start`, but deduplicate by `key`, keeping the first row. State never expires.

        Keys are stored on disk in RocksDB, so a batch costs one lookup per row regardless of
        state size, and checkpoints only the newly added keys.
        """
        spark = stream_df.sparkSession
        num_partitions = (
            KEY_STATE_PARTITIONS.of(spark) or spark.sparkContext.defaultParallelism
        )
        with (
            changed_setting(spark, "spark.sql.shuffle.partitions", num_partitions),
            changed_setting(
                spark, f"{_STATE_STORE_CONF_PREFIX}.providerClass", _ROCKSDB_PROVIDER
            ),
            changed_setting(
                spark,
                f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled",
                True,
            ),
        ):
            return self.start(stream_df.dropDuplicates([key]), sink)

    def _files(self, spark: SparkSession, file_format: str, schema: str) -> DataFrame:
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.inbox, file_format, schema, recursiveFileLookup=True)

    def _start(
        self, stream_df: DataFrame, sink: Sink, output_mode: str
    ) -> StreamingQuery:
        checkpoint = Storage(stream_df.sparkSession, self.progress)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            sink(Batch(batch_df, checkpoint.read_json("metadata")["id"], batch_id))

        writer = stream_df.writeStream.foreachBatch(process_batch).outputMode(
            output_mode
        )
        if not self.keep_running:
            writer = writer.trigger(availableNow=True)
        return writer.start(checkpointLocation=self.progress)
