"""Replay stored data through a streaming job for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from farehouse.scratch import new_scratch_folder
from farehouse.sources.parquet import write_parquet
from farehouse.sources.storage import Storage
from farehouse.streaming.feed import Feed


def replay(
    df: DataFrame, batch_key: Column, start_query: Callable[[Feed], StreamingQuery]
) -> None:
    """Replay `df` unchanged through the query from `start_query`, blocking until it is processed.

    Rows with the same `batch_key` arrive together, in lexicographic key order.
    Halfway through, the query is stopped and restarted from its checkpoint.
    """
    storage = Storage(df.sparkSession, new_scratch_folder(df.sparkSession, "replay"))
    feed = Feed(f"{storage.root}/inbox", f"{storage.root}/progress", keep_running=True)
    write_parquet(
        df.withColumn("arrival", batch_key), f"{storage.root}/waiting", ["arrival"]
    )
    storage.make_folder("inbox")

    batches = list(enumerate(storage.names("waiting/arrival=*")))
    midpoint = (len(batches) + 1) // 2
    for run_batches in (batches[:midpoint], batches[midpoint:]):
        query = start_query(feed)
        try:
            for batch_index, partition_dir in run_batches:
                storage.rename(partition_dir, f"inbox/{batch_index}")
                query.processAllAvailable()
        finally:
            query.stop()
