"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from farehouse.functions.names import column_named

# A function that materializes a DataFrame and reads it back from storage.
Store = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under `spark.checkpoint.dir`, which all executors reach.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="farehouse-"))
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in shared storage without creating the folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame, typically an aggregate, as a reliable checkpoint."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored_copy(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so later reads can prune columns and partitions."""
    return _write_and_read_back(
        new_scratch_folder(rows.sparkSession, "copy"), rows, *partition_by
    )


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder path and delete the folder recursively on exit."""
    folder = new_scratch_folder(spark, "temporary")
    try:
        yield folder
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def temporary_copy(
    rows: DataFrame, *partition_by: str, **options: str
) -> Iterator[DataFrame]:
    """Like `stored_copy`, but delete the copy on exit. `options` go to the Parquet writer."""
    with temporary_folder(rows.sparkSession) as folder:
        yield _write_and_read_back(folder, rows, *partition_by, **options)


@contextmanager
def temporary_copies() -> Iterator[Store]:
    """Yield a function like `stored_copy` whose copies are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(temporary_copy(rows))


def _write_and_read_back(
    folder: str, rows: DataFrame, *partition_by: str, **options: str
) -> DataFrame:
    rows.write.options(**options).partitionBy(*partition_by).parquet(folder)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return (
        stored_df.select(*map(column_named, rows.columns))
        if partition_by
        else stored_df
    )
