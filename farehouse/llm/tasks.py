"""Run NumPy code over texts inside Spark tasks, in blocks of bounded size.

Texts are never split across blocks, so a task's memory use scales with the block size or its
longest text, whichever is larger, rather than with the partition size.
"""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farehouse.llm.arrays import chunk_by_cost
from farehouse.llm.worker import finish_task
from farehouse.scratch import get_shared_folder
from farehouse.sources.storage import Storage

# Small enough for a block's arrays to fit in the CPU cache.
BLOCK_BYTES = 2**20

# Added to each row's size so that blocks of empty texts are also bounded.
_ROW_OVERHEAD_BYTES = 32

# Spark sends rows to Python in batches, and both the JVM and Python hold a full batch in memory.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Arrays = Mapping[str, np.ndarray | pa.Array | list]

_PACKAGE = Path(__file__).resolve().parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def with_text_fields(
    docs: DataFrame,
    compute: Callable[[pa.Array], Arrays],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to each block of texts and add the columns it returns, one value per text.

    No shuffle is needed and only the text is sent to Python. Output columns overwrite existing
    columns of the same name; all rows and other columns are preserved.
    """
    return with_block_fields(docs, sanitized_text(), compute, schema, block_bytes)


def with_block_fields(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Arrays],
    schema: str,
    block_size: int = BLOCK_BYTES,
) -> DataFrame:
    """Like `with_text_fields`, but for any string or array column."""
    _prepare_session(df.sparkSession)
    output_schema = arrow_schema(schema)

    @arrow_udf(StructType.fromDDL(schema))
    def block_fields(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for values in _with_worker_cleanup(batches):
            for block in _split_into_blocks(values, block_size):
                yield to_record_batch(
                    compute(values[block]), output_schema
                ).to_struct_array()

    # Marked nondeterministic only so the optimiser won't rerun the UDF for a filter on its result.
    temp_col = f"fields_{uuid.uuid4().hex}"
    result_df = df.withColumn(temp_col, block_fields.asNondeterministic()(input_col))
    return result_df.withColumns(
        {name: col(temp_col)[name] for name in output_schema.names}
    ).drop(temp_col)


def filter_by_text(
    docs: DataFrame, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Keep the rows whose text satisfies `predicate`, preserving all columns, without a shuffle."""
    flag_col = f"passes_{uuid.uuid4().hex}"
    flagged_df = with_text_fields(
        docs, lambda texts: {flag_col: predicate(texts)}, f"{flag_col} boolean"
    )
    return flagged_df.where(flag_col).drop(flag_col)


def map_blocks(
    docs: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Arrays]],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each partition's (doc_id, text) blocks, producing any number of rows."""
    _prepare_session(docs.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_batches = _with_worker_cleanup(batches)
        blocks = (
            batch[block]
            for batch in input_batches
            for block in _split_into_blocks(batch["text"], block_bytes)
        )
        return (to_record_batch(columns, output_schema) for columns in func(blocks))

    texts_df = docs.select(col("doc_id").cast("long").alias("doc_id"), sanitized_text())
    return texts_df.mapInArrow(process_partition, schema)


def _prepare_session(spark: SparkSession) -> None:
    """Ship this package to the executors and cap the Arrow batch size unless already configured."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")


def _with_worker_cleanup(batches: Iterator) -> Iterator:
    """Yield each batch, then clean up the worker if there was at least one."""
    batch = None
    for batch in batches:
        yield batch
    if batch is not None:
        finish_task()


def _split_into_blocks(values: pa.Array, block_size: int) -> Iterator[slice]:
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_by_cost(
        np.asarray(length_func(values).fill_null(0)) + _ROW_OVERHEAD_BYTES, block_size
    )


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in `schema`, using its field order and types."""
    return pa.record_batch([columns[name] for name in schema.names], schema=schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package once per SparkContext, so it need not be installed on the executors."""
    sc = spark.sparkContext
    if sc in _contexts_with_package or not _PACKAGE.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(_PACKAGE.rglob("*.py")):
            archive.writestr(
                source.relative_to(_PACKAGE.parent).as_posix(), source.read_bytes()
            )
    storage = Storage(spark, get_shared_folder(spark))
    filename = f"library-{uuid.uuid4().hex}.zip"
    storage.write_bytes(filename, buffer.getvalue())
    sc.addPyFile(f"{storage.root}/{filename}")
    _contexts_with_package.add(sc)
