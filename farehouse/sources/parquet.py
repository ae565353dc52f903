"""Write Parquet files and read their schemas, distinguishing corrupt files from cluster failures."""

from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farehouse.session import SETTINGS, default_setting, run_in_parallel

# A glob pattern for the files and folders that Spark's readers do not ignore.
DATA_FILES = "[^_.]*"

# Spark error conditions for non-Parquet files, unsupported types and conflicting directory layouts.
_FILE_ERROR_MARKERS = ("CANNOT_READ_FILE_FOOTER", "PARQUET_TYPE", "CONFLICTING_")

# Each file that a task keeps open buffers one row group.
_MAX_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
_ROW_GROUP_BYTES = 16 * 2**20


class CorruptFilesError(Exception):
    """Files cannot be read as one table because they are corrupt or incompatible."""


class TypeConflictError(CorruptFilesError):
    """Files that may each be valid declare conflicting types for the same column."""


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    mode: str = "error",
    **options: str
) -> None:
    """Write partitioned Parquet with concurrent writers, regardless of which session owns `rows`.

    By default Spark first sorts each task's rows by partition, which fills the task's memory and
    then spills. Here a task only sorts its remaining rows once it reaches the open writer limit.
    """
    writer = rows.write.option("parquet.block.size", _ROW_GROUP_BYTES).options(
        **options
    )
    with default_setting(
        rows.sparkSession, _MAX_WRITERS_CONF, SETTINGS[_MAX_WRITERS_CONF]
    ):
        writer.partitionBy(*partition_by).parquet(path, mode=mode)


def read_merged_schema(spark: SparkSession, path: str) -> StructType:
    """Return the merged schema of the files at `path`. Reads every footer to catch corruption early."""
    try:
        return spark.read.parquet(path, mergeSchema=True).schema
    except (PySparkException, Py4JJavaError) as error:
        message = str(error)
        if "CANNOT_MERGE" in message:
            raise TypeConflictError(_root_cause(error)) from error
        if isinstance(error, AnalysisException) or any(
            marker in message for marker in _FILE_ERROR_MARKERS
        ):
            raise CorruptFilesError(_root_cause(error)) from error
        raise


def group_files_by_schema(
    spark: SparkSession, files: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group files by their footer schema, running one Spark job per distinct schema."""
    read_footer = spark._jvm.org.apache.parquet.hadoop.ParquetFileReader.readFooter
    hadoop_conf = spark._jsc.hadoopConfiguration()
    new_path = spark._jvm.org.apache.hadoop.fs.Path

    def read_footer_schema(file: str) -> str:
        try:
            return (
                read_footer(hadoop_conf, new_path(file))
                .getFileMetaData()
                .getSchema()
                .toString()
            )
        except (PySparkException, Py4JJavaError):
            # Put the file in its own group so that Spark's reader reports the error.
            return file

    files_by_footer: dict[str, list[str]] = {}
    for file, footer_schema in zip(
        files, run_in_parallel(spark, read_footer_schema, files), strict=True
    ):
        files_by_footer.setdefault(footer_schema, []).append(file)
    files_by_schema: dict[StructType, list[str]] = {}
    for group in files_by_footer.values():
        files_by_schema.setdefault(read_merged_schema(spark, group[0]), []).extend(
            group
        )
    return files_by_schema


def _root_cause(error: Exception) -> str:
    """Return the first line of the innermost exception, without the JVM stack trace."""
    return str(error).rpartition("Caused by: ")[2].strip().partition("\n")[0] or repr(
        error
    )
