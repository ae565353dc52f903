"""Partitioned Parquet tables with atomic commits.

Overwriting Parquet in place exposes partial writes to readers and loses data if the job fails.
Instead, Spark writes every change to a new folder, and a small version file, written last, lists
the parts that now make up the table::

    _data/write=5f0c.../pickup_month=3/part-....parquet
    _versions/0000000002.json

A part is a partition folder or, once some files in a folder have been replaced, one of the
remaining files. A job that fails before committing leaves the table unchanged and is safe to retry.
Files are never deleted, so readers get snapshot isolation. A table supports only one writer at a
time.

Plain Parquet written to the path by another tool is also treated as a table. It is read in place,
and the first commit registers its folders as parts without moving them.
"""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, substring_index, when
from pyspark.sql.types import StringType, StructField, StructType

from farehouse.errors import JobError, MissingArtifactError
from farehouse.operators.frames import union_all
from farehouse.session import run_in_parallel
from farehouse.sources.parquet import (
    DATA_FILES,
    CorruptFilesError,
    read_merged_schema,
    write_parquet,
)
from farehouse.sources.storage import Journal, Storage

# Validates newly written rows before they are committed, and raises to abort the commit.
Check = Callable[[DataFrame], None]

# Column added by `Table.located` that holds the relative path of each row's data file.
LOCATION = "_location"

# Optional input column that is not persisted. It flags the few rows that fall outside their task's
# partitions. To avoid creating a small file in every other partition, these rows are staged
# separately in the same pass and then rebalanced.
IS_MISPLACED = "_is_stray"

WRITE_OPTIONS = {
    # As fast as the default codec, and compresses the hexadecimal row keys much better.
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    # The version file is the success marker, so folders contain only data files.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Delta encodings shrink timestamps and keys. Exports omit them for compatibility with older readers.
_MANAGED_WRITE_OPTIONS = WRITE_OPTIONS | {"parquet.writer.version": "v2"}

_DATA_DIR = "_data"
_WRITE = "write"
_TARGET_PARTITION = "_home"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Transaction logs in which other table formats track their live Parquet files.
_EXTERNAL_LOGS_GLOB = "{_delta_log,.hoodie,_spark_metadata}"


@dataclass(frozen=True)
class Version:
    """A table snapshot. Version 0 has no version file. `notes` is job metadata committed with the data."""

    number: int = 0
    schema: StructType = field(default_factory=StructType)
    partition_by: Sequence[str] = ()
    parts: Sequence[str] = ()
    notes: Mapping = field(default_factory=dict)


class StagedWrite(NamedTuple):
    """Folders that have been written but not yet committed."""

    schema: StructType
    folders: list[str]


def parse_partition_values(part: str) -> tuple[str | None, ...]:
    """Parse the partition values from a folder or file path, as strings."""
    segments = part.split("/")[2 if _is_managed_part(part) else 0 :]
    values = (
        unquote(segment.partition("=")[2]) for segment in segments if "=" in segment
    )
    return tuple(None if value == _NULL_PARTITION else value for value in values)


def folder_of(part: str) -> str:
    """Return a file's parent folder, or the part itself if it is a folder."""
    folder, _, name = part.rpartition("/")
    return part if "=" in name else folder


def is_in_parts(file: str, parts: Collection[str]) -> bool:
    """Return whether a file or its parent folder is in `parts`."""
    return file in parts or folder_of(file) in parts


def aggregate_by_file(df: DataFrame, *aggregates: Column) -> dict[str, list]:
    """Aggregate rows from `Table.located` by data file and collect the results."""
    groups = df.groupBy(LOCATION).agg(*aggregates).collect()
    return {unquote(location): values for location, *values in sorted(groups)}


def _is_managed_part(part: str) -> bool:
    return part.startswith(f"{_DATA_DIR}/")


class Table:
    """A versioned table at `path`. `partition_by` applies when it is created or overwritten.

    Writes rebalance rows by partition, so that a skewed partition is split across many tasks and
    a small one gets a single file. Pass `rebalance=False` if the rows are already well distributed.
    """

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition_by = tuple(partition_by)
        self._storage = Storage(spark, self.path)
        self._versions = Journal(spark, f"{self.path}/_versions")
        self._found: Version | None = None

    def current(self) -> Version:
        """Return the latest version in storage."""
        version_number, manifest = self._versions.latest()
        if version_number == 0:
            self._found = self._found or self._plain_parquet()
            return self._found or Version(partition_by=self._partition_by)
        # Release 0.1 listed only folders, with paths relative to the data folder.
        parts = manifest.get("parts") or [
            f"{_DATA_DIR}/{folder}" for folder in manifest.get("folders", ())
        ]
        schema = StructType.fromJson(manifest["schema"])
        return Version(
            version_number, schema, manifest["partition_by"], parts, manifest["notes"]
        )

    def exists(self) -> bool:
        """Return whether the path contains a table. Raises if it contains anything else."""
        return len(self.current().schema) > 0

    def read(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Read the current version, or only the given folders or files."""
        version = self._stored()
        return self._scan(version.schema, version.parts if parts is None else parts)

    def located(self, parts: Sequence[str] | None = None) -> DataFrame:
        """Like `read`, but add each row's file path as the `LOCATION` column."""
        version = self._stored()
        schema = StructType([*version.schema, StructField(LOCATION, StringType())])
        return self._scan(schema, version.parts if parts is None else parts)

    def parts_of(self, partitions: Iterable[Sequence]) -> list[str]:
        """Return the live parts of the given partitions, each a sequence of numbers, dates or strings."""
        requested = set(map(_normalize_partition_values, partitions))
        return [
            part
            for part in self.current().parts
            if _normalize_partition_values(parse_partition_values(part)) in requested
        ]

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each live data file."""
        live_parts = set(self.current().parts)
        listings = (
            self._files_in(folder).items()
            for folder in sorted(set(map(folder_of, live_parts)))
        )
        return {
            file: size
            for file, size in chain(*listings)
            if is_in_parts(file, live_parts)
        }

    def superseded_paths(self) -> list[str]:
        """List folders and files not referenced by the current version, for a retention policy."""
        live_parts = set(self.current().parts)
        ancestors = {
            part[:i]
            for part in live_parts
            for i, char in enumerate(part)
            if char == "/"
        }
        unreferenced = []
        pending = self._storage.names(DATA_FILES) + self._storage.names(
            f"{_DATA_DIR}/*"
        )
        while pending:
            if (name := pending.pop()) in ancestors:
                pending += self._files_in(name)
            elif name not in live_parts:
                unreferenced.append(f"{self.path}/{name}")
        return sorted(unreferenced)

    def create_if_absent(self, schema: StructType) -> None:
        """Create an empty table if none exists, so that it can be read before any data arrives."""
        if not self.exists():
            self._publish(
                Version(1, _merge_schemas(StructType(), schema), self._partition_by)
            )

    def overwrite(
        self,
        df: DataFrame,
        *,
        notes: Mapping | None = None,
        check: Check | None = None,
        rebalance: bool = True,
    ) -> None:
        """Replace all existing rows, partitions, notes and the schema."""
        empty_version = Version(self.current().number, partition_by=self._partition_by)
        self._commit(
            empty_version, [self._draft(empty_version, df, rebalance)], (), notes, check
        )

    def append(
        self,
        df: DataFrame,
        *,
        replacing: Sequence[str] = (),
        notes: Mapping | None = None,
        check: Check | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append rows, superseding the folders or files in `replacing`. Create the table if needed.

        New columns are added to the schema and are null in existing rows.
        """
        base = self.current()
        self._commit(base, [self._draft(base, df, rebalance)], replacing, notes, check)

    def draft_each(self, batches: Iterable[DataFrame]) -> list[StagedWrite]:
        """Stage the batches in parallel, without rebalancing, for a later `commit`."""
        base = self.current()
        return run_in_parallel(
            self.spark, lambda df: self._draft(base, df, rebalance=False), batches
        )

    def commit(
        self,
        staged_writes: Sequence[StagedWrite],
        *,
        replacing: Sequence[str] = (),
        notes: Mapping | None = None,
        check: Check | None = None,
    ) -> None:
        """Commit staged writes atomically, like an `append` of their rows."""
        self._commit(self.current(), staged_writes, replacing, notes, check)

    def _stored(self) -> Version:
        version = self.current()
        if len(version.schema) == 0:
            raise MissingArtifactError(f"There is no table at {self.path}.")
        return version

    def _plain_parquet(self) -> Version | None:
        """Infer version 0 from plain Parquet written to the path by another tool, if any."""
        if not (parts := self._storage.names(DATA_FILES)):
            return None
        if external_logs := self._storage.names(_EXTERNAL_LOGS_GLOB):
            raise JobError(
                f"{self.path} is in another format, with a log in {external_logs[0]}; import it."
            )
        try:
            schema = read_merged_schema(self.spark, self.path)
        except CorruptFilesError as error:
            raise JobError(
                f"{self.path} holds files, but no Parquet table: {error}"
            ) from error
        partition_by, children = [], parts
        while folders := [name for name in children if folder_of(name) == name]:
            partition_by.append(folders[0].rpartition("/")[2].partition("=")[0])
            parts, children = folders, self._storage.names(
                "/".join([DATA_FILES] * (len(partition_by) + 1))
            )
        return Version(0, _merge_schemas(StructType(), schema), partition_by, parts)

    def _draft(self, base: Version, df: DataFrame, rebalance: bool) -> StagedWrite:
        partition_by = base.partition_by
        output_df = df.drop(IS_MISPLACED)
        schema = _merge_schemas(base.schema, output_df.schema)
        if rebalance or not partition_by or IS_MISPLACED not in df.columns:
            return StagedWrite(schema, self._write(output_df, partition_by, rebalance))

        # Stage misplaced rows in the null partition first, saving their target partition in a column.
        is_misplaced = col(IS_MISPLACED).eqNullSafe(True)
        target_partition = col(_TARGET_PARTITION)
        masked_columns = {name: when(~is_misplaced, col(name)) for name in partition_by}
        staged_df = df.withColumns(
            {
                _TARGET_PARTITION: when(is_misplaced, struct(*partition_by)),
                **masked_columns,
            }
        )
        folders = self._write(
            staged_df.drop(IS_MISPLACED), partition_by, rebalance=False
        )
        if null_partitions := [
            name for name in folders if set(parse_partition_values(name)) == {None}
        ]:
            misplaced_df = self._scan(
                staged_df.drop(IS_MISPLACED).schema, null_partitions
            )
            restored_df = misplaced_df.withColumns(
                {name: target_partition[name] for name in partition_by}
            ).drop(_TARGET_PARTITION)
            folders = sorted(set(folders) - set(null_partitions)) + self._write(
                restored_df, partition_by, True
            )
        return StagedWrite(schema, folders)

    def _write(
        self, df: DataFrame, partition_by: Sequence[str], rebalance: bool
    ) -> list[str]:
        write_dir = f"{_DATA_DIR}/{_WRITE}={uuid.uuid4().hex}"
        output_df = df.hint("rebalance", *partition_by) if rebalance else df
        write_parquet(
            output_df,
            f"{self.path}/{write_dir}",
            partition_by,
            **_MANAGED_WRITE_OPTIONS,
        )
        return self._storage.names(
            "/".join([write_dir, *(f"{name}=*" for name in partition_by)])
        )

    def _commit(
        self,
        base: Version,
        staged_writes: Sequence[StagedWrite],
        replacing: Sequence[str],
        notes: Mapping | None,
        check: Check | None,
    ) -> None:
        live_parts = set(base.parts)
        replaced_parts = set(replacing)
        if not all(is_in_parts(part, live_parts) for part in replaced_parts):
            raise JobError(
                f"Another writer has changed {self.path}; run the job again."
            )
        for folder in set(map(folder_of, replaced_parts - live_parts)) - replaced_parts:
            live_parts.remove(folder)
            live_parts.update(self._files_in(folder))
        schema = reduce(
            _merge_schemas, (write.schema for write in staged_writes), base.schema
        )
        new_folders = [folder for write in staged_writes for folder in write.folders]
        if check:
            check(self._scan(schema, new_folders))
        parts = sorted(live_parts - replaced_parts) + new_folders
        notes = {**base.notes, **(notes or {})}
        self._publish(Version(base.number + 1, schema, base.partition_by, parts, notes))

    def _publish(self, version: Version) -> None:
        manifest = {
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
            "parts": version.parts,
            "notes": version.notes,
        }
        self._versions.write(version.number, manifest)

    def _files_in(self, folder: str) -> dict[str, int]:
        return self._storage.sizes(f"{folder}/{DATA_FILES}".lstrip("/"))

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        if not parts:
            return self.spark.range(0).select().to(schema)
        stored_columns = [column for column in schema if column.name != LOCATION]

        def read_parts(is_managed: bool) -> DataFrame:
            selected_parts = [
                part for part in parts if _is_managed_part(part) == is_managed
            ]
            columns = (
                [*stored_columns, StructField(_WRITE, StringType())]
                if is_managed
                else stored_columns
            )
            base_path = f"{self.path}/{_DATA_DIR}" if is_managed else self.path
            reader = self.spark.read.schema(StructType(columns)).option(
                "basePath", base_path
            )
            df = reader.parquet(*(f"{self.path}/{part}" for part in selected_parts))
            if LOCATION in schema.names:
                depth = len(parse_partition_values(selected_parts[0])) + (
                    3 if is_managed else 1
                )
                relative_path = substring_index("_metadata.file_path", "/", -depth)
                df = df.withColumn(LOCATION, relative_path)
            return df.to(_merge_schemas(StructType(), schema))

        return union_all(map(read_parts, sorted(set(map(_is_managed_part, parts)))))


def _normalize_partition_values(values: Sequence) -> tuple[str | None, ...]:
    """Convert values to strings without leading zeros, so another tool's `month=03` matches 3."""
    return tuple(None if value is None else str(value).lstrip("0") for value in values)


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    column_types = {column.name: column.dataType for column in existing}
    for column in incoming.toNullable():
        existing_type = column_types.setdefault(
            column.name, column.dataType
        ).simpleString()
        if existing_type != column.dataType.simpleString():
            raise ValueError(
                f"{column.name} is stored as {existing_type}; only an overwrite can retype it."
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )
