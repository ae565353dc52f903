"""Raw Parquet files in one folder per month, where every file may have its own schema."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lpad, make_date, regexp_extract, when
from pyspark.sql.types import StructType

from farehouse.errors import UnreadableMonthsError
from farehouse.functions.times import month_range
from farehouse.operators.conform import TargetSchema
from farehouse.session import run_in_parallel
from farehouse.sources.parquet import (
    DATA_FILES,
    TypeConflictError,
    CorruptFilesError,
    group_files_by_schema,
    read_merged_schema,
    write_parquet,
)
from farehouse.sources.storage import FolderSize, Storage

log = logging.getLogger(__name__)

# Column holding the month of a row's source file.
FILE_MONTH = "file_month"

_MONTH_IN_PATH = r"/year=(\d{4})/month=(\d{2})/[^/]*$"


@dataclass(frozen=True)
class MonthStatus:
    """Read status of a month: 'ok' with its paths grouped by schema, 'missing' or 'unreadable'."""

    month: date
    status: str
    reason: str | None = None
    paths: Mapping[StructType, Sequence[str]] = field(default_factory=dict)

    @property
    def column_count(self) -> int | None:
        """The number of distinct columns across the files of a readable month."""
        return (
            len({name.lower() for schema in self.paths for name in schema.names})
            or None
        )


@dataclass(frozen=True)
class MonthlyFiles:
    """The result of reading a set of months.

    Months whose files have the same schemas form a group, with one DataFrame per schema and an added
    `file_month` column. Query plans therefore grow with the number of schema changes, not months.
    """

    statuses: list[MonthStatus]
    groups: list[list[DataFrame]]

    @property
    def layouts(self) -> list[DataFrame]:
        """All rows with their source file types. A month may span several DataFrames."""
        return [df for group in self.groups for df in group]

    @property
    def whole_months(self) -> list[DataFrame]:
        """All rows with each month in a single DataFrame, widening types where its files conflict."""
        return [
            _union_layouts(group) if len(group) > 1 else group[0]
            for group in self.groups
        ]

    @property
    def skipped(self) -> dict[str, str]:
        """The reason each skipped month could not be read."""
        return {
            f"{status.month:%Y-%m}": status.reason
            for status in self.statuses
            if status.reason
        }

    @property
    def readable(self) -> list[date]:
        """The months that `layouts` covers."""
        return [status.month for status in self.statuses if status.status == "ok"]

    def require_any(self) -> "MonthlyFiles":
        """Raise UnreadableMonthsError unless at least one month is readable."""
        if not self.readable:
            raise UnreadableMonthsError(
                f"No month is readable. {self._problems()}".strip()
            )
        return self

    def require_all(self) -> "MonthlyFiles":
        """Raise UnreadableMonthsError unless every month is readable."""
        if len(self.readable) < len(self.statuses):
            raise UnreadableMonthsError(
                f"Some months are not readable. {self._problems()}"
            )
        return self

    def _problems(self) -> str:
        return "; ".join(f"{month}: {reason}" for month, reason in self.skipped.items())


def _union_layouts(dfs: Sequence[DataFrame]) -> DataFrame:
    return TargetSchema.covering(df.schema for df in dfs).unite(dfs)


def folder_name(month: date) -> str:
    """Return a month's partition folder, relative to the root."""
    return f"year={month.year:04d}/month={month.month:02d}"


def month_of_path(path: Column | str) -> Column:
    """The month of the folder that a file lies in; null if that is no monthly folder."""
    year, month = (
        regexp_extract(path, _MONTH_IN_PATH, n).try_cast("int") for n in (1, 2)
    )
    return when(month.between(1, 12), make_date(year, month, lit(1)))


class MonthlyFolders:
    """The `year=YYYY/month=MM` partition folders under `root`."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._storage = Storage(spark, root)

    def land(self, raw_df: DataFrame, *, add: bool = False) -> None:
        """Write rows as is, partitioned by `file_month`. Overwrite those months, or append if `add`."""
        if conflicting_columns := [
            name for name in raw_df.columns if name.lower() in ("year", "month")
        ]:
            raise ValueError(
                f"Rename the columns {conflicting_columns}; the folders use those names."
            )
        partition_columns = {
            "year": lpad(F.year(FILE_MONTH), 4, "0"),
            "month": lpad(F.month(FILE_MONTH), 2, "0"),
        }
        output_df = raw_df.withColumns(partition_columns).drop(FILE_MONTH)
        mode = "append" if add else "overwrite"
        write_parquet(
            output_df,
            self.root,
            list(partition_columns),
            mode,
            partitionOverwriteMode="dynamic",
        )

    def months(self) -> list[date]:
        """List the months that have a folder, in chronological order."""
        names = self._storage.names("year=[0-9][0-9][0-9][0-9]/month={0[1-9],1[0-2]}")
        return [datetime.strptime(name, "year=%Y/month=%m").date() for name in names]

    def sizes(self) -> dict[date, FolderSize]:
        """Return the size of each month's folder, used later to detect newly landed data."""
        return {
            month: self._storage.size(folder_name(month)) for month in self.months()
        }

    def calendar(self) -> list[date]:
        """List every month from the first folder to the last, including months with no folder."""
        months = self.months()
        return month_range(months[0], months[-1]) if months else []

    def read(self, months: Sequence[date] | None = None) -> MonthlyFiles:
        """Read the given months or the whole `calendar`. Log and skip missing or unreadable ones."""
        months = self.calendar() if months is None else sorted(set(months))
        statuses = run_in_parallel(self.spark, self._inspect, months)
        groups: dict[frozenset, dict[StructType, list[str]]] = {}
        for status in statuses:
            if status.reason:
                log.warning("Skipping %s: %s", folder_name(status.month), status.reason)
            for schema, paths in status.paths.items():
                groups.setdefault(frozenset(status.paths), {}).setdefault(
                    schema, []
                ).extend(paths)
        return MonthlyFiles(statuses, [self._scans(group) for group in groups.values()])

    def read_files(self, files: Sequence[str]) -> list[DataFrame]:
        """Read files from these folders into one DataFrame per schema. Raises on a corrupt file."""
        return self._scans(group_files_by_schema(self.spark, files))

    def _inspect(self, month: date) -> MonthStatus:
        folder = folder_name(month)
        if not self._storage.exists(folder):
            return MonthStatus(month, "missing", f"there is no folder {folder}")
        try:
            return MonthStatus(month, "ok", paths=self._paths_by_schema(folder))
        except CorruptFilesError as error:
            return MonthStatus(month, "unreadable", str(error))

    def _paths_by_schema(self, folder: str) -> dict[StructType, list[str]]:
        """Map the merged schema to the folder, or group its files by schema if their types conflict."""
        try:
            return {
                read_merged_schema(self.spark, f"{self.root}/{folder}"): [
                    f"{self.root}/{folder}"
                ]
            }
        except TypeConflictError:
            names = self._storage.names(f"{folder}/{DATA_FILES}")
            return group_files_by_schema(
                self.spark, [f"{self.root}/{name}" for name in names]
            )

    def _scans(
        self, paths_by_schema: Mapping[StructType, Sequence[str]]
    ) -> list[DataFrame]:
        def read_with_schema(schema: StructType) -> DataFrame:
            reader = self.spark.read.schema(schema).option("basePath", self.root)
            df = reader.parquet(*paths_by_schema[schema])
            month_start = make_date("year", "month", lit(1))
            return df.withColumn(FILE_MONTH, month_start).drop("year", "month")

        return [
            read_with_schema(schema)
            for schema in sorted(paths_by_schema, key=StructType.simpleString)
        ]
