"""Data lake layout under a storage root. Every job takes a `Lake`."""

from dataclasses import dataclass

from pyspark.sql import SparkSession

from farehouse.scratch import new_scratch_folder
from farehouse.sources.monthly_folders import FILE_MONTH, MonthlyFolders
from farehouse.sources.table import Table
from farehouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Lake:
    """A storage root on any Spark-supported file system, and the session used to access it.

    `bronze_root` and `silver_root` override the default locations, to use existing monthly folders
    or an existing table of valid trips.
    """

    spark: SparkSession
    root: str
    bronze_root: str | None = None
    silver_root: str | None = None

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake in the session's shared scratch folder, for temporary runs."""
        return cls(spark, new_scratch_folder(spark, "lake"))

    def path(self, name: str) -> str:
        """Return the full path of `name` under the root."""
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str, *partition_by: str) -> Table:
        """Return the versioned table in the folder `name`."""
        return Table(self.spark, self.path(name), partition_by)

    @property
    def bronze(self) -> MonthlyFolders:
        """The raw trip files as they were delivered."""
        return MonthlyFolders(self.spark, self.bronze_root or self.path("bronze/trips"))

    @property
    def zones(self) -> Table:
        """The lookup table of zone names and districts."""
        return self.table("bronze/zones")

    @property
    def silver(self) -> Table:
        """The valid trips."""
        return Table(
            self.spark, self.silver_root or self.path("silver/trips"), ["pickup_month"]
        )

    @property
    def quarantine(self) -> Table:
        """The raw trips rejected during cleaning."""
        return self.table("silver/quarantine", FILE_MONTH)

    @property
    def warehouse(self) -> Warehouse:
        """The default warehouse for publishing marts."""
        return Warehouse.in_folder(self.path("warehouse"))
