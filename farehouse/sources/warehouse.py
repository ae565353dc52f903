"""Read and write tables in a warehouse, meaning any table store with a Spark connector."""

import hashlib
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

_SECRET_OPTION = re.compile("password|secret|token|credential", re.IGNORECASE)


@dataclass(frozen=True)
class Warehouse:
    """A connector and its options, in which `{table}` is a placeholder for the table name.

    For example: `Warehouse("jdbc", {"url": url, "dbtable": "reporting.{table}"})`.
    """

    format: str
    options: Mapping[str, str] = field(repr=False)

    def __post_init__(self) -> None:
        if not any("{table}" in value for value in self.options.values()):
            raise ValueError(
                "Some option must hold {table}, or each table would replace the last."
            )

    @classmethod
    def in_folder(cls, folder: str, file_format: str = "parquet") -> "Warehouse":
        """Create a file-based warehouse with one subfolder per table, for use by external tables."""
        return cls(file_format, {"path": folder.rstrip("/") + "/{table}"})

    def identity(self) -> str:
        """Return a short hash of the destination that is stable when secret options are rotated."""
        non_secret_options = sorted(
            option
            for option in self.options.items()
            if not _SECRET_OPTION.search(option[0])
        )
        return hashlib.sha256(
            repr((self.format, non_secret_options)).encode()
        ).hexdigest()[:8]

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table, creating it if it does not exist."""
        df.write.save(format=self.format, mode="overwrite", **self._options_for(table))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table through the connector."""
        return spark.read.load(format=self.format, **self._options_for(table))

    def _options_for(self, table: str) -> dict[str, str]:
        return {
            name: value.replace("{table}", table)
            for name, value in self.options.items()
        }
