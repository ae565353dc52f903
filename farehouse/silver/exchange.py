"""Export silver as plain Parquet, and import it from tables written by other tools."""

import logging
import uuid

from pyspark.sql import DataFrame

from farehouse.errors import JobError, require_equal
from farehouse.lake import Lake
from farehouse.operators.conform import TargetColumn, TargetSchema
from farehouse.silver.schema import SILVER_COLUMNS, TRIP_SCHEMA
from farehouse.silver.transform import finalize_silver
from farehouse.sources.parquet import write_parquet
from farehouse.sources.storage import Storage
from farehouse.sources.table import WRITE_OPTIONS

log = logging.getLogger(__name__)


def export_silver(lake: Lake, path: str) -> int:
    """Export the current rows to `path`, partitioned by `pickup_month`, and return the row count.

    The export has only the 28 silver columns and no table metadata. It is staged next to `path`
    and renamed into place only if the row counts match. A previous export is kept as a backup.
    Raises JobError if `path` contains anything other than a previous export.
    """
    spark = lake.spark
    rows = lake.silver.read().select(*SILVER_COLUMNS)
    target = Storage(spark, path)
    silver = Storage(spark, lake.silver.path)
    if f"{target.location()}/".startswith(f"{silver.location()}/"):
        raise JobError("An export needs a path outside the silver table.")
    if unexpected := set(target.names("*")) - set(
        target.names("{pickup_month=*,_SUCCESS}")
    ):
        raise JobError(
            f"{path} holds {min(unexpected)}, which is no part of an earlier export."
        )

    folder, _, name = target.location().rpartition("/")
    parent = Storage(spark, folder)
    run_id = uuid.uuid4().hex
    staging_name = f"{name}.draft-{run_id}"
    backup_name = f"{name}.replaced-{run_id}"
    write_parquet(rows, f"{folder}/{staging_name}", ["pickup_month"], **WRITE_OPTIONS)
    exported_count = (
        spark.read.schema(rows.schema).parquet(f"{folder}/{staging_name}").count()
    )
    require_equal("Exported rows", exported_count, rows.count())
    if exported_count == 0:
        # Readers need at least one file to infer the schema.
        rows.drop("pickup_month").write.parquet(
            f"{folder}/{staging_name}/pickup_month=1"
        )
    if parent.exists(name):
        parent.rename(name, backup_name)
        log.info(
            "The earlier export is now %s/%s and can be removed.", folder, backup_name
        )
    parent.rename(staging_name, name)
    return exported_count


def import_silver(lake: Lake, rows: DataFrame) -> None:
    """Overwrite silver with externally cleaned trips that use the silver column names.

    No rows are dropped. Trip columns are cast to the silver types and the others are recomputed,
    so that keys match in later merges. Plain Parquet in the silver layout needs no import.
    """
    columns = tuple(
        TargetColumn(column.name, column.data_type) for column in TRIP_SCHEMA.columns
    )
    if missing := [
        column.name for column in columns if not column.find_in(rows.schema)
    ]:
        raise JobError(f"The table lacks the columns {', '.join(missing)}.")
    lake.silver.overwrite(finalize_silver(TargetSchema(columns).conform(rows)))
