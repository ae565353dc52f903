"""Pre-aggregated mart totals, stored per silver partition to avoid rescanning unchanged data."""

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace

from farehouse.gold.marts import TOTALS, Mart, rollup_totals, totals
from farehouse.lake import Lake
from farehouse.operators.frames import aggregate_grouping_sets, create_report_df
from farehouse.silver.periods import with_calendar_columns
from farehouse.sources.table import LOCATION, folder_of

# Table metadata keys recording which files of each partition were aggregated, and at which grains.
_COVERED = "covered"
_GRAINS = "grains"


def build_marts_incrementally(lake: Lake, marts: Sequence[Mart]) -> list[DataFrame]:
    """Build the marts over all of silver, scanning only partitions changed since the last call."""
    totals_df = _refresh_totals(lake, marts)

    def build_mart(mart: Mart) -> DataFrame:
        grain_df = totals_df.filter(col("grain") == _grain_key(mart))
        if mart.first_year is not None:
            grain_df = grain_df.filter(col("pickup_year") >= mart.first_year)
        return mart.from_totals(grain_df.groupBy(*mart.keys).agg(*rollup_totals()))

    return [build_mart(mart) for mart in marts]


def _grain_key(mart: Mart) -> str:
    return ",".join(sorted({*mart.keys, "pickup_year"}))


def _refresh_totals(lake: Lake, marts: Sequence[Mart]) -> DataFrame:
    silver = lake.silver
    table = lake.table("gold/folder_totals")
    version = silver.current()
    metadata = table.current().notes
    grains = sorted({*metadata.get(_GRAINS, ()), *map(_grain_key, marts)})
    # Without a version file, another tool may have modified a partition's files at any time.
    previous_digests = (
        metadata[_COVERED] if version.number and grains == metadata.get(_GRAINS) else {}
    )
    digests = _partition_digests(version.parts)
    if previous_digests and previous_digests == digests:
        return table.read()

    unchanged = {
        folder for folder in digests if previous_digests.get(folder) == digests[folder]
    }
    trips_df = silver.located(
        [part for part in version.parts if folder_of(part) not in unchanged]
    )
    grouping_sets = {grain: [LOCATION, *grain.split(",")] for grain in grains}
    per_file_df = aggregate_grouping_sets(
        with_calendar_columns(trips_df), grouping_sets, *totals()
    )
    folder = regexp_replace(LOCATION, "/?[^/]*$", "").alias("folder")
    totals_df = per_file_df.groupBy(
        folder, *per_file_df.drop(LOCATION, *TOTALS).columns
    ).agg(*rollup_totals())
    if unchanged:
        unchanged_df = create_report_df(
            lake.spark, [(name,) for name in unchanged], "folder string"
        )
        totals_df = totals_df.unionByName(
            table.read().join(unchanged_df, "folder", "left_semi")
        )
    table.overwrite(
        totals_df, notes={_COVERED: digests if version.number else {}, _GRAINS: grains}
    )
    return table.read()


def _partition_digests(parts: Sequence[str]) -> dict[str, str]:
    """Return a digest of the active part paths in each partition folder."""
    digests = {folder: hashlib.sha256() for folder in map(folder_of, parts)}
    for part in sorted(parts):
        digests[folder_of(part)].update(part.encode())
    return {folder: digest.hexdigest()[:16] for folder, digest in digests.items()}
