"""Merge a batch into a table at a cost that scales with the batch size, not the table size.

One narrow scan of the affected partitions finds the files that contain the batch's keys, and only
those files are rewritten. A small batch is broadcast, so target rows are rewritten without a shuffle.
For a large batch, a Bloom filter is built on its keys and only target rows that pass it are shuffled.
"""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, first, lit, xxhash64

from farehouse.limits import BROADCAST_BYTES
from farehouse.operators.frames import union_all
from farehouse.operators.joins import estimate_size_bytes
from farehouse.operators.key_filter import KeyFilter
from farehouse.operators.upsert import (
    find_affected_groups,
    match_keys,
    unmatched,
    update_matched,
    upsert_rows,
)
from farehouse.scratch import temporary_copy
from farehouse.sources.table import (
    LOCATION,
    IS_MISPLACED,
    WRITE_OPTIONS,
    Check,
    Table,
    aggregate_by_file,
)


@dataclass(frozen=True)
class Incoming:
    """A staged batch to merge into a table. The key is never null and determines the partition."""

    table: Table
    rows: DataFrame
    key: str
    row_count: int
    byte_count: int
    is_small: bool
    partitions: Sequence[Sequence]
    in_range: Column

    @classmethod
    def measure(
        cls,
        table: Table,
        staged_df: DataFrame,
        key: str,
        range_column: str | None = None,
    ) -> "Incoming":
        """Collect size, partition and range statistics for an already materialized batch.

        `range_column` names a column, such as a timestamp, that is also determined by the key. The
        key lookup then skips all Parquet row groups outside the batch's ranges for that column.
        """
        range_field = staged_df.schema[range_column or key]
        partition_values = (
            col(name).cast("string") for name in table.current().partition_by
        )
        stats_df = staged_df.groupBy(
            array(*partition_values).cast("array<string>").alias("partition")
        ).agg(
            F.count("*").alias("rows"),
            estimate_size_bytes(staged_df.schema).alias("bytes"),
            array(F.min(range_field.name), F.max(range_field.name))
            .cast("array<string>")
            .alias("ends"),
        )
        partition_stats = stats_df.collect()
        byte_count = sum(stats.bytes for stats in partition_stats)
        range_predicates = (
            col(range_field.name).between(
                *(lit(bound).cast(range_field.dataType) for bound in stats.ends)
            )
            for stats in partition_stats
        )
        return cls(
            table,
            staged_df,
            key,
            sum(stats.rows for stats in partition_stats),
            byte_count,
            byte_count <= BROADCAST_BYTES.of(table.spark),
            [stats.partition for stats in partition_stats],
            reduce(operator.or_, range_predicates, lit(False)),
        )

    def merge(
        self,
        *,
        version: Sequence[str] = (),
        notes: Mapping | None = None,
        check: Check | None = None,
    ) -> None:
        """Upsert the batch: update target rows with a matching key and insert the remaining rows.

        The batch must have one row per key. With `version` columns, a file is not rewritten if its
        matching rows are already up to date.
        """
        if not (parts := self.table.parts_of(self.partitions)):
            self._commit([], self.rows, [], notes, check)
            return
        with temporary_copy(self._matches(parts, version)) as matches_df:
            outdated_files = list(
                aggregate_by_file(matches_df.filter("is_outdated"), F.count("*"))
            )
            candidates_df, *passthrough_dfs = self._sorted_out(
                self.table.read(outdated_files)
            )
            if self.is_small:
                updated_df = update_matched(
                    candidates_df, self.rows, self.key, version=version, broadcast=True
                )
                inserts_df = unmatched(matches_df, self.rows, self.key, broadcast=True)
                self._commit([updated_df], inserts_df, outdated_files, notes, check)
            else:
                upserted_df = upsert_rows(
                    candidates_df, self.rows, self.key, matches_df, version=version
                )
                self._commit(passthrough_dfs, upserted_df, outdated_files, notes, check)

    def replace(self, *, notes: Mapping | None = None) -> None:
        """Delete target rows with a matching key and insert the batch, which may repeat keys.

        A file that contains only matching keys is dropped without being read again.
        """
        matched_files, retained_dfs = {}, []
        if parts := self.table.parts_of(self.partitions):
            matched_files = self._files_with_keys(parts)
        if mixed_files := [
            file for file, has_other_keys in matched_files.items() if has_other_keys
        ]:
            candidates_df, *passthrough_dfs = self._sorted_out(
                self.table.read(mixed_files)
            )
            keys_df = self.rows.select(self.key)
            keys_df = broadcast(keys_df) if self.is_small else keys_df.distinct()
            retained_dfs = [
                candidates_df.join(keys_df, self.key, "left_anti"),
                *passthrough_dfs,
            ]
        self._commit(retained_dfs, self.rows, list(matched_files), notes)

    @cached_property
    def _filter(self) -> KeyFilter:
        return KeyFilter.of(self.rows, xxhash64(self.key), self.row_count)

    def _sorted_out(self, target_df: DataFrame) -> list[DataFrame]:
        """Split target rows into join candidates, followed by any rows that can skip the join."""
        if self.is_small:
            return [target_df]
        key_hash = xxhash64(self.key)
        return [
            self._filter.candidates(target_df, key_hash),
            self._filter.strangers(target_df, key_hash),
        ]

    def _candidates(self, parts: Sequence[str]) -> DataFrame:
        return self._sorted_out(self.table.located(parts).filter(self.in_range))[0]

    def _matches(self, parts: Sequence[str], version: Sequence[str] = ()) -> DataFrame:
        candidates_df = self._candidates(parts)
        return match_keys(
            candidates_df,
            self.rows,
            self.key,
            LOCATION,
            version=version,
            broadcast=self.is_small,
        )

    def _files_with_keys(self, parts: Sequence[str]) -> dict[str, bool]:
        """Map each file that contains a batch key to whether it may also contain other keys."""
        if self.is_small:
            match_counts, mixed_files = (
                aggregate_by_file(self._matches(parts), F.sum("copies")),
                set(),
            )
        else:
            # Shuffle hashes instead of file names. At worst, a collision rewrites both files.
            candidates_df = self._candidates(parts)
            file_hash = xxhash64(LOCATION)
            affected_groups = dict(
                find_affected_groups(
                    candidates_df, self.rows, self.key, file_hash
                ).collect()
            )
            file_stats = aggregate_by_file(
                candidates_df, first(file_hash), F.count("*")
            )
            match_counts = {
                file: [count]
                for file, (group, count) in file_stats.items()
                if group in affected_groups
            }
            mixed_files = {
                file
                for file, (group, _) in file_stats.items()
                if affected_groups.get(group)
            }
        total_counts = (
            aggregate_by_file(self.table.located(list(match_counts)), F.count("*"))
            if match_counts
            else {}
        )
        return {
            file: file in mixed_files or match_counts[file] != total_counts[file]
            for file in match_counts
        }

    def _commit(
        self,
        rewritten_dfs: Sequence[DataFrame],
        new_df: DataFrame,
        replacing: Sequence[str],
        notes: Mapping | None,
        check: Check | None = None,
    ) -> None:
        """Write all rows in one commit, rebalancing a small batch's new rows to avoid small files."""
        if self.is_small:
            new_df = new_df.drop(IS_MISPLACED).hint(
                "rebalance", *self.table.current().partition_by
            )
        output_df = union_all([*rewritten_dfs, new_df])
        self.table.append(
            output_df, replacing=replacing, notes=notes, check=check, rebalance=False
        )


@contextmanager
def staged(
    table: Table, df: DataFrame, key: str, range_column: str | None = None
) -> Iterator[Incoming]:
    """Materialize `df`, because a merge reads it several times, and collect its statistics."""
    with temporary_copy(df, **WRITE_OPTIONS) as staged_df:
        yield Incoming.measure(table, staged_df, key, range_column)


def share_broadcast_budget(batches: Iterable[Incoming]) -> Iterator[Incoming]:
    """Yield the batches, keeping `is_small` only on those that together fit the broadcast limit.

    Broadcast rows pass through the driver, so many small batches could otherwise exhaust its memory.
    """
    used_bytes = 0
    for batch in batches:
        fits_budget = (
            batch.is_small
            and used_bytes + batch.byte_count <= BROADCAST_BYTES.of(batch.table.spark)
        )
        used_bytes += batch.byte_count if fits_budget else 0
        yield replace(batch, is_small=fits_budget)


def increment_aggregates(
    table: Table, increments_df: DataFrame, keys: Sequence[str], notes: Mapping
) -> None:
    """Increment the sums in a small aggregate table, committing the rewrite and `notes` atomically."""
    sums = (
        F.sum(name).alias(name) for name in increments_df.columns if name not in keys
    )
    parts = table.current().parts
    totals_df = table.read(parts).unionByName(increments_df).groupBy(*keys).agg(*sums)
    table.append(totals_df, replacing=parts, notes=notes)
