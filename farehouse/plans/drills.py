"""Recovery drills: inject a failure, rerun the job, and report the state visible to readers.

Run these to validate a new cluster or file system before using it for the production lake.
"""

from collections.abc import Sequence
from dataclasses import replace
from typing import NoReturn

from pyspark.sql import DataFrame

from farehouse.lake import Lake
from farehouse.operators.frames import union_with_label
from farehouse.plans.monthly import Stage, run_stages
from farehouse.scratch import checkpoint_df
from farehouse.silver.merge import merge_updates
from farehouse.silver.probes import partition_totals


class DrillError(RuntimeError):
    """A failure injected by a recovery drill."""


def _inject_failure(_: object) -> NoReturn:
    raise DrillError("Stopped on purpose by a recovery drill.")


def simulate_interrupted_merge(lake: Lake, updates: DataFrame) -> DataFrame:
    """Fail a merge after it writes its files, rerun it twice, and report silver totals per phase."""

    def snapshot_partition_totals() -> DataFrame:
        return checkpoint_df(
            partition_totals(lake.silver.read(), "tip_amount", "tip_sum")
        )

    snapshots = {"before": snapshot_partition_totals()}
    try:
        merge_updates(lake.silver, updates, check=_inject_failure)
    except DrillError:
        snapshots["stopped"] = snapshot_partition_totals()
    for phase in ("resumed", "repeated"):
        merge_updates(lake.silver, updates)
        snapshots[phase] = snapshot_partition_totals()
    return union_with_label("phase", snapshots)


def simulate_interrupted_run(
    lake: Lake, stages: Sequence[Stage], failing_stage: str
) -> DataFrame:
    """Run the pipeline with one stage failing on every attempt, then resume without the fault."""
    faulty_stages = [
        replace(stage, run=_inject_failure) if stage.name == failing_stage else stage
        for stage in stages
    ]
    runs = {
        1: run_stages(lake, faulty_stages),
        2: run_stages(lake, stages, resume=True),
    }
    return union_with_label("run_no", runs)
