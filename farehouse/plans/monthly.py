"""The monthly pipeline: six sequential stages, each reading persisted upstream output."""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, astuple, dataclass, field, replace

from pyspark.sql import DataFrame

from farehouse.bronze.probe import probe_bronze, reports
from farehouse.defaults import TARGET_YEAR
from farehouse.gold.jobs import publish, update_gold
from farehouse.gold.marts import MONTHLY
from farehouse.lake import Lake
from farehouse.operators.frames import create_report_df
from farehouse.silver.load import (
    build_silver,
    load_new_months,
    loaded_months,
    skipped_months,
)
from farehouse.sources.storage import Journal
from farehouse.sources.warehouse import Warehouse
from farehouse.tips.scoring import score_sample

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageOutcome:
    """A stage's result: 'ok', 'failed', 'blocked' (upstream failure) or 'skipped' (already done)."""

    status: str = "ok"
    attempts: int = 0
    row_count: int | None = None
    scored_rows: int | None = None
    rmse: float | None = None
    error: str | None = None
    skipped_months: str | None = None


@dataclass(frozen=True)
class Stage:
    """A named job. It must be idempotent, and returns metrics computed from persisted data.

    `parameters` holds the settings that affect its result, as strings or numbers.
    """

    name: str
    run: Callable[[Lake], StageOutcome]
    parameters: Mapping[str, object] = field(default_factory=dict)


def build_monthly_stages(
    warehouse: Warehouse | None = None,
    year: int = TARGET_YEAR,
    *,
    incremental: bool = False,
) -> list[Stage]:
    """Build the pipeline stages, from the bronze probe through scoring.

    A full refresh rebuilds silver from bronze, discarding any merged corrections. An `incremental`
    run preserves them: it loads only new months, and probes only those plus the first month.
    """

    def run_bronze_probe(lake: Lake) -> StageOutcome:
        months = lake.bronze.calendar()
        if incremental:
            months = [*months[:1], *set(months).difference(loaded_months(lake.silver))]
        report = reports(lake).read_json(probe_bronze(lake, months).report_name)
        row_count = report["summary"]["total_rows"]
        unreadable_months = report["summary"]["months_error"]
        return StageOutcome(
            row_count=row_count, skipped_months=", ".join(unreadable_months) or None
        )

    def load_silver(lake: Lake) -> StageOutcome:
        if incremental:
            failed_loads = (
                load_new_months(lake).filter("action = 'unreadable'").collect()
            )
            row_count = lake.silver.read().count()
            unreadable_months = [f"{row.file_month:%Y-%m}" for row in failed_loads]
        else:
            row_count = sum(build_silver(lake).values())
            unreadable_months = skipped_months(lake.silver)
        return StageOutcome(
            row_count=row_count, skipped_months=", ".join(unreadable_months) or None
        )

    def update_marts(lake: Lake) -> StageOutcome:
        return StageOutcome(
            row_count=sum(size.rows for size in update_gold(lake).values())
        )

    def update_monthly_mart(lake: Lake) -> StageOutcome:
        return StageOutcome(row_count=update_gold(lake, [MONTHLY])[MONTHLY.name].rows)

    def load_warehouse(lake: Lake) -> StageOutcome:
        tables = publish(lake, warehouse).collect()
        return StageOutcome(row_count=sum(table.published_rows for table in tables))

    def score_trips(lake: Lake) -> StageOutcome:
        run = score_sample(lake, year)
        metrics = dict(run.metrics.collect())
        scored_rows = int(metrics["scored_rows"])
        return StageOutcome(
            row_count=run.candidate_rows, scored_rows=scored_rows, rmse=metrics["RMSE"]
        )

    return [
        Stage("bronze_probe", run_bronze_probe, {"incremental": incremental}),
        Stage("silver", load_silver, {"incremental": incremental}),
        Stage("gold", update_marts),
        Stage("gold_monthly", update_monthly_mart),
        Stage(
            "publish", load_warehouse, {"warehouse": warehouse and warehouse.identity()}
        ),
        Stage("score", score_trips, {"year": year}),
    ]


def run_stages(
    lake: Lake,
    stages: Sequence[Stage],
    *,
    resume: bool = False,
    retries: int = 1,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Run the stages in order, stopping if one exhausts its retries, and return one row per stage.

    Each outcome is written to the lake's journal immediately. With `resume`, stages completed in
    the previous run are skipped without verifying their output. Resuming requires an incomplete
    run with the same stages, parameters and bronze files; otherwise all stages run.
    """
    journal = Journal(lake.spark, lake.path("runs"))
    entry_no, previous_run = journal.latest()
    inputs = _snapshot_inputs(lake, stages)
    outcomes = (
        dict(previous_run["stages"])
        if resume and _can_resume(previous_run, inputs)
        else {}
    )
    journal.write(entry_no + 1, {"inputs": inputs, "stages": outcomes})

    report_rows, blocked = [], False
    for stage_no, stage in enumerate(stages, start=1):
        if blocked:
            outcome = StageOutcome("blocked")
        elif _is_done(outcomes, stage.name):
            outcome = replace(
                StageOutcome(**outcomes[stage.name]), status="skipped", attempts=0
            )
        else:
            outcome = _run_with_retries(lake, stage, retries, retry_delay_seconds)
            blocked = outcome.status == "failed"
        outcomes[stage.name] = asdict(outcome)
        journal.write(entry_no + 1 + stage_no, {"inputs": inputs, "stages": outcomes})
        report_rows.append((stage_no, stage.name, *astuple(outcome)))
    return create_report_df(
        lake.spark,
        report_rows,
        "stage_no int, stage string, status string, attempts int, row_count bigint, "
        "scored_rows bigint, rmse double, error string, skipped_months string",
    )


def _snapshot_inputs(lake: Lake, stages: Sequence[Stage]) -> dict:
    """Return the run's inputs in a form that is unchanged by a JSON round trip."""
    return {
        "stages": {stage.name: dict(stage.parameters) for stage in stages},
        "paths": [lake.bronze.root, lake.silver.path],
        "bronze": {
            f"{month:%Y-%m}": list(size) for month, size in lake.bronze.sizes().items()
        },
    }


def _is_done(outcomes: Mapping, stage_name: str) -> bool:
    return outcomes.get(stage_name, {}).get("status") in ("ok", "skipped")


def _can_resume(previous_run: Mapping, inputs: Mapping) -> bool:
    if previous_run.get("inputs") != inputs:
        log.warning(
            "No earlier run had these parameters and bronze files; starting afresh."
        )
        return False
    if all(
        _is_done(previous_run["stages"], stage_name) for stage_name in inputs["stages"]
    ):
        log.warning("The last run has finished; starting afresh.")
        return False
    return True


def _run_with_retries(
    lake: Lake, stage: Stage, retries: int, delay_seconds: float
) -> StageOutcome:
    attempt = 1
    while True:
        try:
            return replace(stage.run(lake), attempts=attempt)
        except Exception as error:
            log.exception("Stage %s failed in attempt %d.", stage.name, attempt)
            if attempt > retries:
                return StageOutcome(
                    "failed", attempt, error=f"{type(error).__name__}: {error}"
                )
        time.sleep(delay_seconds)
        attempt += 1
