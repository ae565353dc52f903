"""CLI subcommands. Each passes its options to one job and uses its docstring as help text."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from farehouse import defaults
from farehouse.bronze import jobs as bronze_jobs
from farehouse.bronze import probe
from farehouse.bronze.schema import WIDE_SCHEMA
from farehouse.cli.reports import REPORTS, LakeReader
from farehouse.errors import JobError
from farehouse.functions.times import month_range
from farehouse.gold import jobs as gold_jobs
from farehouse.gold import sketches
from farehouse.lake import Lake
from farehouse.plans.monthly import build_monthly_stages, run_stages
from farehouse.quality.changes import overwritten_values
from farehouse.silver import exchange, load
from farehouse.silver.merge import preview_merge
from farehouse.silver.quarantine import write_quarantine
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.sources.warehouse import Warehouse
from farehouse.streaming import aggregates, cutoff, trips, validation
from farehouse.streaming.feed import Feed
from farehouse.tips import refresh, scoring, training
from farehouse.tips.models import FittedModel
from farehouse.tips.registry import ModelRegistry

Run = Callable[[Lake, Namespace], DataFrame | None]
Option = tuple[str, dict]


class Command(NamedTuple):
    """A subcommand's handler and its flags with their `argparse` settings."""

    run: Run
    options: tuple[Option, ...]


COMMANDS: dict[str, Command] = {}


def _command(*options: Option) -> Callable[[Run], Run]:
    def register(handler: Run) -> Run:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(handler, options)
        return handler

    return register


def _make_option(flag: str, help_text: str, **kwargs: object) -> Option:
    return flag, {"help": help_text, **kwargs}


def month(text: str) -> date:
    """Parse a month such as '2023-06'."""
    return datetime.strptime(text, "%Y-%m").date()


def months(text: str) -> list[date]:
    """Parse a single month ('2023-06') or an inclusive range ('2023-01..2023-12')."""
    start, _, end = text.partition("..")
    parsed_months = month_range(month(start), month(end or start))
    if not parsed_months:
        raise ValueError(f"{text} ends before it starts.")
    return parsed_months


def setting(text: str) -> tuple[str, str]:
    """Parse a 'name=value' pair."""
    name, value = text.split("=", 1)
    return name, value


_MONTHS = _make_option(
    "--months", "YYYY-MM or YYYY-MM..YYYY-MM; by default all", type=months
)
_YEAR = _make_option(
    "--year", "the pickup year to work on", type=int, default=defaults.TARGET_YEAR
)
_SAMPLE = _make_option(
    "--sample-rows", "the size of the sample", type=int, default=defaults.SAMPLE_ROWS
)
_WAREHOUSE = (
    _make_option("--format", "the warehouse's Spark connector", default="parquet"),
    _make_option(
        "--option",
        "NAME=VALUE for it; {table} is the table",
        type=setting,
        action="append",
    ),
)

_PREVIEWS = {"keys": preview_merge, "columns": overwritten_values}

_STREAMS = {
    "ingest": trips.start_ingest,
    "follow": trips.start_bronze_follower,
    "merge": trips.start_merge,
    "dedupe": trips.start_dedupe,
    "score": lambda lake, feed: trips.start_scoring(
        lake, feed, ModelRegistry(lake).load()
    ),
    "hourly": aggregates.start_hourly_mart,
    "windows": lambda lake, feed: aggregates.start_district_windows(
        lake, feed, lake.zones.read()
    ),
    "validate": validation.start_validation,
    "daily-totals": cutoff.start_daily_totals,
}


def _build_warehouse(lake: Lake, args: Namespace) -> Warehouse:
    return Warehouse(args.format, dict(args.option or lake.warehouse.options))


@_command(
    _make_option("path", "a Parquet file or folder of raw trips in one layout"),
    _make_option(
        "--month", "YYYY-MM, for a file without a file_month column", type=month
    ),
    _make_option(
        "--add", "keep the files that these months have already", action="store_true"
    ),
)
def land(lake: Lake, args: Namespace) -> None:
    """Write raw trips unchanged to their monthly bronze partitions, replacing only those months."""
    raw_df = lake.spark.read.parquet(args.path)
    with_month_df = (
        raw_df.withColumn(FILE_MONTH, lit(args.month)) if args.month else raw_df
    )
    lake.bronze.land(with_month_df, add=args.add)


@_command(
    _make_option("path", "a Parquet table of location_id, district and zone_name")
)
def land_zones(lake: Lake, args: Namespace) -> None:
    """Overwrite the zone lookup table."""
    lake.zones.overwrite(lake.spark.read.parquet(args.path))


@_command(_MONTHS)
def validate_bronze(lake: Lake, args: Namespace) -> DataFrame:
    """Read the bronze months as one table and count rows and nulls; fail on an unreadable month."""
    return bronze_jobs.validate(lake, args.months)


@_command(_MONTHS)
def probe_bronze(lake: Lake, args: Namespace) -> DataFrame:
    """Profile each bronze month, detect schema drift and write a JSON report."""
    return probe.probe_bronze(lake, args.months).months


@_command(
    _make_option(
        "--mode", "rebuild, or upsert by key", choices=load.MODES, default="overwrite"
    ),
    _make_option("--updates", "merge these corrections instead of the bronze months"),
    _make_option(
        "--keep-source-month", "store each row's file_month", action="store_true"
    ),
    _MONTHS,
)
def silver(lake: Lake, args: Namespace) -> None:
    """Conform, clean and enrich the raw trips into the silver table."""
    updates_df = lake.spark.read.parquet(args.updates) if args.updates else None
    keep_month = args.keep_source_month
    load.build_silver(
        lake,
        args.mode,
        months=args.months,
        updates=updates_df,
        keep_source_month=keep_month,
    )


@_command()
def load_new_months(lake: Lake, _args: Namespace) -> DataFrame:
    """Incrementally load the bronze months that are not yet in silver."""
    return load.load_new_months(lake)


@_command(_make_option("month", "YYYY-MM", type=month))
def reload_month(lake: Lake, args: Namespace) -> DataFrame:
    """Replace the silver rows that came from one monthly file, after it has been reissued."""
    return load.reload_month(lake, args.month)


@_command(
    _make_option("path", "a Parquet table of corrections"),
    _make_option(
        "--preview",
        "only count what would change, by key or by column",
        choices=_PREVIEWS,
    ),
)
def apply_delivery(lake: Lake, args: Namespace) -> DataFrame | None:
    """Merge corrections into silver and refresh the affected months of the monthly mart."""
    updates_df = lake.spark.read.parquet(args.path)
    if args.preview:
        return _PREVIEWS[args.preview](lake.silver.read(), updates_df)
    gold_jobs.merge_and_refresh(lake, updates_df)
    return None


@_command()
def compact(lake: Lake, _args: Namespace) -> DataFrame:
    """Compact small files in the silver table into fewer, larger files."""
    return load.compact_silver(lake)


@_command(_make_option("path", "a new folder, or that of an earlier export"))
def export_silver(lake: Lake, args: Namespace) -> None:
    """Export the current silver snapshot as plain partitioned Parquet for external tools."""
    exchange.export_silver(lake, args.path)


@_command(
    _make_option("path", "a table of cleaned trips under the silver column names"),
    _make_option("--format", "its Spark connector", default="parquet"),
)
def import_silver(lake: Lake, args: Namespace) -> None:
    """Overwrite silver with trips from a table in another format or layout."""
    exchange.import_silver(lake, lake.spark.read.load(args.path, args.format))


@_command()
def quarantine(lake: Lake, _args: Namespace) -> None:
    """Quarantine bronze rows that fail the cleaning rules, with their rejection reasons."""
    raw_df = WIDE_SCHEMA.unite(
        lake.bronze.read().require_any().layouts, keep=[FILE_MONTH]
    )
    write_quarantine(lake.quarantine, raw_df)


@_command()
def gold(lake: Lake, _args: Namespace) -> None:
    """Rebuild the hourly, location and monthly marts from the full silver table."""
    gold_jobs.build_gold(lake)


@_command(
    _make_option(
        "--first-year",
        "the first year kept",
        type=int,
        default=defaults.FIRST_PLAUSIBLE_YEAR,
    )
)
def gold_monthly(lake: Lake, args: Namespace) -> None:
    """Rebuild the monthly mart, excluding implausible years caused by corrupt timestamps."""
    gold_jobs.build_monthly(lake, args.first_year)


@_command(_MONTHS)
def sketch_months(lake: Lake, args: Namespace) -> None:
    """Write the sketches used by the distinct-counts report."""
    cleaned_df = load.cleaned_trips(lake.bronze.read(args.months).require_any().layouts)
    sketches.write_distinct_sketches(sketches.sketch_table(lake), cleaned_df)


@_command(*_WAREHOUSE)
def publish(lake: Lake, args: Namespace) -> DataFrame:
    """Overwrite the warehouse tables for the three marts and verify each load."""
    return gold_jobs.publish(lake, _build_warehouse(lake, args))


@_command(
    _make_option("inputs", "the Parquet table of the features of each version"),
    _make_option("nodes", "the Parquet table of their tree nodes"),
)
def import_trees(lake: Lake, args: Namespace) -> None:
    """Register tip models stored as tables, preserving their version numbers."""
    ModelRegistry(lake).import_tables(
        *map(lake.spark.read.parquet, (args.inputs, args.nodes))
    )


@_command(
    _make_option("path", "a saved PipelineModel that starts with a VectorAssembler")
)
def import_pipeline(lake: Lake, args: Namespace) -> None:
    """Register an externally trained Spark ML tip model as the next version."""
    ModelRegistry(lake).register(FittedModel.load(args.path))


@_command(_make_option("version", "a registered version", type=int))
def promote(lake: Lake, args: Namespace) -> None:
    """Set the active version of the tip model."""
    ModelRegistry(lake).promote(args.version)


@_command(
    _make_option(
        "--depth",
        "the depth of a tree",
        type=int,
        default=training.TreeSettings.max_depth,
    ),
    _make_option(
        "--trees",
        "the number of trees",
        type=int,
        default=training.TreeSettings.tree_count,
    ),
    _YEAR,
    _SAMPLE,
)
def train(lake: Lake, args: Namespace) -> DataFrame:
    """Train and register a tip model, and evaluate it on the holdout months."""
    trips_df = lake.silver.read()
    registry = ModelRegistry(lake)
    settings = training.TreeSettings(max_depth=args.depth, tree_count=args.trees)
    _, holdout = training.train(
        trips_df, registry, settings, args.year, sample_rows=args.sample_rows
    )
    return scoring.metrics_table(holdout)


@_command(
    _make_option("--depths", "the depths to try", type=int, nargs="+", required=True),
    _make_option(
        "--trees", "the numbers of trees to try", type=int, nargs="+", required=True
    ),
    _YEAR,
)
def tune(lake: Lake, args: Namespace) -> DataFrame:
    """Run a grid search over tree depth and tree count, and register the best model."""
    trips_df = lake.silver.read()
    registry = ModelRegistry(lake)
    return training.tune(trips_df, registry, args.depths, args.trees, args.year)


@_command(_make_option("month", "YYYY-MM", type=month))
def watch_model(lake: Lake, args: Namespace) -> DataFrame:
    """Evaluate the active model on one month; retrain if degraded and promote if improved."""
    year = args.month.year
    month_number = args.month.month
    return refresh.watch_model(
        lake.silver.read(), ModelRegistry(lake), year, [month_number]
    )


@_command(
    _make_option("--all", "score every trip instead of a sample", action="store_true"),
    _make_option("--version", "by default the one in use", type=int),
    _YEAR,
    _SAMPLE,
)
def score(lake: Lake, args: Namespace) -> DataFrame:
    """Predict tips with a saved model and store the scores."""
    if args.all:
        return scoring.metrics_table(scoring.score_year(lake, args.year, args.version))
    return scoring.score_sample(
        lake, args.year, args.sample_rows, version=args.version
    ).metrics


@_command(
    _make_option("--incremental", "only add new months to silver", action="store_true"),
    _make_option(
        "--resume", "continue the last run if it stopped early", action="store_true"
    ),
    _make_option(
        "--retries", "further attempts for a failed stage", type=int, default=1
    ),
    _make_option("--retry-delay", "seconds between attempts", type=float, default=300),
    _YEAR,
    *_WAREHOUSE,
)
def monthly(lake: Lake, args: Namespace) -> DataFrame:
    """Run the probe, silver, gold, monthly mart, publishing and scoring stages in order."""
    stages = build_monthly_stages(
        _build_warehouse(lake, args), args.year, incremental=args.incremental
    )
    results_df = run_stages(
        lake,
        stages,
        resume=args.resume,
        retries=args.retries,
        retry_delay_seconds=args.retry_delay,
    )
    if failure := results_df.filter(col("status") == "failed").first():
        raise JobError(
            f"Stage {failure.stage} failed; continue with --resume. {failure.error}"
        )
    return results_df


@_command(
    _make_option("job", "the stream to start or resume", choices=_STREAMS),
    _make_option(
        "--inbox", "the folder in which files arrive; by default the bronze folders"
    ),
    _make_option(
        "--schema", "the columns of files in another layout, as 'name type, ...'"
    ),
    _make_option(
        "--keep-running", "wait for more files instead of ending", action="store_true"
    ),
)
def stream(lake: Lake, args: Namespace) -> None:
    """Process the files that have arrived since this stream last ran."""
    source_dir = args.inbox or lake.bronze.root
    checkpoint_dir = lake.path(f"progress/{args.job}")
    feed = Feed(
        source_dir, checkpoint_dir, keep_running=args.keep_running, schema=args.schema
    )
    _STREAMS[args.job](lake, feed).awaitTermination()


@_command(
    _make_option("name", ", ".join(REPORTS), choices=REPORTS, metavar="NAME"), _YEAR
)
def report(lake: Lake, args: Namespace) -> DataFrame:
    """Compute a profile, audit, dashboard feed or model evaluation without modifying the lake."""
    return REPORTS[args.name](LakeReader(lake, args.year))
