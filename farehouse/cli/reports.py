"""Registry of available reports and the reader that loads their inputs from the lake."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from farehouse.bronze import jobs, profile
from farehouse.bronze.schema import WIDE_SCHEMA
from farehouse.errors import JobError
from farehouse.gold import dashboards, drilldown, sketches, speeds
from farehouse.gold.marts import HOURLY, LOCATION, MONTHLY, Mart
from farehouse.lake import Lake
from farehouse.operators.frames import create_report_df
from farehouse.quality import changes, distributions, feeds, reconciliation
from farehouse.silver import keys, probes
from farehouse.silver.periods import picked_up_in
from farehouse.silver.schema import TRIP_SCHEMA
from farehouse.silver.transform import CLEANING_RULES, clean
from farehouse.sources.monthly_folders import FILE_MONTH
from farehouse.streaming import aggregates, cutoff, validation
from farehouse.tips import baselines, evaluation, features, training
from farehouse.tips.models import TipModel, TreeModel
from farehouse.tips.registry import ModelRegistry


@dataclass(frozen=True)
class LakeReader:
    """Reader for report inputs. `year` is the pickup year used by the tip reports."""

    lake: Lake
    year: int

    def layouts(self) -> list[DataFrame]:
        """Return the readable bronze months as one DataFrame per schema."""
        return self.lake.bronze.read().require_any().layouts

    def months(self) -> list[DataFrame]:
        """Return bronze data with no month split across DataFrames, for monthly profiling."""
        return self.lake.bronze.read().require_any().whole_months

    def wide(self) -> DataFrame:
        """Return all bronze rows with raw column names and widened types."""
        return WIDE_SCHEMA.unite(self.layouts(), keep=[FILE_MONTH])

    def conformed(self) -> DataFrame:
        """Return all bronze rows conformed to the silver column names."""
        return TRIP_SCHEMA.unite(self.layouts(), keep=[FILE_MONTH])

    def silver(self) -> DataFrame:
        """Read the valid trips from the silver table."""
        return self.lake.silver.read()

    def unused_folders(self) -> DataFrame:
        """List paths referenced only by earlier silver versions or abandoned writes."""
        paths = self.lake.silver.superseded_paths()
        return create_report_df(
            self.lake.spark, [(path,) for path in paths], "path string"
        )

    def zones(self) -> DataFrame:
        """Read the zone lookup table."""
        return self.lake.zones.read()

    def mart(self, mart: Mart) -> DataFrame:
        """Read a mart with its sort keys as the leading columns."""
        return (
            mart.table(self.lake)
            .read()
            .select(*mart.order, mart.count_column, *mart.measures)
        )

    def features(self) -> DataFrame:
        """Build the feature rows for `year` using the stored marts."""
        trips_df = self.silver().filter(picked_up_in(self.year))
        return features.Enricher.from_lake(self.lake).feature_rows(
            trips_df, keep=["pickup_month"]
        )

    def scored(self) -> DataFrame:
        """Return the feature rows with predictions from the active model."""
        return ModelRegistry(self.lake).load().predict(self.features())

    def leakage(self) -> DataFrame:
        """Compare the active model's errors using marts from all months vs. prior months only."""
        return evaluation.leakage(
            ModelRegistry(self.lake).load(), self.silver(), self.year
        )

    def model_inputs(self) -> DataFrame:
        """Return the input features expected by each registered model version."""
        return ModelRegistry(self.lake).inputs()

    def models(self) -> dict[int, TipModel]:
        """Load all registered models, keyed by version."""
        registry = ModelRegistry(self.lake)
        return {version: registry.load(version) for version in registry.versions()}

    def trees(self) -> TreeModel:
        """Load the active model for tree inspection; raise `JobError` if not a `TreeModel`."""
        model = ModelRegistry(self.lake).load()
        if not isinstance(model, TreeModel):
            raise JobError(
                "This report needs a model that was imported as tables of tree nodes."
            )
        return model


REPORTS: dict[str, Callable[[LakeReader], DataFrame]] = {
    # Bronze
    "read-status": lambda reader: jobs.read_status(reader.lake),
    "raw-trips": LakeReader.wide,
    "schema-drift": lambda reader: profile.drift_from_first_month(reader.months()),
    "nulls": lambda reader: profile.null_profile(reader.months()),
    "numbers": lambda reader: profile.numeric_profile(reader.months()),
    "codes": lambda reader: profile.code_frequencies(reader.wide()),
    "cast-losses": lambda reader: TRIP_SCHEMA.losses(reader.layouts(), [FILE_MONTH]),
    "cleaning-funnel": lambda reader: CLEANING_RULES.funnel(reader.conformed()),
    "clamped-amounts": lambda reader: changes.summarize_clamped_amounts(
        reader.conformed()
    ),
    "misfiled-trips": lambda reader: feeds.timeliness_by_file(reader.conformed()),
    "vendor-scorecard": lambda reader: feeds.vendor_scorecard(reader.conformed()),
    "charge-totals": lambda reader: feeds.summarize_total_discrepancies(
        reader.conformed()
    ),
    "reversed-fares": lambda reader: feeds.match_reversals(reader.conformed()),
    "zone-usage": lambda reader: feeds.zone_usage(reader.conformed(), reader.zones()),
    "extreme-trips": lambda reader: probes.extreme_trips(clean(reader.conformed())),
    # Silver
    "silver-columns": lambda reader: probes.describe_table(reader.lake.silver),
    "silver-tips": lambda reader: probes.tips_by_year(reader.silver(), reader.year),
    "key-collisions": lambda reader: keys.key_collisions(reader.silver()),
    "volume-gaps": lambda reader: feeds.volume_gaps(reader.silver(), reader.year),
    "outliers": lambda reader: distributions.outliers_by_zone(reader.silver()),
    "drift": lambda reader: distributions.monthly_drift(reader.silver(), reader.year),
    "corrupt-years": lambda reader: distributions.corrupt_year_impact(reader.silver()),
    "reconciliation": lambda reader: reconciliation.reconcile(
        reader.lake, reader.conformed()
    ),
    "unused-folders": LakeReader.unused_folders,
    # Gold
    "hourly-mart": lambda reader: reader.mart(HOURLY),
    "location-mart": lambda reader: reader.mart(LOCATION),
    "monthly-mart": lambda reader: reader.mart(MONTHLY),
    "fare-by-hour": lambda reader: dashboards.fare_by_hour(reader.mart(HOURLY)),
    "zone-ranking": lambda reader: dashboards.zone_ranking(
        reader.mart(LOCATION), reader.zones()
    ),
    "monthly-trend": lambda reader: dashboards.monthly_trend(reader.mart(MONTHLY)),
    "subtotals": lambda reader: drilldown.subtotals(reader.silver(), reader.zones()),
    "routes": lambda reader: drilldown.route_stats(reader.silver()),
    "busy-routes": lambda reader: drilldown.busy_routes(reader.silver()),
    "trimmed-speeds": lambda reader: speeds.trimmed_speeds(reader.silver()),
    "quantiles": lambda reader: sketches.monthly_quantiles(
        reader.silver(), reader.year
    ),
    "distinct-counts": lambda reader: sketches.distinct_counts(
        sketches.sketch_table(reader.lake).read()
    ),
    # Tip model
    "model-inputs": LakeReader.model_inputs,
    "model-features": lambda reader: features.check_model_inputs(
        reader.model_inputs(), reader.features()
    ),
    "model-comparison": lambda reader: evaluation.compare_models(
        reader.models(), reader.features()
    ),
    "errors-by-segment": lambda reader: evaluation.errors_by_segment(reader.scored()),
    "calibration": lambda reader: evaluation.calibration(reader.scored()),
    "errors-by-trees": lambda reader: evaluation.errors_by_tree_count(
        reader.trees(), reader.features()
    ),
    "feature-reliance": lambda reader: evaluation.feature_reliance(
        reader.trees(), reader.features()
    ),
    "leakage": LakeReader.leakage,
    "feature-rows": LakeReader.features,
    "prior-month-features": lambda reader: features.prior_month_features(
        reader.silver(), reader.year
    ),
    "mart-baselines": lambda reader: baselines.mart_baselines(
        reader.silver(), reader.year
    ),
    "linear-baseline": lambda reader: baselines.linear_baseline(
        reader.silver(), reader.year
    ),
    "tip-effects": lambda reader: baselines.fit_additive_effects(
        reader.silver(), reader.year
    ),
    "backtest": lambda reader: training.backtest(reader.silver(), year=reader.year),
    # Streaming outputs
    "district-windows": lambda reader: aggregates.district_windows(reader.lake),
    "arrival-outcomes": lambda reader: validation.validation_report(reader.lake),
    "daily-totals": lambda reader: cutoff.daily_totals_report(reader.lake),
}
