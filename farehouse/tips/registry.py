"""Registry of the tip model versions stored in a lake, including the active version."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame

from farehouse.errors import MissingArtifactError
from farehouse.lake import Lake
from farehouse.operators.frames import create_report_df
from farehouse.sources.storage import Journal
from farehouse.tips.features import require_features
from farehouse.tips.models import (
    FittedModel,
    TipModel,
    load_tree_model,
    load_tree_models,
)

log = logging.getLogger(__name__)


class ModelRegistry:
    """Store of immutable, numbered model versions. A version is listed only once fully saved."""

    def __init__(self, lake: Lake) -> None:
        self._spark = lake.spark
        self._root = lake.path("models/tip")
        self._journal = Journal(lake.spark, f"{self._root}/_versions")

    def versions(self) -> dict[int, dict]:
        """Return each version's metadata: kind, folder, ordered feature names and settings."""
        entries = self._journal.latest()[1].get("versions", {})
        return {int(version): entry for version, entry in entries.items()}

    def in_use(self) -> int:
        """Return the active version used for scoring."""
        version = self._journal.latest()[1].get("in_use")
        if version is None:
            raise MissingArtifactError(
                f"No model under {self._root} has been promoted."
            )
        return version

    def accepted_mae(self) -> float | None:
        """Return the MAE recorded when the active version was promoted, if any."""
        return self._journal.latest()[1].get("accepted_mae")

    def inputs(self) -> DataFrame:
        """Return one row per model version and input feature."""
        rows = (
            (version, feature_no, name)
            for version, entry in self.versions().items()
            for feature_no, name in enumerate(entry["features"])
        )
        schema = "model_version int, feature_no int, feature_name string"
        return create_report_df(self._spark, rows, schema)

    def import_tables(self, inputs: DataFrame, nodes: DataFrame) -> None:
        """Import tree models from the inputs and nodes tables, keeping their version numbers."""
        models = load_tree_models(inputs, nodes)
        if conflicts := sorted(set(models) & set(self.versions())):
            raise ValueError(f"Model versions {conflicts} exist already.")
        folder = f"trees-{uuid.uuid4().hex}"
        inputs.write.parquet(f"{self._root}/{folder}/inputs")
        nodes.write.parquet(f"{self._root}/{folder}/nodes")
        entries = {
            version: {
                "kind": "trees",
                "folder": folder,
                "features": model.features,
                "settings": {},
            }
            for version, model in models.items()
        }
        self._record(versions=self.versions() | entries)

    def register(self, model: FittedModel, settings: Mapping | None = None) -> int:
        """Save a fitted pipeline as the next version, without promoting it."""
        folder = f"fitted-{uuid.uuid4().hex}"
        model.pipeline.save(f"{self._root}/{folder}")
        versions = self.versions()
        version = max(versions, default=0) + 1
        entry = {"kind": "fitted", "folder": folder, "features": model.features}
        self._record(
            versions=versions | {version: entry | {"settings": dict(settings or {})}}
        )
        log.info("Registered version %d of the tip model.", version)
        return version

    def promote(self, version: int, accepted_mae: float | None = None) -> None:
        """Make a version active. Fails if it requires features that no job provides."""
        require_features(self._entry(version)["features"])
        self._record(in_use=version, accepted_mae=accepted_mae)

    def load(self, version: int | None = None) -> TipModel:
        """Load a model version from storage, defaulting to the active version."""
        version = self.in_use() if version is None else version
        entry = self._entry(version)
        path = f"{self._root}/{entry['folder']}"
        if entry["kind"] == "fitted":
            return FittedModel.load(path)
        inputs, nodes = (
            self._spark.read.parquet(f"{path}/{t}") for t in ("inputs", "nodes")
        )
        return load_tree_model(inputs, nodes, version)

    def _entry(self, version: int) -> dict:
        versions = self.versions()
        if version not in versions:
            raise MissingArtifactError(
                f"There is no model version {version} under {self._root}."
            )
        return versions[version]

    def _record(self, **changes: object) -> None:
        revision, state = self._journal.latest()
        self._journal.write(revision + 1, state | changes)
