"""Save and load fitted models so that later jobs can reuse them without retraining.

A model is stored as a JSON manifest, plus a Parquet table for each field that scales with the
corpus. Unlike pickle, this format executes no arbitrary code on load.
"""

from dataclasses import fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from farehouse.llm.boosting import Forest
from farehouse.llm.language_model import FrequentTokens, LanguageModel
from farehouse.llm.log_bilinear import LogBilinear
from farehouse.llm.quality_classifier import QualityClassifier
from farehouse.llm.quality_rules import QualityRules
from farehouse.llm.toxicity import ToxicityModel
from farehouse.sources.storage import Storage

Model = QualityRules | QualityClassifier | ToxicityModel | LanguageModel

_MANIFEST_FILE = "model.json"
_CLASSES = {
    cls.__name__: cls for cls in (*Model.__args__, Forest, FrequentTokens, LogBilinear)
}


def save_model(spark: SparkSession, model: Model, path: str) -> None:
    """Save a model to a new folder. The manifest is written last so a partial save cannot load."""

    def serialize(value: object, name: str) -> object:
        if type(value) in _CLASSES.values():
            field_values = {
                x.name: serialize(getattr(value, x.name), x.name) for x in fields(value)
            }
            return {"class": type(value).__name__, "fields": field_values}
        if isinstance(value, DataFrame):
            value.write.parquet(f"{path}/{name}")
            return {"table": name}
        if isinstance(value, np.ndarray | pd.Index):
            tag = "index" if isinstance(value, pd.Index) else "array"
            return {
                tag: np.ravel(value).tolist(),
                "dtype": value.dtype.name,
                "shape": value.shape,
            }
        return {"set": sorted(value)} if isinstance(value, frozenset) else value

    Storage(spark, path).write_json(_MANIFEST_FILE, serialize(model, "model"))


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model written by `save_model`."""

    def deserialize(value: object) -> object:
        match value:
            case {"class": name, "fields": field_values}:
                return _CLASSES[name](
                    **{k: deserialize(v) for k, v in field_values.items()}
                )
            case {"table": name}:
                return spark.read.parquet(f"{path}/{name}")
            case {"array": data, "dtype": dtype, "shape": shape}:
                return np.array(data, dtype).reshape(shape)
            case {"index": data, "dtype": dtype}:
                return pd.Index(data, dtype)
            case {"set": members}:
                return frozenset(members)
        return tuple(value) if isinstance(value, list) else value

    return deserialize(Storage(spark, path).read_json(_MANIFEST_FILE))
