"""Test that saving and loading a model preserves its scores. The toxic term is fictional."""

import pytest

from farehouse.llm.language_model import LanguageModel, TrainingConfig
from farehouse.llm.quality_classifier import QualityClassifier
from farehouse.llm.saving import load_model, save_model
from farehouse.llm.toxicity import ToxicityModel
from tests.compare import assert_same_rows
from tests.llm.texts import documents, make_quality_training_data, generate_text

MODEL_FACTORIES = {
    "trees": QualityClassifier.fit,
    "lexicon": lambda *_tables: ToxicityModel.from_lexicon(
        {"blorft": 0.9}, frozenset({"bloft"})
    ),
    "network": lambda docs, _labels: LanguageModel.fit(
        docs, TrainingConfig(slices=1, min_count=2)
    ),
}


@pytest.mark.parametrize("kind", MODEL_FACTORIES)
def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path, kind):
    model = MODEL_FACTORIES[kind](*make_quality_training_data(spark))
    save_model(spark, model, str(tmp_path))
    docs = documents(spark, [generate_text(1), "blorrft", "bloft", None])
    assert_same_rows(load_model(spark, str(tmp_path)).score(docs), model.score(docs))
    with pytest.raises(FileExistsError):
        save_model(spark, ToxicityModel.from_lexicon({}), str(tmp_path))
