"""Tests for saving and reusing trained classifiers."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from factorpanel.llm import jobs
from factorpanel.llm.quality_model import QualityModel
from factorpanel.llm.saved_models import load_or_train
from factorpanel.llm.toxicity import ToxicityModel
from factorpanel.sources.tables import table_path
from tests.helpers import read_input_table, sorted_rows

QUALITY_MODEL = QualityModel(np.array([3, 70_000]), np.array([0.1, -2.5], np.float32))


def never():
    raise AssertionError("the saved model should have been used")


@pytest.mark.parametrize(
    "model",
    [
        QUALITY_MODEL,
        ToxicityModel(np.array([-(2**63), 2**63 - 1]), np.array([1 / 3, 17.0]), 0.01),
        ToxicityModel(np.empty(0, np.int64), np.empty(0), 0.0),
    ],
)
def test_saved_model_round_trips_exactly(spark, tmp_path, model):
    load_or_train(spark, str(tmp_path), type(model), lambda: model)
    loaded = load_or_train(spark, str(tmp_path), type(model), never)
    for actual, expected in zip(loaded, model, strict=True):
        np.testing.assert_array_equal(actual, expected, strict=True)


def test_model_type_mismatch_raises_without_retraining(spark, tmp_path):
    load_or_train(spark, str(tmp_path), QualityModel, lambda: QUALITY_MODEL)
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_or_train(spark, str(tmp_path), ToxicityModel, never)


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_unlabeled_batch_scores_match_corpus_scores(spark, sample_dir, tmp_path, job):
    model_dir = str(tmp_path / "model")
    corpus_scores = sorted_rows(
        job(spark, sample_dir, model_dir).select("doc_id", "score")
    )
    pq.write_table(
        read_input_table(sample_dir, "documents")[:50],
        table_path(tmp_path, "documents"),
    )
    batch_scores = sorted_rows(
        job(spark, str(tmp_path), model_dir).select("doc_id", "score")
    )
    assert len(batch_scores) == 50 and set(batch_scores) <= set(corpus_scores)
