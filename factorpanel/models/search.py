"""Select a winner prediction model using walk-forward validation.

``CrossValidator`` would leak future data by training on years after the validation year. Here
each labelled year is predicted from earlier years only, as it would be in production.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorpanel.models.features import FEATURE_SETS, feature_set
from factorpanel.models.winners import (
    logistic_regression,
    predict,
    evaluate_predictions,
    get_training_rows,
)
from factorpanel.operators.keyed import union_all
from factorpanel.runtime import (
    collect_bounded,
    map_concurrently,
    create_small_dataframe,
)

SEED = 7
FAMILIES = {
    "logistic": logistic_regression,
    "forest": partial(
        RandomForestClassifier, numTrees=24, minInstancesPerNode=20, seed=SEED
    ),
    "boosting": partial(GBTClassifier, stepSize=0.3, minInstancesPerNode=20, seed=SEED),
}

_LEADERBOARD_SCHEMA = """place int, family string, feature_set string, settings string,
                  validation_years int, mean_auc double, worst_auc double"""


@dataclass(frozen=True)
class Candidate:
    """A model family, feature set and hyperparameters to evaluate."""

    family: str
    feature_set: str
    settings: dict[str, float]

    def estimator(self) -> Estimator:
        """Create an MLlib estimator that reads this candidate's feature set column."""
        return FAMILIES[self.family]().setParams(
            featuresCol=self.feature_set, **self.settings
        )

    def fit(self, examples: DataFrame, as_of_year: int) -> Transformer:
        """Fit a model on the examples whose outcomes are known in ``as_of_year``."""
        # Declare both classes, or tree models would infer the class count from the training labels.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        training = get_training_rows(examples, as_of_year).withMetadata(
            "label", label_metadata
        )
        return self.estimator().fit(training)


CANDIDATES = (
    Candidate("logistic", "signals", {"regParam": 0.01}),
    Candidate("logistic", "value_and_quality", {"regParam": 0.01}),
    Candidate("logistic", "everything", {"regParam": 0.01}),
    Candidate("logistic", "everything", {"regParam": 0.3}),
    Candidate("forest", "value_and_quality", {"maxDepth": 4}),
    Candidate("forest", "everything", {"maxDepth": 6}),
    Candidate("boosting", "value_and_quality", {"maxDepth": 2, "maxIter": 8}),
)


@dataclass(frozen=True)
class Trial:
    """A candidate's ROC AUC for each validation year that contains both classes."""

    candidate: Candidate
    areas: list[float]

    @property
    def mean_auc(self) -> float | None:
        """Mean AUC across validation years, or None if there are none."""
        return float(np.mean(self.areas)) if self.areas else None


def build_search_examples(screen: DataFrame) -> DataFrame:
    """Return the labelled rows of a screen with outcomes, with a vector column per feature set."""
    vectors = [feature_set(name).alias(name) for name in FEATURE_SETS]
    return screen.filter("outcome IS NOT NULL").select(
        "fiscal_year", "outcome", *vectors
    )


def run_trials(
    examples: DataFrame,
    years: Sequence[int],
    candidates: Sequence[Candidate] = CANDIDATES,
) -> list[Trial]:
    """Validate all candidates on ``years`` concurrently; return trials by descending mean AUC."""

    def predict_fold(fold: tuple[int, int]) -> DataFrame:
        candidate_index, year = fold
        model = candidates[candidate_index].fit(examples, year)
        return predict(model, examples.filter(F.col("fiscal_year") == year)).select(
            F.lit(candidate_index).alias("number"),
            "fiscal_year",
            "outcome",
            "probability",
        )

    scores = []
    if folds := list(product(reversed(range(len(candidates))), years)):
        predictions = union_all(
            map_concurrently(examples.sparkSession, predict_fold, folds)
        )
        metrics = evaluate_predictions(predictions, "number", "fiscal_year").filter(
            "auc IS NOT NULL"
        )
        scores = sorted(collect_bounded(metrics, "validation scores", len(folds)))
    trials = [
        Trial(
            candidate,
            [score.auc for score in scores if score.number == candidate_index],
        )
        for candidate_index, candidate in enumerate(candidates)
    ]
    return sorted(trials, key=lambda trial: -(trial.mean_auc or 0))


def build_leaderboard(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Return one row per trial, ranked in the order given."""
    rows = [
        (
            rank,
            trial.candidate.family,
            trial.candidate.feature_set,
            ", ".join(
                f"{name}={value}" for name, value in trial.candidate.settings.items()
            ),
            len(trial.areas),
            trial.mean_auc,
            min(trial.areas, default=None),
        )
        for rank, trial in enumerate(trials, 1)
    ]
    return create_small_dataframe(spark, rows, _LEADERBOARD_SCHEMA)


def feature_importances(
    examples: DataFrame, candidate: Candidate, model: Transformer
) -> DataFrame:
    """Return ``feature, importance`` rows, normalised to sum to 1.

    Uses impurity gain for tree models and absolute standardised coefficients for logistic ones.
    """
    if candidate.family == "logistic":
        std_devs = examples.agg(Summarizer.std(F.col(candidate.feature_set))).first()[0]
        importances = np.abs(model.coefficients.toArray() * std_devs.toArray())
    else:
        importances = model.featureImportances.toArray()
    rows = zip(
        FEATURE_SETS[candidate.feature_set], importances / (importances.sum() or 1)
    )
    return create_small_dataframe(
        examples.sparkSession, rows, "feature string, importance double"
    )
