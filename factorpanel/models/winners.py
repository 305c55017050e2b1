"""Predict next year's winners with MLlib classifiers, avoiding look-ahead bias.

A row's outcome becomes available one year later, so each year's model is trained only on
earlier years, whose outcomes were all known by then.
"""

from pyspark.ml import Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.models.features import feature_set
from factorpanel.operators.keyed import union_all
from factorpanel.operators.ranking import with_running_sum
from factorpanel.operators.screen import SIGNALS
from factorpanel.runtime import collect_bounded, map_concurrently
from factorpanel.sources.tables import PANEL_KEY

RIDGE_PENALTY = 0.1
# Fallback probability for years without a trained model.
DEFAULT_PROBABILITY = 0.5


def logistic_regression(ridge: float = RIDGE_PENALTY) -> LogisticRegression:
    """Create a binary logistic regression with a ridge penalty on the standardised features."""
    return LogisticRegression(family="binomial", regParam=ridge, tol=1e-4)


def build_winner_examples(screen: DataFrame) -> DataFrame:
    """Return each row's ``p_score``, ``outcome`` and ``features`` from a screen with outcomes."""
    features = feature_set("everything").alias("features")
    return screen.select(*PANEL_KEY, "p_score", "outcome", features)


def count_labelled_by_year(examples: DataFrame) -> dict[int, int]:
    """Count the rows with a non-null outcome per fiscal year, sorted by year."""
    counts = examples.groupBy("fiscal_year").agg(F.count("outcome"))
    return dict(sorted(collect_bounded(counts, "fiscal years")))


def get_training_rows(examples: DataFrame, as_of_year: int) -> DataFrame:
    """Return the rows whose outcome is known in ``as_of_year``, with that outcome as ``label``."""
    history = examples.filter(F.col("fiscal_year") < as_of_year)
    return history.filter("outcome IS NOT NULL").withColumn("label", F.col("outcome"))


def predict(model: Transformer, df: DataFrame) -> DataFrame:
    """Add the model's predicted win ``probability`` to ``df``."""
    win_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(df).select(*df.columns, win_probability.alias("probability"))


def fit_yearly_models(examples: DataFrame, first_year: int) -> dict[int, Transformer]:
    """Fit a model for each year from ``first_year`` onwards that has earlier labelled data."""
    counts = count_labelled_by_year(examples)
    labelled_years = [year for year in counts if counts[year]]
    years = [
        year
        for year in counts
        if year >= first_year and labelled_years and labelled_years[0] < year
    ]

    def fit(year: int) -> Transformer:
        return logistic_regression().fit(get_training_rows(examples, year))

    return dict(zip(years, map_concurrently(examples.sparkSession, fit, years)))


def predict_by_year(examples: DataFrame, models: dict[int, Transformer]) -> DataFrame:
    """Add the ``probability`` from each row's yearly model, or the default if there is none."""
    year_col = F.col("fiscal_year")
    scored = [
        predict(model, examples.filter(year_col == year))
        for year, model in models.items()
    ]
    fallback = examples.filter(~year_col.isin(list(models))).withColumn(
        "probability", F.lit(DEFAULT_PROBABILITY)
    )
    return union_all([fallback, *scored]).drop("features")


def evaluate_predictions(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``cases``, ``mean_outcome``, ``mean_probability`` and ROC ``auc`` per group.

    The AUC is exact: it is the fraction of winner-loser pairs in which the winner has the higher
    probability, with ties counting as half.
    """
    counts_by_probability = (
        predictions.filter("outcome IS NOT NULL")
        .groupBy(*group_cols, "probability")
        .agg(
            F.sum("outcome").cast("double").alias("winners"),
            F.sum(1 - F.col("outcome")).cast("double").alias("losers"),
            F.sum("probability").alias("expected"),
        )
    )
    winners = F.col("winners")
    losers = F.col("losers")
    losers_ranked_below = F.col("running_sum") - losers / 2

    def mean_per_example(total: Column | str) -> Column:
        return F.sum(total) / F.sum(winners + losers)

    return (
        with_running_sum(counts_by_probability, group_cols, ["probability"], "losers")
        .withColumn("ordered_pairs", winners * losers_ranked_below)
        .groupBy(*group_cols)
        .agg(
            F.sum(winners + losers).cast("bigint").alias("cases"),
            mean_per_example(winners).alias("mean_outcome"),
            mean_per_example("expected").alias("mean_probability"),
            F.try_divide(F.sum("ordered_pairs"), F.sum(winners) * F.sum(losers)).alias(
                "auc"
            ),
        )
    )


def evaluate_against_score_baseline(predictions: DataFrame) -> DataFrame:
    """Run :func:`evaluate_predictions` per year for the model and a scaled ``p_score`` baseline."""
    unpivoted = predictions.select(
        "fiscal_year",
        "outcome",
        F.col("probability").alias("model"),
        (F.col("p_score") / len(SIGNALS)).alias("p_score"),
    ).unpivot(
        ["fiscal_year", "outcome"], ["model", "p_score"], "predictor", "probability"
    )
    return evaluate_predictions(unpivoted, "fiscal_year", "predictor")
