"""Fit weights for the nine signals with ridge-penalised logistic regression.

Nine binary signals form at most 512 patterns, and the likelihood depends only on the row and
winner counts of each. Spark aggregates those in one pass over the panel, and Newton's method finds
the exact optimum on the driver, avoiding the dozens of scans that a distributed fit would need.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factorpanel.analytics.backtests import count_signal_patterns
from factorpanel.operators.screen import SIGNALS
from factorpanel.runtime import collect_bounded, create_small_dataframe

TERMS = ("intercept", *SIGNALS)
WEIGHTS_SCHEMA = "term string, weight double"

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-10


def fit_signal_weights(training: DataFrame, penalty: float) -> DataFrame:
    """Return ``term, weight`` rows minimising ``mean log loss + penalty * sum(weight ** 2)``.

    The intercept is not penalised. The result is empty unless ``training`` contains both classes.
    """
    counts = collect_bounded(
        count_signal_patterns(training), "signal patterns", 2 ** len(SIGNALS)
    )
    patterns, totals, winners = (
        np.array(sorted(counts), dtype=np.int64).reshape(-1, 3).T
    )
    weights = []
    if 0 < winners.sum() < totals.sum():
        signals = (patterns[:, None] >> np.arange(len(SIGNALS))) & 1
        design = np.column_stack([np.ones(len(patterns)), signals])
        weights = _solve_newton(
            design, totals / totals.sum(), winners / totals.sum(), penalty
        ).tolist()
    return create_small_dataframe(
        training.sparkSession, zip(TERMS, weights), WEIGHTS_SCHEMA
    )


def _solve_newton(
    design: np.ndarray,
    pattern_freqs: np.ndarray,
    winner_freqs: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve for the weights, given each pattern's rows and winners as fractions of all rows."""
    ridge = np.diag([0] + [2 * penalty] * len(SIGNALS))
    weights = np.zeros(len(TERMS))
    for _ in range(_MAX_ITERATIONS):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        gradient = (
            design.T @ (pattern_freqs * probabilities - winner_freqs) + ridge @ weights
        )
        hessian = (
            design.T * (pattern_freqs * probabilities * (1 - probabilities))
        ) @ design + ridge
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        # Damp large steps, since the quadratic approximation is only valid locally.
        weights -= step / max(1, step_norm)
        if step_norm < _CONVERGENCE_TOLERANCE:
            return weights
    raise ArithmeticError(
        f"the signal weights did not settle in {_MAX_ITERATIONS} steps"
    )


def predict_win_probability(model: DataFrame) -> Column:
    """Return the win probability predicted from a row's signals, or null if ``model`` is empty."""
    weights = dict(
        collect_bounded(model.select("term", "weight"), "model terms", len(TERMS))
    )
    if not weights:
        return F.lit(None).cast("double")
    log_odds = weights["intercept"] + sum(
        weights[signal] * F.col(signal) for signal in SIGNALS
    )
    return 1 / (1 + F.exp(-log_odds))
