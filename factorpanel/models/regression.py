"""Yearly OLS regressions of next year's log return on ``p_score``, ROIC and log book-to-market.

A single aggregation computes each year's means and covariances, which are sufficient to solve
the normal equations. Individual observations are never collected.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from factorpanel.functions.aggregates import moments
from factorpanel.functions.numbers import is_finite
from factorpanel.operators.screen import filter_positive_enterprise_value
from factorpanel.runtime import collect_bounded, create_small_dataframe

REGRESSORS = ("p_score", "roic", "log_book_to_market")
MIN_OBSERVATIONS = 10
# Regressors are treated as collinear if their correlation matrix has an eigenvalue below this.
COLLINEARITY_TOLERANCE = 1e-12

_COEFFICIENTS_SCHEMA = (
    "fiscal_year int, term string, coefficient double, cases bigint, r_squared double"
)


def fit_return_regressions(screen: DataFrame) -> DataFrame:
    """Fit the regressions on a screen with forward returns; return one row per year and term.

    Years with too few observations or no unique solution are skipped.
    """
    log_columns = {
        "log_book_to_market": F.ln("book_to_market"),
        "log_return": F.ln(F.col("next_price") / F.col("eoy_price")),
    }
    yearly_stats = (
        filter_positive_enterprise_value(screen)
        .filter("book_to_market > 0 AND forward_return IS NOT NULL")
        .filter(is_finite("roic"))
        .withColumns(log_columns)
        .groupBy("fiscal_year")
        .agg(*moments([*REGRESSORS, "log_return"]))
        .filter(F.col("cases") >= MIN_OBSERVATIONS)
    )
    rows = [
        row
        for stats in collect_bounded(yearly_stats, "fiscal years")
        for row in _solve_ols(stats)
    ]
    return create_small_dataframe(screen.sparkSession, rows, _COEFFICIENTS_SCHEMA)


def _solve_ols(stats: Row) -> Iterator[tuple]:
    *regressors_vary, response_varies = stats.varies
    covariances = np.array(stats.covariances)
    means = np.array(stats.means)
    if not all(regressors_vary) or not np.isfinite(covariances).all():
        return
    cov_xx = covariances[:-1, :-1]
    cov_xy = covariances[:-1, -1]
    std_devs = np.sqrt(np.diag(cov_xx))
    correlations = cov_xx / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < COLLINEARITY_TOLERANCE:
        return
    slopes = np.linalg.solve(correlations, cov_xy / std_devs) / std_devs
    intercept = means[-1] - slopes @ means[:-1]
    r_squared = slopes @ cov_xy / covariances[-1, -1] if response_varies else None
    for term, coefficient in zip(("intercept", *REGRESSORS), (intercept, *slopes)):
        yield stats.fiscal_year, term, coefficient, stats.cases, r_squared
