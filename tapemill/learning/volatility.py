"""A GARCH(1,1) model per symbol, with its long-run variance fixed at the mean squared return.

In units of that variance, the conditional variance ``h`` starts at 1 and after a return ``r``
becomes ``(1 - alpha - beta) + alpha * r**2 + beta * h``. The loss is the sum of
``ln(h) + r**2 / h``. It has several local minima on short series, so fitting uses a coarse-to-fine
grid search.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tapemill.analytics.returns import build_return_series

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MAX_PERSISTENCE = 0.99
_COARSE_STEP_PERCENT = 5


def fit_garch(returns: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return each symbol's fitted ``alpha`` and ``beta``, ``loss`` and next-day volatility."""
    series = build_return_series(returns, min_returns).where(
        "exists(returns, r -> r != 0)"
    )
    # Rows are small but CPU-intensive, so size-based partitioning would leave most cores idle.
    num_partitions = returns.sparkSession.sparkContext.defaultParallelism
    schema = """symbol string, return_count bigint, alpha double, beta double, loss double,
        next_volatility double"""
    return (
        series.drop("days")
        .repartition(num_partitions)
        .mapInPandas(_fit_batches, schema)
    )


def _fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        fits = [_fit(returns) for returns in batch.pop("returns")]
        columns = ["alpha", "beta", "loss", "next_volatility"]
        yield batch.join(pd.DataFrame(fits, batch.index, columns))


def _fit(returns: np.ndarray) -> tuple[float, float, float, float]:
    variance = np.mean(returns**2)
    scaled_squares = returns**2 / variance
    coarse_grid = np.arange(0, 100, _COARSE_STEP_PERCENT)
    alpha, beta, _, _ = _grid_search(scaled_squares, coarse_grid, coarse_grid)
    fine_offsets = np.arange(1 - _COARSE_STEP_PERCENT, _COARSE_STEP_PERCENT)
    alphas = round(100 * alpha) + fine_offsets
    betas = round(100 * beta) + fine_offsets
    alpha, beta, loss, h = _grid_search(scaled_squares, alphas, betas)
    return alpha, beta, loss, np.sqrt(h * variance)


def _grid_search(
    scaled_squares: np.ndarray, alpha_percents: np.ndarray, beta_percents: np.ndarray
) -> tuple[float, float, float, float]:
    """Return the feasible alpha and beta with the lowest loss, that loss, and the final ``h``."""
    alpha, beta = (
        grid.ravel() / 100 for grid in np.meshgrid(alpha_percents, beta_percents)
    )
    is_feasible = (alpha >= 0) & (beta >= 0) & (alpha + beta <= MAX_PERSISTENCE)
    alpha = alpha[is_feasible]
    beta = beta[is_feasible]
    h = np.vstack(
        [np.ones(len(alpha)), 1 - alpha - beta + np.outer(scaled_squares, alpha)]
    )
    for day in range(len(scaled_squares)):
        h[day + 1] += beta * h[day]
    losses = (np.log(h[:-1]) + scaled_squares[:, None] / h[:-1]).sum(axis=0)
    best = losses.argmin()
    return alpha[best], beta[best], losses[best], h[-1, best]
