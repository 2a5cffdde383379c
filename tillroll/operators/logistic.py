"""Ridge logistic regression by Newton steps.

With a few dozen features the second derivatives are a small matrix, so each
step is one pass: tasks add up the loss, its gradient and its curvature over
their rows, and only these sums reach the driver.  About ten passes reach the
minimum even where features nearly repeat each other, which gradient methods
need hundreds for.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows per task during the fit.
ROWS_PER_TASK = 500_000


@dataclass(frozen=True)
class Logistic:
    """Coefficients of a fitted model and the passes that it took."""

    coefficients: tuple[float, ...]
    intercept: float
    iterations: int

    def probability(self, columns: tuple[str, ...]) -> Column:
        """Probability of label 1 for a row with these features."""
        total = F.lit(self.intercept)
        for name, weight in zip(columns, self.coefficients, strict=True):
            total = total + F.col(name) * F.lit(weight)
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def _sums(rows: DataFrame, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Loss, gradient and curvature at ``theta`` (intercept last), without the penalty; the label is the last column."""
    k = len(theta)

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 + k + k * k)
        for batch in batches:
            x = batch.to_numpy(np.float64, copy=True)
            y, x[:, -1] = x[:, -1].copy(), 1
            z = x @ theta
            p = np.exp(-np.logaddexp(0, -z))
            total[0] += (np.logaddexp(0, z) - y * z).sum()
            total[1 : k + 1] += x.T @ (p - y)
            total[k + 1 :] += ((x * (p * (1 - p))[:, None]).T @ x).ravel()
        yield pd.DataFrame({"sums": [total]})

    total = np.sum([r.sums for r in rows.mapInPandas(add, "sums array<double>").collect()], axis=0)
    return total[0], total[1 : k + 1], total[k + 1 :].reshape(k, k)


def fit(rows: DataFrame, columns: list[str], label: str, c: float, max_iter: int, tol: float = 1e-10) -> tuple[Logistic, int]:
    """Minimise the summed log-loss plus |w|^2 / (2c) and count the rows; the intercept is not penalised."""
    data = rows.select(*[F.col(x).cast("double") for x in (*columns, label)]).persist()
    try:
        n = data.count()
        data = data.coalesce(max(1, math.ceil(n / ROWS_PER_TASK)))
        penalty = np.append(np.full(len(columns), 1 / c), 0.0)
        theta, step, best = np.zeros(len(penalty)), np.zeros(len(penalty)), math.inf
        for passes in range(1, max_iter + 1):
            loss, gradient, curvature = _sums(data, theta)
            loss += penalty @ theta**2 / 2
            if loss > best * (1 + 1e-12) and np.abs(step).max() > tol:
                step = step / 2
                theta = theta - step
                continue
            best = loss
            step = -np.linalg.lstsq(curvature + np.diag(penalty), gradient + penalty * theta, rcond=None)[0]
            theta = theta + step
            if np.abs(step).max() <= tol * max(1, np.abs(theta).max()):
                break
        return Logistic(tuple(theta[:-1].tolist()), float(theta[-1]), passes), n
    finally:
        data.unpersist()
