"""Column means and covariances, and the correlation and linear regression statistics derived from them."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

# Predictors are treated as collinear if their correlation matrix has an eigenvalue below this tolerance.
RANK_TOLERANCE = 1e-10
# Sums of products lose over four digits of precision when a column's mean is over this many standard deviations from zero.
RECENTER_THRESHOLD = 100


@dataclass(frozen=True)
class Moments:
    """Row count, means and covariance matrix. A constant column has exactly zero variance and covariance."""

    n_rows: int
    means: np.ndarray
    covariance: np.ndarray

    def deviations(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance).clip(min=0))

    def correlation(self) -> np.ndarray:
        """Return the Pearson correlation matrix, with NaN wherever a constant column is involved."""
        stddevs = self.deviations()
        scale = np.where(stddevs > 0, stddevs, np.nan)
        matrix = np.clip(self.covariance / np.outer(scale, scale), -1, 1)
        np.fill_diagonal(matrix, scale / scale)
        return matrix

    def least_squares(self) -> tuple[list[float], float | None] | None:
        """Regress the first column on the others, returning the intercept and slopes, and R squared if it is defined.

        Returns None if the fit is not unique.
        """
        predictor_corr = self.correlation()[1:, 1:]
        if (
            np.isnan(predictor_corr).any()
            or np.linalg.eigvalsh(predictor_corr)[0] < RANK_TOLERANCE
        ):
            return None
        stddevs = self.deviations()[1:]
        target_cov = self.covariance[0, 1:]
        target_variance = self.covariance[0, 0]
        slopes = np.linalg.solve(predictor_corr, target_cov / stddevs) / stddevs
        intercept = float(self.means[0] - slopes @ self.means[1:])
        return [intercept, *slopes.tolist()], (
            float(slopes @ target_cov / target_variance) if target_variance else None
        )


def compute_moments(rows: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns`, dropping rows where any is missing. Only aggregates are collected to the driver.

    Takes one pass, plus a mean-centered second pass if a column's mean is far from zero. Plain sums stay within
    whole-stage code generation, which the aggregation buffers of a dozen or so `covar_pop` calls would not.
    """
    complete_rows = rows.dropna(subset=list(columns))
    first_pass, is_varying = _compute_shifted_moments(
        complete_rows, columns, np.zeros(len(columns))
    )
    if (np.abs(first_pass.means) <= RECENTER_THRESHOLD * first_pass.deviations())[
        is_varying
    ].all():
        return first_pass
    return _compute_shifted_moments(
        complete_rows, columns, np.nan_to_num(first_pass.means)
    )[0]


def _compute_shifted_moments(
    rows: DataFrame, columns: Sequence[str], centers: np.ndarray
) -> tuple[Moments, np.ndarray]:
    """Return the moments, computed from values shifted by `centers`, and a mask of the non-constant columns."""
    centered_exprs = [
        f"({name} - {center!r}D)"
        for name, center in zip(columns, centers.tolist(), strict=True)
    ]
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    n_rows, is_varying, shifted_means, product_sums = rows.selectExpr(
        "count(*)",
        f"array({', '.join(f'min({name}) < max({name})' for name in columns)})",
        f"array({', '.join(f'try_divide(sum({expr}), count(*))' for expr in centered_exprs)})",
        f"array({', '.join(f'sum({centered_exprs[i]} * {centered_exprs[j]})' for i, j in pairs)})",
    ).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), product_sum in zip(pairs, product_sums, strict=True):
        if is_varying[i] and is_varying[j]:
            covariance[i, j] = covariance[j, i] = (
                product_sum / n_rows - shifted_means[i] * shifted_means[j]
            )
    return Moments(
        n_rows, centers + np.array(shifted_means, dtype=float), covariance
    ), np.array(is_varying, dtype=bool)
