"""Numerical routines for factor analysis with missing values, one country at a time. NumPy only.

A standardized cell is modeled as ``loadings[metric] . factors[year] + levels[metric]`` plus noise.
The inputs for a country are the model of its reported metrics and their ``cells``, a matrix with
one row per year and one column per metric, NaN where missing.
"""

from math import isqrt
from typing import NamedTuple, Self

import numpy as np

# Ridge penalty on loadings. It equals a few countries' data, as years are highly autocorrelated.
SHRINKAGE = 200.0
# Lower bound on a metric's noise variance.
MIN_NOISE = 0.02
# Typical year-over-year change in a factor, in standard deviations.
YEARLY_DRIFT = 0.05

# The ridge penalty and residual noise are interdependent. A few alternating updates converge.
_NOISE_UPDATES = 5


class Basis(NamedTuple):
    """The mean of the factors over all countries, and the Cholesky factor of their covariance.

    Standardizing the factors after each iteration makes EM converge in a few iterations (Liu et
    al., "Parameter expansion to accelerate EM", 1998).
    """

    mean: np.ndarray
    spread: np.ndarray

    @classmethod
    def standard(cls, rank: int) -> Self:
        """Return the identity basis, with zero mean and unit covariance."""
        return cls(np.zeros(rank), np.eye(rank))

    @classmethod
    def of_moments(cls, moments: np.ndarray) -> Self:
        """Estimate the basis from the moments summed over all metrics."""
        second_moments = moments[:-1, :-1] / moments[-2, -2]
        mean = second_moments[-1, :-1]
        return cls(
            mean, np.linalg.cholesky(second_moments[:-1, :-1] - np.outer(mean, mean))
        )

    def restore(self, factors: np.ndarray) -> np.ndarray:
        """Transform standardized factors (one row per year) back to the stored fits' basis."""
        return factors @ self.spread.T + self.mean


def refit_loadings(moments: np.ndarray) -> np.ndarray:
    """Fit each metric's loadings, intercept and noise variance from its moments (the M-step)."""
    moments = moments.reshape(len(moments), isqrt(moments.shape[1]), -1)
    xtx = moments[:, :-1, :-1]
    xty = moments[:, -1, :-1]
    yty = moments[:, -1, -1]
    noise = np.ones(len(moments))
    for _ in range(_NOISE_UPDATES):
        ridge = SHRINKAGE * noise[:, None, None] * np.eye(xty.shape[1])
        weights = np.linalg.solve(xtx + ridge, xty[..., None])[..., 0]
        rss = yty + np.vecdot(weights, np.matvec(xtx, weights) - 2 * xty)
        noise = np.maximum(rss / xtx[:, -1, -1], MIN_NOISE)
    return np.c_[weights, noise]


class FactorModel(NamedTuple):
    """Per-metric factor loadings, intercepts (``levels``) and noise variances."""

    loadings: np.ndarray
    levels: np.ndarray
    noise: np.ndarray

    @classmethod
    def of_fits(cls, fits: np.ndarray, basis: Basis) -> Self:
        """Build a model over standardized factors from flattened ``refit_loadings`` rows."""
        fits = fits.reshape(-1, len(basis.mean) + 2)
        loadings = fits[:, :-2]
        return cls(
            loadings @ basis.spread, fits[:, -2] + loadings @ basis.mean, fits[:, -1]
        )

    def moments(self, cells: np.ndarray) -> np.ndarray:
        """Compute each metric's expected cross products of (factors, 1, cell) (the E-step)."""
        precision, rhs = self._evidence(cells)
        covariance = np.linalg.inv(precision + np.eye(rhs.shape[1]))
        design = np.c_[np.einsum("yij,yj->yi", covariance, rhs), np.ones(len(cells))]
        products = design[:, :, None] * design[:, None, :]
        products[:, :-1, :-1] += covariance
        moments = np.zeros((cells.shape[1], design.shape[1] + 1, design.shape[1] + 1))
        moments[:, :-1, :-1] = np.tensordot(~np.isnan(cells.T), products, axes=1)
        moments[:, -1, :-1] = np.nan_to_num(cells.T) @ design
        moments[:, -1, -1] = np.nansum(cells**2, axis=0)
        return moments

    def factors(self, cells: np.ndarray) -> np.ndarray:
        """Estimate the country's factors for every year.

        The factors follow a slow random walk, so sparsely reported years are informed by the
        others. One forward-backward smoothing pass solves for all years.
        """
        precision, rhs = self._evidence(cells)
        num_years, rank = rhs.shape
        precision += np.eye(rank) / num_years
        drift_precision = np.eye(rank) / YEARLY_DRIFT**2
        for year in range(1, num_years):
            gain = drift_precision @ np.linalg.inv(
                precision[year - 1] + drift_precision
            )
            precision[year] += gain @ precision[year - 1]
            rhs[year] += gain @ rhs[year - 1]
        factors = [np.linalg.solve(precision[-1], rhs[-1])]
        for year in reversed(range(num_years - 1)):
            adjusted_rhs = rhs[year] + drift_precision @ factors[-1]
            factors.append(
                np.linalg.solve(precision[year] + drift_precision, adjusted_rhs)
            )
        return np.array(factors[::-1])

    def _evidence(self, cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each year's normal equations for the factors as (precision, right-hand side)."""
        weighted = self.loadings / self.noise[:, None]
        products = weighted[:, :, None] * self.loadings[:, None, :]
        precision = np.tensordot(~np.isnan(cells), products, axes=1)
        return precision, np.nan_to_num(cells - self.levels) @ weighted
