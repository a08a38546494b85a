"""Linear models fitted from moments. Each fit is a small matrix problem, regardless of the number of examples."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from feverline.models.moments import Moments, PeriodMoments

# Eigenvalues below this fraction of the largest eigenvalue are treated as exact collinearity.
_RANK_TOLERANCE = 1e-12

# Candidate ridge penalties, as fractions of each feature's variance.
RIDGE_PENALTIES = (1e-4, 1e-3, 1e-2, 1e-1, 1.0)

_LASSO_TOLERANCE = 1e-9
_LASSO_MAX_SWEEPS = 100_000


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature. Excluded features have slope 0."""

    intercept: float
    slopes: np.ndarray

    @classmethod
    def through_mean(cls, train: Moments, slopes: np.ndarray) -> LinearModel:
        """Build a model from ``slopes``, choosing the intercept so that the mean training residual is zero."""
        return cls(float(train.mean[-1] - train.mean[:-1] @ slopes), slopes)

    def mse(self, test: Moments) -> float:
        """Return the mean squared error on ``test``, computed as residual variance plus squared mean residual."""
        weights = np.append(self.slopes, -1.0)
        variance = max(weights @ test.scatter @ weights, 0.0) / test.count
        return float(variance + (self.intercept + weights @ test.mean) ** 2)

    def rmse(self, test: Moments) -> float:
        return self.mse(test) ** 0.5

    def r_squared(self, test: Moments) -> float | None:
        """Return R-squared, or None for fewer than two rows. A constant target gives 1 if predicted exactly, else 0."""
        if test.count < 2:
            return None
        if test.spread[-1] > 0:
            return float(1.0 - self.mse(test) / test.spread[-1] ** 2)
        tolerance = (_RANK_TOLERANCE * test.mean[-1]) ** 2 + _RANK_TOLERANCE * (
            self.slopes**2 @ test.spread[:-1] ** 2
        )
        return float(self.mse(test) <= tolerance)


def fit_least_squares(
    train: Moments,
    feature_indices: Sequence[int] | None = None,
    ridge: np.ndarray | None = None,
) -> LinearModel:
    """Fit ordinary least squares with an intercept on the features in ``feature_indices`` (all by default).

    Rank-deficient problems use the minimum-norm solution, so a constant feature has slope 0. ``ridge`` sets an L2
    penalty for each feature as a fraction of its variance.
    """
    slopes = np.zeros(len(train.mean) - 1)
    std = train.spread
    nonconstant = [
        i
        for i in (range(len(slopes)) if feature_indices is None else feature_indices)
        if std[i] > 0
    ]
    if nonconstant and std[-1] > 0:
        # Determine the rank from the correlation matrix so that it does not depend on feature scale.
        gram, target_cov = _standardise_moments(train, nonconstant)
        eigenvalues, eigenvectors = np.linalg.eigh(
            gram if ridge is None else gram + np.diag(ridge[nonconstant])
        )
        is_nonzero = eigenvalues > _RANK_TOLERANCE * eigenvalues[-1]
        range_basis = eigenvectors[:, is_nonzero]
        null_basis = eigenvectors[:, ~is_nonzero]
        solution = (
            range_basis
            @ (range_basis.T @ target_cov / eigenvalues[is_nonzero])
            / std[nonconstant]
        )
        if null_basis.size:
            unscaled_null_basis, _ = np.linalg.qr(null_basis / std[nonconstant, None])
            solution -= unscaled_null_basis @ (unscaled_null_basis.T @ solution)
        slopes[nonconstant] = solution
    return LinearModel.through_mean(train, slopes)


def fit_ridge_cv(
    period_moments: PeriodMoments, penalty_mask: np.ndarray
) -> LinearModel:
    """Fit ridge regression on all periods, selecting the penalty by leave-one-period-out cross-validation.

    ``penalty_mask`` marks the features to regularise. A single period cannot be cross-validated, so the strongest
    penalty is used in that case.
    """
    pooled = period_moments.pooled(period_moments.periods)
    folds = [
        (pooled - test, test)
        for test in period_moments.moments.values()
        if test.count < pooled.count
    ]

    def compute_cv_error(penalty: float) -> float:
        return sum(
            fit_least_squares(train, ridge=penalty * penalty_mask).mse(test)
            * test.count
            for train, test in folds
        )

    return fit_least_squares(
        pooled,
        ridge=min(reversed(RIDGE_PENALTIES), key=compute_cv_error) * penalty_mask,
    )


def fit_lasso(train: Moments, alpha: float) -> LinearModel:
    """Fit the lasso by minimising half the MSE plus ``alpha`` times the L1 norm of the standardised slopes.

    Coordinate descent identifies the nonzero slopes but converges slowly on correlated features, so each sweep ends
    with an active-set step that optimises those slopes with their signs fixed. The duality gap determines convergence.
    """
    slopes = np.zeros(len(train.mean) - 1)
    std = train.spread
    nonconstant = list(np.flatnonzero(std[:-1]))
    if not nonconstant or std[-1] == 0:
        return LinearModel.through_mean(train, slopes)
    gram, target_cov = _standardise_moments(train, nonconstant)
    weights = np.zeros(len(nonconstant))
    for _ in range(_LASSO_MAX_SWEEPS):
        for i in range(len(nonconstant)):
            unpenalised = weights[i] + target_cov[i] - gram[i] @ weights
            weights[i] = np.sign(unpenalised) * max(abs(unpenalised) - alpha, 0.0)
        weights = _active_set_step(gram, target_cov, alpha, weights)
        if (
            _relative_duality_gap(gram, target_cov, std[-1] ** 2, alpha, weights)
            <= _LASSO_TOLERANCE
        ):
            slopes[nonconstant] = weights / std[nonconstant]
            return LinearModel.through_mean(train, slopes + 0.0)
    raise ArithmeticError(
        f"The lasso with alpha {alpha} did not converge in {_LASSO_MAX_SWEEPS} sweeps"
    )


def fit_lda(train: Moments, regression: LinearModel) -> LinearModel:
    """Fit a linear discriminant for the log odds of class 1 from a regression of the 0/1 label on ``train``.

    The discriminant is proportional to the regression slopes, so only its scale and intercept need computing.
    """
    positive_rate = train.mean[-1]
    prior_log_odds = float(
        np.log(
            (positive_rate * train.count + 0.5)
            / ((1 - positive_rate) * train.count + 0.5)
        )
    )
    if train.spread[-1] == 0:
        return LinearModel(prior_log_odds, np.zeros_like(regression.slopes))
    slopes = regression.slopes / max(regression.mse(train), _RANK_TOLERANCE)
    midpoint = (
        train.mean[:-1]
        + train.scatter[:-1, -1]
        / train.count
        * (1 / positive_rate - 1 / (1 - positive_rate))
        / 2
    )
    return LinearModel(prior_log_odds - float(slopes @ midpoint), slopes)


def _standardise_moments(
    train: Moments, indices: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Standardise the selected features and return their correlation matrix and covariances with the target."""
    std = train.spread[indices]
    covariance = train.scatter / train.count
    return (
        covariance[np.ix_(indices, indices)] / np.outer(std, std),
        covariance[indices, -1] / std,
    )


def _active_set_step(
    gram: np.ndarray, target_cov: np.ndarray, alpha: float, weights: np.ndarray
) -> np.ndarray:
    """Minimise the objective with signs fixed, dropping any weight that reaches zero from the active set."""
    weights = weights.copy()
    while (active := np.flatnonzero(weights)).size:
        neg_gradient = (target_cov - gram @ weights - alpha * np.sign(weights))[active]
        step = np.linalg.solve(
            gram[np.ix_(active, active)] + _RANK_TOLERANCE * np.eye(active.size),
            neg_gradient,
        )
        shrinkage = -step / weights[active]
        if shrinkage.max() < 1:
            weights[active] += step
            break
        weights[active] += step / shrinkage.max()
        weights[active[shrinkage.argmax()]] = 0.0
    return weights


def _relative_duality_gap(
    gram: np.ndarray,
    target_cov: np.ndarray,
    target_var: float,
    alpha: float,
    weights: np.ndarray,
) -> float:
    """Return an upper bound on the lasso objective's distance from its minimum, as a fraction of the objective."""
    mse = target_var - 2 * target_cov @ weights + weights @ gram @ weights
    objective = mse / 2 + alpha * np.abs(weights).sum()
    dual_scale = alpha / max(np.abs(target_cov - gram @ weights).max(), alpha)
    return (
        1
        - (dual_scale * (target_var - target_cov @ weights) - dual_scale**2 * mse / 2)
        / objective
    )
