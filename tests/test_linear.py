"""Tests for moments and the linear models fitted from them, against direct computation on the raw data."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from feverline.models.linear import LinearModel, fit_lasso, fit_least_squares, fit_lda
from feverline.models.moments import Moments, PeriodMoments

matrix_strategy = arrays(
    float,
    st.tuples(st.integers(2, 12), st.integers(2, 5)),
    elements=st.integers(-3, 3).map(float),
)
deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def moments(features, target):
    return Moments.of(np.column_stack([features, target]).astype(float))


def make_collinear_data(num_rows=400, noise=0.05):
    rng = np.random.default_rng(1)
    features = (
        1e4 + rng.normal(size=(num_rows, 1)) + noise * rng.normal(size=(num_rows, 8))
    )
    return features, features @ rng.normal(size=8) + rng.normal(size=num_rows)


@pytest.mark.parametrize(
    ("features", "target", "slopes", "intercept"),
    [
        ([(0, 0), (1, 0), (0, 1), (1, 1)], [1, 3, -2, 0], [2, -3], 1),
        ([(1, 2), (2, 4), (3, 6)], [5, 10, 15], [1, 2], 0),
        ([(1, 7), (2, 7), (3, 7)], [3, 5, 7], [2, 0], 1),
        ([(4, 9)], [2.5], [0, 0], 2.5),
    ],
    ids=["exact", "collinear", "constant feature", "one row"],
)
def test_least_squares_matches_known_solutions(features, target, slopes, intercept):
    model = fit_least_squares(moments(features, target))
    assert [*model.slopes, model.intercept] == pytest.approx(
        [*slopes, intercept], abs=1e-9
    )


@deterministic_settings
@given(matrix_strategy)
def test_least_squares_returns_minimum_norm_solution(matrix):
    centered = matrix - matrix.mean(axis=0)
    expected = np.linalg.lstsq(centered[:, :-1], centered[:, -1], rcond=1e-9)[0]
    assert fit_least_squares(Moments.of(matrix)).slopes == pytest.approx(
        expected, abs=1e-7
    )


def test_uncentered_moments_fit_without_intercept():
    features, target = make_collinear_data(noise=100.0)
    model = fit_least_squares(moments(features, target + 500).about_zero())
    assert [model.intercept, *model.slopes] == pytest.approx(
        [0, *np.linalg.lstsq(features, target + 500)[0]]
    )


def test_fit_is_numerically_stable_for_large_nearly_collinear_features():
    features, target = make_collinear_data(noise=1e-3)
    period_moments = PeriodMoments.of(
        np.arange(len(target)) % 7, np.column_stack([features, target])
    )
    expected = np.linalg.lstsq(
        features - features.mean(axis=0), target - target.mean()
    )[0]
    assert fit_least_squares(
        period_moments.pooled(period_moments.periods)
    ).slopes == pytest.approx(expected, rel=1e-6)


@deterministic_settings
@given(matrix_strategy, st.data())
def test_moments_support_addition_subtraction_and_serialization(matrix, data):
    split_index = data.draw(st.integers(1, len(matrix) - 1))
    head = Moments.of(matrix[:split_index])
    tail = Moments.of(matrix[split_index:])
    total = Moments.of(matrix)
    for actual, expected in (
        (head + tail, total),
        (total - head, tail),
        (Moments.from_bytes(total.to_bytes()), total),
    ):
        assert actual.count == expected.count
        assert actual.mean == pytest.approx(expected.mean, abs=1e-9)
        assert actual.scatter == pytest.approx(expected.scatter, abs=1e-9)


@pytest.mark.parametrize(
    ("actual", "predicted", "expected"),
    [
        ([1, 2, 3], [1, 2, 4], 0.5),
        ([1, 2, 3], [3, 2, 1], -3),
        ([2, 2], [2, 2], 1),
        ([2, 2], [2, 3], 0),
        ([2], [2], None),
    ],
)
def test_r_squared(actual, predicted, expected):
    assert LinearModel(0.0, np.ones(1)).r_squared(
        moments(predicted, actual)
    ) == pytest.approx(expected)


def test_cutoffs_include_every_season_after_first_even_if_empty():
    assert list(PeriodMoments.of(np.array([2020]), np.ones((1, 2))).cutoffs) == []
    assert list(PeriodMoments.of(np.array([2022, 2020]), np.ones((2, 2))).cutoffs) == [
        2021,
        2022,
    ]


@deterministic_settings
@given(matrix_strategy, st.sampled_from([0.01, 0.1, 1.0]))
def test_lasso_satisfies_kkt_conditions(matrix, alpha):
    model = fit_lasso(Moments.of(matrix), alpha)
    features = matrix[:, :-1]
    std = matrix[:, :-1].std(axis=0)
    residuals = matrix[:, -1] - model.intercept - features @ model.slopes
    neg_gradient = (
        (features - features.mean(axis=0)).T
        @ residuals
        / len(matrix)
        / np.where(std > 0, std, 1)
    )
    assert np.abs(neg_gradient).max() <= alpha * (1 + 1e-3)
    assert neg_gradient @ (model.slopes * std) == pytest.approx(
        alpha * np.abs(model.slopes * std).sum(), abs=1e-6
    )


def test_lda_log_odds_match_closed_form():
    features, target = make_collinear_data(noise=1.0)
    is_high = target > np.quantile(target, 0.8)
    high, low = features[is_high], features[~is_high]
    pooled_cov = (
        np.cov(high.T, bias=True) * len(high) + np.cov(low.T, bias=True) * len(low)
    ) / len(features)
    direction = np.linalg.solve(pooled_cov, high.mean(axis=0) - low.mean(axis=0))
    expected = (
        features - (high.mean(axis=0) + low.mean(axis=0)) / 2
    ) @ direction + np.log(len(high) / len(low))

    train_moments = moments(features, is_high)
    model = fit_lda(train_moments, fit_least_squares(train_moments))
    assert model.intercept + features @ model.slopes == pytest.approx(
        expected, abs=0.01
    )
