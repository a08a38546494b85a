"""Variants of the pooled backtest: alternative training periods, alternative feature sets, and the lasso.

Each experiment scans the features once, regardless of how many models it fits. Squared errors can be computed from
the test set's moments, so examples are scored only when row-level predictions or absolute errors are needed.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping, Sequence
from itertools import accumulate, chain, combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null
from feverline.functions.stats import error_metrics
from feverline.functions.weeks import season_start
from feverline.models.fitting import (
    MODEL_SCHEMA,
    Solver,
    fit_pooled,
    model_row,
    predict,
    with_errors,
)
from feverline.models.linear import fit_lasso, fit_least_squares
from feverline.models.moments import PeriodMoments
from feverline.operators.archive import rates_as_published
from feverline.operators.combine import REGION_WEEK_KEY
from feverline.operators.features import build_lag_specs
from feverline.study import CONTROLS, DEFAULT_STUDY, Study

LASSO_ALPHAS = (0.01, 0.1, 1.0)

# Age in weeks of the latest rate available at the start of a week, since rates are published the following week.
REPORTING_DELAY = 2

# Weekly periods are encoded as season * 100 + week of season, so that a solver can recover the season.
_WEEK_SLOTS = 100

_TRIAL_SCHEMA = "train_rows bigint, test_rows bigint, rmse double"


def walk_forward(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Predict each week after the first season from all earlier weeks, simulating weekly retraining."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        weeks = period_moments.periods
        for week, train in zip(
            weeks[1:], accumulate(period_moments.moments[week] for week in weeks)
        ):
            if week // _WEEK_SLOTS > weeks[0] // _WEEK_SLOTS:
                yield model_row(
                    fit_least_squares(train), [week], train_rows=train.count
                )

    week_of_season = (
        F.datediff("week_start", season_start("season", study.season_start_month)) / 7
    ).cast("int")
    examples = features.withColumn(
        "week", F.col("season") * _WEEK_SLOTS + week_of_season
    )
    models = _fit(examples, study, solve, f"train_rows bigint, {MODEL_SCHEMA}", "week")
    scored = with_errors(predict(examples, models, study.features, "week"), study.label)
    return scored.select("region", "week_start", "train_rows", "actual", "predicted")


def evaluate_season_transfer(
    features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train one model per season and evaluate it on every other season, including earlier ones."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for season, train in period_moments.moments.items():
            test_seasons = set(period_moments.periods) - {season}
            yield model_row(
                fit_least_squares(train),
                test_seasons,
                train_season=season,
                train_rows=train.count,
            )

    models = _fit(
        features, study, solve, f"train_season int, train_rows bigint, {MODEL_SCHEMA}"
    )
    scored = with_errors(predict(features, models, study.features), study.label)
    metrics = scored.groupBy(
        "train_season", F.col("season").alias("test_season"), "train_rows"
    ).agg(*error_metrics())
    return metrics.withColumnRenamed("n", "test_rows")


def evaluate_training_seasons(
    features: DataFrame, train_seasons: Collection[int], study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Train a single model on ``train_seasons`` and evaluate it on each remaining season."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        if selected := [
            season for season in period_moments.periods if season in train_seasons
        ]:
            train = period_moments.pooled(selected)
            yield model_row(
                fit_least_squares(train),
                set(period_moments.periods) - set(selected),
                train_rows=train.count,
            )

    models = _fit(features, study, solve, f"train_rows bigint, {MODEL_SCHEMA}")
    scored = with_errors(predict(features, models, study.features), study.label)
    metrics = scored.groupBy(F.col("season").alias("test_season"), "train_rows").agg(
        *error_metrics()
    )
    return metrics.withColumnRenamed("n", "test_rows")


def compare_training_windows(
    features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each season's test RMSE for every length of trailing training window, measured in seasons."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for season, test in period_moments.moments.items():
            for length in range(1, season - period_moments.periods[0] + 1):
                if window := [
                    period
                    for period in period_moments.before(season)
                    if period >= season - length
                ]:
                    train = period_moments.pooled(window)
                    yield {
                        "test_season": season,
                        "window_seasons": length,
                        "train_rows": train.count,
                        "test_rows": test.count,
                        "rmse": fit_least_squares(train).rmse(test),
                    }

    return _fit(
        features, study, solve, f"test_season int, window_seasons int, {_TRIAL_SCHEMA}"
    )


def term_ablation(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """For each cutoff and term, return the RMSE with only that term, without it, and with all terms."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs:
            train, test = period_moments.split(cutoff)
            base_row = {
                "season_cutoff": cutoff,
                "test_rows": test.count,
                "full_rmse": fit_least_squares(train).rmse(test),
            }
            for term in study.terms:
                term_only = fit_least_squares(train, study.positions_of(term))
                ablated = fit_least_squares(
                    train, study.positions_of(*set(study.terms) - {term})
                )
                yield {
                    **base_row,
                    "term": term,
                    "alone_rmse": term_only.rmse(test),
                    "without_rmse": ablated.rmse(test),
                }

    metrics_schema = "alone_rmse double, without_rmse double, full_rmse double"
    return _fit(
        features,
        study,
        solve,
        f"season_cutoff int, term string, test_rows bigint, {metrics_schema}",
    )


def season_ablation(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """For each cutoff, return the RMSE with each training season left out in turn and with all of them included.

    If excluding a season lowers the RMSE, that season (e.g. one without a winter peak) degrades the model.
    """

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs:
            train, test = period_moments.split(cutoff)
            base_row = {
                "season_cutoff": cutoff,
                "test_rows": test.count,
                "full_rmse": fit_least_squares(train).rmse(test),
            }
            for season in period_moments.before(cutoff):
                if remaining_seasons := [
                    period
                    for period in period_moments.before(cutoff)
                    if period != season
                ]:
                    ablated_train = period_moments.pooled(remaining_seasons)
                    rmse = fit_least_squares(ablated_train).rmse(test)
                    yield {
                        **base_row,
                        "left_out_season": season,
                        "train_rows": ablated_train.count,
                        "rmse": rmse,
                    }

    return _fit(
        features,
        study,
        solve,
        f"season_cutoff int, left_out_season int, {_TRIAL_SCHEMA}, full_rmse double",
    )


def compare_feature_sets(
    features: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the RMSE for each cutoff and named feature set, using the same rows for every set."""
    columns = list(dict.fromkeys(chain.from_iterable(feature_sets.values())))
    indices_by_set = {
        name: [columns.index(column) for column in subset]
        for name, subset in feature_sets.items()
    }

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs:
            train, test = period_moments.split(cutoff)
            base_row = {
                "season_cutoff": cutoff,
                "train_rows": train.count,
                "test_rows": test.count,
            }
            for name, indices in indices_by_set.items():
                yield {
                    **base_row,
                    "feature_set": name,
                    "rmse": fit_least_squares(train, indices).rmse(test),
                }

    return fit_pooled(
        features,
        [*columns, study.label],
        solve,
        f"season_cutoff int, feature_set string, {_TRIAL_SCHEMA}",
    )


def placebo_test(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Compare the 'terms', 'controls' and 'both' feature sets on the output of ``build_control_features``."""
    control_cols = list(build_lag_specs(CONTROLS, study))
    feature_sets = {
        "terms": study.features,
        "controls": control_cols,
        "both": study.features + control_cols,
    }
    return compare_feature_sets(features, feature_sets, study)


def compare_with_autoregression(
    features: DataFrame,
    issues: DataFrame,
    region_map: DataFrame,
    delay: int = REPORTING_DELAY,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare models trained on lagged 'searches', lagged 'illness' rates, and 'both'.

    Rates are lagged by at least ``delay`` weeks and use the archive's point-in-time values as of the start of the
    week. All three models use only the weeks for which every lagged rate had been published.
    """
    if delay not in study.lags:
        raise ValueError(
            f"The delay must be from 1 to {study.max_lag} weeks, not {delay}"
        )
    rate_lags = {f"published_lag{lag}": lag for lag in study.lags if lag >= delay}
    features = features.join(
        rates_as_published(issues, region_map, rate_lags).filter(
            all_not_null(rate_lags)
        ),
        REGION_WEEK_KEY,
    )
    feature_sets = {
        "searches": study.features,
        "illness": list(rate_lags),
        "both": [*study.features, *rate_lags],
    }
    return compare_feature_sets(features, feature_sets, study)


def lasso_path(
    features: DataFrame,
    alphas: Sequence[float] = LASSO_ALPHAS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Return the standardised lasso coefficients, objective value and test RMSE for each cutoff and alpha."""
    if min(alphas) <= 0:
        raise ValueError(f"Lasso strengths must be positive: {alphas}")

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs:
            train, test = period_moments.split(cutoff)
            for alpha in alphas:
                model = fit_lasso(train, alpha)
                coefs = model.slopes * train.spread[:-1]
                base_row = {
                    "season_cutoff": cutoff,
                    "alpha": alpha,
                    "objective": model.mse(train) / 2 + alpha * np.abs(coefs).sum(),
                    "test_rmse": model.rmse(test),
                }
                yield from (
                    {**base_row, "feature": name, "coef": coef}
                    for name, coef in zip(study.features, coefs)
                )

    schema = "season_cutoff int, alpha double, feature string, coef double, objective double, test_rmse double"
    return _fit(features, study, solve, schema)


def feature_correlations(
    features: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the Pearson correlation of each feature pair over all rows, or null if either feature is constant."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        pooled = period_moments.pooled(period_moments.periods)
        scales = pooled.count * np.outer(pooled.spread, pooled.spread)
        sorted_features = sorted(
            (name, index) for index, name in enumerate(study.features)
        )
        for (feature_a, row), (feature_b, column) in combinations(sorted_features, 2):
            correlation = (
                pooled.scatter[row, column] / scales[row, column]
                if scales[row, column]
                else None
            )
            yield {
                "feature_a": feature_a,
                "feature_b": feature_b,
                "n": pooled.count,
                "correlation": correlation,
            }

    return _fit(
        features,
        study,
        solve,
        "feature_a string, feature_b string, n bigint, correlation double",
    )


def _fit(
    features: DataFrame,
    study: Study,
    solver: Solver,
    schema: str,
    period_col: str = "season",
) -> DataFrame:
    return fit_pooled(
        features, [*study.features, study.label], solver, schema, period_col
    )
