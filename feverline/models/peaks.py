"""Models for the seasonal peak, where the linear model is least accurate."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations_with_replacement, pairwise
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.labels import rule_name
from feverline.models.fitting import (
    MODEL_SCHEMA,
    NESTED_MODEL_TYPE,
    fit_pooled,
    linear_score,
    model_row,
    predict,
    with_errors,
)
from feverline.models.linear import fit_least_squares, fit_lda, fit_ridge_cv
from feverline.models.moments import PeriodMoments
from feverline.operators.peaks import is_near_peak, phase
from feverline.study import DEFAULT_STUDY, Study, lag_column

CONFIDENCE = 0.9


def quadratic_backtest(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Predict the last season with both a quadratic and a linear model of the lag features.

    The quadratic model adds squares and pairwise interactions of the terms at each lag. Only these added features
    get a ridge penalty, which is tuned on the training seasons to limit overfitting.
    """
    interactions = {
        f"{first}_times_{second}_lag{lag}": F.col(lag_column(first, lag))
        * F.col(lag_column(second, lag))
        for lag in study.lags
        for first, second in combinations_with_replacement(study.terms, 2)
    }
    feature_cols = [*study.features, *interactions]

    def fit_models(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs[-1:]:
            quadratic = fit_ridge_cv(
                period_moments.until(cutoff),
                np.arange(len(feature_cols)) >= len(study.features),
            )
            linear = fit_least_squares(
                period_moments.pooled(period_moments.before(cutoff)),
                study.positions_from(1),
            )
            yield model_row(quadratic, [cutoff], straight=model_row(linear))

    examples = features.withColumns(interactions)
    models = fit_pooled(
        examples,
        [*feature_cols, study.label],
        fit_models,
        f"{MODEL_SCHEMA}, straight {NESTED_MODEL_TYPE}",
    )
    return predict(examples, models, feature_cols).select(
        "region",
        "week_start",
        F.col(study.label).alias("actual"),
        linear_score(study.features, "straight").alias("linear_predicted"),
        "predicted",
    )


def classify_peak_weeks(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Predict from lagged searches the probability that each week of the last season is near its region's peak.

    ``features`` must include the season's ``peak_week``. The classifier uses regularised linear discriminant analysis.
    """

    def fit_models(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs[-1:]:
            regression = fit_ridge_cv(
                period_moments.until(cutoff), np.ones(len(study.features))
            )
            yield model_row(
                fit_lda(
                    period_moments.pooled(period_moments.before(cutoff)), regression
                ),
                [cutoff],
            )

    examples = features.withColumns(
        {"near_peak": is_near_peak(), "label": is_near_peak().cast("double")}
    )
    models = fit_pooled(examples, [*study.features, "label"], fit_models, MODEL_SCHEMA)
    probability = 1 / (1 + F.exp(-F.col("predicted")))
    scored = predict(examples, models, study.features)
    return scored.select(
        "region", "week_start", "near_peak", probability.alias("probability")
    )


def interval_coverage(
    features: DataFrame, confidence: float = CONFIDENCE, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute prediction interval coverage per season, lag rule and phase.

    Each season's model is trained on all prior seasons. The interval assumes normal errors with a standard deviation
    equal to the rule's holdout RMSE in the previous season. ``features`` must include ``peak_week``.
    """
    if not 0 < confidence < 1:
        raise ValueError(f"The confidence must lie between 0 and 1, not {confidence}")
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)

    def fit_models(period_moments: PeriodMoments) -> Iterator[dict]:
        for previous_season, season in pairwise(period_moments.periods[1:]):
            for lag in study.lags:
                previous_model, current_model = (
                    fit_least_squares(
                        period_moments.pooled(period_moments.before(cutoff)),
                        study.positions_from(lag),
                    )
                    for cutoff in (previous_season, season)
                )
                half_width = z_score * previous_model.rmse(
                    period_moments.moments[previous_season]
                )
                yield model_row(
                    current_model,
                    [season],
                    lag_rule=rule_name(lag, study),
                    half_width=half_width,
                )

    schema = f"lag_rule string, half_width double, {MODEL_SCHEMA}"
    models = fit_pooled(features, [*study.features, study.label], fit_models, schema)
    is_covered = F.col("abs_error") <= F.col("half_width")
    return (
        with_errors(predict(features, models, study.features), study.label)
        .groupBy("season", "lag_rule", phase().alias("phase"), "half_width")
        .agg(
            F.count("*").alias("n"), F.avg(is_covered.cast("double")).alias("coverage")
        )
    )
