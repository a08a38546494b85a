"""Forecasts for weeks whose illness rate is not known yet."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.models.fitting import MODEL_SCHEMA, fit_pooled, model_row
from feverline.models.linear import fit_least_squares
from feverline.models.moments import PeriodMoments
from feverline.operators.combine import search_means
from feverline.operators.panel import get_high_water_mark
from feverline.study import DEFAULT_STUDY, Study, mean_column


def forecast_weeks(
    features: DataFrame,
    panel: DataFrame,
    region_map: DataFrame,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast regional rates 1 to ``max_lag`` weeks past the panel's latest week, where search data is complete.

    The model for ``horizon`` h is trained on all rows and uses only lags of at least h weeks, which are already known.
    Each forecast sums the contributions of the region's recent weeks; only the ``max_lag`` models are broadcast.
    """

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        train = period_moments.pooled(period_moments.periods)
        for horizon in study.lags:
            ages = range(study.max_lag - horizon + 1)
            yield model_row(
                fit_least_squares(train, study.positions_from(horizon)),
                ages,
                horizon=horizon,
            )

    models = fit_pooled(
        features, [*study.features, study.label], solve, f"horizon int, {MODEL_SCHEMA}"
    )
    high_water_mark = get_high_water_mark(panel)
    latest_week = F.lit(high_water_mark and high_water_mark.date()).cast("date")
    recent_panel = panel.filter(
        F.col("date")
        >= F.date_sub(latest_week, 7 * (study.max_lag - 1)).cast("timestamp_ntz")
    )
    weekly_means = search_means(recent_panel, region_map, study.terms).withColumn(
        "age", F.datediff(latest_week, "week_start") / 7
    )

    slope_offset = ((F.col("horizon") + F.col("age") - 1) * len(study.terms)).cast(
        "int"
    )
    term_means = (F.col(mean_column(term)) for term in study.terms)
    contribution = sum(
        F.get("slopes", slope_offset + index) * mean
        for index, mean in enumerate(term_means)
    )
    return (
        weekly_means.join(
            F.broadcast(models.withColumn("age", F.explode("tested_on"))), "age"
        )
        .groupBy("region", "horizon")
        .agg(
            (F.max("intercept") + F.sum(contribution)).alias("predicted"),
            F.count(contribution).alias("weeks"),
        )
        .filter(F.col("weeks") == study.max_lag - F.col("horizon") + 1)
        .select(
            "region",
            "horizon",
            F.date_add(latest_week, 7 * F.col("horizon")).alias("week_start"),
            "predicted",
        )
    )


def service_model(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fit a model on all lags and all seasons before the current one. Return one row, or none without such seasons."""

    def solve(period_moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in period_moments.cutoffs[-1:]:
            yield model_row(
                fit_least_squares(period_moments.pooled(period_moments.before(cutoff))),
                features=study.features,
            )

    schema = "features array<string>, intercept double, slopes array<double>"
    return fit_pooled(features, [*study.features, study.label], solve, schema)
