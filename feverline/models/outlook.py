"""Forecast the magnitude and timing of each region's seasonal peak from the first weeks of the season."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import all_not_null
from feverline.functions.weeks import season_start
from feverline.models.fitting import (
    NESTED_MODEL_TYPE,
    fit_pooled,
    linear_score,
    model_row,
)
from feverline.models.linear import LinearModel, fit_ridge_cv
from feverline.models.moments import PeriodMoments
from feverline.operators.combine import sum_and_count_aggs
from feverline.operators.features import with_season
from feverline.operators.peaks import peak_agg
from feverline.session import checkpoint_to_shared_folder
from feverline.study import DEFAULT_STUDY, Study, mean_column

# Weeks of search data observed before forecasting the peak. This puts the forecast in late November.
OBSERVED_WEEKS = 16

# Minimum number of weekly rates for a season to be used in training. Seasons with fewer are still forecast.
MIN_SEASON_WEEKS = 30

_LAST_WEEK_OF_SEASON = 51


def forecast_peaks(
    means: DataFrame,
    observed_weeks: int = OBSERVED_WEEKS,
    min_season_weeks: int = MIN_SEASON_WEEKS,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Forecast the peak rate and peak week for each region and season from early-season searches.

    The baseline is the mean of prior seasons with at least ``min_season_weeks`` rates. ``basis`` gives its source:
    'region', 'all_regions' if the region has no such seasons, or 'none', in which case there is no forecast.
    Ridge models predict the peak's deviation from the baseline from the deviations in each term's recent level and
    rise. They have no intercept, so baseline searches predict the baseline peak, which is also returned for comparison.
    If there is no model yet or searches are missing, the forecast is the baseline and ``uses_searches`` is false.

    Training uses only prior seasons, so historical rows are a leakage-free backtest. ``weeks_seen`` counts the observed
    weeks with data, ``issued_on`` is the day after the last of them ends, and ``actual_peak`` is the maximum rate so far.
    """
    metric_cols = [
        f"{term}_{metric}" for term in study.terms for metric in ("level", "rise")
    ]
    feature_cols = [f"{name}_departure" for name in metric_cols]
    summaries = checkpoint_to_shared_folder(
        _summarise_seasons(means, observed_weeks, min_season_weeks, study)
    )
    seasons = _with_historical_baseline(summaries, [*metric_cols, "peak", "week"])
    last_season = summaries.agg(F.max("season")).first()[0]

    def fit_target(history: PeriodMoments, target_index: int) -> LinearModel:
        indices = [*range(len(feature_cols)), target_index]
        deviation_moments = {
            season: moments.select(indices).about_zero()
            for season, moments in history.moments.items()
        }
        return fit_ridge_cv(
            PeriodMoments(deviation_moments), np.ones(len(feature_cols))
        )

    def fit_models(period_moments: PeriodMoments) -> Iterator[dict]:
        for season in range(period_moments.periods[0] + 1, last_season + 1):
            height_model, timing_model = (
                fit_target(period_moments.until(season), index) for index in (-2, -1)
            )
            yield {
                "season": season,
                "height": model_row(height_model),
                "timing": model_row(timing_model),
            }

    examples = seasons.filter(F.col("is_whole") & all_not_null(feature_cols))
    schema = f"season int, height {NESTED_MODEL_TYPE}, timing {NESTED_MODEL_TYPE}"
    models = fit_pooled(
        examples,
        [*feature_cols, "peak_departure", "week_departure"],
        fit_models,
        schema,
    )
    peak_delta, week_delta = (
        F.coalesce(linear_score(feature_cols, model), F.lit(0.0))
        for model in ("height", "timing")
    )
    peak = F.col("usual_peak") + peak_delta
    # Safe to broadcast: the models table has one row per season.
    return seasons.join(F.broadcast(models), "season", "left").select(
        "region",
        "season",
        "basis",
        linear_score(feature_cols, "height").isNotNull().alias("uses_searches"),
        "weeks_seen",
        "issued_on",
        F.when(peak < 0, 0.0).otherwise(peak).alias("predicted_peak"),
        _nearest_week(F.col("usual_week") + week_delta).alias("predicted_peak_week"),
        "usual_peak",
        _nearest_week(F.col("usual_week")).alias("usual_peak_week"),
        F.col("peak").alias("actual_peak"),
        F.col("peak_week").alias("actual_peak_week"),
    )


def _summarise_seasons(
    means: DataFrame, observed_weeks: int, min_season_weeks: int, study: Study
) -> DataFrame:
    """Return search metrics from the first ``observed_weeks`` and the actual peak for each region and season."""
    if observed_weeks <= study.max_lag:
        raise ValueError(
            f"More than {study.max_lag} weeks must be observed to see a rise, not {observed_weeks}"
        )
    weeks = with_season(means, study).withColumn(
        "first_week", season_start("season", study.season_start_month)
    )
    week_offset = F.datediff("week_start", "first_week") / 7
    recent_start = observed_weeks - study.max_lag
    is_early = week_offset < recent_start
    is_recent = week_offset.between(recent_start, observed_weeks - 1)

    def search_aggs(term: str) -> Iterator[Column]:
        level = F.avg(F.when(is_recent, F.col(mean_column(term))))
        yield level.alias(f"{term}_level")
        yield (level - F.avg(F.when(is_early, F.col(mean_column(term))))).alias(
            f"{term}_rise"
        )

    peak_struct = peak_agg(study.label)
    seasons = weeks.groupBy("region", "season", "first_week").agg(
        *(agg_expr for term in study.terms for agg_expr in search_aggs(term)),
        peak_struct["peak"].alias("peak"),
        peak_struct["peak_week"].alias("peak_week"),
        (F.count(study.label) >= min_season_weeks).alias("is_whole"),
        F.count_if(is_early | is_recent).cast("int").alias("weeks_seen"),
        F.date_add(F.max(F.when(is_early | is_recent, F.col("week_start"))), 7).alias(
            "issued_on"
        ),
    )
    return seasons.withColumn("week", F.datediff("peak_week", "first_week") / 7)


def _with_historical_baseline(seasons: DataFrame, columns: list[str]) -> DataFrame:
    """Add each column's mean over prior complete seasons, its deviation from that mean, and the ``basis``."""
    complete_values = {name: F.when(F.col("is_whole"), F.col(name)) for name in columns}
    prior_window = Window.orderBy("season").rowsBetween(Window.unboundedPreceding, -1)
    # The unpartitioned window and the broadcast are safe: both handle only one row per season.
    totals = (
        seasons.withColumns(complete_values)
        .groupBy("season")
        .agg(*sum_and_count_aggs(columns))
    )
    cumulative = totals.select(
        "season",
        *(F.sum(name).over(prior_window).alias(name) for name in totals.columns[1:]),
    )
    mean_exprs = (
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in columns
    )
    pooled = cumulative.select("season", F.struct(*mean_exprs).alias("pooled"))

    regional = {
        name: F.avg(value).over(prior_window.partitionBy("region"))
        for name, value in complete_values.items()
    }
    basis = (
        F.when(regional["peak"].isNotNull(), "region")
        .when(F.isnotnull("pooled.peak"), "all_regions")
        .otherwise("none")
    )
    baselines = {
        f"usual_{name}": F.coalesce(regional[name], f"pooled.{name}")
        for name in columns
    }
    deviations = {
        f"{name}_departure": F.col(name) - F.col(f"usual_{name}") for name in columns
    }
    return (
        seasons.join(F.broadcast(pooled), "season")
        .withColumns({**baselines, "basis": basis})
        .withColumns(deviations)
    )


def _nearest_week(week_offset: Column) -> Column:
    """Convert a week offset from the season's first week to the nearest week start, clamped to the season."""
    week = F.least(
        F.greatest(F.rint(week_offset), F.lit(0)), F.lit(_LAST_WEEK_OF_SEASON)
    )
    return F.when(
        week_offset.isNotNull(), F.date_add("first_week", 7 * week.cast("int"))
    )
