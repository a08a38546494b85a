"""Plans for forecasting and for backtesting alternative models, training sets and features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs.forecasts import ForecastStore
from feverline.jobs.surveillance import Quarantine, upsert_surveillance
from feverline.models import experiments, forecast, outlook, peaks, places
from feverline.operators.features import build_control_features, build_state_features
from feverline.plans.common import (
    Outputs,
    features,
    build_features_with_peaks,
    load_histories,
    means,
)
from feverline.sources.inputs import SURVEILLANCE_TABLE, Inputs


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a walk-forward backtest that simulates production by refitting each week on all earlier weeks."""
    return experiments.walk_forward(features(spark, data_dir))


def season_transfer_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on each season and test on every other, to measure generalisation across seasons."""
    return experiments.evaluate_season_transfer(features(spark, data_dir))


def training_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare training window lengths, in seasons, holding the test season fixed."""
    return experiments.compare_training_windows(features(spark, data_dir))


def season_influence_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a leave-one-season-out ablation to find training seasons that reduce accuracy."""
    return experiments.season_ablation(features(spark, data_dir))


def chosen_seasons_backtest(
    spark: SparkSession, data_dir: str, train_seasons: Sequence[int] = (2021, 2022)
) -> DataFrame:
    """Train on ``train_seasons`` and test on each remaining season."""
    return experiments.evaluate_training_seasons(
        features(spark, data_dir), train_seasons
    )


def term_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most predictive search term by backtesting single-term and leave-one-term-out models."""
    return experiments.term_ablation(features(spark, data_dir))


def control_keyword_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a placebo test comparing food-delivery searches, symptom searches and both as predictors of illness."""
    return experiments.placebo_test(
        build_control_features(*load_histories(spark, data_dir))
    )


def autoregressive_backtest(
    spark: SparkSession, data_dir: str, delay: int = experiments.REPORTING_DELAY
) -> DataFrame:
    """Test whether search features improve an autoregressive model of previously published illness rates."""
    inputs = Inputs(spark, data_dir)
    archive_inputs = inputs.surveillance_issues, inputs.region_map
    return experiments.compare_with_autoregression(
        features(spark, data_dir), *archive_inputs, delay
    )


def feature_collinearity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure collinearity between lagged features, to assess the reliability of individual coefficients."""
    return experiments.feature_correlations(features(spark, data_dir))


def lasso_backtest(
    spark: SparkSession,
    data_dir: str,
    alphas: Sequence[float] = experiments.LASSO_ALPHAS,
) -> DataFrame:
    """Select among correlated features with lasso at each regularisation strength, and test on later seasons."""
    return experiments.lasso_path(features(spark, data_dir), alphas)


def backtest_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per region and compare it with the pooled model."""
    return places.evaluate_region_models(features(spark, data_dir))


def backtest_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per state to find which states' searches best predict their region's illness rate."""
    return places.evaluate_state_models(
        build_state_features(*load_histories(spark, data_dir))
    )


def leave_region_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether the model generalises to a region held out from training."""
    return places.leave_region_out(features(spark, data_dir))


def nonlinear_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last season with quadratic and linear models, to compare their accuracy at peaks."""
    return peaks.quadratic_backtest(features(spark, data_dir))


def peak_week_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on lagged searches to detect regional peak weeks, and test it on the last season."""
    return peaks.classify_peak_weeks(build_features_with_peaks(spark, data_dir))


def forecast_interval_coverage(
    spark: SparkSession, data_dir: str, confidence: float = peaks.CONFIDENCE
) -> DataFrame:
    """Measure coverage by peak phase for prediction intervals calibrated on the previous season's errors."""
    return peaks.interval_coverage(
        build_features_with_peaks(spark, data_dir), confidence
    )


def season_peak_forecast(
    spark: SparkSession,
    data_dir: str,
    observed_weeks: int = outlook.OBSERVED_WEEKS,
    min_season_weeks: int = outlook.MIN_SEASON_WEEKS,
) -> DataFrame:
    """Forecast each region's peak week and peak rate early in every season, and return them with the actuals."""
    return outlook.forecast_peaks(
        means(spark, data_dir), observed_weeks, min_season_weeks
    )


def forecast_next_weeks(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Forecast each region's rate one to four weeks past the latest search week, and overwrite the forecasts table."""
    inputs = Inputs(spark, data_dir)
    table = Outputs(spark, destination).table("forecasts")
    table.replace(
        forecast.forecast_weeks(
            features(spark, data_dir), inputs.search_history, inputs.region_map
        )
    )
    return table.read()


def forecast_verification(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Store forecasts for the coming weeks, upsert the landed responses, and score all stored forecasts."""
    inputs = Inputs(spark, data_dir)
    outputs = Outputs(spark, destination)
    store = ForecastStore(spark, outputs.folder)
    rates_table = outputs.table(SURVEILLANCE_TABLE)
    store.issue(
        forecast.forecast_weeks(
            features(spark, data_dir), inputs.search_history, inputs.region_map
        )
    )
    responses = inputs.surveillance_responses
    quarantine = Quarantine(spark, outputs.path("quarantine"))
    upsert_surveillance(
        responses,
        inputs.region_map,
        inputs.surveillance_history,
        rates_table,
        quarantine,
    )
    store.verify(rates_table.read())
    return store.scores.read()
