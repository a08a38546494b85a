"""Plans that run and publish the backtest and report on its errors and coefficients."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.jobs.backtest import export_backtest, build_load_report, publish_backtest
from feverline.models import backtest, bootstrap
from feverline.operators.archive import join_latest_published_rate
from feverline.operators.features import build_row_offset_features
from feverline.plans.common import (
    Outputs,
    features,
    build_features_with_peaks,
    load_histories,
    means,
    predictions,
)
from feverline.reports import accuracy, slopes
from feverline.sources.exports import JsonExport
from feverline.sources.inputs import Inputs
from feverline.study import CONTROLS


def model_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each combination of season cutoff and lag rule with its features and train/test set sizes."""
    return backtest.plan_grid(features(spark, data_dir))


def backtest_predictions(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Refit all models, overwrite the predictions table, and return its contents."""
    table = Outputs(spark, destination).table("predictions")
    table.replace(predictions(spark, data_dir))
    table.report_rows()
    return table.read()


def backtest_coefficients(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Refit all models, overwrite the table of sorted coefficients, and return its contents."""
    table = Outputs(spark, destination).table("coefficients")
    table.replace(backtest.coefficients(backtest.fit_grid(features(spark, data_dir))))
    table.report_rows()
    return table.read()


def backtest_publish(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Publish predictions and coefficients from the same fitted models, and return a load report for both tables."""
    outputs = Outputs(spark, destination)
    tables = outputs.table("predictions"), outputs.table("coefficients")
    publish_backtest(*load_histories(spark, data_dir), *tables)
    return build_load_report(*(table.read() for table in tables))


def backtest_json_export(
    spark: SparkSession,
    data_dir: str,
    destination: str | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Export predictions and coefficients as two JSON datasets for preview, and return one row per record.

    The files are gzipped unless ``compressed`` is False.
    """
    outputs = Outputs(spark, destination)
    sections = ("predictions", "coefficients")
    exports = {
        name: JsonExport(spark, outputs.path(f"{name}_json"), compressed)
        for name in sections
    }
    export_backtest(*load_histories(spark, data_dir), *exports.values())

    def read_section(section: str, item: Column, value_col: str) -> DataFrame:
        columns = (
            F.lit(section).alias("section"),
            *backtest.MODEL_KEY,
            item.alias("item"),
            F.col(value_col).alias("value"),
        )
        return exports[section].read().select(*columns, "record")

    return read_section(
        "predictions", F.concat_ws("|", "region", "week_start"), "predicted"
    ).union(read_section("coefficients", F.concat_ws("|", "feature", "lag"), "coef"))


def backtest_row_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the backtest on row-offset features, for comparison with the weekly features."""
    return backtest.predictions(
        build_row_offset_features(*load_histories(spark, data_dir)), carry=CONTROLS
    )


def backtest_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare accuracy across season cutoffs and lag windows. This is the main result."""
    return accuracy.summarize_errors(predictions(spark, data_dir))


def backtest_error_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each model's error by region, by test season and by both."""
    return accuracy.compute_error_slices(predictions(spark, data_dir))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's typical and worst-case error using approximate quantiles."""
    return accuracy.estimate_error_quantiles(predictions(spark, data_dir))


def peak_phase_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's error before, during and after the seasonal peak."""
    return accuracy.compute_error_by_phase(
        backtest.predictions(
            build_features_with_peaks(spark, data_dir), carry=["peak_week"]
        )
    )


def best_lag_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most accurate lag window per region and cutoff, with the lag-4-only error as a baseline."""
    return accuracy.select_best_lag_rules(predictions(spark, data_dir))


def largest_misses(
    spark: SparkSession, data_dir: str, per_model: int = accuracy.WORST_PER_MODEL
) -> DataFrame:
    """Return the predictions with the largest absolute error for each model."""
    return accuracy.get_worst_predictions(predictions(spark, data_dir), per_model)


def backtest_vs_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with a persistence baseline: the illness rate at the model's minimum lag."""
    return accuracy.compare_with_persistence(means(spark, data_dir))


def backtest_vs_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model with the latest rate published at the time, with reporting delay and no later revisions."""
    inputs = Inputs(spark, data_dir)
    published_rates = join_latest_published_rate(
        inputs.surveillance_issues, inputs.region_map
    )
    return accuracy.compare_with_published(features(spark, data_dir), published_rates)


def bootstrap_rmse_gap(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Bootstrap a confidence interval for the RMSE difference between models on recent and four-week-old searches."""
    return bootstrap.rmse_gap_interval(predictions(spark, data_dir), seed=seed)


def coefficient_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the stability of each coefficient's magnitude and sign as training seasons are added."""
    return slopes.compute_slope_stability(
        backtest.slopes(backtest.fit_grid(features(spark, data_dir)))
    )


def term_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the search terms within each model by their standardised coefficients."""
    return slopes.compute_term_importance(
        backtest.slopes(backtest.fit_grid(features(spark, data_dir)))
    )
