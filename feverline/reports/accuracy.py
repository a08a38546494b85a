"""Backtest error metrics, and comparisons with baseline forecasts that use no search data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key, rollup_label
from feverline.functions.labels import rule_name
from feverline.functions.stats import error_metrics, approx_quantiles, rmse
from feverline.models import backtest
from feverline.models.backtest import MODEL_KEY
from feverline.operators.combine import REGION_WEEK_KEY
from feverline.operators.features import (
    build_lag_specs,
    build_weekly_features,
    with_season,
)
from feverline.operators.peaks import phase
from feverline.study import DEFAULT_STUDY, Study

WORST_PER_MODEL = 20

# A baseline RMSE below this is treated as zero, and the RMSE ratio is null.
_MIN_BASELINE_RMSE = 1e-9


def summarize_errors(predictions: DataFrame) -> DataFrame:
    """Compute each model's error metrics over all its predictions."""
    return predictions.groupBy(*MODEL_KEY, "lag_window").agg(
        *error_metrics(), F.max("r2_model").alias("r2_model")
    )


def compute_error_slices(
    predictions: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each model's RMSE and MAE by region (``area``), by test season (``period``) and by both.

    Errors are pre-aggregated per region and season, so the grouping sets expand only the aggregated rows.
    """
    error_sums = (
        with_season(predictions, study)
        .groupBy(*MODEL_KEY, "region", "season")
        .agg(
            F.count("*").alias("rows"),
            F.sum("sq_error").alias("squared"),
            F.sum("abs_error").alias("absolute"),
        )
    )
    grouping_sets = [
        [*MODEL_KEY, *dims] for dims in (["region", "season"], ["region"], ["season"])
    ]
    n = F.sum("rows")
    return (
        error_sums.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            n.alias("n"),
            F.sqrt(F.sum("squared") / n).alias("rmse"),
            (F.sum("absolute") / n).alias("mae"),
        )
        .withColumns({"area": rollup_label("region"), "period": rollup_label("season")})
        .select(*MODEL_KEY, "area", "period", "n", "rmse", "mae")
    )


def estimate_error_quantiles(
    predictions: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate quantiles of each model's absolute error using fixed-size sketches."""
    return predictions.groupBy(MODEL_KEY).agg(
        F.count("*").alias("n"), *approx_quantiles("abs_error", percentiles)
    )


def compute_error_by_phase(predictions: DataFrame) -> DataFrame:
    """Compute each model's error before, at and after the seasonal peak. Requires a ``peak_week`` column."""
    bias = F.avg(F.col("predicted") - F.col("actual"))
    return predictions.groupBy(*MODEL_KEY, phase().alias("phase")).agg(
        *error_metrics(), bias.alias("bias")
    )


def select_best_lag_rules(
    predictions: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return the lowest-RMSE lag rule per region and cutoff, along with the RMSE of using only the maximum lag."""
    errors = predictions.groupBy("region", *MODEL_KEY, "lag_window").agg(
        F.count("*").alias("n"), rmse().alias("rmse")
    )
    lag_count = F.size(F.split("lag_rule", r"\+"))
    output_columns = ["lag_rule", "lag_window", "n", "rmse"]
    max_lag_rule = rule_name(study.max_lag, study)
    return (
        errors.groupBy("region", "season_cutoff")
        .agg(
            F.min_by(
                F.struct(*output_columns),
                F.struct(rounded_sort_key("rmse", 6), lag_count),
            ).alias("best"),
            F.max(F.when(F.col("lag_rule") == max_lag_rule, F.col("rmse"))).alias(
                f"{max_lag_rule}_rmse"
            ),
        )
        .select("region", "season_cutoff", "best.*", f"{max_lag_rule}_rmse")
    )


def get_worst_predictions(
    predictions: DataFrame, top_n: int = WORST_PER_MODEL
) -> DataFrame:
    """Return each model's ``top_n`` largest errors. Spark applies the limit in each partition before the shuffle."""
    error_window = Window.partitionBy(MODEL_KEY).orderBy(
        F.desc("size"), "region", "week_start"
    )
    return (
        predictions.withColumn("size", rounded_sort_key("abs_error", 6))
        .withColumn("position", F.row_number().over(error_window))
        .filter(F.col("position") <= top_n)
        .select(
            *MODEL_KEY,
            "position",
            "region",
            "week_start",
            "actual",
            "predicted",
            "abs_error",
        )
    )


def compare_with_persistence(
    means: DataFrame, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each model's RMSE with a persistence baseline that predicts the rate at the model's minimum lag.

    Every predicted week has a row in ``means`` for each of its lags, so the lagged rates come from the same window as
    the features and need no join.
    """
    rate_lags = build_lag_specs([study.target], study)
    features = build_weekly_features(means, study, rate_lags)
    predictions = backtest.predictions(
        features, study=study, carry=["min_lag", *rate_lags]
    )
    return _compare_with_baseline(
        predictions, F.element_at(F.array(*rate_lags), F.col("min_lag"))
    )


def compare_with_published(
    features: DataFrame, published_rates: DataFrame
) -> DataFrame:
    """Compare each model's RMSE with a baseline that predicts the latest rate published before the week began.

    ``published_rates`` comes from ``archive.join_latest_published_rate``. ``mean_age`` is the rates' mean age in weeks.
    """
    examples = features.join(
        published_rates.select(*REGION_WEEK_KEY, "known_week", "known_wili"),
        REGION_WEEK_KEY,
    )
    predictions = backtest.predictions(
        examples, backtest.fit_grid(features), carry=["known_week", "known_wili"]
    )
    age_weeks = F.datediff("week_start", "known_week") / 7
    return _compare_with_baseline(
        predictions, F.col("known_wili"), F.avg(age_weeks).alias("mean_age")
    )


def _compare_with_baseline(
    predictions: DataFrame, baseline: Column, *extra_aggs: Column
) -> DataFrame:
    """Compute RMSE, baseline RMSE and their ratio per model, over rows with a non-null ``baseline`` forecast."""
    baseline_rmse = rmse(F.pow(baseline - F.col("actual"), 2))
    by_model = predictions.filter(baseline.isNotNull()).groupBy(MODEL_KEY)
    return by_model.agg(
        F.count("*").alias("n"),
        rmse().alias("rmse"),
        baseline_rmse.alias("naive_rmse"),
        F.when(baseline_rmse >= _MIN_BASELINE_RMSE, rmse() / baseline_rmse).alias(
            "rmse_ratio"
        ),
        *extra_aggs,
    )
