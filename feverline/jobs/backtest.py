"""Publish the backtest. Models are refitted once per run and shared by both output tables."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.models import backtest
from feverline.models.backtest import MODEL_KEY
from feverline.operators.combine import weekly_means
from feverline.operators.features import build_weekly_features
from feverline.operators.regions import is_map_broadcastable
from feverline.session import cached, checkpoint_to_shared_folder
from feverline.sources.exports import JsonExport
from feverline.sources.store import StoredTable
from feverline.study import DEFAULT_STUDY, Study

Writer = Callable[[DataFrame], None]


class PublishResult(NamedTuple):
    """The fitted models and the row counts of the two published tables."""

    models: DataFrame
    prediction_rows: int
    coefficient_rows: int


def publish_backtest(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    predictions: StoredTable,
    coefficients: StoredTable,
    study: Study = DEFAULT_STUDY,
) -> PublishResult:
    """Overwrite both output tables. If interrupted between the two writes, the next run overwrites both again."""
    means = weekly_means(
        surveillance, region_map, panel, study, is_map_broadcastable(region_map)
    )
    models = _write_backtest_outputs(
        means, predictions.replace, coefficients.replace, study
    )
    return PublishResult(models, predictions.report_rows(), coefficients.report_rows())


def export_backtest(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    predictions: JsonExport,
    coefficients: JsonExport,
    study: Study = DEFAULT_STUDY,
) -> None:
    """Export the predictions and coefficients as JSON records instead of storing them as tables."""
    means = weekly_means(
        surveillance, region_map, panel, study, is_map_broadcastable(region_map)
    )
    _write_backtest_outputs(means, predictions.write, coefficients.write, study)


def build_load_report(predictions: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Return both tables' row counts and control totals per model, with nulls where a model is missing from a table."""
    prediction_stats = predictions.groupBy(MODEL_KEY).agg(
        F.count("*").alias("pred_rows"),
        F.sum("predicted").alias("predicted_sum"),
        F.max("r2_model").alias("r2_model"),
    )
    coefficient_stats = coefficients.groupBy(MODEL_KEY).agg(
        F.count("*").alias("coef_rows"), F.sum(F.abs("coef")).alias("abs_coef_sum")
    )
    joined = prediction_stats.join(coefficient_stats, MODEL_KEY, "full")
    return joined.select(
        *MODEL_KEY,
        "pred_rows",
        "coef_rows",
        "predicted_sum",
        "abs_coef_sum",
        "r2_model",
    )


def _write_backtest_outputs(
    means: DataFrame,
    write_predictions: Writer,
    write_coefficients: Writer,
    study: Study,
) -> DataFrame:
    with cached(build_weekly_features(means, study)) as features:
        models = checkpoint_to_shared_folder(backtest.fit_grid(features, study))
        write_predictions(backtest.predictions(features, models, study))
    write_coefficients(backtest.coefficients(models, study))
    return models
