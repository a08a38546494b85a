"""Expanding-window backtest with one pooled linear model per season cutoff and lag rule.

Each model is trained on all seasons before its cutoff and tested on the rest. A lag rule uses the terms at every lag
at or above a minimum lag, which determines the model's forecast horizon.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feverline.functions.columns import rounded_sort_key
from feverline.functions.labels import feature_label, feature_lag, lag_rule, lag_window
from feverline.models.fitting import (
    MODEL_SCHEMA,
    fit_pooled,
    model_row,
    predict,
    with_errors,
)
from feverline.models.linear import fit_least_squares
from feverline.models.moments import PeriodMoments
from feverline.study import DEFAULT_STUDY, Study

MODEL_KEY = ["season_cutoff", "lag_rule"]
PREDICTION_COLUMNS = [
    "week_start",
    "region",
    *MODEL_KEY,
    "actual",
    "predicted",
    "abs_error",
    "sq_error",
    "r2_model",
    "lag_window",
]


def split_by_season(features: DataFrame, cutoff: int) -> tuple[DataFrame, DataFrame]:
    """Return the train/test split at a season cutoff, for fitting other model types."""
    return features.filter(F.col("season") < cutoff), features.filter(
        F.col("season") >= cutoff
    )


def plan_grid(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """List every cutoff and lag rule with its features and train/test set sizes, without fitting any models."""
    season_counts = features.groupBy("season").count()
    season_summary = season_counts.agg(
        F.collect_list(F.struct("season", "count")).alias("seasons"),
        F.min("season").alias("first"),
        F.max("season").alias("last"),
    )
    grid = (
        season_summary.withColumn(
            "season_cutoff", F.explode(F.sequence("first", "last"))
        )
        .filter(F.col("season_cutoff") > F.col("first"))
        .withColumn("min_lag", F.explode(F.lit(list(study.lags))))
    )

    def build_size_columns(prefix: str, is_training: bool) -> Iterator[Column]:
        split_seasons = F.filter(
            "seasons",
            lambda entry: (entry["season"] < F.col("season_cutoff")) == is_training,
        )
        n_rows = F.aggregate(
            split_seasons,
            F.lit(0).cast("long"),
            lambda acc, entry: acc + entry["count"],
        )
        yield n_rows.alias(f"{prefix}_rows")
        yield F.size(split_seasons).alias(f"{prefix}_seasons")

    selected_features = F.filter(
        F.lit(study.features), lambda name: feature_lag(name) >= F.col("min_lag")
    )
    return _with_rule_names(grid, study).select(
        "season_cutoff",
        "min_lag",
        "lag_rule",
        "lag_window",
        selected_features.alias("features"),
        *build_size_columns("train", is_training=True),
        *build_size_columns("test", is_training=False),
    )


def fit_grid(features: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Fit all models in a single pass over the features, returning one row per model.

    Each row also has the test R-squared and each feature's training ``spreads``. The result is empty if there are fewer
    than two seasons.
    """

    def fit_models(moments: PeriodMoments) -> Iterator[dict]:
        for cutoff in moments.cutoffs:
            train, test = moments.split(cutoff)
            metadata = {
                "season_cutoff": cutoff,
                "train_rows": train.count,
                "spreads": train.spread[:-1].tolist(),
            }
            for lag in study.lags:
                model = fit_least_squares(train, study.positions_from(lag))
                yield model_row(
                    model,
                    moments.since(cutoff),
                    min_lag=lag,
                    r2_model=model.r_squared(test),
                    **metadata,
                )

    metadata_schema = "season_cutoff int, min_lag int, train_rows bigint, r2_model double, spreads array<double>"
    models = fit_pooled(
        features,
        [*study.features, study.label],
        fit_models,
        f"{metadata_schema}, {MODEL_SCHEMA}",
    )
    return _with_rule_names(models, study)


def predictions(
    features: DataFrame,
    models: DataFrame | None = None,
    study: Study = DEFAULT_STUDY,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return one prediction per model and test row, passing through the feature columns named in ``carry``.

    Predictions are not clipped at zero.
    """
    models = fit_grid(features, study) if models is None else models
    return with_errors(predict(features, models, study.features), study.label).select(
        *PREDICTION_COLUMNS, *carry
    )


def slopes(models: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return one row per model and feature it uses, with the term's label, lag, ``coef`` and ``spread``."""
    per_feature = F.arrays_zip(F.lit(study.features), "slopes", "spreads")
    return (
        models.select(
            *MODEL_KEY,
            "lag_window",
            "min_lag",
            F.inline(per_feature).alias("name", "coef", "spread"),
        )
        .withColumns({"feature": feature_label("name"), "lag": feature_lag("name")})
        .filter(F.col("lag") >= F.col("min_lag"))
        .select(*MODEL_KEY, "feature", "lag", "coef", "lag_window", "spread")
    )


def coefficients(models: DataFrame, study: Study = DEFAULT_STUDY) -> DataFrame:
    """Return each model's coefficients, excluding the intercept, in descending order with the rank as ``position``."""
    rank_window = Window.partitionBy(MODEL_KEY).orderBy(
        rounded_sort_key("coef", 9).desc(), "lag", "feature"
    )
    ranked = (
        slopes(models, study)
        .drop("spread")
        .withColumn("position", F.row_number().over(rank_window))
    )
    return ranked.orderBy(*MODEL_KEY, "position")


def _with_rule_names(models: DataFrame, study: Study) -> DataFrame:
    with_lag_rule = models.withColumn("lag_rule", lag_rule("min_lag", study))
    return with_lag_rule.withColumn("lag_window", lag_window("lag_rule", study))
