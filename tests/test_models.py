"""Validate models against reference fits on the raw rows and against held-out seasons."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from feverline.models import backtest, outlook, peaks, places
from feverline.operators.features import build_weekly_features, with_season
from feverline.operators.peaks import with_peak_week
from feverline.plans import common, experiments, features_sql, signals_sql
from feverline.session import checkpoint_to_shared_folder
from feverline.study import DEFAULT_STUDY
from tests.compare import assert_same_rows, run_sql, to_pandas

FEATURES = DEFAULT_STUDY.features
LABEL = DEFAULT_STUDY.label
KEY = ["region", "week_start"]
SEASONS_SQL = f"SELECT DISTINCT region, season FROM ({signals_sql.WEEKLY_SERIES})"


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def rows(data_dir):
    return to_pandas(run_sql(features_sql.FEATURES_WEEKLY, data_dir))


@pytest.fixture(scope="module")
def sample_means(spark, sample_dir):
    return checkpoint_to_shared_folder(common.means(spark, sample_dir))


@pytest.fixture(scope="module")
def sample_features(sample_means):
    return checkpoint_to_shared_folder(build_weekly_features(sample_means))


def fit_and_predict(train, test):
    feature_means = train[FEATURES].mean()
    coefs = np.linalg.lstsq(
        train[FEATURES] - feature_means, train[LABEL] - train[LABEL].mean(), rcond=1e-9
    )[0]
    return train[LABEL].mean() + (test[FEATURES] - feature_means) @ coefs


def rmse(errors):
    return np.sqrt(np.mean(np.square(errors)))


def roc_auc(scores, is_positive):
    positives = is_positive.sum()
    negatives = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def query_illness_peaks(data_dir):
    return to_pandas(
        run_sql(f"FROM ({signals_sql.SEASON_PEAKS}) WHERE series = 'wili'", data_dir)
    )


def test_fit_grid_matches_mllib(sample_features):
    model = (
        backtest.fit_grid(sample_features.repartition(40))
        .where("season_cutoff = 2023 AND min_lag = 1")
        .first()
    )
    assembled_df = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        sample_features
    )
    train, test = backtest.split_by_season(assembled_df, 2023)
    reference = LinearRegression(labelCol=LABEL, solver="normal").fit(train)
    assert [model.intercept, *model.slopes] == pytest.approx(
        [reference.intercept, *reference.coefficients], abs=1e-9
    )
    assert model.r2_model == pytest.approx(reference.evaluate(test).r2)


def test_fit_grid_recovers_known_coefficients(sample_features):
    synthetic_df = sample_features.withColumn(
        LABEL, F.expr("1 + 2 * cough_region_avg_lag4 - 3 * flu_region_avg_lag4")
    )
    actual = to_pandas(backtest.coefficients(backtest.fit_grid(synthetic_df)))
    expected = (
        actual.feature.map({"Cough": 2, "Flu": -3}).where(actual.lag == 4).fillna(0)
    )
    assert actual.coef.tolist() == pytest.approx(expected.tolist(), abs=1e-8)
    assert actual.equals(actual.sort_values(["season_cutoff", "lag_rule", "position"]))


def test_single_season_produces_no_predictions(sample_features):
    assert backtest.predictions(sample_features.where("season = 2022")).isEmpty()


def test_walk_forward_matches_weekly_refit(spark, data_dir, rows):
    def score_week(week_start, test):
        train = rows[rows.week_start < week_start]
        return test[KEY].assign(
            train_rows=len(train),
            actual=test[LABEL],
            predicted=fit_and_predict(train, test),
        )

    expected = pd.concat(
        score_week(*group)
        for group in rows[rows.season > rows.season.min()].groupby("week_start")
    )
    assert_same_rows(experiments.walk_forward_backtest(spark, data_dir), expected)


def test_lasso_coefficients_satisfy_optimality_conditions(spark, data_dir, rows):
    models = to_pandas(experiments.lasso_backtest(spark, data_dir)).groupby(
        ["season_cutoff", "alpha"]
    )
    assert len(models) == 3 * (rows.season.max() - rows.season.min())
    for (cutoff, alpha), model in models:
        is_training = rows.season < cutoff
        scaled = (rows[FEATURES] - rows[is_training][FEATURES].mean()) / rows[
            is_training
        ][FEATURES].std(ddof=0)
        coefs = model.set_index("feature").coef[FEATURES]
        residuals = rows[LABEL] - rows[is_training][LABEL].mean() - scaled @ coefs
        neg_gradient = residuals[is_training] @ scaled[is_training] / is_training.sum()
        assert neg_gradient.abs().max() <= alpha + 1e-6
        assert np.allclose(
            neg_gradient[coefs != 0], alpha * np.sign(coefs[coefs != 0]), atol=1e-6
        )
        assert np.allclose(
            model.objective,
            rmse(residuals[is_training]) ** 2 / 2 + alpha * coefs.abs().sum(),
        )
        assert np.allclose(model.test_rmse, rmse(residuals[~is_training]))


def test_quadratic_model_generalizes_to_holdout_season(spark, data_dir, rows):
    train = rows[rows.season < rows.season.max()]
    test = rows[rows.season == rows.season.max()]
    result = to_pandas(experiments.nonlinear_backtest(spark, data_dir))
    linear_baseline = test[KEY].assign(
        actual=test[LABEL], linear_predicted=fit_and_predict(train, test)
    )
    assert_same_rows(result.drop(columns="predicted"), linear_baseline)
    assert not np.allclose(result.predicted, result.linear_predicted)
    assert rmse(result.predicted - result.actual) <= 1.1 * rmse(
        result.linear_predicted - result.actual
    )


def test_peak_classifier_generalizes_to_holdout_season(spark, data_dir, rows):
    test = rows[rows.season == rows.season.max()].merge(query_illness_peaks(data_dir))
    result = to_pandas(experiments.peak_week_classifier(spark, data_dir)).merge(
        test, "outer", KEY
    )
    days_from_peak = (
        pd.to_datetime(result.week_start) - pd.to_datetime(result.peak_week)
    ).dt.days
    assert result.near_peak.tolist() == (days_from_peak.abs() <= 14).tolist()
    assert result.probability.between(0, 1).all()
    single_feature_auc = roc_auc(result.flu_symptoms_region_avg_lag1, result.near_peak)
    assert roc_auc(result.probability, result.near_peak) >= max(
        0.8, single_feature_auc - 0.05
    )


def test_peak_forecasts_are_issued_early_and_fall_within_season(spark, data_dir):
    result = to_pandas(experiments.season_peak_forecast(spark, data_dir)).merge(
        query_illness_peaks(data_dir), "left"
    )
    assert_same_rows(result[["region", "season"]], run_sql(SEASONS_SQL, data_dir))
    assert result.predicted_peak.isna().equals(result.basis == "none")
    result = result.dropna(subset=["predicted_peak", "peak"])
    assert (
        np.allclose(result.actual_peak, result.peak)
        and (result.actual_peak_week == result.peak_week).all()
    )
    assert set(pd.to_datetime(result.issued_on[result.uses_searches]).dt.month) in (
        {11},
        {10, 11},
    )
    assert (
        pd.to_datetime(result.issued_on[result.weeks_seen == 16]).dt.month == 11
    ).all()
    assert (
        (pd.to_datetime(result.predicted_peak_week) - pd.DateOffset(months=7)).dt.year
        == result.season
    ).all()


def test_peak_forecasts_beat_seasonal_naive_baseline(sample_means, sample_dir):
    previous_peaks = query_illness_peaks(sample_dir).assign(
        season=lambda df: df.season + 1
    )
    result = to_pandas(
        outlook.forecast_peaks(sample_means).where("uses_searches")
    ).merge(previous_peaks)

    def compute_error_days(weeks):
        return (pd.to_datetime(weeks) - pd.to_datetime(result.actual_peak_week)).dt.days

    assert rmse(result.predicted_peak - result.actual_peak) < rmse(
        result.peak - result.actual_peak
    )
    assert rmse(compute_error_days(result.predicted_peak_week)) < rmse(
        compute_error_days(result.peak_week) + 364
    )


@pytest.mark.parametrize(
    "forecast",
    [
        lambda means: peaks.quadratic_backtest(build_weekly_features(means)).drop(
            "actual"
        ),
        lambda means: peaks.classify_peak_weeks(
            build_weekly_features(with_peak_week(means))
        ).drop("near_peak"),
        lambda means: outlook.forecast_peaks(means).drop(
            "actual_peak", "actual_peak_week"
        ),
        lambda means: backtest.coefficients(
            backtest.fit_grid(build_weekly_features(means))
        ),
    ],
    ids=["quadratic", "classifier", "peak forecast", "slopes"],
)
def test_holdout_labels_do_not_leak_into_models(sample_means, forecast):
    df = with_season(sample_means)
    is_holdout = F.col("season") == df.agg(F.max("season")).first()[0]
    inverted_df = df.withColumn(
        LABEL, F.when(is_holdout, 50 - F.col(LABEL)).otherwise(F.col(LABEL))
    ).drop("season")
    assert_same_rows(forecast(inverted_df.repartition(3)), forecast(sample_means))


def test_training_outliers_in_held_out_region_do_not_affect_its_result(sample_features):
    baseline_df = places.leave_region_out(sample_features)
    is_holdout = F.col("region") == baseline_df.agg(F.min("region")).first()[0]
    is_training = F.col("season") < sample_features.agg(F.max("season")).first()[0]
    outlier_df = sample_features.withColumns(
        {
            c: F.when(is_holdout & is_training, F.col(c) * 1e12).otherwise(F.col(c))
            for c in (LABEL, FEATURES[0])
        }
    )
    assert_same_rows(
        places.leave_region_out(outlier_df).where(is_holdout),
        baseline_df.where(is_holdout),
        tolerance=1e-9,
    )
