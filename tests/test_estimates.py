"""Tests for sketches, bootstrap resampling and clustering against exact or brute-force results."""

import math
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from feverline.models import bootstrap, clusters
from feverline.plans import (
    backtest,
    backtest_sql,
    common,
    search,
    signals,
    surveillance,
)
from feverline.reports import quality
from tests.compare import assert_same_rows, run_sql, to_pandas, to_sorted_tuples
from tests.made_up import make_dataframe


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def predictions(data_dir):
    return to_pandas(run_sql(backtest_sql.BACKTEST_PREDICTIONS, data_dir))


@pytest.fixture(scope="module")
def rates(data_dir):
    columns = "region, week_start, month(week_start) AS month, wili"
    return to_pandas(
        run_sql(
            f"SELECT {columns} FROM surveillance_history WHERE NOT isnan(wili)",
            data_dir,
        )
    )


def assert_quantiles_close(
    estimates, grouped_values, percentiles, rank_tolerance=0.002
):
    assert len(estimates) == len(grouped_values)
    for key, group in grouped_values:
        row = estimates.loc[key]
        sorted_values = np.sort(group)
        assert row["n"] == len(group)
        for percentile in percentiles:
            min_rank = max(
                math.floor((percentile / 100 - rank_tolerance) * len(group)), 1
            )
            max_rank = min(
                math.ceil((percentile / 100 + rank_tolerance) * len(group)), len(group)
            )
            assert (
                sorted_values[min_rank - 1] - 1e-7
                <= row[f"p{percentile}"]
                <= sorted_values[max_rank - 1] + 1e-7
            )


def test_approx_error_quantiles_within_tolerance(spark, data_dir, predictions):
    group_keys = ["season_cutoff", "lag_rule"]
    estimates = to_pandas(backtest.approx_error_quantiles(spark, data_dir)).set_index(
        group_keys
    )
    assert_quantiles_close(
        estimates, predictions.groupby(group_keys).abs_error, (50, 90, 99)
    )


def test_approx_wili_bands_within_tolerance(spark, data_dir, rates):
    estimates = to_pandas(surveillance.approx_wili_bands(spark, data_dir)).set_index(
        "week_start"
    )
    assert_quantiles_close(estimates, rates.groupby("week_start").wili, (10, 50, 90))


def test_approx_search_coverage_within_tolerance(spark, data_dir):
    expected_sql = """
        SELECT keyword, date, count(DISTINCT state)::DOUBLE AS states, max(as_of) AS last_as_of
        FROM search_series WHERE value > 0 GROUP BY ALL
    """
    actual_df = search.approx_search_coverage(spark, data_dir).withColumn(
        "states", F.col("states").cast("double")
    )
    assert_same_rows(actual_df, run_sql(expected_sql, data_dir), tolerance=0.03)


@pytest.mark.parametrize("states", [10_000, 250_000, 600_000])
def test_search_coverage_is_independent_of_duplicates_and_partitioning(spark, states):
    literal_exprs = (
        "'flu' AS keyword",
        "timestamp_ntz '2024-01-07' AS date",
        "date '2024-02-07' AS as_of",
        "1D AS value",
    )
    series_df = spark.range(states).selectExpr(
        "concat('S', id) AS state", *literal_exprs
    )
    baseline, with_duplicates = (
        quality.estimate_keyword_coverage(df).first()
        for df in (series_df, series_df.union(series_df).repartition(7))
    )
    assert baseline == with_duplicates and baseline.states == pytest.approx(
        states, rel=0.025
    )


@pytest.mark.parametrize("regions_per_block", [bootstrap.REGIONS_PER_BLOCK, 2])
def test_rmse_gap_interval_matches_naive_bootstrap(
    spark, data_dir, predictions, regions_per_block
):
    intervals_df = bootstrap.rmse_gap_interval(
        common.predictions(spark, data_dir), regions_per_block=regions_per_block
    )
    intervals = {row.season_cutoff: row for row in intervals_df.collect()}
    assert set(intervals) == set(predictions.season_cutoff)
    for cutoff, group in predictions.groupby("season_cutoff"):
        region_totals = group.pivot_table(
            "sq_error", "region", "lag_rule", ["sum", "count"]
        )
        totals_matrix = region_totals[
            [("sum", "lag4"), ("sum", "lag1+lag2+lag3+lag4"), ("count", "lag4")]
        ].to_numpy()
        sample_indices = np.random.default_rng(7).integers(
            len(region_totals), size=(50_000, len(region_totals))
        )
        lag4_sse, all_lags_sse, n = (
            totals_matrix[np.vstack([np.arange(len(region_totals)), sample_indices])]
            .sum(axis=1)
            .T
        )
        observed_gap, *resampled_gaps = np.sqrt(lag4_sse / n) - np.sqrt(
            all_lags_sse / n
        )
        bounds = np.percentile(resampled_gaps, [0.5, 5, 95, 99.5])
        interval = intervals[cutoff]
        assert (interval.regions, interval.gap) == (
            len(region_totals),
            pytest.approx(observed_gap),
        )
        assert bounds[0] - 1e-7 <= interval.gap_low <= bounds[1] + 1e-7
        assert bounds[2] - 1e-7 <= interval.gap_high <= bounds[3] + 1e-7


def test_rmse_gap_interval_is_independent_of_partitioning(spark):
    error_rows = (
        {
            "season_cutoff": 2021 + (region == 0),
            "region": region,
            "lag_rule": rule,
            "sq_error": 1.0 + region * scale,
        }
        for region in range(30)
        for rule, scale in (("lag4", 2), ("lag1+lag2+lag3+lag4", 1))
    )
    errors_df = make_dataframe(
        spark,
        "season_cutoff int, region bigint, lag_rule string, sq_error double",
        error_rows,
    )
    multi_region, single_region = to_sorted_tuples(
        bootstrap.rmse_gap_interval(errors_df)
    )
    assert [multi_region, single_region] == to_sorted_tuples(
        bootstrap.rmse_gap_interval(errors_df.repartition(5))
    )
    assert single_region == (2022, 1, 0.0, 0.0, 0.0)


def test_regions_are_assigned_to_nearest_centroid(spark, data_dir, rates):
    monthly_means = rates.pivot_table("wili", "region", "month").dropna()
    profiles = monthly_means.div(monthly_means.mean(axis=1), axis=0)
    actual = (
        to_pandas(signals.region_curve_clusters(spark, data_dir))
        .set_index("region")
        .sort_index()
    )
    assert actual.index.tolist() == profiles.index.tolist()
    assert (
        actual.weeks.tolist() == rates.groupby("region").size()[actual.index].tolist()
    )
    assert set(actual.cluster) == {0, 1, 2, 3}
    centroids = profiles.groupby(actual.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert actual.cluster.tolist() == distances.argmin(axis=1).tolist()
    assert np.allclose(actual.distance, distances.min(axis=1))


def test_clustering_is_independent_of_partitioning_and_row_order(odd):
    profiles_df = clusters.monthly_profiles(odd.surveillance_history)
    shuffled_df = profiles_df.repartition(3).sortWithinPartitions(F.desc("region"))
    assert_same_rows(
        clusters.cluster_profiles(shuffled_df), clusters.cluster_profiles(profiles_df)
    )


def test_clustering_handles_fewer_distinct_profiles_than_clusters(spark):
    curves = {
        1: [1.0] * 12,
        2: [3.0] * 12,
        3: [1.0, 2.0] * 6,
        4: [0.0] * 12,
        5: [1.0] * 11,
    }
    rows = (
        {"region": region, "week_start": date(2023, month, 1), "wili": wili}
        for region, curve in curves.items()
        for month, wili in enumerate(curve, 1)
    )
    actual_df = clusters.cluster_profiles(
        clusters.monthly_profiles(make_dataframe(spark, "surveillance_history", rows))
    )
    assert to_sorted_tuples(actual_df) == [
        (1, 12, 1, 0.0),
        (2, 12, 1, 0.0),
        (3, 12, 0, 0.0),
    ]
