"""Test reports and experiments on synthetic data against hand-computed results."""

import math
import random
from datetime import date, timedelta

import pytest
from pytest import approx

from feverline.models import experiments, outlook
from feverline.models.peaks import interval_coverage
from feverline.operators.archive import rates_as_published
from feverline.operators.peaks import compute_season_peaks
from feverline.reports import accuracy, signals
from feverline.reports.onsets import detect_season_onsets
from feverline.reports.surges import detect_search_surges
from feverline.study import DEFAULT_STUDY, Study
from tests.compare import to_pandas, to_sorted_tuples
from tests.made_up import epiweek, make_dataframe, make_rate_row, record, searched, week

FLU_ONLY = Study(terms=("flu",), max_lag=1)

# First week number of each season.
FIRST_WEEKS = {2019: -216, 2020: -164, 2021: -112, 2022: -59, 2023: -7}


def means(spark, rows):
    """Build a DataFrame of regional means from (region, week number, flu search interest, rate) tuples."""
    dated_rows = [
        (region, week(week_num), *values) for region, week_num, *values in rows
    ]
    return spark.createDataFrame(
        dated_rows,
        "region long, week_start date, flu_region_avg double, wili_region_avg double",
    )


def make_training_examples(spark, shifts: dict[int, float]):
    """Build three weekly rows per season, where the rate is twice the feature plus the season's shift."""
    rows = [
        (
            2,
            date(season, 10, 1) + timedelta(weeks=3 * x),
            season,
            date(season, 10, 22),
            float(x),
            2.0 * x + shift,
        )
        for season, shift in shifts.items()
        for x in (0, 1, 2)
    ]
    base_schema = "region long, week_start date, season int, peak_week date, flu_region_avg_lag1 double"
    return spark.createDataFrame(rows, f"{base_schema}, wili_region_avg double")


def published(week_num: int, lag_weeks: int, wili: float) -> dict:
    """Build a surveillance record for the given week, released on the Friday ``lag_weeks`` weeks later."""
    release_date = week(week_num + lag_weeks) + timedelta(5)
    issue = epiweek(week(week_num + lag_weeks))
    return record(
        epiweek=epiweek(week(week_num)),
        issue=issue,
        release_date=release_date.isoformat(),
        wili=wili,
    )


@pytest.fixture(scope="module")
def predictions(spark):
    errors = {-21: 3.0, -14: -3.0, 14: 4.0, 15: -4.0}
    rows = [
        (week(9) + timedelta(days), 10 + error, abs(error), error**2)
        for days, error in errors.items()
    ]
    constant_exprs = (
        "2023 season_cutoff",
        "'lag4' lag_rule",
        "'4' lag_window",
        "0.5D r2_model",
        f"date '{week(9)}' peak_week",
    )
    return spark.createDataFrame(
        rows, ["week_start", "predicted", "abs_error", "sq_error"]
    ).selectExpr("*", "10D actual", *constant_exprs)


def test_summarize_errors_computes_rmse_and_mae(predictions):
    assert to_sorted_tuples(
        accuracy.summarize_errors(predictions), "n", "rmse", "mae"
    ) == [(4, approx(math.sqrt(12.5)), 3.5)]


def test_peak_phase_boundary_is_fourteen_days_inclusive(predictions):
    actual = to_sorted_tuples(
        accuracy.compute_error_by_phase(predictions), "phase", "n", "mae", "bias"
    )
    assert actual == [
        ("after", 1, 4.0, -4.0),
        ("before", 1, 3.0, 3.0),
        ("peak", 2, 3.5, 0.5),
    ]


def test_peak_ties_resolve_to_earliest_week_and_season_ends_in_july(spark):
    rows = [
        (2, -8, None, 9.0),
        (2, -7, 5.0, 1.0),
        (2, 1, 5.0, 0.3),
        (2, 2, 4.0, 1.0 + 1e-9),
        (2, 3, 5.0, None),
    ]
    assert to_sorted_tuples(compute_season_peaks(means(spark, rows), FLU_ONLY)) == [
        (2, 2022, "wili", 1, 9.0, week(-8)),
        (2, 2023, "flu", 4, 5.0, week(-7)),
        (2, 2023, "wili", 3, 1.0, week(-7)),
    ]


def test_tied_terms_share_rank_and_constant_term_has_null_rank(spark):
    rows = [(2, x, 3 * x, -x, 0.1, None, x) for x in (1.0, 2.0, 4.0)]
    weekly_df = spark.createDataFrame(
        rows,
        ", ".join(["region long", *(f"{name} double" for name in DEFAULT_STUDY.means)]),
    )
    assert to_sorted_tuples(
        signals.rank_terms(weekly_df).where("area = 'all'"),
        "term",
        "pairs",
        "correlation",
        "term_rank",
    ) == [
        ("cough", 3, approx(-1), 2),
        ("fever", 3, approx(1), 1),
        ("flu", 3, approx(1), 1),
        ("flu_symptoms", 3, None, None),
        ("sore_throat", 0, None, None),
    ]


def test_onset_detection_handles_flat_season_known_lead_summer_gap_and_new_region(
    spark,
):
    def get_level(week_num: int, lead: int = 0) -> float:
        return (
            9.0
            if any(
                20 <= week_num + lead - FIRST_WEEKS[season] < 30
                for season in (2021, 2022, 2023)
            )
            else 1.0
        )

    # Season 2022 data starts in October; season 2023 data starts after its wave has begun.
    missing_weeks = {*range(-70, -50), *range(-20, 15)}
    rows = [
        (2, week_num, get_level(week_num, lead=2), get_level(week_num))
        for week_num in range(-164, 40)
        if week_num not in missing_weeks
    ]
    rows += [(7, week_num, None, 1.0) for week_num in (1, 2, 3)]
    actual = detect_season_onsets(means(spark, rows), study=FLU_ONLY)
    assert to_sorted_tuples(
        actual, "region", "season", "series", "status", "onset_week", "lead_weeks"
    ) == [
        (2, 2020, "flu", "no_wave", None, None),
        (2, 2020, "wili", "no_wave", None, None),
        (2, 2021, "flu", "onset", week(-94), 2),
        (2, 2021, "wili", "onset", week(-92), 0),
        (2, 2022, "flu", "onset", week(-41), 2),
        (2, 2022, "wili", "onset", week(-39), 0),
        (2, 2023, "flu", "cut_off", week(15), None),
        (2, 2023, "wili", "cut_off", week(15), None),
        (7, 2023, "flu", "no_values", None, None),
        (7, 2023, "wili", "too_few_weeks", None, None),
    ]


def test_peak_forecast_with_predictive_searches_beats_baseline_and_covers_every_season(
    spark,
):
    rng, rows = random.Random(3), []
    for region in range(20):
        for first_week in FIRST_WEEKS.values():
            severity = rng.randrange(10)
            rates = [5.0 + severity if n == 20 + severity else 1.0 for n in range(35)]
            rows += [
                (region, week_num, float(severity), rate)
                for week_num, rate in enumerate(rates, first_week)
            ]
    rows += [(99, FIRST_WEEKS[2023] + n, 3.0, 1.0) for n in range(5)]
    forecasts = to_pandas(outlook.forecast_peaks(means(spark, rows), study=FLU_ONLY))

    assert forecasts.groupby("basis").size().to_dict() == {
        "none": 20,
        "region": 80,
        "all_regions": 1,
    }
    [new_region] = forecasts[forecasts.region == 99].itertuples()
    assert (new_region.uses_searches, new_region.weeks_seen, new_region.issued_on) == (
        False,
        5,
        week(FIRST_WEEKS[2023] + 5),
    )
    assert new_region.predicted_peak == approx(
        forecasts[forecasts.season < 2023].actual_peak.mean()
    )
    eval_rows = forecasts[forecasts.uses_searches & (forecasts.season >= 2022)]
    for target in ("peak", "peak_week"):
        errors = eval_rows[[f"predicted_{target}", f"usual_{target}"]].sub(
            eval_rows[f"actual_{target}"], axis=0
        )
        model_error, baseline_error = (errors[name].abs().sum() for name in errors)
        assert model_error < baseline_error / 5


def test_revision_is_visible_only_to_weeks_starting_after_release(spark, two_states):
    def get_published_rates(revised_wili: float) -> list[tuple]:
        reports = [
            published(1, 1, 1.0),
            published(1, 2, revised_wili),
            published(2, 2, 5.0),
        ]
        issues = make_dataframe(spark, "surveillance_issues", reports)
        return to_sorted_tuples(
            rates_as_published(issues, two_states, {"lag2": 2, "lag3": 3}).drop(
                "region"
            )
        )

    for revised_wili in (2.0, 99.0):
        assert get_published_rates(revised_wili) == [
            (week(3), 1.0, None),
            (week(4), None, revised_wili),
            (week(5), None, 5.0),
        ]


def test_autoregressive_model_trains_on_initial_reports_not_revisions(
    spark, two_states
):
    study = Study(terms=("flu",), max_lag=2)
    week_nums = range(-12, -2)
    reports = [
        published(n - 2, lag_weeks, wili)
        for n in week_nums
        for lag_weeks, wili in ((1, n % 3 + 1.0), (9, 50.0 + n * n))
    ]
    rows = [
        (2, week(n), 2022 + (n >= -7), 1.0, 1.0, 2 * (n % 3 + 1.0)) for n in week_nums
    ]
    features = spark.createDataFrame(
        rows, ["region", "week_start", "season", *study.features, study.label]
    )
    issues = make_dataframe(spark, "surveillance_issues", reports)
    actual = experiments.compare_with_autoregression(
        features, issues, two_states, 2, study
    )
    # With constant features, the search-only model predicts the training mean (3.6) for rates of 6, 2, 4, 6 and 2.
    expected = {"both": 0, "illness": 0, "searches": math.sqrt(3.36)}
    assert dict(to_sorted_tuples(actual, "feature_set", "rmse")) == approx(
        expected, abs=1e-6
    )


def test_ablating_shifted_season_removes_error(spark):
    actual = experiments.season_ablation(
        make_training_examples(spark, {2020: 6.0, 2021: 0.0, 2022: 0.0}), FLU_ONLY
    )
    assert to_sorted_tuples(actual, "left_out_season", "rmse", "full_rmse") == [
        (2020, approx(0, abs=1e-6), approx(3)),
        (2021, approx(6), approx(3)),
    ]


def test_held_out_rmse_equals_shift_from_training_seasons(spark):
    features = make_training_examples(
        spark, {2020: 6.0, 2021: 0.0, 2022: 2.0, 2023: -1.0}
    )
    actual = experiments.evaluate_training_seasons(features, [2021, 2022], FLU_ONLY)
    assert to_sorted_tuples(actual, "test_season", "rmse") == [
        (2020, approx(5)),
        (2023, approx(2)),
    ]


@pytest.mark.parametrize(("shift", "coverage"), [(4.0, 1.0), (5.0, 0.0)])
def test_prediction_interval_width_uses_previous_season_error(spark, shift, coverage):
    actual = interval_coverage(
        make_training_examples(spark, {2020: 0.0, 2021: 2.0, 2022: shift}),
        0.95,
        FLU_ONLY,
    )
    expected = [
        (phase, approx(2 * 1.959964), coverage) for phase in ("after", "before", "peak")
    ]
    assert to_sorted_tuples(actual, "phase", "half_width", "coverage") == expected


def test_baseline_comparison_skips_weeks_without_published_rate(spark):
    zero_feature_exprs = (f"0D AS {name}" for name in DEFAULT_STUDY.features[1:])
    features = make_training_examples(spark, {2021: 0.0, 2022: 1.0}).selectExpr(
        "*", *zero_feature_exprs
    )
    published_exprs = (
        "week_start - 14 known_week",
        "nullif(wili_region_avg, 1) + 4 known_wili",
    )
    published_df = features.selectExpr("region", "week_start", *published_exprs)
    actual = accuracy.compare_with_published(features, published_df).where(
        "lag_rule = 'lag1+lag2+lag3+lag4'"
    )
    assert to_sorted_tuples(
        actual, "n", "rmse", "naive_rmse", "rmse_ratio", "mean_age"
    ) == [approx((2, 1, 4, 0.25, 2))]


def test_surge_requires_four_prior_weeks_and_reaching_threshold(spark, two_states):
    flu_by_state = {"NJ": (10, 20, 30, 90, 50), "NY": (10, 20, 30, 90, 49.9)}
    panel = [
        searched(state, n, flu=float(flu))
        for state, series in flu_by_state.items()
        for n, flu in enumerate(series, 1)
    ]
    rates = [
        make_rate_row(2, week_num, wili)
        for week_num, wili in {1: 1.0, 2: 1.0, 3: 3.0, 4: 9.0, 9: 5.0, 10: 99.0}.items()
    ]
    history = make_dataframe(spark, "search_history", panel)
    actual = detect_search_surges(
        make_dataframe(spark, "surveillance_history", rates), two_states, history
    )
    assert to_sorted_tuples(actual) == [
        (2, "NJ", "flu", week(5), 50.0, 25.0, 2.0, 5.0, 2.5)
    ]
