"""Tests for the combined view and feature tables, using inputs small enough to verify by hand."""

from feverline.jobs import catalog
from feverline.jobs.features import apply_changes
from feverline.operators import combine
from feverline.operators.feature_changes import (
    compute_input_digests,
    find_affected_weeks,
)
from feverline.operators.features import (
    build_row_offset_features,
    build_weekly_features,
)
from feverline.plans import features_sql
from feverline.plans.features import features_incremental_update
from feverline.sources.catalog import Namespace
from feverline.sources.keyed import KeyedTable
from feverline.study import Study, lag_column
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.made_up import NAN, make_dataframe, make_rate_row, searched, week

FLU_COLUMNS = [
    "week_start",
    "flu_region_avg",
    *(lag_column("flu", lag) for lag in (1, 2, 3, 4)),
]


def make_history_tables(region_map_df, search_rows, week_numbers=range(1, 7)):
    spark = region_map_df.sparkSession
    rates_df = make_dataframe(
        spark,
        "surveillance_history",
        (
            {**make_rate_row(2, week_number, 1.5), "ili": 3.0}
            for week_number in week_numbers
        ),
    )
    return rates_df, region_map_df, make_dataframe(spark, "search_history", search_rows)


def compute_weekly_and_offset_features(tables):
    return to_sorted_tuples(
        build_weekly_features(combine.weekly_means(*tables)), *FLU_COLUMNS
    ), to_sorted_tuples(build_row_offset_features(*tables), *FLU_COLUMNS)


def test_combined_view_joins_regional_rate_to_mapped_states(
    spark, two_states, tmp_path
):
    search_rows = [
        searched("NJ", 1, flu=10.0),
        searched("NY", 1, flu=NAN, region=77),
        searched("DC", 1),
    ]
    namespace = Namespace(spark, "fanned_out")
    catalog.publish_history_tables(
        *make_history_tables(two_states, search_rows), namespace, tmp_path
    )
    actual = to_sorted_tuples(
        spark.sql(
            f"SELECT region, week_start, wili, flu FROM {catalog.create_combined_view(namespace)}"
        )
    )
    assert actual == [(2, week(1), 1.5, None), (2, week(1), 1.5, 10.0)]


def test_weekly_means_ignore_null_and_nan(two_states):
    search_rows = [searched("NJ", 1, flu=value) for value in (10.0, 30.0, None, NAN)]
    assert to_sorted_tuples(
        combine.weekly_means(*make_history_tables(two_states, search_rows)),
        "flu_region_avg",
    ) == [(20.0,)]


def test_row_offset_lags_can_reference_same_week(two_states):
    search_rows = [
        searched("NJ", week_number, flu=10.0 * week_number)
        for week_number in range(1, 6)
    ]
    search_rows += [
        searched("NY", week_number, flu=10.0 * week_number + 10, doordash=2.0)
        for week_number in range(1, 6)
    ]
    weekly_features, offset_features = compute_weekly_and_offset_features(
        make_history_tables(two_states, search_rows)
    )
    assert weekly_features == [(week(5), 55.0, 45.0, 35.0, 25.0, 15.0)]
    assert (len(offset_features), offset_features[-1]) == (
        6,
        (week(5), 55.0, 55.0, 45.0, 45.0, 35.0),
    )


def test_only_row_offset_lags_span_missing_weeks(two_states):
    search_rows = [
        searched("NJ", week_number, flu=float(week_number))
        for week_number in (1, 2, 3, 4, 6)
    ]
    assert compute_weekly_and_offset_features(
        make_history_tables(two_states, search_rows)
    ) == ([], [(week(6), 6.0, 4.0, 3.0, 2.0, 1.0)])


def test_only_row_offset_features_require_control_terms(two_states):
    search_rows = [
        searched("NJ", week_number, postmates=None if week_number == 5 else 1.0)
        for week_number in range(1, 6)
    ]
    assert compute_weekly_and_offset_features(
        make_history_tables(two_states, search_rows)
    ) == ([(week(5), 1.0, 1.0, 1.0, 1.0, 1.0)], [])


def test_custom_study_overrides_terms_lags_target_and_season_start(two_states):
    study = Study(terms=("uber_eats",), max_lag=1, target="ili", season_start_month=11)
    search_rows = [
        searched("NJ", week_number, uber_eats=float(week_number))
        for week_number in (4, 5, 6)
    ]
    features_df = build_weekly_features(
        combine.weekly_means(*make_history_tables(two_states, search_rows), study),
        study,
    )
    assert to_sorted_tuples(features_df) == [
        (2, week(5), 5.0, 3.0, 2022, 4.0),
        (2, week(6), 6.0, 3.0, 2023, 5.0),
    ]


def test_affected_weeks_include_lag_window_for_inserts_but_not_rate_revisions(
    spark, two_states
):
    old_rates_df = make_dataframe(
        spark,
        "surveillance_history",
        [make_rate_row(2, 1, 1.0), make_rate_row(2, 2, NAN)],
    )
    new_rates_df = make_dataframe(
        spark,
        "surveillance_history",
        [
            make_rate_row(2, 1, 2.0),
            make_rate_row(2, 2, None),
            make_rate_row(2, 10, None),
        ],
    )
    panel_df = make_dataframe(spark, "search_history", [searched("NJ", 20)])
    affected_weeks = find_affected_weeks(
        compute_input_digests(old_rates_df, two_states, panel_df.limit(0)),
        compute_input_digests(new_rates_df, two_states, panel_df),
    )
    assert affected_weeks == {
        week(week_number) for week_number in (1, *range(10, 15), *range(20, 25))
    }


def test_incremental_update_matches_full_rebuild(spark, odd_dir, tmp_path):
    changes_df = features_incremental_update(spark, odd_dir, tmp_path)
    table = KeyedTable(spark, tmp_path / "features", combine.REGION_WEEK_KEY)
    expected = run_sql(features_sql.UPDATED_FEATURES, odd_dir)
    assert to_sorted_tuples(changes_df.select("action").distinct()) == [
        ("deleted",),
        ("inserted",),
        ("updated",),
    ]
    assert_same_rows(table.read(), expected)
    apply_changes(table, changes_df)
    assert_same_rows(table.read(), expected)
