"""Tests for jobs that share a data directory. Each job's writes must be visible to other jobs and models."""

from datetime import timedelta

import pytest

from feverline.jobs.forecasts import ForecastStore
from feverline.plans import features, refresh, refresh_sql, search, surveillance
from tests import made_up
from tests.compare import assert_same_rows, run_sql, to_pandas, to_sorted_tuples
from tests.made_up import (
    NAN,
    make_dataframe,
    append_table_file,
    make_search_point,
    make_rate_row,
    record,
    make_response,
    searched,
    week,
)
from tests.stops import stopped_at


@pytest.fixture
def folder(tmp_path):
    """Write eight weeks of rates and five weeks of search data, so only week 5 has features."""
    tables = {
        "region_map": made_up.region_map({2: ["NJ"]}),
        "surveillance_history": [
            make_rate_row(2, week_number, 1.0) for week_number in range(1, 9)
        ],
        "search_history": [searched("NJ", week_number) for week_number in range(1, 6)],
    }
    return made_up.write_tables(tmp_path, tables)


def write_search_extract(data_dir: str, week_number: int) -> None:
    as_of = week(week_number) + timedelta(3)
    append_table_file(
        data_dir,
        "search_series",
        [
            make_search_point("NJ", keyword, week_number, 7.0, week_number, as_of)
            for keyword in made_up.KEYWORDS
        ],
    )


def write_rate_response(data_dir: str, week_number: int, wili: float) -> None:
    rate_record = record(epiweek=made_up.epiweek(week(week_number)), wili=wili)
    append_table_file(
        data_dir, "surveillance_responses", [make_response(week_number, [rate_record])]
    )


@pytest.mark.parametrize(
    "job",
    [
        search.search_panel_upsert,
        refresh.stream_panel_append,
        search.search_files_recover,
    ],
)
def test_repaired_or_streamed_week_propagates_to_features(spark, folder, job):
    write_search_extract(folder, 6)
    csv_content = f"date,flu,fever,cough,flu symptoms,sore throat,state,region\n{week(6)},7,7,7,7,7,NJ,2"
    append_table_file(
        folder, "search_files", [{"file_name": "nj.csv", "content": csv_content}]
    )
    job(spark, folder, folder)
    actual = to_sorted_tuples(
        features.features_weekly(spark, folder), "week_start", "flu_region_avg"
    )
    assert actual == [(week(5), 1.0), (week(6), 7.0)]


def test_streamed_revision_propagates_to_features(spark, folder):
    write_rate_response(folder, 5, 4.0)
    refresh.stream_surveillance_upsert(spark, folder, folder)
    assert to_sorted_tuples(
        features.features_weekly(spark, folder), "week_start", "wili_region_avg"
    ) == [(week(5), 4.0)]


def test_streaming_join_reflects_panel_appends_and_rewrites(spark, folder):
    jobs = (
        search.search_panel_update,
        search.search_panel_update,
        search.search_panel_upsert,
    )
    for week_number, job in enumerate(jobs, 6):
        write_search_extract(folder, week_number)
        job(spark, folder, folder)
        joined_df = refresh.stream_combined_join(spark, folder, folder).drop("state")
        assert joined_df.count() == week_number
        assert_same_rows(joined_df, features.combined_view(spark, folder))


def test_stored_features_match_full_rebuild_after_each_weekly_update(spark, folder):
    features.features_incremental_update(spark, folder, folder)
    for week_number in (6, 7):
        write_search_extract(folder, week_number)
        write_rate_response(folder, week_number - 1, float(week_number))
        surveillance.surveillance_upsert(spark, folder, folder)
        search.search_panel_update(spark, folder, folder)
        changes = to_sorted_tuples(
            features.features_incremental_update(spark, folder, folder),
            "action",
            "week_start",
        )
        assert changes == [
            ("inserted", week(week_number)),
            ("updated", week(week_number - 1)),
        ]
        assert_same_rows(
            spark.read.parquet(f"{folder}/features"),
            features.features_weekly(spark, folder),
        )


def test_resumed_repair_reports_all_changes_and_is_idempotent(spark, odd_dir, tmp_path):
    def snapshot_tables():
        tables = (
            spark.read.parquet(f"{tmp_path}/{name}")
            for name in ("surveillance", "search_panel")
        )
        return [df.drop("action").toArrow() for df in tables]

    with stopped_at(tmp_path / "coefficients"):
        refresh.store_repair_refit(spark, odd_dir, tmp_path)
    report_df = refresh.store_repair_refit(spark, odd_dir, tmp_path)
    assert_same_rows(report_df, run_sql(refresh_sql.STORE_REPAIR_REFIT, odd_dir))
    repaired_tables = snapshot_tables()
    rerun_report = to_pandas(refresh.store_repair_refit(spark, odd_dir, tmp_path))
    assert (rerun_report.gained_rows + rerun_report.lost_rows == 0).all()
    assert list(rerun_report.old_rmse) == pytest.approx(list(rerun_report.new_rmse))
    for actual, expected in zip(snapshot_tables(), repaired_tables):
        assert_same_rows(actual, expected, tolerance=0)


def test_issued_forecasts_are_immutable_and_scored_against_target_week(spark, tmp_path):
    def make_forecasts(origin_week: int, predicted: float):
        rows = (
            {
                "region": 2,
                "horizon": h,
                "week_start": week(origin_week + h),
                "predicted": predicted,
            }
            for h in (1, 2)
        )
        return make_dataframe(
            spark, "region bigint, horizon int, week_start date, predicted double", rows
        )

    store = ForecastStore(spark, tmp_path)
    for origin_week, predicted in ((1, 3.0), (1, 9.0), (2, 4.0)):
        store.issue(make_forecasts(origin_week, predicted))
    store.verify(
        make_dataframe(
            spark,
            "surveillance_history",
            [
                make_rate_row(2, 2, 1.0),
                make_rate_row(2, 3, NAN),
                make_rate_row(2, 5, 1.0),
            ],
        )
    )
    assert to_sorted_tuples(
        store.scores.read(), "origin_week", "horizon", "predicted", "status", "error"
    ) == [
        (week(1), 1, 3.0, "scored", 2.0),
        (week(1), 2, 3.0, "no_rate", None),
        (week(2), 1, 4.0, "no_rate", None),
        (week(2), 2, 4.0, "pending", None),
    ]
