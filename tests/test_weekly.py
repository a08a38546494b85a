"""Tests for the weekly cycle and backtest publishing, including recovery from interrupted runs."""

from feverline.jobs import weekly
from feverline.jobs.backtest import build_load_report, publish_backtest
from feverline.jobs.search import seed_panel
from feverline.models.backtest import PREDICTION_COLUMNS
from feverline.plans import refresh_sql, search_sql, surveillance_sql
from feverline.sources.store import StoredTable
from tests.compare import assert_same_rows, run_sql
from tests.stops import stopped_at


def test_weekly_cycle_resumes_after_interruptions_and_is_idempotent(
    spark, odd, tmp_path
):
    destinations = weekly.Destinations.under(tmp_path)
    surveillance_table = StoredTable(spark, destinations.surveillance)
    seed_panel(StoredTable(spark, destinations.search_panel), odd.search_history)

    def run_cycle(run_id):
        raw_dfs = odd.surveillance_responses, odd.search_series
        return weekly.run_weekly_cycle(
            *raw_dfs, odd.region_map, destinations, run_id, "refreshed"
        )

    with stopped_at(destinations.search_panel, committed=True):
        run_cycle("first")
    with stopped_at(destinations.coefficients):
        run_cycle("first")
    row_counts = run_cycle("first")
    assert surveillance_table.superseded() == []

    expected = run_sql(refresh_sql.WEEKLY_REFRESH, odd.folder)
    assert_same_rows(weekly.build_cycle_report(spark, destinations), expected)
    assert row_counts == {
        "surveillance": len(run_sql(surveillance_sql.SURVEILLANCE_REFRESH, odd.folder)),
        "search_panel": len(run_sql(search_sql.SEARCH_PANEL_UPDATE, odd.folder)),
        "predictions": sum(expected["test_rows"].to_pylist()),
        "coefficients": 50 * len(expected) // 4,
    }
    assert not spark.newSession().table("refreshed.combined_view").isEmpty()
    assert run_cycle("second") == row_counts
    assert_same_rows(weekly.build_cycle_report(spark, destinations), expected)


def test_single_season_backtest_publishes_empty_tables(spark, odd, tmp_path):
    predictions_table, coefficients_table = (
        StoredTable(spark, tmp_path / name) for name in ("predictions", "coefficients")
    )
    single_season_df = odd.surveillance_history.filter("week_start >= '2023-08-01'")
    result = publish_backtest(
        single_season_df,
        odd.region_map,
        odd.search_history,
        predictions_table,
        coefficients_table,
    )
    assert (result.prediction_rows, result.coefficient_rows) == (0, 0)
    assert predictions_table.read().columns == PREDICTION_COLUMNS
    assert build_load_report(
        predictions_table.read(), coefficients_table.read()
    ).isEmpty()
