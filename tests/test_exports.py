"""Tests for JSON and CSV exports, read back both through Spark and as plain files."""

import csv
import json
from collections import Counter
from pathlib import Path

import pytest

from feverline.jobs import search as jobs
from feverline.plans import (
    backtest,
    backtest_sql,
    search,
    search_sql,
    surveillance,
    surveillance_sql,
)
from feverline.sources.exports import JsonExport, SortedCsvExport, StateCsvExport
from feverline.study import KEYWORDS
from tests.compare import assert_same_rows, run_sql, to_pandas, to_sorted_tuples
from tests.made_up import (
    NAN,
    make_dataframe,
    odd_tables,
    make_search_point,
    searched,
    write_tables,
)
from tests.stops import stopped_at

PANEL_HEADER = ["date", *KEYWORDS, "state", "region"]


def read_csv_rows(directory) -> list[dict]:
    rows = []
    for path in sorted(Path(directory).rglob("*.csv")):
        with path.open(newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    return rows


def get_json_keys(records) -> set[tuple]:
    return {tuple(json.loads(record, parse_constant=pytest.fail)) for record in records}


def test_surveillance_json_export_round_trips(spark, odd_dir):
    actual = to_pandas(surveillance.surveillance_json_export(spark, odd_dir))
    assert get_json_keys(actual.pop("record")) == {tuple(actual.columns)}
    assert_same_rows(
        actual, run_sql(surveillance_sql.SURVEILLANCE_REFRESH, odd_dir), tolerance=0
    )


def test_panel_json_export_round_trips(spark, odd_dir):
    actual = to_pandas(search.search_panel_json_export(spark, odd_dir))
    assert get_json_keys(actual.pop("record")) == {tuple(PANEL_HEADER)}
    assert_same_rows(
        actual, run_sql(search_sql.SEARCH_PANEL_UPDATE, odd_dir), tolerance=0
    )


def test_backtest_json_export_includes_predictions_and_coefficients(spark, odd_dir):
    expected_sql = f"""
        SELECT 'predictions' AS section, season_cutoff, lag_rule, region || '|' || week_start AS item,
               predicted AS value
        FROM ({backtest_sql.BACKTEST_PREDICTIONS})
        UNION ALL
        SELECT 'coefficients', season_cutoff, lag_rule, feature || '|' || lag, coef
        FROM ({backtest_sql.BACKTEST_COEFFICIENTS})
    """
    actual = to_pandas(backtest.backtest_json_export(spark, odd_dir))
    assert {
        (len(keys), "Lag Window" in keys)
        for keys in get_json_keys(actual.pop("record"))
    } == {(10, True), (7, True)}
    assert_same_rows(actual, run_sql(expected_sql, odd_dir))


def test_json_export_overwrites_previous_records(spark, tmp_path):
    export = JsonExport(spark, tmp_path / "records")
    for value in (1.0, NAN):
        export.write(make_dataframe(spark, "flu double", [{"flu": value}]))
    assert to_sorted_tuples(export.read()) == [(None, '{"flu":null}')]
    assert (
        "".join(file.read_text() for file in (tmp_path / "records").rglob("*.json"))
        == '{"flu":null}\n'
    )


def test_sorted_export_line_numbers_follow_file_order(spark, odd_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.files.maxRecordsPerFile", "100")
    actual = to_pandas(
        search.search_sorted_csv_export(session, odd_dir, tmp_path)
    ).sort_values("line_number")
    assert actual.pop("line_number").tolist() == list(range(1, len(actual) + 1))
    assert_same_rows(
        actual, run_sql(search_sql.SEARCH_PANEL_UPDATE, odd_dir), tolerance=0
    )

    csv_rows = read_csv_rows(tmp_path / "panel_csv")
    sort_keys = [(row["date"], int(row["region"])) for row in csv_rows]
    assert list(csv_rows[0]) == PANEL_HEADER and sort_keys == sorted(sort_keys)
    assert [row["state"] for row in csv_rows] == actual.state.tolist()


def test_sorted_export_is_unchanged_without_new_weeks(spark, two_states, tmp_path):
    export = SortedCsvExport(spark, tmp_path / "csv")
    history_df = make_dataframe(spark, "search_history", [searched("NJ", 1)])
    for week_number, is_new in ((2, True), (1, False)):
        series_df = make_dataframe(
            spark, "search_series", [make_search_point("NY", "flu", week_number, 5.0)]
        )
        assert (
            jobs.export_sorted_panel(history_df, series_df, two_states, export)
            == is_new
        )
        assert to_sorted_tuples(export.read(), "line_number", "state") == [
            (1, "NJ"),
            (2, "NY"),
        ]


def test_state_export_overwrites_only_partitions_in_input(spark, two_states, tmp_path):
    export = StateCsvExport(spark, tmp_path / "csv")
    initial_points = [
        make_search_point(state, "flu", week_number, 1.0)
        for state in ("NJ", "NY")
        for week_number in (1, 2)
    ]
    for points in (initial_points, [make_search_point("NY", "flu", 3, 2.0)]):
        jobs.export_states(
            make_dataframe(spark, "search_series", points), two_states, export
        )
    assert Counter(to_sorted_tuples(export.read(), "state", "flu")) == {
        ("NJ", 1.0): 2,
        ("NY", 2.0): 1,
    }
    [ny_row] = read_csv_rows(tmp_path / "csv/part=NY")
    assert (list(ny_row), ny_row["flu"], ny_row["fever"]) == (PANEL_HEADER, "2.0", "")
    assert [row["state"] for row in read_csv_rows(tmp_path / "csv")] == [
        "NJ",
        "NJ",
        "NY",
    ]


def test_store_and_export_is_resumable_and_idempotent(spark, odd_dir, tmp_path):
    expected = run_sql(search_sql.SEARCH_STORE_AND_EXPORT, odd_dir)
    for output in ("state_csv", "panel_csv"):
        with stopped_at(tmp_path / output):
            search.search_store_and_export(spark, odd_dir, tmp_path)
    for _ in range(2):
        assert_same_rows(
            search.search_store_and_export(spark, odd_dir, tmp_path), expected
        )
    row_counts = to_pandas(expected).groupby("output").n.sum()
    assert len(read_csv_rows(tmp_path / "state_csv")) == row_counts.state_csv
    assert len(read_csv_rows(tmp_path / "panel_csv")) == row_counts.sorted_csv
    assert spark.read.parquet(f"{tmp_path}/search_panel").count() == row_counts.panel


def test_sorted_export_syncs_after_in_place_panel_update(spark, tmp_path):
    data_dir = write_tables(tmp_path, odd_tables())
    row_count = search.search_panel_update(spark, data_dir, data_dir).count()
    assert search.search_sorted_csv_export(spark, data_dir, data_dir).isEmpty()
    assert len(read_csv_rows(tmp_path / "panel_csv")) == row_count
