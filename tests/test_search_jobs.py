"""Test building, updating and repairing the stored search panel using synthetic series."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from feverline.jobs import search as jobs
from feverline.operators import panel
from feverline.sources.inputs import Inputs
from feverline.sources.store import StoredTable, UnreadableTableError
from tests.compare import to_sorted_tuples
from tests.made_up import (
    NAN,
    make_arrow_table,
    make_dataframe,
    midnight,
    make_search_point,
    searched,
    week,
)
from tests.stops import stopped_at

W1, W2, W3 = (midnight(week(n)) for n in (1, 2, 3))
EARLY = date(2023, 10, 11)
LATE = date(2023, 10, 18)


@pytest.fixture
def history(spark):
    return make_dataframe(
        spark,
        "search_history",
        [searched("NJ", 1), searched("NJ", 2), searched("NY", 1, flu=NAN)],
    )


@pytest.fixture
def extract(spark):
    rows = (
        make_search_point(state, "flu", n, 7.0)
        for state in ("NJ", "NY")
        for n in (1, 2, 3)
    )
    return make_dataframe(spark, "search_series", rows)


def test_rebuild_combines_keywords_with_full_outer_join_semantics(
    spark, two_states, table
):
    points = [
        make_search_point("NJ", "flu", 1, 10.0),
        make_search_point("NJ", "flu", 2, 20.0),
        make_search_point("NJ", "flu", 2, None, fetch_id=9),
        make_search_point("NJ", "sore throat", 2, 5.0, fetch_id=2),
        make_search_point("NJ", "sore throat", 3, 6.0, fetch_id=2, is_partial=True),
        make_search_point("NY", "cough", 1, 1.0, fetch_id=3),
        make_search_point("DC", "flu", 1, 1.0, fetch_id=4),
    ]
    keywords = ["flu", "sore throat", "fever"]
    assert (
        jobs.rebuild_panel(
            make_dataframe(spark, "search_series", points), two_states, table, keywords
        )
        == 3
    )
    assert to_sorted_tuples(table.read().drop("as_of")) == [
        (W1, 10.0, None, None, "NJ", 2),
        (W2, None, 5.0, None, "NJ", 2),
        (W3, None, 6.0, None, "NJ", 2),
    ]


def test_union_panels_matches_columns_by_name(spark):
    first = make_dataframe(
        spark, "state string, flu double", [{"state": "NJ", "flu": NAN}]
    )
    second = make_dataframe(
        spark, "fever double, state string", [{"state": "NY", "fever": 2.0}]
    )
    assert to_sorted_tuples(panel.union_panels([first, second])) == [
        ("NJ", None, None),
        ("NY", None, 2.0),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_update_appends_only_weeks_after_watermark_exactly_once(
    history, extract, two_states, table, committed
):
    jobs.seed_panel(table, history)
    with stopped_at(table.path, committed):
        jobs.update_panel(extract, two_states, table)
    assert jobs.update_panel(extract, two_states, table) == 5
    expected = [
        ("NJ", W1, 1.0),
        ("NJ", W2, 1.0),
        ("NJ", W3, 7.0),
        ("NY", W1, None),
        ("NY", W3, 7.0),
    ]
    assert to_sorted_tuples(table.read(), "state", "date", "flu") == expected


@pytest.mark.parametrize("is_stored", [False, True])
def test_missing_or_empty_panel_triggers_full_load(
    history, extract, two_states, table, is_stored
):
    if is_stored:
        table.replace(history.limit(0))
    assert jobs.update_panel(extract, two_states, table) == 6


def test_corrupt_panel_is_not_rebuilt(history, extract, two_states, table):
    jobs.seed_panel(table, history)
    parts = table.parts()
    # Deliberately corrupt a data file.
    next(Path(table.path).rglob("part-*.parquet")).write_bytes(b"not parquet")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        jobs.update_panel(extract, two_states, table)
    assert table.parts() == parts


def test_folder_with_unrelated_files_is_not_treated_as_empty_panel(
    spark, extract, two_states, tmp_path
):
    (tmp_path / "notes.txt").write_text("something else")
    with pytest.raises(UnreadableTableError):
        jobs.update_panel(extract, two_states, StoredTable(spark, tmp_path))


def test_catch_up_resumes_after_failure(spark, two_states, table):
    points = [make_search_point("NJ", "flu", n, 1.0, 1, EARLY) for n in (1, 2)]
    points += [make_search_point("NY", "flu", n, 2.0, 2, LATE) for n in (1, 2, 3)]
    series = make_dataframe(spark, "search_series", points)
    with stopped_at(table.path, committed=True):
        jobs.catch_up_panel(series, two_states, table)
    assert jobs.catch_up_panel(series, two_states, table) == {EARLY: 2, LATE: 3}
    assert to_sorted_tuples(table.read(), "state", "date", "as_of") == [
        ("NJ", W1, EARLY),
        ("NJ", W2, EARLY),
        ("NY", W3, LATE),
    ]


def test_backfill_adds_missing_weeks_once(history, extract, two_states, table):
    jobs.seed_panel(table, history)
    assert to_sorted_tuples(
        jobs.backfill_panel(extract, two_states, table), "state", "date"
    ) == [("NY", W2)]
    assert jobs.backfill_panel(extract, two_states, table).isEmpty()
    assert table.report_rows() == 4


def test_upsert_is_idempotent(history, extract, two_states, table):
    jobs.upsert_panel(extract, two_states, history, table)
    merged = to_sorted_tuples(table.read().drop("action"))
    assert to_sorted_tuples(table.read().groupBy("action").count()) == [
        ("inserted", 3),
        ("updated", 3),
    ]
    with stopped_at(table.path):
        jobs.upsert_panel(extract, two_states, history, table)
    jobs.upsert_panel(extract, two_states, history, table)
    assert to_sorted_tuples(table.read()) == [(*row, "unchanged") for row in merged]


def test_reingesting_extract_overwrites_only_that_extract(
    spark, two_states, table, tmp_path
):
    points = [
        make_search_point("NJ", "flu", 1, 1.0, 1, EARLY),
        make_search_point("NJ", "flu", 1, 2.0, 2, LATE),
    ]
    pq.write_table(
        make_arrow_table("search_series", points).drop_columns("is_partial"),
        tmp_path / "search_series.parquet",
    )
    jobs.ingest_series(Inputs(spark, tmp_path).search_series, two_states, table)

    jobs.ingest_series(
        make_dataframe(
            spark, "search_series", [make_search_point("NY", "flu", 1, None, 3, LATE)]
        ),
        two_states,
        table,
    )
    assert to_sorted_tuples(table.read(), "as_of", "state", "value") == [
        (EARLY, "NJ", 1.0),
        (LATE, "NY", None),
    ]
    jobs.ingest_series(
        make_dataframe(
            spark, "search_series", [make_search_point("DC", "flu", 1, 4.0, 4, LATE)]
        ),
        two_states,
        table,
    )
    assert to_sorted_tuples(table.read(), "as_of") == [(EARLY,)]


def test_recovery_quarantines_malformed_lines(spark, table, tmp_path):
    # Synthetic CSV with one error in each line after the blank line.
    lines = [
        "state,flu,date,region",
        "NJ,37,2023-10-01,2",
        "",
        "NJ,<1,2023-10-08,2",
        "NJ,1,2023-02-30,2",
        "NJ,1,20",
    ]
    files = make_dataframe(
        spark, "search_files", [{"file_name": "nj.csv", "content": "\r\n".join(lines)}]
    )
    quarantine = StoredTable(spark, tmp_path / "quarantine")
    jobs.recover_panel(files, table, quarantine)
    assert to_sorted_tuples(
        table.read(), "date", "flu", "fever", "state", "region"
    ) == [(W1, 37.0, None, "NJ", 2)]
    assert to_sorted_tuples(quarantine.read()) == [
        ("nj.csv", 4, lines[3], "bad_value"),
        ("nj.csv", 5, lines[4], "bad_date"),
        ("nj.csv", 6, lines[5], "bad_field_count"),
    ]
