"""Tests for validating, cleaning and storing surveillance responses. Inputs are synthetic, some deliberately invalid."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException

from feverline.jobs import surveillance as jobs
from feverline.operators import archive
from feverline.operators.responses import validate_responses, get_validation_results
from feverline.operators.surveillance import EpiweekRange
from tests.compare import to_sorted_tuples
from tests.made_up import make_dataframe, make_rate_row, record, make_response, week
from tests.stops import stopped_at


@pytest.fixture
def quarantine(spark, tmp_path):
    return jobs.Quarantine(spark, tmp_path / "quarantine")


def make_responses_df(spark, *bodies):
    return make_dataframe(
        spark,
        "surveillance_responses",
        (make_response(response_id, body) for response_id, body in enumerate(bodies)),
    )


def test_validation_classifies_responses(spark):
    unreadable_bodies = [
        None,
        "",
        "null",
        "[]",
        "7",
        "<html>",
        '{"result": 1',
        '{"result": 1}{}',
        "{},{}",
        "{'result': 1}",
    ]
    expected = {
        **dict.fromkeys(unreadable_bodies, ("unreadable", None, None, None)),
        "{}": ("failed", None, None, None),
        '{"result": -2, "message": " über\\n", "epidata": [{}]}': (
            "failed",
            -2,
            " über\n",
            1,
        ),
        '{"result": 1, "epidata": null}': ("no_data", 1, None, None),
        '\n{ "epidata": [],\n "other": {"result": 0}, "result": 1 } ': (
            "ok",
            1,
            None,
            0,
        ),
    }
    actual = to_sorted_tuples(
        get_validation_results(
            validate_responses(make_responses_df(spark, *expected))
        ).drop("fetched_at")
    )
    assert actual == [
        (response_id, *row) for response_id, row in enumerate(expected.values())
    ]


def test_strict_mode_raises_with_response_message(spark):
    assert (
        len(
            get_validation_results(
                validate_responses(make_responses_df(spark, [record()]), strict=True)
            ).collect()
        )
        == 1
    )
    validated_df = validate_responses(
        make_responses_df(
            spark, [record()], '{"result": -2, "message": "too many requests"}'
        ),
        strict=True,
    )
    with pytest.raises(
        PySparkException, match="Response 1 is failed: too many requests"
    ):
        get_validation_results(validated_df).count()


def test_refresh_keeps_latest_issue_and_quarantines_invalid_data(
    spark, two_states, table, quarantine
):
    responses_df = make_responses_df(
        spark,
        [
            record(issue=202350, wili=1.0),
            record(epiweek=202341, wili=1.0),
            record(epiweek=202153),
        ],
        [
            record(wili=2.0),
            record(epiweek=202341, wili=2.0),
            record(epiweek=202341, wili=3.0),
            record(epiweek=202342),
        ],
        [
            record(issue=202401, release_date="2023-02-30"),
            record(issue=None),
            record(region="hhs3"),
        ],
        '{"result": 0, "message": "closed"}',
    )
    assert (
        jobs.refresh_surveillance(
            responses_df, two_states, table, quarantine, EpiweekRange(last=202341)
        )
        == 2
    )
    assert to_sorted_tuples(table.read(), "region", "week_start", "wili") == [
        (2, week(1), 1.0),
        (2, week(2), 3.0),
    ]
    assert to_sorted_tuples(
        quarantine.failed_responses.read(), "response_id", "message"
    ) == [(3, "closed")]
    rejected_rows = to_sorted_tuples(
        quarantine.rejected_records.read(), "response_id", "reason"
    )
    assert rejected_rows == [(0, "bad_week"), (2, "bad_release_date")]


def test_refresh_without_usable_response_preserves_existing_table(
    spark, two_states, table, quarantine
):
    table.replace(
        make_dataframe(spark, "surveillance_history", [make_rate_row(2, 1, 4.0)])
    )
    with pytest.raises(jobs.NoUsableResponseError):
        jobs.refresh_surveillance(
            make_responses_df(spark, "<html>", '{"result": 1}'),
            two_states,
            table,
            quarantine,
        )
    assert to_sorted_tuples(table.read(), "wili") == [(4.0,)]
    assert to_sorted_tuples(quarantine.failed_responses.read(), "verdict") == [
        ("no_data",),
        ("unreadable",),
    ]


def test_upsert_recovers_from_interruption_and_can_be_rerun(
    spark, two_states, table, quarantine
):
    history_rows = [
        make_rate_row(2, 0, 9.0),
        make_rate_row(2, 1, 9.0),
        {**make_rate_row(2, 2, 9.0), "release_date": datetime(2030, 1, 1)},
    ]
    history_df = make_dataframe(spark, "surveillance_history", history_rows)
    responses_df = make_responses_df(
        spark, [record(epiweek=epiweek) for epiweek in (202340, 202341, 202342)]
    )
    table.replace(history_df)
    with stopped_at(table.path):
        jobs.upsert_surveillance(
            responses_df, two_states, history_df, table, quarantine
        )
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(history_df)

    for last_action in ("inserted", "replaced"):
        jobs.upsert_surveillance(
            responses_df, two_states, history_df, table, quarantine
        )
        merged_rows = [
            row[1:]
            for row in to_sorted_tuples(table.read(), "week_start", "wili", "action")
        ]
        assert merged_rows == [
            (9.0, "kept"),
            (1.5, "replaced"),
            (9.0, "kept"),
            (1.5, last_action),
        ]


def test_archive_ignores_releases_after_as_of_date(spark, two_states):
    records = [
        record(wili=1.0),
        record(issue=202343, release_date="2023-10-22", wili=2.0),
        record(epiweek=202343, issue=202344, release_date="2023-11-03", wili=5.0),
    ]
    issues_df = make_dataframe(spark, "surveillance_issues", records)
    assert to_sorted_tuples(
        archive.table_as_of(issues_df, two_states, date(2023, 10, 21)), "wili"
    ) == [(1.0,)]
    assert to_sorted_tuples(
        archive.table_as_of(issues_df, two_states, date(2023, 10, 22)), "wili"
    ) == [(2.0,)]
    joined_rows = to_sorted_tuples(
        archive.join_latest_published_rate(issues_df, two_states),
        "week_start",
        "final_wili",
        "known_wili",
    )
    assert joined_rows == [(week(1), 2.0, None), (week(4), 5.0, 1.0)]
