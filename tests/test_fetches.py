"""Tests for repeated fetches of a series. Results must not depend on whether a series fits in one task."""

import pytest

from feverline.operators.fetches import align_fetches, compute_fetch_spread
from feverline.plans import search_sql
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.made_up import make_dataframe, make_search_point

# The edge-case series have about 10 to 150 rows, so this threshold exercises both the small and oversized code paths.
FEW_POINTS = 40


def test_fetch_spread_handles_oversized_series(odd):
    expected = run_sql(search_sql.SEARCH_FETCH_SPREAD, odd.folder)
    assert_same_rows(
        compute_fetch_spread(odd.search_series, max_points=FEW_POINTS), expected
    )


def test_alignment_handles_oversized_series(odd):
    expected = run_sql(search_sql.SEARCH_FETCH_ALIGNMENT, odd.folder)
    assert_same_rows(align_fetches(odd.search_series, max_points=FEW_POINTS), expected)


def test_alignment_recovers_curve_from_differently_scaled_windows(spark):
    curve = dict(enumerate([10.0, 20.0, 40.0, 50.0, 100.0, 30.0], 1))
    weeks_by_fetch = {1: [1, 2, 3, 4], 2: [2, 3, 4, 5, 6]}
    points = [
        make_search_point(
            "NJ",
            "flu",
            week_number,
            100 * curve[week_number] / max(map(curve.get, weeks)),
            fetch_id,
        )
        for fetch_id, weeks in weeks_by_fetch.items()
        for week_number in weeks
    ]
    aligned = to_sorted_tuples(
        align_fetches(make_dataframe(spark, "search_series", points * 2), passes=60),
        "date",
        "fetches",
        "interest",
    )
    assert [fetch_count for _, fetch_count, _ in aligned] == [1, 2, 2, 2, 1, 1]
    assert [interest for *_, interest in aligned] == pytest.approx(list(curve.values()))
