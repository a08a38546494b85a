"""The repair report compares ranges of weeks rather than individual predictions."""

import pytest

from feverline.jobs.repair import build_repair_report
from feverline.operators.combine import weekly_means
from feverline.plans.common import load_histories
from feverline.sources.store import StoredTable
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.load import get_hash_shuffles
from tests.made_up import make_dataframe, week


def test_counts_added_and_removed_predictions_without_shuffling_by_week(
    spark, tmp_path
):
    def write_predictions(name: str, weeks: dict[int, range], sq_error: float) -> None:
        base = {"lag_rule": "all", "region": 2, "sq_error": sq_error}
        rows = [
            {**base, "season_cutoff": cutoff, "week_start": week(n)}
            for cutoff in weeks
            for n in weeks[cutoff]
        ]
        schema = "season_cutoff int, lag_rule string, region bigint, week_start date, sq_error double"
        StoredTable(spark, tmp_path / name).replace(make_dataframe(spark, schema, rows))

    write_predictions(
        "predictions_before_repair", {1: range(-3000, 100), 2: range(3)}, 4.0
    )
    write_predictions("predictions", {1: range(-2990, 230), 3: range(5)}, 9.0)
    report = build_repair_report(spark, str(tmp_path))
    assert not any("week_start" in key for key, _ in get_hash_shuffles(report))
    assert to_sorted_tuples(report) == [
        (1, "all", 3100, 3220, 130, 10, pytest.approx(2.0), pytest.approx(3.0)),
        (2, "all", 3, 0, 0, 3, 2.0, None),
        (3, "all", 0, 5, 5, 0, None, 3.0),
    ]


def test_broadcast_map_produces_same_means_without_shuffling_by_state(spark, odd_dir):
    means = weekly_means(*load_histories(spark, odd_dir), broadcast_map=True)
    assert not any("state" in key for key, _ in get_hash_shuffles(means))
    assert_same_rows(means, weekly_means(*load_histories(spark, odd_dir)))
