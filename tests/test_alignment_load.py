"""Test how often fetch alignment shuffles time series points."""

from feverline.operators.fetches import align_fetches
from feverline.sources.inputs import Inputs
from tests.load import get_plan_text, get_hash_shuffles


def test_normal_series_use_one_shuffle_without_sorting_points(odd):
    aligned = align_fetches(odd.search_series)
    assert [key for key, _ in get_hash_shuffles(aligned)] == [["state", "keyword"]]
    assert "ObjectHashAggregate" not in get_plan_text(aligned)


def test_alignment_pass_does_not_shuffle_fetches_of_oversized_series(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    aligned = align_fetches(
        Inputs(session, odd_dir).search_series, passes=2, max_points=40
    )
    assert "SortMergeJoin" not in get_plan_text(aligned)
