"""Row-offset features need one shuffle for normal-sized regions and return the same rows for oversized ones."""

import pytest

from feverline.operators.features import build_row_offset_features
from feverline.plans.common import load_histories
from feverline.plans.features_sql import FEATURES_ROW_OFFSET
from tests.compare import assert_same_rows, run_sql
from tests.load import get_hash_shuffles


def test_normal_sized_regions_use_one_shuffle(spark, odd_dir):
    assert [
        key
        for key, _ in get_hash_shuffles(
            build_row_offset_features(*load_histories(spark, odd_dir))
        )
    ] == [["region"]]


@pytest.mark.parametrize("max_states", [0, 2])
def test_oversized_regions_with_large_region_map_match_reference_sql(
    spark, odd_dir, monkeypatch, max_states
):
    monkeypatch.setattr("feverline.operators.regions.MAX_BROADCAST_LISTINGS", 0)
    expected = run_sql(FEATURES_ROW_OFFSET, odd_dir)
    actual = build_row_offset_features(
        *load_histories(spark, odd_dir), max_states=max_states
    )
    assert_same_rows(actual.select(expected.column_names), expected)
