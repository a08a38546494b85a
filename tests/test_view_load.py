"""The combined view replicates the rates for each lane, so the replicated rows must not be broadcast."""

import re

from feverline.plans.features import combined_view
from tests.load import get_plan_text


def test_replicated_rates_are_not_broadcast_even_when_source_files_are_small(
    spark, odd_dir
):
    join_strategies = re.findall(
        r"(\w+Join) \[region#\w+, year#", get_plan_text(combined_view(spark, odd_dir))
    )
    assert join_strategies == ["SortMergeJoin"]
