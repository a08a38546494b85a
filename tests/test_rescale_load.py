"""Task size must not grow with the number of states when comparing stored and incoming values."""

from feverline.operators.panel import rescale_new_weeks
from tests.load import get_hash_shuffles
from tests.made_up import make_dataframe, make_search_point, searched


def test_partition_count_scales_with_state_count(spark, two_states, monkeypatch):
    monkeypatch.setattr("feverline.operators.partitions.ROWS_PER_TASK", 1)
    extract = make_dataframe(
        spark, "search_series", [make_search_point("NJ", "flu", 2, 5.0)]
    )
    for num_states in (300, 900):
        history = make_dataframe(
            spark, "search_history", [searched(f"S{i}", 1) for i in range(num_states)]
        )
        assert (["state"], num_states) in get_hash_shuffles(
            rescale_new_weeks(history, extract, two_states)
        )
