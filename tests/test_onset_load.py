"""Onset detection task size must not grow with the number of regions."""

from feverline.plans.signals import season_onsets
from feverline.reports import onsets
from feverline.study import DEFAULT_STUDY
from tests.load import get_hash_shuffles


def test_all_windows_share_one_shuffle(spark, odd_dir):
    assert [key for key, _ in get_hash_shuffles(season_onsets(spark, odd_dir))] == [
        ["region"]
    ]


def test_partition_count_scales_with_region_count(spark, monkeypatch):
    monkeypatch.setattr("feverline.operators.partitions.ROWS_PER_TASK", 60)

    def count_partitions(num_regions: int) -> int:
        key_exprs = (
            "id div 10 AS region",
            "date_add(DATE '2023-10-01', int(id % 10) * 7) AS week_start",
        )
        means = spark.range(10 * num_regions).selectExpr(
            *key_exprs, *(f"1D AS {name}" for name in DEFAULT_STUDY.means)
        )
        return min(
            partitions
            for _, partitions in get_hash_shuffles(onsets.detect_season_onsets(means))
        )

    assert (count_partitions(300), count_partitions(900)) == (300, 900)
