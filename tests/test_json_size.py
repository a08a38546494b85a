"""Tests for the on-disk size and compression of the backtest JSON export."""

import gzip

from feverline.plans.backtest import backtest_json_export
from tests.compare import to_sorted_tuples


def test_gzip_export_is_under_one_third_of_uncompressed_size(spark, odd_dir, tmp_path):
    records = [
        record
        for (record,) in to_sorted_tuples(
            backtest_json_export(spark, odd_dir, tmp_path), "record"
        )
    ]
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("*_json/part-*")]
    assert sum(map(len, compressed_parts)) < sum(map(len, records)) / 3
    assert (
        sorted(
            line
            for part in compressed_parts
            for line in gzip.decompress(part).decode().splitlines()
        )
        == records
    )


def test_compression_can_be_disabled(spark, odd_dir, tmp_path):
    exported_df = backtest_json_export(spark, odd_dir, tmp_path, compressed=False)
    records = [record for (record,) in to_sorted_tuples(exported_df, "record")]
    assert (
        sorted(
            line
            for file in tmp_path.glob("*_json/*.json")
            for line in file.read_text().splitlines()
        )
        == records
    )
