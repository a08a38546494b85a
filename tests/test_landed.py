"""Tests for reading raw landing-zone files. All files are synthetic, and some are intentionally malformed."""

from datetime import date

import pytest

from feverline.operators import state_files
from feverline.operators.regions import listings
from feverline.operators.responses import validate_responses, get_validation_results
from feverline.plans.search import search_panel_build
from feverline.plans.surveillance import surveillance_refresh
from feverline.sources import landed
from tests.compare import to_sorted_tuples
from tests.made_up import midnight, record, make_response, week


def write(path, text):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text)


def test_read_region_map_skips_blank_lines_and_rejects_malformed_json(spark, tmp_path):
    lines = [
        '{"region_id": 2, "states": ["NJ", "NJ", null]}',
        "",
        " \t",
        '{"states": [], "region_id": 3}',
    ]
    write(tmp_path / "map.json", "\n".join(lines))
    assert to_sorted_tuples(listings(landed.read_region_map(spark, str(tmp_path)))) == [
        (2, None),
        (2, "NJ"),
        (2, "NJ"),
    ]
    write(tmp_path / "cut_off.json", '{"region_id": 4, "sta')
    with pytest.raises(Exception, match="cut_off.json"):
        landed.read_region_map(spark, str(tmp_path)).collect()


def test_read_series_csv_with_and_without_partial_flag(spark, tmp_path):
    partition_dir = tmp_path / "as_of=2024-01-03/state=NJ/keyword=sore throat"
    write(
        partition_dir / "fetch_id=1/series.csv",
        "date,sore throat,isPartial\n2023-10-01,37,True\n",
    )
    write(partition_dir / "fetch_id=2/series.csv", "date,sore throat\n2023-10-08,\n")
    assert to_sorted_tuples(landed.read_series_csv(spark, str(tmp_path))) == [
        (1, date(2024, 1, 3), "NJ", "sore throat", midnight(week(1)), 37.0, True),
        (2, date(2024, 1, 3), "NJ", "sore throat", midnight(week(2)), None, None),
    ]
    write(partition_dir / "fetch_id=3/series.csv", "date,sore throat\nyesterday,1\n")
    with pytest.raises(Exception, match="no readable date"):
        landed.read_series_csv(spark, str(tmp_path)).collect()


def test_reads_and_validates_response_files(spark, tmp_path):
    write(tmp_path / "7.json", '{\n"result": 1,\n"epidata": [{}]\n}')
    write(tmp_path / "8.json", "<html>")
    validated_df = validate_responses(landed.read_response_files(spark, str(tmp_path)))
    assert to_sorted_tuples(
        get_validation_results(validated_df), "response_id", "verdict"
    ) == [(7, "ok"), (8, "unreadable")]


def test_state_files_are_parsed_with_per_file_headers(spark, tmp_path):
    write(tmp_path / "nj.csv", "date,flu,state,region\n2023-10-01,1,NJ,2\n")
    write(tmp_path / "later/ny.csv", "state,region,fever,date\nNY,2,3,2023-10-01\n")
    valid_df = state_files.get_valid_rows(
        state_files.parse_lines(landed.read_state_files(spark, str(tmp_path)))
    )
    assert to_sorted_tuples(valid_df, "state", "flu", "fever") == [
        ("NJ", 1.0, None),
        ("NY", None, 3.0),
    ]


def test_plans_fall_back_to_raw_files_when_parquet_is_missing(spark, tmp_path):
    write(tmp_path / "region_map.json", '{"region_id": 2, "states": ["NJ"]}')
    write(
        tmp_path / "surveillance_responses.json/1.json",
        make_response(1, [record()])["body"],
    )
    partition_dir = "search_series.csv/as_of=2024-01-03/state=NJ/keyword=flu/fetch_id=1"
    write(tmp_path / partition_dir / "series.csv", "date,flu\n2023-10-01,37\n")
    assert to_sorted_tuples(
        surveillance_refresh(spark, tmp_path), "region", "week_start", "wili"
    ) == [(2, week(1), 1.5)]
    assert to_sorted_tuples(
        search_panel_build(spark, tmp_path), "region", "date", "flu"
    ) == [(2, midnight(week(1)), 37.0)]
