"""Tests for the command-line interface."""

from pathlib import Path

import pytest

from feverline import cli
from feverline.sources.exports import JsonExport
from tests.compare import to_sorted_tuples


def run(spark, *args):
    cli.run(spark, cli.build_parser().parse_args(list(map(str, args))))


def test_previews_result_by_default(spark, odd_dir, capsys):
    run(spark, "surveillance_as_of", odd_dir, "--day", "2022-01-01")
    assert "num_patients" in capsys.readouterr().out


def test_passes_options_to_plan_and_writes_result_to_table(spark, odd_dir, table):
    run(
        spark,
        "term_trajectories",
        odd_dir,
        "--in-regions",
        1,
        "--in-seasons",
        2022,
        2023,
        "--to-table",
        table.path,
    )
    actual = to_sorted_tuples(table.read().select("area", "season").distinct())
    assert actual == [("1", 2022), ("1", 2023), ("all", 2022), ("all", 2023)]


def test_exports_result_to_json(spark, odd_dir, tmp_path):
    run(spark, "epiweek_calendar", odd_dir, "--to-json", tmp_path / "calendar")
    assert to_sorted_tuples(
        JsonExport(spark, tmp_path / "calendar").read().filter("epiweek = 202153"),
        "season",
    ) == [(None,)]


def test_rejects_option_from_another_plan():
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(
            ["features_weekly", "folder", "--day", "2022-01-01"]
        )


def test_readme_lists_every_plan():
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in cli.get_available_plans() if f"`{name}`" not in readme
    ] == []
