"""Test stored tables, the shared folder, and the inputs loaded from them."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from feverline import session
from feverline.operators.selection import latest_per_key
from feverline.sources.folders import Folder
from feverline.sources.inputs import PANEL_TABLE, Inputs
from feverline.sources.keyed import TOMBSTONE_COLUMN, KeyedTable, PeriodTable
from feverline.sources.store import StoredTable, UnreadableTableError
from tests.compare import to_sorted_tuples
from tests.made_up import make_dataframe, make_rate_row, searched, week, write_tables
from tests.stops import stopped_at, stopped_at_move


def pairs(spark, **values):
    return make_dataframe(
        spark,
        "name string, value int",
        ({"name": name, "value": value} for name, value in values.items()),
    )


def read_raw_rows(table) -> list[tuple]:
    """Read all Parquet files under the table's path directly, as an external reader would."""
    files = sorted(Path(table.path).rglob("*.parquet"))
    return sorted(
        tuple(row.values()) for file in files for row in pq.read_table(file).to_pylist()
    )


def test_replace_can_read_from_same_table_and_retains_superseded_files(spark, table):
    table.replace(pairs(spark, a=1))
    table.replace(table.read().withColumn("value", F.col("value") + 1))
    [old_path] = table.superseded()
    assert (
        to_sorted_tuples(spark.read.parquet(old_path)),
        to_sorted_tuples(table.read()),
    ) == ([("a", 1)], [("a", 2)])
    assert (
        to_sorted_tuples(spark.read.parquet(table.path))
        == read_raw_rows(table)
        == [("a", 2)]
    )


@pytest.mark.parametrize("move", range(5))
@pytest.mark.parametrize(
    "write", [StoredTable.replace, lambda table, df: table.append(df, "base")]
)
def test_write_interrupted_between_moves_is_atomic(spark, table, write, move):
    table.replace(pairs(spark, a=1).coalesce(1))
    with stopped_at_move(move):
        write(table, pairs(spark, b=2).coalesce(1))
    assert (
        to_sorted_tuples(table.read())
        == read_raw_rows(table)
        == ([("b", 2)] if move else [("a", 1)])
    )
    write(table, pairs(spark, c=3))
    assert read_raw_rows(table) == [("c", 3)]


def test_uncommitted_first_write_does_not_create_table(spark, table):
    with stopped_at(table.path):
        table.replace(pairs(spark, a=1))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_append_overwrites_part_with_same_name(spark, table):
    table.append(pairs(spark, a=1))
    table.append(pairs(spark, b=1), "load")
    table.append(pairs(spark, b=2).withColumn("added", F.lit(True)), "load")
    assert to_sorted_tuples(table.read()) == [("a", 1, None), ("b", 2, True)]
    with pytest.raises(ValueError, match="stores value as int"):
        table.append(pairs(spark, c=1).withColumn("value", F.lit("one")))


def test_corrupt_version_file_raises(spark, table):
    table.replace(pairs(spark, a=1))
    # Deliberately write a truncated version file.
    Path(f"{table.path}.log", "versions", "00000002.json").write_text('{"parts": ')
    with pytest.raises(UnreadableTableError):
        table.exists()


def test_create_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.create_text("note", "first")
    with pytest.raises(FileExistsError):
        folder.create_text("note", "second")
    assert folder.read_text("note") == "first"


def test_keyed_table_applies_upserts_and_deletes(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, tmp_path / "keyed", ["name"], F.col("name") < "c"),
        {},
    )
    for changes in (
        {"a": 1, "b": 1, "z": None},
        {"b": None, "c": 2},
        {"b": 3, "c": None},
        {"a": 4},
    ):
        table.upsert(
            pairs(spark, **changes).withColumn(
                TOMBSTONE_COLUMN, F.col("value").isNull()
            )
        )
        expected |= changes
        assert dict(to_sorted_tuples(table.read())) == {
            name: value for name, value in expected.items() if value is not None
        }
        assert read_raw_rows(table.files) == to_sorted_tuples(table.read())
    assert len(table.files.parts()) == 1


def test_single_week_upsert_reads_and_writes_only_its_season(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "keyed", ["region", "week_start"])
    table.replace(
        make_dataframe(
            spark,
            "surveillance_history",
            (make_rate_row(2, n, 1.0) for n in range(-150, 10)),
        )
    )
    other_season_files = table.read([2020, 2021, 2022]).inputFiles()
    for file in other_season_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        Path(file.removeprefix("file://")).write_bytes(b"not parquet")
    table.upsert(
        make_dataframe(spark, "surveillance_history", [make_rate_row(2, 3, 9.0)])
    )
    assert table.read([2020, 2021, 2022]).inputFiles() == other_season_files
    assert to_sorted_tuples(table.read([2023]).filter("wili > 1"), "week_start") == [
        (week(3),)
    ]


def test_add_once_is_idempotent_and_keeps_one_part_per_season(spark, tmp_path):
    table = PeriodTable(spark, tmp_path / "log")
    for n in (*range(1, 51), 50):
        table.add_once(
            spark.range(1, numPartitions=1).withColumn("week_start", F.lit(week(n))),
            f"batch-{n}",
        )
    assert table.files.parts() == ["period-2023", "period-2024"]
    assert table.read().count() == 50 and len(table.read().inputFiles()) < 20
    assert len(list((tmp_path / "log.log/versions").glob("*.json"))) == 1


def test_merge_resolves_conflicts_with_reducer(spark, tmp_path):
    table = KeyedTable(spark, tmp_path / "keyed", ["name"], F.col("name") < "c")
    for batch_df in (pairs(spark, a=5, b=5, c=5), pairs(spark, a=1, b=9)):
        affected_df = table.merge(
            batch_df,
            lambda combined_df: latest_per_key(combined_df, ["name"], ["value"]),
        )
    assert to_sorted_tuples(affected_df) == [("a", 5), ("b", 9)]
    assert to_sorted_tuples(table.read()) == [("a", 5), ("b", 9), ("c", 5)]


def test_stored_panel_in_data_dir_overrides_search_history(spark, tmp_path):
    inputs = Inputs(
        spark, write_tables(tmp_path, {"search_history": [searched("NJ", 1)]})
    )
    original_df = inputs.search_history
    StoredTable(spark, tmp_path / PANEL_TABLE).replace(
        original_df.drop("fever").withColumns({"flu": F.lit(9.0)})
    )
    assert inputs.search_history.dtypes == original_df.dtypes
    assert to_sorted_tuples(inputs.search_history, "flu", "fever") == [(9.0, None)]


def test_checkpoints_and_default_destinations_use_shared_folder(spark):
    shared_folder = spark.conf.get(session.SHARED_FOLDER_CONFIG_KEY)
    assert session.checkpoint_to_shared_folder(spark.range(3)).count() == 3
    assert shared_folder in spark.sparkContext.getCheckpointDir()
    assert session.generate_destination_path(spark).startswith(shared_folder)


def test_cluster_requires_shared_folder_config():
    cluster = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=session.SHARED_FOLDER_CONFIG_KEY):
        session.get_shared_folder(cluster)
