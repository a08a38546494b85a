"""Test the per-partition overhead and file contents of CSV exports partitioned by state."""

from pathlib import Path

from feverline.sources.exports import CSV, StateCsvExport
from feverline.sources.folders import Folder
from feverline.sources.small_files import write_partitioned_csv
from tests.load import get_allocated_bytes, stage_sizes
from tests.made_up import EDGE_CASE_STATES, NAN, make_dataframe, searched


def read_partition_files(folder: Path) -> dict[str, list[bytes]]:
    return {
        part.name: [file.read_bytes() for file in part.glob("*.csv")]
        for part in folder.glob("part=*")
    }


def test_export_writes_one_file_per_state_and_reads_with_fewer_tasks(spark, tmp_path):
    session = spark.newSession()
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    session.conf.set(config_key, "10000")
    num_states = 20 * spark.sparkContext.defaultParallelism
    export = StateCsvExport(session, tmp_path / "csv")
    export.write(
        make_dataframe(
            session, "search_history", [searched(f"S{i}", 1) for i in range(num_states)]
        )
    )
    with stage_sizes(session) as task_counts:
        assert export.read().count() == num_states
    assert max(task_counts) <= num_states / 5
    assert len(list((tmp_path / "csv").glob("part=*/*"))) == num_states
    assert session.conf.get(config_key) == "10000"


def test_output_matches_spark_csv_writer(spark, tmp_path, monkeypatch):
    states = [*EDGE_CASE_STATES, "NJ", "NY ", "#", "a\\b", None]
    rows = [
        searched(state, week, flu=NAN, fever=1e-9, cough=1 / 3)
        for state in states
        for week in (2, 1)
    ]
    StateCsvExport(spark, tmp_path / "by tasks").write(
        make_dataframe(spark, "search_history", rows)
    )
    monkeypatch.setattr(Folder, "mounted_path", lambda folder: None)
    StateCsvExport(spark, tmp_path / "by_hadoop").write(
        make_dataframe(spark, "search_history", rows)
    )
    assert len(read_partition_files(tmp_path / "by tasks")) == len(states)
    assert read_partition_files(tmp_path / "by tasks") == read_partition_files(
        tmp_path / "by_hadoop"
    )


def test_task_retry_does_not_duplicate_rows(spark, tmp_path):
    df = spark.range(2, numPartitions=1).selectExpr("id", "'a/b' AS part")
    output_dir = tmp_path / "csv"
    output_dir.mkdir()
    for _ in range(2):
        write_partitioned_csv(df, "part", str(output_dir), CSV.write_options)
    assert read_partition_files(output_dir) == {"part=a%2Fb": [b"id\n0\n1\n"]}
    assert list(tmp_path.iterdir()) == [output_dir]


def test_reading_small_files_does_not_allocate_large_buffers(spark, tmp_path):
    num_states = 1000
    export = StateCsvExport(spark, tmp_path / "csv")
    export.write(
        make_dataframe(
            spark, "search_history", [searched(f"S{i}", 1) for i in range(num_states)]
        )
    )
    df = export.read().coalesce(1)
    bytes_before = get_allocated_bytes(spark)
    assert len(df.collect()) == num_states
    assert (get_allocated_bytes(spark) - bytes_before) / num_states < 1_500_000


def test_partitions_larger_than_arrow_batch_and_read_buffer_round_trip(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    states = [*EDGE_CASE_STATES, 'ü,"\n' * 3000]
    export = StateCsvExport(session, tmp_path / "csv")
    df = make_dataframe(
        session,
        "search_history",
        [searched(state, week) for state in states for week in range(150)],
    )
    export.write(df)
    assert sorted(export.read().collect()) == sorted(df.collect())
