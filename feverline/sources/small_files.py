"""Helpers for writing and listing large numbers of small files, where per-file overhead dominates."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TASKS_PER_CORE = 4
_FILE_BUFFER_SIZE = 65_536
_LISTING_PARALLELISM_CONFIG_KEY = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)

# Match Spark's encoding of partition values in directory names.
_ESCAPE_CHARS_PATTERN = re.compile(r"""[\x00-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_lightweight_task_count(spark: SparkSession) -> int:
    """Return a task count that balances low-memory work across the available cores."""
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


@contextmanager
def listing_in_few_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition discovery parallelism. By default, Spark launches up to 10,000 listing tasks."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_CONFIG_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_CONFIG_KEY,
        min(int(original_parallelism), get_lightweight_task_count(spark)),
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_CONFIG_KEY, original_parallelism)


def write_partitioned_csv(
    df: DataFrame, partition_col: str, output_dir: str, options: Mapping[str, str]
) -> None:
    """Write CSV like ``partitionBy(partition_col).csv``, to a new directory on a filesystem mounted by every executor.

    ``df`` must be partitioned and sorted by ``partition_col``. On mounted filesystems, Hadoop may fork a process to
    set permissions on every directory, file and checksum file, so tasks write the Spark-formatted lines directly.
    Each file is staged next to the output directory and then moved in under a fixed name, so task retries cannot
    duplicate rows or leave partial files in the output.
    """
    data_cols = [name for name in df.columns if name != partition_col]
    line_expr, header_expr = (
        F.to_csv(F.struct(*map(to_column, data_cols)), dict(options))
        for to_column in (F.col, F.lit)
    )
    header_line = (
        f"{df.sparkSession.range(1).select(header_expr).first()[0]}\n"
        if options.get("header") == "true"
        else ""
    )

    def write_partition_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        temp_path = Path(f"{output_dir}.{uuid.uuid4().hex}")
        chunks = (
            chunk
            for batch in batches
            for chunk in _concat_lines_by_partition(*batch.columns)
        )
        for value, partition_chunks in groupby(chunks, itemgetter(0)):
            with temp_path.open("xb", _FILE_BUFFER_SIZE) as file:
                file.write(header_line.encode())
                file.writelines(map(itemgetter(1), partition_chunks))
            escaped_value = _ESCAPE_CHARS_PATTERN.sub(
                lambda match: f"%{ord(match[0]):02X}", value or _HIVE_DEFAULT_PARTITION
            )
            partition_dir = Path(output_dir, f"{partition_col}={escaped_value}")
            partition_dir.mkdir(exist_ok=True)
            temp_path.replace(partition_dir / "part-00000.csv")
        yield from ()

    df.select(
        partition_col, F.concat(line_expr, F.lit("\n")).alias("_line")
    ).mapInArrow(write_partition_files, "nothing int").collect()


def _concat_lines_by_partition(
    partition_values: pa.Array, lines: pa.Array
) -> Iterator[tuple[str | None, bytes]]:
    """Concatenate the lines for each run of equal partition values, using Arrow to avoid per-row Python overhead."""
    runs = pc.run_end_encode(partition_values)
    lines_by_run = pa.ListArray.from_arrays(
        [0, *runs.run_ends.to_pylist()], lines.cast(pa.binary())
    )
    return zip(runs.values.to_pylist(), pc.binary_join(lines_by_run, b"").to_pylist())
