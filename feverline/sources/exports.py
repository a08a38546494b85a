"""CSV and JSON exports for dashboards and other clients. Each export directory contains only its current rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feverline.functions.columns import replace_nan_with_null
from feverline.functions.parsing import matches_fully
from feverline.sources.store import FileFormat, StoredTable
from feverline.study import KEYWORDS, keyword_column

# Maps internal column names to the display names used in exports.
DISPLAY_NAMES = {
    "lag_window": "Lag Window",
    **{keyword_column(keyword): keyword for keyword in KEYWORDS},
}
_COLUMN_NAMES = {display_name: name for name, display_name in DISPLAY_NAMES.items()}

_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# An empty field is read as null regardless of nullValue; a sentinel value preserves a quoted "" as an empty string.
# Spark creates one parser per file, and allocating its default 2 MB buffer costs more than parsing a state's rows.
_CSV_READ_OPTIONS = {
    "multiLine": "true",
    "nullValue": "\0null",
    "inputBufferSize": "8192",
}

CSV = FileFormat(
    "csv", {**_CSV_DIALECT, **_TIMESTAMP_OPTIONS}, {**_CSV_DIALECT, **_CSV_READ_OPTIONS}
)
JSON = FileFormat(
    "json", {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"}, {"mode": "FAILFAST"}
)

# Gzip files are not splittable, so cap the records per file to keep reads parallel.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}
GZIP_JSON = FileFormat(
    "json", {**JSON.write_options, **_GZIP_OPTIONS}, JSON.read_options
)


def _prepare_for_export(df: DataFrame) -> DataFrame:
    return replace_nan_with_null(df).withColumnsRenamed(DISPLAY_NAMES)


class JsonExport:
    """A JSON Lines export. Every object includes all keys, with missing values written as JSON null.

    Repeated keys dominate the file size, so set ``compressed`` for large exports to write ``.json.gz`` files.
    """

    def __init__(
        self, spark: SparkSession, path: str, compressed: bool = False
    ) -> None:
        self.files = StoredTable(spark, path, GZIP_JSON if compressed else JSON)

    def write(self, df: DataFrame) -> None:
        """Overwrite the export with ``df``."""
        self.files.replace(_prepare_for_export(df))

    def read(self) -> DataFrame:
        """Read the parsed fields of each record, with its raw JSON in a ``record`` column."""
        lines_df = self.files.spark.read.text(self.files.path)
        parsed = F.from_json("value", self.files.read().schema, dict(JSON.read_options))
        return lines_df.select(
            F.inline(F.array(parsed)), F.col("value").alias("record")
        ).withColumnsRenamed(_COLUMN_NAMES)


class SortedCsvExport:
    """A CSV export with headers that is globally sorted when its files are read in name order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = StoredTable(spark, path, CSV)

    def write(
        self, df: DataFrame, order: Sequence[str], note: str | None = None
    ) -> None:
        """Overwrite the export with ``df``, range-partitioned and sorted by the ``order`` columns.

        The source partition ID breaks ties, so that rows with equal sort keys can still be split across tasks.
        """
        sorted_df = (
            df.withColumn("_origin", F.spark_partition_id())
            .orderBy(*order, "_origin")
            .drop("_origin")
        )
        self.files.replace(_prepare_for_export(sorted_df), note)

    def rows(self) -> DataFrame:
        """Read the rows in no guaranteed order."""
        return self.files.read().withColumnsRenamed(_COLUMN_NAMES)

    def read(self) -> DataFrame:
        """Read the rows with a ``line_number`` column giving their position across all files.

        Each task reads whole files, so IDs are consecutive within a file and a per-file offset converts them to
        line numbers. The unpartitioned window has one row per file, so it is no larger than the file listing.
        """
        lines_df = self.files.read().withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_id": F.monotonically_increasing_id(),
            }
        )
        file_stats_df = lines_df.groupBy("_file").agg(
            F.count("*").alias("lines"), F.max("_id").alias("last_id")
        )
        task_id, file_index = (
            F.regexp_extract("_file", r"part-(\d+)-.*c(\d+)\.", group).cast("int")
            for group in (1, 2)
        )
        cumulative_lines = F.sum("lines").over(Window.orderBy(task_id, file_index))
        offsets_df = file_stats_df.select(
            "_file", (cumulative_lines - F.col("last_id")).alias("_offset")
        )
        return (
            lines_df.join(offsets_df, "_file")
            .withColumn("line_number", F.col("_id") + F.col("_offset"))
            .drop("_file", "_id", "_offset")
            .withColumnsRenamed(_COLUMN_NAMES)
        )


class StateCsvExport:
    """A CSV export with headers, partitioned by state into ``part=<state>`` directories."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.files = StoredTable(spark, path, CSV)

    def write(self, panel_df: DataFrame) -> None:
        """Overwrite the partitions for the states in ``panel_df``, leaving other states unchanged."""
        self.files.replace_subfolders(
            _prepare_for_export(panel_df), _folder_name("state"), ["date", "region"]
        )

    def read(self) -> DataFrame:
        """Read all state partitions using the schema they were written with."""
        return self.files.read_subfolders().withColumnsRenamed(_COLUMN_NAMES)


def _folder_name(state_col: str) -> Column:
    """Return a partition value safe on any filesystem: a plain state code as is, otherwise its SHA-256 hash."""
    return F.when(
        matches_fully(state_col, "[A-Z0-9-]{1,32}"), F.col(state_col)
    ).otherwise(F.sha2(state_col, 256))
