"""Readers for the input tables, each stored as one file or directory under a common data directory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feverline.sources import landed, schemas
from feverline.sources.catalog import Namespace
from feverline.sources.folders import Folder
from feverline.sources.store import StoredTable

# Names of the tables that jobs write: the base tables for every analysis, and the rows recovered from files.
SURVEILLANCE_TABLE = "surveillance"
PANEL_TABLE = "search_panel"
REGIONS_TABLE = "regions"
RECOVERED_TABLE = "recovered_search_panel"

_STORED_TABLE_NAMES = {
    "surveillance_history": SURVEILLANCE_TABLE,
    "search_history": PANEL_TABLE,
}

# Tables that can also be supplied as raw landing files, mapped to their file or directory extension and reader.
_LANDING_READERS = {
    "region_map": ("json", landed.read_region_map),
    "surveillance_responses": ("json", landed.read_response_files),
    "search_series": ("csv", landed.read_series_csv),
    "search_files": ("csv", landed.read_state_files),
}


@dataclass(frozen=True)
class Inputs:
    """Reads ``<folder>/<table>.parquet`` with the table's declared schema, as a batch or as a file stream.

    A surveillance table or search panel that a job has written to ``folder`` takes precedence over the history input.
    """

    spark: SparkSession
    folder: str

    def stored(self, table: str) -> StoredTable | None:
        """Return the stored table that supersedes a history input, or None if there is none."""
        stored_table = (
            StoredTable(self.spark, f"{self.folder}/{_STORED_TABLE_NAMES[table]}")
            if table in _STORED_TABLE_NAMES
            else None
        )
        return stored_table if stored_table and stored_table.exists() else None

    def read(self, table: str) -> DataFrame:
        """Read from the first available source: the stored table, the Parquet input, or raw landing files."""
        if stored_table := self.stored(table):
            return stored_table.read().to(StructType.fromDDL(schemas.TABLES[table]))
        path, file_format = self._files(table)
        if file_format == "parquet":
            return self.spark.read.schema(schemas.TABLES[table]).parquet(path)
        return _LANDING_READERS[table][1](self.spark, path)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Stream the table's Parquet files, including files added to its directory later.

        A file stream cannot track files being replaced in a stored table, so key its checkpoint by :meth:`edition`.
        """
        reader = self.spark.readStream.schema(schemas.TABLES[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if stored_table := self.stored(table):
            return reader.parquet(stored_table.path)
        data_dir = Folder(self.spark, self.folder)
        if (table_dir := data_dir / f"{table}.parquet").exists():
            return reader.parquet(table_dir.path)
        # The streaming file source rejects a path to a single file, but accepts a glob that matches only that file.
        return reader.parquet(data_dir.pattern(f"{{{table}.parquet}}"))

    def edition(self, *tables: str) -> str:
        """Return a name suffix that changes when rows in any of ``tables`` are replaced; empty if none is stored."""
        return "".join(
            f"-{_STORED_TABLE_NAMES[table]}{stored_table.edition()}"
            for table in tables
            if (stored_table := self.stored(table))
        )

    def register_histories(self, namespace: Namespace) -> None:
        """Register both history tables and the region map in the catalog as external tables."""
        for table, name in {**_STORED_TABLE_NAMES, "region_map": REGIONS_TABLE}.items():
            stored_table = self.stored(table)
            path, file_format = (
                (stored_table.path, "parquet") if stored_table else self._files(table)
            )
            namespace.register_files(
                name, path, StructType.fromDDL(schemas.TABLES[table]), file_format
            )
            if stored_table:
                stored_table.add_name(namespace / name)

    @property
    def region_map(self) -> DataFrame:
        """The mapping from each region to its states."""
        return self.read("region_map")

    @property
    def surveillance_responses(self) -> DataFrame:
        """Raw responses from the surveillance API."""
        return self.read("surveillance_responses")

    @property
    def surveillance_issues(self) -> DataFrame:
        """The archive of raw records, one per region, week and publication."""
        return self.read("surveillance_issues")

    @property
    def surveillance_history(self) -> DataFrame:
        """The cleaned surveillance table from previous runs, one row per region and week."""
        return self.read("surveillance_history")

    @property
    def search_series(self) -> DataFrame:
        """Fetched search interest in long format."""
        return self.read("search_series")

    @property
    def search_history(self) -> DataFrame:
        """The search panel from previous runs."""
        return self.read("search_history")

    @property
    def search_files(self) -> DataFrame:
        """Per-state CSV files from an interrupted run, one row per file."""
        return self.read("search_files")

    def _files(self, table: str) -> tuple[str, str]:
        """Resolve a table's input path and file format."""
        data_dir = Folder(self.spark, self.folder)
        file_format = "parquet"
        if (
            table in _LANDING_READERS
            and f"{table}.parquet" not in data_dir
            and f"{table}.{_LANDING_READERS[table][0]}" in data_dir
        ):
            file_format = _LANDING_READERS[table][0]
        return f"{data_dir.path}/{table}.{file_format}", file_format
