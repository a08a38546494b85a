"""Crash-safe tables stored as plain directories of files.

A table directory contains only its current files, so any tool can read it. Spark's overwrite mode deletes the old
files first and cannot read from the table it is overwriting, so writes are staged next to the table instead::

    <table>/*part-*                         current data files
    <table>.log/drafts/<id>/                staged files of an in-progress write
    <table>.log/versions/00000007.json      the schema and each part's file prefix
    <table>.log/retired/00000007/           files superseded by that version

A write is committed once its version file exists. The files are then moved into place; if the job is interrupted, the
next reader or writer completes the moves. Files are never deleted: :meth:`StoredTable.superseded` lists what a
retention policy may expire. A job that writes to a table requires exclusive access to it.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from feverline.sources.folders import Folder
from feverline.sources.small_files import (
    get_lightweight_task_count,
    listing_in_few_tasks,
    write_partitioned_csv,
)

log = logging.getLogger(__name__)

# Name of the single part created by a full overwrite.
BASE_PART = "base"

# Partition column used to split a write into multiple directories.
_PART_COLUMN = "part"

# File name prefix of Spark's data files.
_DATA_FILE_PREFIX = "part-"


class UnreadableTableError(RuntimeError):
    """The location contains files but is not a readable table. It must not be treated as an empty table."""


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the write and read options needed to round-trip data."""

    name: str
    write_options: Mapping[str, str] = field(default_factory=dict)
    read_options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat("parquet")

# Fail on corrupt or missing files instead of silently dropping rows, regardless of the session config.
_STRICT_READ_OPTIONS = {"ignoreCorruptFiles": "false", "ignoreMissingFiles": "false"}


@dataclass(frozen=True)
class _TableVersion:
    number: int = 0
    edition: int = 0
    parts: Mapping[str, str] = field(default_factory=dict)
    schema: dict | None = None
    note: Any = None
    # File moves for this commit: a staging ID for a full overwrite (whole) or a partition overwrite (subfolders), or
    # the file prefixes of removed parts (leaving) and the staging directories of added parts by prefix (arriving).
    whole: str | None = None
    subfolders: str | None = None
    leaving: Sequence[str] = ()
    arriving: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> StructType | None:
        return self.schema and StructType.fromJson(self.schema)

    def successor(
        self, columns: StructType, note: Any, **changes: Any
    ) -> _TableVersion:
        next_version = _TableVersion(
            self.number + 1,
            self.edition,
            schema=columns.jsonValue(),
            note=note,
            **changes,
        )
        is_append_only = self.number and not (
            next_version.whole or next_version.subfolders or next_version.leaving
        )
        return (
            next_version
            if is_append_only
            else replace(next_version, edition=next_version.number)
        )


class StoredTable:
    """A table made of named parts. Writing to an existing part name overwrites it, which makes reruns idempotent.

    A write may include a ``note``: arbitrary JSON metadata that is committed with it and kept until the next write.
    """

    def __init__(
        self, spark: SparkSession, path: str, file_format: FileFormat = PARQUET
    ) -> None:
        self.spark = spark
        self.file_format = file_format
        self._root = Folder(spark, path)
        self._log = Folder(spark, f"{self._root.path}.log")
        self._versions = self._log / "versions"

    @property
    def path(self) -> str:
        return self._root.path

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._current().number > 0

    def edition(self) -> int:
        """Return a number that stays constant across append-only writes, or 0 before the first write."""
        return self._current().edition

    def note(self) -> Any:
        return self._current().note

    def parts(self) -> list[str]:
        """Return the part names, oldest first."""
        return list(self._current().parts)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the current table, or only the given ``parts``. The result is valid until its files are replaced."""
        version = self._written()
        file_globs = (
            [""] if parts is None else [f"{version.parts[name]}*" for name in parts]
        )
        return self._reader(version.columns).load(
            list(map(self._root.pattern, file_globs))
        )

    def read_subfolders(self) -> DataFrame:
        """Read all partition directories with a capped task count, omitting ``part`` to skip partition inference."""
        columns = StructType(
            [
                column
                for column in self._written().columns
                if column.name != _PART_COLUMN
            ]
        )
        with listing_in_few_tasks(self.spark):
            df = self._reader(columns).load(
                self._root.pattern(""), recursiveFileLookup=True
            )
        return df.coalesce(get_lightweight_task_count(self.spark))

    def report_rows(self) -> int:
        """Log and return the row count. For Parquet, this reads only the file footers."""
        row_count = self.read().count()
        log.info("%s holds %d rows", self.path, row_count)
        return row_count

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Overwrite the entire table with ``df``."""
        base_version = self._current()
        self._commit(
            base_version.successor(
                df.schema,
                note,
                parts={BASE_PART: _DATA_FILE_PREFIX},
                whole=self._write(df),
            )
        )

    def append(self, df: DataFrame, part_name: str | None = None) -> DataFrame:
        """Append ``df`` as a new part, or overwrite ``part_name`` if it exists, and return the written rows."""
        base_version = self._current()
        columns = self._widened(base_version, df.schema)
        staging_id = self._write(df)
        self._exchange(
            base_version, {part_name or staging_id: staging_id}, (), columns, None
        )
        return self.read([part_name or staging_id])

    def replace_parts(
        self,
        df: DataFrame,
        part_expr: Column,
        retire: Collection[str] = (),
        note: Any = None,
    ) -> None:
        """Write one part per distinct value of ``part_expr``, which should have low cardinality.

        Parts that receive no rows are left unchanged unless they are listed in ``retire``.
        """
        base_version = self._current()
        columns = self._widened(base_version, df.schema)
        staging_id = self._write(df.withColumn(_PART_COLUMN, part_expr), _PART_COLUMN)
        partition_dirs = sorted(
            name
            for name in self._draft(staging_id).names()
            if name.startswith(f"{_PART_COLUMN}=")
        )
        staged_parts = {
            name.removeprefix(f"{_PART_COLUMN}="): f"{staging_id}/{name}"
            for name in partition_dirs
        }
        self._exchange(base_version, staged_parts, retire, columns, note)

    def replace_subfolders(
        self, df: DataFrame, partition_expr: Column, order: Sequence[str] = ()
    ) -> None:
        """Dynamically overwrite the ``part=<value>`` partitions present in ``df``. Supports high cardinality.

        These directories are not tracked as parts in the log. Reading the table exposes their values as ``part``.
        """
        base_version = self._current()
        output_df = df.withColumn(_PART_COLUMN, partition_expr.cast("string"))
        columns = self._widened(base_version, output_df.schema)
        staging_id = self._write_subfolders(
            output_df.repartition(_PART_COLUMN).sortWithinPartitions(
                _PART_COLUMN, *order
            )
        )
        self._commit(
            base_version.successor(
                columns,
                None,
                **{"subfolders" if base_version.number else "whole": staging_id},
            )
        )

    def add_name(self, catalog_name: str) -> None:
        """Record the table's name in the catalog so that subsequent writes refresh that entry."""
        if catalog_name not in (names_dir := self._log / "names"):
            names_dir.create_text(catalog_name, "")

    def superseded(self) -> list[str]:
        """List the directories of superseded files.

        These can be expired at any time. Staging directories can be expired only while no job is writing the table.
        """
        retired_dir = self._log / "retired"
        return [f"{retired_dir.path}/{name}" for name in sorted(retired_dir.names())]

    def _current(self) -> _TableVersion:
        latest_file = max(
            (
                name
                for name in self._versions.names()
                if name.endswith((".json", ".moving"))
            ),
            default=None,
        )
        if latest_file is None:
            if untracked_entry := next(self._root.names(), None):
                raise UnreadableTableError(
                    f"{self.path} is not a stored table: it holds {untracked_entry}"
                )
            return _TableVersion()
        try:
            version = _TableVersion(**json.loads(self._versions.read_text(latest_file)))
        except (ValueError, TypeError) as error:
            raise UnreadableTableError(
                f"{self._versions.path}/{latest_file} is damaged"
            ) from error
        if latest_file.endswith(".moving"):
            self._settle(version)
        return version

    def _written(self) -> _TableVersion:
        version = self._current()
        if version.columns is None:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return version

    def _reader(self, columns: StructType) -> DataFrameReader:
        reader = self.spark.read.format(self.file_format.name).options(
            **self.file_format.read_options, **_STRICT_READ_OPTIONS
        )
        return reader.schema(columns)

    def _widened(
        self, base_version: _TableVersion, new_schema: StructType
    ) -> StructType:
        """Merge schemas, adding new columns last. Parquet resolves columns by name, so missing ones read as null."""
        columns = {column.name: column for column in base_version.columns or new_schema}
        if self.file_format != PARQUET and list(columns) != new_schema.names:
            raise ValueError(
                f"{self.path} has the columns {list(columns)}, not {new_schema.names}"
            )
        for column in new_schema:
            existing_type = columns.setdefault(
                column.name, column
            ).dataType.simpleString()
            if existing_type != column.dataType.simpleString():
                raise ValueError(
                    f"{self.path} stores {column.name} as {existing_type}, not {column.dataType.simpleString()}"
                )
        return StructType(list(columns.values()))

    def _draft(self, name: str) -> Folder:
        return self._log / f"drafts/{name}"

    def _write(self, df: DataFrame, *partition_cols: str) -> str:
        staging_id = uuid.uuid4().hex
        writer = df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        writer.partitionBy(*partition_cols).save(self._draft(staging_id).path)
        return staging_id

    def _write_subfolders(self, df: DataFrame) -> str:
        staging_id = uuid.uuid4().hex
        local_path = self._draft(staging_id).mounted_path()
        if self.file_format.name != "csv" or local_path is None:
            return self._write(df, _PART_COLUMN)
        self._draft(staging_id).create()
        write_partitioned_csv(
            df, _PART_COLUMN, local_path, self.file_format.write_options
        )
        return staging_id

    def _exchange(
        self,
        base_version: _TableVersion,
        staged_parts: Mapping[str, str],
        retire: Collection[str],
        columns: StructType,
        note: Any,
    ) -> None:
        new_parts = {
            name: f"v{base_version.number + 1}-{index}-"
            for index, name in enumerate(staged_parts)
        }
        retained_parts = {
            name: prefix
            for name, prefix in base_version.parts.items()
            if name not in retire and name not in staged_parts
        }
        removals = [
            prefix
            for name, prefix in base_version.parts.items()
            if name not in retained_parts
        ]
        additions = {
            new_parts[name]: staging_path for name, staging_path in staged_parts.items()
        }
        self._commit(
            base_version.successor(
                columns,
                note,
                parts=retained_parts | new_parts,
                leaving=removals,
                arriving=additions,
            )
        )

    def _commit(self, version: _TableVersion) -> None:
        self._versions.create_text(
            f"{version.number:08d}.moving", json.dumps(asdict(version))
        )
        self._settle(version)

    def _settle(self, version: _TableVersion) -> None:
        """Move a committed version's files into place. Completed moves are skipped, so this is safe to retry."""
        root = self._root
        version_name = f"{version.number:08d}"
        retired_dir = self._log / f"retired/{version_name}"
        if version.whole:
            _promote_staged_folder(root, self._draft(version.whole), retired_dir)
        if version.subfolders:
            staging_dir = self._draft(version.subfolders)
            for partition in staging_dir.names():
                _promote_staged_folder(
                    root / partition, staging_dir / partition, retired_dir / partition
                )
        root.create()
        if version.leaving:
            retired_dir.create()
            for file in (
                file for file in root.names() if file.startswith(tuple(version.leaving))
            ):
                root.move_entry(file, retired_dir)
        for prefix, staging_dir in zip(
            version.arriving, map(self._draft, version.arriving.values())
        ):
            for file in (
                file
                for file in staging_dir.names()
                if file.startswith(_DATA_FILE_PREFIX)
            ):
                staging_dir.move_entry(file, root, prefix + file)
        # Archive the previous version file so that the cost of opening a table does not grow with its history.
        if (previous_file := f"{version.number - 1:08d}.json") in self._versions:
            (self._versions / previous_file).move_to(
                self._log / f"earlier/{previous_file}"
            )
        self._versions.move_entry(
            f"{version_name}.moving", self._versions, f"{version_name}.json"
        )
        for catalog_name in (self._log / "names").names():
            if not catalog_name.startswith(".") and self.spark.catalog.tableExists(
                catalog_name
            ):
                self.spark.catalog.refreshTable(catalog_name)


def _promote_staged_folder(
    target_dir: Folder, staging_dir: Folder, retired_dir: Folder
) -> None:
    if staging_dir.exists():
        if target_dir.exists():
            target_dir.move_to(retired_dir)
        staging_dir.move_to(target_dir)
