"""Registration of file-based tables in the Spark catalog.

Registered tables are visible to every session of the application and, with a metastore, to later applications. They
are external tables, so dropping one never deletes its files.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from feverline.session import generate_destination_path
from feverline.sources.store import StoredTable


class Namespace:
    """A catalog database, created if it does not exist."""

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"\w+", name):
            raise ValueError(
                f"A namespace is named by letters, digits and underscores, not {name!r}"
            )
        self.spark, self.name = spark, name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {{unused}}",
            unused=generate_destination_path(spark),
        )

    @classmethod
    def of_folder(
        cls, spark: SparkSession, folder: str, name: str | None = None
    ) -> Namespace:
        """Return the namespace ``name``, defaulting to a name derived from a hash of the ``folder`` path."""
        return cls(
            spark,
            name
            or f"feverline_{hashlib.sha256(str(folder).encode()).hexdigest()[:12]}",
        )

    def __truediv__(self, table: str) -> str:
        return f"{self.name}.{table}"

    def register_files(
        self, table: str, path: str, schema: StructType, file_format: str = "parquet"
    ) -> None:
        """Create or replace an external table at ``path``. Raise ValueError if a managed table or view has the name."""
        catalog = self.spark.catalog
        qualified_name = self / table
        if catalog.tableExists(qualified_name):
            if catalog.getTable(qualified_name).tableType != "EXTERNAL":
                raise ValueError(
                    f"{qualified_name} is not an external table, so it will not be replaced"
                )
            self.spark.sql(f"DROP TABLE {qualified_name}")
        catalog.createTable(qualified_name, path, file_format, schema)

    def register(self, table: str, stored_table: StoredTable) -> None:
        """Register a stored table. Writes are immediately visible to the writing session and to any new session.

        Spark caches a table's file listing per session, so other open sessions must run ``REFRESH TABLE``.
        """
        self.register_files(
            table,
            stored_table.path,
            stored_table.read().schema,
            stored_table.file_format.name,
        )
        stored_table.add_name(self / table)
