"""Period-partitioned tables for jobs that incrementally update a long history.

A table has one part per period, such as a season or an extract, so the number of parts grows only with calendar time.
An update reads and rewrites only the affected periods, and leaves plain files containing only the current rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.functions.weeks import season_of
from feverline.session import cached
from feverline.sources.store import StoredTable

# Optional boolean column in an upsert. When true, the row with that key is deleted from the table.
TOMBSTONE_COLUMN = "_removed"

_PERIOD_PREFIX = "period-"

# Reduces rows to one per key. Reapplying rows that were already merged must be a no-op, so that merges are idempotent.
Reduction = Callable[[DataFrame], DataFrame]


class PeriodTable:
    """A table partitioned by the ``period`` expression, which defaults to the season of ``week_start``."""

    def __init__(
        self, spark: SparkSession, path: str, period: Column | None = None
    ) -> None:
        self.files = StoredTable(spark, path)
        self._period = F.concat_ws(
            "", season_of("week_start") if period is None else period
        )

    def exists(self) -> bool:
        return self.files.exists()

    def periods_of(self, df: DataFrame) -> list[str]:
        return [period for (period,) in df.select(self._period).distinct().collect()]

    def read(self, periods: Iterable[object] | None = None) -> DataFrame:
        """Read the current rows, optionally pruning to the files that may contain ``periods``."""
        return self.files.read(None if periods is None else self._parts(periods))

    def replace(self, df: DataFrame, note: Any = None) -> None:
        """Overwrite the entire table with ``df``."""
        self._store(df, self.files.parts(), note)

    def update(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        note: Any = None,
    ) -> list[str]:
        """Overwrite the periods in ``df`` with ``merge_fn(existing_df, df)`` in one commit and return those periods."""
        if not self.files.parts():
            self.replace(merge_fn(df.limit(0), df), note)
            return [name.removeprefix(_PERIOD_PREFIX) for name in self.files.parts()]
        with cached(df):
            periods = self.periods_of(df)
            self._store(merge_fn(self.read(periods), df), self._parts(periods), note)
        return periods

    def add_once(
        self, df: DataFrame, batch_id: str, aggregate_fn: Reduction = lambda df: df
    ) -> None:
        """Append a micro-batch and re-aggregate the affected periods, unless it was the last batch committed."""
        if self.files.note() != batch_id:
            self.update(
                df,
                lambda existing_df, new_df: aggregate_fn(
                    existing_df.unionByName(new_df)
                ),
                batch_id,
            )

    def _parts(self, periods: Iterable[object]) -> list[str]:
        """Return the parts that may contain ``periods``.

        Parts written by other jobs can contain any period, so they are included until an update repartitions them.
        """
        requested_parts = {f"{_PERIOD_PREFIX}{period}" for period in periods}
        return [
            name
            for name in self.files.parts()
            if name in requested_parts or not name.startswith(_PERIOD_PREFIX)
        ]

    def _store(self, df: DataFrame, replaced_parts: list[str], note: Any) -> None:
        self.files.replace_parts(
            df, F.concat(F.lit(_PERIOD_PREFIX), self._period), replaced_parts, note
        )


class KeyedTable(PeriodTable):
    """A table with one row per key. The key must uniquely determine the period."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        period: Column | None = None,
    ) -> None:
        super().__init__(spark, path, period)
        self.key = list(key)

    def upsert(self, df: DataFrame, note: Any = None) -> None:
        """Upsert ``df`` by key in a single commit, deleting keys marked with a tombstone."""

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            upserts_df = (
                changes_df.filter(~F.col(TOMBSTONE_COLUMN))
                if TOMBSTONE_COLUMN in changes_df.columns
                else changes_df
            )
            return upserts_df.drop(TOMBSTONE_COLUMN).unionByName(
                existing_df.drop(TOMBSTONE_COLUMN).join(
                    changes_df, self.key, "left_anti"
                )
            )

        self.update(df, apply_changes, note)

    def merge(self, df: DataFrame, reduce_fn: Reduction) -> DataFrame:
        """Merge ``df`` with the existing rows using ``reduce_fn`` and return the rows of the affected periods."""

        def union_and_reduce(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return reduce_fn(new_df.unionByName(existing_df, allowMissingColumns=True))

        return self.read(self.update(df, union_and_reduce))
