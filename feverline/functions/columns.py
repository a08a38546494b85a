"""General helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: ColumnOrName) -> Column:
    """Convert NaN to null, since aggregates skip nulls but propagate NaN."""
    return F.nanvl(col, F.lit(None).cast("double"))


def nan_to_null_exprs(columns: Iterable[str]) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts NaN to null in the given columns."""
    return {name: nan_to_null(name) for name in columns}


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        nan_to_null_exprs(
            name for name, data_type in df.dtypes if data_type == "double"
        )
    )


def count_across_columns(columns: Iterable[str]) -> Column:
    """Return an aggregate that counts the non-null values across the given columns."""
    return sum(F.count(name) for name in columns)


def sum_across_columns(columns: Iterable[str]) -> Column:
    """Return an aggregate that sums the values across the given columns, defaulting to 0."""
    return sum(F.coalesce(F.sum(name), F.lit(0.0)) for name in columns)


def checksum_agg(*columns: str) -> Column:
    """Aggregate the columns into a string checksum that detects added, removed or updated rows, ignoring row order."""
    # xxhash64 skips nulls, so hash each column's null indicator too.
    return F.sum(
        F.xxhash64(*columns, *map(F.isnull, columns)).cast("decimal(20, 0)")
    ).cast("string")


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that is true where all the given columns are non-null.

    Use this instead of ``dropna`` on many columns. ``dropna`` builds a single constraint over all of them, which the
    optimizer copies for every combination of columns that are later aliased, until planning runs out of memory.
    """
    return F.expr(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def rounded_sort_key(col: ColumnOrName, decimals: int) -> Column:
    """Return a sort key that compares doubles to ``decimals`` places, so floating-point error cannot affect ranking."""
    return F.rint(as_column(col) * 10.0**decimals) + 0.0


def rollup_label(key: ColumnOrName) -> Column:
    """Cast a grouping key to string, using 'all' for its rollup total rows."""
    return F.coalesce(as_column(key).cast("string"), F.lit("all"))
