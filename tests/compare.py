"""Helpers for comparing Spark results with each other and with DuckDB, ignoring row order."""

from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from feverline.sources.schemas import TABLES


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return the result."""
    with duckdb.connect(
        config={"memory_limit": "6GB", "temp_directory": ""}
    ) as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(statement))


def to_pandas(data: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    if isinstance(data, pd.DataFrame):
        return data
    table = data.toArrow() if isinstance(data, DataFrame) else data
    for name, column in zip(table.column_names, table.columns):
        assert not (
            pa.types.is_floating(column.type) and column.is_nan().to_pandas().any()
        ), f"NaN in {name}"
    return table.to_pandas(integer_object_nulls=True)


def assert_same_rows(actual, expected, tolerance: float = 1e-7) -> None:
    """Assert that columns and rows match, ignoring row order. Only doubles may differ, within ``tolerance``."""
    actual, expected = to_pandas(actual), to_pandas(expected)
    assert list(actual.columns) == list(expected.columns)
    assert len(actual) == len(expected)
    float_columns = [name for name in actual if actual[name].dtype == float]
    left = _sort_rows(actual, float_columns)
    right = _sort_rows(expected, float_columns)
    assert (
        left.drop(columns=float_columns).values.tolist()
        == right.drop(columns=float_columns).values.tolist()
    )
    pd.testing.assert_frame_equal(
        left[float_columns],
        right[float_columns].astype(float),
        rtol=tolerance,
        atol=tolerance,
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    collected = (tuple(row) for row in df.select(*columns or df.columns).collect())
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def _sort_rows(df: pd.DataFrame, float_columns: list[str]) -> pd.DataFrame:
    exact_values = df.drop(columns=float_columns).map(
        lambda value: None if value is None or value is pd.NaT else str(value)
    )
    sort_keys = pd.concat(
        [exact_values, df[float_columns].astype(float).round(5)], axis=1
    )
    sorted_index = sort_keys.sort_values(list(sort_keys.columns)).index
    return (
        pd.concat([exact_values, df[float_columns]], axis=1)
        .loc[sorted_index]
        .reset_index(drop=True)
    )
