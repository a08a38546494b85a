"""Register tables and the combined view in the catalog so other sessions and tools can query them by name."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from feverline.functions.columns import (
    replace_nan_with_null,
    count_across_columns,
    sum_across_columns,
)
from feverline.jobs.backtest import publish_backtest
from feverline.operators.combine import VIEW_KEYWORDS, build_view_sql
from feverline.operators.features import with_season
from feverline.sources.catalog import Namespace
from feverline.sources.inputs import PANEL_TABLE, REGIONS_TABLE, SURVEILLANCE_TABLE
from feverline.sources.store import StoredTable

VIEW_NAME = "combined_view"

# The view's source tables, in the argument order that the operators expect.
VIEW_TABLES = (SURVEILLANCE_TABLE, REGIONS_TABLE, PANEL_TABLE)


def create_combined_view(namespace: Namespace, name: str = VIEW_NAME) -> str:
    """Create or replace the combined view over ``VIEW_TABLES``, and return its qualified name."""
    query = build_view_sql(*(namespace / table for table in VIEW_TABLES))
    namespace.spark.sql(f"CREATE OR REPLACE VIEW {namespace / name} AS {query}")
    return namespace / name


def publish_history_tables(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    namespace: Namespace,
    base_path: str,
) -> dict[str, StoredTable]:
    """Overwrite and register the three ``VIEW_TABLES`` under ``base_path``, converting NaN to null."""
    tables = {
        name: StoredTable(namespace.spark, f"{base_path}/{name}")
        for name in VIEW_TABLES
    }
    for (name, table), df in zip(tables.items(), (surveillance, region_map, panel)):
        table.replace(replace_nan_with_null(df))
        namespace.register(name, table)
    return tables


def publish_catalog(
    surveillance: DataFrame,
    region_map: DataFrame,
    panel: DataFrame,
    namespace: Namespace,
    base_path: str,
) -> dict[str, int]:
    """Overwrite and register the history tables and both backtest tables, and return each table's row count."""
    history_tables = publish_history_tables(
        surveillance, region_map, panel, namespace, base_path
    )
    outputs = {
        name: StoredTable(namespace.spark, f"{base_path}/{name}")
        for name in ("predictions", "coefficients")
    }
    published = publish_backtest(
        *(table.read() for table in history_tables.values()), *outputs.values()
    )
    for name, table in outputs.items():
        namespace.register(name, table)
    row_counts = {name: table.report_rows() for name, table in history_tables.items()}
    return row_counts | {
        "predictions": published.prediction_rows,
        "coefficients": published.coefficient_rows,
    }


def profile_tables(namespace: Namespace, table_names: Iterable[str]) -> DataFrame:
    """Profile tables from a new session: one row per column, with its type, row and null counts, and control total."""
    session = namespace.spark.newSession()

    def profile_column(table_name: str, field: StructField) -> Column:
        abs_value = (
            F.abs(F.col(field.name).cast("double"))
            if isinstance(field.dataType, NumericType)
            else F.lit(None)
        )
        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(field.name)).alias("null_count"),
            F.sum(abs_value.cast("double")).alias("abs_sum"),
        )

    def profile_table(table_name: str) -> DataFrame:
        df = session.table(namespace / table_name)
        return df.agg(
            F.inline(
                F.array(*(profile_column(table_name, field) for field in df.schema))
            )
        )

    return reduce(DataFrame.union, map(profile_table, table_names))


def summarise_view(view: DataFrame) -> DataFrame:
    """Return the view's row count, last week, mean illness rate and mean search interest per region and season."""
    mean_interest = F.try_divide(
        sum_across_columns(VIEW_KEYWORDS), count_across_columns(VIEW_KEYWORDS)
    )
    grouped = with_season(view).groupBy("region", "season")
    return grouped.agg(
        F.count("*").alias("n"),
        F.max("week_start").alias("last_week"),
        F.avg("wili").alias("mean_wili"),
        mean_interest.alias("mean_interest"),
    )
