"""Tests for catalog tables and the combined view, as seen by other sessions and tools."""

import numpy as np
import pyarrow.parquet as pq
import pytest

from feverline.jobs import catalog
from feverline.plans import backtest_sql, refresh
from feverline.sources.catalog import Namespace
from tests.compare import assert_same_rows, run_sql, to_pandas, to_sorted_tuples
from tests.made_up import make_dataframe, make_rate_row, searched, week
from tests.stops import stopped_at

SOURCES = {
    "regions": "SELECT * FROM region_map",
    "surveillance": "SELECT * FROM surveillance_history",
    "search_panel": "SELECT * FROM search_history",
    "predictions": backtest_sql.BACKTEST_PREDICTIONS,
    "coefficients": backtest_sql.BACKTEST_COEFFICIENTS,
}


def test_publish_matches_sources_after_interrupted_run(spark, odd_dir, tmp_path):
    with stopped_at(tmp_path / "coefficients"):
        refresh.catalog_publish(spark, odd_dir, tmp_path, "published")
    summary = to_pandas(refresh.catalog_publish(spark, odd_dir, tmp_path, "published"))
    assert set(summary.table_name) == set(SOURCES)
    assert {"bigint", "timestamp_ntz", "array<string>"} <= set(summary.data_type)
    for name, column_stats in summary.groupby("table_name"):
        source = run_sql(SOURCES[name], odd_dir).to_pandas()
        assert column_stats.column_name.tolist() == list(source.columns)
        assert (
            set(column_stats.row_count) == {len(source)}
            and column_stats.null_count.tolist() == source.isna().sum().tolist()
        )
        assert np.allclose(
            column_stats.abs_sum.dropna(), source.select_dtypes("number").abs().sum()
        )
        assert_same_rows(
            pq.read_table(tmp_path / name),
            spark.newSession().table(f"published.{name}"),
        )


def test_view_reflects_table_updates_in_current_and_new_sessions(
    spark, two_states, tmp_path
):
    namespace = Namespace(spark, "following")
    rates_df = make_dataframe(
        spark,
        "surveillance_history",
        [make_rate_row(2, 1, 1.0), make_rate_row(2, 2, 2.0)],
    )
    panel_df = make_dataframe(spark, "search_history", [searched("NJ", 1)])
    tables = catalog.publish_history_tables(
        rates_df, two_states, panel_df, namespace, tmp_path
    )
    view = catalog.create_combined_view(namespace)

    def read_view_per_session() -> list[list[tuple]]:
        return [
            to_sorted_tuples(session.table(view), "week_start", "wili")
            for session in (spark, spark.newSession())
        ]

    assert read_view_per_session() == [[(week(1), 1.0)]] * 2
    tables["search_panel"].append(
        make_dataframe(spark, "search_history", [searched("NY", 2)])
    )
    assert read_view_per_session() == [[(week(1), 1.0), (week(2), 2.0)]] * 2
    tables["surveillance"].replace(
        make_dataframe(spark, "surveillance_history", [make_rate_row(2, 2, 5.0)])
    )
    assert read_view_per_session() == [[(week(2), 5.0)]] * 2


def test_register_does_not_replace_managed_table(spark, table):
    namespace = Namespace(spark, "managed")
    spark.range(3).write.saveAsTable(namespace / "numbers")
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        namespace.register("numbers", table)
    assert spark.table(namespace / "numbers").count() == 3
