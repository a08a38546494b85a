"""Check scalability properties, such as predicate pushdown and skew handling, using small tables."""

import re
from datetime import date

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feverline.models import backtest, experiments
from feverline.operators import joins, panel
from feverline.operators.selection import with_rank
from feverline.plans import common, features_sql
from feverline.plans.features import (
    combined_view,
    features_row_offset,
    features_weekly,
    regional_means_attach,
)
from feverline.reports import accuracy
from feverline.sources.exports import SortedCsvExport
from feverline.sources.inputs import Inputs
from tests import made_up
from tests.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    """Return inputs with eight search files where half the rows are identical, with auto-broadcast and AQE disabled."""
    region_states = {region: [f"S{region}"] for region in range(40)}
    rates = [
        made_up.make_rate_row(region, week, 1.0)
        for region in region_states
        for week in range(80)
    ]
    tables = {
        "region_map": made_up.region_map(region_states),
        "surveillance_history": rates,
    }
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("skewed"), tables)
    for file_index in range(8):
        rows = [
            made_up.searched(f"S{region}", week)
            for region in region_states
            for week in range(file_index, 80, 8)
        ]
        made_up.append_table_file(
            data_dir, "search_history", rows + [made_up.searched("S0", 0)] * len(rows)
        )

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return Inputs(session, data_dir)


def largest_file_share(table) -> float:
    """Return the fraction of a table's rows in its largest file, as a measure of task skew."""
    sizes = [
        row["count"]
        for row in table.read()
        .select("_metadata.file_name")
        .groupBy("file_name")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


def capture_plan(df, capsys, mode="formatted") -> str:
    df.explain(mode)
    return capsys.readouterr().out


def count_spark_jobs(df, job_group: str) -> int:
    sc = df.sparkSession.sparkContext
    sc.setJobGroup(job_group, job_group)
    df.collect()
    sc.setLocalProperty("spark.jobGroup.id", None)
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


def test_extract_and_keyword_filters_are_pushed_down(odd, capsys):
    plan = capture_plan(
        panel.build_panel(odd.search_series, odd.region_map, as_of=date(2024, 2, 7)),
        capsys,
    )
    assert re.search(r"PushedFilters: .*EqualTo\(as_of,2024-02-07\).*In\(keyword", plan)
    assert "is_partial" not in plan
    assert "partial_max_by" in plan and "SortAggregate" not in plan


def test_features_prune_columns_and_avoid_python_udfs(spark, odd_dir, capsys):
    plan = capture_plan(common.features(spark, odd_dir), capsys)
    assert not re.search("doordash|uber_eats|num_patients|Python|Arrow", plan)
    assert "partial_sum(flu#" in plan and "partial_count(flu#" in plan


def test_features_avoid_multi_column_null_filter(spark, odd_dir, capsys):
    assert "atleastnnonnulls" not in capture_plan(
        common.features(spark, odd_dir), capsys
    )


def test_worst_predictions_apply_group_limit_before_shuffle(spark, odd_dir, capsys):
    plan = capture_plan(
        accuracy.get_worst_predictions(common.predictions(spark, odd_dir)),
        capsys,
        "simple",
    )
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def test_fitting_and_scoring_share_one_search_history_scan(spark, sample_dir, capsys):
    summary = accuracy.summarize_errors(common.predictions(spark, sample_dir))
    summary.collect()
    final_plan = capture_plan(summary, capsys, "simple").split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[date", final_plan)) == 1


def test_job_count_does_not_grow_with_model_count(spark, sample_dir):
    features = common.features(spark, sample_dir)
    baseline = count_spark_jobs(
        backtest.predictions(features).agg(F.sum("predicted")),
        "one model per season and rule",
    )
    assert (
        count_spark_jobs(
            experiments.walk_forward(features).agg(F.sum("predicted")),
            "one model per week",
        )
        <= baseline
    )


def test_banded_rank_matches_window_rank(spark):
    df = spark.range(500).selectExpr("id", "id % 3 AS season", "hash(id) % 40 AS score")
    expected = df.withColumn(
        "rank", F.rank().over(Window.partitionBy("season").orderBy(F.desc("score")))
    )
    assert_same_rows(
        with_rank(df, "season", F.col("score"), "rank", band_width=7), expected
    )


@pytest.mark.parametrize("plan", [combined_view, regional_means_attach])
def test_skewed_join_is_distributed_across_tasks(skewed, table, plan):
    table.replace(plan(skewed.spark, skewed.folder))
    assert largest_file_share(table) < 0.25


def test_skewed_sort_is_distributed_across_tasks(skewed, tmp_path):
    export = SortedCsvExport(skewed.spark, tmp_path / "csv")
    export.write(skewed.search_history, ["date", "region"])
    assert largest_file_share(export.files) < 0.25


@pytest.mark.parametrize("lanes", [joins.NUM_SALT_BUCKETS, 1])
def test_salted_join_matches_plain_join_for_any_bucket_count(skewed, lanes):
    df = skewed.spark.range(4000).selectExpr(
        "id", "array(7, -1, NULL, id)[int(id % 4)] AS key"
    )
    lookup = skewed.spark.range(2000).selectExpr(
        "nullif(id div 2, 0) AS key", "id AS partner"
    )
    assert_same_rows(
        joins.salted_join(df, lookup, ["key"], lanes).drop(joins.SALT_COLUMN),
        df.join(lookup, "key"),
    )


@pytest.mark.parametrize(
    ("lanes", "fits"), [(joins.NUM_SALT_BUCKETS, False), (1, True)]
)
def test_salted_join_broadcasts_only_if_replicated_lookup_fits_threshold(
    spark, capsys, lanes, fits
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "40k")
    joined = joins.salted_join(session.range(10**6), session.range(1000), ["id"], lanes)
    assert ("BroadcastExchange" in capture_plan(joined, capsys)) == fits


@pytest.mark.parametrize(
    ("plan", "scans"),
    [(combined_view, 1), (features_weekly, 1), (regional_means_attach, 2)],
)
def test_join_is_lazy_and_avoids_extra_panel_scans(skewed, capsys, plan, scans):
    sc = skewed.spark.sparkContext
    job_group = f"building {plan.__name__}"
    sc.setJobGroup(job_group, job_group)
    df = plan(skewed.spark, skewed.folder)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(job_group) == []
    assert (
        len(
            re.findall(
                r"FileScan parquet \S*\[date", capture_plan(df, capsys, "simple")
            )
        )
        == scans
    )


def test_view_filter_is_pushed_down_to_panel_scan(skewed, capsys):
    plan = capture_plan(
        combined_view(skewed.spark, skewed.folder).filter("week_start >= '2024-01-07'"),
        capsys,
    )
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(date", plan)


def test_oversized_region_with_fractional_controls_is_distributed_across_tasks(
    skewed, table, tmp_path
):
    states = [f"S{i}" for i in range(2000)]
    searches = [made_up.searched("S0", week) for week in range(1, 6)]
    searches += [
        made_up.searched(state, 6, doordash=i / 7, flu=i % 9.0)
        for i, state in enumerate(states)
    ]
    rates = [made_up.make_rate_row(2, week, 1.0) for week in range(1, 7)]
    tables = {
        "region_map": made_up.region_map({2: states}),
        "surveillance_history": rates,
        "search_history": searches,
    }
    data_dir = made_up.write_tables(tmp_path / "data", tables)
    table.replace(features_row_offset(skewed.spark, data_dir))
    assert_same_rows(table.read(), run_sql(features_sql.FEATURES_ROW_OFFSET, data_dir))
    assert largest_file_share(table) < 0.35
