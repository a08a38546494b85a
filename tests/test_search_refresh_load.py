"""The end-to-end search refresh must not require one task per state."""

from feverline.plans import search, search_sql
from tests import made_up
from tests.compare import assert_same_rows, run_sql
from tests.load import stage_sizes


def test_store_and_export_uses_fewer_tasks_than_states(spark, tmp_path):
    states = [f"S{i}" for i in range(40 * spark.sparkContext.defaultParallelism)]
    tables = {
        "region_map": made_up.region_map({2: states}),
        "search_history": [made_up.searched(state, 1) for state in states],
        "search_series": [
            made_up.make_search_point(state, "flu", 2, 5.0, fetch_id)
            for fetch_id, state in enumerate(states)
        ],
    }
    data_dir = made_up.write_tables(tmp_path, tables)
    session = spark.newSession()
    session.conf.set(
        "spark.sql.sources.parallelPartitionDiscovery.parallelism", "10000"
    )
    with stage_sizes(session) as task_counts:
        report = search.search_store_and_export(session, data_dir).toArrow()
    assert max(task_counts) <= len(states) / 2
    assert_same_rows(report, run_sql(search_sql.SEARCH_STORE_AND_EXPORT, data_dir))
