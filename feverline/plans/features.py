"""Plans that join surveillance and search data and build the feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feverline.jobs.catalog import VIEW_NAME, create_combined_view
from feverline.jobs.features import build_features, update_features
from feverline.operators import combine, panel, surveillance
from feverline.operators.features import build_row_offset_features
from feverline.operators.responses import validate_responses, unnest_responses
from feverline.plans.common import Outputs, features, load_histories, means
from feverline.reports import quality
from feverline.session import checkpoint_to_shared_folder
from feverline.sources.catalog import Namespace
from feverline.sources.inputs import Inputs
from feverline.sources.keyed import KeyedTable


def combined_view(
    spark: SparkSession,
    data_dir: str,
    view_name: str = VIEW_NAME,
    namespace: str | None = None,
) -> DataFrame:
    """Create and read the view that joins each state's weekly searches to its region's illness rate."""
    catalog_namespace = Namespace.of_folder(spark, data_dir, namespace)
    Inputs(spark, data_dir).register_histories(catalog_namespace)
    return spark.table(create_combined_view(catalog_namespace, view_name))


def combined_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the history rows dropped by the combined view's joins, by season and reason."""
    return quality.count_join_losses(*load_histories(spark, data_dir))


def regional_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average search interest and the illness rate per region and week."""
    return means(spark, data_dir)


def regional_means_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the regional means to each state's weekly searches."""
    return combine.combine_with_means(*load_histories(spark, data_dir))


def features_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table: regional means, the season, and search interest lagged by exactly one to four weeks."""
    return features(spark, data_dir)


def features_row_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table variant with multiple rows per week and lags defined by row offset."""
    return build_row_offset_features(*load_histories(spark, data_dir))


def lag_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count row-offset lags that leak same-week data or otherwise come from the wrong week."""
    return quality.audit_lag_leakage(*load_histories(spark, data_dir))


def features_incremental_update(
    spark: SparkSession, data_dir: str, destination: str | None = None
) -> DataFrame:
    """Update the feature table from the landed responses and the latest extract, and return the changed rows.

    Also applies changes that other jobs made to the history tables. If the feature table does not exist, it is
    first built from those tables.
    """
    inputs = Inputs(spark, data_dir)
    existing_rates, region_map, existing_panel = load_histories(spark, data_dir)
    table = KeyedTable(
        spark, Outputs(spark, destination).path("features"), combine.REGION_WEEK_KEY
    )
    if not table.exists():
        build_features(table, existing_rates, region_map, existing_panel)

    records = surveillance.decode_records(
        unnest_responses(validate_responses(inputs.surveillance_responses))
    )
    merged_rates = checkpoint_to_shared_folder(
        surveillance.merge_surveillance(
            existing_rates, surveillance.get_latest_records(records, region_map)
        )
    )
    new_panel_rows = checkpoint_to_shared_folder(
        panel.filter_new_weeks(
            existing_panel, panel.build_panel(inputs.search_series, region_map)
        )
    )
    return update_features(
        table,
        merged_rates,
        region_map,
        panel.union_panels([existing_panel, new_panel_rows]),
    )
