"""End-to-end weekly pipeline, from landed responses and extracts to published predictions."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.functions.stats import error_metrics
from feverline.jobs.backtest import publish_backtest
from feverline.jobs.catalog import VIEW_TABLES, create_combined_view
from feverline.jobs.search import update_panel
from feverline.jobs.surveillance import Quarantine, refresh_surveillance
from feverline.models.backtest import MODEL_KEY
from feverline.sources.catalog import Namespace
from feverline.sources.folders import Folder
from feverline.sources.store import StoredTable

log = logging.getLogger(__name__)

RowCounts = dict[str, int]


@dataclass(frozen=True)
class Destinations:
    """Output paths for the pipeline's tables and stage completion markers."""

    surveillance: str
    quarantine: str
    search_panel: str
    regions: str
    predictions: str
    coefficients: str
    models: str
    progress: str

    @classmethod
    def under(cls, base_path: str) -> Destinations:
        """Build destinations with one subdirectory of ``base_path`` per field."""
        return cls(*(f"{base_path}/{field.name}" for field in fields(cls)))


def run_weekly_cycle(
    responses: DataFrame,
    series: DataFrame,
    region_map: DataFrame,
    destinations: Destinations,
    run_id: str | None = None,
    namespace: str | None = None,
) -> RowCounts:
    """Refresh surveillance, update the panel, publish the backtest and create the view; return row counts by table.

    Every stage is idempotent. A retry with the same ``run_id``, such as the run date, also skips stages that have
    already completed. The view and its tables are registered in the catalog under ``namespace``.
    """
    spark = responses.sparkSession
    table_names = ["surveillance", "search_panel", "predictions", "coefficients"]
    tables = {
        name: StoredTable(spark, getattr(destinations, name)) for name in table_names
    }
    surveillance, panel, predictions, coefficients = tables.values()

    def load_surveillance() -> RowCounts:
        quarantine = Quarantine(spark, destinations.quarantine)
        return {
            "surveillance": refresh_surveillance(
                responses, region_map, surveillance, quarantine
            )
        }

    def load_searches() -> RowCounts:
        return {"search_panel": update_panel(series, region_map, panel)}

    def publish() -> RowCounts:
        published = publish_backtest(
            surveillance.read(), region_map, panel.read(), predictions, coefficients
        )
        StoredTable(spark, destinations.models).replace(published.models)
        return {
            "predictions": published.prediction_rows,
            "coefficients": published.coefficient_rows,
        }

    counts: RowCounts = {}
    for stage in (load_surveillance, load_searches, publish):
        counts |= (
            stage()
            if run_id is None
            else _run_stage_once(stage, Folder(spark, destinations.progress) / run_id)
        )

    # Register on every attempt, since the catalog may not outlive the Spark application.
    regions = StoredTable(spark, destinations.regions)
    catalog = Namespace.of_folder(spark, panel.path, namespace)
    regions.replace(region_map)
    for name, table in zip(VIEW_TABLES, (surveillance, regions, panel)):
        catalog.register(name, table)
    log.info("The combined view is %s", create_combined_view(catalog))
    return {
        name: counts[name] if name in counts else table.report_rows()
        for name, table in tables.items()
    }


def build_cycle_report(spark: SparkSession, destinations: Destinations) -> DataFrame:
    """Return one row per published model with its train and test row counts, latest week and error metrics."""
    predictions_by_model = (
        StoredTable(spark, destinations.predictions).read().groupBy(MODEL_KEY)
    )
    metrics = predictions_by_model.agg(
        *error_metrics(), F.max("week_start").alias("last_week")
    )
    return metrics.join(
        StoredTable(spark, destinations.models).read(), MODEL_KEY
    ).select(
        *MODEL_KEY,
        "train_rows",
        F.col("n").alias("test_rows"),
        "last_week",
        "rmse",
        "mae",
        "r2_model",
    )


def _run_stage_once(stage: Callable[[], RowCounts], marker_folder: Folder) -> RowCounts:
    if stage.__name__ in marker_folder:
        log.info(
            "Skipping %s, which %s records as finished",
            stage.__name__,
            marker_folder.path,
        )
        return {}
    counts = stage()
    marker_folder.create_text(stage.__name__, f"{counts}\n")
    return counts
