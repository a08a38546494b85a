"""Repair the stored tables in place, refit the models, and report the impact of the repair."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.jobs.backtest import publish_backtest
from feverline.jobs.search import recover_panel, restore_missing_weeks, upsert_panel
from feverline.jobs.surveillance import Quarantine, upsert_surveillance
from feverline.models import backtest
from feverline.models.backtest import MODEL_KEY
from feverline.operators.combine import weekly_means
from feverline.operators.features import build_weekly_features
from feverline.operators.regions import is_map_broadcastable
from feverline.sources.folders import Folder
from feverline.sources.inputs import PANEL_TABLE, RECOVERED_TABLE, SURVEILLANCE_TABLE
from feverline.sources.store import StoredTable

_PRE_REPAIR_TABLE = "predictions_before_repair"

# A span is a range of consecutive weeks, keyed by its start date and encoded as a bigint bitmask with one bit per week.
_SPAN_KEY = [*MODEL_KEY, "region", "span"]
_SPAN_WEEKS = 63


def repair_and_refit(
    store_path: str,
    responses: DataFrame,
    series: DataFrame,
    csv_files: DataFrame,
    region_map: DataFrame,
) -> dict[str, int]:
    """Merge the raw inputs into the surveillance and panel tables under ``store_path``, and republish the backtest.

    Returns each table's row count. Every step is idempotent, and the pre-repair backtest is retained until the repair
    completes, so a resumed run reports the same changes as an uninterrupted one.
    """
    spark = region_map.sparkSession

    def get_table(name: str) -> StoredTable:
        return StoredTable(spark, f"{store_path}/{name}")

    surveillance = get_table(SURVEILLANCE_TABLE)
    panel = get_table(PANEL_TABLE)
    baseline = get_table(_PRE_REPAIR_TABLE)
    completion_markers = Folder(spark, f"{store_path}/progress/repairs")
    if not baseline.exists() or str(baseline.edition()) in completion_markers:
        means = weekly_means(
            surveillance.read(),
            region_map,
            panel.read(),
            broadcast_map=is_map_broadcastable(region_map),
        )
        baseline.replace(
            _aggregate_by_span(backtest.predictions(build_weekly_features(means)))
        )

    quarantine = Quarantine(spark, f"{store_path}/quarantine")
    recovered = get_table(RECOVERED_TABLE)
    upsert_surveillance(
        responses, region_map, surveillance.read(), surveillance, quarantine
    )
    recover_panel(csv_files, recovered, get_table("quarantine/search_lines"))
    restore_missing_weeks(recovered.read(), panel)
    upsert_panel(series, region_map, panel.read(), panel)

    outputs = get_table("predictions"), get_table("coefficients")
    published = publish_backtest(
        surveillance.read(), region_map, panel.read(), *outputs
    )
    row_counts = {
        SURVEILLANCE_TABLE: surveillance.report_rows(),
        PANEL_TABLE: panel.report_rows(),
    }
    row_counts |= {
        "predictions": published.prediction_rows,
        "coefficients": published.coefficient_rows,
    }
    completion_markers.create_text(str(baseline.edition()), f"{row_counts}\n")
    return row_counts


def build_repair_report(spark: SparkSession, store_path: str) -> DataFrame:
    """Report, per model, how many predictions the latest repair added and removed, and the RMSE before and after."""

    def read_spans(table_name: str, prefix: str) -> DataFrame:
        stored = StoredTable(spark, f"{store_path}/{table_name}").read()
        spans = stored if "span" in stored.columns else _aggregate_by_span(stored)
        return spans.withColumnsRenamed(
            {"weeks": prefix, "sq_error": f"{prefix}_error", "rows": f"{prefix}_rows"}
        )

    joined = read_spans(_PRE_REPAIR_TABLE, "old").join(
        read_spans("predictions", "new"), _SPAN_KEY, "full"
    )
    joined = joined.fillna(0, ["old", "new", "old_rows", "new_rows"])
    return joined.groupBy(MODEL_KEY).agg(
        F.sum("old_rows").alias("old_rows"),
        F.sum("new_rows").alias("new_rows"),
        F.sum(F.expr("bit_count(new & ~old)")).alias("gained_rows"),
        F.sum(F.expr("bit_count(old & ~new)")).alias("lost_rows"),
        F.sqrt(F.try_divide(F.sum("old_error"), F.sum("old_rows"))).alias("old_rmse"),
        F.sqrt(F.try_divide(F.sum("new_error"), F.sum("new_rows"))).alias("new_rmse"),
    )


def _aggregate_by_span(predictions: DataFrame) -> DataFrame:
    """Aggregate predictions by model, region and span into a ``weeks`` bitmask, ``rows`` count and ``sq_error`` sum."""
    indexed = predictions.withColumn(
        "bit", F.expr(f"int(pmod(unix_date(week_start), {7 * _SPAN_WEEKS}) div 7)")
    )
    grouped = indexed.withColumn(
        "span", F.date_sub("week_start", 7 * F.col("bit"))
    ).groupBy(_SPAN_KEY)
    return grouped.agg(
        F.expr("bit_or(shiftleft(1L, bit))").alias("weeks"),
        F.count("sq_error").alias("rows"),
        F.sum("sq_error").alias("sq_error"),
    )
