"""Score streaming weekly search data with a persisted model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.models.fitting import linear_score
from feverline.models.forecast import service_model
from feverline.operators.combine import (
    REGION_WEEK_KEY,
    mean_from_totals,
    join_searches_to_regions,
    sum_and_count_aggs,
)
from feverline.operators.features import shift_forward_one_week, build_lags_from_shifted
from feverline.session import cached
from feverline.sources.keyed import KeyedTable, PeriodTable
from feverline.sources.store import StoredTable
from feverline.streaming.runner import run_available_batches
from feverline.study import DEFAULT_STUDY, Study


def ensure_model(
    features_df: DataFrame, model_table: StoredTable, study: Study = DEFAULT_STUDY
) -> None:
    """Fit and persist a model if none exists. Restarts reuse it to keep old and new forecasts consistent."""
    if not model_table.exists() or model_table.read().isEmpty():
        model_table.replace(service_model(features_df, study))


def stream_forecasts(
    panel_df: DataFrame,
    region_map_df: DataFrame,
    model_table: StoredTable,
    output_dir: str,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Upsert a forecast for every week with search data for its preceding weeks, and return all forecasts.

    Each batch updates running sums and counts per region and week, so a late-arriving row corrects the forecasts
    that depend on it. If there is no fitted model, the stream is not consumed.
    """
    spark = region_map_df.sparkSession
    model = model_table.read().first()
    if model is None:
        return spark.createDataFrame(
            [], "region bigint, week_start date, predicted double"
        )
    if model.features != study.features:
        raise ValueError(
            f"The model in {model_table.path} was fitted on other features: {model.features}"
        )
    forecasts_table = KeyedTable(spark, f"{output_dir}/forecasts", REGION_WEEK_KEY)
    totals_table = PeriodTable(spark, f"{output_dir}/totals")

    def sum_by_region_week(df: DataFrame) -> DataFrame:
        return df.groupBy(REGION_WEEK_KEY).agg(
            *(F.sum(name).alias(name) for name in df.drop(*REGION_WEEK_KEY).columns)
        )

    def update_forecasts(batch_df: DataFrame, batch_id: str) -> None:
        batch_totals_df = (
            join_searches_to_regions(batch_df, region_map_df, study.terms)
            .groupBy(REGION_WEEK_KEY)
            .agg(*sum_and_count_aggs(study.terms))
        )
        # A forecast that uses a changed week needs the rest of its lag window too, which may cross a season boundary.
        offsets_df = batch_totals_df.withColumn(
            "step", F.explode(F.lit(list(range(1 - study.max_lag, study.max_lag))))
        )
        required_weeks_df = offsets_df.select(
            "region", F.date_add("week_start", 7 * F.col("step")).alias("week_start")
        ).distinct()
        with cached(required_weeks_df):
            totals_table.add_once(batch_totals_df, batch_id, sum_by_region_week)
            grouped_totals = (
                totals_table.read(totals_table.periods_of(required_weeks_df))
                .join(required_weeks_df, REGION_WEEK_KEY, "left_semi")
                .groupBy(REGION_WEEK_KEY)
            )
            means_df = grouped_totals.agg(
                *(mean_from_totals(term).alias(term) for term in study.terms)
            )
            features_df = build_lags_from_shifted(
                shift_forward_one_week(means_df), ["region"], study
            )
            scoring_df = features_df.withColumns(
                {"intercept": F.lit(model.intercept), "slopes": F.lit(model.slopes)}
            )
            forecasts_table.upsert(
                scoring_df.select(
                    *REGION_WEEK_KEY, linear_score(study.features).alias("predicted")
                )
            )

    return run_available_batches(
        panel_df.select("state", "date", *study.terms),
        output_dir,
        update_forecasts,
        forecasts_table,
    )
