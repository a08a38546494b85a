"""Incrementally materialize the combined view from the surveillance and search streams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.operators.combine import (
    REGION_WEEK_KEY,
    VIEW_KEYWORDS,
    join_searches_to_regions,
    select_weekly_rates,
    join_rates,
)
from feverline.operators.joins import SALT_COLUMN
from feverline.operators.panel import with_week_start
from feverline.session import cached
from feverline.sources.keyed import PeriodTable
from feverline.streaming.runner import run_available_batches


def stream_combined_table(
    surveillance_df: DataFrame,
    region_map_df: DataFrame,
    panel_df: DataFrame,
    output_dir: str,
) -> DataFrame:
    """Incrementally join rates to search rows, appending each match once both sides arrive, and return the full table.

    Either side can arrive years late, so a stream-stream join would keep both tables entirely in executor state and
    could not split a hot key. Instead, both sides are stored in Parquet and each batch reads only the affected seasons.
    """
    spark = region_map_df.sparkSession
    combined_table, rates_table, searches_table = (
        PeriodTable(spark, f"{output_dir}/{name}")
        for name in ("combined", "rates", "searches")
    )

    def join_batch(batch_df: DataFrame, batch_id: str) -> None:
        with cached(batch_df):
            new_rates_df = select_weekly_rates(batch_df.filter(F.col("is_rate")))
            new_searches_df = join_searches_to_regions(
                batch_df.filter(~F.col("is_rate")), region_map_df
            )
            joined_df = join_rates(new_searches_df, new_rates_df)
            if searches_table.exists():
                old_rates_df, old_searches_df = (
                    table.read(combined_table.periods_of(batch_df))
                    for table in (rates_table, searches_table)
                )
                joined_df = join_rates(
                    new_searches_df, new_rates_df.union(old_rates_df)
                ).union(join_rates(old_searches_df, new_rates_df))
            # Commit the joined rows first, so that on replay either they are already stored or both sides are unchanged.
            for table, df in (
                (combined_table, joined_df),
                (rates_table, new_rates_df),
                (searches_table, new_searches_df.drop(SALT_COLUMN)),
            ):
                table.add_once(df, batch_id)

    rates_df = surveillance_df.select(
        *REGION_WEEK_KEY, "wili", F.lit(True).alias("is_rate")
    )
    searches_df = with_week_start(panel_df).select(
        "state", "date", "week_start", *VIEW_KEYWORDS, F.lit(False).alias("is_rate")
    )
    return run_available_batches(
        rates_df.unionByName(searches_df, allowMissingColumns=True),
        output_dir,
        join_batch,
        combined_table,
    )
