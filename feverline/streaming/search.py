"""Streaming jobs for fetched search series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null
from feverline.functions.weeks import week_number
from feverline.operators import panel
from feverline.operators.combine import REGION_WEEK_KEY
from feverline.operators.regions import filter_mapped_states, get_region_state_pairs
from feverline.operators.series import (
    filter_in_scope,
    deduplicate_fetches,
    pivot_latest_fetches,
    unpivot_keywords,
)
from feverline.session import cached
from feverline.sources.keyed import KeyedTable
from feverline.sources.store import StoredTable
from feverline.streaming.runner import run_available_batches
from feverline.study import SYMPTOM_KEYWORDS, keyword_column

_EXTRACT_PART_PREFIX = "extract-"
_EXTRACT_STATE_KEYS = ["as_of", "state"]
_FETCH_BLOCK_KEYS = [*_EXTRACT_STATE_KEYS, "keyword", "fetch_id", "block"]
_WEEK_BITMAP_COLUMNS = ["points", "null_points", "partial_points"]


def append_new_weeks(
    series: DataFrame, region_map: DataFrame, table: StoredTable, folder: str
) -> DataFrame:
    """Append new weeks to the stored panel as if the weekly update ran once per extract, and return the panel.

    An extract may span micro-batches or arrive out of order. Each extract's weeks are therefore stored in a separate
    part, and a batch recomputes all parts from its oldest extract onward; for in-order data, that is only its own
    part. Weeks up to the high-water mark of data written by other jobs are never modified.
    """
    points = StoredTable(region_map.sparkSession, f"{folder}/points")
    history = table.read(
        name for name in table.parts() if not name.startswith(_EXTRACT_PART_PREFIX)
    )
    is_new = panel.is_after(panel.get_high_water_mark(history))
    part_name = F.concat(F.lit(_EXTRACT_PART_PREFIX), F.col("as_of").cast("string"))

    def process_batch(batch: DataFrame, _: str) -> None:
        with cached(
            filter_mapped_states(deduplicate_fetches(batch), region_map)
        ) as incoming:
            max_dates = _collect_extract_max_dates(incoming)
            if not max_dates:
                return
            min_as_of = min(max_dates).as_of
            max_dates += (
                _collect_extract_max_dates(points.read()) if points.exists() else []
            )
            stale_parts = _list_parts_since(points, min_as_of)
            candidates = (
                deduplicate_fetches(incoming.unionByName(points.read(stale_parts)))
                if stale_parts
                else incoming
            )
            points.replace_parts(
                candidates.filter(_exceeds_high_water_mark(max_dates, min_as_of)),
                part_name,
                retire=stale_parts,
            )
        weeks = panel.build_extract_panels(
            points.read(_list_parts_since(points, min_as_of)), region_map
        ).filter(is_new)
        if stale_panel_parts := _list_parts_since(table, min_as_of):
            weeks = weeks.unionByName(
                table.read(stale_panel_parts).filter(~is_new), allowMissingColumns=True
            )
        table.replace_parts(weeks, part_name, retire=stale_panel_parts)

    return run_available_batches(
        filter_in_scope(series).filter(is_new), folder, process_batch, table
    ).drop("action")


def keep_regional_interest(
    series: DataFrame,
    region_map: DataFrame,
    folder: str,
    keywords: Sequence[str] = SYMPTOM_KEYWORDS,
) -> DataFrame:
    """Incrementally update and return the mean of the states' latest values per region, week and keyword.

    Each state's latest values are stored with their source extract and fetch, so that a late-arriving fetch cannot
    overwrite a newer one.
    """
    spark = region_map.sparkSession
    columns = [keyword_column(keyword) for keyword in keywords]
    table = KeyedTable(spark, f"{folder}/interest", [*REGION_WEEK_KEY, "keyword"])
    values_table = KeyedTable(spark, f"{folder}/values", [*REGION_WEEK_KEY, "state"])
    versioned_values = [
        F.when(F.col(name)["value"].isNotNull(), F.struct("as_of", f"{name}.*")).alias(
            name
        )
        for name in columns
    ]
    means = [
        F.struct(
            F.count(f"{name}.value").alias("states"),
            F.avg(f"{name}.value").alias("interest"),
        ).alias(name)
        for name in columns
    ]

    def get_latest_values(rows: DataFrame) -> DataFrame:
        return rows.groupBy(values_table.key).agg(
            *(F.max(name).alias(name) for name in columns)
        )

    def process_batch(batch: DataFrame, _: str) -> None:
        fetched = pivot_latest_fetches(batch, keywords).join(
            get_region_state_pairs(region_map), "state"
        )
        latest = values_table.merge(
            panel.with_week_start(fetched).select(*values_table.key, *versioned_values),
            get_latest_values,
        )
        interest = unpivot_keywords(
            latest.groupBy(REGION_WEEK_KEY).agg(*means), REGION_WEEK_KEY, keywords
        )
        table.upsert(interest.filter(F.col("states") > 0))

    valid_points = series.filter(
        F.col("keyword").isin(*keywords) & nan_to_null("value").isNotNull()
    )
    return run_available_batches(
        valid_points.drop("is_partial"), folder, process_batch, table
    )


def monitor_extracts(series: DataFrame, folder: str) -> DataFrame:
    """Incrementally update and return ingestion counts per extract and state.

    Each fetch's weeks are tracked in 64-bit bitmaps, so a row delivered more than once is counted only once.
    """
    table = KeyedTable(
        series.sparkSession, f"{folder}/progress", _EXTRACT_STATE_KEYS, F.col("as_of")
    )
    fetches_table = KeyedTable(
        series.sparkSession, f"{folder}/fetches", _FETCH_BLOCK_KEYS, F.col("as_of")
    )

    def process_batch(batch: DataFrame, _: str) -> None:
        bitmaps = fetches_table.merge(batch, _merge_week_bitmaps)
        progress = bitmaps.groupBy(_EXTRACT_STATE_KEYS).agg(
            F.count_distinct("fetch_id").alias("fetches"),
            F.count_distinct("keyword").alias("keywords"),
            *(F.sum(F.bit_count(name)).alias(name) for name in _WEEK_BITMAP_COLUMNS),
            F.max("date").alias("last_date"),
        )
        table.upsert(progress)

    return run_available_batches(_to_week_bitmaps(series), folder, process_batch, table)


def _list_parts_since(table: StoredTable, min_as_of: date) -> list[str]:
    """Return the part names of the extracts dated ``min_as_of`` or later."""
    return [
        name
        for name in table.parts()
        if name.startswith(_EXTRACT_PART_PREFIX)
        and name >= f"{_EXTRACT_PART_PREFIX}{min_as_of}"
    ]


def _collect_extract_max_dates(points: DataFrame) -> list[Row]:
    """Collect the ``last_date`` of each extract. There is at most one extract per day, so the result is small."""
    return points.groupBy("as_of").agg(F.max("date").alias("last_date")).collect()


def _exceeds_high_water_mark(max_dates: Sequence[Row], min_as_of: date) -> Column:
    """Build a predicate for points dated after the high-water mark of all older extracts.

    High-water marks never decrease, so an excluded point cannot qualify later.
    """
    predicate = F.lit(False)
    for as_of in sorted(
        {extract.as_of for extract in max_dates if extract.as_of >= min_as_of}
    ):
        high_water_mark = max(
            (extract.last_date for extract in max_dates if extract.as_of < as_of),
            default=None,
        )
        predicate |= (F.col("as_of") == as_of) & panel.is_after(high_water_mark)
    return predicate


def _to_week_bitmaps(series: DataFrame) -> DataFrame:
    weeks = series.withColumn("week", week_number("date"))
    week_bit = F.expr("shiftleft(1L, pmod(week, 64))")
    return weeks.withColumns(
        {
            "block": F.shiftright("week", 6),
            "points": week_bit,
            "null_points": F.when(F.col("value").isNull(), week_bit).otherwise(0),
            "partial_points": F.when(F.col("is_partial"), week_bit).otherwise(0),
        }
    ).drop("week", "value", "is_partial")


def _merge_week_bitmaps(rows: DataFrame) -> DataFrame:
    blocks = rows.groupBy(_FETCH_BLOCK_KEYS)
    return blocks.agg(
        *(F.bit_or(name).alias(name) for name in _WEEK_BITMAP_COLUMNS),
        F.max("date").alias("date"),
    )
