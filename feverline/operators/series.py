"""Transforms for long-format search series. An extract is one run of fetches, identified by its ``as_of`` date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.operators.regions import filter_mapped_states, get_region_state_pairs
from feverline.study import EXTRACT_MONTHS, KEYWORDS, keyword_column

POINT_KEY = ["as_of", "state", "keyword", "date"]
EXTRACT_WEEK_KEY = ["as_of", "state", "date"]


def list_extract_dates(series: DataFrame) -> list[date]:
    """Return all extract dates in ascending order. There is at most one per day, so they are safe to collect."""
    return sorted(row.as_of for row in series.select("as_of").distinct().collect())


def get_latest_extract_date(series: DataFrame) -> date | None:
    """Return the latest ``as_of``, or None if there are no extracts."""
    return series.agg(F.max("as_of")).first()[0]


def select_extract(series: DataFrame, as_of: date | None = None) -> DataFrame:
    """Filter to one extract, by default the latest. The date is a literal, so the filter is pushed down to the scan."""
    return series.filter(
        F.col("as_of") == F.lit(as_of or get_latest_extract_date(series))
    )


def filter_in_scope(
    series: DataFrame, keywords: Sequence[str] = KEYWORDS, months: int = EXTRACT_MONTHS
) -> DataFrame:
    """Filter to tracked keywords within each extract's date range. Keeps partial weeks but drops ``is_partial``."""
    in_window = (
        F.col("date")
        .cast("date")
        .between(F.add_months("as_of", -months), F.col("as_of"))
    )
    return series.filter(F.col("keyword").isin(*keywords) & in_window).drop(
        "is_partial"
    )


def deduplicate_fetches(series: DataFrame) -> DataFrame:
    """Keep the latest fetch for each extract, state, keyword and date, even if its value is null."""
    return series.groupBy(POINT_KEY).agg(
        F.max("fetch_id").alias("fetch_id"),
        F.max_by("value", "fetch_id").alias("value"),
    )


def pivot_latest_fetches(
    series: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Pivot to one row per extract, state and date, with the ``fetch_id`` and ``value`` of each keyword's latest fetch.

    Deduplication and pivoting share one aggregation, so a state's repeated fetches and all its keywords are
    partially aggregated to one row per week before the shuffle.
    """

    def aggregate_latest_fetch(keyword_index: int, keyword: str) -> Column:
        fetch_id = F.when(F.col("slot") == keyword_index, F.col("fetch_id"))
        fields = F.max(fetch_id).alias("fetch_id"), F.max_by("value", fetch_id).alias(
            "value"
        )
        return F.struct(*fields).alias(keyword_column(keyword))

    indexed = series.withColumn(
        "slot", F.array_position(F.lit(list(keywords)), F.col("keyword"))
    )
    return indexed.groupBy(EXTRACT_WEEK_KEY).agg(
        *(aggregate_latest_fetch(*entry) for entry in enumerate(keywords, 1))
    )


def unpivot_keywords(
    df: DataFrame, keys: Sequence[str], keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Unpivot to one row per input row and ``keyword``, expanding the fields of that keyword's struct column."""
    structs = (
        F.struct(F.lit(keyword).alias("keyword"), f"{keyword_column(keyword)}.*")
        for keyword in keywords
    )
    return df.select(*keys, F.inline(F.array(*structs)))


def clean_series(
    series: DataFrame, region_map: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return all extracts in long format for tracked keywords and mapped states, deduplicated by ``POINT_KEY``."""
    pivoted = filter_mapped_states(
        pivot_latest_fetches(filter_in_scope(series, keywords), keywords), region_map
    )
    return (
        unpivot_keywords(pivoted, EXTRACT_WEEK_KEY, keywords)
        .dropna(subset="fetch_id")
        .select(*POINT_KEY, "value")
    )


def find_missing_series(
    series: DataFrame, region_map: DataFrame, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Return expected series that have no value in the latest extract, with the last extract date that had one."""
    states = get_region_state_pairs(region_map).select("state").distinct()
    expected = states.withColumn("keyword", F.explode(F.lit(list(keywords))))
    delivered = (
        series.filter(F.col("keyword").isin(*keywords) & F.col("value").isNotNull())
        .groupBy("state", "keyword")
        .agg(F.max("as_of").alias("last_delivered"))
    )
    last_delivered = F.col("last_delivered")
    is_missing = last_delivered.isNull() | (
        last_delivered < F.lit(get_latest_extract_date(series))
    )
    return expected.join(delivered, ["state", "keyword"], "left").filter(is_missing)
