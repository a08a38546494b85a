"""Build the clean surveillance table, with one row per region and week, from validated responses."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import nan_to_null_exprs
from feverline.functions.parsing import iso_date, region_id
from feverline.functions.weeks import epiweek_start
from feverline.operators.regions import filter_mapped_regions
from feverline.operators.responses import OK
from feverline.operators.selection import latest_per_key, with_columns_no_pushdown
from feverline.study import FIRST_EPIWEEK, LAST_EPIWEEK

KEY = ["region", "week_start"]
RATES = ["ili", "wili"]
MEASURES = ["num_patients", "num_ili", *RATES]
COLUMNS = ["region", "release_date", "week_start", *MEASURES]

# Deduplication order for a week's records: highest issue, then latest response, then last array position.
PRECEDENCE_COLUMNS = ["issue", "response_id", "place"]


class EpiweekRange(NamedTuple):
    """An inclusive range of epiweeks in ``YYYYWW`` format."""

    first: int = FIRST_EPIWEEK
    last: int = LAST_EPIWEEK


ALL_WEEKS = EpiweekRange()


def decode_records(unnested: DataFrame, weeks: EpiweekRange = ALL_WEEKS) -> DataFrame:
    """Decode records from valid responses, keeping those that have a region label and fall within ``weeks``.

    ``reason`` is null for valid records and otherwise holds the rejection reason.
    """
    in_scope = unnested.filter(
        (F.col("verdict") == OK) & F.col("epiweek").between(*weeks)
    )
    records = in_scope.withColumnRenamed("release_date", "release_text")
    decoded_columns = {
        "region": region_id("region"),
        "week_start": epiweek_start("epiweek"),
        "release_date": iso_date("release_text").cast("timestamp_ntz"),
    }
    has_invalid_release_date = (
        F.col("release_text").isNotNull() & F.col("release_date").isNull()
    )
    reason = F.when(F.col("week_start").isNull(), "bad_week").when(
        has_invalid_release_date, "bad_release_date"
    )
    return (
        with_columns_no_pushdown(records, decoded_columns)
        .dropna(subset="region")
        .withColumn("reason", reason)
    )


def rejected_records(records: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return invalid records for mapped regions, with their source, raw values and rejection ``reason``."""
    rejected = records.filter(F.col("reason").isNotNull()).select(
        "response_id",
        "place",
        "reason",
        "region",
        "epiweek",
        "issue",
        "release_text",
        *MEASURES,
    )
    return filter_mapped_regions(rejected.distinct(), region_map)


def get_latest_records(records: DataFrame, region_map: DataFrame) -> DataFrame:
    """Return the latest valid record for each mapped region and week, including its ``PRECEDENCE_COLUMNS``."""
    valid_records = records.filter(F.col("reason").isNull()).select(
        *COLUMNS, *PRECEDENCE_COLUMNS
    )
    return filter_mapped_regions(
        latest_per_key(valid_records, KEY, PRECEDENCE_COLUMNS), region_map
    )


def merge_surveillance(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming rows by region and week, adding an ``action``: 'inserted', 'replaced' or 'kept'.

    An incoming row replaces the entire stored row unless the stored row has a later release date. A null release date
    is treated as earlier than any other.
    """

    def pack_values(df: DataFrame, alias: str) -> DataFrame:
        return df.withColumns(nan_to_null_exprs(RATES)).select(
            *KEY, F.struct("release_date", *MEASURES).alias(alias)
        )

    old, new = F.col("old"), F.col("new")
    is_same_or_newer = old["release_date"].isNull() | (
        new["release_date"] >= old["release_date"]
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNotNull() & is_same_or_newer, "replaced")
        .otherwise("kept")
    )
    return (
        pack_values(stored, "old")
        .join(pack_values(incoming, "new"), KEY, "full")
        .select(
            *KEY,
            action.alias("action"),
            F.when(action == "kept", old).otherwise(new).alias("winner"),
        )
        .select(*KEY, "action", "winner.*")
        .select(*COLUMNS, "action")
    )
