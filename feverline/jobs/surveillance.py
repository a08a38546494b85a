"""Load raw surveillance responses."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feverline.operators import surveillance
from feverline.operators.responses import (
    OK,
    get_failed_responses,
    validate_responses,
    unnest_responses,
)
from feverline.operators.surveillance import ALL_WEEKS, EpiweekRange
from feverline.session import cached
from feverline.sources.exports import JsonExport
from feverline.sources.store import StoredTable

log = logging.getLogger(__name__)


class NoUsableResponseError(RuntimeError):
    """Raised when every request failed, leaving no data to overwrite the stored table with."""


class Quarantine:
    """Quarantine tables for failed responses with their error messages, and rejected records with their reasons."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.failed_responses = StoredTable(spark, f"{path}/failed_responses")
        self.rejected_records = StoredTable(spark, f"{path}/rejected_records")


@contextmanager
def screened(
    responses: DataFrame,
    region_map: DataFrame,
    quarantine: Quarantine,
    weeks: EpiweekRange = ALL_WEEKS,
    load: str = "latest",
    require_usable: bool = False,
) -> Iterator[DataFrame]:
    """Quarantine failed responses and invalid records, and yield the latest record per region and week.

    Response bodies are parsed once, and only the flattened records are cached. The quarantined rows replace those of
    an earlier ``load`` with the same name.
    """
    with cached(unnest_responses(validate_responses(responses))) as unnested:
        records = surveillance.decode_records(unnested, weeks)
        quarantine.failed_responses.append(get_failed_responses(unnested), load)
        quarantine.rejected_records.append(
            surveillance.rejected_records(records, region_map), load
        )
        log.info(
            "Failed responses and their messages are listed in %s",
            quarantine.failed_responses.path,
        )
        if require_usable and unnested.filter(F.col("verdict") == OK).isEmpty():
            raise NoUsableResponseError(
                f"No response is usable; see {quarantine.failed_responses.path}"
            )
        yield surveillance.get_latest_records(records, region_map)


def seed_surveillance(table: StoredTable, history: DataFrame) -> None:
    """Initialise the table from ``history`` if it does not exist."""
    if not table.exists():
        table.replace(history)


def refresh_surveillance(
    responses: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    quarantine: Quarantine,
    weeks: EpiweekRange = ALL_WEEKS,
) -> int:
    """Overwrite the table with cleaned responses and return its row count. Raise without writing if none is usable."""
    with screened(
        responses, region_map, quarantine, weeks, require_usable=True
    ) as latest_records:
        table.replace(latest_records.select(surveillance.COLUMNS))
    return table.report_rows()


def upsert_surveillance(
    responses: DataFrame,
    region_map: DataFrame,
    history: DataFrame,
    table: StoredTable,
    quarantine: Quarantine,
) -> None:
    """Upsert the cleaned responses into the table, starting from ``history`` if the table does not exist.

    Each stored row has an ``action`` column that records how the latest merge affected it.
    """
    with screened(responses, region_map, quarantine) as latest_records:
        table.replace(
            surveillance.merge_surveillance(
                table.read() if table.exists() else history, latest_records
            )
        )


def export_surveillance(
    responses: DataFrame,
    region_map: DataFrame,
    export: JsonExport,
    quarantine: Quarantine,
) -> None:
    """Export the cleaned responses as JSON records without modifying the surveillance table."""
    with screened(responses, region_map, quarantine) as latest_records:
        export.write(latest_records.select(surveillance.COLUMNS))
