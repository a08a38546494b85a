"""Load search extracts into the long-format table, update and repair the panel, and write the CSV exports."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feverline.functions.columns import (
    count_across_columns,
    sum_across_columns,
    checksum_agg,
)
from feverline.operators import panel, state_files
from feverline.operators.series import clean_series, list_extract_dates, select_extract
from feverline.session import cached
from feverline.sources.exports import SortedCsvExport, StateCsvExport
from feverline.sources.store import StoredTable
from feverline.study import KEYWORD_COLUMNS, KEYWORDS

log = logging.getLogger(__name__)

EXPORT_ORDER = ["date", "region", "state"]


def ingest_series(
    series: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    keywords: Sequence[str] = KEYWORDS,
) -> None:
    """Write the cleaned long-format rows of each extract in ``series``, replacing any earlier load of that extract."""
    reloaded_dates = (
        [day.isoformat() for day in list_extract_dates(series)]
        if table.exists()
        else []
    )
    table.replace_parts(
        clean_series(series, region_map, keywords),
        F.col("as_of"),
        retire=reloaded_dates,
    )


def seed_panel(table: StoredTable, history: DataFrame) -> None:
    """Initialise the panel from ``history`` if it does not exist. Seeded rows have a null ``as_of``."""
    if not table.exists():
        table.replace(
            panel.union_panels([history]).withColumn("as_of", F.lit(None).cast("date"))
        )


def rebuild_panel(
    series: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    keywords: Sequence[str] = KEYWORDS,
    as_of: date | None = None,
) -> int:
    """Rebuild the stored panel from one extract (the latest by default) and return its row count."""
    table.replace(
        panel.build_extract_panels(select_extract(series, as_of), region_map, keywords)
    )
    return table.report_rows()


def update_panel(
    series: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    keywords: Sequence[str] = KEYWORDS,
    as_of: date | None = None,
) -> int:
    """Append an extract's weeks after the stored panel's high-water mark, and return the panel's row count.

    A missing or empty panel is built in full. An unreadable one raises an error, because a rebuild would lose the
    weeks that are no longer covered by any extract.
    """
    high_water_mark = (
        panel.get_high_water_mark(table.read()) if table.exists() else None
    )
    if high_water_mark is None:
        return rebuild_panel(series, region_map, table, keywords, as_of)
    if as_of is None or as_of > high_water_mark.date():
        table.append(
            panel.build_extract_panels(
                select_extract(series, as_of), region_map, keywords
            ).filter(panel.is_after(high_water_mark))
        )
    return table.report_rows()


def catch_up_panel(
    series: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    keywords: Sequence[str] = KEYWORDS,
) -> dict[date, int]:
    """Run the update once per extract, oldest first, and return the panel's row count after each."""
    return {
        as_of: update_panel(series, region_map, table, keywords, as_of)
        for as_of in list_extract_dates(series)
    }


def backfill_panel(
    series: DataFrame, region_map: DataFrame, table: StoredTable
) -> DataFrame:
    """Append and return the rows of the latest extract that the incremental update skipped."""
    incoming = panel.build_extract_panels(select_extract(series), region_map)
    return table.append(panel.find_backfill_weeks(table.read(), incoming))


def upsert_panel(
    series: DataFrame, region_map: DataFrame, history: DataFrame, table: StoredTable
) -> None:
    """Upsert the latest extract into the panel by state and week, starting from ``history`` if no panel exists.

    Each stored row has an ``action`` column that records how the latest merge affected it.
    """
    incoming = panel.build_extract_panels(select_extract(series), region_map)
    table.replace(
        panel.merge_panel(table.read() if table.exists() else history, incoming)
    )


def recover_panel(
    csv_files: DataFrame, table: StoredTable, quarantine: StoredTable
) -> None:
    """Store the valid lines of per-state CSV files as a panel, and write the invalid ones to ``quarantine``."""
    with cached(state_files.parse_lines(csv_files)) as lines:
        quarantine.replace(state_files.get_invalid_lines(lines))
        table.replace(state_files.get_valid_rows(lines))


def restore_missing_weeks(recovered: DataFrame, table: StoredTable) -> None:
    """Append the recovered rows whose (state, week) key is missing from the stored panel."""
    table.append(panel.exclude_stored_weeks(table.read(), recovered))


def export_states(
    series: DataFrame, region_map: DataFrame, export: StateCsvExport
) -> None:
    """Overwrite the export of each state in ``series`` with the full window from that state's latest extract."""
    export.write(panel.get_latest_state_windows(series, region_map))


def export_sorted_panel(
    history: DataFrame,
    series: DataFrame,
    region_map: DataFrame,
    export: SortedCsvExport,
) -> bool:
    """Export the updated panel sorted by date and region. If there are no new weeks, write nothing and return False."""
    with cached(
        panel.filter_new_weeks(history, panel.build_panel(series, region_map))
    ) as new_rows:
        if new_rows.isEmpty():
            log.info("No new weeks, so %s stays as it is", export.files.path)
            return False
        export.write(panel.union_panels([history, new_rows]), EXPORT_ORDER)
    return True


def sync_sorted_export(table: StoredTable, export: SortedCsvExport) -> None:
    """Export the stored panel if its checksum has changed. The first export requires rows loaded from an extract."""
    stored = table.read()
    export_rows = stored.drop("as_of", "action")
    extract_count_expr = F.count("as_of") if "as_of" in stored.columns else F.lit(0)
    checksum, extract_row_count = stored.agg(
        checksum_agg(*export_rows.columns), extract_count_expr
    ).first()
    if (extract_row_count or export.files.exists()) and export.files.note() != checksum:
        export.write(export_rows, EXPORT_ORDER, checksum)


def update_and_export_panel(
    series: DataFrame,
    region_map: DataFrame,
    table: StoredTable,
    state_export: StateCsvExport,
    sorted_export: SortedCsvExport,
    as_of: date | None = None,
) -> int:
    """Update the panel with one extract, refresh both exports, and return the panel's row count.

    The extract is pivoted only once. Each step checks the stored data, so an interrupted run is safe to retry.
    """
    with cached(
        panel.build_extract_panels(select_extract(series, as_of), region_map)
    ) as incoming:
        if table.exists() and (
            high_water_mark := panel.get_high_water_mark(table.read())
        ):
            table.append(incoming.filter(panel.is_after(high_water_mark)))
        else:
            table.replace(incoming)
        state_export.write(incoming.drop("as_of"))
    sync_sorted_export(table, sorted_export)
    return table.report_rows()


def build_output_report(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, date range and control totals for each named panel ``output`` and state."""
    combined = panel.union_panels(
        df.withColumn("output", F.lit(name)) for name, df in outputs.items()
    )
    return combined.groupBy("output", "state").agg(
        F.count("*").alias("n"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count_across_columns(KEYWORD_COLUMNS).alias("value_count"),
        sum_across_columns(KEYWORD_COLUMNS).alias("value_sum"),
    )
