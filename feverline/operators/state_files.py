"""Parse panel rows from per-state CSV files whose columns and column order vary by file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feverline.functions.parsing import (
    iso_date,
    matches_fully,
    plain_decimal,
    whole_number,
)
from feverline.study import KEYWORDS, keyword_column

_BAD_LINE_COLUMNS = ["file_name", "line_number", "line", "reason"]


def parse_lines(files: DataFrame, keywords: Sequence[str] = KEYWORDS) -> DataFrame:
    """Parse each non-blank data line into panel values, with a rejection ``reason`` if it is invalid.

    Columns are matched by exact name against each file's header. For duplicate names, the first occurrence is used.
    """
    column_names = ["date", *keywords, "state", "region"]
    parsers = {
        "date": lambda text: iso_date(text).cast("timestamp_ntz"),
        "state": F.col,
        "region": whole_number,
    }
    raw_columns = {
        f"{keyword_column(name)}_text": _get_field(index)
        for index, name in enumerate(column_names)
    }
    parsed_columns = {
        keyword_column(name): parsers.get(name, plain_decimal)(text)
        for name, text in zip(column_names, raw_columns)
    }

    reason = F.when(F.size("fields") != F.col("width"), "bad_field_count")
    for name in parsers:
        reason = reason.when(F.col(name).isNull(), f"bad_{name}")
    for name in map(keyword_column, keywords):
        reason = reason.when(
            F.col(name).isNull() & F.col(f"{name}_text").isNotNull(), "bad_value"
        )

    lines = (
        _split_data_lines(files, column_names)
        .withColumns(raw_columns)
        .withColumns(parsed_columns)
    )
    return lines.withColumn("reason", reason).select(
        *_BAD_LINE_COLUMNS, *parsed_columns
    )


def get_valid_rows(lines: DataFrame) -> DataFrame:
    """Return one panel row per valid line, keeping duplicates."""
    return lines.filter(F.col("reason").isNull()).drop(*_BAD_LINE_COLUMNS)


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their file name, line number and rejection reason."""
    return lines.filter(F.col("reason").isNotNull()).select(_BAD_LINE_COLUMNS)


def _split_data_lines(files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Split data lines into ``fields``, with the header's column count (``width``) and column indices (``places``)."""
    header = F.split(F.get("lines", 0), ",")
    layouts = files.select(
        "file_name", F.split("content", r"\r?\n").alias("lines")
    ).withColumns(
        {
            "width": F.size(header),
            "places": F.array(
                *(F.array_position(header, name) - 1 for name in column_names)
            ),
        }
    )
    return (
        layouts.select(
            "file_name",
            "width",
            "places",
            F.posexplode_outer("lines").alias("index", "line"),
        )
        .filter((F.col("index") > 0) & ~matches_fully("line", r"\s*"))
        .withColumns(
            {"line_number": F.col("index") + 1, "fields": F.split("line", ",")}
        )
    )


def _get_field(column_index: int) -> Column:
    """Return the raw text of an expected column, or null if the field is empty or the file lacks that column."""
    return F.nullif(
        F.get("fields", F.col("places")[column_index].cast("int")), F.lit("")
    )
