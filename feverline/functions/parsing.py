"""Exact-format parsers for raw text. Unlike casts, they never trim and accept one format; other input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.columns import ColumnOrName, as_column

# Region labels in raw surveillance data consist of this prefix followed by the region id.
REGION_PREFIX = "hhs"


def matches_fully(text: ColumnOrName, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches the pattern."""
    return as_column(text).rlike(rf"\A(?:{pattern})\z")


def _parse(text: ColumnOrName, pattern: str, data_type: str) -> Column:
    return F.when(matches_fully(text, pattern), as_column(text).try_cast(data_type))


def iso_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date."""
    return _parse(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def whole_number(text: ColumnOrName) -> Column:
    """Parse a signed 64-bit integer."""
    return _parse(text, "-?[0-9]+", "bigint")


def plain_decimal(text: ColumnOrName) -> Column:
    """Parse a number without an exponent, such as ``37`` or ``37.0``, as a double."""
    return _parse(text, r"-?[0-9]+(\.[0-9]+)?", "double")


def region_id(label: ColumnOrName, strict: bool = False) -> Column:
    """Parse the region id from a label such as ``hhs10``.

    Other formats (``HHS10``, ``hhs010``, ``nat``) yield null, or raise an error if ``strict``.
    """
    label = as_column(label)
    candidate_id = F.substr(label, F.lit(len(REGION_PREFIX) + 1)).try_cast("bigint")
    parsed = F.when(
        label == F.concat(F.lit(REGION_PREFIX), candidate_id.cast("string")),
        candidate_id,
    )
    if strict:
        return parsed.when(
            label.isNotNull(),
            F.raise_error(F.format_string("Not a region label: %s", label)),
        )
    return parsed
