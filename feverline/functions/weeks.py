"""Epidemiological calendar functions. Weeks run from Sunday to Saturday, and week 1 contains 4 January."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feverline.functions.columns import ColumnOrName, as_column
from feverline.study import SEASON_START_MONTH

# Sunday 4 January 1970, in days since the Unix epoch.
_FIRST_SUNDAY = 3


def sunday_of(day: ColumnOrName) -> Column:
    """Return the Sunday on or before the given date."""
    return F.next_day(F.date_sub(day, 7), "Sunday")


def week_number(day: ColumnOrName) -> Column:
    """Return the week index of a date or ``timestamp_ntz``. It increments each Sunday and does not reset each year."""
    return F.floor((F.unix_date(as_column(day).cast("date")) - _FIRST_SUNDAY) / 7).cast(
        "int"
    )


def week_number_start(week_index: ColumnOrName) -> Column:
    """Return the Sunday that starts the week with the given :func:`week_number` index."""
    return F.date_from_unix_date(as_column(week_index) * 7 + _FIRST_SUNDAY)


def epiweek_start(epiweek: ColumnOrName, strict: bool = False) -> Column:
    """Return the Sunday that starts the epiweek ``YYYYWW``.

    An invalid epiweek, such as 202153, yields null, or raises an error if ``strict``. It never rolls over into another
    year: a week belongs to the year of its Wednesday.
    """
    epiweek = as_column(epiweek)
    year = F.when(epiweek.between(100000, 999999), epiweek / 100).cast("int")
    first_week_start = sunday_of(F.make_date(year, F.lit(1), F.lit(4)))
    week_start = F.date_add(first_week_start, ((epiweek % 100 - 1) * 7).cast("int"))
    parsed = F.when(F.year(F.date_add(week_start, 3)) == year, week_start)
    if strict:
        return parsed.when(
            epiweek.isNotNull(),
            F.raise_error(F.format_string("No such epiweek: %s", epiweek)),
        )
    return parsed


def season_of(day: ColumnOrName, start_month: int = SEASON_START_MONTH) -> Column:
    """Return the season of a date, identified by the season's start year."""
    return F.year(day) - (F.month(day) < start_month).cast("int")


def season_start(season: ColumnOrName, start_month: int = SEASON_START_MONTH) -> Column:
    """Return the first Sunday of a season."""
    return sunday_of(F.make_date(season, F.lit(start_month), F.lit(7)))
