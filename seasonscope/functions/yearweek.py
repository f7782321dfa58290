"""Year-week text: ``YYYYWW`` strings, sliced by position, never parsed as dates.

Time is an ordering, not a calendar: windows count rows and missing weeks are
not filled.  All predicates here return a boolean column that is never NULL,
so they can be negated safely.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonscope.functions._cols import as_col

SIX_DIGITS = r"^[0-9]{6}\z"
DIGITS = r"^[0-9]+\z"


def year_part(yearweek) -> Column:
    """Characters 1 to 4 of the year-week text (shorter when the text is shorter)."""
    return F.substring(as_col(yearweek), 1, 4)


def week_part(yearweek) -> Column:
    """Characters 5 to 6 of the year-week text, the zero-padded week."""
    return F.substring(as_col(yearweek), 5, 2)


def digits_to_int(text) -> Column:
    """The text as an integer when it consists only of ASCII digits, else NULL."""
    c = as_col(text)
    return F.when(c.rlike(DIGITS), c.try_cast("int"))


def is_six_digits(yearweek) -> Column:
    """True exactly when the year-week is six ASCII digits; NULL gives false."""
    return F.coalesce(as_col(yearweek).rlike(SIX_DIGITS), F.lit(False))


def year_number(yearweek) -> Column:
    """The year as an integer for six-digit year-weeks, else NULL."""
    yw = as_col(yearweek)
    return F.when(is_six_digits(yw), year_part(yw).try_cast("int"))


def week_number(yearweek) -> Column:
    """The week as an integer for six-digit year-weeks, else NULL."""
    yw = as_col(yearweek)
    return F.when(is_six_digits(yw), week_part(yw).try_cast("int"))


def is_valid_week(yearweek, max_week: int = 52) -> Column:
    """Six digits and a week number of at most ``max_week``; week 00 passes."""
    return F.coalesce(week_number(yearweek) <= F.lit(max_week), F.lit(False))


def is_not_week(yearweek, week: int) -> Column:
    """Six digits and a week number other than ``week``."""
    return F.coalesce(week_number(yearweek) != F.lit(week), F.lit(False))


def is_from_year(yearweek, min_year: int) -> Column:
    """Six digits and a year of at least ``min_year``; weeks are not checked."""
    return F.coalesce(year_number(yearweek) >= F.lit(min_year), F.lit(False))


def year_lower_bound(min_year: int) -> str:
    """Smallest six-digit year-week of ``min_year``.

    ``yearweek >= '<year>00'`` is implied by a year test on six-digit text and,
    unlike a substring test, can be pushed into Parquet and JDBC scans.
    """
    return f"{int(min_year):04d}00"
