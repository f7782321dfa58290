"""Year-week text on the ISO 8601 calendar, for jobs that need evenly spaced weeks.

A calendar week is numbered by its Thursday, whose date also says to which
year the week belongs.  All expressions are native date functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from seasonscope.functions._cols import as_col
from seasonscope.functions.yearweek import week_number, year_number


def calendar_index(yearweek) -> Column:
    """Running number of the calendar week; consecutive weeks differ by one.

    NULL for text that is no week 01 to 53, and for a week 53 that its year lacks.
    """
    year, week = year_number(yearweek), week_number(yearweek)
    # 4 January always lies in week 01; the Monday of its week is three days before the Thursday.
    first = (F.unix_date(F.trunc(F.make_date(year, F.lit(1), F.lit(4)), "week")) + 3) / 7
    index = first.cast("int") + week - 1
    # Every year has weeks 01 to 52; only a week 53 has to be looked up.
    return F.when(week.between(1, 52) | ((week == 53) & (calendar_text(index) == as_col(yearweek))), index)


def calendar_text(index) -> Column:
    """The ``YYYYWW`` text of a running week number."""
    thursday = F.date_from_unix_date(as_col(index) * 7)
    week = F.floor((F.dayofyear(thursday) - 1) / 7) + 1
    return F.concat(F.lpad(F.year(thursday).cast("string"), 4, "0"), F.lpad(week.cast("string"), 2, "0"))
