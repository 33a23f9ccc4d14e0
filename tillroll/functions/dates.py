"""Day-key arithmetic: offsets, reconstructed dates and ISO weeks.

The calendar feed carries a day counter (``datekey``, +1 per day) but no date.
Dates are rebuilt by treating the smallest key of the whole calendar as
1 January of the reporting year; each key step is one day. The stored day and
year are never checked against the result, so for any year but the first one
the rebuilt dates shift with the anchor, exactly as the report defines them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The date the smallest key stands for when lineage needs a fixed epoch
#: (drop files, first and last sale dates): the first calendar day.
CALENDAR_EPOCH = _dt.date(2018, 1, 1)


def day_offset(key: Column, anchor: Column) -> Column:
    """Days between a day key and the anchor key (NULL stays NULL)."""
    return key - anchor


def date_from_offset(year: int | Column, offset: Column) -> Column:
    """1 January of ``year`` plus ``offset`` days."""
    y = F.lit(year) if isinstance(year, int) else year
    start = F.make_date(y, F.lit(1), F.lit(1))
    return F.date_add(start, offset.cast("int"))


def date_from_epoch(offset: Column, epoch: _dt.date = CALENDAR_EPOCH) -> Column:
    """A fixed epoch date plus ``offset`` days."""
    return F.date_add(F.lit(epoch), offset.cast("int"))


def iso_week(date: Column) -> Column:
    """ISO 8601 week of a date: weeks start on Monday, week 1 holds the first Thursday."""
    return F.weekofyear(date)


def iso_year(date: Column) -> Column:
    """ISO 8601 week-based year of a date (31 December 2018 belongs to 2019)."""
    return F.extract(F.lit("YEAROFWEEK"), date).cast("int")
