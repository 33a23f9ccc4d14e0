"""The reporting calendar: day keys of one year turned into dated ISO weeks.

The steps run in this order, and each is available on its own:

1. ``rename_calendar_key``: ``datekey`` becomes ``dateId``.
2. ``min_date_id``: the anchor, the smallest key of the *whole* calendar.
3. ``filter_year``: keep days whose stored year is the reporting year.
4. ``attach_anchor``: add the anchor as ``first_date``.
5. ``daysSinceStart``, ``date`` and ``weekNumber`` are derived from the key.
6. ``filter_week``: optionally keep one ISO week number.

The anchor is taken before the year filter, so the smallest key of the whole
table stands for 1 January of the reporting year. Everything stays lazy: the
anchor is a scalar subquery that Spark evaluates once when the plan runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_offset, day_offset, iso_week

CALENDAR_COLUMNS = ["dateId", "datecalendarday", "datecalendaryear", "weeknumberofseason"]
REPORTING_CALENDAR_COLUMNS = CALENDAR_COLUMNS + [
    "first_date",
    "daysSinceStart",
    "date",
    "weekNumber",
]


def rename_calendar_key(calendar_days: DataFrame) -> DataFrame:
    """Rename ``datekey`` to ``dateId`` if the table still has its stored spelling."""
    if "datekey" in calendar_days.columns:
        return calendar_days.withColumnRenamed("datekey", "dateId")
    return calendar_days


def anchor_key(calendar_days: DataFrame) -> Column:
    """The smallest non-NULL day key of the whole calendar, as a scalar subquery."""
    days = rename_calendar_key(calendar_days)
    return days.select(F.min("dateId")).scalar()


def min_date_id(calendar_days: DataFrame) -> DataFrame:
    """One row, ``minDateId``: the smallest non-NULL key; NULL on an empty table."""
    days = rename_calendar_key(calendar_days)
    return days.agg(F.min("dateId").alias("minDateId"))


def filter_year(calendar_days: DataFrame, year: int) -> DataFrame:
    """Days whose stored ``datecalendaryear`` equals ``year``.

    NULL years drop; repeated rows and rows with a NULL key stay.
    """
    days = rename_calendar_key(calendar_days)
    return days.where(F.col("datecalendaryear") == F.lit(year)).select(*CALENDAR_COLUMNS)


def attach_anchor(calendar_days: DataFrame, year: int) -> DataFrame:
    """The year's days with ``first_date``: the anchor of the whole calendar."""
    anchor = anchor_key(calendar_days)
    return filter_year(calendar_days, year).withColumn("first_date", anchor)


def with_derived_dates(days: DataFrame, year: int) -> DataFrame:
    """Add ``daysSinceStart``, ``date`` and ``weekNumber`` to anchored days."""
    offset = day_offset(F.col("dateId"), F.col("first_date"))
    date = date_from_offset(year, F.col("daysSinceStart"))
    return (
        days.withColumn("daysSinceStart", offset)
        .withColumn("date", date)
        .withColumn("weekNumber", iso_week(F.col("date")))
    )


def filter_week(reporting_days: DataFrame, week: int | None) -> DataFrame:
    """Keep days whose ``weekNumber`` equals ``week``; everything when ``week`` is None.

    Only the number is compared, so week 1 keeps both the first days of January
    and the last days of December that fall in ISO week 1. NULL weeks drop.
    """
    if week is None:
        return reporting_days
    return reporting_days.where(F.col("weekNumber") == F.lit(week))


def reporting_calendar(calendar_days: DataFrame, year: int, week: int | None = None) -> DataFrame:
    """Dated, ISO-week-numbered days of the reporting year (eight columns).

    ``dateId``, the three stored columns, ``first_date`` (anchor),
    ``daysSinceStart``, ``date`` = 1 January of ``year`` + offset, and
    ``weekNumber`` = ISO week of ``date``. A NULL key gives NULL derived columns.
    """
    days = with_derived_dates(attach_anchor(calendar_days, year), year)
    return filter_week(days, week).select(*REPORTING_CALENDAR_COLUMNS)


def reporting_calendar_all_years(calendar_days: DataFrame) -> DataFrame:
    """The reporting calendar of every stored year at once (rows with a NULL year drop).

    Each row is dated from 1 January of its own stored year plus its offset
    from the anchor, exactly as ``reporting_calendar`` for that year dates it.
    """
    days = rename_calendar_key(calendar_days).where(F.col("datecalendaryear").isNotNull())
    anchored = days.select(*CALENDAR_COLUMNS).withColumn("first_date", anchor_key(calendar_days))
    offset = day_offset(F.col("dateId"), F.col("first_date"))
    return (
        anchored.withColumn("daysSinceStart", offset)
        .withColumn("date", date_from_offset(F.col("datecalendaryear"), F.col("daysSinceStart")))
        .withColumn("weekNumber", iso_week(F.col("date")))
        .select(*REPORTING_CALENDAR_COLUMNS)
    )


def calendar_dates(calendar_days: DataFrame, year: int) -> DataFrame:
    """Every calendar row with ``dateId`` and its date for ``year``'s anchoring."""
    days = rename_calendar_key(calendar_days)
    anchor = anchor_key(calendar_days)
    return days.select(
        "dateId", date_from_offset(year, day_offset(F.col("dateId"), anchor)).alias("date")
    )


def calendar_offsets(calendar_days: DataFrame) -> DataFrame:
    """Every calendar row with ``dateId`` and ``daysSinceStart`` from the anchor."""
    days = rename_calendar_key(calendar_days)
    anchor = anchor_key(calendar_days)
    return days.select("dateId", day_offset(F.col("dateId"), anchor).alias("daysSinceStart"))


def calendar_iso_weeks(calendar_days: DataFrame, year: int) -> DataFrame:
    """Every calendar row with ``dateId``, its date and ISO ``weekNumber``."""
    dated = calendar_dates(calendar_days, year)
    return dated.withColumn("weekNumber", iso_week(F.col("date")))


def calendar_gaps(spark: SparkSession, calendar_days: DataFrame) -> DataFrame:
    """Day keys between the smallest and largest key that no calendar row has.

    The key range is generated with ``spark.range`` (distributed) and the
    existing keys are removed with an anti join, so a wide range costs tasks,
    not driver memory.
    """
    days = rename_calendar_key(calendar_days)
    bounds = days.agg(F.min("dateId").alias("lo"), F.max("dateId").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], "datekey bigint")
    keys = spark.range(bounds["lo"], bounds["hi"] + 1).withColumnRenamed("id", "datekey")
    present = days.select(F.col("dateId").alias("datekey")).where(F.col("datekey").isNotNull())
    return keys.join(present.distinct(), "datekey", "left_anti")


def reporting_week_spans(calendar_days: DataFrame, year: int) -> DataFrame:
    """Per reported (year, week), how many day rows and which dates it covers.

    A NULL week counts as week 0. Exposes weeks longer than seven days, such as
    a week 1 holding both early January and late December.
    """
    days = reporting_calendar(calendar_days, year)
    return days.groupBy(
        "datecalendaryear", F.coalesce(F.col("weekNumber"), F.lit(0)).alias("weekNumber")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.min("date").alias("firstDate"),
        F.max("date").alias("lastDate"),
        F.countDistinct("date").alias("distinctDates"),
    )
