"""Reporting-calendar dates and ISO weeks on a made-up calendar of consecutive keys."""

from __future__ import annotations

import datetime as dt

from tillroll.operators.calendar import calendar_iso_weeks, reporting_calendar

SCHEMA = "datekey bigint, datecalendarday int, datecalendaryear int, weeknumberofseason int"


def _calendar(spark, first_key: int = 500):
    rows = []
    for i in range(3 * 365 + 2):
        d = dt.date(2018, 1, 1) + dt.timedelta(days=i)
        rows.append((first_key + i, d.day, d.year, 1))
    rows.append((None, 1, 2018, 1))
    return spark.createDataFrame(rows, SCHEMA)


def test_iso_weeks_at_year_ends(spark):
    weeks = {r["dateId"]: (r["date"], r["weekNumber"]) for r in calendar_iso_weeks(_calendar(spark), 2018).collect()}
    assert weeks[500] == (dt.date(2018, 1, 1), 1)
    assert weeks[500 + 364] == (dt.date(2018, 12, 31), 1)
    assert weeks[500 + 1096] == (dt.date(2021, 1, 1), 53)
    assert weeks[None] == (None, None)


def test_later_year_shifts_with_the_anchor(spark):
    days = reporting_calendar(_calendar(spark), 2019).collect()
    first = min((r for r in days if r["dateId"] is not None), key=lambda r: r["dateId"])
    # The smallest key of the whole calendar stands for 1 January of the reporting year,
    # so the first stored 2019 day is dated 365 days later: 1 January 2020.
    assert first["dateId"] == 865 and first["first_date"] == 500
    assert first["date"] == dt.date(2020, 1, 1) and first["daysSinceStart"] == 365
    assert len(days) == 365


def test_week_filter_keeps_both_year_ends(spark):
    days = reporting_calendar(_calendar(spark), 2018, week=1).collect()
    assert sorted(r["date"] for r in days) == [dt.date(2018, 1, d) for d in range(1, 8)] + [dt.date(2018, 12, 31)]
