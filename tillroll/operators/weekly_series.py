"""Weeks and levels that stand out in the weekly history of channels and stores.

Both questions look at complete ISO weeks only, since a week with missing days
would stand out for that alone. Sales are summed per week first; what follows
sees at most one row for each series and week of the calendar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import date_from_epoch, iso_week, iso_year
from tillroll.functions.measures import double_or_zero, int_or_zero
from tillroll.operators.calendar import anchor_key, rename_calendar_key
from tillroll.operators.densify import expand
from tillroll.operators.mart import sales_mart
from tillroll.operators.matching import store_dim
from tillroll.sources.tables import StarTables

#: A level has to last this many weeks.
SHORTEST_PERIOD = 8
#: Weeks further from the expected sales than this many usual differences are listed.
UNUSUAL_SCORE = 6.0


def complete_weeks(calendar_days: DataFrame) -> DataFrame:
    """ISO weeks of which all seven days have a key: ``monday``, ``isoYear``, ``weekNumber``."""
    days = rename_calendar_key(calendar_days).select("dateId").where("dateId is not null").distinct()
    date = date_from_epoch(F.col("dateId") - anchor_key(calendar_days))
    weeks = days.groupBy(F.trunc(date, "week").alias("monday")).agg(F.count("*").alias("days")).where("days = 7")
    return weeks.select("monday", iso_year(F.col("monday")).alias("isoYear"), iso_week(F.col("monday")).alias("weekNumber"))


def unusual_sales_weeks(tables: StarTables) -> DataFrame:
    """Weeks in which a division's net sales in a channel break their seasonal pattern.

    A series' expected sales are its median week of the year times the usual
    height of that time of year: the median over all years of this week and its
    two neighbours. Medians keep the unusual weeks from moving what is expected.
    ``score`` is the distance from it in units of the series' median distance.
    """
    series = ["division", "channel"]
    weeks = complete_weeks(tables.calendar)
    sums = sales_mart(tables).groupBy(*series, F.trunc("date", "week").alias("monday")).agg(
        F.sum(double_or_zero("netSales")).alias("netSales")
    )
    sums = sums.join(weeks, "monday").checkpoint()
    zeros = expand(sums.select(*series).distinct(), [weeks]).withColumn("netSales", F.lit(0.0))
    weekly = sums.unionByName(zeros).groupBy(*series, "isoYear", "weekNumber").agg(F.sum("netSales").alias("netSales"))

    level = F.median("netSales").over(Window.partitionBy(*series, "isoYear"))
    weekly = weekly.withColumn("level", level).where("level > 0")
    # Each week counts for its own time of year and for those of both neighbours.
    near = weekly.withColumn("shift", F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))))
    season = F.median(F.col("netSales") / F.col("level")).over(Window.partitionBy(*series, F.col("weekNumber") + F.col("shift")))
    expected = near.withColumn("expected", F.col("level") * season).where("shift = 0")
    off = F.col("netSales") - F.col("expected")
    spread = F.median(F.abs(off)).over(Window.partitionBy(*series))
    scored = expected.withColumn("spread", spread).where("spread >= 0.005").withColumn("score", off / F.col("spread"))
    return scored.where(F.abs("score") > UNUSUAL_SCORE).select(*series, "isoYear", "weekNumber", "netSales", "expected", "score")


def level_periods(shares: np.ndarray, shortest: int = SHORTEST_PERIOD) -> list[tuple[int, int, float]]:
    """Cut a series where its level changes for good: (start, length, mean) of each period.

    The cuts make the squared distances from the periods' means least, with a
    price for each period that follows from how much neighbouring values differ
    anyway. Of equally good cuts the fewest count, then the earliest. A series
    shorter than ``shortest`` is one period; an empty one has none.
    """
    n = len(shares)
    if n == 0:
        return []
    moved = shares - shares[0]  # a constant series is then exactly 0
    price = 1.5 * np.mean(np.diff(moved) ** 2) * np.log(n) if n > 1 else 0.0
    sums, squares = np.append(0, np.cumsum(moved)), np.append(0, np.cumsum(moved**2))
    tie = 1e-12 * squares[-1]
    cost, periods, end = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    for start in range(n - shortest, -1, -1):
        # What follows a period is empty or long enough itself.
        ends = np.append(np.arange(start + shortest, n - shortest + 1), n)
        costs = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start) + price + cost[ends]
        best = ends[costs <= costs.min() + tie]
        end[start] = best[np.argmin(periods[best])]
        cost[start], periods[start] = costs.min(), periods[end[start]] + 1
    found, start = [], 0
    while start < n:
        found.append((start, int(end[start]) - start, float(shares[start : end[start]].mean())))
        start = int(end[start])
    return found


_PERIODS = pa.list_(pa.struct([("start", pa.int32()), ("weeks", pa.int32()), ("share", pa.float64())]))


def _periods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        found = [level_periods(np.array(shares, dtype=float)) for shares in batch.to_pylist()]
        yield pa.array([[dict(zip(("start", "weeks", "share"), p)) for p in periods] for periods in found], _PERIODS)


def sales_level_shifts(tables: StarTables) -> DataFrame:
    """Periods in which a store's part of all units sold kept its level (see ``level_periods``).

    Every known store has at least one period, unless no complete week sold
    anything. Weeks in which all stores together sold nothing are left out.
    """
    sums = sales_mart(tables).groupBy("storeId", F.trunc("date", "week").alias("monday")).agg(
        F.sum(int_or_zero("salesUnits").cast("bigint")).alias("units")
    )
    sums = sums.join(complete_weeks(tables.calendar).select("monday"), "monday").checkpoint()
    totals = sums.groupBy("monday").agg(F.sum("units").alias("total")).where("total > 0")
    weeks = totals.select(F.sort_array(F.collect_list(F.struct("monday", "total")))).scalar()
    own = sums.where("storeId is not null").groupBy("storeId").agg(
        F.map_from_entries(F.collect_list(F.struct("monday", "units"))).alias("own")
    )
    stores = store_dim(tables.stores).select("storeId").where("storeId is not null").distinct().join(own, "storeId", "left")
    stores = stores.withColumn("weeks", weeks)
    shares = F.transform("weeks", lambda w: F.coalesce(F.try_element_at("own", w["monday"]), F.lit(0)) / w["total"])
    periods = F.arrow_udf(_periods, "array<struct<start:int,weeks:int,share:double>>")(shares)
    found = stores.select("storeId", F.col("weeks.monday").alias("mondays"), F.explode(periods).alias("p"))
    return found.select(
        "storeId",
        F.get("mondays", F.col("p.start")).alias("firstWeek"),
        F.get("mondays", F.col("p.start") + F.col("p.weeks") - 1).alias("lastWeek"),
        "p.weeks",
        "p.share",
    )
