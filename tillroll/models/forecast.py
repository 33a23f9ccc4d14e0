"""Weekly units forecast per attribute triple and channel.

A seasonal forecast with a yearly trend. Single series sell a few units a week,
so one week of last year says little: the level of week w of next year is the
series' mean over the weeks around w (``SMOOTHING`` on each side, all years
known). The trend is the growth from the year before the base year to the base
year of all series with the same division and channel, which is steady where a
single series' growth is not. Every series is the dense weekly report's, so a
week without sales counts as 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.matching import PRODUCT_ATTRS

SERIES = PRODUCT_ATTRS + ["channel"]
#: Weeks on each side of a week that count for its level.
SMOOTHING = 6


def forecast_units(history: DataFrame, base_year: int, horizon: int = 4) -> DataFrame:
    """Forecast weeks 1..``horizon`` of ``base_year + 1`` from the weekly report history.

    ``history`` holds the dense report of ``base_year`` and the year before.
    ``baseUnits`` is the series' level around the week in the base year's terms;
    a group that sold nothing in the earlier year has growth 1.
    """
    year, week = F.col("datecalendaryear"), F.col("weekNumber")
    units = F.col("totalSalesUnits").cast("double")
    known = history.where(year.isin(base_year, base_year - 1) & (week > 0))
    steps = F.sequence(F.lit(1), F.lit(horizon))
    # Week 1 follows week 52, so the distance runs around the year.
    near = lambda h: F.least(F.abs(week - h), 52 - F.abs(week - h)) <= SMOOTHING
    per_series = known.groupBy(*SERIES).agg(
        F.sum(F.when(year == base_year, units).otherwise(0.0)).alias("_cur"),
        F.sum(F.when(year == base_year - 1, units).otherwise(0.0)).alias("_prev"),
        *[
            F.struct(
                F.coalesce(F.avg(F.when((year == base_year) & near(h), units)), F.lit(0.0)).alias("cur"),
                F.coalesce(F.avg(F.when((year == base_year - 1) & near(h), units)), F.lit(0.0)).alias("prev"),
            ).alias(f"_w{h}")
            for h in range(1, horizon + 1)
        ],
    )
    group = Window.partitionBy("division", "channel")
    before, now = F.sum("_prev").over(group), F.sum("_cur").over(group)
    growth = F.when(before > 0, now / before).otherwise(1.0)
    levels = F.array(*[F.col(f"_w{h}") for h in range(1, horizon + 1)])
    weeks = per_series.select(*SERIES, growth.alias("growth"), F.explode(F.arrays_zip(steps.alias("week"), levels.alias("of"))).alias("_s"))
    base = (F.col("_s.of.cur") + F.col("_s.of.prev") * F.col("growth")) / 2
    return weeks.select(
        *SERIES,
        F.lit(base_year + 1).alias("datecalendaryear"),
        F.col("_s.week").alias("weekNumber"),
        base.alias("baseUnits"),
        "growth",
        (base * F.col("growth")).alias("forecastUnits"),
    )
