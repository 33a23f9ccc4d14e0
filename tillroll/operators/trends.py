"""Trends and rankings over the dense weekly report.

All of these read rows of the report (one row per attributes, channel and
week), so their inputs are as small as the report, not as large as the sales.
Week-to-week comparisons use range frames on ``weekNumber`` inside a window
partitioned by one series (attributes, channel, year): a partition holds at
most one year of weeks. Window partitions treat NULL keys as equal, so a NULL
attribute is a series of its own.

Rankings keep ties (``rank``): a value's rank is 1 + the number of strictly
greater values. A filter ``rank <= k`` lets Spark insert a partial window
limit before the shuffle, so each task forwards at most k rows (plus ties)
per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.matching import DAY_KEYS, PRODUCT_ATTRS, REPORT_KEYS

SERIES_KEYS = PRODUCT_ATTRS + ["channel", "datecalendaryear"]

#: Store channels of the feed, spelled exactly as stored; any other spelling
#: (case, spaces, NULL) is reported under netOther.
CHANNELS = ["Retail", "Outlet", "Franchise", "Digital"]


def _series_window() -> Window:
    return Window.partitionBy(*SERIES_KEYS).orderBy("weekNumber")


def channel_share_per_week(report: DataFrame) -> DataFrame:
    """Each channel's net sales in a week and its share of the week's total.

    The share is NULL when the week's total over all channels is 0.
    """
    per_channel = report.groupBy("channel", *DAY_KEYS).agg(
        F.sum("totalNetSales").alias("netSales")
    )
    week_total = F.sum("netSales").over(Window.partitionBy(*DAY_KEYS))
    return per_channel.select(
        "channel",
        *DAY_KEYS,
        "netSales",
        F.when(week_total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("netSales") / week_total)
        .alias("share"),
    )


def top_categories_per_week(report: DataFrame, k: int = 5) -> DataFrame:
    """The k attribute triples with the highest net sales per week, ties included."""
    triples = report.groupBy(*DAY_KEYS, *PRODUCT_ATTRS).agg(
        F.sum("totalNetSales").alias("netSales")
    )
    rank = F.rank().over(Window.partitionBy(*DAY_KEYS).orderBy(F.desc("netSales")))
    ranked = triples.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(*DAY_KEYS, "rank", *PRODUCT_ATTRS, "netSales")


def top_n_per_week(totals: DataFrame, value: str, k: int) -> DataFrame:
    """Rows of ``totals`` whose ``value`` ranks within the top k of their week."""
    rank = F.rank().over(Window.partitionBy(*DAY_KEYS).orderBy(F.desc(value)))
    return totals.withColumn("rank", rank).where(F.col("rank") <= k)


def week_over_week_change(report: DataFrame) -> DataFrame:
    """Each week's net sales beside those of week number w - 1 of the same series."""
    prev = F.max("totalNetSales").over(_series_window().rangeBetween(-1, -1))
    return report.select(
        *REPORT_KEYS,
        F.col("totalNetSales").alias("netSales"),
        prev.alias("prevNetSales"),
    ).withColumn("change", F.col("netSales") - F.col("prevNetSales"))


def season_to_date_totals(report: DataFrame) -> DataFrame:
    """Running year-to-date net sales and units of each series, week by week."""
    upto = _series_window().rangeBetween(Window.unboundedPreceding, 0)
    return report.select(
        *REPORT_KEYS,
        F.sum("totalNetSales").over(upto).alias("netToDate"),
        F.sum("totalSalesUnits").over(upto).alias("unitsToDate"),
    )


def moving_average_4wk(report: DataFrame) -> DataFrame:
    """Mean net sales over the series' rows with weekNumber in [w - 3, w]."""
    frame = _series_window().rangeBetween(-3, 0)
    return report.select(
        *REPORT_KEYS,
        F.avg("totalNetSales").over(frame).alias("avgNet4"),
        F.count(F.lit(1)).over(frame).cast("int").alias("weeks"),
    )


def year_over_year_weekly(two_years: DataFrame, year: int) -> DataFrame:
    """Rows of ``year`` beside the same series and week number of ``year - 1``.

    ``two_years`` holds report rows of both years. The previous year's row is
    found with a range frame over the year inside a (series, week) partition,
    so no join is needed and NULL attributes match each other.
    """
    series = PRODUCT_ATTRS + ["channel", "weekNumber"]
    last = Window.partitionBy(*series).orderBy("datecalendaryear").rangeBetween(-1, -1)
    out = two_years.select(
        *REPORT_KEYS,
        F.col("totalNetSales").alias("netSales"),
        F.col("totalSalesUnits").alias("units"),
        F.max("totalNetSales").over(last).alias("netSalesLastYear"),
        F.max("totalSalesUnits").over(last).alias("unitsLastYear"),
    )
    return out.where(F.col("datecalendaryear") == year)


def zero_sales_streaks(report: DataFrame) -> DataFrame:
    """Longest run of consecutive empty weeks per series, and where it starts.

    A week is empty when both totals are 0. Consecutive empty weeks share
    ``weekNumber`` minus the number of empty weeks so far (the gaps-and-islands
    rule); weeks with sales are kept as runs of length 0, so the report is read
    once. The longest run wins; among equally long runs the earliest start.
    Series without an empty week get 0 and a NULL start.
    """
    empty = ((F.col("totalSalesUnits") == 0) & (F.col("totalNetSales") == 0)).cast("int")
    upto = _series_window().rowsBetween(Window.unboundedPreceding, 0)
    marked = report.select(*SERIES_KEYS, "weekNumber", empty.alias("_empty"))
    island = F.when(F.col("_empty") == 1, F.col("weekNumber") - F.sum("_empty").over(upto))
    runs = (
        marked.withColumn("_island", island)
        .groupBy(*SERIES_KEYS, "_island")
        .agg(
            F.sum("_empty").alias("_len"),
            F.min(F.when(F.col("_empty") == 1, F.col("weekNumber"))).alias("_start"),
        )
    )
    best = runs.groupBy(*SERIES_KEYS).agg(
        F.max(F.struct("_len", (-F.col("_start")).alias("_neg_start"))).alias("_best")
    )
    return best.select(
        *SERIES_KEYS,
        F.col("_best._len").cast("int").alias("longestRun"),
        (-F.col("_best._neg_start")).cast("int").alias("firstWeek"),
    )


def weekly_sales_rollup(report: DataFrame) -> DataFrame:
    """Report rows with subtotals per triple, per division and per week.

    level 0: the rows themselves; 1: channel rolled up; 2: gender, category and
    channel rolled up; 3: all four attributes rolled up. One grouping-sets
    aggregate computes all levels in a single shuffle.
    """
    sets = [
        [*PRODUCT_ATTRS, "channel", *DAY_KEYS],
        [*PRODUCT_ATTRS, *DAY_KEYS],
        ["division", *DAY_KEYS],
        list(DAY_KEYS),
    ]
    cols = [*PRODUCT_ATTRS, "channel", *DAY_KEYS]
    agg = report.groupingSets(sets, *cols).agg(
        F.sum("totalNetSales").alias("totalNetSales"),
        F.sum("totalSalesUnits").alias("totalSalesUnits"),
        F.grouping("gender").alias("_g"),
        F.grouping("channel").alias("_c"),
        F.grouping("division").alias("_d"),
    )
    level = (
        F.when(F.col("_d") == 1, 3)
        .when(F.col("_g") == 1, 2)
        .when(F.col("_c") == 1, 1)
        .otherwise(0)
    )
    return agg.select(*cols, level.alias("level"), "totalNetSales", "totalSalesUnits")


def weekly_sales_channel_pivot(report: DataFrame) -> DataFrame:
    """Weekly net sales per triple with one column per store channel.

    A channel column holds the row whose channel is spelled exactly so;
    ``netOther`` sums every other spelling and NULL. The five columns add up
    to the triple's weekly total.
    """
    ch = F.col("channel")
    cols = [
        F.sum(F.when(ch == name, F.col("totalNetSales")).otherwise(0.0)).alias(f"net{name}")
        for name in CHANNELS
    ]
    other = ch.isNull() | ~ch.isin(*CHANNELS)
    cols.append(F.sum(F.when(other, F.col("totalNetSales")).otherwise(0.0)).alias("netOther"))
    return report.groupBy(*PRODUCT_ATTRS, *DAY_KEYS).agg(*cols)
