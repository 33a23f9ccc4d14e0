"""The dense weekly sales report and its variants.

``weekly_sales`` answers: for a reporting year, and optionally one ISO week,
what were net sales and units per product division, gender and category, per
store channel and per week, including the combinations that sold nothing?

Rules (they define the report, including its quirks):

* Days are the reporting calendar's: the smallest key of the whole calendar is
  1 January of the reporting year, and the ISO week of the rebuilt date is
  paired with the stored calendar year, so 31 December 2018 is reported as
  (2018, 1) together with the first days of January. A kept day with a NULL
  key makes all-zero rows for week 0.
* A sale counts once per matching combination of kept day, store row and
  product row; nothing is deduplicated. Unknown or NULL keys drop silently.
* NULL and NaN amounts and NULL units count as 0, so totals are never NULL.
* Rows: distinct (division, gender, category) × distinct channel × distinct
  (year, week) of kept days. NULL attributes are values; an empty dimension
  gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import iso_year
from tillroll.operators.densify import dense_totals
from tillroll.operators.joins import BROADCAST_MAX_ROWS
from tillroll.operators.matching import (
    DAY_KEYS,
    PRODUCT_ATTRS,
    REPORT_KEYS,
    counted_totals,
    kept_days,
    kept_days_all_years,
    product_dim,
    store_dim,
)
from tillroll.sources.tables import StarTables

REPORT_COLUMNS = REPORT_KEYS + ["totalNetSales", "totalSalesUnits"]
REPORT_SCHEMA = (
    "division STRING, gender STRING, category STRING, channel STRING, datecalendaryear INT, weekNumber INT, "
    "totalNetSales DOUBLE, totalSalesUnits BIGINT"
)


def grouped_sums(tables: StarTables, year: int, week: int | None = None) -> DataFrame:
    """Totals per report key for the keys with at least one counted sale (no zero rows)."""
    days = kept_days(tables.calendar, year, week)
    return counted_totals(tables, days).select(*REPORT_COLUMNS)


def dense_report(
    tables: StarTables,
    days: DataFrame,
    day_keys: list[str],
    store_keys: list[str],
    product_keys: list[str],
    wide: str,
    max_rows: int,
) -> DataFrame:
    """Dense totals over product keys × store keys × day keys of ``days``.

    ``wide`` names the key set kept distributed ("product" or "store"); the
    other sets are small domains exploded next to it.
    """
    facts = counted_totals(tables, days, day_keys, store_keys, product_keys, max_rows)
    product_domain = product_dim(tables.products).select(*product_keys).distinct()
    store_domain = store_dim(tables.stores).select(*store_keys).distinct()
    day_domain = days.select(*day_keys).distinct()
    if wide == "product":
        base, domains = product_domain, ([store_domain] if store_keys else []) + [day_domain]
    else:
        base, domains = store_domain, [day_domain]
    keys = product_keys + store_keys + day_keys
    return dense_totals(facts, base, domains, keys)


def weekly_sales(
    tables: StarTables,
    year: int,
    week: int | None = None,
    max_rows: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The dense weekly report (eight columns, one row per key)."""
    days = kept_days(tables.calendar, year, week)
    out = dense_report(tables, days, DAY_KEYS, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*REPORT_COLUMNS)


def weekly_sales_for_days(
    tables: StarTables, days: DataFrame, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """The dense weekly report over a given set of kept days (see ``kept_days``)."""
    out = dense_report(tables, days, DAY_KEYS, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*REPORT_COLUMNS)


def weekly_sales_all_years(tables: StarTables, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """The dense weekly report for every stored calendar year, in one run.

    Every year's days are anchored on the same smallest key and dated from
    1 January of their own year, exactly as a separate run per year would
    date them, and all years are reported together in one plan.
    """
    days = kept_days_all_years(tables.calendar)
    out = dense_report(tables, days, DAY_KEYS, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*REPORT_COLUMNS)


def calendar_years(calendar_days: DataFrame) -> list[int]:
    """Distinct non-NULL stored years of the calendar (a fixed, small set)."""
    rows = (
        calendar_days.where(F.col("datecalendaryear").isNotNull())
        .select("datecalendaryear")
        .distinct()
        .collect()
    )
    return sorted(r[0] for r in rows)


def weekly_sales_by_country(
    tables: StarTables, year: int, week: int | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """The dense weekly report with store country in place of channel."""
    days = kept_days(tables.calendar, year, week)
    out = dense_report(tables, days, DAY_KEYS, ["country"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*PRODUCT_ATTRS, "country", *DAY_KEYS, "totalNetSales", "totalSalesUnits")


def weekly_sales_per_product(
    tables: StarTables, year: int, week: int | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Dense weekly totals per product id and channel (a repeated id counts twice)."""
    days = kept_days(tables.calendar, year, week)
    out = dense_report(tables, days, DAY_KEYS, ["channel"], ["productId"], "product", max_rows)
    return out.select("productId", "channel", *DAY_KEYS, "totalNetSales", "totalSalesUnits")


def weekly_sales_per_store(
    tables: StarTables, year: int, week: int | None = None, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Dense weekly totals per store id, over all products."""
    days = kept_days(tables.calendar, year, week)
    out = dense_report(tables, days, DAY_KEYS, ["storeId"], [], "store", max_rows)
    return out.select("storeId", *DAY_KEYS, "totalNetSales", "totalSalesUnits")


def weekly_sales_season_week(
    tables: StarTables, year: int, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Dense report keyed by the stored season week instead of the ISO week.

    Days are the calendar rows of the year; no date is derived and a NULL
    season week is a value. The January and July seasons share week numbers,
    so their weeks with equal numbers form one group.
    """
    days = kept_days(tables.calendar, year)
    keys = ["datecalendaryear", "weeknumberofseason"]
    out = dense_report(tables, days, keys, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*PRODUCT_ATTRS, "channel", *keys, "totalNetSales", "totalSalesUnits")


def weekly_sales_iso_year_week(
    tables: StarTables, year: int, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Dense report keyed by ISO week-year and ISO week of the rebuilt date.

    31 December 2018 counts in (2019, 1). A kept day with a NULL key gives
    (NULL, 0).
    """
    days = kept_days(tables.calendar, year).withColumn("isoYear", iso_year(F.col("date")))
    keys = ["isoYear", "weekNumber"]
    out = dense_report(tables, days, keys, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*PRODUCT_ATTRS, "channel", *keys, "totalNetSales", "totalSalesUnits")


def daily_sales(tables: StarTables, year: int, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Dense daily totals per attributes and channel; a NULL key gives a NULL date."""
    days = kept_days(tables.calendar, year)
    keys = ["datecalendaryear", "date"]
    out = dense_report(tables, days, keys, ["channel"], PRODUCT_ATTRS, "product", max_rows)
    return out.select(*PRODUCT_ATTRS, "channel", *keys, "totalNetSales", "totalSalesUnits")
