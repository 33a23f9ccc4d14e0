"""Ready-made queries: each takes a session and a folder of Parquet tables.

Every function reads the tables it needs from ``folder`` (``<folder>/<name>
.parquet``) and returns a lazy DataFrame. The reporting year defaults to 2018,
the first year of the calendar feed; pass ``year`` or ``week`` to change it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import zero_fill as zero_fill_columns
from tillroll.operators import calendar as cal
from tillroll.operators import assortment, drivers, history, mart, merge, quality, report, sale_metrics, trends, weekly_series
from tillroll.operators.densify import dense_grid as build_dense_grid
from tillroll.operators.densify import left_join_sales as attach_sales
from tillroll.operators.joins import maybe_broadcast
from tillroll.operators.matching import kept_days_all_years
from tillroll.operators.matching import rename_keys as rename_dimension_keys
from tillroll.operators.returned_units import return_matching as match_returns
from tillroll.session import ship_package, work_folder
from tillroll.sources import drops
from tillroll.sources.tables import CALENDAR, SALES, read_drops, read_star, read_table

DEFAULT_YEAR = 2018


def _star(spark: SparkSession, folder: str):
    return read_star(spark, folder)


# The reporting calendar and its steps.


def min_date_id(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest day key of the calendar."""
    return cal.min_date_id(read_table(spark, folder, CALENDAR))


def filter_year(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Calendar days of the reporting year, key renamed to dateId."""
    return cal.filter_year(read_table(spark, folder, CALENDAR), year)


def attach_anchor(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Days of the reporting year with the whole calendar's smallest key."""
    return cal.attach_anchor(read_table(spark, folder, CALENDAR), year)


def day_offset(spark: SparkSession, folder: str) -> DataFrame:
    """Every calendar key's offset from the smallest key."""
    return cal.calendar_offsets(read_table(spark, folder, CALENDAR))


def date_from_offset(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every calendar key's date: 1 January of ``year`` plus its offset."""
    return cal.calendar_dates(read_table(spark, folder, CALENDAR), year)


def iso_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Every calendar key's rebuilt date and its ISO week."""
    return cal.calendar_iso_weeks(read_table(spark, folder, CALENDAR), year)


def reporting_calendar(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = None
) -> DataFrame:
    """Dated, ISO-week-numbered days of the reporting year."""
    return cal.reporting_calendar(read_table(spark, folder, CALENDAR), year, week)


def filter_week(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = 1
) -> DataFrame:
    """One ISO week number of the reporting calendar."""
    days = cal.reporting_calendar(read_table(spark, folder, CALENDAR), year)
    return cal.filter_week(days, week)


def calendar_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Day keys missing between the calendar's smallest and largest key."""
    return cal.calendar_gaps(spark, read_table(spark, folder, CALENDAR))


def reporting_week_spans(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Days and dates covered by each reported week."""
    return cal.reporting_week_spans(read_table(spark, folder, CALENDAR), year)


# Keys, fill and the day-level grid.


def rename_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The products table with its key renamed (calendar and stores are renamed alike)."""
    t = _star(spark, folder)
    _, products, _ = rename_dimension_keys(t.calendar, t.products, t.stores)
    return products


def zero_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with NULL (and NaN) numbers replaced by 0."""
    return zero_fill_columns(read_table(spark, folder, SALES))


def dense_grid(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = 1
) -> DataFrame:
    """Every product row × reporting day × store row of one week."""
    t = _star(spark, folder)
    return build_dense_grid(t.calendar, t.products, t.stores, year, week)


def left_join_sales(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = 1
) -> DataFrame:
    """The day-level grid of one week with its sales attached."""
    t = _star(spark, folder)
    grid = build_dense_grid(t.calendar, t.products, None, year, week)
    days, _ = maybe_broadcast(cal.reporting_calendar(t.calendar, year, week).select("dateId").distinct())
    return attach_sales(grid, t.sales.join(days, "dateId", "left_semi"), t.stores)


# The weekly report and its variants.


def grouped_sums(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = None
) -> DataFrame:
    """Totals of the report keys that have at least one counted sale."""
    return report.grouped_sums(_star(spark, folder), year, week)


def weekly_sales(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int | None = None
) -> DataFrame:
    """The dense weekly report."""
    return report.weekly_sales(_star(spark, folder), year, week)


def weekly_sales_one_week(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR, week: int = 1
) -> DataFrame:
    """The dense weekly report for one ISO week number."""
    return report.weekly_sales(_star(spark, folder), year, week)


def weekly_sales_all_years(spark: SparkSession, folder: str) -> DataFrame:
    """The dense weekly report for every calendar year."""
    return report.weekly_sales_all_years(_star(spark, folder))


def weekly_sales_by_country(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense weekly report per store country."""
    return report.weekly_sales_by_country(_star(spark, folder), year)


def weekly_sales_per_product(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense weekly report per product id and channel."""
    return report.weekly_sales_per_product(_star(spark, folder), year)


def weekly_sales_per_store(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense weekly report per store id."""
    return report.weekly_sales_per_store(_star(spark, folder), year)


def weekly_sales_season_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense report per stored season week."""
    return report.weekly_sales_season_week(_star(spark, folder), year)


def weekly_sales_iso_year_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense report per ISO week-year and week."""
    return report.weekly_sales_iso_year_week(_star(spark, folder), year)


def daily_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The dense daily report."""
    return report.daily_sales(_star(spark, folder), year)


# Trends and rankings over the report.


def _report(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return report.weekly_sales(_star(spark, folder), year)


def channel_share_per_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each channel's share of the week's net sales."""
    return trends.channel_share_per_week(_report(spark, folder, year))


def top_categories_per_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The five best-selling attribute triples per week."""
    return trends.top_categories_per_week(_report(spark, folder, year))


def week_over_week_change(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Each week's net sales beside the previous week's."""
    return trends.week_over_week_change(_report(spark, folder, year))


def season_to_date_totals(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Running year-to-date totals per series."""
    return trends.season_to_date_totals(_report(spark, folder, year))


def moving_average_4wk(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Four-week moving average of net sales per series."""
    return trends.moving_average_4wk(_report(spark, folder, year))


def zero_sales_streaks(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Longest run of empty weeks per series."""
    return trends.zero_sales_streaks(_report(spark, folder, year))


def weekly_sales_rollup(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report with channel, triple and division subtotals."""
    return trends.weekly_sales_rollup(_report(spark, folder, year))


def weekly_sales_channel_pivot(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Weekly net sales per triple with one column per channel."""
    return trends.weekly_sales_channel_pivot(_report(spark, folder, year))


def year_over_year_weekly(spark: SparkSession, folder: str, year: int = 2019) -> DataFrame:
    """Each week of ``year`` beside the same week number of the year before."""
    t = _star(spark, folder)
    days = kept_days_all_years(t.calendar).where(F.col("datecalendaryear").isin(year, year - 1))
    two_years = report.dense_report(
        t, days, ["datecalendaryear", "weekNumber"], ["channel"],
        ["division", "gender", "category"], "product", report.BROADCAST_MAX_ROWS,
    )
    return trends.year_over_year_weekly(two_years, year)


# Metrics over matched sale rows.


def return_rate_by_category(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Share of units returned per attribute triple."""
    return sale_metrics.return_rate_by_category(_star(spark, folder), year)


def average_selling_price_weekly(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Average net price per unit per report key."""
    return sale_metrics.average_selling_price_weekly(_star(spark, folder), year)


def weekly_distinct_products(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct products sold per channel and week."""
    return sale_metrics.weekly_distinct_products(_star(spark, folder), year)


def approx_distinct_products_weekly(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Estimated distinct products sold per channel and week."""
    return sale_metrics.approx_distinct_products_weekly(_star(spark, folder), year)


def weekly_active_stores(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Distinct selling stores and net sales per week."""
    return sale_metrics.weekly_active_stores(_star(spark, folder), year)


def top_products_per_week(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The ten products with the highest net sales per week."""
    return sale_metrics.top_products_per_week(_star(spark, folder), year)


def net_sales_median_by_category(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Exact median net amount per division and category."""
    return sale_metrics.net_sales_median_by_category(_star(spark, folder), year)


def approx_net_sales_quantiles(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Approximate net amount percentiles per division and category."""
    return sale_metrics.approx_net_sales_quantiles(_star(spark, folder), year)


def heavy_hitter_products(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Products holding at least 1% of the year's matched sale rows."""
    return sale_metrics.heavy_hitter_products(_star(spark, folder), year)


def stratified_sales_sample(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """A repeatable 1% sample of sale rows within every store."""
    return sale_metrics.stratified_sales_sample(read_table(spark, folder, SALES), 0.01, seed)


def product_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """First and last sale date of every product."""
    return sale_metrics.product_first_last_sale(_star(spark, folder))


def sales_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Product and store keys holding the most sale rows."""
    return sale_metrics.sales_key_skew(read_table(spark, folder, SALES))


# Data quality.


def sales_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows the report drops, by reason."""
    return quality.sales_orphans(_star(spark, folder))


def sales_exact_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows delivered more than once."""
    return quality.sales_exact_repeats(read_table(spark, folder, SALES))


def sale_id_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Sale ids with different values in different rows."""
    return quality.sale_id_conflicts(read_table(spark, folder, SALES))


def sales_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Sales with exact repeats removed."""
    return quality.sales_dedup(read_table(spark, folder, SALES))


def dimension_key_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Dimension keys on more than one row."""
    return quality.dimension_key_repeats(_star(spark, folder))


def attribute_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute values that differ only in case or surrounding spaces."""
    return quality.attribute_spelling_variants(_star(spark, folder))


def products_never_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Products no sale carries."""
    return quality.products_never_sold(_star(spark, folder))


def stores_without_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stores without a sale in the reporting year."""
    return quality.stores_without_sales(_star(spark, folder), year)


def store_channel_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Store ids with rows of different channels, and the sales each channel receives."""
    return quality.store_channel_conflicts(_star(spark, folder))


def late_booked_sales(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Sales booked after sales of later days, per reported week."""
    return quality.late_booked_sales(_star(spark, folder), year)


def report_reconciliation(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report's grand totals against counted and dropped sales."""
    t = _star(spark, folder)
    return quality.report_reconciliation(t, year, report.weekly_sales(t, year))


# Drop files: parsing, validation, merging.


def sales_drop_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Typed sale rows of every drop data line, with lineage."""
    return drops.parse_lines(drops.data_lines(read_drops(spark, folder)))


def sales_drop_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Load well-formed drop lines and keep malformed ones aside; returns the malformed."""
    work = work_folder(spark, "sales_drop_quarantine")
    return drops.split_drops(read_drops(spark, folder), f"{work}/sales", f"{work}/quarantine")


def drop_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, well-formed lines and arrival lag per drop file."""
    anchor = cal.anchor_key(read_table(spark, folder, CALENDAR))
    return drops.arrival_lag(read_drops(spark, folder), anchor)


def sales_drop_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The sales table after merging the well-formed drop lines by saleId."""
    table = f"{work_folder(spark, 'sales_drop_upsert')}/sales"
    merge.write_sales_table(read_table(spark, folder, SALES), table)
    merge.upsert_sales_table(spark, table, read_drops(spark, folder))
    return merge.read_sales_table(spark, table)


def weekly_sales_incremental(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The weekly report refreshed after merging the drops, touched weeks only."""
    work = work_folder(spark, "weekly_sales_incremental")
    t = _star(spark, folder)
    merge.write_sales_table(t.sales, f"{work}/sales")
    merge.write_report(report.weekly_sales(t, year), f"{work}/report")
    return merge.refresh_weekly_report(
        spark, t, f"{work}/sales", f"{work}/report", read_drops(spark, folder), year
    )


def weekly_report_diff(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Report keys whose totals the drops would change, before and after merging them."""
    return merge.drops_report_diff(_star(spark, folder), read_drops(spark, folder), year)


def weekly_report_write(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """The report written partitioned by week, then week 1 rewritten; read back."""
    path = f"{work_folder(spark, 'weekly_report_write')}/report"
    t = _star(spark, folder)
    merge.write_report(report.weekly_sales(t, year), path)
    merge.write_report(report.weekly_sales(t, year, 1), path)
    return merge.read_report(spark, path)


def sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected sales with the first failing check; clean sales are written alongside."""
    return quality.quarantine_sales(_star(spark, folder), f"{work_folder(spark, 'sales_quarantine')}/sales")


def sales_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of every sale with its period of validity, written and read back."""
    path = f"{work_folder(spark, 'sales_history')}/history"
    return history.write_sales_history(read_table(spark, folder, SALES), read_drops(spark, folder), path)


def weekly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly totals as they stood after every drop arrival."""
    return history.weekly_sales_restatements(_star(spark, folder), read_drops(spark, folder))


# The analysts' table and assortment questions.


def sales_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Each sale once with its date and unambiguous attributes, written and read back."""
    return mart.write_sales_mart(_star(spark, folder), f"{work_folder(spark, 'sales_mart')}/mart")


def orphan_product_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The known product that each unknown product id most likely means."""
    return assortment.orphan_product_matches(_star(spark, folder))


def product_abc_classes(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Products classed by their part in the year's net sales."""
    return assortment.product_abc_classes(_star(spark, folder), year)


def price_elasticity(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Reaction of weekly units to prices per division and category."""
    return assortment.price_elasticity(_star(spark, folder), year)


def store_assortment_recommendations(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Products that a store does not sell but similar stores sell well."""
    return assortment.store_assortment_recommendations(_star(spark, folder), year)


# Why sales moved, and what stands out in them.


def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Returned units with the day that had sold them."""
    ship_package(spark)
    return match_returns(read_table(spark, folder, SALES))


def sales_change_drivers(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR + 1) -> DataFrame:
    """The change of net sales since the year before, split by cause."""
    return drivers.sales_change_drivers(_star(spark, folder), year)


def markdown_cost(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """What sales below the regular price cost in each reported week."""
    return drivers.markdown_cost(_star(spark, folder), year)


def unusual_sales_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Weeks whose net sales break the seasonal pattern of a division and channel."""
    return weekly_series.unusual_sales_weeks(_star(spark, folder))


def sales_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a store's part of all units kept its level."""
    ship_package(spark)
    return weekly_series.sales_level_shifts(_star(spark, folder))


# Models.


def return_propensity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out calibration of the return-propensity model."""
    from tillroll.models.returns import return_propensity

    return return_propensity(_star(spark, folder))


def store_clustering(spark: SparkSession, folder: str, year: int = DEFAULT_YEAR) -> DataFrame:
    """Stores clustered by their sales profile over categories and weeks."""
    from tillroll.models.stores import store_clusters

    return store_clusters(_star(spark, folder), year)


def weekly_units_forecast(spark: SparkSession, folder: str, horizon: int = 4) -> DataFrame:
    """Units forecast for the first weeks after the calendar's last year."""
    from tillroll.models.forecast import forecast_units

    t = _star(spark, folder)
    years = report.calendar_years(t.calendar)
    history = report.weekly_sales_all_years(t)
    return forecast_units(history, years[-1], horizon)
