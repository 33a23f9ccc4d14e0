"""SQL statements of the queries, for checking them on another engine.

Each statement is written for DuckDB over views named as the tables
(``calendar_days``, ``products``, ``stores``, ``sale_records``,
``sales_drops``). Most share a prefix: ``reporting_days.sql`` (the reporting
calendar, the kept days, the matched sales and the dense report of the
reporting year), ``drop_lines.sql`` (drop lines parsed, validated and merged
into the sales) or ``mart_rows.sql`` (the sales mart). Queries whose
result is approximate or random have no statement.
"""

from __future__ import annotations

from importlib import resources

#: Query name → (SQL file, shared prefix file or None, parameters).
STATEMENTS = {
    "min_date_id": ("min_date_id.sql", None, {}),
    "filter_year": ("filter_year.sql", "reporting_days.sql", {"year": 2018}),
    "attach_anchor": ("attach_anchor.sql", "reporting_days.sql", {"year": 2018}),
    "day_offset": ("day_offset.sql", "reporting_days.sql", {"year": 2018}),
    "date_from_offset": ("date_from_offset.sql", "reporting_days.sql", {"year": 2018}),
    "filter_week": ("filter_week.sql", "reporting_days.sql", {"year": 2018}),
    "calendar_gaps": ("calendar_gaps.sql", None, {}),
    "reporting_week_spans": ("reporting_week_spans.sql", "reporting_days.sql", {"year": 2018}),
    "rename_keys": ("rename_keys.sql", None, {}),
    "zero_fill": ("zero_fill.sql", None, {}),
    "grouped_sums": ("grouped_sums.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales": ("weekly_sales.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_one_week": ("weekly_sales_one_week.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_all_years": ("weekly_sales_all_years.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_per_product": ("weekly_sales_per_product.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_per_store": ("weekly_sales_per_store.sql", "reporting_days.sql", {"year": 2018}),
    "daily_sales": ("daily_sales.sql", "reporting_days.sql", {"year": 2018}),
    "channel_share_per_week": ("channel_share_per_week.sql", "reporting_days.sql", {"year": 2018}),
    "top_categories_per_week": ("top_categories_per_week.sql", "reporting_days.sql", {"year": 2018}),
    "week_over_week_change": ("week_over_week_change.sql", "reporting_days.sql", {"year": 2018}),
    "moving_average_4wk": ("moving_average_4wk.sql", "reporting_days.sql", {"year": 2018}),
    "zero_sales_streaks": ("zero_sales_streaks.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_rollup": ("weekly_sales_rollup.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_sales_channel_pivot": ("weekly_sales_channel_pivot.sql", "reporting_days.sql", {"year": 2018}),
    "return_rate_by_category": ("return_rate_by_category.sql", "reporting_days.sql", {"year": 2018}),
    "average_selling_price_weekly": ("average_selling_price_weekly.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_distinct_products": ("weekly_distinct_products.sql", "reporting_days.sql", {"year": 2018}),
    "weekly_active_stores": ("weekly_active_stores.sql", "reporting_days.sql", {"year": 2018}),
    "top_products_per_week": ("top_products_per_week.sql", "reporting_days.sql", {"year": 2018}),
    "net_sales_median_by_category": ("net_sales_median_by_category.sql", "reporting_days.sql", {"year": 2018}),
    "product_first_last_sale": ("product_first_last_sale.sql", "reporting_days.sql", {"year": 2018}),
    "sales_key_skew": ("sales_key_skew.sql", "reporting_days.sql", {"year": 2018}),
    "sales_orphans": ("sales_orphans.sql", "reporting_days.sql", {"year": 2018}),
    "sales_exact_repeats": ("sales_exact_repeats.sql", None, {}),
    "sales_dedup": ("sales_dedup.sql", None, {}),
    "sale_id_conflicts": ("sale_id_conflicts.sql", None, {}),
    "dimension_key_repeats": ("dimension_key_repeats.sql", None, {}),
    "attribute_spelling_variants": ("attribute_spelling_variants.sql", "reporting_days.sql", {"year": 2018}),
    "products_never_sold": ("products_never_sold.sql", None, {}),
    "stores_without_sales": ("stores_without_sales.sql", None, {"year": 2018}),
    "report_reconciliation": ("report_reconciliation.sql", "reporting_days.sql", {"year": 2018}),
    "late_booked_sales": ("late_booked_sales.sql", "reporting_days.sql", {"year": 2018}),
    "store_channel_conflicts": ("store_channel_conflicts.sql", None, {}),
    "weekly_report_write": ("weekly_sales.sql", "reporting_days.sql", {"year": 2018}),
    "sales_quarantine": ("sales_quarantine.sql", None, {}),
    "sales_drop_parse": ("sales_drop_parse.sql", "drop_lines.sql", {}),
    "sales_drop_quarantine": ("sales_drop_quarantine.sql", "drop_lines.sql", {}),
    "drop_arrival_lag": ("drop_arrival_lag.sql", "drop_lines.sql", {}),
    "sales_drop_upsert": ("sales_drop_upsert.sql", "drop_lines.sql", {}),
    "sales_mart": ("sales_mart.sql", "mart_rows.sql", {}),
    "sales_history": ("sales_history.sql", "drop_lines.sql", {}),
    "weekly_sales_restatements": ("weekly_sales_restatements.sql", "drop_lines.sql", {}),
    "orphan_product_matches": ("orphan_product_matches.sql", None, {}),
    "product_abc_classes": ("product_abc_classes.sql", "reporting_days.sql", {"year": 2018}),
    "price_elasticity": ("price_elasticity.sql", "reporting_days.sql", {"year": 2018}),
    "return_matching": ("return_matching.sql", None, {}),
    "sales_change_drivers": ("sales_change_drivers.sql", None, {"year": 2019}),
    "markdown_cost": ("markdown_cost.sql", "reporting_days.sql", {"year": 2018}),
    "unusual_sales_weeks": ("unusual_sales_weeks.sql", "mart_rows.sql", {}),
}


def _read(name: str) -> str:
    return resources.files("tillroll.operators").joinpath("sql", name).read_text()


def statement(name: str, **params) -> str:
    """The SQL of query ``name``, with its default parameters overridden by ``params``."""
    file_name, prefix, defaults = STATEMENTS[name]
    values = {**defaults, **params}
    body = _read(file_name)
    if prefix:
        body = _read(prefix) + body
    if "week" not in values:
        values["week"] = "NULL"
    return body.format(**values)


def oracle_statements() -> dict[str, str]:
    """Every query's SQL with its default parameters."""
    return {name: statement(name) for name in STATEMENTS}
