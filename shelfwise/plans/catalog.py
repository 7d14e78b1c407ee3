"""Every report and job as a function of (spark, tables folder).

These are the entry points a scheduler or notebook calls. Each reads the
store tables below `tables_dir` with their declared schemas and returns the
result DataFrame without running it. Date parameters default to the report
dates used throughout the documentation: the day after the sales history ends
(2026-01-01) for stock reports and its last day (2025-12-31) for the
day-based dashboards; jobs that stamp a run time use 2026-01-08 09:00.
Jobs that must store results write below the session's checkpoint folder
unless an output folder is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import (admission, alerts, categories, change_feed, checks, customer_merge, forecast, maintenance,
                                  people, posting, purchasing, reach, sales, suppliers)
from shelfwise.operators import inventory as inv
from shelfwise.plans import ingest, inventory_run
from shelfwise.session import scratch_path
from shelfwise.sinks import export, snapshot
from shelfwise.sources import database
from shelfwise.sources.tables import StoreTables
from shelfwise.streaming.daily_sales import read_daily_sales, start_daily_sales_stream
from shelfwise.streaming.post_sales import SalePosting, start_post_sales_stream
from shelfwise.streaming.stock_alerts import StockAlerts, start_stock_alert_stream

REPORT_DATE = dt.date(2026, 1, 1)
LAST_SALES_DAY = dt.date(2025, 12, 31)
RUN_TIME = dt.datetime(2026, 1, 8, 9, 0, 0)
# The last week, quarter and two years of the sales history.
REACH_RANGES = ((dt.date(2025, 12, 25), LAST_SALES_DAY), (dt.date(2025, 10, 1), LAST_SALES_DAY), (dt.date(2024, 1, 1), LAST_SALES_DAY))


def _t(spark: SparkSession, tables_dir: str) -> StoreTables:
    return StoreTables.read(spark, tables_dir)


# Sales


def daily_sales_report(spark: SparkSession, tables_dir: str, start: dt.date | None = None,
                       end: dt.date | None = None) -> DataFrame:
    return sales.daily_sales_report(_t(spark, tables_dir), start, end)


def best_selling_products(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return sales.best_selling_products(_t(spark, tables_dir), n)


def category_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.category_sales_report(_t(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.peak_hours(_t(spark, tables_dir))


def seasonal_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.seasonal_trends(_t(spark, tables_dir))


def sales_by_date(spark: SparkSession, tables_dir: str, as_of: dt.date = LAST_SALES_DAY,
                  days: int = 7) -> DataFrame:
    return sales.sales_by_date(_t(spark, tables_dir), as_of, days)


def recent_sales(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return sales.recent_sales(_t(spark, tables_dir), limit)


def sale_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sale_details(_t(spark, tables_dir))


def category_monthly_trends(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                            months: int = 6) -> DataFrame:
    return sales.category_monthly_trends(_t(spark, tables_dir), as_of, months)


def category_trend_head(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                        months: int = 6, n: int = 12) -> DataFrame:
    return sales.category_trend_head(_t(spark, tables_dir), as_of, months, n)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.payment_method_mix(_t(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str, min_receipts: int = 5) -> DataFrame:
    return sales.products_bought_together(_t(spark, tables_dir), min_receipts)


# Inventory

def view_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.view_products(_t(spark, tables_dir))


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.product_catalog(_t(spark, tables_dir))


def flag_low_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.flag_low_stock(_t(spark, tables_dir))


def low_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.low_stock_alerts(_t(spark, tables_dir))


def low_stock_report(spark: SparkSession, tables_dir: str, threshold: int = 10) -> DataFrame:
    return inv.low_stock_report(_t(spark, tables_dir), threshold)


def out_of_stock_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.out_of_stock_alerts(_t(spark, tables_dir))


def restock_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.restock_worklist(_t(spark, tables_dir))


def inventory_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.inventory_metrics(_t(spark, tables_dir))


def inventory_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return inv.inventory_health(_t(spark, tables_dir))


def predictive_restocking(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                          days: int = 7) -> DataFrame:
    return inv.predictive_restocking(_t(spark, tables_dir), as_of, days)


def dead_stock(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.dead_stock(_t(spark, tables_dir), as_of)


def dead_stock_summary(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.dead_stock_summary(_t(spark, tables_dir), as_of)


def inventory_age(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.inventory_age(_t(spark, tables_dir), as_of)


def inventory_age_status(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                         n: int = 15) -> DataFrame:
    return inv.inventory_age_status(_t(spark, tables_dir), as_of, n)


def clearance_candidates(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.clearance_candidates(_t(spark, tables_dir), as_of)


def clearance_pricing(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.clearance_pricing(_t(spark, tables_dir), as_of)


def slow_moving_stock(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, days: int = 90,
                      limit: int = 20) -> DataFrame:
    return inv.slow_moving_stock(_t(spark, tables_dir), as_of, days, limit)


def slow_moving_risk(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, days: int = 90,
                     limit: int = 20) -> DataFrame:
    return inv.slow_moving_risk(_t(spark, tables_dir), as_of, days, limit)


def stock_turnover(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, days: int = 30,
                   limit: int = 15) -> DataFrame:
    return inv.stock_turnover(_t(spark, tables_dir), as_of, days, limit)


def turnover_display(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, days: int = 30,
                     limit: int = 15) -> DataFrame:
    return inv.turnover_display(_t(spark, tables_dir), as_of, days, limit)


def inventory_action_totals(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return inv.inventory_action_totals(_t(spark, tables_dir), as_of)


def demand_forecast(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                    horizon: int = 7, weeks: int = 4) -> DataFrame:
    return forecast.demand_forecast(_t(spark, tables_dir), as_of, horizon, weeks)


def inventory_optimization_run(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE,
                               out_dir: str | None = None) -> DataFrame:
    """Stores the reports below `out_dir` (default: a fresh folder below the
    session's checkpoint folder) and returns their row counts."""
    out = out_dir or scratch_path(spark, "inventory-reports")
    return inventory_run.inventory_optimization_run(_t(spark, tables_dir), as_of, out)


# Categories and suppliers

def list_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.list_categories(_t(spark, tables_dir))


def category_inventory_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_inventory_share(_t(spark, tables_dir))


def category_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_performance(_t(spark, tables_dir))


def category_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_revenue_share(_t(spark, tables_dir))


def categories_without_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.categories_without_sales(_t(spark, tables_dir))


def category_stock_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_stock_health(_t(spark, tables_dir))


def category_health_bands(spark: SparkSession, tables_dir: str) -> DataFrame:
    return categories.category_health_bands(_t(spark, tables_dir))


def approx_category_transactions(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    return categories.approx_category_transactions(_t(spark, tables_dir), rsd)


def list_suppliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.list_suppliers(_t(spark, tables_dir))


def supplier_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_performance(_t(spark, tables_dir))


def supplier_delivery_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return suppliers.supplier_delivery_metrics(_t(spark, tables_dir))


def supplier_scorecard(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return suppliers.supplier_scorecard(_t(spark, tables_dir), as_of)


def top_suppliers(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return suppliers.top_suppliers(_t(spark, tables_dir), as_of)


def suppliers_needing_attention(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return suppliers.suppliers_needing_attention(_t(spark, tables_dir), as_of)


def inactive_supplier_count(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE) -> DataFrame:
    return suppliers.inactive_supplier_count(_t(spark, tables_dir), as_of)


def supplier_fill_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchasing.supplier_fill_rate(_t(spark, tables_dir))


def supplier_lead_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return purchasing.supplier_lead_times(_t(spark, tables_dir))


# People, notifications, dashboards

def list_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.list_customers(_t(spark, tables_dir))


def list_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.list_employees(_t(spark, tables_dir))


def customer_analytics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.customer_analytics(_t(spark, tables_dir))


def customer_lifetime_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return people.customer_lifetime_value(_t(spark, tables_dir))


def customer_purchase_history(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return people.customer_purchase_history(_t(spark, tables_dir), limit)


def employee_performance(spark: SparkSession, tables_dir: str, as_of: dt.date = LAST_SALES_DAY,
                         days: int = 30) -> DataFrame:
    return people.employee_performance(_t(spark, tables_dir), as_of, days)


def unread_notifications(spark: SparkSession, tables_dir: str) -> DataFrame:
    return alerts.unread_notifications(_t(spark, tables_dir))


def notification_feed(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    return alerts.notification_feed(_t(spark, tables_dir), limit)


def dashboard_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = LAST_SALES_DAY) -> DataFrame:
    return alerts.dashboard_stats(_t(spark, tables_dir), as_of)


def store_stats(spark: SparkSession, tables_dir: str, as_of: dt.date = LAST_SALES_DAY) -> DataFrame:
    return alerts.store_stats(_t(spark, tables_dir), as_of)


# Constraint checks

def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_not_null(_t(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_unique_keys(_t(spark, tables_dir))


def check_value_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_value_ranges(_t(spark, tables_dir))


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_domains(_t(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_foreign_keys(_t(spark, tables_dir))


def check_line_subtotals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_line_subtotals(_t(spark, tables_dir))


def check_sale_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_sale_totals(_t(spark, tables_dir))


def check_reliability_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checks.check_reliability_range(_t(spark, tables_dir))


def check_constraints(spark: SparkSession, tables_dir: str, write_to: str | None = None) -> DataFrame:
    """Counts per table and check; the violating rows are written below
    `write_to` (default: a fresh folder below the checkpoint folder)."""
    return checks.check_constraints(_t(spark, tables_dir), write_to or scratch_path(spark, "violations"))


# Maintenance jobs: each writes its report, then the new table states, the rows
# to append and the rejected requests, below `out_dir` (by default a fresh folder
# below the checkpoint folder), and returns the report.

def _job(result: maintenance.JobResult, out_dir: str | None) -> DataFrame:
    spark = result.report.sparkSession
    root = out_dir or scratch_path(spark, "job")
    result.report.write.parquet(f"{root}/report")
    result.write(root)
    return spark.read.schema(result.report.schema).parquet(f"{root}/report")


def adjust_stock(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.adjust_stock(_t(spark, tables_dir)), out_dir)


def set_stock_levels(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.set_stock_levels(_t(spark, tables_dir)), out_dir)


def set_product_thresholds(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.set_product_thresholds(_t(spark, tables_dir)), out_dir)


def set_category_threshold(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.set_category_threshold(_t(spark, tables_dir)), out_dir)


def set_supplier_reliability(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.set_supplier_reliability(_t(spark, tables_dir)), out_dir)


def apply_clearance_prices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.apply_clearance_prices(_t(spark, tables_dir)), out_dir)


def delete_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.delete_customers(_t(spark, tables_dir)), out_dir)


def delete_employees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.delete_employees(_t(spark, tables_dir)), out_dir)


def apply_change_feed(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(change_feed.apply_change_feed(_t(spark, tables_dir)), out_dir)


def merge_duplicate_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(customer_merge.merge_duplicate_customers(_t(spark, tables_dir)), out_dir)


def purge_old_sales(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, days: int = 365,
                    out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.purge_old_sales(_t(spark, tables_dir), as_of, days), out_dir)


def mark_notifications_read(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TIME,
                            out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.mark_notifications_read(_t(spark, tables_dir), run_ts), out_dir)


def create_low_stock_notifications(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TIME,
                                   out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.create_low_stock_notifications(_t(spark, tables_dir), run_ts), out_dir)


def create_notifications(spark: SparkSession, tables_dir: str, run_ts: dt.datetime = RUN_TIME,
                         out_dir: str | None = None) -> DataFrame:
    return _job(maintenance.create_notifications(_t(spark, tables_dir), run_ts), out_dir)


def receive_deliveries(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(purchasing.receive_deliveries(_t(spark, tables_dir)), out_dir)


def new_product_defaults(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(admission.new_product_defaults(_t(spark, tables_dir)), out_dir)


def add_products(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(admission.add_products(_t(spark, tables_dir)), out_dir)


def add_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(admission.add_customers(_t(spark, tables_dir)), out_dir)


def add_employees(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(admission.add_employees(_t(spark, tables_dir)), out_dir)


# Sale posting

def explode_sale_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.explode_sale_requests(_t(spark, tables_dir))


def cart_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.cart_merge(_t(spark, tables_dir))


def cart_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posting.cart_totals(_t(spark, tables_dir))


def post_sales(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(posting.post_sales(_t(spark, tables_dir)), out_dir)


def post_sales_sequential(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _job(posting.post_sales_sequential(_t(spark, tables_dir)), out_dir)


# Storage

def export_report(spark: SparkSession, tables_dir: str, fmt: str = "csv", out_dir: str | None = None,
                  report: str = "category_sales_report") -> DataFrame:
    """Exports the result of the catalog job named `report` (by default
    revenue by category) below `out_dir` as csv, json or markdown."""
    job = globals().get(report)
    if job is None or report in ("export_report", "import_from_database") or report.startswith("_"):
        raise ValueError(f"unknown report: {report!r}")
    return export.export_report(job(spark, tables_dir), out_dir or scratch_path(spark, f"export-{fmt}"), fmt)


def snapshot_tables(spark: SparkSession, tables_dir: str, snapshot_dir: str | None = None) -> DataFrame:
    """Copies products, pos_sales, customers and employees below
    `snapshot_dir` and returns the rows written per table."""
    return snapshot.snapshot_tables(_t(spark, tables_dir), snapshot_dir or scratch_path(spark, "snapshot"))


def ingest_store_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reads the raw tables, drops re-delivered copies, quarantines rows
    that break column rules and writes clean tables below `out_dir`;
    returns rows read, duplicates, quarantined and clean per table."""
    return ingest.ingest_store_tables(spark, tables_dir, out_dir or scratch_path(spark, "ingest"))


# Continuous jobs, run over the tables folder until it is drained

def daily_sales_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the daily-sales stream over the pos_sales file(s) of `tables_dir`
    until it is idle and returns the daily table it keeps."""
    root = out_dir or scratch_path(spark, "daily-sales-stream")
    start_daily_sales_stream(spark, f"{tables_dir}/pos_sales.parquet", f"{root}/daily",
                             f"{root}/checkpoint").awaitTermination()
    return read_daily_sales(spark, f"{root}/daily")


def post_sales_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the posting stream over the sale_requests file(s) of
    `tables_dir` until it is idle and returns the verdict per sale_id."""
    root = out_dir or scratch_path(spark, "post-sales-stream")
    posting = SalePosting(_t(spark, tables_dir), f"{root}/state")
    start_post_sales_stream(posting, f"{tables_dir}/sale_requests.parquet", f"{root}/checkpoint").awaitTermination()
    return posting.report()


def low_stock_alert_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the alert stream over the change_requests file(s) of `tables_dir`
    until it is idle and returns its alerts."""
    root = out_dir or scratch_path(spark, "low-stock-alert-stream")
    alerts = StockAlerts(_t(spark, tables_dir), f"{root}/state")
    start_stock_alert_stream(alerts, f"{tables_dir}/change_requests.parquet", f"{root}/checkpoint").awaitTermination()
    return alerts.alerts()


def import_from_database(spark: SparkSession, url: str, out_dir: str | None = None,
                         properties: dict[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Copies the store tables from the database at JDBC `url` below
    `out_dir` and returns rows written per table."""
    return database.import_from_database(spark, url, out_dir or scratch_path(spark, "imported"), properties,
                                         num_partitions=num_partitions)


def restock_plan(spark: SparkSession, tables_dir: str, as_of: dt.date = REPORT_DATE, horizon: int = 7,
                 weeks: int = 4) -> DataFrame:
    return forecast.restock_plan(_t(spark, tables_dir), as_of, horizon, weeks)


def category_customer_reach(spark: SparkSession, tables_dir: str, ranges=REACH_RANGES, out_dir: str | None = None) -> DataFrame:
    """Stores one sketch of customers per category and day below `out_dir`
    and answers every range of days from them."""
    path = out_dir or scratch_path(spark, "category-reach")
    reach.store_category_sketches(_t(spark, tables_dir), path)
    return reach.category_customer_reach(spark, path, ranges)
