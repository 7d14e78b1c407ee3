"""Notifications and one-row store dashboards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import ts_literal
from shelfwise.sources.tables import StoreTables


def unread_notifications(t: StoreTables) -> DataFrame:
    """Notifications whose status is exactly 'unread' (case and spaces
    matter), newest first when displayed."""
    return t.notifications.where(F.col("status") == "unread").select(
        "notification_id", "message", "created_at", "notification_type")


UNREAD_NOTIFICATIONS_SQL = """
SELECT notification_id, message, created_at, notification_type FROM notifications WHERE status = 'unread'
"""


def notification_feed(t: StoreTables, limit: int = 50) -> DataFrame:
    """The `limit` newest notifications (no time last, then larger id
    first) with the name of their product."""
    newest = t.notifications.orderBy(F.col("created_at").desc_nulls_last(),
                                     F.col("notification_id").desc()).limit(limit)
    # `newest` has at most `limit` rows, so it is broadcast and the product
    # table is streamed past it (right join): products are never shuffled.
    names = t.products.select("product_id", F.col("name").alias("product_name"))
    return names.join(F.broadcast(newest), "product_id", "right").select(
        "notification_id", "message", "status", "notification_type", "created_at", "product_name")


NOTIFICATION_FEED_SQL = """
SELECT n.notification_id, n.message, n.status, n.notification_type, n.created_at, p.name AS product_name
FROM (SELECT * FROM notifications ORDER BY created_at DESC NULLS LAST, notification_id DESC LIMIT 50) n
LEFT JOIN products p ON n.product_id = p.product_id
"""


def _on_day(as_of: dt.date):
    # A range on the timestamp rather than to_date(...) = day, so that it
    # can be pushed into the Parquet scan.
    t = F.col("sale_time")
    return (t >= ts_literal(as_of)) & (t < ts_literal(as_of + dt.timedelta(days=1)))


def dashboard_stats(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Products, receipts, revenue (0 if none), products at or below their
    threshold, and revenue of the `as_of` day (0 if none), in one row."""
    zero = F.lit(0).cast("decimal(38,2)")
    p = t.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.count_if(F.col("stock_quantity") <= F.col("low_stock_threshold")).alias("low_stock_count"))
    s = t.receipts().agg(
        F.count(F.lit(1)).alias("total_sales"),
        F.coalesce(F.sum("total_amount").cast("decimal(38,2)"), zero).alias("total_revenue"),
        F.coalesce(F.sum(F.when(_on_day(as_of), F.col("total_amount"))).cast("decimal(38,2)"), zero)
        .alias("today_sales"))
    return p.crossJoin(s).select("total_products", "total_sales", "total_revenue", "low_stock_count", "today_sales")


DASHBOARD_STATS_SQL = """
WITH s AS (SELECT DISTINCT * FROM pos_sales)
SELECT (SELECT COUNT(*) FROM products) AS total_products, (SELECT COUNT(*) FROM s) AS total_sales,
       (SELECT COALESCE(SUM(total_amount), 0) FROM s) AS total_revenue,
       (SELECT COUNT(*) FROM products WHERE stock_quantity <= low_stock_threshold) AS low_stock_count,
       (SELECT COALESCE(SUM(total_amount), 0) FROM s WHERE CAST(sale_time AS DATE) = DATE '2025-12-31') AS today_sales
"""


def store_stats(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Products, receipts of the `as_of` day (a count), employees,
    customers, unread alerts and units in stock, in one row."""
    p = t.products.agg(F.count(F.lit(1)).alias("total_products"),
                       F.sum("stock_quantity").cast("bigint").alias("total_inventory"))
    # Filter first, then count distinct ids: only the day's receipts shuffle.
    today = t.pos_sales.where(_on_day(as_of)).agg(F.countDistinct("sale_id").alias("today_sales"))
    e = t.employees.agg(F.count(F.lit(1)).alias("total_employees"))
    c = t.customers.agg(F.count(F.lit(1)).alias("total_customers"))
    n = t.notifications.agg(F.count_if(F.col("status") == "unread").alias("unread_alerts"))
    return (p.crossJoin(today).crossJoin(e).crossJoin(c).crossJoin(n)
            .select("total_products", "today_sales", "total_employees", "total_customers", "unread_alerts",
                    "total_inventory"))


STORE_STATS_SQL = """
SELECT (SELECT COUNT(*) FROM products) AS total_products,
       (SELECT COUNT(DISTINCT sale_id) FROM pos_sales WHERE CAST(sale_time AS DATE) = DATE '2025-12-31') AS today_sales,
       (SELECT COUNT(*) FROM employees) AS total_employees, (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT COUNT(*) FROM notifications WHERE status = 'unread') AS unread_alerts,
       (SELECT SUM(stock_quantity) FROM products) AS total_inventory
"""
