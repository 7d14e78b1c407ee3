"""Customer and employee reports: lists, customer value, purchase history and
cashier performance.

Receipts are aggregated by customer or employee before the join to the
people tables, so the join sees one row per person. Per-customer histories
use a skew-safe top-N (see `top_n_per_group`): a few loyal customers hold
several percent of all receipts and must not land in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import days_before, ratio_half_up
from shelfwise.functions.frames import top_n_per_group
from shelfwise.sources.tables import StoreTables


def _ordered(df: DataFrame, order_by: str | None) -> DataFrame:
    return df.orderBy(F.col(order_by).asc_nulls_last(), df.columns[0]) if order_by else df


def list_customers(t: StoreTables, order_by: str | None = None) -> DataFrame:
    """All customers with their contact details, as stored (sorted by
    `order_by`, e.g. "name" for the counter screen, when given)."""
    return _ordered(t.customers.select("customer_id", "name", "phone", "email", "address", "created_at"), order_by)


def list_employees(t: StoreTables, order_by: str | None = None) -> DataFrame:
    """All employees; only id, name, role and username (no credentials)."""
    return _ordered(t.employees.select("employee_id", "name", "role", "username"), order_by)


def _per_customer(t: StoreTables) -> DataFrame:
    return t.receipts().where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_visits"), F.sum("total_amount").alias("_spent"),
        F.max("sale_time").alias("last_visit"))


def customer_analytics(t: StoreTables) -> DataFrame:
    """Per customer with at least one receipt: visits, money spent, last visit."""
    return t.customers.join(_per_customer(t), "customer_id").select(
        "customer_id", "name", "phone", "email", "total_visits",
        F.col("_spent").cast("decimal(38,2)").alias("total_spent"), "last_visit")


def customer_lifetime_value(t: StoreTables) -> DataFrame:
    """Per customer with receipts: visits, lifetime value, exact average
    visit value rounded half up to cents, last visit."""
    return t.customers.join(_per_customer(t), "customer_id").select(
        "customer_id", "name", "phone", "total_visits",
        F.col("_spent").cast("decimal(38,2)").alias("lifetime_value"),
        ratio_half_up(F.col("_spent"), F.col("total_visits"), 2).cast("decimal(38,2)").alias("avg_visit_value"),
        "last_visit")


def customer_purchase_history(t: StoreTables, limit: int = 20) -> DataFrame:
    """For every customer, the `limit` newest receipts served by a known
    cashier (newest first, no time last, then larger sale_id first)."""
    served = (
        t.receipts()
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
        .join(t.employees.select("employee_id", F.col("name").alias("cashier")), "employee_id")
    )
    order = [F.col("sale_time").desc_nulls_last(), F.col("sale_id").desc()]
    ranked = top_n_per_group(served, ["customer_id"], order, limit, rank_col="rank", salt_col="sale_id")
    return ranked.select("customer_id", F.col("rank").cast("int"), "sale_id", "sale_time", "total_amount",
                         "payment_method", "cashier")


CUSTOMER_PURCHASE_HISTORY_SQL = """
WITH r AS (SELECT s.*, e.name AS cashier,
                  row_number() OVER (PARTITION BY s.customer_id ORDER BY s.sale_time DESC NULLS LAST, s.sale_id DESC) AS rank
           FROM (SELECT DISTINCT * FROM pos_sales) s JOIN employees e ON s.employee_id = e.employee_id
           WHERE s.customer_id IN (SELECT customer_id FROM customers))
SELECT customer_id, CAST(rank AS INTEGER) AS rank, sale_id, sale_time, total_amount, payment_method, cashier
FROM r WHERE rank <= 20
"""


def employee_performance(t: StoreTables, as_of: dt.date, days: int = 30) -> DataFrame:
    """Per employee with receipts since midnight of `as_of` minus `days`:
    receipts processed, revenue and exact average receipt."""
    per = (
        t.receipts(F.col("sale_time") >= days_before(as_of, days))
        .groupBy("employee_id").agg(F.count(F.lit(1)).alias("sales_processed"),
                                    F.sum("total_amount").alias("_revenue"))
    )
    return t.employees.join(per, "employee_id").select(
        "employee_id", "name", "role", "sales_processed",
        F.col("_revenue").cast("decimal(38,2)").alias("total_revenue"),
        ratio_half_up(F.col("_revenue"), F.col("sales_processed"), 2).cast("decimal(38,2)").alias("avg_sale_value"))
