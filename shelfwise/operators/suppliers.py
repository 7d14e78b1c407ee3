"""Supplier reports: performance, delivery metrics and the scorecard with its
grade lists.

The scorecard scores each supplier from three parts: reliability (a null or
zero score counts as 80), revenue generated by its products (one point per
1,000 of revenue, at most 100) and an activity bonus from the last delivery
(20 when within 30 days, 10 within 90). The composite is 0.6 x reliability +
0.3 x revenue score + bonus, at most 100, and is computed in exact decimal
arithmetic so a grade boundary (90, 80, 70, 60) is never missed by a
floating-point rounding error.

As on the store's original scorecard, products and stock are counted once
per (product, line) pair; that fan-out is reproduced from per-product line
counts rather than by building the pairs.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import band, date_literal
from shelfwise.sources.tables import StoreTables


def list_suppliers(t: StoreTables) -> DataFrame:
    """All suppliers with contact details and reliability score, as stored."""
    return t.suppliers.select("supplier_id", "name", "phone", "email", "address", "reliability_score")


def supplier_performance(t: StoreTables) -> DataFrame:
    """Per supplier (also those without products): products supplied and
    their units in stock (reported as current_stock_value; null if none)."""
    per = t.products.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n"), F.sum("stock_quantity").alias("s"))
    return t.suppliers.join(per, "supplier_id", "left").select(
        "supplier_id", "name", "contact_info", F.coalesce("n", F.lit(0)).cast("bigint").alias("products_supplied"),
        F.col("s").cast("bigint").alias("current_stock_value"))


SUPPLIER_PERFORMANCE_SQL = """
SELECT s.supplier_id, s.name, s.contact_info, COUNT(p.product_id) AS products_supplied,
       SUM(p.stock_quantity) AS current_stock_value
FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.supplier_id
GROUP BY s.supplier_id, s.name, s.contact_info
"""


def supplier_delivery_metrics(t: StoreTables) -> DataFrame:
    """Per supplier: products, mean stock, out-of-stock items, coverage
    (100.00 when it has products) and a stock-health label (Good with no
    item out of stock, Warning up to 2, else Critical)."""
    per = t.products.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("n"), F.avg("stock_quantity").alias("avg_stock"),
        F.count_if(F.col("stock_quantity") == 0).alias("oos"))
    out = t.suppliers.join(per, "supplier_id", "left").select(
        "supplier_id", "name", F.coalesce("n", F.lit(0)).cast("bigint").alias("active_products"),
        F.col("avg_stock").cast("double").alias("avg_stock_level"),
        F.coalesce("oos", F.lit(0)).cast("bigint").alias("out_of_stock_items"))
    oos = F.col("out_of_stock_items")
    return out.select(
        "*",
        F.when(F.col("active_products") > 0, F.lit(Decimal("100.00"))).cast("decimal(38,2)").alias("product_coverage"),
        band([(oos == 0, "Good"), (oos <= 2, "Warning")], "Critical").alias("stock_health"),
    )


SUPPLIER_DELIVERY_METRICS_SQL = """
WITH g AS (SELECT s.supplier_id, s.name, COUNT(p.product_id) AS active_products, AVG(p.stock_quantity) AS avg_stock_level,
                  COUNT(*) FILTER (WHERE p.stock_quantity = 0) AS out_of_stock_items
           FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.supplier_id GROUP BY s.supplier_id, s.name)
SELECT *, CASE WHEN active_products > 0 THEN 100.00 END AS product_coverage,
       CASE WHEN out_of_stock_items = 0 THEN 'Good' WHEN out_of_stock_items <= 2 THEN 'Warning' ELSE 'Critical' END AS stock_health
FROM g
"""


def supplier_scorecard(t: StoreTables, as_of: dt.date, corrected: bool = False) -> DataFrame:
    """Score and grade (A+ >= 90, A >= 80, B >= 70, C >= 60, else D) of
    every supplier; see the module notes for the formula. With
    `corrected=True` products and stock count once per product."""
    lines = t.lines().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"))
    per_product = t.products.select("product_id", "supplier_id", "stock_quantity").join(lines, "product_id", "left")
    pairs = F.lit(1) if corrected else F.greatest(F.coalesce("lines", F.lit(0)), F.lit(1))
    per_supplier = per_product.groupBy("supplier_id").agg(
        F.sum(pairs).alias("products_supplied"),
        F.sum(F.col("stock_quantity") * pairs).alias("current_stock_value"),
        F.sum("revenue").alias("_revenue"),
        F.sum(F.coalesce("lines", F.lit(0))).alias("total_items_sold"),
    )
    last = F.col("last_delivery_date")
    activity = band([(last.isNull(), "No Deliveries"),
                     (last >= date_literal(as_of - dt.timedelta(days=30)), "Active"),
                     (last >= date_literal(as_of - dt.timedelta(days=90)), "Moderate")], "Inactive")
    base = (
        t.suppliers.select("supplier_id", F.col("name").alias("supplier_name"), "reliability_score",
                           "last_delivery_date")
        .join(per_supplier, "supplier_id", "left")
        .withColumn("total_revenue_generated", F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)"))
        .withColumn("activity_status", activity)
    )
    rel = F.when(F.coalesce(F.col("reliability_score"), F.lit(0)) == 0, F.lit(80)).otherwise(
        F.col("reliability_score")).cast("decimal(12,2)")
    revenue = F.col("total_revenue_generated")
    revenue_score = F.when(revenue <= 0, F.lit(0).cast("decimal(38,5)")).otherwise(
        F.least(F.lit(100).cast("decimal(38,5)"), (revenue / F.lit(1000)).cast("decimal(38,5)")))
    bonus = F.when(F.col("activity_status") == "Active", F.lit(20)).when(
        F.col("activity_status") == "Moderate", F.lit(10)).otherwise(F.lit(0))
    composite = F.least(F.lit(100).cast("decimal(38,6)"),
                        (F.lit(Decimal("0.6")) * rel + F.lit(Decimal("0.3")) * revenue_score + bonus)
                        .cast("decimal(38,6)"))
    scored = base.withColumn("_score", composite)
    s = F.col("_score")
    grade = band([(s >= 90, "A+"), (s >= 80, "A"), (s >= 70, "B"), (s >= 60, "C")], "D")
    return scored.select(
        "supplier_id", "supplier_name", "reliability_score",
        F.coalesce("products_supplied", F.lit(0)).cast("bigint").alias("products_supplied"),
        F.col("current_stock_value").cast("bigint"), "total_revenue_generated",
        F.coalesce("total_items_sold", F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.col("last_delivery_date").alias("last_delivery"), "activity_status",
        s.cast("double").alias("composite_score"), grade.alias("grade"),
    )


SUPPLIER_SCORECARD_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_items),
g AS (SELECT s.supplier_id, s.name AS supplier_name, s.reliability_score, COUNT(p.product_id) AS products_supplied,
             SUM(p.stock_quantity) AS current_stock_value, COALESCE(SUM(l.quantity * l.unit_price), 0) AS total_revenue_generated,
             COUNT(DISTINCT l.sale_item_id) AS total_items_sold, s.last_delivery_date AS last_delivery
      FROM suppliers s LEFT JOIN products p ON p.supplier_id = s.supplier_id LEFT JOIN l ON l.product_id = p.product_id
      GROUP BY s.supplier_id, s.name, s.reliability_score, s.last_delivery_date),
a AS (SELECT *, CASE WHEN last_delivery IS NULL THEN 'No Deliveries'
                     WHEN last_delivery >= DATE '2025-12-02' THEN 'Active'
                     WHEN last_delivery >= DATE '2025-10-03' THEN 'Moderate' ELSE 'Inactive' END AS activity_status FROM g),
sc AS (SELECT *, LEAST(100, 0.6 * CASE WHEN COALESCE(reliability_score, 0) = 0 THEN 80 ELSE reliability_score END
                   + 0.3 * CASE WHEN total_revenue_generated <= 0 THEN 0 ELSE LEAST(100, total_revenue_generated / 1000) END
                   + CASE activity_status WHEN 'Active' THEN 20 WHEN 'Moderate' THEN 10 ELSE 0 END) AS composite_score FROM a)
SELECT *, CASE WHEN composite_score >= 90 THEN 'A+' WHEN composite_score >= 80 THEN 'A' WHEN composite_score >= 70 THEN 'B'
               WHEN composite_score >= 60 THEN 'C' ELSE 'D' END AS grade
FROM sc
"""


def top_suppliers(t: StoreTables, as_of: dt.date, n: int = 3, scorecard: DataFrame | None = None) -> DataFrame:
    """The `n` highest-revenue suppliers graded A or A+ (ties to the
    smaller id)."""
    sc = scorecard if scorecard is not None else supplier_scorecard(t, as_of)
    return (
        sc.where(F.col("grade").isin("A+", "A"))
        .orderBy(F.col("total_revenue_generated").desc(), F.col("supplier_id").asc()).limit(n)
        .select("supplier_id", "supplier_name", "total_revenue_generated", "composite_score", "grade")
    )


TOP_SUPPLIERS_SQL = """
SELECT supplier_id, supplier_name, total_revenue_generated, composite_score, grade
FROM (""" + SUPPLIER_SCORECARD_SQL + """) WHERE grade IN ('A+', 'A')
ORDER BY total_revenue_generated DESC, supplier_id LIMIT 3
"""


def suppliers_needing_attention(t: StoreTables, as_of: dt.date, scorecard: DataFrame | None = None) -> DataFrame:
    """Suppliers graded C or D."""
    sc = scorecard if scorecard is not None else supplier_scorecard(t, as_of)
    return sc.where(F.col("grade").isin("C", "D")).select(
        "supplier_id", "supplier_name", "composite_score", "grade", "activity_status")


SUPPLIERS_NEEDING_ATTENTION_SQL = """
SELECT supplier_id, supplier_name, composite_score, grade, activity_status
FROM (""" + SUPPLIER_SCORECARD_SQL + """) WHERE grade IN ('C', 'D')
"""


def inactive_supplier_count(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Suppliers whose last delivery is known and more than 90 days before
    `as_of`."""
    cutoff = date_literal(as_of - dt.timedelta(days=90))
    return t.suppliers.agg(F.count_if(F.col("last_delivery_date") < cutoff).alias("inactive_suppliers"))


INACTIVE_SUPPLIER_COUNT_SQL = """
SELECT COUNT(*) FILTER (WHERE last_delivery_date < DATE '2025-10-03') AS inactive_suppliers FROM suppliers
"""
