"""Inventory reports: stock alerts, restocking, dead and slow-moving stock,
inventory age, clearance pricing, turnover and the catalogue summary.

All sales-based reports start from one per-product summary of the sale
history (`product_sales_summary`): lines are joined to their receipts once and
every figure a report needs (last sale, units all time, units and revenue
inside each look-back window) is taken in a single aggregate by product.
That aggregate is combined map-side, so the skew of popular products never
reaches a single task, and its output has one row per product, which makes
the remaining joins small.

Rules kept on purpose:

* Look-back windows keep a line when its receipt time is at or after the
  window start *or is unknown* (no receipt, or a receipt without time); a
  product with lines but none inside the window drops out of the windowed
  reports, while a product that never sold stays in with zero units.
* Days of supply divide stock by units sold as integers, truncated toward
  zero, before multiplying by the window length, so they are whole
  multiples of the window.
* Elapsed days are whole days between two instants, truncated (30 July
  10:00 to 2 August 00:00 is 2 days).
* 999 stands for "never sold" in day counts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import band, days_before, elapsed_days, int_div, ts_literal
from shelfwise.sources.tables import StoreTables

NEVER = 999


def product_sales_summary(t: StoreTables, as_of: dt.date, windows: Sequence[int] = (7, 30, 90)) -> DataFrame:
    """One row per product that has at least one line.

    Columns: product_id, last_sale (latest known receipt time), total_sold
    (units over all lines), and for each window w: kept_w (lines whose
    receipt time is unknown or at/after midnight of as_of minus w days),
    units_w and revenue_w over those lines.
    """
    receipts = t.receipts_by_line_tasks().select("sale_id", "sale_time")
    paired = t.lines().select("sale_id", "product_id", "quantity", "unit_price").join(receipts, "sale_id", "left")
    aggs = [F.max("sale_time").alias("last_sale"), F.sum("quantity").alias("total_sold")]
    for w in windows:
        inside = F.col("sale_time").isNull() | (F.col("sale_time") >= days_before(as_of, w))
        aggs += [
            F.count(F.when(inside, F.lit(1))).alias(f"kept_{w}"),
            F.sum(F.when(inside, F.col("quantity"))).alias(f"units_{w}"),
            F.sum(F.when(inside, F.col("quantity") * F.col("unit_price"))).alias(f"revenue_{w}"),
        ]
    return paired.groupBy("product_id").agg(*aggs)


def _with_category(products: DataFrame, t: StoreTables, name: str = "category") -> DataFrame:
    return products.join(t.categories.select("category_id", F.col("name").alias(name)), "category_id", "left")


def _value() -> F.Column:
    return (F.col("stock_quantity") * F.col("price")).cast("decimal(23,2)").alias("inventory_value")


def _summary(t: StoreTables, as_of: dt.date, summary: DataFrame | None) -> DataFrame:
    return summary if summary is not None else product_sales_summary(t, as_of, ())


def _windowed(t: StoreTables, as_of: dt.date, days: int, summary: DataFrame | None) -> DataFrame:
    """The summary with the `days` window, reusing `summary` when it has it."""
    if summary is not None and f"kept_{days}" in summary.columns:
        return summary
    return product_sales_summary(t, as_of, (days,))


# Plain product lists and stock alerts


def view_products(t: StoreTables) -> DataFrame:
    """All products with price, stock and low-stock threshold."""
    return t.products.select("product_id", "name", "price", "stock_quantity", "low_stock_threshold")


def product_catalog(t: StoreTables) -> DataFrame:
    """Products with category and supplier names; a missing barcode shows '-'."""
    return (
        _with_category(t.products, t)
        .join(t.suppliers.select("supplier_id", F.col("name").alias("supplier")), "supplier_id", "left")
        .select("product_id", "name", F.coalesce("barcode", F.lit("-")).alias("barcode"), "price",
                "stock_quantity", "low_stock_threshold", "category", "supplier")
    )


PRODUCT_CATALOG_SQL = """
SELECT p.product_id, p.name, COALESCE(p.barcode, '-') AS barcode, p.price, p.stock_quantity,
       p.low_stock_threshold, c.name AS category, s.name AS supplier
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN suppliers s ON p.supplier_id = s.supplier_id
"""


def flag_low_stock(t: StoreTables) -> DataFrame:
    """Every product with `low_stock` = stock at or below its threshold (the
    product screen's rule); a null threshold gives false."""
    flag = F.coalesce(F.col("stock_quantity") <= F.col("low_stock_threshold"), F.lit(False))
    return t.products.select("product_id", "stock_quantity", "low_stock_threshold", flag.alias("low_stock"))


FLAG_LOW_STOCK_SQL = """
SELECT product_id, stock_quantity, low_stock_threshold,
       COALESCE(stock_quantity <= low_stock_threshold, false) AS low_stock FROM products
"""


def low_stock_alerts(t: StoreTables) -> DataFrame:
    """Products strictly below their low-stock threshold."""
    return t.products.where(F.col("stock_quantity") < F.col("low_stock_threshold")).select(
        "product_id", "name", "stock_quantity", "low_stock_threshold")


LOW_STOCK_ALERTS_SQL = """
SELECT product_id, name, stock_quantity, low_stock_threshold FROM products
WHERE stock_quantity < low_stock_threshold
"""


def low_stock_report(t: StoreTables, threshold: int = 10) -> DataFrame:
    """Products below their own threshold and below the report threshold."""
    return low_stock_alerts(t).where(F.col("stock_quantity") < F.lit(threshold))


LOW_STOCK_REPORT_SQL = LOW_STOCK_ALERTS_SQL + " AND stock_quantity < 10"


def out_of_stock_alerts(t: StoreTables) -> DataFrame:
    """Products with exactly zero units (negative stock is not listed)."""
    return t.products.where(F.col("stock_quantity") == 0).select("product_id", "name")


OUT_OF_STOCK_ALERTS_SQL = "SELECT product_id, name FROM products WHERE stock_quantity = 0"


def restock_worklist(t: StoreTables) -> DataFrame:
    """Products below threshold with the supplier to call; products of
    unknown suppliers are left out."""
    sup = t.suppliers.select("supplier_id", F.col("name").alias("supplier"), "contact_info")
    return (
        t.products.where(F.col("stock_quantity") < F.col("low_stock_threshold"))
        .join(sup, "supplier_id")
        .select("product_id", "name", "stock_quantity", "low_stock_threshold", "supplier", "contact_info")
    )


RESTOCK_WORKLIST_SQL = """
SELECT p.product_id, p.name, p.stock_quantity, p.low_stock_threshold, s.name AS supplier, s.contact_info
FROM products p JOIN suppliers s ON p.supplier_id = s.supplier_id
WHERE p.stock_quantity < p.low_stock_threshold
"""


def inventory_metrics(t: StoreTables) -> DataFrame:
    """One row over the whole catalogue: products, units, value, mean stock
    and the out-of-stock (= 0), low-stock (< threshold) and over-stock
    (> 3 x threshold) counts."""
    stock, thr = F.col("stock_quantity"), F.col("low_stock_threshold")
    return t.products.agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum(stock).cast("bigint").alias("total_units"),
        F.sum(stock * F.col("price")).cast("decimal(38,2)").alias("total_inventory_value"),
        F.avg(stock).cast("double").alias("avg_stock_per_product"),
        F.count_if(stock == 0).alias("out_of_stock_count"),
        F.count_if(stock < thr).alias("low_stock_count"),
        F.count_if(stock > thr.cast("bigint") * 3).alias("over_stock_count"),
    )


INVENTORY_METRICS_SQL = """
SELECT COUNT(*) AS total_products, SUM(stock_quantity) AS total_units,
       SUM(stock_quantity * price) AS total_inventory_value, AVG(stock_quantity) AS avg_stock_per_product,
       COUNT(*) FILTER (WHERE stock_quantity = 0) AS out_of_stock_count,
       COUNT(*) FILTER (WHERE stock_quantity < low_stock_threshold) AS low_stock_count,
       COUNT(*) FILTER (WHERE stock_quantity > 3 * low_stock_threshold) AS over_stock_count
FROM products
"""


def inventory_health(t: StoreTables) -> DataFrame:
    """Shares of out-of-stock, low-stock and over-stock products and the
    overall status: CRITICAL above 10 % out of stock, else WARNING above
    20 % low stock, else HEALTHY."""
    m = inventory_metrics(t)
    n = F.when(F.col("total_products") == 0, F.lit(1)).otherwise(F.col("total_products")).cast("double")
    pct = {k: (F.col(f"{k}_count") * 100.0 / n) for k in ("out_of_stock", "low_stock", "over_stock")}
    status = band([(pct["out_of_stock"] > 10, "CRITICAL"), (pct["low_stock"] > 20, "WARNING")], "HEALTHY")
    return m.select(pct["out_of_stock"].alias("out_of_stock_pct"), pct["low_stock"].alias("low_stock_pct"),
                    pct["over_stock"].alias("over_stock_pct"), status.alias("status"))


INVENTORY_HEALTH_SQL = """
WITH m AS (""" + INVENTORY_METRICS_SQL + """), n AS (SELECT *, CASE WHEN total_products = 0 THEN 1 ELSE total_products END AS d FROM m)
SELECT out_of_stock_count * 100.0 / d AS out_of_stock_pct, low_stock_count * 100.0 / d AS low_stock_pct,
       over_stock_count * 100.0 / d AS over_stock_pct,
       CASE WHEN out_of_stock_count * 100.0 / d > 10 THEN 'CRITICAL'
            WHEN low_stock_count * 100.0 / d > 20 THEN 'WARNING' ELSE 'HEALTHY' END AS status
FROM n
"""


# Sales-based stock reports


def _supply_days(stock: str, sold: str, days: int, exact: bool) -> F.Column:
    """Days of supply at the window's rate: (stock div sold) x days, or with
    `exact` the fractional stock / sold x days rounded to 2 places."""
    if exact:
        return F.round(F.col(stock) * days / F.nullif(F.col(sold), F.lit(0)), 2)
    return int_div(stock, sold) * days


def _window_rows(t: StoreTables, s: DataFrame, days: int, keep_stale: bool) -> DataFrame:
    """Products left-joined to their window figures; by default a product
    whose lines all fall before the window drops out, with `keep_stale` it
    stays with zero units."""
    joined = t.products.join(s.select("product_id", F.col(f"kept_{days}").alias("_kept"),
                                      F.col(f"units_{days}").alias("_units")), "product_id", "left")
    if keep_stale:
        return joined
    return joined.where(F.col("_kept").isNull() | (F.col("_kept") > 0))


def predictive_restocking(t: StoreTables, as_of: dt.date, days: int = 7,
                          summary: DataFrame | None = None, exact: bool = False,
                          keep_stale: bool = False) -> DataFrame:
    """Units sold in the last `days` days and days of stock left at that
    rate: (stock div units) x days, or 999 when nothing sold.

    A product whose lines all fall before the window is absent unless
    `keep_stale`; `exact` gives fractional days instead of whole windows.
    """
    s = _windowed(t, as_of, days, summary)
    kept = _window_rows(t, s, days, keep_stale)
    weekly = F.coalesce(F.col("_units"), F.lit(0)).cast("bigint")
    out = kept.select("product_id", "name", "stock_quantity", "low_stock_threshold", weekly.alias("weekly_sales"))
    remaining = F.when(F.col("weekly_sales") == 0, F.lit(NEVER)).otherwise(
        _supply_days("stock_quantity", "weekly_sales", days, exact))
    return out.withColumn("days_remaining", remaining.cast("decimal(20,2)"))


_HIST_SQL = """
l AS (SELECT DISTINCT * FROM sale_items), s AS (SELECT DISTINCT * FROM pos_sales),
ls AS (SELECT l.product_id, l.quantity, l.unit_price, s.sale_time FROM l LEFT JOIN s ON l.sale_id = s.sale_id),
hist AS (SELECT product_id, MAX(sale_time) AS last_sale, SUM(quantity) AS total_sold FROM ls GROUP BY product_id)
"""

PREDICTIVE_RESTOCKING_SQL = "WITH " + _HIST_SQL + """,
w AS (SELECT product_id, COUNT(*) AS kept, SUM(quantity) AS units FROM ls
      WHERE sale_time IS NULL OR sale_time >= TIMESTAMP '2025-12-25 00:00:00' GROUP BY product_id),
agg AS (SELECT p.product_id, p.name, p.stock_quantity, p.low_stock_threshold, COALESCE(w.units, 0) AS weekly_sales
        FROM products p LEFT JOIN w ON p.product_id = w.product_id
        WHERE w.product_id IS NOT NULL OR p.product_id NOT IN (SELECT product_id FROM ls))
SELECT *, CASE WHEN weekly_sales = 0 THEN 999 ELSE CAST(trunc(stock_quantity / weekly_sales) AS BIGINT) * 7 END AS days_remaining
FROM agg
"""


def dead_stock(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Products in stock that never sold or last sold more than 60 days
    before midnight of `as_of`, with a status band and the stock value."""
    s = _summary(t, as_of, summary).select("product_id", "last_sale", "total_sold")
    last = F.col("last_sale")
    status = band([(last.isNull(), "Never Sold"), (last < days_before(as_of, 90), "90+ Days")], "60+ Days")
    return (
        _with_category(t.products.where(F.col("stock_quantity") > 0), t)
        .join(s, "product_id", "left")
        .where(last.isNull() | (last < days_before(as_of, 60)))
        .select("product_id", F.col("name").alias("product_name"), "category", "stock_quantity",
                "low_stock_threshold", "price", last.alias("last_sale_date"),
                F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
                status.alias("sales_status"), _value())
    )


DEAD_STOCK_SQL = "WITH " + _HIST_SQL + """
SELECT p.product_id, p.name AS product_name, c.name AS category, p.stock_quantity, p.low_stock_threshold, p.price,
       h.last_sale AS last_sale_date, COALESCE(h.total_sold, 0) AS total_sold,
       CASE WHEN h.last_sale IS NULL THEN 'Never Sold'
            WHEN h.last_sale < TIMESTAMP '2025-10-03 00:00:00' THEN '90+ Days' ELSE '60+ Days' END AS sales_status,
       p.stock_quantity * p.price AS inventory_value
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN hist h ON p.product_id = h.product_id
WHERE p.stock_quantity > 0 AND (h.last_sale IS NULL OR h.last_sale < TIMESTAMP '2025-11-02 00:00:00')
"""


def dead_stock_summary(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Number of dead items, their stock value (0 when none) and how many
    never sold."""
    return dead_stock(t, as_of, summary).agg(
        F.count(F.lit(1)).alias("dead_items"),
        F.coalesce(F.sum("inventory_value"), F.lit(0)).cast("decimal(38,2)").alias("dead_value"),
        F.count_if(F.col("sales_status") == "Never Sold").alias("never_sold"),
    )


DEAD_STOCK_SUMMARY_SQL = """
SELECT COUNT(*) AS dead_items, COALESCE(SUM(inventory_value), 0) AS dead_value,
       COUNT(*) FILTER (WHERE sales_status = 'Never Sold') AS never_sold
FROM (""" + DEAD_STOCK_SQL + ")"


def inventory_age(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Every product in stock with whole days since its last sale (999 when
    never sold) and its stock value."""
    s = _summary(t, as_of, summary).select("product_id", "last_sale", "total_sold")
    last = F.col("last_sale")
    age = F.when(last.isNull(), F.lit(NEVER).cast("bigint")).otherwise(elapsed_days(last, ts_literal(as_of)))
    return (
        _with_category(t.products.where(F.col("stock_quantity") > 0), t)
        .join(s, "product_id", "left")
        .select("product_id", F.col("name").alias("product_name"), "category", "stock_quantity", "price",
                last.alias("last_sale_date"), F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
                age.alias("days_since_last_sale"), _value())
    )


_AGE_SQL = "CAST(trunc((epoch_us(TIMESTAMP '2026-01-01 00:00:00') - epoch_us({c})) / 86400000000.0) AS BIGINT)"

INVENTORY_AGE_SQL = "WITH " + _HIST_SQL + """
SELECT p.product_id, p.name AS product_name, c.name AS category, p.stock_quantity, p.price,
       h.last_sale AS last_sale_date, COALESCE(h.total_sold, 0) AS total_sold,
       CASE WHEN h.last_sale IS NULL THEN 999 ELSE """ + _AGE_SQL.format(c="h.last_sale") + """ END AS days_since_last_sale,
       p.stock_quantity * p.price AS inventory_value
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN hist h ON p.product_id = h.product_id
WHERE p.stock_quantity > 0
"""


def inventory_age_status(t: StoreTables, as_of: dt.date, n: int = 15, summary: DataFrame | None = None) -> DataFrame:
    """The `n` oldest stock items (days since last sale, then value, then
    id) with an age band."""
    top = (
        inventory_age(t, as_of, summary)
        .orderBy(F.col("days_since_last_sale").desc(), F.col("inventory_value").desc(), F.col("product_id").asc())
        .limit(n)
    )
    w = Window.orderBy(F.col("days_since_last_sale").desc(), F.col("inventory_value").desc(), F.col("product_id").asc())
    d = F.col("days_since_last_sale")
    status = band([(d == NEVER, "Never Sold"), (d > 180, "Very Old"), (d > 90, "Old"), (d > 30, "Aging")], "Fresh")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_id", "days_since_last_sale",
                      "inventory_value", status.alias("age_status"))


INVENTORY_AGE_STATUS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY days_since_last_sale DESC, inventory_value DESC, product_id) AS INTEGER) AS rank,
       product_id, days_since_last_sale, inventory_value,
       CASE WHEN days_since_last_sale = 999 THEN 'Never Sold' WHEN days_since_last_sale > 180 THEN 'Very Old'
            WHEN days_since_last_sale > 90 THEN 'Old' WHEN days_since_last_sale > 30 THEN 'Aging' ELSE 'Fresh' END AS age_status
FROM (""" + INVENTORY_AGE_SQL + """) ORDER BY days_since_last_sale DESC, inventory_value DESC, product_id LIMIT 15
"""


def clearance_candidates(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Products in stock that never sold or have not sold for over 60 days,
    with the whole days unsold (999 when never sold)."""
    s = _summary(t, as_of, summary).select("product_id", "last_sale", "total_sold")
    last = F.col("last_sale")
    unsold = F.when(last.isNull(), F.lit(NEVER).cast("bigint")).otherwise(elapsed_days(last, ts_literal(as_of)))
    return (
        _with_category(t.products.where(F.col("stock_quantity") > 0), t)
        .join(s, "product_id", "left")
        .where(last.isNull() | (last < days_before(as_of, 60)))
        .select("product_id", "name", "category", "stock_quantity", F.col("price").alias("current_price"),
                "last_sale", F.coalesce("total_sold", F.lit(0)).cast("bigint").alias("total_sold"),
                unsold.alias("days_unsold"))
    )


CLEARANCE_CANDIDATES_SQL = "WITH " + _HIST_SQL + """
SELECT p.product_id, p.name, c.name AS category, p.stock_quantity, p.price AS current_price, h.last_sale,
       COALESCE(h.total_sold, 0) AS total_sold,
       CASE WHEN h.last_sale IS NULL THEN 999 ELSE """ + _AGE_SQL.format(c="h.last_sale") + """ END AS days_unsold
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
LEFT JOIN hist h ON p.product_id = h.product_id
WHERE p.stock_quantity > 0 AND (h.last_sale IS NULL OR h.last_sale < TIMESTAMP '2025-11-02 00:00:00')
"""


def clearance_pricing(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Discount by days unsold (>= 180: 50 %, >= 120: 40 %, >= 90: 30 %,
    else 20 %; never sold counts as 999), the recommended price rounded half
    up to cents, and the revenue if the whole stock sells at that price."""
    d = F.col("days_unsold")
    discount = (F.when(d >= 180, F.lit("0.50")).when(d >= 120, F.lit("0.40")).when(d >= 90, F.lit("0.30"))
                .otherwise(F.lit("0.20")).cast("decimal(3,2)"))
    c = clearance_candidates(t, as_of, summary).withColumn("discount", discount)
    price = F.round(F.col("current_price") * (F.lit(1) - F.col("discount")), 2).cast("decimal(12,2)")
    c = c.withColumn("recommended_price", price)
    return c.select("product_id", "days_unsold", "discount", "recommended_price",
                    (F.col("recommended_price") * F.col("stock_quantity")).cast("decimal(23,2)")
                    .alias("potential_revenue"))


def clearance_summary(t: StoreTables, as_of: dt.date, summary: DataFrame | None = None) -> DataFrame:
    """Number of clearance candidates and the revenue if all of their stock
    sold at the recommended prices (0 when there are none)."""
    return clearance_pricing(t, as_of, summary).agg(
        F.count(F.lit(1)).alias("candidates"),
        F.coalesce(F.sum("potential_revenue"), F.lit(0)).cast("decimal(38,2)").alias("total_potential_revenue"))


def inventory_action_totals(t: StoreTables, as_of: dt.date) -> DataFrame:
    """Totals behind the recommended actions: clearance candidates, the revenue that clearing
    them could bring, and all products with over 180 days of supply."""
    summary = product_sales_summary(t, as_of)
    slow = _supplied(t, as_of, 90, summary).where("days_of_supply > 180").agg(F.count(F.lit(1)).alias("slow_movers"))
    return clearance_summary(t, as_of, summary).toDF("clearance_items", "clearance_revenue").crossJoin(slow)


CLEARANCE_PRICING_SQL = """
WITH c AS (""" + CLEARANCE_CANDIDATES_SQL + """),
d AS (SELECT *, CAST(CASE WHEN days_unsold >= 180 THEN 0.50 WHEN days_unsold >= 120 THEN 0.40
                          WHEN days_unsold >= 90 THEN 0.30 ELSE 0.20 END AS DECIMAL(3,2)) AS discount FROM c),
r AS (SELECT *, CAST(ROUND(current_price * (1 - discount), 2) AS DECIMAL(12,2)) AS recommended_price FROM d)
SELECT product_id, days_unsold, discount, recommended_price, recommended_price * stock_quantity AS potential_revenue FROM r
"""


def _supplied(t: StoreTables, as_of: dt.date, days: int, summary: DataFrame | None) -> DataFrame:
    """Products with units sold in the last `days` days, and their days of supply at that rate."""
    s = _windowed(t, as_of, days, summary)
    units = F.col(f"units_{days}")
    sold = s.where(units > 0).select("product_id", units.cast("bigint").alias("units_sold_90d"),
                                     F.coalesce(F.col(f"revenue_{days}"), F.lit(0)).cast("decimal(38,2)")
                                     .alias("revenue_90d"))
    supply = F.when(F.col("stock_quantity") == 0, F.lit(0)).otherwise(
        int_div("stock_quantity", "units_sold_90d") * days).cast("decimal(20,1)")
    return t.products.join(sold, "product_id").withColumn("days_of_supply", supply)


def slow_moving_stock(t: StoreTables, as_of: dt.date, days: int = 90, limit: int = 20,
                      summary: DataFrame | None = None) -> DataFrame:
    """The `limit` products with the most days of supply at their rate of
    the last `days` days, among products with units sold in the window."""
    return (
        _with_category(_supplied(t, as_of, days, summary), t)
        .orderBy(F.col("days_of_supply").desc(), F.col("product_id").asc())
        .limit(limit)
        .select("product_id", F.col("name").alias("product_name"), "category", "stock_quantity", "price",
                "units_sold_90d", "revenue_90d", "days_of_supply", _value())
    )


SLOW_MOVING_STOCK_SQL = "WITH " + _HIST_SQL + """,
w AS (SELECT product_id, SUM(quantity) AS units, COALESCE(SUM(quantity * unit_price), 0) AS revenue FROM ls
      WHERE sale_time IS NULL OR sale_time >= TIMESTAMP '2025-10-03 00:00:00' GROUP BY product_id)
SELECT p.product_id, p.name AS product_name, c.name AS category, p.stock_quantity, p.price,
       w.units AS units_sold_90d, w.revenue AS revenue_90d,
       CASE WHEN p.stock_quantity = 0 THEN 0 ELSE CAST(trunc(p.stock_quantity / w.units) AS BIGINT) * 90 END AS days_of_supply,
       p.stock_quantity * p.price AS inventory_value
FROM products p JOIN w ON p.product_id = w.product_id LEFT JOIN categories c ON p.category_id = c.category_id
WHERE w.units > 0 ORDER BY days_of_supply DESC, p.product_id LIMIT 20
"""


def slow_moving_risk(t: StoreTables, as_of: dt.date, days: int = 90, limit: int = 20,
                     summary: DataFrame | None = None) -> DataFrame:
    """Risk level of each slow-moving product: > 365 days of supply
    Critical, > 180 High, > 90 Medium, else Low."""
    d = F.col("days_of_supply")
    risk = band([(d > 365, "Critical"), (d > 180, "High"), (d > 90, "Medium")], "Low")
    return slow_moving_stock(t, as_of, days, limit, summary).select("product_id", "days_of_supply",
                                                                    risk.alias("risk_level"))


def slow_moving_summary(t: StoreTables, as_of: dt.date, days: int = 90, limit: int = 20,
                        summary: DataFrame | None = None) -> DataFrame:
    """How many slow movers the report lists and how many of them hold more
    than 180 days of supply."""
    return slow_moving_stock(t, as_of, days, limit, summary).agg(
        F.count(F.lit(1)).alias("slow_moving_items"),
        F.count_if(F.col("days_of_supply") > 180).alias("over_180_days"))


SLOW_MOVING_RISK_SQL = """
SELECT product_id, days_of_supply, CASE WHEN days_of_supply > 365 THEN 'Critical' WHEN days_of_supply > 180 THEN 'High'
       WHEN days_of_supply > 90 THEN 'Medium' ELSE 'Low' END AS risk_level
FROM (""" + SLOW_MOVING_STOCK_SQL + ")"


def stock_turnover(t: StoreTables, as_of: dt.date, days: int = 30, limit: int = 15,
                   summary: DataFrame | None = None, exact: bool = False,
                   keep_stale: bool = False) -> DataFrame:
    """The `limit` products with the most days of supply at the rate of the
    last `days` days, with a turnover band (No Sales / Slow > 90 /
    Moderate > 30 / Fast). Out-of-stock items have 0 days of supply.
    `exact` and `keep_stale` as for `predictive_restocking`."""
    s = _windowed(t, as_of, days, summary)
    joined = (
        _with_category(_window_rows(t, s, days, keep_stale), t)
        .withColumn("units_sold_30d", F.coalesce("_units", F.lit(0)).cast("bigint"))
        .withColumn("_q", _supply_days("stock_quantity", "units_sold_30d", days, exact))
    )
    units, q = F.col("units_sold_30d"), F.col("_q")
    supply = (F.when(F.col("stock_quantity") == 0, F.lit(0)).when(units == 0, F.lit(NEVER)).otherwise(q)
              .cast("decimal(20,1)"))
    rate = band([(units == 0, "No Sales"), (q > 90, "Slow"), (q > 30, "Moderate")], "Fast")
    return (
        joined.withColumn("days_of_supply", supply).withColumn("turnover_rate", rate)
        .orderBy(F.col("days_of_supply").desc(), F.col("product_id").asc())
        .limit(limit)
        .select("product_id", F.col("name").alias("product_name"), "category", "stock_quantity", "units_sold_30d",
                "days_of_supply", "turnover_rate")
    )


STOCK_TURNOVER_SQL = "WITH " + _HIST_SQL + """,
w AS (SELECT product_id, SUM(quantity) AS units FROM ls
      WHERE sale_time IS NULL OR sale_time >= TIMESTAMP '2025-12-02 00:00:00' GROUP BY product_id),
b AS (SELECT p.product_id, p.name AS product_name, c.name AS category, p.stock_quantity,
             COALESCE(w.units, 0) AS units_sold_30d
      FROM products p LEFT JOIN w ON p.product_id = w.product_id LEFT JOIN categories c ON p.category_id = c.category_id
      WHERE w.product_id IS NOT NULL OR p.product_id NOT IN (SELECT product_id FROM ls)),
q AS (SELECT *, CASE WHEN units_sold_30d = 0 THEN NULL ELSE CAST(trunc(stock_quantity / units_sold_30d) AS BIGINT) * 30 END AS q FROM b)
SELECT product_id, product_name, category, stock_quantity, units_sold_30d,
       CASE WHEN stock_quantity = 0 THEN 0 WHEN units_sold_30d = 0 THEN 999 ELSE q END AS days_of_supply,
       CASE WHEN units_sold_30d = 0 THEN 'No Sales' WHEN q > 90 THEN 'Slow' WHEN q > 30 THEN 'Moderate' ELSE 'Fast' END AS turnover_rate
FROM q ORDER BY days_of_supply DESC, product_id LIMIT 15
"""


def turnover_display(t: StoreTables, as_of: dt.date, days: int = 30, limit: int = 15,
                     summary: DataFrame | None = None) -> DataFrame:
    """The turnover band recomputed from days of supply for display (999
    No Sales, > 90 Slow, > 30 Moderate, else Fast) beside the report's own
    band; they differ for out-of-stock items that did not sell."""
    d = F.col("days_of_supply")
    shown = band([(d == NEVER, "No Sales"), (d > 90, "Slow"), (d > 30, "Moderate")], "Fast")
    return stock_turnover(t, as_of, days, limit, summary).select("product_id", "days_of_supply", "turnover_rate",
                                                                 shown.alias("turnover_display"))


TURNOVER_DISPLAY_SQL = """
SELECT product_id, days_of_supply, turnover_rate,
       CASE WHEN days_of_supply = 999 THEN 'No Sales' WHEN days_of_supply > 90 THEN 'Slow'
            WHEN days_of_supply > 30 THEN 'Moderate' ELSE 'Fast' END AS turnover_display
FROM (""" + STOCK_TURNOVER_SQL + ")"
