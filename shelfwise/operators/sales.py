"""Sales reports: daily and hourly totals, best sellers, category revenue,
recent receipts and receipt details.

Every report counts a receipt once per sale_id and a line once per
sale_item_id. Aggregates over lines are first taken per product (Spark
combines them map-side, so a product holding a tenth of all lines costs no
more than any other) and only then joined to the small dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.columns import days_before, months_before, ratio_half_up
from shelfwise.session import scratch_path
from shelfwise.sources.tables import StoreTables


PAIRS_PER_LINE = 4  # of products on the same receipt; larger receipts only make tasks larger


def _line_revenue():
    return F.col("quantity") * F.col("unit_price")


def daily_sales_report(t: StoreTables, start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Receipts and revenue per calendar day of sale_time.

    With both `start` and `end` only days from start to end inclusive are
    kept (and receipts without a time drop out); with either missing there
    is no filter and receipts without a time form one row with a null date.
    """
    within = None
    if start is not None and end is not None:
        # A range on the timestamp itself, so the bound reaches the Parquet scan.
        lo = F.expr(f"TIMESTAMP_NTZ '{start.isoformat()} 00:00:00'")
        hi = F.expr(f"TIMESTAMP_NTZ '{(end + dt.timedelta(days=1)).isoformat()} 00:00:00'")
        within = (F.col("sale_time") >= lo) & (F.col("sale_time") < hi)
    return (
        t.receipts(within).groupBy(F.to_date("sale_time").alias("date"))
        .agg(F.count(F.lit(1)).alias("total_sales"), F.sum("total_amount").alias("total_revenue"))
        .select("date", "total_sales", F.col("total_revenue").cast("decimal(38,2)"))
    )


DAILY_SALES_REPORT_SQL = """
SELECT CAST(sale_time AS DATE) AS date, COUNT(*) AS total_sales, SUM(total_amount) AS total_revenue
FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY 1
"""


def best_selling_products(t: StoreTables, n: int = 10) -> DataFrame:
    """Top `n` products by units sold over all lines (lines of missing
    receipts count), ties broken by product_id, with their revenue."""
    per_product = t.lines().groupBy("product_id").agg(
        F.sum("quantity").alias("total_sold"), F.sum(_line_revenue()).alias("revenue")
    )
    return (
        per_product.join(t.products.select("product_id", "name"), "product_id")
        .orderBy(F.col("total_sold").desc(), F.col("product_id").asc())
        .limit(n)
        .select("product_id", "name", F.col("total_sold").cast("bigint"),
                F.col("revenue").cast("decimal(38,2)"))
    )


BEST_SELLING_PRODUCTS_SQL = """
SELECT p.product_id, p.name, SUM(l.quantity) AS total_sold, SUM(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM sale_items) l JOIN products p ON l.product_id = p.product_id
GROUP BY p.product_id, p.name ORDER BY total_sold DESC, p.product_id LIMIT 10
"""


def category_sales_report(t: StoreTables) -> DataFrame:
    """Per category: number of sale lines (not units) and their revenue.

    Lines of unknown products or categories are dropped.
    """
    per_product = t.lines().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(_line_revenue()).alias("revenue")
    )
    return (
        per_product.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.categories.select("category_id", "name"), "category_id")
        .groupBy("category_id", "name")
        .agg(F.sum("items").alias("items_sold"), F.sum("revenue").alias("revenue"))
        .select("category_id", "name", F.col("items_sold").cast("bigint"),
                F.col("revenue").cast("decimal(38,2)"))
    )


CATEGORY_SALES_REPORT_SQL = """
SELECT c.category_id, c.name, COUNT(*) AS items_sold, SUM(l.quantity * l.unit_price) AS revenue
FROM (SELECT DISTINCT * FROM sale_items) l
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
GROUP BY c.category_id, c.name
"""


def _count_sum_avg(df: DataFrame, keys, count_name: str, sum_name: str, avg_name: str) -> DataFrame:
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), F.sum("total_amount").alias(sum_name))
    return agg.withColumn(avg_name, ratio_half_up(F.col(sum_name), F.col(count_name), 2))


def peak_hours(t: StoreTables) -> DataFrame:
    """Per hour of the day: receipts, exact average amount and total."""
    out = _count_sum_avg(t.receipts(), [F.hour("sale_time").alias("hour_of_day")],
                         "transaction_count", "total_revenue", "avg_sale_amount")
    return out.select("hour_of_day", "transaction_count",
                      F.col("avg_sale_amount").cast("decimal(38,2)"),
                      F.col("total_revenue").cast("decimal(38,2)"))


# The exact half-up average is written with integer arithmetic because DuckDB
# divides decimals in floating point.
PEAK_HOURS_SQL = """
SELECT hour(sale_time) AS hour_of_day, COUNT(*) AS transaction_count,
       CAST(sign(SUM(total_amount)) * ((2 * abs(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) / 100 AS avg_sale_amount,
       SUM(total_amount) AS total_revenue
FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY 1
"""


def seasonal_trends(t: StoreTables) -> DataFrame:
    """Per (year, month) of sale_time: receipts, revenue, exact average."""
    out = _count_sum_avg(t.receipts(), [F.year("sale_time").alias("year"), F.month("sale_time").alias("month")],
                         "transaction_count", "total_revenue", "avg_sale")
    return out.select("year", "month", "transaction_count",
                      F.col("total_revenue").cast("decimal(38,2)"), F.col("avg_sale").cast("decimal(38,2)"))


SEASONAL_TRENDS_SQL = """
SELECT year(sale_time) AS year, month(sale_time) AS month, COUNT(*) AS transaction_count,
       SUM(total_amount) AS total_revenue,
       CAST(sign(SUM(total_amount)) * ((2 * abs(CAST(SUM(total_amount) * 100 AS HUGEINT)) + COUNT(*)) // (2 * COUNT(*))) AS DECIMAL(38,0)) / 100 AS avg_sale
FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY 1, 2
"""


def sales_by_date(t: StoreTables, as_of: dt.date, days: int = 7) -> DataFrame:
    """Receipts and revenue per day from midnight of `as_of` minus `days`
    onwards (no upper bound, so later days appear too)."""
    recent = t.receipts(F.col("sale_time") >= days_before(as_of, days))
    return (
        recent.groupBy(F.to_date("sale_time").alias("sale_date"))
        .agg(F.count(F.lit(1)).alias("count"), F.sum("total_amount").alias("total"))
        .select("sale_date", "count", F.col("total").cast("decimal(38,2)"))
    )


SALES_BY_DATE_SQL = """
SELECT CAST(sale_time AS DATE) AS sale_date, COUNT(*) AS count, SUM(total_amount) AS total
FROM (SELECT DISTINCT * FROM pos_sales)
WHERE sale_time >= TIMESTAMP '2025-12-24 00:00:00' GROUP BY 1
"""


def recent_sales(t: StoreTables, limit: int = 50) -> DataFrame:
    """The newest `limit` receipts with customer and cashier names.

    Ordered by sale_time descending (no time last), then sale_id; a missing
    or unknown customer reads 'Walk-in'. The names are joined after the
    top-k, so the join touches `limit` rows only.
    """
    newest = (
        t.receipts()
        .orderBy(F.col("sale_time").desc_nulls_last(), F.col("sale_id").asc())
        .limit(limit)
    )
    # `newest` has at most `limit` rows (a proven bound), so it is the side
    # that is broadcast; the people tables are streamed past it with a right
    # join, never shuffled, however large they grow.
    customers = t.customers.select("customer_id", F.col("name").alias("_customer"))
    employees = t.employees.select("employee_id", F.col("name").alias("employee_name"))
    named = customers.join(F.broadcast(newest), "customer_id", "right")
    named = employees.join(F.broadcast(named), "employee_id", "right")
    return named.select("sale_id", "sale_time", "total_amount", "payment_method",
                        F.coalesce("_customer", F.lit("Walk-in")).alias("customer_name"), "employee_name")


RECENT_SALES_SQL = """
SELECT s.sale_id, s.sale_time, s.total_amount, s.payment_method,
       COALESCE(c.name, 'Walk-in') AS customer_name, e.name AS employee_name
FROM (SELECT * FROM (SELECT DISTINCT * FROM pos_sales) ORDER BY sale_time DESC NULLS LAST, sale_id LIMIT 50) s
LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN employees e ON s.employee_id = e.employee_id
"""


def sale_details(t: StoreTables, sale_ids: DataFrame | None = None) -> DataFrame:
    """Every line with its product name; a missing subtotal shows as 0.

    With `sale_ids` (a DataFrame with a sale_id column) only those receipts'
    lines are returned, selected by a semi join, so any number of receipts
    can be looked up at once.
    """
    lines = t.lines()
    if sale_ids is not None:
        lines = lines.join(sale_ids.select("sale_id"), "sale_id", "left_semi")
    return (
        lines
        .join(t.products.select("product_id", F.col("name").alias("product_name")), "product_id")
        .select("sale_id", "sale_item_id", "product_id", "product_name", "quantity", "unit_price",
                F.coalesce("subtotal", F.lit(0).cast("decimal(12,2)")).alias("subtotal"))
    )


SALE_DETAILS_SQL = """
SELECT l.sale_id, l.sale_item_id, l.product_id, p.name AS product_name, l.quantity, l.unit_price,
       COALESCE(l.subtotal, 0) AS subtotal
FROM (SELECT DISTINCT * FROM sale_items) l JOIN products p ON l.product_id = p.product_id
"""


def category_monthly_trends(t: StoreTables, as_of: dt.date, months: int = 6) -> DataFrame:
    """Revenue and units per (category name, 'YYYY-MM') for receipts from
    midnight of `as_of` minus `months` calendar months onwards."""
    kept = t.receipts_by_line_tasks(F.col("sale_time") >= months_before(as_of, months)).select(
        "sale_id", F.date_format("sale_time", "yyyy-MM").alias("month")
    )
    per_product_month = (
        t.lines().select("sale_id", "product_id", "quantity", "unit_price")
        .join(kept, "sale_id")
        .groupBy("product_id", "month")
        .agg(F.sum(_line_revenue()).alias("revenue"), F.sum("quantity").alias("units"))
    )
    return (
        per_product_month.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.categories.select("category_id", F.col("name").alias("category_name")), "category_id")
        .groupBy("category_name", "month")
        .agg(F.sum("revenue").alias("monthly_revenue"), F.sum("units").alias("monthly_units"))
        .select("category_name", "month", F.col("monthly_revenue").cast("decimal(38,2)"),
                F.col("monthly_units").cast("bigint"))
    )


CATEGORY_MONTHLY_TRENDS_SQL = """
SELECT c.name AS category_name, strftime(s.sale_time, '%Y-%m') AS month,
       SUM(l.quantity * l.unit_price) AS monthly_revenue, SUM(l.quantity) AS monthly_units
FROM (SELECT DISTINCT * FROM sale_items) l
JOIN (SELECT DISTINCT * FROM pos_sales) s ON l.sale_id = s.sale_id
JOIN products p ON l.product_id = p.product_id
JOIN categories c ON p.category_id = c.category_id
WHERE s.sale_time >= TIMESTAMP '2025-07-01 00:00:00'
GROUP BY 1, 2
"""


def category_trend_head(t: StoreTables, as_of: dt.date, months: int = 6, n: int = 12) -> DataFrame:
    """First `n` rows of the monthly trends (name ascending, month
    descending) with a repeated category name blanked for display.

    The display window runs over the `n` rows left after the top-k only.
    """
    head = (
        category_monthly_trends(t, as_of, months)
        .orderBy(F.col("category_name").asc(), F.col("month").desc())
        .limit(n)
    )
    w = Window.orderBy(F.col("category_name").asc(), F.col("month").desc())
    shown = F.when(F.lag("category_name").over(w) == F.col("category_name"), F.lit("")).otherwise(
        F.col("category_name"))
    return head.select(
        F.row_number().over(w).cast("int").alias("row_no"), shown.alias("category_name"), "month",
        "monthly_revenue", "monthly_units",
    )


CATEGORY_TREND_HEAD_SQL = """
WITH trends AS (""" + CATEGORY_MONTHLY_TRENDS_SQL + """),
head AS (SELECT * FROM trends ORDER BY category_name, month DESC LIMIT 12)
SELECT CAST(row_number() OVER w AS INTEGER) AS row_no,
       CASE WHEN lag(category_name) OVER w = category_name THEN '' ELSE category_name END AS category_name,
       month, monthly_revenue, monthly_units
FROM head WINDOW w AS (ORDER BY category_name, month DESC)
"""


def payment_method_mix(t: StoreTables) -> DataFrame:
    """Receipts and revenue per month and payment method, with each
    method's share of the month's receipts (rounded half up to one place).

    Tills send methods in varying case and spacing, so a method is grouped
    by its trimmed upper-case form; a missing method shows as 'UNKNOWN' and
    receipts without a time fall in a month of null. The share is taken
    over the aggregated rows (one per month and method), so the window is
    tiny whatever the number of receipts.
    """
    method = F.coalesce(F.upper(F.trim("payment_method")), F.lit("UNKNOWN"))
    per = t.receipts().groupBy(F.date_format("sale_time", "yyyy-MM").alias("month"), method.alias("payment_method")) \
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("total_amount").alias("revenue"))
    month_total = F.sum("receipts").over(Window.partitionBy("month"))
    return per.select("month", "payment_method", "receipts", F.col("revenue").cast("decimal(38,2)"),
                      ratio_half_up(F.col("receipts") * 100, month_total, 1).cast("decimal(10,1)")
                      .alias("receipt_share_pct"))


PAYMENT_METHOD_MIX_SQL = """
WITH p AS (SELECT strftime(sale_time, '%Y-%m') AS month, COALESCE(upper(trim(payment_method)), 'UNKNOWN') AS payment_method,
                  COUNT(*) AS receipts, SUM(total_amount) AS revenue
           FROM (SELECT DISTINCT * FROM pos_sales) GROUP BY 1, 2)
SELECT month, payment_method, receipts, revenue,
       CAST((2 * receipts * 1000 + SUM(receipts) OVER (PARTITION BY month)) // (2 * SUM(receipts) OVER (PARTITION BY month)) AS DECIMAL(38,0)) / 10
         AS receipt_share_pct
FROM p
"""


def products_bought_together(t: StoreTables, min_receipts: int = 5) -> DataFrame:
    """Pairs of products that share at least `min_receipts` receipts, and their lift: how much
    more often they are together than if they were bought independently.

    A product of such a pair is on at least that many lines, so the others are left out before pairs are
    built within each receipt.
    """
    lines = t.sale_items.where("quantity > 0 AND sale_id IS NOT NULL AND product_id IS NOT NULL").select("sale_id", "product_id")
    # Stored, so that Spark knows how short this list is, and need not deal out the lines by product to join them with it.
    path = scratch_path(lines.sparkSession, "products-on-enough-lines")
    often = lines.groupBy("product_id").agg(F.count("*").alias("lines")).where(F.col("lines") >= min_receipts).select("product_id")
    often.write.parquet(path)
    often = lines.sparkSession.read.schema(often.schema).parquet(path)
    # All are dealt out by the number of lines, as their size in bytes says little about the memory they take.
    total = lines.select("sale_id").repartition(t.line_tasks, "sale_id").distinct().agg(F.count("*").alias("total"))
    # Repeated products are told apart in the order of receipts, which the join below needs too: one sort serves both.
    same = Window.partitionBy("sale_id", "product_id").orderBy("product_id")
    bought = (lines.join(often, "product_id", "left_semi").repartition(t.line_tasks, "sale_id")
              .withColumn("copy", F.row_number().over(same)).where("copy = 1").drop("copy"))
    a, b = (bought.select("sale_id", F.col("product_id").alias(f"product_{x}")) for x in "ab")
    # Pairs hardly repeat within a task, so they are dealt out before they are counted, several to each line.
    pairs = (a.join(b, "sale_id").where("product_a < product_b").select("product_a", "product_b")
             .repartition(PAIRS_PER_LINE * t.line_tasks, "product_a", "product_b").groupBy("product_a", "product_b")
             .agg(F.count("*").alias("receipts_together")).where(F.col("receipts_together") >= min_receipts))
    receipts = bought.groupBy("product_id").agg(F.count("*").alias("receipts"))
    for x in "ab":
        pairs = pairs.join(receipts.withColumnsRenamed({"product_id": f"product_{x}", "receipts": f"receipts_{x}"}), f"product_{x}")
    lift = F.col("receipts_together").cast("double") * F.col("total") / (F.col("receipts_a").cast("double") * F.col("receipts_b"))
    return pairs.crossJoin(total).select("product_a", "product_b", "receipts_together", "receipts_a", "receipts_b", lift.alias("lift"))
