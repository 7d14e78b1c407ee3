"""Category reports: stock share, performance dashboard, stock health, revenue
share and an approximate transaction count for very large histories.

The category dashboard reports figures the way the store's original
dashboard joined its tables: each category is paired with each of its
products and each product with each of its lines, so a product with k lines
counts k times in the product and stock totals. The pairs are never built
here: lines are counted per product first, and the fan-out is reproduced
arithmetically (`greatest(lines, 1)` pairs per product), which keeps the job
linear in the number of lines and immune to one product holding many lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.columns import band, ratio_half_up
from shelfwise.sources.tables import StoreTables


def list_categories(t: StoreTables) -> DataFrame:
    """All categories as stored."""
    return t.categories.select("category_id", "name", "description")


def _line_totals_per_product(t: StoreTables) -> DataFrame:
    return t.lines().groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("revenue"),
    )


def category_inventory_share(t: StoreTables) -> DataFrame:
    """Per category (also those without products): product count, stock,
    stock value and its share of the value of the whole catalogue
    (including products of unknown categories), rounded half up to 2
    places; null when the catalogue is worth 0."""
    value = F.col("stock_quantity") * F.col("price")
    per_cat = t.products.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("product_count"), F.sum("stock_quantity").alias("total_stock"),
        F.sum(value).alias("category_value"))
    total = t.products.agg(F.sum(value).alias("_total"))
    out = (
        t.categories.select("category_id", F.col("name").alias("category"))
        .join(per_cat, "category_id", "left")
        .crossJoin(total)  # one row
    )
    pct = F.when(F.col("_total") == 0, F.lit(None)).otherwise(
        ratio_half_up(F.col("category_value") * 100, F.col("_total"), 2))
    return out.select("category_id", "category",
                      F.coalesce("product_count", F.lit(0)).cast("bigint").alias("product_count"),
                      F.col("total_stock").cast("bigint"), F.col("category_value").cast("decimal(38,2)"),
                      pct.cast("decimal(38,2)").alias("value_percentage"))


def _half_up_sql(num: str, den: str, places: int) -> str:
    """DuckDB text for num/den rounded half away from zero, exactly (num has
    two decimals)."""
    unit = 10 ** places
    return (f"CAST(sign({num}) * sign({den}) * ((2 * abs(CAST(({num}) * 100 * {unit} AS HUGEINT)) + abs(CAST(({den}) * 100 AS HUGEINT)))"
            f" // (2 * abs(CAST(({den}) * 100 AS HUGEINT)))) AS DECIMAL(38,0)) / {unit}")


CATEGORY_INVENTORY_SHARE_SQL = """
WITH t AS (SELECT SUM(stock_quantity * price) AS total FROM products),
pc AS (SELECT category_id, COUNT(*) AS product_count, SUM(stock_quantity) AS total_stock,
              SUM(stock_quantity * price) AS category_value FROM products GROUP BY category_id)
SELECT c.category_id, c.name AS category, COALESCE(pc.product_count, 0) AS product_count, pc.total_stock, pc.category_value,
       CASE WHEN t.total = 0 OR pc.category_value IS NULL THEN NULL ELSE """ + _half_up_sql("pc.category_value * 100", "t.total", 2) + """ END AS value_percentage
FROM categories c LEFT JOIN pc ON c.category_id = pc.category_id CROSS JOIN t
"""


def category_transactions(t: StoreTables) -> DataFrame:
    """Exact number of distinct receipts per category (lines whose receipt
    exists in pos_sales)."""
    # A distinct count does not see repeated rows, so the raw lines serve.
    known = t.pos_sales.select("sale_id").distinct()
    lines = t.sale_items.select("sale_id", "product_id").join(known, "sale_id", "left_semi")
    return (
        lines.join(t.products.select("product_id", "category_id"), "product_id")
        .groupBy("category_id").agg(F.countDistinct("sale_id").alias("total_transactions"))
    )


def category_performance(t: StoreTables, corrected: bool = False) -> DataFrame:
    """The category dashboard: products, stock, revenue, transactions,
    units, average unit price and revenue per product per category, with
    the product and stock totals counted once per (product, line) pair.

    With `corrected=True` every product counts once, which gives the true
    number of products and units in stock of each category.
    """
    per_product = t.products.select("product_id", "category_id", "stock_quantity").join(
        _line_totals_per_product(t), "product_id", "left")
    pairs = F.lit(1) if corrected else F.greatest(F.coalesce("lines", F.lit(0)), F.lit(1))
    per_cat = per_product.groupBy("category_id").agg(
        F.sum(pairs).alias("total_products"),
        F.sum(F.col("stock_quantity") * pairs).alias("total_stock"),
        F.sum("revenue").alias("_revenue"),
        F.sum("units").alias("_units"),
    )
    out = (
        t.categories.select("category_id", F.col("name").alias("category_name"), "description")
        .join(per_cat, "category_id", "left")
        .join(category_transactions(t), "category_id", "left")
        .withColumn("total_products", F.coalesce("total_products", F.lit(0)).cast("bigint"))
        .withColumn("total_revenue", F.coalesce("_revenue", F.lit(0)).cast("decimal(38,2)"))
        .withColumn("total_units_sold", F.coalesce("_units", F.lit(0)).cast("bigint"))
    )
    zero = F.lit(0).cast("decimal(38,2)")
    avg_price = F.when(F.col("total_units_sold") == 0, zero).otherwise(
        ratio_half_up(F.col("total_revenue"), F.col("total_units_sold"), 2))
    per_product_rev = F.when(F.col("total_products") == 0, zero).otherwise(
        ratio_half_up(F.col("total_revenue"), F.col("total_products"), 2))
    return out.select(
        "category_id", "category_name", "description", "total_products", F.col("total_stock").cast("bigint"),
        "total_revenue", F.coalesce("total_transactions", F.lit(0)).cast("bigint").alias("total_transactions"),
        "total_units_sold", avg_price.cast("decimal(38,2)").alias("avg_unit_price"),
        per_product_rev.cast("decimal(38,2)").alias("revenue_per_product"),
    )


CATEGORY_PERFORMANCE_SQL = """
WITH l AS (SELECT DISTINCT * FROM sale_items),
pairs AS (SELECT c.category_id, c.name AS category_name, c.description, p.product_id, p.stock_quantity,
                 l.sale_id, l.quantity, l.unit_price
          FROM categories c LEFT JOIN products p ON p.category_id = c.category_id
          LEFT JOIN l ON l.product_id = p.product_id),
g AS (SELECT category_id, category_name, description, COUNT(product_id) AS total_products,
             SUM(stock_quantity) AS total_stock, COALESCE(SUM(quantity * unit_price), 0) AS total_revenue,
             COUNT(DISTINCT CASE WHEN sale_id IN (SELECT sale_id FROM pos_sales) THEN sale_id END) AS total_transactions,
             COALESCE(SUM(quantity), 0) AS total_units_sold
      FROM pairs GROUP BY category_id, category_name, description)
SELECT *, CASE WHEN total_units_sold = 0 THEN 0 ELSE """ + _half_up_sql("total_revenue", "total_units_sold", 2) + """ END AS avg_unit_price,
       CASE WHEN total_products = 0 THEN 0 ELSE """ + _half_up_sql("total_revenue", "total_products", 2) + """ END AS revenue_per_product
FROM g
"""


def category_revenue_share(t: StoreTables, perf: DataFrame | None = None) -> DataFrame:
    """Share of all category revenue held by each of the three top
    categories by revenue (ties to the smaller id); those without revenue
    are then skipped, so fewer than three rows may remain."""
    perf = perf if perf is not None else category_performance(t)
    total = perf.agg(F.sum("total_revenue").alias("_all"))
    top = (
        perf.orderBy(F.col("total_revenue").desc(), F.col("category_id").asc()).limit(3)
        .where(F.col("total_revenue") > 0)
        .crossJoin(total)  # one row
    )
    share = ratio_half_up(F.col("total_revenue") * 100, F.col("_all"), 1)
    return top.select("category_id", "category_name", "total_revenue", share.cast("decimal(10,1)").alias("share_pct"))


CATEGORY_REVENUE_SHARE_SQL = """
WITH perf AS (""" + CATEGORY_PERFORMANCE_SQL + """),
t AS (SELECT SUM(total_revenue) AS total FROM perf),
top3 AS (SELECT * FROM perf ORDER BY total_revenue DESC, category_id LIMIT 3)
SELECT category_id, category_name, total_revenue, """ + _half_up_sql("total_revenue * 100", "t.total", 1) + """ AS share_pct
FROM top3 CROSS JOIN t WHERE total_revenue > 0
"""


def categories_without_sales(t: StoreTables, perf: DataFrame | None = None) -> DataFrame:
    """How many categories brought no revenue, and their names sorted in
    binary order and joined with ', ' (empty when there are none)."""
    perf = perf if perf is not None else category_performance(t)
    return perf.where(F.col("total_revenue") == 0).agg(
        F.count(F.lit(1)).alias("category_count"),
        F.array_join(F.sort_array(F.collect_list("category_name")), ", ").alias("names"),
    )


CATEGORIES_WITHOUT_SALES_SQL = """
SELECT COUNT(*) AS category_count, COALESCE(string_agg(category_name, ', ' ORDER BY category_name), '') AS names
FROM (""" + CATEGORY_PERFORMANCE_SQL + """) WHERE total_revenue = 0
"""


def category_stock_health(t: StoreTables) -> DataFrame:
    """Per category with products: out-of-stock (= 0), low-stock
    (< threshold) and over-stock (> 3 x threshold) counts and the mean
    stock-to-threshold ratio over products with a non-zero threshold.

    Stock is summed per threshold before it is divided, and what division leaves
    beyond 12 decimal places is dropped, so that a mean halfway between two
    hundredths is rounded up as it should be.
    """
    stock, thr = F.col("stock_quantity"), F.col("low_stock_threshold")
    has_thr = thr.isNotNull() & (thr != 0)
    counts = {
        "total_products": F.count(F.lit(1)),
        "out_of_stock": F.count_if(stock == 0),
        "low_stock": F.count_if(stock < thr),
        "over_stock": F.count_if(stock > thr.cast("bigint") * 3),
        "_ratio_n": F.count_if(has_thr),
    }
    per_threshold = t.products.groupBy("category_id", "low_stock_threshold").agg(
        F.sum(stock).alias("_stock"), *[c.alias(name) for name, c in counts.items()])
    ratio = F.when(has_thr, F.col("_stock").cast("decimal(38,20)") / thr)
    per_cat = per_threshold.groupBy("category_id").agg(
        F.round(F.sum(ratio), 12).alias("_ratio_sum"), *[F.sum(name).alias(name) for name in counts])
    health = F.when(F.col("_ratio_n") == 0, F.lit(None)).otherwise(
        ratio_half_up(F.col("_ratio_sum"), F.col("_ratio_n"), 2, scale=12))
    return (
        t.categories.select("category_id", F.col("name").alias("category_name"))
        .join(per_cat, "category_id")
        .select("category_id", "category_name", "total_products", "out_of_stock", "low_stock", "over_stock",
                health.cast("decimal(38,2)").alias("avg_stock_health"))
    )


CATEGORY_STOCK_HEALTH_SQL = """
SELECT c.category_id, c.name AS category_name, COUNT(*) AS total_products,
       COUNT(*) FILTER (WHERE p.stock_quantity = 0) AS out_of_stock,
       COUNT(*) FILTER (WHERE p.stock_quantity < p.low_stock_threshold) AS low_stock,
       COUNT(*) FILTER (WHERE p.stock_quantity > 3 * p.low_stock_threshold) AS over_stock,
       ROUND(AVG(p.stock_quantity::DOUBLE / NULLIF(p.low_stock_threshold, 0)), 2) AS avg_stock_health
FROM categories c JOIN products p ON p.category_id = c.category_id
GROUP BY c.category_id, c.name
"""


def category_health_bands(t: StoreTables) -> DataFrame:
    """Each category's mean stock health banded: >= 1.0 good, >= 0.5
    warning, else bad; null stays null."""
    h = F.col("avg_stock_health")
    label = F.when(h.isNull(), F.lit(None)).otherwise(band([(h >= 1.0, "good"), (h >= 0.5, "warning")], "bad"))
    return category_stock_health(t).select("category_id", "category_name", "avg_stock_health", label.alias("band"))


CATEGORY_HEALTH_BANDS_SQL = """
SELECT category_id, category_name, avg_stock_health,
       CASE WHEN avg_stock_health IS NULL THEN NULL WHEN avg_stock_health >= 1.0 THEN 'good'
            WHEN avg_stock_health >= 0.5 THEN 'warning' ELSE 'bad' END AS band
FROM (""" + CATEGORY_STOCK_HEALTH_SQL + ")"


def approx_category_transactions(t: StoreTables, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct receipts per category with HyperLogLog++.

    Each task keeps one small sketch per category instead of the set of
    receipt ids, so memory stays flat however many receipts a category has;
    repeated rows do not change a sketch. With the default relative standard
    deviation of 1 % an estimate lies within 5 % of the exact count with
    overwhelming probability.
    """
    known = t.pos_sales.select("sale_id").distinct()
    lines = t.sale_items.select("sale_id", "product_id").join(known, "sale_id", "left_semi")
    return (
        lines.join(t.products.select("product_id", "category_id"), "product_id")
        .join(t.categories.select("category_id"), "category_id", "left_semi")
        .groupBy("category_id")
        .agg(F.approx_count_distinct("sale_id", rsd).cast("bigint").alias("approx_transactions"))
    )
