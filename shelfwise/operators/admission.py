"""Admitting new catalogue, customer and employee rows.

Each submitted row is accepted or refused with the first broken rule as the
reason. Uniqueness rules compare a row with the rows accepted before it (in
key order): the first holder of a barcode, username, phone or email wins.

With one unique column the winner is simply the smallest key among the rows
that pass the other rules, an aggregate. Customers have two unique columns
(phone and email) and a refused row frees both, so acceptance is found as a
fixed point: start with every named row accepted, refuse a row when an
accepted row with a smaller id holds its phone or email, and repeat until
nothing changes. Decisions settle in id order, so the fixed point is the
one-by-one answer; each round is two aggregates and two joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.maintenance import JobResult
from shelfwise.session import checkpoint_root
from shelfwise.sources.schemas import ROLES
from shelfwise.sources.tables import StoreTables


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def _first_holder(df: DataFrame, key: str, col: str, eligible: Column) -> DataFrame:
    """Add `_taken_<col>`: another eligible row with a smaller key holds the
    same non-null value of `col`."""
    first = df.where(eligible & F.col(col).isNotNull()).groupBy(col).agg(F.min(key).alias(f"_first_{col}"))
    return (df.join(first, col, "left")
            .withColumn(f"_taken_{col}", F.coalesce(F.col(f"_first_{col}") < F.col(key), F.lit(False)))
            .drop(f"_first_{col}"))


def _result(df: DataFrame, key: str, reason: Column, columns: list[str], table: str) -> JobResult:
    decided = df.withColumn("reason", reason)
    report = decided.select(key, F.col("reason").isNull().alias("accepted"), "reason")
    accepted = decided.where(F.col("reason").isNull()).select(*columns)
    refused = decided.where(F.col("reason").isNotNull()).select(*columns, "reason")
    return JobResult(report, rejected=refused, appended={table: accepted})


def new_product_defaults(t: StoreTables) -> JobResult:
    """Submitted products with a stock of 0 and a low-stock threshold of 10 where they name none."""
    filled = t.products.fillna({"stock_quantity": 0, "low_stock_threshold": 10})
    return JobResult(filled.select("product_id", "stock_quantity", "low_stock_threshold"), {"products": filled})


def add_products(t: StoreTables, submitted: DataFrame | None = None) -> JobResult:
    """Admit product rows: 'missing name', 'missing price', 'negative
    price', 'unknown category', 'unknown supplier', then 'duplicate barcode'
    (an exactly equal barcode on a row with a smaller product_id that passed
    the earlier rules; null barcodes never clash)."""
    rows = submitted if submitted is not None else t.products
    cats = t.categories.select("category_id", F.lit(True).alias("_cat"))
    sups = t.suppliers.select("supplier_id", F.lit(True).alias("_sup"))
    df = rows.join(cats, "category_id", "left").join(sups, "supplier_id", "left")
    static = (F.when(_blank("name"), "missing name")
              .when(F.col("price").isNull(), "missing price")
              .when(F.col("price") < 0, "negative price")
              .when(F.col("_cat").isNull(), "unknown category")
              .when(F.col("_sup").isNull(), "unknown supplier"))
    df = df.withColumn("_static", static)
    df = _first_holder(df, "product_id", "barcode", F.col("_static").isNull())
    reason = F.coalesce(F.col("_static"), F.when(F.col("_taken_barcode"), F.lit("duplicate barcode")))
    return _result(df, "product_id", reason, rows.columns, "products")


ADD_PRODUCTS_SQL = """
WITH s AS (SELECT p.*, CASE WHEN p.name IS NULL OR trim(p.name) = '' THEN 'missing name'
                       WHEN p.price IS NULL THEN 'missing price' WHEN p.price < 0 THEN 'negative price'
                       WHEN p.category_id IS NULL OR p.category_id NOT IN (SELECT category_id FROM categories) THEN 'unknown category'
                       WHEN p.supplier_id IS NULL OR p.supplier_id NOT IN (SELECT supplier_id FROM suppliers) THEN 'unknown supplier'
                  END AS r FROM products p),
f AS (SELECT barcode, MIN(product_id) AS first_id FROM s WHERE r IS NULL AND barcode IS NOT NULL GROUP BY barcode)
SELECT s.product_id, COALESCE(s.r, CASE WHEN f.first_id < s.product_id THEN 'duplicate barcode' END) IS NULL AS accepted,
       COALESCE(s.r, CASE WHEN f.first_id < s.product_id THEN 'duplicate barcode' END) AS reason
FROM s LEFT JOIN f ON s.barcode = f.barcode
"""


def add_employees(t: StoreTables, submitted: DataFrame | None = None) -> JobResult:
    """Admit employee rows: 'missing name', 'bad role' (not exactly ADMIN,
    CASHIER or MANAGER), then 'duplicate username' (null, or equal to the
    username of an accepted row with a smaller employee_id)."""
    rows = submitted if submitted is not None else t.employees
    static = (F.when(_blank("name"), "missing name")
              .when(~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "bad role"))
    df = rows.withColumn("_static", static)
    df = _first_holder(df, "employee_id", "username", F.col("_static").isNull())
    dup = F.col("username").isNull() | F.col("_taken_username")
    reason = F.coalesce(F.col("_static"), F.when(dup, F.lit("duplicate username")))
    return _result(df, "employee_id", reason, rows.columns, "employees")


ADD_EMPLOYEES_SQL = """
WITH s AS (SELECT e.*, CASE WHEN e.name IS NULL OR trim(e.name) = '' THEN 'missing name'
                       WHEN e.role IS NULL OR e.role NOT IN ('ADMIN', 'CASHIER', 'MANAGER') THEN 'bad role' END AS r
           FROM employees e),
f AS (SELECT username, MIN(employee_id) AS first_id FROM s WHERE r IS NULL AND username IS NOT NULL GROUP BY username),
d AS (SELECT s.employee_id, COALESCE(s.r, CASE WHEN s.username IS NULL OR f.first_id < s.employee_id THEN 'duplicate username' END) AS reason
      FROM s LEFT JOIN f ON s.username = f.username)
SELECT employee_id, reason IS NULL AS accepted, reason FROM d
"""


def add_customers(t: StoreTables, submitted: DataFrame | None = None) -> JobResult:
    """Admit customer rows in customer_id order: 'missing name', then
    'duplicate phone' and 'duplicate email' (a non-null value, compared
    exactly, already held by an accepted row with a smaller id)."""
    rows = submitted if submitted is not None else t.customers
    spark = rows.sparkSession
    checkpoint_root(spark)
    named = rows.withColumn("_named", ~_blank("name")).select("customer_id", "phone", "email", "_named")
    named = named.checkpoint()
    state = named.select("customer_id", F.col("_named").alias("_acc"))
    while True:
        df = named.join(state, "customer_id")
        df = _first_holder(df, "customer_id", "phone", F.col("_acc"))
        df = _first_holder(df, "customer_id", "email", F.col("_acc"))
        new_state = df.select("customer_id", (F.col("_named") & ~F.col("_taken_phone") & ~F.col("_taken_email"))
                              .alias("_acc"), "_taken_phone", "_taken_email").checkpoint()
        changed = (new_state.join(state.withColumnRenamed("_acc", "_prev"), "customer_id")
                   .where(F.col("_acc") != F.col("_prev")).count())
        state = new_state
        if changed == 0:
            break
    decided = rows.withColumn("_named", ~_blank("name")).join(state.drop("_acc"), "customer_id")
    reason = (F.when(~F.col("_named"), "missing name")
              .when(F.col("_taken_phone"), "duplicate phone")
              .when(F.col("_taken_email"), "duplicate email"))
    return _result(decided, "customer_id", reason, rows.columns, "customers")


# One row at a time in customer_id order, carrying the phones and emails
# accepted so far (a recursive statement; fine for checking, not for scale).
ADD_CUSTOMERS_SQL = """
WITH RECURSIVE c AS (SELECT customer_id, name, phone, email, row_number() OVER (ORDER BY customer_id) AS rn FROM customers),
walk(rn, customer_id, reason, phones, emails) AS (
  SELECT 0, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[])
  UNION ALL
  SELECT c.rn, c.customer_id, d.reason,
         CASE WHEN d.reason IS NULL AND c.phone IS NOT NULL THEN list_append(w.phones, c.phone) ELSE w.phones END,
         CASE WHEN d.reason IS NULL AND c.email IS NOT NULL THEN list_append(w.emails, c.email) ELSE w.emails END
  FROM walk w JOIN c ON c.rn = w.rn + 1,
       LATERAL (SELECT CASE WHEN c.name IS NULL OR trim(c.name) = '' THEN 'missing name'
                            WHEN c.phone IS NOT NULL AND list_contains(w.phones, c.phone) THEN 'duplicate phone'
                            WHEN c.email IS NOT NULL AND list_contains(w.emails, c.email) THEN 'duplicate email'
                       END AS reason) d
)
SELECT customer_id, reason IS NULL AS accepted, reason FROM walk WHERE rn > 0
"""
