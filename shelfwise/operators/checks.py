"""Constraint checks from the store's schema: NOT NULL, keys and UNIQUE
columns, value ranges, enumerated domains, foreign keys, generated subtotals,
receipt totals and the reliability score range.

Each check returns the violating rows; `check_constraints` counts them per
table and check (and can write the rows). Every check reads a table once:
several columns of one table are tested in the same pass by turning the
failing columns of a row into an array and exploding it, instead of one scan
per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.frames import tasks_for
from shelfwise.sources.schemas import KEYS, PAYMENT_METHODS, ROLES
from shelfwise.sources.tables import StoreTables

# Required (NOT NULL) columns per table, as the store's schema declares them.
NOT_NULL = {
    "categories": ["name"],
    "suppliers": ["name"],
    "employees": ["name", "role", "username"],
    "products": ["name", "price", "stock_quantity", "category_id", "supplier_id"],
    "customers": ["name"],
    "pos_sales": ["total_amount", "payment_method"],
    "sale_items": ["sale_id", "product_id", "quantity", "unit_price"],
    "notifications": ["message"],
}

# Primary keys and UNIQUE columns per table.
UNIQUE = {
    "categories": ["category_id", "name"],
    "suppliers": ["supplier_id", "phone", "email"],
    "employees": ["employee_id", "username"],
    "products": ["product_id", "barcode"],
    "customers": ["customer_id", "phone", "email"],
    "pos_sales": ["sale_id"],
    "sale_items": ["sale_item_id"],
    "notifications": ["notification_id"],
}

# (table, column) -> rule that must hold; a null value passes.
RANGES = {
    ("products", "price"): lambda c: c >= 0,
    ("pos_sales", "total_amount"): lambda c: c >= 0,
    ("sale_items", "unit_price"): lambda c: c >= 0,
    ("sale_items", "quantity"): lambda c: c > 0,
}

DOMAINS = {
    ("employees", "role"): ROLES,
    ("pos_sales", "payment_method"): PAYMENT_METHODS,
}

# (table, column) -> (referenced table, referenced key)
FOREIGN_KEYS = {
    ("products", "category_id"): ("categories", "category_id"),
    ("products", "supplier_id"): ("suppliers", "supplier_id"),
    ("pos_sales", "customer_id"): ("customers", "customer_id"),
    ("pos_sales", "employee_id"): ("employees", "employee_id"),
    ("sale_items", "sale_id"): ("pos_sales", "sale_id"),
    ("sale_items", "product_id"): ("products", "product_id"),
    ("notifications", "product_id"): ("products", "product_id"),
}


def _failing_columns(df: DataFrame, table: str, tests: dict[str, Column]) -> DataFrame:
    """(table_name, column_name, row_id) for each column whose test fails,
    in one pass over `df`."""
    key = KEYS[table]
    structs = [F.when(fails, F.struct(F.lit(col).alias("column_name"))) for col, fails in tests.items()]
    failing = F.filter(F.array(*structs), lambda x: x.isNotNull())
    return (
        df.where(F.size(failing) > 0)
        .select(F.lit(table).alias("table_name"), F.col(key).alias("row_id"), F.explode(failing).alias("_f"))
        .select("table_name", "_f.*", "row_id")
    )


def check_not_null(t: StoreTables) -> DataFrame:
    """Rows whose required columns are null: (table_name, column_name, row_id)."""
    parts = []
    for table, cols in NOT_NULL.items():
        tests = {c: F.col(c).isNull() for c in cols}
        parts.append(_failing_columns(t.table(table), table, tests))
    return _union(parts).select("table_name", "column_name", "row_id").distinct()


def check_unique_keys(t: StoreTables) -> DataFrame:
    """Values held by more than one row of their table, compared exactly as
    stored (identical repeated rows count): (table_name, column_name,
    value, occurrences). Null values never clash.

    Each column is counted in its own type (ids stay 8-byte numbers through
    the shuffle) and only the repeated values are turned into text. Keys
    hardly repeat, so they are dealt out by their number before they are
    counted; the values of other columns are combined map-side.
    """
    parts = []
    for table, cols in UNIQUE.items():
        df = t.table(table)
        for c in cols:
            known = df.where(F.col(c).isNotNull())
            if c == KEYS[table]:
                known = known.select(c).repartition(tasks_for(df), c)
            parts.append(
                known.groupBy(c).agg(F.count(F.lit(1)).alias("occurrences"))
                .where(F.col("occurrences") > 1)
                .select(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                        F.col(c).cast("string").alias("value"), "occurrences"))
    return _union(parts)


def check_value_ranges(t: StoreTables) -> DataFrame:
    """Rows breaking price, total or quantity rules: (table_name, column_name, row_id)."""
    by_table: dict[str, dict[str, Column]] = {}
    for (table, col), rule in RANGES.items():
        by_table.setdefault(table, {})[col] = ~F.coalesce(rule(F.col(col)), F.lit(True))
    parts = [_failing_columns(t.table(table), table, tests) for table, tests in by_table.items()]
    return _union(parts).distinct()


def check_domains(t: StoreTables) -> DataFrame:
    """Roles and payment methods outside their allowed lists (exact match;
    null passes): (table_name, column_name, row_id, value)."""
    parts = []
    for (table, col), allowed in DOMAINS.items():
        parts.append(
            t.table(table).where(F.col(col).isNotNull() & ~F.col(col).isin(*allowed))
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(KEYS[table]).alias("row_id"), F.col(col).alias("value"))
        )
    return _union(parts).distinct()


def check_foreign_keys(t: StoreTables) -> DataFrame:
    """Non-null references that match no row of the referenced table:
    (table_name, column_name, row_id, value)."""
    parts = []
    for (table, col), (ref_table, ref_key) in FOREIGN_KEYS.items():
        keys = t.table(ref_table).select(F.col(ref_key).alias(col))
        known = t.table(table).where(F.col(col).isNotNull()).select(KEYS[table], col)
        if ref_table == "pos_sales":  # a receipt has few lines, so that both can be dealt out by the number of lines
            keys, known = keys.repartition(t.line_tasks, col), known.repartition(t.line_tasks, col)
        parts.append(
            known.join(keys.distinct(), col, "left_anti")
            .select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                    F.col(KEYS[table]).alias("row_id"), F.col(col).alias("value"))
        )
    return _union(parts).distinct()


def check_line_subtotals(t: StoreTables) -> DataFrame:
    """Lines whose stored subtotal differs from quantity x unit_price (null
    subtotals are not errors)."""
    expected = (F.col("quantity") * F.col("unit_price")).cast("decimal(23,2)")
    return (
        # Copies of a line are equal, so only the few wrong lines need to be told apart.
        t.sale_items.where(F.col("subtotal").isNotNull() & F.col("quantity").isNotNull()
                           & F.col("unit_price").isNotNull() & (F.col("subtotal") != expected))
        .dropDuplicates(["sale_item_id"])
        .select("sale_item_id", "quantity", "unit_price", "subtotal", expected.alias("expected"))
    )


def check_sale_totals(t: StoreTables) -> DataFrame:
    """Receipts whose total differs from the sum of their lines (a line
    without unit price adds 0; a receipt without lines sums to 0)."""
    per_sale = t.lines().groupBy("sale_id").agg(
        F.sum(F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0))).alias("_total"),
        F.count(F.lit(1)).alias("_n"))
    lines_total = F.coalesce("_total", F.lit(0)).cast("decimal(38,2)")
    return (
        t.receipts_by_line_tasks().join(per_sale, "sale_id", "left")
        .select("sale_id", "total_amount", lines_total.alias("lines_total"),
                F.coalesce("_n", F.lit(0)).cast("bigint").alias("line_count"))
        .where(F.col("total_amount") != F.col("lines_total"))
    )


def check_reliability_range(t: StoreTables) -> DataFrame:
    """Suppliers whose known reliability score lies outside 0..100."""
    score = F.col("reliability_score")
    return t.suppliers.where(score.isNotNull() & ((score < 0) | (score > 100))).select("supplier_id",
                                                                                      "reliability_score")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# check name -> (function, tables it applies to)
CHECKS = {
    "not_null": (check_not_null, list(NOT_NULL)),
    "unique": (check_unique_keys, list(UNIQUE)),
    "range": (check_value_ranges, sorted({tb for tb, _ in RANGES})),
    "domain": (check_domains, sorted({tb for tb, _ in DOMAINS})),
    "foreign_key": (check_foreign_keys, sorted({tb for tb, _ in FOREIGN_KEYS})),
    "subtotal": (check_line_subtotals, ["sale_items"]),
    "sale_total": (check_sale_totals, ["pos_sales"]),
    "reliability": (check_reliability_range, ["suppliers"]),
}


def _as_violations(name: str, rows: DataFrame, tables: list[str]) -> DataFrame:
    """Rows of one check in the common shape: check_name, table_name,
    column_name, row_id, value (as text) and the check's own row as JSON."""
    cols = rows.columns
    table = F.col("table_name") if "table_name" in cols else F.lit(tables[0])
    if "column_name" in cols:
        column = F.col("column_name")
    else:
        column = F.lit({"subtotal": "subtotal", "sale_total": "total_amount",
                        "reliability": "reliability_score"}[name])
    key = KEYS[tables[0]] if len(tables) == 1 else None
    row_id = F.col("row_id") if "row_id" in cols else (F.col(key) if key in cols else F.lit(None))
    value_col = {"subtotal": "subtotal", "sale_total": "total_amount", "reliability": "reliability_score"}.get(name)
    value = F.col("value") if "value" in cols else (F.col(value_col) if value_col else F.lit(None))
    return rows.select(F.lit(name).alias("check_name"), table.alias("table_name"), column.alias("column_name"),
                       row_id.cast("bigint").alias("row_id"), value.cast("string").alias("value"),
                       F.to_json(F.struct(*cols)).alias("detail"))


def violations(t: StoreTables) -> DataFrame:
    """Every violation of every check in one table (see `_as_violations`)."""
    return _union([_as_violations(name, fn(t), tables) for name, (fn, tables) in CHECKS.items()])


def check_constraints(t: StoreTables, write_to: str | None = None) -> DataFrame:
    """Violations per (table_name, check_name) for every check that applies
    to a table, zero included.

    With `write_to`, the violating rows of all checks are written first, in
    one job, as one Parquet table partitioned by check_name, and the counts
    are taken from the written rows, so no check runs twice.
    """
    spark = t.spark or t.products.sparkSession
    rows = violations(t)
    if write_to is not None:
        rows.write.partitionBy("check_name").parquet(write_to)
        # With the schema given, a clean store (no violation, no files) reads as empty.
        rows = spark.read.schema(rows.schema).parquet(write_to)
    counts = rows.groupBy("table_name", "check_name").agg(F.count(F.lit(1)).alias("violations"))
    applies = spark.createDataFrame(
        [(tb, name) for name, (_, tables) in CHECKS.items() for tb in tables], "table_name string, check_name string")
    return (
        applies.join(counts, ["table_name", "check_name"], "left")
        .select("table_name", "check_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"))
    )


# DuckDB statements stating the same checks, built from the rule tables above.

CHECK_NOT_NULL_SQL = " UNION ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, {KEYS[tb]} AS row_id FROM {tb} WHERE {c} IS NULL"
    for tb, cols in NOT_NULL.items() for c in cols)

CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS occurrences "
    f"FROM {tb} WHERE {c} IS NOT NULL GROUP BY {c} HAVING COUNT(*) > 1"
    for tb, cols in UNIQUE.items() for c in cols)

CHECK_VALUE_RANGES_SQL = """
SELECT 'products' AS table_name, 'price' AS column_name, product_id AS row_id FROM products WHERE price < 0
UNION SELECT 'pos_sales', 'total_amount', sale_id FROM pos_sales WHERE total_amount < 0
UNION SELECT 'sale_items', 'unit_price', sale_item_id FROM sale_items WHERE unit_price < 0
UNION SELECT 'sale_items', 'quantity', sale_item_id FROM sale_items WHERE quantity <= 0
"""

CHECK_DOMAINS_SQL = """
SELECT 'employees' AS table_name, 'role' AS column_name, employee_id AS row_id, role AS value FROM employees
WHERE role NOT IN ('ADMIN', 'CASHIER', 'MANAGER')
UNION SELECT 'pos_sales', 'payment_method', sale_id, payment_method FROM pos_sales
WHERE payment_method NOT IN ('CASH', 'CARD', 'UPI', 'WALLET')
"""

CHECK_FOREIGN_KEYS_SQL = " UNION ".join(
    f"SELECT '{tb}' AS table_name, '{c}' AS column_name, {KEYS[tb]} AS row_id, {c} AS value FROM {tb} "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {rk} FROM {rt} WHERE {rk} IS NOT NULL)"
    for (tb, c), (rt, rk) in FOREIGN_KEYS.items())

CHECK_LINE_SUBTOTALS_SQL = """
SELECT sale_item_id, quantity, unit_price, subtotal, quantity * unit_price AS expected
FROM (SELECT DISTINCT * FROM sale_items) WHERE subtotal <> quantity * unit_price
"""

CHECK_SALE_TOTALS_SQL = """
WITH l AS (SELECT sale_id, SUM(COALESCE(quantity * unit_price, 0)) AS t, COUNT(*) AS n
           FROM (SELECT DISTINCT * FROM sale_items) GROUP BY sale_id)
SELECT s.sale_id, s.total_amount, COALESCE(l.t, 0) AS lines_total, COALESCE(l.n, 0) AS line_count
FROM (SELECT DISTINCT * FROM pos_sales) s LEFT JOIN l ON s.sale_id = l.sale_id
WHERE s.total_amount <> COALESCE(l.t, 0)
"""

CHECK_RELIABILITY_RANGE_SQL = """
SELECT supplier_id, reliability_score FROM suppliers WHERE reliability_score < 0 OR reliability_score > 100
"""

_CHECK_SQL = {
    "not_null": CHECK_NOT_NULL_SQL, "unique": CHECK_UNIQUE_KEYS_SQL, "range": CHECK_VALUE_RANGES_SQL,
    "domain": CHECK_DOMAINS_SQL, "foreign_key": CHECK_FOREIGN_KEYS_SQL,
}

CHECK_CONSTRAINTS_SQL = "WITH applies(table_name, check_name) AS (VALUES " + ", ".join(
    f"('{tb}', '{name}')" for name, (_, tables) in CHECKS.items() for tb in tables) + "), counts AS (" + " UNION ALL ".join(
    [f"SELECT table_name, '{name}' AS check_name, COUNT(*) AS violations FROM ({sql}) GROUP BY table_name"
     for name, sql in _CHECK_SQL.items()]
    + [f"SELECT 'sale_items', 'subtotal', COUNT(*) FROM ({CHECK_LINE_SUBTOTALS_SQL})",
       f"SELECT 'pos_sales', 'sale_total', COUNT(*) FROM ({CHECK_SALE_TOTALS_SQL})",
       f"SELECT 'suppliers', 'reliability', COUNT(*) FROM ({CHECK_RELIABILITY_RANGE_SQL})"]
) + """)
SELECT a.table_name, a.check_name, COALESCE(c.violations, 0) AS violations
FROM applies a LEFT JOIN counts c ON a.table_name = c.table_name AND a.check_name = c.check_name
"""
