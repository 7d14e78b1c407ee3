"""Ingesting the raw store tables into clean tables.

Each raw table is read with its declared schema. Rows identical in every
column are re-deliveries: one copy is kept and the rest are counted as
duplicates. Kept rows that break a column rule (a required column is null,
a price or total is negative, a quantity is not positive, a role or payment
method is outside its list) go to a quarantine table with the broken rule;
the others form the clean table. The request feeds are only de-duplicated.

De-duplication is a group-by over all columns that keeps the copy count,
so one shuffle yields both the distinct rows and the duplicate figures, and
Spark combines copies map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.checks import NOT_NULL
from shelfwise.session import run_concurrently, scratch_path
from shelfwise.sources.schemas import PAYMENT_METHODS, ROLES, SCHEMAS
from shelfwise.sources.tables import read_table

# Column rules applied at ingestion besides NOT NULL: (table, column) ->
# (rule name, test that must hold for non-null values).
VALUE_RULES = {
    ("products", "price"): ("negative price", lambda c: c >= 0),
    ("sale_items", "unit_price"): ("negative unit_price", lambda c: c >= 0),
    ("pos_sales", "total_amount"): ("negative total_amount", lambda c: c >= 0),
    ("sale_items", "quantity"): ("quantity not positive", lambda c: c > 0),
    ("employees", "role"): ("role outside list", lambda c: c.isin(*ROLES)),
    ("pos_sales", "payment_method"): ("payment method outside list", lambda c: c.isin(*PAYMENT_METHODS)),
}


def broken_rule(table: str) -> Column:
    """The first rule a row of `table` breaks, or null."""
    rules: list[tuple[Column, str]] = [(F.col(c).isNull(), f"missing {c}") for c in NOT_NULL.get(table, [])]
    for (tb, col), (label, ok) in VALUE_RULES.items():
        if tb == table:
            rules.append((~F.coalesce(ok(F.col(col)), F.lit(True)), label))
    out = F.lit(None).cast("string")
    for cond, label in reversed(rules):
        out = F.when(cond, F.lit(label)).otherwise(out)
    return out


def ingest_table(df: DataFrame, table: str) -> DataFrame:
    """Distinct rows of `df` with `_copies` and `_rule` (null when clean)."""
    distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return distinct.withColumn("_rule", broken_rule(table))


def ingest_store_tables(spark: SparkSession, raw_dir: str, out_dir: str, fmt: str = "parquet",
                        tables=tuple(SCHEMAS)) -> DataFrame:
    """Write `<out_dir>/clean/<table>.parquet` and
    `<out_dir>/quarantine/<table>.parquet` (rows with `table_name` and
    `broken_rule`) for every table, and return per table: rows_read,
    duplicates, quarantined, clean. The clean folder is itself a store
    folder: `StoreTables.read(spark, f"{out_dir}/clean", deduplicated=True)`."""
    root = out_dir.rstrip("/")

    def one(table: str) -> tuple:
        # Stored once in the shared folder, so that lost executors do not cost the shuffle again.
        staged = scratch_path(spark, f"flagged-{table}")
        ingest_table(read_table(spark, raw_dir, table, fmt), table).write.parquet(staged)
        flagged = spark.read.parquet(staged)
        cols = list(SCHEMAS[table].names)
        flagged.where(F.col("_rule").isNull()).select(*cols).write.parquet(f"{root}/clean/{table}.parquet")
        (flagged.where(F.col("_rule").isNotNull())
         .select(*cols, F.lit(table).alias("table_name"), F.col("_rule").alias("broken_rule"))
         .write.parquet(f"{root}/quarantine/{table}.parquet"))
        row = flagged.agg(
            F.sum("_copies").alias("rows_read"), F.sum(F.col("_copies") - 1).alias("duplicates"),
            F.count_if(F.col("_rule").isNotNull()).alias("quarantined"),
            F.count_if(F.col("_rule").isNull()).alias("clean")).first()
        return (table, int(row["rows_read"] or 0), int(row["duplicates"] or 0), int(row["quarantined"]),
                int(row["clean"]))

    # The tables are independent, so their jobs run side by side.
    stats = run_concurrently({table: (lambda tb=table: one(tb)) for table in tables})
    return spark.createDataFrame(
        [stats[tb] for tb in tables],
        "table_name string, rows_read bigint, duplicates bigint, quarantined bigint, clean bigint")


_SQL_VALUE_RULES = {
    ("products", "price"): "price < 0",
    ("sale_items", "unit_price"): "unit_price < 0",
    ("pos_sales", "total_amount"): "total_amount < 0",
    ("sale_items", "quantity"): "quantity <= 0",
    ("employees", "role"): "role NOT IN ('ADMIN', 'CASHIER', 'MANAGER')",
    ("pos_sales", "payment_method"): "payment_method NOT IN ('CASH', 'CARD', 'UPI', 'WALLET')",
}


def _bad_sql(table: str) -> str:
    tests = [f"{c} IS NULL" for c in NOT_NULL.get(table, [])]
    tests += [f"COALESCE({sql}, false)" for (tb, _), sql in _SQL_VALUE_RULES.items() if tb == table]
    return " OR ".join(tests) or "false"


INGEST_STORE_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{tb}' AS table_name, SUM(n) AS rows_read, SUM(n - 1) AS duplicates, "
    f"COUNT(*) FILTER (WHERE bad) AS quarantined, COUNT(*) FILTER (WHERE NOT bad) AS clean FROM "
    f"(SELECT COUNT(*) AS n, ({_bad_sql(tb)}) AS bad FROM {tb} GROUP BY {', '.join(schema.names)})"
    for tb, schema in SCHEMAS.items())
