"""Importing the store tables from the operational relational database.

The tills write to a relational database (PostgreSQL in production, SQLite
on a single till). This job copies its tables into the analytics store with
Spark's JDBC reader: each table is split into `num_partitions` ranges of its
integer primary key, so the executors read in parallel, each with its own
connection and its own `WHERE key >= a AND key < b` query; the rows are
conformed to the declared schema and written as Parquet.

The database calls receipts `sales`; the analytics store calls them
`pos_sales`. The request feeds are not database tables and are not imported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.schemas import KEYS, SCHEMAS

# Analytics table -> table name in the operational database.
DATABASE_NAMES = {
    "categories": "categories",
    "suppliers": "suppliers",
    "employees": "employees",
    "products": "products",
    "customers": "customers",
    "pos_sales": "sales",
    "sale_items": "sale_items",
    "notifications": "notifications",
}


def key_ranges(lower: int, upper: int, parts: int) -> list[tuple[int, int]]:
    """Half-open ranges [a, b) covering lower..upper (inclusive) in `parts`
    nearly equal pieces; what the JDBC reader's partitioning amounts to."""
    parts = max(1, min(parts, upper - lower + 1))
    step, extra = divmod(upper - lower + 1, parts)
    out, a = [], lower
    for i in range(parts):
        b = a + step + (1 if i < extra else 0)
        out.append((a, b))
        a = b
    return out


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of the declared schema in declared order and types; a
    column the database lacks (such as a password it keeps) is dropped, a
    declared column it lacks becomes null."""
    cols = {c.lower(): c for c in df.columns}
    out = []
    for field in SCHEMAS[table].fields:
        src = cols.get(field.name.lower())
        value = F.col(src) if src is not None else F.lit(None)
        out.append(value.cast(field.dataType).alias(field.name))
    return df.select(*out)


def read_database_table(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
                        num_partitions: int = 8) -> DataFrame:
    """One store table from the database, read in parallel key ranges."""
    props = dict(properties or {})
    source = DATABASE_NAMES[table]
    key = KEYS[table]
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {source}) bounds",
                             properties=props).first()
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], SCHEMAS[table])
    df = spark.read.jdbc(url, source, column=key, lowerBound=int(bounds["lo"]), upperBound=int(bounds["hi"]) + 1,
                         numPartitions=num_partitions, properties=props)
    return conform(df, table)


def import_from_database(spark: SparkSession, url: str, out_dir: str, properties: Mapping[str, str] | None = None,
                         tables: Iterable[str] = tuple(DATABASE_NAMES), num_partitions: int = 8) -> DataFrame:
    """Copy the store tables to `<out_dir>/<table>.parquet` and return the
    rows written per table (counted from the written copy)."""
    counts = []
    for table in tables:
        target = f"{out_dir.rstrip('/')}/{table}.parquet"
        read_database_table(spark, url, table, properties, num_partitions).write.parquet(target)
        counts.append(spark.read.parquet(target).agg(F.count(F.lit(1)).alias("rows_written"))
                      .select(F.lit(table).alias("table_name"), "rows_written"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
