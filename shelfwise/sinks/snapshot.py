"""Consistent copies of store tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwise.session import run_concurrently
from shelfwise.sources.tables import StoreTables

BACKED_UP = ("products", "pos_sales", "customers", "employees")


def snapshot_tables(t: StoreTables, snapshot_dir: str, tables=BACKED_UP) -> DataFrame:
    """Copy each table, every row including repeated ones, to
    `<snapshot_dir>/<table>` as Parquet, and report the rows written per
    table (counted from the copy, so the figure is what a restore reads)."""
    spark = t.spark

    def copy(name: str) -> int:
        target = f"{snapshot_dir.rstrip('/')}/{name}"
        t.table(name).write.parquet(target)
        return spark.read.parquet(target).count()

    written = run_concurrently({name: (lambda n=name: copy(n)) for name in tables})
    return spark.createDataFrame([(name, written[name]) for name in tables], "table_name string, rows_written bigint")


SNAPSHOT_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_written FROM {name}" for name in BACKED_UP)
