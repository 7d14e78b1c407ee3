"""The nightly inventory run: every stock report for one as-of date, stored.

The run pins one version of its inputs first: products, categories and the
per-product sales summary (the only part that reads the large sales tables)
are written once below the session's checkpoint folder, and every report is
computed from those copies. The sales history is therefore scanned once per
run instead of once per report, and all reports see the same table state
even if the sources change while the run is going.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from shelfwise.operators import inventory as inv
from shelfwise.session import run_concurrently, scratch_path
from shelfwise.sources.tables import StoreTables

REPORTS = ("dead_stock", "slow_moving_stock", "inventory_age", "clearance_pricing", "stock_turnover",
           "inventory_metrics")


def inventory_optimization_run(t: StoreTables, as_of: dt.date, out_dir: str) -> DataFrame:
    """Write each report of `REPORTS` to `<out_dir>/<report>` and return one
    row per report with its row count (read back from the stored table)."""
    spark = t.spark
    pinned = scratch_path(spark, "inventory-run")
    t.products.write.parquet(f"{pinned}/products")
    t.categories.write.parquet(f"{pinned}/categories")
    inv.product_sales_summary(t, as_of).write.parquet(f"{pinned}/summary")
    pt = t.replace(products=spark.read.parquet(f"{pinned}/products"),
                   categories=spark.read.parquet(f"{pinned}/categories"))
    summary = spark.read.parquet(f"{pinned}/summary")
    builders = {
        "dead_stock": lambda: inv.dead_stock(pt, as_of, summary),
        "slow_moving_stock": lambda: inv.slow_moving_stock(pt, as_of, summary=summary),
        "inventory_age": lambda: inv.inventory_age(pt, as_of, summary),
        "clearance_pricing": lambda: inv.clearance_pricing(pt, as_of, summary),
        "stock_turnover": lambda: inv.stock_turnover(pt, as_of, summary=summary),
        "inventory_metrics": lambda: inv.inventory_metrics(pt),
    }
    def store(name: str) -> int:
        target = f"{out_dir.rstrip('/')}/{name}"
        builders[name]().write.parquet(target)
        return spark.read.parquet(target).count()

    # The reports only share the pinned inputs, so they are written side by side.
    counts = run_concurrently({name: (lambda n=name: store(n)) for name in REPORTS})
    return spark.createDataFrame([(name, counts[name]) for name in REPORTS], "report_name string, row_count bigint")


INVENTORY_OPTIMIZATION_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS report_name, COUNT(*) AS row_count FROM ({sql})"
    for name, sql in [("dead_stock", inv.DEAD_STOCK_SQL), ("slow_moving_stock", inv.SLOW_MOVING_STOCK_SQL),
                      ("inventory_age", inv.INVENTORY_AGE_SQL), ("clearance_pricing", inv.CLEARANCE_PRICING_SQL),
                      ("stock_turnover", inv.STOCK_TURNOVER_SQL), ("inventory_metrics", inv.INVENTORY_METRICS_SQL)])
