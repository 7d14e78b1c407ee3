"""Results that rounding, number ranges, folder tables or many files must not change."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from shelfwise.operators import categories, inventory
from shelfwise.plans import catalog
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import StoreTables
from shelfwise.streaming.post_sales import SalePosting, start_post_sales_stream
from tests.conftest import data_path

AS_OF = dt.date(2026, 1, 1)


def store(spark, **rows):
    return StoreTables.of(**{name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in SCHEMAS.items()})


def product(number, stock, threshold, category=1):
    return (number, f"p{number}", None, None, stock, category, threshold, 1)


def test_mean_of_ratios_at_a_tie_is_rounded_up(spark):
    products = [product(i, 1, 3) for i in range(3)] + [product(10 + i, 0, 7) for i in range(197)]
    t = store(spark, categories=[(1, "c", None)], products=products)
    assert float(categories.category_stock_health(t).first().avg_stock_health) == 0.01


def test_huge_thresholds_and_unsold_products(spark):
    t = store(spark, categories=[(1, "c", None)], products=[product(1, 5, 2_000_000_000)])
    assert inventory.inventory_metrics(t).first().over_stock_count == 0
    assert categories.category_stock_health(t).first().over_stock == 0
    assert inventory.stock_turnover(t, AS_OF, exact=True).first().days_of_supply == 999


def test_date_bound_reaches_the_scan(spark):
    plan = catalog.sales_by_date(spark, data_path("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(sale_time" in plan


def test_jobs_write_their_tables(spark, tmp_path):
    report = catalog.purge_old_sales(spark, data_path("sf0.01"), out_dir=str(tmp_path)).first()
    sales, lines = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("pos_sales", "sale_items"))
    assert sales.select("sale_id").distinct().count() == report.receipts_kept
    assert lines.select("sale_item_id").distinct().count() == report.lines_kept
    assert report.receipts_purged > 0


def test_streams_read_tables_kept_as_folders(spark, tmp_path):
    for name in SCHEMAS:
        table = spark.read.parquet(f"{data_path('sf0.01')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    daily = catalog.daily_sales_stream(spark, str(tmp_path))
    assert sorted(map(str, daily.collect())) == sorted(map(str, catalog.daily_sales_report(spark, str(tmp_path)).collect()))
    requests = spark.read.parquet(f"{tmp_path}/sale_requests.parquet")
    assert catalog.post_sales_stream(spark, str(tmp_path)).count() == requests.select("sale_id").distinct().count()


def test_a_batch_of_very_many_files(spark, tmp_path):
    """1,100 files wait; a later batch then revokes the sale of the last file, and its stock is free again."""
    made = dt.datetime(2026, 1, 1)
    request = lambda sale, units: (sale, made, "CASH", None, None, [(1, units)])
    schema = SCHEMAS["sale_requests"]
    first = spark.createDataFrame([request(i, 1 if i == 1099 else 0) for i in range(1100)], schema)
    t = store(spark, products=[(1, "p", None, Decimal(1), 1, 1, 1, 1)])
    source = str(tmp_path / "in")
    first.repartitionByRange(1100, "sale_id").write.option("maxRecordsPerFile", 1).parquet(source)
    assert len([f for f in os.listdir(source) if f.endswith(".parquet")]) >= 1100
    sales = SalePosting(t, str(tmp_path / "state"))
    start_post_sales_stream(sales, source, str(tmp_path / "progress")).awaitTermination()
    assert [r.sale_id for r in sales.report().where("status = 'accepted'").collect()] == [1099]
    later = spark.createDataFrame([(1099, made, "CARD", None, None, [(1, 1)]), request(2000, 1)], schema)
    later.coalesce(1).write.mode("append").parquet(source)
    start_post_sales_stream(sales, source, str(tmp_path / "progress")).awaitTermination()
    assert [r.sale_id for r in sales.report().where("status = 'accepted'").collect()] == [2000]
