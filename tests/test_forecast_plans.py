import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast
from shelfwise.operators import sales
from shelfwise.plans.ingest import INGEST_STORE_TABLES_SQL, ingest_store_tables
from shelfwise.plans.inventory_run import inventory_optimization_run
from shelfwise.operators import inventory as inv
from shelfwise.sinks.export import export_report
from shelfwise.sinks.snapshot import snapshot_tables
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

AS_OF = dt.date(2026, 1, 1)


def test_forecast_beats_zero_and_last_week_total_on_held_out_week(spark):
    """Forecast the last week of history from the four weeks before it."""
    t = StoreTables.read(spark, data_path("sf0.1"))
    start = dt.date(2025, 12, 25)
    fc = forecast.demand_forecast(t, start).groupBy("product_id").agg(F.sum("forecast_units").alias("f"))
    week = t.receipts().where((F.col("sale_time") >= F.lit(str(start)).cast("timestamp_ntz"))
                              & (F.col("sale_time") < F.lit(str(AS_OF)).cast("timestamp_ntz")))
    actual = (t.lines().join(week.select("sale_id"), "sale_id").groupBy("product_id")
              .agg(F.sum("quantity").alias("a")))
    both = fc.join(actual, "product_id", "full").fillna(0)
    err = both.agg(F.sum(F.abs(F.col("f") - F.col("a"))).alias("e"), F.sum(F.abs("a")).alias("z"),
                   F.sum("f").alias("tf"), F.sum("a").alias("ta")).first()
    assert err["e"] < err["z"]                       # better than forecasting nothing
    assert abs(err["tf"] - err["ta"]) < 0.25 * err["ta"]


def test_forecast_has_every_product_and_day(spark):
    t = StoreTables.read(spark, data_path("odd"))
    fc = forecast.demand_forecast(t, AS_OF)
    assert fc.count() == 7 * t.products.count()
    assert fc.select("forecast_date").distinct().count() == 7


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ingest_counts_match_sql(spark, folder, tmp_path):
    out = ingest_store_tables(spark, data_path(folder), str(tmp_path / "clean"))
    compare(out, duck(data_path(folder)), INGEST_STORE_TABLES_SQL)
    back = spark.read.parquet(str(tmp_path / "clean" / "clean" / "pos_sales.parquet"))
    stats = {r["table_name"]: r for r in out.collect()}
    assert back.count() == stats["pos_sales"]["clean"]
    q = spark.read.parquet(str(tmp_path / "clean" / "quarantine" / "sale_items.parquet"))
    assert q.where(F.col("broken_rule").isNull()).count() == 0


def test_inventory_run_counts_equal_reports(spark, tmp_path):
    t = StoreTables.read(spark, data_path("sf0.01"))
    out = {r["report_name"]: r["row_count"] for r in inventory_optimization_run(t, AS_OF, str(tmp_path / "run")).collect()}
    assert out["dead_stock"] == inv.dead_stock(t, AS_OF).count()
    assert out["clearance_pricing"] == inv.clearance_pricing(t, AS_OF).count()
    assert out["slow_moving_stock"] == 20 and out["stock_turnover"] == 15 and out["inventory_metrics"] == 1
    stored = spark.read.parquet(str(tmp_path / "run" / "inventory_age"))
    assert sorted(stored.collect()) == sorted(inv.inventory_age(t, AS_OF).collect())


@pytest.mark.parametrize("fmt", ["csv", "json", "markdown"])
def test_export_round_trip(spark, tmp_path, fmt):
    t = StoreTables.read(spark, data_path("sf0.01"))
    report = sales.category_sales_report(t)
    path = str(tmp_path / fmt)
    row = export_report(report.repartition(3), path, fmt).first()
    assert row["written"] and row["rows_written"] == report.count()
    want = sorted((str(r["category_id"]), r["name"], str(r["items_sold"]), str(r["revenue"])) for r in report.collect())
    if fmt == "csv":
        back = spark.read.options(header=True, ignoreLeadingWhiteSpace=False,
                                      ignoreTrailingWhiteSpace=False).csv(path).collect()
        got = sorted((r["category_id"], r["name"], r["items_sold"], r["revenue"]) for r in back)
    elif fmt == "json":
        back = spark.read.json(path).collect()
        got = sorted((str(r["category_id"]), r["name"], str(r["items_sold"]), f"{r['revenue']:.2f}") for r in back)
    else:
        lines = [r["value"] for r in spark.read.text(path).collect()]
        body = [ln for ln in lines if ln not in ("category_id | name | items_sold | revenue", "--- | --- | --- | ---")]
        got = sorted(tuple(ln.split(" | ")) for ln in body)
    assert got == want


def test_export_refuses_unknown_format_and_skips_empty(spark, tmp_path):
    t = StoreTables.read(spark, data_path("sf0.01"))
    report = sales.category_sales_report(t)
    with pytest.raises(ValueError):
        export_report(report, str(tmp_path / "x"), "xlsx")
    assert not (tmp_path / "x").exists()
    row = export_report(report.where("1 = 0"), str(tmp_path / "empty"), "csv").first()
    assert row["rows_written"] == 0 and not row["written"]
    assert not (tmp_path / "empty").exists()


def test_snapshot_reads_back_equal(spark, tmp_path):
    t = StoreTables.read(spark, data_path("odd"))
    out = {r["table_name"]: r["rows_written"] for r in snapshot_tables(t, str(tmp_path / "snap")).collect()}
    for name in ("products", "pos_sales", "customers", "employees"):
        copy = spark.read.parquet(str(tmp_path / "snap" / name))
        assert out[name] == t.table(name).count()
        assert copy.exceptAll(t.table(name)).count() == 0 and t.table(name).exceptAll(copy).count() == 0


def test_reports_on_ingested_tables_skip_dedup_and_agree(spark, tmp_path):
    root = tmp_path / "ingested"
    ingest_store_tables(spark, data_path("sf0.01"), str(root))
    clean = root / "clean"
    raw = StoreTables.read(spark, data_path("sf0.01"))
    ingested = StoreTables.read(spark, str(clean), deduplicated=True)
    # Ingestion also quarantines rows breaking column rules, so compare a
    # report whose inputs have none of those: per-day receipt counts of
    # receipts with a valid payment method and total.
    valid = "payment_method IN ('CASH', 'CARD', 'UPI', 'WALLET') AND total_amount >= 0"
    a = sales.daily_sales_report(StoreTables.of(pos_sales=raw.pos_sales.where(valid)))
    b = sales.daily_sales_report(ingested)
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)
    assert ingested.receipts() is ingested.pos_sales


def test_restock_plan_orders_the_shortfall(spark):
    import math

    t = StoreTables.read(spark, data_path("sf0.01"))
    fc = {r["product_id"]: r["f"] for r in
          forecast.demand_forecast(t, AS_OF).groupBy("product_id").agg(F.sum("forecast_units").alias("f")).collect()}
    stock = {r["product_id"]: r["stock_quantity"] for r in t.products.collect()}
    plan = {r["product_id"]: r["order_units"] for r in forecast.restock_plan(t, AS_OF).collect()}
    assert plan.keys() == stock.keys()
    for pid, units in plan.items():
        assert units == max(math.ceil(fc[pid] - stock[pid] - 1e-9), 0)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_and_plan_match_sql(spark, folder):
    t = StoreTables.read(spark, data_path(folder))
    compare(forecast.demand_forecast(t, AS_OF), duck(data_path(folder)), forecast.DEMAND_FORECAST_SQL)
    compare(forecast.restock_plan(t, AS_OF), duck(data_path(folder)), forecast.RESTOCK_PLAN_SQL)


def test_inventory_run_counts_match_sql(spark, tmp_path):
    from shelfwise.plans.inventory_run import INVENTORY_OPTIMIZATION_RUN_SQL

    t = StoreTables.read(spark, data_path("odd"))
    out = inventory_optimization_run(t, AS_OF, str(tmp_path / "run"))
    compare(out, duck(data_path("odd")), INVENTORY_OPTIMIZATION_RUN_SQL)
