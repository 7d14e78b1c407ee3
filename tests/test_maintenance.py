import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import maintenance as m
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

AS_OF = dt.date(2026, 1, 1)
RUN_TS = dt.datetime(2026, 1, 8, 9, 0, 0)

CASES = {
    "adjust_stock": (lambda t: m.adjust_stock(t).report, m.ADJUST_STOCK_SQL),
    "set_stock_levels": (lambda t: m.set_stock_levels(t).report, m.SET_STOCK_LEVELS_SQL),
    "set_product_thresholds": (lambda t: m.set_product_thresholds(t).report, m.SET_PRODUCT_THRESHOLDS_SQL),
    "set_supplier_reliability": (lambda t: m.set_supplier_reliability(t).report, m.SET_SUPPLIER_RELIABILITY_SQL),
    "set_category_threshold": (lambda t: m.set_category_threshold(t).report, m.SET_CATEGORY_THRESHOLD_SQL),
    "apply_clearance_prices": (lambda t: m.apply_clearance_prices(t).report, m.APPLY_CLEARANCE_PRICES_SQL),
    "delete_customers": (lambda t: m.delete_customers(t).report, m.DELETE_CUSTOMERS_SQL),
    "delete_employees": (lambda t: m.delete_employees(t).report, m.DELETE_EMPLOYEES_SQL),
    "purge_old_sales": (lambda t: m.purge_old_sales(t, AS_OF, 365).report, m.PURGE_OLD_SALES_SQL),
    "mark_notifications_read": (lambda t: m.mark_notifications_read(t, RUN_TS).report, m.MARK_NOTIFICATIONS_READ_SQL),
    "create_low_stock_notifications": (
        lambda t: m.create_low_stock_notifications(t, RUN_TS).report.drop("message"),
        m.CREATE_LOW_STOCK_NOTIFICATIONS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


def test_set_stock_is_idempotent(spark):
    t = StoreTables.read(spark, data_path("odd"))
    once = m.set_stock_levels(t).tables["products"]
    twice = m.set_stock_levels(t.replace(products=once)).tables["products"]
    assert sorted(once.collect()) == sorted(twice.collect())


def test_mark_read_twice_is_the_same(spark):
    t = StoreTables.read(spark, data_path("odd"))
    once = m.mark_notifications_read(t, RUN_TS)
    twice = m.mark_notifications_read(t.replace(notifications=once.tables["notifications"]), RUN_TS)
    assert sorted(once.report.collect()) == sorted(twice.report.collect())


def test_purge_leaves_no_orphan_lines_and_conserves_counts(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    res = m.purge_old_sales(t, AS_OF, 365)
    kept_sales, kept_lines = res.tables["pos_sales"], res.tables["sale_items"]
    purged_ids = t.pos_sales.join(kept_sales.select("sale_id"), "sale_id", "left_anti").select("sale_id")
    assert kept_lines.join(purged_ids, "sale_id", "left_semi").count() == 0
    row = res.report.first()
    assert row["receipts_purged"] + row["receipts_kept"] == t.pos_sales.select("sale_id").distinct().count()
    assert row["lines_purged"] + row["lines_kept"] == t.sale_items.select("sale_item_id").distinct().count()
    assert kept_sales.where(F.col("sale_time").isNull()).count() == t.pos_sales.where(F.col("sale_time").isNull()).count()


def test_new_notification_ids_are_fresh_and_unique(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    res = m.create_low_stock_notifications(t, RUN_TS)
    table = res.tables["notifications"]
    assert table.count() == t.notifications.count() + res.report.count()
    assert table.select("notification_id").distinct().count() == table.count()
    assert res.report.where(F.length("message") == 0).count() == 0


def test_rejected_requests_carry_a_reason(spark, tmp_path):
    t = StoreTables.read(spark, data_path("odd"))
    res = m.apply_clearance_prices(t)
    assert res.rejected.where(F.col("reason").isNull()).count() == 0
    res.write(str(tmp_path / "prices"))
    back = spark.read.parquet(str(tmp_path / "prices" / "products"))
    assert back.count() == t.products.count()


def test_recommended_clearance_prices_are_applied(spark):
    from shelfwise.operators import inventory

    t = StoreTables.read(spark, data_path("sf0.01"))
    res = m.apply_recommended_clearance(t, AS_OF)
    want = {r["product_id"]: r["recommended_price"] for r in inventory.clearance_pricing(t, AS_OF).collect()}
    got = {r["product_id"]: r["price"] for r in res.tables["products"].collect()}
    assert all(got[p] == price for p, price in want.items())
    assert res.report.count() == len(want)


def test_sale_details_for_chosen_receipts(spark):
    from shelfwise.operators import sales

    t = StoreTables.read(spark, data_path("odd"))
    ids = t.pos_sales.select("sale_id").limit(5)
    chosen = {r["sale_id"] for r in ids.collect()}
    rows = sales.sale_details(t, spark.createDataFrame([(i,) for i in chosen], "sale_id long")).collect()
    assert rows and {r["sale_id"] for r in rows} <= chosen
