import datetime as dt

import pytest

from shelfwise.operators import categories as cat
from shelfwise.operators import suppliers as sup
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

AS_OF = dt.date(2026, 1, 1)

CASES = {
    "list_categories": (lambda t: cat.list_categories(t), "SELECT category_id, name, description FROM categories"),
    "category_inventory_share": (lambda t: cat.category_inventory_share(t), cat.CATEGORY_INVENTORY_SHARE_SQL),
    "category_performance": (lambda t: cat.category_performance(t), cat.CATEGORY_PERFORMANCE_SQL),
    "category_revenue_share": (lambda t: cat.category_revenue_share(t), cat.CATEGORY_REVENUE_SHARE_SQL),
    "categories_without_sales": (lambda t: cat.categories_without_sales(t), cat.CATEGORIES_WITHOUT_SALES_SQL),
    "category_stock_health": (lambda t: cat.category_stock_health(t), cat.CATEGORY_STOCK_HEALTH_SQL),
    "category_health_bands": (lambda t: cat.category_health_bands(t), cat.CATEGORY_HEALTH_BANDS_SQL),
    "list_suppliers": (lambda t: sup.list_suppliers(t),
                       "SELECT supplier_id, name, phone, email, address, reliability_score FROM suppliers"),
    "supplier_performance": (lambda t: sup.supplier_performance(t), sup.SUPPLIER_PERFORMANCE_SQL),
    "supplier_delivery_metrics": (lambda t: sup.supplier_delivery_metrics(t), sup.SUPPLIER_DELIVERY_METRICS_SQL),
    "supplier_scorecard": (lambda t: sup.supplier_scorecard(t, AS_OF), sup.SUPPLIER_SCORECARD_SQL),
    "top_suppliers": (lambda t: sup.top_suppliers(t, AS_OF), sup.TOP_SUPPLIERS_SQL),
    "suppliers_needing_attention": (lambda t: sup.suppliers_needing_attention(t, AS_OF), sup.SUPPLIERS_NEEDING_ATTENTION_SQL),
    "inactive_supplier_count": (lambda t: sup.inactive_supplier_count(t, AS_OF), sup.INACTIVE_SUPPLIER_COUNT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_transactions_within_five_percent(spark, folder):
    t = StoreTables.read(spark, data_path(folder))
    approx = {r["category_id"]: r["approx_transactions"] for r in cat.approx_category_transactions(t).collect()}
    exact = {r["category_id"]: r["total_transactions"]
             for r in cat.category_performance(t).collect() if r["total_transactions"] > 0}
    assert set(approx) == set(exact)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v, (k, approx[k], v)


def test_category_shares_add_up_to_the_known_part_of_the_catalogue(spark):
    from pyspark.sql import functions as F

    t = StoreTables.read(spark, data_path("odd"))
    shares = cat.category_inventory_share(t)
    n = shares.where("value_percentage IS NOT NULL").count()
    total = shares.agg(F.sum("value_percentage")).first()[0]
    known = t.products.join(t.categories, "category_id", "left_semi").agg(
        F.sum(F.col("stock_quantity") * F.col("price"))).first()[0]
    everything = t.products.agg(F.sum(F.col("stock_quantity") * F.col("price"))).first()[0]
    assert abs(float(total) - float(known) * 100 / float(everything)) <= 0.005 * n
