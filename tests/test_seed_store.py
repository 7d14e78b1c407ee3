"""Every job of the catalog on a freshly seeded store: a handful of
catalogue and people rows and no sales, alerts or requests yet. Sums over no
rows must come out as the reports define them (0 or null), never fail."""

import datetime as dt
import inspect
from decimal import Decimal

import pytest

from shelfwise.plans import catalog
from shelfwise.sources import schemas as S

# Made-up seed rows in the shape of a new store's first data load.
SEED = {
    "employees": [(1, "Admin One", "ADMIN", "admin1"), (2, "Cashier One", "CASHIER", "cash1"),
                  (3, "Manager One", "MANAGER", "man1"), (4, "Cashier Two", "CASHIER", "cash2")],
    "categories": [(1, "Drinks", None), (2, "Snacks", "crisps"), (3, "Milk", None), (4, "Bakery", None),
                   (5, "Cables", None)],
    "suppliers": [(1, "North Supply", "100", "n@x", "1 Road", None, None, None),
                  (2, "East Wholesale", "200", "e@x", "2 Road", None, None, None),
                  (3, "West Trade", "300", "w@x", "3 Road", None, None, None)],
    "products": [(1, "Cola", "B1", Decimal("40.00"), 100, 1, 20, 1), (2, "Crisps", "B2", Decimal("20.00"), 150, 2, 30, 1),
                 (3, "Milk", "B3", Decimal("60.00"), 80, 3, 15, 2), (4, "Bread", "B4", Decimal("35.00"), 120, 4, 25, 2),
                 (5, "Cable", "B5", Decimal("150.00"), 50, 5, 10, 3)],
    "customers": [(1, "Cust One", "11", "one@x", None, None), (2, "Cust Two", "22", "two@x", None, None),
                  (3, "Cust Three", "33", "three@x", None, None)],
}

RUNNERS = {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
           if fn.__module__ == catalog.__name__ and not name.startswith("_") and name != "import_from_database"}


@pytest.fixture(scope="module")
def seed_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("seed")
    for name, schema in (S.SCHEMAS | S.PURCHASES).items():
        spark.createDataFrame(SEED.get(name, []), schema).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", sorted(RUNNERS))
def test_runs_on_a_store_without_sales(spark, seed_dir, name):
    RUNNERS[name](spark, seed_dir).collect()


def test_empty_history_figures(spark, seed_dir):
    d = catalog.dashboard_stats(spark, seed_dir).first()
    assert (d["total_products"], d["total_sales"], str(d["total_revenue"]), d["low_stock_count"]) == (5, 0, "0.00", 0)
    m = catalog.inventory_metrics(spark, seed_dir).first()
    assert (m["total_units"], str(m["total_inventory_value"]), m["over_stock_count"]) == (500, "23500.00", 5)
    dead = catalog.dead_stock_summary(spark, seed_dir).first()
    assert (dead["dead_items"], str(dead["dead_value"]), dead["never_sold"]) == (5, "23500.00", 5)
    assert catalog.best_selling_products(spark, seed_dir).count() == 0
    assert catalog.categories_without_sales(spark, seed_dir).first()["names"] == "Bakery, Cables, Drinks, Milk, Snacks"
    assert catalog.store_stats(spark, seed_dir, as_of=dt.date(2026, 1, 1)).first()["total_inventory"] == 500
