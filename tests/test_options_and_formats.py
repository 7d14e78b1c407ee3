import contextlib
import datetime as dt
import io
import inspect
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import inventory
from shelfwise.plans import catalog
from shelfwise.sources.tables import StoreTables
from tests.conftest import data_path

AS_OF = dt.date(2026, 1, 1)


def test_keep_stale_keeps_products_sold_only_before_the_window(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    default = {r["product_id"] for r in inventory.predictive_restocking(t, AS_OF).collect()}
    stale = inventory.predictive_restocking(t, AS_OF, keep_stale=True)
    assert stale.count() == t.products.count()
    extra = stale.where(~F.col("product_id").isin(list(default)))
    assert extra.where("weekly_sales <> 0 OR days_remaining <> 999").count() == 0


def test_exact_days_are_fractional(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    a = {r["product_id"]: r for r in inventory.predictive_restocking(t, AS_OF).collect()}
    b = {r["product_id"]: r for r in inventory.predictive_restocking(t, AS_OF, exact=True).collect()}
    assert a.keys() == b.keys()
    for pid, r in b.items():
        if r["weekly_sales"] > 0:
            assert abs(float(r["days_remaining"]) - r["stock_quantity"] * 7 / r["weekly_sales"]) < 0.006
            assert float(a[pid]["days_remaining"]) <= float(r["days_remaining"]) + 1e-9 or r["stock_quantity"] < 0


@pytest.mark.parametrize("fmt", ["csv", "json"])
def test_tables_read_from_csv_and_json(spark, tmp_path, fmt):
    t = StoreTables.read(spark, data_path("odd"))
    # Both text formats write milliseconds unless told otherwise.
    opts = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    if fmt == "csv":
        opts.update(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    for name in ("products", "pos_sales"):
        getattr(t.table(name).write.options(**opts), fmt)(str(tmp_path / f"{name}.{fmt}"))
    back = StoreTables.read(spark, str(tmp_path), fmt)
    assert back.products.schema == t.products.schema
    diff = back.pos_sales.exceptAll(t.pos_sales)
    assert diff.count() == 0, (diff.limit(2).collect(), t.pos_sales.exceptAll(back.pos_sales).limit(2).collect())


PLAIN = {name: fn for name, fn in inspect.getmembers(catalog, inspect.isfunction)
         if fn.__module__ == catalog.__name__ and not name.startswith("_")
         and name not in ("import_from_database", "daily_sales_stream", "post_sales_stream", "export_report",
                          "snapshot_tables", "ingest_store_tables", "inventory_optimization_run",
                          "check_constraints", "post_sales_sequential", "add_customers")}
# Display windows that run over a handful of rows left by a top-k.
UNPARTITIONED_WINDOW_OK = {"category_trend_head", "inventory_age_status"}


@pytest.mark.parametrize("name", sorted(PLAIN))
def test_plans_have_no_cartesian_product_or_global_window(spark, name):
    df = PLAIN[name](spark, data_path("sf0.01"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    assert "CartesianProduct" not in plan
    if name not in UNPARTITIONED_WINDOW_OK:
        assert not re.search(r"Window \[.*\], \[\], \[", plan), plan
