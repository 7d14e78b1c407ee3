import datetime as dt

import pytest

from shelfwise.operators import inventory as inv
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

AS_OF = dt.date(2026, 1, 1)

CASES = {
    "view_products": (lambda t: inv.view_products(t), "SELECT product_id, name, price, stock_quantity, low_stock_threshold FROM products"),
    "product_catalog": (lambda t: inv.product_catalog(t), inv.PRODUCT_CATALOG_SQL),
    "flag_low_stock": (lambda t: inv.flag_low_stock(t), inv.FLAG_LOW_STOCK_SQL),
    "low_stock_alerts": (lambda t: inv.low_stock_alerts(t), inv.LOW_STOCK_ALERTS_SQL),
    "low_stock_report": (lambda t: inv.low_stock_report(t), inv.LOW_STOCK_REPORT_SQL),
    "out_of_stock_alerts": (lambda t: inv.out_of_stock_alerts(t), inv.OUT_OF_STOCK_ALERTS_SQL),
    "restock_worklist": (lambda t: inv.restock_worklist(t), inv.RESTOCK_WORKLIST_SQL),
    "inventory_metrics": (lambda t: inv.inventory_metrics(t), inv.INVENTORY_METRICS_SQL),
    "inventory_health": (lambda t: inv.inventory_health(t), inv.INVENTORY_HEALTH_SQL),
    "predictive_restocking": (lambda t: inv.predictive_restocking(t, AS_OF), inv.PREDICTIVE_RESTOCKING_SQL),
    "dead_stock": (lambda t: inv.dead_stock(t, AS_OF), inv.DEAD_STOCK_SQL),
    "dead_stock_summary": (lambda t: inv.dead_stock_summary(t, AS_OF), inv.DEAD_STOCK_SUMMARY_SQL),
    "inventory_age": (lambda t: inv.inventory_age(t, AS_OF), inv.INVENTORY_AGE_SQL),
    "inventory_age_status": (lambda t: inv.inventory_age_status(t, AS_OF), inv.INVENTORY_AGE_STATUS_SQL),
    "clearance_candidates": (lambda t: inv.clearance_candidates(t, AS_OF), inv.CLEARANCE_CANDIDATES_SQL),
    "clearance_pricing": (lambda t: inv.clearance_pricing(t, AS_OF), inv.CLEARANCE_PRICING_SQL),
    "slow_moving_stock": (lambda t: inv.slow_moving_stock(t, AS_OF), inv.SLOW_MOVING_STOCK_SQL),
    "slow_moving_risk": (lambda t: inv.slow_moving_risk(t, AS_OF), inv.SLOW_MOVING_RISK_SQL),
    "stock_turnover": (lambda t: inv.stock_turnover(t, AS_OF), inv.STOCK_TURNOVER_SQL),
    "turnover_display": (lambda t: inv.turnover_display(t, AS_OF), inv.TURNOVER_DISPLAY_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


def test_shared_summary_gives_same_reports(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    summary = inv.product_sales_summary(t, AS_OF)
    for fn in (inv.dead_stock, inv.stock_turnover, inv.slow_moving_stock, inv.predictive_restocking):
        a = sorted(fn(t, AS_OF).collect())
        b = sorted(fn(t, AS_OF, summary=summary).collect())
        assert a == b
