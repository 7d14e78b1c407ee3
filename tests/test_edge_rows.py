"""Hand-made edge rows: boundary days, never-sold and unknown-time sales,
zero and negative stock, ties at a report limit and half-cent averages."""

import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import categories, inventory, people, sales, suppliers
from shelfwise.sources import schemas as S
from shelfwise.sources.tables import StoreTables

AS_OF = dt.date(2026, 1, 1)
D = dt.datetime(2026, 1, 1)


def _product(pid, stock, thr=10, price="10.00", cat=1):
    return (pid, f"P{pid}", None, Decimal(price), stock, cat, thr, 1)


@pytest.fixture(scope="module")
def store(spark):
    # Last sale of each product, relative to midnight of the as-of date.
    last_sales = {
        1: D - dt.timedelta(days=60),                      # exactly 60 days: not dead
        2: D - dt.timedelta(days=60, seconds=1),           # just over 60 days
        3: D - dt.timedelta(days=90),                      # exactly 90 days at midnight
        4: D - dt.timedelta(days=90, hours=14),            # 90 days and 14 hours
        5: D - dt.timedelta(days=120),
        6: D - dt.timedelta(days=180),
        11: D - dt.timedelta(days=2, hours=14),            # sold recently
    }
    products = [_product(p, 5) for p in (1, 2, 3, 4, 5, 6)]
    products += [_product(7, 5), _product(8, 0), _product(9, -3), _product(10, 4), _product(11, 1),
                 _product(12, 0, thr=None), _product(13, 7, thr=0)]
    receipts, lines = [], []
    for i, (pid, ts) in enumerate(sorted(last_sales.items()), start=1):
        receipts.append((i, ts, Decimal("10.00"), "CASH", None, None))
        lines.append((i * 10, i, pid, 2, Decimal("5.00"), Decimal("10.00")))
    receipts.append((100, None, Decimal("1.00"), "CASH", None, None))  # receipt without a time
    lines.append((1000, 100, 10, 1, Decimal("1.00"), Decimal("1.00")))
    lines.append((1001, 999, 10, 1, Decimal("1.00"), None))              # line of a missing receipt
    return StoreTables.of(
        products=spark.createDataFrame(products, S.PRODUCTS),
        categories=spark.createDataFrame([(1, "Dairy", None), (2, "Empty", None)], S.CATEGORIES),
        pos_sales=spark.createDataFrame(receipts + receipts[:1], S.POS_SALES),   # one receipt delivered twice
        sale_items=spark.createDataFrame(lines + lines[:1], S.SALE_ITEMS),       # one line delivered twice
        suppliers=spark.createDataFrame([(1, "Acme", None, None, None, "c", None, None)], S.SUPPLIERS),
    )


def test_dead_stock_bands_at_the_boundaries(store):
    got = {r["product_id"]: (r["sales_status"], r["total_sold"]) for r in inventory.dead_stock(store, AS_OF).collect()}
    assert got == {
        2: ("60+ Days", 2), 3: ("60+ Days", 2), 4: ("90+ Days", 2), 5: ("90+ Days", 2), 6: ("90+ Days", 2),
        7: ("Never Sold", 0), 10: ("Never Sold", 2), 13: ("Never Sold", 0),
    }


def test_clearance_days_and_discounts(store):
    got = {r["product_id"]: (r["days_unsold"], str(r["discount"]), str(r["recommended_price"]))
           for r in inventory.clearance_pricing(store, AS_OF).collect()}
    assert got == {
        2: (60, "0.20", "8.00"), 3: (90, "0.30", "7.00"), 4: (90, "0.30", "7.00"), 5: (120, "0.40", "6.00"),
        6: (180, "0.50", "5.00"), 7: (999, "0.50", "5.00"), 10: (999, "0.50", "5.00"), 13: (999, "0.50", "5.00"),
    }


def test_inventory_age_truncates_elapsed_days(store):
    got = {r["product_id"]: r["days_since_last_sale"] for r in inventory.inventory_age(store, AS_OF).collect()}
    assert got[4] == 90 and got[11] == 2 and got[7] == 999
    assert 8 not in got and 9 not in got        # no stock


def test_weekly_window_keeps_unknown_times_and_drops_stale_products(store):
    got = {r["product_id"]: (r["weekly_sales"], r["days_remaining"])
           for r in inventory.predictive_restocking(store, AS_OF).collect()}
    assert got[7] == (0, 999)                    # never sold: stays with 999
    assert got[11] == (2, 0)                     # 1 in stock div 2 sold = 0
    assert got[10] == (2, 14)                    # lines without a known time count inside the window
    assert 1 not in got and 6 not in got         # all sales older than the window


def test_turnover_of_out_of_stock_unsold_items(store):
    rows = {r["product_id"]: r for r in inventory.turnover_display(store, AS_OF, limit=100).collect()}
    assert rows[8]["turnover_rate"] == "No Sales" and rows[8]["turnover_display"] == "Fast"
    assert rows[7]["days_of_supply"] == 999


def test_low_stock_rules_with_null_and_zero_thresholds(store):
    strict = {r["product_id"] for r in inventory.low_stock_alerts(store).collect()}
    shown = {r["product_id"]: r["low_stock"] for r in inventory.flag_low_stock(store).collect()}
    assert 12 not in strict and shown[12] is False   # null threshold never qualifies
    assert 13 not in strict                          # threshold 0 only catches negative stock
    assert 9 in strict


def test_categories_without_products_and_fan_out(store):
    perf = {r["category_id"]: r for r in categories.category_performance(store).collect()}
    assert perf[2]["total_products"] == 0 and perf[2]["total_stock"] is None
    assert str(perf[2]["total_revenue"]) == "0.00"
    corrected = {r["category_id"]: r for r in categories.category_performance(store, corrected=True).collect()}
    assert corrected[1]["total_products"] == 13
    # products 1-6 and 11 have one line, product 10 two, five have none: 7 + 2 + 5 pairs
    assert perf[1]["total_products"] == 7 + 2 + 5


def test_half_cent_average_rounds_once(spark):
    # 20,000 receipts of 0.01 and 20,002 of 0.00: the exact average is
    # 0.0049997..., which must round to 0.00, not to 0.01 via 0.005.
    ts = dt.datetime(2025, 12, 31, 10)
    rows = [(i, ts, Decimal("0.01") if i < 20000 else Decimal("0.00"), "CASH", None, None) for i in range(40002)]
    t = StoreTables.of(pos_sales=spark.createDataFrame(rows, S.POS_SALES))
    r = sales.peak_hours(t).first()
    assert str(r["avg_sale_amount"]) == "0.00"


def test_exact_tie_rounds_half_up(spark):
    # 1691948.49 over 6 receipts is exactly 281991.415.
    ts = dt.datetime(2025, 12, 31, 10)
    amounts = ["281991.41", "281991.41", "281991.41", "281991.42", "281991.42", "281991.42"]
    rows = [(i, ts, Decimal(a), "CASH", 7, None) for i, a in enumerate(amounts)]
    t = StoreTables.of(pos_sales=spark.createDataFrame(rows, S.POS_SALES),
                       customers=spark.createDataFrame([(7, "C", None, None, None, None)], S.CUSTOMERS))
    r = people.customer_lifetime_value(t).first()
    assert str(r["lifetime_value"]) == "1691948.49" and str(r["avg_visit_value"]) == "281991.42"


def test_ties_at_the_limit_break_by_product_id(spark):
    products = [_product(p, 90) for p in range(1, 26)]
    ts = dt.datetime(2025, 12, 20)
    receipts = [(p, ts, Decimal("1.00"), "CASH", None, None) for p in range(1, 26)]
    lines = [(p, p, p, 1, Decimal("1.00"), Decimal("1.00")) for p in range(1, 26)]
    t = StoreTables.of(products=spark.createDataFrame(products, S.PRODUCTS),
                       categories=spark.createDataFrame([(1, "Dairy", None)], S.CATEGORIES),
                       pos_sales=spark.createDataFrame(receipts, S.POS_SALES),
                       sale_items=spark.createDataFrame(lines, S.SALE_ITEMS))
    got = [r["product_id"] for r in inventory.slow_moving_stock(t, AS_OF).orderBy("product_id").collect()]
    assert got == list(range(1, 21))


def test_scorecard_reliability_defaults_and_grade_boundaries(spark):
    sup = [
        (1, "A", None, None, None, None, None, dt.date(2025, 12, 20)),   # null score -> 80, active
        (2, "B", None, None, None, None, 0, dt.date(2025, 11, 1)),       # zero score -> 80, moderate
        (3, "C", None, None, None, None, 100, None),                     # no deliveries
    ]
    t = StoreTables.of(suppliers=spark.createDataFrame(sup, S.SUPPLIERS),
                       products=spark.createDataFrame([], S.PRODUCTS),
                       sale_items=spark.createDataFrame([], S.SALE_ITEMS))
    got = {r["supplier_id"]: (r["composite_score"], r["grade"], r["activity_status"])
           for r in suppliers.supplier_scorecard(t, AS_OF).collect()}
    assert got == {1: (68.0, "C", "Active"), 2: (58.0, "D", "Moderate"), 3: (60.0, "C", "No Deliveries")}
