"""Purchases, baskets, new alerts and product defaults on a few hand-made rows."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from shelfwise.operators import admission, inventory, maintenance, purchasing, sales
from shelfwise.sinks.export import export_report
from shelfwise.sources import schemas as S
from shelfwise.sources.tables import StoreTables

NOW = dt.datetime(2026, 1, 8, 9)


def rows(df):
    return sorted((tuple(str(v) if isinstance(v, Decimal) else v for v in r) for r in df.collect()), key=str)


def product(pid, stock=5, threshold=10):
    return (pid, f"P{pid}", None, Decimal("10.00"), stock, 1, threshold, 1)


@pytest.fixture(scope="module")
def store(spark):
    day = lambda d, h=0: dt.datetime(2025, 3, d, h)
    deliveries = [
        (1, 10, day(4, 23), 6), (2, 10, day(9), 6),   # two more than ordered
        (3, 11, day(2), 1), (4, 12, None, 3),
        (5, 13, day(6), 2), (6, 99, day(6), 2), (7, 14, day(7), 1), (8, 11, day(20), -4),
    ]
    make = lambda data, name: spark.createDataFrame(data, S.PURCHASES[name])
    return StoreTables.of(
        products=spark.createDataFrame([product(1), product(2, 0), product(3, -1, None)], S.PRODUCTS),
        suppliers=spark.createDataFrame([(1, "A", None, None, None, None, 80, dt.date(2025, 3, 5)),
                                         (2, "B", None, None, None, None, 80, dt.date(2025, 12, 1))], S.SUPPLIERS),
        purchase_orders=make([(1, 1, dt.date(2025, 3, 1), "PENDING"), (2, 2, dt.date(2025, 3, 1), " cancelled "),
                              (3, 1, dt.date(2025, 3, 2), None), (4, 2, None, "PENDING")], "purchase_orders"),
        purchase_order_items=make([(10, 1, 1, 10, None), (11, 3, 2, 5, None), (12, 4, 2, 3, None), (13, 2, 1, 2, None),
                                   (14, 3, 77, 1, None), (15, 3, 1, 0, None)], "purchase_order_items"),
        purchase_deliveries=make(deliveries + deliveries[:2], "purchase_deliveries"))


def test_fill_rate_caps_each_line(store):
    # Line 11 sent back more than it received; line 10 received a surplus of two.
    assert rows(purchasing.supplier_fill_rate(store)) == [(1, "2025-03", 16, 11, "68.75"), (2, None, 3, 3, "100.00")]


def test_lead_times_count_calendar_days_to_the_first_delivery(store):
    # Orders 1 and 3 of supplier 1: three days and none; the cancelled one of supplier 2: five.
    assert rows(purchasing.supplier_lead_times(store)) == [(1, 2, "1.50", 3), (2, 1, "5.00", 5)]


def test_received_goods_change_stock_orders_and_suppliers(store):
    done = purchasing.receive_deliveries(store)
    assert rows(done.report) == [(1, 12, 17), (2, 0, 0), (3, 0, -1)]
    assert [r[:2] for r in rows(done.tables["products"].select("product_id", "stock_quantity"))] == [(1, 17), (2, 0), (3, -1)]
    assert rows(done.tables["purchase_orders"].select("order_id", "status")) == [
        (1, "RECEIVED"), (2, " cancelled "), (3, None), (4, "RECEIVED")]
    assert rows(done.tables["suppliers"].select("supplier_id", "last_delivery_date")) == [
        (1, dt.date(2025, 3, 20)), (2, dt.date(2025, 12, 1))]
    assert rows(done.rejected.select("delivery_id", "reason")) == [
        (5, "cancelled order"), (6, "unknown order line"), (7, "unknown product")]


def test_products_bought_together(spark):
    baskets = {1: [1, 2, 2], 2: [1, 2], 3: [1, 3], 4: [3], 5: [2, 1]}
    lines = [(10 * s + i, s, p, 1, None, None) for s, ps in baskets.items() for i, p in enumerate(ps)]
    lines += [lines[0], (90, 4, 1, 0, None, None)]   # a repeated line, and one without units
    t = StoreTables.of(sale_items=spark.createDataFrame(lines, S.SALE_ITEMS))
    assert rows(sales.products_bought_together(t, 2)) == [(1, 2, 3, 4, 3, 3 * 5 / (4 * 3))]
    assert len(rows(sales.products_bought_together(t, 1))) == 2


def test_pairs_are_dealt_out_by_their_ids_alone(spark):
    lines = [(10 * s + p, s, p, 1, None, None) for s in range(3) for p in range(4)] + [(98, None, 1, 1, None, None), (99, 1, None, 1, None, None)]
    pairs = sales.products_bought_together(StoreTables.of(sale_items=spark.createDataFrame(lines, S.SALE_ITEMS)), 3)
    assert rows(pairs) == [(a, b, 3, 3, 3, 1.0) for a in range(4) for b in range(a + 1, 4)]
    plan = pairs._jdf.queryExecution().optimizedPlan().toString()
    dealt = re.search(r"RepartitionByExpression \[product_a.*\n.*?Project \[(.*)\]", plan)
    assert re.findall(r"[a-z_]+(?=#)", dealt[1]) == ["product_a", "product_b"]


def test_no_lines_give_no_pairs(spark):
    assert rows(sales.products_bought_together(StoreTables.of(sale_items=spark.createDataFrame([], S.SALE_ITEMS)), 1)) == []


def test_action_totals_count_all_slow_movers(spark):
    ts = dt.datetime(2025, 12, 20)
    t = StoreTables.of(
        products=spark.createDataFrame([product(p, 90) for p in range(1, 27)], S.PRODUCTS),
        categories=spark.createDataFrame([(1, "Dairy", None)], S.CATEGORIES),
        pos_sales=spark.createDataFrame([(p, ts, None, "CASH", None, None) for p in range(1, 26)], S.POS_SALES),
        sale_items=spark.createDataFrame([(p, p, p, 1, None, None) for p in range(1, 26)], S.SALE_ITEMS))
    # 25 products sold one of 90; the last never sold, so its stock is cleared at half of 10.00.
    assert rows(inventory.inventory_action_totals(t, dt.date(2026, 1, 1))) == [(1, "450.00", 25)]


def test_notifications_from_submissions(spark, store):
    given = [(5, 1, " low ", "read", None, NOW, NOW), (7, None, "", None, "reorder", None, None), (9, 44, "x", None, None, None, None)]
    done = maintenance.create_notifications(store.replace(notifications=spark.createDataFrame(given, S.NOTIFICATIONS)), NOW)
    assert rows(done.report) == [(5, 1, " low ", "low_stock", "unread", NOW, None), (7, None, "", "reorder", "unread", NOW, None)]
    assert rows(done.appended["notifications"].select("notification_id")) == [(10,), (12,)]
    assert rows(done.rejected.select("notification_id", "reason")) == [(9, "unknown product")]


def test_product_defaults_fill_nulls_only(spark):
    t = StoreTables.of(products=spark.createDataFrame([product(1, None, None), product(2, -3, 0)], S.PRODUCTS))
    assert rows(admission.new_product_defaults(t).report) == [(1, 0, 10), (2, -3, 0)]


@pytest.mark.parametrize("fmt", ["csv", "json", "markdown"])
def test_exports_read_back_exactly(spark, tmp_path, fmt):
    values = ["two\nlines", 'a "quoted" | cell, \\', " padded ", "\\\"", "a\r\nb", "\\n"]
    df = spark.createDataFrame([(i, v, None) for i, v in enumerate(values)], "id int, text string, nothing string")
    path = str(tmp_path / fmt)
    assert export_report(df, path, fmt).first()["rows_written"] == len(values)
    if fmt == "csv":
        back = spark.read.schema(df.schema).options(header=True, escape='"', multiLine=True).csv(path)
    elif fmt == "json":
        assert spark.read.json(path).columns == ["id", "nothing", "text"]
        back = spark.read.schema(df.schema).json(path)
    else:
        plain = {"\\\\": "\\", "\\|": "|", "\\n": "\n", "\\r": "\r"}
        lines = [r["value"] for r in spark.read.text(path).collect() if r["value"][0].isdigit()]
        cells = [line.split(" | ") for line in lines]  # bars inside values are escaped
        assert {int(c[0]): re.sub(r"\\[\\|nr]", lambda m: plain[m[0]], c[1]) for c in cells} == dict(enumerate(values))
        return
    assert rows(back) == rows(df)
