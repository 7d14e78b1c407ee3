import datetime as dt
from decimal import Decimal

import pytest

from shelfwise.operators import alerts, people
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

DAY = dt.date(2025, 12, 31)

CASES = {
    "list_customers": (lambda t: people.list_customers(t),
                       "SELECT customer_id, name, phone, email, address, created_at FROM customers"),
    "list_employees": (lambda t: people.list_employees(t), "SELECT employee_id, name, role, username FROM employees"),
    "customer_purchase_history": (lambda t: people.customer_purchase_history(t), people.CUSTOMER_PURCHASE_HISTORY_SQL),
    "unread_notifications": (lambda t: alerts.unread_notifications(t), alerts.UNREAD_NOTIFICATIONS_SQL),
    "notification_feed": (lambda t: alerts.notification_feed(t), alerts.NOTIFICATION_FEED_SQL),
    "dashboard_stats": (lambda t: alerts.dashboard_stats(t, DAY), alerts.DASHBOARD_STATS_SQL),
    "store_stats": (lambda t: alerts.store_stats(t, DAY), alerts.STORE_STATS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


def test_purchase_history_top_n_survives_a_hot_customer(spark):
    """One customer holding most receipts is ranked exactly like the others."""
    from pyspark.sql import functions as F

    t = StoreTables.read(spark, data_path("sf0.01"))
    hot = t.pos_sales.withColumn("customer_id", F.when(F.col("sale_id") % 3 != 0, F.lit(1)).otherwise(F.col("customer_id")))
    tt = StoreTables.of(pos_sales=hot, customers=t.customers, employees=t.employees)
    got = people.customer_purchase_history(tt, limit=5).where("customer_id = 1").orderBy("rank").collect()
    served = (tt.receipts().where("customer_id = 1").join(t.employees.select("employee_id"), "employee_id")
              .orderBy(F.col("sale_time").desc_nulls_last(), F.col("sale_id").desc()).limit(5).collect())
    assert [r["sale_id"] for r in got] == [r["sale_id"] for r in served]
    assert [r["rank"] for r in got] == [1, 2, 3, 4, 5]


def test_figures_per_person_by_hand(spark):
    """Made-up receipts: one delivered twice, one without a time, one of an unknown customer and one too old for the last month."""
    day = lambda month, n: dt.datetime(2025, month, n, 12)
    money = Decimal
    sales = [(1, day(12, 5), money("10.00"), "CASH", 1, 1), (1, day(12, 5), money("10.00"), "CASH", 1, 1), (2, None, money("0.01"), "CASH", 1, 1),
             (3, day(12, 7), money("5.00"), "CARD", 1, 1), (4, day(12, 1), money("-2.25"), "CASH", 2, 2), (5, day(12, 2), money("-2.00"), "CASH", 2, 2),
             (6, day(11, 30), money("99.00"), "CASH", 9, 2), (7, day(12, 31), money("7.00"), "CASH", None, None)]
    rows = {"pos_sales": sales, "customers": [(i, f"c{i}", str(i), f"{i}@x", None, None) for i in (1, 2, 3)],
            "employees": [(i, f"e{i}", "CASHIER", f"u{i}") for i in (1, 2, 3)]}
    t = StoreTables.of(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()})
    found = lambda df: sorted(map(tuple, df.collect()))
    assert found(people.customer_analytics(t)) == [(1, "c1", "1", "1@x", 3, money("15.01"), day(12, 7)), (2, "c2", "2", "2@x", 2, money("-4.25"), day(12, 2))]
    # 15.01 / 3 = 5.003..., and -2.125 is rounded away from zero.
    assert found(people.customer_lifetime_value(t)) == [(1, "c1", "1", 3, money("15.01"), money("5.00"), day(12, 7)), (2, "c2", "2", 2, money("-4.25"), money("-2.13"), day(12, 2))]
    assert found(people.employee_performance(t, DAY)) == [(1, "e1", "CASHIER", 2, money("15.00"), money("7.50")), (2, "e2", "CASHIER", 2, money("-4.25"), money("-2.13"))]
