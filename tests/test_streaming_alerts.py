"""The alert stream against a replay that applies one request after the other."""

import os
import random

import pytest

from shelfwise.sources.tables import StoreTables
from shelfwise.streaming import stock_alerts
from shelfwise.streaming.stock_alerts import StockAlerts, start_stock_alert_stream
from tests.conftest import data_path


def replay(products, categories, requests):
    state = {p.product_id: [p.category_id, p.stock_quantity, p.low_stock_threshold] for p in products}
    known, seen, alerts = {c.category_id for c in categories}, set(), []

    def low(p):
        return p[1] is not None and p[2] is not None and p[1] < p[2]

    for r in requests:
        action = (r.action or "").strip(" ").upper()
        if r.request_id in seen:
            continue
        seen.add(r.request_id)
        if r.target_id is None or r.amount is None:
            continue
        if action == "SET_CATEGORY_THRESHOLD" and r.target_id in known:
            touched = [i for i, p in state.items() if p[0] == r.target_id]
        elif action in stock_alerts.PRODUCT_ACTIONS and r.target_id in state:
            touched = [r.target_id]
        else:
            continue
        for i in touched:
            p, before = state[i], low(state[i])
            if action == "ADD_STOCK":
                p[1] = None if p[1] is None else p[1] + r.amount
            elif action == "SET_STOCK":
                p[1] = r.amount
            else:
                p[2] = r.amount
            if low(p) and not before:
                alerts.append((r.request_id, i, p[1], p[2]))
    return sorted(alerts), {i: tuple(p[1:]) for i, p in state.items()}


def deliver(spark, frame, folder, number):
    """One more file in the feed, later than the others."""
    part = f"{folder}-parts/{number}"
    frame.coalesce(1).write.parquet(part)
    os.makedirs(folder, exist_ok=True)
    file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
    os.link(f"{part}/{file}", f"{folder}/{number:03d}.parquet")
    os.utime(f"{folder}/{number:03d}.parquet", (1_700_000_000 + number,) * 2)


@pytest.mark.parametrize("stretch", [3, 1 << 16])
def test_restarts_and_small_batches_leave_the_alerts_of_a_replay(spark, tmp_path, monkeypatch, stretch):
    monkeypatch.setattr(stock_alerts, "STRETCH", stretch)
    pick = random.Random(stretch)
    actions = ["ADD_STOCK", " set_stock", "SET_THRESHOLD ", "SET_CATEGORY_THRESHOLD", "SET_PRICE", None]
    # Invented requests: ten products, so that most of them fall and recover often; some requests come twice.
    rows = [(i, None, pick.choice(actions), pick.choice([None, *range(1, 12)]), pick.choice([None, *range(-9, 15)]), None) for i in range(400)]
    rows = [r for r in rows for _ in range(pick.choice([1, 1, 1, 2]))]
    for _ in range(20):
        rows.insert(pick.randrange(250, len(rows)), rows[pick.randrange(100)])
    schema = stock_alerts.CHANGE_REQUESTS
    requests = spark.createDataFrame(rows, schema)
    products = spark.createDataFrame([(i, 1 + i % 2, None if i == 3 else i, None if i == 4 else 5) for i in range(1, 11)],
                                     "product_id long, category_id long, stock_quantity int, low_stock_threshold int")
    notifications = StoreTables.read(spark, data_path("odd")).notifications
    t = StoreTables.of(products=products, categories=spark.createDataFrame([(1,), (2,), (11,)], "category_id long"), notifications=notifications)
    want, levels = replay(t.products.collect(), t.categories.collect(), requests.collect())
    feed, ckpt, state = (str(tmp_path / n) for n in ("feed", "ckpt", "state"))
    size = len(rows) // 4 + 1
    for number in range(4):
        deliver(spark, spark.createDataFrame(rows[number * size:(number + 1) * size], schema), feed, number)
        if number != 1:  # two files wait for the second start
            start_stock_alert_stream(StockAlerts(t, state), feed, ckpt, files_per_batch=1 if number == 3 else None).awaitTermination()
    alerts = StockAlerts(t, state)
    assert sorted(tuple(r) for r in alerts.alerts().collect()) == want and len(want) > 20
    assert {r.product_id: (r.stock_quantity, r.low_stock_threshold) for r in alerts.levels().collect()} == levels
    # A batch that is repeated after a failure changes nothing.
    last = spark.read.parquet(f"{state}/requests/batch_id=2")
    alerts.process_batch(spark.createDataFrame(last.collect(), last.schema), 2)
    assert sorted(tuple(r) for r in alerts.alerts().collect()) == want
    appended = alerts.notifications().exceptAll(notifications).collect()
    assert sorted(r.product_id for r in appended) == sorted(a[1] for a in want)
    assert {(r.status, r.notification_type) for r in appended} == {("unread", "low_stock")}
    used = {r.notification_id for r in notifications.collect()}
    assert len({r.notification_id for r in appended} - used) == len(want)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_stored_feed_in_row_order(spark, tmp_path, folder):
    t = StoreTables.read(spark, data_path(folder))
    alerts = StockAlerts(t, str(tmp_path / "state"))
    start_stock_alert_stream(alerts, f"{data_path(folder)}/change_requests.parquet", str(tmp_path / "ckpt")).awaitTermination()
    products = t.products.dropDuplicates(["product_id"]).collect()
    want, _ = replay(products, t.categories.collect(), t.change_requests.collect())
    assert sorted(tuple(r) for r in alerts.alerts().collect()) == want


def test_requests_for_a_category_are_worked_through_once_for_equal_products(spark, tmp_path):
    products = spark.range(1, 1001).selectExpr("id AS product_id", "1L AS category_id", "CAST(id % 2 AS INT) AS stock_quantity", "0 AS low_stock_threshold")
    notifications = StoreTables.read(spark, data_path("odd")).notifications
    t = StoreTables.of(products=products, categories=spark.createDataFrame([(1,)], "category_id long"), notifications=notifications)
    # Invented requests: the threshold of the whole category goes up and down, and one product gets stock of its own.
    rows = [(i, None, "SET_CATEGORY_THRESHOLD", 1, i % 2, None) for i in range(1, 20)] + [(20, None, "SET_STOCK", 7, -1, None)]
    deliver(spark, spark.createDataFrame(rows, stock_alerts.CHANGE_REQUESTS), str(tmp_path / "feed"), 0)
    alerts = StockAlerts(t, str(tmp_path / "state"))
    start_stock_alert_stream(alerts, str(tmp_path / "feed"), str(tmp_path / "ckpt")).awaitTermination()
    want, levels = replay(products.collect(), t.categories.collect(), spark.createDataFrame(rows, stock_alerts.CHANGE_REQUESTS).collect())
    assert sorted(tuple(r) for r in alerts.alerts().collect()) == want and len(want) == 5001
    assert {r.product_id: (r.stock_quantity, r.low_stock_threshold) for r in alerts.levels().collect()} == levels
    assert len({r.notification_id for r in alerts.notifications().exceptAll(notifications).collect()}) == len(want)
    assert spark.read.parquet(str(tmp_path / "state/steps")).count() == 3 * 19 + 1
