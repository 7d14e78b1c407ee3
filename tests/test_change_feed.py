"""The change feed against a replay that applies one request after the other."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from shelfwise.operators import change_feed
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import StoreTables

NAMES = ("products", "categories", "suppliers", "customers", "employees", "pos_sales", "change_requests")


def replay(tables):
    """Every table after all requests, and the refused ones, applied one by one."""
    state = {n: {r[0]: r.asDict() for r in rows} for n, rows in tables.items() if n not in ("pos_sales", "change_requests")}
    sales = [r.asDict() for r in tables["pos_sales"]]
    refused = set()
    requests = {r.request_id: r for r in tables["change_requests"]}.values()
    for r in sorted(requests, key=lambda r: (r.requested_at, r.request_id)):
        action, target, amount = r.action.strip(" ").upper(), r.target_id, r.amount
        products = state["products"]
        if action in ("ADD_STOCK", "SET_STOCK", "SET_THRESHOLD") and target in products and amount is not None:
            p = products[target]
            column = "low_stock_threshold" if action == "SET_THRESHOLD" else "stock_quantity"
            p[column] = amount + (p[column] if action == "ADD_STOCK" else 0)
        elif action == "SET_CATEGORY_THRESHOLD" and target in state["categories"] and amount is not None:
            for p in products.values():
                if p["category_id"] == target:
                    p["low_stock_threshold"] = amount
        elif action == "SET_PRICE" and target in products and r.new_price is not None and r.new_price >= 0:
            products[target]["price"] = r.new_price
        elif action == "SET_RELIABILITY" and target in state["suppliers"] and amount is not None and 0 <= amount <= 100:
            state["suppliers"][target]["reliability_score"] = amount
        elif action in ("DELETE_CUSTOMER", "DELETE_EMPLOYEE") and target in state[action[7:].lower() + "s"]:
            del state[action[7:].lower() + "s"][target]
            for s in sales:
                key = action[7:].lower() + "_id"
                s[key] = None if s[key] == target else s[key]
        else:
            refused.add(r.request_id)
    return state, sales, refused


def check(t):
    state, sales, refused = replay({n: t.table(n).collect() for n in NAMES})
    done = change_feed.apply_change_feed(t)
    for name in ("products", "suppliers", "customers", "employees"):
        assert {r[0]: r.asDict() for r in done.tables[name].collect()} == state[name], name
    assert sorted((tuple(r) for r in done.tables["pos_sales"].collect()), key=str) == sorted((tuple(s.values()) for s in sales), key=str)
    rejected = done.rejected.collect()
    assert sorted(r.request_id for r in rejected) == sorted(refused) and all(r.reason for r in rejected)
    assert {tuple(r) for r in done.report.collect()} == {
        (p["product_id"], p["stock_quantity"], p["low_stock_threshold"], p["price"]) for p in state["products"].values()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_ends_as_a_replay_would(request, folder):
    check(request.getfixturevalue(folder))


def test_busy_targets_and_ties_end_as_a_replay_would(spark, monkeypatch):
    """Made-up requests: few targets, many in the same minute, over several days and blocks of request numbers."""
    monkeypatch.setattr(change_feed, "BLOCK", 7)
    rng = random.Random(3)
    actions = [*change_feed.TARGETS, " add_stock", "SET_STOCK ", "Set_Price", "SELL"]
    start = dt.datetime(2026, 1, 1)
    requests = [(i, start + dt.timedelta(minutes=rng.choice([0, 0, 1, 1440, 1441, 3000])), rng.choice(actions), rng.choice([1, 1, 1, 2, 3, 9, None]),
                 rng.choice([None, -5, 0, 7, 50, 101]), rng.choice([None, Decimal("-1.00"), Decimal("0.00"), Decimal("2.50")])) for i in range(400)]
    rows = {
        "products": [(i, f"p{i}", None, Decimal("1.00"), 10 * i, i % 2 + 1, None if i == 2 else 5, 1) for i in range(1, 5)],
        "categories": [(i, f"c{i}", None) for i in (1, 2)],
        "suppliers": [(i, f"s{i}", None, None, None, None, None, None) for i in (1, 2)],
        "customers": [(i, f"n{i}", None, None, None, None) for i in range(1, 5)],
        "employees": [(i, f"e{i}", "ADMIN", f"u{i}") for i in range(1, 5)],
        "pos_sales": [(i, start, Decimal("1.00"), "CASH", rng.choice([None, 1, 2, 4, 8]), rng.choice([None, 1, 4])) for i in range(30)],
        "change_requests": requests + requests[:20],
    }
    check(StoreTables.of(**{n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in rows.items()}))

