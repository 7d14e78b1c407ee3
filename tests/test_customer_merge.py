"""Merging customers against groups found by walking from contact to contact."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from shelfwise.operators.customer_merge import merge_duplicate_customers
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.sources.tables import StoreTables


def walked(customers):
    """Smallest id that can be reached from each customer over equal phones and emails."""
    holders = defaultdict(list)
    contacts = {c.customer_id: [(k, v.strip(" ")) for k, v in (("p", c.phone), ("e", c.email)) if v and v.strip(" ")] for c in customers}
    for i, own in contacts.items():
        for contact in own:
            holders[contact].append(i)
    found = {}
    for start in sorted(contacts):
        open_ = [start] if start not in found else []
        while open_:
            i = open_.pop()
            if i not in found:
                found[i] = start
                open_ += [j for contact in contacts[i] for j in holders[contact]]
    return found


def check(t):
    customers, sales = t.customers.collect(), {r.sale_id: r for r in t.pos_sales.collect()}.values()
    survivor = walked(customers)
    size, receipts = defaultdict(int), defaultdict(int)
    for s in survivor.values():
        size[s] += 1
    for r in sales:
        receipts[survivor.get(r.customer_id, r.customer_id)] += 1
    done = merge_duplicate_customers(t)
    assert sorted(map(tuple, done.report.collect())) == sorted((i, s, size[s], receipts[s]) for i, s in survivor.items())
    assert sorted((r.sale_id, r.customer_id or 0) for r in done.tables["pos_sales"].collect()) == sorted(
        (r.sale_id, survivor.get(r.customer_id, r.customer_id) or 0) for r in t.pos_sales.collect())
    kept = done.tables["customers"].collect()
    assert sorted(r.customer_id for r in kept) == sorted(size)
    again = merge_duplicate_customers(StoreTables.of(**{n: t.pos_sales.sparkSession.createDataFrame(df.collect(), df.schema) for n, df in done.tables.items()}))
    assert set(again.tables["customers"].collect()) == set(kept)
    assert all(r.group_size == 1 and r.survivor_id == r.customer_id for r in again.report.collect())
    return kept


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_groups_equal_a_walk(request, folder):
    check(request.getfixturevalue(folder))


def test_long_chains_and_a_contact_that_many_share(spark):
    """Made-up customers: a chain of 300 in mixed order, 200 with one phone, blank contacts and a phone equal to an email."""
    ids = list(range(1, 301))
    random.Random(2).shuffle(ids)
    chain = [(i, f"c{i}", f" p{n // 2}", f"e{(n + 1) // 2} ", None, None) for n, i in enumerate(ids)]
    crowd = [(i, f"c{i}", "shared", None, None, None) for i in range(301, 501)]
    others = [(501, "x", " ", "", None, None), (502, "y", " ", "", None, None), (503, "z", "e1", None, None, None), (504, "w", None, "SHARED", None, None)]
    sales = [(i, dt.datetime(2026, 1, 1), Decimal("1.00"), "CASH", random.Random(i).choice([None, 5, 250, 450, 503, 999]), None) for i in range(50)]
    t = StoreTables.of(customers=spark.createDataFrame(chain + crowd + others, SCHEMAS["customers"]), pos_sales=spark.createDataFrame(sales + sales[:5], SCHEMAS["pos_sales"]))
    assert [r.customer_id for r in sorted(check(t), key=lambda r: r.customer_id)] == [1, 301, 501, 502, 503, 504]


def test_the_survivor_is_completed_from_its_group(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    rows = [(1, "Ann", "1", None, " ", day(3)), (2, "Anne", "1", "a@x", "2 Road", None), (3, "A", None, "a@x", "3 Road", day(2))]
    t = StoreTables.of(customers=spark.createDataFrame(rows, SCHEMAS["customers"]), pos_sales=spark.createDataFrame([], SCHEMAS["pos_sales"]))
    assert [tuple(r) for r in merge_duplicate_customers(t).tables["customers"].collect()] == [(1, "Ann", "1", "a@x", "2 Road", day(2))]
