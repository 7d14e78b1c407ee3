import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.sources import schemas as S
from shelfwise.sources.tables import StoreTables
from shelfwise.streaming.post_sales import SalePosting, start_post_sales_stream
from tests.conftest import data_path, duck


def _brute_force_in_row_order(folder):
    """Apply the requests one by one in file row order, in plain Python."""
    con = duck(data_path(folder))
    rows = con.execute(f"SELECT * FROM read_parquet('{data_path(folder)}/sale_requests.parquet')").fetchall()
    cols = [d[0] for d in con.description]
    rows = [dict(zip(cols, r)) for r in rows]
    stock = dict(con.execute("SELECT product_id, stock_quantity FROM products").fetchall())
    price = dict(con.execute("SELECT product_id, price FROM products").fetchall())
    customers = {r[0] for r in con.execute("SELECT customer_id FROM customers").fetchall()}
    existing = {r[0] for r in con.execute("SELECT sale_id FROM pos_sales").fetchall()}
    seen, distinct_rows = set(), []
    for r in rows:
        key = (r["sale_id"], r["received_at"], r["payment_method"], r["customer_id"], r["employee_id"],
               tuple((i["product_id"], i["quantity"]) for i in r["items"]) if r["items"] is not None else None)
        if key not in seen:
            seen.add(key)
            distinct_rows.append(r)
    copies = {}
    for r in distinct_rows:
        copies[r["sale_id"]] = copies.get(r["sale_id"], 0) + 1
    out = {}
    for r in distinct_rows:
        sid = r["sale_id"]
        if copies[sid] > 1 or sid in existing:
            out[sid] = ("rejected", "duplicate sale_id", None)
            continue
        if not r["items"]:
            out[sid] = ("rejected", "empty cart", None)
            continue
        merged = {}
        for it in r["items"]:
            merged[it["product_id"]] = merged.get(it["product_id"], 0) + it["quantity"]
        if any(q <= 0 for q in merged.values()):
            reason = "bad quantity"
        elif any(p not in stock for p in merged):
            reason = "unknown product"
        elif any(q > stock[p] for p, q in merged.items()):
            reason = "insufficient stock"
        elif r["customer_id"] is not None and r["customer_id"] not in customers:
            reason = "unknown customer"
        elif r["payment_method"] not in ("CASH", "CARD", "UPI", "WALLET"):
            reason = "bad payment method"
        else:
            reason = None
        if reason:
            out[sid] = ("rejected", reason, None)
        else:
            for p, q in merged.items():
                stock[p] -= q
            out[sid] = ("accepted", None, sum(q * price[p] for p, q in merged.items()))
    return out, stock


def _deliver_in_chunks(spark, folder, parts, tmp_path):
    df = spark.read.parquet(os.path.join(data_path(folder), "sale_requests.parquet")).withColumn(
        "_r", F.col("_metadata.row_index"))
    n = df.count()
    size = n // parts + 1
    chunks = []
    for i in range(parts):
        target = str(tmp_path / "chunks" / f"c{i:03d}")
        df.where((F.col("_r") >= i * size) & (F.col("_r") < (i + 1) * size)).orderBy("_r").drop("_r") \
            .coalesce(1).write.parquet(target)
        chunks.append(target)
    return chunks


def test_stream_with_restarts_matches_one_by_one(spark, tmp_path):
    folder = "odd"
    t = StoreTables.read(spark, data_path(folder))
    posting = SalePosting(t, str(tmp_path / "state"))
    feed = tmp_path / "feed"
    feed.mkdir()
    for i, chunk in enumerate(_deliver_in_chunks(spark, folder, 3, tmp_path)):
        for f in os.listdir(chunk):
            if f.endswith(".parquet"):
                os.link(os.path.join(chunk, f), feed / f"part{i:03d}.parquet")
        # Each round starts the query again from its checkpoint.
        start_post_sales_stream(posting, str(feed), str(tmp_path / "ckpt")).awaitTermination()
    want, closing = _brute_force_in_row_order(folder)
    got = {r["sale_id"]: (r["status"], r["reason"], r["total_amount"]) for r in posting.report().collect()}
    assert got == want
    assert {r["product_id"]: r["stock_quantity"] for r in posting.closing_products().collect()} == closing
    receipts = spark.read.parquet(str(tmp_path / "state" / "receipts"))
    assert receipts.count() == sum(1 for v in want.values() if v[0] == "accepted")


def test_late_conflicting_request_revokes_an_earlier_sale(spark, tmp_path):
    """Made-up feed: sale 1 takes the last units, a later request reuses
    sale_id 1 with another cart, so sale 1 becomes a duplicate and sale 2,
    posted in between, would have fitted after all."""
    ts = dt.datetime(2026, 1, 1, 10, 0)
    products = spark.createDataFrame([(1, "Bag", None, Decimal("1.00"), 5, 1, 1, 1)], S.PRODUCTS)
    t = StoreTables.of(products=products, pos_sales=spark.createDataFrame([], S.POS_SALES),
                       customers=spark.createDataFrame([], S.CUSTOMERS))
    posting = SalePosting(t, str(tmp_path / "state"))
    feed = tmp_path / "feed"
    batches = [
        [(1, ts, "CASH", None, None, [(1, 4)]), (2, ts, "CASH", None, None, [(1, 3)])],
        [(1, ts, "CASH", None, None, [(1, 4)])],             # identical resend: no effect
        [(1, ts, "CARD", None, None, [(1, 1)])],             # conflicting reuse of sale_id 1
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, S.SALE_REQUESTS).coalesce(1).write.parquet(str(feed / f"b{i}"))
    # One query over the growing feed folder, restarted after each delivery.
    feed2 = tmp_path / "feed2"
    feed2.mkdir()
    for i in range(len(batches)):
        for f in os.listdir(feed / f"b{i}"):
            if f.endswith(".parquet"):
                os.link(os.path.join(feed / f"b{i}", f), feed2 / f"part{i}.parquet")
        start_post_sales_stream(posting, str(feed2), str(tmp_path / "ckpt")).awaitTermination()
        got = {r["sale_id"]: r["reason"] for r in posting.report().collect()}
        if i == 0:
            assert got == {1: None, 2: "insufficient stock"}
    assert got == {1: "duplicate sale_id", 2: None}
    assert [r["stock_quantity"] for r in posting.closing_products().collect()] == [2]
