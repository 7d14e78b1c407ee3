"""The skew-safe frame helpers against plain Python on random rows with one
very hot key."""

import random

from pyspark.sql import functions as F

from shelfwise.functions import frames
from shelfwise.functions.frames import exclusive_running_sum, latest_per_key, top_n_per_group
from shelfwise.operators import checks
from shelfwise.sources.tables import StoreTables


def _rows(n=3000, seed=3):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        key = 1 if rng.random() < 0.4 else rng.randint(2, 40)   # key 1 holds 40 % of the rows
        out.append((i, key, rng.randint(0, 500), rng.randint(-5, 20)))
    return out


def test_exclusive_running_sum(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = {r["id"]: r["before"] for r in
           exclusive_running_sum(df, "k", "t", "id", "v", 37, "before").collect()}
    for i, k, t, v in rows:
        want = sum(v2 for i2, k2, t2, v2 in rows if k2 == k and (t2, i2) < (t, i))
        assert got[i] == want


def test_top_n_per_group_with_buckets(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = {(r["k"], r["rank"]): r["id"] for r in
           top_n_per_group(df, ["k"], [F.col("t").desc(), F.col("id").desc()], 7, salt_col="id", buckets=16).collect()}
    for k in {r[1] for r in rows}:
        best = sorted((r for r in rows if r[1] == k), key=lambda r: (-r[2], -r[0]))[:7]
        for rank, r in enumerate(best, start=1):
            assert got[(k, rank)] == r[0]
        assert (k, len(best) + 1) not in got


def test_latest_per_key(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id long, k long, t long, v long")
    got = {r["k"]: r["v"] for r in latest_per_key(df, "k", ["t", "id"], ["v"]).collect()}
    for k in {r[1] for r in rows}:
        assert got[k] == max((r for r in rows if r[1] == k), key=lambda r: (r[2], r[0]))[3]


def test_a_task_holds_no_more_lines_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    lines = spark.range(20_000).selectExpr("id AS sale_item_id", "id div 2 AS sale_id", "id % 7 AS product_id", "1 AS quantity")
    sales = spark.range(10_000).selectExpr("id AS sale_id", "TIMESTAMP_NTZ '2025-12-31 10:00:00' AS sale_time")
    t = StoreTables.of(sale_items=lines.union(lines.limit(500)), pos_sales=sales.union(sales.limit(500)))
    both = t.lines().join(t.receipts_by_line_tasks().hint("merge"), "sale_id")
    held = both.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 20_000
    assert max(r["count"] for r in held) < 200


def test_keys_are_counted_in_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(checks, "UNIQUE", {"pos_sales": ["sale_id"]})
    sales = spark.range(5000).selectExpr("id div 2 AS sale_id")
    found = checks.check_unique_keys(StoreTables.of(pos_sales=sales))
    held = found.groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in held) == 2500 and max(r["count"] for r in held) < 100
