import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators.reach import category_customer_reach, store_category_sketches
from shelfwise.sources.tables import StoreTables
from tests.conftest import data_path, duck

RANGES = [(dt.date(2025, 12, 25), dt.date(2025, 12, 31)), (dt.date(2025, 10, 1), dt.date(2025, 12, 31)), (dt.date(2024, 1, 1), dt.date(2025, 12, 31)),
          (dt.date(2030, 1, 1), dt.date(2030, 1, 2))]
EXACT = """
SELECT p.category_id, COUNT(DISTINCT s.customer_id) FROM pos_sales s JOIN sale_items i USING (sale_id) JOIN products p USING (product_id)
WHERE s.customer_id IN (SELECT customer_id FROM customers) AND p.category_id IN (SELECT category_id FROM categories)
  AND CAST(s.sale_time AS DATE) BETWEEN ? AND ? GROUP BY 1
"""


@pytest.mark.parametrize("folder", ["odd", "sf0.1"])
def test_every_range_is_close_to_the_exact_count(spark, tmp_path, folder):
    t = StoreTables.read(spark, data_path(folder))
    path = str(tmp_path / "sketches")
    late = F.col("sale_id") % 7 == 0
    store_category_sketches(t.replace(pos_sales=t.pos_sales.where(~late)), path)
    for _ in range(2):  # late receipts, stored twice
        store_category_sketches(t.replace(pos_sales=t.pos_sales.where(late)), path)
    got = {(r.from_date, r.to_date, r.category_id): r.customers for r in category_customer_reach(spark, path, RANGES + RANGES[:1]).collect()}
    con = duck(data_path(folder))
    want = {(a, b, category): n for a, b in RANGES for category, n in con.execute(EXACT, [a, b]).fetchall()}
    assert got.keys() == want.keys() and want
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in want.items())


def test_no_ranges_and_no_sales(spark, tmp_path):
    t = StoreTables.read(spark, data_path("odd"))
    store_category_sketches(t.replace(pos_sales=t.pos_sales.limit(0)), str(tmp_path / "none"))
    assert category_customer_reach(spark, str(tmp_path / "none"), RANGES).count() == 0
    assert category_customer_reach(spark, str(tmp_path / "none"), []).count() == 0
