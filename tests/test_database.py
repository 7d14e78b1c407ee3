"""The database import is checked without a database: no server may be
started here, so only its range splitting and schema conforming are tested."""

import datetime as dt
from decimal import Decimal

from shelfwise.sources.database import conform, key_ranges


def test_key_ranges_cover_every_key_once():
    for lo, hi, parts in [(1, 100, 8), (5, 5, 4), (-3, 10, 3), (1, 7, 10)]:
        ranges = key_ranges(lo, hi, parts)
        keys = [k for a, b in ranges for k in range(a, b)]
        assert keys == list(range(lo, hi + 1))
        sizes = [b - a for a, b in ranges]
        assert max(sizes) - min(sizes) <= 1


def test_conform_casts_orders_and_drops_credentials(spark):
    rows = spark.createDataFrame(
        [("x-hash", 7, "Ann", "CASHIER", "ann")],  # made-up employee with a made-up password hash
        "password string, EMPLOYEE_ID int, name string, role string, username string")
    out = conform(rows, "employees")
    assert out.columns == ["employee_id", "name", "role", "username"]
    assert out.schema["employee_id"].dataType.simpleString() == "bigint"
    sales = spark.createDataFrame([(1, dt.datetime(2026, 1, 1, 9), 12.5, "CASH", None, None)],
                                  "sale_id int, sale_time timestamp, total_amount double, payment_method string, "
                                  "customer_id int, employee_id int")
    r = conform(sales, "pos_sales").first()
    assert r["total_amount"] == Decimal("12.50")
