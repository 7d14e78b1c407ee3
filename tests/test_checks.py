import pytest

from shelfwise.operators import checks
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck

CASES = {
    "check_not_null": (checks.check_not_null, checks.CHECK_NOT_NULL_SQL),
    "check_unique_keys": (checks.check_unique_keys, checks.CHECK_UNIQUE_KEYS_SQL),
    "check_value_ranges": (checks.check_value_ranges, checks.CHECK_VALUE_RANGES_SQL),
    "check_domains": (checks.check_domains, checks.CHECK_DOMAINS_SQL),
    "check_foreign_keys": (checks.check_foreign_keys, checks.CHECK_FOREIGN_KEYS_SQL),
    "check_line_subtotals": (checks.check_line_subtotals, checks.CHECK_LINE_SUBTOTALS_SQL),
    "check_sale_totals": (checks.check_sale_totals, checks.CHECK_SALE_TOTALS_SQL),
    "check_reliability_range": (checks.check_reliability_range, checks.CHECK_RELIABILITY_RANGE_SQL),
    "check_constraints": (checks.check_constraints, checks.CHECK_CONSTRAINTS_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    run, sql = CASES[name]
    t = StoreTables.read(spark, data_path(folder))
    compare(run(t), duck(data_path(folder)), sql)


def test_written_violations_give_same_counts(spark, tmp_path):
    t = StoreTables.read(spark, data_path("odd"))
    direct = sorted(checks.check_constraints(t).collect())
    written = sorted(checks.check_constraints(t, write_to=str(tmp_path / "violations")).collect())
    assert direct == written
    assert (tmp_path / "violations" / "check_name=foreign_key").exists()


def test_hand_made_breaks_are_found(spark):
    from decimal import Decimal

    from shelfwise.sources import schemas as S

    def df(schema, rows):
        return spark.createDataFrame(rows, schema)

    # Made-up rows, each breaking one rule.
    t = StoreTables.of(
        categories=df(S.CATEGORIES, [(1, "Dairy", None), (2, "Dairy", "dup name")]),
        suppliers=df(S.SUPPLIERS, [(1, "Acme", None, None, None, None, 101, None)]),
        employees=df(S.EMPLOYEES, [(1, "Ann", "cashier", "ann"), (2, "Bob", "ADMIN", "ann")]),
        products=df(S.PRODUCTS, [(1, "Milk", None, Decimal("-1.00"), 5, 1, 10, 1),
                                 (2, "Tea", None, Decimal("2.00"), 5, 9, 10, 1)]),
        customers=df(S.CUSTOMERS, [(1, None, None, None, None, None)]),
        pos_sales=df(S.POS_SALES, [(1, None, Decimal("3.00"), "CARD", None, None)]),
        sale_items=df(S.SALE_ITEMS, [(1, 1, 1, 2, Decimal("1.00"), Decimal("5.00")),
                                     (2, 7, 2, 0, Decimal("1.00"), None)]),
        notifications=df(S.NOTIFICATIONS, [(1, 3, "x", "unread", "low_stock", None, None)]),
    )
    got = {(r["table_name"], r["check_name"]): r["violations"] for r in checks.check_constraints(t).collect()}
    assert got[("categories", "unique")] == 1            # two categories named Dairy
    assert got[("products", "unique")] == 0              # repeated null barcodes are allowed
    assert got[("employees", "domain")] == 1             # lower-case role
    assert got[("employees", "unique")] == 1             # repeated username
    assert got[("products", "range")] == 1               # negative price
    assert got[("products", "foreign_key")] == 1         # category 9
    assert got[("sale_items", "foreign_key")] == 1       # sale 7
    assert got[("notifications", "foreign_key")] == 1    # product 3
    assert got[("sale_items", "range")] == 1             # quantity 0
    assert got[("sale_items", "subtotal")] == 1          # 2 x 1.00 stored as 5.00
    assert got[("pos_sales", "sale_total")] == 1         # 3.00 against 2.00
    assert got[("suppliers", "reliability")] == 1        # 101
    assert got[("customers", "not_null")] == 1           # no name
