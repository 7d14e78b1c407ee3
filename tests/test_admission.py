import pytest

from shelfwise.operators import admission
from shelfwise.sources.tables import StoreTables
from tests.compare import compare
from tests.conftest import data_path, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_match_sql(spark, folder):
    t = StoreTables.read(spark, data_path(folder))
    compare(admission.add_products(t).report, duck(data_path(folder)), admission.ADD_PRODUCTS_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_employees_match_sql(spark, folder):
    t = StoreTables.read(spark, data_path(folder))
    compare(admission.add_employees(t).report, duck(data_path(folder)), admission.ADD_EMPLOYEES_SQL)


def _brute_force_customers(rows):
    phones, emails, out = set(), set(), {}
    for cid, name, phone, email in sorted(rows, key=lambda r: r[0]):
        if name is None or name.strip(" ") == "":
            out[cid] = "missing name"
        elif phone is not None and phone in phones:
            out[cid] = "duplicate phone"
        elif email is not None and email in emails:
            out[cid] = "duplicate email"
        else:
            out[cid] = None
            if phone is not None:
                phones.add(phone)
            if email is not None:
                emails.add(email)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_one_by_one(spark, folder):
    con = duck(data_path(folder))
    want = _brute_force_customers(con.execute("SELECT customer_id, name, phone, email FROM customers").fetchall())
    t = StoreTables.read(spark, data_path(folder))
    got = {r["customer_id"]: r["reason"] for r in admission.add_customers(t).report.collect()}
    assert got == want


def test_refused_row_frees_its_email(spark):
    """Made-up customers: B loses its phone to A, so C may keep B's email."""
    from shelfwise.sources import schemas as S

    rows = spark.createDataFrame([
        (1, "A", "p1", "a@x", None, None),
        (2, "B", "p1", "b@x", None, None),
        (3, "C", "p3", "b@x", None, None),
        (4, "  ", "p4", "d@x", None, None),
        (5, "E", None, None, None, None),
        (6, "F", None, None, None, None),
    ], S.CUSTOMERS)
    got = {r["customer_id"]: r["reason"] for r in admission.add_customers(StoreTables.of(customers=rows)).report.collect()}
    assert got == {1: None, 2: "duplicate phone", 3: None, 4: "missing name", 5: None, 6: None}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customers_match_sql(spark, folder):
    t = StoreTables.read(spark, data_path(folder))
    compare(admission.add_customers(t).report, duck(data_path(folder)), admission.ADD_CUSTOMERS_SQL)
