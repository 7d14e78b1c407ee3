import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelfwise.functions.columns import elapsed_days, months_before, ratio_half_up, ts_literal


def _expected(num: Decimal, den: Decimal, places: int):
    if den == 0:
        return None
    exact = Decimal(num) / Decimal(den)
    return exact.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)


def test_ratio_half_up_matches_exact_decimal_rounding(spark):
    rng = random.Random(7)
    rows = []
    for _ in range(2000):
        num = Decimal(rng.randint(-10**9, 10**9)) / 100
        den = Decimal(rng.choice([rng.randint(1, 50), rng.randint(1, 10**6), rng.randint(-1000, -1)]))
        rows.append((num, den))
    # Exact ties and near-ties that a twice-rounded quotient gets wrong.
    rows += [(Decimal("1691948.49"), Decimal(6)), (Decimal("200.00"), Decimal(40002)), (Decimal("0.05"), Decimal(10)),
             (Decimal("-0.05"), Decimal(10)), (Decimal("7.00"), Decimal(0))]
    df = spark.createDataFrame(rows, "num decimal(20,2), den decimal(20,0)")
    got = df.select("num", "den", ratio_half_up(F.col("num"), F.col("den"), 2).alias("r")).collect()
    for r in got:
        assert r["r"] == _expected(r["num"], r["den"], 2), (r["num"], r["den"], r["r"])


@settings(max_examples=25, deadline=None)
@given(st.dates(min_value=dt.date(2000, 1, 1), max_value=dt.date(2030, 12, 31)), st.integers(0, 24))
def test_months_before_clamps_month_ends(as_of, months):
    lit = months_before(as_of, months)
    text = str(lit)
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    assert f"{y:04d}-{m + 1:02d}-" in text


def test_elapsed_days_truncate(spark):
    df = spark.createDataFrame([(dt.datetime(2001, 7, 30, 10, 0),), (dt.datetime(2001, 8, 2, 0, 0),),
                                (dt.datetime(2001, 8, 1, 23, 59, 59, 999999),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(elapsed_days(F.col("t"), ts_literal(dt.date(2001, 8, 2)))).collect()]
    assert got == [2, 0, 0]
