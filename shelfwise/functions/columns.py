"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts_literal(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal; a date becomes its midnight.

    A literal (not a Python-side value cast at runtime) lets Catalyst fold it
    and push comparisons on timestamp columns into the Parquet scan.
    """
    if not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def date_literal(value: dt.date) -> Column:
    return F.expr(f"DATE '{value.isoformat()}'")


def days_before(as_of: dt.date, days: int) -> Column:
    """Midnight of `as_of` minus `days` days, as a literal."""
    return ts_literal(as_of - dt.timedelta(days=days))


def months_before(as_of: dt.date, months: int) -> Column:
    """Midnight of `as_of` minus `months` calendar months; month ends clamp
    (03-31 minus 6 months is 09-30), as SQL interval arithmetic does."""
    y, m = divmod(as_of.year * 12 + as_of.month - 1 - months, 12)
    m += 1
    last = (dt.date(y + (m // 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return ts_literal(dt.date(y, m, min(as_of.day, last)))


def int_div(a: str, b: str) -> Column:
    """Integer division truncated toward zero (`a div b`), null when b is 0."""
    return F.expr(f"CASE WHEN `{b}` = 0 THEN NULL ELSE `{a}` div `{b}` END")


def _floor_div_nonneg(x: Column, y: Column) -> Column:
    # x and y are non-negative integral decimals; x - x % y is a multiple of y,
    # so the decimal division is exact and the cast loses nothing.
    return ((x - x % y) / y).cast("decimal(38,0)")


def ratio_half_up(num: Column, den: Column, places: int, scale: int = 2) -> Column:
    """`num / den` rounded half away from zero to `places` decimals, exactly.

    Spark's decimal division keeps a limited number of digits and rounds, so
    rounding its quotient again can round twice (0.004999 -> 0.005 -> 0.01).
    Here both sides are turned into whole numbers of 10^-scale and the rounded
    quotient is found by integer arithmetic. Null when den is 0 or null.
    """
    unit = Decimal(10) ** scale
    a = (num.cast(f"decimal(38,{scale})") * F.lit(unit)).cast("decimal(38,0)")
    b = (den.cast(f"decimal(38,{scale})") * F.lit(unit)).cast("decimal(38,0)")
    abs_a, abs_b = F.abs(a), F.abs(b)
    tens = F.lit(Decimal(10) ** places)
    q = _floor_div_nonneg(F.lit(2) * abs_a * tens + abs_b, F.lit(2) * abs_b)
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    result = (signed.cast("decimal(38,0)") / tens).cast(f"decimal(38,{places})")
    return F.when((b.isNull()) | (b == 0), F.lit(None)).otherwise(result)


def band(bands: list[tuple[Column, str]], otherwise: str | None) -> Column:
    """The label of the first condition that holds, else `otherwise`."""
    expr = None
    for cond, label in bands:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)


def elapsed_days(since: Column, until: Column) -> Column:
    """Whole days elapsed from one timestamp to another, truncated toward zero.

    30 July 10:00 to 2 August 00:00 is 2 (not the calendar difference 3).
    """
    return F.timestamp_diff("DAY", since, until).cast("bigint")


def safe_double(c: Column) -> Column:
    """A number as double, 0.0 when it is missing or not a number (text
    such as 'n/a' in a score column must not fail a report)."""
    return F.coalesce(c.try_cast("double"), F.lit(0.0))


def safe_product(a: Column, b: Column) -> Column:
    """a x b, 0 when either is missing."""
    return F.coalesce(a * b, F.lit(0))
