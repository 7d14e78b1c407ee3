import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shelfwise.functions import display
from shelfwise.operators import inventory
from shelfwise.sources.tables import StoreTables
from tests.conftest import data_path

AS_OF = dt.date(2026, 1, 1)


def test_display_columns(spark):
    df = spark.createDataFrame(
        [(Decimal("1234.5"), 12.345, "A rather long product name here", dt.datetime(2025, 3, 4, 5, 6), 999),
         (None, None, "short", None, 12)],
        "amount decimal(12,2), pct double, name string, ts timestamp_ntz, days int")
    rows = df.select(display.currency(F.col("amount")).alias("c"), display.percent(F.col("pct")).alias("p"),
                     display.truncate(F.col("name"), 10).alias("n"), display.day_or_never(F.col("ts")).alias("d"),
                     display.minute_or_never(F.col("ts")).alias("m"), display.days_or_never(F.col("days")).alias("a"),
                     display.clean_text(F.lit("  ")).alias("b")).collect()
    assert tuple(rows[0]) == ("₹1,234.50", "12.3%", "A rather l...", "2025-03-04", "2025-03-04 05:06", "Never", None)
    assert tuple(rows[1]) == (None, None, "short", "Never", "Never", "12", None)


def test_summaries_agree_with_their_reports(spark):
    t = StoreTables.read(spark, data_path("sf0.01"))
    s = inventory.slow_moving_summary(t, AS_OF).first()
    slow = inventory.slow_moving_stock(t, AS_OF)
    assert s["slow_moving_items"] == slow.count()
    assert s["over_180_days"] == slow.where("days_of_supply > 180").count()
    c = inventory.clearance_summary(t, AS_OF).first()
    pricing = inventory.clearance_pricing(t, AS_OF)
    assert c["candidates"] == pricing.count()
    assert c["total_potential_revenue"] == pricing.agg(F.sum("potential_revenue")).first()[0]


def test_safe_conversions(spark):
    from shelfwise.functions.columns import safe_double, safe_product

    df = spark.createDataFrame([("12.5", 2, Decimal("1.50")), ("n/a", None, Decimal("2.00")), (None, 3, None)],
                               "score string, qty int, price decimal(12,2)")
    rows = df.select(safe_double(F.col("score")).alias("s"),
                     safe_product(F.col("qty"), F.col("price")).alias("v")).collect()
    assert [(r["s"], float(r["v"])) for r in rows] == [(12.5, 3.0), (0.0, 0.0), (0.0, 0.0)]


def test_command_line_runs_a_job(spark, tmp_path):
    from shelfwise.__main__ import main

    out = tmp_path / "by_date"
    assert main(["sales_by_date", data_path("sf0.01"), "--param", "as_of=2025-12-28", "--param", "days=3",
                 "--out", str(out)]) == 0
    dates = sorted(r["sale_date"] for r in spark.read.parquet(str(out)).collect())
    assert dates[0] == dt.date(2025, 12, 25)


def test_command_line_lists_every_job_with_its_purpose(capsys):
    from shelfwise.__main__ import _jobs, main

    assert main(["--list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) == len(_jobs())
    assert all(len(line.split()) > 3 for line in lines)
